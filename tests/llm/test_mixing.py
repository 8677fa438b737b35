from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix, word_count
from reelhouse.llm.queries import source_mix
from reelhouse.llm.subset_sum import fit_budget
from tests.llm.support import create_df, records, read_sample_rows, stored
from tests.support import assert_rows, collect_sorted_rows

TOKEN_COUNT_SCHEMA = "doc_id long, source string, tokens long"
WEIGHT_SCHEMA = "source string, weight double"


def compute_reference_targets(sizes, weights, volume):
    """Compute per-source targets by iteratively capping sources and redistributing the excess."""
    targets, budget = {}, volume * sum(sizes.values())
    while remaining_sources := set(sizes) - set(targets):
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[s] for s in remaining_sources
        )
        capped_targets = {
            s: 2 * sizes[s]
            for s in remaining_sources
            if budget_per_weight * weights[s] > 2 * sizes[s]
        }
        targets |= capped_targets or {
            s: budget_per_weight * weights[s] for s in remaining_sources
        }
    return targets


def compute_totals(rows, value_fn):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += value_fn(row)
    return dict(totals)


@settings(database=None, deadline=None)
@given(
    st.dictionaries(st.integers(1, 9000), st.integers(1, 4), max_size=5),
    st.floats(0, 1),
)
def test_fit_budget_finds_closest_subset_sum(histogram, fraction):
    lengths = np.array(sorted(histogram), np.int64)
    counts = np.array([histogram[length] for length in lengths], np.int64)
    budget, subset_sums = int(fraction * (lengths @ counts)), {0}
    for length, count in histogram.items():
        subset_sums = {
            total + length * n for total in subset_sums for n in range(count + 1)
        }
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(total - budget) for total in subset_sums
    )


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    lengths = np.arange(50, 20_000, 3)
    counts = 10**11 // lengths**2 + 1
    budget = int(lengths @ counts) // 3
    selected_counts = fit_budget(lengths, counts, budget, np.random.default_rng(0))
    assert lengths @ selected_counts == budget
    for bucket in np.array_split(np.arange(len(lengths)), 10):
        assert selected_counts[bucket].sum() / counts[bucket].sum() == pytest.approx(
            1 / 3, abs=0.01
        )


def test_sampling_skewed_lengths_depends_on_seed_not_partitioning(strained_spark):
    rng = random.Random(0)
    rows = [(n, "hot", 7) for n in range(200)] + [
        (200, "tiny", 30),
        (201, "unweighted", 9),
    ]
    rows += [
        (n, rng.choice(["hot", "b", None]), rng.randint(0, 60)) for n in range(300, 600)
    ]
    weights = {"hot": 1.0, "b": 2.0, None: 4.0, "tiny": 9.0}

    def build_plan(num_files, seed):
        documents_df = stored(strained_spark, TOKEN_COUNT_SCHEMA, rows, num_files)
        weights_df = create_df(strained_spark, WEIGHT_SCHEMA, weights.items())
        return records(
            plan_mix(documents_df, weights_df, F.col("tokens"), volume=0.9, seed=seed)
        )

    def get_copy_counts(plan):
        return {row["doc_id"]: row["copies"] for row in plan}

    plan = build_plan(num_files=1, seed=1)
    sizes = compute_totals(plan, lambda row: row["tokens"])
    targets = compute_reference_targets(sizes, defaultdict(float, weights), 0.9)
    assert (
        len(plan) == len(rows) and targets["tiny"] == 60 and targets["unweighted"] == 0
    )
    assert {row["source"]: row["target"] for row in plan} == pytest.approx(targets)
    sampled_sizes = compute_totals(plan, lambda row: row["copies"] * row["size"])
    assert sampled_sizes == {
        source: round(target) for source, target in targets.items()
    }
    assert (
        get_copy_counts(plan)
        == get_copy_counts(build_plan(num_files=5, seed=1))
        != get_copy_counts(build_plan(num_files=1, seed=2))
    )


def test_handles_edge_case_texts_duplicate_rows_and_column_name_collisions(spark):
    texts = [
        (1, None),
        (2, ""),
        (3, "a\xa0b\x0bc "),
        (3, "a\xa0b\x0bc "),
        (None, "w " * 100_000),
    ]
    schema = "doc_id long, text string, source string, Size string, `a.b` int, row int, lot int"
    documents_df = create_df(
        spark, schema, [(*row, None, "x", 1, 2, 3) for row in texts]
    )
    plan_df = plan_mix(
        documents_df,
        assign_cyclic_weights(documents_df, [1]),
        word_count("text"),
        volume=3,
    )
    assert plan_df.columns[3:] == [
        "a.b",
        "row",
        "lot",
        "size",
        "source_size",
        "target",
        "copies",
    ]
    sizes = [(1, 0), (2, 0), (3, 2), (3, 2), (None, 100_000)]
    expected = [(*row, 200_008.0, 3, epoch) for row in sizes for epoch in (0, 1)]
    assert_rows(
        apply_mix(plan_df).select("doc_id", "size", "target", "lot", "epoch"), expected
    )


def test_empty_input_returns_no_rows(spark):
    documents_df = create_df(spark, TOKEN_COUNT_SCHEMA)
    assert_rows(
        plan_mix(
            documents_df, assign_cyclic_weights(documents_df, [1]), F.col("tokens")
        ),
        [],
    )


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources_df = create_df(
        spark, "source string", [(None,), ("é",), ("a",), ("Z",), ("",), ("a",)]
    )
    weights = dict(collect_sorted_rows(assign_cyclic_weights(sources_df, [5, 2, 1])))
    assert weights == {"": 5, "Z": 2, "a": 1, "é": 5, None: 2}


def test_query_meets_every_source_target(spark, sample_dir):
    documents = read_sample_rows(sample_dir, "documents")
    sizes = compute_totals(documents, lambda row: len(row["text"].encode().split()))
    weights = {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted(sizes))}
    targets = compute_reference_targets(sizes, weights, 1.5)
    mix = records(source_mix(spark, sample_dir))
    assert len(mix) == len(documents)
    assert {row["source"]: row["source_size"] for row in mix} == sizes
    assert {row["source"]: row["target"] for row in mix} == pytest.approx(targets)
    assert compute_totals(mix, lambda row: row["taken"]) == pytest.approx(
        targets, rel=0.001
    )
    assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in mix)
