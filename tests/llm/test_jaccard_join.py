from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import jaccard_join as module
from reelhouse.llm.batches import lengths_to_offsets
from reelhouse.llm.definitions import DOCUMENT_DUPLICATES_SQL
from reelhouse.llm.divide_skip import InvertedIndex, merge_skip
from reelhouse.llm.jaccard_join import jaccard_join
from reelhouse.llm.links import find_connecting_links
from reelhouse.llm.queries import document_duplicates
from tests.llm.support import (
    create_df,
    brute_force_components,
    generate_words,
    query_rows,
    stored,
    write_table,
)
from tests.support import assert_rows

DOCUMENT_SCHEMA = "doc_id long, text string"
SMALL_SETS = st.sets(st.integers(0, 12), min_size=1).map(sorted)


def brute_force_jaccard_clusters(documents, threshold=Fraction(4, 5), width=5):
    def get_shingles(text):
        words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, bool(words)))
        return {tuple(words[start : start + width]) for start in starts}

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in documents}
    links = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left and len(left & right) >= threshold * len(left | right)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), *cluster_info)
        for doc_id, cluster_info in brute_force_components(shingle_sets, links).items()
    ]


def make_near_duplicate_corpus(seed):
    """Build a corpus with exact duplicates and near-duplicates on both sides of the threshold.

    Includes a transitive chain of matches and a passage shared by a third of the documents.
    """
    rng = random.Random(seed)
    shared_passage, texts = generate_words(rng, 60), []
    for cluster_size in (2, 3, 45):
        original = generate_words(rng, 90)
        for _ in range(cluster_size):
            variant = list(original)
            for _ in range(rng.randint(0, 2)):
                variant[rng.randrange(len(variant))] = generate_words(rng, 1)[0]
            texts.append(variant[rng.randint(0, 3) :])
    chain_words = generate_words(rng, 300)
    texts += [chain_words[start : start + 100] for start in range(0, 200, 9)]
    texts += [
        shared_passage + generate_words(rng, rng.choice([0, 3, 7, 14, 15, 40]))
        for _ in range(50)
    ]
    texts += [generate_words(rng, rng.randint(1, 30)) for _ in range(20)]
    ids = rng.sample(range(-(2**61), 2**61), len(texts))
    return [(doc_id, " ".join(words)) for doc_id, words in zip(ids, texts)]


@settings(database=None, deadline=None)
@given(
    st.lists(st.tuples(SMALL_SETS, st.integers(1, 4))), st.integers(1, 9), SMALL_SETS
)
def test_merge_skip_matches_brute_force_counts(weighted_lists, min_count, candidates):
    counts = Counter(
        value for values, weight in weighted_lists for value in values * weight
    )
    posting_lists = [values for values, _ in weighted_lists]
    weights = [weight for _, weight in weighted_lists]
    expected = [
        (value, counts[value]) for value in candidates if counts[value] >= min_count
    ]
    assert list(merge_skip(posting_lists, weights, min_count, candidates)) == expected


@settings(database=None, deadline=None)
@given(st.lists(st.tuples(SMALL_SETS, st.integers(1, 8)), min_size=2, max_size=12))
def test_inverted_index_finds_sets_meeting_min_overlap(cases):
    sets, min_overlaps = zip(*cases)
    index = InvertedIndex(
        np.concatenate(sets), lengths_to_offsets(list(map(len, sets)))
    )
    candidates = np.arange(1, len(sets))
    expected = [
        n for n in candidates if len(set(sets[0]) & set(sets[n])) >= min_overlaps[n]
    ]
    assert index.search(0, candidates, np.array(min_overlaps[1:])).tolist() == expected


@pytest.mark.parametrize(
    ("threshold", "width"), [(Fraction(4, 5), 5), (Fraction(1, 2), 2)]
)
def test_tiling_and_salting_count_each_link_exactly_once(
    strained_spark, monkeypatch, threshold, width
):
    monkeypatch.setattr(module, "_HOT_IN_ALL", 20)
    monkeypatch.setattr(module, "_HOT_LISTS", 70)
    documents = make_near_duplicate_corpus(seed=width)
    documents_df = stored(strained_spark, DOCUMENT_SCHEMA, documents)
    result_df = jaccard_join(
        documents_df, threshold=float(threshold), shingle_words=width, block_size=8
    )
    assert_rows(result_df, brute_force_jaccard_clusters(documents, threshold, width))


@pytest.mark.parametrize("block_size", [2, 8])
def test_skipping_connected_pairs_preserves_components(strained_spark, block_size):
    documents = make_near_duplicate_corpus(seed=block_size)
    documents_df = stored(strained_spark, DOCUMENT_SCHEMA, documents)
    expected = [
        (doc_id, n_shingles, component)
        for doc_id, n_shingles, _, component in brute_force_jaccard_clusters(documents)
    ]
    assert_rows(
        jaccard_join(documents_df, count_links=False, block_size=block_size), expected
    )


def test_connects_large_duplicate_cluster_with_linear_pair_count(spark):
    def link_all_pairs(tile):
        sort_keys = tile["second" if tile["across"][0].as_py() else "id"].to_numpy()
        yield np.nonzero(sort_keys[:, None] < sort_keys)

    cluster_df = spark.range(5000).selectExpr(
        "id", "0 AS anchor", "1L AS copies", "250L AS blocks"
    )
    links_df = find_connecting_links(cluster_df, ["anchor"], link_all_pairs)
    assert links_df.select("id").distinct().count() == 5000
    assert links_df.groupBy().sum("links").first()[0] / 2 < 40 * 5000


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    numbers = [str(n) for n in range(200_000)]
    texts = [
        None,
        None,
        "",
        " \n",
        "one",
        "ONE\t",
        "one two",
        "Été",
        "été",
        "a\xa0b",
        "a b",
    ]
    texts += [
        "la " * 50,
        "la " * 5,
        "la " * 4,
        " ".join(numbers),
        " ".join(numbers[999:]),
    ]
    # Sharing 8 of 10 shingles exactly meets the threshold; 8 of 11 falls below it.
    texts += [" ".join("abcdefghijklmn"[:size]) for size in (12, 14)]
    texts += [" ".join("ZYXWVUTSRQPONML"[:size]) for size in (12, 15)]
    documents = list(enumerate(texts))
    expected = brute_force_jaccard_clusters(documents)
    assert [n_links for _, _, n_links, _ in expected[-4:]] == [1, 1, 0, 0]
    assert_rows(jaccard_join(create_df(spark, DOCUMENT_SCHEMA, documents)), expected)


def test_handles_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (2, "a b"), (2, None), (3, "c")]
    schema = "key int, body string, id string, text int, digest int, n_links int"
    documents_df = create_df(spark, schema, [(*row, "x", 1, 2, 3) for row in rows])
    result_df = jaccard_join(documents_df, id_column="key", text_column="body")
    assert result_df.columns == ["key", "n_shingles", "n_links", "component_id"]
    assert_rows(result_df, [(1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 0, 3)])


def test_empty_input_returns_no_rows(spark):
    assert_rows(jaccard_join(create_df(spark, DOCUMENT_SCHEMA)), [])


def test_query_counts_direct_matches_including_exact_duplicates(spark, tmp_path):
    starts = {1: 0, 2: 0, 3: 2, 4: 4, 5: 100}
    rows = [
        (doc_id, " ".join(map(str, range(start, start + 24))))
        for doc_id, start in starts.items()
    ]
    write_table(tmp_path, "documents", create_df(spark, DOCUMENT_SCHEMA, rows))
    result_df = document_duplicates(spark, str(tmp_path)).select(
        "doc_id", "component_id", "n_links"
    )
    assert_rows(result_df, [(1, 1, 2), (2, 1, 2), (3, 1, 3), (4, 1, 1), (5, 5, 0)])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = query_rows(sample_dir, "documents", DOCUMENT_DUPLICATES_SQL)
    assert any(doc_id != component for doc_id, _, component, _ in expected)
    assert_rows(document_duplicates(spark, sample_dir), expected)
