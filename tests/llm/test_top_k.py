from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm.definitions import NEAREST_EMBEDDINGS_SQL
from reelhouse.llm.queries import nearest_embeddings
from reelhouse.llm.top_k import exact_top_k, quantize_vector, segment_statistics
from tests.llm.support import create_df, query_rows
from tests.support import assert_rows, get_physical_plan

VECTOR_SCHEMA = "vec_id long, embedding array<long>"
SCORE_FUNCTIONS = {
    "inner_product": lambda q, x: sum(a * b for a, b in zip(q, x)),
    "euclidean": lambda q, x: -sum((a - b) ** 2 for a, b in zip(q, x)),
}


def brute_force_top_k(queries, candidates, k, metric):
    for query_id, query in queries:
        scored = [
            (-SCORE_FUNCTIONS[metric](query, x), vec_id)
            for vec_id, x in candidates
            if vec_id != query_id
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1):
            yield query_id, rank, vec_id, -neg_score


@pytest.mark.parametrize("metric", SCORE_FUNCTIONS)
@pytest.mark.parametrize(("spread", "centre"), [(1, 0), (200, 0), (2, 10**8)])
def test_pruning_and_tiling_match_brute_force_with_ties(spark, metric, spread, centre):
    matrix = centre + np.random.default_rng(spread).integers(
        -spread, spread + 1, (400, 11)
    )
    matrix[::3] = matrix[0]
    rows = [(i * 37 % 401 - 200, vector) for i, vector in enumerate(matrix.tolist())]
    queries_df = create_df(spark, VECTOR_SCHEMA, rows[::20])
    candidates_df = create_df(spark, VECTOR_SCHEMA, rows)
    result_df = exact_top_k(
        queries_df, candidates_df, 5, metric=metric, query_block=8, candidate_block=150
    )
    assert_rows(result_df, brute_force_top_k(rows[::20], rows, 5, metric))
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_lower_bounds_tighten_monotonically_to_exact_distance():
    left, right = np.random.default_rng(0).integers(-99, 99, (2, 500, 37))
    bounds = [
        (
            (segment_statistics(left, length) - segment_statistics(right, length)) ** 2
        ).sum(axis=1)
        for length in (16, 4, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) >= -1e-6).all()
    assert np.allclose(bounds[-1], ((left - right) ** 2).sum(axis=1))


def test_handles_edge_case_vectors_ids_and_column_names(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3, 4]),
        (2, [9, 9]),
        (3, [0, 0]),
        (None, [5, 5]),
    ]
    rows += [
        (4, None),
        (5, [1, None]),
        (6, [2**40, 1]),
        (7, [1, 2, 3]),
        (8, []),
        (9, []),
    ]
    rows += [(10, [1] * 50_000), (11, [2] * 50_000)]
    vectors_df = create_df(
        spark,
        f"{VECTOR_SCHEMA}, id string, score int",
        [(*row, "x", 0) for row in rows],
    )
    expected = [(1, 1, 2, 11), (1, 2, 3, 0), (2, 1, 1, 11), (2, 2, 3, 0), (3, 1, 1, 0)]
    expected += [
        (3, 2, 2, 0),
        (8, 1, 9, 0),
        (9, 1, 8, 0),
        (10, 1, 11, 10**5),
        (11, 1, 10, 10**5),
    ]
    assert_rows(exact_top_k(vectors_df, vectors_df, 5), expected)


def test_allows_self_matches_when_skip_own_id_is_false(spark):
    vectors_df = create_df(spark, VECTOR_SCHEMA, [(1, [3]), (2, [1])])
    assert_rows(
        exact_top_k(vectors_df, vectors_df, 1, skip_own_id=False),
        [(1, 1, 1, 9), (2, 1, 1, 3)],
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    vectors_df = create_df(spark, VECTOR_SCHEMA, [(1, [1])])
    empty_df = create_df(spark, VECTOR_SCHEMA)
    assert_rows(
        exact_top_k(vectors_df, empty_df, 3).union(
            exact_top_k(empty_df, vectors_df, 3)
        ),
        [],
    )


def test_quantization_rounds_down_and_maps_non_finite_values_to_null(spark):
    floats_df = create_df(
        spark, "vec_id long, embedding array<float>", [(1, [0.999, -0.001, math.nan])]
    )
    assert_rows(
        floats_df.select(quantize_vector(F.col("embedding"), 256)), [([255, -1, None],)]
    )
    with pytest.raises(TypeError, match="integers"):
        exact_top_k(floats_df, floats_df, 1)


def test_nearest_embeddings_matches_reference_sql(spark, sample_dir):
    expected = query_rows(sample_dir, "embeddings", NEAREST_EMBEDDINGS_SQL)
    assert expected
    assert_rows(nearest_embeddings(spark, sample_dir), expected)
