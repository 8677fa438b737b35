from __future__ import annotations

import math

import numpy as np
import pytest

from reelhouse.llm.definitions import EMBEDDING_DUPLICATES_SQL
from reelhouse.llm.embedding_dedup import (
    LshCalibration,
    find_colliding_pairs,
    near_duplicate_vectors,
)
from reelhouse.llm.queries import embedding_duplicates
from tests.llm.support import (
    create_df,
    brute_force_components,
    query_rows,
    stored,
    write_table,
)
from tests.support import assert_rows

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def make_unit_vectors(rng, count, dimensions=32):
    vectors = rng.standard_normal((count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity."""
    orthogonal = rng.standard_normal(vectors.shape)
    orthogonal -= vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_near_duplicate_rows():
    """Build pairs just above and below cosine 0.93, a dense cluster, and exact duplicates (1/3 of rows)."""
    rng = np.random.default_rng(3)
    base = make_unit_vectors(rng, 200)
    cluster = make_vectors_at_cosine(rng, base[[0] * 60], 0.965)
    above_threshold = make_vectors_at_cosine(rng, base[:40], 0.931)
    below_threshold = make_vectors_at_cosine(rng, base[40:80], 0.929)
    vectors = np.vstack(
        [base, cluster, 5 * above_threshold, below_threshold, base[[1] * 170]]
    )
    return [(7 * n - 500, v.tolist(), int(n % 9 == 8)) for n, v in enumerate(vectors)]


def brute_force_dedup(rows):
    ids, vectors, labels = map(np.array, zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = np.triu((vectors @ vectors.T >= 0.93) & (labels[:, None] == labels), 1)
    components = brute_force_components(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    return [
        (vec_id, n_links, root, vec_id == root)
        for vec_id, (n_links, root) in components.items()
    ]


@pytest.mark.parametrize("block_size", [8, 64])
def test_lsh_bucketing_and_tiling_match_brute_force(strained_spark, block_size):
    rows = make_near_duplicate_rows()
    vectors_df = stored(strained_spark, EMBEDDING_SCHEMA, rows)
    result_df = near_duplicate_vectors(
        vectors_df, group_column="label", block_size=block_size
    )
    assert_rows(result_df, brute_force_dedup(rows))


@pytest.mark.parametrize("miss", [0.05, 0.001])
def test_collision_counting_meets_recall_target_and_prunes_distant_pairs(miss):
    rng = np.random.default_rng(0)
    calibration = LshCalibration(0.93, miss, 64, seed=0)
    vectors = make_unit_vectors(rng, 3000, 256)
    projection_matrix = calibration.lines(256, 64, draw=0)
    projected = [
        (side @ projection_matrix).T
        for side in (vectors, make_vectors_at_cosine(rng, vectors, 0.93))
    ]
    left_indices, right_indices = np.hstack(
        [np.stack(pairs) for pairs in find_colliding_pairs(*projected, calibration)]
    )
    assert (left_indices == right_indices).sum() / 3000 >= 1 - 1.5 * miss
    assert (left_indices != right_indices).sum() < 100


def test_lsh_bucketing_avoids_quadratic_cost_for_large_groups():
    calibration = LshCalibration(0.93, 0.00005, 64, seed=0)
    assert calibration.cell_bits(1) == 0 and calibration.draws(0) == 1
    assert calibration.cell_bits(64) > 0
    bits = calibration.cell_bits(2**20)
    assert calibration.draws(bits) * math.ceil(2 ** (20 - bits)) < 200


def test_handles_edge_case_vectors_ids_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(20, [1.0, 1.0], None), (21, [1.0, 1.0], None), (22, [1.0, 1.0], 2)]
    rows += [(23, [1.0, 1.0, 0.0], 1)]
    expected_singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows]
    rows += [(30, [1.0, 1.0], 1), (30, [1.0, 1.0], 1), (None, [1.0, 1.0], 1)]
    rows += [(31, [1e300, 1e300], 1), (32, [1e-300, 1e-300], 1)]
    rows += [(40, [1.0] * 20_000, 1), (41, [2.0] * 20_000, 1)]
    schema = f"{EMBEDDING_SCHEMA}, id string, vector int, kept int"
    vectors_df = create_df(spark, schema, [(*row, "x", 1, 2) for row in rows])
    expected_duplicates = [(30, 2, 30, True), (31, 2, 30, False), (32, 2, 30, False)]
    expected_duplicates += [(40, 1, 40, True), (41, 1, 40, False)]
    assert_rows(
        near_duplicate_vectors(vectors_df, group_column="label"),
        expected_singletons + expected_duplicates,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(near_duplicate_vectors(create_df(spark, EMBEDDING_SCHEMA)), [])


def test_query_matches_reference_sql(spark, tmp_path):
    rows = [
        *make_near_duplicate_rows(),
        (9001, None, 0),
        (9002, [0.0] * 32, 0),
        (9003, [math.nan] * 32, 0),
    ]
    write_table(tmp_path, "embeddings", create_df(spark, EMBEDDING_SCHEMA, rows))
    expected = query_rows(str(tmp_path), "embeddings", EMBEDDING_DUPLICATES_SQL)
    assert_rows(embedding_duplicates(spark, str(tmp_path)), expected)
