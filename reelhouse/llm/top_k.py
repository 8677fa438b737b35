"""Exact k-NN search, pruned by segment means and standard deviations (Hwang et al., 2012).

For two vectors split into segments of length ``l``, the sum of
``l * ((mean_q - mean_x)**2 + (std_q - std_x)**2)`` is a lower bound on their squared distance.
Shorter segments tighten the bound. A candidate is pruned at the first resolution that rules it
out, and the remaining candidates are scored exactly. Since
``2 q.x = |q|**2 + |x|**2 - distance**2``, the bound also applies to inner products.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import to_matrix
from reelhouse.operators.ranking import top_n_per_group

Metric = Literal["inner_product", "euclidean"]

# Limit on a vector's squared norm, so that every pairwise score fits in 64 bits.
MAX_SQUARED_LENGTH = 2.0**60

_NO_SCORE = np.iinfo(np.int64).min + 1
_ROUNDING_TOLERANCE = 1e-9
_MAX_STEP = 512
_COMPONENTS_PER_CHECK = 1 << 16


def quantize_vector(vector: Column, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or null if non-finite or outside int64."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled))

    return F.transform(vector, quantize_component)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    metric: Metric = "inner_product",
    skip_own_id: bool = True,
    segment_lengths: Sequence[int] = (16, 4, 2),
    query_block: int = 1024,
    candidate_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` as ``query_id``, ``rank``, ``candidate_id`` and ``score``.

    Ids and vectors hold integers (see :func:`quantize_vector`), so scores are exact. The score is
    the inner product or the negative squared Euclidean distance. Higher is better, and ties go to
    the smaller id. Query blocks are cross joined with candidate blocks and each pair is searched
    within a task, so neither input has to be small.

    A query returns fewer than ``k`` rows if too few candidates match its dimension. Rows are
    dropped if the id or vector is null, the vector contains a null, or its squared norm exceeds
    ``MAX_SQUARED_LENGTH``. Rows are deduplicated by id, keeping the smallest vector. Other columns
    are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or metric not in ("inner_product", "euclidean"):
        raise ValueError(f"cannot search for the {k} best by {metric!r}")
    valid_queries, valid_candidates = (
        _filter_valid_vectors(df, id_column, vector_column)
        for df in (queries, candidates)
    )
    n_query_blocks = max(math.ceil(queries.count() / query_block), 1)
    n_candidate_blocks = max(math.ceil(candidates.count() / candidate_block), 1)

    def hash_to_block(n_blocks: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_blocks))

    def explode_blocks(n_blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1)))

    def search(tile: pa.Table) -> pa.Table:
        return _search_tile(
            tile, _SearchConfig(k, metric == "euclidean", skip_own_id, segment_lengths)
        )

    tile_key = ["dimensions", "query_block", "candidate_block"]
    replicated = valid_queries.select(
        "*",
        hash_to_block(n_query_blocks),
        explode_blocks(n_candidate_blocks),
        F.lit(True),
    ).union(
        valid_candidates.select(
            "*",
            explode_blocks(n_query_blocks),
            hash_to_block(n_candidate_blocks),
            F.lit(False),
        )
    )
    # An explicit partition count stops AQE from coalescing tiles, which are small but CPU-heavy.
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tiles = replicated.toDF("id", "vector", *tile_key, "is_query").repartition(
        n_partitions, *tile_key
    )
    output_schema = "query_id long, candidate_id long, score long"
    tile_results = tiles.groupBy(*tile_key).applyInArrow(search, output_schema)
    ranked = top_n_per_group(
        tile_results, ["query_id"], [F.desc("score"), "candidate_id"], k, "rank"
    )
    return ranked.select("query_id", F.col("rank").cast("int"), "candidate_id", "score")


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute scaled segment means and standard deviations, which lower-bound vector distances."""
    n_segments = -(-vectors.shape[1] // segment_length)
    padded = np.pad(
        vectors, [(0, 0), (0, n_segments * segment_length - vectors.shape[1])]
    )
    segments = padded.reshape(len(vectors), n_segments, segment_length)
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vector_type = df.select(vector_column).schema[0].dataType.simpleString()
    if not vector_type.endswith("int>"):
        raise TypeError(
            f"{vector_column} must hold arrays of integers, not {vector_type}"
        )
    typed_df = df.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(vector_column).cast("array<long>").alias("vector"),
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_df = typed_df.filter(
        F.col("id").isNotNull() & (squared_norm <= MAX_SQUARED_LENGTH)
    )
    deduplicated_df = valid_df.groupBy("id").agg(F.min("vector").alias("vector"))
    return deduplicated_df.withColumn("dimensions", F.size("vector"))


class _SearchConfig(NamedTuple):
    k: int
    euclidean: bool
    skip_own_id: bool
    segment_lengths: Sequence[int]


class _VectorBlock(NamedTuple):
    """Vectors with their ids, squared norms, and segment statistics at each resolution."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    statistics: list[np.ndarray]

    @classmethod
    def of(cls, table: pa.Table, config: _SearchConfig) -> _VectorBlock:
        vectors = to_matrix(table["vector"])
        statistics = [
            segment_statistics(vectors, length) for length in config.segment_lengths
        ]
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        return cls(table["id"].to_numpy(), vectors, squared_norms, statistics)


def _search_tile(tile: pa.Table, config: _SearchConfig) -> pa.Table:
    """Find each query's top k candidates within one tile.

    Candidates are scanned in batches of increasing size so the pruning thresholds tighten early.
    """
    is_query = tile["is_query"].to_numpy()
    queries = _VectorBlock.of(tile.filter(is_query), config)
    candidate_table = tile.filter(~is_query)
    shape = (len(queries.ids), min(config.k, len(candidate_table)))
    best_scores = np.full(shape, _NO_SCORE)
    best_ids = np.zeros(shape, np.int64)
    best_query_indices = np.repeat(np.arange(shape[0]), shape[1])
    start = 0
    batch_size = min(4 * config.k, _MAX_STEP)
    while len(queries.ids) and start < len(candidate_table):
        candidates = _VectorBlock.of(candidate_table.slice(start, batch_size), config)
        start = start + batch_size
        batch_size = min(2 * batch_size, _MAX_STEP)
        query_indices, candidate_indices = _prune_candidate_pairs(
            queries, candidates, best_scores[:, -1], config
        )
        scores = _exact_scores(
            queries, candidates, query_indices, candidate_indices, config.euclidean
        )
        meets_threshold = scores >= best_scores[query_indices, -1]
        merged_query_indices = np.concatenate(
            [best_query_indices, query_indices[meets_threshold]]
        )
        scores = np.concatenate([best_scores.ravel(), scores[meets_threshold]])
        ids = np.concatenate(
            [best_ids.ravel(), candidates.ids[candidate_indices[meets_threshold]]]
        )
        order = np.lexsort((ids, -scores, merged_query_indices))
        query_offsets = np.searchsorted(
            merged_query_indices[order], np.arange(shape[0])
        )
        top_k_indices = order[query_offsets[:, None] + np.arange(shape[1])]
        best_scores = scores[top_k_indices]
        best_ids = ids[top_k_indices]
    columns = [queries.ids[best_query_indices], best_ids.ravel(), best_scores.ravel()]
    results = pa.table(columns, ["query_id", "candidate_id", "score"])
    return results.filter(best_scores.ravel() != _NO_SCORE)


def _prune_candidate_pairs(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    min_scores: np.ndarray,
    config: _SearchConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and candidate indices of pairs that may still reach ``min_scores``."""
    squared_norm_sums = np.add.outer(queries.squares, candidates.squares).astype(
        np.float64
    )
    thresholds = min_scores[:, None].astype(np.float64)
    max_squared_distances = _ROUNDING_TOLERANCE * squared_norm_sums + (
        -thresholds if config.euclidean else squared_norm_sums - 2 * thresholds
    )
    pair_mask = (queries.ids[:, None] != candidates.ids) | (not config.skip_own_id)
    query_indices = np.arange(len(queries.ids))
    candidate_indices = np.arange(len(candidates.ids))
    for query_stats, candidate_stats in zip(queries.statistics, candidates.statistics):
        # Segment statistics preserve the vector's norm, so their distances need only one matmul.
        pair_mask &= (
            squared_norm_sums
            - 2 * query_stats[query_indices] @ candidate_stats[candidate_indices].T
            <= max_squared_distances
        )
        query_mask = pair_mask.any(axis=1)
        candidate_mask = pair_mask.any(axis=0)
        if not (query_mask.all() and candidate_mask.all()):
            query_indices, candidate_indices, masks = (
                query_indices[query_mask],
                candidate_indices[candidate_mask],
                (query_mask, candidate_mask),
            )
            pair_mask, squared_norm_sums, max_squared_distances = (
                matrix[np.ix_(*masks)]
                for matrix in (pair_mask, squared_norm_sums, max_squared_distances)
            )
    rows, columns = np.nonzero(pair_mask)
    return query_indices[rows], candidate_indices[columns]


def _exact_scores(
    queries: _VectorBlock,
    candidates: _VectorBlock,
    query_indices: np.ndarray,
    candidate_indices: np.ndarray,
    euclidean: bool,
) -> np.ndarray:
    inner_products = np.empty(len(query_indices), np.int64)
    batch_size = _COMPONENTS_PER_CHECK // (queries.vectors.shape[1] + 1) + 1
    for start in range(0, len(query_indices), batch_size):
        batch_slice = slice(start, start + batch_size)
        pairs = (
            queries.vectors[query_indices[batch_slice]],
            candidates.vectors[candidate_indices[batch_slice]],
        )
        inner_products[batch_slice] = np.einsum("ij,ij->i", *pairs)
    if euclidean:
        return (
            2 * inner_products
            - queries.squares[query_indices]
            - candidates.squares[candidate_indices]
        )
    return inner_products
