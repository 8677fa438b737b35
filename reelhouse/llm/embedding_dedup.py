"""Find near-duplicate vectors by collision counting on sorted projections (Huang et al., 2015).

Unit vectors are projected onto many random directions, and each projection is sorted. Two vectors
collide in a projection if one lies in the window centred on the other. Similar vectors collide in
most projections and others in few, so only pairs that reach a minimum count are verified exactly.
That count is derived from the binomial distribution and the target recall.

Counting takes time for every pair in a tile, so a large group is first partitioned into LSH cells
by the signs of additional projections. Independent draws are repeated to meet the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import (
    to_list_array,
    to_matrix,
    map_batches,
    run_offsets,
    iter_slices,
)
from reelhouse.llm.links import find_all_links, summarize_links
from reelhouse.operators.skew import lookup_join
from reelhouse.scratch import materialize, releases_scratch

# Window half-width, as a multiple of the distance between a pair at the threshold. This value
# best separates such pairs from those twice as far apart.
_COLLISION_WINDOW_FACTOR = 1.36

_MAX_CELL_BITS = 40
_QUERIES_PER_STEP = 128


class LshCalibration(NamedTuple):
    """LSH parameters for cell hashing and collision counting.

    Each stage misses a pair at cosine ``threshold`` with probability at most ``miss``.
    """

    threshold: float
    miss: float
    projections: int
    seed: int

    @property
    def half_window(self) -> float:
        return _COLLISION_WINDOW_FACTOR * math.sqrt(2 - 2 * self.threshold) + 1e-9

    @property
    def required_collisions(self) -> int:
        """The highest count a pair at the threshold reaches with probability >= ``1 - miss``."""
        n = self.projections
        p = math.erf(_COLLISION_WINDOW_FACTOR / math.sqrt(2))
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss for cdf in accumulate(pmf))

    def draws(self, bits: int) -> int:
        """Return the draws needed for a pair at the threshold to share a ``bits``-bit cell."""
        p_same_cell = (1 - math.acos(self.threshold) / math.pi) ** bits
        return (
            1
            if p_same_cell == 1
            else math.ceil(math.log(self.miss) / math.log1p(-p_same_cell))
        )

    def cell_bits(self, n_blocks: int) -> int:
        """Return the bit count that minimises tiles per vector in a group of ``n_blocks``."""
        choices = range(_MAX_CELL_BITS)
        return min(
            choices, key=lambda bits: self.draws(bits) * math.ceil(n_blocks / 2**bits)
        )

    def lines(self, dimensions: int, n_projections: int, draw: int) -> np.ndarray:
        return np.random.default_rng([self.seed, draw]).standard_normal(
            (dimensions, n_projections)
        )


@releases_scratch
def near_duplicate_vectors(
    vectors: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    group_column: str | None = None,
    threshold: float = 0.93,
    recall: float = 0.9999,
    projections: int = 64,
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Cluster near duplicates into one row per id with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives. A pair exactly at the threshold is found with probability
    ``recall``, closer pairs with higher probability, and exact duplicates always. ``component_id``
    is the smallest id in the connected component, and the vector with that id is kept.

    Only vectors with the same dimension and, if set, the same ``group_column`` value are compared.
    A vector has no links if its group is null, if it is null, empty or all zeros, or if it contains
    a null or non-finite element. Ids are integers: rows with a null id are dropped, and duplicate
    ids are reduced to one deterministically chosen vector. Other columns are ignored, and empty
    input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and 0 < projections < 256):
        raise ValueError(
            "need 0 < threshold <= 1, 0 < recall < 1 and 0 < projections < 256"
        )
    calibration = LshCalibration(threshold, (1 - recall) / 2, projections, seed)
    group = F.col(group_column) if group_column else F.lit(0)
    digests = materialize(
        _compute_vector_digests(vectors, F.col(id_column), F.col(vector_column), group)
    )
    by_digest = digests.dropna(subset="digest").groupBy("digest", "group", "dimensions")
    distinct_vectors = materialize(
        by_digest.agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.first("vector").alias("vector"),
        )
    )

    hashed = materialize(_with_cells(distinct_vectors, calibration, block_size))
    assignments = hashed.select("*", F.posexplode("cells").alias("draw", "cell"))
    cell_keys = ["group", "dimensions", "cell"]
    cell_sizes = assignments.groupBy(*cell_keys).count().filter("count > 1")
    block_counts = cell_sizes.select(
        *cell_keys, F.ceil(F.col("count") / block_size).alias("blocks")
    )
    earlier_cells = F.slice("cells", 1, F.col("draw")).alias("earlier")
    candidates = lookup_join(
        assignments.select(*cell_keys, "id", "copies", "vector", earlier_cells),
        block_counts,
        cell_keys,
    )
    links = find_all_links(
        candidates, cell_keys, partial(_find_similar_pairs, calibration=calibration)
    )

    summary = summarize_links(digests.select("id", "digest"), distinct_vectors, links)
    is_kept = (F.col("id") == F.col("component_id")).alias("kept")
    return summary.select(
        F.col("id").alias(id_column), "n_links", "component_id", is_kept
    )


def all_finite(vector: Column) -> Column:
    """Check that the vector is non-null and every element is a finite number."""
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < math.inf), F.lit(False))


def _compute_vector_digests(
    vectors: DataFrame, key: Column, vector: Column, group: Column
) -> DataFrame:
    """Return one row per ``id``, with a 128-bit ``digest`` of its group and vector if valid."""
    is_valid = (
        all_finite(vector) & F.exists(vector, lambda x: x != 0) & group.isNotNull()
    )
    digest_halves = [
        F.xxhash64(F.lit(half), group, vector).alias(half) for half in ("high", "low")
    ]
    content = F.struct(
        F.struct(*digest_halves).alias("digest"),
        group.alias("group"),
        F.size(vector).alias("dimensions"),
        vector.alias("vector"),
    )
    df = vectors.select(
        key.cast("long").alias("id"), F.when(is_valid, content).alias("content")
    )
    canonical_content = F.min_by("content", "content.digest").alias("content")
    return (
        df.dropna(subset="id")
        .groupBy("id")
        .agg(canonical_content)
        .select("id", "content.*")
    )


def _with_cells(
    distinct_vectors: DataFrame, calibration: LshCalibration, block_size: int
) -> DataFrame:
    """Add each vector's LSH ``cells``, one per draw. A small group uses a single cell."""
    group_keys = ["group", "dimensions"]
    bits_by_log2_blocks = F.lit(
        [calibration.cell_bits(2**n) for n in range(_MAX_CELL_BITS)]
    )
    log2_blocks = F.ceil(F.log2(F.ceil(F.count("*") / block_size)))
    group_bits = distinct_vectors.groupBy(*group_keys).agg(
        bits_by_log2_blocks[log2_blocks].alias("bits")
    )
    with_bits = lookup_join(distinct_vectors.drop("digest"), group_bits, group_keys)

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["vector"]):
                rows = batch[row_slice].sort_by(
                    [("dimensions", "ascending"), ("bits", "ascending")]
                )
                runs = run_offsets(
                    rows["dimensions"].to_numpy(), rows["bits"].to_numpy()
                )
                for run in (rows[start:stop] for start, stop in zip(runs, runs[1:])):
                    cells = _hash_to_cells(
                        run["vector"], run["bits"][0].as_py(), calibration
                    )
                    yield run.append_column("cells", cells)

    schema = with_bits.withColumn("cells", F.lit(None).cast("array<long>")).schema
    return map_batches(with_bits, assign_cells, schema).drop("bits")


def _hash_to_cells(
    vectors: pa.Array, bits: int, calibration: LshCalibration
) -> pa.ListArray:
    matrix = _scale_vectors(vectors)
    n_draws = calibration.draws(bits)
    cells = np.empty((len(matrix), n_draws), np.int64)
    for draw in range(n_draws):
        signs = matrix @ calibration.lines(matrix.shape[1], bits, draw=1 + draw) > 0
        cells[:, draw] = draw << bits | signs @ (1 << np.arange(bits))
    return to_list_array(np.arange(len(matrix) + 1) * n_draws, cells.ravel())


def _scale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Cast vectors to doubles and scale each by a power of two so squaring cannot overflow."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _find_similar_pairs(
    tile: pa.Table, calibration: LshCalibration
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs that pass the exact cosine check and share no earlier draw's cell."""
    matrix = _scale_vectors(tile["vector"])
    earlier_cells = to_matrix(tile["earlier"])
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    directions = calibration.lines(matrix.shape[1], calibration.projections, draw=0)
    projected = (matrix @ directions).T / np.sqrt(squared_norms)
    is_cross_block = tile["across"][0].as_py()
    in_second_block = tile["second"].to_numpy()
    queries = np.flatnonzero(~in_second_block)
    candidates = np.flatnonzero(in_second_block) if is_cross_block else queries

    for i, j in find_colliding_pairs(
        projected[:, queries], projected[:, candidates], calibration
    ):
        left, right = np.stack([queries[i], candidates[j]])[:, is_cross_block | (i < j)]
        cosines = _compute_inner_products(matrix, left, right) / np.sqrt(
            squared_norms[left] * squared_norms[right]
        )
        left, right = np.stack([left, right])[:, cosines >= calibration.threshold]
        for cells in earlier_cells.T:
            left, right = np.stack([left, right])[:, cells[left] != cells[right]]
        yield left, right


def _compute_inner_products(
    matrix: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute inner products of row pairs with one matrix product over only the referenced rows."""
    left_mask, right_mask = (
        np.bincount(side, minlength=len(matrix)) > 0 for side in (left, right)
    )
    return (matrix[left_mask] @ matrix[right_mask].T)[
        left_mask.cumsum()[left] - 1, right_mask.cumsum()[right] - 1
    ]


def find_colliding_pairs(
    queries: np.ndarray, candidates: np.ndarray, calibration: LshCalibration
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the column indices of query and candidate pairs that collide in enough projections.

    Both matrices have one row per projection. In a sorted projection, a window is a range of ranks.
    Unsigned ranks wrap around below the window's start, so one subtraction and one comparison check
    both bounds.
    """
    rank_type = np.min_scalar_type(candidates.shape[1])
    order = np.argsort(candidates, axis=1)
    ranks = np.argsort(order, axis=1).astype(rank_type)
    starts, widths = np.empty((2, *queries.shape), rank_type)
    for i, values in enumerate(np.take_along_axis(candidates, order, axis=1)):
        starts[i] = np.searchsorted(
            values, queries[i] - calibration.half_window, "left"
        )
        ends = np.searchsorted(values, queries[i] + calibration.half_window, "right")
        widths[i] = ends - starts[i]

    min_collisions = calibration.required_collisions
    for offset in range(0, queries.shape[1], _QUERIES_PER_STEP):
        chunk = slice(offset, offset + _QUERIES_PER_STEP)
        collisions = np.zeros(
            (starts[:, chunk].shape[1], candidates.shape[1]), np.uint8
        )
        for projection_ranks, start, width in zip(
            ranks, starts[:, chunk, None], widths[:, chunk, None]
        ):
            collisions += (projection_ranks - start < width).view(np.uint8)
        query_indices, candidate_indices = np.nonzero(collisions >= min_collisions)
        yield offset + query_indices, candidate_indices
