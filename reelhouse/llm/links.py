"""Shared helpers for near-duplicate search: bounded comparison tiles and link clustering.

Individual links are never materialized. Each tile emits only per-row link counts and a spanning
forest, so the output for a cluster of near-duplicates is linear in its size.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.graph import connected_components
from reelhouse.operators.skew import lookup_join
from reelhouse.scratch import materialize

# Yields each link in a tile exactly once, as pairs of equal-length arrays of row indices.
TileSearch = Callable[[pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def find_all_links(
    rows: DataFrame, group: Sequence[str], search: TileSearch
) -> DataFrame:
    """Run ``search`` so that every pair of rows in a group is compared in exactly one tile.

    Each row needs an ``id`` that is unique within its group, the number of ``copies`` it
    represents, and the number of ``blocks`` in its group. A tile compares one block with itself or
    two blocks with each other; ``across`` indicates which, and ``second`` flags the second block.
    The materialized result has each linked ``id`` with its spanning tree's ``root`` and its number
    of ``links`` under that root.
    """
    blocked_df = rows.withColumns(
        {"block": _hash_bucket("blocks"), "leading": F.col("blocks")}
    )
    return _search_tiles(blocked_df, group, search)


def find_connecting_links(
    rows: DataFrame, group: Sequence[str], search: TileSearch
) -> DataFrame:
    """Find only enough links to give the same connected components as :func:`find_all_links`.

    The first pass compares every block with only the first block of its group, which connects
    nearly all of a large near-duplicate cluster. The second pass compares only the rows outside the
    group's largest component with all other rows, since links within that component are redundant.
    Such a cluster therefore takes linear time. ``rows`` should be materialized.
    """
    first_pass_df = rows.withColumns(
        {"block": _hash_bucket("blocks"), "leading": F.lit(1)}
    )
    links_df = _search_tiles(first_pass_df, group, search)
    multi_block_df = rows.filter("blocks > 1")
    if multi_block_df.isEmpty():
        return links_df
    labeled_df = lookup_join(
        multi_block_df, _find_connected_components(links_df), "id", "left"
    ).withColumn("smallest", F.coalesce("smallest", "id"))
    component_sizes_df = labeled_df.groupBy(*group, "smallest").count()
    largest_components_df = component_sizes_df.groupBy(*group).agg(
        F.max_by("smallest", F.struct("count", "smallest")).alias("core"),
        (1 - F.max("count") / F.sum("count")).alias("outside"),
    )
    unresolved_df = lookup_join(
        labeled_df, largest_components_df.filter("outside > 0"), group
    )
    split_df = unresolved_df.withColumn(
        "leading", F.ceil(F.col("outside") * F.col("blocks"))
    )
    core_block = F.col("leading") + _hash_bucket("blocks")
    block = F.when(F.col("smallest") == F.col("core"), core_block).otherwise(
        _hash_bucket("leading")
    )
    second_pass_df = split_df.withColumns(
        {"block": block, "blocks": F.col("leading") + F.col("blocks")}
    )
    combined_df = links_df.unionByName(_search_tiles(second_pass_df, group, search))
    return materialize(
        combined_df.groupBy("id", "root").agg(F.sum("links").alias("links"))
    )


def summarize_links(
    members_df: DataFrame, digests_df: DataFrame, links_df: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``component_id``, the smallest id in the component, to ``members_df``.

    ``members_df`` is materialized and has an ``id`` and a ``digest`` shared by exact duplicates,
    which is null for rows that cannot be linked. ``digests_df`` has each ``digest`` with its
    smallest ``id`` and its number of ``copies``.
    """
    linked_df = (
        links_df.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(_find_connected_components(links_df), "id")
    )
    summary_df = digests_df.join(linked_df, "id", "left").select(
        "digest",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("smallest", "id").alias("component_id"),
    )
    joined_df = lookup_join(
        members_df, summary_df.filter("n_links > 0"), "digest", "left"
    ).drop("digest")
    defaults = {"n_links": F.lit(0), "component_id": F.col("id")}
    return joined_df.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def _hash_bucket(num_buckets_column: str) -> Column:
    return F.pmod(F.xxhash64("id"), num_buckets_column)


def _search_tiles(
    blocked_df: DataFrame, group: Sequence[str], search: TileSearch
) -> DataFrame:
    """Compare each of a group's ``leading`` blocks with all of its ``blocks``."""
    num_pairs = F.expr("if(block < `leading`, blocks, `leading`)")
    paired_df = blocked_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_pairs - 1))
    )
    tiles_df = paired_df.withColumns(
        {
            "tile": F.least("block", "other") * F.col("blocks")
            + F.greatest("block", "other"),
            "across": F.col("block") != F.col("other"),
            "second": F.col("block") > F.col("other"),
        }
    ).drop("block", "other", "blocks", "leading")

    def process_tile(tile: pa.Table) -> pa.Table:
        return _summarize_tile_links(tile, search(tile))

    # An explicit partition count stops AQE from coalescing tiles, which are small but CPU-heavy.
    num_partitions = int(
        blocked_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    grouped_tiles = tiles_df.repartition(num_partitions, *group, "tile").groupBy(
        *group, "tile"
    )
    link_counts_df = grouped_tiles.applyInArrow(
        process_tile, "id long, root long, links long"
    )
    return materialize(
        link_counts_df.groupBy("id", "root").agg(F.sum("links").alias("links"))
    )


def _find_connected_components(links_df: DataFrame) -> DataFrame:
    """Return each linked ``id`` with the ``smallest`` id in its connected component."""
    components_df = connected_components(
        links_df.selectExpr("root AS group", "id AS member")
    )
    min_ids_df = components_df.groupBy("component").agg(
        F.min("member").alias("smallest")
    )
    return lookup_join(components_df, min_ids_df, "component").selectExpr(
        "member AS id", "smallest"
    )


def _summarize_tile_links(
    tile: pa.Table, link_batches: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(ids), np.int64)
    id_order = np.argsort(ids)
    ranks = np.argsort(id_order)
    roots = np.arange(len(ids))
    for left, right in link_batches:
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = _merge_components(roots, ranks[left], ranks[right])
    summary = pa.table(
        {"id": ids, "root": ids[id_order[roots[ranks]]], "links": link_counts}
    )
    return summary.filter(link_counts > 0)


def _merge_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge new links into ``roots`` (union-find); return each node's smallest connected node."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
