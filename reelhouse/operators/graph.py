"""Algorithms on the bipartite graph of members and groups, such as actors and films.

``memberships`` always holds distinct, non-null pairs of ``group`` and ``member`` ids and should be
materialized, as it is read many times. Members are connected through their groups and never
expanded into pairs, so the cost of a group is linear in its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from reelhouse.operators.skew import HotKeys, salted_join
from reelhouse.scratch import materialize, materialize_counted, releases_scratch
from reelhouse.session import create_literal_df
from reelhouse.sources.tables import union_all

_ITERATIONS_PER_CHECKPOINT = 5
_LEVELS_PER_TABLE = 16

# Up to this many ids are looked up with an IN filter, which lets Parquet skip most of a table.
_FEW_IDS = 500


@releases_scratch
def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` with its connected ``component``.

    Every pass assigns random node priorities, merges each node into the highest-priority node
    within two hops, and continues on the contracted graph. The graph shrinks by a constant factor
    each time, so even a long chain takes only a logarithmic number of passes. The hash of a 64-bit
    number is a permutation, so it serves as both the priority and the new id.
    """
    nodes = memberships.select("group", F.xxhash64("member").alias("a"))
    group_roots = nodes.groupBy("group").agg(F.min("a").alias("b"))
    edges, edge_count = materialize_counted(
        salted_join(nodes, group_roots, "group").drop("group")
    )
    initial_edge_count = edge_count
    merge_maps = [
        materialize(edges.groupBy("a").agg(F.min("b")).toDF("node", "merged"))
    ]
    while True:
        edges, edge_count = materialize_counted(
            _contract_edges(edges, edge_count, merge_maps[-1])
        )
        if not edge_count:
            break
        merge_maps.append(materialize(_merge_targets(edges, edge_count)))

    # Propagate labels backwards. A node with no later merge was already a complete component.
    labels = None
    for step, merge_map in reversed(list(enumerate(merge_maps))):
        root_label = F.struct(F.lit(step).alias("step"), "merged")
        if labels is None:
            labels = merge_map.select("node", root_label.alias("component"))
            continue
        with_next_id = merge_map.withColumn("later", F.xxhash64("merged"))
        next_labels = labels.withColumnRenamed("node", "later")
        joined = salted_join(
            with_next_id, next_labels, "later", "left", at_most=initial_edge_count
        )
        labels = joined.select(
            "node", F.coalesce("component", root_label).alias("component")
        )
    members = (
        memberships.select("member").distinct().withColumn("node", F.xxhash64("member"))
    )
    return members.join(labels, "node").drop("node")


def _merge_targets(links: DataFrame, count: int) -> DataFrame:
    """Map each node to the min id within a hop of its min neighbour, collapsing a star in one pass."""
    directed_edges = links.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    min_neighbours = directed_edges.groupBy("node").agg(
        F.min("neighbour").alias("neighbour")
    )
    targets = min_neighbours.select("node", F.least("node", "neighbour")).toDF(
        "neighbour", "merged"
    )
    return (
        HotKeys.find(directed_edges, "neighbour", at_most=count)
        .join(min_neighbours, targets)
        .drop("neighbour")
    )


def _contract_edges(links: DataFrame, count: int, merge_map: DataFrame) -> DataFrame:
    """Return the distinct edges between merged nodes, with rehashed ids and no self-loops."""
    merged = links
    for endpoint in ("a", "b"):
        new_ids = merge_map.select("node", F.xxhash64("merged")).toDF(
            endpoint, f"new_{endpoint}"
        )
        merged = HotKeys.find(links, endpoint, at_most=count).join(merged, new_ids)
    edges = merged.filter("new_a != new_b")
    return edges.selectExpr(
        "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
    ).distinct()


@releases_scratch
def distances(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Compute each reachable member's shortest ``distance`` from any of the ``origins``.

    ``via`` is the smallest group id shared with a member one step closer. The search is
    breadth-first with no depth limit. A level's neighbours lie in the previous, same or next level,
    so only the last two levels are needed to exclude visited members.
    """
    adjacency = _AdjacencyIndex(memberships)
    start = _materialize_frontier(
        origins.select("member", F.lit(None).cast("bigint").alias("via"))
    )
    previous_level = start
    level = start
    distance = 0
    results = []
    while True:
        results.append(
            level.rows.selectExpr("member", f"{distance}L AS distance", "via")
        )
        previous_level, level, distance = (
            level,
            adjacency.next_level(previous_level, level),
            distance + 1,
        )
        if level.few == []:
            return union_all(results)
        compaction_counter = distance
        while compaction_counter % _LEVELS_PER_TABLE == 0:
            results[-_LEVELS_PER_TABLE:] = [
                materialize(union_all(results[-_LEVELS_PER_TABLE:]))
            ]
            compaction_counter //= _LEVELS_PER_TABLE


class _Frontier(NamedTuple):
    """The members at one BFS level. ``few`` holds their ids, or None if too many to collect."""

    rows: DataFrame
    few: list[int] | None


class _AdjacencyIndex:
    """Copies of the memberships sorted by member and by group, so small lookups skip most data."""

    def __init__(self, memberships: DataFrame) -> None:
        self._by_member, row_count = materialize_counted(
            memberships.orderBy("member", "group")
        )
        self._by_group = materialize(memberships.orderBy("group", "member"))
        self._hot_members = HotKeys.find(memberships, "member", at_most=row_count)
        self._hot_groups = HotKeys.find(memberships, "group", at_most=row_count)

    def next_level(self, previous_level: _Frontier, level: _Frontier) -> _Frontier:
        """Return the next frontier. A small one takes two filtered scans, with no join or write."""
        groups = None
        if level.few is not None:
            groups = _collect_if_small(
                self._by_member.filter(_id_in_filter("member", level.few)).select(
                    "group"
                )
            )
        if groups is None:
            level_groups = self._hot_members.join(
                self._by_member, level.rows.drop("via"), "left_semi"
            )
            level_groups = level_groups.select("group").distinct()
            neighbours = self._hot_groups.join(
                self._by_group, level_groups, "left_semi"
            )
        else:
            neighbours = self._by_group.filter(
                _id_in_filter("group", [row.group for row in groups])
            )
        unvisited = neighbours.groupBy("member").agg(F.min("group").alias("via"))
        for visited in (previous_level, level):
            if visited.few is None:
                unvisited = unvisited.join(visited.rows, "member", "left_anti")
            else:
                unvisited = unvisited.filter(~_id_in_filter("member", visited.few))
        if groups is None or (collected := _collect_if_small(unvisited)) is None:
            return _materialize_frontier(unvisited)
        rows = create_literal_df(
            unvisited.sparkSession, collected, unvisited.schema
        ).coalesce(1)
        return _Frontier(rows, [row.member for row in collected])


def _materialize_frontier(rows: DataFrame) -> _Frontier:
    materialized, count = materialize_counted(rows)
    return _Frontier(
        materialized,
        [row.member for row in materialized.collect()] if count <= _FEW_IDS else None,
    )


def _collect_if_small(rows: DataFrame) -> list[Row] | None:
    first_rows = rows.take(_FEW_IDS + 1)
    return first_rows if len(first_rows) <= _FEW_IDS else None


def _id_in_filter(column: str, ids: Sequence[int]) -> Column:
    return F.expr(
        f"`{column}` IN ({', '.join(f'{value}L' for value in ids)})" if ids else "false"
    )


@releases_scratch
def influence(
    memberships: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute each member's PageRank for a member-group-member walk, and its number of ``groups``.

    The scores keep a mean of 1 while iterating and are divided by the member count at the end.
    """
    hot_members = HotKeys.find(memberships, "member")
    hot_groups = HotKeys.find(memberships, "group")
    degrees = memberships.groupBy("member").agg(F.count("*").alias("groups"))
    scores = degrees.withColumn("score", F.lit(1.0))
    for iteration in range(1, iterations + 1):
        contribs = scores.select(
            "member", (F.col("score") / F.col("groups")).alias("share")
        )
        outgoing = hot_members.join(memberships, contribs.hint("shuffle_hash"))
        group_contribs = outgoing.groupBy("group").agg(F.avg("share").alias("share"))
        incoming = hot_groups.join(
            memberships, group_contribs.hint("shuffle_hash")
        ).groupBy("member")
        score = (1 - damping) + damping * F.sum("share")
        scores = incoming.agg(F.count("*").alias("groups"), score.alias("score"))
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = materialize(scores)
    member_count = scores.agg(F.count("*").alias("members")).scalar()
    return scores.withColumn("score", F.col("score") / member_count)
