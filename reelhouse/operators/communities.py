"""Modularity-based community detection over members who share groups.

A group of ``k`` members adds an edge of weight ``1 / (k - 1)`` between each pair, so a member's
weighted degree is its number of groups. Only small groups are expanded into pairs. For a large
group, the edge weight to a community is derived from that community's member count in the group,
which keeps the cost linear in the group size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from itertools import cycle
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ranking import add_row_numbers, top_n_per_group
from reelhouse.operators.skew import HotKeys, lookup_join, salted_join
from reelhouse.scratch import materialize, materialize_counted, releases_scratch

# Maximum candidate communities evaluated per mover. Each step breaks ties with a new seed.
_MAX_CANDIDATE_COMMUNITIES = 4

# Groups up to this size are collected into one row, so their edges can be built without a join.
_SMALL_GROUP = 16

_ROUNDING_TOLERANCE = 1e-12

# Identifies a candidate move: the mover (a member or a whole community), its current community,
# the target community (possibly the same one) and the target's volume (its membership count).
_MOVE_KEY = ["mover", "community", "target", "volume"]


class CommunityPartition(NamedTuple):
    """Community assignments and their modularity. ``seats`` has one row per group and member."""

    seats: DataFrame
    modularity: float


@releases_scratch
def communities(memberships: DataFrame, tolerance: float = 0.001) -> DataFrame:
    """Assign each ``member`` who shares a ``group`` a ``community``, labelled by a member id."""
    (final,) = deque(refine_communities(memberships, tolerance), maxlen=1)
    return final.seats.select("member", "community").distinct()


def refine_communities(
    memberships: DataFrame, tolerance: float = 0.001
) -> Iterator[CommunityPartition]:
    """Yield partitions of increasing modularity, starting from singleton communities.

    Steps alternate between moving whole communities and single members to their best target. A step
    is kept only if modularity rises, and the search ends when neither kind of step gains more than
    ``tolerance``. ``memberships`` should be materialized and must hold distinct, non-null pairs.
    """
    group_sizes = memberships.groupBy("group").count().filter("count > 1")
    weighted = salted_join(memberships, group_sizes, "group").selectExpr(
        "group",
        "member",
        "1 / (count - 1) AS weight",
        f"count > {_SMALL_GROUP} AS crowded",
        "member AS community",
    )
    assignments, total_weight = materialize_counted(weighted)
    large_group_row_count = assignments.filter("crowded").count()
    current = CommunityPartition(assignments, _modularity(assignments, total_weight))
    stalled_steps = 0
    yield current
    for seed, mover_col in enumerate(cycle(("community", "member"))):
        if stalled_steps == 2:
            return
        assignments = current.seats.withColumn("mover", F.col(mover_col))
        proposals = _propose_moves(
            _candidate_moves(assignments, large_group_row_count, seed),
            total_weight,
            seed,
        )
        improved = _apply_improving_moves(
            assignments, proposals, total_weight, current.modularity
        )
        gain = improved.modularity - current.modularity if improved else 0
        stalled_steps = 0 if gain > tolerance else stalled_steps + 1
        if improved:
            yield (current := improved)


def _modularity(assignments: DataFrame, total_weight: int) -> float:
    """Return the fraction of edge weight within communities minus that expected by chance."""
    internal_weight = F.sum("weight") * (F.count("*") - 1)
    by_group = assignments.groupBy("group", "community").agg(
        internal_weight.alias("within"), F.count("*").alias("n")
    )
    contribution = F.sum("within") / total_weight - F.pow(F.sum("n") / total_weight, 2)
    by_community = by_group.groupBy("community").agg(contribution.alias("excess"))
    return by_community.agg(F.sum("excess")).first()[0] or 0.0


def _candidate_moves(
    assignments: DataFrame, large_group_row_count: int, seed: int
) -> DataFrame:
    """Return each mover's total edge weight (``tie``) to its current and candidate communities.

    The row for the current community also carries the mover's ``size``.
    """
    volumes = assignments.groupBy("community").agg(F.count("*").alias("volume"))
    with_volume = lookup_join(assignments, volumes, "community")
    small_group_edges = _small_group_edges(with_volume.filter("NOT crowded"), seed)
    if not large_group_row_count:
        return _select_top_communities(small_group_edges, seed)

    hot_groups, hot_movers = (
        HotKeys.find(assignments.filter("crowded"), key, at_most=large_group_row_count)
        for key in ("group", "mover")
    )
    large_groups = materialize(with_volume.filter("crowded")).withColumn(
        "target", F.col("community")
    )
    target_counts = materialize(
        large_groups.groupBy("group", "target", "volume").agg(F.expr("count(*) theirs"))
    )
    mover_totals = large_groups.groupBy("group", "mover", "community").agg(
        F.count("*").alias("ours"), F.sum("weight").alias("pull")
    )
    order_by = [F.desc("theirs"), "volume", F.xxhash64("target", F.lit(seed))]
    top_targets = top_n_per_group(
        target_counts, ["group"], order_by, _MAX_CANDIDATE_COMMUNITIES + 1, "place"
    )
    mover_targets = hot_groups.join(mover_totals, top_targets).filter(
        "target != community"
    )
    move_rows = mover_targets.selectExpr(
        *_MOVE_KEY, "0D AS tie", "0 AS size", "pull * theirs AS offer"
    )
    stay_rows = large_groups.selectExpr(
        *_MOVE_KEY, "0D AS tie", "1 AS size", "0D AS offer"
    )
    candidates = materialize(
        _select_top_communities(
            small_group_edges.unionByName(move_rows).unionByName(stay_rows), seed
        )
    )

    # Add the large groups' edge weights for every candidate, including the current community.
    group_candidates = hot_movers.join(
        mover_totals, candidates.selectExpr("mover", "target AS choice")
    )
    matched = hot_groups.join(
        group_candidates, target_counts, where=F.col("choice") == F.col("target")
    )
    large_group_edges = matched.selectExpr(
        *_MOVE_KEY,
        "pull * (theirs - if(target = community, ours, 0)) AS tie",
        "0 AS size",
    )
    return _sum_by_move(candidates.unionByName(large_group_edges), "tie", "size")


def _small_group_edges(assignments: DataFrame, seed: int) -> DataFrame:
    """Expand groups into member pairs with an edge weight (``tie``); self-pairs count as ``size``.

    Edges to a group's top-ranked communities also add to the candidate score (``offer``).
    """
    member_struct = F.struct("mover", "community", "volume")
    groups = assignments.groupBy("group", "weight").agg(
        F.collect_list(member_struct).alias("seats")
    )

    def community_sort_key(member: Column) -> Column:
        same_community = F.filter(
            "seats", lambda other: other.community == member.community
        )
        tiebreaker = F.xxhash64(member.community, F.lit(seed))
        return F.struct(
            -F.size(same_community),
            member.volume,
            tiebreaker,
            member.community.alias("target"),
        )

    ranked_communities = F.sort_array(
        F.array_distinct(F.transform("seats", community_sort_key))
    )
    pruned_targets = F.slice(
        ranked_communities.target, _MAX_CANDIDATE_COMMUNITIES + 2, _SMALL_GROUP
    )
    pairs = (
        groups.withColumn(
            "weakest",
            F.when(F.size("seats") > _MAX_CANDIDATE_COMMUNITIES + 1, pruned_targets),
        )
        .selectExpr("*", "posexplode(seats) AS (our_seat, ours)")
        .selectExpr("*", "posexplode(seats) AS (their_seat, theirs)")
    )
    return pairs.selectExpr(
        "ours.mover",
        "ours.community",
        "theirs.community AS target",
        "theirs.volume",
        "if(ours.mover = theirs.mover, 0D, weight) AS tie",
        "int(our_seat = their_seat) AS size",
        "if(array_contains(weakest, theirs.community), 0D, weight) AS offer",
    )


def _select_top_communities(edges: DataFrame, seed: int) -> DataFrame:
    """Aggregate edges by move and keep each mover's current community and top-scoring targets."""
    is_current = F.col("target") == F.col("community")
    candidates = _sum_by_move(edges, "tie", "size", "offer").filter(
        is_current | (F.col("offer") > 0)
    )
    # Precompute the sort keys as columns so they are evaluated once per row, not per comparison.
    with_sort_keys = candidates.withColumns(
        {
            "stays": is_current,
            "offer": F.round("offer", 9),
            "lot": _symmetric_tiebreaker(seed),
        }
    )
    order_by = [F.desc("stays"), F.desc("offer"), "volume", "lot"]
    top_candidates = top_n_per_group(
        with_sort_keys, ["mover"], order_by, _MAX_CANDIDATE_COMMUNITIES + 1, "place"
    )
    return top_candidates.select(*_MOVE_KEY, "tie", "size")


def _sum_by_move(edges: DataFrame, *value_cols: str) -> DataFrame:
    return edges.groupBy(*_MOVE_KEY).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def _symmetric_tiebreaker(seed: int) -> Column:
    """Hash a community pair regardless of direction, so tied communities choose each other."""
    endpoints = ("community", "target")
    return F.xxhash64(F.least(*endpoints), F.greatest(*endpoints), F.lit(seed))


def _propose_moves(candidates: DataFrame, total_weight: int, seed: int) -> DataFrame:
    """Return the best ``target`` and its ``gain`` for each ``mover`` that can raise modularity."""
    is_current = F.col("target") == F.col("community")
    alternative = F.when(
        ~is_current,
        F.struct("tie", "volume", _symmetric_tiebreaker(seed).alias("lot"), "target"),
    )
    by_mover = candidates.groupBy("mover", "community").agg(
        F.max(F.when(is_current, F.struct("tie", "volume", "size"))).alias("home"),
        F.collect_list(alternative).alias("away"),
    )
    current = F.col("home")

    def score_move(candidate: Column) -> Column:
        expected = (
            current.size
            / total_weight
            * (candidate.volume - current.volume + current.size)
        )
        gain = F.round(candidate.tie - current.tie - expected, 9).alias("gain")
        return F.struct(
            gain, candidate.lot.alias("lot"), candidate.target.alias("target")
        )

    best_moves = by_mover.withColumn(
        "best", F.array_max(F.transform("away", score_move))
    )
    return best_moves.select("mover", "community", "best.target", "best.gain").filter(
        "gain > 0"
    )


def _apply_improving_moves(
    assignments: DataFrame,
    proposals: DataFrame,
    total_weight: int,
    baseline_modularity: float,
) -> CommunityPartition | None:
    """Apply the proposals, retrying with the top half until modularity rises or none are left."""
    proposals, num_proposals = materialize_counted(proposals)
    while num_proposals:
        # Allow only one direction per community pair, or members would just swap communities.
        community_pair = F.struct(
            F.least("community", "target"), F.greatest("community", "target")
        )
        with_pair = proposals.withColumn("border", community_pair)
        best_direction = F.max_by("target", F.struct("gain", "target")).alias("way")
        directions = with_pair.groupBy("border").agg(best_direction)
        moves = salted_join(with_pair, directions, "border", at_most=num_proposals)
        accepted_moves = moves.filter("target = way").select("mover", "target")
        reassigned = lookup_join(
            assignments, accepted_moves, "mover", "left"
        ).selectExpr(
            "group",
            "member",
            "weight",
            "crowded",
            "coalesce(target, community) AS community",
        )
        reassigned = materialize(reassigned)
        if (
            modularity := _modularity(reassigned, total_weight)
        ) > baseline_modularity + _ROUNDING_TOLERANCE:
            return CommunityPartition(reassigned, modularity)
        num_proposals //= 2
        ranked = add_row_numbers(proposals, [], [F.desc("gain"), "mover"], "place")
        proposals = materialize(
            ranked.filter(F.col("place") <= num_proposals).drop("place")
        )
    return None
