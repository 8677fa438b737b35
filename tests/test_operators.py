"""Tests of the generic operators against brute force, using a session that salts even tiny groups."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.operators import graph, skew
from reelhouse.operators.communities import communities, refine_communities
from reelhouse.operators.crowds import join_deferring_hot_keys
from reelhouse.operators.ranking import (
    exact_quantiles,
    add_row_numbers,
    sort_parquet_table,
    top_n_per_group,
)
from reelhouse.operators.similarity import similar_groups
from reelhouse.operators.skew import (
    ROWS_PER_TASK_CONF,
    SALT,
    SHARDS,
    HotKeys,
    fan_out_join,
    salted_join,
)
from reelhouse.scratch import materialize
from reelhouse.session import create_literal_df
from reelhouse.sources.schemas import BIGINT, DOUBLE, record
from tests.support import assert_rows, get_physical_plan, collect_sorted_rows


@pytest.fixture(params=["spark", "strained_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def create_bigint_df(spark, rows, *columns):
    return materialize(
        create_literal_df(spark, rows, record(**dict.fromkeys(columns, BIGINT)))
    )


def make_skewed_rows():
    return (
        [(7, n) for n in range(200)]
        + [(None, 0)] * 50
        + [(n, n) for n in range(100, 400)]
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(strained_spark, how):
    df = create_bigint_df(strained_spark, make_skewed_rows(), "key", "value")
    lookup_df = create_bigint_df(
        strained_spark, [(7, 1), (7, 2), (100, 3), (None, 4), (5, 5)], "key", "other"
    )
    assert_rows(
        salted_join(df, lookup_df, "key", how),
        collect_sorted_rows(df.join(lookup_df, "key", how)),
    )


def test_salted_join_supports_map_and_variant_columns(strained_spark):
    df = create_bigint_df(strained_spark, make_skewed_rows(), "key", "value")
    nested_df = df.selectExpr(
        "*", "struct(map('n', value) AS tags) AS meta", "parse_json('1') AS raw"
    )
    joined_df = salted_join(
        nested_df, create_bigint_df(strained_spark, [(7,)], "key"), "key"
    )
    assert_rows(joined_df.selectExpr("meta.tags['n']"), [(n,) for n in range(200)])


def test_lookup_is_broadcast_only_below_row_threshold(strained_spark):
    df = create_bigint_df(strained_spark, make_skewed_rows(), "key", "value")
    for size, is_shuffled in ((40, False), (400, True)):
        lookup_df = strained_spark.range(size).toDF("key")
        joined_df = skew.lookup_join(df, lookup_df, "key")
        assert ("SortMergeJoin" in get_physical_plan(joined_df)) == is_shuffled
        assert_rows(joined_df, collect_sorted_rows(df.join(lookup_df, "key")))


def test_only_hot_keys_are_salted(strained_spark):
    df = create_bigint_df(strained_spark, make_skewed_rows(), "key", "value")
    shard_sizes_df = HotKeys.find(df, "key").spread(df).groupBy("key", SALT).count()
    assert (
        max(count for key, _, count in collect_sorted_rows(shard_sizes_df) if key == 7)
        <= 20
    )
    assert {
        salt
        for key, salt, _ in collect_sorted_rows(shard_sizes_df)
        if key not in (7, None)
    } == {0}


def test_duplicate_rows_are_salted_by_input_partition(strained_spark):
    duplicates_df = strained_spark.range(0, 4000, 1, 16).selectExpr("7L AS key")
    assert (
        HotKeys.find(duplicates_df, "key")
        .spread(duplicates_df)
        .select(SALT)
        .distinct()
        .count()
        > 8
    )


def test_salting_is_skipped_without_hot_keys(spark):
    assert (
        HotKeys.find(
            create_bigint_df(spark, make_skewed_rows(), "key", "value"), "key"
        ).table
        is None
    )


def test_hot_key_in_highly_compressed_file_is_salted(spark):
    df = materialize(spark.range(0, 2_000_000, 1, 8).selectExpr("7L AS key"))
    assert skew.estimate_input_tasks(df) < 0.1
    assert HotKeys.find(df, "key").spread(df).select(SALT).distinct().count() > 1


def test_salting_handles_many_hot_keys(strained_spark):
    df = strained_spark.range(0, 60_000, 1, 4).selectExpr("id % 3000 AS key", "id")
    hot_keys = HotKeys.find(df, "key")
    assert_rows(hot_keys.table.groupBy(SHARDS).count(), [(3, 3000)])
    assert hot_keys.join(df, strained_spark.range(3000).toDF("key")).count() == 60_000


def test_dimension_is_broadcast_only_when_small(strained_spark):
    fact_df = strained_spark.range(10)
    for size, is_broadcast in ((25, True), (200_000, False)):
        dimension_df = materialize(
            strained_spark.range(size).withColumn("name", F.xxhash64("id"))
        )
        plan = get_physical_plan(
            fact_df.join(skew.broadcast_if_small(dimension_df), "id")
        )
        assert ("BroadcastHashJoin" in plan) == is_broadcast


@pytest.mark.parametrize("join", [salted_join, fan_out_join])
def test_join_broadcasts_small_aggregate_instead_of_exploded_rows(spark, join):
    films_df = materialize(
        spark.range(50).withColumn("cast", F.array_repeat(F.lit(1), 30_000))
    )
    exploded_df = films_df.select("id", F.explode("cast"))
    lookup_df = spark.range(3_000_000).groupBy((F.col("id") % 50).alias("id")).count()
    assert "BuildLeft" in get_physical_plan(exploded_df.join(lookup_df, "id"))
    plan = get_physical_plan(join(exploded_df, lookup_df, "id"))
    assert "BuildRight" in plan and "BuildLeft" not in plan


def test_salted_join_lets_aqe_broadcast_small_lookup(spark):
    df = spark.range(3_000_000).selectExpr("id % 50 AS key")
    joined_df = salted_join(df, df.groupBy("key").count(), "key").agg(F.max("count"))
    assert_rows(joined_df, [(60_000,)])
    assert "BroadcastHashJoin" in get_physical_plan(joined_df)


def test_salted_join_rejects_full_outer_join(spark):
    df = create_bigint_df(spark, [(1,)], "key")
    with pytest.raises(ValueError, match="full"):
        salted_join(df, df, "key", "full")


def test_hot_key_size_estimate_is_within_tolerance(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF, "20000")
    df = session.range(0, 660_000, 1, 4).selectExpr(
        "IF(id % 3 = 0, -1, id % 200) AS key"
    )
    ((num_shards,),) = collect_sorted_rows(HotKeys.find(df, "key").table.select(SHARDS))
    assert 10 <= num_shards <= 13


def test_fan_out_join_matches_plain_join(session):
    sizes = {1: (40, 1), 2: (1, 40), 3: (7, 7), 4: (30, 0), 5: (1, 1), None: (9, 9)}
    left_df, right_df = (
        create_bigint_df(
            session,
            [(k, n // 2) for k in sizes for n in range(sizes[k][side])],
            "key",
            column,
        )
        for side, column in enumerate(("ours", "theirs"))
    )
    assert_rows(
        fan_out_join(left_df, right_df, "key"),
        collect_sorted_rows(left_df.join(right_df, "key")),
    )


@pytest.mark.parametrize(("left_rows", "right_rows"), [(3, 400), (400, 3), (60, 60)])
def test_fan_out_join_distributes_output_across_partitions(
    strained_spark, left_rows, right_rows
):
    left_df = create_bigint_df(
        strained_spark, [(1, n) for n in range(left_rows)], "key", "ours"
    )
    right_df = create_bigint_df(
        strained_spark, [(1, n) for n in range(right_rows)], "key", "theirs"
    )
    partition_ids_df = fan_out_join(left_df, right_df, "key").select(
        F.spark_partition_id().alias("task")
    )
    assert (
        max(Counter(collect_sorted_rows(partition_ids_df)).values())
        < left_rows * right_rows / 2
    )


def test_small_partitions_with_high_fan_out_are_not_coalesced(spark):
    df = materialize(spark.range(3000, numPartitions=1).withColumn("key", F.lit(1)))
    joined_df = fan_out_join(df, df.withColumnRenamed("id", "other"), "key")
    partition_sizes = dict(
        collect_sorted_rows(
            joined_df.select(F.spark_partition_id().alias("n")).groupBy("n").count()
        )
    )
    assert (
        2 * max(partition_sizes.values()) < sum(partition_sizes.values()) == 3000 * 3000
    )


def test_join_defers_only_hottest_keys_per_owner(strained_spark):
    left_df = create_bigint_df(
        strained_spark, [(1, 7), (2, 7), (3, 7), (2, 8), (3, 8)], "key", "owner"
    )
    sizes = {1: 40, 2: 6, 3: 1}
    right_df = create_bigint_df(
        strained_spark, [(k, n) for k in sizes for n in range(sizes[k])], "key", "n"
    )
    joined_df, deferred_df = join_deferring_hot_keys(
        left_df, right_df, "key", "owner", 1
    )
    assert_rows(deferred_df, [(1, 7), (2, 8)])
    assert_rows(
        joined_df.groupBy("key", "owner").count(), [(2, 7, 6), (3, 7, 1), (3, 8, 1)]
    )
    assert (
        join_deferring_hot_keys(left_df.filter("key = 3"), right_df, "key", "owner", 1)[
            1
        ]
        is None
    )


def test_sort_parquet_table_supports_mixed_sort_directions(session):
    df = create_bigint_df(session, make_skewed_rows(), "key", "value")
    materialized_df = materialize(
        df.withColumn("key", F.col("key").cast("decimal(38,9)"))
    )
    sorted_df = sort_parquet_table(materialized_df, {"key": True, "value": False})
    assert sorted_df.collect() == sorted(
        make_skewed_rows(), key=lambda row: (-(row[0] or 0), row[1])
    )


def test_sort_parquet_table_splits_constant_key_across_partitions(strained_spark):
    sorted_df = sort_parquet_table(
        create_bigint_df(strained_spark, [(7,)] * 4000, "key"), {"key": False}
    )
    assert (
        max(
            Counter(
                collect_sorted_rows(sorted_df.select(F.spark_partition_id()))
            ).values()
        )
        < 2000
    )


def test_row_numbers_are_consecutive_across_partitions(session):
    rng = random.Random(2)
    rows = [
        (rng.choice([1, 1, 1, 2, 3]), rng.choice([None, 5, 9]), n) for n in range(400)
    ]
    order_by = [F.desc_nulls_last("score"), "id"]
    numbered_df = add_row_numbers(
        create_bigint_df(session, rows, "team", "score", "id"),
        ["team"],
        order_by,
        "place",
    )
    row_counts, expected = Counter(), []
    for row in sorted(rows, key=lambda row: (-(row[1] or 0), row[2])):
        row_counts[row[0]] += 1
        expected.append((*row, row_counts[row[0]]))
    assert_rows(numbered_df, expected)


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_n_per_group_handles_small_and_large_limits(strained_spark, limit):
    df = strained_spark.range(0, 4000, 1, 4).selectExpr("id % 2 AS team", "id")
    top_df = top_n_per_group(df, ["team"], ["id"], limit, "place")
    assert_rows(top_df, [(n % 2, n, n // 2 + 1) for n in range(2 * limit)])


def test_top_n_per_group_applies_small_limit_before_shuffle(spark):
    df = spark.range(0, 4000, 1, 4).selectExpr("id % 2 AS team", "id")
    assert "1000, Partial" in get_physical_plan(
        top_n_per_group(df, ["team"], ["id"], 1000, "place")
    )


def test_exact_quantiles_match_numpy(session):
    rng = random.Random(3)
    values_by_team = {
        1: [rng.choice([0.5, 0.5, rng.random()]) for _ in range(301)],
        2: [4.0],
    }
    values_by_team[3] = [-1.0, 2.0]
    rows = [
        (team, value)
        for team, values in values_by_team.items()
        for value in [*values, None]
    ]
    df = create_literal_df(session, rows, record(team=BIGINT, value=DOUBLE))
    probabilities = {
        "lowest": 0.0,
        "low": 0.1,
        "middle": 0.5,
        "high": 0.75,
        "highest": 1.0,
    }
    assert_rows(
        exact_quantiles(df, ["team"], "value", probabilities),
        [
            (team, *np.quantile(v, list(probabilities.values())).tolist())
            for team, v in values_by_team.items()
        ],
    )


def make_edge_case_memberships(chain: int) -> list[tuple[int, int]]:
    """Build memberships with a hub, a ``chain``-hop path, small components, a singleton and extreme IDs."""
    rng = random.Random(4)
    pairs = {(group, 0) for group in range(30)}
    pairs |= {(rng.randrange(40), rng.randrange(1, 50)) for _ in range(70)}
    path = [0, *rng.sample(range(1000, 9000), chain)]
    pairs |= {(10_000 + n, member) for n in range(chain) for member in path[n : n + 2]}
    pairs |= {(-1, -(2**63)), (-1, 2**63 - 1), (-2, 2**63 - 1), (-3, 500)}
    return sorted(pairs)


def search(pairs, source):
    """Run BFS from ``source``, returning each reachable member's distance and lowest connecting group ID."""
    visited, frontier, distance = {source: (0, None)}, {source}, 0
    while frontier:
        distance += 1
        groups = {group for group, member in pairs if member in frontier}
        reached = sorted((g, m) for g, m in pairs if g in groups and m not in visited)
        frontier = {member for _, member in reached}
        for group, member in reached:
            visited.setdefault(member, (distance, group))
    return visited


def test_connected_components_handle_long_paths(session):
    pairs = make_edge_case_memberships(chain=300)
    components_df = graph.connected_components(
        create_bigint_df(session, pairs, "group", "member")
    )
    actual = collect_sorted_rows(
        components_df.groupBy("component")
        .agg(F.collect_list("member"))
        .drop("component")
    )
    expected = []
    unvisited = {member for _, member in pairs}
    while unvisited:
        expected.append(sorted(search(pairs, min(unvisited))))
        unvisited -= set(expected[-1])
    assert sorted(sorted(members) for (members,) in actual) == expected


@pytest.mark.parametrize(("few_ids", "chain"), [(500, 40), (3, 9)])
def test_distances_match_breadth_first_search(session, monkeypatch, few_ids, chain):
    monkeypatch.setattr(graph, "_FEW_IDS", few_ids)
    pairs = make_edge_case_memberships(chain)
    memberships_df = create_bigint_df(session, pairs, "group", "member")
    distances_df = graph.distances(
        memberships_df, create_bigint_df(session, [(0,)], "member")
    )
    assert_rows(
        distances_df, [(member, *route) for member, route in search(pairs, 0).items()]
    )


def test_influence_matches_reference_pagerank(session):
    pairs = make_edge_case_memberships(chain=3)
    degrees = Counter(m for _, m in pairs)
    group_sizes = Counter(g for g, _ in pairs)
    scores = dict.fromkeys(degrees, 1 / len(degrees))
    for _ in range(7):
        group_scores, contributions = defaultdict(float), defaultdict(float)
        for group, member in pairs:
            group_scores[group] += scores[member] / degrees[member]
        for group, member in pairs:
            contributions[member] += group_scores[group] / group_sizes[group]
        scores = {
            member: 0.15 / len(degrees) + 0.85 * contributions[member]
            for member in degrees
        }
    actual_df = graph.influence(
        create_bigint_df(session, pairs, "group", "member"), iterations=7
    )
    assert_rows(
        actual_df, [(member, degrees[member], scores[member]) for member in degrees]
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5)])
def test_similarity_join_matches_brute_force_jaccard(session, threshold):
    rng = random.Random(5)
    members_by_group = {
        n: {0, *rng.sample(range(1, 14), rng.randint(1, 11))} for n in range(60)
    }
    members_by_group |= {100 + n: members_by_group[n % 2] for n in range(24)}
    pairs = [
        (group, member)
        for group, members in members_by_group.items()
        for member in members
    ]
    expected = [
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(members_by_group.items(), 2)
        if min(len(x), len(y)) >= 3 and Fraction(len(x & y), len(x | y)) >= threshold
    ]
    assert_rows(
        similar_groups(
            create_bigint_df(session, pairs, "group", "member"), threshold, 3
        ),
        expected,
    )


def test_shared_hub_does_not_merge_communities(session):
    hub, *others = random.Random(6).sample(range(-(10**12), 10**12), 25)
    cliques = [others[start::4] for start in range(4)]
    groups = [pair for clique in cliques for pair in combinations(clique, 2)] * 3
    groups += [(hub, member) for member in others]
    pairs = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    labels = dict(
        collect_sorted_rows(
            communities(create_bigint_df(session, pairs, "group", "member"))
        )
    )
    assert all(len({labels[member] for member in clique}) == 1 for clique in cliques)
    assert len({labels[clique[0]] for clique in cliques}) == len(cliques)


def test_modularity_counts_all_pairs_in_large_groups_and_increases_each_step(spark):
    rng = random.Random(7)
    ids = rng.sample(range(10**6), 36)
    expected_communities = [ids[start::3] for start in range(3)]
    groups = [
        (community * 2)[start : start + 8]
        for community in expected_communities
        for start in (0, 2, 5, 7, 9)
    ]
    groups += [rng.sample(ids, 8), ids]

    def compute_modularity(labels):
        edges = [
            (a, b, 1 / (len(group) - 1))
            for group in groups
            for a, b in combinations(group, 2)
        ]
        volumes = Counter(labels[member] for group in groups for member in group)
        internal_weight = sum(
            2 * weight for a, b, weight in edges if labels[a] == labels[b]
        )
        return internal_weight / volumes.total() - sum(
            (v / volumes.total()) ** 2 for v in volumes.values()
        )

    pairs = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    steps = list(refine_communities(create_bigint_df(spark, pairs, "group", "member")))
    labels_by_step = [
        dict(collect_sorted_rows(step.seats.select("member", "community")))
        for step in steps
    ]
    scores = [step.modularity for step in steps]
    assert scores == pytest.approx(
        list(map(compute_modularity, labels_by_step))
    ) and scores == sorted(set(scores))
    final_label_sets = [
        {labels_by_step[-1][member] for member in community}
        for community in expected_communities
    ]
    assert [len(labels) for labels in final_label_sets] == [1, 1, 1] and len(
        set.union(*final_label_sets)
    ) == 3
