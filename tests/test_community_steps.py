"""Tests for community detection iterations: consistency across group sizes and shuffle cost."""

from __future__ import annotations

import random
from itertools import islice

import pytest

from reelhouse.operators import communities
from reelhouse.scratch import materialize
from reelhouse.session import create_literal_df
from reelhouse.sources.schemas import BIGINT, record
from tests.shuffles import record_shuffled_rows
from tests.support import collect_sorted_rows


def create_memberships_df(spark, groups):
    pairs = [
        (group, member) for group, members in enumerate(groups) for member in members
    ]
    return materialize(
        create_literal_df(spark, pairs, record(group=BIGINT, member=BIGINT))
    )


def test_steps_are_independent_of_small_group_threshold(
    spark, strained_spark, monkeypatch
):
    rng = random.Random(3)
    groups = [
        rng.sample(range(70), size) for size in [1, 2, 2, 3, 4, 6, 7, 9] * 6 + [14, 30]
    ]

    def collect_first_steps(session, threshold):
        monkeypatch.setattr(communities, "_SMALL_GROUP", threshold)
        steps = islice(
            communities.refine_communities(create_memberships_df(session, groups)), 4
        )
        return [
            collect_sorted_rows(step.seats.select("group", "member", "community"))
            for step in steps
        ]

    baseline = collect_first_steps(spark, 30)
    assert len(baseline) == 4
    assert collect_first_steps(spark, 1) == baseline
    assert collect_first_steps(strained_spark, 6) == baseline


@pytest.fixture
def spark_without_broadcasts(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_step_shuffles_bounded_rows_per_membership(
    spark_without_broadcasts, monkeypatch
):
    rng = random.Random(4)
    groups = [rng.sample(range(300), 3) for _ in range(1000)]
    steps = communities.refine_communities(
        create_memberships_df(spark_without_broadcasts, groups)
    )
    initial_step = next(steps)
    shuffled_row_counts = record_shuffled_rows(monkeypatch)
    assert next(steps).modularity > initial_step.modularity
    assert 0 < sum(shuffled_row_counts) < 5 * 3 * len(groups)
