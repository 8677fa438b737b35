"""Test mixing and packing under skew, where a row has more duplicates than one task should hold."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelhouse.llm.mixing import plan_mix
from reelhouse.llm.packing import bucket_sequences
from tests.llm.support import create_df, records, stored


@pytest.mark.parametrize("name", ["spark", "strained_spark"])
def test_mixing_splits_hot_key_to_meet_budget_exactly(request, name):
    session = request.getfixturevalue(name)
    rows = [(7, "hot", 3)] * 200 + [(n, "other", 1 + n % 50) for n in range(100, 400)]
    documents_df = stored(session, "doc_id long, source string, words long", rows)
    weights_df = create_df(
        session, "source string, weight double", [("hot", 600.0), ("other", 7650.0)]
    )
    plan = records(plan_mix(documents_df, weights_df, F.col("words"), volume=1.5))
    assert Counter(row["copies"] for row in plan if row["source"] == "hot") == {
        1: 100,
        2: 100,
    }
    assert sum(row["copies"] * row["size"] for row in plan) == 1.5 * 8250
    assert Counter(row["doc_id"] for row in plan) == Counter(
        doc_id for doc_id, *_ in rows
    )


def test_packing_spreads_hot_key_chunks_and_preserves_order_of_other_rows(
    spark, strained_spark
):
    rows = [(7, 0, 4, "kept")] * 200 + [(n, 0, 4, "kept") for n in range(100, 500)]

    def get_ordered_doc_ids(session):
        chunks_df = create_df(
            session, "doc_id long, start long, length long, _metadata string", rows
        )
        sequences = records(bucket_sequences(chunks_df).orderBy("sequence_id"))
        assert [row["sequence_id"] for row in sequences] == list(range(len(rows)))
        assert {row["_metadata"] for row in sequences} == {"kept"}
        return [row["doc_id"] for row in sequences]

    baseline_ids = get_ordered_doc_ids(spark)
    redistributed_ids = get_ordered_doc_ids(strained_spark)
    assert all(
        0 < redistributed_ids[start : start + 100].count(7) < 70
        for start in range(0, 600, 100)
    )
    assert [n for n in redistributed_ids if n != 7] == [
        n for n in baseline_ids if n != 7
    ]
