"""Helpers to count the rows that a job shuffles for each table it writes."""

from __future__ import annotations

import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrameWriter


def record_shuffled_rows(monkeypatch: pytest.MonkeyPatch) -> list[int]:
    """Patch Parquet writes so that each appends its shuffled row count to the returned list."""
    counts = []
    original_write = DataFrameWriter.parquet

    def write_with_metrics(writer: DataFrameWriter, path: str) -> None:
        execution = writer._df._jdf.queryExecution()
        execution.toRdd().count()
        counts.append(_count_shuffled_rows(execution.executedPlan()))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return counts


def _count_shuffled_rows(plan: JavaObject) -> int:
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        _count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )
