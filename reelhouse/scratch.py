"""Scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

P = ParamSpec("P")

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Paths materialized so far in the innermost active `scratch_scope`.
_MATERIALIZED_PATHS: ContextVar[list[tuple[SparkSession, str]]] = ContextVar("written")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    In local mode, fall back to a temporary directory. On a cluster that directory would not be
    shared between nodes, so a missing setting raises an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelhouse-"))
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/reelhouse/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet under the checkpoint directory and read them back.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, it also gives
    the optimizer accurate size statistics, so the result is broadcast only if it is small.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "rows")
    _MATERIALIZED_PATHS.get([]).append((spark, path))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_counted(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, F.count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


@contextmanager
def scratch_scope() -> Iterator[list[tuple[SparkSession, str]]]:
    """Track the paths materialized within this scope and delete only those on exit."""
    paths: list[tuple[SparkSession, str]] = []
    token = _MATERIALIZED_PATHS.set(paths)
    try:
        yield paths
    finally:
        _MATERIALIZED_PATHS.reset(token)
        for spark, path in paths:
            _delete_path(spark, path)


def releases_scratch(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate ``job`` to materialize its result and then delete its intermediate scratch data."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        outer_paths = _MATERIALIZED_PATHS.get([])
        with scratch_scope() as inner_paths:
            result_df = materialize(job(*args, **kwargs))
            outer_paths.append(inner_paths.pop())
        return result_df

    return wrapper


def _delete_path(spark: SparkSession, path: str) -> None:
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(hadoop_path, True)
