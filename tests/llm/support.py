"""Test helpers for the training-data operators. All text in these tests is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelhouse.scratch import materialize
from reelhouse.session import create_literal_df
from tests.support import collect_sorted_rows


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence] = ()
) -> DataFrame:
    return create_literal_df(spark, list(rows), StructType.fromDDL(schema)).coalesce(2)


def stored(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], num_files: int = 3
) -> DataFrame:
    return materialize(create_df(spark, schema, rows).repartition(num_files))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def write_table(folder: Path, name: str, df: DataFrame) -> None:
    pq.write_table(df.toArrow(), folder / f"{name}.parquet")


def read_sample_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pylist()


def query_rows(data_dir: str, table: str, query: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return collect_sorted_rows(connection.sql(query).to_arrow_table())


def generate_words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random synthetic words of two or three syllables."""
    syllables = ["ka", "lo", "mi", "ne", "ru", "sa", "te", "vo", "wi", "zu", "bé", "öd"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(num_words)
    ]


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, tuple]:
    """Return each node's degree and the smallest ID in its connected component, by brute force."""
    neighbors = {node: set() for node in nodes}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    component_ids = {}
    for start in sorted(neighbors):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return {node: (len(neighbors[node]), component_ids[node]) for node in neighbors}
