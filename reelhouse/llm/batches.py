"""Apply vectorised Python functions to a column in Arrow batches of a few megabytes."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bounds Python worker memory, since intermediate arrays are a small multiple of the slice size.
SLICE_BYTES = 4_000_000

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Maps an input array to one sequence per output field, each the same length as the input.
BatchFunction = Callable[[pa.Array], Sequence[Any]]


def sanitize_text(column: str) -> Column:
    """Convert nulls to empty strings and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column), F.lit("")))


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of roughly ``SLICE_BYTES`` each, without splitting any value."""
    if pa.types.is_nested(values.type):
        sizes = np.full(len(values), values.nbytes // max(len(values), 1))
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes) // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(values)]):
        if stop > start:
            yield slice(start, stop)


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    fields: str,
    make_batch_fn: Callable[[], BatchFunction],
) -> DataFrame:
    """Add the columns declared in the DDL string ``fields``, replacing any with the same name.

    ``make_batch_fn`` returns the function to apply. It is called once per task, so it can load a
    model or set up a cache. Only ``source`` is sent to Python, and no shuffle is needed.
    """
    schema = StructType.fromDDL(fields)
    arrow_fields = list(to_arrow_schema(schema))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for values in batches:
            batch_fn = batch_fn or make_batch_fn()
            for batch_slice in iter_slices(values):
                results = zip(batch_fn(values[batch_slice]), arrow_fields, strict=True)
                columns = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(columns, fields=arrow_fields)
        del batch_fn
        release_memory()

    _limit_batch_size(rows.sparkSession)
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every filter on its result.
    computed = F.arrow_udf(compute, schema).asNondeterministic()(source)
    temp_column = unique_column_name(rows, "computed")
    output_columns = {name: F.col(temp_column)[name] for name in schema.names}
    return (
        rows.withColumn(temp_column, computed)
        .withColumns(output_columns)
        .drop(temp_column)
    )


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing worker memory after each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        release_memory()

    _limit_batch_size(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def release_memory() -> None:
    """Release unused memory. Spark keeps idle workers, which would otherwise stay at peak usage."""
    gc.collect()
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches to fit one slice unless already configured; they are buffered off-heap."""
    if spark.conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_KEY, SLICE_BYTES * 3 // 4)


def to_batch_function(function: Callable[[Any], Sequence[Any]]) -> BatchFunction:
    """Convert a function that maps one value to its output fields into a batch function."""
    return lambda values: list(zip(*map(function, values.to_pylist()), strict=True))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs over which all of the equal-length ``keys`` are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list offsets of a numeric list column."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length numeric lists to a matrix with one row per list."""
    values = pc.list_flatten(lists).to_numpy()
    return values.reshape(len(lists), len(values) // max(len(lists), 1))
