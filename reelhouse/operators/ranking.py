"""Sorting, ranking and quantiles within groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reelhouse.operators.skew import estimate_input_tasks
from reelhouse.scratch import materialize

# Below this fraction of a task's input, sampling range boundaries costs more than the sort.
_SPLIT_THRESHOLD = 1 / 32


def sort_parquet_table(df: DataFrame, descending: Mapping[str, bool]) -> DataFrame:
    """Sort a Parquet table by the columns in ``descending``, which maps each to its direction.

    Ties are broken by the row index in the file so that a frequent value can be split across
    tasks. Decimals are compared as doubles, which is several times faster, so those that agree in
    their first 15 digits may count as tied.
    """
    sort_keys = {
        f"_by_{name}": (
            F.col(name).cast("double") if _is_decimal(df, name) else F.col(name)
        )
        for name in descending
    }
    order_by = [
        F.desc(key) if is_desc else F.asc(key)
        for key, is_desc in zip(sort_keys, descending.values())
    ]
    if estimate_input_tasks(df) < _SPLIT_THRESHOLD:
        return df.withColumns(sort_keys).coalesce(1).orderBy(*order_by).drop(*sort_keys)
    sort_keys["_position"] = F.col("_metadata.row_index")
    return df.withColumns(sort_keys).orderBy(*order_by, "_position").drop(*sort_keys)


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    For limits up to 1,000 by default, Spark applies the group limit in every task before the
    shuffle. Larger limits miss this optimisation, so they are numbered by range partition instead.
    """
    threshold = df.sparkSession.conf.get(
        "spark.sql.optimizer.windowGroupLimitThreshold"
    )
    if n > int(threshold):
        return add_row_numbers(df, group_cols, order_by, rank_col).filter(
            F.col(rank_col) <= n
        )
    numbered = df.withColumn(
        rank_col, F.row_number().over(_window(group_cols, order_by))
    )
    return numbered.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("bigint")
    )


def add_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    rank_col: str,
) -> DataFrame:
    """Number each group's rows from 1, like ``row_number``, without forcing a group into one task.

    The rows are range-partitioned evenly and numbered within each partition. A group that spans
    several partitions is then offset by its row count in the earlier ones. The group columns must
    not be null, and ``order_by`` must leave no ties.
    """
    # Range boundaries are sampled, so materialize the partition ids before using them twice.
    repartitioned = df.repartitionByRange(*group_cols, *order_by)
    partitioned = materialize(
        repartitioned.withColumn("_slice", F.spark_partition_id())
    )
    partition_cols = [*group_cols, "_slice"]
    preceding_window = _window(group_cols, ["_slice"]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sizes = partitioned.groupBy(*partition_cols).count()
    offsets = sizes.select(
        *partition_cols, F.sum("count").over(preceding_window).alias("_offset")
    )
    # At most one row per partition: only its first group can continue from an earlier partition.
    broadcast_offsets = F.broadcast(offsets.filter(F.col("_offset").isNotNull()))
    numbered = partitioned.withColumn(
        rank_col, F.row_number().over(_window(partition_cols, order_by))
    )
    row_number = F.col(rank_col) + F.coalesce("_offset", F.lit(0))
    return numbered.join(broadcast_offsets, partition_cols, "left").select(
        *df.columns, row_number.alias(rank_col)
    )


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute interpolated quantiles for each group, one column per entry of ``probabilities``.

    Spark's ``percentile`` collects all values of a group in one task. Here the distinct values
    stay range-partitioned, and only those at the required positions contribute to the result.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    partitioned = materialize(
        counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_cols = [*group_cols, "_slice"]
    preceding_frame = (Window.unboundedPreceding, -1)
    sizes = partitioned.groupBy(*partition_cols).agg(F.sum("count").alias("_size"))
    offsets = sizes.select(
        *partition_cols,
        F.sum("_size")
        .over(_window(group_cols, ["_slice"]).rowsBetween(*preceding_frame))
        .alias("_offset"),
        F.sum("_size").over(Window.partitionBy(*group_cols)).alias("_total"),
    )
    local_offset = F.sum("count").over(
        _window(partition_cols, [value_col]).rowsBetween(*preceding_frame)
    )
    first_position = F.coalesce("_offset", F.lit(0)) + F.coalesce(
        local_offset, F.lit(0)
    )
    indexed = partitioned.join(offsets, partition_cols).withColumn(
        "_first", first_position
    )

    def value_at(position: Column) -> Column:
        in_range = position.between(
            F.col("_first"), F.col("_first") + F.col("count") - 1
        )
        return F.max(F.when(in_range, F.col(value_col)))

    def quantile(probability: float) -> Column:
        position = (F.col("_total") - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * F.max(position - F.floor(position))

    return indexed.groupBy(*group_cols).agg(
        *(quantile(p).alias(name) for name, p in probabilities.items())
    )


def calendar_steps(
    df: DataFrame, date_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return each group's distinct dates with a ``step`` number and ``previous`` and ``next`` date.

    The result has at most one row per day and group, so it is small enough to broadcast.
    """
    dates = df.select(*group_cols, date_col).distinct()
    date_window = _window(group_cols, [date_col])
    return F.broadcast(
        dates.select(
            "*",
            F.row_number().over(date_window).alias("step"),
            F.lag(date_col).over(date_window).alias("previous"),
            F.lead(date_col).over(date_window).alias("next"),
        )
    )


def _window(
    partition_cols: Sequence[str], order_by: Sequence[Column | str]
) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy(*order_by)


def _is_decimal(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, DecimalType)
