"""Salted joins for skewed keys.

Adaptive execution splits a skewed join only when both sides come straight from a shuffle, and
detects skew from input bytes rather than output rows. Most joins here have an aggregate on one
side, so their hot keys are salted instead: a hot key's rows are spread over several shards, and
the matching rows on the other side are replicated to each shard. Salting only affects
partitioning. The result equals that of a plain join, whichever keys are treated as hot.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.scratch import materialize_counted
from reelhouse.session import create_literal_df

# Session config for the maximum number of rows of one key that a single task should process.
ROWS_PER_TASK_CONF = "spark.reelhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 200_000

# Maximum on-disk size for broadcasting a dimension table.
MAX_BROADCAST_BYTES = 1_000_000

# Broadcast limits for narrow tables with a known count: in rows, and in multiples of rows per task.
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_TASKS = 5

SALT = "_salt"
SHARDS = "_shards"
_KEY_HASH = "_key_hash"
_STORED_BYTES_PER_ROW = 40
_MAX_SAFE_GROWTH_FACTOR = 16

# Spark cannot hash a value that contains a map or a variant.
_UNHASHABLE_TYPE_PATTERN = re.compile(r"\bmap<|\bvariant\b(?!:)")

# Up to this many hot keys are inlined in the query plan. Larger sets are materialized.
_MAX_INLINE_KEYS = 2_000

# Expected number of sampled rows for a key that fills one task, which gives its size estimate
# a relative error of about 10%.
_SAMPLES_PER_TASK = 100


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_CONF, str(DEFAULT_ROWS_PER_TASK)))


def estimate_input_tasks(rows: DataFrame) -> float:
    """Estimate the number of tasks needed for ``rows`` from the size of its input files alone."""
    return _input_bytes(rows) / (
        rows_per_task(rows.sparkSession) * _STORED_BYTES_PER_ROW
    )


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Broadcast a dimension table if it is small on disk, as its few keys would all be hot."""
    return (
        F.broadcast(dimension)
        if _input_bytes(dimension) <= MAX_BROADCAST_BYTES
        else dimension
    )


def broadcast_if_few_rows(lookup: DataFrame, row_count: int) -> DataFrame:
    """Broadcast a narrow lookup table if ``row_count`` is within the broadcast row limit."""
    return (
        F.broadcast(lookup)
        if _within_broadcast_row_limit(lookup.sparkSession, row_count)
        else lookup
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys with too many rows for one task, in a DataFrame of about ``rows`` rows.

    ``table`` holds each hot key's hash and shard count, or is None if there are no hot keys.
    """

    key: Sequence[str]
    table: DataFrame | None = None
    salt: str = SALT
    rows: float = 0

    @classmethod
    def find(cls, rows: DataFrame, *key: str, at_most: int | None = None) -> HotKeys:
        """Detect hot keys by sampling the key columns in a single pass with minimal shuffle.

        ``at_most`` is an upper bound on the row count. The scan is skipped if it fits in one task.
        """
        task_row_limit = rows_per_task(rows.sparkSession)
        if at_most is not None and at_most <= task_row_limit:
            return cls(key, rows=at_most)
        fraction = min(1.0, _SAMPLES_PER_TASK / task_row_limit)
        sampled_keys = rows.select(F.xxhash64(*key).alias(_KEY_HASH)).sample(
            fraction, seed=0
        )
        num_tasks = F.expr(f"count(*) / {fraction * task_row_limit}D AS tasks")
        totals, key_sizes = _summarize_key_counts(
            sampled_keys.rollup(_KEY_HASH).agg(num_tasks)
        )
        return replace(
            cls.of_sizes(key, key_sizes), rows=totals.get("tasks", 0) * task_row_limit
        )

    @classmethod
    def of_sizes(
        cls, key: Sequence[str], key_sizes: DataFrame | None, salt_col: str = SALT
    ) -> HotKeys:
        """Build from a table of key hashes and the number of ``tasks`` that each key needs."""
        if key_sizes is None or key_sizes.isEmpty():
            return cls(key, None, salt_col)
        return cls(
            key,
            key_sizes.select(_KEY_HASH, F.ceil("tasks").cast("int").alias(SHARDS)),
            salt_col,
        )

    @property
    def join_key(self) -> list[str]:
        return list(self.key) if self.table is None else [*self.key, self.salt]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's shards.

        Hashing the input partition id spreads even exact duplicates and, unlike a random number,
        is deterministic across task retries.
        """
        if self.table is None:
            return rows
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if not _UNHASHABLE_TYPE_PATTERN.search(dtype)
        ]
        hash_bucket = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), SHARDS)
        shard = F.when(F.col(SHARDS) > 1, hash_bucket).otherwise(0)
        return self.with_shards(rows).withColumn(self.salt, shard).drop(SHARDS)

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the rows of each hot key to all of its shards."""
        if self.table is None:
            return lookup
        shard = F.explode(F.sequence(F.lit(0), F.col(SHARDS) - 1))
        return self.with_shards(lookup).withColumn(self.salt, shard).drop(SHARDS)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        where: Column | None = None,
    ) -> DataFrame:
        """Join on the key and on ``where``. ``how`` must not keep unmatched lookup rows."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"a salted join cannot be {how!r}")
        left, right = _prevent_unsafe_broadcast(
            self.spread(rows), self.rows, self.replicate(lookup)
        )
        if where is None:
            return left.join(right, self.join_key, how).drop(self.salt)
        key_aliases = {name: f"_lookup_{name}" for name in self.join_key}
        key_conditions = [
            F.col(name) == F.col(alias) for name, alias in key_aliases.items()
        ]
        joined = left.join(
            right.withColumnsRenamed(key_aliases), [*key_conditions, where], how
        )
        return joined.drop(self.salt, *key_aliases.values())

    def with_shards(self, rows: DataFrame) -> DataFrame:
        """Add the shard count for each row's key. Requires at least one hot key."""
        hashed = rows.withColumn(_KEY_HASH, F.xxhash64(*self.key))
        return (
            hashed.join(self.table, _KEY_HASH, "left")
            .fillna({SHARDS: 1})
            .drop(_KEY_HASH)
        )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    at_most: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with few rows per key.

    The key columns must have the same types on both sides. Detecting hot keys takes an extra scan
    of them, so ``rows`` should be materialized or at least free of shuffles.
    """
    key_cols = [key] if isinstance(key, str) else key
    return HotKeys.find(rows, *key_cols, at_most=at_most).join(rows, lookup, how, where)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast a narrow lookup with few rows to avoid a shuffle, else use :func:`salted_join`."""
    materialized, row_count = materialize_counted(lookup)
    if _within_broadcast_row_limit(rows.sparkSession, row_count):
        return rows.join(
            F.broadcast(materialized), key if isinstance(key, str) else list(key), how
        )
    return salted_join(rows, materialized, key, how)


def fan_out_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Perform a many-to-many inner join, salting the keys with a large fan-out.

    Here a key is hot if it produces too many output rows for one task, even when each input alone
    would fit. For each hot key, the side with more rows is salted and the other is replicated.
    """
    totals, hot_keys = find_fan_out_keys(left, right, key)
    left_heavy, right_heavy = (
        hot_keys and hot_keys.filter(condition)
        for condition in ("ours >= theirs", "ours < theirs")
    )
    hot_left = HotKeys.of_sizes([key], left_heavy, "_left_salt")
    hot_right = HotKeys.of_sizes([key], right_heavy, "_right_salt")
    salted_key = [*hot_left.join_key, *hot_right.join_key[1:]]
    left = hot_right.replicate(hot_left.spread(left))
    right = hot_left.replicate(hot_right.spread(right))
    left, right = _prevent_unsafe_broadcast(left, totals.get("ours", 0), right)
    right, left = _prevent_unsafe_broadcast(right, totals.get("theirs", 0), left)
    if (
        hot_keys is not None
        and not hot_keys.filter(
            F.least("ours", "theirs") > _MAX_SAFE_GROWTH_FACTOR
        ).isEmpty()
    ):
        # Without an explicit partition count, adaptive execution would coalesce the small shards.
        num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left, right = (
            side.repartition(num_partitions, *salted_key) for side in (left, right)
        )
    return left.join(right, salted_key).drop(hot_left.salt, hot_right.salt)


def find_fan_out_keys(
    left: DataFrame, right: DataFrame, key: str
) -> tuple[dict, DataFrame | None]:
    """Return the overall totals and the keys whose join output is too large for one task.

    Each key has its exact row counts on the left (``ours``) and on the right (``theirs``).
    """
    left_keys, right_keys = (
        df.select(F.xxhash64(key).alias(_KEY_HASH), F.lit(is_left).alias("is_left"))
        for df, is_left in ((left.dropna(subset=key), True), (right, False))
    )
    side_counts = (
        F.count_if("is_left").alias("ours"),
        F.count_if(~F.col("is_left")).alias("theirs"),
    )
    key_counts = left_keys.unionByName(right_keys).rollup(_KEY_HASH).agg(*side_counts)
    num_tasks = F.col("ours") / rows_per_task(left.sparkSession) * F.col("theirs")
    return _summarize_key_counts(key_counts.withColumn("tasks", num_tasks))


def _summarize_key_counts(key_sizes: DataFrame) -> tuple[dict, DataFrame | None]:
    """Split a rollup by key into its grand total and the keys, if any, that exceed one task."""
    oversized = key_sizes.filter("tasks > 1")
    first_rows = oversized.orderBy(F.asc_nulls_first(_KEY_HASH)).take(
        _MAX_INLINE_KEYS + 2
    )
    totals = first_rows[0].asDict() if first_rows else {}
    hot_keys = first_rows[1:]
    if not hot_keys:
        return totals, None
    if len(hot_keys) > _MAX_INLINE_KEYS:
        return totals, broadcast_if_few_rows(
            *materialize_counted(oversized.dropna(subset=_KEY_HASH))
        )
    return totals, F.broadcast(
        create_literal_df(key_sizes.sparkSession, hot_keys, key_sizes.schema)
    )


def _prevent_unsafe_broadcast(
    rows: DataFrame, row_count: float, other: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prevent Spark from broadcasting ``rows`` when ``row_count`` shows it is underestimated.

    Spark estimates an exploded array as one row, so it could broadcast millions of elements. No
    hint disables only that broadcast, so in this case the other side is counted and the join
    strategy is chosen here. Otherwise adaptive execution decides from the actual sizes.
    """
    if row_count <= MAX_BROADCAST_ROWS or not _is_estimated_broadcastable(
        rows.select(F.lit(0))
    ):
        return rows, other
    materialized, other_count = materialize_counted(other)
    if other_count <= MAX_BROADCAST_ROWS and _is_estimated_broadcastable(materialized):
        return rows, F.broadcast(materialized)
    return rows.hint("merge"), materialized


def _within_broadcast_row_limit(spark: SparkSession, row_count: int) -> bool:
    return row_count <= min(
        MAX_BROADCAST_ROWS, MAX_BROADCAST_TASKS * rows_per_task(spark)
    )


def _is_estimated_broadcastable(rows: DataFrame) -> bool:
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _input_bytes(rows: DataFrame) -> int:
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
