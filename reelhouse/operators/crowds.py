"""Many-to-many joins whose hot keys produce too many pairs to enumerate, even with salting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.ranking import top_n_per_group
from reelhouse.operators.skew import SHARDS, HotKeys, fan_out_join, find_fan_out_keys
from reelhouse.scratch import materialize


def join_deferring_hot_keys(
    left: DataFrame, right: DataFrame, key: str, entity_col: str, max_deferred: int
) -> tuple[DataFrame, DataFrame | None]:
    """Join a materialized ``left`` to ``right``, deferring the rows with the hottest keys.

    If a third of all credits end up under one film id, that film pairs most directors with most
    actors. Up to ``max_deferred`` such rows are deferred per entity, such as a director, for the
    caller to resolve with point lookups. ``left`` must be unique on ``key`` and ``entity_col``.

    Returns the joined rows and the deferred rows. The latter is None if no key is hot.
    """
    _, hot_key_sizes = find_fan_out_keys(left, right, key)
    if hot_key_sizes is None:
        return left.join(right, key), None
    hot_rows = (
        HotKeys.of_sizes([key], hot_key_sizes)
        .with_shards(left)
        .filter(F.col(SHARDS) > 1)
    )
    hottest = top_n_per_group(
        hot_rows, [entity_col], [F.desc(SHARDS), key], max_deferred, "_place"
    )
    deferred = materialize(hottest.drop("_place", SHARDS))
    remaining = materialize(left.join(deferred, [key, entity_col], "left_anti"))
    return fan_out_join(remaining, right, key), deferred
