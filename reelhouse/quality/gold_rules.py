"""Validation rules that a new gold table version must pass before it is published."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.plans.gold import Mart
from reelhouse.quality.values import ValueRange

AVERAGE_RANGES = (ValueRange("avg_rating", 0, 10), ValueRange("avg_revenue", 0))


def count_bad_rows(mart: Mart, df: DataFrame) -> int:
    """Count rows with an out-of-range average, or whose unique key has nulls or duplicates."""
    key_cols = mart.key if mart.unique_key else ()
    range_violations = [
        rule.is_broken() for rule in AVERAGE_RANGES if rule.column in df.columns
    ]
    is_bad = reduce(or_, [*range_violations, *map(F.isnull, key_cols)], F.lit(False))
    if not key_cols:
        return df.filter(is_bad).count()
    bad_count = F.when(F.count("*") > 1, F.count("*")).otherwise(F.count_if(is_bad))
    return (
        df.groupBy(*key_cols).agg(bad_count.alias("bad")).agg(F.sum("bad")).first()[0]
        or 0
    )
