"""Exact decimal arithmetic and partial aggregation of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse's fixed-precision decimal type.
NUMERIC = "decimal(38,9)"


def numeric_sql(expression: str) -> str:
    """Return SQL that casts ``expression`` to ``NUMERIC``, yielding null if the cast fails."""
    return f"try_cast({expression} AS {NUMERIC})"


def exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two integers to nine decimal places, rounding half away from zero.

    Dividing two 38-digit decimals keeps only six decimal places in Spark. Integer division of the
    remainder is exact for all 64-bit values. The denominator must be positive.
    """
    dividend = F.abs(numerator).cast("bigint")
    divisor = denominator.cast("bigint")
    decimal_divisor = divisor.cast("decimal(19,0)")
    remainder = (dividend % divisor).cast("decimal(19,0)")
    billionths = _div(remainder * 2_000_000_000 + decimal_divisor, decimal_divisor * 2)
    ratio = _div(dividend, divisor) + billionths * F.expr("0.000000001BD")
    return F.when(numerator < 0, -ratio).otherwise(ratio).cast(NUMERIC)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform floor division that stays exact beyond the 53-bit precision of a double."""
    return _div(dividend, F.lit(divisor)) - (dividend % divisor < 0).cast("bigint")


def sum_positive(column: str) -> Column:
    """Return the exact sum of positive values, or 0 if there are none. Values <= 0 mean unknown."""
    positive_amount = F.when(F.col(column) > 0, F.col(column)).otherwise(0)
    return F.sum(positive_amount.cast("decimal(19,0)")).cast(NUMERIC)


def mean(column: str) -> Column:
    return F.avg(F.col(column).cast("double"))


def partial_mean(column: str) -> tuple[Column, Column]:
    """Return the partial aggregates (sum and count) that :func:`weighted_mean` combines."""
    return (
        F.sum(F.col(column).cast("double")).alias(f"{column}_sum"),
        F.count(column).alias(f"{column}_count"),
    )


def weighted_mean(column: str, weight: Column | str | None = None) -> Column:
    """Combine :func:`partial_mean` aggregates into a mean, optionally weighted by ``weight``."""
    total = F.col(f"{column}_sum")
    count = F.col(f"{column}_count")
    if weight is not None:
        weight_col = F.col(weight) if isinstance(weight, str) else weight
        total = total * weight_col
        count = count.cast("double") * weight_col
    return F.try_divide(F.sum(total), F.sum(count))


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
