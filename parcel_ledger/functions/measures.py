"""Aggregates and ratios shared by the reports. Money is always summed as exact decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, sqrt, try_divide, when

TOTAL_TYPE = "decimal(28,6)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def zero_if_null(value: Column | str) -> Column:
    """Replace null values with 0."""
    return coalesce(value, lit(0))


def sum_where(condition: Column, amount: Column | str = "net_amount") -> Column:
    """Sum ``amount`` over the rows matching the condition, returning 0 instead of null."""
    return zero_if_null(F.sum(when(condition, _to_column(amount))))


def totals_by_sign() -> list[Column]:
    """Return the ``total_credits`` (negative) and ``total_charges`` aggregates, defaulting to 0."""
    is_credit = col("is_credit")
    return [
        sum_where(is_credit).alias("total_credits"),
        sum_where(~is_credit).alias("total_charges"),
    ]


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or either operand is null."""
    return try_divide(
        _to_column(numerator).cast("double"), _to_column(denominator).cast("double")
    )


def mean(amount: Column | str) -> Column:
    """Compute the mean as a double from the exact sum. Spark's decimal mean rounds to 10 places."""
    return safe_divide(F.sum(amount), F.count(amount))


def diff_from_mean(
    amount: Column | str, total: Column | str, count: Column | str
) -> Column:
    """Compute the signed deviation of ``amount`` from the mean ``total / count``.

    The subtraction is exact, so small deviations from a large mean lose no precision, and equal
    amounts give exactly 0.
    """
    return safe_divide(
        _to_column(amount) * _to_column(count) - _to_column(total), count
    )


def population_stddev(deviation: Column | str) -> Column:
    """Compute the population standard deviation, given each amount's deviation from the mean."""
    return sqrt(avg(F.pow(deviation, 2)))


def meets_threshold(score: Column | str, threshold: float) -> Column:
    """Return whether a score is at least the threshold.

    A score of exactly 3 can evaluate to 2.9999999999999996 in floating-point arithmetic, so the
    comparison includes a small tolerance.
    """
    return _to_column(score) >= threshold - 1e-10
