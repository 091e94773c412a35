"""Means and correlations of integer columns, computed from exact sums.

Exact sums can be pre-aggregated by video or channel id before a join and merged afterwards, and the result is
independent of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MOMENTS = ("n", "sum_x", "sum_y", "sum_xx", "sum_yy", "sum_xy")


def exact_sum(column: str) -> Column:
    """Sum an integer column as a decimal wide enough to avoid overflow."""
    return F.expr(f"sum(CAST({column} AS DECIMAL(20, 0)))")


def rounded_quotient(total: Column, divisor: Column) -> Column:
    """Divide two integer columns and round to two places, half away from zero. Return null if ``divisor`` is 0.

    Floating-point division would round exact ties such as 1.005 incorrectly.
    """
    numerator = F.abs(total) * 200 + divisor
    denominator = divisor * 2
    hundredths = F.try_divide(
        numerator - F.try_mod(numerator, denominator), denominator
    )
    return F.when(total < 0, -hundredths).otherwise(hundredths).cast("double") / 100


def moment_aggregates(x: str, y: str) -> list[Column]:
    """Return the aggregates named in ``MOMENTS`` for two non-null integer columns."""
    x, y = (f"CAST({column} AS DECIMAL(19, 0))" for column in (x, y))
    terms = ("1", x, y, f"{x} * {x}", f"{y} * {y}", f"{x} * {y}")
    return [F.expr(f"try_sum({term}) AS {name}") for name, term in zip(MOMENTS, terms)]


def merge_moments() -> list[Column]:
    """Return aggregates that sum the ``moment_aggregates`` results of several groups."""
    return [F.expr(f"try_sum({name}) AS {name}") for name in MOMENTS]


def pearson() -> Column:
    """Compute the Pearson correlation from the ``MOMENTS`` columns, or null if either variable is constant."""
    return F.expr(
        f"try_divide({_co_moment('x', 'y')}, sqrt({_co_moment('x', 'x')} * {_co_moment('y', 'y')}))"
    )


def _co_moment(a: str, b: str) -> str:
    """Build the SQL for the sum of products of deviations from the means.

    The sum is centred on the integer part of each mean before casting to double, to avoid precision loss.
    """
    centred_sum = (
        f"sum_{a}{b} - (sum_{a} div n) * sum_{b} - (sum_{b} div n) * (sum_{a} % n)"
    )
    return f"(double({centred_sum}) - double(sum_{a} % n) * double(sum_{b} % n) / n)"
