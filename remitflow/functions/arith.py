"""Aggregation helpers.

Money stays decimal through every sum; ratios are taken after aggregation on
doubles, so a zero or NULL divisor yields NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def as_double(x: Column | str) -> Column:
    return _c(x).cast("double")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """numerator / denominator as double, NULL when the divisor is 0 or NULL."""
    return F.try_divide(as_double(numerator), as_double(denominator))


def count_when(condition: Column) -> Column:
    """Rows where the condition is true; a NULL condition does not count."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def sum_when(condition: Column, value: Column | str, otherwise=0) -> Column:
    """Sum of value where the condition holds; rows outside count as ``otherwise``."""
    expr = F.when(condition, _c(value))
    if otherwise is not None:
        expr = expr.otherwise(F.lit(otherwise))
    return F.sum(expr)


EXACT = "decimal(38,9)"


def exact_sum(x: Column | str) -> Column:
    """Order-independent sum of a money column held as double.

    Values are summed as decimals, so the result does not depend on how rows
    are split across tasks; the caller casts it back to double.
    """
    return F.sum(_c(x).cast(EXACT))
