"""Column expressions shared by the jobs: keys, safe ratios and lookup rules."""

from remitflow.functions.keys import date_key, surrogate_key
from remitflow.functions.arith import as_double, count_when, ratio, sum_when
from remitflow.functions import lookups

__all__ = ["date_key", "surrogate_key", "as_double", "count_when", "ratio",
           "sum_when", "lookups"]
