"""Keep the newest row per key.

A ``row_number() == 1`` filter over the key lets Spark plan a partial
top-1 per key on the map side (``WindowGroupLimit``) before the shuffle, so a
key with a huge number of copies or versions is collapsed in every input
partition instead of being shipped to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[str],
                  ties: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the greatest by ``newest_first`` columns, NULLs lowest.

    Rows that agree on all of these are told apart by the columns in ``ties``,
    by default all remaining ones. A short list spares scans the columns that
    nothing else needs. Exact copies collapse.
    """
    order: list[Column] = [F.col(c).desc_nulls_last() for c in newest_first]
    if ties is None:
        ties = [c for c in df.columns if c not in keys and c not in newest_first]
    order += [F.col(c).asc_nulls_first() for c in ties]
    w = Window.partitionBy(*keys).orderBy(*order)
    rn = "__latest_rn"
    return df.withColumn(rn, F.row_number().over(w)).filter(F.col(rn) == 1).drop(rn)
