"""Surrogate and date keys.

Facts compute their dimension keys themselves from the same values the
dimensions are built from, so no fact ever has to be joined to a dimension
to obtain a key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_TOKEN = "_null_"


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the values as text joined by ``|``, NULL as ``_null_``."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"),
                        F.lit(NULL_TOKEN)) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def date_key(ts: Column | str) -> Column:
    """UTC ``yyyymmdd`` of a timestamp as a long; NULL stays NULL."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_date(c), "yyyyMMdd").cast("long")
