"""Compare a Spark result with a DuckDB reference query over the same extracts."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("payments", "receipts", "disbursements", "market_rates")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, (int, float)):
        return ("n", float(v))
    if v is None:
        return ("0", "")
    return ("s", str(v))


def _key(row):
    out = []
    for kind, v in row:
        if kind == "n":
            out.append((kind, "" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((kind, v))
    return out


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
    return a == b


def compare(spark_df, folder: str, sql: str, ignore: tuple[str, ...] = ()) -> list[str]:
    """Differences between the two results as messages; empty when they agree."""
    cols, ref = duck_rows(folder, sql)
    got_cols = spark_df.columns
    problems = []
    if list(cols) != list(got_cols):
        problems.append(f"columns differ: spark {got_cols} duckdb {cols}")
        return problems
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    mine = sorted(([_norm(r[i]) for i in keep] for r in spark_df.collect()), key=_key)
    theirs = sorted(([_norm(r[i]) for i in keep] for r in ref), key=_key)
    if len(mine) != len(theirs):
        problems.append(f"row counts differ: spark {len(mine)} duckdb {len(theirs)}")
    for a, b in zip(mine, theirs):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"row differs:\n  spark  {a}\n  duckdb {b}")
            if len(problems) > 5:
                break
    return problems
