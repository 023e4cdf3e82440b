"""Operators and column rules against brute-force versions on small made-up rows."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from remitflow.functions import lookups
from remitflow.operators import latest_by_key, number_attempts
from remitflow.operators.graph import connected_components
from remitflow.operators.ranking import ranked_running_total
from remitflow.plans.staging import normalize_country

UTC = dt.timezone.utc


def t(h, m=0):
    return dt.datetime(2026, 3, 1, h, m, tzinfo=UTC)


def test_latest_by_key_orders_nulls_lowest_and_breaks_ties(spark):
    schema = StructType([StructField("id", StringType()), StructField("updated_at", TimestampType()),
                         StructField("created_at", TimestampType()), StructField("v", StringType())])
    rows = [("a", None, t(1), "x"), ("a", t(2), t(1), "y"),          # NULL update loses
            ("b", None, None, "p"), ("b", None, t(3), "q"),          # created_at decides
            ("c", t(5), t(1), "z"), ("c", t(5), t(1), "k"),          # full tie: smallest rest
            ("d", t(1), t(1), "s"), ("d", t(1), t(1), "s")]          # exact copies collapse
    got = {r["id"]: r["v"] for r in latest_by_key(spark.createDataFrame(rows, schema), ["id"],
                                                  ["updated_at", "created_at"]).collect()}
    assert got == {"a": "y", "b": "q", "c": "k", "d": "s"}


def test_number_attempts_orders_by_time_then_id(spark):
    schema = StructType([StructField("receipt_id", StringType()), StructField("payment_id", StringType()),
                         StructField("created_at", TimestampType())])
    rows = [("r2", "p", t(1)), ("r1", "p", t(1)), ("r0", "p", None), ("r9", "q", t(4))]
    out = {r["receipt_id"]: (r["attempt_number"], r["attempts_count"], r["is_last_attempt"])
           for r in number_attempts(spark.createDataFrame(rows, schema)).collect()}
    assert out == {"r0": (1, 3, False), "r1": (2, 3, False), "r2": (3, 3, True), "r9": (1, 1, True)}


def test_ranked_running_total_matches_sorting(spark):
    rng = random.Random(7)
    rows = [(f"u{i:04d}", float(rng.choice([1, 2, 3, 5, 8, 13]) * rng.randint(1, 40)))
            for i in range(600)]
    df = spark.createDataFrame(rows, "user_id string, amount double")
    got = ranked_running_total(df, [F.col("amount").desc(), F.col("user_id").asc()], "amount",
                               partitions=7).collect()
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    by_rank = {r["rank"]: (r["user_id"], float(r["running_total"])) for r in got}
    total = 0.0
    for k, (user, amount) in enumerate(expected, start=1):
        total += amount
        assert by_rank[k][0] == user
        assert by_rank[k][1] == pytest.approx(total)


def _components_by_brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in parent:
        groups.setdefault(find(node), set()).add(node)
    return {node: min(group) for group in groups.values() for node in group}


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    edges = [(f"0u{rng.randint(0, 60)}", f"1b{rng.randint(0, 50)}") for _ in range(70)]
    edges += [(f"0c{i}", f"1c{i}") for i in range(40)] + [(f"0c{i + 1}", f"1c{i}") for i in range(39)]
    df = spark.createDataFrame(edges, "s string, t string")
    got = {r["node"]: r["component"] for r in connected_components(df, "s", "t").collect()}
    assert got == _components_by_brute_force(edges)


def test_long_chain_is_one_component(spark):
    inner = [f"m{i:04d}" for i in range(60)]
    chain = ["a0", *inner, "a1"]  # the smallest ids sit at both ends
    df = spark.createDataFrame(list(zip(chain, chain[1:])), "s string, t string")
    assert {r["component"] for r in connected_components(df, "s", "t").collect()} == {"a0"}


def test_country_and_status_rules(spark):
    df = spark.createDataFrame([(" costa rica ",), ("Costa Rica",), ("mx ",), (None,)], "c string")
    got = [r[0] for r in df.select(normalize_country(F.col("c"))).collect()]
    assert got == ["CR", "CR", "MX", None]
    s = spark.createDataFrame([("PAID",), ("RETURNED",), (None,), ("HOLD_BY_PAYER",)], "s string")
    assert [r[0] for r in s.select(lookups.status_group(F.col("s"))).collect()] == [
        "COMPLETED", "UNMAPPED", "UNMAPPED", "ON_HOLD"]


def test_failure_category_rules(spark):
    rows = [("FAILED", "FAILED_DUE_TO_STOLEN_CARD"), ("FAILED", "FAILED_DUE_TO_VELOCITY_LIMIT"),
            ("SUCCESSFUL", "SUCCESSFUL"), (None, "FAILED_DUE_TO_CVV_ERROR"), ("FAILED", "NONE")]
    df = spark.createDataFrame(rows, "s string, d string")
    got = [r[0] for r in df.select(lookups.failure_category(F.col("s"), F.col("d"))).collect()]
    assert got == ["FRAUD_RISK", "OTHER", None, "INVALID_CARD", "OTHER"]


def test_mismatch_classification(spark):
    def classify(amount, principal, fee):
        expected = Decimal(principal) + Decimal(fee)
        diff = round(Decimal(amount) - expected, 2)
        df = spark.createDataFrame([(Decimal(amount), Decimal(principal), Decimal(fee), diff)],
                                   "a decimal(24,9), p decimal(24,9), f decimal(24,9), d decimal(24,9)")
        return df.select(lookups.mismatch_type(F.col("a"), F.col("p"), F.col("f"), F.col("d"))).first()[0]

    assert classify("100.01", "100", "0") == "FEE_NOT_RECORDED"      # a gap of exactly one cent
    assert classify("100.004", "100", "0") is None
    assert classify("99.00", "100", "0") == "RECEIPT_HIGHER"
    assert classify("0", "10", "1") == "NEGATIVE_OR_ZERO_AMOUNT"
    assert classify("105", "100", "2.99") == "OTHER"


def test_surrogate_key_writes_nulls(spark):
    from remitflow.functions import surrogate_key

    df = spark.createDataFrame([("MX", "MXN"), (None, "MXN")], "a string, b string")
    keys = [r[0] for r in df.select(surrogate_key("a", "b")).collect()]
    assert keys[0] == "fb18d8b8bcb735bce772e79e2f2ad17b"
    import hashlib
    assert keys[1] == hashlib.md5(b"_null_|MXN").hexdigest()


def test_date_key(spark):
    from remitflow.functions import date_key

    schema = StructType([StructField("ts", TimestampType())])
    df = spark.createDataFrame([(dt.datetime(2026, 12, 31, 23, 59, tzinfo=UTC),), (None,)], schema)
    assert [r[0] for r in df.select(date_key("ts")).collect()] == [20261231, None]


def test_week_53(spark):
    from remitflow.plans.dimensions import dim_date

    days = {r["date_day"]: r for r in dim_date(spark, dt.date(2026, 1, 1), dt.date(2026, 12, 31)).collect()}
    last = days[dt.date(2026, 12, 31)]
    assert len(days) == 365
    assert last["week_of_year"] == 53 and last["day_name"] == "Thursday" and last["is_month_end"]
    assert last["week_start_date"] == dt.date(2026, 12, 28) and last["day_of_week"] == 4
    assert days[dt.date(2026, 1, 3)]["is_weekend"] and days[dt.date(2026, 1, 3)]["month_name"] == "January"


def test_number_attempts_splits_hot_payments(spark):
    schema = StructType([StructField("receipt_id", StringType()), StructField("payment_id", StringType()),
                         StructField("created_at", TimestampType())])
    rows = [(f"h{i:03d}", "hot", t(i % 5, i % 7)) for i in range(60)]
    rows += [("a1", "p", t(2)), ("a0", "p", t(1)), ("n1", None, t(3)), ("n2", None, None)]
    df = spark.createDataFrame(rows, schema)
    split = {r["receipt_id"]: (r["attempt_number"], r["attempts_count"], r["is_last_attempt"])
             for r in number_attempts(df).collect()}
    assert len(split) == len(rows)
    hot = sorted((r for r in rows if r[1] == "hot"), key=lambda r: (r[2], r[0]))
    assert [split[r[0]][0] for r in hot] == list(range(1, 61))
    assert split["a0"] == (1, 2, False) and split["n2"] == (1, 2, False)
    assert [split[r[0]][1:] for r in hot] == [(60, False)] * 59 + [(60, True)]
    assert split["n1"] == (2, 2, True)


def test_number_attempts_starts_no_job(spark):
    receipts = spark.range(10).selectExpr("string(id) AS receipt_id", "string(id % 3) AS payment_id",
                                          "timestamp '2026-01-01' AS created_at")
    spark.sparkContext.setJobGroup("planning", "number attempts")
    number_attempts(receipts)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("planning")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
