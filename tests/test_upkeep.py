"""Stored tables kept up to date by batches, and figures that depend on what did not happen."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from handmade import payment, payout, receipt, ts
from remitflow.plans import analyses, exchange, monitoring, retention
from remitflow.plans.history import merge_staged_payments
from remitflow.plans.model import RemittanceModel
from remitflow.plans.staging import stage_payments
from remitflow.sources.extracts import Extracts, load_extracts
from remitflow.sources.schemas import DISBURSEMENTS_SCHEMA, MARKET_RATES_SCHEMA, PAYMENTS_SCHEMA, RECEIPTS_SCHEMA


def rows(frame, columns=None):
    return sorted(map(str, frame.select(*(columns or sorted(frame.columns))).collect()))


def extracts(spark, payments=(), receipts=(), payouts=()):
    return Extracts(spark.createDataFrame(list(payments), PAYMENTS_SCHEMA),
                    spark.createDataFrame(list(receipts), RECEIPTS_SCHEMA),
                    spark.createDataFrame(list(payouts), DISBURSEMENTS_SCHEMA))


def test_segment_history_extended_by_a_later_extract(spark, data_dir):
    raw = load_extracts(spark, os.path.join(data_dir, "sf0.001")).payments
    early, late = raw.where("created_at < '2026-05-01'"), raw.where("created_at >= '2026-04-20'")
    before = stage_payments(early)
    after = merge_staged_payments(before, late)
    extended = retention.extend_sender_segments(retention.sender_segments(before), before, after,
                                                late.select(F.col("id").alias("payment_id")))
    assert rows(extended) == rows(retention.sender_segments(stage_payments(raw)))


def test_segments_of_one_sender(spark):
    days = [(1, 1), (1, 20), (2, 19), (4, 1)]  # 19, 30 and 41 days apart
    paid = [payment(f"P{i}", "u1", "CARD", "SUCCESSFUL", 5, ts(m, d, 9, 0)) for i, (m, d) in enumerate(days)]
    paid.append(payment("P9", "u2", "CARD", "FAILED", 5, ts(5, 1, 9, 0)))
    got = retention.sender_segments(stage_payments(spark.createDataFrame(paid, PAYMENTS_SCHEMA))).orderBy("valid_from")
    assert [(r["segment"], r["valid_from"].strftime("%m-%d"), r["is_current"]) for r in got.collect()] == [
        ("NEW", "01-01", False), ("ACTIVE", "01-20", False), ("INACTIVE", "03-21", False), ("ACTIVE", "04-01", False),
        ("INACTIVE", "05-01", True)]


def test_rates_are_carried_over_days_without_quotes(spark):
    quotes = spark.createDataFrame(
        [(1, "mxn", Decimal(16), ts(1, 9, 8, 0)), (2, "MXN", Decimal(18), ts(1, 9, 9, 0)), (3, "MXN", None, ts(1, 10, 9, 0)),
         (4, "MXN", Decimal(0), ts(1, 10, 9, 0)), (5, "MXN", Decimal(20), ts(1, 11, 9, 0))], MARKET_RATES_SCHEMA)
    wanted = spark.createDataFrame([("MXN", dt.date(2026, 1, d)) for d in (8, 9, 10, 11, 30)] + [("GTQ", dt.date(2026, 1, 9))],
                                   "currency_code string, day date")
    got = {(r["currency_code"], r["day"].day): r["market_rate"]
           for r in exchange.rates_as_of(wanted, exchange.daily_market_rates(quotes)).collect()}
    assert got == {("MXN", 8): None, ("MXN", 9): 17.0, ("MXN", 10): 17.0, ("MXN", 11): 20.0, ("MXN", 30): 20.0,
                   ("GTQ", 9): None}


def test_a_rate_exactly_at_the_limit_is_no_drop(spark):
    cases = [("a", True, dt.datetime(2026, 1, 1, 12))] * 9 + [("a", False, dt.datetime(2026, 1, 1, 12))]
    later = [("a", i < 8, dt.datetime(2026, 1, 28, 12)) for i in range(10)]  # 0.9 before, 0.8 now
    gone = [("a", False, dt.datetime(2026, 3, 28, 12))] * 10  # nothing within the 28 days before
    frame = spark.createDataFrame(cases + later + gone, "payment_method string, is_successful boolean, created_at timestamp")
    none = spark.createDataFrame([], "provider string, is_completed boolean, created_at timestamp")

    def drops(limit):
        return [r["is_drop"] for r in monitoring.daily_drop_alerts(frame, none, max_drop=limit).orderBy("date_day").collect()]
    assert drops(0.1) == [False, False, False]
    assert drops(0.09) == [False, True, False]


def test_marts_that_do_not_add_up_are_refused(spark):
    for name in ("mart_user_cohorts", "mart_data_quality", "no_mart"):
        with pytest.raises(ValueError, match=name):
            analyses.rollup_mart(spark.range(1), name, ["id"])


def test_corridors_without_a_country_or_currency_stay_apart(spark):
    day = ts(3, 1, 8, 0)
    made = extracts(spark, [payment(f"P{i}", "u1", "CARD", "SUCCESSFUL", 50, day) for i in (1, 2)],
                    [receipt("R1", "P1", "u1", None, "MXN", 17, 50, 0, 0, day),
                     receipt("R2", "P2", "u1", "MX", None, 17, 50, 0, 0, day)],
                    [payout(r, "u1", "PAID", "MX", "MXN", Decimal(850), day, day) for r in ("R1", "R2")])
    got = RemittanceModel(spark, made).mart_payout_performance.collect()
    assert {(r["corridor_name"], r["country_code"], r["currency_code"]) for r in got} == {(None, None, "MXN"), (None, "MX", None)}


def test_the_calendar_is_that_of_the_utc_year(spark, monkeypatch):
    import time
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        made = extracts(spark, [payment("P1", "u1", "CARD", "SUCCESSFUL", 5, ts(1, 1, 2, 0))])
        assert RemittanceModel(spark, made).calendar == (dt.date(2026, 1, 1), dt.date(2026, 12, 31))
    finally:
        monkeypatch.undo()
        time.tzset()
