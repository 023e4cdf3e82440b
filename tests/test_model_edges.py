"""Edge cases of the model: calendar bounds, zero divisors, unreachable
dimensions, filtered metrics and empty extracts. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from handmade import hand_case, payment, receipt, ts
from remitflow.plans.metrics import metrics, model_tables
from remitflow.plans.model import RemittanceModel
from remitflow.sources.extracts import Extracts
from remitflow.sources.schemas import DISBURSEMENTS_SCHEMA, PAYMENTS_SCHEMA, RECEIPTS_SCHEMA


def test_outside_calendar_vanishes_from_daily_marts_only(spark):
    base = hand_case(spark)
    late = dt.datetime(2025, 12, 31, 23, 0, tzinfo=dt.timezone.utc)
    extra = spark.createDataFrame([payment("P7", "u4", "CARD", "SUCCESSFUL", "10.00", late)], PAYMENTS_SCHEMA)
    rec = spark.createDataFrame([receipt("R7", "P7", "u4", "MX", "MXN", 17, 10, 0, 0, late)], RECEIPTS_SCHEMA)
    model = RemittanceModel(spark, Extracts(base.payments.unionByName(extra),
                                            base.receipts.unionByName(rec), base.disbursements))
    assert model.calendar == (dt.date(2026, 1, 1), dt.date(2026, 12, 31))
    days = [r["date_day"] for r in model.mart_finance_daily.collect()]
    assert dt.date(2025, 12, 31) not in days
    months = [r["payment_month"] for r in model.mart_risk.collect()]
    assert dt.date(2025, 12, 1) in months


def test_zero_divisor_is_null(spark):
    model = RemittanceModel(spark, hand_case(spark))
    out = metrics(model_tables(model), ["take_rate", "promotion_intensity"], ["corridor__corridor_name"])
    rows = {r["corridor__corridor_name"]: r for r in out.collect()}
    assert rows["CR-CRC"]["take_rate"] is None          # only a refunded transfer
    assert rows["MX-MXN"]["promotion_intensity"] == pytest.approx(5 / 5.98)


def test_unreachable_dimension_is_rejected(spark):
    model = RemittanceModel(spark, hand_case(spark))
    with pytest.raises(ValueError):
        metrics(model_tables(model), ["payments_count"], ["corridor__country_name"])
    with pytest.raises(ValueError):
        metrics(model_tables(model), ["payout_attempts"], ["payment_method__method"])
    with pytest.raises(ValueError):
        metrics(model_tables(model), ["no_such_metric"])


def test_filtered_metric_is_null_without_matching_rows(spark):
    model = RemittanceModel(spark, hand_case(spark))
    out = metrics(model_tables(model), ["fraud_failed_payments", "failed_payments"],
                  ["payment_method__method"])
    rows = {r["payment_method__method"]: r for r in out.collect()}
    assert rows["CARD"]["fraud_failed_payments"] == 1
    assert rows["CASH"]["fraud_failed_payments"] is None
    assert rows["CASH"]["failed_payments"] == 0


def test_returning_senders_fill_missing_side(spark):
    model = RemittanceModel(spark, hand_case(spark))
    out = metrics(model_tables(model), ["new_senders", "active_senders", "returning_senders"],
                  ["metric_time__month"], ["metric_time__month"]).collect()
    jan = [r for r in out if r["metric_time__month"] == dt.date(2026, 1, 1)][0]
    assert jan["active_senders"] == 1 and jan["new_senders"] == 1 and jan["returning_senders"] == 0


def test_order_descending(spark):
    model = RemittanceModel(spark, hand_case(spark))
    out = metrics(model_tables(model), ["tpv_usd"], ["corridor__country_name"], ["-tpv_usd"]).collect()
    values = [r["tpv_usd"] for r in out]
    assert values == sorted(values, reverse=True)


def test_empty_extracts(spark):
    empty = Extracts(spark.createDataFrame([], PAYMENTS_SCHEMA), spark.createDataFrame([], RECEIPTS_SCHEMA),
                     spark.createDataFrame([], DISBURSEMENTS_SCHEMA))
    model = RemittanceModel(spark, empty, calendar=(dt.date(2026, 1, 1), dt.date(2026, 12, 31)))
    for name in ("mart_finance_daily", "mart_payment_conversion", "mart_payout_performance",
                 "mart_user_cohorts", "mart_user_daily", "mart_risk", "mart_data_quality"):
        assert model.table(name).count() == 0
    assert metrics(model_tables(model), ["tpv_usd"]).first()["tpv_usd"] is None


def test_zero_principal_receipts(spark):
    from remitflow.plans.checks import check_receipt_amounts

    rows = [receipt("R1", "P1", "u1", "MX", "MXN", 17, 0, 0, 5, ts(1, 1, 1, 0)),    # promotion covers it
            receipt("R2", "P2", "u1", "MX", "MXN", 17, 0, 0, 0, ts(1, 1, 1, 0)),    # nothing charged
            receipt("R3", "P3", "u1", "MX", "MXN", 0, 10, 0, 0, ts(1, 1, 1, 0))]    # zero rate
    staged = RemittanceModel(spark, Extracts(spark.createDataFrame([], PAYMENTS_SCHEMA),
                                             spark.createDataFrame(rows, RECEIPTS_SCHEMA),
                                             spark.createDataFrame([], DISBURSEMENTS_SCHEMA))).stg_receipts
    assert sorted(r[0] for r in check_receipt_amounts(staged).collect()) == ["R2", "R3"]


def test_checks_catch_injected_defects(spark):
    from remitflow.plans import checks

    base = hand_case(spark)
    neg = spark.createDataFrame([payment("P9", "u9", "CARD", "SUCCESSFUL", "-5.00", ts(3, 1, 1, 0))],
                                PAYMENTS_SCHEMA)
    model = RemittanceModel(spark, Extracts(base.payments.unionByName(neg), base.receipts,
                                            base.disbursements))
    assert [r[0] for r in checks.check_payment_non_negative(model.stg_payments).collect()] == ["P9"]
    dup = model.mart_finance_daily.unionByName(model.mart_finance_daily.limit(1))
    marts = {m: model.table(m) for m in checks.MART_GRAINS}
    marts["mart_finance_daily"] = dup
    assert checks.check_mart_grains(marts).count() == 1
    bad_rate = model.mart_risk.withColumn("refund_rate", F.lit(1.5))
    marts["mart_risk"] = bad_rate
    assert checks.check_rates_in_range(marts).filter("model = 'mart_risk'").count() == bad_rate.count()


def test_rollup_refuses_non_additive_columns(spark):
    from remitflow.plans.analyses import rollup_mart

    model = RemittanceModel(spark, hand_case(spark))
    with pytest.raises(ValueError):
        rollup_mart(model.mart_finance_daily, "mart_finance_daily", ["corridor_name"], ["active_senders"])
    risk = rollup_mart(model.mart_risk, "mart_risk", ["payment_method"]).collect()
    card = [r for r in risk if r["payment_method"] == "CARD"][0]
    assert card["refund_rate"] == pytest.approx(1 / 4)       # 1 refunded of 3 successful + 1 refunded
    assert card["payments_count"] == 5


def test_sender_metrics_match_row_level_join(spark, data_dir):
    import os

    from remitflow.plans import metrics as layer

    model = RemittanceModel.from_folder(spark, os.path.join(data_dir, "odd"))
    tables = model_tables(model)
    users = tables["users"].select("user_id", F.col("cohort_month").alias("cohort"),
                                   F.col("is_repeat_user").alias("repeat"))
    cases = {"transfers": ["tpv_usd", "active_senders", "transfers_count", "retried_transfers"],
             "payments": ["payments_count", "fraud_failed_payments", "disputed_amount_usd"]}
    for base, names in cases.items():
        got = metrics(tables, names, ["user__cohort_month__month", "user__is_repeat_user"])
        rows = tables[base].join(users, "user_id", "left").groupBy(
            F.trunc("cohort", "month").alias("user__cohort_month__month"),
            F.col("repeat").alias("user__is_repeat_user")).agg(
            *[layer.MEASURES[n].agg().alias(n) for n in names])
        key = ["user__cohort_month__month", "user__is_repeat_user"]
        mine = {tuple(r[k] for k in key): [r[n] for n in names] for r in got.collect()}
        brute = {tuple(r[k] for k in key): [r[n] for n in names] for r in rows.collect()}
        assert mine.keys() == brute.keys()
        for k in mine:
            for a, b in zip(mine[k], brute[k]):
                assert (a is None and b is None) or float(a) == pytest.approx(float(b))
