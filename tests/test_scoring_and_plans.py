"""Dispute model on held-out rows, and plan properties that matter at scale."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from handmade import hand_case
from remitflow.plans import analyses, metrics, scoring
from remitflow.plans.model import RemittanceModel


def test_dispute_scores_are_chances_on_unseen_rows(spark):
    # Made-up payments: disputes are far more likely for cards.
    rng = random.Random(11)
    rows = []
    for i in range(4000):
        method = rng.choice(["CARD", "CASH", "ACH", "APPLE_PAY"])
        rows.append((f"p{i}", method, str(i % 4), str(i % 7), rng.uniform(2, 7), 0.0,
                     float(rng.random() < (0.2 if method == "CARD" else 0.01))))
    df = spark.createDataFrame(rows, "payment_id string, payment_method string, hour_band string, "
                                     "weekday string, log_amount double, state_reported double, label double")
    scores = scoring.dispute_risk_scores(df).join(df.select("payment_id", "payment_method"), "payment_id")
    got = {r["card"]: r for r in scores.groupBy((F.col("payment_method") == "CARD").alias("card")).agg(
        F.avg("dispute_score").alias("score"), F.avg(F.col("is_disputed").cast("int")).alias("rate")).collect()}
    assert got[True]["score"] == pytest.approx(got[True]["rate"], abs=0.03)
    assert got[False]["score"] == pytest.approx(got[False]["rate"], abs=0.01)


def test_dispute_scores_of_one_payment(spark):
    one = spark.createDataFrame([("p", "CARD", "1", "1", 3.0, 0.0, 1.0)], (
        "payment_id string, payment_method string, hour_band string, weekday string, log_amount double, "
        "state_reported double, label double"))
    assert [tuple(r) for r in scoring.dispute_risk_scores(one).collect()] == [("p", 1.0, True)]


def test_dispute_scores_cover_every_payment(spark, data_dir):
    m = RemittanceModel.from_folder(spark, os.path.join(data_dir, "sf0.1"))
    scores = scoring.dispute_risk_scores(scoring.dispute_features(m.fct_payments)).agg(
        F.count("dispute_score").alias("n"), F.min("dispute_score").alias("least"),
        F.max("dispute_score").alias("most"), F.avg("dispute_score").alias("mean"),
        F.avg(F.col("is_disputed").cast("int")).alias("rate")).first()
    assert scores["n"] == m.stg_payments.count()
    assert 0 <= scores["least"] <= scores["most"] <= 1
    assert scores["mean"] == pytest.approx(scores["rate"], rel=0.2)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return RemittanceModel.from_folder(spark, os.path.join(data_dir, "sf0.001"))


def test_marts_run_without_python(model):
    for name in ("mart_finance_daily", "mart_payment_conversion", "mart_payout_performance",
                 "mart_user_cohorts", "mart_user_daily", "mart_risk", "mart_data_quality"):
        plan = _plan(model.table(name))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_dedup_limits_each_key_before_the_shuffle(model):
    model.stg_payments.collect()
    plan = model.stg_payments._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def _scans(df):
    """Number of scans of each extract in the plan."""
    found = re.findall(r"FileScan parquet .*?(payments|receipts|disbursements)\.parquet", _plan(df))
    return {name: found.count(name) for name in set(found)}


def test_payment_questions_read_payments_only(model):
    tables = metrics.model_tables(model)
    by_method = metrics.metrics(tables, ["success_rate", "fraud_failure_rate"], ["payment_method__method"])
    for df in (model.mart_risk, model.mart_payment_conversion, by_method):
        assert _scans(df) == {"payments": 1}
        assert "error_code" not in _plan(df) and "reason:" not in _plan(df)


def test_analyses_read_their_mart_once(model):
    for df in (analyses.tpv_share(model.mart_finance_daily), analyses.seasonality(model.mart_finance_daily),
               analyses.revenue_concentration(model.mart_finance_daily)):
        assert _scans(df) == _scans(model.mart_finance_daily)
        assert _scans(df)["payments"] == _scans(df)["receipts"] == 1
    assert _scans(analyses.quality_trend(model.mart_data_quality)) == _scans(model.mart_data_quality)


def test_marts_do_not_join_dimensions(model):
    for name in ("mart_finance_daily", "mart_payment_conversion", "mart_payout_performance",
                 "mart_risk"):
        plan = model.table(name)._jdf.queryExecution().optimizedPlan().toString()
        assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan, name


def test_payout_marts_skip_free_text(model):
    plan = model.mart_payout_performance._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.split("\n") if "FileScan" in line and "disbursements" in line]
    assert scans and all("provider_status" not in line.split("ReadSchema")[1] for line in scans)


def test_transfers_take_payouts_from_stored_attempts(spark):
    plain, stored = (RemittanceModel(spark, hand_case(spark)) for _ in range(2))
    stored.replace("payment_attempts", stored.payment_attempts.checkpoint())
    assert stored.transfers._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1
    assert sorted(map(str, stored.transfers.collect())) == sorted(map(str, plain.transfers.collect())) != []
