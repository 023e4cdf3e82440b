"""The hand-worked case: every layer against figures computed by hand."""

import datetime as dt

import pytest

from handmade import hand_case
from remitflow.plans import checks
from remitflow.plans.metrics import metrics, model_tables
from remitflow.plans.model import RemittanceModel

JAN10 = dt.date(2026, 1, 10)
FEB05 = dt.date(2026, 2, 5)
JAN = dt.date(2026, 1, 1)
FEB = dt.date(2026, 2, 1)


@pytest.fixture(scope="module")
def model(spark):
    return RemittanceModel(spark, hand_case(spark))


def rows(df, *keys):
    return {tuple(r[k] for k in keys): r.asDict() for r in df.collect()}


def test_fact_sizes(model):
    assert model.fct_payments.count() == 6
    assert model.fct_transfers.count() == 4
    assert model.fct_disbursements.count() == 4


def test_corridor_key(model):
    keys = {r["corridor_name"]: r["corridor_key"] for r in model.dim_corridor.collect()}
    assert keys["MX-MXN"] == "fb18d8b8bcb735bce772e79e2f2ad17b"


def test_minutes(model):
    t = {r["payment_id"]: r["minutes_to_complete"] for r in model.fct_transfers.collect()}
    assert t["P1"] == 10 and t["P2"] == 50 and t["P5"] is None and t["P6"] is None
    d = {r["receipt_id"]: r["minutes_since_creation"] for r in model.fct_disbursements.collect()}
    assert d == {"R1": 9, "R2": None, "R3": 20, "R4": None}


def test_finance_daily(model):
    m = rows(model.mart_finance_daily, "date_day")
    assert m[(JAN10,)]["transfers_count"] == 1
    assert m[(JAN10,)]["tpv_usd"] == pytest.approx(102.99)
    assert m[(JAN10,)]["net_revenue_usd"] == pytest.approx(2.99)
    feb = m[(FEB05,)]
    assert feb["transfers_count"] == 2 and feb["tpv_usd"] == pytest.approx(265.98)
    assert feb["fee_revenue_usd"] == pytest.approx(2.99)
    assert feb["net_revenue_usd"] == pytest.approx(-2.01)
    assert feb["avg_ticket_usd"] == pytest.approx(132.99)


def test_payment_conversion(model):
    m = rows(model.mart_payment_conversion, "date_day", "payment_method")[(JAN10, "CARD")]
    assert m["payments_count"] == 3
    assert m["success_rate"] == pytest.approx(1 / 3)
    assert m["refund_rate"] == pytest.approx(1 / 3)
    assert m["failed_fraud_risk_count"] == 1


def test_payout_performance(model):
    m = [r for r in model.mart_payout_performance.collect() if r["date_day"] == FEB05]
    assert len(m) == 1
    r = m[0]
    assert r["attempts_count"] == 2
    assert r["completion_rate"] == pytest.approx(0.5)
    assert r["retry_rate"] == pytest.approx(0.5)
    assert r["avg_minutes_to_complete"] == pytest.approx(20)
    assert r["median_minutes_to_complete"] == 20


def test_user_cohorts(model):
    m = rows(model.mart_user_cohorts, "cohort_month", "activity_month")
    assert set(m) == {(JAN, JAN), (JAN, FEB), (FEB, FEB)}
    assert m[(JAN, JAN)]["active_users"] == 1 and m[(JAN, JAN)]["tpv_usd"] == pytest.approx(102.99)
    assert m[(JAN, FEB)]["active_users"] == 1 and m[(JAN, FEB)]["tpv_usd"] == pytest.approx(202.99)
    assert m[(FEB, FEB)]["active_users"] == 2 and m[(FEB, FEB)]["tpv_usd"] == pytest.approx(142.99)
    assert all(r["retention_rate"] == 1 for r in m.values())


def test_user_daily(model):
    m = rows(model.mart_user_daily, "user_id", "days_since_first_payment")
    assert set(m) == {("u1", 0), ("u1", 26), ("u3", 0)}
    assert m[("u1", 26)]["retried_count"] == 1 and m[("u1", 26)]["disputed_count"] == 1


def test_risk(model):
    m = rows(model.mart_risk, "payment_month", "payment_method")
    jan, feb = m[(JAN, "CARD")], m[(FEB, "CARD")]
    assert jan["refund_rate"] == pytest.approx(0.5)
    assert jan["fraud_failure_rate"] == pytest.approx(1 / 3)
    assert feb["dispute_rate"] == pytest.approx(0.5)
    assert feb["disputed_amount_usd"] == pytest.approx(202.99)


def test_data_quality(model):
    m = rows(model.mart_data_quality, "month", "issue_type")
    assert m[(JAN, "UPDATED_BEFORE_CREATED")]["affected_pct"] == pytest.approx(0.5)
    assert m[(FEB, "FEE_NOT_RECORDED")]["affected_pct"] == pytest.approx(0.5)
    assert m[(FEB, "FEE_NOT_RECORDED")]["net_diff_usd"] == pytest.approx(2.99)
    assert m[(FEB, "MISSING_FK")]["affected_pct"] == pytest.approx(0.5)
    assert m[(FEB, "MISSING_FK")]["net_diff_usd"] == pytest.approx(62.99)
    assert m[(FEB, "PAYOUT_NOT_CREATED")]["affected_pct"] == pytest.approx(1 / 3)
    assert m[(FEB, "PAYOUT_NOT_CREATED")]["abs_diff_usd"] == pytest.approx(80.0)
    assert m[(FEB, "UPDATED_AT_NULL")]["affected_pct"] == pytest.approx(0.5)
    assert len(m) == 5


def test_metrics_ungrouped(model):
    r = metrics(model_tables(model), ["tpv_usd", "successful_amount_usd", "avg_minutes_to_complete",
                                      "avg_minutes_payment_to_payout"]).collect()[0]
    assert r["tpv_usd"] == pytest.approx(368.97)
    assert r["successful_amount_usd"] == pytest.approx(448.97)
    assert r["avg_minutes_to_complete"] == pytest.approx(14.5)
    assert r["avg_minutes_payment_to_payout"] == pytest.approx(30)


def test_senders_in_february(model):
    out = metrics(model_tables(model), ["active_senders", "new_senders", "returning_senders"],
                  ["metric_time__month"])
    feb = rows(out, "metric_time__month")[(FEB,)]
    assert feb["active_senders"] == 2 and feb["new_senders"] == 2 and feb["returning_senders"] == 0


def test_checks(model):
    assert checks.check_tpv_reconciles(model.fct_transfers, model.stg_payments,
                                       model.stg_receipts).count() == 0
    marts = {m: model.table(m) for m in checks.MART_GRAINS}
    assert checks.check_mart_grains(marts).count() == 0
    assert checks.check_rates_in_range(marts).count() == 0
    assert checks.check_payment_matches_receipt(model.stg_payments, model.stg_receipts).count() == 0
    assert checks.check_payment_non_negative(model.stg_payments).count() == 0
    assert checks.check_receipt_amounts(model.stg_receipts).count() == 0
    broken = checks.relationship_violations(model.stg_receipts, model.stg_payments,
                                            model.stg_disbursements).collect()
    assert [(r["receipt_id"], r["relationship"], r["severity"]) for r in broken] == [
        ("R5", "DISBURSEMENT", "warn")]
