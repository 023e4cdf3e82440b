"""Each job against its DuckDB reference query over the same extracts."""

import os

import pytest

from oracle import compare
from remitflow import jobs
from remitflow.plans import (analyses, checks, exchange, facts, history, insights, marts, metrics,
                             monitoring, payouts, retention, staging)

CASES = {
    jobs.stage_payments: staging.STAGE_PAYMENTS_SQL,
    jobs.stage_receipts: staging.STAGE_RECEIPTS_SQL,
    jobs.stage_disbursements: staging.STAGE_DISBURSEMENTS_SQL,
    jobs.build_payment_attempts: facts.BUILD_PAYMENT_ATTEMPTS_SQL,
    jobs.build_transfers: facts.BUILD_TRANSFERS_SQL,
    jobs.build_user_activity: facts.BUILD_USER_ACTIVITY_SQL,
    jobs.dim_date: facts.DIM_DATE_SQL,
    jobs.time_spine: facts.TIME_SPINE_SQL,
    jobs.dim_corridor: facts.DIM_CORRIDOR_SQL,
    jobs.dim_payment_method: facts.DIM_PAYMENT_METHOD_SQL,
    jobs.dim_payment_status: facts.DIM_PAYMENT_STATUS_SQL,
    jobs.dim_disbursement_status: facts.DIM_DISBURSEMENT_STATUS_SQL,
    jobs.dim_payout_provider: facts.DIM_PAYOUT_PROVIDER_SQL,
    jobs.dim_user: facts.DIM_USER_SQL,
    jobs.fct_payments: facts.FCT_PAYMENTS_SQL,
    jobs.fct_disbursements: facts.FCT_DISBURSEMENTS_SQL,
    jobs.mart_finance_daily: marts.MART_FINANCE_DAILY_SQL,
    jobs.mart_payment_conversion: marts.MART_PAYMENT_CONVERSION_SQL,
    jobs.mart_payout_performance: marts.MART_PAYOUT_PERFORMANCE_SQL,
    jobs.mart_user_cohorts: marts.MART_USER_COHORTS_SQL,
    jobs.mart_user_daily: marts.MART_USER_DAILY_SQL,
    jobs.mart_risk: marts.MART_RISK_SQL,
    jobs.mart_data_quality: marts.MART_DATA_QUALITY_SQL,
}
for name, sql in metrics.METRIC_QUERY_SQL.items():
    CASES[getattr(jobs, name)] = sql
for catalogue in (checks.CHECK_SQL, analyses.ANALYSIS_SQL,
                  insights.INSIGHT_SQL):
    for name, sql in catalogue.items():
        CASES[getattr(jobs, name)] = sql
CASES[jobs.payment_status_history] = history.PAYMENT_STATUS_HISTORY_SQL
CASES |= {
    jobs.fx_margin_by_corridor: exchange.FX_MARGIN_BY_CORRIDOR_SQL,
    jobs.payout_time_in_status: monitoring.PAYOUT_TIME_IN_STATUS_SQL,
    jobs.daily_drop_alerts: monitoring.DAILY_DROP_ALERTS_SQL,
    jobs.retention_curve: retention.RETENTION_CURVE_SQL,
    jobs.corridor_speed_and_retention: retention.CORRIDOR_SPEED_AND_RETENTION_SQL,
    jobs.sender_segment_history: retention.SENDER_SEGMENT_HISTORY_SQL,
    jobs.data_quality_rollup: marts.DATA_QUALITY_ROLLUP_SQL,
    jobs.provider_settlement: payouts.PROVIDER_SETTLEMENT_SQL,
    jobs.unowed_payouts: payouts.UNOWED_PAYOUTS_SQL,
    jobs.provider_refunds_and_disputes: payouts.PROVIDER_REFUNDS_AND_DISPUTES_SQL,
}


def folders(data_dir):
    out = [os.path.join(data_dir, "sf0.001")]
    odd = os.path.join(data_dir, "odd")
    if os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("job", list(CASES), ids=lambda j: j.__name__)
def test_job_matches_reference(spark, data_dir, job):
    for folder in folders(data_dir):
        problems = compare(job(spark, folder), folder, CASES[job])
        assert not problems, f"{folder}: " + "\n".join(problems)
