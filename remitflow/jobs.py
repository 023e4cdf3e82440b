"""Entry points: one job per question, each reading a folder of extracts.

Every job takes a SparkSession and the folder holding ``payments``,
``receipts`` and ``disbursements`` and returns a DataFrame. Jobs whose tables
are stored (attempts, transfers, facts, marts, the full build) write them in
full under ``output`` (by default a new folder inside the session's checkpoint
directory, so no call replaces what another returned) and return the stored
table.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.plans import (analyses, build, checks, exchange, history, insights, marts, metrics, monitoring,
                             payouts, profiling, retention, scoring)
from remitflow.plans.model import RemittanceModel
from remitflow.sources.extracts import load_extracts, read_market_rates
from remitflow.sources.sinks import publish_view, scratch_path, stored, write_table
from remitflow.streaming import jobs as streaming


def _stored(spark: SparkSession, df: DataFrame, name: str, output: str | None) -> DataFrame:
    """Store a table under ``output``, or where no other call writes."""
    if not output:
        return stored(df, name)
    return spark.read.parquet(write_table(df, os.path.join(output, name)))


def _model(spark: SparkSession, folder: str) -> RemittanceModel:
    return RemittanceModel.from_folder(spark, folder)


# ---- staging ------------------------------------------------------------------

def stage_payments(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(_model(spark, folder).stg_payments, "stg_payments")


def stage_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(_model(spark, folder).stg_receipts, "stg_receipts")


def stage_disbursements(spark: SparkSession, folder: str) -> DataFrame:
    return publish_view(_model(spark, folder).stg_disbursements, "stg_disbursements")


# ---- transformations ----------------------------------------------------------

ATTEMPT_COLUMNS = ["receipt_id", "payment_id", "disbursement_id", "user_id", "attempt_number",
                   "attempts_count", "is_last_attempt", "amount_charged_usd", "fee_usd",
                   "receipt_created_at", "has_disbursement", "disbursement_status_group",
                   "provider", "payer_name", "disbursement_created_at", "disbursement_updated_at"]

TRANSFER_COLUMNS = ["payment_id", "receipt_id", "disbursement_id", "user_id", "payment_status",
                    "attempts_count", "payment_amount_usd", "expected_amount_usd",
                    "amount_diff_usd", "has_amount_mismatch", "amount_mismatch_type",
                    "payout_status_group", "minutes_to_complete"]


def build_payment_attempts(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    stored = _stored(spark, _model(spark, folder).payment_attempts, "trf_payment_receipts", output)
    return stored.select(*ATTEMPT_COLUMNS)


def build_transfers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    stored = _stored(spark, _model(spark, folder).transfers, "trf_transfers", output)
    return stored.select(*TRANSFER_COLUMNS)


def build_user_activity(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _stored(spark, _model(spark, folder).user_activity, "trf_user_activity", output)


# ---- dimensions ---------------------------------------------------------------

def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_date


def time_spine(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).time_spine


def dim_corridor(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_corridor


def dim_payment_method(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_payment_method


def dim_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_payment_status


def dim_disbursement_status(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_disbursement_status


def dim_payout_provider(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_payout_provider


def dim_user(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder).dim_user


# ---- facts --------------------------------------------------------------------

FCT_PAYMENT_COLUMNS = ["payment_id", "user_id", "payment_created_date_key", "payment_method_key",
                       "payment_status_key", "amount_usd", "is_successful", "is_refunded",
                       "is_failed", "has_dispute_chargeback", "has_receipt",
                       "payout_attempts_count", "is_payout_not_created"]

FCT_DISBURSEMENT_COLUMNS = ["disbursement_id", "receipt_id", "payment_id", "user_id",
                            "disbursement_created_date_key", "corridor_key",
                            "disbursement_status_group", "is_completed", "attempt_number",
                            "attempts_count", "is_last_attempt", "minutes_since_creation"]


def fct_payments(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    stored = _stored(spark, _model(spark, folder).fct_payments, "fct_payments", output)
    return stored.select(*FCT_PAYMENT_COLUMNS)


def fct_disbursements(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    stored = _stored(spark, _model(spark, folder).fct_disbursements, "fct_disbursements", output)
    return stored.select(*FCT_DISBURSEMENT_COLUMNS)


def fct_transfers(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    return _stored(spark, _model(spark, folder).fct_transfers, "fct_transfers", output)


# ---- marts --------------------------------------------------------------------

def _mart(name: str):
    def job(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
        return _stored(spark, _model(spark, folder).table(name), name, output)
    job.__name__ = name
    job.__doc__ = f"Build and store {name} in full."
    return job


mart_finance_daily = _mart("mart_finance_daily")
mart_payment_conversion = _mart("mart_payment_conversion")
mart_payout_performance = _mart("mart_payout_performance")
mart_user_cohorts = _mart("mart_user_cohorts")
mart_user_daily = _mart("mart_user_daily")
mart_risk = _mart("mart_risk")
mart_data_quality = _mart("mart_data_quality")


# ---- metrics ------------------------------------------------------------------

def _metrics(spark: SparkSession, folder: str, names, by=(), order=()) -> DataFrame:
    return metrics.metrics(metrics.model_tables(_model(spark, folder)), names, by, order)


def monthly_tpv_take_rate_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """How much money moves each month, and at what take rate, by destination country."""
    return _metrics(spark, folder, ["tpv_usd", "fee_revenue_usd", "take_rate"],
                    ["metric_time__month", "corridor__country_name"],
                    ["metric_time__month", "corridor__country_name"])


def metrics_query(spark: SparkSession, folder: str, names=("tpv_usd", "take_rate"),
                  by=("metric_time__month", "corridor__country_name"),
                  order=("metric_time__month",)) -> DataFrame:
    """Any metric request: named metrics by dimensions and time grain."""
    return _metrics(spark, folder, list(names), list(by), list(order))


def metric_tpv_take_rate_by_month(spark, folder):
    return _metrics(spark, folder, ["tpv_usd", "take_rate"], ["metric_time__month"],
                    ["metric_time__month"])


def metric_corridor_revenue(spark, folder):
    return _metrics(spark, folder, ["tpv_usd", "net_revenue_usd", "take_rate"],
                    ["corridor__country_name"], ["-tpv_usd"])


def metric_promotion_by_subregion(spark, folder):
    return _metrics(spark, folder, ["promotion_intensity", "net_take_rate"], ["corridor__subregion"])


def metric_conversion_by_method(spark, folder):
    return _metrics(spark, folder, ["success_rate", "refund_rate"], ["payment_method__method"])


def metric_failures_by_category(spark, folder):
    return _metrics(spark, folder, ["failed_payments"], ["payment_status__failure_category"])


def metric_failed_amount_by_method(spark, folder):
    return _metrics(spark, folder, ["failed_amount_usd", "recoverable_failure_share"],
                    ["payment_method__method"])


def metric_provider_performance(spark, folder):
    return _metrics(spark, folder, ["completion_rate", "payout_failure_rate",
                                    "median_minutes_to_complete"], ["payout_provider__provider"])


def metric_payer_failures(spark, folder):
    return _metrics(spark, folder, ["payout_failure_rate", "payout_attempts"],
                    ["payout_provider__payer_name"])


def metric_delivery_time_by_country(spark, folder):
    return _metrics(spark, folder, ["avg_minutes_payment_to_payout"], ["corridor__country_name"])


def metric_senders_by_month(spark, folder):
    return _metrics(spark, folder, ["new_senders", "active_senders", "returning_senders"],
                    ["metric_time__month"], ["metric_time__month"])


def metric_repeat_rate_by_cohort(spark, folder):
    return _metrics(spark, folder, ["repeat_rate"], ["user__cohort_month__month"])


def metric_risk_by_method(spark, folder):
    return _metrics(spark, folder, ["dispute_rate", "fraud_failure_rate"], ["payment_method__method"])


def metric_dispute_rate_by_cohort(spark, folder):
    return _metrics(spark, folder, ["dispute_rate"], ["user__cohort_month__month"])


# ---- checks -------------------------------------------------------------------

def _staged(m: RemittanceModel) -> dict[str, DataFrame]:
    return {"payments": m.stg_payments, "receipts": m.stg_receipts,
            "disbursements": m.stg_disbursements}


#: What all marts are made of; stored once, so that a job over all marts reads each extract once.
MART_INPUTS = ("stg_payments", "stg_receipts", "stg_disbursements", "fct_payments", "fct_disbursements",
               "fct_transfers")


def _marts(m: RemittanceModel) -> dict[str, DataFrame]:
    return {name: m.table(name) for name in checks.MART_GRAINS}


def check_duplicate_ids(spark, folder):
    e = load_extracts(spark, folder)
    return checks.duplicate_ids({"payments": e.payments, "receipts": e.receipts,
                                 "disbursements": e.disbursements})


def check_accepted_values(spark, folder):
    return checks.accepted_value_violations(_staged(_model(spark, folder)))


def check_relationships(spark, folder):
    m = _model(spark, folder)
    return checks.relationship_violations(m.stg_receipts, m.stg_payments, m.stg_disbursements)


def check_required_fields(spark, folder):
    return checks.required_field_violations(_staged(_model(spark, folder)))


def check_tpv_reconciles(spark, folder):
    m = _model(spark, folder)
    return checks.check_tpv_reconciles(m.transfers, m.stg_payments, m.stg_receipts)


def check_mart_grains(spark, folder):
    return checks.check_mart_grains(_marts(_model(spark, folder).checkpointed(MART_INPUTS)))


def check_rates_in_range(spark, folder):
    return checks.check_rates_in_range(_marts(_model(spark, folder).checkpointed(MART_INPUTS)))


def check_payment_matches_receipt(spark, folder):
    m = _model(spark, folder)
    return checks.check_payment_matches_receipt(m.stg_payments, m.stg_receipts)


def check_payment_non_negative(spark, folder):
    return checks.check_payment_non_negative(_model(spark, folder).stg_payments)


def check_receipt_amounts(spark, folder):
    return checks.check_receipt_amounts(_model(spark, folder).stg_receipts)


def _singular(m: RemittanceModel, include_model: bool) -> list[checks.SingularTest]:
    tests = [
        checks.SingularTest("check_payment_matches_receipt", "warn",
                            checks.check_payment_matches_receipt(m.stg_payments, m.stg_receipts)),
        checks.SingularTest("check_payment_non_negative", "warn",
                            checks.check_payment_non_negative(m.stg_payments)),
        checks.SingularTest("check_receipt_amounts", "warn",
                            checks.check_receipt_amounts(m.stg_receipts)),
    ]
    if include_model:
        marts = _marts(m)
        tests += [
            checks.SingularTest("check_tpv_reconciles", "error",
                                checks.check_tpv_reconciles(m.fct_transfers, m.stg_payments,
                                                            m.stg_receipts)),
            checks.SingularTest("check_mart_grains", "error", checks.check_mart_grains(marts)),
            checks.SingularTest("check_rates_in_range", "error", checks.check_rates_in_range(marts)),
        ]
    return tests


def staging_check_report(spark, folder):
    """Pass, warn or error for every declared check of the staged extracts."""
    m = _model(spark, folder)
    tables = {f"stg_{k}": v for k, v in _staged(m).items()}
    declared = checks.evaluate_tests(tables, list(checks.STAGING_TESTS))
    return declared.unionByName(checks.singular_report(_singular(m, False)))


def data_check_report(spark, folder):
    """Pass, warn or error for every declared test over raw, staged and modeled tables.

    The model is checkpointed table by table first, so the tests scan stored
    tables rather than recomputing each one's lineage.
    """
    m = _model(spark, folder).checkpointed()
    e = m.extracts
    tables = {"payments": e.payments, "receipts": e.receipts, "disbursements": e.disbursements}
    tables.update({f"stg_{k}": v for k, v in _staged(m).items()})
    tables.update({name: m.table(name) for name in build.DEPENDENCIES})
    tests = list(checks.SOURCE_TESTS) + list(checks.STAGING_TESTS) + list(checks.MODEL_TESTS)
    declared = checks.evaluate_tests(tables, tests)
    return declared.unionByName(checks.singular_report(_singular(m, True)))


# ---- profiles -----------------------------------------------------------------

def profile_duplicates(spark, folder):
    e = load_extracts(spark, folder)
    return profiling.profile_duplicates({"payments": e.payments, "receipts": e.receipts,
                                         "disbursements": e.disbursements})


def profile_cardinality(spark, folder):
    m = _model(spark, folder)
    return profiling.profile_cardinality(m.stg_payments, m.stg_receipts)


def profile_orphans(spark, folder):
    m = _model(spark, folder)
    return profiling.profile_orphans(m.stg_payments, m.stg_receipts, m.stg_disbursements)


def profile_identity(spark, folder):
    m = _model(spark, folder)
    return profiling.profile_identity(m.stg_payments, m.stg_receipts, m.stg_disbursements)


def profile_time_order(spark, folder):
    m = _model(spark, folder)
    return profiling.profile_time_order(m.stg_payments, m.stg_receipts, m.stg_disbursements)


def profile_retry_inflation(spark, folder):
    m = _model(spark, folder)
    return profiling.profile_retry_inflation(m.stg_payments, m.payment_attempts)


def profile_status_matrix(spark, folder):
    return profiling.profile_status_matrix(_model(spark, folder).transfers)


def profile_fx(spark, folder, tolerance: float = 0.01):
    return profiling.profile_fx(_model(spark, folder).payment_attempts, tolerance)


def profile_completeness(spark, folder):
    return profiling.profile_completeness(_staged(_model(spark, folder)))


# ---- analyses -----------------------------------------------------------------

def retention_at(spark, folder):
    return analyses.retention_at(_model(spark, folder).mart_user_cohorts)


def cohort_lifetime_value(spark, folder):
    return analyses.cohort_lifetime_value(_model(spark, folder).mart_user_cohorts)


def new_vs_returning(spark, folder):
    return analyses.new_vs_returning(_model(spark, folder).mart_user_daily)


def time_to_second_payment(spark, folder):
    return analyses.time_to_second_payment(_model(spark, folder).mart_user_daily)


def purchase_frequency(spark, folder):
    return analyses.purchase_frequency(_model(spark, folder).mart_user_daily)


def multi_route_users(spark, folder):
    return analyses.multi_route_users(_model(spark, folder).mart_user_daily)


def top_users(spark, folder, n: int = 100):
    m = _model(spark, folder)
    return analyses.top_users(m.dim_user, m.mart_user_daily, n)


def dormant_users(spark, folder, as_of: dt.date = dt.date(2026, 9, 30)):
    return analyses.dormant_users(_model(spark, folder).mart_user_daily, as_of)


def acquisition_corridors(spark, folder):
    return analyses.acquisition_corridors(_model(spark, folder).fct_transfers)


def disputes_per_user(spark, folder):
    return analyses.disputes_per_user(_model(spark, folder).mart_user_daily)


def growth_drivers(spark, folder):
    return analyses.growth_drivers(_model(spark, folder).mart_user_daily)


def finance_monthly_rollup(spark, folder):
    return analyses.finance_monthly_rollup(_model(spark, folder).mart_finance_daily)


def tpv_growth(spark, folder, grain: str = "month"):
    return analyses.tpv_growth(_model(spark, folder).mart_finance_daily, grain)


def cumulative_tpv(spark, folder):
    return analyses.cumulative_tpv(_model(spark, folder).mart_finance_daily)


def tpv_share(spark, folder):
    return analyses.tpv_share(_model(spark, folder).mart_finance_daily)


def revenue_concentration(spark, folder, n: int = 5):
    return analyses.revenue_concentration(_model(spark, folder).mart_finance_daily, n)


def seasonality(spark, folder):
    return analyses.seasonality(_model(spark, folder).mart_finance_daily)


def failure_mix(spark, folder):
    return analyses.failure_mix(_model(spark, folder).mart_payment_conversion)


def provider_ranking(spark, folder):
    return analyses.provider_ranking(_model(spark, folder).mart_payout_performance)


def cancellations_vs_refunds(spark, folder):
    m = _model(spark, folder)
    return analyses.cancellations_vs_refunds(m.mart_payout_performance, m.mart_payment_conversion)


def revenue_at_risk(spark, folder):
    m = _model(spark, folder)
    return analyses.revenue_at_risk(m.mart_payment_conversion, m.mart_risk, m.mart_data_quality)


def quality_trend(spark, folder):
    return analyses.quality_trend(_model(spark, folder).mart_data_quality)


# ---- further questions ----------------------------------------------------------

def tpv_pareto_senders(spark, folder):
    return insights.tpv_pareto_senders(_model(spark, folder).dim_user)


def churn_reactivation(spark, folder):
    return insights.churn_reactivation(_model(spark, folder).fct_payments)


def delivery_time_percentiles(spark, folder, sla_minutes: int = 60):
    return insights.delivery_time_percentiles(_model(spark, folder).fct_disbursements, sla_minutes)


def milestone_funnel(spark, folder):
    m = _model(spark, folder)
    return insights.milestone_funnel(m.fct_payments, m.transfers)


def fraud_by_corridor(spark, folder):
    return insights.fraud_by_corridor(_model(spark, folder).fct_transfers)


def data_freshness(spark, folder):
    e = load_extracts(spark, folder)
    return insights.data_freshness({"payments": e.payments, "receipts": e.receipts,
                                    "disbursements": e.disbursements})


def approx_active_senders(spark, folder):
    m = _model(spark, folder)
    return insights.approx_active_senders(m.fct_transfers, m.calendar)


def shared_beneficiary_groups(spark, folder):
    return insights.shared_beneficiary_groups(_model(spark, folder).stg_receipts)


def dispute_risk_scores(spark, folder):
    return scoring.dispute_risk_scores(scoring.dispute_features(_model(spark, folder).fct_payments))


# ---- history and streams ----------------------------------------------------------

def payment_status_history(spark, folder, output: str | None = None):
    history_table = history.payment_status_history(load_extracts(spark, folder).payments)
    return _stored(spark, history_table, "payment_status_history", output)


def streaming_payment_state(spark, folder, state: str | None = None):
    """Payment state from the stream; a later call with the same ``state`` folder resumes."""
    run = state or scratch_path(spark, "payment-state")
    return streaming.stream_payment_state(spark, folder, os.path.join(run, "state"),
                                          os.path.join(run, "checkpoint"))


def streaming_stuck_payouts(spark, folder, hours: int = 24, state: str | None = None):
    """Stuck payouts from the stream; a later call with the same ``state`` folder resumes."""
    run = state or scratch_path(spark, "stuck-payouts")
    return streaming.stream_stuck_payouts(spark, folder, os.path.join(run, "state"),
                                          os.path.join(run, "checkpoint"), hours)


def streaming_daily_volume(spark, folder, state: str | None = None):
    """Daily volume from the streams; a later call with the same ``state`` folder resumes."""
    run = state or scratch_path(spark, "daily-volume")
    return streaming.stream_daily_volume(spark, folder, os.path.join(run, "out"),
                                         os.path.join(run, "checkpoint"))


def full_build(spark, folder, output: str | None = None, stop_on_error: bool = False):
    """Rebuild every table from the three extracts, running all checks."""
    out = output or scratch_path(spark, "build")
    result = build.full_build(_model(spark, folder), out, stop_on_error)
    return build.build_summary(result)


def payout_retry_outcomes(spark, folder):
    return insights.payout_retry_outcomes(_model(spark, folder).fct_disbursements)


def corridor_fx_drift(spark, folder):
    return insights.corridor_fx_drift(_model(spark, folder).stg_receipts)


def fx_margin_by_corridor(spark, folder):
    quotes = read_market_rates(spark, os.path.join(folder, "market_rates.parquet"))
    return exchange.fx_margin_by_corridor(_model(spark, folder).transfers, quotes)


def payout_time_in_status(spark, folder):
    return monitoring.payout_time_in_status(load_extracts(spark, folder).disbursements)


def daily_drop_alerts(spark, folder, days: int = 28, min_cases: int = 10, max_drop: float = 0.1):
    m = _model(spark, folder)
    return monitoring.daily_drop_alerts(m.fct_payments, m.fct_disbursements, days, min_cases, max_drop)


def retention_curve(spark, folder):
    return retention.retention_curve(_model(spark, folder).mart_user_cohorts)


def corridor_speed_and_retention(spark, folder):
    return retention.corridor_speed_and_retention(_model(spark, folder).transfers)


def sender_segment_history(spark, folder, idle_days: int = 30, output: str | None = None):
    segments = retention.sender_segments(_model(spark, folder).stg_payments, idle_days)
    return _stored(spark, segments, "sender_segment_history", output)


def data_quality_rollup(spark, folder, period: str = "quarter"):
    m = _model(spark, folder)
    return marts.data_quality_rollup(m.fct_transfers, m.fct_payments, m.stg_disbursements, period)


def provider_settlement(spark, folder):
    m = _model(spark, folder)
    return payouts.provider_settlement(m.stg_disbursements, m.stg_receipts)


def unowed_payouts(spark, folder):
    m = _model(spark, folder)
    return payouts.unowed_payouts(m.stg_payments, m.payment_attempts)


def provider_refunds_and_disputes(spark, folder):
    m = _model(spark, folder)
    return payouts.provider_refunds_and_disputes(m.fct_disbursements, m.fct_transfers)


def structuring_alerts(spark, folder, limit_usd: int = 1000, hours: int = 24):
    return monitoring.structuring_alerts(_model(spark, folder).stg_payments, limit_usd, hours)
