"""The seven KPI marts, each one aggregation over a fact.

Dimension attributes come from the fact's own natural columns, so no mart
shuffles a fact towards a dimension; the calendar dimension reduces to a date
range filter. Money is summed as decimal and turned into double once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions import count_when, lookups, ratio
from remitflow.functions.lookups import CONVERSION_FAILURE_COLUMNS
from remitflow.plans.dimensions import corridor_columns

Calendar = tuple[dt.date, dt.date]


def _money(c: Column) -> Column:
    return c.cast("double")


def in_calendar(ts: str, calendar: Calendar) -> Column:
    start, end = calendar
    return F.to_date(F.col(ts)).between(F.lit(start), F.lit(end))


def month_of(ts: str | Column) -> Column:
    return period_of(ts, "month")


def period_of(ts: str | Column, period: str) -> Column:
    """First day of the UTC week, month, quarter or year of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.trunc(F.to_date(c), period)


def mart_finance_daily(fct_transfers: DataFrame, calendar: Calendar) -> DataFrame:
    """Successful transfers by day, corridor and payment method."""
    t = fct_transfers.filter(
        F.coalesce(F.col("is_successful_payment"), F.lit(False))
        & in_calendar("payment_created_at", calendar)
        & F.col("country_code").isNotNull() & F.col("currency_code").isNotNull())
    g = (t.groupBy(F.to_date("payment_created_at").alias("date_day"),
                   "country_code", "currency_code", "payment_method")
         .agg(F.count(F.lit(1)).alias("transfers_count"),
              F.count_distinct("user_id").alias("active_senders"),
              F.sum("payment_amount_usd").alias("tpv"),
              F.sum("amount_charged_usd").alias("principal"),
              F.sum("fee_usd").alias("fees"),
              F.sum("promotion_amount_usd").alias("promos")))
    attrs = corridor_columns(F.col("country_code"), F.col("currency_code"))
    return g.select(
        "date_day", attrs["corridor_name"], "country_code", attrs["country_name"], "currency_code",
        "payment_method",
        lookups.method_category(F.col("payment_method")).alias("payment_method_category"),
        "transfers_count", "active_senders",
        _money(F.col("tpv")).alias("tpv_usd"),
        _money(F.col("principal")).alias("principal_usd"),
        _money(F.col("fees")).alias("fee_revenue_usd"),
        _money(F.col("promos")).alias("promotion_cost_usd"),
        _money(F.col("fees") - F.col("promos")).alias("net_revenue_usd"),
        ratio("fees", "tpv").alias("take_rate"),
        ratio("tpv", "transfers_count").alias("avg_ticket_usd"),
    )


def mart_payment_conversion(fct_payments: DataFrame, calendar: Calendar) -> DataFrame:
    """Payments by day and method: status counts, rates over all payments, failures by category."""
    p = fct_payments.filter(in_calendar("created_at", calendar))
    failed = F.col("is_failed")
    cat = F.col("failure_category")
    per_category = [
        count_when(failed & cat.isin(
            [name] if name != lookups.OTHER else [lookups.OTHER, "UNKNOWN_REASON"]))
        .alias(f"failed_{name.lower()}_count")
        for name in lookups.CONVERSION_FAILURE_COLUMNS]
    g = (p.groupBy(F.to_date("created_at").alias("date_day"), "payment_method")
         .agg(F.count(F.lit(1)).alias("payments_count"),
              F.count_if("is_successful").alias("successful_count"),
              F.count_if("is_failed").alias("failed_count"),
              F.count_if("is_refunded").alias("refunded_count"),
              F.sum("amount_usd").alias("attempted"),
              F.sum(F.when(F.col("is_successful"), F.col("amount_usd")).otherwise(F.lit(0)))
              .alias("successful"),
              *per_category))
    return g.select(
        "date_day", "payment_method",
        lookups.method_category(F.col("payment_method")).alias("payment_method_category"),
        "payments_count", "successful_count", "failed_count", "refunded_count",
        ratio("successful_count", "payments_count").alias("success_rate"),
        ratio("refunded_count", "payments_count").alias("refund_rate"),
        _money(F.col("attempted")).alias("attempted_amount_usd"),
        _money(F.col("successful")).alias("successful_amount_usd"),
        *[f"failed_{name.lower()}_count" for name in lookups.CONVERSION_FAILURE_COLUMNS],
    )


def mart_payout_performance(fct_disbursements: DataFrame, calendar: Calendar,
                            median_accuracy: int = 10000) -> DataFrame:
    """Payout attempts by day, provider and corridor, with completion minutes.

    The median is a value of the data whose rank is within 1/accuracy of the
    middle, from a mergeable sketch, so it is computed with partial
    aggregation like the counts.
    """
    d = fct_disbursements.filter(in_calendar("created_at", calendar))
    grp = F.col("disbursement_status_group")
    done_minutes = F.when(F.col("is_completed"), F.col("minutes_since_creation"))
    g = (d.groupBy(F.to_date("created_at").alias("date_day"), "provider",
                   "country_code", "currency_code")
         .agg(F.count(F.lit(1)).alias("attempts_count"),
              *[count_when(grp == F.lit(name)).alias(f"{name.lower()}_count")
                for name in ["COMPLETED", "FAILED", "CANCELLED", "IN_PROGRESS", "ON_HOLD"]],
              count_when(F.col("attempt_number") > 1).alias("retry_attempts_count"),
              F.avg(done_minutes).alias("avg_minutes_to_complete"),
              F.percentile_approx(done_minutes, 0.5, median_accuracy)
              .alias("median_minutes_to_complete")))
    attrs = corridor_columns(F.col("country_code"), F.col("currency_code"))
    return g.select(
        "date_day", "provider", attrs["corridor_name"], "country_code", attrs["country_name"],
        "currency_code",
        "attempts_count", "completed_count", "failed_count", "cancelled_count",
        "in_progress_count", "on_hold_count",
        ratio("completed_count", "attempts_count").alias("completion_rate"),
        "retry_attempts_count",
        ratio("retry_attempts_count", "attempts_count").alias("retry_rate"),
        F.col("avg_minutes_to_complete").cast("double").alias("avg_minutes_to_complete"),
        F.col("median_minutes_to_complete").cast("long").alias("median_minutes_to_complete"),
    )


def mart_user_cohorts(fct_payments: DataFrame, dim_user: DataFrame) -> DataFrame:
    """Successful payments by acquisition cohort and activity month.

    Payments are first reduced to one row per sender and month, so the join
    to senders moves at most one row per sender-month, whatever a single
    sender's volume.
    """
    per_user_month = (fct_payments.filter(F.col("is_successful") & F.col("user_id").isNotNull())
                      .groupBy("user_id", month_of("created_at").alias("activity_month"))
                      .agg(F.count(F.lit(1)).alias("payments"),
                           F.sum("amount_usd").alias("amount")))
    users = dim_user.filter(F.col("has_successful_payment")).select("user_id", "cohort_month")
    sizes = users.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_users"))
    activity = (per_user_month.join(users, "user_id", "inner")
                .groupBy("cohort_month", "activity_month")
                .agg(F.count(F.lit(1)).alias("active_users"),
                     F.sum("payments").alias("transfers_count"),
                     F.sum("amount").alias("tpv")))
    j = activity.join(sizes, "cohort_month", "inner")
    return j.select(
        "cohort_month", "activity_month",
        F.months_between("activity_month", "cohort_month").cast("long").alias("months_since_cohort"),
        "cohort_users", "active_users",
        ratio("active_users", "cohort_users").alias("retention_rate"),
        F.col("transfers_count").cast("long").alias("transfers_count"),
        _money(F.col("tpv")).alias("tpv_usd"),
        ratio("tpv", "cohort_users").alias("tpv_per_cohort_user_usd"),
    )


def mart_user_daily(fct_transfers: DataFrame, dim_user: DataFrame, calendar: Calendar) -> DataFrame:
    """Successful transfers by sender and day; the daily rollup runs before the sender join."""
    t = fct_transfers.filter(F.coalesce(F.col("is_successful_payment"), F.lit(False))
                             & in_calendar("payment_created_at", calendar))
    daily = (t.groupBy("user_id", F.to_date("payment_created_at").alias("date_day"))
             .agg(F.count(F.lit(1)).alias("transfers_count"),
                  F.count_distinct("payment_method_key").alias("payment_methods_used"),
                  F.count_distinct("corridor_key").alias("corridors_used"),
                  F.sum("payment_amount_usd").alias("tpv"),
                  F.sum("fee_usd").alias("fees"),
                  F.sum("promotion_amount_usd").alias("promos"),
                  count_when(F.col("is_retried")).alias("retried_count"),
                  count_when(F.col("has_dispute_chargeback")).alias("disputed_count")))
    users = dim_user.select("user_id", "first_successful_payment_date", "cohort_month")
    j = daily.join(users, "user_id", "inner")
    return j.select(
        "user_id", "date_day", "cohort_month",
        F.datediff("date_day", "first_successful_payment_date").cast("long")
        .alias("days_since_first_payment"),
        (F.col("date_day") == F.col("first_successful_payment_date")).alias("is_first_payment_day"),
        "transfers_count", "payment_methods_used", "corridors_used",
        _money(F.col("tpv")).alias("tpv_usd"),
        _money(F.col("fees")).alias("fee_revenue_usd"),
        _money(F.col("promos")).alias("promotion_cost_usd"),
        ratio("tpv", "transfers_count").alias("avg_ticket_usd"),
        "retried_count", "disputed_count",
    )


def mart_risk(fct_payments: DataFrame) -> DataFrame:
    """All payments by month and method: disputes, refunds and fraud failures."""
    disputed = F.col("has_dispute_chargeback")
    g = (fct_payments.groupBy(month_of("created_at").alias("payment_month"), "payment_method")
         .agg(F.count(F.lit(1)).alias("payments_count"),
              F.count_if("is_successful").alias("successful_count"),
              F.count_if(disputed).alias("disputed_count"),
              F.coalesce(F.sum(F.when(disputed, F.col("amount_usd"))), F.lit(0))
              .alias("disputed_amount"),
              F.count_if("is_refunded").alias("refunded_count"),
              count_when(F.col("is_failed") & (F.col("failure_category") == F.lit("FRAUD_RISK")))
              .alias("fraud_failed_count")))
    return g.select(
        "payment_month", "payment_method", "payments_count", "successful_count",
        "disputed_count",
        _money(F.col("disputed_amount")).alias("disputed_amount_usd"),
        ratio("disputed_count", "successful_count").alias("dispute_rate"),
        "refunded_count",
        ratio("refunded_count", F.col("successful_count") + F.col("refunded_count"))
        .alias("refund_rate"),
        "fraud_failed_count",
        ratio("fraud_failed_count", "payments_count").alias("fraud_failure_rate"),
    )


MISMATCH_TYPES = ["NEGATIVE_OR_ZERO_AMOUNT", "FEE_NOT_RECORDED", "RECEIPT_HIGHER", "OTHER"]


def _issue(check: str, issue: str, population: str, affected: str, total: str,
           net: str | None, absolute: str | None) -> Column:
    none = F.lit(None).cast("double")
    return F.struct(
        F.lit(check).alias("check_name"), F.lit(issue).alias("issue_type"),
        F.lit(population).alias("population"),
        F.col(affected).cast("long").alias("affected_records"),
        F.col(total).cast("long").alias("total_records"),
        (F.col(net).cast("double") if net else none).alias("net_diff_usd"),
        (F.col(absolute).cast("double") if absolute else none).alias("abs_diff_usd"))


def _unpivot(frame: DataFrame, issues: list[Column]) -> DataFrame:
    period = frame.columns[0]
    return (frame.select(period, F.explode(F.array(*issues)).alias("i"))
            .select(period, "i.*")
            .filter(F.col("affected_records") > 0)
            .select(period, "check_name", "issue_type", "population", "affected_records",
                    "total_records", ratio("affected_records", "total_records").alias("affected_pct"),
                    "net_diff_usd", "abs_diff_usd"))


def transfer_issues(fct_transfers: DataFrame, period: str = "month") -> DataFrame:
    """Amount mismatches, missing payouts and failed payments with a receipt, by month.

    One conditional aggregate per period yields the issue counts and the
    period's number of transfers together; the issues are then unpivoted.
    """
    mismatch = F.coalesce(F.col("has_amount_mismatch"), F.lit(False))
    amount = F.col("payment_amount_usd")
    aggs = [F.count(F.lit(1)).alias("total")]
    for m in MISMATCH_TYPES:
        sel = mismatch & (F.col("amount_mismatch_type") == F.lit(m))
        aggs += [count_when(sel).alias(f"n_{m}"),
                 F.sum(F.when(sel, F.col("amount_diff_usd"))).alias(f"net_{m}"),
                 F.sum(F.when(sel, F.abs(F.col("amount_diff_usd")))).alias(f"abs_{m}")]
    no_payout = ~F.col("has_disbursement")
    conflict = F.col("payment_status") == F.lit("FAILED")
    aggs += [count_when(no_payout).alias("n_fk"), F.sum(F.when(no_payout, amount)).alias("s_fk"),
             count_when(conflict).alias("n_conflict"),
             F.sum(F.when(conflict, amount)).alias("s_conflict")]
    tm = fct_transfers.groupBy(period_of("payment_created_at", period).alias(period)).agg(*aggs)
    issues = [_issue("AMOUNT_MISMATCH", m, "TRANSFERS", f"n_{m}", "total", f"net_{m}", f"abs_{m}")
              for m in MISMATCH_TYPES]
    issues += [_issue("RECEIPT_WITHOUT_DISBURSEMENT", "MISSING_FK", "TRANSFERS",
                      "n_fk", "total", "s_fk", "s_fk"),
               _issue("FAILED_PAYMENT_WITH_RECEIPT", "STATUS_CONFLICT", "TRANSFERS",
                      "n_conflict", "total", "s_conflict", "s_conflict")]
    return _unpivot(tm, issues)


def payment_issues(fct_payments: DataFrame, period: str = "month") -> DataFrame:
    """Successful payments without a receipt, against the month's successful payments."""
    not_created = F.col("is_payout_not_created")
    pm = (fct_payments.groupBy(period_of("created_at", period).alias(period))
          .agg(F.count_if("is_successful").alias("total"),
               F.count_if(not_created).alias("n_pnc"),
               F.sum(F.when(not_created, F.col("amount_usd"))).alias("s_pnc")))
    return _unpivot(pm, [_issue("SUCCESSFUL_PAYMENT_WITHOUT_RECEIPT", "PAYOUT_NOT_CREATED",
                                "SUCCESSFUL_PAYMENTS", "n_pnc", "total", "s_pnc", "s_pnc")])


def disbursement_issues(disbursements: DataFrame, period: str = "month") -> DataFrame:
    """Payouts with a NULL update time or one before creation, by creation month."""
    dm = (disbursements.groupBy(period_of("created_at", period).alias(period))
          .agg(F.count(F.lit(1)).alias("total"),
               F.count_if(F.col("updated_at").isNull()).alias("n_null"),
               count_when(F.col("updated_at") < F.col("created_at")).alias("n_before")))
    return _unpivot(dm, [_issue("DISBURSEMENT_TIMESTAMPS", "UPDATED_AT_NULL", "DISBURSEMENTS",
                                "n_null", "total", None, None),
                         _issue("DISBURSEMENT_TIMESTAMPS", "UPDATED_BEFORE_CREATED", "DISBURSEMENTS",
                                "n_before", "total", None, None)])


def dq_amount_mismatch(fct_transfers: DataFrame) -> DataFrame:
    return transfer_issues(fct_transfers).filter(F.col("check_name") == "AMOUNT_MISMATCH")


def dq_missing_disbursement(fct_transfers: DataFrame) -> DataFrame:
    return transfer_issues(fct_transfers).filter(F.col("check_name") == "RECEIPT_WITHOUT_DISBURSEMENT")


def dq_failed_with_receipt(fct_transfers: DataFrame) -> DataFrame:
    return transfer_issues(fct_transfers).filter(F.col("check_name") == "FAILED_PAYMENT_WITH_RECEIPT")


def dq_payout_not_created(fct_payments: DataFrame) -> DataFrame:
    return payment_issues(fct_payments)


def dq_disbursement_timestamps(disbursements: DataFrame) -> DataFrame:
    return disbursement_issues(disbursements)


def mart_data_quality(fct_transfers: DataFrame, fct_payments: DataFrame,
                      disbursements: DataFrame, period: str = "month") -> DataFrame:
    """Five reconciliation checks by month and issue type, with population shares.

    Each population is scanned once; months without an issue have no row. With
    another ``period`` (quarter, year) shares cover its whole population, which
    the monthly rows cannot tell, as months without the issue are missing there.
    """
    return (transfer_issues(fct_transfers, period).unionByName(payment_issues(fct_payments, period))
            .unionByName(disbursement_issues(disbursements, period)))


def data_quality_rollup(fct_transfers: DataFrame, fct_payments: DataFrame, disbursements: DataFrame,
                        period: str = "quarter") -> DataFrame:
    """The data-quality mart by longer periods; records without a creation time are left out."""
    return mart_data_quality(fct_transfers, fct_payments, disbursements, period).where(F.col(period).isNotNull())


# Reference SQL (DuckDB) for the marts, over the model's CTE chain.
def _mart_sql():
    from remitflow.plans.dimensions import sql_utc_date
    from remitflow.plans.facts import model_sql

    def ratio_sql(a: str, b: str) -> str:
        return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"

    in_cal = "BETWEEN (SELECT first_day FROM calendar) AND (SELECT last_day FROM calendar)"
    pay_day = sql_utc_date("payment_created_at")
    finance = model_sql(f"""SELECT {pay_day} AS date_day, country_code || '-' || currency_code AS corridor_name,
       country_code, {lookups.sql_country_name('country_code')} AS country_name, currency_code,
       payment_method, {lookups.sql_method_category('payment_method')} AS payment_method_category,
       CAST(count(*) AS BIGINT) AS transfers_count,
       CAST(count(DISTINCT user_id) AS BIGINT) AS active_senders,
       CAST(sum(payment_amount_usd) AS DOUBLE) AS tpv_usd,
       CAST(sum(amount_charged_usd) AS DOUBLE) AS principal_usd,
       CAST(sum(fee_usd) AS DOUBLE) AS fee_revenue_usd,
       CAST(sum(promotion_amount_usd) AS DOUBLE) AS promotion_cost_usd,
       CAST(sum(fee_usd) - sum(promotion_amount_usd) AS DOUBLE) AS net_revenue_usd,
       {ratio_sql('sum(fee_usd)', 'sum(payment_amount_usd)')} AS take_rate,
       {ratio_sql('sum(payment_amount_usd)', 'count(*)')} AS avg_ticket_usd
FROM fct_transfers
WHERE coalesce(is_successful_payment, false) AND {pay_day} {in_cal}
  AND country_code IS NOT NULL AND currency_code IS NOT NULL
GROUP BY ALL""")

    day = sql_utc_date("created_at")
    cats = []
    for name in CONVERSION_FAILURE_COLUMNS:
        members = [name] if name != lookups.OTHER else [lookups.OTHER, "UNKNOWN_REASON"]
        quoted = ", ".join(f"'{m}'" for m in members)
        cats.append(f"CAST(count(*) FILTER (WHERE is_failed AND failure_category IN ({quoted})) AS BIGINT)"
                    f" AS failed_{name.lower()}_count")
    conversion = model_sql(f"""SELECT {day} AS date_day, payment_method,
       {lookups.sql_method_category('payment_method')} AS payment_method_category,
       CAST(count(*) AS BIGINT) AS payments_count,
       CAST(count(*) FILTER (WHERE is_successful) AS BIGINT) AS successful_count,
       CAST(count(*) FILTER (WHERE is_failed) AS BIGINT) AS failed_count,
       CAST(count(*) FILTER (WHERE is_refunded) AS BIGINT) AS refunded_count,
       {ratio_sql('count(*) FILTER (WHERE is_successful)', 'count(*)')} AS success_rate,
       {ratio_sql('count(*) FILTER (WHERE is_refunded)', 'count(*)')} AS refund_rate,
       CAST(sum(amount_usd) AS DOUBLE) AS attempted_amount_usd,
       CAST(sum(CASE WHEN is_successful THEN amount_usd ELSE 0 END) AS DOUBLE) AS successful_amount_usd,
       {', '.join(cats)}
FROM fct_payments
WHERE {day} {in_cal}
GROUP BY ALL""")

    groups = ", ".join(
        f"CAST(count(*) FILTER (WHERE disbursement_status_group = '{g}') AS BIGINT) AS {g.lower()}_count"
        for g in ["COMPLETED", "FAILED", "CANCELLED", "IN_PROGRESS", "ON_HOLD"])
    payouts = model_sql(f"""SELECT {day} AS date_day, provider, country_code || '-' || currency_code AS corridor_name,
       country_code, {lookups.sql_country_name('country_code')} AS country_name, currency_code,
       CAST(count(*) AS BIGINT) AS attempts_count, {groups},
       {ratio_sql("count(*) FILTER (WHERE disbursement_status_group = 'COMPLETED')", 'count(*)')} AS completion_rate,
       CAST(count(*) FILTER (WHERE attempt_number > 1) AS BIGINT) AS retry_attempts_count,
       {ratio_sql('count(*) FILTER (WHERE attempt_number > 1)', 'count(*)')} AS retry_rate,
       CAST(avg(CASE WHEN is_completed THEN minutes_since_creation END) AS DOUBLE) AS avg_minutes_to_complete,
       CAST(quantile_disc(CASE WHEN is_completed THEN minutes_since_creation END, 0.5) AS BIGINT)
           AS median_minutes_to_complete
FROM fct_disbursements
WHERE {day} {in_cal}
GROUP BY date_day, provider, country_code, currency_code""")

    month = f"CAST(date_trunc('month', {day}) AS DATE)"
    cohorts = model_sql(f"""SELECT a.cohort_month, a.activity_month,
       CAST(datediff('month', a.cohort_month, a.activity_month) AS BIGINT) AS months_since_cohort,
       s.cohort_users, a.active_users, {ratio_sql('a.active_users', 's.cohort_users')} AS retention_rate,
       a.transfers_count, CAST(a.tpv AS DOUBLE) AS tpv_usd,
       {ratio_sql('a.tpv', 's.cohort_users')} AS tpv_per_cohort_user_usd
FROM (SELECT u.cohort_month, {month.replace('created_at', 'p.created_at')} AS activity_month,
             CAST(count(DISTINCT p.user_id) AS BIGINT) AS active_users,
             CAST(count(*) AS BIGINT) AS transfers_count, sum(p.amount_usd) AS tpv
      FROM fct_payments p JOIN dim_user u ON p.user_id = u.user_id
      WHERE p.is_successful AND u.has_successful_payment
      GROUP BY ALL) a
JOIN (SELECT cohort_month, CAST(count(*) AS BIGINT) AS cohort_users FROM dim_user
      WHERE has_successful_payment GROUP BY ALL) s ON a.cohort_month = s.cohort_month""")

    user_daily = model_sql(f"""SELECT d.user_id, d.date_day, u.cohort_month,
       CAST(datediff('day', u.first_successful_payment_date, d.date_day) AS BIGINT) AS days_since_first_payment,
       d.date_day = u.first_successful_payment_date AS is_first_payment_day,
       d.transfers_count, d.payment_methods_used, d.corridors_used, d.tpv_usd, d.fee_revenue_usd,
       d.promotion_cost_usd, d.avg_ticket_usd, d.retried_count, d.disputed_count
FROM (SELECT user_id, {pay_day} AS date_day, CAST(count(*) AS BIGINT) AS transfers_count,
             CAST(count(DISTINCT payment_method_key) AS BIGINT) AS payment_methods_used,
             CAST(count(DISTINCT corridor_key) AS BIGINT) AS corridors_used,
             CAST(sum(payment_amount_usd) AS DOUBLE) AS tpv_usd,
             CAST(sum(fee_usd) AS DOUBLE) AS fee_revenue_usd,
             CAST(sum(promotion_amount_usd) AS DOUBLE) AS promotion_cost_usd,
             {ratio_sql('sum(payment_amount_usd)', 'count(*)')} AS avg_ticket_usd,
             CAST(count(*) FILTER (WHERE is_retried) AS BIGINT) AS retried_count,
             CAST(count(*) FILTER (WHERE has_dispute_chargeback) AS BIGINT) AS disputed_count
      FROM fct_transfers
      WHERE coalesce(is_successful_payment, false) AND {pay_day} {in_cal}
      GROUP BY ALL) d
JOIN dim_user u ON d.user_id = u.user_id""")

    risk = model_sql(f"""SELECT {month} AS payment_month, payment_method,
       CAST(count(*) AS BIGINT) AS payments_count,
       CAST(count(*) FILTER (WHERE is_successful) AS BIGINT) AS successful_count,
       CAST(count(*) FILTER (WHERE has_dispute_chargeback) AS BIGINT) AS disputed_count,
       CAST(coalesce(sum(amount_usd) FILTER (WHERE has_dispute_chargeback), 0) AS DOUBLE) AS disputed_amount_usd,
       {ratio_sql('count(*) FILTER (WHERE has_dispute_chargeback)', 'count(*) FILTER (WHERE is_successful)')}
           AS dispute_rate,
       CAST(count(*) FILTER (WHERE is_refunded) AS BIGINT) AS refunded_count,
       {ratio_sql('count(*) FILTER (WHERE is_refunded)', 'count(*) FILTER (WHERE is_successful OR is_refunded)')}
           AS refund_rate,
       CAST(count(*) FILTER (WHERE is_failed AND failure_category = 'FRAUD_RISK') AS BIGINT) AS fraud_failed_count,
       {ratio_sql("count(*) FILTER (WHERE is_failed AND failure_category = 'FRAUD_RISK')", 'count(*)')}
           AS fraud_failure_rate
FROM fct_payments
GROUP BY ALL""")

    t_month = f"CAST(date_trunc('month', {pay_day}) AS DATE)"
    quality = model_sql(f"""SELECT i.month, i.check_name, i.issue_type, i.population, i.affected_records,
       t.total_records, {ratio_sql('i.affected_records', 't.total_records')} AS affected_pct,
       i.net_diff_usd, i.abs_diff_usd
FROM (
    SELECT {t_month} AS month, 'AMOUNT_MISMATCH' AS check_name, amount_mismatch_type AS issue_type,
           'TRANSFERS' AS population, CAST(count(*) AS BIGINT) AS affected_records,
           CAST(sum(amount_diff_usd) AS DOUBLE) AS net_diff_usd,
           CAST(sum(abs(amount_diff_usd)) AS DOUBLE) AS abs_diff_usd
    FROM fct_transfers WHERE has_amount_mismatch GROUP BY ALL
    UNION ALL
    SELECT {t_month}, 'RECEIPT_WITHOUT_DISBURSEMENT', 'MISSING_FK', 'TRANSFERS', count(*),
           CAST(sum(payment_amount_usd) AS DOUBLE), CAST(sum(payment_amount_usd) AS DOUBLE)
    FROM fct_transfers WHERE NOT has_disbursement GROUP BY ALL
    UNION ALL
    SELECT {t_month}, 'FAILED_PAYMENT_WITH_RECEIPT', 'STATUS_CONFLICT', 'TRANSFERS', count(*),
           CAST(sum(payment_amount_usd) AS DOUBLE), CAST(sum(payment_amount_usd) AS DOUBLE)
    FROM fct_transfers WHERE payment_status = 'FAILED' GROUP BY ALL
    UNION ALL
    SELECT {month}, 'SUCCESSFUL_PAYMENT_WITHOUT_RECEIPT', 'PAYOUT_NOT_CREATED', 'SUCCESSFUL_PAYMENTS',
           count(*), CAST(sum(amount_usd) AS DOUBLE), CAST(sum(amount_usd) AS DOUBLE)
    FROM fct_payments WHERE is_payout_not_created GROUP BY ALL
    UNION ALL
    SELECT {month}, 'DISBURSEMENT_TIMESTAMPS',
           CASE WHEN updated_at IS NULL THEN 'UPDATED_AT_NULL' ELSE 'UPDATED_BEFORE_CREATED' END,
           'DISBURSEMENTS', count(*), CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE)
    FROM stg_disbursements WHERE updated_at IS NULL OR updated_at < created_at GROUP BY ALL
) i
LEFT JOIN (
    SELECT {t_month} AS month, 'TRANSFERS' AS population, CAST(count(*) AS BIGINT) AS total_records
    FROM fct_transfers GROUP BY ALL
    UNION ALL
    SELECT {month}, 'SUCCESSFUL_PAYMENTS', count(*) FROM fct_payments WHERE is_successful GROUP BY ALL
    UNION ALL
    SELECT {month}, 'DISBURSEMENTS', count(*) FROM stg_disbursements GROUP BY ALL
) t ON i.month IS NOT DISTINCT FROM t.month AND i.population = t.population""")
    return finance, conversion, payouts, cohorts, user_daily, risk, quality


(MART_FINANCE_DAILY_SQL, MART_PAYMENT_CONVERSION_SQL, MART_PAYOUT_PERFORMANCE_SQL,
 MART_USER_COHORTS_SQL, MART_USER_DAILY_SQL, MART_RISK_SQL, MART_DATA_QUALITY_SQL) = _mart_sql()

#: The same checks by quarter, whose populations include months without an issue.
DATA_QUALITY_ROLLUP_SQL = f"""SELECT month AS quarter, * EXCLUDE (month)
FROM ({MART_DATA_QUALITY_SQL.replace("date_trunc('month'", "date_trunc('quarter'")}) WHERE month IS NOT NULL"""
