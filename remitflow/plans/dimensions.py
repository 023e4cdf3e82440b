"""Dimensions, derived from the data itself (no history kept).

Every dimension attribute is a pure function of the dimension's natural key,
so facts and marts compute the same attributes from their own columns and
never need a shuffle join to a dimension.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.functions import lookups, surrogate_key


def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included, with ISO weeks."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date_day"))
    d = F.col("date_day")
    return days.select(
        F.date_format(d, "yyyyMMdd").cast("long").alias("date_key"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.trunc(d, "month").alias("month_start_date"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.trunc(d, "week").alias("week_start_date"),
        F.dayofmonth(d).alias("day_of_month"),
        (F.weekday(d) + 1).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        (F.last_day(d) == d).alias("is_month_end"),
    )


def time_spine(calendar: DataFrame) -> DataFrame:
    """The calendar as midnight UTC timestamps."""
    return calendar.select(F.col("date_day").cast("timestamp").alias("date_day"))


def corridor_columns(country, currency) -> dict:
    """Corridor columns computed from a country and currency pair, by name."""
    cols = {
        "corridor_key": surrogate_key(country, currency),
        "country_code": country,
        "country_name": lookups.country_name(country),
        "subregion": lookups.subregion(country),
        "currency_code": currency,
        "is_usd_destination": currency == F.lit("USD"),
        "corridor_name": lookups.corridor_name(country, currency),
    }
    return {name: c.alias(name) for name, c in cols.items()}


def dim_corridor(receipts: DataFrame) -> DataFrame:
    """Distinct destination country and currency pairs of the receipts, NULLs as values."""
    pairs = receipts.select("destination_country_code", "destination_currency").distinct()
    return pairs.select(*corridor_columns(F.col("destination_country_code"),
                                          F.col("destination_currency")).values())


def dim_payment_method(payments: DataFrame) -> DataFrame:
    methods = payments.select(
        lookups.method_or_unknown(F.col("payment_method")).alias("payment_method")).distinct()
    m = F.col("payment_method")
    return methods.select(
        surrogate_key(m).alias("payment_method_key"),
        m,
        lookups.method_category(m).alias("payment_method_category"),
        lookups.reports_request_state(m).alias("reports_request_state"),
    )


def detail_or_none(detail):
    return F.coalesce(detail, F.lit("NONE"))


def dim_payment_status(payments: DataFrame) -> DataFrame:
    pairs = payments.select(
        F.col("status").alias("payment_status"),
        detail_or_none(F.col("status_detail")).alias("payment_status_detail")).distinct()
    s, d = F.col("payment_status"), F.col("payment_status_detail")
    return pairs.select(
        surrogate_key(s, d).alias("payment_status_key"),
        s, d,
        lookups.failure_category(s, d).alias("failure_category"),
    )


def dim_disbursement_status(disbursements: DataFrame) -> DataFrame:
    statuses = disbursements.select(
        F.coalesce(F.col("disbursement_status"), F.lit("UNKNOWN")).alias("disbursement_status")
    ).distinct()
    s = F.col("disbursement_status")
    group = lookups.status_group(s)
    return statuses.select(
        surrogate_key(s).alias("disbursement_status_key"),
        s,
        group.alias("status_group"),
        lookups.is_final_group(group).alias("is_final"),
    )


def payout_route(provider, payer, method) -> list:
    unknown = F.lit("UNKNOWN")
    return [F.coalesce(provider, unknown), F.coalesce(payer, unknown), F.coalesce(method, unknown)]


def dim_payout_provider(disbursements: DataFrame) -> DataFrame:
    p, n, m = payout_route(F.col("provider"), F.col("payer_name"), F.col("disbursement_method"))
    routes = disbursements.select(p.alias("provider"), n.alias("payer_name"),
                                  m.alias("disbursement_method")).distinct()
    return routes.select(
        surrogate_key("provider", "payer_name", "disbursement_method").alias("payout_provider_key"),
        "provider", "payer_name", "disbursement_method")


def dim_user(activity: DataFrame) -> DataFrame:
    first_ok = F.to_date("first_successful_payment_at")
    return activity.select(
        "user_id",
        F.to_date("first_payment_at").alias("first_payment_date"),
        first_ok.alias("first_successful_payment_date"),
        F.trunc(first_ok, "month").alias("cohort_month"),
        (F.col("successful_payments_count") >= 1).alias("has_successful_payment"),
        (F.col("successful_payments_count") >= 2).alias("is_repeat_user"),
        "payments_count", "successful_payments_count", "lifetime_tpv_usd",
    )


# Reference SQL (DuckDB) for the dimensions.
def _sql_key(*cols: str) -> str:
    return "md5(" + " || '|' || ".join(f"coalesce(CAST({c} AS VARCHAR), '_null_')" for c in cols) + ")"


def sql_utc_date(col: str) -> str:
    return f"CAST(timezone('UTC', {col}) AS DATE)"


def sql_date_key(col: str) -> str:
    return f"CAST(strftime(timezone('UTC', {col}), '%Y%m%d') AS BIGINT)"


CALENDAR_CTE = f"""calendar AS (
    SELECT make_date(CAST(year(max({sql_utc_date('created_at')})) AS INT), 1, 1) AS first_day,
           make_date(CAST(year(max({sql_utc_date('created_at')})) AS INT), 12, 31) AS last_day
    FROM payments
)"""

DIM_DATE_CTE = """dim_date AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS BIGINT) AS date_key, d AS date_day,
           CAST(year(d) AS INT) AS year, CAST(quarter(d) AS INT) AS quarter,
           CAST(month(d) AS INT) AS month, strftime(d, '%B') AS month_name,
           CAST(date_trunc('month', d) AS DATE) AS month_start_date, strftime(d, '%Y-%m') AS year_month,
           CAST(weekofyear(d) AS INT) AS week_of_year,
           CAST(date_trunc('week', d) AS DATE) AS week_start_date,
           CAST(day(d) AS INT) AS day_of_month, CAST(isodow(d) AS INT) AS day_of_week,
           strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend, last_day(d) = d AS is_month_end
    FROM (SELECT CAST(unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS DATE) AS d
          FROM calendar)
)"""

DIM_CORRIDOR_CTE = f"""dim_corridor AS (
    SELECT {_sql_key('country', 'currency')} AS corridor_key, country AS country_code,
           {lookups.sql_country_name('country')} AS country_name,
           {lookups.sql_subregion('country')} AS subregion, currency AS currency_code,
           currency = 'USD' AS is_usd_destination, country || '-' || currency AS corridor_name
    FROM (SELECT DISTINCT destination_country_code AS country, destination_currency AS currency
          FROM stg_receipts)
)"""

DIM_PAYMENT_METHOD_CTE = f"""dim_payment_method AS (
    SELECT md5(m) AS payment_method_key, m AS payment_method,
           {lookups.sql_method_category('m')} AS payment_method_category,
           coalesce(m IN ('CASH', 'ACH'), false) AS reports_request_state
    FROM (SELECT DISTINCT coalesce(payment_method, 'UNKNOWN') AS m FROM stg_payments)
)"""

DIM_PAYMENT_STATUS_CTE = f"""dim_payment_status AS (
    SELECT {_sql_key('s', 'd')} AS payment_status_key, s AS payment_status, d AS payment_status_detail,
           {lookups.sql_failure_category('s', 'd')} AS failure_category
    FROM (SELECT DISTINCT status AS s, coalesce(status_detail, 'NONE') AS d FROM stg_payments)
)"""

DIM_DISBURSEMENT_STATUS_CTE = f"""dim_disbursement_status AS (
    SELECT md5(s) AS disbursement_status_key, s AS disbursement_status,
           {lookups.sql_status_group('s')} AS status_group,
           {lookups.sql_status_group('s')} IN ('COMPLETED', 'FAILED', 'CANCELLED') AS is_final
    FROM (SELECT DISTINCT coalesce(disbursement_status, 'UNKNOWN') AS s FROM stg_disbursements)
)"""

DIM_PAYOUT_PROVIDER_CTE = f"""dim_payout_provider AS (
    SELECT {_sql_key('p', 'n', 'm')} AS payout_provider_key, p AS provider, n AS payer_name,
           m AS disbursement_method
    FROM (SELECT DISTINCT coalesce(provider, 'UNKNOWN') AS p, coalesce(payer_name, 'UNKNOWN') AS n,
                          coalesce(disbursement_method, 'UNKNOWN') AS m FROM stg_disbursements)
)"""

DIM_USER_CTE = f"""dim_user AS (
    SELECT user_id, {sql_utc_date('first_payment_at')} AS first_payment_date,
           {sql_utc_date('first_successful_payment_at')} AS first_successful_payment_date,
           CAST(date_trunc('month', {sql_utc_date('first_successful_payment_at')}) AS DATE) AS cohort_month,
           successful_payments_count >= 1 AS has_successful_payment,
           successful_payments_count >= 2 AS is_repeat_user,
           payments_count, successful_payments_count, lifetime_tpv_usd
    FROM user_activity
)"""
