"""Facts: payments, payout attempts and transfers, keyed by hashing.

Each fact hashes its own dimension keys with the same NULL defaults and column
order as the dimension, and also keeps the natural values behind them, so
marts and metrics read dimension attributes without joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions import date_key, lookups, surrogate_key
from remitflow.plans.dimensions import detail_or_none, payout_route
from remitflow.plans.transforms import attempt_counts


def _flag(cond):
    return F.coalesce(cond, F.lit(False))


def fct_payments(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every staged payment with status flags, receipt presence and attempt count.

    Receipts are counted per payment first. The counts are unique by payment,
    so Spark drops the join, and the receipts with it, from every query that
    reads none of the three columns made from them.
    """
    p = payments.join(attempt_counts(receipts), "payment_id", "left")
    status = F.col("status")
    method = lookups.method_or_unknown(F.col("payment_method"))
    detail = detail_or_none(F.col("status_detail"))
    is_ok = _flag(status == F.lit("SUCCESSFUL"))
    has_receipt = F.col("attempts_count").isNotNull()
    return p.select(
        "payment_id", "user_id",
        date_key("created_at").alias("payment_created_date_key"),
        surrogate_key(method).alias("payment_method_key"),
        surrogate_key(status, detail).alias("payment_status_key"),
        "amount_usd",
        status.alias("payment_status"),
        is_ok.alias("is_successful"),
        _flag(status == F.lit("REFUNDED")).alias("is_refunded"),
        _flag(status == F.lit("FAILED")).alias("is_failed"),
        _flag(F.col("has_dispute_chargeback")).alias("has_dispute_chargeback"),
        "request_state_code", "total_intents",
        has_receipt.alias("has_receipt"),
        F.coalesce(F.col("attempts_count"), F.lit(0).cast("long")).alias("payout_attempts_count"),
        (is_ok & ~has_receipt).alias("is_payout_not_created"),
        "created_at", "updated_at",
        method.alias("payment_method"),
        detail.alias("payment_status_detail"),
        lookups.failure_category(status, detail).alias("failure_category"),
    )


def fct_disbursements(disbursements: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every staged payout named by a receipt, with sender and corridor from the receipt.

    Should several receipts name one payout, the latest receipt is kept, so the
    fact stays one row per payout. The dedup runs on the join's partitioning.
    """
    named = attempts.filter(F.col("disbursement_id").isNotNull()).select(
        "disbursement_id", "receipt_id", "payment_id", "user_id", "attempt_number",
        "attempts_count", "is_last_attempt", "destination_country_code",
        "destination_currency", "receipt_created_at")
    w = Window.partitionBy("disbursement_id").orderBy(
        F.col("receipt_created_at").desc_nulls_last(), F.col("receipt_id").desc_nulls_last())
    named = named.withColumn("__rn", F.row_number().over(w)).filter("__rn = 1").drop("__rn")
    payouts = disbursements.select(
        "disbursement_id", "disbursement_method", "disbursement_status", "status_group",
        "provider", "payer_name", "amount_local", "created_at", "updated_at")
    j = payouts.join(named, "disbursement_id", "inner")
    provider, payer, method = payout_route(F.col("provider"), F.col("payer_name"),
                                           F.col("disbursement_method"))
    status = F.coalesce(F.col("disbursement_status"), F.lit("UNKNOWN"))
    minutes = F.when(F.col("updated_at") >= F.col("created_at"),
                     F.timestamp_diff("MINUTE", F.col("created_at"), F.col("updated_at")))
    country, currency = F.col("destination_country_code"), F.col("destination_currency")
    return j.select(
        "disbursement_id", "receipt_id", "payment_id", "user_id",
        date_key("created_at").alias("disbursement_created_date_key"),
        surrogate_key(country, currency).alias("corridor_key"),
        surrogate_key(provider, payer, method).alias("payout_provider_key"),
        surrogate_key(status).alias("disbursement_status_key"),
        "amount_local",
        F.col("status_group").alias("disbursement_status_group"),
        (F.col("status_group") == F.lit("COMPLETED")).alias("is_completed"),
        "attempt_number", "attempts_count", "is_last_attempt",
        minutes.cast("long").alias("minutes_since_creation"),
        "created_at", "updated_at",
        country.alias("country_code"), currency.alias("currency_code"),
        provider.alias("provider"), payer.alias("payer_name"),
        method.alias("disbursement_method"), status.alias("disbursement_status"),
    )


def fct_transfers(transfers: DataFrame) -> DataFrame:
    """One row per transfer with milestone date keys, hashed keys and reconciliation."""
    country, currency = F.col("destination_country_code"), F.col("destination_currency")
    method = lookups.method_or_unknown(F.col("payment_method"))
    detail = detail_or_none(F.col("payment_status_detail"))
    provider, payer, pmethod = payout_route(F.col("provider"), F.col("payer_name"),
                                            F.col("disbursement_method"))
    has_payout = F.col("has_disbursement")
    return transfers.select(
        "payment_id", "receipt_id", "disbursement_id", "user_id",
        date_key("payment_created_at").alias("payment_created_date_key"),
        date_key("receipt_created_at").alias("receipt_created_date_key"),
        date_key("payout_completed_at").alias("payout_completed_date_key"),
        surrogate_key(country, currency).alias("corridor_key"),
        surrogate_key(method).alias("payment_method_key"),
        surrogate_key(F.col("payment_status"), detail).alias("payment_status_key"),
        F.when(has_payout, surrogate_key(provider, payer, pmethod)).alias("payout_provider_key"),
        F.when(has_payout, surrogate_key(F.coalesce(F.col("payout_status"), F.lit("UNKNOWN"))))
        .alias("disbursement_status_key"),
        "payment_amount_usd", "amount_charged_usd", "fee_usd", "promotion_amount_usd",
        "exchange_rate", "destination_amount_local",
        "payment_status", "payout_status_group",
        (F.col("payment_status") == F.lit("SUCCESSFUL")).alias("is_successful_payment"),
        (F.col("payout_status_group") == F.lit("COMPLETED")).alias("is_payout_completed"),
        "has_disbursement", "attempts_count",
        (F.col("attempts_count") > 1).alias("is_retried"),
        "minutes_to_complete", "has_dispute_chargeback",
        "expected_amount_usd", "amount_diff_usd", "has_amount_mismatch", "amount_mismatch_type",
        "payment_created_at", "receipt_created_at", "payout_completed_at",
        country.alias("country_code"), currency.alias("currency_code"),
        method.alias("payment_method"),
        detail.alias("payment_status_detail"),
        F.when(has_payout, provider).alias("provider"),
        F.when(has_payout, payer).alias("payer_name"),
    )


# Reference SQL (DuckDB) for the facts, and the whole model as one CTE chain.
FCT_PAYMENTS_CTE = """fct_payments AS (
    SELECT p.payment_id, p.user_id,
           CAST(strftime(timezone('UTC', p.created_at), '%Y%m%d') AS BIGINT) AS payment_created_date_key,
           md5(coalesce(p.payment_method, 'UNKNOWN')) AS payment_method_key,
           md5(coalesce(p.status, '_null_') || '|' || coalesce(p.status_detail, 'NONE')) AS payment_status_key,
           p.amount_usd, p.status AS payment_status,
           coalesce(p.status = 'SUCCESSFUL', false) AS is_successful,
           coalesce(p.status = 'REFUNDED', false) AS is_refunded,
           coalesce(p.status = 'FAILED', false) AS is_failed,
           coalesce(p.has_dispute_chargeback, false) AS has_dispute_chargeback,
           t.payment_id IS NOT NULL AS has_receipt,
           CAST(coalesce(t.attempts_count, 0) AS BIGINT) AS payout_attempts_count,
           coalesce(p.status = 'SUCCESSFUL', false) AND t.payment_id IS NULL AS is_payout_not_created,
           p.created_at, p.updated_at,
           coalesce(p.payment_method, 'UNKNOWN') AS payment_method,
           coalesce(p.status_detail, 'NONE') AS payment_status_detail,
           FAILURE_CATEGORY AS failure_category
    FROM stg_payments p
    LEFT JOIN transfers t ON p.payment_id = t.payment_id
)"""

FCT_DISBURSEMENTS_CTE = """fct_disbursements AS (
    SELECT d.disbursement_id, a.receipt_id, a.payment_id, a.user_id,
           CAST(strftime(timezone('UTC', d.created_at), '%Y%m%d') AS BIGINT) AS disbursement_created_date_key,
           md5(coalesce(a.destination_country_code, '_null_') || '|'
               || coalesce(a.destination_currency, '_null_')) AS corridor_key,
           d.amount_local, d.status_group AS disbursement_status_group,
           d.status_group = 'COMPLETED' AS is_completed,
           CAST(a.attempt_number AS BIGINT) AS attempt_number,
           CAST(a.attempts_count AS BIGINT) AS attempts_count, a.is_last_attempt,
           CASE WHEN d.updated_at >= d.created_at THEN MINUTES_SINCE END AS minutes_since_creation,
           d.created_at, d.updated_at,
           a.destination_country_code AS country_code, a.destination_currency AS currency_code,
           coalesce(d.provider, 'UNKNOWN') AS provider, coalesce(d.payer_name, 'UNKNOWN') AS payer_name,
           coalesce(d.disbursement_method, 'UNKNOWN') AS disbursement_method
    FROM stg_disbursements d
    JOIN (SELECT * FROM payment_attempts WHERE disbursement_id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY disbursement_id
                                     ORDER BY receipt_created_at DESC NULLS LAST, receipt_id DESC) = 1) a
      ON d.disbursement_id = a.disbursement_id
)"""

FCT_TRANSFERS_CTE = """fct_transfers AS (
    SELECT payment_id, receipt_id, disbursement_id, user_id,
           md5(coalesce(destination_country_code, '_null_') || '|'
               || coalesce(destination_currency, '_null_')) AS corridor_key,
           md5(coalesce(payment_method, 'UNKNOWN')) AS payment_method_key,
           payment_amount_usd, amount_charged_usd, fee_usd, promotion_amount_usd,
           payment_status, payout_status_group,
           payment_status = 'SUCCESSFUL' AS is_successful_payment,
           payout_status_group = 'COMPLETED' AS is_payout_completed,
           has_disbursement, attempts_count, attempts_count > 1 AS is_retried,
           minutes_to_complete, has_dispute_chargeback, expected_amount_usd, amount_diff_usd,
           has_amount_mismatch, amount_mismatch_type, payment_created_at, receipt_created_at,
           payout_completed_at, destination_country_code AS country_code,
           destination_currency AS currency_code,
           coalesce(payment_method, 'UNKNOWN') AS payment_method,
           CASE WHEN has_disbursement THEN coalesce(provider, 'UNKNOWN') END AS provider,
           CASE WHEN has_disbursement THEN coalesce(payer_name, 'UNKNOWN') END AS payer_name
    FROM transfers
)"""


def _model_ctes() -> str:
    from remitflow.plans import dimensions, staging, transforms

    fct_payments = FCT_PAYMENTS_CTE.replace(
        "FAILURE_CATEGORY", lookups.sql_failure_category("p.status", "coalesce(p.status_detail, 'NONE')"))
    fct_disbursements = FCT_DISBURSEMENTS_CTE.replace(
        "MINUTES_SINCE", transforms.MINUTES.format(start="d.created_at", end="d.updated_at"))
    return ",\n".join([
        staging.STAGED_CTES, transforms.ATTEMPTS_CTE, transforms.TRANSFERS_CTE,
        transforms.USER_ACTIVITY_CTE, dimensions.CALENDAR_CTE, dimensions.DIM_DATE_CTE,
        dimensions.DIM_CORRIDOR_CTE, dimensions.DIM_PAYMENT_METHOD_CTE,
        dimensions.DIM_PAYMENT_STATUS_CTE, dimensions.DIM_DISBURSEMENT_STATUS_CTE,
        dimensions.DIM_PAYOUT_PROVIDER_CTE, dimensions.DIM_USER_CTE,
        fct_payments, fct_disbursements, FCT_TRANSFERS_CTE,
    ])


MODEL_CTES = _model_ctes()


def model_sql(body: str, *extra_ctes: str) -> str:
    """A reference query over the raw extracts: the model's CTEs, then ``body``."""
    ctes = ",\n".join([MODEL_CTES, *extra_ctes])
    return f"WITH {ctes}\n{body}"



def _transform_sql():
    from remitflow.plans import transforms
    return (model_sql(transforms.BUILD_PAYMENT_ATTEMPTS_SQL_BODY),
            model_sql(transforms.BUILD_TRANSFERS_SQL_BODY),
            model_sql("SELECT * FROM user_activity"))


BUILD_PAYMENT_ATTEMPTS_SQL, BUILD_TRANSFERS_SQL, BUILD_USER_ACTIVITY_SQL = _transform_sql()
DIM_DATE_SQL = model_sql("SELECT * FROM dim_date")
TIME_SPINE_SQL = model_sql("SELECT CAST(date_day AS TIMESTAMP) AS date_day FROM dim_date")
DIM_CORRIDOR_SQL = model_sql("SELECT * FROM dim_corridor")
DIM_PAYMENT_METHOD_SQL = model_sql("SELECT * FROM dim_payment_method")
DIM_PAYMENT_STATUS_SQL = model_sql("SELECT * FROM dim_payment_status")
DIM_DISBURSEMENT_STATUS_SQL = model_sql("SELECT * FROM dim_disbursement_status")
DIM_PAYOUT_PROVIDER_SQL = model_sql("SELECT * FROM dim_payout_provider")
DIM_USER_SQL = model_sql("SELECT * FROM dim_user")
FCT_PAYMENTS_SQL = model_sql("""SELECT payment_id, user_id, payment_created_date_key, payment_method_key,
       payment_status_key, amount_usd, is_successful, is_refunded, is_failed, has_dispute_chargeback,
       has_receipt, payout_attempts_count, is_payout_not_created
FROM fct_payments""")
FCT_DISBURSEMENTS_SQL = model_sql("""SELECT disbursement_id, receipt_id, payment_id, user_id,
       disbursement_created_date_key, corridor_key, disbursement_status_group, is_completed,
       attempt_number, attempts_count, is_last_attempt, minutes_since_creation
FROM fct_disbursements""")
