"""Staging: newest version per id, renamed columns, upper-cased codes.

Status filters of later layers always run after this dedup; filtering first
would let a stale version win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.functions import lookups
from remitflow.operators import latest_by_key


def stage_payments(raw: DataFrame) -> DataFrame:
    """Newest payment version by ``updated_at`` then ``created_at`` (NULLs lowest).

    Versions of equal age are told apart by the columns that staging keeps, so
    every run keeps the same one; the others are never read.
    """
    kept = raw.drop("error_code", "reason").filter(F.col("id").isNotNull())
    latest = latest_by_key(kept, ["id"], ["updated_at", "created_at"])
    return latest.select(
        F.col("id").alias("payment_id"),
        F.col("amount").alias("amount_usd"),
        F.upper("currency").alias("currency"),
        "user_id",
        F.upper("status").alias("status"),
        F.upper("detailed_status").alias("status_detail"),
        F.upper("type").alias("payment_method"),
        "total_intents",
        F.col("location_of_request_state_code").alias("request_state_code"),
        "has_dispute_chargeback",
        "created_at",
        "updated_at",
    )


def stage_receipts(raw: DataFrame) -> DataFrame:
    """Newest receipt row by ``created_at``; country and currency upper-cased, not trimmed."""
    latest = latest_by_key(raw.filter(F.col("id").isNotNull()), ["id"], ["created_at"])
    return latest.select(
        F.col("id").alias("receipt_id"),
        F.upper("destination_country_code").alias("destination_country_code"),
        F.upper("destination_currency").alias("destination_currency"),
        F.col("amount_charged").alias("amount_charged_usd"),
        F.col("fee").alias("fee_usd"),
        "exchange_rate",
        F.col("promotion_amount").alias("promotion_amount_usd"),
        F.col("destination_amount").alias("destination_amount_local"),
        "user_id",
        "payment_id",
        "disbursement_id",
        "beneficiary_id",
        "created_at",
    )


def normalize_country(country):
    """Trim and upper-case a destination country; the spelled-out Costa Rica becomes CR."""
    c = F.upper(F.trim(country))
    return F.when(c == F.lit("COSTA RICA"), F.lit("CR")).otherwise(c)


#: What tells payout versions of equal age apart: all columns but the long free text.
PAYOUT_TIES = ["user_id", "type", "status", "raw_status", "amount", "disbursement_provider",
               "payer_destination_name", "destination_country", "destination_currency"]


def stage_disbursements(raw: DataFrame) -> DataFrame:
    """Newest payout version; codes upper-cased and provider statuses folded into groups."""
    latest = latest_by_key(raw.filter(F.col("id").isNotNull()), ["id"], ["updated_at", "created_at"],
                           ties=PAYOUT_TIES)
    status = F.upper("status")
    return latest.select(
        F.col("id").alias("disbursement_id"),
        "user_id",
        F.upper("type").alias("disbursement_method"),
        status.alias("disbursement_status"),
        F.upper("raw_status").alias("raw_status"),
        lookups.status_group(status).alias("status_group"),
        "provider_status",
        F.col("amount").alias("amount_local"),
        F.col("disbursement_provider").alias("provider"),
        F.col("payer_destination_name").alias("payer_name"),
        normalize_country(F.col("destination_country")).alias("destination_country_code"),
        F.upper("destination_currency").alias("destination_currency"),
        "created_at",
        "updated_at",
    )


# Reference SQL (DuckDB) over the raw extracts, stating what staging returns.
# Ties between differing versions break on the remaining staged columns in file
# order, ascending with NULLs first, as in ``latest_by_key``.
STAGED_PAYMENTS_CTE = """stg_payments AS (
    SELECT id AS payment_id, amount AS amount_usd, upper(currency) AS currency, user_id,
           upper(status) AS status, upper(detailed_status) AS status_detail,
           upper(type) AS payment_method, total_intents,
           location_of_request_state_code AS request_state_code, has_dispute_chargeback,
           created_at, updated_at
    FROM payments
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
        amount ASC NULLS FIRST, currency ASC NULLS FIRST, user_id ASC NULLS FIRST,
        status ASC NULLS FIRST, detailed_status ASC NULLS FIRST,
        type ASC NULLS FIRST, total_intents ASC NULLS FIRST,
        location_of_request_state_code ASC NULLS FIRST,
        has_dispute_chargeback ASC NULLS FIRST) = 1
)"""

STAGED_RECEIPTS_CTE = """stg_receipts AS (
    SELECT id AS receipt_id, upper(destination_country_code) AS destination_country_code,
           upper(destination_currency) AS destination_currency,
           amount_charged AS amount_charged_usd, fee AS fee_usd, exchange_rate,
           promotion_amount AS promotion_amount_usd, destination_amount AS destination_amount_local,
           user_id, payment_id, disbursement_id, beneficiary_id, created_at
    FROM receipts
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        created_at DESC NULLS LAST,
        destination_country_code ASC NULLS FIRST, destination_currency ASC NULLS FIRST,
        amount_charged ASC NULLS FIRST, fee ASC NULLS FIRST, exchange_rate ASC NULLS FIRST,
        promotion_amount ASC NULLS FIRST, destination_amount ASC NULLS FIRST,
        user_id ASC NULLS FIRST, payment_id ASC NULLS FIRST, disbursement_id ASC NULLS FIRST,
        beneficiary_id ASC NULLS FIRST) = 1
)"""

STAGED_DISBURSEMENTS_CTE = """stg_disbursements AS (
    SELECT id AS disbursement_id, user_id, upper(type) AS disbursement_method,
           upper(status) AS disbursement_status, upper(raw_status) AS raw_status,
           CASE
               WHEN upper(status) IN ('PAID', 'COMPLETED', 'SUCCESS', 'DELIVERED') THEN 'COMPLETED'
               WHEN upper(status) IN ('FAILED', 'REJECTED', 'PAYOUT_NOT_PROCESSED',
                                      'ERROR_SENDING_PAYOUT_REQUEST') THEN 'FAILED'
               WHEN upper(status) IN ('CANCELLED', 'CANCELLATION_IN_PROGRESS') THEN 'CANCELLED'
               WHEN upper(status) IN ('PAYABLE', 'IN_PROGRESS', 'PENDING', 'TO_BE_PROCESSED',
                                      'TRANSMITTED', 'WIRE_RELEASED', 'WIRE_CONFIRMED') THEN 'IN_PROGRESS'
               WHEN upper(status) IN ('ON_HOLD', 'HOLD_BY_COMPLIANCE', 'HOLD_BY_PAYER') THEN 'ON_HOLD'
               ELSE 'UNMAPPED'
           END AS status_group,
           provider_status, amount AS amount_local, disbursement_provider AS provider,
           payer_destination_name AS payer_name,
           CASE WHEN upper(trim(destination_country)) = 'COSTA RICA' THEN 'CR'
                ELSE upper(trim(destination_country)) END AS destination_country_code,
           upper(destination_currency) AS destination_currency, created_at, updated_at
    FROM disbursements
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY
        updated_at DESC NULLS LAST, created_at DESC NULLS LAST,
        user_id ASC NULLS FIRST, type ASC NULLS FIRST, status ASC NULLS FIRST,
        raw_status ASC NULLS FIRST, amount ASC NULLS FIRST,
        disbursement_provider ASC NULLS FIRST, payer_destination_name ASC NULLS FIRST,
        destination_country ASC NULLS FIRST, destination_currency ASC NULLS FIRST) = 1
)"""

STAGED_CTES = ",\n".join([STAGED_PAYMENTS_CTE, STAGED_RECEIPTS_CTE, STAGED_DISBURSEMENTS_CTE])

STAGE_PAYMENTS_SQL = f"WITH {STAGED_PAYMENTS_CTE}\nSELECT * FROM stg_payments"
STAGE_RECEIPTS_SQL = f"WITH {STAGED_RECEIPTS_CTE}\nSELECT * FROM stg_receipts"
STAGE_DISBURSEMENTS_SQL = f"WITH {STAGED_DISBURSEMENTS_CTE}\nSELECT * FROM stg_disbursements"
