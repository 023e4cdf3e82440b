"""Money paid out: settlement with providers, payouts that nobody was owed, and how providers' transfers end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions import count_when, ratio
from remitflow.functions.lookups import CENT
from remitflow.plans.facts import model_sql

SUM = "decimal(34,9)"


def _or_zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0))


def provider_settlement(disbursements: DataFrame, receipts: DataFrame) -> DataFrame:
    """Completed payouts per provider, currency and day against what their receipts promised.

    Each payout takes its latest receipt, found by one aggregate per payout, so
    it counts once however many receipts name it.
    """
    promised = (receipts.where("disbursement_id IS NOT NULL").groupBy("disbursement_id")
                .agg(F.max(F.struct("created_at", "receipt_id", "destination_amount_local")).alias("receipt"))
                .select("disbursement_id", F.lit(True).alias("named"),
                        F.col("receipt.destination_amount_local").alias("promised")))
    paid = disbursements.where("status_group = 'COMPLETED'").join(promised, "disbursement_id", "left")
    differs = ~F.coalesce(F.abs(F.col("amount_local") - F.col("promised")) <= F.lit(CENT), F.lit(False))
    return (paid.groupBy(F.coalesce("provider", F.lit("UNKNOWN")).alias("provider"),
                         F.col("destination_currency").alias("currency_code"),
                         F.to_date("updated_at").alias("settlement_date"))
            .agg(F.count(F.lit(1)).alias("payouts"), F.sum(_or_zero("amount_local")).cast(SUM).alias("paid_local"),
                 F.sum(_or_zero("promised")).cast(SUM).alias("expected_local"),
                 F.count_if(F.col("named").isNull()).alias("payouts_without_receipt"),
                 F.count_if(F.col("named").isNotNull() & differs).alias("differing_payouts")))


def unowed_payouts(payments: DataFrame, attempts: DataFrame) -> DataFrame:
    """Payments with more completed payouts than they owe: one if successful, else none.

    Attempts that name one payout count once. Fees are not paid out.
    """
    worth = _or_zero("amount_charged_usd") + _or_zero("promotion_amount_usd")
    paid = (attempts.where("disbursement_status_group = 'COMPLETED' AND payment_id IS NOT NULL")
            .groupBy("payment_id", "disbursement_id")
            .agg(F.min(F.struct("attempt_number", worth.alias("usd"))).alias("attempt"))
            .groupBy("payment_id").agg(F.count(F.lit(1)).alias("paid_payouts"), F.sum("attempt.usd").alias("usd"),
                                       F.min("attempt").alias("first")))
    owed = F.coalesce(F.col("status") == "SUCCESSFUL", F.lit(False))
    return (paid.join(payments.select("payment_id", "user_id", "status"), "payment_id")
            .select("payment_id", "user_id", F.col("status").alias("payment_status"), "paid_payouts",
                    (F.col("paid_payouts") - owed.cast("long")).alias("unowed_payouts"),
                    (F.col("usd") - F.when(owed, F.col("first.usd")).otherwise(F.lit(0))).cast(SUM).alias("unowed_usd"))
            .where("unowed_payouts > 0"))


def provider_refunds_and_disputes(fct_disbursements: DataFrame, fct_transfers: DataFrame) -> DataFrame:
    """Completion of each provider's attempts beside refunds and disputes of the transfers it ended."""
    attempts = fct_disbursements.groupBy("provider").agg(
        F.count(F.lit(1)).alias("attempts_count"), F.count_if("is_completed").alias("completed"))
    status = F.col("payment_status")
    ended = fct_transfers.where("has_disbursement").groupBy("provider").agg(
        F.count(F.lit(1)).alias("transfers"), count_when(status == "SUCCESSFUL").alias("successful"),
        count_when(status == "REFUNDED").alias("refunded"),
        count_when(F.col("has_dispute_chargeback")).alias("disputed"))
    return attempts.join(ended, "provider", "left").select(
        "provider", "attempts_count", ratio("completed", "attempts_count").alias("completion_rate"),
        F.coalesce("transfers", F.lit(0)).alias("transfers_count"),
        ratio("refunded", F.col("successful") + F.col("refunded")).alias("refund_rate"),
        ratio("disputed", "successful").alias("dispute_rate"))


#: Reference queries (DuckDB).
PROVIDER_SETTLEMENT_SQL = model_sql("""SELECT coalesce(d.provider, 'UNKNOWN') AS provider,
       d.destination_currency AS currency_code, CAST(timezone('UTC', d.updated_at) AS DATE) AS settlement_date,
       CAST(count(*) AS BIGINT) AS payouts, coalesce(sum(d.amount_local), 0) AS paid_local,
       coalesce(sum(r.destination_amount_local), 0) AS expected_local,
       CAST(count(*) FILTER (WHERE r.receipt_id IS NULL) AS BIGINT) AS payouts_without_receipt,
       CAST(count(*) FILTER (WHERE r.receipt_id IS NOT NULL AND (d.amount_local IS NULL
            OR r.destination_amount_local IS NULL OR abs(d.amount_local - r.destination_amount_local) > 0.01)) AS BIGINT)
           AS differing_payouts
FROM stg_disbursements d
LEFT JOIN (FROM stg_receipts QUALIFY row_number() OVER (
               PARTITION BY disbursement_id ORDER BY created_at DESC NULLS LAST, receipt_id DESC) = 1) r
  ON r.disbursement_id = d.disbursement_id
WHERE d.status_group = 'COMPLETED' GROUP BY ALL""")

UNOWED_PAYOUTS_SQL = model_sql("""SELECT * FROM (
    SELECT p.payment_id, p.user_id, p.status AS payment_status, CAST(count(*) AS BIGINT) AS paid_payouts,
           CAST(count(*) FILTER (WHERE a.place > 1 OR p.status IS DISTINCT FROM 'SUCCESSFUL') AS BIGINT)
               AS unowed_payouts,
           sum(a.usd) FILTER (WHERE a.place > 1 OR p.status IS DISTINCT FROM 'SUCCESSFUL') AS unowed_usd
    FROM stg_payments p
    JOIN (SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY attempt_number) AS place
          FROM (SELECT payment_id, attempt_number,
                       coalesce(amount_charged_usd, 0) + coalesce(promotion_amount_usd, 0) AS usd
                FROM payment_attempts WHERE disbursement_status_group = 'COMPLETED'
                QUALIFY row_number() OVER (PARTITION BY payment_id, disbursement_id ORDER BY attempt_number) = 1)) a
      ON a.payment_id = p.payment_id
    GROUP BY ALL) WHERE unowed_payouts > 0""")

PROVIDER_REFUNDS_AND_DISPUTES_SQL = model_sql("""SELECT a.provider, a.attempts_count, a.completion_rate,
       CAST(count(t.payment_id) AS BIGINT) AS transfers_count,
       count(*) FILTER (WHERE payment_status = 'REFUNDED')
           / nullif(count(*) FILTER (WHERE payment_status IN ('REFUNDED', 'SUCCESSFUL')), 0) AS refund_rate,
       count(*) FILTER (WHERE has_dispute_chargeback)
           / nullif(count(*) FILTER (WHERE payment_status = 'SUCCESSFUL'), 0) AS dispute_rate
FROM (SELECT provider, CAST(count(*) AS BIGINT) AS attempts_count,
             count(*) FILTER (WHERE is_completed) / count(*) AS completion_rate
      FROM fct_disbursements GROUP BY provider) a
LEFT JOIN fct_transfers t ON t.provider = a.provider AND t.has_disbursement
GROUP BY ALL""")
