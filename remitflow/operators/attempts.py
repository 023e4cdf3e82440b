"""Number the payout attempts of each payment.

A retried payout creates one receipt per attempt and every receipt repeats
the full amount, so only the last attempt may carry money.

Receipts are numbered within each hour of a payment. The hours are small
counts, combined before they are shuffled, and their running total gives the
number of attempts before each hour. So the receipts of one payment need not
meet in one task, however many there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Stands for the hour of a receipt without a time; such receipts come first.
BEFORE_ALL_HOURS = -(1 << 62)


def number_attempts(receipts: DataFrame, payment_col: str = "payment_id",
                    time_col: str = "created_at", id_col: str = "receipt_id") -> DataFrame:
    """Add ``attempt_number``, ``attempts_count`` and ``is_last_attempt``.

    Attempts are ordered by creation time (NULL first), then receipt id.
    Receipts without a payment are numbered together.
    """
    payment, hour = ["__payment", "__none"], "__hour"
    timed = receipts.withColumns({
        "__payment": F.coalesce(F.col(payment_col).cast("string"), F.lit("")),
        "__none": F.col(payment_col).isNull(),
        hour: F.coalesce(F.unix_seconds(F.date_trunc("hour", time_col)), F.lit(BEFORE_ALL_HOURS))})
    whole = Window.partitionBy(*payment)
    earlier = whole.orderBy(hour).rowsBetween(Window.unboundedPreceding, -1)
    hours = (timed.groupBy(*payment, hour).agg(F.count(F.lit(1)).alias("__n"))
             .withColumns({"__before": F.coalesce(F.sum("__n").over(earlier), F.lit(0)),
                           "attempts_count": F.sum("__n").over(whole)}).drop("__n"))
    within = Window.partitionBy(*payment, hour).orderBy(
        F.col(time_col).asc_nulls_first(), F.col(id_col).asc_nulls_first())
    numbered = (timed.withColumn("__place", F.row_number().over(within)).join(hours, [*payment, hour])
                .withColumn("attempt_number", F.col("__before") + F.col("__place")))
    return numbered.select(*receipts.columns, "attempt_number", "attempts_count",
                           (F.col("attempt_number") == F.col("attempts_count")).alias("is_last_attempt"))
