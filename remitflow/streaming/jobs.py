"""Streaming jobs: current payment state, running daily volume and stuck payouts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from remitflow.functions import lookups
from remitflow.operators import latest_by_key
from remitflow.plans.model import RemittanceModel
from remitflow.session import checkpoint_dir
from remitflow.sources.extracts import Extracts
from remitflow.sources.schemas import SCHEMAS
from remitflow.sources.sinks import write_table
from remitflow.streaming.state import latest_versions_stream, read_current, write_batches


#: Files that one micro-batch takes at most.
FILES_PER_BATCH = 64


def extract_stream(spark: SparkSession, name: str, folder: str,
                   files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Read one extract in ``folder`` as a stream, oldest files first.

    The extract is any mix of files and table folders named ``<name>*.parquet``.
    """
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(f"{folder}/{name}*.parquet"))


def _read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before its first row was written."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        # A stopped first write leaves a folder without a table.
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def stream_payment_state(spark: SparkSession, folder: str, output: str,
                         checkpoint: str) -> DataFrame:
    """Keep the newest version of every payment as versions stream in.

    Returns the current state after all available input:
    payment_id, status, amount_usd, user_id, updated_at.
    """
    stream = extract_stream(spark, "payments", folder)
    latest = latest_versions_stream(stream, "id", ["updated_at", "created_at"])
    q = write_batches(latest, output, checkpoint)
    q.awaitTermination()
    state = read_current(spark, output, "id")
    return state.select(F.col("id").alias("payment_id"), F.upper("status").alias("status"),
                        F.col("amount").alias("amount_usd"), "user_id", "updated_at")


def stream_stuck_payouts(spark: SparkSession, folder: str, output: str,
                         checkpoint: str, hours: int = 24) -> DataFrame:
    """Payouts whose current status is in progress or on hold for more than ``hours``.

    The reference time is the latest ``created_at`` seen in the stream.
    """
    stream = extract_stream(spark, "disbursements", folder)
    latest = latest_versions_stream(stream, "id", ["updated_at", "created_at"])
    q = write_batches(latest, output, checkpoint)
    q.awaitTermination()
    state = read_current(spark, output, "id")
    group = lookups.status_group(F.upper("status"))
    ref = state.agg(F.max("created_at").alias("__ref"))
    open_hours = F.timestamp_diff("HOUR", F.col("created_at"), F.col("__ref"))
    return (state.crossJoin(ref)
            .filter(group.isin("IN_PROGRESS", "ON_HOLD")
                    & (F.col("created_at") < F.col("__ref") - F.expr(f"INTERVAL {int(hours)} HOURS")))
            .select(F.col("id").alias("disbursement_id"), group.alias("status_group"),
                    F.col("disbursement_provider").alias("provider"), "created_at",
                    open_hours.cast("long").alias("hours_open")))


def _transfer_contributions(model: RemittanceModel) -> DataFrame:
    """Each transfer's day, corridor, amount and whether it counts (successful)."""
    t = model.fct_transfers
    corridor = lookups.corridor_name(F.col("country_code"), F.col("currency_code"))
    return t.select("payment_id", F.to_date("payment_created_at").alias("date_day"),
                    corridor.alias("corridor_name"), "payment_amount_usd",
                    F.coalesce(F.col("is_successful_payment"), F.lit(False)).alias("counts"))


def _totals(contributions: DataFrame) -> DataFrame:
    return (contributions.filter(F.col("counts"))
            .groupBy("date_day", "corridor_name")
            .agg(F.count(F.lit(1)).alias("transfers_count"),
                 F.sum("payment_amount_usd").cast("double").alias("tpv_usd")))


def daily_volume(model: RemittanceModel) -> DataFrame:
    """Successful transfers and volume per payment day and corridor."""
    return _totals(_transfer_contributions(model))


def stream_daily_volume(spark: SparkSession, folder: str, output: str,
                        checkpoint: str) -> DataFrame:
    """Running daily successful volume per corridor from the three extracts as streams.

    Each micro-batch lands in its extract's raw table, one folder per batch,
    so a replayed batch rewrites its own folder. The batch names the payments
    it can change: its payments, or the payments of its receipts. Payouts land
    too, but change none of what is summed. Only the payments named are
    re-modeled from everything landed so far, and their transfer rows (day,
    corridor, amount, successful or not; a payment without a transfer gets a
    row that does not count) are appended to a contributions table under a
    new sequence number. The totals are the latest contribution of
    every payment, summed by day and corridor; a payment whose status or last
    attempt changes later moves between groups, and late rows are never
    dropped. The three streams run one after another, each until its available
    input is consumed, and the latest totals are written to ``output/totals``.
    """
    checkpoint_dir(spark)
    names = ("payments", "receipts", "disbursements")
    landed = {name: os.path.join(output, "landed", name) for name in names}
    contributions = os.path.join(output, "contributions")
    totals = os.path.join(output, "totals")

    def read_landed(name: str, but: int | None = None) -> DataFrame | None:
        """What has landed of an extract, without one of its batches if so asked; None if that is nothing."""
        table = _read_if_there(spark, landed[name])
        if table is not None and but is not None:
            table = table.where(F.col("batch") != but)
            table = None if table.isEmpty() else table
        return None if table is None else table.select(*SCHEMAS[name].fieldNames())

    def refresh_totals() -> None:
        changes = _read_if_there(spark, contributions)
        if changes is None:
            return
        latest = latest_by_key(changes, ["payment_id"], ["seq"])
        write_table(_totals(latest), totals)

    for name in names:
        def sink(batch: DataFrame, batch_id: int, name: str = name) -> None:
            path = write_table(batch, os.path.join(landed[name], f"batch={batch_id}"))
            if name == "disbursements":
                return
            arrived = spark.read.schema(SCHEMAS[name]).parquet(path)
            pay, rec = read_landed("payments"), read_landed("receipts")
            if name == "payments":
                ids = arrived.select(F.col("id").alias("payment_id"))
            else:
                ids = arrived.select("payment_id")
                earlier = read_landed("receipts", but=batch_id)
                if earlier is not None:
                    # A newer version of a receipt may name another payment; the
                    # payment it named before must be re-modeled too.
                    ids = ids.unionByName(earlier.join(arrived.select("id"), "id", "left_semi").select("payment_id"))
            ids = ids.filter(F.col("payment_id").isNotNull()).distinct()
            if pay is not None:
                pay = pay.join(ids.withColumnRenamed("payment_id", "id"), "id", "left_semi")
            if rec is not None and (name == "payments" or earlier is not None):
                # Every version of every receipt that ever named a touched payment,
                # so staging sees the newest version even if it names another one.
                named = rec.join(ids, "payment_id", "left_semi").select("id")
                rec = rec.join(named, "id", "left_semi")
            # Spark leaves out joins with a table that can have no rows.
            none = {n: spark.createDataFrame([], SCHEMAS[n]).where(F.lit(False)) for n in names}
            model = RemittanceModel(spark, Extracts(none["payments"] if pay is None else pay,
                                                    none["receipts"] if rec is None else rec, none["disbursements"]))
            # Payments that no longer form a transfer get a row that does not count.
            rows = ids.join(_transfer_contributions(model), "payment_id", "left").select(
                "payment_id", "date_day", "corridor_name", "payment_amount_usd",
                F.coalesce(F.col("counts"), F.lit(False)).alias("counts"))
            # A batch repeated after a stop replaces what it had begun to write.
            summed = _read_if_there(spark, contributions)
            last = 0
            if summed is not None:
                others = summed.where((F.col("extract") != name) | (F.col("batch") != batch_id))
                last = others.agg(F.max("seq")).first()[0] or 0
            if not last:
                rows = rows.where("counts")  # there is no earlier row to replace
            write_table(rows.withColumn("seq", F.lit(last + 1)),
                        os.path.join(contributions, f"extract={name}", f"batch={batch_id}"))
            refresh_totals()

        stream = extract_stream(spark, name, folder)
        (stream.writeStream.foreachBatch(sink).trigger(availableNow=True)
         .option("checkpointLocation", os.path.join(checkpoint, name)).start()
         .awaitTermination())
    return spark.read.parquet(totals)
