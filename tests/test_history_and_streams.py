"""Incremental merge, status history and streams against staging over the whole extract."""

import os

import pytest
from pyspark.sql import functions as F

from handmade import hand_case
from oracle import compare
from remitflow.operators.ranking import ranked_running_total
from remitflow.plans import history, insights, staging
from remitflow.sources.extracts import read_payments
from remitflow.streaming import jobs as streaming

STATE_COLUMNS = ["payment_id", "status", "amount_usd", "user_id", "updated_at"]


def _raw(spark, data_dir, table="payments"):
    return spark.read.parquet(os.path.join(data_dir, "odd", f"{table}.parquet"))


def _split(raw, fraction):
    ordered = raw.withColumn("__pos", F.monotonically_increasing_id()).withColumn("__one", F.lit(1))
    ranked = ranked_running_total(ordered, [F.col("__pos")], "__one")
    n = raw.count()
    cut = int(n * fraction)
    return (ranked.filter(F.col("rank") <= cut).select(*raw.columns),
            ranked.filter(F.col("rank") > cut).select(*raw.columns))


@pytest.mark.parametrize("fraction", [0.1, 0.5, 0.9])
def test_merge_equals_staging_for_every_split(spark, data_dir, fraction, scratch):
    raw = _raw(spark, data_dir)
    first, second = _split(raw, fraction)
    path = os.path.join(scratch, "v0")
    staging.stage_payments(first).write.parquet(path)
    merged = history.merge_staged_payments(spark.read.parquet(path), second)
    folder = os.path.join(data_dir, "odd")
    sql = f"WITH {staging.STAGED_PAYMENTS_CTE}\nSELECT * FROM stg_payments"
    assert not compare(merged.select(*staging.stage_payments(raw).columns), folder, sql)
    again_path = os.path.join(scratch, "v1")
    merged.write.parquet(again_path)
    twice = history.merge_staged_payments(spark.read.parquet(again_path), second)
    assert twice.exceptAll(spark.read.parquet(again_path)).count() == 0
    assert twice.count() == merged.count()


def test_history_intervals_and_appends(spark, data_dir, scratch):
    raw = _raw(spark, data_dir)
    full = history.payment_status_history(raw)
    overlaps = (full.alias("a").join(full.alias("b"), "payment_id")
                .filter((F.col("a.valid_from") < F.col("b.valid_from"))
                        & (F.col("a.valid_to") > F.col("b.valid_from"))))
    assert overlaps.count() == 0
    assert full.groupBy("payment_id").agg(F.count_if("is_current").alias("c")).filter("c != 1").count() == 0
    current = full.filter("is_current").select("payment_id", "status")
    staged = (staging.stage_payments(raw).filter(F.col("updated_at").isNotNull())
              .select("payment_id", "status"))
    assert current.exceptAll(staged).count() == 0 and staged.exceptAll(current).count() == 0
    first, second = _split(raw, 0.5)
    path = os.path.join(scratch, "h0")
    history.payment_status_history(first).write.parquet(path)
    appended = history.append_status_history(spark.read.parquet(path), second)
    cols = ["payment_id", "valid_from", "valid_to", "is_current"]
    assert appended.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(appended.select(*cols)).count() == 0


def _write_in_files(df, folder, name, parts):
    os.makedirs(folder, exist_ok=True)
    ordered = df.withColumn("__pos", F.monotonically_increasing_id())
    n = df.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    ranked = ranked_running_total(ordered.withColumn("__one", F.lit(1)), [F.col("__pos")], "__one")
    for i in range(parts):
        chunk = ranked.filter((F.col("rank") > bounds[i]) & (F.col("rank") <= bounds[i + 1]))
        chunk.select(*df.columns).coalesce(1).write.parquet(os.path.join(folder, f"tmp-{name}-{i}"))
        [f] = [x for x in os.listdir(os.path.join(folder, f"tmp-{name}-{i}")) if x.endswith(".parquet")]
        os.replace(os.path.join(folder, f"tmp-{name}-{i}", f), os.path.join(folder, f"{name}-{i:03d}.parquet"))


def test_payment_state_stream_resumes(spark, data_dir, scratch):
    raw = _raw(spark, data_dir)
    first, second = _split(raw, 0.6)
    incoming = os.path.join(scratch, "incoming")
    _write_in_files(first, incoming, "payments", 3)
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    streaming.stream_payment_state(spark, incoming, state, ckpt)
    _write_in_files(second, os.path.join(scratch, "more"), "payments", 2)
    for f in os.listdir(os.path.join(scratch, "more")):
        if f.endswith(".parquet"):
            os.replace(os.path.join(scratch, "more", f), os.path.join(incoming, "payments-9" + f[-11:]))
    result = streaming.stream_payment_state(spark, incoming, state, ckpt)
    folder = os.path.join(data_dir, "odd")
    assert not compare(result, folder, insights.INSIGHT_SQL["streaming_payment_state"])


def test_stuck_payouts_and_daily_volume_streams(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "odd")
    incoming = os.path.join(scratch, "in")
    for name in ("payments", "receipts", "disbursements"):
        _write_in_files(_raw(spark, data_dir, name), incoming, name, 2)
    stuck = streaming.stream_stuck_payouts(spark, incoming, os.path.join(scratch, "s"),
                                           os.path.join(scratch, "sc"))
    assert not compare(stuck, folder, insights.INSIGHT_SQL["streaming_stuck_payouts"])
    volume = streaming.stream_daily_volume(spark, incoming, os.path.join(scratch, "v"),
                                           os.path.join(scratch, "vc"))
    assert not compare(volume, folder, insights.INSIGHT_SQL["streaming_daily_volume"])


def test_daily_volume_keeps_one_row_for_each_transfer(spark, scratch):
    made, incoming, out = hand_case(spark), os.path.join(scratch, "in"), os.path.join(scratch, "v")
    for name in ("payments", "receipts", "disbursements"):
        _write_in_files(made.table(name), incoming, name, 1)
    volume = streaming.stream_daily_volume(spark, incoming, out, os.path.join(scratch, "vc"))
    kept = spark.read.parquet(os.path.join(out, "contributions"))
    assert kept.count() == volume.agg({"transfers_count": "sum"}).first()[0] > 0


def test_daily_volume_goes_on_after_a_stopped_write(spark, scratch):
    incoming, out = os.path.join(scratch, "in"), os.path.join(scratch, "v")
    made = hand_case(spark)

    def arrive(part, keep):
        for name in ("payments", "receipts", "disbursements"):
            _write_in_files(made.table(name).where(keep), os.path.join(scratch, part), name, 1)
            os.makedirs(incoming, exist_ok=True)
            os.replace(os.path.join(scratch, part, f"{name}-000.parquet"),
                       os.path.join(incoming, f"{name}-{part}.parquet"))

    arrive("0", "id NOT LIKE '%6' AND id NOT LIKE '%5'")
    streaming.stream_daily_volume(spark, incoming, out, os.path.join(scratch, "vc"))
    # What a stop during a write leaves behind: folders that were begun.
    for name in ("payments", "receipts", "disbursements"):
        os.makedirs(os.path.join(out, "contributions", f"extract={name}", "batch=1", "_temporary"))
    arrive("1", "id LIKE '%6' OR id LIKE '%5'")
    got = streaming.stream_daily_volume(spark, incoming, out, os.path.join(scratch, "vc"))
    assert {(str(r["date_day"]), r["transfers_count"]) for r in got.collect()} == {("2026-01-10", 1), ("2026-02-05", 2)}
