"""Latest version per key, maintained by a streaming aggregation.

The newest version of each key is a ``min`` over a struct ordered like the
staging rule (``updated_at``, then ``created_at``, NULLs lowest), so late or
repeated rows never move a key backwards. Spark keeps that aggregate in its
checkpointed state store; each micro-batch writes the keys it changed into
its own folder of the output table, so a replayed batch rewrites the same
folder and is applied once. The current state is the row of each key from
the newest batch folder.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from remitflow.operators import latest_by_key

BATCH_COLUMN = "batch_id"


def latest_versions_stream(stream: DataFrame, key: str, newest_first: Sequence[str]) -> DataFrame:
    """Streaming aggregate: the newest row per ``key`` by ``newest_first`` timestamps.

    The kept row is the one staging keeps: latest by each ordering column
    (NULLs lowest), then the smallest remaining columns in order, NULLs first.
    That is a ``min`` over a struct whose leading fields are the negated
    timestamps, with NULL mapped above every value.
    """
    rest = [c for c in stream.columns if c != key and c not in newest_first]
    lead = [F.coalesce(-F.unix_micros(F.col(c)), F.lit(2 ** 62)).alias(f"__neg_{c}")
            for c in newest_first]
    best = F.min(F.struct(*lead, *[F.col(c) for c in [*newest_first, *rest]])).alias("__best")
    return (stream.filter(F.col(key).isNotNull()).groupBy(key).agg(best)
            .select(key, *[F.col(f"__best.{c}").alias(c) for c in [*newest_first, *rest]]))


def write_batches(latest: DataFrame, output: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Run the aggregate in update mode; each batch writes its changed keys."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite")
         .parquet(os.path.join(output, f"{BATCH_COLUMN}={batch_id}")))

    writer = (latest.writeStream.outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_current(spark: SparkSession, output: str, key: str) -> DataFrame:
    """The current state: each key's row from its newest batch."""
    changes = spark.read.parquet(output)
    return latest_by_key(changes, [key], [BATCH_COLUMN]).drop(BATCH_COLUMN)
