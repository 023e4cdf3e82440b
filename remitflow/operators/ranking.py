"""Global rank and running total without a single-partition window.

Rows are range-partitioned on the sort order, each partition computes its
own ranks and running sums, and a table with one row per partition supplies
the offsets of all earlier partitions. Only that table, whose size is the
number of partitions, meets in one place. The partitioned rows are
checkpointed once, so the ranks stay consistent if a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.session import checkpoint_dir


def ranked_running_total(df: DataFrame, order: Sequence[Column], value: str,
                         partitions: int | None = None) -> DataFrame:
    """Add ``rank`` (1-based, by ``order``) and ``running_total`` of ``value``.

    ``order`` must be a total order (add a unique tie-breaker) for ranks to be
    deterministic. ``value`` is summed as decimal(38, 9).
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or spark.sparkContext.defaultParallelism
    v = F.col(value).cast("decimal(38,9)")
    # Range bounds come from sampling, which may differ between evaluations;
    # the partition id is therefore stored with the rows before it is used twice.
    parts = (df.withColumn("__v", v).repartitionByRange(n, *order)
             .withColumn("__pid", F.spark_partition_id())).checkpoint()
    local = Window.partitionBy("__pid").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    within = (parts.withColumn("__rn", F.row_number().over(Window.partitionBy("__pid").orderBy(*order)))
              .withColumn("__cum", F.sum("__v").over(local)))
    sizes = parts.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.sum("__v").alias("__s"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__pid",
                           F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__rank_offset"),
                           F.coalesce(F.sum("__s").over(before), F.lit(0)).alias("__sum_offset"))
    out = within.join(F.broadcast(offsets), "__pid")
    return (out.withColumn("rank", (F.col("__rn") + F.col("__rank_offset")).cast("long"))
            .withColumn("running_total", F.col("__cum") + F.col("__sum_offset"))
            .drop("__v", "__pid", "__rn", "__cum", "__rank_offset", "__sum_offset"))
