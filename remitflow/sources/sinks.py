"""Sinks: derived tables are replaced in full; staging is only published."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from remitflow.session import checkpoint_dir


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace the table at ``path`` with ``df`` as Parquet.

    Zstandard stores ids, which are long and random, in half the space of the default.
    """
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A path inside the shared checkpoint folder that no other call gets."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to shared storage and read it back.

    Later steps then neither repeat its work nor depend on one executor.
    """
    path = write_table(df, scratch_path(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a lazy table to SQL under ``name`` without storing it."""
    df.createOrReplaceTempView(name)
    return df
