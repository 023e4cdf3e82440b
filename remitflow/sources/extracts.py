"""Typed scans of the payments, receipts and disbursements extracts.

The extracts arrive either as CSV with one header row and ``"`` quoting, or
as Parquet. Both are read with the declared schema; Parquet scans keep
predicate pushdown and column pruning, so a job that reads two columns of
payments only reads those two.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from remitflow.session import ensure_utc
from remitflow.sources.schemas import SCHEMAS

TABLES = ("payments", "receipts", "disbursements")


def read_extract(spark: SparkSession, name: str, path: str, fmt: str | None = None) -> DataFrame:
    """Scan one raw extract with its fixed schema.

    ``fmt`` is ``csv`` or ``parquet``; by default it follows the file suffix.
    """
    ensure_utc(spark)
    schema = SCHEMAS[name]
    fmt = fmt or ("csv" if path.rstrip("/").endswith(".csv") else "parquet")
    if fmt == "csv":
        return (spark.read.schema(schema)
                .option("header", True)
                .option("escape", '"')
                .option("mode", "FAILFAST")
                .csv(path))
    return spark.read.schema(schema).parquet(path)


def read_payments(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_extract(spark, "payments", path, fmt)


def read_receipts(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_extract(spark, "receipts", path, fmt)


def read_disbursements(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    return read_extract(spark, "disbursements", path, fmt)


def read_market_rates(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Market quotes: local units per USD. A feed of its own, not part of :class:`Extracts`."""
    return read_extract(spark, "market_rates", path, fmt)


@dataclass(frozen=True)
class Extracts:
    """The three raw extracts, as received."""

    payments: DataFrame
    receipts: DataFrame
    disbursements: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_extracts(spark: SparkSession, folder: str, fmt: str = "parquet") -> Extracts:
    """Read ``payments``, ``receipts`` and ``disbursements`` from one folder.

    Files are named ``<table>.parquet`` or ``<table>.csv``.
    """
    suffix = "csv" if fmt == "csv" else "parquet"
    frames = {t: read_extract(spark, t, os.path.join(folder, f"{t}.{suffix}"), fmt) for t in TABLES}
    return Extracts(**frames)
