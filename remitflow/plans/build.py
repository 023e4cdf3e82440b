"""Full build: staging, transformations, dimensions, facts and marts, with checks.

Tables are built in dependency order. Each derived table is written in full
(replacing any earlier version) and read back, so later layers start from
the stored table instead of recomputing its lineage; staged extracts are
checkpointed, not stored. After a table is written its declared tests run.
Extracts hold copies, versions and NULLs by nature, so a failed test is only
reported by default. With ``stop_on_error``, an error-level failure skips every
table that depends on the failed one, and those tables report a NULL row count. A rerun rebuilds every table from the raw
extracts and yields the same tables.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from remitflow.plans import checks
from remitflow.plans.model import RemittanceModel
from remitflow.sources.sinks import write_table

RAW = ("payments", "receipts", "disbursements")
STAGED = {"stg_payments": "payments", "stg_receipts": "receipts",
          "stg_disbursements": "disbursements"}

# Built tables and the tables each one reads.
DEPENDENCIES: dict[str, tuple[str, ...]] = {
    "payment_attempts": ("stg_receipts", "stg_disbursements"),
    "transfers": ("stg_payments", "stg_receipts", "stg_disbursements"),
    "user_activity": ("stg_payments",),
    "dim_date": (),
    "dim_corridor": ("stg_receipts",),
    "dim_payment_method": ("stg_payments",),
    "dim_payment_status": ("stg_payments",),
    "dim_disbursement_status": ("stg_disbursements",),
    "dim_payout_provider": ("stg_disbursements",),
    "dim_user": ("user_activity",),
    "fct_payments": ("stg_payments", "stg_receipts"),
    "fct_disbursements": ("stg_disbursements", "payment_attempts"),
    "fct_transfers": ("transfers",),
    "mart_finance_daily": ("fct_transfers", "dim_date", "dim_corridor", "dim_payment_method"),
    "mart_payment_conversion": ("fct_payments", "dim_payment_status", "dim_payment_method",
                                "dim_date"),
    "mart_payout_performance": ("fct_disbursements", "dim_payout_provider", "dim_corridor",
                                "dim_date"),
    "mart_user_cohorts": ("fct_payments", "dim_user"),
    "mart_user_daily": ("fct_transfers", "dim_date", "dim_user"),
    "mart_risk": ("fct_payments", "dim_payment_status", "dim_payment_method"),
    "mart_data_quality": ("fct_transfers", "fct_payments", "stg_disbursements"),
}

# Names under which the built tables are published.
PUBLISHED_NAMES = {"payment_attempts": "trf_payment_receipts", "transfers": "trf_transfers",
                   "user_activity": "trf_user_activity"}

SCHEMA = StructType([StructField("table_name", StringType()), StructField("row_count", LongType())])


@dataclass
class BuildResult:
    tables: DataFrame
    tests: DataFrame
    paths: dict[str, str]


def _tests_for(table: str) -> list[checks.Test]:
    return [t for t in checks.MODEL_TESTS if t.table == table]


def _run(model: RemittanceModel, tables: dict[str, DataFrame], tests: list[checks.Test]) -> list[Row]:
    if not tests:
        return []
    return checks.evaluate_tests(tables, tests).collect()


def full_build(model: RemittanceModel, output: str, stop_on_error: bool = False) -> BuildResult:
    """Build and test every table; see the module for what ``stop_on_error`` skips."""
    spark = model.spark
    tables: dict[str, DataFrame] = {n: model.extracts.table(n) for n in RAW}
    results: list[Row] = []
    failed: set[str] = set()

    def record(rows: list[Row], owner: str) -> None:
        results.extend(rows)
        if any(r["status"] == "error" for r in rows):
            failed.add(owner)

    for raw in RAW:
        record(_run(model, tables, [t for t in checks.SOURCE_TESTS if t.table == raw]), raw)
    for stg, raw in STAGED.items():
        staged = model.table(stg).checkpoint()
        model.__dict__[stg] = staged
        tables[stg] = staged
    stg_tests = [t for t in checks.STAGING_TESTS]
    for stg, raw in STAGED.items():
        own = [t for t in stg_tests if t.table == stg]
        rows = _run(model, tables, own)
        results.extend(rows)
        if raw in failed or any(r["status"] == "error" for r in rows):
            failed.add(stg)
    singular_staging = [
        checks.SingularTest("check_payment_matches_receipt", "warn",
                            checks.check_payment_matches_receipt(tables["stg_payments"],
                                                                 tables["stg_receipts"])),
        checks.SingularTest("check_payment_non_negative", "warn",
                            checks.check_payment_non_negative(tables["stg_payments"])),
        checks.SingularTest("check_receipt_amounts", "warn",
                            checks.check_receipt_amounts(tables["stg_receipts"])),
    ]
    results.extend(checks.singular_report(singular_staging).collect())

    counts: dict[str, int | None] = {}
    paths: dict[str, str] = {}
    skipped: set[str] = set()
    for name, deps in DEPENDENCIES.items():
        if stop_on_error and any(d in failed or d in skipped for d in deps):
            skipped.add(name)
            counts[name] = None
            continue
        path = os.path.join(output, PUBLISHED_NAMES.get(name, name))
        write_table(model.table(name), path)
        stored = spark.read.parquet(path)
        model.replace(name, stored)
        tables[name] = stored
        paths[name] = path
        counts[name] = stored.count()
        own = _tests_for(name)
        runnable = [t for t in own if t.parent is None or t.parent[0] in tables]
        rows = _run(model, tables, runnable)
        results.extend(rows)
        if any(r["status"] == "error" for r in rows):
            failed.add(name)
        if name == "fct_transfers":
            rows = checks.singular_report([checks.SingularTest(
                "check_tpv_reconciles", "error",
                checks.check_tpv_reconciles(stored, tables["stg_payments"], tables["stg_receipts"]))]
            ).collect()
            results.extend(rows)
            if any(r["status"] == "error" for r in rows):
                failed.add(name)
    marts = {m: tables[m] for m in checks.MART_GRAINS if m in tables}
    if len(marts) == len(checks.MART_GRAINS):
        results.extend(checks.singular_report([
            checks.SingularTest("check_mart_grains", "error", checks.check_mart_grains(marts)),
            checks.SingularTest("check_rates_in_range", "error", checks.check_rates_in_range(marts)),
        ]).collect())
    table_rows = [(PUBLISHED_NAMES.get(n, n), counts[n]) for n in DEPENDENCIES]
    report = spark.createDataFrame(results) if results else None
    return BuildResult(spark.createDataFrame(table_rows, SCHEMA), report, paths)


def build_summary(result: BuildResult) -> DataFrame:
    return result.tables.select("table_name", F.col("row_count").cast("long"))
