"""Declared data tests of the model and the jobs that run them.

Tests are declared as data: each names a table, a column, a kind and a
severity. Every test yields its number of failing records; zero passes, and
otherwise the severity decides between warn and error. The singular tests
(volume reconciliation, mart grains and rate ranges, payment amounts against
receipts, non-negative payments and receipt money) are DataFrames of
violating rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions import lookups
from remitflow.operators.checks import check_relationship, check_unique, outside


@dataclass(frozen=True)
class Test:
    table: str
    column: str
    kind: str  # not_null | unique | accepted_values | relationship
    severity: str = "error"
    values: tuple[str, ...] = ()
    parent: tuple[str, str] | None = None
    layer: str = "staging"

    @property
    def name(self) -> str:
        target = f"__{self.parent[0]}" if self.parent else ""
        return f"{self.kind}_{self.table}_{self.column}{target}"


def _nn(table, *cols, layer="staging", severity="error"):
    return [Test(table, c, "not_null", severity, layer=layer) for c in cols]


def _uq(table, *cols, layer="staging"):
    return [Test(table, c, "unique", layer=layer) for c in cols]


def _rel(table, column, parent, key, layer, severity="error"):
    return Test(table, column, "relationship", severity, parent=(parent, key), layer=layer)


# Raw extracts: ids present and unique.
SOURCE_TESTS = (
    _nn("payments", "id", layer="source") + _uq("payments", "id", layer="source")
    + _nn("receipts", "id", layer="source") + _uq("receipts", "id", layer="source")
    + _nn("disbursements", "id", layer="source") + _uq("disbursements", "id", layer="source")
)

RECEIPT_COLUMNS = ("receipt_id", "destination_country_code", "destination_currency",
                   "amount_charged_usd", "fee_usd", "exchange_rate", "promotion_amount_usd",
                   "destination_amount_local", "user_id", "payment_id", "disbursement_id",
                   "beneficiary_id", "created_at")

# Staged extracts: required fields, keys, code domains and links.
STAGING_TESTS = (
    _nn("stg_payments", "payment_id", "amount_usd", "currency", "user_id", "status",
        "has_dispute_chargeback", "created_at")
    + _uq("stg_payments", "payment_id")
    + [Test("stg_payments", "currency", "accepted_values", values=tuple(lookups.PAYMENT_CURRENCIES)),
       Test("stg_payments", "status", "accepted_values", values=tuple(lookups.PAYMENT_STATUSES)),
       Test("stg_payments", "payment_method", "accepted_values", values=tuple(lookups.PAYMENT_METHODS))]
    + _nn("stg_disbursements", "disbursement_id", "user_id", "disbursement_method",
          "disbursement_status", "status_group")
    + _nn("stg_disbursements", "amount_local", severity="warn")
    + _nn("stg_disbursements", "provider", "payer_name")
    + _nn("stg_disbursements", "destination_country_code", severity="warn")
    + _nn("stg_disbursements", "created_at")
    + _uq("stg_disbursements", "disbursement_id")
    + [Test("stg_disbursements", "disbursement_method", "accepted_values",
            values=tuple(lookups.DISBURSEMENT_METHODS)),
       Test("stg_disbursements", "destination_country_code", "accepted_values",
            values=tuple(lookups.DESTINATION_COUNTRIES)),
       Test("stg_disbursements", "destination_currency", "accepted_values",
            values=tuple(lookups.DESTINATION_CURRENCIES)),
       Test("stg_disbursements", "status_group", "accepted_values",
            values=tuple(lookups.PAYOUT_STATUS_GROUPS))]
    + _nn("stg_receipts", *RECEIPT_COLUMNS)
    + _uq("stg_receipts", "receipt_id", "disbursement_id")
    + [Test("stg_receipts", "destination_country_code", "accepted_values",
            values=tuple(lookups.DESTINATION_COUNTRIES)),
       Test("stg_receipts", "destination_currency", "accepted_values",
            values=tuple(lookups.DESTINATION_CURRENCIES)),
       _rel("stg_receipts", "payment_id", "stg_payments", "payment_id", "staging"),
       _rel("stg_receipts", "disbursement_id", "stg_disbursements", "disbursement_id", "staging",
            severity="warn")]
)

M = "model"
MODEL_TESTS = (
    # transformations
    _uq("payment_attempts", "receipt_id", layer=M) + _nn("payment_attempts", "receipt_id", layer=M)
    + _nn("payment_attempts", "payment_id", layer=M)
    + _uq("payment_attempts", "disbursement_id", layer=M)
    + _nn("payment_attempts", "disbursement_id", "attempt_number", layer=M)
    + _uq("transfers", "payment_id", layer=M)
    + _nn("transfers", "payment_id", "user_id", "attempts_count", "has_amount_mismatch", layer=M)
    + [Test("transfers", "amount_mismatch_type", "accepted_values", layer=M,
            values=("FEE_NOT_RECORDED", "RECEIPT_HIGHER", "NEGATIVE_OR_ZERO_AMOUNT", "OTHER"))]
    + _uq("user_activity", "user_id", layer=M) + _nn("user_activity", "user_id", "first_payment_at", layer=M)
    # dimensions
    + _uq("dim_date", "date_key", layer=M) + _nn("dim_date", "date_key", layer=M)
    + _uq("dim_date", "date_day", layer=M) + _nn("dim_date", "date_day", layer=M)
    + _uq("dim_corridor", "corridor_key", layer=M)
    + _nn("dim_corridor", "corridor_key", "country_code", layer=M)
    + [Test("dim_corridor", "country_name", "accepted_values", "warn", layer=M,
            values=tuple(name for name, _ in lookups.COUNTRIES.values()))]
    + _nn("dim_corridor", "currency_code", layer=M)
    + _uq("dim_payment_method", "payment_method_key", layer=M)
    + _nn("dim_payment_method", "payment_method_key", layer=M)
    + _uq("dim_payment_method", "payment_method", layer=M)
    + _nn("dim_payment_method", "payment_method", layer=M)
    + _uq("dim_payment_status", "payment_status_key", layer=M)
    + _nn("dim_payment_status", "payment_status_key", "payment_status", "payment_status_detail", layer=M)
    + [Test("dim_payment_status", "failure_category", "accepted_values", "warn", layer=M,
            values=tuple(lookups.FAILURE_CATEGORIES))]
    + _uq("dim_disbursement_status", "disbursement_status_key", layer=M)
    + _nn("dim_disbursement_status", "disbursement_status_key", "disbursement_status", layer=M)
    + [Test("dim_disbursement_status", "status_group", "accepted_values", "warn", layer=M,
            values=tuple(lookups.PAYOUT_STATUS_GROUPS))]
    + _uq("dim_payout_provider", "payout_provider_key", layer=M)
    + _nn("dim_payout_provider", "payout_provider_key", "provider", "payer_name", layer=M)
    + _uq("dim_user", "user_id", layer=M) + _nn("dim_user", "user_id", layer=M)
    # facts
    + _uq("fct_payments", "payment_id", layer=M)
    + _nn("fct_payments", "payment_id", "user_id", layer=M)
    + [_rel("fct_payments", "user_id", "dim_user", "user_id", M)]
    + _nn("fct_payments", "payment_created_date_key", layer=M)
    + [_rel("fct_payments", "payment_created_date_key", "dim_date", "date_key", M)]
    + _nn("fct_payments", "payment_method_key", layer=M)
    + [_rel("fct_payments", "payment_method_key", "dim_payment_method", "payment_method_key", M)]
    + _nn("fct_payments", "payment_status_key", layer=M)
    + [_rel("fct_payments", "payment_status_key", "dim_payment_status", "payment_status_key", M)]
    + _uq("fct_disbursements", "disbursement_id", layer=M)
    + _nn("fct_disbursements", "disbursement_id", layer=M)
    + _uq("fct_disbursements", "receipt_id", layer=M)
    + _nn("fct_disbursements", "receipt_id", "payment_id", layer=M)
    + [_rel("fct_disbursements", "payment_id", "fct_payments", "payment_id", M)]
    + _nn("fct_disbursements", "user_id", layer=M)
    + [_rel("fct_disbursements", "user_id", "dim_user", "user_id", M)]
    + _nn("fct_disbursements", "disbursement_created_date_key", layer=M)
    + [_rel("fct_disbursements", "disbursement_created_date_key", "dim_date", "date_key", M)]
    + _nn("fct_disbursements", "corridor_key", layer=M)
    + [_rel("fct_disbursements", "corridor_key", "dim_corridor", "corridor_key", M)]
    + _nn("fct_disbursements", "payout_provider_key", layer=M)
    + [_rel("fct_disbursements", "payout_provider_key", "dim_payout_provider", "payout_provider_key", M)]
    + _nn("fct_disbursements", "disbursement_status_key", layer=M)
    + [_rel("fct_disbursements", "disbursement_status_key", "dim_disbursement_status",
            "disbursement_status_key", M)]
    + _uq("fct_transfers", "payment_id", layer=M) + _nn("fct_transfers", "payment_id", layer=M)
    + [_rel("fct_transfers", "payment_id", "fct_payments", "payment_id", M)]
    + _uq("fct_transfers", "receipt_id", layer=M)
    + _nn("fct_transfers", "receipt_id", "disbursement_id", "user_id", layer=M)
    + [_rel("fct_transfers", "user_id", "dim_user", "user_id", M)]
    + _nn("fct_transfers", "payment_created_date_key", layer=M)
    + [_rel("fct_transfers", "payment_created_date_key", "dim_date", "date_key", M)]
    + _nn("fct_transfers", "receipt_created_date_key", layer=M)
    + [_rel("fct_transfers", "receipt_created_date_key", "dim_date", "date_key", M),
       _rel("fct_transfers", "payout_completed_date_key", "dim_date", "date_key", M)]
    + _nn("fct_transfers", "corridor_key", layer=M)
    + [_rel("fct_transfers", "corridor_key", "dim_corridor", "corridor_key", M)]
    + _nn("fct_transfers", "payment_method_key", layer=M)
    + [_rel("fct_transfers", "payment_method_key", "dim_payment_method", "payment_method_key", M)]
    + _nn("fct_transfers", "payment_status_key", layer=M)
    + [_rel("fct_transfers", "payment_status_key", "dim_payment_status", "payment_status_key", M),
       _rel("fct_transfers", "payout_provider_key", "dim_payout_provider", "payout_provider_key", M),
       _rel("fct_transfers", "disbursement_status_key", "dim_disbursement_status",
            "disbursement_status_key", M)]
    # marts: grain columns present
    + _nn("mart_finance_daily", "date_day", "corridor_name", "payment_method", layer=M)
    + _nn("mart_payment_conversion", "date_day", "payment_method", layer=M)
    + _nn("mart_payout_performance", "date_day", "provider", "corridor_name", layer=M)
    + _nn("mart_user_cohorts", "cohort_month", "activity_month", layer=M)
    + _nn("mart_risk", "payment_month", "payment_method", layer=M)
    + _nn("mart_data_quality", "month", "check_name", "issue_type", layer=M)
    + _nn("mart_user_daily", "user_id", "date_day", layer=M)
)


def _row_level_failures(df: DataFrame, tests: list[Test]) -> list[tuple[Test, Column]]:
    out = []
    for i, t in enumerate(tests):
        if t.kind == "not_null":
            cond = F.col(t.column).isNull()
        else:
            cond = outside(F.col(t.column), t.values)
        out.append((t, F.count_if(cond).alias(f"f{i}")))
    return out


def _result(t: Test, failures: Column) -> Column:
    return F.struct(
        F.lit(t.name).alias("test_name"), F.lit(t.layer).alias("layer"),
        F.lit(t.table).alias("table_name"), F.lit(t.column).alias("column_name"),
        F.lit(t.kind).alias("test_type"), F.lit(t.severity).alias("severity"),
        failures.cast("long").alias("failures"))


def evaluate_tests(tables: dict[str, DataFrame], tests: list[Test]) -> DataFrame:
    """Failure count per declared test, one row per test.

    Not-null and accepted-value tests of one table share one aggregate; unique
    tests count duplicated values and relationship tests count orphan rows.
    """
    frames: list[DataFrame] = []
    by_table: dict[str, list[Test]] = {}
    for t in tests:
        if t.kind in ("not_null", "accepted_values"):
            by_table.setdefault(t.table, []).append(t)
    for table, ts in by_table.items():
        aggs = _row_level_failures(tables[table], ts)
        counted = tables[table].agg(*[a for _, a in aggs])
        frames.append(counted.select(F.explode(F.array(
            *[_result(t, F.col(f"f{i}")) for i, (t, _) in enumerate(aggs)])).alias("r")).select("r.*"))
    for t in tests:
        if t.kind == "unique":
            dup = check_unique(tables[t.table], t.column).agg(F.count(F.lit(1)).alias("n"))
        elif t.kind == "relationship":
            parent, key = t.parent
            dup = check_relationship(tables[t.table].select(t.column), t.column,
                                     tables[parent], key).agg(F.count(F.lit(1)).alias("n"))
        else:
            continue
        frames.append(dup.select(_result(t, F.col("n")).alias("r")).select("r.*"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("error")))
    return out.withColumn("status", status)


# ---- singular tests -------------------------------------------------------

def check_tpv_reconciles(transfers: DataFrame, payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row when transfer volume differs, in cents, from payments that have a receipt."""
    t_total = transfers.agg(F.round(F.sum("payment_amount_usd"), 2).alias("transfers_total"))
    with_receipt = payments.join(
        receipts.select(F.col("payment_id")).filter(F.col("payment_id").isNotNull()),
        "payment_id", "left_semi")
    p_total = with_receipt.agg(F.round(F.sum("amount_usd"), 2).alias("payments_total"))
    both = t_total.crossJoin(p_total)
    differ = ~F.col("transfers_total").eqNullSafe(F.col("payments_total"))
    return both.filter(differ).select(F.col("transfers_total").cast("double"),
                                      F.col("payments_total").cast("double"))


MART_GRAINS: dict[str, tuple[str, ...]] = {
    "mart_finance_daily": ("date_day", "corridor_name", "payment_method"),
    "mart_payment_conversion": ("date_day", "payment_method"),
    "mart_payout_performance": ("date_day", "provider", "corridor_name"),
    "mart_user_cohorts": ("cohort_month", "activity_month"),
    "mart_user_daily": ("user_id", "date_day"),
    "mart_risk": ("payment_month", "payment_method"),
    "mart_data_quality": ("month", "check_name", "issue_type"),
}


def check_mart_grains(marts: dict[str, DataFrame]) -> DataFrame:
    """Grain values occurring more than once in a mart, NULL keys compared as equal."""
    frames = []
    for name, keys in MART_GRAINS.items():
        value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
        frames.append(marts[name].groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences"))
                      .filter(F.col("occurrences") > 1)
                      .select(F.lit(name).alias("mart_name"), value.alias("grain_value"),
                              "occurrences"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


MART_RATES: dict[str, tuple[str, tuple[str, ...]]] = {
    "mart_finance_daily": ("date_day", ("take_rate",)),
    "mart_payment_conversion": ("date_day", ("success_rate", "refund_rate")),
    "mart_payout_performance": ("date_day", ("completion_rate", "retry_rate")),
    "mart_user_cohorts": ("activity_month", ("retention_rate",)),
    "mart_risk": ("payment_month", ("dispute_rate", "refund_rate", "fraud_failure_rate")),
    "mart_data_quality": ("month", ("affected_pct",)),
}


def check_rates_in_range(marts: dict[str, DataFrame]) -> DataFrame:
    """Mart rows with a rate outside [0, 1]; NULL passes."""
    frames = []
    for name, (period, rates) in MART_RATES.items():
        bad = F.lit(False)
        for r in rates:
            bad = bad | F.coalesce(~F.col(r).between(0, 1), F.lit(False))
        frames.append(marts[name].filter(bad).select(F.lit(name).alias("model"),
                                                     F.col(period).alias("period")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_payment_matches_receipt(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Single-receipt payments more than one cent from principal + fee (unrounded)."""
    single = (receipts.filter(F.col("payment_id").isNotNull()).groupBy("payment_id")
              .agg(F.count(F.lit(1)).alias("n"),
                   F.max(F.col("amount_charged_usd") + F.col("fee_usd")).alias("expected"))
              .filter(F.col("n") == 1))
    j = payments.select("payment_id", "amount_usd").join(single, "payment_id", "inner")
    diff = F.col("amount_usd") - F.col("expected")
    return j.filter(F.abs(diff) > F.lit(lookups.CENT)).select(
        "payment_id", F.col("amount_usd").cast("double").alias("payment_amount_usd"),
        F.col("expected").cast("double").alias("expected_amount_usd"),
        diff.cast("double").alias("difference"))


def check_payment_non_negative(payments: DataFrame) -> DataFrame:
    return payments.filter(F.col("amount_usd") < 0).select("payment_id", "amount_usd")


def check_receipt_amounts(receipts: DataFrame) -> DataFrame:
    """Receipts with negative money, zero principal without promotion, or non-positive rates."""
    p, fee, promo = F.col("amount_charged_usd"), F.col("fee_usd"), F.col("promotion_amount_usd")
    bad = ((p < 0) | (fee < 0) | (promo < 0) | ((p == 0) & (promo == 0))
           | (F.col("exchange_rate") <= 0) | (F.col("destination_amount_local") <= 0))
    return receipts.filter(bad).select("receipt_id")


# ---- violations of the declared tests, one row per offending value ------------

def duplicate_ids(raw: dict[str, DataFrame]) -> DataFrame:
    frames = [check_unique(df, "id").select(F.lit(name).alias("table_name"), "id", "occurrences")
              for name, df in raw.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def accepted_value_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """One row per staged (table, column, value) outside its domain, one scan per table."""
    frames = []
    for table, df in staged.items():
        tests = [t for t in STAGING_TESTS if t.table == f"stg_{table}" and t.kind == "accepted_values"]
        if not tests:
            continue
        cells = F.array(*[
            F.when(outside(F.col(t.column), t.values),
                   F.struct(F.lit(t.column).alias("column_name"),
                            F.col(t.column).cast("string").alias("value")))
            for t in tests])
        exploded = (df.select(F.explode(cells).alias("c")).filter(F.col("c").isNotNull())
                    .select("c.*"))
        frames.append(exploded.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(table).alias("table_name"), "column_name", "value", "rows"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def relationship_violations(receipts: DataFrame, payments: DataFrame,
                            disbursements: DataFrame) -> DataFrame:
    pay = check_relationship(receipts.select("receipt_id", "payment_id"), "payment_id",
                             payments, "payment_id").select(
        "receipt_id", F.lit("PAYMENT").alias("relationship"),
        F.col("payment_id").alias("missing_id"), F.lit("error").alias("severity"))
    dis = check_relationship(receipts.select("receipt_id", "disbursement_id"), "disbursement_id",
                             disbursements, "disbursement_id").select(
        "receipt_id", F.lit("DISBURSEMENT").alias("relationship"),
        F.col("disbursement_id").alias("missing_id"), F.lit("warn").alias("severity"))
    return pay.unionByName(dis)


def required_field_violations(staged: dict[str, DataFrame]) -> DataFrame:
    """(table, column) pairs with NULLs among the required columns, one scan per table."""
    frames = []
    for table, df in staged.items():
        own_key = {"payments": "payment_id", "disbursements": "disbursement_id"}.get(table)
        tests = [t for t in STAGING_TESTS if t.table == f"stg_{table}" and t.kind == "not_null"
                 and t.column != own_key]
        counted = df.agg(*[F.count_if(F.col(t.column).isNull()).alias(f"n{i}")
                           for i, t in enumerate(tests)])
        rows = F.array(*[F.struct(F.lit(t.column).alias("column_name"),
                                  F.col(f"n{i}").alias("null_rows"),
                                  F.lit(t.severity).alias("severity"))
                         for i, t in enumerate(tests)])
        frames.append(counted.select(F.explode(rows).alias("r")).select("r.*")
                      .filter(F.col("null_rows") > 0)
                      .select(F.lit(table).alias("table_name"), "column_name", "null_rows",
                              "severity"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


@dataclass
class SingularTest:
    name: str
    severity: str
    violations: DataFrame = field(repr=False)


def singular_report(tests: list[SingularTest]) -> DataFrame:
    frames = []
    for t in tests:
        frames.append(t.violations.agg(F.count(F.lit(1)).alias("failures")).select(
            F.lit(t.name).alias("test_name"), F.lit("singular").alias("layer"),
            F.lit(None).cast("string").alias("table_name"),
            F.lit(None).cast("string").alias("column_name"),
            F.lit("singular").alias("test_type"), F.lit(t.severity).alias("severity"),
            F.col("failures").cast("long")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    status = (F.when(F.col("failures") == 0, F.lit("pass"))
              .when(F.col("severity") == "warn", F.lit("warn")).otherwise(F.lit("error")))
    return out.withColumn("status", status)


# Reference SQL (DuckDB) for the data tests with a fixed result.
def _check_sql():
    from remitflow.plans.facts import model_sql
    from remitflow.plans.marts import (MART_DATA_QUALITY_SQL, MART_FINANCE_DAILY_SQL,
                                       MART_PAYMENT_CONVERSION_SQL, MART_PAYOUT_PERFORMANCE_SQL,
                                       MART_RISK_SQL, MART_USER_COHORTS_SQL, MART_USER_DAILY_SQL)

    def q(values) -> str:
        return ", ".join(f"'{v}'" for v in values)

    dup = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, id, CAST(count(*) AS BIGINT) AS occurrences FROM {t} "
        f"WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
        for t in ("payments", "receipts", "disbursements"))
    accepted_parts = []
    for t in STAGING_TESTS:
        if t.kind != "accepted_values":
            continue
        table = t.table.removeprefix("stg_")
        accepted_parts.append(
            f"SELECT '{table}' AS table_name, '{t.column}' AS column_name, CAST({t.column} AS VARCHAR) AS value, "
            f"CAST(count(*) AS BIGINT) AS rows FROM {t.table} WHERE {t.column} IS NOT NULL "
            f"AND {t.column} NOT IN ({q(t.values)}) GROUP BY ALL")
    required_parts = []
    for t in STAGING_TESTS:
        if t.kind != "not_null":
            continue
        table = t.table.removeprefix("stg_")
        if (table, t.column) in (("payments", "payment_id"), ("disbursements", "disbursement_id")):
            continue
        required_parts.append(
            f"SELECT '{table}' AS table_name, '{t.column}' AS column_name, "
            f"CAST(count(*) AS BIGINT) AS null_rows, '{t.severity}' AS severity "
            f"FROM {t.table} WHERE {t.column} IS NULL HAVING count(*) > 0")
    marts = {"mart_finance_daily": MART_FINANCE_DAILY_SQL,
             "mart_payment_conversion": MART_PAYMENT_CONVERSION_SQL,
             "mart_payout_performance": MART_PAYOUT_PERFORMANCE_SQL,
             "mart_user_cohorts": MART_USER_COHORTS_SQL, "mart_user_daily": MART_USER_DAILY_SQL,
             "mart_risk": MART_RISK_SQL, "mart_data_quality": MART_DATA_QUALITY_SQL}
    grains = " UNION ALL ".join(
        f"SELECT '{m}' AS mart_name, concat_ws('|', "
        + ", ".join(f"coalesce(CAST({k} AS VARCHAR), '')" for k in MART_GRAINS[m])
        + f") AS grain_value, CAST(count(*) AS BIGINT) AS occurrences FROM ({marts[m]}) "
        f"GROUP BY {', '.join(MART_GRAINS[m])} HAVING count(*) > 1"
        for m in MART_GRAINS)
    rates = " UNION ALL ".join(
        f"SELECT '{m}' AS model, {period} AS period FROM ({marts[m]}) WHERE "
        + " OR ".join(f"coalesce(NOT ({r} BETWEEN 0 AND 1), false)" for r in cols)
        for m, (period, cols) in MART_RATES.items())
    return {
        "check_duplicate_ids": dup,
        "check_accepted_values": model_sql(" UNION ALL ".join(accepted_parts)),
        "check_required_fields": model_sql(" UNION ALL ".join(required_parts)),
        "check_relationships": model_sql("""SELECT r.receipt_id, 'PAYMENT' AS relationship,
       r.payment_id AS missing_id, 'error' AS severity
FROM stg_receipts r WHERE r.payment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_payments p WHERE p.payment_id = r.payment_id)
UNION ALL
SELECT r.receipt_id, 'DISBURSEMENT', r.disbursement_id, 'warn'
FROM stg_receipts r WHERE r.disbursement_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM stg_disbursements d WHERE d.disbursement_id = r.disbursement_id)"""),
        "check_tpv_reconciles": model_sql("""SELECT CAST(t AS DOUBLE) AS transfers_total,
       CAST(p AS DOUBLE) AS payments_total
FROM (SELECT round(sum(payment_amount_usd), 2) AS t FROM transfers),
     (SELECT round(sum(amount_usd), 2) AS p FROM stg_payments
      WHERE payment_id IN (SELECT payment_id FROM stg_receipts WHERE payment_id IS NOT NULL))
WHERE t IS DISTINCT FROM p"""),
        "check_mart_grains": grains,
        "check_rates_in_range": rates,
        "check_payment_matches_receipt": model_sql("""SELECT p.payment_id,
       CAST(p.amount_usd AS DOUBLE) AS payment_amount_usd, CAST(r.expected AS DOUBLE) AS expected_amount_usd,
       CAST(p.amount_usd - r.expected AS DOUBLE) AS difference
FROM stg_payments p
JOIN (SELECT payment_id, max(amount_charged_usd + fee_usd) AS expected FROM stg_receipts
      WHERE payment_id IS NOT NULL GROUP BY payment_id HAVING count(*) = 1) r
  ON p.payment_id = r.payment_id
WHERE abs(p.amount_usd - r.expected) > 0.01"""),
        "check_payment_non_negative": model_sql(
            "SELECT payment_id, amount_usd FROM stg_payments WHERE amount_usd < 0"),
        "check_receipt_amounts": model_sql("""SELECT receipt_id FROM stg_receipts
WHERE amount_charged_usd < 0 OR fee_usd < 0 OR promotion_amount_usd < 0
   OR (amount_charged_usd = 0 AND promotion_amount_usd = 0)
   OR exchange_rate <= 0 OR destination_amount_local <= 0"""),
    }


CHECK_SQL = _check_sql()
