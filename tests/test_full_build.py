"""Which tables a full build makes when an extract fails its tests."""

from handmade import hand_case

from remitflow.plans.build import full_build
from remitflow.plans.model import RemittanceModel
from remitflow.sources.extracts import Extracts

PAYMENTS_ONLY = {"trf_user_activity", "dim_payment_method", "dim_payment_status", "dim_user"}


def _clean(spark):
    made = hand_case(spark)
    payments = made.payments.where("status <> 'STARTED'")
    paid_out = made.receipts.where("id <> 'R5'")
    return Extracts(payments, paid_out, made.disbursements)


def _built(spark, extracts, output, stop_on_error=True):
    result = full_build(RemittanceModel(spark, extracts), output, stop_on_error)
    counts = {r["table_name"]: r["row_count"] for r in result.tables.collect()}
    return {name for name, rows in counts.items() if rows is not None}, set(counts)


def test_clean_extracts_build_every_table(spark, scratch):
    built, all_tables = _built(spark, _clean(spark), scratch)
    assert built == all_tables


def test_repeated_receipts_stop_only_what_reads_receipts(spark, scratch):
    clean = _clean(spark)
    twice = Extracts(clean.payments, clean.receipts.union(clean.receipts), clean.disbursements)
    built, _ = _built(spark, twice, scratch)
    assert PAYMENTS_ONLY <= built
    assert not built & {"dim_corridor", "trf_transfers", "fct_transfers", "mart_finance_daily"}


def test_failed_tests_are_only_reported_by_default(spark, scratch):
    clean = _clean(spark)
    twice = Extracts(clean.payments, clean.receipts.union(clean.receipts), clean.disbursements)
    result = full_build(RemittanceModel(spark, twice), scratch)
    assert all(r["row_count"] is not None for r in result.tables.collect())
    assert result.tests.where("status = 'error'").count() > 0
