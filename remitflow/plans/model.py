"""The remittance model as one lazy graph of DataFrames.

Each table is defined once from the tables it reads; nothing runs until an
action. Reading one mart therefore plans only the part of the graph it needs,
and Catalyst prunes columns and pushes filters across the whole chain.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.plans import dimensions, facts, marts, staging, transforms
from remitflow.session import checkpoint_dir, ensure_utc
from remitflow.sources.extracts import Extracts, load_extracts


class RemittanceModel:
    """Tables derived from the payments, receipts and disbursements extracts.

    ``calendar`` is the (first, last) day of the date dimension; by default
    the UTC calendar year of the latest payment. Marts keyed by day keep only
    days inside it.
    """

    def __init__(self, spark: SparkSession, extracts: Extracts,
                 calendar: tuple[dt.date, dt.date] | None = None):
        self.spark = ensure_utc(spark)
        self.extracts = extracts
        self._calendar = calendar

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet",
                    calendar: tuple[dt.date, dt.date] | None = None) -> "RemittanceModel":
        return cls(spark, load_extracts(spark, folder, fmt), calendar)

    # staging
    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stage_payments(self.extracts.payments)

    @cached_property
    def stg_receipts(self) -> DataFrame:
        return staging.stage_receipts(self.extracts.receipts)

    @cached_property
    def stg_disbursements(self) -> DataFrame:
        return staging.stage_disbursements(self.extracts.disbursements)

    # transformations
    @cached_property
    def payment_attempts(self) -> DataFrame:
        return transforms.payment_attempts(self.stg_receipts, self.stg_disbursements)

    @cached_property
    def last_attempts(self) -> DataFrame:
        return transforms.last_attempts(self.stg_receipts, self.stg_disbursements)

    @cached_property
    def transfers(self) -> DataFrame:
        return transforms.transfers(self.stg_payments, self.last_attempts)

    @cached_property
    def user_activity(self) -> DataFrame:
        return transforms.user_activity(self.stg_payments)

    # calendar
    @property
    def calendar(self) -> tuple[dt.date, dt.date]:
        """The calendar range; by default the UTC year of the latest payment.

        The default costs one scan of a single raw column; no dedup is needed
        to find the latest creation time.
        """
        if self._calendar is None:
            # Spark takes the year: a timestamp that reaches Python is in the machine's time zone.
            latest = self.extracts.payments.agg(F.year(F.max("created_at")).alias("year")).first()["year"]
            year = latest or dt.datetime.now(dt.timezone.utc).year
            self._calendar = (dt.date(year, 1, 1), dt.date(year, 12, 31))
        return self._calendar

    # dimensions
    @cached_property
    def dim_date(self) -> DataFrame:
        start, end = self.calendar
        return dimensions.dim_date(self.spark, start, end)

    @cached_property
    def time_spine(self) -> DataFrame:
        return dimensions.time_spine(self.dim_date)

    @cached_property
    def dim_corridor(self) -> DataFrame:
        return dimensions.dim_corridor(self.stg_receipts)

    @cached_property
    def dim_payment_method(self) -> DataFrame:
        return dimensions.dim_payment_method(self.stg_payments)

    @cached_property
    def dim_payment_status(self) -> DataFrame:
        return dimensions.dim_payment_status(self.stg_payments)

    @cached_property
    def dim_disbursement_status(self) -> DataFrame:
        return dimensions.dim_disbursement_status(self.stg_disbursements)

    @cached_property
    def dim_payout_provider(self) -> DataFrame:
        return dimensions.dim_payout_provider(self.stg_disbursements)

    @cached_property
    def dim_user(self) -> DataFrame:
        return dimensions.dim_user(self.user_activity)

    # facts
    @cached_property
    def fct_payments(self) -> DataFrame:
        return facts.fct_payments(self.stg_payments, self.stg_receipts)

    @cached_property
    def fct_disbursements(self) -> DataFrame:
        return facts.fct_disbursements(self.stg_disbursements, self.payment_attempts)

    @cached_property
    def fct_transfers(self) -> DataFrame:
        return facts.fct_transfers(self.transfers)

    # marts
    @cached_property
    def mart_finance_daily(self) -> DataFrame:
        return marts.mart_finance_daily(self.fct_transfers, self.calendar)

    @cached_property
    def mart_payment_conversion(self) -> DataFrame:
        return marts.mart_payment_conversion(self.fct_payments, self.calendar)

    @cached_property
    def mart_payout_performance(self) -> DataFrame:
        return marts.mart_payout_performance(self.fct_disbursements, self.calendar)

    @cached_property
    def mart_user_cohorts(self) -> DataFrame:
        return marts.mart_user_cohorts(self.fct_payments, self.dim_user)

    @cached_property
    def mart_user_daily(self) -> DataFrame:
        return marts.mart_user_daily(self.fct_transfers, self.dim_user, self.calendar)

    @cached_property
    def mart_risk(self) -> DataFrame:
        return marts.mart_risk(self.fct_payments)

    @cached_property
    def mart_data_quality(self) -> DataFrame:
        return marts.mart_data_quality(self.fct_transfers, self.fct_payments,
                                       self.stg_disbursements)

    def checkpointed(self, names=None) -> "RemittanceModel":
        """Materialize tables in dependency order as reliable checkpoints.

        Later tables are then computed from the checkpointed ones, which suits
        jobs that read many tables of the model, such as the data tests.
        """
        checkpoint_dir(self.spark)
        for name in names or MODEL_TABLES:
            self.replace(name, self.table(name).checkpoint())
        return self

    def replace(self, name: str, stored: DataFrame) -> None:
        """Compute later tables from a stored copy of this one."""
        self.__dict__[name] = stored
        if name == "payment_attempts":
            # Their payouts are attached already and need not be joined again.
            self.__dict__["last_attempts"] = stored.where("is_last_attempt AND payment_id IS NOT NULL")

    def table(self, name: str) -> DataFrame:
        """Any table of the model by name."""
        if name not in MODEL_TABLES:
            raise KeyError(f"unknown table {name!r}")
        return getattr(self, name)


MODEL_TABLES = (
    "stg_payments", "stg_receipts", "stg_disbursements",
    "payment_attempts", "transfers", "user_activity",
    "dim_date", "time_spine", "dim_corridor", "dim_payment_method", "dim_payment_status",
    "dim_disbursement_status", "dim_payout_provider", "dim_user",
    "fct_payments", "fct_disbursements", "fct_transfers",
    "mart_finance_daily", "mart_payment_conversion", "mart_payout_performance",
    "mart_user_cohorts", "mart_user_daily", "mart_risk", "mart_data_quality",
)
