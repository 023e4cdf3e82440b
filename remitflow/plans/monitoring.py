"""Operational watch: days on which a rate dropped, how long payouts stay in each status, and split amounts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions import lookups, ratio
from remitflow.plans.facts import model_sql


def _whole(c: str) -> Column:
    return F.col(c).cast("decimal(16,0)")


def daily_drop_alerts(fct_payments: DataFrame, fct_disbursements: DataFrame, days: int = 28, min_cases: int = 10,
                      max_drop: float = 0.1) -> DataFrame:
    """Daily conversion per payment method and completion per payout provider, against the days before.

    The baseline covers the ``days`` calendar days before each day, whether or
    not all of them have cases. A drop needs ``min_cases`` cases and a rate more
    than ``max_drop`` below the baseline; whole numbers are compared, so a rate
    exactly that far below never counts by rounding.
    """
    def cases(fact: DataFrame, measure: str, name: str, hit: str) -> DataFrame:
        return (fact.where("created_at IS NOT NULL")
                .groupBy(F.lit(measure).alias("measure"), F.coalesce(name, F.lit("UNKNOWN")).alias("name"),
                         F.to_date("created_at").alias("date_day"))
                .agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col(hit)).alias("hits")))

    counted = cases(fct_payments, "CONVERSION", "payment_method", "is_successful").unionByName(
        cases(fct_disbursements, "COMPLETION", "provider", "is_completed"))
    before = (Window.partitionBy("measure", "name").orderBy(F.unix_date("date_day")).rangeBetween(-days, -1))
    known = counted.withColumns({"b_cases": F.sum("cases").over(before), "b_hits": F.sum("hits").over(before)})
    limit = Fraction(str(max_drop))
    lost = _whole("b_hits") * _whole("cases") - _whole("hits") * _whole("b_cases")
    dropped = lost * F.lit(limit.denominator) > _whole("b_cases") * _whole("cases") * F.lit(limit.numerator)
    return known.select("measure", "name", "date_day", "cases", ratio("hits", "cases").alias("rate"),
                        ratio("b_hits", "b_cases").alias("baseline_rate"),
                        F.coalesce((F.col("cases") >= min_cases) & dropped, F.lit(False)).alias("is_drop"))


def payout_stays(raw_disbursements: DataFrame) -> DataFrame:
    """Unbroken runs of one status over a payout's successive versions.

    Copies count once; of versions updated at the same time only the one whose
    status comes last in text order counts. The last stay of a payout is open:
    its ``ended_at`` is NULL.
    """
    versions = (raw_disbursements.where("id IS NOT NULL AND updated_at IS NOT NULL")
                .select("id", "updated_at", F.upper("status").alias("status"))
                .repartition("id").groupBy("id", "updated_at").agg(F.max("status").alias("status")))
    by_time = Window.partitionBy("id").orderBy("updated_at")
    begins = F.row_number().over(by_time) == 1
    changed = ~F.lag("status").over(by_time).eqNullSafe(F.col("status"))
    starts = versions.withColumn("starts", begins | changed).where("starts")
    return starts.select("id", "status", F.col("updated_at").alias("started_at"),
                         F.lead("updated_at").over(by_time).alias("ended_at"))


def payout_time_in_status(raw_disbursements: DataFrame) -> DataFrame:
    """Number and length of stays in each payout status; open stays have no length yet."""
    minutes = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / 60e6
    return (payout_stays(raw_disbursements).groupBy("status")
            .agg(F.count(F.lit(1)).alias("stays"), F.count_if(F.col("ended_at").isNull()).alias("open_stays"),
                 F.avg(minutes).alias("avg_minutes"), F.max(minutes).alias("longest_minutes"))
            .select("status", lookups.status_group(F.col("status")).alias("status_group"), "stays", "open_stays",
                    "avg_minutes", "longest_minutes"))


def structuring_alerts(payments: DataFrame, limit_usd: int = 1000, hours: int = 24) -> DataFrame:
    """Senders who split an amount of ``limit_usd`` or more into smaller payments within ``hours``.

    Payments less than ``hours`` apart whose sum reaches the limit are a split,
    and splits that share a payment are one case. Time is cut into blocks of
    ``hours``: whether a split begins or goes on at a payment depends on its own
    block and the next or previous one, so a busy sender's payments are spread
    over many tasks. Only the number of cases per block is added up by sender.
    """
    width = hours * 3_600_000_000
    times = (payments.where((F.col("status") == "SUCCESSFUL") & (F.col("amount_usd") > 0)
                            & (F.col("amount_usd") < limit_usd) & F.col("user_id").isNotNull()
                            & F.col("created_at").isNotNull())
             .groupBy("user_id", F.unix_micros("created_at").alias("at"))
             .agg(F.count(F.lit(1)).alias("payments"), F.sum("amount_usd").alias("usd"))
             .withColumn("block", F.floor(F.col("at") / width)))

    def beside(rows: DataFrame, other: int, values: dict[str, Column], low: int, high: int) -> DataFrame:
        """Add values over the rows from ``low`` to ``high`` microseconds away, some of them in another block."""
        shown = rows.withColumn("seen_in", F.explode(F.array("block", F.col("block") + other)))
        near = Window.partitionBy("user_id", "seen_in").orderBy("at").rangeBetween(low, high)
        return (shown.withColumns({name: value.over(near) for name, value in values.items()})
                .where("seen_in = block").drop("seen_in"))

    ahead = beside(times, -1, {"usd_ahead": F.sum("usd"), "last_ahead": F.max("at")}, 0, width - 1)
    splits = ahead.withColumn("reaches", F.when(F.col("usd_ahead") >= limit_usd, F.col("last_ahead")))
    known = beside(splits, 1, {"reached": F.max("reaches")}, 1 - width, -1)
    goes_on = F.coalesce(F.col("reached") >= F.col("at"), F.lit(False))
    inside = (known.where(goes_on | F.col("reaches").isNotNull())
              .withColumn("begins", F.when(goes_on, 0).otherwise(1)))
    earlier = Window.partitionBy("user_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (inside.groupBy("user_id", "block").agg(F.sum("begins").alias("begun"))
              .select("user_id", "block", F.coalesce(F.sum("begun").over(earlier), F.lit(0)).alias("before")))
    so_far = Window.partitionBy("user_id", "block").orderBy("at")
    cases = inside.withColumn("number", F.sum("begins").over(so_far)).join(blocks, ["user_id", "block"])
    return (cases.groupBy("user_id", (F.col("before") + F.col("number")).alias("case"))
            .agg(F.timestamp_micros(F.min("at")).alias("first_payment_at"),
                 F.timestamp_micros(F.max("at")).alias("last_payment_at"),
                 F.sum("payments").alias("payments_count"), F.sum("usd").cast("decimal(34,9)").alias("amount_usd"))
            .drop("case"))


#: Reference queries (DuckDB).
DAILY_DROP_ALERTS_SQL = model_sql("""SELECT c.measure, c.name, c.date_day, c.cases, c.hits / c.cases AS rate,
       sum(b.hits) / sum(b.cases) AS baseline_rate,
       coalesce(c.cases >= 10 AND (sum(b.hits) * c.cases - c.hits * sum(b.cases)) * 10 > sum(b.cases) * c.cases, false)
           AS is_drop
FROM cases c LEFT JOIN cases b ON b.measure = c.measure AND b.name = c.name
     AND b.date_day BETWEEN c.date_day - 28 AND c.date_day - 1
GROUP BY c.measure, c.name, c.date_day, c.cases, c.hits""", """cases AS (
    SELECT 'CONVERSION' AS measure, payment_method AS name, CAST(timezone('UTC', created_at) AS DATE) AS date_day,
           CAST(count(*) AS BIGINT) AS cases, CAST(count(*) FILTER (WHERE is_successful) AS BIGINT) AS hits
    FROM fct_payments WHERE created_at IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT 'COMPLETION', provider, CAST(timezone('UTC', created_at) AS DATE), CAST(count(*) AS BIGINT),
           CAST(count(*) FILTER (WHERE is_completed) AS BIGINT)
    FROM fct_disbursements WHERE created_at IS NOT NULL GROUP BY ALL)""")

PAYOUT_TIME_IN_STATUS_SQL = f"""WITH versions AS (
    SELECT id, updated_at, max(upper(status)) AS status FROM disbursements
    WHERE updated_at IS NOT NULL GROUP BY ALL),
marked AS (SELECT *, row_number() OVER w = 1 OR status IS DISTINCT FROM lag(status) OVER w AS starts
           FROM versions WINDOW w AS (PARTITION BY id ORDER BY updated_at)),
stays AS (SELECT status, (epoch_us(lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at))
                          - epoch_us(updated_at)) / 60e6 AS minutes
          FROM marked WHERE starts)
SELECT status, {lookups.sql_status_group("status")} AS status_group, CAST(count(*) AS BIGINT) AS stays,
       CAST(count(*) FILTER (WHERE minutes IS NULL) AS BIGINT) AS open_stays, avg(minutes) AS avg_minutes,
       max(minutes) AS longest_minutes
FROM stays GROUP BY status"""
