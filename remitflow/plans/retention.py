"""Who stays: retention over all cohorts and by first corridor, and each sender's activity segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions import ratio
from remitflow.functions.arith import exact_sum
from remitflow.plans.facts import model_sql

SEGMENT_COLUMNS = ["user_id", "segment", "valid_from", "valid_to", "is_current"]


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Retention of all cohorts together, by months since acquisition.

    Every cohort counts at each age it had reached by the last month, also at
    ages at which nobody was active and the cohort mart has no row.
    """
    dated = cohorts.where("activity_month IS NOT NULL AND cohort_month IS NOT NULL")
    last = dated.agg(F.max("activity_month").alias("last_month"))
    sizes = dated.groupBy("cohort_month").agg(F.max("cohort_users").alias("cohort_users"))
    reached = F.months_between("last_month", "cohort_month").cast("int")
    grid = (sizes.join(F.broadcast(last))  # a single row
            .select("cohort_month", "cohort_users", F.explode(F.sequence(F.lit(0), reached)).alias("age")))
    active = dated.select("cohort_month", F.col("months_since_cohort").cast("int").alias("age"), "active_users",
                          "transfers_count", "tpv_usd")
    sums = grid.join(active, ["cohort_month", "age"], "left").groupBy("age").agg(
        F.sum("cohort_users").alias("cohort_users"), F.sum(F.coalesce("active_users", F.lit(0))).alias("active_users"),
        F.sum(F.coalesce("transfers_count", F.lit(0))).alias("transfers_count"),
        F.coalesce(exact_sum("tpv_usd"), F.lit(0)).alias("tpv"))
    return sums.select(F.col("age").cast("long").alias("months_since_cohort"), "cohort_users", "active_users",
                       ratio("active_users", "cohort_users").alias("retention_rate"), "transfers_count",
                       F.col("tpv").cast("double").alias("tpv_usd"),
                       ratio("tpv", "cohort_users").alias("tpv_per_cohort_user_usd"))


def corridor_speed_and_retention(transfers: DataFrame) -> DataFrame:
    """New senders by the corridor of their first transfer: how fast it was, and who came back a month later.

    Transfers shrink to one row per sender and month, then to one per sender.
    A sender counts for retention only if the next month lies within the data.
    """
    months = (transfers.where("payment_status = 'SUCCESSFUL' AND user_id IS NOT NULL "
                              "AND payment_created_at IS NOT NULL")
              .groupBy("user_id", F.trunc(F.to_date("payment_created_at"), "month").alias("month"))
              .agg(F.min(F.struct("payment_created_at", "payment_id",
                                  F.col("destination_country_code").alias("country_code"),
                                  F.col("destination_currency").alias("currency_code"),
                                  "minutes_to_complete")).alias("first")))
    senders = months.groupBy("user_id").agg(F.min("first").alias("first"), F.min("month").alias("month"),
                                            F.max("month").alias("last_month"), F.collect_set("month").alias("months"))
    latest = senders.agg(F.max("last_month").alias("latest_month"))
    following = F.add_months("month", 1)
    reached = following <= F.col("latest_month")
    return (senders.join(F.broadcast(latest))  # a single row
            .groupBy("first.country_code", "first.currency_code")
            .agg(F.count(F.lit(1)).alias("new_senders"),
                 F.avg("first.minutes_to_complete").alias("avg_minutes_to_complete"),
                 F.count_if(reached).alias("reached_senders"),
                 F.count_if(reached & F.array_contains("months", following)).alias("retained_senders"))
            .withColumn("retention_m1", ratio("retained_senders", "reached_senders")))


def sender_segments(payments: DataFrame, idle_days: int = 30, senders: DataFrame | None = None) -> DataFrame:
    """Type 2 history of each sender's segment, from staged payments.

    A sender is NEW from the first day with a successful payment and ACTIVE from
    the second. INACTIVE begins ``idle_days`` days after an active day that none
    follows up to and including then; the next active day makes the sender
    ACTIVE again. Nothing begins after the day of the latest payment. With
    ``senders`` (user_id), only their history is returned.
    """
    through = payments.agg(F.to_date(F.max("created_at")).alias("through"))
    paid = payments.where("status = 'SUCCESSFUL' AND user_id IS NOT NULL AND created_at IS NOT NULL")
    if senders is not None:
        paid = paid.join(senders, "user_id", "left_semi")
    days = paid.select("user_id", F.to_date("created_at").alias("day")).distinct()
    by_day = Window.partitionBy("user_id").orderBy("day")
    lapses = F.date_add("day", idle_days)
    known = days.join(F.broadcast(through)).withColumns({
        "number": F.row_number().over(by_day), "previous": F.lag("day").over(by_day),
        "following": F.lead("day").over(by_day)})
    returned = F.datediff("day", "previous") > idle_days
    lapsed = (F.col("following").isNull() | (F.col("following") > lapses)) & (lapses <= F.col("through"))
    starts = known.select("user_id", F.explode(F.array(
        F.struct(F.when(F.col("number") == 1, "NEW").when((F.col("number") == 2) | returned, "ACTIVE")
                 .alias("segment"), F.col("day").alias("valid_from")),
        F.struct(F.when(lapsed, "INACTIVE").alias("segment"), lapses.alias("valid_from")))).alias("start"))
    following = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return (starts.select("user_id", "start.*").where("segment IS NOT NULL")
            .withColumn("valid_to", following).withColumn("is_current", F.col("valid_to").isNull())
            .select(*SEGMENT_COLUMNS))


def extend_sender_segments(history: DataFrame, before: DataFrame, after: DataFrame, new_ids: DataFrame,
                           idle_days: int = 30) -> DataFrame:
    """Bring a stored segment history up to date with a later extract.

    ``before`` and ``after`` are the staged payments without and with the new
    extract, ``new_ids`` (payment_id) the payments it holds. Only their senders,
    before and after, and senders who may have lapsed since are worked out
    again; the others keep their stored rows.
    """
    touched = (before.join(new_ids, "payment_id", "left_semi").select("user_id")
               .unionByName(after.join(new_ids, "payment_id", "left_semi").select("user_id"))
               .unionByName(history.where("is_current AND segment <> 'INACTIVE'").select("user_id"))
               .where("user_id IS NOT NULL").distinct())
    kept = history.join(touched, "user_id", "left_anti").select(*SEGMENT_COLUMNS)
    return kept.unionByName(sender_segments(after, idle_days, touched))


#: Reference queries (DuckDB).
RETENTION_CURVE_SQL = model_sql("""SELECT age AS months_since_cohort, CAST(sum(size) AS BIGINT) AS cohort_users,
       CAST(sum(active) AS BIGINT) AS active_users, sum(active) / sum(size) AS retention_rate,
       CAST(sum(payments) AS BIGINT) AS transfers_count, CAST(sum(tpv) AS DOUBLE) AS tpv_usd,
       CAST(sum(tpv) AS DOUBLE) / sum(size) AS tpv_per_cohort_user_usd
FROM (SELECT c.cohort, a.age, count(DISTINCT c.user_id) AS size, count(DISTINCT s.user_id) AS active,
             count(s.user_id) AS payments, coalesce(sum(s.amount_usd), 0) AS tpv
      FROM cohorts c
      JOIN (SELECT CAST(unnest(range(0, 1 + (SELECT datediff('month', min(month), max(month)) FROM successes)))
                   AS BIGINT) AS age) a
        ON c.cohort + to_months(CAST(a.age AS INTEGER)) <= (SELECT max(month) FROM successes)
      LEFT JOIN successes s ON s.user_id = c.user_id AND s.month = c.cohort + to_months(CAST(a.age AS INTEGER))
      GROUP BY ALL)
GROUP BY age""", """successes AS (
    SELECT user_id, date_trunc('month', timezone('UTC', created_at)) AS month, amount_usd FROM stg_payments
    WHERE status = 'SUCCESSFUL' AND user_id IS NOT NULL AND created_at IS NOT NULL)""",
                                """cohorts AS (SELECT user_id, min(month) AS cohort FROM successes GROUP BY user_id)""")

CORRIDOR_SPEED_AND_RETENTION_SQL = model_sql("""SELECT country_code, currency_code,
       CAST(count(*) AS BIGINT) AS new_senders, avg(minutes_to_complete) AS avg_minutes_to_complete,
       CAST(count(*) FILTER (WHERE reached) AS BIGINT) AS reached_senders,
       CAST(count(*) FILTER (WHERE reached AND back) AS BIGINT) AS retained_senders,
       count(*) FILTER (WHERE reached AND back) / nullif(count(*) FILTER (WHERE reached), 0) AS retention_m1
FROM (SELECT f.*, f.month + INTERVAL 1 MONTH <= (SELECT max(month) FROM sent) AS reached,
             EXISTS (FROM sent s WHERE s.user_id = f.user_id AND s.month = f.month + INTERVAL 1 MONTH) AS back
      FROM (FROM sent QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY payment_created_at, payment_id) = 1) f)
GROUP BY ALL""", """sent AS (
    SELECT user_id, payment_id, payment_created_at, minutes_to_complete, destination_country_code AS country_code,
           destination_currency AS currency_code, date_trunc('month', timezone('UTC', payment_created_at)) AS month
    FROM transfers
    WHERE payment_status = 'SUCCESSFUL' AND user_id IS NOT NULL AND payment_created_at IS NOT NULL)""")

SENDER_SEGMENT_HISTORY_SQL = model_sql("""SELECT user_id, segment, min(day) AS valid_from,
       lead(min(day)) OVER (PARTITION BY user_id ORDER BY min(day)) AS valid_to,
       lead(min(day)) OVER (PARTITION BY user_id ORDER BY min(day)) IS NULL AS is_current
FROM (SELECT *, sum(CAST(segment IS DISTINCT FROM earlier AS INTEGER)) OVER (PARTITION BY user_id ORDER BY day)
                AS stretch
      FROM (SELECT *, lag(segment) OVER (PARTITION BY user_id ORDER BY day) AS earlier FROM each_day))
GROUP BY user_id, segment, stretch""", """active AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', created_at) AS DATE) AS day FROM stg_payments
    WHERE status = 'SUCCESSFUL' AND user_id IS NOT NULL AND created_at IS NOT NULL)""",
                                       """each_day AS (
    SELECT c.user_id, c.day, CASE WHEN c.day - max(a.day) >= 30 THEN 'INACTIVE'
                                  WHEN count(*) = 1 THEN 'NEW' ELSE 'ACTIVE' END AS segment
    FROM (SELECT user_id, CAST(unnest(generate_series(min(day), (SELECT CAST(timezone('UTC', max(created_at)) AS DATE)
                                                                 FROM stg_payments), INTERVAL 1 DAY)) AS DATE) AS day
          FROM active GROUP BY user_id) c
    JOIN active a ON a.user_id = c.user_id AND a.day <= c.day GROUP BY c.user_id, c.day)""")
