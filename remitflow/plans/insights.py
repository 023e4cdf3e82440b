"""Further business questions: concentration of volume, churn, delivery
percentiles, the payment funnel, fraud exposure, freshness, approximate
dashboard counts and linked senders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions import count_when, lookups, ratio
from remitflow.operators.graph import connected_components
from remitflow.operators.ranking import ranked_running_total
from remitflow.plans.marts import Calendar, in_calendar, month_of


def tpv_pareto_senders(users: DataFrame, share: float = 0.5) -> DataFrame:
    """The smallest set of top senders that together reach ``share`` of volume."""
    payers = users.filter(F.col("lifetime_tpv_usd") > 0).select("user_id", "lifetime_tpv_usd")
    total = payers.agg(F.sum(F.col("lifetime_tpv_usd").cast("decimal(38,9)")).alias("__total"))
    ranked = ranked_running_total(
        payers, [F.col("lifetime_tpv_usd").desc(), F.col("user_id").asc()], "lifetime_tpv_usd")
    with_share = ranked.crossJoin(total).withColumn(
        "cumulative_share", ratio("running_total", "__total"))
    cutoff = with_share.filter(F.col("cumulative_share") >= share).agg(F.min("rank").alias("__cut"))
    return (with_share.crossJoin(cutoff).filter(F.col("rank") <= F.col("__cut"))
            .select("rank", "user_id", "lifetime_tpv_usd", "cumulative_share"))


def churn_reactivation(fct_payments: DataFrame) -> DataFrame:
    """Monthly active, new, retained, reactivated and churned senders.

    Payments are first reduced to distinct sender-months; the per-sender
    window then sees at most one row per month.
    """
    active = (fct_payments.filter(F.col("is_successful") & F.col("user_id").isNotNull())
              .select("user_id", month_of("created_at").alias("month")).distinct())
    w = Window.partitionBy("user_id").orderBy("month")
    flagged = (active.withColumn("prev", F.lag("month").over(w))
               .withColumn("next", F.lead("month").over(w)))
    per_month = (flagged.groupBy("month")
                 .agg(F.count(F.lit(1)).alias("active"),
                      F.count_if(F.col("prev").isNull()).alias("new"),
                      count_when(F.col("prev") == F.add_months("month", -1)).alias("retained"),
                      count_when(F.col("prev") < F.add_months("month", -1)).alias("reactivated")))
    churn = (flagged.filter(F.col("next").isNull() | (F.col("next") > F.add_months("month", 1)))
             .groupBy(F.add_months("month", 1).alias("month"))
             .agg(F.count(F.lit(1)).alias("churned")))
    span = active.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    out = months.join(per_month, "month", "left").join(churn, "month", "left")
    z = F.lit(0).cast("long")
    return out.select("month", *[F.coalesce(F.col(c), z).alias(c)
                                 for c in ("active", "new", "retained", "reactivated", "churned")])


def delivery_time_percentiles(fct_disbursements: DataFrame, sla_minutes: int = 60,
                              accuracy: int = 10000) -> DataFrame:
    """P50, P90 and P95 completion minutes and SLA share, per month and corridor."""
    d = fct_disbursements.filter(F.col("is_completed") & F.col("minutes_since_creation").isNotNull())
    corridor = lookups.corridor_name(F.col("country_code"), F.col("currency_code"))
    minutes = F.col("minutes_since_creation")
    g = (d.groupBy(month_of("created_at").alias("month"), corridor.alias("corridor_name"))
         .agg(F.count(F.lit(1)).alias("completed"),
              F.count_if(minutes <= sla_minutes).alias("within_sla"),
              F.percentile_approx(minutes, [0.5, 0.9, 0.95], accuracy).alias("q")))
    return g.select("month", "corridor_name", "completed", "within_sla",
                    ratio("within_sla", "completed").alias("sla_share"),
                    F.col("q")[0].cast("long").alias("p50_minutes"),
                    F.col("q")[1].cast("long").alias("p90_minutes"),
                    F.col("q")[2].cast("long").alias("p95_minutes"))


def milestone_funnel(fct_payments: DataFrame, transfers: DataFrame) -> DataFrame:
    """Payments created, successful, with a receipt, with a payout, and completed, per month."""
    last = transfers.select("payment_id", F.col("has_disbursement").alias("__payout"),
                            F.col("payout_status_group").alias("__group"))
    p = fct_payments.select("payment_id", "created_at", "is_successful", "has_receipt") \
        .join(last, "payment_id", "left")
    ok = F.col("is_successful")
    receipt = ok & F.col("has_receipt")
    payout = receipt & F.coalesce(F.col("__payout"), F.lit(False))
    done = payout & (F.col("__group") == F.lit("COMPLETED"))
    return (p.groupBy(month_of("created_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("created"), F.count_if(ok).alias("successful"),
                 count_when(receipt).alias("with_receipt"), count_when(payout).alias("with_payout"),
                 count_when(done).alias("completed")))


def fraud_by_corridor(fct_transfers: DataFrame) -> DataFrame:
    """Disputes and disputed volume per corridor, as loss exposure."""
    disputed = F.coalesce(F.col("has_dispute_chargeback"), F.lit(False))
    ok = F.coalesce(F.col("is_successful_payment"), F.lit(False))
    corridor = lookups.corridor_name(F.col("country_code"), F.col("currency_code"))
    g = (fct_transfers.groupBy(corridor.alias("corridor_name"))
         .agg(F.count(F.lit(1)).alias("transfers"), F.count_if(ok).alias("successful"),
              F.count_if(disputed).alias("disputed"),
              F.coalesce(F.sum(F.when(disputed, F.col("payment_amount_usd"))), F.lit(0))
              .alias("disputed_amount"),
              F.sum(F.when(ok, F.col("payment_amount_usd"))).alias("successful_amount")))
    return g.select("corridor_name", "transfers", "successful", "disputed",
                    F.col("disputed_amount").cast("double").alias("disputed_amount_usd"),
                    ratio("disputed", "successful").alias("dispute_rate"),
                    ratio("disputed_amount", "successful_amount").alias("exposure_share"))


def data_freshness(raw: dict[str, DataFrame]) -> DataFrame:
    """Latest event per raw extract and its lag behind the newest event anywhere."""
    frames = []
    for name, df in raw.items():
        updated = F.max("updated_at") if "updated_at" in df.columns else F.lit(None).cast("timestamp")
        frames.append(df.agg(F.max("created_at").alias("max_created_at"),
                             updated.alias("max_updated_at"))
                      .select(F.lit(name).alias("table_name"), "max_created_at", "max_updated_at"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    newest = out.agg(F.max("max_created_at").alias("__newest"))
    return out.crossJoin(newest).select(
        "table_name", "max_created_at", "max_updated_at",
        F.timestamp_diff("MINUTE", F.col("max_created_at"), F.col("__newest")).cast("long")
        .alias("lag_minutes"))


def approx_active_senders(fct_transfers: DataFrame, calendar: Calendar,
                          rsd: float = 0.01) -> DataFrame:
    """Finance-mart groups with a HyperLogLog++ estimate of distinct senders."""
    t = fct_transfers.filter(
        F.coalesce(F.col("is_successful_payment"), F.lit(False))
        & in_calendar("payment_created_at", calendar)
        & F.col("country_code").isNotNull() & F.col("currency_code").isNotNull())
    corridor = lookups.corridor_name(F.col("country_code"), F.col("currency_code"))
    return (t.groupBy(F.to_date("payment_created_at").alias("date_day"),
                      corridor.alias("corridor_name"), "payment_method")
            .agg(F.count(F.lit(1)).alias("transfers_count"),
                 F.approx_count_distinct("user_id", rsd).alias("approx_active_senders")))


def shared_beneficiary_groups(receipts: DataFrame) -> DataFrame:
    """Senders linked through shared beneficiaries, transitively; groups of two or more."""
    links = (receipts.filter(F.col("user_id").isNotNull() & F.col("beneficiary_id").isNotNull())
             .select(F.concat(F.lit("0"), F.col("user_id")).alias("s"),
                     F.concat(F.lit("1"), F.col("beneficiary_id")).alias("t")).distinct())
    comp = connected_components(links, "s", "t")
    nodes = comp.select(F.col("node"), F.substring("component", 2, 1 << 30).alias("group_id"),
                        F.substring("node", 1, 1).alias("kind"))
    sizes = (nodes.groupBy("group_id")
             .agg(count_when(F.col("kind") == "0").alias("senders"),
                  count_when(F.col("kind") == "1").alias("beneficiaries"))
             .filter(F.col("senders") >= 2))
    senders = nodes.filter(F.col("kind") == "0").select(
        F.substring("node", 2, 1 << 30).alias("user_id"), "group_id")
    return senders.join(sizes, "group_id").select("user_id", "group_id", "senders", "beneficiaries")


# Reference SQL (DuckDB) for the further questions and the streamed results.
def _insight_sql():
    from remitflow.plans.dimensions import sql_utc_date
    from remitflow.plans.facts import model_sql
    from remitflow.plans.transforms import MINUTES

    def r(a: str, b: str) -> str:
        return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"

    month = f"CAST(date_trunc('month', {sql_utc_date('created_at')}) AS DATE)"
    ok = "coalesce(is_successful_payment, false)"
    freshness = " UNION ALL ".join(
        f"SELECT '{t}' AS table_name, max(created_at) AS max_created_at, "
        + ("max(updated_at)" if t != "receipts" else "CAST(NULL AS TIMESTAMPTZ)")
        + f" AS max_updated_at FROM {t}" for t in ("payments", "receipts", "disbursements"))
    return {
        "tpv_pareto_senders": model_sql("""SELECT rank, user_id, lifetime_tpv_usd, cumulative_share
FROM (SELECT *, min(CASE WHEN cumulative_share >= 0.5 THEN rank END) OVER () AS cut
      FROM (SELECT user_id, lifetime_tpv_usd,
                   CAST(row_number() OVER w AS BIGINT) AS rank,
                   CAST(sum(CAST(lifetime_tpv_usd AS DECIMAL(38,9))) OVER w AS DOUBLE)
                       / CAST(sum(CAST(lifetime_tpv_usd AS DECIMAL(38,9))) OVER () AS DOUBLE)
                       AS cumulative_share
            FROM dim_user WHERE lifetime_tpv_usd > 0
            WINDOW w AS (ORDER BY lifetime_tpv_usd DESC, user_id ASC
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)))
WHERE rank <= cut"""),
        "churn_reactivation": model_sql(f"""SELECT m.month,
       CAST(count(a.user_id) AS BIGINT) AS active,
       CAST(count(a.user_id) FILTER (WHERE a.month = f.first_month) AS BIGINT) AS new,
       CAST(count(a.user_id) FILTER (WHERE p.user_id IS NOT NULL) AS BIGINT) AS retained,
       CAST(count(a.user_id) FILTER (WHERE p.user_id IS NULL AND a.month > f.first_month) AS BIGINT) AS reactivated,
       CAST((SELECT count(*) FROM um prev WHERE prev.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)
             AND NOT EXISTS (SELECT 1 FROM um cur WHERE cur.user_id = prev.user_id AND cur.month = m.month))
            AS BIGINT) AS churned
FROM (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM um) m
LEFT JOIN um a ON a.month = m.month
LEFT JOIN (SELECT user_id, min(month) AS first_month FROM um GROUP BY user_id) f ON f.user_id = a.user_id
LEFT JOIN um p ON p.user_id = a.user_id AND p.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
GROUP BY m.month""", f"""um AS (SELECT DISTINCT user_id, {month} AS month FROM fct_payments
        WHERE is_successful AND user_id IS NOT NULL)"""),
        "milestone_funnel": model_sql(f"""SELECT {month.replace('created_at', 'p.created_at')} AS month,
       CAST(count(*) AS BIGINT) AS created,
       CAST(count(*) FILTER (WHERE p.is_successful) AS BIGINT) AS successful,
       CAST(count(*) FILTER (WHERE p.is_successful AND p.has_receipt) AS BIGINT) AS with_receipt,
       CAST(count(*) FILTER (WHERE p.is_successful AND p.has_receipt AND coalesce(t.has_disbursement, false))
            AS BIGINT) AS with_payout,
       CAST(count(*) FILTER (WHERE p.is_successful AND p.has_receipt AND coalesce(t.has_disbursement, false)
                              AND t.payout_status_group = 'COMPLETED') AS BIGINT) AS completed
FROM fct_payments p LEFT JOIN transfers t ON p.payment_id = t.payment_id
GROUP BY ALL"""),
        "fraud_by_corridor": model_sql(f"""SELECT country_code || '-' || currency_code AS corridor_name,
       CAST(count(*) AS BIGINT) AS transfers,
       CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) AS successful,
       CAST(count(*) FILTER (WHERE coalesce(has_dispute_chargeback, false)) AS BIGINT) AS disputed,
       CAST(coalesce(sum(payment_amount_usd) FILTER (WHERE coalesce(has_dispute_chargeback, false)), 0)
            AS DOUBLE) AS disputed_amount_usd,
       {r('count(*) FILTER (WHERE coalesce(has_dispute_chargeback, false))', f'count(*) FILTER (WHERE {ok})')}
           AS dispute_rate,
       {r('coalesce(sum(payment_amount_usd) FILTER (WHERE coalesce(has_dispute_chargeback, false)), 0)',
          f'sum(payment_amount_usd) FILTER (WHERE {ok})')} AS exposure_share
FROM fct_transfers GROUP BY ALL"""),
        "data_freshness": f"""WITH f AS ({freshness})
SELECT table_name, max_created_at, max_updated_at,
       {MINUTES.format(start='max_created_at', end='(SELECT max(max_created_at) FROM f)')} AS lag_minutes
FROM f""",
        "streaming_payment_state": model_sql(
            "SELECT payment_id, status, amount_usd, user_id, updated_at FROM stg_payments"),
        "streaming_stuck_payouts": model_sql(f"""SELECT disbursement_id, status_group, provider, created_at,
       CAST(trunc((epoch_us((SELECT max(created_at) FROM stg_disbursements)) - epoch_us(created_at))
                  / 3600000000.0) AS BIGINT) AS hours_open
FROM stg_disbursements
WHERE status_group IN ('IN_PROGRESS', 'ON_HOLD')
  AND created_at < (SELECT max(created_at) FROM stg_disbursements) - INTERVAL 24 HOUR"""),
        "streaming_daily_volume": model_sql(f"""SELECT {sql_utc_date('payment_created_at')} AS date_day,
       country_code || '-' || currency_code AS corridor_name, CAST(count(*) AS BIGINT) AS transfers_count,
       CAST(sum(payment_amount_usd) AS DOUBLE) AS tpv_usd
FROM fct_transfers WHERE {ok} GROUP BY ALL"""),
    }


INSIGHT_SQL = _insight_sql()


def payout_retry_outcomes(fct_disbursements: DataFrame) -> DataFrame:
    """How payout attempts end by attempt number and provider.

    Shows whether a second or third attempt tends to complete where the first
    failed: attempts, completed, failed and cancelled counts and the
    completion rate per (attempt_number, provider).
    """
    grp = F.col("disbursement_status_group")
    g = (fct_disbursements.groupBy("attempt_number", "provider")
         .agg(F.count(F.lit(1)).alias("attempts"),
              count_when(grp == F.lit("COMPLETED")).alias("completed"),
              count_when(grp == F.lit("FAILED")).alias("failed"),
              count_when(grp == F.lit("CANCELLED")).alias("cancelled")))
    return g.select("attempt_number", "provider", "attempts", "completed", "failed", "cancelled",
                    ratio("completed", "attempts").alias("completion_rate"))


def corridor_fx_drift(receipts: DataFrame) -> DataFrame:
    """Daily average exchange rate per corridor against the previous day with receipts.

    The series has one row per corridor and receipt day, so the per-corridor
    window runs over days, not receipts.
    """
    corridor = lookups.corridor_name(F.col("destination_country_code"), F.col("destination_currency"))
    daily = (receipts.filter(F.col("exchange_rate").isNotNull() & F.col("created_at").isNotNull())
             .groupBy(corridor.alias("corridor_name"), F.to_date("created_at").alias("date_day"))
             .agg(F.count(F.lit(1)).alias("receipts"),
                  F.avg(F.col("exchange_rate").cast("double")).alias("avg_rate"),
                  F.min(F.col("exchange_rate").cast("double")).alias("min_rate"),
                  F.max(F.col("exchange_rate").cast("double")).alias("max_rate")))
    w = Window.partitionBy("corridor_name").orderBy("date_day")
    prev = F.lag("avg_rate").over(w)
    return daily.select("corridor_name", "date_day", "receipts", "avg_rate", "min_rate", "max_rate",
                        prev.alias("prev_avg_rate"), (ratio("avg_rate", prev) - 1).alias("rate_change"))


def _extra_sql():
    from remitflow.plans.dimensions import sql_utc_date
    from remitflow.plans.facts import model_sql

    def r(a: str, b: str) -> str:
        return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"

    return {
        "payout_retry_outcomes": model_sql(f"""SELECT attempt_number, provider, CAST(count(*) AS BIGINT) AS attempts,
       CAST(count(*) FILTER (WHERE disbursement_status_group = 'COMPLETED') AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE disbursement_status_group = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE disbursement_status_group = 'CANCELLED') AS BIGINT) AS cancelled,
       {r("count(*) FILTER (WHERE disbursement_status_group = 'COMPLETED')", 'count(*)')} AS completion_rate
FROM fct_disbursements GROUP BY ALL"""),
        "corridor_fx_drift": model_sql(f"""SELECT corridor_name, date_day, receipts, avg_rate, min_rate, max_rate,
       lag(avg_rate) OVER w AS prev_avg_rate, {r('avg_rate', 'lag(avg_rate) OVER w')} - 1 AS rate_change
FROM (SELECT destination_country_code || '-' || destination_currency AS corridor_name,
             {sql_utc_date('created_at')} AS date_day, CAST(count(*) AS BIGINT) AS receipts,
             avg(CAST(exchange_rate AS DOUBLE)) AS avg_rate, min(CAST(exchange_rate AS DOUBLE)) AS min_rate,
             max(CAST(exchange_rate AS DOUBLE)) AS max_rate
      FROM stg_receipts WHERE exchange_rate IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
WINDOW w AS (PARTITION BY corridor_name ORDER BY date_day)"""),
    }


INSIGHT_SQL.update(_extra_sql())
