"""Analyses over the marts: rollups, growth, shares, rankings and sender behaviour.

All of them read marts or facts and aggregate further. Series windows run over
aggregates whose size is bounded by the calendar (days, months, providers),
never over a fact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions import count_when, lookups, ratio
from remitflow.functions.arith import exact_sum


def _d(c: Column) -> Column:
    return c.cast("double")


# How each mart coarsens: additive columns are summed, ratios are recomputed
# from summed parts (a denominator may be a sum of columns), and the rest
# (distinct counts, means, medians, per-row flags) cannot be rolled up.
ROLLUPS: dict[str, dict] = {
    "mart_finance_daily": {
        "additive": ["transfers_count", "tpv_usd", "principal_usd", "fee_revenue_usd",
                     "promotion_cost_usd", "net_revenue_usd"],
        "ratios": {"take_rate": ("fee_revenue_usd", ["tpv_usd"]),
                   "avg_ticket_usd": ("tpv_usd", ["transfers_count"])},
        "not_additive": ["active_senders"]},
    "mart_payment_conversion": {
        "additive": ["payments_count", "successful_count", "failed_count", "refunded_count",
                     "attempted_amount_usd", "successful_amount_usd",
                     *[f"failed_{c.lower()}_count" for c in lookups.CONVERSION_FAILURE_COLUMNS]],
        "ratios": {"success_rate": ("successful_count", ["payments_count"]),
                   "refund_rate": ("refunded_count", ["payments_count"])},
        "not_additive": []},
    "mart_payout_performance": {
        "additive": ["attempts_count", "completed_count", "failed_count", "cancelled_count",
                     "in_progress_count", "on_hold_count", "retry_attempts_count"],
        "ratios": {"completion_rate": ("completed_count", ["attempts_count"]),
                   "retry_rate": ("retry_attempts_count", ["attempts_count"])},
        "not_additive": ["avg_minutes_to_complete", "median_minutes_to_complete"]},
    "mart_risk": {
        "additive": ["payments_count", "successful_count", "disputed_count", "disputed_amount_usd",
                     "refunded_count", "fraud_failed_count"],
        "ratios": {"dispute_rate": ("disputed_count", ["successful_count"]),
                   "refund_rate": ("refunded_count", ["successful_count", "refunded_count"]),
                   "fraud_failure_rate": ("fraud_failed_count", ["payments_count"])},
        "not_additive": []},
    "mart_user_daily": {
        "additive": ["transfers_count", "tpv_usd", "fee_revenue_usd", "promotion_cost_usd",
                     "retried_count", "disputed_count"],
        "ratios": {"avg_ticket_usd": ("tpv_usd", ["transfers_count"])},
        "not_additive": ["payment_methods_used", "corridors_used", "days_since_first_payment",
                         "is_first_payment_day"]},
}

#: Marts whose rows do not add up, and what gives their coarser figures instead.
NOT_ROLLED_UP = {
    "mart_user_cohorts": "a sender can be active in several months; use retention.retention_curve",
    "mart_data_quality": "months without an issue are missing; use marts.data_quality_rollup",
}

COUNT_COLUMNS = {"transfers_count", "payments_count", "attempts_count"}


def rollup_mart(mart: DataFrame, mart_name: str, by: list, columns: list[str] | None = None) -> DataFrame:
    """Coarsen a mart to the ``by`` grain: sum additive columns, re-divide ratios.

    Distinct counts, means and medians cannot be rolled up and are refused, and
    so are marts whose rows do not add up.
    """
    if mart_name in NOT_ROLLED_UP:
        raise ValueError(f"{mart_name} cannot be rolled up: {NOT_ROLLED_UP[mart_name]}")
    if mart_name not in ROLLUPS:
        raise ValueError(f"unknown mart {mart_name!r}")
    spec = ROLLUPS[mart_name]
    wanted = columns or [*spec["additive"], *spec["ratios"]]
    refused = [c for c in wanted if c in spec["not_additive"]]
    if refused:
        raise ValueError(f"{mart_name}: {refused} cannot be rolled up")
    unknown = [c for c in wanted if c not in spec["additive"] and c not in spec["ratios"]]
    if unknown:
        raise ValueError(f"{mart_name}: unknown columns {unknown}")
    parts = set(c for c in wanted if c in spec["additive"])
    for c in wanted:
        if c in spec["ratios"]:
            num, dens = spec["ratios"][c]
            parts.update([num, *dens])
    money = {c for c in parts if c.endswith("_usd")}
    aggs = [(exact_sum(c) if c in money else F.sum(c)).alias(f"__{c}") for c in sorted(parts)]
    g = mart.groupBy(*by).agg(*aggs)
    keys = [c for c in g.columns if not c.startswith("__")]
    out = []
    for c in wanted:
        if c in spec["ratios"]:
            num, dens = spec["ratios"][c]
            den = sum((F.col(f"__{d}") for d in dens[1:]), F.col(f"__{dens[0]}"))
            out.append(ratio(f"__{num}", den).alias(c))
        elif c in money:
            out.append(_d(F.col(f"__{c}")).alias(c))
        else:
            out.append(F.col(f"__{c}").cast("long").alias(c))
    return g.select(*keys, *out)


def finance_monthly_rollup(finance: DataFrame) -> DataFrame:
    """The daily finance mart coarsened to month and corridor; ratios recomputed."""
    return rollup_mart(finance, "mart_finance_daily",
                       [F.trunc("date_day", "month").alias("month"), "corridor_name"],
                       ["transfers_count", "tpv_usd", "fee_revenue_usd", "promotion_cost_usd",
                        "net_revenue_usd", "take_rate", "avg_ticket_usd"])


def period_start(date: Column, grain: str) -> Column:
    if grain not in ("week", "month", "year"):
        raise ValueError(f"grain must be week, month or year, not {grain!r}")
    return F.trunc(date, grain)


def previous_period(start: Column, grain: str) -> Column:
    if grain == "week":
        return F.date_sub(start, 7)
    return F.add_months(start, -1 if grain == "month" else -12)


def tpv_growth(finance: DataFrame, grain: str = "month") -> DataFrame:
    """TPV and transfers per period against the immediately preceding period."""
    per = (finance.groupBy(period_start(F.col("date_day"), grain).alias("period_start"))
           .agg(exact_sum("tpv_usd").alias("tpv"),
                F.sum("transfers_count").cast("long").alias("transfers_count")))
    before = Window.orderBy("period_start")
    adjacent = F.lag("period_start").over(before) == previous_period(F.col("period_start"), grain)
    j = per.withColumns({"prev_tpv": F.when(adjacent, F.lag("tpv").over(before)),
                         "prev_transfers_count": F.when(adjacent, F.lag("transfers_count").over(before))})
    return j.select(
        "period_start", _d(F.col("tpv")).alias("tpv_usd"), "transfers_count",
        _d(F.col("prev_tpv")).alias("prev_tpv_usd"), "prev_transfers_count",
        (ratio("tpv", "prev_tpv") - 1).alias("tpv_growth"),
        (ratio("transfers_count", "prev_transfers_count") - 1).alias("transfers_growth"))


def cumulative_tpv(finance: DataFrame) -> DataFrame:
    """Daily TPV and its running total; the window runs over one row per day."""
    daily = finance.groupBy("date_day").agg(exact_sum("tpv_usd").alias("tpv"))
    w = Window.orderBy("date_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("date_day", _d(F.col("tpv")).alias("daily_tpv_usd"),
                        _d(F.sum("tpv").over(w)).alias("cumulative_tpv_usd"))


def tpv_share(finance: DataFrame) -> DataFrame:
    """Each corridor's and each payment method's share of total TPV."""
    parts = F.array(*[F.struct(F.lit(dim).alias("dimension"), F.col(col).alias("value"))
                      for dim, col in (("CORRIDOR", "corridor_name"), ("METHOD", "payment_method"))])
    both = (finance.select("tpv_usd", F.inline(parts)).groupBy("dimension", "value")
            .agg(exact_sum("tpv_usd").alias("tpv"))
            .withColumn("total", F.sum("tpv").over(Window.partitionBy("dimension"))))
    return both.select("dimension", "value", _d(F.col("tpv")).alias("tpv_usd"),
                       ratio("tpv", "total").alias("tpv_share"))


def revenue_concentration(finance: DataFrame, n: int = 5) -> DataFrame:
    """Net revenue share of the top ``n`` corridors; the windows run over one row per corridor."""
    per = finance.groupBy("corridor_name").agg(exact_sum("net_revenue_usd").alias("net"))
    w = Window.orderBy(F.col("net").desc(), F.col("corridor_name").asc_nulls_first())
    ranked = (per.withColumns({"total": F.sum("net").over(Window.partitionBy()), "rank": F.row_number().over(w)})
              .filter(F.col("rank") <= n))
    cum = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranked.select(
        F.col("rank").cast("int"), "corridor_name", _d(F.col("net")).alias("net_revenue_usd"),
        ratio("net", "total").alias("share"),
        ratio(F.sum("net").over(cum), "total").alias("cumulative_share"))


def seasonality(finance: DataFrame) -> DataFrame:
    """Volume by weekday (1 = Monday) and by calendar month."""
    daily = finance.groupBy("date_day").agg(F.sum("transfers_count").alias("transfers"),
                                            exact_sum("tpv_usd").alias("day_tpv"))
    periods = F.array(*[F.struct(F.lit(kind).alias("period_type"), period.cast("int").alias("period"))
                        for kind, period in (("WEEKDAY", F.weekday("date_day") + 1), ("MONTH", F.month("date_day")))])
    return (daily.select("transfers", "day_tpv", F.inline(periods)).groupBy("period_type", "period")
            .agg(F.sum("transfers").cast("long").alias("transfers_count"), F.sum("day_tpv").alias("tpv"),
                 F.count(F.lit(1)).alias("days"))
            .select("period_type", "period", "transfers_count", _d(F.col("tpv")).alias("tpv_usd"), "days",
                    ratio("tpv", "days").alias("avg_daily_tpv_usd")))


def failure_mix(conversion: DataFrame) -> DataFrame:
    """Each failure category's share of the month's categorized failed payments."""
    cats = lookups.CONVERSION_FAILURE_COLUMNS
    m = (conversion.groupBy(F.trunc("date_day", "month").alias("month"))
         .agg(*[F.sum(f"failed_{c.lower()}_count").cast("long").alias(c) for c in cats]))
    total = sum((F.col(c) for c in cats[1:]), F.col(cats[0]))
    rows = F.array(*[F.struct(F.lit(c).alias("failure_category"), F.col(c).alias("failed"))
                     for c in cats])
    return (m.select("month", total.alias("__total"), F.explode(rows).alias("r"))
            .select("month", "r.failure_category", "r.failed",
                    ratio("r.failed", "__total").alias("share")))


def provider_ranking(payouts: DataFrame) -> DataFrame:
    """Providers ranked by failed attempts, with their share of all attempts."""
    per = (payouts.groupBy("provider")
           .agg(F.sum("attempts_count").cast("long").alias("attempts_count"),
                F.sum("failed_count").cast("long").alias("failed_count")))
    w = Window.orderBy(F.col("failed_count").desc())
    return per.withColumn("__all", F.sum("attempts_count").over(Window.partitionBy())).select(
        "provider", "attempts_count", "failed_count",
        ratio("attempts_count", "__all").alias("attempt_share"),
        ratio("failed_count", "attempts_count").alias("failure_rate"),
        F.rank().over(w).cast("int").alias("failure_rank"))


def _full_join_on_month(left: DataFrame, right: DataFrame) -> DataFrame:
    j = left.join(right, left["month"].eqNullSafe(right["month"]), "full")
    rest = [left[c] for c in left.columns if c != "month"] + \
           [right[c] for c in right.columns if c != "month"]
    return j.select(F.coalesce(left["month"], right["month"]).alias("month"), *rest)


def cancellations_vs_refunds(payouts: DataFrame, conversion: DataFrame) -> DataFrame:
    """Cancelled share of payout attempts beside the refund rate of payments, per month."""
    c = (payouts.groupBy(F.trunc("date_day", "month").alias("month"))
         .agg(ratio(F.sum("cancelled_count"), F.sum("attempts_count")).alias("cancelled_share")))
    r = (conversion.groupBy(F.trunc("date_day", "month").alias("month"))
         .agg(ratio(F.sum("refunded_count"), F.sum("payments_count")).alias("refund_rate")))
    return _full_join_on_month(c, r)


def revenue_at_risk(conversion: DataFrame, risk: DataFrame, quality: DataFrame) -> DataFrame:
    """Failed, disputed and mismatched amounts per month, side by side (they may overlap)."""
    f = (conversion.groupBy(F.trunc("date_day", "month").alias("month"))
         .agg(_d(exact_sum("attempted_amount_usd") - exact_sum("successful_amount_usd"))
              .alias("failed_amount_usd")))
    d = (risk.groupBy(F.col("payment_month").alias("month"))
         .agg(_d(exact_sum("disputed_amount_usd")).alias("disputed_amount_usd")))
    q = (quality.filter(F.col("check_name") == "AMOUNT_MISMATCH").groupBy("month")
         .agg(_d(exact_sum("abs_diff_usd")).alias("mismatch_abs_usd")))
    return _full_join_on_month(_full_join_on_month(f, d), q)


def quality_trend(quality: DataFrame) -> DataFrame:
    """Per check and month: affected share and amount against the previous month, and rank."""
    m = (quality.groupBy("month", "check_name")
         .agg(F.sum("affected_records").cast("long").alias("affected_records"),
              F.max("total_records").alias("total_records"),
              exact_sum("abs_diff_usd").alias("abs_diff")))
    m = m.withColumn("affected_pct", ratio("affected_records", "total_records"))
    before = Window.partitionBy("check_name").orderBy("month")
    adjacent = F.lag("month").over(before) == F.add_months("month", -1)
    j = m.withColumns({"prev_affected_pct": F.when(adjacent, F.lag("affected_pct").over(before)),
                       "prev_abs_diff": F.when(adjacent, F.lag("abs_diff").over(before))})
    w = Window.partitionBy("check_name").orderBy(F.col("affected_pct").desc_nulls_last())
    return j.select("month", "check_name", "affected_records", "total_records", "affected_pct",
                    _d(F.col("abs_diff")).alias("abs_diff_usd"), "prev_affected_pct",
                    _d(F.col("prev_abs_diff")).alias("prev_abs_diff_usd"),
                    F.rank().over(w).cast("int").alias("worst_rank"))


# ---- cohorts and senders ----------------------------------------------------

def retention_at(cohorts: DataFrame, offsets: tuple[int, ...] = (1, 3, 6)) -> DataFrame:
    """Retention after the given months, one row per cohort (explicit pivot values)."""
    aggs = [F.max(F.when(F.col("months_since_cohort") == k, F.col("retention_rate")))
            .alias(f"retention_m{k}") for k in offsets]
    return cohorts.groupBy("cohort_month").agg(F.max("cohort_users").alias("cohort_users"), *aggs)


def cohort_lifetime_value(cohorts: DataFrame) -> DataFrame:
    """Cumulative volume per cohort user by months since acquisition.

    Payments without a creation month sort after every month of their cohort.
    """
    w = (Window.partitionBy("cohort_month").orderBy(F.col("months_since_cohort").asc_nulls_last())
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cum = F.sum(F.col("tpv_usd").cast("decimal(38,9)")).over(w)
    return cohorts.select("cohort_month", "months_since_cohort", "cohort_users",
                          _d(cum).alias("cumulative_tpv_usd"),
                          ratio(cum, "cohort_users").alias("ltv_per_user_usd"))


def new_vs_returning(user_daily: DataFrame) -> DataFrame:
    """Volume and disputes on senders' first payment day against later days."""
    g = (user_daily.groupBy("is_first_payment_day")
         .agg(F.count(F.lit(1)).alias("user_days"), F.count_distinct("user_id").alias("users"),
              F.sum("transfers_count").cast("long").alias("transfers_count"),
              exact_sum("tpv_usd").alias("tpv"),
              F.sum("disputed_count").cast("long").alias("disputed_count")))
    return g.select("is_first_payment_day", "user_days", "users", "transfers_count",
                    _d(F.col("tpv")).alias("tpv_usd"), "disputed_count",
                    ratio("tpv", "transfers_count").alias("avg_ticket_usd"))


def time_to_second_payment(user_daily: DataFrame) -> DataFrame:
    """Days between each sender's first two active days."""
    by_day = Window.partitionBy("user_id").orderBy("date_day")
    days = user_daily.filter(F.col("user_id").isNotNull()).select(
        "user_id", F.col("date_day").alias("first_day"), F.lead("date_day").over(by_day).alias("second_day"),
        F.row_number().over(by_day).alias("number"))
    return days.filter("number = 1 AND second_day IS NOT NULL").select(
        "user_id", "first_day", "second_day", F.datediff("second_day", "first_day").cast("int").alias("days_to_second"))


def purchase_frequency(user_daily: DataFrame) -> DataFrame:
    return (user_daily.groupBy("user_id", F.trunc("date_day", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("active_days"),
                 F.sum("transfers_count").cast("long").alias("transfers_count"),
                 _d(exact_sum("tpv_usd")).alias("tpv_usd")))


def multi_route_users(user_daily: DataFrame) -> DataFrame:
    multi = (F.col("payment_methods_used") > 1) | (F.col("corridors_used") > 1)
    return (user_daily.groupBy("user_id")
            .agg(count_when(multi).alias("multi_route_days"),
                 F.max("payment_methods_used").alias("max_methods"),
                 F.max("corridors_used").alias("max_corridors"))
            .filter(F.col("multi_route_days") > 0))


def top_users(users: DataFrame, user_daily: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` senders with the highest lifetime volume, with their transfer fees.

    The top-n is taken per partition and merged, and only those ``n`` senders
    are broadcast to pick their fees, so the broadcast is bounded by ``n``.
    """
    order = [F.col("lifetime_tpv_usd").desc_nulls_last(), F.col("user_id").asc_nulls_first()]
    top = users.select("user_id", "lifetime_tpv_usd", "successful_payments_count") \
        .orderBy(*order).limit(n)
    fees = (user_daily.join(F.broadcast(top.select("user_id")), "user_id", "left_semi")
            .groupBy("user_id").agg(exact_sum("fee_revenue_usd").alias("fees")))
    w = Window.orderBy(*order)
    return (top.join(fees, "user_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "lifetime_tpv_usd",
                    "successful_payments_count",
                    _d(F.coalesce(F.col("fees"), F.lit(0))).alias("fee_revenue_usd")))


def dormant_users(user_daily: DataFrame, as_of: dt.date = dt.date(2026, 9, 30),
                  idle_days: int = 60) -> DataFrame:
    g = (user_daily.filter(F.col("date_day") <= F.lit(as_of)).groupBy("user_id")
         .agg(F.max("date_day").alias("last_active_day")))
    idle = F.datediff(F.lit(as_of), F.col("last_active_day")).cast("int")
    return g.select("user_id", "last_active_day", idle.alias("days_idle"),
                    (idle > idle_days).alias("is_dormant"))


def acquisition_corridors(fct_transfers: DataFrame) -> DataFrame:
    """New senders by the corridor of their first successful transfer."""
    ok = fct_transfers.filter(F.coalesce(F.col("is_successful_payment"), F.lit(False))
                              & F.col("user_id").isNotNull())
    corridor = lookups.corridor_name(F.col("country_code"), F.col("currency_code"))
    first = (ok.groupBy("user_id")
             .agg(F.min(F.struct(F.col("payment_created_at").isNull().alias("late"),
                                 F.col("payment_created_at").alias("at"),
                                 F.col("payment_id").alias("id"),
                                 corridor.alias("corridor_name"))).alias("f")))
    return (first.groupBy(F.col("f.corridor_name").alias("corridor_name"))
            .agg(F.count(F.lit(1)).alias("new_senders")))


def disputes_per_user(user_daily: DataFrame) -> DataFrame:
    g = (user_daily.groupBy("user_id")
         .agg(F.sum("transfers_count").cast("long").alias("transfers_count"),
              F.sum("disputed_count").cast("long").alias("disputed_count"),
              exact_sum("promotion_cost_usd").alias("promos")))
    return g.select("user_id", "transfers_count", "disputed_count",
                    _d(F.col("promos")).alias("promotion_cost_usd"),
                    ratio("disputed_count", "transfers_count").alias("dispute_rate"),
                    (F.col("promos") > 0).alias("has_promotion"))


def growth_drivers(user_daily: DataFrame) -> DataFrame:
    """Monthly change in net revenue split into more senders and more per sender."""
    m = (user_daily.groupBy(F.trunc("date_day", "month").alias("month"))
         .agg(F.count_distinct("user_id").alias("senders"),
              (exact_sum("fee_revenue_usd") - exact_sum("promotion_cost_usd")).alias("net")))
    by_month = Window.orderBy("month")
    follows = F.lag("month").over(by_month) == F.add_months("month", -1)
    j = m.withColumn("per_sender", ratio("net", "senders")).withColumns({
        "prev_senders": F.when(follows, F.lag("senders").over(by_month)),
        "prev_per_sender": F.when(follows, F.lag("per_sender").over(by_month))})
    return j.select(
        "month", "senders", _d(F.col("net")).alias("net_revenue_usd"),
        F.col("per_sender").alias("per_sender_usd"),
        ((F.col("senders") - F.col("prev_senders")) * F.col("prev_per_sender")).alias("sender_effect_usd"),
        ((F.col("per_sender") - F.col("prev_per_sender")) * F.col("senders")).alias("per_sender_effect_usd"))


# Reference SQL (DuckDB) for the analyses, over the marts' reference queries.
def _analysis_sql():
    from remitflow.plans.marts import (MART_DATA_QUALITY_SQL, MART_FINANCE_DAILY_SQL,
                                       MART_PAYMENT_CONVERSION_SQL, MART_PAYOUT_PERFORMANCE_SQL,
                                       MART_RISK_SQL, MART_USER_COHORTS_SQL, MART_USER_DAILY_SQL)
    from remitflow.plans.facts import model_sql

    def r(a: str, b: str) -> str:
        return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"

    def x(c: str) -> str:
        return f"sum(CAST({c} AS DECIMAL(38,9)))"

    fin = f"fin AS ({MART_FINANCE_DAILY_SQL})"
    conv = f"conv AS ({MART_PAYMENT_CONVERSION_SQL})"
    pay = f"pay AS ({MART_PAYOUT_PERFORMANCE_SQL})"
    coh = f"coh AS ({MART_USER_COHORTS_SQL})"
    ud = f"ud AS ({MART_USER_DAILY_SQL})"
    risk = f"risk AS ({MART_RISK_SQL})"
    dq = f"dq AS ({MART_DATA_QUALITY_SQL})"
    month = "CAST(date_trunc('month', date_day) AS DATE)"
    cats = lookups.CONVERSION_FAILURE_COLUMNS
    return {
        "finance_monthly_rollup": f"""WITH {fin}
SELECT {month} AS month, corridor_name, CAST(sum(transfers_count) AS BIGINT) AS transfers_count,
       CAST({x('tpv_usd')} AS DOUBLE) AS tpv_usd, CAST({x('fee_revenue_usd')} AS DOUBLE) AS fee_revenue_usd,
       CAST({x('promotion_cost_usd')} AS DOUBLE) AS promotion_cost_usd,
       CAST({x('net_revenue_usd')} AS DOUBLE) AS net_revenue_usd,
       {r(x('fee_revenue_usd'), x('tpv_usd'))} AS take_rate,
       {r(x('tpv_usd'), 'sum(transfers_count)')} AS avg_ticket_usd
FROM fin GROUP BY ALL""",
        "tpv_growth": f"""WITH {fin},
per AS (SELECT {month} AS period_start, {x('tpv_usd')} AS tpv,
               CAST(sum(transfers_count) AS BIGINT) AS transfers_count FROM fin GROUP BY ALL)
SELECT a.period_start, CAST(a.tpv AS DOUBLE) AS tpv_usd, a.transfers_count,
       CAST(b.tpv AS DOUBLE) AS prev_tpv_usd, b.transfers_count AS prev_transfers_count,
       {r('a.tpv', 'b.tpv')} - 1 AS tpv_growth,
       {r('a.transfers_count', 'b.transfers_count')} - 1 AS transfers_growth
FROM per a LEFT JOIN per b ON b.period_start = CAST(a.period_start - INTERVAL 1 MONTH AS DATE)""",
        "cumulative_tpv": f"""WITH {fin},
daily AS (SELECT date_day, {x('tpv_usd')} AS tpv FROM fin GROUP BY ALL)
SELECT date_day, CAST(tpv AS DOUBLE) AS daily_tpv_usd,
       CAST(sum(tpv) OVER (ORDER BY date_day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
           AS cumulative_tpv_usd
FROM daily""",
        "tpv_share": f"""WITH {fin},
total AS (SELECT {x('tpv_usd')} AS total FROM fin)
SELECT 'CORRIDOR' AS dimension, corridor_name AS value, CAST({x('tpv_usd')} AS DOUBLE) AS tpv_usd,
       {r(x('tpv_usd'), 'any_value(total)')} AS tpv_share
FROM fin, total GROUP BY corridor_name
UNION ALL
SELECT 'METHOD', payment_method, CAST({x('tpv_usd')} AS DOUBLE), {r(x('tpv_usd'), 'any_value(total)')}
FROM fin, total GROUP BY payment_method""",
        "revenue_concentration": f"""WITH {fin},
per AS (SELECT corridor_name, {x('net_revenue_usd')} AS net FROM fin GROUP BY ALL),
total AS (SELECT sum(net) AS total FROM per),
ranked AS (SELECT *, row_number() OVER (ORDER BY net DESC, corridor_name ASC NULLS FIRST) AS rank FROM per)
SELECT CAST(rank AS INT) AS rank, corridor_name, CAST(net AS DOUBLE) AS net_revenue_usd,
       {r('net', 'total')} AS share,
       {r('sum(net) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)', 'total')}
           AS cumulative_share
FROM ranked, total WHERE rank <= 5""",
        "seasonality": f"""WITH {fin}
SELECT 'WEEKDAY' AS period_type, CAST(isodow(date_day) AS INT) AS period,
       CAST(sum(transfers_count) AS BIGINT) AS transfers_count, CAST({x('tpv_usd')} AS DOUBLE) AS tpv_usd,
       CAST(count(DISTINCT date_day) AS BIGINT) AS days,
       {r(x('tpv_usd'), 'count(DISTINCT date_day)')} AS avg_daily_tpv_usd
FROM fin GROUP BY ALL
UNION ALL
SELECT 'MONTH', CAST(month(date_day) AS INT), CAST(sum(transfers_count) AS BIGINT),
       CAST({x('tpv_usd')} AS DOUBLE), CAST(count(DISTINCT date_day) AS BIGINT),
       {r(x('tpv_usd'), 'count(DISTINCT date_day)')}
FROM fin GROUP BY ALL""",
        "failure_mix": f"""WITH {conv},
m AS (SELECT {month} AS month, {', '.join(f'CAST(sum(failed_{c.lower()}_count) AS BIGINT) AS "{c}"' for c in cats)}
      FROM conv GROUP BY ALL)
SELECT month, failure_category, failed,
       {r('failed', 'sum(failed) OVER (PARTITION BY month)')} AS share
FROM (UNPIVOT m ON {', '.join(f'"{c}"' for c in cats)} INTO NAME failure_category VALUE failed)""",
        "provider_ranking": f"""WITH {pay},
per AS (SELECT provider, CAST(sum(attempts_count) AS BIGINT) AS attempts_count,
               CAST(sum(failed_count) AS BIGINT) AS failed_count FROM pay GROUP BY ALL)
SELECT provider, attempts_count, failed_count,
       {r('attempts_count', 'sum(attempts_count) OVER ()')} AS attempt_share,
       {r('failed_count', 'attempts_count')} AS failure_rate,
       CAST(rank() OVER (ORDER BY failed_count DESC) AS INT) AS failure_rank
FROM per""",
        "cancellations_vs_refunds": f"""WITH {pay}, {conv},
c AS (SELECT {month} AS month, {r('sum(cancelled_count)', 'sum(attempts_count)')} AS cancelled_share
      FROM pay GROUP BY ALL),
f AS (SELECT {month} AS month, {r('sum(refunded_count)', 'sum(payments_count)')} AS refund_rate
      FROM conv GROUP BY ALL)
SELECT coalesce(c.month, f.month) AS month, c.cancelled_share, f.refund_rate
FROM c FULL JOIN f ON c.month IS NOT DISTINCT FROM f.month""",
        "revenue_at_risk": f"""WITH {conv}, {risk}, {dq},
f AS (SELECT {month} AS month,
             CAST({x('attempted_amount_usd')} - {x('successful_amount_usd')} AS DOUBLE) AS failed_amount_usd
      FROM conv GROUP BY ALL),
d AS (SELECT payment_month AS month, CAST({x('disputed_amount_usd')} AS DOUBLE) AS disputed_amount_usd
      FROM risk GROUP BY ALL),
q AS (SELECT month, CAST({x('abs_diff_usd')} AS DOUBLE) AS mismatch_abs_usd
      FROM dq WHERE check_name = 'AMOUNT_MISMATCH' GROUP BY ALL),
fd AS (SELECT coalesce(f.month, d.month) AS month, f.failed_amount_usd, d.disputed_amount_usd
       FROM f FULL JOIN d ON f.month IS NOT DISTINCT FROM d.month)
SELECT coalesce(fd.month, q.month) AS month, fd.failed_amount_usd, fd.disputed_amount_usd, q.mismatch_abs_usd
FROM fd FULL JOIN q ON fd.month IS NOT DISTINCT FROM q.month""",
        "quality_trend": f"""WITH {dq},
m AS (SELECT month, check_name, CAST(sum(affected_records) AS BIGINT) AS affected_records,
             max(total_records) AS total_records, {x('abs_diff_usd')} AS abs_diff
      FROM dq GROUP BY ALL),
p AS (SELECT *, {r('affected_records', 'total_records')} AS affected_pct FROM m)
SELECT a.month, a.check_name, a.affected_records, a.total_records, a.affected_pct,
       CAST(a.abs_diff AS DOUBLE) AS abs_diff_usd, b.affected_pct AS prev_affected_pct,
       CAST(b.abs_diff AS DOUBLE) AS prev_abs_diff_usd,
       CAST(rank() OVER (PARTITION BY a.check_name ORDER BY a.affected_pct DESC NULLS LAST) AS INT) AS worst_rank
FROM p a LEFT JOIN p b ON b.check_name = a.check_name
                      AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)""",
        "retention_at": f"""WITH {coh}
SELECT cohort_month, max(cohort_users) AS cohort_users,
       max(CASE WHEN months_since_cohort = 1 THEN retention_rate END) AS retention_m1,
       max(CASE WHEN months_since_cohort = 3 THEN retention_rate END) AS retention_m3,
       max(CASE WHEN months_since_cohort = 6 THEN retention_rate END) AS retention_m6
FROM coh GROUP BY ALL""",
        "cohort_lifetime_value": f"""WITH {coh}
SELECT cohort_month, months_since_cohort, cohort_users,
       CAST(sum(CAST(tpv_usd AS DECIMAL(38,9))) OVER w AS DOUBLE) AS cumulative_tpv_usd,
       {r('sum(CAST(tpv_usd AS DECIMAL(38,9))) OVER w', 'cohort_users')} AS ltv_per_user_usd
FROM coh
WINDOW w AS (PARTITION BY cohort_month ORDER BY months_since_cohort ASC NULLS LAST
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""",
        "new_vs_returning": f"""WITH {ud}
SELECT is_first_payment_day, CAST(count(*) AS BIGINT) AS user_days,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users,
       CAST(sum(transfers_count) AS BIGINT) AS transfers_count, CAST({x('tpv_usd')} AS DOUBLE) AS tpv_usd,
       CAST(sum(disputed_count) AS BIGINT) AS disputed_count,
       {r(x('tpv_usd'), 'sum(transfers_count)')} AS avg_ticket_usd
FROM ud GROUP BY ALL""",
        "time_to_second_payment": f"""WITH {ud},
ranked AS (SELECT user_id, date_day, row_number() OVER (PARTITION BY user_id ORDER BY date_day) AS k
           FROM ud WHERE user_id IS NOT NULL)
SELECT a.user_id, a.date_day AS first_day, b.date_day AS second_day,
       CAST(datediff('day', a.date_day, b.date_day) AS INT) AS days_to_second
FROM ranked a JOIN ranked b ON a.user_id = b.user_id AND a.k = 1 AND b.k = 2""",
        "purchase_frequency": f"""WITH {ud}
SELECT user_id, {month} AS month, CAST(count(*) AS BIGINT) AS active_days,
       CAST(sum(transfers_count) AS BIGINT) AS transfers_count, CAST({x('tpv_usd')} AS DOUBLE) AS tpv_usd
FROM ud GROUP BY ALL""",
        "multi_route_users": f"""WITH {ud}
SELECT user_id,
       CAST(count(*) FILTER (WHERE payment_methods_used > 1 OR corridors_used > 1) AS BIGINT) AS multi_route_days,
       max(payment_methods_used) AS max_methods, max(corridors_used) AS max_corridors
FROM ud GROUP BY user_id
HAVING count(*) FILTER (WHERE payment_methods_used > 1 OR corridors_used > 1) > 0""",
        "top_users": model_sql(f"""SELECT CAST(row_number() OVER (ORDER BY t.lifetime_tpv_usd DESC NULLS LAST,
                                            t.user_id ASC NULLS FIRST) AS INT) AS rank,
       t.user_id, t.lifetime_tpv_usd, t.successful_payments_count,
       CAST(coalesce(f.fees, 0) AS DOUBLE) AS fee_revenue_usd
FROM (SELECT user_id, lifetime_tpv_usd, successful_payments_count FROM dim_user
      ORDER BY lifetime_tpv_usd DESC NULLS LAST, user_id ASC NULLS FIRST LIMIT 100) t
LEFT JOIN (SELECT user_id, {x('fee_revenue_usd')} AS fees FROM ud GROUP BY user_id) f
  ON t.user_id = f.user_id""", ud),
        "dormant_users": f"""WITH {ud}
SELECT user_id, max(date_day) AS last_active_day,
       CAST(datediff('day', max(date_day), DATE '2026-09-30') AS INT) AS days_idle,
       datediff('day', max(date_day), DATE '2026-09-30') > 60 AS is_dormant
FROM ud WHERE date_day <= DATE '2026-09-30' GROUP BY user_id""",
        "acquisition_corridors": model_sql("""SELECT corridor_name, CAST(count(*) AS BIGINT) AS new_senders
FROM (SELECT user_id, country_code || '-' || currency_code AS corridor_name FROM fct_transfers
      WHERE coalesce(is_successful_payment, false) AND user_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY user_id
                                 ORDER BY payment_created_at ASC NULLS LAST, payment_id ASC) = 1)
GROUP BY ALL"""),
        "disputes_per_user": f"""WITH {ud}
SELECT user_id, CAST(sum(transfers_count) AS BIGINT) AS transfers_count,
       CAST(sum(disputed_count) AS BIGINT) AS disputed_count,
       CAST({x('promotion_cost_usd')} AS DOUBLE) AS promotion_cost_usd,
       {r('sum(disputed_count)', 'sum(transfers_count)')} AS dispute_rate,
       {x('promotion_cost_usd')} > 0 AS has_promotion
FROM ud GROUP BY user_id""",
        "growth_drivers": f"""WITH {ud},
m AS (SELECT {month} AS month, CAST(count(DISTINCT user_id) AS BIGINT) AS senders,
             {x('fee_revenue_usd')} - {x('promotion_cost_usd')} AS net
      FROM ud GROUP BY ALL),
p AS (SELECT *, {r('net', 'senders')} AS per_sender FROM m)
SELECT a.month, a.senders, CAST(a.net AS DOUBLE) AS net_revenue_usd, a.per_sender AS per_sender_usd,
       (a.senders - b.senders) * b.per_sender AS sender_effect_usd,
       (a.per_sender - b.per_sender) * a.senders AS per_sender_effect_usd
FROM p a LEFT JOIN p b ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)""",
    }


ANALYSIS_SQL = _analysis_sql()
