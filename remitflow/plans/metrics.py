"""Named business metrics, grouped at any reachable grain.

A metric request names metrics and group-by dimensions such as
``metric_time__month`` or ``corridor__country_name``. Measures are aggregated
per base fact in one pass, metrics of different facts are aggregated
separately and then full-outer-joined on the group keys, and ratios and
derived metrics are computed after aggregation from summed parts, never
averaged. Corridor, method, status and route attributes are functions of the
fact's own columns; only sender attributes need a join, to ``dim_user``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.functions import lookups, ratio

TIME_GRAINS = ("day", "week", "month", "quarter", "year")


def _true(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(False))


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(F.coalesce(cond, F.lit(False)), F.col(value)).otherwise(F.lit(0)))


def _filtered_count(filter_: Column, counted: Column) -> Column:
    """Count under a metric filter: NULL for a group with no row passing the filter."""
    return F.sum(F.when(filter_, F.when(F.coalesce(counted, F.lit(False)), 1).otherwise(0)))


@dataclass(frozen=True)
class Measure:
    """An aggregate over one base fact.

    ``distinct_when`` marks a distinct count of senders under a condition;
    such a measure, like every sum or count, can be computed per sender first
    and combined afterwards. ``combinable=False`` marks one that cannot (the
    median).
    """

    base: str
    agg: Callable[[], Column]
    money: bool = False
    distinct_when: Callable[[], Column] | None = None
    combinable: bool = True


OK = "is_successful_payment"

MEASURES: dict[str, Measure] = {
    # transfers: money from the payment and its last receipt only
    "tpv_usd": Measure("transfers", lambda: _sum_if(_true(OK), "payment_amount_usd"), True),
    "transfers_count": Measure("transfers", lambda: _count_if(_true(OK))),
    "fee_revenue_usd": Measure("transfers", lambda: _sum_if(_true(OK), "fee_usd"), True),
    "promotion_cost_usd": Measure("transfers", lambda: _sum_if(_true(OK), "promotion_amount_usd"), True),
    "principal_usd": Measure("transfers", lambda: _sum_if(_true(OK), "amount_charged_usd"), True),
    "active_senders": Measure("transfers", lambda: F.count_distinct(F.when(_true(OK), F.col("user_id"))),
                              distinct_when=lambda: _true(OK)),
    "retried_transfers": Measure("transfers", lambda: _count_if(_true(OK) & F.col("is_retried"))),
    "minutes_to_complete_sum": Measure("transfers", lambda: _sum_if(
        _true(OK) & F.col("is_payout_completed"), "minutes_to_complete")),
    "completed_payout_transfers": Measure("transfers", lambda: _count_if(
        _true(OK) & F.col("is_payout_completed") & F.col("minutes_to_complete").isNotNull())),
    # payments: every staged payment
    "payments_count": Measure("payments", lambda: F.count(F.lit(1))),
    "successful_payments": Measure("payments", lambda: _count_if(F.col("is_successful"))),
    "failed_payments": Measure("payments", lambda: _count_if(F.col("is_failed"))),
    "refunded_payments": Measure("payments", lambda: _count_if(F.col("is_refunded"))),
    "attempted_amount_usd": Measure("payments", lambda: F.sum("amount_usd"), True),
    "successful_amount_usd": Measure("payments", lambda: _sum_if(F.col("is_successful"), "amount_usd"), True),
    "disputed_payments": Measure("payments", lambda: _count_if(F.col("has_dispute_chargeback"))),
    "disputed_amount_usd": Measure("payments", lambda: _sum_if(F.col("has_dispute_chargeback"), "amount_usd"), True),
    "recoverable_failed_payments": Measure("payments", lambda: _filtered_count(
        F.col("failure_category").isin(lookups.RECOVERABLE_CATEGORIES), F.col("is_failed"))),
    "fraud_failed_payments": Measure("payments", lambda: _filtered_count(
        F.col("failure_category") == F.lit("FRAUD_RISK"), F.col("is_failed"))),
    # disbursements: payout attempts that have a receipt
    "payout_attempts": Measure("disbursements", lambda: F.count(F.lit(1))),
    "completed_attempts": Measure("disbursements", lambda: _count_if(F.col("is_completed"))),
    "failed_attempts": Measure("disbursements", lambda: _count_if(
        F.col("disbursement_status_group") == F.lit("FAILED"))),
    "stuck_attempts": Measure("disbursements", lambda: _count_if(
        F.col("disbursement_status_group").isin("IN_PROGRESS", "ON_HOLD"))),
    "retry_attempts": Measure("disbursements", lambda: _count_if(F.col("attempt_number") > 1)),
    "minutes_completed_sum": Measure("disbursements", lambda: _sum_if(
        F.col("is_completed") & F.col("minutes_since_creation").isNotNull(), "minutes_since_creation")),
    "minutes_completed_count": Measure("disbursements", lambda: _count_if(
        F.col("is_completed") & F.col("minutes_since_creation").isNotNull())),
    "median_minutes_to_complete": Measure("disbursements", lambda: F.percentile_approx(
        F.when(F.col("is_completed"), F.col("minutes_since_creation")), 0.5, 10000), combinable=False),
    # users: one row per sender
    "new_senders": Measure("users", lambda: F.count_distinct(
        F.when(F.col("has_successful_payment"), F.col("user_id")))),
    "repeat_senders": Measure("users", lambda: F.count_distinct(
        F.when(F.col("is_repeat_user"), F.col("user_id")))),
}

# Ratio metrics: numerator / denominator after aggregation; a zero divisor is NULL.
RATIOS: dict[str, tuple[str, str]] = {
    "take_rate": ("fee_revenue_usd", "tpv_usd"),
    "net_take_rate": ("net_revenue_usd", "tpv_usd"),
    "promotion_intensity": ("promotion_cost_usd", "fee_revenue_usd"),
    "avg_ticket_usd": ("tpv_usd", "transfers_count"),
    "net_revenue_per_sender_usd": ("net_revenue_usd", "active_senders"),
    "success_rate": ("successful_payments", "payments_count"),
    "refund_rate": ("refunded_payments", "refunded_or_successful_payments"),
    "recoverable_failure_share": ("recoverable_failed_payments", "failed_payments"),
    "transfer_retry_rate": ("retried_transfers", "transfers_count"),
    "completion_rate": ("completed_attempts", "payout_attempts"),
    "payout_failure_rate": ("failed_attempts", "payout_attempts"),
    "stuck_rate": ("stuck_attempts", "payout_attempts"),
    "retry_rate": ("retry_attempts", "payout_attempts"),
    "avg_minutes_to_complete": ("minutes_completed_sum", "minutes_completed_count"),
    "avg_minutes_payment_to_payout": ("minutes_to_complete_sum", "completed_payout_transfers"),
    "repeat_rate": ("repeat_senders", "new_senders"),
    "transfers_per_sender": ("transfers_count", "active_senders"),
    "dispute_rate": ("disputed_payments", "successful_payments"),
    "disputed_share_of_tpv": ("disputed_amount_usd", "successful_amount_usd"),
    "fraud_failure_rate": ("fraud_failed_payments", "payments_count"),
}

# Counts under a metric filter, which are NULL for a group without any match.
FILTERED_COUNTS = ("recoverable_failed_payments", "fraud_failed_payments")

# Derived metrics: a op b after aggregation. ``fill`` treats a missing side as 0.
DERIVED: dict[str, tuple[str, str, str, bool]] = {
    "net_revenue_usd": ("fee_revenue_usd", "-", "promotion_cost_usd", False),
    "failed_amount_usd": ("attempted_amount_usd", "-", "successful_amount_usd", False),
    "refunded_or_successful_payments": ("successful_payments", "+", "refunded_payments", False),
    "returning_senders": ("active_senders", "-", "new_senders", True),
}

METRICS = tuple(MEASURES) + tuple(RATIOS) + tuple(DERIVED)


@dataclass(frozen=True)
class Base:
    """A fact the metric layer reads: its time column and its reachable dimensions."""

    time_col: str
    own: dict[str, str]
    entities: tuple[str, ...]


BASES: dict[str, Base] = {
    "transfers": Base("payment_created_at", {
        "transfer__payment_created_at": "payment_created_at",
        "transfer__is_successful_payment": "is_successful_payment",
        "transfer__is_retried": "is_retried",
        "transfer__has_dispute_chargeback": "has_dispute_chargeback",
    }, ("user", "corridor", "payment_method")),
    "payments": Base("created_at", {
        "payment__created_at": "created_at",
        "payment__is_payout_not_created": "is_payout_not_created",
    }, ("user", "payment_method", "payment_status")),
    "disbursements": Base("created_at", {
        "disbursement__created_at": "created_at",
        "disbursement__disbursement_status_group": "disbursement_status_group",
    }, ("user", "corridor", "payout_provider")),
    "users": Base("first_successful_payment_date", {
        "user__first_successful_payment_date": "first_successful_payment_date",
        "user__cohort_month": "cohort_month",
        "user__is_repeat_user": "is_repeat_user",
        "user__has_successful_payment": "has_successful_payment",
    }, ()),
}

USER_DIMENSIONS = {
    "first_successful_payment_date": True, "cohort_month": True,
    "is_repeat_user": False, "has_successful_payment": False,
}
TIME_COLUMNS = {"payment_created_at", "created_at", "first_successful_payment_date", "cohort_month"}


def _entity_column(entity: str, attr: str) -> Column | None:
    """Dimension attribute of an entity from the fact's natural columns."""
    if entity == "corridor":
        country, currency = F.col("country_code"), F.col("currency_code")
        return {
            "corridor_name": lookups.corridor_name(country, currency),
            "country_code": country,
            "country_name": lookups.country_name(country),
            "subregion": lookups.subregion(country),
            "currency_code": currency,
        }.get(attr)
    if entity == "payment_method":
        m = F.col("payment_method")
        return {"method": m, "payment_method_category": lookups.method_category(m)}.get(attr)
    if entity == "payment_status":
        return {"status": F.col("payment_status"),
                "payment_status_detail": F.col("payment_status_detail"),
                "failure_category": F.col("failure_category")}.get(attr)
    if entity == "payout_provider":
        return {"provider": F.col("provider"), "payer_name": F.col("payer_name"),
                "disbursement_method": F.col("disbursement_method")}.get(attr)
    return None


def _truncate(c: Column, grain: str) -> Column:
    d = F.to_date(c)
    if grain == "day":
        return d
    if grain not in TIME_GRAINS:
        raise ValueError(f"unknown time grain {grain!r}")
    return F.trunc(d, grain)


def _dimension(base_name: str, name: str) -> tuple[Column, bool]:
    """(expression, needs the sender join) for a group-by name on a base fact."""
    base = BASES[base_name]
    parts = name.split("__")
    if parts[0] == "metric_time":
        grain = parts[1] if len(parts) > 1 else "day"
        return _truncate(F.col(base.time_col), grain), False
    head = "__".join(parts[:2])
    grain = parts[2] if len(parts) > 2 else None
    if head in base.own:
        col = F.col(base.own[head])
        if base.own[head] in TIME_COLUMNS:
            return _truncate(col, grain or "day"), False
        if grain:
            raise ValueError(f"{name!r} is not a time dimension")
        return col, False
    entity, attr = parts[0], parts[1] if len(parts) > 1 else ""
    if entity not in base.entities:
        raise ValueError(f"dimension {name!r} is not reachable from {base_name}")
    if entity == "user":
        if attr not in USER_DIMENSIONS:
            raise ValueError(f"unknown sender dimension {name!r}")
        col = F.col(f"__user_{attr}")
        if USER_DIMENSIONS[attr]:
            return _truncate(col, grain or "day"), True
        return col, True
    expr = _entity_column(entity, attr)
    if expr is None or grain:
        raise ValueError(f"unknown dimension {name!r}")
    return expr, False


def _needed_measures(metric: str, out: set[str]) -> None:
    if metric in MEASURES:
        out.add(metric)
    elif metric in RATIOS:
        for part in RATIOS[metric]:
            _needed_measures(part, out)
    elif metric in DERIVED:
        a, _, b, _ = DERIVED[metric]
        _needed_measures(a, out)
        _needed_measures(b, out)
    else:
        raise ValueError(f"unknown metric {metric!r}")


def _metric_column(metric: str) -> Column:
    if metric in MEASURES:
        return F.col(metric)
    if metric in RATIOS:
        num, den = RATIOS[metric]
        top = _metric_column(num)
        if num in FILTERED_COUNTS:  # no such payment is a share of 0, not an unknown one
            top = F.coalesce(top, F.lit(0))
        return ratio(top, _metric_column(den))
    a, op, b, fill = DERIVED[metric]
    left, right = _metric_column(a), _metric_column(b)
    if fill:
        left, right = F.coalesce(left, F.lit(0)), F.coalesce(right, F.lit(0))
    return left - right if op == "-" else left + right


MONEY_METRICS = {m for m, spec in MEASURES.items() if spec.money} | {
    "net_revenue_usd", "failed_amount_usd"}


def _output(metric: str, c: Column) -> Column:
    """Money and ratios as double, counts as long."""
    if metric in RATIOS or metric in MONEY_METRICS:
        return c.cast("double").alias(metric)
    return c.cast("long").alias(metric)


def _aliases(names: Sequence[str]) -> dict[str, str]:
    return {n: f"__g{i}" for i, n in enumerate(names)}


def _per_sender_first(fact: DataFrame, users: DataFrame, by: Sequence[str], dims, measures,
                      alias: dict[str, str]) -> DataFrame:
    """Aggregate per sender and fact-side keys, join senders, then combine.

    The sender join then moves at most one row per sender and group instead
    of every fact row, so a sender with a large share of the rows costs no
    more than any other.
    """
    fact_keys = [expr.alias(alias[d]) for d, (expr, needs_user) in zip(by, dims) if not needs_user]
    partial = []
    for m in measures:
        spec = MEASURES[m]
        if spec.distinct_when is not None:
            partial.append(F.max(spec.distinct_when()).alias(m))
        else:
            partial.append(spec.agg().alias(m))
    per_sender = fact.groupBy("user_id", *fact_keys).agg(*partial)
    joined = per_sender.join(users, "user_id", "left")
    keys = [F.col(alias[d]) if not needs_user else expr.alias(alias[d])
            for d, (expr, needs_user) in zip(by, dims)]
    final = []
    for m in measures:
        if MEASURES[m].distinct_when is not None:
            final.append(F.count_distinct(F.when(F.col(m), F.col("user_id"))).alias(m))
        else:
            final.append(F.sum(m).alias(m))
    return joined.groupBy(*keys).agg(*final)


def metrics(tables: dict[str, DataFrame], names: Sequence[str], by: Sequence[str] = (),
            order: Sequence[str] = ()) -> DataFrame:
    """Evaluate named metrics grouped by dimensions.

    ``tables`` maps ``transfers``, ``payments``, ``disbursements`` and ``users``
    to the modeled facts and the sender dimension. ``order`` names metrics or
    dimensions, ``-name`` for descending.
    """
    needed: set[str] = set()
    for m in names:
        _needed_measures(m, needed)
    by_base: dict[str, list[str]] = {}
    for m in sorted(needed):
        by_base.setdefault(MEASURES[m].base, []).append(m)
    alias = _aliases(by)
    parts: list[DataFrame] = []
    for base_name, measures in by_base.items():
        fact = tables[base_name]
        dims = [_dimension(base_name, d) for d in by]
        if any(needs_user for _, needs_user in dims):
            users = tables["users"].select(
                "user_id", *[F.col(a).alias(f"__user_{a}") for a in USER_DIMENSIONS])
            if all(MEASURES[m].combinable for m in measures):
                parts.append(_per_sender_first(fact, users, by, dims, measures, alias))
                continue
            fact = fact.join(users, "user_id", "left")
        keys = [expr.alias(alias[d]) for d, (expr, _) in zip(by, dims)]
        aggs = [MEASURES[m].agg().alias(m) for m in measures]
        parts.append(fact.groupBy(*keys).agg(*aggs) if keys else fact.agg(*aggs))
    result = parts[0]
    for other in parts[1:]:
        if not by:
            result = result.crossJoin(other)
            continue
        cond = [result[alias[d]].eqNullSafe(other[alias[d]]) for d in by]
        joined = result.join(other, cond, "full")
        keys = [F.coalesce(result[alias[d]], other[alias[d]]).alias(alias[d]) for d in by]
        rest = [c for c in result.columns if c not in alias.values()]
        rest_o = [c for c in other.columns if c not in alias.values()]
        result = joined.select(*keys, *[result[c] for c in rest], *[other[c] for c in rest_o])
    out = result.select(*[F.col(alias[d]).alias(d) for d in by],
                        *[_output(m, _metric_column(m)) for m in names])
    if order:
        out = out.orderBy(*[F.col(o[1:]).desc_nulls_last() if o.startswith("-")
                            else F.col(o).asc_nulls_first() for o in order])
    return out


def model_tables(model) -> dict[str, DataFrame]:
    """The inputs of the metric layer from a remittance model."""
    return {"transfers": model.fct_transfers, "payments": model.fct_payments,
            "disbursements": model.fct_disbursements, "users": model.dim_user}


# Reference SQL (DuckDB) for the metric requests registered as jobs.
def _metric_sql():
    from remitflow.plans.dimensions import sql_utc_date
    from remitflow.plans.facts import model_sql

    def r(a: str, b: str) -> str:
        return f"CAST({a} AS DOUBLE) / NULLIF(CAST({b} AS DOUBLE), 0)"

    ok = "coalesce(is_successful_payment, false)"
    tpv = f"sum(CASE WHEN {ok} THEN payment_amount_usd ELSE 0 END)"
    fee = f"sum(CASE WHEN {ok} THEN fee_usd ELSE 0 END)"
    promo = f"sum(CASE WHEN {ok} THEN promotion_amount_usd ELSE 0 END)"
    t_month = f"CAST(date_trunc('month', {sql_utc_date('payment_created_at')}) AS DATE)"
    country = lookups.sql_country_name("country_code")
    failed_recoverable = ("coalesce(sum(CASE WHEN failure_category IN ('INSUFFICIENT_FUNDS', 'AUTHENTICATION', "
                          "'PROVIDER_OR_BANK') THEN CASE WHEN is_failed THEN 1 ELSE 0 END END), 0)")
    fraud = ("coalesce(sum(CASE WHEN failure_category = 'FRAUD_RISK' "
             "THEN CASE WHEN is_failed THEN 1 ELSE 0 END END), 0)")
    ok_count = "count(*) FILTER (WHERE is_successful)"
    out = {
        "monthly_tpv_take_rate_by_country": model_sql(f"""SELECT {t_month} AS metric_time__month,
       {country} AS corridor__country_name, CAST({tpv} AS DOUBLE) AS tpv_usd,
       CAST({fee} AS DOUBLE) AS fee_revenue_usd, {r(fee, tpv)} AS take_rate
FROM fct_transfers GROUP BY ALL"""),
        "metric_tpv_take_rate_by_month": model_sql(f"""SELECT {t_month} AS metric_time__month,
       CAST({tpv} AS DOUBLE) AS tpv_usd, {r(fee, tpv)} AS take_rate
FROM fct_transfers GROUP BY ALL"""),
        "metric_corridor_revenue": model_sql(f"""SELECT {country} AS corridor__country_name,
       CAST({tpv} AS DOUBLE) AS tpv_usd, CAST({fee} - {promo} AS DOUBLE) AS net_revenue_usd,
       {r(fee, tpv)} AS take_rate
FROM fct_transfers GROUP BY ALL"""),
        "metric_promotion_by_subregion": model_sql(f"""SELECT {lookups.sql_subregion('country_code')} AS corridor__subregion,
       {r(promo, fee)} AS promotion_intensity, {r(f'({fee} - {promo})', tpv)} AS net_take_rate
FROM fct_transfers GROUP BY ALL"""),
        "metric_delivery_time_by_country": model_sql(f"""SELECT {country} AS corridor__country_name,
       {r(f'sum(CASE WHEN {ok} AND is_payout_completed THEN minutes_to_complete ELSE 0 END)',
          f'count(*) FILTER (WHERE {ok} AND is_payout_completed AND minutes_to_complete IS NOT NULL)')}
           AS avg_minutes_payment_to_payout
FROM fct_transfers GROUP BY ALL"""),
        "metric_conversion_by_method": model_sql(f"""SELECT payment_method AS payment_method__method,
       {r(ok_count, 'count(*)')} AS success_rate,
       {r('count(*) FILTER (WHERE is_refunded)', f'({ok_count} + count(*) FILTER (WHERE is_refunded))')}
           AS refund_rate
FROM fct_payments GROUP BY ALL"""),
        "metric_failures_by_category": model_sql("""SELECT failure_category AS payment_status__failure_category,
       CAST(count(*) FILTER (WHERE is_failed) AS BIGINT) AS failed_payments
FROM fct_payments GROUP BY ALL"""),
        "metric_failed_amount_by_method": model_sql(f"""SELECT payment_method AS payment_method__method,
       CAST(sum(amount_usd) - sum(CASE WHEN is_successful THEN amount_usd ELSE 0 END) AS DOUBLE)
           AS failed_amount_usd,
       {r(failed_recoverable, 'count(*) FILTER (WHERE is_failed)')} AS recoverable_failure_share
FROM fct_payments GROUP BY ALL"""),
        "metric_risk_by_method": model_sql(f"""SELECT payment_method AS payment_method__method,
       {r('count(*) FILTER (WHERE has_dispute_chargeback)', ok_count)} AS dispute_rate,
       {r(fraud, 'count(*)')} AS fraud_failure_rate
FROM fct_payments GROUP BY ALL"""),
        "metric_dispute_rate_by_cohort": model_sql(f"""SELECT u.cohort_month AS user__cohort_month__month,
       {r('count(*) FILTER (WHERE p.has_dispute_chargeback)', 'count(*) FILTER (WHERE p.is_successful)')}
           AS dispute_rate
FROM fct_payments p LEFT JOIN dim_user u ON p.user_id = u.user_id GROUP BY ALL"""),
        "metric_repeat_rate_by_cohort": model_sql(f"""SELECT cohort_month AS user__cohort_month__month,
       {r('count(DISTINCT CASE WHEN is_repeat_user THEN user_id END)',
          'count(DISTINCT CASE WHEN has_successful_payment THEN user_id END)')} AS repeat_rate
FROM dim_user GROUP BY ALL"""),
        "metric_provider_performance": model_sql(f"""SELECT provider AS payout_provider__provider,
       {r("count(*) FILTER (WHERE is_completed)", 'count(*)')} AS completion_rate,
       {r("count(*) FILTER (WHERE disbursement_status_group = 'FAILED')", 'count(*)')} AS payout_failure_rate,
       CAST(quantile_disc(CASE WHEN is_completed THEN minutes_since_creation END, 0.5) AS BIGINT)
           AS median_minutes_to_complete
FROM fct_disbursements GROUP BY ALL"""),
        "metric_payer_failures": model_sql(f"""SELECT payer_name AS payout_provider__payer_name,
       {r("count(*) FILTER (WHERE disbursement_status_group = 'FAILED')", 'count(*)')} AS payout_failure_rate,
       CAST(count(*) AS BIGINT) AS payout_attempts
FROM fct_disbursements GROUP BY ALL"""),
        "metric_senders_by_month": model_sql(f"""SELECT coalesce(a.m, n.m) AS metric_time__month,
       n.new_senders, a.active_senders,
       CAST(coalesce(a.active_senders, 0) - coalesce(n.new_senders, 0) AS BIGINT) AS returning_senders
FROM (SELECT {t_month} AS m,
             CAST(count(DISTINCT CASE WHEN {ok} THEN user_id END) AS BIGINT) AS active_senders
      FROM fct_transfers GROUP BY ALL) a
FULL JOIN (SELECT CAST(date_trunc('month', first_successful_payment_date) AS DATE) AS m,
                  CAST(count(DISTINCT CASE WHEN has_successful_payment THEN user_id END) AS BIGINT)
                      AS new_senders
           FROM dim_user GROUP BY ALL) n ON a.m IS NOT DISTINCT FROM n.m"""),
    }
    return out


METRIC_QUERY_SQL = _metric_sql()
