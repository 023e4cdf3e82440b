"""What currency exchange earns: delivered amounts at the market's rate against what senders funded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from remitflow.functions import ratio
from remitflow.functions.arith import EXACT
from remitflow.plans.facts import model_sql


def daily_market_rates(quotes: DataFrame) -> DataFrame:
    """Each currency's mean quote per UTC day; missing, zero and negative quotes are ignored."""
    return (quotes.where("rate > 0 AND currency IS NOT NULL AND quoted_at IS NOT NULL")
            .groupBy(F.upper("currency").alias("currency_code"), F.to_date("quoted_at").alias("day"))
            .agg((F.sum("rate").cast("double") / F.count("rate")).alias("market_rate")))


def rates_as_of(wanted: DataFrame, daily: DataFrame) -> DataFrame:
    """``wanted`` (currency_code, day) rows with the rate of that day or the nearest earlier quoted one.

    Wanted and quoted days are merged into one series per currency, in which the
    last known rate is carried on. The series has at most a few rows per day, so
    no range of days is ever joined to another.
    """
    series = daily.withColumn("asked", F.lit(False)).unionByName(
        wanted.select("currency_code", "day").distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("currency_code").orderBy("day", "asked")
    known = series.withColumn("market_rate", F.last("market_rate", ignorenulls=True).over(so_far))
    return known.where("asked").select("currency_code", "day", "market_rate")


def fx_margin_by_corridor(transfers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Margin per corridor: principal and promotion less the market value of what was delivered.

    Successful transfers are summed by corridor and day of their last receipt
    before rates come in, since all of one day share a rate. A transfer counts
    as priced if its currency has a rate by then and no amount is missing.
    """
    funded = F.col("amount_charged_usd") + F.col("promotion_amount_usd")
    complete = funded.isNotNull() & F.col("destination_amount_local").isNotNull()
    days = (transfers.where("payment_status = 'SUCCESSFUL'")
            .groupBy(F.col("destination_country_code").alias("country_code"),
                     F.col("destination_currency").alias("currency_code"),
                     F.to_date("receipt_created_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("transfers"), F.count_if(complete).alias("complete"),
                 F.sum(F.when(complete, funded)).alias("funded"),
                 F.sum(F.when(complete, F.col("destination_amount_local"))).alias("delivered")))
    rates = rates_as_of(days.where("day IS NOT NULL AND currency_code IS NOT NULL"), daily_market_rates(quotes))
    rate = F.when(F.col("currency_code") == "USD", F.lit(1.0)).otherwise(F.col("market_rate"))
    priced = days.join(rates, ["currency_code", "day"], "left").withColumn("rate", rate)
    has_rate = F.col("rate").isNotNull() & (F.col("complete") > 0)
    sums = priced.groupBy("country_code", "currency_code").agg(
        F.sum("transfers").alias("transfers"),
        F.sum(F.when(has_rate, F.col("complete")).otherwise(0)).alias("priced_transfers"),
        F.coalesce(F.sum(F.when(has_rate, F.col("funded").cast(EXACT))), F.lit(0).cast(EXACT)).alias("funded"),
        F.coalesce(F.sum(F.when(has_rate, F.col("delivered").cast("double") / F.col("rate"))), F.lit(0.0))
        .alias("worth"))
    margin = F.col("funded").cast("double") - F.col("worth")
    return sums.select("country_code", "currency_code", "transfers", "priced_transfers",
                       F.col("funded").cast("double").alias("funded_usd"), F.round(margin, 2).alias("fx_margin_usd"),
                       F.round(ratio(margin, "funded"), 6).alias("fx_margin_rate"))


#: Reference query (DuckDB): every transfer looks up its own rate.
FX_MARGIN_BY_CORRIDOR_SQL = model_sql("""SELECT country_code, currency_code, CAST(count(*) AS BIGINT) AS transfers,
       CAST(count(rate) AS BIGINT) AS priced_transfers,
       CAST(coalesce(sum(funded) FILTER (WHERE rate IS NOT NULL), 0) AS DOUBLE) AS funded_usd,
       round(coalesce(sum(CAST(funded AS DOUBLE) - CAST(delivered AS DOUBLE) / rate), 0), 2) AS fx_margin_usd,
       round(sum(CAST(funded AS DOUBLE) - CAST(delivered AS DOUBLE) / rate)
             / nullif(CAST(sum(funded) FILTER (WHERE rate IS NOT NULL) AS DOUBLE), 0), 6) AS fx_margin_rate
FROM (SELECT t.destination_country_code AS country_code, t.destination_currency AS currency_code,
             t.amount_charged_usd + t.promotion_amount_usd AS funded, t.destination_amount_local AS delivered,
             CASE WHEN t.amount_charged_usd + t.promotion_amount_usd + t.destination_amount_local IS NULL THEN NULL
                  WHEN t.destination_currency = 'USD' THEN 1.0
                  ELSE (SELECT arg_max(d.rate, d.day) FROM daily_rates d WHERE d.currency = t.destination_currency
                        AND d.day <= CAST(timezone('UTC', t.receipt_created_at) AS DATE)) END AS rate
      FROM transfers t WHERE t.payment_status = 'SUCCESSFUL')
GROUP BY ALL""", """daily_rates AS (
    SELECT upper(currency) AS currency, CAST(timezone('UTC', quoted_at) AS DATE) AS day,
           CAST(sum(rate) AS DOUBLE) / count(*) AS rate
    FROM market_rates WHERE rate > 0 GROUP BY ALL)""")
