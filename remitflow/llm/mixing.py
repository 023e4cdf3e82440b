"""Mix document sources to target weights by repeating and sampling documents.

Each source gets a share of all words by its weight, but at most a few times
what it has; what it cannot use goes to the others by weight. A source is taken
in complete passes first. The rest of its target is filled with documents drawn
without replacement, better ones more likely: each document gets an exponential
key divided by its quality, and the smallest keys are taken until their sizes
add up to what is left.

The sizes are added up over key ranges first and by document only in the range
where the target is met, so no source, however large, is sorted in one task.
The result is one limit per source, which a join brings to the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from remitflow.llm.common import stored

#: Key ranges per source.
RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>!"


def text_quality() -> Column:
    """From 0.05 to 1, lower the more symbols a text holds; 1 for an empty text."""
    size = F.char_length("text")
    kept = F.char_length(F.translate("text", SYMBOLS, ""))
    return F.greatest(F.lit(0.05), F.coalesce(1 - 4 * (size - kept) / F.nullif(size, F.lit(0)), F.lit(1.0)))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: float = 3.0,
                quality: Column | None = None, seed: int = 7) -> DataFrame:
    """Decide how often each document is taken.

    Sources in the order of their names, null last, take ``weights`` in turn. A
    document's size is its number of words, 0 for a null text. ``quality`` must
    be above 0; null counts as 1. Adds ``size``, ``source_size``, ``target`` (of
    the source) and ``copies`` to the columns of ``documents``; columns of these
    names are replaced. The drawn documents' sizes come within half a document
    of the target. The same rows always give the same result, and rows that
    agree in id and text are drawn together.
    """
    quality = F.coalesce(F.greatest(quality if quality is not None else F.lit(1.0), F.lit(1e-3)), F.lit(1.0))
    draw = (F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = documents.drop("size", "source_size", "target", "copies").withColumns({
        "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"),
        "_key": -F.log(draw) / quality, "_source": F.struct("source")})
    limits = stored(_limits(stored(keyed.select("_source", "size", "_key"), "sizes"), weights, most), "limits")
    # One row per source; Spark sends them to all tasks only if their files are small.
    return (keyed.join(limits, "_source").withColumn(
        "copies", F.col("passes") + F.when(F.col("_key") <= F.col("last_key"), 1).otherwise(0))
        .select(*(F.col(x) for x in keyed.columns if x not in ("_key", "_source")),
                "source_size", "target", "copies"))


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to one row per source (``_source``, ``source_size``).

    Sources are filled like vessels up to one common level per weight, each to
    ``most`` times its size at the most; the targets add up to all sizes.
    """
    turn = (F.row_number().over(W.orderBy(F.col("_source.source").asc_nulls_last())) - 1) % len(weights)
    share = F.array(*(F.lit(float(x)) for x in weights))
    full, rising = most * F.col("source_size"), W.orderBy("full_at", "_source")
    earlier = F.coalesce(F.sum(full).over(rising.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0))
    ranked = (sources.withColumn("weight", F.get(share, turn)).withColumn("full_at", full / F.col("weight"))
              .withColumn("level", (F.sum("source_size").over(W.partitionBy()) - earlier)
                          / F.sum("weight").over(rising.rowsBetween(0, W.unboundedFollowing))))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(W.partitionBy())
    return ranked.select("_source", "source_size", F.least(
        full, F.coalesce(level, F.col("full_at")) * F.col("weight")).alias("target"))


def _limits(sizes: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """By source: complete ``passes``, and the ``last_key`` drawn beyond them."""
    sizes = sizes.withColumn("range", F.floor(RANGES * (1 - F.exp(-F.col("_key")))))
    ranges = sizes.groupBy("_source", "range").agg(F.sum("size").alias("size"), F.max("_key").alias("high"))
    passes = F.coalesce(F.floor(F.col("target") / F.nullif("source_size", F.lit(0))), F.lit(0)).cast("int")
    targets = stored(source_targets(
        ranges.groupBy("_source").agg(F.sum("size").alias("source_size")), weights, most)
        .withColumn("passes", passes)
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "targets")
    rising = W.partitionBy("_source").orderBy("range").rowsBetween(W.unboundedPreceding, 0)
    placed = ranges.withColumn("end", F.sum("size").over(rising)).join(targets.select("_source", "rest"), "_source")
    # The range in which the target is met is the only one that is looked at by document.
    met = (placed.where((F.col("end") > F.col("rest")) & (F.col("end") - F.col("size") < F.col("rest")))
           .select("_source", "range", (F.col("end") - F.col("size")).alias("before"), "rest"))
    below = placed.where(F.col("end") <= F.col("rest")).select("_source", F.col("high").alias("key"))
    drawn = (sizes.join(met, ["_source", "range"]).groupBy("_source", "_key", "before", "rest")
             .agg(F.sum("size").alias("size"))
             .withColumn("middle", F.col("before") - F.col("size") / 2
                         + F.sum("size").over(W.partitionBy("_source").orderBy("_key")))
             .where(F.col("middle") <= F.col("rest")).select("_source", F.col("_key").alias("key")))
    last = below.unionByName(drawn).groupBy("_source").agg(F.max("key").alias("last_key"))
    none = F.lit(-1.0)
    return targets.join(last, "_source", "left").select(
        "_source", "source_size", "target", "passes",
        F.when(F.col("rest") > 0, F.coalesce("last_key", none)).otherwise(none).alias("last_key"))
