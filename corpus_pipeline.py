"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder), works on all that the one before it
kept, and returns a DataFrame, which :func:`run` stores as Parquet before the
next stage reads it. All stages but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import mixing, packing, quality_rules, shingle_join, toxicity
from remitflow.llm.common import read_table, stored
from remitflow.llm.jobs import vocabulary


def _packed(docs: DataFrame, *needed: str) -> DataFrame:
    """The columns that a stage reads, and each whole row, safe from columns that the stage adds."""
    return docs.select(*needed, F.struct(*docs.columns).alias("document"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules.judge_quality(_packed(docs, "text")).where("kept").select("document.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    model = toxicity.learn(docs, read_table(spark, folder, "labels"))
    return toxicity.without_toxic(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id."""
    return shingle_join.without_copies(_packed(docs, "doc_id", "text")).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and draw documents so that the sources meet their target weights."""
    mixed = mixing.mix_sources(_packed(docs, "doc_id", "text", "source"), quality=mixing.text_quality())
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all texts into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.json"))


STAGES = [("quality rules", keep_good), ("toxicity", drop_toxic), ("near copies", drop_near_copies),
          ("source mixture", mix), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
