"""Entry points of the corpus operators.

Every job takes a SparkSession and a folder of Parquet tables (``documents``,
``labels``, ``pages``) and returns a DataFrame over all rows. Vocabulary files lie in
the folder that TOKENIZER_DIR names, unless another is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remitflow.llm import (collocations, language_model, main_text, mixing, packing, quality_rules, shingle_join,
                           token_counts, token_files, toxicity)
from remitflow.llm.common import read_table, scratch_path


def vocabulary(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_token_ids(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write all texts as packed token ids and read sizes and checksums back."""
    path = output or scratch_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path,
                                  vocabulary("word_bpe_49k.json"), end_id=1)
    return token_files.id_checksums(token_files.read_token_files(spark, path)).select(
        "doc_id", "start", "n_tokens", "ids_crc32")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mixture of all sources takes."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"), (5, 2, 1), 3.0, mixing.text_quality())
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's chance of being toxic; a fifth of the ids is never learned from."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = toxicity.score_toxicity(documents, toxicity.learn(documents, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their runs of four words."""
    return shingle_join.link_documents(read_table(spark, folder, "documents"), words=4, percent=85)


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Each text's log10 probability and bits per byte; a tenth of the ids is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    scored = language_model.score_texts(read_table(spark, folder, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score", "n_bytes", "bits_per_byte")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read_table(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"),
                                    end_id=0, length=1024)
    return token_files.id_checksums(pieces).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Traits of each document and whether the quality rules keep it."""
    return quality_rules.judge_quality(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "quality")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(read_table(spark, folder, "pages"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, folder, "documents")).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
