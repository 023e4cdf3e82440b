"""Small helpers that the corpus operators share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from remitflow.sources.sinks import scratch_path, stored, write_table

__all__ = ["WORD_BREAK", "Scratch", "hash_words", "read_table", "scratch_path", "stored", "texts"]

#: One word: a run of anything but ASCII white space (space and \\t to \\r).
WORD_BREAK = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table of the folder, by any path that Spark can read."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def texts(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The texts of an Arrow batch; null counts as empty."""
    return [x or "" for x in batch.column(column).to_pylist()]


def hash_words(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    from xxhash import xxh64_intdigest

    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


class Scratch:
    """Intermediate tables of one job on shared storage, emptied once no later step reads them."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: dict[str, str] = {}

    def keep(self, table: DataFrame, name: str) -> DataFrame:
        """Write a table and read it back; one kept under this name before is emptied."""
        path = write_table(table, scratch_path(self.spark, name))
        self.empty(name)
        self.paths[name] = path
        return self.spark.read.schema(table.schema).parquet(path)

    def empty(self, *names: str) -> None:
        """Free the space of tables kept here; other names are ignored."""
        for name in names:
            if path := self.paths.pop(name, None):
                write_table(self.spark.range(0), path)
