"""Fingerprints under which texts are alike if they compress alike.

A text is parsed into phrases as a dictionary compressor does: each phrase is
the shortest text that is not in the dictionary yet, and is added to it. Texts
that share long passages build the same phrases there. The fingerprint keeps,
for each of a fixed number of bins, a byte of the smallest phrase hash in it;
the share of equal bytes estimates how much of two dictionaries is common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm.common import hash_words, texts

BINS = 128
EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def phrases(text: str) -> list[str]:
    """The distinct phrases of a text, in any order; a last one that is already known adds nothing."""
    seen: set[str] = set()
    add, phrase = seen.add, ""
    for char in text:
        phrase += char
        if phrase not in seen:
            add(phrase)
            phrase = ""
    return list(seen)


def fingerprint(text: str) -> str:
    """Two hexadecimal digits for each bin; equal texts have equal fingerprints."""
    hashes = np.sort(hash_words(phrases(text)))
    if not len(hashes):
        return "00" * BINS
    bins, first = np.unique(hashes >> np.uint64(57), return_index=True)
    values = np.full(BINS, EMPTY)
    values[bins.astype(np.int64)] = hashes[first]
    # A bin without a phrase takes the value of the next one that has any.
    following = bins[np.searchsorted(bins, np.arange(BINS, dtype=np.uint64)) % len(bins)]
    return values[following.astype(np.int64)].astype("<u8").view(np.uint8)[::8].tobytes().hex()


def add_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Fingerprint text columns: ``columns`` maps each to its fingerprint's name.

    The texts are dropped, the other columns stay. A null text is empty; all
    empty texts share one fingerprint. Any number of rows may be equal.
    """
    kept = [x for x in rows.columns if x not in {*columns, *columns.values()}]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(x) for x in kept]
                + [pa.array(list(map(fingerprint, texts(batch, x))), pa.string()) for x in columns],
                kept + list(columns.values()))

    schema = rows.select(*kept, *(F.lit("").alias(x) for x in columns.values())).schema
    return rows.select(*kept, *columns).mapInArrow(add, schema)


def likeness(a: str, b: str) -> Column:
    """From 0 to 1: the estimated common share of two fingerprints' phrases.

    Null if either fingerprint is null.
    """
    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: str | None, y: str | None) -> float | None:
            if x is None or y is None:
                return None
            same = np.mean(np.frombuffer(bytes.fromhex(x), np.uint8) == np.frombuffer(bytes.fromhex(y), np.uint8))
            return max(0.0, (same - 1 / 256) / (1 - 1 / 256))  # bytes also agree by chance

        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype="float64")

    return compare(F.col(a), F.col(b))
