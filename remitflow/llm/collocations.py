"""Find word pairs and longer phrases whose words belong together.

Every word of a text starts a suffix that is read to a fixed depth. Equal
suffixes are first added up where the texts lie, then routed by their leading
words, so that all that begin alike meet in one group. There a multikey
three-way quicksort splits them word by word: the part that equals the pivot is
one phrase, its size is the phrase's count, and parts that are too small to
hold a frequent phrase are abandoned unsorted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from remitflow.llm.common import hash_words, stored, texts

#: What ends a piece of text, within which phrases lie, and what else parts words.
BREAKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")

#: Words that one task adds up before it sends them on.
WORDS_AT_ONCE = 1_000_000
#: Bytes of text per group of leading words.
GROUP_BYTES = 32 << 20
#: Parts with fewer suffixes are sorted at once instead of being split further.
SMALL_PART = 4096


class _Suffixes:
    """The words of one language met so far by a task, as numbers; 0 ends a piece."""

    def __init__(self):
        self.numbers: dict[bytes, int] = defaultdict(count(1).__next__)
        self.words: list[int] = []

    def add(self, text: str) -> None:
        number = self.numbers.__getitem__
        for piece in text.encode().lower().translate(BREAKS).split(b"\n"):
            if words := piece.split():
                self.words.extend(map(number, words))
                self.words.append(0)

    def summed(self, depth: int, groups: int) -> Iterator[tuple[int, int, bytes, bytes]]:
        """Distinct words and distinct suffixes of two words or more, with their counts.

        Gives (leading words, group, suffixes, counts). A suffix cut short by
        the end of its piece is filled up with empty words.
        """
        names = np.array([b"", *self.numbers], object)
        marks = hash_words(list(names))
        words = np.array(self.words, np.int64)
        padded = np.append(words, np.zeros(depth, np.int64))
        after = [padded[k:k + len(words)] for k in range(depth)]
        for k in range(2, depth):  # nothing follows the end of a piece
            after[k] = np.where(after[k - 1] == 0, 0, after[k])
        for lead, columns in ((1, after[:1]), (2, after)):
            starts = (words > 0) & (columns[lead - 1] > 0)
            if not starts.any():
                continue
            columns = [x[starts] for x in columns]
            code = columns[0]
            for column in columns[1:]:
                if int(code.max()) >= (1 << 62) // len(names):
                    code = np.unique(code, return_inverse=True)[1]
                code = code * len(names) + column
            _, first, times = np.unique(code, return_index=True, return_counts=True)
            keys = [x[first] for x in columns]
            mixed = marks[keys[0]]
            for key in keys[1:lead]:
                mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + marks[key]
            group = (mixed % np.uint64(groups)).astype(np.int64)
            order = np.argsort(group, kind="stable")
            lines = list(map(b" ".join, zip(*(names[x[order]].tolist() for x in keys))))
            times, group = times[order], group[order]
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(lines)]
            for low, high in zip(edges, edges[1:]):
                yield lead, int(group[low]), b"\n".join(lines[low:high]), times[low:high].tobytes()


def frequent_starts(keys: np.ndarray, times: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """All beginnings of the rows of ``keys`` that occur ``least`` times or more.

    Gives (row that begins so, number of words, count); 0 stands for no word.
    """
    depth = keys.shape[1]
    open_ = [(np.arange(len(keys)), 0)]
    while open_:
        rows, at = open_.pop()
        if times[rows].sum() < least:
            continue  # no phrase in here can be frequent
        if len(rows) < SMALL_PART:
            rows = rows[np.lexsort(keys[rows, at:].T[::-1])]
            new = np.zeros(len(rows), bool)
            new[0] = True
            for k in range(at, depth):
                new[1:] |= keys[rows[1:], k] != keys[rows[:-1], k]
                starts = np.flatnonzero(new)
                sums = np.add.reduceat(times[rows], starts)
                for i in np.flatnonzero((sums >= least) & (keys[rows[starts], k] > 0)).tolist():
                    yield int(rows[starts[i]]), k + 1, int(sums[i])
            continue
        key = keys[rows, at]
        pivot = np.median(key[:: max(1, len(key) // 64)]).astype(np.int64)
        equal = rows[key == pivot]
        open_ += [(rows[key < pivot], at), (rows[key > pivot], at)]
        if pivot and len(equal) and (size := int(times[equal].sum())) >= least:
            yield int(equal[0]), at + 1, size
            if at + 1 < depth:
                open_.append((equal, at + 1))


COUNTED = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("words", pa.int32()), ("times", pa.int64())])


def frequent_phrases(documents: DataFrame, least: int = 10, max_words: int = 3) -> DataFrame:
    """Every phrase of up to ``max_words`` words that a language holds ``least`` times or more.

    Returns lang, phrase, ``words`` and ``times``. Rows without a phrase hold
    parts of the number of all words of a language.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // GROUP_BYTES + 1)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> Iterator[pa.RecordBatch]:
            for lang, suffixes in met.items():
                if rows := list(suffixes.summed(max_words, groups)):
                    lead, group, lines, times = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(rows)), pa.array(lead, pa.int32()), pa.array(group, pa.int64()),
                         pa.array(lines, pa.binary()), pa.array(times, pa.binary())],
                        ["lang", "lead", "route", "suffixes", "counts"])

        met: dict[str, _Suffixes] = defaultdict(_Suffixes)
        waiting = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), texts(batch)):
                met[lang].add(text)
                waiting += len(text)
                if waiting >= 6 * WORDS_AT_ONCE:
                    yield from summed()
                    met.clear()
                    waiting = 0
        yield from summed()

    def split(table: pa.Table) -> pa.Table:
        lead = table.column("lead")[0].as_py()
        width = max_words if lead > 1 else 1
        numbers: dict[bytes, int] = defaultdict(count(1).__next__, {b"": 0})
        flat = b"\n".join(table.column("suffixes").to_pylist()).replace(b"\n", b" ").split(b" ")
        keys = np.fromiter(map(numbers.__getitem__, flat), np.int64, len(flat)).reshape(-1, width)
        times = np.frombuffer(b"".join(table.column("counts").to_pylist()), np.int64)
        lang = table.column("lang")[0].as_py()
        found = [(lang, b" ".join(flat[row * width:row * width + words]).decode(), words, size)
                 for row, words, size in frequent_starts(keys, times, least) if words >= lead]
        if lead == 1:
            found.append((lang, None, 0, int(times.sum())))
        columns = zip(*found) if found else [[]] * 4
        return pa.Table.from_arrays([pa.array(x, f.type) for x, f in zip(columns, COUNTED)], schema=COUNTED)

    named = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    return (named.mapInArrow(add_up, "lang string, lead int, route bigint, suffixes binary, counts binary")
            .groupBy("lang", "lead", "route").applyInArrow(split, "lang string, phrase string, words int, times bigint"))


def _exact(column: str) -> F.Column:
    return F.col(column).cast("decimal(15,0)")


def mine_collocations(documents: DataFrame, least: int = 10, max_words: int = 3, top: int = 2000,
                      covered_percent: int = 50) -> DataFrame:
    """The phrases of each language whose words occur together most, for how often they occur at all.

    Texts are lower-cased (A to Z) and split at punctuation and line ends into
    pieces, and those at spaces and tabs into words. A candidate has two to
    ``max_words`` words and occurs ``a`` >= ``least`` times, overlaps included.
    Cut in two, its parts occur ``l`` and ``r`` times; the cut with the lowest
    ``score`` = floor(1,000,000 a a / (l r)) counts, the earliest among equals.
    A candidate is left out if a longer one contains it and occurs at least
    ``covered_percent`` percent as often. ``n`` is the number of all words of
    the language. Each language gives its first ``top`` phrases by score, a and
    phrase, ranked from 1.

    A null language counts as ``und``, a null text as empty. Repeated rows count
    each time; an empty table gives no row; other columns are not read.
    """
    counted = stored(frequent_phrases(documents, least, max_words), "phrases")
    sizes = counted.where("phrase IS NULL").groupBy("lang").agg(F.sum("times").alias("n"))
    parts = counted.where("phrase IS NOT NULL").select("lang", "phrase", "times")
    phrases = (counted.where("words > 1")
               .select("lang", "phrase", F.col("times").alias("a"), F.split("phrase", " ").alias("w"), "words"))
    cuts = (phrases.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1))
                           .alias("cut"))
            .select("lang", "phrase", "a", "cut",
                    F.array_join(F.slice("w", F.lit(1), F.col("cut")), " ").alias("first"),
                    F.array_join(F.slice("w", F.col("cut") + 1, F.col("words") - F.col("cut")), " ").alias("rest")))
    scored = (cuts.join(parts.select("lang", F.col("phrase").alias("first"), F.col("times").alias("l")),
                        ["lang", "first"])
              .join(parts.select("lang", F.col("phrase").alias("rest"), F.col("times").alias("r")), ["lang", "rest"])
              .withColumns({"_a": _exact("a"), "_l": _exact("l"), "_r": _exact("r")})
              .withColumn("score", F.expr("_a * _a * 1000000BD div (_l * _r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    # Every shorter phrase inside a longer one, with the count of the most frequent of these.
    inside = (phrases.where("words > 2")
              .select("lang", "a", "w", "words", F.explode(F.sequence(F.lit(2), F.col("words") - 1)).alias("size"))
              .select("lang", "a", "w", "size",
                      F.explode(F.sequence(F.lit(1), F.col("words") - F.col("size") + 1)).alias("at"))
              .groupBy("lang", F.array_join(F.slice("w", F.col("at"), F.col("size")), " ").alias("phrase"))
              .agg(F.max("a").alias("around")))
    kept = (scored.join(inside, ["lang", "phrase"], "left")
            .where(F.col("around").isNull() | (100 * F.col("around") < covered_percent * F.col("a"))))
    first = W.partitionBy("lang").orderBy(F.desc("best.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a",
                                             "best.l", "best.r", "n", "best.score")
