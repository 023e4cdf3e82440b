"""Find passages that repeat the same few words over and over, and cut them short.

A run is a stretch of words that keeps a period: words that far apart are
equal. Each text gets an enhanced suffix array (order, inverse order and common
prefix lengths). Within an interval of suffixes that share exactly d words, two
suffixes that lie d words apart mark a square that ends with its run; only the
suffixes of the smaller children have to be looked up. Rotating the square to
the left gives the whole run, and squares of one run are merged.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.common import texts
from remitflow.llm.suffixes import sorted_suffixes

#: Words that are compared at once, to bound a task's memory.
WORDS_AT_ONCE = 1_000_000

FOUND = "start bigint, length bigint, period bigint"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def common_prefixes(words: list[int], order: list[int], place: list[int]) -> list[int]:
    """How many words each suffix shares with the one before it in sorted order."""
    size, shared = len(words), [0] * len(words)
    same = 0
    for start, at in enumerate(place):
        if not at:
            same = 0
            continue
        other = order[at - 1]
        limit = size - max(start, other)
        while same < limit and words[start + same] == words[other + same]:
            same += 1
        shared[at] = same
        same -= same > 0
    return shared


def ending_squares(words: list[int], order: list[int], shared: list[int], place: list[int],
                   shortest: int) -> set[tuple[int, int]]:
    """Squares as (half, start) that cannot move one word to the right, with halves of at least ``shortest``."""
    size, found = len(words), set()
    open_: list[tuple[int, int, list[int]]] = [(0, 0, [])]
    for at in range(1, size + 1):
        depth = shared[at] if at < size and shared[at] >= shortest else 0
        left = at - 1
        while open_[-1][0] > depth:
            half, left, cuts = open_.pop()
            edges = [left, *cuts, at]
            largest = max(range(len(edges) - 1), key=lambda k: edges[k + 1] - edges[k])
            for child in range(len(edges) - 1):
                if child == largest:
                    continue
                for start in order[edges[child]:edges[child + 1]]:
                    for first in (start, start - half):
                        partner = start + half if first == start else first
                        end = first + 2 * half
                        if (0 <= partner < size and left <= place[partner] < at
                                and (end == size or words[end] != words[end - half])):
                            found.add((half, first))
        if depth:
            if open_[-1][0] < depth:
                open_.append((depth, left, []))
            open_[-1][2].append(at)
    return found


def rotated_left(words: np.ndarray, start: int, period: int) -> int:
    """The first word from which on the period holds up to ``start``."""
    step = 32
    while start:
        low = max(0, start - step)
        differs = np.flatnonzero(words[low:start] != words[low + period:start + period])
        if len(differs):
            return low + int(differs[-1]) + 1
        start, step = low, step * 4
    return 0


def find_runs(words: np.ndarray, least_words: int = 6, least_times: int = 4) -> list[tuple[int, int, int]]:
    """All runs of a text, given as word numbers: (start, length, period), by start and period.

    A run has the smallest period it keeps, cannot be extended on either side,
    and has at least ``least_words`` words and ``least_times`` periods.
    """
    # Every such run also shows as a square with a half of this many words or more.
    shortest = min(q * max(1, least_words // (2 * q), least_times // 2) for q in range(1, least_words + 1))
    if len(words) < least_words:
        return []
    order = sorted_suffixes(words)[0]
    place = np.empty(len(words), np.int64)
    place[order] = np.arange(len(words))
    plain, order, place = words.tolist(), order.tolist(), place.tolist()
    squares = ending_squares(plain, order, common_prefixes(plain, order, place), place, shortest)
    ending_at: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for half, start in sorted(squares):
        end = start + 2 * half
        if any(half % period == 0 and first <= start for period, first in ending_at[end]):
            continue  # a multiple of a period already found
        period = next((q for q in range(1, min(shortest, half))
                       if half % q == 0 and (words[start:end - q] == words[start + q:end]).all()), half)
        ending_at[end].append((period, rotated_left(words, start, period)))
    return sorted((first, end - first, period) for end, runs in ending_at.items() for period, first in runs
                  if end - first >= max(least_words, least_times * period))


def _windows_repeat(words: np.ndarray, text: np.ndarray, width: int, number: int) -> np.ndarray:
    """Which texts hold some ``width`` successive words twice; a few others may be named too."""
    if len(words) < width:
        return np.zeros(number, bool)
    mixed = np.zeros(len(words) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ words[k:len(words) - width + 1 + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    inside = text[:len(mixed)] == text[width - 1:]
    mixed, text = (mixed + text[:len(mixed)].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))[inside], \
        text[:len(mixed)][inside]
    order = np.argsort(mixed)
    twice = np.flatnonzero(mixed[order][1:] == mixed[order][:-1])
    return np.bincount(text[order[twice]], minlength=number) > 0


def collapse_repeats(documents: DataFrame, least_words: int = 6, least_times: int = 4) -> DataFrame:
    """Find the runs of every text and drop all but the first period of each.

    Words are divided by ASCII white space. Returns doc_id, ``n_words``,
    ``runs`` (start, length and period in words, by start and period) and
    ``collapsed``, the remaining words joined by single spaces. A word goes if
    any run contains it after that run's first period. Each row is treated by
    itself, repeated and null ids included; a null or empty text has no words,
    no runs and an empty result. Other columns are not read.
    """
    # Two copies of a run, one period apart, share at least so many words.
    width = min(max(least_words, least_times * q) - q for q in range(1, least_words + 1))

    def collapse(group: list[tuple[int | None, list[bytes]]]) -> pa.RecordBatch:
        numbers: dict[bytes, int] = {}
        lengths = np.array([len(words) for _, words in group])
        flat = np.fromiter((numbers.setdefault(w, len(numbers)) for _, words in group for w in words),
                           np.int64, int(lengths.sum()))
        ends = np.cumsum(lengths)
        repeating = _windows_repeat(flat, np.repeat(np.arange(len(group)), lengths), width, len(group))
        out = []
        for k, (doc, words) in enumerate(group):
            runs = find_runs(flat[ends[k] - lengths[k]:ends[k]], least_words, least_times) if repeating[k] else []
            if runs:
                kept = np.ones(len(words), bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                words = [words[i] for i in np.flatnonzero(kept).tolist()]
            out.append((doc, int(lengths[k]), [dict(zip(("start", "length", "period"), x)) for x in runs],
                        b" ".join(words).decode()))
        columns = list(zip(*out))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                           pa.array(columns[2], pa.list_(RUN)), pa.array(columns[3], pa.string())],
                                          ["doc_id", "n_words", "runs", "collapsed"])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, size = [], 0
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts(batch)):
                words = text.encode().split()
                group.append((doc, words))
                size += len(words)
                if size >= WORDS_AT_ONCE:
                    yield collapse(group)
                    group, size = [], 0
            if group:
                yield collapse(group)

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(
        work, f"doc_id bigint, n_words bigint, runs array<struct<{FOUND.replace(' bigint', ': bigint')}>>, "
              "collapsed string")


def summarize_runs(collapsed: DataFrame) -> DataFrame:
    """One row of figures per text of :func:`collapse_repeats`.

    ``start``, ``length``, ``period`` and ``exponent_milli`` describe the run
    with the most periods (then the earliest, then the shortest period) and are
    null where there is none. ``runs_sha256`` covers the lines
    ``start,length,period`` of all runs, ``collapsed_sha256`` the remaining words.
    """
    def before(x: F.Column, y: F.Column) -> F.Column:
        more = y["length"] * x["period"] - x["length"] * y["period"]  # exact, unlike quotients
        order = F.when(more != 0, more).when(x["start"] != y["start"], x["start"] - y["start"])
        return F.signum(order.otherwise(x["period"] - y["period"])).cast("int")

    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    return (collapsed.withColumn("best", F.get(F.array_sort("runs", before), 0)).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
