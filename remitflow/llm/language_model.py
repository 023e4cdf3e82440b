"""Score texts with a language model learned from the corpus itself.

The bit predictors of :mod:`remitflow.llm.text_mixing` read whole texts, from all
training texts at once: parts of the corpus are learned side by side and their
tables added. A text's score is what the model gives all its bytes, white space
and capitals included, so the order of words counts.

For comparison each text also gets the score of its words by their shares alone.
The vocabulary grows with the corpus and stays a distributed table, with a 64-bit
hash for each word. Only the most frequent words, a fixed number, travel to the
tasks that read texts; the other words of each text are joined to the table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from remitflow.llm import text_mixing as mixing
from remitflow.llm.common import hash_words, stored, texts

#: Words whose counts every task holds.
FREQUENT_WORDS = 250_000
#: Bytes of text that one task learns from.
LEARNED_AT_ONCE = 24_000_000
#: Words that a task holds before it counts them and passes the counts on.
COUNTED_AT_ONCE = 4_000_000
#: Bytes of text whose words are hashed at once, and those up to the next white space.
HASHED_AT_ONCE = 1 << 16
#: What each byte adds to the hash of a word, with A to Z in lower case; white space adds nothing.
LETTERS = np.where(mixing.SPACE, 0, hash_words([bytes([x]).lower() for x in range(256)])).astype(np.uint64)
LETTERS[mixing.END[0]] = hash_words([mixing.END])[0]  # the end of a text counts as a word
PLACE = 0x9E3779B97F4A7C15
WHITE = re.compile(rb"[\x20\x09-\x0D]")
CHUNK = 1 << 17
#: One piece of a part's tables, with the bytes of each of its numbers.
TABLE_PARTS = "part bigint, chunk int, width int, data binary"
#: Tables added up by one task; more are added in further rounds.
ADDED_AT_ONCE = 64


def score_texts(documents: DataFrame, training: Column) -> DataFrame:
    """Learn from the ``training`` rows and score ``text`` of all rows.

    Returns ``doc_id``, ``training``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (smoothed word shares alone),
    ``score``, both as log10 probabilities, ``n_bytes`` and ``bits_per_byte``,
    which is ``score`` in bits by the bytes of the text, null for a text without
    any. Tokens are words, with A to Z in lower case, and one end; a null text
    has only the end. Repeated rows are returned as often as they occur. Without
    training rows every word is new and every bit as likely as not.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), "text",
                            F.coalesce(training, F.lit(False)).alias("training"))
    learned = rows.where("training").select("text")
    words = stored(_vocabulary(learned), "words")
    sizes = words.agg(F.sum("n").alias("n"), F.count("*").alias("distinct")).first()
    n = sizes.n or 0
    frequent = words.orderBy(F.desc("n"), "hash").limit(FREQUENT_WORDS).toArrow()
    return _text_scores(rows, words, frequent, _model(learned), n, n + 0.1 * (sizes.distinct + 1))


def word_hashes(found_texts: list[str]) -> Iterator[np.ndarray]:
    """The hashes of all words in order, a stretch at a time; :data:`END_OF_TEXT` follows each text."""
    closing = b" " + mixing.END + b" "
    joined = b"".join(x for text in found_texts for x in (text.encode(), closing))
    start = 0
    while start < len(joined):
        cut = WHITE.search(joined, start + HASHED_AT_ONCE)
        end = cut.start() if cut else len(joined)
        raw = np.frombuffer(joined, np.uint8, end - start, start)
        start = end
        letters = LETTERS.take(raw)
        white = letters == 0
        words = np.flatnonzero(np.append(True, white[:-1]) > white)
        if len(words):
            # Each letter counts by its place in the text; the place of the word is then taken out again.
            up, down = (np.multiply.accumulate(np.full(len(raw), x, np.uint64)) for x in (PLACE, pow(PLACE, -1, 1 << 64)))
            sums = np.add.reduceat(letters * up, words) * down[words]
            yield ((sums ^ (sums >> np.uint64(32))) * np.uint64(PLACE)).view(np.int64)


END_OF_TEXT = next(word_hashes([""]))[0]


def _vocabulary(learned: DataFrame) -> DataFrame:
    """The ``hash`` of every word of the texts and its count ``n``."""
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate([np.empty(0, np.int64), *held]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["hash", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for found in word_hashes(texts(batch)):
                held.append(found)
                size += len(found)
                if size > COUNTED_AT_ONCE:
                    yield counted(held)
                    held, size = [], 0
        yield counted(held)

    return learned.mapInArrow(count, "hash bigint, n bigint").groupBy("hash").agg(F.sum("n").alias("n"))


def _pair_counts(learned: DataFrame, of_pair: np.ndarray) -> np.ndarray:
    """How often each byte is written in each code, over all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum((mixing.pair_counts(texts(batch), of_pair) for batch in batches), np.zeros(1, np.int64))
        met = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(found[met])], ["pair", "n"])

    counts = np.zeros((int(of_pair.max()) + 1) * 256, np.int64)
    for pair, n in learned.mapInArrow(count, "pair bigint, n bigint").groupBy("pair").agg(F.sum("n")).collect():
        counts[pair] = n
    return counts


def _model(learned: DataFrame) -> mixing.Reader:
    """Learn from all texts, in parts whose tables are added up.

    The number of parts grows with the corpus. Weights are averaged over all of
    them, by their numbers of texts.
    """
    of_pair = mixing.frequent_pairs(_pair_counts(learned, mixing.ONE_BEFORE))
    counts = _pair_counts(learned, of_pair)
    code = mixing.byte_code(counts, of_pair)

    def part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, curve, n = mixing.new_model(code), mixing.new_curve(), 0
        for batch in batches:
            mixing.learn(model, texts(batch), curve)
            n += batch.num_rows
        if n:
            flat = model.counts.ravel()
            rest = np.concatenate([(model.weights * n).ravel(), model.hits.ravel(), [n]])
            yield _chunks(TaskContext.get().partitionId(),
                          {-1: rest} | {i: flat[i:i + CHUNK] for i in range(0, len(flat), CHUNK)})

    n_parts = max(1, round(int(counts.sum()) / LEARNED_AT_ONCE))
    parts = learned.coalesce(n_parts).mapInArrow(part, TABLE_PARTS)
    model = mixing.new_model(code)
    # The tables have a fixed size, however large the corpus is.
    for i, data in _added(parts, n_parts).select("chunk", "data").toLocalIterator():
        if i >= 0:
            model.counts.ravel()[i:i + CHUNK] = np.frombuffer(data)
        else:
            values = np.frombuffer(data)
            w = model.weights.size
            model.weights[:] = (values[:w] / values[-1]).reshape(model.weights.shape)
            model.hits[:] = values[w:-1].reshape(model.hits.shape)
    return mixing.reader(model)


def _chunks(part: int, chunks: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([part] * len(chunks), pa.int64()), pa.array(list(chunks), pa.int32()),
         pa.array([x.itemsize for x in chunks.values()], pa.int32()),
         pa.array([x.tobytes() for x in chunks.values()], pa.binary())], ["part", "chunk", "width", "data"])


def _added(parts: DataFrame, n_parts: int) -> DataFrame:
    """The sum of each chunk over all parts, in 64-bit numbers, a bounded number of parts at a time."""
    def add(group: pa.Table) -> pa.Table:
        part, chunk = group.column("part")[0].as_py(), group.column("chunk")[0].as_py()
        total = 0.0
        for width, data in zip(group.column("width").to_pylist(), group.column("data")):
            total = total + np.frombuffer(data.as_buffer(), f"f{width}").astype(np.float64)
        return pa.Table.from_batches([_chunks(part // ADDED_AT_ONCE, {chunk: total})])

    while True:
        parts = parts.groupBy("chunk", F.floor(F.col("part") / ADDED_AT_ONCE)).applyInArrow(add, TABLE_PARTS)
        n_parts = -(-n_parts // ADDED_AT_ONCE)
        if n_parts == 1:
            return parts


def _text_scores(rows: DataFrame, words: DataFrame, frequent: pa.Table, model: mixing.Reader,
                 n: int, room: float) -> DataFrame:
    """Read each text with the model, and add up the shares of its words."""
    order = np.argsort(frequent.column("hash"))
    names = np.append(np.take(frequent.column("hash"), order), np.iinfo(np.int64).max)
    shares = np.append(np.log10((np.take(frequent.column("n"), order) + 0.1) / room), 0)
    schema = pa.schema([(x, pa.int64()) for x in ("key", "hash", "times", "doc_id", "n_tokens")]
                       + [("training", pa.bool_())] + [(x, pa.float64()) for x in ("known", "base", "bits", "bytes")])

    def record(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
        size = len(columns["key"])
        return pa.RecordBatch.from_arrays([
            pa.array(columns[x.name], x.type) if x.name in columns else pa.nulls(size, x.type) for x in schema],
            schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found_texts, key = texts(batch), batch.column("key").to_numpy()
            sums, text = np.zeros((3, len(key))), 0
            owners, rare = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for found in word_hashes(found_texts):
                ends = found == END_OF_TEXT
                of = np.cumsum(ends) - ends
                by_hash = np.argsort(found)  # neighbours are looked up faster
                place = np.empty_like(found)
                place[by_hash] = np.searchsorted(names[:-1], found[by_hash])
                met = names.take(place) == found
                for total, x in zip(sums, (None, met, np.where(met, shares.take(place), 0))):
                    total[text:text + of[-1] + 1] += np.bincount(of, x)
                owners.append(of[~met] + text)
                rare.append(found[~met])
                text += int(ends.sum())
            of, found = np.concatenate(owners), np.concatenate(rare)
            by_word = np.lexsort((found, of))
            of, found = of[by_word], found[by_word]
            new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(found, prepend=0) != 0))
            yield record({"key": key[of[new]], "hash": found[new], "times": np.diff(new, append=len(of))})
            # A row with the sums of a text has no word and is spread by its own key.
            yield record({"key": key, "hash": key, "times": np.zeros(len(key), np.int64),
                          "doc_id": batch.column("doc_id"), "training": batch.column("training"),
                          "n_tokens": sums[0].astype(np.int64), "known": sums[1], "base": sums[2],
                          "bits": mixing.text_bits(model, found_texts),
                          "bytes": np.array([len(x.encode()) for x in found_texts], float)})

    keyed = rows.select("doc_id", "text", "training", F.xxhash64("doc_id", "text", "training").alias("key"))
    parts = keyed.mapInArrow(read, "key bigint, hash bigint, times bigint, doc_id bigint, n_tokens bigint, "
                                   "training boolean, known double, base double, bits double, bytes double")
    joined = parts.join(words, "hash", "left")
    of_word = {"known": F.col("n").isNotNull().cast("double"),
               "base": F.log10((F.coalesce("n", F.lit(0)) + 0.1) / room)}
    copies = F.count("n_tokens")
    summed = joined.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("training", True).alias("training"),
        F.min("n_tokens").alias("n_tokens"), copies.alias("copies"),
        *((F.sum(F.when(F.col("times") > 0, F.col("times") * x).otherwise(F.col(name))) / copies).alias(name)
          for name, x in of_word.items()),
        *((F.sum(x) / copies).alias(x) for x in ("bits", "bytes")))
    return summed.select(
        "doc_id", "training", "n_tokens", F.round("known").cast("bigint").alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"),
        (F.col("bits") * -float(np.log10(2))).alias("score"), F.round("bytes").cast("bigint").alias("n_bytes"),
        F.when(F.col("bytes") > 0, F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).drop("col")
