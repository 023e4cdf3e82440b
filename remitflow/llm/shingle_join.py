"""Link documents that share most of their word shingles, and group the links.

Two sets that overlap enough must have some of their first shingles in common,
if all sets are sorted alike: the prefix of each set is enough to find
candidates. Shingles that many documents share come last in that order.

Prefixes adapt to what they cost. Where a shingle still brings many documents
together, one common shingle is not enough to compare them: the prefix is made
longer by one, and a second common shingle is asked for, then a third. The more
a document's prefix would cost, the more it must share before it is compared.

Groups of near copies would still bring every pair of their members together.
So each document is first compared with one hub under every shingle; what that
links is one component, and afterwards only documents of different components
are compared. A few members of a large group may differ too much from the hub;
before each of them meets the whole group, they are compared with other hubs.
Equal sets are one class from the start.
No link between different components is lost on the way.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from remitflow.llm.common import Scratch, hash_words, texts
from remitflow.operators.graph import connected_components

#: Shingles that come last in the order: those that most documents share. They
#: only save candidates; any number gives the same links.
COMMON_SHINGLES = 1 << 16
#: Components that may meet under one key before a further common shingle is asked for.
CROWD = 64
#: Times that a crowd is compared with a further hub; any number gives the same links.
MORE_HUBS = 2
#: Common shingles asked for at most.
MOST_SHARED = 3
#: Shingles before each one that tell whether two documents have met already; any number gives the same links.
LOOK_BACK = 4
#: Bits of the sketch that rules out pairs with too many different shingles.
SKETCH_WORDS = 8
#: Size of the bit map that tells which texts are compared.
FILTER_BITS = 1 << 24
LAST = np.uint64(1 << 63)


def shingles(text: str, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words; A to Z in lower case.

    A text with fewer words is one shingle; without words it has none.
    """
    hashes = hash_words(text.encode().lower().split())
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = (runs ^ (runs >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        runs = runs + hashes[i:len(hashes) - width + 1 + i]
    runs = (runs ^ (runs >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique((runs ^ (runs >> np.uint64(32))) & ~LAST)


def _common(documents: DataFrame, words: int) -> np.ndarray:
    """The shingles found in most documents, as counted batch by batch."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(x, words) for x in texts(batch)]
            found, times = np.unique(np.concatenate(sets), return_counts=True) if sets else ([], [])
            often = np.asarray(times) >= max(4, len(sets) // 1000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.asarray(found, np.uint64)[often].view(np.int64)),
                 pa.array(np.asarray(times, np.int64)[often])], ["shingle", "n"])

    most = (documents.select("text").mapInArrow(count, "shingle bigint, n bigint")
            .groupBy("shingle").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "shingle")
            .limit(COMMON_SHINGLES).toArrow())
    return np.sort(most.column("shingle").to_numpy().view(np.uint64))


def _in_order(found: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Mark common shingles by their highest bit, which puts them last."""
    if len(common) and len(found):
        place = np.minimum(np.searchsorted(common, found), len(common) - 1)
        found = np.sort(np.where(common[place] == found, found | LAST, found))
    return found


def _sketch(found: np.ndarray, bits: int = 64 * SKETCH_WORDS) -> np.ndarray:
    """A parity bit for each of ``bits`` hash classes; different bits prove different shingles."""
    odd = np.bincount((found & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _fine_sketch(found: np.ndarray) -> bytes:
    """A sketch that grows with the set, since 512 bits say little about a long text."""
    return _sketch(found, max(64 * SKETCH_WORDS, 1 << len(found).bit_length())).tobytes()


def _proven_different(a: bytes, b: bytes) -> int:
    """How many different shingles two fine sketches prove; the longer one is folded to the shorter."""
    short, long = sorted((a, b), key=len)
    folded = np.bitwise_xor.reduce(np.frombuffer(long, np.uint64).reshape(-1, len(short) // 8))
    return int(np.bitwise_count(folded ^ np.frombuffer(short, np.uint64)).sum())


def link_documents(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` of their union.

    ``percent`` is 75 at least. Returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that can be reached by links, itself
    included. Null texts and texts without words link with nothing. Repeated
    rows are returned as often as they occur. A row without an id is linked like
    any other; only a group that has no id at all gets a null ``component_id``.
    """
    grouped = _grouped(documents, words, percent)
    smallest = (grouped.where("n_shingles > 0").groupBy("component")
                .agg(F.min("doc_id").alias("component_id")))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def without_copies(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group that :func:`link_documents` finds.

    That is the row with the smallest id; a row without an id stays only if no
    other of its group has one. Rows are told apart by id and text together, so
    different texts may share an id. Of rows equal in both, one stays. Null texts
    and texts without words are copies of nothing and all stay.
    """
    grouped = _grouped(documents, words, percent).where("n_shingles > 0").select(
        "component", "row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key").alias("place"))
    first = grouped.groupBy("component").agg(F.min("place").alias("first"))
    copies = grouped.join(first, "component").where("place <> first").select(F.col("row_key").alias("_row")).distinct()
    # A row without words gets a key of its own, so that it equals no other row.
    has_words = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    keyed = documents.withColumn("_row", F.when(has_words, _row_key()).otherwise(F.monotonically_increasing_id()))
    equal = W.partitionBy("_row").orderBy(F.xxhash64(*documents.columns))
    return (keyed.withColumn("_number", F.row_number().over(equal)).where("_number = 1")
            .join(copies, "_row", "left_anti").select(*documents.columns))


def _row_key() -> Column:
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def _grouped(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``n_shingles`` and the ``component`` of every row."""
    if percent < 75:
        raise ValueError("below 75 percent, sets that overlap may share fewer shingles than are asked for")
    rows = documents.select(F.col("doc_id").cast("bigint"), "text", _row_key().alias("row_key"))
    common = _common(rows, words)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [_in_order(shingles(x, words), common) for x in texts(batch)]
            prefix = [x[:len(x) + -len(x) * percent // 100 + MOST_SHARED].view(np.int64) for x in sets]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), batch.column("row_key"), pa.array([len(x) for x in sets], pa.int64()),
                pa.array(list(map(_mark, sets)), pa.int64()),
                pa.array([_sketch(x) for x in sets], pa.list_(pa.int64())),
                pa.array(list(map(_fine_sketch, sets)), pa.binary()), pa.array(prefix, pa.list_(pa.int64()))],
                ["doc_id", "row_key", "n_shingles", "mark", "sketch", "fine", "prefix"])

    scratch = Scratch(documents.sparkSession)
    measured = scratch.keep(rows.mapInArrow(measure, "doc_id bigint, row_key bigint, n_shingles bigint, mark bigint, "
                                                     "sketch array<bigint>, fine binary, prefix array<bigint>"), "shingles")
    # Equal sets are one class, named by its mark; one of its documents stands for it.
    classes = scratch.keep(measured.where("n_shingles > 0").groupBy("mark").agg(F.min(F.struct(
        "row_key", F.col("n_shingles").alias("n"), "sketch", "fine", "prefix")).alias("one")).select("mark", "one.*"), "classes")
    marked = scratch.keep(measured.select("doc_id", "row_key", "n_shingles", "mark"), "marked")
    scratch.empty("shingles")
    same = scratch.keep(connected_components(_links(rows, classes, common, words, percent, scratch), "a", "b"), "same")
    scratch.empty("classes", "links-first", "links-across", *(f"links-{turn}" for turn in range(MORE_HUBS)))
    return (marked.join(same.withColumnRenamed("node", "mark"), "mark", "left")
            .withColumn("component", F.coalesce("component", "mark")))


def _mark(found: np.ndarray) -> int:
    """A hash of a whole set."""
    mixed = (found ^ (found >> np.uint64(30))) * np.uint64(0x94D049BB133111EB)
    return int((mixed ^ (mixed >> np.uint64(27))).sum(dtype=np.uint64).view(np.int64))


def _links(rows: DataFrame, classes: DataFrame, common: np.ndarray, words: int, percent: int,
           scratch: Scratch) -> DataFrame:
    """Pairs of classes that overlap, enough of them to connect all that do."""
    traits = classes.select("mark", "n", "sketch")
    keys = classes.select("mark", F.explode("prefix").alias("key"))
    # Counted before the rows of a key come together, however many share it.
    hubs = keys.groupBy("key").agg(F.min("mark").alias("hub"), F.count("*").alias("times")).where("times > 1")
    met = scratch.keep(keys.join(hubs.drop("times"), "key"), "met")

    def near(hubs: DataFrame) -> DataFrame:
        return (hubs.where("hub <> mark").select(F.col("hub").alias("a"), F.col("mark").alias("b")).distinct()
                .join(_side(traits, "a"), "a").join(_side(traits, "b"), "b").where(_may_overlap(percent)))

    def overlapping(pairs: DataFrame, name: str) -> DataFrame:
        pairs = scratch.keep(_still_possible(pairs.select("a", "b"), classes, percent), "pairs")
        found = _overlapping(pairs, _whole_sets(rows, classes, pairs, common, words, scratch), percent)
        return scratch.keep(found, name)

    def with_components() -> DataFrame:
        groups = connected_components(first, "a", "b").withColumnRenamed("node", "mark")
        return (met.select("mark", "key").join(groups, "mark", "left")
                .withColumn("component", F.coalesce("component", "mark")))

    first = overlapping(near(met), "links-first")
    grouped = with_components()
    for turn in range(MORE_HUBS):
        further = scratch.keep(near(_further_hubs(grouped, turn)), "further")
        if further.isEmpty():
            break
        first = first.unionByName(overlapping(further, f"links-{turn}"))
        grouped = with_components()
    earlier = W.partitionBy("mark").orderBy("key").rowsBetween(-LOOK_BACK, -1)
    placed = scratch.keep(_mixed(grouped).drop("crowd")
                          .withColumn("before", F.collect_list("key").over(earlier)), "placed")
    scratch.empty("met", "further")
    across = overlapping(_across(placed, traits, percent, scratch), "links-across")
    scratch.empty("placed", "pairs", "wanted", *(f"found-{i}" for i in range(1, MOST_SHARED + 1)))
    return first.unionByName(across)


def _further_hubs(grouped: DataFrame, turn: int) -> DataFrame:
    """Another ``hub`` for each ``mark`` under a crowded key that is not in the hub's component yet."""
    picked = F.max(F.struct(F.xxhash64("mark", F.lit(turn)), F.col("mark").alias("hub"), F.col("component").alias("of")))
    hubs = (grouped.groupBy("key").agg(picked.alias("picked"), F.count("*").alias("times"))
            .where(F.col("times") > CROWD).select("key", "picked.hub", "picked.of"))
    return grouped.join(hubs, "key").where("component <> of").select("mark", "hub")


def _all(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _mixed(placed: DataFrame) -> DataFrame:
    """The rows under keys where several components meet, and their number as ``crowd``."""
    crowds = placed.select("key", "component").distinct().groupBy("key").agg(F.count("*").alias("crowd"))
    return placed.join(crowds.where("crowd > 1"), "key")


def _across(placed: DataFrame, traits: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Pairs of different components that share enough of their prefixes.

    ``placed`` has the ``mark`` and ``component`` under each ``key``, and the few
    keys ``before`` it in the document. Where many components meet, it is
    estimated how many pairs would be left if a further common shingle were
    asked for; if that is fewer, keys are combined with each further shingle of
    the document.
    """
    further = placed.select("mark", F.col("key").alias("more"), F.col("before").alias("more_before"))
    held, found = _mixed(placed.withColumn("last", F.col("key"))), []
    for shared in range(1, MOST_SHARED + 1):
        held = scratch.keep(held, "held")
        deeper = None
        if shared < MOST_SHARED:
            longer = scratch.keep(_mixed(
                held.where(F.col("crowd") > CROWD).select("mark", "component", "last", F.col("key").alias("above"))
                .join(further, "mark").where("more > last")
                .select("mark", "component", F.xxhash64("above", "more").alias("key"), F.col("more").alias("last"),
                        F.col("more_before").alias("before"), "above")), "longer")
            left = (longer.select("above", "key", "crowd").distinct().groupBy("above")
                    .agg(F.sum(F.col("crowd") * F.col("crowd")).alias("left")))
            crowds = held.where(F.col("crowd") > CROWD).select("key", "crowd").distinct()
            deeper = scratch.keep(crowds.join(left, F.col("key") == F.col("above"), "left")
                                  .where(F.coalesce("left", F.lit(0)) < F.col("crowd") * F.col("crowd")).select("key"),
                                  "deeper")
        now = held if deeper is None else held.join(deeper, "key", "left_anti")
        known = now.select("mark", "key", "component", "before").join(traits, "mark")
        a, b = (known.toDF(*(x if x == "key" else f"{x}_{side}" for x in known.columns)) for side in "ab")
        # A pair that has more shingles in common before this one is taken under an earlier key.
        met_before = F.size(F.array_intersect("before_a", "before_b")) >= shared
        pairs = a.join(b, "key").where((F.col("component_a") < F.col("component_b")) & _may_overlap(percent) & ~met_before)
        found.append(scratch.keep(pairs.select(F.col("mark_a").alias("a"), F.col("mark_b").alias("b")).distinct(),
                                  f"found-{shared}"))
        if deeper is None or deeper.isEmpty():
            break
        held = longer.join(deeper.select(F.col("key").alias("above")), "above", "left_semi").drop("above")
    scratch.empty("held", "longer", "deeper")
    return _all(found).distinct()


def _side(traits: DataFrame, side: str) -> DataFrame:
    return traits.toDF(side, f"n_{side}", f"sketch_{side}")


def _may_overlap(percent: int) -> Column:
    """Whether two sets can overlap enough, judged by sizes and sketches alone."""
    a, b = F.col("n_a"), F.col("n_b")
    different = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i]))
                     for i in range(SKETCH_WORDS)), F.lit(0))
    return (100 * F.least(a, b) >= percent * F.greatest(a, b)) & (
        different * (100 + percent) <= (100 - percent) * (a + b))


def _still_possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs that fine sketches do not rule out, so that few whole sets have to meet."""
    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
        different = np.fromiter(map(_proven_different, a, b), np.int64, len(a))
        return pd.Series(different * (100 + percent) <= (100 - percent) * sizes.to_numpy())

    a, b = (classes.select(F.col("mark").alias(x), F.col("n").alias(f"n_{x}"), F.col("fine").alias(f"fine_{x}"))
            for x in "ab")
    return (pairs.join(a, "a").join(b, "b").where(possible("fine_a", "fine_b", F.col("n_a") + F.col("n_b")))
            .select("a", "b"))


def _whole_sets(rows: DataFrame, classes: DataFrame, pairs: DataFrame, common: np.ndarray, words: int,
                scratch: Scratch) -> DataFrame:
    """The whole shingle sets of the classes in ``pairs``, built again from one text each.

    A bit map of fixed size leaves out most other texts before they are read.
    """
    wanted = scratch.keep(pairs.select(F.explode(F.array("a", "b")).alias("mark")).distinct()
                    .join(classes.select("mark", "row_key"), "mark"), "wanted")
    places = wanted.select((F.pmod("row_key", F.lit(FILTER_BITS)) + 1).alias("bit"))
    bits = np.zeros(FILTER_BITS, bool)
    for x in (places.groupBy(F.bitmap_bucket_number("bit").alias("part"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()):
        part = np.unpackbits(np.frombuffer(x.bits, np.uint8), bitorder="little")
        bits[(x.part - 1) * len(part):x.part * len(part)] |= part > 0
    packed = np.packbits(bits)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.unpackbits(packed).astype(bool)
        for batch in batches:
            some = batch.filter(pa.array(known[batch.column("row_key").to_numpy() % FILTER_BITS]))
            sets = [_in_order(shingles(x, words), common) for x in texts(some)]
            yield pa.RecordBatch.from_arrays(
                [some.column("row_key"), pa.array(list(map(_mark, sets)), pa.int64()),
                 pa.array([x.tobytes() for x in sets], pa.binary())], ["row_key", "mark", "shingles"])

    return (rows.select("text", "row_key").mapInArrow(build, "row_key bigint, mark bigint, shingles binary")
            .join(wanted, ["mark", "row_key"], "left_semi").drop("row_key"))


def _overlapping(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose whole sets overlap by ``percent``."""
    @F.pandas_udf("boolean")
    def overlap(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= percent * (len(x) + len(y) - both)

        return pd.Series([one(x, y) for x, y in zip(a, b)], dtype=bool)

    return (pairs.join(sets.toDF("a", "set_a"), "a").join(sets.toDF("b", "set_b"), "b")
            .where(overlap("set_a", "set_b")).select("a", "b").distinct())
