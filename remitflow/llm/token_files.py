"""Token-id files: every id stored in the fewest bits its vocabulary needs.

A token folder holds Parquet files, one per document range, in ascending
document order. Each row is a block of whole documents:

``shard, block``  place of the block; shards follow each other by document id
``start``         ids of the shard before this block
``bits``          width of one id
``doc_ids``       the block's documents
``ends``          where each document ends, counted in ids from the block's start
``ids``           the packed ids, most significant bit first

Id ``i`` of a block starts at bit ``i * bits``, so a reader unpacks any
document, or any slice of one, without touching the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from remitflow.llm.common import texts
from remitflow.llm.tokens import encoder

#: A block is closed once it holds this many ids; a longer document has its own.
BLOCK_IDS = 1 << 18

BLOCK_SCHEMA = ("shard int, block int, start bigint, bits int, doc_ids array<bigint>, "
                "ends array<bigint>, ids binary")
BLOCK_COLUMNS = ["shard", "block", "start", "bits", "doc_ids", "ends", "ids"]
BLOCK_TYPES = [pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.int64()),
               pa.list_(pa.int64()), pa.binary()]
DOCUMENT_SCHEMA = "shard int, doc_id bigint, in_shard bigint, n_tokens bigint, ids binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """Store each id in ``bits`` bits, without gaps."""
    wide = np.unpackbits(ids.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    return np.packbits(wide[:, 32 - bits:]).tobytes()


def unpack_ids(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a packed block, reading only their bytes."""
    first, skip = divmod(start * bits, 8)
    raw = np.frombuffer(packed, np.uint8)[first:-(-end * bits // 8)]
    wide = np.zeros((end - start, 32), np.uint8)
    wide[:, 32 - bits:] = np.unpackbits(raw)[skip:skip + (end - start) * bits].reshape(-1, bits)
    return np.packbits(wide, axis=1).view(">u4").ravel().astype("<u4")


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str,
                      end_id: int | None = None) -> None:
    """Encode ``text`` of all documents and write a token folder to ``path``.

    A null text is empty. ``end_id`` is appended to every document, also to
    empty ones. Documents with a null ``doc_id`` come first; repeated ids stay
    repeated, ordered by text. An empty table gives an empty folder.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        bits = max(1, (max(encode.vocabulary - 1, end_id or 0)).bit_length())
        end = b"" if end_id is None else end_id.to_bytes(4, "little")
        shard, block, before, open_ids = TaskContext.get().partitionId(), 0, 0, 0
        names: list[int | None] = []
        lengths: list[int] = []
        held: list[bytes] = []

        def close() -> pa.RecordBatch:
            nonlocal block, before, open_ids
            ends = np.cumsum(lengths)
            row = [[shard], [block], [before], [bits], [names[:]], [ends.tolist()],
                   [pack_ids(np.frombuffer(b"".join(held), "<u4"), bits)]]
            block, before, open_ids = block + 1, before + open_ids, 0
            for x in (names, lengths, held):
                x.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(row, BLOCK_TYPES)], BLOCK_COLUMNS)

        for batch in batches:
            for name, ids in zip(batch.column("doc_id").to_pylist(),
                                 encode.encode(texts(batch))):
                names.append(name)
                held.append(ids + end)
                lengths.append(len(held[-1]) // 4)
                open_ids += lengths[-1]
                if open_ids >= BLOCK_IDS:
                    yield close()
        if names:
            yield close()

    (documents.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a token folder: its place, its size and its ids.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own;
    ``ids`` holds them as little-endian unsigned 32-bit integers.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x in batch.to_pylist():
                ends = np.array(x["ends"], np.int64)
                starts = np.concatenate([[0], ends[:-1]])
                ids = unpack_ids(x["ids"], x["bits"], 0, int(ends[-1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x["shard"]] * len(ends), pa.int32()),
                     pa.array(x["doc_ids"], pa.int64()), pa.array(starts + x["start"]),
                     pa.array(ends - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    ["shard", "doc_id", "in_shard", "n_tokens", "ids"])

    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = W.orderBy("shard").rowsBetween(W.unboundedPreceding, -1)
    # One row per file of the folder, so it is small enough to send to every task.
    shards = (blocks.groupBy("shard").agg(F.max(F.col("start") + F.element_at("ends", -1)).alias("n"))
              .select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start")))
    return (blocks.mapInArrow(documents, DOCUMENT_SCHEMA).join(F.broadcast(shards), "shard")
            .select("doc_id", (F.col("shard_start") + F.col("in_shard")).alias("start"),
                    "n_tokens", "ids"))


def id_checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned checksum of its bytes."""
    return rows.withColumn("ids_crc32", F.crc32("ids")).drop("ids")

