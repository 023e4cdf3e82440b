"""Pack tokenized documents into fixed-length training sequences.

Whole windows are cut from long documents first. What is left of each document
is cut into pieces and dealt over windows by multiway differencing: partial
partitions are merged so that the fullest window of one meets the emptiest of
the other, which leaves all windows nearly equal. If the fullest window still
exceeds the sequence length, the group is dealt again over one window more.
Every task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from remitflow.llm.common import texts
from remitflow.llm.tokens import encoder

#: Windows that are balanced together, and the share of them that pieces fill.
GROUP_WINDOWS = 32
FILL = 0.985
#: Left-over text is cut into pieces of at most this share of a sequence.
PIECE_SHARE = 0.25

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint, ids binary")
PIECE_TYPES = [pa.int64()] * 6 + [pa.binary()]
PIECE_COLUMNS = [x.split()[0] for x in PIECE_SCHEMA.split(", ")]


def difference(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items over ``windows`` lists with nearly equal sums of sizes.

    Returns the items' positions by window. Equal sizes are taken in order, so
    the result is always the same.
    """
    empty: list[tuple[int, ...]] = [()] * (windows - 1)
    heap = []
    for i, size in enumerate(sizes):
        loads = np.zeros(windows, np.int64)
        loads[0] = size
        heap.append((-size, i, loads, [(i,), *empty]))
    heapq.heapify(heap)
    ties = len(sizes)
    while len(heap) > 1:
        _, _, a, in_a = heapq.heappop(heap)
        _, _, b, in_b = heapq.heappop(heap)
        loads = a + b[::-1]  # both fall, so the fullest meets the emptiest
        order = np.argsort(-loads, kind="stable")
        in_b.reverse()
        held = [in_a[k] + in_b[k] for k in order]
        loads = loads[order]
        loads -= loads[-1]
        heapq.heappush(heap, (-int(loads[0]), ties, loads, held))
        ties += 1
    return [list(x) for x in heap[0][3]] if heap else [[] for _ in range(windows)]


def balanced_windows(sizes: list[int], length: int) -> list[list[int]]:
    """The fewest windows of at most ``length`` that differencing can fill."""
    windows = max(1, -(-sum(sizes) // length))
    while True:
        dealt = difference(sizes, windows)
        if max(sum(sizes[i] for i in x) for x in dealt) <= length:
            return [x for x in dealt if x]
        windows += 1


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int = 0,
                   length: int = 1024) -> DataFrame:
    """Pack ``text`` of all documents into sequences of at most ``length`` ids.

    ``end_id`` closes each document; a null text is empty and leaves only that
    id. Returns one row per piece: its document, where it starts there, its
    length, the document's size, its sequence, its place there and its ids as
    little-endian unsigned 32-bit integers. Repeated and null document ids are
    packed like any other row; an empty table gives no piece.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer_file)
        end = end_id.to_bytes(4, "little")
        cut = max(1, int(length * PIECE_SHARE))
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []
        total = 0

        def deal(pieces: list[tuple]) -> Iterator[tuple]:
            nonlocal sequence
            for window in balanced_windows([x[2] for x in pieces], length):
                offset = 0
                for i in window:
                    doc, start, size, tokens, ids = pieces[i]
                    yield doc, start, size, tokens, sequence, offset, ids
                    offset += size
                sequence += 1

        for batch in batches:
            out: list[tuple] = []
            for doc, ids in zip(batch.column("doc_id").to_pylist(), encode.encode(texts(batch))):
                ids += end
                tokens = len(ids) // 4
                whole = tokens - tokens % length
                for start in range(0, whole, length):
                    out.append((doc, start, length, tokens, sequence, 0,
                                ids[4 * start:4 * (start + length)]))
                    sequence += 1
                for start in range(whole, tokens, cut):
                    part = ids[4 * start:4 * (start + cut)]
                    waiting.append((doc, start, len(part) // 4, tokens, part))
                    total += len(part) // 4
                    if total >= FILL * GROUP_WINDOWS * length - cut / 2:
                        out += deal(waiting)
                        waiting, total = [], 0
            yield _pieces(out)
        if waiting:
            yield _pieces(list(deal(waiting)))

    return documents.select("doc_id", "text").mapInArrow(pack, PIECE_SCHEMA)


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(PIECE_TYPES)
    return pa.RecordBatch.from_arrays(
        [pa.array(list(x), t) for x, t in zip(columns, PIECE_TYPES)], PIECE_COLUMNS)
