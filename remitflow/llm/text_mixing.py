"""How likely a text is, bit by bit: predictors mixed online by gated weights.

A text is its UTF-8 bytes and an end. Each byte is written in a prefix code that
depends on the byte before, or on a frequent pair of bytes before, and gives likely
successors few bits, so that few bits have to be predicted. For each bit several predictors look up how often it was 0
and 1 after the same last 3 or 5 bytes, whatever words they belong to, after the
same beginning of the word, and after the same beginning and the word before.
Counts lie in a table of fixed size, addressed by a hash of the context and the
code bits so far; three bits in a row lie side by side. Predictions are added
on the logistic scale, with weights from a set that a gate picks by how often the
word's beginning was seen, alone and after the word before. Every batch is predicted
before it is learned from, and the weights follow the errors. A last table corrects
the mixed prediction by what really followed predictions like it.

The bytes of a batch are dealt by gate first, so that one set of weights serves a
whole stretch of bits. Every prediction is that of the bit that really follows: its
probability is all that scoring and learning need. The logarithms of the counts are
worked out for the whole table at once, each time the learned text has doubled.

Tables and weights learned on different texts are combined by adding counts and
averaging weights.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

END = b"\xff"  # closes a text; UTF-8 has no such byte
BEFORE = END * 8  # what comes before a text; longer than any byte context
TABLE_BITS = (18, 20, 20, 20)  # last 3 bytes, last 5, beginning of the word, that and the word before
NODES = 512  # slots that the code bits of one byte are spread over
STARTS = [0, *np.cumsum([1 << b for b in TABLE_BITS]).tolist()]
SLOTS = STARTS[-1]
SEEN = (1, 4, 32)  # how often a context was seen, for each step of the gate
STEPS = len(SEEN) + 1
GATES = STEPS * STEPS  # by the beginning of the word, and by that and the word before
LEVELS = 33  # of the last table, from -12 to 12 on the logistic scale
UNIT = 16  # steps of one on that scale in which the tables speak
FINE = 64  # steps of one on that scale in which scores are looked up
BATCH = 1 << 15  # bytes predicted at once; a longer text is read in pieces
LEAD = 64  # bytes before a piece that still count as its context
PRIOR = np.float32(0.1)
MIX, TURN, WIDE = np.uint32(0x9E3779B1), np.uint32(0x85EBCA77), np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c" + END))
LETTER = np.where(SPACE, 0, np.frombuffer(bytes(range(256)).lower(), np.uint8) + 1).astype(np.uint32)
BREAK = np.where(SPACE, (np.arange(256) + 1) * 40503, 0).astype(np.uint32)
PAIRS = 768  # pairs of bytes with a code of their own for what follows
ONE_BEFORE = np.arange(1 << 16) & 255  # the code by 256 * byte two before + byte before: the latter's alone


class Code(NamedTuple):
    """Which code follows two bytes, its numbers of bits by 256 * code + byte, and where their steps begin.

    A step is twice the place of the bits so far, plus the bit that follows.
    """

    of_pair: np.ndarray
    length: np.ndarray
    start: np.ndarray
    steps: np.ndarray


def pair_counts(texts: list[str], of_pair: np.ndarray = ONE_BEFORE) -> np.ndarray:
    """How often each byte is written in each code, at 256 * code + byte; an end comes before each text."""
    counts = np.zeros((int(of_pair.max()) + 1) * 256, np.int64)
    for pieces, leads, _ in _batches(texts):
        for piece, lead in zip(pieces, leads):
            raw = np.frombuffer(piece, np.uint8, offset=lead - 2).astype(np.int64)
            np.add.at(counts, of_pair.take(raw[:-2] * 256 + raw[1:-1]) * 256 + raw[2:], 1)
    return counts


def frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """The code by pair of bytes, with codes of their own for the most frequent pairs inside words."""
    of_pair = ONE_BEFORE.copy()
    inside = np.where(SPACE[ONE_BEFORE], 0, pairs)  # the first letter of a word depends on the white space alone
    found = np.argsort(-inside, kind="stable")[:PAIRS]
    found = found[inside[found] >= 1 << 12]
    of_pair[found] = 256 + np.arange(len(found))
    return of_pair


def byte_code(pairs: np.ndarray, of_pair: np.ndarray = ONE_BEFORE) -> Code:
    """Prefix codes for all 256 bytes in which likely ones are short, from :func:`pair_counts`."""
    value, length = np.zeros((len(pairs) // 256, 256), np.uint32), np.zeros((len(pairs) // 256, 256), np.int64)
    for before, counts in enumerate(pairs.reshape(-1, 256)):
        least = int(counts.sum()) // (1 << 16) + 1  # no code gets longer than 32 bits
        heap = [(n + least, byte) for byte, n in enumerate(counts.tolist())]
        heapq.heapify(heap)
        joined = []
        while len(heap) > 1:
            (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
            heapq.heappush(heap, (n + m, 256 + len(joined)))
            joined.append((a, b))
        codes = {255 + len(joined): (1, 0)}
        for i in reversed(range(len(joined))):
            bits, n = codes[256 + i]
            codes |= {x: (2 * bits + bit, n + 1) for bit, x in enumerate(joined[i])}
        value[before], length[before] = zip(*map(codes.get, range(256)))
    value, length = value.ravel(), length.ravel()
    start = np.cumsum(length) - length
    at = np.arange(length.sum()) - np.repeat(start, length)
    node = np.repeat(value, length) >> (np.repeat(length, length) - 1 - at).astype(np.uint32)
    # Three bits in a row share a block of eight slots, which memory delivers at once.
    within = (at % 3).astype(np.uint32)
    block = node >> (within + 1)
    block = (block ^ 1 ^ ((block >> 6) * 77)) % (NODES // 8)
    place = block * 8 + (1 << within) + ((node >> 1) & ((1 << within) - 1))
    return Code(of_pair, length, start, (place * 2 + (node & 1)).astype(np.int16))


class TextModel(NamedTuple):
    """Counts of zeros and ones by slot, mixing weights, and how often each level of prediction came true."""

    code: Code
    counts: np.ndarray
    weights: np.ndarray
    hits: np.ndarray


def new_model(code: Code) -> TextModel:
    """A model that has seen nothing: equal weights, and no correction."""
    centre = 1 / (1 + np.exp(-np.linspace(-12, 12, LEVELS)))
    return TextModel(code, np.zeros((SLOTS, 2), np.float32), np.full((GATES, len(TABLE_BITS)), 0.3),
                     np.tile(centre * 50, (GATES, 1)))


def _batches(texts: list[str]) -> Iterator[tuple[list[bytes], list[int], list[int]]]:
    """Pieces of texts, how many bytes of each are only context, and whose they are."""
    pieces, leads, owners, size = [], [], [], 0
    for owner, text in enumerate(texts):
        data = BEFORE + text.encode() + END
        for at in range(len(BEFORE), len(data), BATCH):
            lead = min(at, LEAD)
            pieces.append(data[at - lead:at + BATCH])
            leads.append(lead)
            owners.append(owner)
            size += len(pieces[-1])
            if size >= BATCH:
                yield pieces, leads, owners
                pieces, leads, owners, size = [], [], [], 0
    if pieces:
        yield pieces, leads, owners


def _contexts(joined: bytes, first: np.ndarray) -> list[np.ndarray]:
    """By predictor, twice the slot for what comes before each byte; pieces start at ``first``."""
    # The eight bytes before each byte as one number, the nearest one highest.
    last = np.ndarray(len(joined), "<u8", BEFORE + joined, strides=(1,))
    bytewise = [(last >> np.uint64(64 - 8 * n)) * WIDE >> np.uint64(64 - size) for n, size in zip((3, 5), TABLE_BITS)]
    # Earlier bytes of a word, each scaled by its place, add up to a hash of its beginning.
    raw = np.frombuffer(joined, np.uint8).astype(np.int64)
    space = SPACE.take(raw)
    opens = np.zeros(len(raw), bool)
    np.greater(space[:-1], space[1:], out=opens[1:])
    opens[first] = True
    words = np.flatnonzero(opens)
    sizes = np.diff(words, append=len(raw))
    powers = np.multiply.accumulate(np.full(sizes.max(), MIX), dtype=np.uint32)
    scaled = LETTER.take(raw) * powers.take(np.arange(len(raw)) - np.repeat(words, sizes))
    summed = np.cumsum(scaled, dtype=np.uint32) - scaled
    beginning = summed - np.repeat(summed[words], sizes)
    beginning[1:] += BREAK.take(raw[:-1])
    before = np.roll(np.add.reduceat(scaled, words, dtype=np.uint32), 1)
    before[np.searchsorted(words, first)] = 0
    phrase = (beginning ^ (beginning >> 15)) * TURN + np.repeat(before, sizes)
    wordwise = [((x ^ (x >> 16)) * MIX) >> (32 - size) for x, size in zip((beginning, phrase), TABLE_BITS[2:])]
    return [(x.astype(np.int64) + start) * 2 for x, start in zip(bytewise + wordwise, STARTS)]


class Tables(NamedTuple):
    """What the counts say: for each bit in each slot on the logistic scale, and each slot's step of the gate."""

    inputs: np.ndarray
    seen: np.ndarray


def _tables(counts: np.ndarray) -> Tables:
    zeros, ones = counts.T
    logs = np.log(counts + PRIOR)
    inputs = np.empty(counts.shape, np.int8)
    inputs[:, 1] = np.clip(np.rint((logs[:, 1] - logs[:, 0]) * UNIT), -127, 127)
    np.negative(inputs[:, 1], out=inputs[:, 0])
    seen = zeros[STARTS[2]:] + ones[STARTS[2]:]
    return Tables(inputs.ravel(), sum((seen >= x).view(np.uint8) for x in SEEN))


def _bits(pieces: list[bytes], leads: list[int], code: Code,
          seen: np.ndarray) -> tuple[Iterator[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The bits of all pieces by gate: their places in the tables, predictor after predictor.

    Also returns the piece of each byte in this order, where each gate's bytes end, and where each byte's bits end.
    """
    sizes = list(map(len, pieces))
    first = np.cumsum([0, *sizes])[:-1]
    joined = b"".join(pieces)
    contexts = _contexts(joined, first)
    # The first bit of a byte lies in the slot beside its context's.
    beginning, phrase = (seen.take(((x >> 1) ^ 1) - STARTS[2]) for x in contexts[2:])
    gate = beginning * np.uint8(STEPS) + phrase
    for start, lead in zip(first.tolist(), leads):
        gate[start:start + lead] = GATES
    gate_ends = np.cumsum(np.bincount(gate, minlength=GATES + 1)[:GATES])
    order = np.argsort(gate, kind="stable")[:gate_ends[-1]]
    pair = np.frombuffer(joined, np.uint8).astype(np.int64)
    pair[2:] += code.of_pair.take(pair[:-2] * 256 + pair[1:-1]) * 256  # the right side is read before it changes
    pair = pair.take(order)
    length = code.length.take(pair)
    ends = np.cumsum(length)
    of = np.repeat(np.arange(len(order)), length)
    step = (code.start.take(pair) - ends + length).take(of, mode="clip")
    step += np.arange(len(of))
    step = code.steps.take(step, mode="clip").astype(np.int64)

    def places() -> Iterator[np.ndarray]:
        for context in contexts:
            place = context.take(order).take(of, mode="clip")
            place ^= step  # the slots of a block stay together
            yield place

    return places(), np.repeat(np.arange(len(pieces)), sizes).take(order), gate_ends, ends


def learn(model: TextModel, texts: list[str], curve: np.ndarray) -> None:
    """Predict each batch of texts, then learn from it, changing the model and ``curve``."""
    counts, known, since = model.counts.ravel(), 0, 0
    tables = _tables(model.counts)
    for pieces, leads, _ in _batches(texts):
        if since > known:
            tables, known, since = _tables(model.counts), known + since, 0
        since += sum(map(len, pieces))
        places, _, gate_ends, ends = _bits(pieces, leads, model.code, tables.seen)
        inputs = np.empty((len(TABLE_BITS), ends[-1]), np.float32)
        for x, place in zip(inputs, places):
            np.multiply(tables.inputs.take(place, mode="clip"), np.float32(1 / UNIT), out=x)
            np.add.at(counts, place, np.float32(1))  # the tables stay as they are until they are worked out again
        start, level, slope = 0, np.empty(ends[-1], np.int64), np.zeros(model.weights.shape)
        for g, end in enumerate(np.append(0, ends)[gate_ends].tolist()):
            if start < end:
                x = inputs[:, start:end]
                mixed = model.weights[g].astype(np.float32) @ x
                np.clip(mixed, -12, 12, out=mixed)
                miss = 1 / (1 + np.exp(mixed))
                slope[g] = x @ miss
                curve[g] += (x * (miss - miss * miss)) @ x.T
                level[start:end] = mixed * np.float32((LEVELS - 1) / 24) + np.float32(LEVELS / 2 + g * LEVELS)
            start = end
        model.weights[:] += np.clip(np.linalg.solve(curve, slope[:, :, None])[:, :, 0], -0.2, 0.2)
        model.hits.ravel()[:] += np.bincount(level, minlength=GATES * LEVELS)


def new_curve() -> np.ndarray:
    """How firmly the weights are held before anything is learned."""
    return np.tile(np.eye(len(TABLE_BITS)) * 10.0, (GATES, 1, 1))


class Reader(NamedTuple):
    """A learned model that only scores: its tables, and the bits that each fine level of prediction takes."""

    code: Code
    tables: Tables
    weights: np.ndarray
    costs: np.ndarray


def reader(model: TextModel) -> Reader:
    """Prepare a model for :func:`text_bits`."""
    mixed = np.linspace(-12, 12, 24 * FINE + 1)
    # A prediction came true, or the opposite one did.
    true = model.hits / (model.hits + model.hits[:, ::-1])
    shares = np.stack([np.interp(mixed, np.linspace(-12, 12, LEVELS), x) for x in true])
    chance = (1 / (1 + np.exp(-mixed)) + shares) / 2
    return Reader(model.code, _tables(model.counts), (model.weights * FINE / UNIT).astype(np.float32),
                  -np.log2(chance).astype(np.float32))


def text_bits(model: Reader, texts: list[str]) -> np.ndarray:
    """The bits that each text and its end take: minus log2 of its probability."""
    total = np.zeros(len(texts))
    for pieces, leads, owners in _batches(texts):
        places, of, gate_ends, ends = _bits(pieces, leads, model.code, model.tables.seen)
        ends = np.append(0, ends)
        inputs = [model.tables.inputs.take(x, mode="clip") for x in places]
        cost, start = np.empty(ends[-1], np.float32), 0
        for weights, costs, end in zip(model.weights, model.costs, ends[gate_ends].tolist()):
            mixed = np.full(end - start, 12 * FINE + 0.5, np.float32)
            for x, weight in zip(inputs, weights):
                mixed += x[start:end] * weight
            costs.take(mixed.astype(np.int64), mode="clip", out=cost[start:end])
            start = end
        # Within a gate the bytes of a piece lie side by side.
        turns = np.union1d(np.flatnonzero(np.diff(of, prepend=-1)), gate_ends[gate_ends < len(of)])
        np.add.at(total, np.take(owners, of[turns]), np.add.reduceat(cost, ends[turns]))
    return total
