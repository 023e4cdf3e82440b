"""Count the tokens of texts with a finite-state transducer, without encoding.

A byte-pair vocabulary decides the tokens of a text's beginning by the
beginning alone: each further character either starts a token or extends the
last ones into a longer token. What can still change is only the end of the
text that begins some vocabulary piece. That end, with the tokens that close
at each of its places, is a state; reading a character leads to the next
state and changes the count by an amount written on the transition. States are
compiled when a text first needs them.

A piece never continues across the start of a run of spaces, so there the
transducer returns to its first state whatever came before. A chunk of text
therefore maps any state it is entered with to a count and a last state, and
the maps of neighbouring chunks combine in any grouping (``ChunkCount``). Long
texts are counted chunk by chunk and combined pairwise.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitflow.llm.common import texts

SPACE = "▁"  # how the vocabulary writes a space
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters that are counted as one chunk.
CHUNK = 1 << 16
#: Compiled states that one worker keeps, and bytes of counted units.
KEPT_STATES = 150_000
CACHE_BYTES = 48 << 20
#: Longer units hardly ever repeat, so their counts are not kept.
LONGEST_KEPT = 100
NEVER = float("-inf")


class ChunkCount(NamedTuple):
    """What a chunk does to the count, whatever text comes before it.

    ``head`` continues the unit that is open before the chunk, ``count`` counts
    the units that begin and end inside, ``tail`` is open at its end. A chunk
    without any unit boundary has only a head, and ``tail`` is None.
    """

    head: str
    count: int
    tail: str | None


class TokenCounter:
    """Token counts of a sentencepiece byte-pair vocabulary with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.score = {model.id_to_piece(i): model.get_score(i) for i in range(model.vocab_size())
                      if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
        self.beginnings = {x[:i] for x in self.score for i in range(1, len(x))}
        self.units: dict[str, int] = {}
        self.held = 0
        self.edges: dict[tuple[str, bool], list[str] | None] = {}
        self._restart()

    def _restart(self) -> None:
        self.numbers: dict[tuple, int] = {}
        self.states: list[tuple] = []
        self.steps: list[dict[str, tuple[int, int]]] = []
        self._state((("", "", 0),))

    def _state(self, state: tuple) -> int:
        number = self.numbers.setdefault(state, len(self.states))
        if number == len(self.states):
            self.states.append(state)
            self.steps.append({})
        return number

    def _merged(self, text: str, down_to: int = 1) -> list[str]:
        """Join the best-scored pair of parts until none joins or few parts are left."""
        parts = list(text)
        while len(parts) > down_to:
            best = max(((self.score[a + b], -i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                        if a + b in self.score), default=None)
            if best is None:
                break
            i = -best[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _edge(self, token: str, last: bool) -> list[str] | None:
        """The parts that stand at the token's last (or first) place while it forms.

        From one character to the whole token; None if joining never yields it.
        """
        if (token, last) not in self.edges:
            parts = [token]
            while len(parts[-1]) > 1:
                halves = self._merged(parts[-1], 2)
                if len(halves) > 2 or halves[0] + halves[1] not in self.score:
                    parts = None
                    break
                parts.append(halves[-1 if last else 0])
            self.edges[token, last] = parts and parts[::-1]
        return self.edges[token, last]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether both tokens form side by side before their touching parts join."""
        a, b = self._edge(left, True) if left else [""], self._edge(right, False)
        if not left or a is None or b is None:
            return a is not None and b is not None
        score, i, j = self.score, 0, 0
        while True:
            grow_a = score[a[i + 1]] if i + 1 < len(a) else NEVER
            grow_b = score[b[j + 1]] if j + 1 < len(b) else NEVER
            across = score.get(a[i] + b[j], NEVER)
            if across > grow_a and across >= grow_b and across > NEVER:
                return False
            if grow_a == grow_b == NEVER:
                return True
            if grow_a >= grow_b:
                i += 1
            else:
                j += 1

    def _compile(self, number: int, char: str) -> tuple[int, int]:
        """The transition for one character: next state and change of the count.

        A state lists the ends of the text that begin a piece, longest first,
        each with the token before it and the count there against the full count.
        """
        for end, before, behind in self.states[number]:
            token = end + char
            if (token in self.score or not end) and self._may_follow(before, token):
                break
        change = behind + (1 if token in self.score else len(token.encode()))
        state = [(end + char, before, behind - change)
                 for end, before, behind in self.states[number] if end + char in self.beginnings]
        step = self._state((*state, ("", token, 0))), change
        self.steps[number][char] = step
        return step

    def count_unit(self, unit: str) -> int:
        """Tokens of one unit: spaces and the characters up to the next space."""
        found = self.units.get(unit)
        if found is None:
            if len(self.states) > KEPT_STATES:
                self._restart()
            state = found = 0
            for char in unit:
                step = self.steps[state].get(char) or self._compile(state, char)
                state = step[0]
                found += step[1]
            if len(unit) <= LONGEST_KEPT:
                self.held += sys.getsizeof(unit) + 100
                if self.held > CACHE_BYTES:
                    self.units.clear()
                    self.held = 0
                self.units[unit] = found
        return found

    def chunk(self, text: str) -> ChunkCount:
        """The count map of one chunk of text."""
        units = UNIT.findall(text)
        if len(units) < 2:
            return ChunkCount(text, 0, None)
        return ChunkCount(units[0], sum(map(self.count_unit, units[1:-1])), units[-1])

    def combine(self, a: ChunkCount, b: ChunkCount) -> ChunkCount:
        """The map of two neighbouring chunks; grouping does not matter."""
        if a.tail is None and b.tail is None:
            return self.chunk(a.head + b.head)
        middle = self.chunk((a.head if a.tail is None else a.tail) + b.head)
        if a.tail is None:  # the first boundary is in the middle or in b
            if middle.tail is None:
                return ChunkCount(middle.head, b.count, b.tail)
            return ChunkCount(middle.head, middle.count + self.count_unit(middle.tail) + b.count,
                              b.tail)
        if b.tail is None:
            if middle.tail is None:
                return ChunkCount(a.head, a.count, middle.head)
            return ChunkCount(a.head, a.count + self.count_unit(middle.head) + middle.count,
                              middle.tail)
        inner = sum(self.count_unit(x) for x in (middle.head, middle.tail) if x) + middle.count
        return ChunkCount(a.head, a.count + inner + b.count, b.tail)

    def count(self, text: str) -> int:
        """Tokens of a whole text of any length."""
        if not text:
            return 0
        text = SPACE + text.replace(" ", SPACE)
        if len(text) <= CHUNK:
            return sum(map(self.count_unit, UNIT.findall(text)))
        maps = [self.chunk(text[i:i + CHUNK]) for i in range(0, len(text), CHUNK)]
        while len(maps) > 1:
            pairs = [self.combine(a, b) for a, b in zip(maps[::2], maps[1::2])]
            maps = pairs + maps[2 * len(pairs):]
        whole = maps[0]
        return whole.count + sum(self.count_unit(x) for x in (whole.head, whole.tail) if x)


@lru_cache(maxsize=1)
def counter(model_file: str) -> TokenCounter:
    """One counter per worker process."""
    return TokenCounter(model_file)


def count_tokens(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every document.

    A null text is empty and has no token. Rows stay as they are, repeated and
    null ids included; other columns are dropped.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = counter(model_file)
        for batch in batches:
            found = np.array([tokens.count(x) for x in texts(batch)], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(found)],
                ["doc_id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("bigint"), "text", F.coalesce(
        F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"))
    return rows.mapInArrow(count, "doc_id bigint, n_bytes bigint, n_tokens bigint")
