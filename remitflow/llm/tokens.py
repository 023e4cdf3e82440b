"""Token ids of whole texts, encoding each distinct word once per worker.

Neither tokenizer kind used here joins characters across the start of a white
space run, so a text's ids are the ids of its space-delimited units in order.
Words repeat far more often than texts do; a bounded cache of encoded units
therefore saves most of the encoding without changing any id.
"""

from __future__ import annotations

import os
import re
from array import array
from codecs import charmap_decode
from functools import lru_cache
from operator import attrgetter

#: Bytes of encoded units kept by one worker, and what a unit takes besides its text and ids.
CACHE_BYTES, UNIT_BYTES = 96 << 20, 200
#: Longer units hardly ever repeat, so their ids are not kept.
LONGEST_KEPT = 200

#: White space beyond ASCII; texts that hold it are encoded as a whole.
OTHER_SPACE = re.compile("[\x85\xa0  -     　]")
#: A word takes one space before it; any other white space is a unit of its own.
UNIT_WITH_SPACE = re.compile(rb" ?\S+|\s+(?!\S)|\s")
TOKEN_ID = attrgetter("id")

#: Marks that may follow a word; they are a word of their own to the tokenizer.
MARKS = b".,;:!?)*#$%&"
#: Letters below this one are unchanged by Unicode composition.
BEYOND_LATIN = "\u0250"


class UnitEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit bytes; holds those of the units met of late."""

    def __init__(self, tokenizer_file: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        self.lowers = self.tokenizer.encode("A").ids == self.tokenizer.encode("a").ids
        self.model = self.tokenizer.model
        self.byte_names = _byte_names()
        self.marks: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.held = 0

    def encode(self, batch: list[str]) -> list[bytes]:
        """The ids of each text, without begin or end ids."""
        return [b"".join(map(self.__getitem__, self._units(text))) for text in batch]

    def __missing__(self, unit: bytes) -> bytes:
        ids = self.older.get(unit) or self._encoded(unit)
        if len(unit) <= LONGEST_KEPT:
            size = len(unit) + len(ids) + UNIT_BYTES
            self.held += size
            if self.held > CACHE_BYTES // 2:  # units that are met again move on from the older half
                self.older = dict(self)
                self.clear()
                self.held = size
            self[unit] = ids
        return ids

    def _encoded(self, unit: bytes) -> bytes:
        word = unit.rstrip(MARKS)
        text = word.decode()
        letters = text[1:] if self.keeps_space and text[:1] == " " else text
        if not (letters.isalpha() and (word.isascii() or self._merges_whole(letters))):
            return array("I", self.tokenizer.encode(unit.decode(), add_special_tokens=False).ids).tobytes()
        ids = self._merged(text.lower().encode() if self.lowers else word)
        if len(word) == len(unit):
            return ids
        marks = unit[len(word):]
        if marks not in self.marks and len(marks) < 4:
            self.marks[marks] = self._merged(marks)
        return ids + (self.marks.get(marks) or self._merged(marks))

    def _merges_whole(self, letters: str) -> bool:
        """Whether normalizing leaves these letters as they are, or one for one in lower case."""
        return max(letters) < BEYOND_LATIN and (not self.lowers or len(letters.lower()) == len(letters))

    def _merged(self, word: bytes) -> bytes:
        """Letters alone, or marks alone, are a single word to the tokenizer: merge them directly."""
        name = charmap_decode(word, "strict", self.byte_names)[0]
        return array("I", map(TOKEN_ID, self.model.tokenize(name))).tobytes()

    def _units(self, text: str) -> list[bytes]:
        if not self.keeps_space:
            return text.encode().split()
        if not text.isascii() and OTHER_SPACE.search(text):
            return [text.encode()]
        return UNIT_WITH_SPACE.findall(text.encode())


def _byte_names() -> str:
    """Byte-level vocabularies write a byte as itself if it prints, else from U+0100 on."""
    hidden = [b for b in range(256) if not chr(b).isprintable() or b == 32]
    names = {b: chr(256 + i) for i, b in enumerate(hidden)}
    return "".join(names.get(b, chr(b)) for b in range(256))


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> UnitEncoder:
    """One encoder per worker process and file."""
    return UnitEncoder(tokenizer_file)
