"""Sort the suffixes of a sequence of words, given as whole numbers."""

from __future__ import annotations

import numpy as np


def sorted_suffixes(words: np.ndarray, depth: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in sorted order, and each suffix's rank from 1.

    Every step compares twice as many words as the one before. With ``depth``, a
    power of two, only so many words count: suffixes that share them keep one rank.
    """
    size = len(words)
    rank = np.unique(words, return_inverse=True)[1] + 1
    width = 1
    while True:
        key = rank * (size + 1)
        key[:-width] += rank[width:]
        order = np.argsort(key, kind="stable")
        rank = np.empty(size, np.int64)
        rank[order] = np.cumsum(np.diff(key[order], prepend=-1) != 0)
        width *= 2
        if width >= min(size, depth or size) or rank[order[-1]] == size:
            return order, rank
