"""A compressed full-text index over integer words: BWT in a wavelet matrix."""

from __future__ import annotations

import numpy as np


def order_by_prefix(text: np.ndarray, size: int) -> np.ndarray:
    """Positions of ``text`` ordered by the ``size`` symbols from each one on.

    Ranks by 1, 2, 4, ... symbols are combined until they span ``size``.
    """
    rank, known = text.astype(np.uint64), 1
    while known < size:
        step = min(known, size - known)
        ahead = np.zeros_like(rank)
        ahead[: len(rank) - step] = rank[step:]
        keys = (rank << np.uint64(32)) | ahead
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty_like(rank)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]).astype(np.uint64))
        known += step
    return np.argsort(rank, kind="stable")


class FMIndex:
    """Backward search for patterns of at most ``size`` symbols.

    ``text`` holds symbols from 0 on.  Rows are ordered by their first ``size``
    symbols only, which is enough for patterns up to that length.
    """

    def __init__(self, text: np.ndarray, size: int):
        self.order = order_by_prefix(text, size)
        counts = np.bincount(text)
        self.before = np.concatenate([[0], np.cumsum(counts)])
        self.bits = max(1, int(len(counts) - 1).bit_length())
        self.levels: list[tuple[np.ndarray, np.ndarray, int]] = []
        column = text[self.order - 1]
        for bit in reversed(range(self.bits)):
            ones = (column >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view(np.uint64)
            ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)[:-1]])
            self.levels.append((packed, ranks.astype(np.int32), int(len(ones) - ones.sum())))
            column = np.concatenate([column[~ones], column[ones]])
        self.begin = self._descend(np.arange(len(counts)), np.zeros(len(counts), np.int64))

    def _descend(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` of the BWT leads to among each symbol's own rows."""
        for bit, (packed, ranks, zeros) in zip(reversed(range(self.bits)), self.levels):
            word = at >> 6
            below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = ranks[word] + np.bitwise_count(packed[word] & below)
            at = np.where((symbols >> bit) & 1, zeros + ones, at - ones)
        return at

    def extend(self, symbols: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of each pattern with ``symbols`` put in front of it."""
        both = self._descend(np.concatenate([symbols, symbols]), np.concatenate([low, high]))
        shift = self.before[symbols] - self.begin[symbols]
        return both[: len(symbols)] + shift, both[len(symbols) :] + shift
