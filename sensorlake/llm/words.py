"""Words of whole text columns as numpy arrays, for use inside Arrow tasks.

A text column arrives as one buffer of UTF-8 bytes.  Words are found and hashed
for the whole buffer at once, so no Python code runs per word or per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Bytes of text handled at once; it bounds the size of the working arrays.
SLICE_BYTES = 2 << 20

_BLANKS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Words are what stands between spaces, tabs and line breaks.
BETWEEN_BLANKS = ~_BLANKS
#: Words are runs of letters and digits; every non-ASCII character counts as one (see ``comparable``).
LETTERS_AND_DIGITS = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])

_BLOCK = 1 << 20
_BASE = 0x9E3779B97F4A7C13
_CODES = np.random.default_rng(20_240_117).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


#: Punctuation and blanks beyond ASCII, and scripts written without blanks.  The
#: ranges in front settle most characters without a look at their properties.
_MARKS = r"[\x{80}-\x{10FFFF}&&[\p{P}\p{Z}]]+"
_UNSPACED = r"([\x{E00}-\x{10FFFF}&&[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]])"


def comparable(text: Column | str) -> Column:
    """The text in lower case, ready to be split into runs of letters and digits.

    Non-ASCII punctuation becomes blanks, so a curly apostrophe parts words like
    a straight one.  In scripts without blanks every character is a word.
    """
    lower = F.lower(F.col(text).cast("string") if isinstance(text, str) else text.cast("string"))
    return F.regexp_replace(F.regexp_replace(lower, _MARKS, " "), _UNSPACED, " $1 ")


class Words(NamedTuple):
    """Words of several texts; those of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column and where each text begins; nulls are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    kind, size = (np.int64, 8) if wide else (np.int32, 4)
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(column.buffers()[1], kind, len(column) + 1, column.offset * size)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - int(offsets[0])


def slices(batch: pa.RecordBatch, text: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each."""
    _, offsets = text_bytes(batch.column(text))
    low = 0
    while low < batch.num_rows:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, "right")) - 1)
        yield batch.slice(low, high - low)
        low = high


def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    if size > _BLOCK:
        return _power_table(size)
    if _BLOCK not in _POWERS:
        _POWERS[_BLOCK] = _power_table(_BLOCK)
    powers, inverses = _POWERS[_BLOCK]
    return powers[:size], inverses[:size]


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        tables.append(np.multiply.accumulate(steps))
    return tables[0], tables[1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ascending byte spans: equal bytes give equal hashes."""
    out = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):
        first = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, first + _BLOCK, "right")))
        piece = data[first : ends[high - 1]]
        powers, inverses = _powers(len(piece))
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_CODES[piece] * powers, out=total[1:])
        begin = starts[low:high] - first
        out[low:high] = (total[ends[low:high] - first] - total[begin]) * inverses[begin]
        low = high
    return mix(out)


def word_spans(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start and end, and the bounds of each text's words."""
    inside = kind[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    opens[edges] = inside[edges]
    closes[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(opens)
    return starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets)


def split_words(column: pa.Array, kind: np.ndarray) -> Words:
    """The words of every text of a column; ``kind`` says which bytes are in words."""
    data, offsets = text_bytes(column)
    starts, ends, bounds = word_spans(data, offsets, kind)
    return Words(data, starts, ends, hash_spans(data, starts, ends), bounds)


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on, across text borders too."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = (total + hashes[k : k + count]) * np.uint64(_BASE)
    return mix(total)


def whole_grams(bounds: np.ndarray, size: int) -> np.ndarray:
    """Positions from which ``size`` words of one text follow."""
    fits = np.zeros(bounds[-1] + 1, np.int32)
    last = np.maximum(bounds[1:] - size + 1, bounds[:-1])
    np.add.at(fits, bounds[:-1], 1)
    np.add.at(fits, last, -1)
    return np.flatnonzero(np.cumsum(fits[:-1]) > 0)


def runs(positions: np.ndarray, *breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index and length of each run of consecutive positions.

    A run also ends where one of ``breaks``, aligned with the positions, changes.
    """
    if not len(positions):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    new = np.diff(positions) != 1
    for values in breaks:
        new |= values[1:] != values[:-1]
    first = np.concatenate([[0], np.flatnonzero(new) + 1])
    return first, np.diff(np.append(first, len(positions)))


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions ``starts[i] .. starts[i] + sizes[i] - 1``, one span after another."""
    total = int(sizes.sum())
    ends = np.cumsum(sizes)
    return np.arange(total) + np.repeat(starts - (ends - sizes), sizes)
