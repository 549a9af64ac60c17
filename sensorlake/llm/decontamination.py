"""Find passages of benchmark items inside training documents.

Windows with as many words as an item slide over every document.  The SimHash
fingerprints of a window and an item differ in few bits when their shingles are
alike.  Fingerprints are looked up by blocks: two of them within ``radius`` bits
agree up to ``radius // blocks`` bits in at least one block, so the block tables
miss none.  The exact weighted similarity of their shingles then decides.

A window that shares no shingle with any item has similarity zero, so only the
windows around shared shingles are fingerprinted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import LETTERS_AND_DIGITS, comparable, gram_hashes, slices, split_words, whole_grams

SHINGLE_WORDS = 5
BITS = 64
BLOCKS = 8
#: Items sent to the tasks at once; more items are searched for in further passes.
ITEMS_AT_ONCE = 50_000
_MATCHES = "doc_id long, item_id long, similarity double, start_word long, n_words long"


class _Items(NamedTuple):
    """The items with equally many words."""

    ids: np.ndarray
    grams: np.ndarray  # one row of shingle hashes per item
    prints: np.ndarray
    near: np.ndarray  # block, value of its bits, item: is the item's block close?


def benchmark_matches(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, radius: int = 20) -> DataFrame:
    """One row per document and item found in it, at the item's best window.

    Columns: doc_id, item_id, similarity, start_word, n_words.  ``documents``
    needs doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored.  Case and punctuation are ignored.  Shingles have five words, or as
    many as the item has if it is shorter.  Null and empty texts match nothing;
    items with equal texts are all reported; among equally similar windows the
    first counts.  A document with fewer words than an item is compared with it as
    a whole.  ``radius`` 20 of 64 bits leaves out about one in 2,000
    windows at a similarity of 0.8 and practically none above 0.9.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), comparable("text").alias("text"))
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), comparable("text").alias("text")).where("text is not null").distinct()
    n_items = items.count()
    passes = max(1, -(-n_items // ITEMS_AT_ONCE))
    found = None
    for k in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        index = _index(some.toArrow().combine_chunks(), radius)
        shared = documents.sparkSession.sparkContext.broadcast(index)
        part = texts.mapInArrow(lambda batches, shared=shared: _scan(batches, shared.value, threshold, radius), _MATCHES)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns."""
    found = benchmark_matches(documents, benchmark, threshold).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def _index(items: pa.Table, radius: int) -> dict[int, _Items]:
    words = split_words(items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string()), LETTERS_AND_DIGITS)
    sizes, ids = np.diff(words.bounds), items.column("item_id").to_numpy()
    index = {}
    for size in np.unique(sizes[sizes > 0]).tolist():
        rows = np.flatnonzero(sizes == size)
        shingle = min(SHINGLE_WORDS, size)
        all_grams = gram_hashes(words.hashes, shingle)
        grams = all_grams[words.bounds[rows][:, None] + np.arange(size - shingle + 1)]
        prints = _pack(np.stack([_votes(row)[-1] for row in grams]))
        values = np.arange(256, dtype=np.uint8)[None, :, None]
        near = np.bitwise_count(prints.view(np.uint8).reshape(len(rows), BLOCKS).T[:, None, :] ^ values) <= radius // BLOCKS
        index[size] = _Items(ids[rows], grams, prints, near)
    return index


def _votes(grams: np.ndarray) -> np.ndarray:
    """Running sums of +1 or -1 per fingerprint bit, from zero to all shingles."""
    bits = np.unpackbits(grams.view(np.uint8)).reshape(len(grams), BITS).astype(np.int32)
    return np.concatenate([np.zeros((1, BITS), np.int32), np.cumsum(2 * bits - 1, axis=0, dtype=np.int32)])


def _pack(votes: np.ndarray) -> np.ndarray:
    return np.packbits(votes > 0, axis=1).view(np.uint64).ravel()


def _scan(batches: Iterator[pa.RecordBatch], index: dict[int, _Items], threshold: float, radius: int) -> Iterator[pa.RecordBatch]:
    known = {
        shingle: np.unique(np.concatenate([items.grams.ravel() for size, items in index.items() if min(SHINGLE_WORDS, size) == shingle]))
        for shingle in {min(SHINGLE_WORDS, size) for size in index}
    }
    sieves = {shingle: _sieve(grams) for shingle, grams in known.items()}
    for batch in batches:
        for piece in slices(batch, "text"):
            words = split_words(piece.column("text"), LETTERS_AND_DIGITS)
            owners = words.text_of_word()
            ids = piece.column("doc_id").to_pylist()
            rows = []
            for shingle, grams in known.items():
                starts = whole_grams(words.bounds, shingle)
                hashes = gram_hashes(words.hashes, shingle)
                maybe = starts[sieves[shingle][(hashes[starts] >> np.uint64(44)).astype(np.int64)]]
                place = np.minimum(np.searchsorted(grams, hashes[maybe]), len(grams) - 1)
                hits = maybe[grams[place] == hashes[maybe]]
                of_size = {size: items for size, items in index.items() if min(SHINGLE_WORDS, size) == shingle}
                for text, own in zip(*_by_text(owners[hits], hits)):
                    low, high = words.bounds[text], words.bounds[text + 1] - shingle + 1
                    for found in _matches(hashes[low:high], own - low, of_size, shingle, threshold, radius):
                        rows.append((ids[text], *found))
            if rows:
                names = ["doc_id", "item_id", "similarity", "start_word", "n_words"]
                columns = dict(zip(names, map(list, zip(*rows))))
                yield pa.RecordBatch.from_pydict(columns | {"doc_id": pa.array(columns["doc_id"], pa.int64())})


def _sieve(grams: np.ndarray) -> np.ndarray:
    """Which leading 20 bits occur: tells most absent shingles without a search."""
    out = np.zeros(1 << 20, bool)
    out[(grams >> np.uint64(44)).astype(np.int64)] = True
    return out


def _by_text(owners: np.ndarray, hits: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    texts, first = np.unique(owners, return_index=True)
    return texts, np.split(hits, first[1:]) if len(texts) else []


def _matches(grams: np.ndarray, hits: np.ndarray, index: dict[int, _Items], shingle: int, threshold: float, radius: int) -> Iterator[tuple]:
    """(item_id, similarity, start_word, n_words) for one document's best windows."""
    # Votes are summed up within stretches around the hits only.
    reach = max(index)
    cuts = np.flatnonzero(np.diff(hits) > 2 * reach) + 1
    best: dict[tuple[int, int], tuple] = {}
    for near in np.split(hits, cuts):
        low = max(0, near[0] - reach)
        stretch = grams[low : near[-1] + reach]
        votes = _votes(stretch)
        for size, items in index.items():
            # A document shorter than the item is one window as a whole.
            full = size - shingle + 1
            width = min(full, len(stretch))
            if width < threshold * full:
                continue
            covers = np.zeros(len(stretch) + 1, np.int32)
            np.add.at(covers, np.maximum(near - low - width + 1, 0), 1)
            np.add.at(covers, near - low + 1, -1)
            starts = np.flatnonzero(np.cumsum(covers)[: len(stretch) - width + 1] > 0)
            prints = _pack(votes[starts + width] - votes[starts])
            blocks = prints.view(np.uint8).reshape(len(prints), BLOCKS)
            close = np.zeros((len(prints), len(items.ids)), bool)
            for block in range(BLOCKS):
                close |= items.near[block, blocks[:, block]]
            window, item = np.nonzero(close)
            within = np.bitwise_count(prints[window] ^ items.prints[item]) <= radius
            for at, which in zip(starts[window[within]].tolist(), item[within].tolist()):
                similarity = _weighted_jaccard(stretch[at : at + width], items.grams[which])
                key = (size, which)
                if similarity >= threshold and similarity > best.get(key, (0, 0))[1]:
                    best[key] = (int(items.ids[which]), similarity, int(low + at), width + shingle - 1)
    yield from best.values()


def _weighted_jaccard(left: np.ndarray, right: np.ndarray) -> float:
    """Shared weight over joint weight; a shingle weighs as often as it occurs."""
    _, which = np.unique(np.concatenate([left, right]), return_inverse=True)
    lefts = np.bincount(which[: len(left)], minlength=which.max() + 1)
    rights = np.bincount(which[len(left) :], minlength=which.max() + 1)
    return float(np.minimum(lefts, rights).sum() / np.maximum(lefts, rights).sum())
