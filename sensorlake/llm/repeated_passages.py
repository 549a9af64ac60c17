"""Remove passages that an earlier document already holds.

A window is ``size`` consecutive words (between blanks, unchanged) of one
document.  Every word covered by a window that also starts in a document with a
smaller id is removed.

How it runs:

1. Each task cuts its documents into windows.  A window seen before within the
   same few megabytes of text, in a document with a smaller id, is settled at
   once, so a passage that a third of all documents share leaves each task only
   once per slice.
2. The other windows travel in segments: runs of windows with the same anchor,
   the least hash of three consecutive words in the window.  Equal windows have
   equal anchors, so they meet in the same shard whatever document they are in.
3. Each shard indexes the segments whose anchor occurs in several documents in a
   compressed FM-index and streams all of them through it by backward search.
   A window's matches give the first document that holds it.
4. The removed windows return to their documents, whose texts travel once,
   compressed, and meet them in a bucket of documents.

Words travel as 32-bit hashes: two windows that differ in one word only are
mistaken for each other with a chance of one in four billion.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.fm_index import FMIndex
from sensorlake.llm.words import BETWEEN_BLANKS, gram_hashes, runs, slices, spans, split_words, whole_grams

ANCHOR_WORDS = 3
#: Runs of windows: documents, first windows, numbers of windows and, if undecided, words.
_RUNS = "shard int, doc_ids binary, starts binary, sizes binary, words binary"
#: Per bucket of documents either such runs, all to be removed, or one document's text.
_BUCKETS = "bucket int, doc_ids binary, starts binary, sizes binary, doc_id long, text binary"


def drop_repeated_passages(documents: DataFrame, size: int = 13) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text, kept_sha256.

    ``documents`` needs doc_id and text; other columns are ignored.  A null or
    empty text has no words and keeps an empty text.  Rows that share a doc_id
    are judged alike and never remove each other's words; rows without one count as
    documents of their own after all others.  Texts shorter than
    ``size`` words stay whole.  ``kept_text`` is the words left, joined by one
    space, and ``kept_sha256`` the hash of its UTF-8 bytes.
    """
    if size < ANCHOR_WORDS:
        raise ValueError(f"a window needs at least {ANCHOR_WORDS} words")
    unnamed = F.lit(1 << 62) + F.monotonically_increasing_id()
    texts = documents.select(F.coalesce(F.col("doc_id").cast("long"), unnamed).alias("doc_id"), F.col("text").cast("string").alias("text"))
    shards = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    removed = (
        texts.mapInArrow(lambda batches: _cut(batches, size, shards), _RUNS)
        .repartition("shard")
        .mapInArrow(lambda batches: _search(batches, size, shards), _BUCKETS)
    )
    return (
        texts.mapInArrow(lambda batches: _pack_texts(batches, shards), _BUCKETS)
        .union(removed)
        .repartition("bucket")
        .sortWithinPartitions(F.col("text").isNotNull())
        .mapInArrow(
            lambda batches: _keep(batches, size),
            "doc_id long, n_words long, n_removed long, kept_text string, kept_sha256 string",
        )
        .withColumn("doc_id", F.when(F.col("doc_id") < 1 << 62, F.col("doc_id")))
    )


def _cut(batches: Iterator[pa.RecordBatch], size: int, shards: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text"):
            yield from _segments(piece.sort_by("doc_id"), size, shards)


def _segments(batch: pa.RecordBatch, size: int, shards: int) -> Iterator[pa.RecordBatch]:
    words = split_words(batch.column("text"), BETWEEN_BLANKS)
    starts = whole_grams(words.bounds, size)
    if not len(starts):
        return
    docs = batch.column("doc_id").to_numpy()[words.text_of_word()]
    _, first, which = np.unique(gram_hashes(words.hashes, size)[starts], return_index=True, return_inverse=True)
    settled = docs[starts[first]][which] < docs[starts]

    done = starts[settled]
    at, lengths = runs(done, docs[done])
    codes = words.hashes.astype(np.uint32)
    left = starts[~settled]
    anchors = _anchors(codes, size)[left]
    begin, counts = runs(left, docs[left], anchors)
    shard = (anchors[begin] % np.uint64(shards)).astype(np.int32)
    order = np.argsort(shard, kind="stable")
    begin, counts, shard = begin[order], counts[order], shard[order]
    bounds = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))

    offset = words.bounds[:-1][words.text_of_word()]
    if len(done):
        one = done[at]
        yield _packed("shard", [int(docs[one[0]] % shards)], [(docs[one], one - offset[one], lengths, None)])
    rows = []
    for low, high in zip(bounds[:-1], bounds[1:]):
        one, many = left[begin[low:high]], counts[low:high]
        rows.append((docs[one], one - offset[one], many, codes[spans(one, many + size - 1)].tobytes()))
    if rows:
        yield _packed("shard", shard[bounds[:-1]].tolist(), rows)


def _packed(name: str, keys: list[int], rows: list[tuple]) -> pa.RecordBatch:
    """One row per key with its runs of windows as compressed arrays."""
    press = zstandard.ZstdCompressor(level=1).compress
    columns = [pa.array(keys, pa.int32())]
    for k, kind in enumerate((np.int64, np.int32, np.int32)):
        columns.append(pa.array([press(row[k].astype(kind)) for row in rows], pa.binary()))
    columns.append(pa.array([row[3] for row in rows], pa.binary()))
    return pa.RecordBatch.from_arrays(columns, [name, "doc_ids", "starts", "sizes", "words"])


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    read = zstandard.ZstdDecompressor().decompress
    return tuple(np.frombuffer(read(row[k]), kind) for k, kind in (("doc_ids", np.int64), ("starts", np.int32), ("sizes", np.int32)))


def _anchors(codes: np.ndarray, size: int) -> np.ndarray:
    """Per window, the least hash of ``ANCHOR_WORDS`` consecutive words in it."""
    least, width, wanted = gram_hashes(codes.astype(np.uint64), ANCHOR_WORDS), 1, size - ANCHOR_WORDS + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


def _search(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    settled, parts = [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["words"] is None:
                settled.append(_unpacked(row))
            else:
                parts.append((*_unpacked(row), np.frombuffer(row["words"], np.uint32)))
    if parts:
        settled.append(_earlier_windows(*(np.concatenate(column) for column in zip(*parts)), size))
    if settled:
        yield from _by_bucket(*(np.concatenate(column) for column in zip(*settled)), buckets)


def _earlier_windows(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, codes: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of the windows that a document with a smaller id holds as well."""
    lengths = sizes.astype(np.int64) + size - 1
    begin = np.cumsum(lengths) - lengths
    anchors = _anchors(codes, size)[begin]

    # A segment whose anchor no other document has cannot match one.
    order = np.argsort(anchors, kind="stable")
    edges = np.flatnonzero(np.concatenate([[True], np.diff(anchors[order]) != 0]))
    low, high = np.minimum.reduceat(docs[order], edges), np.maximum.reduceat(docs[order], edges)
    shared = np.zeros(len(docs), bool)
    shared[order] = np.repeat(low < high, np.diff(np.append(edges, len(order))))
    if not shared.any():
        return docs[:0], starts[:0], sizes[:0]
    docs, starts, sizes, lengths, begin = docs[shared], starts[shared], sizes[shared], lengths[shared], begin[shared]
    codes = codes[spans(begin, lengths)]
    begin = np.cumsum(lengths) - lengths

    # Segments with equal words are indexed and searched once, for their first document.
    content = np.add.reduceat(gram_hashes(np.append(codes, 0).astype(np.uint64) + np.uint64(1) + spans(np.zeros_like(lengths), lengths + (np.arange(len(lengths)) == len(lengths) - 1)).astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F), 1), begin)
    _, kept, which = np.unique(content, return_index=True, return_inverse=True)
    first_doc = np.full(len(kept), np.iinfo(np.int64).max)
    np.minimum.at(first_doc, which, docs)
    found = _first_documents(codes, begin[kept], lengths[kept], first_doc, size)

    window_at = np.cumsum(sizes[kept]) - sizes[kept]
    segment = np.repeat(np.arange(len(docs)), sizes)
    earlier = found[spans(window_at[which], sizes)] < docs[segment]
    where = spans(starts, sizes)[earlier]
    owner = docs[segment[earlier]]
    at, many = runs(where, owner)
    return owner[at], where[at], many


def _first_documents(codes: np.ndarray, begin: np.ndarray, lengths: np.ndarray, docs: np.ndarray, size: int) -> np.ndarray:
    """For every window of the given segments, the first document that holds it."""
    _, symbols = np.unique(codes[spans(begin, lengths)], return_inverse=True)
    text = np.zeros(len(symbols) + len(lengths), np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    text[spans(starts, lengths)] = symbols + 1
    index = FMIndex(text, size)
    doc_of_row = np.repeat(docs, lengths + 1)[index.order]

    windows = spans(starts, lengths - size + 1)
    found = np.repeat(docs, lengths - size + 1)
    step = 1 << 16
    for low in range(0, len(windows), step):
        active = np.arange(low, min(low + step, len(windows)))
        last = text[windows[active] + size - 1]
        rows = index.before[last], index.before[last + 1]
        for k in range(size - 2, -1, -1):
            several = rows[1] - rows[0] > 1  # a single match is the window itself
            active = active[several]
            if not len(active):
                break
            rows = index.extend(text[windows[active] + k], rows[0][several], rows[1][several])
        if len(active):
            begins, which = np.unique(rows[0], return_inverse=True)
            ends = np.empty_like(begins)
            ends[which] = rows[1]
            edges = np.stack([begins, ends], axis=1).ravel()
            if edges[-1] == len(doc_of_row):
                edges = edges[:-1]
            found[active] = np.minimum.reduceat(doc_of_row, edges)[::2][which]
    return found


def _by_bucket(docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    if not len(docs):
        return
    bucket = docs % buckets
    order = np.argsort(bucket, kind="stable")
    edges = np.flatnonzero(np.diff(bucket[order], prepend=-1))
    rows = [(docs[own], starts[own], sizes[own], None) for own in np.split(order, edges[1:])]
    packed = _packed("bucket", bucket[order][edges].tolist(), rows).drop_columns(["words"])
    none = [pa.nulls(len(rows), pa.int64()), pa.nulls(len(rows), pa.binary())]
    yield pa.RecordBatch.from_arrays([*packed.columns, *none], [*packed.schema.names, "doc_id", "text"])


def _pack_texts(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    press = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        docs = batch.column("doc_id")
        none = pa.nulls(batch.num_rows, pa.binary())
        texts = pa.array([press(text.as_buffer() or b"") for text in batch.column("text").cast(pa.binary())], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs.to_numpy() % buckets, pa.int32()), none, none, none, docs, texts],
            ["bucket", "doc_ids", "starts", "sizes", "doc_id", "text"],
        )


def _keep(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Runs come first in a partition, then the texts they belong to."""
    read = zstandard.ZstdDecompressor().decompress
    parts, removed = [], None
    for batch in batches:
        first = batch.column("text").null_count
        parts += map(_unpacked, batch.slice(0, first).to_pylist())
        if first == batch.num_rows:
            continue
        if removed is None:
            columns = zip(*parts) if parts else [[np.empty(0, np.int64)]] * 3
            removed = [np.concatenate(column) for column in columns]
            order = np.argsort(removed[0], kind="stable")
            removed = [column[order] for column in removed]
            parts.clear()
        texts = pa.array([read(text.as_buffer()) for text in batch.column("text").slice(first)], pa.binary())
        whole = pa.record_batch([batch.column("doc_id").slice(first), texts.cast(pa.string())], ["doc_id", "text"])
        for piece in slices(whole, "text"):
            yield _kept_texts(piece, removed, size)


def _kept_texts(batch: pa.RecordBatch, removed: list[np.ndarray], size: int) -> pa.RecordBatch:
    words = split_words(batch.column("text"), BETWEEN_BLANKS)
    ids = batch.column("doc_id").to_numpy()
    low, high = np.searchsorted(removed[0], ids), np.searchsorted(removed[0], ids, "right")
    own = spans(low, high - low)
    first = np.repeat(words.bounds[:-1], high - low) + removed[1][own]
    change = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, first + removed[2][own] + size - 1, -1)
    kept = np.cumsum(change[:-1]) == 0

    # Copy the bytes of the kept words, each with the byte after it as a blank.
    starts, ends = words.starts[kept], words.ends[kept]
    text = np.append(words.data, np.uint8(0x20))[spans(starts, ends - starts + 1)]
    text[np.cumsum(ends - starts + 1) - 1] = 0x20
    total = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
    edges = np.concatenate([[0], np.cumsum(ends - starts + 1)])[total]
    texts = [text[a : max(a, b - 1)].tobytes() for a, b in zip(edges[:-1], edges[1:])]
    n_words = np.diff(words.bounds)
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"),
            pa.array(n_words),
            pa.array(n_words - np.diff(total)),
            pa.array(texts, pa.binary()).cast(pa.string()),
            pa.array([hashlib.sha256(text).hexdigest() for text in texts]),
        ],
        ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"],
    )
