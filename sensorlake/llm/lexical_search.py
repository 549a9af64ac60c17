"""Rank documents for short texts by the words they share.

The score is a BM25-like sum in whole numbers, so it is the same on every
machine.  Each task puts its documents into grids of terms by documents, whose
cells hold what a term adds to a document's score.  A K2-treap over the grid
leads to an item's best documents without scoring the others, and what one grid
found is the bar for the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.k2_treap import K2Treap
from sensorlake.llm.words import LETTERS_AND_DIGITS, slices, split_words

#: Items are looked up together up to this many bytes of text.
ITEM_BYTES = 8 << 20
#: Cells of one grid; it bounds a task's memory.
GRID_CELLS = 2_000_000


class Items(NamedTuple):
    """Items and their terms; those of item ``i`` are ``terms[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    terms: np.ndarray  #: places in the vocabulary, each once per item
    bounds: np.ndarray
    vocabulary: np.ndarray  #: ascending 64-bit hashes of the terms


def search_documents(documents: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Each item's ``k`` best documents with a positive score: item_id, rank, doc_id, score.

    Equal scores rank by doc_id.  Terms are runs of letters, digits and non-ASCII
    characters; only A to Z are lower-cased.  ``documents`` needs doc_id and text,
    ``items`` item_id and text; other columns are ignored.  Null and empty texts
    have no terms.  Items without an item_id are left out, and rows that repeat
    one are a single item.  Documents without a doc_id count in the statistics but
    are not found; rows that repeat a doc_id rank each.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = [_best_documents(texts, block, k) for block in _blocks(items)]
    if not found:
        return documents.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    order = Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _blocks(items: DataFrame) -> Iterator[Items]:
    joined = items.where("item_id is not null").groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    ids, texts, size = [], [], 0
    for item_id, text in joined.toLocalIterator():
        ids.append(item_id)
        texts.append(text)
        size += len(text)
        if size > ITEM_BYTES:
            yield _items(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield _items(ids, texts)


def _items(ids: list[int], texts: list[str]) -> Items:
    words = split_words(pc.ascii_lower(pa.array(texts, pa.string())), LETTERS_AND_DIGITS)
    vocabulary, terms = np.unique(words.hashes, return_inverse=True)
    pairs = np.unique(words.text_of_word() * len(vocabulary) + terms)
    owners = pairs // max(1, len(vocabulary))
    return Items(np.array(ids), pairs % max(1, len(vocabulary)), np.searchsorted(owners, np.arange(len(ids) + 1)), vocabulary)


def _best_documents(texts: DataFrame, items: Items, k: int) -> DataFrame:
    vocabulary = items.vocabulary
    counted = texts.select("text").mapInArrow(lambda batches: _count(batches, vocabulary), "term int, documents long, words long")
    holding = np.zeros(len(vocabulary), np.int64)
    documents = words = 0
    for term, some, length in counted.groupBy("term").agg(F.sum("documents"), F.sum("words")).collect():
        if term < 0:
            documents, words = some, length
        else:
            holding[term] = some
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
    return texts.where("doc_id is not null").mapInArrow(
        lambda batches: _search(batches, items, weights, documents, words, k), "item_id long, doc_id long, score long"
    )


def _postings(column: pa.Array, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of occurrences of every known term; and the texts' lengths."""
    words = split_words(pc.ascii_lower(column), LETTERS_AND_DIGITS)
    lengths = np.diff(words.bounds)
    if not len(vocabulary):
        return (np.empty(0, np.int64),) * 3 + (lengths,)
    places = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    known = vocabulary[places] == words.hashes
    pairs, times = np.unique(words.text_of_word()[known] * len(vocabulary) + places[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), times, lengths


def _count(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """In how many texts each term occurs; term -1 has the texts with a term and all words."""
    holding = np.zeros(len(vocabulary), np.int64)
    documents = words = 0
    for batch in batches:
        for piece in slices(batch, "text"):
            _, terms, _, lengths = _postings(piece.column("text"), vocabulary)
            holding += np.bincount(terms, minlength=len(vocabulary))
            documents += np.count_nonzero(lengths)
            words += int(lengths.sum())
    columns = [np.arange(-1, len(vocabulary), dtype=np.int32), np.append(documents, holding), np.append(words, np.zeros_like(holding))]
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["term", "documents", "words"])


def _search(batches: Iterator[pa.RecordBatch], items: Items, weights: np.ndarray, documents: int, words: int, k: int) -> Iterator[pa.RecordBatch]:
    rows = np.empty(len(weights), np.int64)  # terms of like weight are neighbours in the grid
    rows[np.argsort(weights, kind="stable")] = np.arange(len(weights))
    best = [(np.empty(0, np.int64),) * 2] * len(items.ids)
    for ids, columns, terms, impacts in _grids(batches, items.vocabulary, weights, documents, words):
        tree = K2Treap(rows[terms], columns, impacts)
        for place, (known, scores) in enumerate(best):
            own = rows[items.terms[items.bounds[place] : items.bounds[place + 1]]]
            found, sums = tree.best(own, k, int(scores[-1]) if len(scores) == k else 1)
            if len(found):
                known, scores = np.concatenate([known, ids[found]]), np.concatenate([scores, sums])
                order = np.lexsort([known, -scores])[:k]
                best[place] = known[order], scores[order]
    sizes = [len(known) for known, _ in best]
    columns = [np.repeat(items.ids, sizes), *map(np.concatenate, zip(*best))]
    yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["item_id", "doc_id", "score"])


def _grids(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray, weights: np.ndarray, documents: int, words: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Documents' ids, and the column, term and impact of every cell, a bounded number at once."""
    held, cells = [], 0
    for batch in batches:
        for piece in slices(batch, "text"):
            owners, terms, times, lengths = _postings(piece.column("text"), vocabulary)
            mean_share = 10 + 90 * lengths * documents // max(1, words)
            impacts = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * mean_share[owners]))
            held.append((piece.column("doc_id").to_numpy(), lengths, owners, terms, impacts))
            cells += len(terms)
            if cells > GRID_CELLS:
                yield _grid(held)
                held, cells = [], 0
    if held:
        yield _grid(held)


def _grid(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    first = np.cumsum([0, *(len(ids) for ids, *_ in held)])
    ids, lengths, owners, terms, impacts = map(np.concatenate, zip(*held))
    owners += np.repeat(first[:-1], [len(own) for _, _, own, _, _ in held])
    order = np.argsort(lengths, kind="stable")  # texts of like length are neighbours in the grid
    columns = np.empty(len(ids), np.int64)
    columns[order] = np.arange(len(ids))
    positive = impacts > 0
    return ids[order], columns[owners[positive]], terms[positive], impacts[positive]
