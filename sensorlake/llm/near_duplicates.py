"""Group documents whose texts are copies or nearly so.

Texts are compared as weighted sets of five-word shingles, a shingle weighing
as often as it occurs.  DartMinHash signatures are cut into bands; texts that
agree in a band become candidates, and the exact weighted Jaccard similarity
decides.  Linked texts form a group.

Exact copies are folded into one text first.  In each band bucket a text is
compared with the bucket's first text only, so thousands of copies of one text
cost as many comparisons as there are copies, not their square.  Where a bucket
still holds several groups, texts of different groups are compared if they share
one of their rarest shingles: similar texts always do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.dart_minhash import signatures, unit_cells
from sensorlake.llm.tables import saved
from sensorlake.llm.words import LETTERS_AND_DIGITS, Words, comparable, gram_hashes, mix, slices, split_words, whole_grams

SHINGLE_WORDS = 5
#: Counters, of 4 bytes each, in which shingles are counted to tell rare from frequent.
COUNTERS = 1 << 18


def near_duplicate_groups(documents: DataFrame, threshold: float = 0.8, bands: int = 20, band_size: int = 5) -> DataFrame:
    """One row per document: doc_id, group_id (the least doc_id of its group), copies.

    ``documents`` needs a unique doc_id and text; other columns are ignored.
    ``copies`` counts the documents with the very same words.  Case and
    punctuation are ignored.  Texts under five words only match texts with the
    same words.  A text without words, null ones included, is its own group.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), comparable("text").alias("text"))
    sketches = saved(
        texts.mapInArrow(lambda batches: _sketch(batches, bands, band_size), "doc_id long, content binary, bands array<long>"),
        "sketches",
    )
    contents = saved(
        sketches.where("content is not null")
        .groupBy("content")
        .agg(F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"), F.count("*").alias("copies")),
        "contents",
    )
    buckets = contents.select("first_id", F.explode("bands").alias("band"))
    centers = buckets.groupBy("band").agg(F.min("first_id").alias("center"), F.count("*").alias("size")).where("size > 1")
    shared = saved(buckets.join(centers.drop("size"), "band"), "buckets")
    # Saved ids and pairs have a known size: where they are small, texts need not be shuffled.
    chosen = saved(shared.select(F.col("first_id").alias("doc_id")).distinct(), "chosen")
    candidates = saved(texts.join(chosen, "doc_id"), "candidates")

    # Most texts are linked by the center they share most bands with.  After that,
    # pairs within a group are settled and need no comparison.
    pairs = saved(shared.where("first_id != center").groupBy("first_id", F.col("center").alias("other_id")).count(), "pairs")
    likely = pairs.groupBy("first_id").agg(F.max_by("other_id", F.struct("count", "other_id")).alias("other_id"))
    links = saved(similar_pairs(likely, candidates, threshold), "links")
    groups = connected(links)
    open_pairs = between_groups(pairs.join(likely, ["first_id", "other_id"], "left_anti"), groups)
    more = saved(similar_pairs(open_pairs, candidates, threshold), "links")
    if not more.isEmpty():
        links = links.union(more)
        groups = connected(links)

    # Buckets that still hold several groups: their texts may be linked past the center.
    grouped = shared.join(groups, shared.first_id == groups.doc_id, "left").select("band", "first_id", "center", F.coalesce("group_id", "first_id").alias("group_id"))
    mixed = grouped.where("first_id != center").groupBy("band").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high")).where("low < high")
    crowd = grouped.join(mixed, "band").select(F.col("first_id").alias("doc_id"), "group_id").distinct()
    across = pairs_across_groups(candidates.join(crowd, "doc_id"), threshold).join(pairs, ["first_id", "other_id"], "left_anti")
    more = saved(similar_pairs(across, candidates, threshold), "links")
    if not more.isEmpty():
        groups = connected(links.union(more))

    labelled = contents.join(groups, contents.first_id == groups.doc_id, "left").select(
        "content", "copies", F.coalesce("group_id", "first_id").alias("group_id")
    )
    return sketches.join(labelled, "content", "left").select(
        "doc_id", F.coalesce("group_id", "doc_id").alias("group_id"), F.coalesce("copies", F.lit(1)).alias("copies")
    )


def keep_one_of_each_group(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``documents`` without near-copies: the least doc_id of each group stays.

    All columns are kept.  Rows without a doc_id stay, and rows that repeat the
    same doc_id stay or go together.
    """
    known = documents.where("doc_id is not null").select("doc_id", "text")
    copies = near_duplicate_groups(known, threshold).where("doc_id != group_id").select("doc_id")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes and the text each belongs to; a short text is one shingle."""
    owners = words.text_of_word()
    starts = whole_grams(words.bounds, SHINGLE_WORDS)
    sizes = np.diff(words.bounds)
    short = np.flatnonzero((sizes > 0) & (sizes < SHINGLE_WORDS))
    grams = gram_hashes(words.hashes, SHINGLE_WORDS)[starts]
    return np.concatenate([grams, _contents(words)[0][short]]), np.concatenate([owners[starts], short])


def _contents(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of each text's sequence of words."""
    place = (np.arange(len(words.hashes)) - words.bounds[:-1][words.text_of_word()]).astype(np.uint64)
    out = []
    for odd in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words.hashes ^ mix(place * np.uint64(odd))), dtype=np.uint64)])
        out.append(mix(total[words.bounds[1:]] - total[words.bounds[:-1]]))
    return out[0], out[1]


def _sketch(batches: Iterator[pa.RecordBatch], bands: int, band_size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text"):
            words = split_words(piece.column("text"), LETTERS_AND_DIGITS)
            sets = piece.num_rows
            elements, owners = shingles(words)
            values = signatures(unit_cells(elements, owners), owners, sets, bands * band_size)
            keys = np.zeros((sets, bands), np.uint64)
            for k in range(band_size):
                keys = mix(keys + values[:, k::band_size])
            keys = mix(keys + np.arange(bands, dtype=np.uint64))
            empty = np.diff(words.bounds) == 0
            contents = np.stack(_contents(words), axis=1)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id"),
                    pa.array([None if none else row.tobytes() for none, row in zip(empty, contents)], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(sets + 1, dtype=np.int32) * bands, keys.view(np.int64).ravel()),
                ],
                ["doc_id", "content", "bands"],
            )


def pairs_across_groups(texts: DataFrame, threshold: float) -> DataFrame:
    """Pairs of texts of different groups that may reach the similarity: first_id > other_id.

    ``texts`` has doc_id, text and group_id.  With its shingles sorted from rare
    to frequent, a text of weight ``n`` can lack at most ``n - threshold * n`` of
    them in a similar text, so the first shingle that both hold comes early in
    both.  How early bounds what they can share; no similar pair is left out.
    """
    counts = (
        texts.mapInArrow(_count_shingles, "counts binary")
        .rdd.map(lambda row: np.frombuffer(row.counts, np.uint32))
        .treeAggregate(np.zeros(COUNTERS, np.uint32), np.add, np.add)
    )
    rare = saved(
        texts.mapInArrow(lambda batches: _rarest(batches, counts, threshold), "doc_id long, group_id long, shingle long, place long, weight long"),
        "rare_shingles",
    )
    # Texts of a shingle's largest group meet those of other groups only.
    largest = rare.groupBy("shingle", "group_id").count().groupBy("shingle").agg(F.max_by("group_id", F.struct("count", "group_id")).alias("largest"), F.count("*").alias("groups"))
    outside = rare.join(largest.where("groups > 1"), "shingle").where("group_id != largest").drop("largest", "groups")
    other = rare.select("shingle", *(F.col(name).alias(f"other_{name}") for name in ("doc_id", "group_id", "place", "weight")))
    reachable = F.least(F.col("weight") - F.col("place"), F.col("other_weight") - F.col("other_place"))
    needed = threshold / (1 + threshold) * (F.col("weight") + F.col("other_weight"))
    return (
        outside.join(other, (outside.shingle == other.shingle) & (F.col("group_id") != F.col("other_group_id")) & (reachable >= needed - 1e-6))
        .select(F.greatest("doc_id", "other_doc_id").alias("first_id"), F.least("doc_id", "other_doc_id").alias("other_id"))
        .distinct()
    )


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNTERS, np.uint32)
    for batch in batches:
        for piece in slices(batch, "text"):
            cells = unit_cells(*shingles(split_words(piece.column("text"), LETTERS_AND_DIGITS)))
            counts += np.bincount((cells % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
    yield pa.RecordBatch.from_arrays([pa.array([counts.tobytes()], pa.binary())], ["counts"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text"):
            elements, owners = shingles(split_words(piece.column("text"), LETTERS_AND_DIGITS))
            cells = unit_cells(elements, owners)
            order = np.lexsort((cells, counts[(cells % np.uint64(COUNTERS)).astype(np.int64)], owners))
            cells, owners = cells[order], owners[order]
            weights = np.bincount(owners, minlength=piece.num_rows)
            places = np.arange(len(cells)) - (np.cumsum(weights) - weights)[owners]
            early = places <= (1 - threshold) * weights[owners] + 1e-6
            owners = owners[early]
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id").take(pa.array(owners)),
                    piece.column("group_id").take(pa.array(owners)),
                    pa.array(cells[early].view(np.int64)),
                    pa.array(places[early]),
                    pa.array(weights[owners]),
                ],
                ["doc_id", "group_id", "shingle", "place", "weight"],
            )


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose texts are not in one group yet."""
    for side in ("first", "other"):
        own = groups.select(F.col("doc_id").alias(f"{side}_id"), F.col("group_id").alias(f"{side}_group"))
        pairs = pairs.join(own, f"{side}_id", "left")
    apart = F.coalesce("first_group", "first_id") != F.coalesce("other_group", "other_id")
    return pairs.where(apart).select("first_id", "other_id")


def similar_pairs(pairs: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """The (first_id, other_id) pairs whose texts reach the similarity; ``texts`` has each doc_id once."""
    pairs = saved(pairs, "pairs")
    first = texts.select(F.col("doc_id").alias("first_id"), F.col("text").alias("first_text"))
    other = texts.select(F.col("doc_id").alias("other_id"), F.col("text").alias("other_text"))
    return (
        pairs.join(first, "first_id")
        .join(other, "other_id")
        .mapInArrow(_similarities, "first_id long, other_id long, similarity double")
        .where(F.col("similarity") >= threshold)
    )


def _similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "first_text"):
            sides = [shingles(split_words(piece.column(name), LETTERS_AND_DIGITS)) for name in ("first_text", "other_text")]
            yield pa.RecordBatch.from_arrays(
                [piece.column("first_id"), piece.column("other_id"), pa.array(weighted_jaccard(*sides[0], *sides[1], piece.num_rows))],
                ["first_id", "other_id", "similarity"],
            )


def weighted_jaccard(left: np.ndarray, left_owner: np.ndarray, right: np.ndarray, right_owner: np.ndarray, rows: int) -> np.ndarray:
    """Similarity of the left and right multiset of every row."""
    owner = np.concatenate([left_owner, right_owner])
    keys = mix(np.concatenate([left, right]) ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    _, first, which = np.unique(keys, return_index=True, return_inverse=True)
    lefts = np.bincount(which[: len(left)], minlength=len(first))
    rights = np.bincount(which[len(left) :], minlength=len(first))
    both = np.bincount(owner[first], np.minimum(lefts, rights), rows)
    either = np.bincount(owner[first], np.maximum(lefts, rights), rows)
    return np.divide(both, either, out=np.zeros(rows), where=either > 0)


def connected(links: DataFrame) -> DataFrame:
    """Connected components: doc_id and group_id, the least doc_id it is linked to.

    Each round takes the least group among a document's neighbours, then the
    group of that group, until nothing changes.
    """
    edges = saved(
        links.select(F.col("first_id").alias("doc_id"), F.col("other_id").alias("near_id")).union(links.select("other_id", "first_id")),
        "edges",
    )
    groups = saved(edges.groupBy("doc_id").agg(F.least("doc_id", F.min("near_id")).alias("group_id")), "groups")
    while True:
        near = edges.join(groups.withColumnRenamed("doc_id", "near_id"), "near_id").groupBy("doc_id").agg(F.min("group_id").alias("near_group"))
        step = groups.join(near, "doc_id").select("doc_id", F.col("group_id").alias("old"), F.least("group_id", "near_group").alias("via"))
        head = groups.select(F.col("doc_id").alias("via"), F.col("group_id").alias("head"))
        step = saved(step.join(head, "via").select("doc_id", "old", F.least("via", "head").alias("group_id")), "groups")
        groups = step.select("doc_id", "group_id")
        if step.where("old != group_id").isEmpty():
            return groups
