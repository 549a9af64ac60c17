"""Draw the documents that are most like a target corpus.

Texts are bags of hashed one- and two-word features.  A feature bucket gains by
how much more frequent it is in the target than in the documents; a document's
weight is the mean gain of its features.  Gumbel noise, fixed by the document's
id, turns "take the highest scores" into sampling without replacement in
proportion to the weights.

The lowest score that is drawn is found without sorting all scores: quantile
sketches bracket it, exact counts outside the bracket prove or correct that, and
only what is left inside is sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.tables import saved
from sensorlake.llm.words import LETTERS_AND_DIGITS, slices, text_bytes, word_spans

BUCKETS = 10_000
#: Texts with fewer words are weighed but never drawn.
LEAST_WORDS = 20
#: At most this many different values are sorted in one task.
SORTED_VALUES = 100_000

#: CRC-32 of a single byte, for the reflected polynomial 0xEDB88320.
_CRC = np.array([zlib.crc32(bytes([byte])) ^ zlib.crc32(b"\0") for byte in range(256)], np.uint32)


def draw_like_target(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score, rank.

    ``rank`` counts the drawn documents from the highest score on and is null for
    all others; equal scores rank by doc_id.  Drawn are ``percent`` of the
    documents with at least ``LEAST_WORDS`` words.  Both frames need text, and
    documents a doc_id; other columns are ignored.  Null and empty texts have no
    features and weight 0.  A document without a doc_id has no score and is not
    drawn.  Rows that repeat a doc_id and a text are drawn together.
    """
    gains = bucket_gains(_counts(documents), _counts(target))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    weighed = texts.mapInArrow(lambda batches: _weigh(batches, gains), "doc_id long, n_features long, weight long")
    scored = saved(weighed.withColumn("score", F.col("weight") + gumbel_noise("doc_id", seed)), "scored")
    long_enough = F.col("n_features") >= 2 * LEAST_WORDS - 1  # n words have 2n - 1 features
    fit = scored.where(long_enough & F.col("score").isNotNull())
    wanted = percent * fit.count() // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))

    lowest, missing = nth_value(fit.select((-F.col("score")).alias("value")), wanted)
    tied = fit.where(F.col("score") == -lowest)
    last_id, _ = nth_value(tied.select(F.col("doc_id").alias("value")), missing)
    taken = long_enough & ((F.col("score") > -lowest) | ((F.col("score") == -lowest) & (F.col("doc_id") <= last_id)))
    drawn = ranked(scored.where(taken), [F.col("score").desc(), F.col("doc_id")])
    return drawn.unionByName(scored.where(~F.coalesce(taken, F.lit(False))).withColumn("rank", F.lit(None).cast("long")))


def bucket_gains(counts: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more frequent each bucket is in the target."""
    counts, target = counts.astype(float), target.astype(float)
    ratio = (target + 1) * (counts.sum() + BUCKETS) / ((counts + 1) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gumbel_noise(doc_id: str, seed: int) -> Column:
    """A thousand times a Gumbel-distributed number that only depends on the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(doc_id).cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform))).cast("long")


def nth_value(values: DataFrame, place: int) -> tuple[int, int]:
    """The value at a place (from 1) of the ascending order, and its place among equals.

    ``values`` has one whole-number column, ``value``.
    """
    inside, below, count = values, 0, values.count()
    margin = 0.001
    while True:
        share = (place - below) / count
        sketched = F.percentile_approx("value", [max(0.0, share - margin), min(1.0, share + margin)], 10_000)
        low, high = inside.agg(sketched).first()[0]
        bracket = F.col("value").between(low, high)
        before, within, different = values.agg(
            F.count_if(F.col("value") < low), F.count_if(bracket), F.approx_count_distinct(F.when(bracket, F.col("value")))
        ).first()
        if not before < place <= before + within:
            margin *= 8  # the place lies outside: widen the bracket
        elif different > SORTED_VALUES:
            inside, below, count = values.where(bracket), before, within
        else:
            upto = F.sum("count").over(Window.orderBy("value")) + before
            counts = values.where(bracket).groupBy("value").count().withColumn("upto", upto)
            value, equal, upto = counts.where(F.col("upto") >= place).orderBy("value").first()
            return value, place - (upto - equal)


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """``rows`` with their place in a total order as ``rank``, from 1, without sorting in one task."""
    place = F.monotonically_increasing_id()  # the partition's number, then the row's, in 33 bits
    slices = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = saved(rows.repartitionByRange(slices, *order).sortWithinPartitions(*order).withColumn("place", place), "ordered")
    part = F.shiftright("place", 33)
    sizes = ordered.groupBy(part.alias("part")).count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = F.broadcast(sizes.select("part", before.alias("before")))  # one row per partition
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ordered.withColumn("part", part).join(earlier, "part").select(*rows.columns, rank.alias("rank"))


def feature_buckets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every feature of every text, and the text each belongs to."""
    data, offsets = text_bytes(pc.ascii_lower(column))
    starts, ends, bounds = word_spans(data, offsets, LETTERS_AND_DIGITS)
    owners = np.repeat(np.arange(len(column)), np.diff(bounds))
    words = crc32(data, starts, ends, np.zeros(len(starts), np.uint32))
    paired = np.flatnonzero(owners[1:] == owners[:-1])
    blank = np.full(1, 0x20, np.uint8)
    spaced = crc32(blank, np.zeros(len(paired), np.int64), np.ones(len(paired), np.int64), words[paired])
    pairs = crc32(data, starts[paired + 1], ends[paired + 1], spaced)
    return np.concatenate([words, pairs]) % BUCKETS, np.concatenate([owners, owners[paired]])


def crc32(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of many byte spans at once, each continuing the value ``before``."""
    state = ~before
    going = np.arange(len(starts))
    for step in range(48):
        going = going[starts[going] + step < ends[going]]
        if not len(going):
            return ~state
        now = state[going]
        state[going] = _CRC[(now ^ data[starts[going] + step]) & 0xFF] ^ (now >> 8)
    state = ~state
    for long in going:  # few words are longer
        state[long] = zlib.crc32(data[starts[long] + 48 : ends[long]], int(state[long]))
    return state


def _counts(texts: DataFrame) -> np.ndarray:
    counted = texts.select(F.col("text").cast("string").alias("text")).mapInArrow(_count, "bucket int, count long")
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, count in counted.groupBy("bucket").agg(F.sum("count")).collect():
        counts[bucket] = count
    return counts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for piece in slices(batch, "text"):
            counts += np.bincount(feature_buckets(piece.column("text"))[0], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(counts)], ["bucket", "count"])


def _weigh(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text"):
            buckets, owners = feature_buckets(piece.column("text"))
            features = np.bincount(owners, minlength=piece.num_rows)
            total = np.bincount(owners, gains[buckets], piece.num_rows).astype(np.int64)
            weights = total // np.maximum(features, 1)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(features), pa.array(weights)], ["doc_id", "n_features", "weight"])
