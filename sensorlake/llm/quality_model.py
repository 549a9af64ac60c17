"""Train a text-quality classifier without hand-made labels.

Heuristic labellers vote on every document: good, bad, or nothing.  They overlap
and err.  Expectation-maximisation over how often each combination of votes
occurs in the whole corpus estimates how accurate each labeller is, and from
that the chance that a document is bad given its votes.  Those chances are the
labels for a linear scorer over hashed character trigrams, which also judges
texts on which the labellers abstain.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import BETWEEN_BLANKS, Words, slices, split_words

BUCKETS = 1 << 16
#: Hash bucket counting words that repeat the word before them.
_REPEATED = 0
_SCALE = 30.0
#: Shorter texts are scored as if they had this many bytes: they give less evidence.
_LEAST_BYTES = 200

_BYTES = np.arange(256)
_CAPITAL = (_BYTES >= 65) & (_BYTES <= 90)
_LETTER = _CAPITAL | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 0x80)
_SYMBOL = np.isin(_BYTES, list(b"#*$%&|<>{}[]=+~^\\/@_`"))
_SHOUT = np.isin(_BYTES, list(b"!?"))
_STOP = np.isin(_BYTES, list(b".!?"))

#: Per labeller, the statistic below which it votes good and above which bad.
LABELLERS = {
    "symbols": (0.005, 0.05),  # symbols per byte
    "capitals": (0.10, 0.40),  # capitals per letter
    "shouting": (0.005, 0.03),  # exclamation and question marks per byte
    "repeats": (0.02, 0.20),  # words equal to the word before them
    "stuck": (0.005, 0.10),  # words equal to both words before them
    "marked": (0.02, 0.15),  # words that end in a symbol
    "wordless": (0.02, 0.15),  # words without any letter
    "rambling": (40.0, 120.0),  # words per full stop, exclamation or question mark
}
#: Labellers are taken to call at most this share of good texts bad.
FALSE_ALARMS = 0.01
_ABSTAIN, _GOOD, _BAD = 0, 1, 2
_PLACES = 3 ** np.arange(len(LABELLERS))


class QualityModel(NamedTuple):
    weights: np.ndarray
    bias: float
    bad_by_votes: np.ndarray  # chance of being bad for each combination of votes
    accuracies: dict[str, tuple[float, float]]  # per labeller, right on good and on bad texts


def fit_quality_model(documents: DataFrame, training_documents: int = 5_000) -> QualityModel:
    """Fit on ``documents`` (doc_id, text).

    Votes are counted over all documents.  The linear scorer is fitted on about
    ``training_documents`` of them, chosen by a hash of doc_id, so the driver
    holds a bounded number of hashed texts.  With no documents the model finds
    every text good.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    counts = texts.select(_votes_column("text").alias("votes")).groupBy("votes").count().toArrow()
    by_votes = np.zeros(3 ** len(LABELLERS))
    by_votes[counts.column("votes").to_numpy()] = counts.column("count").to_numpy()
    bad, accuracies = _estimate(by_votes)

    share = min(1.0, training_documents / max(1.0, by_votes.sum()))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = chosen.mapInArrow(_features, "votes int, buckets array<int>, amounts array<float>").toArrow().combine_chunks()
    if not rows.num_rows:
        return QualityModel(np.zeros(BUCKETS, np.float32), 10.0, bad, accuracies)
    weights, bias = _fit(rows, 1 - bad[rows.column("votes").to_numpy()])
    return QualityModel(weights, bias, bad, accuracies)


def quality_score(model: QualityModel, text: Column | str) -> Column:
    """Chance that a text is good, from 0 to 1; null for texts without words."""
    weights, bias = model.weights, model.bias

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        parts = [_score(piece, weights, bias) for piece in slices(pa.record_batch([column], ["text"]), "text")]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.float64())

    return score(F.col(text).cast("string") if isinstance(text, str) else text)


def keep_good_documents(documents: DataFrame, threshold: float = 0.5, training_documents: int = 5_000) -> DataFrame:
    """The documents the model scores at ``threshold`` or more, all columns kept.

    A document without words has no score and is rejected.
    """
    model = fit_quality_model(documents, training_documents)
    return documents.where(quality_score(model, "text") >= threshold)


def _votes_column(text: str) -> Column:
    @F.arrow_udf("int")
    def votes(column: pa.Array) -> pa.Array:
        parts = [_votes(split_words(piece.column("text"), BETWEEN_BLANKS)) for piece in slices(pa.record_batch([column], ["text"]), "text")]
        return pa.array(np.concatenate(parts) if parts else [], pa.int32())

    return votes(text)


def _per_text(marks: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """How many marks are set in each text."""
    return np.diff(np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])[edges])


def _repeats(words: Words) -> np.ndarray:
    """Which words equal the word before them in the same text."""
    out = np.zeros(len(words.hashes), bool)
    out[1:] = words.hashes[1:] == words.hashes[:-1]
    out[words.bounds[:-1][np.diff(words.bounds) > 0]] = False
    return out


def _votes(words: Words) -> np.ndarray:
    """Every text's votes as one number in base three, a digit per labeller."""
    sizes = np.diff(words.bounds)
    edges = np.append(words.starts, len(words.data))[words.bounds]
    letters = np.concatenate([[0], np.cumsum(_LETTER[words.data], dtype=np.int64)])
    n_bytes, n_letters = np.diff(edges), np.diff(letters[edges])

    def share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    repeated = _repeats(words)
    stuck = repeated & np.concatenate([[False], repeated[:-1]]) if len(repeated) else repeated
    statistics = {
        "symbols": share(_per_text(_SYMBOL[words.data], edges), n_bytes),
        "capitals": share(_per_text(_CAPITAL[words.data], edges), n_letters),
        "shouting": share(_per_text(_SHOUT[words.data], edges), n_bytes),
        "repeats": share(_per_text(repeated, words.bounds), sizes),
        "stuck": share(_per_text(stuck, words.bounds), sizes),
        "marked": share(_per_text(_SYMBOL[words.data[words.ends - 1]], words.bounds), sizes),
        "wordless": share(_per_text(letters[words.ends] == letters[words.starts], words.bounds), sizes),
        "rambling": share(sizes, _per_text(_STOP[words.data], edges)),
    }
    out = np.zeros(len(sizes), np.int64)
    for place, (name, (good, bad)) in zip(_PLACES, LABELLERS.items()):
        value = statistics[name]
        out += place * np.where(value >= bad, _BAD, np.where(value <= good, _GOOD, _ABSTAIN))
    return np.where(sizes > 0, out, 0)


def _estimate(by_votes: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, dict[str, tuple[float, float]]]:
    """Expectation-maximisation with independent votes given the true class.

    Returns the chance of being bad per combination of votes, and each
    labeller's accuracy on good and on bad texts where it votes.
    """
    votes = np.arange(len(by_votes))[:, None] // _PLACES % 3
    # Labellers look for different faults, so one bad vote starts as a suspicion.
    bad = np.where((votes == _BAD).any(axis=1), 0.9, np.where((votes == _GOOD).any(axis=1), 0.05, 0.5))
    chances = np.empty((2, len(LABELLERS), 3))
    for _ in range(rounds):
        for k, belief in enumerate((1 - bad, bad)):
            weight = by_votes * belief
            for labeller in range(len(LABELLERS)):
                seen = np.bincount(votes[:, labeller], weight, 3) + 0.1
                seen /= seen.sum()
                if k == 0 and seen[_BAD] > FALSE_ALARMS:
                    seen *= (1 - FALSE_ALARMS) / (1 - seen[_BAD])
                    seen[_BAD] = FALSE_ALARMS
                chances[k, labeller] = seen
        prior = np.array([(by_votes * (1 - bad)).sum() + 1, (by_votes * bad).sum() + 1])
        logs = np.log(prior / prior.sum()) + np.stack(
            [np.log(chances[k, np.arange(len(LABELLERS)), votes]).sum(axis=1) for k in (0, 1)], axis=1
        )
        before, bad = bad, 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
        if np.abs(bad - before).max() < 1e-6:
            break
    right = {
        name: tuple(float(chances[k, labeller, vote] / chances[k, labeller, 1:].sum()) for k, vote in enumerate((_GOOD, _BAD)))
        for labeller, name in enumerate(LABELLERS)
    }
    return bad, right


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Hash bucket of the three bytes from each byte on."""
    wide = data.astype(np.uint32)
    codes = wide[:-2] | wide[1:-1] << np.uint32(8) | wide[2:] << np.uint32(16)
    return np.maximum((codes * np.uint32(2_654_435_761)) >> np.uint32(16), 1)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch, "text"):
            words = split_words(piece.column("text"), BETWEEN_BLANKS)
            edges = np.append(words.starts, len(words.data))[words.bounds]
            repeated = _per_text(_repeats(words), words.bounds)
            buckets, amounts = [], []
            for low, high, again in zip(edges[:-1], edges[1:], repeated):
                found, counts = np.unique(_trigrams(words.data[low:high]) if high - low > 2 else np.empty(0, np.uint32), return_counts=True)
                buckets.append(np.append(found, _REPEATED).astype(np.int32))
                amounts.append((np.append(counts, again) * _SCALE / max(_LEAST_BYTES, high - low)).astype(np.float32))
            yield pa.RecordBatch.from_arrays(
                [pa.array(_votes(words), pa.int32()), pa.array(buckets, pa.list_(pa.int32())), pa.array(amounts, pa.list_(pa.float32()))],
                ["votes", "buckets", "amounts"],
            )


def _fit(rows: pa.Table, good: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by full-batch Adam steps."""
    lists = rows.column("buckets").combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    buckets = lists.flatten().to_numpy()
    amounts = rows.column("amounts").combine_chunks().flatten().to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    used, column = np.unique(buckets, return_inverse=True)
    weights, slope, square = np.zeros(len(used) + 1), np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for k in range(1, rounds + 1):
        score = np.bincount(row, amounts * weights[column], len(sizes)) + weights[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - good) / len(sizes)
        step = np.append(np.bincount(column, amounts * error[row], len(used)), error.sum()) + 1e-6 * weights
        slope, square = 0.9 * slope + 0.1 * step, 0.99 * square + 0.01 * step**2
        weights -= 0.1 * (slope / (1 - 0.9**k)) / (np.sqrt(square / (1 - 0.99**k)) + 1e-9)
    out = np.zeros(BUCKETS, np.float32)
    out[used] = weights[:-1]
    return out, float(weights[-1])


def _score(batch: pa.RecordBatch, weights: np.ndarray, bias: float) -> pa.Array:
    words = split_words(batch.column("text"), BETWEEN_BLANKS)
    edges = np.append(words.starts, len(words.data))[words.bounds]
    values = np.zeros(len(words.data) + 1)
    if len(words.data) > 2:
        values[1:-2] = weights[_trigrams(words.data)]
    total = np.cumsum(values)
    ends = np.maximum(edges[1:] - 2, edges[:-1])
    score = total[ends] - total[edges[:-1]] + weights[_REPEATED] * _per_text(_repeats(words), words.bounds)
    score = bias + score * _SCALE / np.maximum(_LEAST_BYTES, np.diff(edges))
    return pa.array(1 / (1 + np.exp(-np.clip(score, -50, 50))), mask=np.diff(words.bounds) == 0)
