"""Find licence notices in documents, paragraph by paragraph.

A logistic regression over hashed word n-grams tells licence families apart.  It
is trained on notices in many wordings, made from the templates below, and on
paragraphs of the corpus itself as the class "none".  Its temperature and the
score below which a paragraph counts as unknown are set on held-out examples.

The classifier reads line by line, since notices often stand between lines of other
text.  Neighbouring lines that it takes for parts of a notice are one paragraph, so
a notice may be wrapped.  A predicted family is reported only if the paragraph also
contains enough of one of the family's templates; other licence text is "unknown".
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.words import LETTERS_AND_DIGITS, Words, gram_hashes, runs, slices, split_words

#: Usual short notices of each licence family, as their texts recommend them.
TEMPLATES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "creative_commons": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Except where otherwise noted, content on this site is licensed under a CC BY-SA license",
    ],
    "all_rights_reserved": [
        "All rights reserved.",
        "Copyright 2020 by the authors. All rights reserved. No part of this publication may be reproduced",
    ],
}
#: Notices of licences without a family here: they teach what licence text is like.
OTHER_NOTICES = [
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License which accompanies this distribution",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose",
    "Distributed under the Boost Software License, Version 1.0. See the accompanying file or a copy at the address below",
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "The contents of this file are subject to the terms of the Common Development and Distribution License. You may not use this file except in compliance with the License",
]
#: Made-up sentences that use the words of licences for other things.
ORDINARY = [
    "He lost his driver's license and had to renew it at the office in town.",
    "The museum holds the rights to the film and to the photograph of the bridge.",
    "Permission to enter the garden was granted at the gate by an old man.",
    "The city reserved a table for the authors and charged them no fee.",
    "You may not use the lift in case of fire; take the stairs and follow the signs.",
    "The software on her computer was old, and she did not want to pay for a copy.",
    "The public library is free for any person who lives here, and all are welcome.",
    "A general in the army wrote the foundation a letter about the terms of the loan.",
    "She was free to work from home under the conditions that her office had set.",
    "They agreed on a version of the story and published it in the spring.",
]
FAMILIES = ["none", *TEMPLATES, "unknown"]
#: Licence text without a known template needs this many different words and this confidence.
UNKNOWN_WORDS, UNKNOWN_CONFIDENCE = 10, 0.95
BUCKETS = 1 << 15
_GRAMS = (1, 2, 3)
_FOUND = "doc_id long, paragraph int, family string, confidence double, similarity double, text string"


class LicenseModel(NamedTuple):
    weights: np.ndarray  # bucket, family
    bias: np.ndarray
    temperature: float
    least_confidence: float


def fit_license_model(documents: DataFrame, training_documents: int = 2_000, seed: int = 7) -> LicenseModel:
    """Fit on the templates and on paragraphs of about ``training_documents`` documents.

    The documents are chosen by a hash of doc_id.  Their paragraphs that hold
    most of a template are left out of the class "none".
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower(F.col("text").cast("string")).alias("text"))
    share = min(1.0, training_documents / max(1, texts.count()))
    chosen = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    # Five paragraphs of up to 60 words from each document bound what the driver holds.
    some = chosen.select(F.explode(F.slice(F.shuffle(F.split("text", "\n"), seed), 1, 5)).alias("text"))
    some = some.select(F.array_join(F.slice(F.split("text", " "), 1, 60), " ").alias("text")).where("text != ''")
    rng = np.random.default_rng(seed)
    paragraphs = some.toArrow().column("text").to_pylist()
    held = _similarities(split_words(pa.array(paragraphs, pa.string()), LETTERS_AND_DIGITS), _template_pairs()).max(axis=1) if paragraphs else np.empty(0)
    plain = [text for text, alike in zip(paragraphs, held) if alike < 0.5]
    examples = [(text, 0) for text in plain]
    fillers = np.array(" ".join(plain[:500]).split() or ["text"])
    for family, templates in enumerate([*TEMPLATES.values(), OTHER_NOTICES], start=1):
        examples += [(_reworded(rng, str(rng.choice(templates)).lower(), fillers), family) for _ in range(400)]
    examples += [(_reworded(rng, str(rng.choice(ORDINARY)).lower(), fillers), 0) for _ in range(400)]
    order = rng.permutation(len(examples))
    labels = np.array([examples[k][1] for k in order])
    row, bucket, amount = _features(split_words(pa.array([examples[k][0] for k in order]), LETTERS_AND_DIGITS))
    held_out = len(order) // 5
    train = row >= held_out
    weights, bias = _regress(row[train] - held_out, bucket[train], amount[train], labels[held_out:])
    scores = np.stack([np.bincount(row[~train], amount[~train] * weights[bucket[~train], k], held_out) for k in range(len(FAMILIES))], axis=1) + bias
    return LicenseModel(weights, bias, *_calibrate(scores, labels[:held_out]))


def license_notices(documents: DataFrame, model: LicenseModel, least_similarity: float = 0.8) -> DataFrame:
    """One row per paragraph with a licence notice.

    Columns: doc_id, paragraph (number of its first line, from 0), family,
    confidence, similarity (share of the best template's word pairs that the
    paragraph has) and text.  Licence text that fits no family, or of which the
    model is unsure, has the family "unknown".  Null and empty texts give no rows; a
    row without a doc_id is read like any other, and repeated rows are reported each.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(lambda batches: _scan(batches, model, least_similarity), _FOUND)


def _reworded(rng: np.random.Generator, template: str, fillers: np.ndarray) -> str:
    """A template with words left out or put in and other text around it."""
    words = [word for word in template.split() if rng.random() > 0.05]
    if len(words) > 12 and rng.random() < 0.3:  # a line of a wrapped notice
        start = int(rng.integers(0, len(words) - 8))
        words = words[start : start + int(rng.integers(8, 16))]
    around = [list(rng.choice(fillers, int(rng.integers(0, 12)))) if rng.random() < 0.4 else [] for _ in range(2)]
    return " ".join([*around[0], *words, *around[1]]) or template


def _features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash bucket and weight of every word n-gram; a text's weights sum to n-gram sizes."""
    owners, rows, buckets = words.text_of_word(), [], []
    for size in _GRAMS:
        hashes = gram_hashes(words.hashes, size)
        inside = owners[: len(hashes)] == owners[size - 1 :]
        rows.append(owners[: len(hashes)][inside])
        buckets.append((hashes[inside] % np.uint64(BUCKETS)).astype(np.int64))
    row = np.concatenate(rows)
    amount = 1 / np.sqrt(np.maximum(1, np.diff(words.bounds)))[row]
    return row, np.concatenate(buckets), amount


def _regress(row: np.ndarray, bucket: np.ndarray, amount: np.ndarray, labels: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Multinomial logistic regression by full-batch Adam steps."""
    used, column = np.unique(bucket, return_inverse=True)
    # The features in two orders, so that sums per text and per bucket are sums of neighbours.
    by_text, by_column = np.argsort(row, kind="stable"), np.argsort(column, kind="stable")
    texts, text_starts = np.unique(row[by_text], return_index=True)
    column_starts = np.searchsorted(column[by_column], np.arange(len(used)))
    text_column, text_amount = column[by_text], amount[by_text, None].astype(np.float32)
    column_row, column_amount = row[by_column], amount[by_column, None].astype(np.float32)

    wanted = np.eye(len(FAMILIES), dtype=np.float32)[labels]
    weights = np.zeros((len(used) + 1, len(FAMILIES)), np.float32)
    slope, square = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        scores = np.repeat(weights[-1:], len(labels), axis=0)
        scores[texts] += np.add.reduceat(text_amount * weights[text_column], text_starts)
        error = (_softmax(scores) - wanted) / len(labels)
        change = 1e-5 * weights
        change[:-1] += np.add.reduceat(column_amount * error[column_row], column_starts)
        change[-1] += error.sum(axis=0)
        slope, square = 0.9 * slope + 0.1 * change, 0.99 * square + 0.01 * change**2
        weights -= 0.1 * (slope / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    out = np.zeros((BUCKETS, len(FAMILIES)), np.float32)
    out[used] = weights[:-1]
    return out, weights[-1]


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Temperature with the least log loss, and a confidence few wrong answers reach."""
    def loss(temperature: float) -> float:
        return -np.log(_softmax(scores / temperature)[np.arange(len(labels)), labels] + 1e-12).mean()

    temperature = min(np.geomspace(0.1, 10, 41).tolist(), key=loss)
    chances = _softmax(scores / temperature)
    wrong = chances.max(axis=1)[chances.argmax(axis=1) != labels]
    return temperature, float(np.clip(np.quantile(wrong, 0.9) if len(wrong) else 0.5, 0.5, 0.95))


def _template_pairs() -> list[list[np.ndarray]]:
    """Per family and template, the hashes of its word pairs."""
    out = []
    for templates in TEMPLATES.values():
        words = split_words(pa.array([text.lower() for text in templates]), LETTERS_AND_DIGITS)
        pairs = gram_hashes(words.hashes, 2)
        out.append([np.unique(pairs[low : high - 1]) for low, high in zip(words.bounds[:-1], words.bounds[1:])])
    return out


def _similarities(words: Words, families: list[list[np.ndarray]]) -> np.ndarray:
    """Per text and family, the share of the best template's word pairs it has."""
    owners, pairs = words.text_of_word(), gram_hashes(words.hashes, 2)
    known = np.unique(np.concatenate([own for family in families for own in family]))
    hits = np.flatnonzero((known[np.minimum(np.searchsorted(known, pairs), len(known) - 1)] == pairs) & (owners[: len(pairs)] == owners[1:]))
    out = np.zeros((len(words.bounds) - 1, len(families)))
    for k, family in enumerate(families):
        for template in family:
            found = hits[np.isin(pairs[hits], template)]
            seen = np.unique(np.stack([owners[found].astype(np.uint64), pairs[found]]), axis=1)[0].astype(np.int64)
            out[:, k] = np.maximum(out[:, k], np.bincount(seen, minlength=len(out)) / len(template))
    return out


class Judged(NamedTuple):
    """What model and templates say of each paragraph."""

    family: np.ndarray  # place in FAMILIES; 0 if there is no notice
    confidence: np.ndarray
    similarity: np.ndarray
    licence: np.ndarray  # chance of being licence text of any kind
    words: np.ndarray


def _judge(paragraphs: pa.Array, model: LicenseModel, templates: list[list[np.ndarray]], least_similarity: float) -> Judged:
    words = split_words(pc.utf8_lower(paragraphs), LETTERS_AND_DIGITS)
    row, bucket, amount = _features(words)
    scores = np.zeros((len(paragraphs), len(FAMILIES)))
    for k in range(len(FAMILIES)):
        scores[:, k] = np.bincount(row, amount * model.weights[bucket, k], len(paragraphs)) + model.bias[k]
    chances = _softmax(scores / model.temperature)
    similar = np.pad(_similarities(words, templates), ((0, 0), (1, 1)))  # "none" and "unknown" have no templates
    every, family, closest = np.arange(len(paragraphs)), chances.argmax(axis=1), similar.argmax(axis=1)
    agreed = (chances.max(axis=1) >= model.least_confidence) & (similar[every, family] >= least_similarity)
    held = similar[every, closest] >= least_similarity
    match = np.where(agreed, family, np.where(held, closest, 0))
    return Judged(
        np.where(agreed, family, np.where(held, len(FAMILIES) - 1, 0)),
        np.where(match > 0, chances[every, match], 1 - chances[:, 0]),
        similar[every, np.where(match > 0, match, closest)],
        1 - chances[:, 0],
        np.diff(words.bounds),
    )


def _scan(batches: Iterator[pa.RecordBatch], model: LicenseModel, least_similarity: float) -> Iterator[pa.RecordBatch]:
    templates = _template_pairs()
    for batch in batches:
        for piece in slices(batch, "text"):
            texts = [(text or "").split("\n") for text in piece.column("text").to_pylist()]
            numbers = np.concatenate([np.arange(len(lines)) for lines in texts])
            owners = np.repeat(np.arange(len(texts)), [len(lines) for lines in texts])
            lines = pa.array([line for lines in texts for line in lines], pa.string())
            whole = _judge(lines, model, templates, least_similarity)
            found = np.flatnonzero(whole.family)
            yield _notices(piece, owners[found], numbers[found], lines.take(pa.array(found)), Judged(*(part[found] for part in whole)))

            # Lines that are no notice alone but look like a part of one.
            parts = np.flatnonzero((whole.family == 0) & (whole.licence >= 0.5) & (whole.words > 0))
            first, sizes = runs(parts, owners[parts])
            if len(first):
                joined = pa.array([" ".join(lines.slice(parts[at], size).to_pylist()) for at, size in zip(first, sizes)], pa.string())
                judged = _judge(joined, model, templates, least_similarity)
                different = np.array([len(set(text.lower().split())) for text in joined.to_pylist()])
                unknown = (different >= UNKNOWN_WORDS) & (judged.licence >= UNKNOWN_CONFIDENCE)
                judged = judged._replace(family=np.where((judged.family == 0) & unknown, len(FAMILIES) - 1, judged.family))
                found = np.flatnonzero(judged.family)
                start = parts[first[found]]
                yield _notices(piece, owners[start], numbers[start], joined.take(pa.array(found)), Judged(*(part[found] for part in judged)))


def _notices(piece: pa.RecordBatch, owners: np.ndarray, numbers: np.ndarray, texts: pa.Array, judged: Judged) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [
            piece.column("doc_id").take(pa.array(owners)),
            pa.array(numbers, pa.int32()),
            pa.array([FAMILIES[k] for k in judged.family], pa.string()),
            pa.array(judged.confidence),
            pa.array(judged.similarity),
            texts,
        ],
        ["doc_id", "paragraph", "family", "confidence", "similarity", "text"],
    )
