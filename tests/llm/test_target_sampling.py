"""Sampling towards a target corpus against a direct calculation."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import target_sampling
from sensorlake.llm.target_sampling import crc32, draw_like_target, nth_value

SCHEMA = "doc_id long, text string, score string"


def features(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return [zlib.crc32(x.encode()) % 10_000 for x in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(rows, target):
    source, aim = (Counter(f for text in texts for f in features(text)) for texts in ([t for _, t, _ in rows], target))
    sizes = source.total() + 10_000, aim.total() + 10_000
    out = {}
    for doc_id, text, _ in rows:
        own = features(text)
        gains = [math.floor(1000 * math.log((aim[f] + 1) * sizes[0] / ((source[f] + 1) * sizes[1]))) for f in own]
        weight = sum(gains) // len(own) if own else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        out[doc_id] = [len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    able = sorted((-score, doc_id) for doc_id, (count, _, score, _) in out.items() if count >= 39)
    for rank, (_, doc_id) in enumerate(able[: 25 * len(able) // 100], 1):
        out[doc_id][3] = rank
    return {doc_id: tuple(values) for doc_id, values in out.items()}


def draw(spark, rows, target):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    aim = spark.createDataFrame([(text,) for text in target], "text string")
    return draw_like_target(frame, aim).collect()


def test_matches_a_direct_calculation(spark):
    rng = random.Random(1)
    words = ["Straße", "THE", "a1", "x" * 70, "naïve", "中文字", *(f"w{k}" for k in range(60))]
    rows = [(k, rng.choice([" ", "--", "\n"]).join(rng.choices(words, k=rng.randint(0, 60))), "x") for k in range(400)]
    rows += [(900, None, None), (901, "", None), (902, "?!", None), (903, "long " * 50_000, None)]
    target = [" ".join(rng.choices(words[:20], k=50)) for _ in range(10)] + [None]
    got = {row.doc_id: tuple(row[1:]) for row in draw(spark, rows, target)}
    assert got == plain(rows, target)


def test_no_rows_and_rows_without_an_id(spark):
    assert draw(spark, [], ["one"]) == []
    text = " ".join(f"w{k}" for k in range(30))
    rows = draw(spark, [(None, text, None)] * 3 + [(k, text, None) for k in range(8)], [])
    assert len(rows) == 11 and sorted(row.rank for row in rows if row.rank) == [1, 2]
    assert all(row.rank is None and row.score is None for row in rows if row.doc_id is None)


@pytest.mark.parametrize("sorted_values", [100_000, 50])
def test_the_nth_value_is_found_among_ties(spark, monkeypatch, sorted_values):
    monkeypatch.setattr(target_sampling, "SORTED_VALUES", sorted_values)
    rng = np.random.default_rng(2)
    values = np.concatenate([rng.integers(0, 40_000, 3_000), np.full(1_500, 777)])
    ordered = np.sort(values)
    frame = spark.createDataFrame([(int(v),) for v in values], "value long")
    for place in (1, 60, 900, 3_333, 4_500):
        value, among = nth_value(frame, place)
        assert value == ordered[place - 1] and among == place - np.searchsorted(ordered, value)


def test_crc_of_many_spans():
    data = bytes(random.Random(5).randrange(256) for _ in range(500))
    starts, ends = np.array([0, 3, 10, 11, 200]), np.array([3, 3, 90, 12, 500])
    got = crc32(np.frombuffer(data, np.uint8), starts, ends, np.array([0, 5, 6, 0, 9], np.uint32))
    assert got.tolist() == [zlib.crc32(data[a:b], c) for a, b, c in zip(starts, ends, [0, 5, 6, 0, 9])]
