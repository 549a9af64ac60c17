"""Lexical search against a direct calculation over all documents."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm import lexical_search
from sensorlake.llm.k2_treap import K2Treap
from sensorlake.llm.lexical_search import search_documents


def terms(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain(documents, items, k=10):
    bags = [(doc_id, Counter(terms(text))) for doc_id, text, _ in documents]
    total, words = sum(1 for _, bag in bags if bag), sum(bag.total() for _, bag in bags)
    holding = Counter(term for _, bag in bags for term in bag)
    found = set()
    for item_id in {item_id for item_id, _ in items if item_id is not None}:
        asked = {term for other, text in items if other == item_id for term in terms(text)}
        scores = []
        for doc_id, bag in bags:
            mean_share = 10 + 90 * bag.total() * total // max(1, words)
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * holding[term] + 1))) * (10**9 * bag[term] // (1000 * bag[term] + 8 * mean_share))
                for term in asked & set(bag)
            )
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        found |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)}
    return found


def search(spark, documents, items):
    frame = spark.createDataFrame(documents, "doc_id long, text string, score string").repartition(3)
    rows = search_documents(frame, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(rows) == len({tuple(row) for row in rows})
    return {tuple(row) for row in rows}


@pytest.mark.parametrize("limits", [{}, {"GRID_CELLS": 300, "ITEM_BYTES": 200}])
def test_matches_a_direct_calculation(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(lexical_search, name, value)
    rng = random.Random(1)
    words = ["Straße", "THE", "a1", "中文", *(f"w{k}" for k in range(80))]
    shares = [1 / (k + 1) for k in range(len(words))]
    documents = [(k, rng.choice([" ", "-", ", "]).join(rng.choices(words, shares, k=rng.randint(0, 80))), "x") for k in range(500)]
    documents += [(1_000 + k, documents[3][1], None) for k in range(40)]  # copies rank by doc_id
    documents += [(2_000, None, None), (2_001, "", None), (2_002, "the " * 70_000, None), (None, documents[3][1], None)]
    items = [(k, " ".join(rng.choices(words, k=rng.randint(1, 30)))) for k in range(30)]
    items += [(50, documents[3][1]), (51, None), (52, "unseen"), (53, ""), (None, "the"), (54, "w1 w2"), (54, "w2 w3")]
    assert search(spark, documents, items) == plain(documents, items)


def test_empty_tables(spark):
    assert search(spark, [], [(1, "one")]) == set()
    assert search(spark, [(1, "one", None)], []) == set()
    assert search(spark, [(1, None, None)], [(1, None)]) == set()


def test_tree_finds_the_best_columns_of_any_grid():
    rng = np.random.default_rng(7)
    for rows, columns, share in ((1, 1, 1.0), (5, 3_000, 0.3), (300, 20, 0.1), (64, 5_000, 0.02)):
        grid = rng.integers(1, 50, (rows, columns)) * (rng.random((rows, columns)) < share)
        tree = K2Treap(*np.nonzero(grid), grid[grid > 0])
        for size in (1, rows // 2 + 1, rows):
            chosen = rng.choice(rows, size, replace=False)
            sums = grid[chosen].sum(axis=0)
            least = max(1, np.sort(sums)[-min(10, columns)])
            found, got = tree.best(chosen, 10)
            assert set(zip(found, got)) == {(c, sums[c]) for c in np.flatnonzero(sums >= least)}
