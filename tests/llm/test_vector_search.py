"""Exact vector search against a plain loop over all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from sensorlake.llm.vector_search import accumulated, nearest_vectors

SCHEMA = "vec_id long, vector array<float>, score string"


def plain(rows, every, k):
    usable = {}
    for vec_id, vector, _ in rows:
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable[vec_id] = [math.floor(256 * float(np.float32(x))) for x in vector]
    found = set()
    for query_id, query in usable.items():
        if query_id % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, other)), vec_id) for vec_id, other in usable.items() if vec_id != query_id)
            found |= {(query_id, rank, vec_id, -score) for rank, (score, vec_id) in enumerate(scores[:k], 1)}
    return found


def search(spark, rows, every=5, **cells):
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return [tuple(row) for row in nearest_vectors(frame, F.col("vec_id") % every == 0, **cells).collect()]


def test_matches_a_plain_loop_with_many_equal_and_odd_rows(spark):
    rng = np.random.default_rng(3)
    rows = [(k, rng.normal(size=8).tolist(), "x") for k in range(200)]
    rows += [(200 + k, rows[7][1], None) for k in range(60)]  # copies of one vector
    rows += [(300, None, None), (305, [0.5, None], None), (310, [float("nan")] * 8, None), (315, [float("inf")] * 8, None), (None, [1.0] * 8, None)]
    rows += [(320, [], None), (325, [1.0, -2.0], None), (330, [0.0] * 8, None)]
    for cells in ({}, {"cell_queries": 7, "cell_candidates": 40}):
        got = search(spark, rows, **cells)
        assert set(got) == plain(rows, 5, 5) and len(set(got)) == len(got)


def test_few_rows_and_none(spark):
    assert search(spark, []) == []
    assert search(spark, [(0, [1.0], None)]) == []
    assert search(spark, [(0, [1.0], None), (1, [0.5], None), (1, [0.5], None)]) == [(0, 1, 1, 256 * 128)]


def test_sparse_and_very_large_components():
    rng = np.random.default_rng(4)
    queries, candidates = (rng.integers(-9, 9, (n, 30)) * (rng.random((n, 30)) < 0.1) for n in (20, 50))
    assert (accumulated(queries, candidates) == queries @ candidates.T).all()
    queries[0, 0] = candidates[0, 0] = 2**31 - 1
    assert (accumulated(queries, candidates) == queries @ candidates.T).all()
