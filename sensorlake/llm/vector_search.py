"""Exact search for the vectors with the greatest inner product.

Components are whole numbers, and every candidate is scored.  Work is dealt as a
grid: each cell holds some queries and some candidates, so it fits in memory
however many there are of either.  In a cell, component after component, the
non-zero weights of the queries are multiplied with the component's posting list
and added to a dense array of scores.  Each cell passes on its best candidates
only, and these are merged per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scores held at once in a task, of 8 bytes each.
SCORES = 1 << 21


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    vector: str = "vector",
    scale: int = 256,
    cell_queries: int = 4_096,
    cell_candidates: int = 16_384,
) -> DataFrame:
    """Each query's ``k`` best other vectors: query_id, rank, vec_id, score.

    A component x counts as floor(scale * x).  Equal scores rank by vec_id.
    ``is_query`` is a condition on vec_id.  ``vectors`` needs vec_id and the
    column named by ``vector``; other columns are ignored.  Rows without a vec_id
    and vectors that are null or hold a null, NaN or infinite component take no
    part.  Components that a shorter vector lacks count as 0.  Rows that repeat a
    vec_id count once, with their least vector.  Scores must fit in a long.
    """
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = (
        vectors.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )
    total, asked = vectors.agg(F.count("vec_id"), F.count_if(is_query)).first()
    rows, columns = math.ceil(asked / cell_queries), math.ceil(total / cell_candidates)
    if not rows:
        rows = columns = 1

    def one_of(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def all_of(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    # A query stands in one row of the grid and a candidate in one column, so they meet once.
    queries = usable.where(is_query).select(F.lit(True).alias("asks"), one_of(rows).alias("row"), all_of(columns).alias("column"), "vec_id", "vector")
    candidates = usable.select(F.lit(False).alias("asks"), all_of(rows).alias("row"), one_of(columns).alias("column"), "vec_id", "vector")
    found = queries.union(candidates).groupBy("row", "column").applyInArrow(
        lambda cell: _search_cell(cell, k, scale), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")


def _search_cell(cell: pa.Table, k: int, scale: int) -> pa.Table:
    cell = cell.sort_by("vec_id")
    asks = cell.column("asks")
    query_ids, queries = _numbers(cell.filter(asks), scale)
    ids, candidates = _numbers(cell.filter(pc.invert(asks)), scale)
    width = max(queries.shape[1], candidates.shape[1])
    queries, candidates = (np.pad(side, ((0, 0), (0, width - side.shape[1]))) for side in (queries, candidates))
    found = [(np.empty(0, np.int64),) * 3]
    step = max(1, SCORES // max(1, len(ids)))
    for low in range(0, len(queries) if len(ids) else 0, step):
        scores = accumulated(queries[low : low + step], candidates)
        found.append(best_of_each(scores, query_ids[low : low + step], ids, k))
    return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))


def _numbers(rows: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the vectors as a matrix of whole numbers, missing ones 0."""
    vectors = rows.column("vector").combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(sizes), int(sizes.max(initial=0))), np.int64)
    values = np.floor(scale * vectors.flatten().to_numpy(zero_copy_only=False).astype(float))
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values.astype(np.int64)
    return rows.column("vec_id").to_numpy(), matrix


def accumulated(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Scores of all candidates for every query, added up component by component."""
    bound = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    exact = np.float64 if bound < 2**53 else np.int64
    queries, candidates = queries.astype(exact), candidates.astype(exact)
    filled = np.count_nonzero(candidates, axis=0)
    # Posting lists with nearly every candidate are added in one matrix product.
    full = filled > len(candidates) // 4
    scores = queries[:, full] @ candidates[:, full].T
    for component in np.flatnonzero(~full & (filled > 0)):
        asking, posted = np.flatnonzero(queries[:, component]), np.flatnonzero(candidates[:, component])
        scores[np.ix_(asking, posted)] += np.outer(queries[asking, component], candidates[posted, component])
    return scores.astype(np.int64)


def best_of_each(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of every query but itself; ``ids`` ascend."""
    found = []
    for query_id, row in zip(query_ids, scores):
        own = np.searchsorted(ids, query_id)
        if own < len(ids) and ids[own] == query_id:
            row, others = np.delete(row, own), np.delete(ids, own)
        else:
            others = ids
        if len(row) > k:
            least = np.partition(row, len(row) - k)[len(row) - k]
            better = np.flatnonzero(row > least)
            # Of equal scores, those with the smallest ids fill the places left.
            chosen = np.concatenate([better, np.flatnonzero(row == least)[: k - len(better)]])
            row, others = row[chosen], others[chosen]
        found.append((np.full(len(row), query_id), others, row))
    return tuple(map(np.concatenate, zip(*found)))
