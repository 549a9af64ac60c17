"""DartMinHash: weighted MinHash signatures for many texts at once.

Every element of weight ``w`` owns ``w`` unit cells.  Hashing a cell throws an
endless row of darts into it, at growing ranks and each at a random coordinate
of the signature.  A coordinate keeps its dart of least rank, so two weighted
sets agree in a coordinate with a chance equal to their weighted Jaccard
similarity.  Darts beyond a rank that depends on a set's total weight are never
thrown: long texts need less than one dart per cell.
"""

from __future__ import annotations

import numpy as np

from sensorlake.llm.words import mix


def unit_cells(elements: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """Distinct hashes for the repeats of an element within its set."""
    keys = mix(elements ^ mix(owners.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(keys) else np.empty(0, np.int64)
    repeat = np.empty(len(keys), np.uint64)
    repeat[order] = np.arange(len(keys)) - np.repeat(first, np.diff(np.append(first, len(keys))))
    return mix(elements + repeat * np.uint64(0x9FB21C651E98DF25))


def signatures(cells: np.ndarray, owners: np.ndarray, sets: int, size: int) -> np.ndarray:
    """Signatures of shape (sets, size); a set without cells gets zeros."""
    weights = np.bincount(owners, minlength=sets)
    best = np.full(sets * size, np.inf)
    values = np.zeros(sets * size, np.uint64)
    reach = np.zeros(sets)
    np.divide(size * (np.log(size) + 3), weights, out=reach, where=weights > 0)
    missing = weights > 0
    while missing.any():
        chosen = missing[owners]
        ranks, slots, darts = _throw(cells[chosen], owners[chosen], reach, size)
        np.minimum.at(best, slots, ranks)
        earliest = ranks == best[slots]
        values[slots[earliest]] = darts[earliest]
        missing &= np.isinf(best).reshape(sets, size).any(axis=1)
        reach *= 2
    return values.reshape(sets, size)


def _throw(cells: np.ndarray, owners: np.ndarray, reach: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """All darts of the cells with a rank below their set's reach."""
    found = []
    ranks, number, width = np.zeros(len(cells)), 0, 1
    while len(cells):
        steps = np.arange(number, number + width, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        darts = mix(cells[:, None] + steps)
        gaps = -np.log(((darts >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53)
        at = ranks[:, None] + np.cumsum(gaps, axis=1)
        row, column = np.nonzero(at < reach[owners][:, None])
        hit = darts[row, column]
        coordinate = ((hit & np.uint64(2047)) * np.uint64(size)) >> np.uint64(11)
        found.append((at[row, column], owners[row] * size + coordinate.astype(np.int64), hit))
        ranks = at[:, -1]
        more = ranks < reach[owners]
        cells, owners, ranks = cells[more], owners[more], ranks[more]
        number, width = number + width, 2 * width
    return tuple(np.concatenate(column) for column in zip(*found))
