"""A compressed quadtree over a sparse grid that finds the best columns for a set of rows.

The grid is halved in both directions again and again.  Only quarters that hold a
cell are stored: per node a mask of its quarters and the greatest value inside.
The nodes of a level lie one after another, so a child is found by counting.
"""

from __future__ import annotations

import heapq
from itertools import count

import numpy as np

#: Column ranges that are halved at once.
BATCH = 1_024
_ONES = np.array([bin(mask).count("1") for mask in range(16)], np.int64)


class K2Treap:
    """The cells ``(rows[i], columns[i])`` with positive whole ``values[i]``, each cell once."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray):
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        codes = _spread(rows) << np.uint64(1) | _spread(columns)
        order = np.argsort(codes)
        codes, values = codes[order], values[order]
        self.values, self.masks, self.children = [values], [], []
        for _ in range(self.height):
            parents = codes >> np.uint64(2)
            first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1])[: len(codes)])
            quarters = np.left_shift(1, (codes & np.uint64(3)).astype(np.uint8), dtype=np.uint8)
            self.masks.append(np.bitwise_or.reduceat(quarters, first) if len(first) else quarters)
            self.children.append(first)
            values = np.maximum.reduceat(values, first) if len(first) else values
            self.values.append(values)
            codes = parents[first]
        for levels in (self.values, self.masks, self.children):
            levels.reverse()

    def best(self, rows: np.ndarray, k: int, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Columns with the ``k`` greatest sums over the rows, and the sums; more if sums are equal.

        Sums below ``least`` are left out.  All rows descend together, from column
        range to column range, the one with the greatest possible sum first.
        """
        found, sums = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(self.values[0]) or not len(rows):
            return found, sums
        start = np.zeros(len(rows), np.int64)
        tie = count()
        waiting = [(-int(self.values[0][0]) * len(rows), next(tie), 0, np.zeros(1, np.int64), start, rows, start)]
        while waiting and -waiting[0][0] >= least:
            _, _, level, ranges, owners, paths, nodes = heapq.heappop(waiting)
            if level < self.height:
                ranges, owners, paths, nodes = self._halve(level, ranges, owners, paths, nodes)
                level += 1
            bounds = np.bincount(owners, self.values[level][nodes], len(ranges)).astype(np.int64)
            if level == self.height:
                good = bounds >= least
                found, sums = np.concatenate([found, ranges[good]]), np.concatenate([sums, bounds[good]])
                if len(sums) > k:
                    least = max(least, int(np.partition(sums, len(sums) - k)[len(sums) - k]))
                    found, sums = found[sums >= least], sums[sums >= least]
                continue
            order = np.argsort(-bounds)
            order = order[: np.count_nonzero(bounds >= least)]
            place = np.full(len(ranges), -1)
            place[order] = np.arange(len(order))
            owners = place[owners]
            for low in range(0, len(order), BATCH):
                own = (owners >= low) & (owners < low + BATCH)
                some = order[low : low + BATCH]
                heapq.heappush(waiting, (-int(bounds[some[0]]), next(tie), level, ranges[some], owners[own] - low, paths[own], nodes[own]))
        return found, sums

    def _halve(self, level: int, ranges: np.ndarray, owners: np.ndarray, paths: np.ndarray, nodes: np.ndarray) -> tuple[np.ndarray, ...]:
        """Both halves of each column range, with the nodes that the rows' paths reach there."""
        masks, children = self.masks[level][nodes], self.children[level][nodes]
        upper = (paths >> (self.height - level - 1) & 1) * 2
        halves = []
        for half in (0, 1):
            quarter = np.left_shift(1, upper + half)
            there = np.flatnonzero(masks & quarter)
            below = _ONES[masks[there] & (quarter[there] - 1)]
            halves.append((2 * owners[there] + half, paths[there], children[there] + below))
        owners, paths, nodes = map(np.concatenate, zip(*halves))
        return np.stack([2 * ranges, 2 * ranges + 1], axis=1).ravel(), owners, paths, nodes


def _spread(numbers: np.ndarray) -> np.ndarray:
    """Put a zero bit in front of every bit of numbers below 2**32."""
    numbers = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        numbers = (numbers | numbers << np.uint64(shift)) & np.uint64(mask)
    return numbers
