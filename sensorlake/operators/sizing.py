"""Size checks before broadcasting a join side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fits(side: DataFrame, max_rows: int) -> bool:
    """Whether ``side`` has at most ``max_rows`` rows, and is wanted for a broadcast at all.

    The count stops at ``max_rows + 1``, so checking a large side costs no
    more than reading that many rows after its own reduction.
    """
    return max_rows > 0 and side.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(side: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``side`` only if it has at most ``max_rows`` rows.

    A side over the bound is returned as is: the join then shuffles both sides
    on the key, and adaptive execution can still broadcast it or split skewed
    partitions once real sizes are known.
    """
    if side.isStreaming:
        return side
    return F.broadcast(side) if fits(side, max_rows) else side
