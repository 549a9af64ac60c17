"""Compare stored points with those that the topics should have produced."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POINT = ["measurement", "sensor", "time", "field"]


def point_differences(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per point that is ``missing``, ``unexpected`` or ``changed`` in the store.

    Both sides hold each point once, by measurement, sensor, time and field, where a
    null sensor equals a null one.  NaN equals NaN, and null equals only null.  Both
    sides are grouped in one shuffle, which a busy sensor does not upset because
    every point is a key of its own.
    """
    values = F.struct("value_double", "value_long")
    none = F.lit(None).cast("struct<value_double: double, value_long: bigint>")
    sides = expected.select(*POINT, values.alias("e"), none.alias("s")).union(stored.select(*POINT, none, values))
    both = sides.groupBy(*POINT).agg(F.max("e").alias("e"), F.max("s").alias("s"))
    same = F.col("e.value_double").eqNullSafe(F.col("s.value_double")) & F.col("e.value_long").eqNullSafe(F.col("s.value_long"))
    difference = F.when(F.col("s").isNull(), "missing").when(F.col("e").isNull(), "unexpected").when(~same, "changed")
    return both.withColumn("difference", difference).where("difference is not null").select(
        *POINT,
        "difference",
        F.col("e.value_double").alias("expected_double"),
        F.col("e.value_long").alias("expected_long"),
        F.col("s.value_double").alias("stored_double"),
        F.col("s.value_long").alias("stored_long"),
    )
