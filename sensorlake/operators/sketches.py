"""Approximate daily statistics for large fleets.

Both use mergeable sketches (HyperLogLog++ for distinct counts, a quantile
summary for percentiles), so every task summarises its own rows and only the
small sketches are shuffled, whatever the skew between sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timefn import utc_day


def approx_distinct_sensors_daily(readings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: the exact record count and an estimate of distinct sensors.

    ``readings`` holds one row per record.  Sensor ids are compared as exact
    text; nulls are not counted.  ``rsd`` is the sketch's relative standard
    deviation.
    """
    return (
        readings.groupBy(utc_day(F.col("reading_timestamp")).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("readings"),
            F.approx_count_distinct("sensor_id", rsd).cast("double").alias("approx_sensors"),
        )
    )


def approx_value_quantiles_daily(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Per sensor and UTC day: value count and approximate median and p95.

    Null and NaN values are left out; infinities and sentinel values stay.
    ``accuracy`` bounds the rank error to about ``1 / accuracy`` of the count.
    """
    values = readings.where(F.col("reading_value").isNotNull() & ~F.isnan("reading_value"))
    q = F.percentile_approx("reading_value", [0.5, 0.95], accuracy)
    return (
        values.groupBy("sensor_id", utc_day(F.col("reading_timestamp")).alias("day"))
        .agg(F.count(F.lit(1)).alias("values"), q.alias("q"))
        .select(
            "sensor_id",
            "day",
            "values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
        )
    )
