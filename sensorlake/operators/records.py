"""Record identity: replays, re-sends and the position of a record in a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.schemas import READING_FEED

FEED_KEY = ["source_partition", "source_offset"]


def drop_replayed_records(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per feed position ``(source_partition, source_offset)``.

    A consumer restart lands a run of records again as exact copies at the
    same position, so any copy may be kept.  Re-sent readings sit at new
    positions and are kept.

    Because copies are equal in every column, the rows are reduced with a
    plain ``distinct`` over the wanted ``columns`` plus the position: a hash
    aggregation on a narrow projection, combined map-side before the
    shuffle, which spreads evenly however skewed the sensors are.  Grouping
    turns -0.0 into 0.0, so the sign of a zero value travels beside it.
    """
    if columns:
        feed = feed.select(*dict.fromkeys([*columns, *FEED_KEY]))
    if "reading_value" not in feed.columns:
        return feed.distinct()
    value = F.col("reading_value")
    below_zero = F.when(value == 0, value.cast("string").startswith("-"))
    rows = feed.select("*", below_zero.alias("_below_zero")).distinct()
    return rows.withColumn("reading_value", F.when(F.col("_below_zero"), F.lit(-0.0)).otherwise(value)).drop("_below_zero")


def readings_unique_by_id(feed: DataFrame) -> DataFrame:
    """One row per reading id: its first arrival (then lowest partition, offset).

    Removes restart replays and producer re-sends alike.  ``min_by`` is a
    partial aggregate, so each task reduces its rows before the shuffle on
    the id.
    """
    columns = READING_FEED.fieldNames()
    order = F.struct("arrival_ts", "source_partition", "source_offset")
    first = F.min_by(F.struct(*columns), order)
    return feed.groupBy("reading_id").agg(first.alias("r")).select(
        *[F.col(f"r.{c}").alias(c) for c in columns]
    )


def sensor_health_daily(readings: DataFrame) -> DataFrame:
    """Per sensor id text and UTC day: how much and how well a sensor reported.

    ``readings`` holds one row per record.  Counts records, null values, NaN
    values, infinite values and the -999.0 sentinel some devices send when
    their probe fails, plus how late the latest record of the day arrived
    after it was measured (negative when the device clock runs ahead).  One
    partial aggregation, so hot sensors are reduced before the shuffle.
    """
    from sensorlake.functions.timefn import utc_day

    value = F.col("reading_value")
    lag_ms = F.unix_millis("arrival_ts") - F.unix_millis("reading_timestamp")
    return readings.groupBy("sensor_id", utc_day(F.col("reading_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(value.isNull()).alias("null_values"),
        F.count_if(F.isnan(value)).alias("nan_values"),
        F.count_if(F.abs(value) == F.lit(float("inf"))).alias("infinite_values"),
        F.count_if(value == F.lit(SENTINEL_VALUE)).alias("sentinel_values"),
        F.max(lag_ms).alias("max_arrival_lag_ms"),
        F.count_if(lag_ms < 0).alias("early_arrivals"),
    )


# The value devices report when their probe fails.
SENTINEL_VALUE = -999.0
