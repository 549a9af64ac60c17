"""Lateness of readings against an event-time watermark in arrival order.

A live windowed job sees readings in arrival order and keeps a watermark that
trails the greatest event time seen so far.  A reading whose event time is
already behind the watermark when it arrives is late and would be dropped by
an append-mode window.  This finds those readings after the fact.

The watermark before a record is a running maximum over the whole feed in
arrival order, which naively needs one task to walk every record.  Instead
the feed is range-partitioned on the full arrival order (arrival time, then
partition, then offset) into slices of balanced size, so even a flood that
arrives at one instant is split, and the slices are checkpointed so their
bounds stay fixed: (1) each slice's greatest event time is computed in
parallel; (2) a running maximum over the slice summaries (one row per slice)
gives the watermark at each slice start; (3) within each slice, a window over
that slice's records adds the records before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.sizing import bounded_broadcast
from sensorlake.operators.windows import duration_micros
from sensorlake.session import shared_dir

ARRIVAL_ORDER = ["arrival_ts", "source_partition", "source_offset"]


def late_readings(
    readings: DataFrame,
    delay: str = "5 seconds",
    slices: int | None = None,
    max_broadcast_slices: int = 5_000_000,
) -> DataFrame:
    """Readings whose event time is behind the watermark when they arrive.

    For a record r in arrival order (arrival_ts, partition, offset), W(r) is
    the greatest ``reading_timestamp`` of all records before r minus
    ``delay``; r is late when ``reading_timestamp < W(r)``.  The first record
    has no watermark.  ``slices`` is the number of arrival-order slices
    (default: the session's shuffle partitions).
    """
    spark = readings.sparkSession
    count = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    delay_us = duration_micros(delay)
    rows = readings.select(
        "source_partition",
        "source_offset",
        "reading_id",
        "sensor_id",
        "reading_timestamp",
        "arrival_ts",
        F.unix_micros("reading_timestamp").alias("event_us"),
    )
    shared_dir(spark)
    ranged = (
        rows.repartitionByRange(max(count, 1), *ARRIVAL_ORDER)
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    slice_max = ranged.groupBy("slice").agg(F.max("event_us").alias("slice_max"))
    before = Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slice_start = bounded_broadcast(
        slice_max.select("slice", F.max("slice_max").over(before).alias("prior_max")),
        max_broadcast_slices,
    )
    within = Window.partitionBy("slice").orderBy(*ARRIVAL_ORDER).rowsBetween(Window.unboundedPreceding, -1)
    seen = ranged.withColumn("local_max", F.max("event_us").over(within)).join(slice_start, "slice")
    max_before = F.greatest(F.col("local_max"), F.col("prior_max"))
    mark_us = max_before - F.lit(delay_us)
    late = seen.where(max_before.isNotNull() & (F.col("event_us") < mark_us))
    return late.select(
        "source_partition",
        "source_offset",
        "reading_id",
        "sensor_id",
        "reading_timestamp",
        "arrival_ts",
        F.timestamp_micros(mark_us).alias("watermark"),
        F.floor((mark_us - F.col("event_us")) / F.lit(1000)).cast("long").alias("behind_ms"),
    )


def late_readings_per_sensor_daily(readings: DataFrame, late: DataFrame) -> DataFrame:
    """Per sensor id text and UTC day: readings, late readings, worst lag.

    ``readings`` holds one row per record and ``late`` the rows of
    ``late_readings`` for them.  Both sides are reduced to one row per
    sensor and day before they are joined, so the join is between two
    small aggregates.  Helps tune the watermark delay per fleet.
    """
    from sensorlake.functions.timefn import utc_day

    day = utc_day(F.col("reading_timestamp")).alias("day")
    totals = readings.groupBy("sensor_id", day).agg(F.count(F.lit(1)).alias("readings"))
    behind = late.groupBy("sensor_id", day).agg(
        F.count(F.lit(1)).alias("late_readings"), F.max("behind_ms").alias("max_behind_ms")
    )
    joined = totals.join(behind, totals["sensor_id"].eqNullSafe(behind["sensor_id"]) & (totals["day"] == behind["day"]), "left")
    return joined.select(
        totals["sensor_id"],
        totals["day"],
        "readings",
        F.coalesce(F.col("late_readings"), F.lit(0)).alias("late_readings"),
        "max_behind_ms",
    )
