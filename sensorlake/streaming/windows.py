"""Window means on the readings stream, emitted once each window closes.

The stream is watermarked on ``reading_timestamp``; in append mode a window
(or session) is written exactly once, when the watermark passes its end, and
its partial sums live in the state store until then, surviving restarts
through the checkpoint.  Readings behind the watermark are dropped, as a live
job must; Spark checks late rows against the watermark of an earlier batch,
so a row is dropped only once it is behind that one.  Copies of a record
landed twice are removed first, keyed by the feed position plus the event
time so their state expires with the watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.operators.windows import WINDOW_COLUMNS, with_values
from sensorlake.streaming.event_time import DEFAULT_DELAY, readings_event_time


def _distinct_stream(readings: DataFrame, delay: str) -> DataFrame:
    watermarked = readings_event_time(readings, delay)
    return watermarked.dropDuplicates(["source_partition", "source_offset", "reading_timestamp"])


def _emit(grouped: DataFrame, end_col: str) -> DataFrame:
    return grouped.select(
        "sensor_id",
        F.col(end_col).alias("reading_timestamp"),
        F.col("mean").alias("reading_value"),
        F.lit(0).cast("long").alias("reading_id"),
        F.lit(None).cast("string").alias("reading_guid"),
        F.lit(None).cast("string").alias("reading_description"),
    ).select(*WINDOW_COLUMNS)


def streaming_window_means(
    readings: DataFrame, size: str, slide: str | None = None, delay: str = DEFAULT_DELAY
) -> DataFrame:
    """Tumbling (or, with ``slide``, sliding) window means for append mode."""
    rows = with_values(_distinct_stream(readings, delay))
    w = F.window("reading_timestamp", size, slide) if slide else F.window("reading_timestamp", size)
    grouped = rows.groupBy("sensor_id", w.alias("w")).agg(F.avg("reading_value").alias("mean"))
    return _emit(grouped.withColumn("end", F.col("w.end")), "end")


def streaming_session_means(readings: DataFrame, gap: str, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Session means (a silence over ``gap`` splits) for append mode."""
    rows = with_values(_distinct_stream(readings, delay))
    grouped = rows.groupBy("sensor_id", F.session_window("reading_timestamp", gap).alias("w")).agg(
        F.avg("reading_value").alias("mean")
    )
    return _emit(grouped.withColumn("end", F.col("w.end")), "end")
