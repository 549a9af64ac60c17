"""Window means of reading values, emitted as readings.

A window mean is itself a reading: ``sensor_id``, the window's exclusive end
as ``reading_timestamp``, the mean as ``reading_value``, ``reading_id`` 0 and
null guid and description.  Readings with a null value are dropped before
windowing (a null would otherwise make the mean null and bridge sessions);
NaN and infinities follow IEEE arithmetic.  The key is the sensor id text
exactly as sent, null being its own group.

Tumbling and sliding windows are grouped sums, which Spark combines
map-side, so a hot sensor is reduced in every task before the shuffle.
Sessions need the order of a sensor's readings; to keep a hot sensor from
landing in one task, sessions are first found within short time slices per
sensor and then stitched across slice boundaries (see ``session_means``).
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WINDOW_COLUMNS = [
    "sensor_id",
    "reading_timestamp",
    "reading_value",
    "reading_id",
    "reading_guid",
    "reading_description",
]


def _as_readings(df: DataFrame, end: Column, mean: Column) -> DataFrame:
    return df.select(
        F.col("sensor_id"),
        end.alias("reading_timestamp"),
        mean.alias("reading_value"),
        F.lit(0).cast("long").alias("reading_id"),
        F.lit(None).cast("string").alias("reading_guid"),
        F.lit(None).cast("string").alias("reading_description"),
    )


def with_values(readings: DataFrame) -> DataFrame:
    """Only readings that carry a value."""
    return readings.where(F.col("reading_value").isNotNull())


def window_means(readings: DataFrame, size: str, slide: str | None = None) -> DataFrame:
    """Mean per sensor and epoch-aligned window ``[start, start + size)``.

    Without ``slide`` the windows tumble; with it a reading counts in every
    window that contains it.  Overlapping windows are put together from panes:
    readings are added up once per pane, and only the sums are copied into the
    windows.
    """
    readings = with_values(readings)
    if not slide:
        grouped = readings.groupBy("sensor_id", F.window("reading_timestamp", size).alias("w")).agg(F.avg("reading_value").alias("mean"))
        return _as_readings(grouped, F.col("w.end"), F.col("mean"))
    pane = F.window("reading_timestamp", f"{gcd(duration_micros(size), duration_micros(slide))} microseconds")
    panes = (
        readings.groupBy("sensor_id", pane.alias("pane"))
        .agg(F.sum("reading_value").alias("total"), F.count("*").alias("readings"))
        .select("sensor_id", F.col("pane.start").alias("pane"), "total", "readings")
    )
    grouped = panes.groupBy("sensor_id", F.window("pane", size, slide).alias("w")).agg((F.sum("total") / F.sum("readings")).alias("mean"))
    return _as_readings(grouped, F.col("w.end"), F.col("mean"))


_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}


def duration_micros(duration: str) -> int:
    """Microseconds of a fixed duration such as '30 minutes' or '1 hour 15 minutes'."""
    parts = duration.split()
    if not parts or len(parts) % 2:
        raise ValueError(f"not a duration: {duration!r}")
    total = 0
    for amount, unit in zip(parts[::2], parts[1::2]):
        unit = unit.lower().rstrip("s")
        if unit not in _UNIT_MICROS:
            raise ValueError(f"unknown unit in duration: {duration!r}")
        total += int(amount) * _UNIT_MICROS[unit]
    return total


def sessions(
    rows: DataFrame,
    key: str,
    ts: str,
    gap: str,
    slice_size: str = "1 hour",
    value: str | None = None,
) -> DataFrame:
    """Activity sessions per ``key``: a silence longer than ``gap`` splits them.

    Rows exactly ``gap`` apart, or at equal times, share a session.  Returns
    ``key``, ``first_t`` and ``last_t`` (epoch microseconds of the first and
    last row), ``n`` (rows) and, with ``value``, ``total`` (sum of the values).

    Plan: (1) add up rows per key and instant, so rows at one instant become
    one row; (2) per key and time slice, order the instants and cut local
    sessions with ``lag``; (3) reduce each local session to first, last, sum
    and count; (4) per key, order the local sessions and merge neighbours
    whose gap is at most ``gap``; (5) add up sums and counts.  Step (2) sorts
    at most one row per distinct instant of one slice of one key, and step
    (4) at most one row per session or slice, so a key holding a third of all
    rows, even at a single instant, still spreads over many tasks.
    """
    gap_us = duration_micros(gap)
    slice_us = duration_micros(slice_size)
    total = F.sum(value) if value else F.lit(None).cast("double")
    instants = (
        rows.select(key, F.unix_micros(ts).alias("t"), *([value] if value else []))
        .groupBy(key, "t")
        .agg(total.alias("total"), (F.count(value) if value else F.count(F.lit(1))).alias("n"))
        .withColumn("slice", F.floor(F.col("t") / F.lit(slice_us)))
    )
    in_slice = Window.partitionBy(key, "slice").orderBy("t")
    previous = F.lag("t").over(in_slice)
    starts = previous.isNull() | (F.col("t") - previous > gap_us)
    local = (
        instants.withColumn("starts", starts.cast("int"))
        .withColumn("local_id", F.sum("starts").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "slice", "local_id")
        .agg(
            F.min("t").alias("first_t"),
            F.max("t").alias("last_t"),
            F.sum("total").alias("total"),
            F.sum("n").alias("n"),
        )
    )
    by_key = Window.partitionBy(key).orderBy("first_t")
    prev_last = F.lag("last_t").over(by_key)
    return (
        local.withColumn("starts", (prev_last.isNull() | (F.col("first_t") - prev_last > gap_us)).cast("int"))
        .withColumn("session", F.sum("starts").over(by_key.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(key, "session")
        .agg(
            F.min("first_t").alias("first_t"),
            F.max("last_t").alias("last_t"),
            F.sum("total").alias("total"),
            F.sum("n").alias("n"),
        )
        .drop("session")
    )


def session_means(readings: DataFrame, gap: str, slice_size: str = "1 hour") -> DataFrame:
    """Mean per sensor session; a silence longer than ``gap`` starts a new one.

    Readings exactly ``gap`` apart, or at equal times, share a session.  The
    session is stamped with its last reading's time plus ``gap``.  Built on
    ``sessions``, which keeps a hot sensor from landing in one task.
    """
    gap_us = duration_micros(gap)
    found = sessions(with_values(readings), "sensor_id", "reading_timestamp", gap, slice_size, "reading_value")
    end = F.timestamp_micros(F.col("last_t") + F.lit(gap_us))
    return _as_readings(found, end, F.col("total") / F.col("n"))
