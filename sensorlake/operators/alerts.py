"""Smoke alerts: one alert of count 1 per smoke message."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.ids import sensor_key
from sensorlake.operators.nearest import nearest_samples

ARRIVAL = "arrival"
PROCESSING = "processing"


def smoke_alerts(messages: DataFrame, clock: str = ARRIVAL) -> DataFrame:
    """Turn each smoke message into an alert.

    The payload text is the sensor id exactly as sent (not trimmed or
    validated; null and empty stay as they are) and the count is 1.  By
    default the alert time is the message's arrival on the topic, which is
    the same on every replay.  ``clock="processing"`` stamps the time the
    batch runs instead; it is the same for every alert of a micro-batch, so
    one sensor's alerts in a batch share a point.  Alerts are never summed or
    merged here; ``partition`` and ``offset`` identify the message.
    """
    if clock not in (ARRIVAL, PROCESSING):
        raise ValueError(f"clock must be {ARRIVAL!r} or {PROCESSING!r}")
    stamp = F.col("arrival_ts") if clock == ARRIVAL else F.current_timestamp()
    return messages.select(
        "partition",
        "offset",
        F.col("message").alias("sensor_id"),
        F.lit(1).cast("int").alias("count"),
        stamp.alias("alert_ts"),
    )


def alerts_per_window(alerts: DataFrame, size: str = "1 minute") -> DataFrame:
    """Number of alerts per sensor id text and epoch-aligned tumbling window.

    Null ids form one group and the empty text another.  The count is a sum
    of ``count`` combined map-side, so a sensor that floods the topic is
    reduced in every task before the shuffle.
    """
    return (
        alerts.groupBy("sensor_id", F.window("alert_ts", size).alias("w"))
        .agg(F.sum("count").cast("long").alias("alerts"))
        .select(
            "sensor_id",
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "alerts",
        )
    )


def alert_bursts(alerts: DataFrame, gap: str = "1 minute", slice_size: str = "1 hour") -> DataFrame:
    """Runs of alerts per sensor id text, split where alerts are more than ``gap`` apart.

    Collapses alarm storms into incidents: one row per run with its first
    and last alert time and the number of alerts.  Null ids form one group
    and the empty text another.  Uses the skew-safe session plan, so one
    sensor flooding the topic still spreads over many tasks.
    """
    from sensorlake.operators.windows import sessions

    runs = sessions(alerts, "sensor_id", "alert_ts", gap, slice_size)
    return runs.select(
        "sensor_id",
        F.timestamp_micros("first_t").alias("first_alert"),
        F.timestamp_micros("last_t").alias("last_alert"),
        F.col("n").cast("long").alias("alerts"),
    )


def alert_temperatures(alerts: DataFrame, readings: DataFrame, slices: int | None = None) -> DataFrame:
    """Each alert with its sensor's last temperature before it and first one after it.

    Tells fires from false alarms.  Sensor ids are compared by their key, so "007"
    and "7" are one sensor; an alert without a key has no temperatures.  Readings
    without a value are left out; of those at one instant the last in the feed
    counts.  Copies of a reading do no harm.
    """
    samples = (
        readings.where(F.col("reading_value").isNotNull())
        .groupBy(sensor_key(F.col("sensor_id")).alias("key"), F.col("reading_timestamp").alias("at"))
        .agg(F.max_by("reading_value", F.struct("source_partition", "source_offset")).alias("value"))
    )
    events = alerts.select(sensor_key(F.col("sensor_id")).alias("key"), F.col("alert_ts").alias("at"), "partition", "offset", "sensor_id")
    return nearest_samples(events, samples, slices).select(
        "partition",
        "offset",
        "sensor_id",
        F.col("at").alias("alert_ts"),
        F.col("before.at").alias("before_ts"),
        F.col("before.value").alias("before_value"),
        F.col("after.at").alias("after_ts"),
        F.col("after.value").alias("after_value"),
    )
