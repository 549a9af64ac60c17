"""Alerts for sensors that stop sending.

A sensor is silent once more than a given time has passed since its last record,
by the arrival times of all records.  The alert is raised while the sensor is
still silent and closed when it sends again.

What a batch leaves to the next one is a small table with each sensor's last arrival.
Readings are first reduced to the first and last arrival per sensor and stretch of
time, so a sensor with a large share of the readings is reduced in every task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.ids import sensor_key
from sensorlake.sinks.point_store import _exists, _hadoop_fs
from sensorlake.streaming.jobs import start_batch_query

LAST_SEEN = "sensor_id bigint, last_arrival timestamp, raised boolean"
ALERTS = "sensor_id bigint, last_arrival timestamp, resumed_at timestamp"


def watch_silent_sensors(
    readings: DataFrame,
    alerts: str,
    last_seen: str,
    checkpoint: str,
    *,
    silence: dt.timedelta = dt.timedelta(hours=12),
    available_now: bool = False,
) -> StreamingQuery:
    """Write an alert row when a sensor falls silent, and another one when it returns.

    ``readings`` has sensor_id and arrival_ts and comes in order of arrival.  Records
    without a usable sensor id only move the time on.  A batch that runs again writes
    the same rows, which ``silence_alerts`` reads as one alert.
    """
    spark = readings.sparkSession
    own: set[str] = set()

    def handle(batch: DataFrame, batch_id: int) -> None:
        earlier = f"{last_seen.rstrip('/')}/batch={batch_id - 1}"
        before = spark.read.schema(LAST_SEEN).parquet(earlier) if batch_id else spark.createDataFrame([], LAST_SEEN)
        spans = _spans(before, batch, silence).persist()
        try:
            seen = _seen(spans, silence)
            _changes(spans, seen, silence).write.mode("append").parquet(alerts)
            current = f"{last_seen.rstrip('/')}/batch={batch_id}"
            if not _exists(spark, current):
                own.add(current)
            seen.select("sensor_id", "last_arrival", (F.col("raised") | F.col("silent")).alias("raised")).write.mode("append").parquet(current)
        finally:
            spans.unpersist()
        # The batch before this one is committed, so nothing reads what it started from.
        outdated = f"{last_seen.rstrip('/')}/batch={batch_id - 2}"
        if outdated in own:
            fs, Path = _hadoop_fs(spark, outdated)
            fs.delete(Path(outdated), True)
            own.remove(outdated)

    return start_batch_query(readings, handle, checkpoint, available_now, "silent_sensors")


def silence_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """One row per silence; ``resumed_at`` is null while it lasts."""
    rows = spark.read.schema(ALERTS).parquet(alerts)
    return rows.groupBy("sensor_id", "last_arrival").agg(F.max("resumed_at").alias("resumed_at"))


def _spans(before: DataFrame, batch: DataFrame, silence: dt.timedelta) -> DataFrame:
    """First and last arrivals, each with the sensor's last arrival before it.

    Arrivals in one stretch as long as ``silence`` have no silence between them.
    """
    stretch = F.floor(F.unix_micros("arrival_ts") / F.lit(silence // dt.timedelta(microseconds=1)))
    arrivals = (
        batch.groupBy(sensor_key(F.col("sensor_id")).cast("long").alias("sensor_id"), stretch.alias("stretch"))
        .agg(F.min("arrival_ts").alias("first"), F.max("arrival_ts").alias("last"))
        .select("sensor_id", "first", "last", F.lit(False).alias("raised"))
    )
    known = before.select("sensor_id", F.col("last_arrival").alias("first"), F.col("last_arrival").alias("last"), "raised")
    earlier = Window.partitionBy("sensor_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    return known.unionByName(arrivals).withColumn("previous", F.max("last").over(earlier))


def _seen(spans: DataFrame, silence: dt.timedelta) -> DataFrame:
    """Each sensor's last arrival, whether it is silent, and whether an alert for that was raised before."""
    now = spans.agg(F.max("last")).first()[0]
    silent = F.col("sensor_id").isNotNull() & (F.col("last_arrival") + F.lit(silence) < F.lit(now))
    last = spans.groupBy("sensor_id").agg(F.max(F.struct("last", "raised")).alias("m"))
    return last.select("sensor_id", F.col("m.last").alias("last_arrival"), F.col("m.raised").alias("raised")).withColumn(
        "silent", F.coalesce(silent, F.lit(False))
    )


def _changes(spans: DataFrame, seen: DataFrame, silence: dt.timedelta) -> DataFrame:
    returned = spans.where(F.col("sensor_id").isNotNull() & (F.col("previous") + F.lit(silence) < F.col("first")))
    raised = seen.where(F.col("silent") & ~F.col("raised"))
    return returned.select("sensor_id", F.col("previous").alias("last_arrival"), F.col("first").alias("resumed_at")).unionByName(
        raised.select("sensor_id", "last_arrival", F.lit(None).cast("timestamp").alias("resumed_at"))
    )
