"""Queries over the raw topic records: decoding, encoding, smoke alerts.

Each function takes ``(spark, tables_dir)``; topic records come from landed
tables of Kafka-shaped rows (``reading_messages``, ``smoke_messages``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators import alerts, frames, offsets
from sensorlake.operators.points import smoke_points as to_smoke_points
from sensorlake.plans.readings import SIX_FIELDS, distinct_feed, reading_feed, window_average_tumbling
from sensorlake.sources.pressure import read_schema_registry
from sensorlake.sources.topics import (
    READINGS_TOPIC,
    SMOKE_TOPIC,
    distinct_records,
    read_topic,
    smoke_source as to_smoke_source,
)

# The writer schema id every re-encoded record uses.
TARGET_SCHEMA_ID = 1


def reading_records(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """Records of the readings topic from its landed table, batch or stream."""
    return read_topic(
        spark, READINGS_TOPIC, tables_dir=tables_dir, table="reading_messages", streaming=streaming
    )


def smoke_records(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    """Records of the smoke topic from its landed table, batch or stream."""
    return read_topic(spark, SMOKE_TOPIC, tables_dir=tables_dir, table="smoke_messages", streaming=streaming)


def decoded(spark: SparkSession, tables_dir: str, keep=("value",)) -> DataFrame:
    """Every distinct readings record with its decode status and fields."""
    schemas = read_schema_registry(spark, tables_dir)
    columns = ["value", "timestamp", *keep]
    return frames.decode_records(
        distinct_records(reading_records(spark, tables_dir), columns), schemas, keep=list(keep)
    )


def decode_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings of the decodable readings-topic records, each writer schema resolved by
    name.
    """
    return frames.decoded_readings(decoded(spark, tables_dir, keep=()))


def decode_readings_permissive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarantine: undecodable readings-topic records with raw bytes and reason."""
    return frames.quarantine(decoded(spark, tables_dir))


def frame_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record counts and arrival span per decode status and writer schema id."""
    return frames.frame_validation_report(decoded(spark, tables_dir, keep=()))


def _writer_schema(spark: SparkSession, tables_dir: str, schema_id: int) -> str:
    schemas = read_schema_registry(spark, tables_dir)
    if schema_id not in schemas:
        raise KeyError(f"schema id {schema_id} is not in the registry")
    return schemas[schema_id]


def encode_readings(spark: SparkSession, tables_dir: str, schema_id: int = TARGET_SCHEMA_ID) -> DataFrame:
    """Each feed record as a framed Avro payload under ``schema_id``."""
    writer = _writer_schema(spark, tables_dir, schema_id)
    return frames.encode_readings(
        distinct_feed(spark, tables_dir, SIX_FIELDS),
        schema_id,
        writer,
        keep=["source_partition", "source_offset", "reading_id"],
    )


def reencode_readings_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings topic rewritten under writer schema 1; undecodable left out."""
    writer = _writer_schema(spark, tables_dir, TARGET_SCHEMA_ID)
    rows = decoded(spark, tables_dir, keep=("key",)).where(F.col("status") == frames.OK)
    out = frames.encode_readings(rows, TARGET_SCHEMA_ID, writer, keep=["partition", "offset", "key"])
    return out.select("partition", "offset", "key", "payload")


def window_average_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly window means as framed readings under schema 1."""
    writer = _writer_schema(spark, tables_dir, TARGET_SCHEMA_ID)
    means = window_average_tumbling(spark, tables_dir)
    out = frames.encode_readings(means, TARGET_SCHEMA_ID, writer, keep=["sensor_id", "reading_timestamp"])
    return out.select("sensor_id", "reading_timestamp", "payload")


def source_offset_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consumed offsets, counts and arrival span per topic partition: where a restart resumes.
    """
    both = reading_records(spark, tables_dir).unionByName(smoke_records(spark, tables_dir))
    return offsets.source_offset_ranges(both)


SOURCE_OFFSET_RANGES_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM reading_messages
  UNION
  SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM smoke_messages)
SELECT topic, "partition", count(*) AS records, min("offset") AS min_offset,
       max("offset") AS max_offset, max("offset") + 1 AS next_offset,
       min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM r GROUP BY topic, "partition"
"""


def smoke_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoke-topic payloads as text, invalid UTF-8 replaced so bad bytes stay visible."""
    return to_smoke_source(smoke_records(spark, tables_dir))


def smoke_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert of count 1 per smoke message, at the message's arrival."""
    return alerts.smoke_alerts(smoke_source(spark, tables_dir))


def smoke_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An integer count point per smoke alert."""
    return to_smoke_points(smoke_alerts(spark, tables_dir))


def smoke_alerts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per sensor id text and one-minute window, for alarm dashboards."""
    return alerts.alerts_per_window(smoke_alerts(spark, tables_dir), "1 minute")


def smoke_alert_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of smoke alerts per sensor id text no more than a minute apart: alarm incidents."""
    return alerts.alert_bursts(smoke_alerts(spark, tables_dir), "1 minute")


def smoke_alert_temperatures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each smoke alert beside its sensor's temperatures around it, to tell fires from false alarms."""
    return alerts.alert_temperatures(smoke_alerts(spark, tables_dir), reading_feed(spark, tables_dir))


# Over the rows of smoke_alerts as a table of that name.
SMOKE_ALERT_TEMPERATURES_SQL = """
WITH a AS (
  SELECT *, CASE WHEN regexp_full_match(sensor_id, '[+-]?[0-9]+') THEN TRY_CAST(sensor_id AS INTEGER) END AS k
  FROM smoke_alerts),
f AS (
  SELECT CASE WHEN regexp_full_match(sensor_id, '[+-]?[0-9]+') THEN TRY_CAST(sensor_id AS INTEGER) END AS k,
         reading_timestamp AS t, reading_value AS v
  FROM reading_feed WHERE reading_value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY k, t ORDER BY source_partition DESC, source_offset DESC) = 1),
b AS (SELECT a.*, f.t AS before_ts, f.v AS before_value FROM a ASOF LEFT JOIN f ON a.k = f.k AND a.alert_ts >= f.t)
SELECT b."partition", b."offset", b.sensor_id, b.alert_ts, b.before_ts, b.before_value,
       f.t AS after_ts, f.v AS after_value
FROM b ASOF LEFT JOIN f ON b.k = f.k AND b.alert_ts < f.t
"""
