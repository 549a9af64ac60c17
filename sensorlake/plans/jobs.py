"""Streaming queries and jobs, run to completion over landed tables.

Each function takes ``(spark, tables_dir)``, reads the landed tables as
streams (the whole table is available at the start, so the first micro-batch
holds every record), runs the job with an available-now trigger into a fresh
folder under the session's shared folder, and returns what the job wrote,
read back as a table.  In production the same jobs read Kafka topics and
run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.plans.readings import (
    WINDOW_AVERAGE_SESSION_SQL,
    WINDOW_AVERAGE_SLIDING_SQL,
    WINDOW_AVERAGE_TUMBLING_SQL,
)
from sensorlake.operators.lookup import LOOKUP_COLUMNS, lookup_pressure, rows_of_batch
from sensorlake.operators.points import point_columns
from sensorlake.plans.topics import reading_records, smoke_records
from sensorlake.schemas import DECODED_READING_COLUMNS, READING_FEED, TOPIC_RECORD
from sensorlake.session import new_work_dir
from sensorlake.sinks.line_protocol import folder_transport
from sensorlake.sinks.point_store import latest_points, read_store
from sensorlake.sources.pressure import pressure_table, read_schema_registry
from sensorlake.sources.tables import read_table, stream_table
from sensorlake.sources.topics import READINGS_TOPIC, read_topic
from sensorlake.streaming import jobs
from sensorlake.streaming import event_time
from sensorlake.streaming.landing import distinct_stream
from sensorlake.streaming.means import latest_means, publish_to_folder, start_publishing_means
from sensorlake.streaming.rollout import WriterSchema, land_during_rollout
from sensorlake.streaming.silence import silence_alerts, watch_silent_sensors
from sensorlake.streaming.windows import streaming_session_means, streaming_window_means


def _paths(spark: SparkSession, name: str) -> jobs.JobPaths:
    work = new_work_dir(spark, name)
    return jobs.JobPaths(
        store=f"{work}/store", quarantine=f"{work}/quarantine", checkpoints=f"{work}/checkpoints"
    )


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _store_view(spark: SparkSession, store: str) -> DataFrame:
    return point_columns(latest_points(read_store(spark, store)))


def feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed as a stream with its declared schema."""
    return stream_table(spark, tables_dir, "reading_feed", READING_FEED)


def _pressure_loader(spark: SparkSession, tables_dir: str):
    return lambda: pressure_table(spark, tables_dir=tables_dir)


# -- the point jobs --------------------------------------------------------------


def temperature_point_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the readings topic, decode it, and store a temperature point per reading."""
    paths = _paths(spark, "temperature_point_job")
    query = jobs.start_readings_job(
        reading_records(spark, tables_dir, streaming=True),
        lambda: read_schema_registry(spark, tables_dir),
        paths,
        available_now=True,
    )
    _await(query)
    return _store_view(spark, paths.store)


def smoke_alert_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the smoke topic and store an alert point per message."""
    paths = _paths(spark, "smoke_alert_job")
    _await(jobs.start_smoke_job(smoke_records(spark, tables_dir, streaming=True), paths, available_now=True))
    return _store_view(spark, paths.store)


def pressure_point_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream readings, look each up in the lookup table re-read per batch, and store pressure
    points.
    """
    paths = _paths(spark, "pressure_point_job")
    query = jobs.start_readings_job(
        reading_records(spark, tables_dir, streaming=True),
        lambda: read_schema_registry(spark, tables_dir),
        paths,
        temperature=False,
        pressure_table=_pressure_loader(spark, tables_dir),
        available_now=True,
    )
    _await(query)
    return _store_view(spark, paths.store)


def telemetry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole service: temperature, pressure and smoke points into one store, the readings
    topic read once.
    """
    paths = _paths(spark, "telemetry_job")
    jobs.run_telemetry_job(
        reading_records(spark, tables_dir, streaming=True),
        smoke_records(spark, tables_dir, streaming=True),
        lambda: read_schema_registry(spark, tables_dir),
        _pressure_loader(spark, tables_dir),
        paths,
        available_now=True,
    )
    return _store_view(spark, paths.store)


def telemetry_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole service sending live: points of both topics go out as line protocol.

    The chunks are kept as files in place of a database; the result is each line
    in them, with its measurement.
    """
    paths = _paths(spark, "telemetry_lines_job")
    received = f"{paths.store}-received"
    jobs.run_telemetry_job(
        reading_records(spark, tables_dir, streaming=True),
        smoke_records(spark, tables_dir, streaming=True),
        lambda: read_schema_registry(spark, tables_dir),
        _pressure_loader(spark, tables_dir),
        paths,
        available_now=True,
        write=jobs.to_database(folder_transport(received), f"{paths.store}-rejects"),
    )
    lines = spark.read.schema("line string").text(received).distinct()
    return lines.select(F.regexp_extract("line", "^[^, ]+", 0).alias("measurement"), "line")


def telemetry_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole service as one batch over the landed topics (a backfill)."""
    paths = _paths(spark, "telemetry_backfill")
    jobs.backfill_points(
        reading_records(spark, tables_dir),
        smoke_records(spark, tables_dir),
        lambda: read_schema_registry(spark, tables_dir),
        _pressure_loader(spark, tables_dir),
        paths,
    )
    return _store_view(spark, paths.store)


def land_decoded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the readings topic as a decoded table by date, quarantining bad records, each
    record once.
    """
    paths = _paths(spark, "land_decoded_readings")
    landed = f"{paths.store}-landed"
    query = jobs.land_decoded_readings(
        reading_records(spark, tables_dir, streaming=True),
        lambda: read_schema_registry(spark, tables_dir),
        landed,
        paths.quarantine,
        f"{paths.checkpoints}/land",
        available_now=True,
    )
    _await(query)
    return spark.read.parquet(landed).drop("date")


def _upgraded_records(spark: SparkSession, tables_dir: str, streaming: bool = False) -> DataFrame:
    return read_topic(spark, READINGS_TOPIC, tables_dir=tables_dir, table="upgraded_messages", streaming=streaming)


def schema_rollout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land readings from producers that upgrade before their schemas are registered.

    The stream runs while only the first schemas are known.  Once the later ones
    are registered, the job goes on where it stopped and empties the quarantine.
    """
    paths = _paths(spark, "schema_rollout_job")
    landed = f"{paths.store}-landed"
    registry = {key: WriterSchema(schema) for key, schema in read_schema_registry(spark, tables_dir).items()}
    updates = read_table(spark, tables_dir, "schema_updates").select("schema_id", "schema", "registered_at").collect()
    for known in (registry, registry | {row.schema_id: WriterSchema(row.schema, row.registered_at) for row in updates}):
        _await(
            land_during_rollout(
                _upgraded_records(spark, tables_dir, streaming=True),
                lambda known=known: known,
                landed,
                paths.quarantine,
                f"{paths.checkpoints}/rollout",
                available_now=True,
            )
        )
    return spark.read.parquet(landed).select(*DECODED_READING_COLUMNS, "schema_id", "recovered")


# -- pass-through streams ------------------------------------------------------------


def _append(stream: DataFrame, target: str) -> DataFrame:
    _await(jobs.append_stream_table(stream, target, f"{target}-checkpoint", available_now=True))
    return stream.sparkSession.read.schema(stream.schema).parquet(target)


def _land_distinct(stream: DataFrame, target: str, key: list[str]) -> DataFrame:
    return _append(distinct_stream(stream, key), target)


def readings_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readings topic's records, each once, landed from the stream."""
    work = new_work_dir(spark, "readings_source")
    return _land_distinct(reading_records(spark, tables_dir, streaming=True), f"{work}/records", ["topic", "partition", "offset"])


# Each distinct topic record once, all columns unchanged.
READINGS_SOURCE_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") *
FROM reading_messages
"""


def readings_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with event time declared pass through the stream unchanged.

    Each reading is landed once first; a second stream declares the event time.
    """
    work = new_work_dir(spark, "readings_event_time")
    _land_distinct(feed_stream(spark, tables_dir), f"{work}/distinct", ["source_partition", "source_offset"])
    distinct = spark.readStream.schema(READING_FEED).parquet(f"{work}/distinct")
    return _append(event_time.readings_event_time(distinct), f"{work}/readings")


def alerts_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts with event time declared pass through the stream unchanged, as readings do."""
    work = new_work_dir(spark, "alerts_event_time")
    _land_distinct(smoke_records(spark, tables_dir, streaming=True), f"{work}/distinct", ["topic", "partition", "offset"])
    distinct = spark.readStream.schema(TOPIC_RECORD).parquet(f"{work}/distinct")
    return _append(jobs.smoke_alert_stream(distinct), f"{work}/alerts")


def streaming_lookup_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup on the feed stream, re-reading the table for every batch."""
    work = new_work_dir(spark, "streaming_lookup_pressure")
    load = _pressure_loader(spark, tables_dir)
    query = jobs.land_stream(
        feed_stream(spark, tables_dir),
        f"{work}/looked_up",
        f"{work}/checkpoint",
        partition_col="source_partition",
        offset_col="source_offset",
        transform=lambda batch: lookup_pressure(
            batch.dropDuplicates(["source_partition", "source_offset"]), rows_of_batch(load(), batch)
        ),
        available_now=True,
        name="streaming_lookup_pressure",
    )
    _await(query)
    return spark.read.parquet(f"{work}/looked_up").select(*LOOKUP_COLUMNS)


# -- streaming window means --------------------------------------------------------------


def _collect_windows(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    work = new_work_dir(spark, name)
    query = jobs.append_stream_table(stream, f"{work}/windows", f"{work}/checkpoint", available_now=True)
    _await(query)
    return spark.read.parquet(f"{work}/windows")


def _closed(window_sql: str) -> str:
    """Rows of a window query whose end is at or before the final watermark:
    the greatest event time of all records minus 5 seconds."""
    return f"""
SELECT * FROM ({window_sql})
WHERE reading_timestamp <= (SELECT max(reading_timestamp) FROM reading_feed) - INTERVAL 5 SECOND
"""


STREAMING_WINDOW_AVERAGE_TUMBLING_SQL = _closed(WINDOW_AVERAGE_TUMBLING_SQL)
STREAMING_WINDOW_AVERAGE_SLIDING_SQL = _closed(WINDOW_AVERAGE_SLIDING_SQL)
STREAMING_WINDOW_AVERAGE_SESSION_SQL = _closed(WINDOW_AVERAGE_SESSION_SQL)

# Closed hourly means as temperature points at the window end.
DOWNSAMPLE_TO_POINT_STORE_SQL = f"""
SELECT 'temperature_readings' AS measurement, reading_timestamp AS time, sensor_id AS sensor,
       'temperature' AS field, reading_value AS value_double, CAST(NULL AS BIGINT) AS value_long
FROM ({STREAMING_WINDOW_AVERAGE_TUMBLING_SQL})
"""


def streaming_window_average_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly window means on the feed stream, each written once its window closes."""
    stream = streaming_window_means(feed_stream(spark, tables_dir), "1 hour")
    return _collect_windows(spark, stream, "streaming_window_average_tumbling")


def streaming_window_average_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sliding window means on the feed stream, each written once closed."""
    stream = streaming_window_means(feed_stream(spark, tables_dir), "1 hour", "15 minutes")
    return _collect_windows(spark, stream, "streaming_window_average_sliding")


def streaming_window_average_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session means on the feed stream, each written once the session closes."""
    stream = streaming_session_means(feed_stream(spark, tables_dir), "30 minutes")
    return _collect_windows(spark, stream, "streaming_window_average_session")


def downsample_to_point_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly means written as points to a separate store once windows close."""
    paths = _paths(spark, "downsample_to_point_store")
    means = streaming_window_means(feed_stream(spark, tables_dir), "1 hour")
    query = jobs.write_downsampled_points(
        means, paths.store, f"{paths.checkpoints}/downsample", available_now=True
    )
    _await(query)
    return _store_view(spark, paths.store)


# -- means as readings, and silent sensors --------------------------------------------


def publish_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish hourly means of the readings topic as readings, corrected when late ones come.

    The output topic is kept as files; the result is the last mean per sensor and hour in it.
    """
    paths = _paths(spark, "publish_means_job")
    published = f"{paths.store}-published"
    schemas = read_schema_registry(spark, tables_dir)
    queries = start_publishing_means(
        reading_records(spark, tables_dir, streaming=True),
        schemas,
        publish_to_folder(published, "hourly-means"),
        paths.quarantine,
        paths.checkpoints,
        available_now=True,
    )
    for query in queries:
        _await(query)
    return latest_means(spark.read.schema(TOPIC_RECORD).parquet(published), schemas)


def silent_sensors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors that sent nothing for more than 12 hours, and when they returned."""
    work = new_work_dir(spark, "silent_sensors_job")
    _await(
        watch_silent_sensors(
            feed_stream(spark, tables_dir), f"{work}/alerts", f"{work}/last_seen", f"{work}/checkpoint", available_now=True
        )
    )
    return silence_alerts(spark, f"{work}/alerts")


# Silences between neighbouring arrivals of a key, and those that still last at the end.
SILENT_SENSORS_SQL = """
SELECT CAST(k AS BIGINT) AS sensor_id, arrival_ts AS last_arrival, next_arrival AS resumed_at
FROM (
  SELECT k, arrival_ts, lead(arrival_ts) OVER (PARTITION BY k ORDER BY arrival_ts) AS next_arrival
  FROM (
    SELECT DISTINCT TRY_CAST(sensor_id AS INTEGER) AS k, arrival_ts
    FROM reading_feed WHERE regexp_full_match(sensor_id, '[+-]?[0-9]+'))
  WHERE k IS NOT NULL)
WHERE coalesce(next_arrival, (SELECT max(arrival_ts) FROM reading_feed)) > arrival_ts + INTERVAL 12 HOUR
"""
