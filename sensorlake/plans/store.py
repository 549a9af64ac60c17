"""Queries over the point store: latest view, merge, compaction, export.

Each function takes ``(spark, tables_dir)``.  ``points`` in ``tables_dir`` is
the existing store; queries that write copy it into a new store folder under
the session's shared folder first, so the landed table is never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.points import hourly_overview, point_columns, temperature_points
from sensorlake.plans.readings import VALUE_COLUMNS, distinct_feed
from sensorlake.schemas import POINT_STORE
from sensorlake.session import new_work_dir
from sensorlake.sinks import line_protocol
from sensorlake.sinks.point_store import (
    append_to_store,
    compact_store,
    latest_points,
    next_batch_id,
    read_store,
    store_rows_from_points,
)
from sensorlake.sinks.retention import read_retained, summarise_before
from sensorlake.sources.tables import read_table


def stored_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The existing store's rows in store columns."""
    rows = read_table(spark, tables_dir, "points")
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in POINT_STORE])


def points_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The point store as the time-series database shows it: the last write per point."""
    return latest_points(stored_points(spark, tables_dir))


# One row per point key with its last write, as the store is read.
POINTS_LATEST_SQL = """
SELECT measurement, time, sensor, field, value_double, value_long, batch_id
FROM (
  SELECT *, element_at(tags, 'sensor')[1] AS sensor,
         row_number() OVER (
           PARTITION BY measurement, element_at(tags, 'sensor')[1], time, field
           ORDER BY batch_id DESC, source_partition DESC NULLS LAST, source_offset DESC NULLS LAST,
                    value_double DESC NULLS LAST, value_long DESC NULLS LAST) AS rn
  FROM points)
WHERE rn = 1
"""


def sensor_hourly_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Temperature, smoke alerts and pressure of each sensor side by side per hour, for dashboards."""
    return hourly_overview(points_latest(spark, tables_dir))


SENSOR_HOURLY_OVERVIEW_SQL = f"""
SELECT sensor, date_trunc('hour', time) AS hour,
       avg(value_double) FILTER (measurement = 'temperature_readings') AS mean_temperature,
       CAST(coalesce(sum(value_long) FILTER (measurement = 'smoke_alerts'), 0) AS BIGINT) AS alerts,
       arg_max(value_double, time) FILTER (measurement = 'sensor_pressure') AS pressure
FROM ({POINTS_LATEST_SQL})
WHERE (measurement, field) IN (('temperature_readings', 'temperature'), ('smoke_alerts', 'count'), ('sensor_pressure', 'pressure'))
GROUP BY ALL
"""


def _import_store(spark: SparkSession, tables_dir: str, name: str) -> str:
    store = f"{new_work_dir(spark, name)}/store"
    append_to_store(stored_points(spark, tables_dir), store)
    return store


def _latest_sql(rows: str, columns: str) -> str:
    return f"""
SELECT {columns}
FROM (
  SELECT *, element_at(tags, 'sensor')[1] AS sensor,
         row_number() OVER (
           PARTITION BY measurement, element_at(tags, 'sensor')[1], time, field
           ORDER BY batch_id DESC, source_partition DESC NULLS LAST, source_offset DESC NULLS LAST,
                    value_double DESC NULLS LAST, value_long DESC NULLS LAST) AS rn
  FROM {rows})
WHERE rn = 1
"""


def write_points_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge temperature points of the landed feed into a copy of the store.

    The new points form one write batch, newer than every stored batch and
    ordered inside by feed position; the store is read back latest-first.
    """
    store = _import_store(spark, tables_dir, "write_points_table")
    batch_id = next_batch_id(spark, store)
    points = temperature_points(distinct_feed(spark, tables_dir, VALUE_COLUMNS))
    append_to_store(store_rows_from_points(points, batch_id), store)
    return point_columns(latest_points(read_store(spark, store)))


# The store after merging the feed's temperature points as one newer batch.
WRITE_POINTS_TABLE_SQL = _latest_sql(
    """(
  SELECT measurement, time, tags, field, value_double, value_long, batch_id,
         source_partition, source_offset FROM points
  UNION ALL
  SELECT 'temperature_readings', reading_timestamp, map(['sensor'], [sensor_id]), 'temperature',
         reading_value, CAST(NULL AS BIGINT), (SELECT coalesce(max(batch_id), -1) + 1 FROM points),
         source_partition, source_offset
  FROM (SELECT DISTINCT ON (source_partition, source_offset) * FROM reading_feed))""",
    "measurement, time, sensor, field, value_double, value_long",
)


def point_store_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact a copy of the store to one row per point and read it back."""
    store = _import_store(spark, tables_dir, "point_store_compaction")
    compact_store(spark, store)
    rows = read_store(spark, store)
    return rows.select(
        "measurement",
        "time",
        F.col("tags").getItem("sensor").alias("sensor"),
        "field",
        "value_double",
        "value_long",
        "batch_id",
        "source_partition",
        "source_offset",
    )


# The compacted store: one row per point, the last write with its sequence.
POINT_STORE_COMPACTION_SQL = _latest_sql(
    "points",
    "measurement, time, sensor, field, value_double, value_long, batch_id, source_partition, source_offset",
)


RETENTION_CUTOFF = dt.datetime(2026, 11, 22, tzinfo=dt.timezone.utc)


def point_store_retention_job(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = RETENTION_CUTOFF) -> DataFrame:
    """Replace old points in a copy of the store by hourly summaries and read it back."""
    store = _import_store(spark, tables_dir, "point_store_retention_job")
    summarise_before(spark, store, cutoff)
    return read_retained(spark, store)


POINT_STORE_RETENTION_SQL = f"""
WITH p AS ({POINTS_LATEST_SQL})
SELECT measurement, sensor, time, field, 'raw' AS resolution, value_double, value_long,
       CAST(NULL AS BIGINT) AS points, CAST(NULL AS DOUBLE) AS lowest, CAST(NULL AS DOUBLE) AS highest
FROM p WHERE time >= '{RETENTION_CUTOFF.isoformat()}'
UNION ALL
SELECT measurement, sensor, time_bucket(INTERVAL 1 HOUR, time) + INTERVAL 1 HOUR, field, 'hour',
       avg(value_double), CAST(sum(value_long) AS BIGINT), count(*),
       min(value_double) FILTER (NOT isnan(value_double)), max(value_double) FILTER (NOT isnan(value_double))
FROM p WHERE time < '{RETENTION_CUTOFF.isoformat()}'
GROUP BY measurement, sensor, time_bucket(INTERVAL 1 HOUR, time), field
"""


def write_points_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the latest points as gzip line-protocol files; the lines found in them."""
    folder = new_work_dir(spark, "write_points_lines")
    lines = line_protocol.export_lines(points_latest(spark, tables_dir), f"{folder}/lines", f"{folder}/rejects")
    written = spark.read.text(f"{folder}/lines").withColumnRenamed("value", "line")
    return lines.join(written, "line", "left_semi").select("measurement", "sensor", "time", "field", "line")


# Lines of the writable latest points.  DuckDB prints a double's shortest
# round-trip digits; they are re-spelled in line protocol's number format.
WRITE_POINTS_LINES_SQL = rf"""
WITH p AS (
  SELECT * FROM ({POINTS_LATEST_SQL})
  WHERE NOT ((value_double IS NULL AND value_long IS NULL)
             OR (value_long IS NULL AND (isnan(value_double) OR isinf(value_double)))
             OR coalesce(sensor LIKE '%' || chr(10) || '%' OR sensor LIKE '%' || chr(13) || '%', false))),
t AS (
  SELECT *, CAST(value_double AS VARCHAR) AS s FROM p),
a AS (
  SELECT *, CASE WHEN starts_with(s, '-') THEN '-' ELSE '' END AS sign, ltrim(s, '-') AS u FROM t),
d AS (
  SELECT *,
    CASE WHEN contains(u, 'e') THEN rtrim(replace(split_part(u, 'e', 1), '.', ''), '0')
         WHEN split_part(u, '.', 1) = '0' THEN rtrim(ltrim(split_part(u, '.', 2), '0'), '0')
         ELSE rtrim(split_part(u, '.', 1) || split_part(u, '.', 2), '0') END AS digits,
    CASE WHEN contains(u, 'e') THEN CAST(split_part(u, 'e', 2) AS INTEGER)
         WHEN split_part(u, '.', 1) = '0'
           THEN -(length(split_part(u, '.', 2)) - length(ltrim(split_part(u, '.', 2), '0')) + 1)
         ELSE length(split_part(u, '.', 1)) - 1 END AS e
  FROM a),
v AS (
  SELECT *,
    CASE WHEN value_long IS NOT NULL THEN CAST(value_long AS VARCHAR) || 'i'
         WHEN digits = '' THEN sign || '0.0'
         WHEN e BETWEEN 0 AND 6
           THEN sign || rpad(left(digits, CAST(e + 1 AS INTEGER)), CAST(e + 1 AS INTEGER), '0') || '.'
                || coalesce(nullif(substr(digits, e + 2), ''), '0')
         WHEN e BETWEEN -3 AND -1 THEN sign || '0.' || repeat('0', CAST(-e - 1 AS INTEGER)) || digits
         ELSE sign || left(digits, 1) || '.' || coalesce(nullif(substr(digits, 2), ''), '0')
              || 'E' || CAST(e AS VARCHAR) END AS value_text
  FROM d)
SELECT measurement, sensor, time, field,
       measurement
       || CASE WHEN sensor IS NOT NULL AND sensor <> ''
               THEN ',sensor=' || regexp_replace(sensor, '([ ,=])', '\\\1', 'g') ELSE '' END
       || ' ' || field || '=' || value_text || ' ' || CAST(epoch_ms(time) AS VARCHAR) AS line
FROM v
"""


def line_protocol_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest points line protocol cannot express, with the reason."""
    return line_protocol.line_protocol_rejects(points_latest(spark, tables_dir))


LINE_PROTOCOL_REJECTS_SQL = f"""
SELECT measurement, sensor, time, field, value_double, value_long,
       CASE WHEN value_double IS NULL AND value_long IS NULL THEN 'null_value'
            WHEN value_long IS NULL AND (isnan(value_double) OR isinf(value_double)) THEN 'non_finite'
            WHEN sensor LIKE '%' || chr(10) || '%' OR sensor LIKE '%' || chr(13) || '%' THEN 'newline_in_tag'
       END AS reason
FROM ({POINTS_LATEST_SQL})
WHERE (value_double IS NULL AND value_long IS NULL)
   OR (value_long IS NULL AND (isnan(value_double) OR isinf(value_double)))
   OR sensor LIKE '%' || chr(10) || '%' OR sensor LIKE '%' || chr(13) || '%'
"""
