"""Queries over the landed reading feed.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds the
landed tables as ``<name>.parquet``, and returns a DataFrame.  The SQL
constants state the same results in plain SQL over tables of those names;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.text import reading_json
from sensorlake.operators import lateness, records, sketches, windows
from sensorlake.operators.points import point_columns, temperature_points as to_temperature_points
from sensorlake.functions.timefn import utc_day_end
from sensorlake.schemas import READING_FEED
from sensorlake.sources.tables import read_table


def reading_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed feed with its declared column types."""
    feed = read_table(spark, tables_dir, "reading_feed")
    return feed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in READING_FEED])


def distinct_feed(spark: SparkSession, tables_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One row per feed record (restart copies removed), with ``columns``
    and the feed position, or every column when none are named."""
    return records.drop_replayed_records(reading_feed(spark, tables_dir), columns)


VALUE_COLUMNS = ["sensor_id", "reading_timestamp", "reading_value"]
SIX_FIELDS = READING_FEED.fieldNames()[:6]


# -- record identity ---------------------------------------------------------


def drop_replayed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed record once: copies a consumer restart landed twice are removed, re-sent
    readings kept.
    """
    return distinct_feed(spark, tables_dir)


DROP_REPLAYED_RECORDS_SQL = """
SELECT DISTINCT ON (source_partition, source_offset) *
FROM reading_feed
"""


def readings_unique_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per reading id, its first arrival: removes restart copies and producer re-sends
    alike.
    """
    return records.readings_unique_by_id(reading_feed(spark, tables_dir))


READINGS_UNIQUE_BY_ID_SQL = """
SELECT reading_id, reading_guid, reading_timestamp, reading_value, reading_description,
       sensor_id, arrival_ts, source_partition, source_offset
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY reading_id ORDER BY arrival_ts, source_partition, source_offset) AS rn
  FROM reading_feed)
WHERE rn = 1
"""

# Shared SQL prelude: one row per feed record.
_FEED = "(SELECT DISTINCT ON (source_partition, source_offset) * FROM reading_feed)"


# -- projections ---------------------------------------------------------------


def temperature_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A temperature point per feed record at the reading's own time, with the feed position as
    write sequence.
    """
    return to_temperature_points(distinct_feed(spark, tables_dir, VALUE_COLUMNS))


TEMPERATURE_POINTS_SQL = f"""
SELECT source_partition, source_offset, 'temperature_readings' AS measurement,
       reading_timestamp AS time, sensor_id AS sensor, 'temperature' AS field,
       reading_value AS value_double, CAST(NULL AS BIGINT) AS value_long
FROM {_FEED}
"""


def readings_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading as one line of JSON with the six reading fields."""
    feed = distinct_feed(spark, tables_dir, SIX_FIELDS)
    text = reading_json(*[F.col(c) for c in READING_FEED.fieldNames()[:6]])
    return feed.select("source_partition", "source_offset", text.alias("text"))


# -- window means ----------------------------------------------------------------


def window_average_tumbling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per sensor and one-hour window, as readings stamped with the window end."""
    return windows.window_means(distinct_feed(spark, tables_dir, VALUE_COLUMNS), "1 hour")


def window_average_sliding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per sensor over one-hour windows sliding every 15 minutes."""
    return windows.window_means(distinct_feed(spark, tables_dir, VALUE_COLUMNS), "1 hour", "15 minutes")


def window_average_session(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean value per sensor over sessions split by silences longer than 30 minutes."""
    return windows.session_means(distinct_feed(spark, tables_dir, VALUE_COLUMNS), "30 minutes")


_WINDOW_OUT = """sensor_id, reading_timestamp, reading_value, CAST(0 AS BIGINT) AS reading_id,
       CAST(NULL AS VARCHAR) AS reading_guid, CAST(NULL AS VARCHAR) AS reading_description"""

WINDOW_AVERAGE_TUMBLING_SQL = f"""
SELECT {_WINDOW_OUT}
FROM (
  SELECT sensor_id,
         make_timestamptz((epoch_ms(reading_timestamp) // 3600000 + 1) * 3600000000) AS reading_timestamp,
         avg(reading_value) AS reading_value
  FROM {_FEED}
  WHERE reading_value IS NOT NULL
  GROUP BY 1, 2)
"""

WINDOW_AVERAGE_SLIDING_SQL = f"""
SELECT {_WINDOW_OUT}
FROM (
  SELECT sensor_id,
         make_timestamptz((epoch_ms(reading_timestamp) // 900000 + i) * 900000000) AS reading_timestamp,
         avg(reading_value) AS reading_value
  FROM {_FEED}, range(1, 5) AS t(i)
  WHERE reading_value IS NOT NULL
  GROUP BY 1, 2)
"""

WINDOW_AVERAGE_SESSION_SQL = f"""
WITH v AS (
  SELECT sensor_id, epoch_us(reading_timestamp) AS t, reading_value
  FROM {_FEED} WHERE reading_value IS NOT NULL),
marked AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY sensor_id ORDER BY t) <= 1800000000
                 THEN 0 ELSE 1 END AS starts
  FROM v),
numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY t
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked)
SELECT {_WINDOW_OUT}
FROM (
  SELECT sensor_id, make_timestamptz(max(t) + 1800000000) AS reading_timestamp,
         avg(reading_value) AS reading_value
  FROM numbered GROUP BY sensor_id, session)
"""


def window_average_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly window means rendered as reading JSON text."""
    means = window_average_tumbling(spark, tables_dir)
    text = reading_json(*[F.col(c) for c in READING_FEED.fieldNames()[:6]])
    return means.select("sensor_id", "reading_timestamp", text.alias("text"))


def daily_mean_temperature_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sensor's mean temperature per UTC day as temperature points.

    The day is a one-day tumbling window, so the point's time is the next UTC
    midnight.
    """
    feed = distinct_feed(spark, tables_dir, VALUE_COLUMNS)
    daily = (
        windows.with_values(feed)
        .groupBy("sensor_id", utc_day_end(F.col("reading_timestamp")).alias("day_end"))
        .agg(F.avg("reading_value").alias("mean"))
        .select(
            "sensor_id",
            F.col("day_end").alias("reading_timestamp"),
            F.col("mean").alias("reading_value"),
        )
    )
    return point_columns(to_temperature_points(daily, carry=()))


DAILY_MEAN_TEMPERATURE_POINTS_SQL = f"""
SELECT 'temperature_readings' AS measurement,
       make_timestamptz((epoch_ms(reading_timestamp) // 86400000 + 1) * 86400000000) AS time,
       sensor_id AS sensor, 'temperature' AS field, avg(reading_value) AS value_double,
       CAST(NULL AS BIGINT) AS value_long
FROM {_FEED}
WHERE reading_value IS NOT NULL
GROUP BY sensor_id, 2
"""


# -- lateness and sketches ---------------------------------------------------------


LATENESS_INPUT = ["reading_id", "sensor_id", "reading_timestamp", "arrival_ts"]


def late_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that arrived behind the 5-second watermark of the arrival order."""
    return lateness.late_readings(distinct_feed(spark, tables_dir, LATENESS_INPUT))


def late_readings_per_sensor_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sensor and UTC day: readings, how many arrived late, and the worst lag."""
    feed = distinct_feed(spark, tables_dir, LATENESS_INPUT)
    return lateness.late_readings_per_sensor_daily(feed, lateness.late_readings(feed))


LATE_READINGS_SQL = f"""
WITH f AS (
  SELECT *, max(epoch_us(reading_timestamp)) OVER (
      ORDER BY arrival_ts, source_partition, source_offset
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5000000 AS w
  FROM {_FEED})
SELECT source_partition, source_offset, reading_id, sensor_id, reading_timestamp, arrival_ts,
       make_timestamptz(w) AS watermark,
       CAST((w - epoch_us(reading_timestamp)) // 1000 AS BIGINT) AS behind_ms
FROM f
WHERE w IS NOT NULL AND epoch_us(reading_timestamp) < w
"""


def approx_distinct_sensors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and an estimate of distinct sensor ids per UTC day."""
    return sketches.approx_distinct_sensors_daily(
        distinct_feed(spark, tables_dir, ["sensor_id", "reading_timestamp"])
    )


def approx_value_quantiles_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value count and approximate median and 95th percentile per sensor and UTC day."""
    return sketches.approx_value_quantiles_daily(distinct_feed(spark, tables_dir, VALUE_COLUMNS))


def sensor_health_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-sensor reporting health: volume, bad values and arrival lag."""
    return records.sensor_health_daily(
        distinct_feed(spark, tables_dir, [*VALUE_COLUMNS, "arrival_ts"])
    )


SENSOR_HEALTH_DAILY_SQL = f"""
SELECT sensor_id,
       CAST(to_timestamp(epoch_ms(reading_timestamp) // 86400000 * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS readings,
       count(*) FILTER (WHERE reading_value IS NULL) AS null_values,
       count(*) FILTER (WHERE isnan(reading_value)) AS nan_values,
       count(*) FILTER (WHERE isinf(reading_value)) AS infinite_values,
       count(*) FILTER (WHERE reading_value = -999.0) AS sentinel_values,
       max(epoch_ms(arrival_ts) - epoch_ms(reading_timestamp)) AS max_arrival_lag_ms,
       count(*) FILTER (WHERE epoch_ms(arrival_ts) < epoch_ms(reading_timestamp)) AS early_arrivals
FROM {_FEED}
GROUP BY 1, 2
"""


LATE_READINGS_PER_SENSOR_DAILY_SQL = f"""
WITH late AS ({LATE_READINGS_SQL}),
totals AS (
  SELECT sensor_id, CAST(to_timestamp(epoch_ms(reading_timestamp) // 86400000 * 86400)
                         AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS readings
  FROM {_FEED} GROUP BY 1, 2),
behind AS (
  SELECT sensor_id, CAST(to_timestamp(epoch_ms(reading_timestamp) // 86400000 * 86400)
                         AT TIME ZONE 'UTC' AS DATE) AS day,
         count(*) AS late_readings, max(behind_ms) AS max_behind_ms
  FROM late GROUP BY 1, 2)
SELECT t.sensor_id, t.day, t.readings, coalesce(b.late_readings, 0) AS late_readings, b.max_behind_ms
FROM totals t LEFT JOIN behind b ON t.sensor_id IS NOT DISTINCT FROM b.sensor_id AND t.day = b.day
"""
