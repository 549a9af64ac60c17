"""Queries around the pressure lookup table.

Each function takes ``(spark, tables_dir)``.  The SQL constants state the same
results over tables of the same names, for the test suite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import lookup, presence
from sensorlake.operators.points import point_columns
from sensorlake.operators.points import pressure_points as to_pressure_points
from sensorlake.plans.readings import _FEED, distinct_feed
from sensorlake.session import new_work_dir
from sensorlake.sinks.point_store import latest_points, read_store, write_changed_points
from sensorlake.sources.pressure import pressure_table
from sensorlake.sources.tables import read_table

# Feed columns a lookup reads, besides the feed position.
LOOKUP_INPUT = ["reading_id", "sensor_id", "reading_timestamp", "arrival_ts"]


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pressure_table(spark, tables_dir=tables_dir)


def current_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one pressure per key that a lookup returns, with its version and the key's row
    count.
    """
    return lookup.current_pressure(_table(spark, tables_dir)).drop("stored_null")


# The lookup's pick per key: greatest version, then greatest pressure with
# null as 0.0, a stored value winning an exact tie with a stored null.
_PICKED = """
(SELECT sensor_id, pressure, version, rows FROM (
   SELECT sensor_id, pressure, version, count(*) OVER (PARTITION BY sensor_id) AS rows,
          row_number() OVER (PARTITION BY sensor_id
                             ORDER BY version DESC, coalesce(pressure, 0.0) DESC,
                                      pressure IS NOT NULL DESC) AS rn
   FROM sensor_pressure)
 WHERE rn = 1)
"""

CURRENT_PRESSURE_SQL = f"""
SELECT sensor_id, coalesce(pressure, 0.0) AS pressure, version, rows FROM {_PICKED}
"""

_KEYED_FEED = f"""
(SELECT *, CASE WHEN regexp_full_match(sensor_id, '[+-]?[0-9]+')
                THEN TRY_CAST(sensor_id AS INTEGER) END AS k
 FROM {_FEED})
"""


def lookup_pressure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reading with its sensor's pressure: a value, 0.0 for a miss or stored null, null
    for a bad id.
    """
    return lookup.lookup_pressure(distinct_feed(spark, tables_dir, LOOKUP_INPUT), _table(spark, tables_dir))


LOOKUP_PRESSURE_SQL = f"""
SELECT f.source_partition, f.source_offset, f.reading_id, f.sensor_id, f.reading_timestamp,
       f.arrival_ts, CASE WHEN f.k IS NULL THEN NULL ELSE coalesce(p.pressure, 0.0) END AS pressure
FROM {_KEYED_FEED} f LEFT JOIN {_PICKED} p ON f.k = p.sensor_id
"""


def lookup_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many readings hit, found a stored null, missed, or carried an unparsable id."""
    feed = distinct_feed(spark, tables_dir, LOOKUP_INPUT)
    return lookup.lookup_outcome_counts(feed, _table(spark, tables_dir))


LOOKUP_OUTCOME_COUNTS_SQL = f"""
WITH o AS (
  SELECT CASE WHEN f.k IS NULL THEN 'bad_id'
              WHEN p.sensor_id IS NULL THEN 'miss'
              WHEN p.pressure IS NULL THEN 'stored_null'
              ELSE 'hit' END AS outcome
  FROM {_KEYED_FEED} f LEFT JOIN {_PICKED} p ON f.k = p.sensor_id)
SELECT t.outcome, CAST(count(o.outcome) AS BIGINT) AS records
FROM (VALUES ('hit'), ('stored_null'), ('miss'), ('bad_id')) AS t(outcome)
LEFT JOIN o ON o.outcome = t.outcome
GROUP BY t.outcome
"""


def invalid_sensor_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensor id spellings that cannot be looked up, with the reason and how many readings
    carry each.
    """
    return lookup.invalid_sensor_ids(distinct_feed(spark, tables_dir, LOOKUP_INPUT))


INVALID_SENSOR_IDS_SQL = f"""
SELECT sensor_id,
       CASE WHEN sensor_id IS NULL THEN 'null'
            WHEN regexp_full_match(sensor_id, '[+-]?[0-9]+') THEN 'out_of_range'
            ELSE 'not_integer' END AS reason,
       count(*) AS records
FROM {_KEYED_FEED}
WHERE k IS NULL
GROUP BY sensor_id
"""


def pressure_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys with several table rows and whether their greatest version is tied."""
    return lookup.pressure_duplicate_keys(_table(spark, tables_dir))


PRESSURE_DUPLICATE_KEYS_SQL = """
WITH m AS (SELECT sensor_id, count(*) AS rows, max(version) AS max_version
           FROM sensor_pressure GROUP BY sensor_id HAVING count(*) > 1)
SELECT m.sensor_id, m.rows, m.max_version,
       count(*) AS rows_at_max,
       count(DISTINCT p.pressure) + max(CASE WHEN p.pressure IS NULL THEN 1 ELSE 0 END) AS distinct_at_max
FROM m JOIN sensor_pressure p ON p.sensor_id = m.sensor_id AND p.version = m.max_version
GROUP BY m.sensor_id, m.rows, m.max_version
"""


def pressure_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A pressure point per reading, stamped with the reading's arrival time."""
    feed = distinct_feed(spark, tables_dir, LOOKUP_INPUT)
    looked_up = lookup.join_pressure(feed, _table(spark, tables_dir))
    return to_pressure_points(looked_up)


PRESSURE_POINTS_SQL = f"""
SELECT source_partition, source_offset, 'sensor_pressure' AS measurement, arrival_ts AS time,
       sensor_id AS sensor, 'pressure' AS field, pressure AS value_double,
       CAST(NULL AS BIGINT) AS value_long
FROM ({LOOKUP_PRESSURE_SQL})
"""


def lookup_pressure_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pressure per reading as the lookup table stood when the reading arrived."""
    feed = distinct_feed(spark, tables_dir, LOOKUP_INPUT)
    return lookup.lookup_pressure_as_of(feed, _table(spark, tables_dir))


LOOKUP_PRESSURE_AS_OF_SQL = f"""
WITH visible AS (
  SELECT f.source_partition, f.source_offset, p.pressure, p.version,
         row_number() OVER (PARTITION BY f.source_partition, f.source_offset
                            ORDER BY p.version DESC, coalesce(p.pressure, 0.0) DESC) AS rn
  FROM {_KEYED_FEED} f JOIN sensor_pressure p
    ON p.sensor_id = f.k AND (p.updated_at IS NULL OR p.updated_at <= f.arrival_ts))
SELECT f.source_partition, f.source_offset, f.reading_id, f.sensor_id, f.arrival_ts,
       CASE WHEN f.k IS NULL THEN NULL ELSE coalesce(v.pressure, 0.0) END AS pressure
FROM {_KEYED_FEED} f
LEFT JOIN visible v
  ON v.source_partition = f.source_partition AND v.source_offset = f.source_offset AND v.rn = 1
"""


def pressure_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a lookup of each key returns over time, one row per table update."""
    return lookup.pressure_history(_table(spark, tables_dir))


# Per key and update instant: the best row among those visible by then.
# A null instant means visible from the beginning and sorts first.
PRESSURE_HISTORY_SQL = """
WITH steps AS (SELECT DISTINCT sensor_id, updated_at AS valid_from FROM sensor_pressure),
best AS (
  SELECT s.sensor_id, s.valid_from, p.pressure,
         row_number() OVER (PARTITION BY s.sensor_id, s.valid_from
                            ORDER BY p.version DESC, coalesce(p.pressure, 0.0) DESC,
                                     p.pressure IS NOT NULL DESC) AS rn
  FROM steps s JOIN sensor_pressure p
    ON p.sensor_id = s.sensor_id
   AND (p.updated_at IS NULL OR (s.valid_from IS NOT NULL AND p.updated_at <= s.valid_from)))
SELECT sensor_id, valid_from,
       lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY valid_from NULLS FIRST) AS valid_to,
       coalesce(pressure, 0.0) AS pressure
FROM best WHERE rn = 1
"""


def _rows_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return presence.rows_over_time(_table(spark, tables_dir), read_table(spark, tables_dir, "sensor_pressure_deleted"))


_ROWS_OVER_TIME = """
r AS (SELECT sensor_id, pressure, version, updated_at, deleted_at FROM (
        SELECT sensor_id, pressure, version, updated_at, NULL AS deleted_at FROM sensor_pressure
        UNION ALL
        SELECT sensor_id, pressure, version, updated_at, deleted_at FROM sensor_pressure_deleted)
      WHERE updated_at IS NULL OR deleted_at IS NULL OR updated_at < deleted_at)
"""


def pressure_change_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store each change of a looked-up pressure as a point, to show next to the readings."""
    store = f"{new_work_dir(spark, 'pressure_change_points')}/store"
    write_changed_points(presence.pressure_change_points(_rows_over_time(spark, tables_dir)), store)
    return point_columns(latest_points(read_store(spark, store)))


# At every instant of a key, the best row present then; kept where it differs from before.
PRESSURE_CHANGE_POINTS_SQL = f"""
WITH {_ROWS_OVER_TIME},
t AS (SELECT sensor_id, NULL AS t FROM r UNION SELECT sensor_id, updated_at FROM r UNION SELECT sensor_id, deleted_at FROM r),
best AS (
  SELECT t.sensor_id, t.t, coalesce(r.pressure, 0.0) AS pressure,
         row_number() OVER (PARTITION BY t.sensor_id, t.t
                            ORDER BY r.version DESC NULLS LAST, coalesce(r.pressure, 0.0) DESC) AS rn
  FROM t LEFT JOIN r
    ON r.sensor_id = t.sensor_id AND (r.updated_at IS NULL OR r.updated_at <= t.t)
   AND (r.deleted_at IS NULL OR t.t IS NULL OR t.t < r.deleted_at)),
steps AS (
  SELECT *, lag(pressure) OVER (PARTITION BY sensor_id ORDER BY t NULLS FIRST) AS before FROM best WHERE rn = 1)
SELECT 'sensor_pressure' AS measurement, t AS time, CAST(sensor_id AS VARCHAR) AS sensor, 'pressure' AS field,
       pressure AS value_double, CAST(NULL AS BIGINT) AS value_long
FROM steps WHERE t IS NOT NULL AND pressure <> before
"""


def readings_after_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sensors that keep sending after their key was removed from the lookup table."""
    feed = distinct_feed(spark, tables_dir, LOOKUP_INPUT)
    return presence.readings_after_removal(feed, _rows_over_time(spark, tables_dir))


# A removal is a delete that leaves its key without a row.
READINGS_AFTER_REMOVAL_SQL = f"""
WITH {_ROWS_OVER_TIME},
gone AS (
  SELECT DISTINCT d.sensor_id, d.deleted_at AS removed_at,
         (SELECT min(n.updated_at) FROM r n WHERE n.sensor_id = d.sensor_id AND n.updated_at > d.deleted_at) AS restored_at
  FROM r d
  WHERE d.deleted_at IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM r o
    WHERE o.sensor_id = d.sensor_id AND (o.updated_at IS NULL OR o.updated_at <= d.deleted_at)
      AND (o.deleted_at IS NULL OR o.deleted_at > d.deleted_at)))
SELECT g.sensor_id, g.removed_at, g.restored_at, count(*) AS records,
       min(f.arrival_ts) AS first_arrival, max(f.arrival_ts) AS last_arrival
FROM gone g JOIN {_KEYED_FEED} f
  ON f.k = g.sensor_id AND f.arrival_ts >= g.removed_at AND (g.restored_at IS NULL OR f.arrival_ts < g.restored_at)
GROUP BY g.sensor_id, g.removed_at, g.restored_at
"""
