"""Each query against its plain-SQL statement, run in DuckDB on the same tables."""

from __future__ import annotations

import duckdb
import pytest

from compare import rows_match
from sensorlake.plans import jobs, lookup, readings, store, topics

TABLES = [
    "reading_feed",
    "reading_messages",
    "smoke_messages",
    "sensor_pressure",
    "sensor_pressure_deleted",
    "points",
    "schema_registry",
]

CASES = {
    "temperature_points": (readings.temperature_points, readings.TEMPERATURE_POINTS_SQL),
    "pressure_points": (lookup.pressure_points, lookup.PRESSURE_POINTS_SQL),
    "lookup_pressure": (lookup.lookup_pressure, lookup.LOOKUP_PRESSURE_SQL),
    "streaming_lookup_pressure": (jobs.streaming_lookup_pressure, lookup.LOOKUP_PRESSURE_SQL),
    "lookup_pressure_as_of": (lookup.lookup_pressure_as_of, lookup.LOOKUP_PRESSURE_AS_OF_SQL),
    "lookup_outcome_counts": (lookup.lookup_outcome_counts, lookup.LOOKUP_OUTCOME_COUNTS_SQL),
    "invalid_sensor_ids": (lookup.invalid_sensor_ids, lookup.INVALID_SENSOR_IDS_SQL),
    "pressure_duplicate_keys": (lookup.pressure_duplicate_keys, lookup.PRESSURE_DUPLICATE_KEYS_SQL),
    "current_pressure": (lookup.current_pressure, lookup.CURRENT_PRESSURE_SQL),
    "points_latest": (store.points_latest, store.POINTS_LATEST_SQL),
    "line_protocol_rejects": (store.line_protocol_rejects, store.LINE_PROTOCOL_REJECTS_SQL),
    "daily_mean_temperature_points": (
        readings.daily_mean_temperature_points,
        readings.DAILY_MEAN_TEMPERATURE_POINTS_SQL,
    ),
    "source_offset_ranges": (topics.source_offset_ranges, topics.SOURCE_OFFSET_RANGES_SQL),
    "drop_replayed_records": (readings.drop_replayed_records, readings.DROP_REPLAYED_RECORDS_SQL),
    "readings_event_time": (jobs.readings_event_time, readings.DROP_REPLAYED_RECORDS_SQL),
    "readings_unique_by_id": (readings.readings_unique_by_id, readings.READINGS_UNIQUE_BY_ID_SQL),
    "window_average_tumbling": (readings.window_average_tumbling, readings.WINDOW_AVERAGE_TUMBLING_SQL),
    "window_average_sliding": (readings.window_average_sliding, readings.WINDOW_AVERAGE_SLIDING_SQL),
    "window_average_session": (readings.window_average_session, readings.WINDOW_AVERAGE_SESSION_SQL),
    "late_readings": (readings.late_readings, readings.LATE_READINGS_SQL),
    "write_points_table": (store.write_points_table, store.WRITE_POINTS_TABLE_SQL),
    "point_store_compaction": (store.point_store_compaction, store.POINT_STORE_COMPACTION_SQL),
    "readings_source": (jobs.readings_source, jobs.READINGS_SOURCE_SQL),
    "streaming_window_average_tumbling": (
        jobs.streaming_window_average_tumbling,
        jobs.STREAMING_WINDOW_AVERAGE_TUMBLING_SQL,
    ),
    "streaming_window_average_sliding": (
        jobs.streaming_window_average_sliding,
        jobs.STREAMING_WINDOW_AVERAGE_SLIDING_SQL,
    ),
    "streaming_window_average_session": (
        jobs.streaming_window_average_session,
        jobs.STREAMING_WINDOW_AVERAGE_SESSION_SQL,
    ),
    "downsample_to_point_store": (jobs.downsample_to_point_store, jobs.DOWNSAMPLE_TO_POINT_STORE_SQL),
    "write_points_lines": (store.write_points_lines, store.WRITE_POINTS_LINES_SQL),
    "late_readings_per_sensor_daily": (
        readings.late_readings_per_sensor_daily,
        readings.LATE_READINGS_PER_SENSOR_DAILY_SQL,
    ),
    "sensor_health_daily": (readings.sensor_health_daily, readings.SENSOR_HEALTH_DAILY_SQL),
    "pressure_history": (lookup.pressure_history, lookup.PRESSURE_HISTORY_SQL),
    "pressure_change_points": (lookup.pressure_change_points, lookup.PRESSURE_CHANGE_POINTS_SQL),
    "readings_after_removal": (lookup.readings_after_removal, lookup.READINGS_AFTER_REMOVAL_SQL),
    "sensor_hourly_overview": (store.sensor_hourly_overview, store.SENSOR_HOURLY_OVERVIEW_SQL),
    "point_store_retention_job": (store.point_store_retention_job, store.POINT_STORE_RETENTION_SQL),
    "silent_sensors_job": (jobs.silent_sensors_job, jobs.SILENT_SENSORS_SQL),
    "smoke_alert_temperatures": (topics.smoke_alert_temperatures, topics.SMOKE_ALERT_TEMPERATURES_SQL),
}


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_dir):
    """Table folders: a regular scale and a small one full of nulls and repeats."""
    folder = f"{data_dir}/{request.param}"
    return folder, duck(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, tables, name):
    folder, con = tables
    query, sql = CASES[name]
    if name == "smoke_alert_temperatures":
        con.register("smoke_alerts", topics.smoke_alerts(spark, folder).toArrow())
    result = con.execute(sql)
    columns = [d[0] for d in result.description]
    expected = result.fetchall()
    df = query(spark, folder)
    assert sorted(df.columns) == sorted(columns)
    actual = [tuple(r) for r in df.select(*columns).collect()]
    ok, why = rows_match(actual, expected)
    assert ok, why
