"""Plan shapes: built-in operators only, pruned scans, size-checked broadcasts."""

from __future__ import annotations

import re

from sensorlake.operators import lookup
from sensorlake.plans import readings
from sensorlake.sources.pressure import pressure_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan_text(df))


def test_lookup_broadcasts_a_small_table_and_shuffles_a_large_one(spark, sf001):
    feed = readings.distinct_feed(spark, sf001, ["reading_id", "sensor_id", "reading_timestamp", "arrival_ts"])
    table = pressure_table(spark, tables_dir=sf001)
    small = plan_text(lookup.lookup_pressure(feed, table))
    assert "BroadcastHashJoin" in small
    assert not any(node in small for node in PYTHON_NODES)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        large = plan_text(lookup.lookup_pressure(feed, table, max_broadcast_rows=1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in large and "BroadcastHashJoin" not in large


def test_window_means_stay_in_the_jvm_and_read_only_needed_columns(spark, sf001):
    means = readings.window_average_tumbling(spark, sf001)
    text = plan_text(means)
    assert not any(node in text for node in PYTHON_NODES)
    assert "HashAggregate" in text and "SortAggregate" not in text
    for schema in read_schemas(means):
        assert "reading_description" not in schema and "reading_guid" not in schema


def test_sessions_and_lateness_have_no_python(spark, sf001):
    for df in [readings.window_average_session(spark, sf001), readings.late_readings(spark, sf001)]:
        assert not any(node in plan_text(df) for node in PYTHON_NODES)


def test_a_batch_asks_the_lookup_table_for_its_own_keys(spark, sf001):
    table = pressure_table(spark, tables_dir=sf001)
    batch = spark.createDataFrame([("007",), ("7",), ("11",), ("x",), (None,)], "sensor_id string")
    rows = lookup.rows_of_batch(table, batch)
    assert re.search(r"PushedFilters: \[[^\]]*In\(sensor_id, \[(7,11|11,7)\]\)", plan_text(rows))
    assert {row.sensor_id for row in rows.collect()} == {7, 11}
    assert lookup.rows_of_batch(table, batch, max_keys=1).count() == table.count()


def test_alerts_pass_the_event_time_stream_unchanged_also_late_ones(spark, sf001):
    from sensorlake.plans import jobs, topics

    def rows(frame):
        return sorted(map(str, frame.select("partition", "offset", "sensor_id", "count", "alert_ts").collect()))

    assert rows(jobs.alerts_event_time(spark, sf001)) == rows(topics.smoke_alerts(spark, sf001))
