"""Queries without a plain-SQL statement, checked by round trips and exact bounds."""

from __future__ import annotations

import datetime as dt
import json
import math

import duckdb
import pytest
from pyspark.sql import functions as F

from sensorlake.functions import avro
from sensorlake.operators.points import point_columns
from sensorlake.plans import jobs, lookup, readings, store, topics
from sensorlake.sinks.point_store import latest_points, read_store
from sensorlake.sources.pressure import read_schema_registry


@pytest.fixture(scope="module")
def feed_rows(spark, sf001):
    return {
        (r["source_partition"], r["source_offset"]): r
        for r in readings.drop_replayed_records(spark, sf001).collect()
    }


def test_readings_as_text_parses_back(spark, sf001, feed_rows):
    texts = readings.readings_as_text(spark, sf001).collect()
    assert len(texts) == len(feed_rows)
    for row in texts:
        parsed = json.loads(row["text"])
        source = feed_rows[(row["source_partition"], row["source_offset"])]
        assert list(parsed) == ["reading_id", "reading_guid", "reading_timestamp", "reading_value",
                                "reading_description", "sensor_id"]
        for field in ["reading_id", "reading_guid", "reading_description", "sensor_id"]:
            assert parsed[field] == source[field]
        value = parsed["reading_value"]
        if source["reading_value"] is None:
            assert value is None
        elif math.isnan(source["reading_value"]):
            assert str(value) == "NaN"
        else:
            assert float(value) == source["reading_value"]
        when = parsed["reading_timestamp"]
        assert when.endswith("Z") and when[:23] == source["reading_timestamp"].isoformat(timespec="milliseconds")[:23]


def test_encode_then_decode_gives_the_reading_back(spark, sf001, feed_rows):
    schemas = read_schema_registry(spark, sf001)
    resolver = avro.Resolver(schemas[1])
    for row in topics.encode_readings(spark, sf001).collect():
        source = feed_rows[(row["source_partition"], row["source_offset"])]
        if not -(2**31) <= source["reading_id"] < 2**31:
            assert row["payload"] is None
            continue
        payload = bytes(row["payload"])
        assert payload[:5] == b"\x00\x00\x00\x00\x01"
        values = resolver.decode(payload[5:])
        assert values[0] == source["reading_id"] and values[5] == source["sensor_id"]
        assert values[1] == source["reading_guid"] and values[4] == source["reading_description"]
        v = source["reading_value"]
        assert (values[3] is None and v is None) or (math.isnan(values[3]) and math.isnan(v)) or values[3] == v


def test_reencoded_topic_decodes_to_the_same_readings(spark, sf001):
    schemas = read_schema_registry(spark, sf001)
    resolver = avro.Resolver(schemas[1])
    decoded = {(r["partition"], r["offset"]): r for r in topics.decode_readings(spark, sf001).collect()}
    out = topics.reencode_readings_v1(spark, sf001).collect()
    assert len(out) == len(decoded)
    for row in out:
        values = resolver.decode(bytes(row["payload"])[5:])
        source = decoded[(row["partition"], row["offset"])]
        assert values[0] == source["reading_id"] and values[5] == source["sensor_id"]


def test_decode_and_quarantine_cover_every_record_once(spark, sf001):
    records = topics.reading_records(spark, sf001).dropDuplicates(["topic", "partition", "offset"]).count()
    good = topics.decode_readings(spark, sf001).count()
    bad = topics.decode_readings_permissive(spark, sf001)
    assert good + bad.count() == records
    report = {(r["status"], r["schema_id"]): r["records"] for r in topics.frame_validation_report(spark, sf001).collect()}
    assert sum(report.values()) == records
    assert sum(n for (s, _), n in report.items() if s == "ok") == good


def test_smoke_messages_match_python_decoding(spark, sf001):
    con = duckdb.connect()
    raw = con.execute(
        f"SELECT DISTINCT \"partition\", \"offset\", value FROM read_parquet('{sf001}/smoke_messages.parquet')"
    ).fetchall()
    expected = {(p, o): (None if v is None else bytes(v).decode("utf-8", "replace")) for p, o, v in raw}
    got = {(r["partition"], r["offset"]): r["message"] for r in topics.smoke_source(spark, sf001).collect()}
    assert got == expected
    alerts = topics.smoke_alerts_per_window(spark, sf001)
    assert alerts.agg(F.sum("alerts")).first()[0] == len(expected)


def test_lines_and_rejects_cover_the_latest_points(spark, sf001):
    latest = store.points_latest(spark, sf001).count()
    lines = store.write_points_lines(spark, sf001)
    rejects = store.line_protocol_rejects(spark, sf001)
    assert lines.count() + rejects.count() == latest
    for row in lines.collect():
        head, value_part, stamp = row["line"].rsplit(" ", 2)
        assert int(stamp) == round(row["time"].replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
        number = value_part.split("=", 1)[1]
        if not number.endswith("i"):
            float(number)


def test_compaction_keeps_what_readers_see(spark, sf001):
    compacted = store.point_store_compaction(spark, sf001)
    latest = store.points_latest(spark, sf001)
    cols = ["measurement", "time", "sensor", "field", "value_double", "value_long", "batch_id"]
    assert compacted.count() == latest.count()
    assert compacted.select(cols).exceptAll(latest.select(cols)).count() == 0


def test_writing_a_batch_twice_changes_nothing(spark, sf001):
    from sensorlake.operators.points import temperature_points
    from sensorlake.sinks.point_store import append_to_store, next_batch_id, store_rows_from_points

    once = store.write_points_table(spark, sf001)
    path = store._import_store(spark, sf001, "replay")
    batch = next_batch_id(spark, path)
    rows = store_rows_from_points(temperature_points(readings.distinct_feed(spark, sf001, readings.VALUE_COLUMNS)), batch)
    append_to_store(rows, path)
    append_to_store(rows, path)
    twice = point_columns(latest_points(read_store(spark, path)))
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_sketches_within_their_bounds(spark, sf001, feed_rows):
    exact = {}
    values = {}
    for row in feed_rows.values():
        day = row["reading_timestamp"].date()
        exact.setdefault(day, set())
        if row["sensor_id"] is not None:
            exact[day].add(row["sensor_id"])
        v = row["reading_value"]
        if v is not None and not math.isnan(v):
            values.setdefault((row["sensor_id"], day), []).append(v)
    for row in readings.approx_distinct_sensors_daily(spark, sf001).collect():
        n = len(exact[row["day"]])
        assert abs(row["approx_sensors"] - n) <= 0.05 * n
    for row in readings.approx_value_quantiles_daily(spark, sf001).collect():
        group = sorted(values[(row["sensor_id"], row["day"])])
        n = len(group)
        assert row["values"] == n
        for q, got in [(0.5, row["p50"]), (0.95, row["p95"])]:
            lo = min(max(math.floor((q - 0.01) * n), 1), n)
            hi = min(max(math.ceil((q + 0.01) * n), 1), n)
            assert group[lo - 1] <= got <= group[hi - 1]


def test_streams_equal_their_batch_queries(spark, sf001):
    landed = jobs.land_decoded_readings(spark, sf001)
    decoded = topics.decode_readings(spark, sf001)
    assert landed.count() == decoded.count()
    assert landed.select(decoded.columns).exceptAll(decoded).count() == 0
    w = readings.reading_feed(spark, sf001).agg(F.max("reading_timestamp")).first()[0]
    closed = readings.window_average_tumbling(spark, sf001).where(
        F.col("reading_timestamp") <= F.lit(w) - F.expr("INTERVAL 5 SECONDS")
    )
    streamed = jobs.streaming_window_average_tumbling(spark, sf001)
    assert streamed.count() == closed.count()
    job = jobs.temperature_point_job(spark, sf001)
    assert job.count() == job.select("measurement", "sensor", "time", "field").distinct().count()
    telemetry = jobs.telemetry_job(spark, sf001)
    parts = (
        jobs.temperature_point_job(spark, sf001)
        .unionByName(jobs.smoke_alert_job(spark, sf001))
        .unionByName(jobs.pressure_point_job(spark, sf001))
    )
    assert telemetry.exceptAll(parts).count() == 0 and parts.exceptAll(telemetry).count() == 0
    backfill = jobs.telemetry_backfill(spark, sf001)
    assert backfill.exceptAll(telemetry).count() == 0 and telemetry.exceptAll(backfill).count() == 0
    looked_up = lookup.lookup_pressure(spark, sf001)
    assert jobs.streaming_lookup_pressure(spark, sf001).exceptAll(looked_up).count() == 0


def test_time_range_reads_prune_date_partitions(spark, sf001):
    start, end = dt.datetime(2026, 11, 5), dt.datetime(2026, 11, 7)
    path = store._import_store(spark, sf001, "pruning")
    window = read_store(spark, path, start, end)
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "date" in plan.split("PartitionFilters")[1][:300]
    whole = read_store(spark, path).where((F.col("time") >= F.lit(start)) & (F.col("time") < F.lit(end)))
    assert window.count() == whole.count() > 0


def test_compacting_a_time_range_keeps_what_readers_see(spark, sf001):
    from sensorlake.sinks.point_store import compact_store

    path = store._import_store(spark, sf001, "range_compaction")
    view = latest_points(read_store(spark, path))
    before = spark.createDataFrame(view.collect(), view.schema)
    compact_store(spark, path, dt.datetime(2026, 11, 10), dt.datetime(2026, 11, 12))
    after_rows = read_store(spark, path)
    after = latest_points(after_rows)
    assert before.count() == after.count()
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    inside = after_rows.where((F.col("time") >= "2026-11-10") & (F.col("time") < "2026-11-12"))
    assert inside.count() == inside.withColumn("s", F.col("tags")["sensor"]).dropDuplicates(["measurement", "s", "time", "field"]).count()


def test_command_line_backfill_compact_and_export(spark, sf001, tmp_path):
    from sensorlake.__main__ import main

    store_path, quarantine = str(tmp_path / "store"), str(tmp_path / "quarantine")
    assert main(["backfill", "--tables-dir", sf001, "--store", store_path, "--quarantine", quarantine], spark) == 0
    backfilled = point_columns(latest_points(read_store(spark, store_path)))
    assert backfilled.exceptAll(jobs.telemetry_job(spark, sf001)).count() == 0
    points = backfilled.count()
    assert main(["compact", "--store", store_path], spark) == 0
    assert read_store(spark, store_path).count() == points
    lines, rejects = str(tmp_path / "lines"), str(tmp_path / "rejects")
    assert main(["export-lines", "--store", store_path, "--lines", lines, "--rejects", rejects], spark) == 0
    assert spark.read.text(lines).count() + spark.read.parquet(rejects).count() == points


def test_smoke_alert_bursts_match_a_walk(spark, sf001):
    from collections import defaultdict

    alerts_rows = topics.smoke_alerts(spark, sf001).collect()
    by_sensor = defaultdict(list)
    for r in alerts_rows:
        by_sensor[r["sensor_id"]].append(r["alert_ts"])
    expected = []
    for sensor, times in by_sensor.items():
        times.sort()
        start = last = times[0]
        count = 1
        for t in times[1:]:
            if t - last > dt.timedelta(minutes=1):
                expected.append((sensor, start, last, count))
                start, count = t, 0
            last = t
            count += 1
        expected.append((sensor, start, last, count))
    got = [tuple(r) for r in topics.smoke_alert_bursts(spark, sf001).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert sum(r[3] for r in got) == len(alerts_rows)
