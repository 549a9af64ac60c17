"""Silent sensors, published means and landing, over several micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from sensorlake.plans import jobs as plans
from sensorlake.plans import readings, topics
from sensorlake.schemas import READING_FEED, TOPIC_RECORD
from sensorlake.sources.pressure import read_schema_registry
from sensorlake.streaming import jobs
from sensorlake.streaming.landing import distinct_stream
from sensorlake.streaming.means import latest_means, publish_to_folder, start_publishing_means
from sensorlake.streaming.silence import silence_alerts, watch_silent_sensors

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
HOUR = dt.timedelta(hours=1)


def _add_batch(spark, folder, index, rows, schema):
    part = f"{folder}/b{index}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(part)
    for name in os.listdir(part):
        if name.endswith(".parquet"):
            os.utime(f"{part}/{name}", (1_000_000 + index, 1_000_000 + index))


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", "1").parquet(f"{folder}/b*")


def _reading(sensor, hours, offset):
    at = START + hours * HOUR
    return (offset, None, at, 1.0, None, sensor, at, 0, offset)


def _silences(arrivals, limit=12):
    """A plain walk over (sensor, hour) pairs in order."""
    last, found = {}, set()
    for sensor, hour in arrivals:
        if sensor is not None and sensor.lstrip("+").isdigit():
            key = int(sensor)
            if key in last and hour - last[key] > limit:
                found.add((key, last[key], hour))
            last[key] = hour
    end = arrivals[-1][1]
    return found | {(key, hour, None) for key, hour in last.items() if end - hour > limit}


@pytest.mark.parametrize("batches", [1, 4])
def test_silent_sensors_match_a_plain_walk(spark, tmp_path, batches):
    rng = random.Random(batches)
    names = ["7", "007", "8", "9", "+9", None, "x1"]
    hours = sorted(rng.randrange(200) for _ in range(60))
    arrivals = [(rng.choice(names), hour) for hour in hours] + [("8", 210), ("8", 222), ("x1", 222), ("7", 223)]
    rows = [_reading(sensor, hour, offset) for offset, (sensor, hour) in enumerate(arrivals)]
    size = -(-len(rows) // batches)
    paths = [str(tmp_path / name) for name in ("alerts", "seen", "checkpoint")]
    for index in range(batches):
        _add_batch(spark, tmp_path / "feed", index, rows[index * size : (index + 1) * size], READING_FEED)
        # Each part is a new start of the job on the same checkpoint.
        watch_silent_sensors(_stream(spark, tmp_path / "feed", READING_FEED), *paths, available_now=True).awaitTermination()
    found = {
        (r.sensor_id, (r.last_arrival.astimezone(dt.timezone.utc) - START) // HOUR,
         r.resumed_at and (r.resumed_at.astimezone(dt.timezone.utc) - START) // HOUR)
        for r in silence_alerts(spark, paths[0]).collect()
    }
    assert found == _silences(arrivals)


def test_alert_is_raised_once_while_silent_and_then_closed(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("alerts", "seen", "checkpoint")]
    steps = [[("1", 0), ("2", 0)], [("2", 13)], [("2", 14)], [("1", 15)]]
    written = []
    for index, step in enumerate(steps):
        _add_batch(spark, tmp_path / "feed", index, [_reading(s, h, 10 * index + i) for i, (s, h) in enumerate(step)], READING_FEED)
        watch_silent_sensors(_stream(spark, tmp_path / "feed", READING_FEED), *paths, available_now=True).awaitTermination()
        rows = spark.read.parquet(paths[0]).where("sensor_id = 1").collect()
        written.append([r.resumed_at is None for r in rows])
    assert [sorted(rows) for rows in written] == [[], [True], [True], [False, True]]


def test_published_means_are_corrected_by_late_readings(spark, data_dir, tmp_path):
    """The topic split into four runs ends with the means of all its readings."""
    folder = f"{data_dir}/sf0.001"
    schemas = read_schema_registry(spark, folder)
    records = topics.reading_records(spark, folder)
    published = str(tmp_path / "published")
    for index, part in enumerate(records.randomSplit([1.0] * 4, seed=3)):
        part.coalesce(1).write.parquet(str(tmp_path / f"topic/b{index}"))
        for query in start_publishing_means(
            _stream(spark, tmp_path / "topic", TOPIC_RECORD), schemas, publish_to_folder(published, "means"),
            str(tmp_path / "quarantine"), str(tmp_path / "checkpoints"), available_now=True,
        ):
            query.awaitTermination()
            assert query.exception() is None
    decoded = topics.decode_readings(spark, folder).where("reading_value is not null")
    expected = {
        (r.sensor_id, r.hour): (r.mean, r.n)
        for r in decoded.selectExpr("sensor_id", "unix_seconds(reading_timestamp) div 3600 + 1 AS hour", "reading_value")
        .groupBy("sensor_id", "hour").agg({"reading_value": "avg", "*": "count"})
        .toDF("sensor_id", "hour", "mean", "n").collect()
    }
    found = latest_means(spark.read.parquet(published), schemas).collect()
    assert len(found) == len(expected)
    for row in found:
        assert row.reading_value == pytest.approx(expected[row.sensor_id, int(row.reading_timestamp.timestamp()) // 3600][0], nan_ok=True)
    bad = topics.decode_readings_permissive(spark, folder).count()
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == bad > 0
    assert spark.read.parquet(published).count() > len(found)


def test_landing_keeps_late_records_once_and_opens_no_old_file(spark, tmp_path):
    target = tmp_path / "landed"
    parts = [[_reading("1", 500, 1), _reading("1", 501, 2)], [_reading("1", 501, 2), _reading("1", 0, 3)]]
    for index, rows in enumerate(parts):
        _add_batch(spark, tmp_path / "feed", index, rows, READING_FEED)
        stream = distinct_stream(_stream(spark, tmp_path / "feed", READING_FEED), ["source_partition", "source_offset"])
        jobs.append_stream_table(stream, str(target), str(tmp_path / "checkpoint"), available_now=True).awaitTermination()
        if index == 0:
            landed = spark.read.parquet(str(target)).count()
            # Any read of these files would fail from here on.
            old = [path for path in target.glob("*.parquet")]
            kept = {path: path.read_bytes() for path in old}
            for path in old:
                path.write_bytes(b"unreadable")
    for path, content in kept.items():
        path.write_bytes(content)
        (path.parent / f".{path.name}.crc").unlink(missing_ok=True)
    assert landed == 2
    assert sorted(r.source_offset for r in spark.read.parquet(str(target)).collect()) == [1, 2, 3]


def test_alerts_with_event_time_keep_every_message(spark, data_dir):
    """Also those far behind the newest one."""
    folder = f"{data_dir}/odd"
    found = plans.alerts_event_time(spark, folder)
    expected = topics.smoke_alerts(spark, folder)
    columns = [name for name in expected.columns if name in found.columns]
    assert found.select(*columns).exceptAll(expected.select(*columns)).isEmpty()
    assert found.count() == expected.count() > 0


def test_window_means_as_frames_and_text(spark, data_dir):
    """Frames decode to the means they were made of, and the text shows them."""
    folder = f"{data_dir}/sf0.001"
    means = readings.window_average_tumbling(spark, folder).select("sensor_id", "reading_timestamp", "reading_value")
    frames = topics.window_average_frames(spark, folder).selectExpr(
        "cast(null as binary) key", "payload value", "'t' topic", "0 partition", "0L offset", "timestamp_seconds(0) timestamp", "0 timestampType"
    )
    decoded = latest_means(frames, read_schema_registry(spark, folder))
    rounded = "round(reading_value, 9) AS mean"
    assert decoded.selectExpr("sensor_id", "reading_timestamp", rounded).exceptAll(means.selectExpr("sensor_id", "reading_timestamp", rounded)).isEmpty()
    assert decoded.count() == means.count()
    text = readings.window_average_text(spark, folder)
    assert text.count() == means.count()
