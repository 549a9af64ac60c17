"""Streaming behaviour on small files the tests write: per-batch lookups,
watermarked windows and replay-safe landing."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from sensorlake.operators.lookup import LOOKUP_COLUMNS, lookup_pressure
from sensorlake.schemas import READING_FEED
from sensorlake.streaming import jobs
from sensorlake.streaming.windows import streaming_window_means

UTC = dt.timezone.utc


def ms(n: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=n)


def _write_batches(spark, folder, batches):
    """One Parquet file per batch, with ascending modification times."""
    for index, rows in enumerate(batches):
        data = [(i, None, ms(t), v, None, s, ms(t), 0, off) for i, (s, t, v, off) in enumerate(rows)]
        part = f"{folder}/b{index}"
        spark.createDataFrame(data, READING_FEED).coalesce(1).write.parquet(part)
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.utime(f"{part}/{name}", (1_000_000 + index, 1_000_000 + index))


def _stream(spark, folder):
    return spark.readStream.schema(READING_FEED).option("maxFilesPerTrigger", "1").parquet(f"{folder}/b*/*.parquet")


def test_lookup_table_is_read_again_for_every_batch(spark, tmp_path):
    folder = str(tmp_path / "feed")
    _write_batches(spark, folder, [[("7", 0, 1.0, 0)], [("7", 1000, 1.0, 1)]])
    versions = iter([50.0, 60.0, 70.0])
    calls = []

    def table():
        pressure = next(versions)
        calls.append(pressure)
        return spark.createDataFrame([(7, pressure, 1, None)], "sensor_id bigint, pressure double, version int, updated_at timestamp")

    query = jobs.land_stream(
        _stream(spark, folder),
        str(tmp_path / "out"),
        str(tmp_path / "checkpoint"),
        partition_col="source_partition",
        offset_col="source_offset",
        transform=lambda batch: lookup_pressure(batch, table()),
        available_now=True,
    )
    query.awaitTermination()
    out = {r["source_offset"]: r["pressure"] for r in spark.read.parquet(str(tmp_path / "out")).select(*LOOKUP_COLUMNS).collect()}
    assert out == {0: 50.0, 1: 60.0}
    assert calls == [50.0, 60.0]


def test_watermark_drops_rows_behind_it_only_in_later_batches(spark, tmp_path):
    folder = str(tmp_path / "feed")
    # Made-up sensor rows: batch 1 is out of order but on time; batch 3 is late.
    _write_batches(
        spark,
        folder,
        [
            [("s", 1000, 10.0, 0), ("s", 4000, 20.0, 1)],
            [("s", 14000, 100.0, 2), ("s", 9000, 30.0, 3)],
            [("s", 16000, 200.0, 4)],
            [("s", 3000, 999.0, 5)],
            [("s", 40000, 1.0, 6)],
        ],
    )
    means = streaming_window_means(_stream(spark, folder), "10 seconds")
    query = jobs.append_stream_table(means, str(tmp_path / "out"), str(tmp_path / "checkpoint"), available_now=True)
    query.awaitTermination()
    rows = spark.read.parquet(str(tmp_path / "out")).orderBy("reading_timestamp").collect()
    got = [(int(r["reading_timestamp"].replace(tzinfo=UTC).timestamp() * 1000), r["reading_value"]) for r in rows]
    assert got[0] == (10000, 20.0)
    assert (20000, 150.0) in got
    assert all(v != 999.0 for _, v in got)


def test_replayed_batches_land_once(spark, tmp_path):
    from sensorlake.streaming.landing import append_new_records

    target = str(tmp_path / "landed")
    batch = spark.createDataFrame([(0, 1, "a"), (0, 2, "b"), (0, 2, "b")], "partition int, offset bigint, v string")
    append_new_records(batch, target)
    append_new_records(batch, target)
    more = spark.createDataFrame([(0, 2, "b"), (0, 3, "c"), (1, 2, "d")], "partition int, offset bigint, v string")
    append_new_records(more, target)
    rows = sorted(tuple(r) for r in spark.read.parquet(target).collect())
    assert rows == [(0, 1, "a"), (0, 2, "b"), (0, 3, "c"), (1, 2, "d")]


def test_a_failed_table_read_fails_the_batch_and_a_restart_retries_it(spark, tmp_path):
    folder = str(tmp_path / "feed")
    _write_batches(spark, folder, [[("7", 0, 1.0, 0)]])
    attempts = []

    def table():
        attempts.append(1)
        if len(attempts) == 1:
            raise ConnectionError("lookup database unavailable (simulated)")
        return spark.createDataFrame([(7, 42.0, 1, None)], "sensor_id bigint, pressure double, version int, updated_at timestamp")

    def run():
        query = jobs.land_stream(
            _stream(spark, folder),
            str(tmp_path / "out"),
            str(tmp_path / "checkpoint"),
            partition_col="source_partition",
            offset_col="source_offset",
            transform=lambda batch: lookup_pressure(batch, table()),
            available_now=True,
        )
        try:
            query.awaitTermination()
        except Exception:
            return False
        return True

    assert not run()
    assert not os.path.exists(str(tmp_path / "out"))
    assert run()
    out = [r["pressure"] for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert out == [42.0]


def test_a_folder_table_streams_whatever_the_local_disk_says(spark, tmp_path, monkeypatch):
    from sensorlake.sources.tables import stream_table

    frame = spark.range(100).repartition(3)
    frame.write.parquet(str(tmp_path / "ids.parquet"))
    monkeypatch.setattr(os.path, "isdir", lambda path: False)
    stream = stream_table(spark, str(tmp_path), "ids", frame.schema)
    monkeypatch.undo()
    query = stream.writeStream.format("memory").queryName("folder_table").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("folder_table").count() == 100


def test_landing_goes_on_after_a_first_batch_without_rows(spark, tmp_path):
    from sensorlake.streaming.landing import append_new_records

    target = str(tmp_path / "landed")
    os.makedirs(target)
    (tmp_path / "landed" / "_SUCCESS").touch()
    append_new_records(spark.createDataFrame([(0, 1, "a")], "partition int, offset bigint, v string"), target)
    assert spark.read.parquet(target).count() == 1


def test_landing_opens_only_the_folders_of_the_batch(spark, tmp_path, monkeypatch):
    from sensorlake.streaming.landing import append_new_records

    def batch(*rows):
        return spark.createDataFrame([(0, n, day and dt.date(2026, 1, day)) for n, day in rows], "partition int, offset bigint, date date")

    target, plans = str(tmp_path / "landed"), []
    append_new_records(batch((1, 1), (2, 2), (3, None)), target, partition_by=["date"])
    kind = type(spark.range(1))
    join = kind.join
    monkeypatch.setattr(kind, "join", lambda self, other, *a: plans.append(other._jdf.queryExecution().toString()) or join(self, other, *a))
    append_new_records(batch((2, 2), (3, None), (4, 2)), target, partition_by=["date"])
    assert sorted(row.offset for row in spark.read.parquet(target).collect()) == [1, 2, 3, 4]
    assert "PartitionFilters: [(date" in plans[0] or "PartitionFilters: [((date" in plans[0]


def test_a_schema_registered_while_the_job_runs_decodes_the_next_batch(spark, tmp_path):
    from sensorlake.functions import avro
    from sensorlake.sinks.point_store import read_store

    fields = ",".join(f'{{"name":"{name}","type":{kind}}}' for name, kind in [
        ("reading_id", '"int"'), ("reading_timestamp", '"long"'), ("reading_value", '"double"'), ("sensor_id", '"string"')])
    schema = f'{{"type":"record","name":"Reading","fields":[{fields}]}}'
    body = avro.Encoder(schema).encode([1, None, 1704067201000, 21.5, None, "7"])

    def batch(offset, schema_id):
        row = (None, bytes([0, 0, 0, 0, schema_id]) + body, "t", 0, offset, dt.datetime(2024, 1, 1), 0)
        return spark.createDataFrame([row], "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")

    registry = {1: schema}
    paths = jobs.JobPaths(str(tmp_path / "store"), str(tmp_path / "quarantine"), "")
    handle = jobs.readings_batch_handler(paths, lambda: registry)
    handle(batch(0, 2), 0)
    registry[2] = schema
    handle(batch(1, 2), 1)
    assert [row.source_offset for row in read_store(spark, paths.store).collect()] == [1]
    assert [row.offset for row in spark.read.parquet(paths.quarantine).collect()] == [0]


def test_a_dead_query_stops_the_other(spark, tmp_path, monkeypatch):
    def start(name, fail):
        def handle(batch, batch_id):
            if fail:
                raise ValueError("made to fail for the test")

        source = spark.readStream.format("rate").load()
        return source.writeStream.foreachBatch(handle).option("checkpointLocation", str(tmp_path / name)).start()

    started = []
    monkeypatch.setattr(jobs, "start_readings_job", lambda *a, **k: started.append(start("readings", False)) or started[-1])
    monkeypatch.setattr(jobs, "start_smoke_job", lambda *a, **k: started.append(start("smoke", True)) or started[-1])
    with pytest.raises(Exception, match="made to fail"):
        jobs.run_telemetry_job(None, None, {}, lambda: None, None)
    assert len(started) == 2 and not any(query.isActive for query in started)


def test_points_added_during_compaction_stay(spark, tmp_path, monkeypatch):
    from sensorlake.schemas import POINT_STORE
    from sensorlake.sinks import point_store

    def point(value):
        return spark.createDataFrame([("m", dt.datetime(2026, 1, 1, 0, 0, value), {"sensor": "1"}, "value", float(value), None, 0, 0, value)], POINT_STORE)

    store = str(tmp_path / "store")
    point_store.append_to_store(point(1), store)
    append = point_store.append_to_store

    def append_with_company(rows, path, writer="main"):
        append(rows, path, writer)
        append(point(2), store)

    monkeypatch.setattr(point_store, "append_to_store", append_with_company)
    point_store.compact_store(spark, store)
    assert sorted(row.value_double for row in point_store.read_store(spark, store).collect()) == [1.0, 2.0]


def test_live_lines_survive_a_failing_database_and_keep_their_order(spark, tmp_path):
    from sensorlake.operators.points import temperature_points
    from sensorlake.sinks.line_protocol import folder_transport

    folder, received = str(tmp_path / "feed"), str(tmp_path / "received")
    # Made-up readings: four writes of one point, a busy sensor, and one value without a line.
    rows = [("7", 1_000, float(k), k) for k in range(4)] + [("4242", 5_000 + k, 1.0, 10 + k) for k in range(2_500)] + [("7", 2_000, float("nan"), 9_000)]
    _write_batches(spark, folder, [rows, [("8", 1_000, 3.0, 9_001)]])
    broken = tmp_path / "broken"
    broken.touch()

    def flaky():
        send = folder_transport(received)()

        def deliver(chunk):
            send(chunk)
            if os.path.exists(broken):
                raise ConnectionError("made-up outage")

        return deliver

    write = jobs.to_database(flaky, str(tmp_path / "rejects"))

    def handle(batch, batch_id):
        readings = batch.withColumnsRenamed({"source_partition": "partition", "source_offset": "offset"})
        write(temperature_points(readings, carry=jobs.RECORD_POSITION), "readings")

    def run():
        jobs.start_batch_query(_stream(spark, folder), handle, str(tmp_path / "checkpoint"), True, "lines").awaitTermination()

    with pytest.raises(Exception, match="made-up outage"):
        run()
    broken.unlink()
    run()
    chunks = [gzip.decompress(file.read_bytes()).decode().split("\n") for file in (tmp_path / "received").iterdir()]
    assert max(map(len, chunks)) <= 1_000 and len({line for chunk in chunks for line in chunk}) == 4 + 2_500 + 1
    (ordered,) = [[line for line in chunk if line.endswith(" 1000") and "=7 " in line] for chunk in chunks if any("=7 " in line for line in chunk)]
    assert ordered == [f"temperature_readings,sensor=7 temperature={k}.0 1000" for k in range(4)]
    assert [(row.offset, row.reason) for row in spark.read.parquet(f"{tmp_path}/rejects/readings").collect()] == [(9_000, "non_finite")]


def test_live_lines_are_the_lines_of_the_points(spark, sf001):
    from sensorlake.plans.jobs import telemetry_lines_job
    from sensorlake.sources.tables import read_table
    from sensorlake.operators.points import pressure_points, smoke_points, temperature_points
    from sensorlake.operators.lookup import join_pressure
    from sensorlake.plans.topics import decode_readings, smoke_alerts
    from sensorlake.sinks.line_protocol import line_protocol_lines

    readings = decode_readings(spark, sf001)
    points = temperature_points(readings, ()).union(pressure_points(join_pressure(readings, read_table(spark, sf001, "sensor_pressure")), ()))
    points = points.union(smoke_points(smoke_alerts(spark, sf001), ()))
    expected = {(row.measurement, row.line) for row in line_protocol_lines(points).collect()}
    got = [tuple(row) for row in telemetry_lines_job(spark, sf001).collect()]
    assert set(got) == expected and len(got) == len(expected)
