"""Hand-built rows for the cases a plain run over the tables may not show."""

from __future__ import annotations

import datetime as dt
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import avro
from sensorlake.functions.text import with_double_text
from sensorlake.operators import frames, lookup, windows
from sensorlake.operators.lateness import late_readings
from sensorlake.operators.records import drop_replayed_records
from sensorlake.sinks import line_protocol
from sensorlake.sources.topics import smoke_source

UTC = dt.timezone.utc
READING_DDL = (
    "reading_id bigint, reading_guid string, reading_timestamp timestamp, reading_value double, "
    "reading_description string, sensor_id string, arrival_ts timestamp, source_partition int, "
    "source_offset bigint"
)


def ms(n: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(milliseconds=n)


def feed(spark, rows):
    """Readings from ``(sensor, epoch ms, value)``; positions are made up."""
    data = [
        (i, None, ms(t), v, None, s, ms(t), 0, i) for i, (s, t, v) in enumerate(rows)
    ]
    return spark.createDataFrame(data, READING_DDL)


# -- lookup ---------------------------------------------------------------------


def test_lookup_cases(spark):
    table = spark.createDataFrame(
        [(1, 101.3, 1), (2, None, 1), (3, 99.0, 1), (3, 98.5, 2), (7, 100.0, 1)],
        "sensor_id bigint, pressure double, version int",
    )
    # Made-up sensor id spellings, including malformed ones on purpose.
    ids = ["1", "2", "3", "4", "007", "+7", " 7", "7.0", "abc", "2147483648", "7\n", "٧", None]
    readings = feed(spark, [(s, 0, 1.0) for s in ids])
    out = {r["sensor_id"]: r["pressure"] for r in lookup.lookup_pressure(readings, table).collect()}
    assert out == {
        "1": 101.3,
        "2": 0.0,
        "3": 98.5,
        "4": 0.0,
        "007": 100.0,
        "+7": 100.0,
        " 7": None,
        "7.0": None,
        "abc": None,
        "2147483648": None,
        "7\n": None,
        "٧": None,
        None: None,
    }
    counts = {r["outcome"]: r["records"] for r in lookup.lookup_outcome_counts(readings, table).collect()}
    assert counts == {"hit": 4, "stored_null": 1, "miss": 1, "bad_id": 7}
    reasons = {r["sensor_id"]: r["reason"] for r in lookup.invalid_sensor_ids(readings).collect()}
    assert reasons["2147483648"] == "out_of_range"
    assert reasons[None] == "null"
    assert reasons["7.0"] == "not_integer"


def test_lookup_without_broadcast_gives_same_rows(spark):
    table = spark.createDataFrame([(1, 5.0, 1), (2, None, 1)], "sensor_id bigint, pressure double, version int")
    readings = feed(spark, [("1", 0, 1.0), ("2", 0, 1.0), ("9", 0, 1.0)])
    small = sorted(lookup.lookup_pressure(readings, table, max_broadcast_rows=10).collect())
    large = sorted(lookup.lookup_pressure(readings, table, max_broadcast_rows=1).collect())
    assert small == large


def test_as_of_lookup_sees_rows_written_before_arrival(spark):
    table = spark.createDataFrame(
        [(7, 1.0, 1, ms(1000)), (7, 2.0, 2, ms(5000)), (8, None, 1, None)],
        "sensor_id bigint, pressure double, version int, updated_at timestamp",
    )
    readings = spark.createDataFrame(
        [
            (0, "7", ms(500)),
            (1, "7", ms(1000)),
            (2, "7", ms(4999)),
            (3, "7", ms(9000)),
            (4, "8", ms(0)),
            (5, "x", ms(0)),
        ],
        "source_offset bigint, sensor_id string, arrival_ts timestamp",
    ).select(
        F.lit(0).alias("source_partition"), "source_offset", F.lit(1).alias("reading_id"), "sensor_id", "arrival_ts"
    )
    out = {r["source_offset"]: r["pressure"] for r in lookup.lookup_pressure_as_of(readings, table).collect()}
    assert out == {0: 0.0, 1: 1.0, 2: 1.0, 3: 2.0, 4: 0.0, 5: None}


# -- window means ------------------------------------------------------------------

WINDOW_INPUT = [
    ("1", 0, 10.0),
    ("1", 4000, 20.0),
    ("1", 9999, 30.0),
    ("1", 10000, 40.0),
    ("2", 1000, 5.0),
    ("2", 2000, None),
    ("2", 7000, 7.0),
    ("3", 3000, None),
]


def _means(df):
    rows = [(r["sensor_id"], round(r["reading_timestamp"].replace(tzinfo=UTC).timestamp() * 1000), r["reading_value"]) for r in df.collect()]
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1]))


def test_tumbling_sliding_and_session_means(spark):
    readings = feed(spark, WINDOW_INPUT)
    assert _means(windows.window_means(readings, "10 seconds")) == [
        ("1", 10000, 20.0),
        ("1", 20000, 40.0),
        ("2", 10000, 6.0),
    ]
    assert _means(windows.window_means(readings, "10 seconds", "5 seconds")) == [
        ("1", 5000, 15.0),
        ("1", 10000, 20.0),
        ("1", 15000, 35.0),
        ("1", 20000, 40.0),
        ("2", 5000, 5.0),
        ("2", 10000, 6.0),
        ("2", 15000, 7.0),
    ]
    for slice_size in ["1 second", "3 seconds", "1 hour"]:
        assert _means(windows.session_means(readings, "5 seconds", slice_size)) == [
            ("1", 9000, 15.0),
            ("1", 15000, 35.0),
            ("2", 6000, 5.0),
            ("2", 12000, 7.0),
        ]


def _sessions_by_hand(rows, gap_ms):
    out = []
    by_sensor = {}
    for s, t, v in rows:
        if v is not None:
            by_sensor.setdefault(s, []).append((t, v))
    for s, items in by_sensor.items():
        items.sort()
        current = [items[0]]
        for t, v in items[1:]:
            if t - current[-1][0] > gap_ms:
                out.append((s, current))
                current = []
            current.append((t, v))
        out.append((s, current))
    return sorted(
        ((s, c[-1][0] + gap_ms, sum(v for _, v in c) / len(c)) for s, c in out),
        key=lambda r: (r[0] is None, r[0] or "", r[1]),
    )


def test_session_stitching_matches_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(400):
        sensor = rng.choice(["a", "b", "hot", "hot", "hot", None])
        rows.append((sensor, rng.randrange(0, 200_000), float(rng.randrange(100))))
    expected = _sessions_by_hand(rows, 4000)
    got = _means(windows.session_means(feed(spark, rows), "4 seconds", "7 seconds"))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0] and g[1] == e[1] and math.isclose(g[2], e[2])


def test_nan_and_infinities_follow_ieee(spark):
    readings = feed(spark, [("n", 0, float("nan")), ("n", 1, 1.0), ("i", 0, float("inf")), ("i", 1, float("-inf"))])
    out = {r[0]: r[2] for r in _means(windows.window_means(readings, "1 hour"))}
    assert math.isnan(out["n"]) and math.isnan(out["i"])


# -- lateness ---------------------------------------------------------------------------


def test_late_readings_match_a_sequential_walk(spark):
    rng = random.Random(3)
    data = []
    for i in range(300):
        event = rng.randrange(0, 600_000)
        arrival = event + rng.choice([0, 0, 0, 20_000, -3_000, 300_000])
        if i % 3 == 0:
            arrival = 400_000  # a third of the rows arrive at one instant
        data.append((i, None, ms(event), 1.0, None, "s", ms(arrival), i % 3, i))
    df = spark.createDataFrame(data, READING_DDL)
    ordered = sorted(data, key=lambda r: (r[6], r[7], r[8]))
    expected = set()
    top = None
    for r in ordered:
        if top is not None and r[2] < top - dt.timedelta(seconds=5):
            expected.add((r[7], r[8]))
        top = r[2] if top is None else max(top, r[2])
    got = {(r["source_partition"], r["source_offset"]) for r in late_readings(df, slices=5).collect()}
    assert got == expected and expected


# -- Avro frames --------------------------------------------------------------------------

SCHEMA_1 = (
    '{"type":"record","name":"Reading","fields":[{"name":"reading_id","type":"int"},'
    '{"name":"reading_guid","type":["null","string"],"default":null},'
    '{"name":"reading_timestamp","type":{"type":"long","logicalType":"timestamp-millis"}},'
    '{"name":"reading_value","type":["null","double"],"default":null},'
    '{"name":"reading_description","type":["null","string"],"default":null},'
    '{"name":"sensor_id","type":["null","string"],"default":null}]}'
)
SCHEMA_2 = (
    '{"type":"record","name":"Reading","fields":[{"name":"reading_id","type":"int"},'
    '{"name":"reading_guid","type":["null","string"],"default":null},'
    '{"name":"reading_timestamp","type":{"type":"long","logicalType":"timestamp-millis"}},'
    '{"name":"reading_value","type":["null","double"],"default":null},'
    '{"name":"sensor_id","type":["null","string"],"default":null},'
    '{"name":"firmware_version","type":["null","string"],"default":null}]}'
)
# Bodies written by the Avro Java library for the first schema.
GOLDEN = [
    ([1, "g1", 1704067201000, 21.5, "ok", "7"], "0202046731d0df8fa5986302000000000080354002046f6b020237"),
    ([-1, None, 0, None, None, None], "010000000000"),
]


def test_codec_matches_golden_bodies():
    encoder = avro.Encoder(SCHEMA_1)
    resolver = avro.Resolver(SCHEMA_1)
    for values, body in GOLDEN:
        assert encoder.encode(values).hex() == body
        assert resolver.decode(bytes.fromhex(body)) == values


def _records(spark, payloads):
    rows = [(None, p, "t", 0, i, ms(i), 0) for i, p in enumerate(payloads)]
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    )


def test_decode_statuses_and_schema_resolution(spark):
    v2 = avro.Encoder(SCHEMA_2, reader=avro.READING_READER + [("firmware_version", "string", True)])
    body2 = v2.encode([5, None, 1000, 1.5, "dropped", "9", "fw-1"])
    good1 = bytes.fromhex("0000000001" + GOLDEN[0][1])
    # Payloads made up for the test; all but the first two are corrupted on purpose.
    payloads = [
        good1,
        bytes.fromhex("0000000002") + body2,
        None,
        b"\x00\x00",
        b"\x01\x00\x00\x00\x01" + bytes.fromhex(GOLDEN[0][1]),
        bytes.fromhex("0000000063") + bytes.fromhex(GOLDEN[0][1]),
        good1[:-3],
    ]
    decoded = frames.decode_records(_records(spark, payloads), {1: SCHEMA_1, 2: SCHEMA_2}, keep=["value"])
    status = {r["offset"]: r["status"] for r in decoded.collect()}
    assert status == {
        0: "ok",
        1: "ok",
        2: "null_value",
        3: "short_frame",
        4: "bad_magic",
        5: "unknown_schema",
        6: "bad_body",
    }
    rows = {r["offset"]: r for r in frames.decoded_readings(decoded).collect()}
    assert rows[1]["reading_description"] is None and rows[1]["sensor_id"] == "9"
    assert rows[0]["reading_value"] == 21.5 and rows[0]["reading_timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 1)
    with pytest.raises(Exception):
        frames.decoded_readings(decoded, strict=True).collect()


@pytest.mark.parametrize(
    "extra, value",
    [
        ({"type": "array", "items": "string"}, "04" "0261" "046262" "00"),
        ({"type": "array", "items": "long"}, "03" "04" "0204" "00"),  # a block that states its size
        ({"type": "array", "items": "null"}, "feffffffffffffffff01" "00"),
        ({"type": "map", "values": ["null", "double"]}, "02" "0261" "02" "000000000000f03f" "00"),
        ({"type": "enum", "name": "Mode", "symbols": ["A", "B"]}, "02"),
        ({"type": "fixed", "name": "Mac", "size": 3}, "010203"),
        (["null", {"type": "array", "items": "int"}], "02" "02" "08" "00"),
        (["null", {"type": "array", "items": "int"}], "00"),
        ({"type": "record", "name": "Node", "fields": [{"name": "v", "type": "int"}, {"name": "next", "type": ["null", "Node"]}]}, "02" "02" "04" "00"),
    ],
)
def test_writer_only_fields_of_any_type_are_skipped(extra, value):
    schema = json.loads(SCHEMA_1)
    schema["fields"].insert(0, {"name": "extra", "type": extra})
    resolver = avro.Resolver(json.dumps(schema))
    values, body = GOLDEN[0]
    assert resolver.decode(bytes.fromhex(value + body)) == values
    with pytest.raises(avro.AvroError):
        resolver.decode(bytes.fromhex(value)[:-1])


def test_negative_zero_survives_removing_copies(spark):
    rows = feed(spark, [("7", 1000, -0.0), ("7", 2000, 0.0), ("7", 3000, None), ("7", 4000, float("nan"))])
    left = drop_replayed_records(rows.union(rows))
    sent = frames.encode_readings(left, 1, SCHEMA_1, keep=["source_offset"])
    values = {r["source_offset"]: avro.Resolver(SCHEMA_1).decode(bytes(r["payload"])[5:])[3] for r in sent.collect()}
    assert sorted(values) == [0, 1, 2, 3] and values[2] is None and math.isnan(values[3])
    assert [math.copysign(1, values[k]) for k in (0, 1)] == [-1, 1]


def test_export_writes_each_point_as_a_line_or_a_reject(spark, tmp_path):
    points = spark.createDataFrame(
        [("t", "a b", ms(1), "v", 1.5, None), ("t", None, ms(2), "v", None, 3), ("t", "x", ms(3), "v", float("nan"), None)],
        "measurement string, sensor string, time timestamp, field string, value_double double, value_long long",
    )
    line_protocol.export_lines(points, f"{tmp_path}/lines", f"{tmp_path}/rejects")
    assert {r.value for r in spark.read.text(f"{tmp_path}/lines").collect()} == {"t,sensor=a\\ b v=1.5 1", "t v=3i 2"}
    assert [r.reason for r in spark.read.parquet(f"{tmp_path}/rejects").collect()] == ["non_finite"]
    assert all(path.suffixes[-2:] == [".txt", ".gz"] for path in (tmp_path / "lines").glob("part-*"))


def test_encode_round_trip_and_null_payload(spark):
    readings = feed(spark, [("7", 1704067201000, float("nan")), ("x", 5, None)])
    readings = readings.withColumn("reading_id", F.when(F.col("source_offset") == 1, F.lit(2**31)).otherwise(F.lit(1)))
    out = {r["source_offset"]: r["payload"] for r in frames.encode_readings(readings, 1, SCHEMA_1, keep=["source_offset"]).collect()}
    assert out[1] is None
    body = bytes(out[0])
    assert body[:5] == bytes.fromhex("0000000001")
    assert bytes.fromhex("000000000000f87f") in body
    assert avro.Resolver(SCHEMA_1).decode(body[5:])[5] == "7"


# -- smoke text --------------------------------------------------------------------------------


def test_a_smoke_alert_becomes_a_count_at_its_time(spark):
    from sensorlake.operators.points import smoke_points

    alerts = spark.createDataFrame([("a b", 1, ms(1704067204000), 0, 5), (None, 1, ms(7), 1, 6)], "sensor_id string, count int, alert_ts timestamp, partition int, offset bigint")
    points = smoke_points(alerts).selectExpr("measurement", "sensor", "unix_millis(time) as at", "field", "value_double", "value_long", "offset")
    assert {tuple(row) for row in points.collect()} == {
        ("smoke_alerts", "a b", 1704067204000, "count", None, 1, 5),
        ("smoke_alerts", None, 7, "count", None, 1, 6),
    }


def test_smoke_payloads_keep_bad_bytes_visible(spark):
    # Made-up smoke payloads; "a\xffb" is deliberately invalid UTF-8.
    payloads = [b"12", b"", None, b"a\xffb", b"\t7\r\n", "٣".encode()]
    out = {r["offset"]: r["message"] for r in smoke_source(_records(spark, payloads)).collect()}
    assert out == {0: "12", 1: "", 2: None, 3: "a�b", 4: "\t7\r\n", 5: "٣"}


# -- line protocol ---------------------------------------------------------------------------------


def _points(spark, rows):
    return spark.createDataFrame(
        rows, "measurement string, sensor string, time timestamp, field string, value_double double, value_long bigint"
    )


def test_golden_lines_and_rejects(spark):
    # Made-up points, some of which line protocol cannot express on purpose.
    points = _points(
        spark,
        [
            ("temperature_readings", "7", ms(1704067201000), "temperature", 21.5, None),
            ("smoke_alerts", "7", ms(1704067202000), "count", None, 1),
            ("sensor_pressure", "4", ms(1704067203000), "pressure", 0.0, None),
            ("smoke_alerts", "a b,c=d", ms(1704067204000), "count", None, 1),
            ("temperature_readings", None, ms(5), "temperature", 1e7, None),
            ("temperature_readings", "", ms(6), "temperature", -0.00099, None),
            ("temperature_readings", "n", ms(7), "temperature", None, None),
            ("temperature_readings", "n", ms(8), "temperature", float("nan"), None),
            ("temperature_readings", "a\nb", ms(9), "temperature", 1.0, None),
        ],
    )
    lines = sorted(r["line"] for r in line_protocol.line_protocol_lines(points).collect())
    assert lines == sorted(
        [
            "temperature_readings,sensor=7 temperature=21.5 1704067201000",
            "smoke_alerts,sensor=7 count=1i 1704067202000",
            "sensor_pressure,sensor=4 pressure=0.0 1704067203000",
            "smoke_alerts,sensor=a\\ b\\,c\\=d count=1i 1704067204000",
            "temperature_readings temperature=1.0E7 5",
            "temperature_readings temperature=-9.9E-4 6",
        ]
    )
    reasons = sorted(r["reason"] for r in line_protocol.line_protocol_rejects(points).collect())
    assert reasons == ["newline_in_tag", "non_finite", "null_value"]


def test_double_text_is_shortest_round_trip(spark):
    values = [21.5, 0.0, -999.0, 1e7, 9999999.0, 0.001, 0.00099, 123456.789, 1e-7, 5e-324, 1.7976931348623157e308]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    out = {r["v"]: r["t"] for r in with_double_text(df, "v", "t").collect()}
    assert out[21.5] == "21.5" and out[0.0] == "0.0" and out[-999.0] == "-999.0"
    assert out[1e7] == "1.0E7" and out[9999999.0] == "9999999.0"
    assert out[0.001] == "0.001" and out[0.00099] == "9.9E-4" and out[1e-7] == "1.0E-7"
    assert out[5e-324] == "4.9E-324" or out[5e-324] == "5.0E-324"
    for v, t in out.items():
        assert float(t) == v


def test_line_export_to_gzip_files_and_chunked_sends(spark, tmp_path):
    lines = spark.range(2500).select(F.concat(F.lit("m f="), F.col("id").cast("string"), F.lit("i 1")).alias("line"))
    lines = lines.repartition(3)
    line_protocol.write_lines_gzip(lines, str(tmp_path / "lines"))
    written = list((tmp_path / "lines").glob("*.gz"))
    assert written and spark.read.text(str(tmp_path / "lines")).count() == 2500
    sent_dir = tmp_path / "sent"
    sent_dir.mkdir()

    def make_transport(folder=str(sent_dir)):
        import uuid

        def send(chunk):
            with open(f"{folder}/{uuid.uuid4().hex}.txt", "w") as out:
                out.write("\n".join(chunk))

        return send

    line_protocol.send_lines(lines, make_transport)
    chunks = [p.read_text().split("\n") for p in sent_dir.iterdir()]
    assert max(len(c) for c in chunks) <= 1000
    assert sorted(x for c in chunks for x in c) == sorted(r["line"] for r in lines.collect())


def test_alerts_use_arrival_time_unless_processing_time_is_asked_for(spark):
    from sensorlake.operators.alerts import smoke_alerts

    messages = smoke_source(_records(spark, [b"7", b"8"]))
    arrival = {r["offset"]: r["alert_ts"] for r in smoke_alerts(messages).collect()}
    assert arrival == {0: dt.datetime(1970, 1, 1), 1: dt.datetime(1970, 1, 1, 0, 0, 0, 1000)}
    stamped = smoke_alerts(messages, clock="processing").collect()
    assert len({r["alert_ts"] for r in stamped}) == 1 and stamped[0]["alert_ts"].year >= 2024
    with pytest.raises(ValueError):
        smoke_alerts(messages, clock="wall")


def test_encoder_matches_golden_bodies_and_the_codec(spark):
    rows = [
        (1, "g1", ms(1704067201000), 21.5, "ok", "7"),
        (-1, None, ms(0), None, None, None),
        (2**31 - 1, "é€😀", ms(-1), float("nan"), "", "-0"),
        (-(2**31), "x" * 300, ms(253402300799999), -0.0, "\n", "+7"),
        (2**31, "too big", ms(0), 1.0, None, "7"),
    ]
    df = spark.createDataFrame(
        rows,
        "reading_id bigint, reading_guid string, reading_timestamp timestamp, reading_value double, "
        "reading_description string, sensor_id string",
    )
    out = [r["payload"] for r in frames.encode_readings(df, 1, SCHEMA_1, keep=["reading_id"]).orderBy("reading_id").collect()]
    by_id = {row[0]: p for row, p in zip(sorted(rows), out)}
    assert bytes(by_id[1]).hex() == "0000000001" + GOLDEN[0][1]
    assert bytes(by_id[-1]).hex() == "0000000001" + GOLDEN[1][1]
    assert by_id[2**31] is None
    encoder = avro.Encoder(SCHEMA_1)
    for row, millis in zip(rows[2:4], [-1, 253402300799999]):
        values = [row[0], row[1], millis, row[3], row[4], row[5]]
        assert bytes(by_id[row[0]])[5:] == encoder.encode(values)


def test_frames_without_payload_are_kept_apart_for_rejects(spark):
    from sensorlake.sinks.topics import split_publishable

    frames = spark.createDataFrame([(b"k", b"\x00v"), (None, None)], "key binary, payload binary")
    sendable, unsendable = split_publishable(frames)
    assert sendable.count() == 1 and unsendable.count() == 1


@pytest.mark.parametrize("seed,gap_s,slice_s", [(1, 4, 1), (2, 10, 3), (3, 2, 60), (4, 30, 7)])
def test_sessions_match_brute_force_across_slices(spark, seed, gap_s, slice_s):
    rng = random.Random(seed)
    rows = []
    for _ in range(600):
        sensor = rng.choice(["a", "hot", "hot", "hot", None, "b"])
        at = rng.choice([rng.randrange(0, 300_000), 150_000])  # many readings share one instant
        rows.append((sensor, at, rng.choice([float(rng.randrange(100)), None])))
    expected = _sessions_by_hand(rows, gap_s * 1000)
    got = _means(windows.session_means(feed(spark, rows), f"{gap_s} seconds", f"{slice_s} seconds"))
    assert [(g[0], g[1]) for g in got] == [(e[0], e[1]) for e in expected]
    assert all(math.isclose(g[2], e[2]) for g, e in zip(got, expected))


@pytest.mark.parametrize("seed,slices", [(5, 1), (6, 3), (7, 17)])
def test_late_readings_match_a_walk_for_any_slicing(spark, seed, slices):
    rng = random.Random(seed)
    data = []
    for i in range(250):
        event = rng.randrange(0, 200_000)
        arrival = rng.choice([event, event + 60_000, event - 2_000, 100_000])
        data.append((i, None, ms(event), 1.0, None, "s", ms(arrival), rng.randrange(3), i))
    df = spark.createDataFrame(data, READING_DDL)
    expected, top = set(), None
    for r in sorted(data, key=lambda r: (r[6], r[7], r[8])):
        if top is not None and r[2] < top - dt.timedelta(seconds=5):
            expected.add((r[7], r[8]))
        top = r[2] if top is None else max(top, r[2])
    got = {(r["source_partition"], r["source_offset"]) for r in late_readings(df, slices=slices).collect()}
    assert got == expected


def test_store_operations_on_an_empty_store(spark, tmp_path):
    from sensorlake.sinks.point_store import compact_store, latest_points, next_batch_id, read_store

    path = str(tmp_path / "no-store-yet")
    assert compact_store(spark, path) == path
    assert read_store(spark, path).count() == 0
    assert latest_points(read_store(spark, path)).count() == 0
    assert next_batch_id(spark, path) == 0


def test_jobs_work_under_the_sessions_checkpoint_folder(spark):
    from sensorlake.session import new_work_dir, shared_dir

    configured = spark.conf.get("spark.checkpoint.dir").rstrip("/")
    assert shared_dir(spark) == configured
    assert new_work_dir(spark, "job").startswith(configured + "/job-")


def test_a_topic_read_needs_a_broker_or_a_landed_table(spark):
    from sensorlake.sources import read_topic

    with pytest.raises(ValueError):
        read_topic(spark, "plant.smoke.alerts")
