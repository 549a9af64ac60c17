"""Retention, restoring an export, and the audit of a point store."""

from __future__ import annotations

import datetime as dt
import gzip

import pytest

from sensorlake.operators.audit import point_differences
from sensorlake.sinks import retention
from sensorlake.sinks.point_store import append_to_store, latest_points, read_store, store_rows_from_points
from sensorlake.sources.lines import restore_points

UTC = dt.timezone.utc
FLAT = "measurement string, sensor string, time timestamp, field string, value_double double, value_long bigint"
NAN = float("nan")


def at(day: int, hour: int, minute: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, tzinfo=UTC)


def _store(spark, path, rows, batch=0):
    append_to_store(store_rows_from_points(spark.createDataFrame(rows, FLAT), batch, None, None), path)


def _retained(spark, path):
    return sorted(map(repr, retention.read_retained(spark, path).collect()))


POINTS = [
    ("t", "7", at(1, 10, 0), "v", 1.0, None),
    ("t", "7", at(1, 10, 59), "v", 3.0, None),
    ("t", "7", at(1, 11, 0), "v", NAN, None),
    ("t", "7", at(1, 11, 1), "v", 5.0, None),
    ("t", None, at(2, 5), "v", None, None),
    ("s", "7", at(2, 5), "count", None, 2),
    ("s", "7", at(2, 5, 1), "count", None, 3),
    ("t", "7", at(3, 1), "v", 9.0, None),
]


def test_old_points_become_hourly_summaries(spark, tmp_path):
    store = str(tmp_path / "store")
    _store(spark, store, POINTS)
    retention.summarise_before(spark, store, at(3, 0))
    rows = {(r.measurement, r.sensor, r.time.astimezone(UTC)): r for r in retention.read_retained(spark, store).collect()}
    assert len(rows) == 5
    first = rows["t", "7", at(1, 11)]
    assert (first.resolution, first.value_double, first.points, first.lowest, first.highest) == ("hour", 2.0, 2, 1.0, 3.0)
    second = rows["t", "7", at(1, 12)]
    assert second.value_double != second.value_double and (second.lowest, second.highest) == (5.0, 5.0)
    assert (rows["s", "7", at(2, 6)].value_long, rows["t", None, at(2, 6)].points) == (5, 1)
    assert rows["t", "7", at(3, 1)].resolution == "raw"
    assert read_store(spark, store).count() == 1


def test_runs_in_steps_equal_one_run(spark, tmp_path):
    one, steps = str(tmp_path / "one"), str(tmp_path / "steps")
    for path in (one, steps):
        _store(spark, path, POINTS)
    retention.summarise_before(spark, one, at(2, 6))
    for cutoff in (at(1, 11), at(1, 11), at(2, 6), at(1, 10)):
        retention.summarise_before(spark, steps, cutoff)
    assert _retained(spark, steps) == _retained(spark, one)


@pytest.mark.parametrize("stopped_at", ["hourly_summaries", "_date_folders"])
def test_a_stopped_run_loses_no_point(spark, tmp_path, monkeypatch, stopped_at):
    store, whole = str(tmp_path / "store"), str(tmp_path / "whole")
    for path in (store, whole):
        _store(spark, path, POINTS)
    before = _retained(spark, store)
    retention.summarise_before(spark, whole, at(3, 0))
    after = _retained(spark, whole)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(retention, stopped_at, stop)
        retention.summarise_before(spark, store, at(3, 0))
    assert _retained(spark, store) == (before if stopped_at == "hourly_summaries" else after)
    retention.summarise_before(spark, store, at(3, 0))
    assert _retained(spark, store) == after


def test_cutoff_must_be_a_full_hour(spark, tmp_path):
    with pytest.raises(ValueError):
        retention.summarise_before(spark, str(tmp_path / "store"), at(1, 1, 30))


LINES = {
    "t,sensor=a\\ b\\,c\\=d v=1.5 1000": ("t", "a b,c=d", 1, "v", 1.5, None),
    "t,sensor=back\\slash\\\\ x v=-2.5E-7 2000": ("t", "back\\slash\\ x", 2, "v", -2.5e-7, None),
    "t v=3i 3000": ("t", None, 3, "v", None, 3),
    "t,sensor= ٥ v=4i -1000": ("t", " ٥", -1, "v", None, 4),
    "t,sensor=tie v=2.0 5000": None,
    "t,sensor=tie v=2i 5000": ("t", "tie", 5, "v", None, 2),
    "t,sensor=tie v=1.0 5000": None,
}
BAD_LINES = {
    "": "not_a_point",
    "t,sensor=1 v=1.0": "not_a_point",
    "t v=1.0,w=2.0 1000": "bad_value",
    "t v=NaN 1000": "bad_value",
    "t v=1e999 1000": "bad_value",
    "t v=99999999999999999999i 1000": "bad_value",
    "t v=1.0 99999999999999999999": "bad_time",
}


def test_lines_become_points_again(spark, tmp_path):
    folder = tmp_path / "lines"
    folder.mkdir()
    with gzip.open(folder / "part.gz", "wt", encoding="utf-8") as file:
        file.write("\n".join([*LINES, *BAD_LINES]) + "\n")
    store, bad = str(tmp_path / "store"), str(tmp_path / "bad")
    _store(spark, store, [("t", None, dt.datetime.fromtimestamp(3, UTC), "v", 7.0, None)])
    for _ in range(2):
        restore_points(spark, str(folder), store, bad)
        found = {
            (r.measurement, r.sensor, int(r.time.timestamp()), r.field, r.value_double, r.value_long)
            for r in latest_points(read_store(spark, store)).collect()
        }
        # The service's own point at second 3 is newer than history.
        assert found == {p for p in LINES.values() if p and p[2] != 3} | {("t", None, 3, "v", 7.0, None)}
    assert {r.line: r.reason for r in spark.read.parquet(bad).collect()} == BAD_LINES


def test_differences_of_a_store(spark):
    t = at(1, 0)
    expected = [("m", "same", t, "f", NAN, None), ("m", None, t, "f", 1.0, None), ("m", "lost", t, "f", None, 1),
                ("m", "null", t, "f", None, None), ("m", "other", t, "f", 1.0, None)]
    stored = [("m", "same", t, "f", NAN, None), ("m", None, t, "f", 1.0, None), ("m", "new", t, "f", None, None),
              ("m", "null", t, "f", 0.0, None), ("m", "other", t, "f", 2.0, None)]
    rows = point_differences(spark.createDataFrame(expected, FLAT), spark.createDataFrame(stored, FLAT)).collect()
    assert {r.sensor: (r.difference, r.expected_double, r.stored_double) for r in rows} == {
        "lost": ("missing", None, None),
        "new": ("unexpected", None, None),
        "null": ("changed", None, 0.0),
        "other": ("changed", 1.0, 2.0),
    }
