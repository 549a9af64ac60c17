"""Joins in time order: nearest samples, steps, and the lookup table as rows come and go."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.nearest import nearest_samples, steps_at
from sensorlake.operators.presence import pressure_change_points, pressure_changes, readings_after_removal, rows_over_time
from sensorlake.sinks.point_store import latest_points, read_store, write_changed_points

ROWS = "sensor_id long, pressure double, version int, updated_at timestamp"


def at(second):
    return None if second is None else dt.datetime(2026, 11, 1) + dt.timedelta(seconds=second)


@pytest.mark.parametrize("slices", [1, 13])
def test_nearest_samples_match_a_plain_walk_with_a_hot_key(spark, slices):
    rng = random.Random(4)
    keys = [7] * 5 + [1, 2, 3]
    samples = {(rng.choice(keys), rng.randrange(3_000)): rng.random() for _ in range(400)}
    events = [(rng.choice([*keys, 9, None]), rng.choice([50, rng.randrange(3_000)]), n) for n in range(600)]
    frame = spark.createDataFrame(events, "key int, at long, n int")
    points = spark.createDataFrame([(key, when, value) for (key, when), value in samples.items()], "key int, at long, value double")
    got = {row.n: (row.before and tuple(row.before), row.after and tuple(row.after)) for row in nearest_samples(frame, points, slices).collect()}
    for key, when, n in events:
        own = sorted((t, value) for (other, t), value in samples.items() if other == key)
        before, after = [s for s in own if s[0] <= when], [s for s in own if s[0] > when]
        assert got[n] == (before[-1] if before else None, after[0] if after else None)
    assert len(got) == len(events)


def test_a_hot_key_spreads_over_slices(spark):
    events = spark.range(4_000).select(F.lit(7).alias("key"), F.lit(5).cast("long").alias("at"), F.col("id").alias("n"))
    samples = spark.createDataFrame([(7, 5, "x"), (7, 6, "y")], "key int, at long, value string")
    found = nearest_samples(events, samples, 8)
    assert found.where("before.value = 'x' and after.value = 'y'").count() == 4_000
    assert found.groupBy(F.spark_partition_id()).count().count() > 1


def test_steps_are_the_same_with_and_without_a_broadcast(spark):
    steps = spark.createDataFrame(
        [(1, None, at(10), "a"), (1, at(10), at(20), "b"), (1, at(30), None, "c"), (2, at(5), at(6), "d")],
        "key long, valid_from timestamp, valid_to timestamp, value string",
    )
    events = spark.createDataFrame([(k, at(t), f"{k}@{t}") for k in (1, 2, 3, None) for t in (0, 5, 6, 10, 19, 20, 30)], "key long, at timestamp, name string")
    answers = [{row.name: row.step for row in steps_at(events, steps, most).collect()} for most in (100, 0)]
    assert answers[0] == answers[1]
    assert [answers[0][f"1@{t}"] for t in (0, 10, 19, 20, 30)] == ["a", "b", "b", None, "c"]
    assert [answers[0][f"2@{t}"] for t in (0, 5, 6)] == [None, "d", None]


def lookup_rows(spark, rows):
    frame = spark.createDataFrame([(k, p, v, at(a), at(b)) for k, p, v, a, b in rows], f"{ROWS}, deleted_at timestamp")
    return rows_over_time(frame.where("deleted_at is null").drop("deleted_at"), frame.where("deleted_at is not null"))


def test_changes_match_a_plain_sweep_with_a_key_of_many_rows(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(300):
        start = rng.choice([None, rng.randrange(500)])
        rows.append((rng.choice([7, 7, 7, 8, 9]), rng.choice([None, 0.0, float("nan"), *map(float, range(5))]), rng.randrange(6), start, rng.choice([None, rng.randrange(500)]) if rng.random() < 0.9 else None))
    expected = set()
    for key in (7, 8, 9):
        def best(t):
            there = [(v, p != p, p or 0.0) for k, p, v, a, b in rows if k == key and (a is None or (t is not None and a <= t)) and (b is None or t is None or t < b) and (a is None or b is None or a < b)]
            return str(max(there)[2] if there else 0.0)
        before = best(None)
        for t in range(500):
            if best(t) != before:
                before = best(t)
                expected.add((key, at(t), before))
    got = [(row.sensor_id, row.changed_at, str(row.pressure)) for row in pressure_changes(lookup_rows(spark, rows)).collect()]
    assert set(got) == expected and len(got) == len(expected)


def test_storing_changes_again_writes_nothing(spark, tmp_path):
    points = pressure_change_points(lookup_rows(spark, [(1, 5.0, 1, 10, None), (1, 6.0, 2, 20, 30), (2, None, 1, 10, None)]))
    store = str(tmp_path / "store")
    for _ in range(2):
        write_changed_points(points, store)
        assert read_store(spark, store).count() == 3
    write_changed_points(points.withColumn("value_double", F.lit(1.5)), store)
    assert {row.value_double for row in latest_points(read_store(spark, store)).collect()} == {1.5}


@pytest.mark.parametrize("most", [100, 0])
def test_readings_after_removal(spark, most):
    rows = lookup_rows(spark, [(7, 1.0, 1, None, 10), (7, 1.0, 2, 5, 20), (7, 1.0, 3, 30, 40), (7, 1.0, 4, 40, 50), (8, 1.0, 1, 0, None), (9, 1.0, 1, 3, 4)])
    sent = [("007", 5), ("7", 20), ("+7", 29), ("7", 30), ("7", 45), ("7", 50), ("8", 60), ("9", 3), ("x", 60), (None, 60), ("5", 60)] + [("7", 60)] * 500
    readings = spark.createDataFrame([(key, at(t)) for key, t in sent], "sensor_id string, arrival_ts timestamp")
    got = {tuple(row) for row in readings_after_removal(readings, rows, most).collect()}
    assert got == {(7, at(20), at(30), 2, at(20), at(29)), (7, at(50), None, 501, at(50), at(60))}
