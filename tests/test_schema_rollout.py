"""Landing readings while producers upgrade to schemas that are registered late."""

from __future__ import annotations

import pytest

from sensorlake.operators.frames import decode_records
from sensorlake.plans.jobs import schema_rollout_job
from sensorlake.sources.pressure import read_schema_registry
from sensorlake.sources.tables import read_table
from sensorlake.streaming import rollout
from sensorlake.streaming.rollout import WriterSchema, land_during_rollout, waiting_records


def updates(spark, tables):
    return {row.schema_id: row for row in read_table(spark, tables, "schema_updates").collect()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_all_decodable_records_land_once(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    late = updates(spark, tables)
    schemas = read_schema_registry(spark, tables) | {key: row.schema for key, row in late.items()}
    records = read_table(spark, tables, "upgraded_messages").dropDuplicates(["partition", "offset"])
    expected = {}
    for row in decode_records(records, schemas).where("status = 'ok'").collect():
        recovered = row.schema_id in late and late[row.schema_id].registered_at > row.arrival_ts
        expected[row.partition, row.offset] = (row.reading_id, row.reading_timestamp, row.sensor_id, row.arrival_ts, row.schema_id, recovered)
    got = schema_rollout_job(spark, tables).collect()
    assert {(r.partition, r.offset): (r.reading_id, r.reading_timestamp, r.sensor_id, r.arrival_ts, r.schema_id, r.recovered) for r in got} == expected
    assert len(got) == len(expected) and {r.recovered for r in got} == {True, False}


def test_a_stop_between_the_writes_loses_and_repeats_nothing(spark, sf001, tmp_path, monkeypatch):
    source, landed, quarantine = (str(tmp_path / name) for name in ("source", "landed", "quarantine"))
    records = read_table(spark, sf001, "upgraded_messages").limit(600)
    records.coalesce(1).write.parquet(source)
    first = {key: WriterSchema(schema) for key, schema in read_schema_registry(spark, sf001).items()}
    everything = first | {key: WriterSchema(row.schema, row.registered_at) for key, row in updates(spark, sf001).items()}
    write = rollout.append_new_records

    def run(registry):
        stream = spark.readStream.schema(records.schema).parquet(source)
        land_during_rollout(stream, lambda: registry, landed, quarantine, str(tmp_path / "checkpoint"), available_now=True).awaitTermination()

    def stopped(rows, target, **options):
        if target == quarantine:
            raise RuntimeError("made-up stop")
        write(rows, target, **options)

    monkeypatch.setattr(rollout, "append_new_records", stopped)
    with pytest.raises(Exception, match="made-up stop"):
        run(first)
    monkeypatch.setattr(rollout, "append_new_records", write)
    run(first)
    before = waiting_records(spark, quarantine, landed)
    assert before.where("error = 'unknown_schema'").count() > 0
    run(everything)
    run(everything)
    rows = spark.read.parquet(landed)
    left = waiting_records(spark, quarantine, landed)
    distinct = spark.read.parquet(source).select("partition", "offset").distinct().count()
    assert rows.select("partition", "offset").distinct().count() == rows.count()
    assert rows.count() + left.count() == distinct
    again = decode_records(left.withColumnRenamed("arrival_ts", "timestamp"), {key: known.schema for key, known in everything.items()})
    assert again.where("status = 'ok'").count() == 0
