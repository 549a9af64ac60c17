"""Land readings while producers move to writer schemas that are registered late.

A record that arrives before its schema is known waits in the quarantine.  When the
schema appears in the registry, the waiting records are decoded and landed.  A
record counts as waiting as long as it is not in the landed table, so landing it
is what takes it out of the quarantine: no moment exists at which it is in both or
in neither, wherever the job is stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions import avro
from sensorlake.functions.timefn import utc_day
from sensorlake.operators.frames import decode_records, decoded_readings, quarantine
from sensorlake.sinks.point_store import _exists
from sensorlake.streaming.jobs import RECORD_POSITION, start_batch_query
from sensorlake.streaming.landing import append_new_records

QUARANTINE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("error", T.StringType()),
        T.StructField("schema_id", T.LongType()),
    ]
)


class WriterSchema(NamedTuple):
    """A registered schema; ``registered_at`` is null if it was known from the start."""

    schema: str
    registered_at: dt.datetime | None = None


Registry = dict[int, WriterSchema]


def waiting_records(spark: SparkSession, quarantine_path: str, landed: str) -> DataFrame:
    """The records in quarantine: never landed, with their raw bytes and the reason."""
    if not _exists(spark, quarantine_path):
        return spark.createDataFrame([], QUARANTINE)
    waiting = spark.read.schema(QUARANTINE).parquet(quarantine_path)
    if not _exists(spark, landed):
        return waiting
    return waiting.join(spark.read.parquet(landed).select(*RECORD_POSITION), RECORD_POSITION, "left_anti")


def recover_quarantine(spark: SparkSession, registry: Registry, quarantine_path: str, landed: str, schema_ids: set[int] | None = None) -> None:
    """Land the waiting records whose schema is registered by now.

    Only the folders of these schemas are read, or those of ``schema_ids`` if
    given.  Records whose body is bad stay in quarantine, with the reason they came
    with.
    """
    known = registry.keys() if schema_ids is None else registry.keys() & schema_ids
    waiting = waiting_records(spark, quarantine_path, landed).where(
        F.col("schema_id").isin([int(key) for key in known]) & (F.col("error") == avro.UNKNOWN_SCHEMA)
    )
    _land(_decoded(waiting.withColumnRenamed("arrival_ts", "timestamp"), registry), registry, landed)


def land_during_rollout(
    records: DataFrame,
    registry: Callable[[], Registry],
    landed: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Land decoded readings and recover earlier ones as their schemas are registered.

    ``registry`` is called at the start and for every batch, so a schema counts
    without a restart.  The landed table has the reading fields, the record's
    position and arrival, its schema_id, and ``recovered``: whether the schema was
    registered after the record arrived.
    """
    spark = records.sparkSession
    tried: set[int] = set()

    def recover(known: Registry) -> None:
        if new := known.keys() - tried:
            recover_quarantine(spark, known, quarantine_path, landed, new)
            tried.update(new)

    def handle(batch: DataFrame, batch_id: int) -> None:
        known = registry()
        recover(known)
        decoded = _decoded(batch.dropDuplicates(RECORD_POSITION), known).persist()
        try:
            _land(decoded, known, landed)
            append_new_records(quarantine(decoded).select(*QUARANTINE.names), quarantine_path, partition_by=["schema_id"])
        finally:
            decoded.unpersist()

    recover(registry())
    return start_batch_query(records, handle, checkpoint, available_now, "land_during_rollout")


def _decoded(records: DataFrame, registry: Registry) -> DataFrame:
    return decode_records(records, {key: known.schema for key, known in registry.items()}, keep=["value"])


def _land(decoded: DataFrame, registry: Registry, landed: str) -> None:
    readings = decoded_readings(decoded, more=("schema_id",)).withColumn("recovered", _registered_later(registry))
    append_new_records(readings.withColumn("date", utc_day(F.col("reading_timestamp"))), landed, partition_by=["date"])


def _registered_later(registry: Registry) -> Column:
    later = F.lit(False)
    for key, known in registry.items():
        if known.registered_at is not None:
            later = F.when(F.col("schema_id") == key, F.lit(known.registered_at) > F.col("arrival_ts")).otherwise(later)
    return later
