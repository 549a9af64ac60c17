"""Readings topic payloads: decode, quarantine, report and re-encode.

Decoding resolves each record's writer schema (named in its frame header) to
the reading schema.  Every record gets a status: ``ok`` or the first failure
among ``null_value``, ``short_frame``, ``bad_magic``, ``unknown_schema`` and
``bad_body``.  Frame checks are column expressions; only bodies that pass
them reach the Arrow-batched body codec.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions import avro
from sensorlake.functions.timefn import epoch_ms, from_epoch_ms
from sensorlake.schemas import DECODED_READING_COLUMNS, READING_FIELDS

OK = "ok"


def decode_records(
    records: DataFrame,
    writer_schemas: dict[int, str],
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Every record with its decode ``status``, ``schema_id`` and reading fields.

    Output columns: ``partition, offset, arrival_ts, schema_id, status``, the
    six reading fields (null unless ``ok``), then ``keep`` columns of the
    input (for example ``value`` for a quarantine or ``key`` to re-publish).
    """
    known = sorted(int(k) for k in writer_schemas)
    value = F.col("value")
    error = avro.frame_error(value, known)
    framed = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival_ts"),
        avro.frame_schema_id(value).alias("schema_id"),
        error.alias("frame_error"),
        *dict.fromkeys(["value", *keep]),
    )
    decoded = avro.decode_bodies(framed, writer_schemas, keep_value="value" in keep)
    status = F.coalesce(
        F.col("frame_error"), F.when(F.col("body_ok"), F.lit(OK)).otherwise(F.lit(avro.BAD_BODY))
    )
    return decoded.select(
        "partition",
        "offset",
        "arrival_ts",
        "schema_id",
        status.alias("status"),
        "reading_id",
        "reading_guid",
        from_epoch_ms(F.col("reading_timestamp_ms")).alias("reading_timestamp"),
        "reading_value",
        "reading_description",
        "sensor_id",
        *keep,
    )


def decoded_readings(decoded: DataFrame, strict: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """The readings of decodable records: six fields, partition, offset, arrival, and ``more`` columns.

    In strict mode the first undecodable record fails the job (and a
    streaming batch, which is then retried); otherwise such records are
    simply absent here and appear in ``quarantine``.
    """
    if strict:
        failure = F.raise_error(
            F.concat(
                F.lit("undecodable record at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
                F.lit(": "),
                F.col("status"),
            )
        )
        decoded = decoded.where(F.when(F.col("status") != OK, failure).otherwise(F.lit(True)))
    return decoded.where(F.col("status") == OK).select(*DECODED_READING_COLUMNS, *more)


def quarantine(decoded: DataFrame) -> DataFrame:
    """Undecodable records with their raw bytes and the reason.

    ``decoded`` must keep the ``value`` column.
    """
    return decoded.where(F.col("status") != OK).select(
        "partition", "offset", "arrival_ts", "value", "schema_id", F.col("status").alias("error")
    )


def frame_validation_report(decoded: DataFrame) -> DataFrame:
    """Records, first and last arrival per decode status and writer schema id."""
    return decoded.groupBy("status", "schema_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
    )


def encode_readings(
    readings: DataFrame,
    schema_id: int,
    writer_schema: str,
    keep: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Each reading as a framed Avro payload under the caller's schema id.

    ``readings`` holds the six reading fields; ``keep`` columns are passed
    through.  The schema id is an argument: nothing is registered from
    inside a task.  Readings that do not fit the writer schema (an id beyond
    32 bits) get a null payload.
    """
    fields = [c for c in READING_FIELDS if c != "reading_timestamp"]
    prepared = readings.select(
        *[k for k in keep if k not in fields],
        *fields,
        epoch_ms(F.col("reading_timestamp")).alias("reading_timestamp_ms"),
    )
    encoded = avro.encode_bodies(prepared, writer_schema)
    return encoded.select(*keep, avro.frame(schema_id, F.col("body")).alias("payload"))
