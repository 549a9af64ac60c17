"""Publish hourly means as readings, again whenever late readings change them.

Running sums per sensor and hour stay in Spark's state store for good, because no
reading is too late to count.  Consumers keep the last record per sensor and hour.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.timefn import hour_start
from sensorlake.operators.frames import decode_records, decoded_readings, encode_readings, quarantine
from sensorlake.schemas import TOPIC_RECORD
from sensorlake.streaming.jobs import append_stream_table, start_batch_query
from sensorlake.streaming.landing import distinct_stream

#: Takes the records of a batch (key, payload) and the batch's number.
Publish = Callable[[DataFrame, int], None]


def start_publishing_means(
    records: DataFrame,
    writer_schemas: dict[int, str],
    publish: Publish,
    quarantine_path: str,
    checkpoints: str,
    *,
    schema_id: int = 1,
    available_now: bool = False,
) -> list[StreamingQuery]:
    """Start two queries: hourly means to ``publish``, undecodable records to the quarantine.

    Means are framed under ``schema_id`` and keyed by sensor id, so a topic keeps the
    records of a sensor in order.  Readings without a value do not count.  After a
    restart a batch may be published again, with the same means.
    """
    decoded = decode_records(distinct_stream(records, ["topic", "partition", "offset"]), writer_schemas, keep=["value"])
    means = (
        decoded_readings(decoded)
        .where(F.col("reading_value").isNotNull())
        .groupBy("sensor_id", hour_start(F.col("reading_timestamp")).alias("hour"))
        .agg(F.avg("reading_value").alias("reading_value"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        readings = batch.select(
            F.lit(0).cast("long").alias("reading_id"),
            F.lit(None).cast("string").alias("reading_guid"),
            (F.col("hour") + F.expr("INTERVAL 1 HOUR")).alias("reading_timestamp"),
            "reading_value",
            F.lit(None).cast("string").alias("reading_description"),
            "sensor_id",
        )
        frames = encode_readings(readings, schema_id, writer_schemas[schema_id], keep=["sensor_id"])
        publish(frames.select(F.col("sensor_id").cast("binary").alias("key"), "payload"), batch_id)

    return [
        start_batch_query(means, handle, f"{checkpoints}/means", available_now, "publish_means", output_mode="update"),
        append_stream_table(quarantine(decoded), quarantine_path, f"{checkpoints}/quarantine", available_now=available_now),
    ]


def publish_to_folder(folder: str, topic: str) -> Publish:
    """Keep published records as topic-shaped files; the offset is the batch's number."""

    def publish(frames: DataFrame, batch_id: int) -> None:
        frames.select(
            "key",
            F.col("payload").alias("value"),
            F.lit(topic).alias("topic"),
            F.lit(0).alias("partition"),
            F.lit(batch_id).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        ).select(*TOPIC_RECORD.names).write.mode("append").parquet(folder)

    return publish


def latest_means(records: DataFrame, writer_schemas: dict[int, str]) -> DataFrame:
    """What a consumer of the published topic ends up with: the last mean per sensor and hour."""
    readings = decoded_readings(decode_records(records, writer_schemas), strict=True)
    return readings.groupBy("sensor_id", "reading_timestamp").agg(F.max_by("reading_value", "offset").alias("reading_value"))
