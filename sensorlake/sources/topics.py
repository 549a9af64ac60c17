"""Message-queue topics: the readings topic and the smoke topic.

In production a topic is read with Spark's Kafka source.  For backfills and
offline runs the same records can come from landed files of Kafka-shaped rows
(``key, value, topic, partition, offset, timestamp, timestampType``); both paths
yield the same columns, so everything downstream is shared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.sources.tables import read_table, stream_table

READINGS_TOPIC = "plant.sensor.readings.v1"
SMOKE_TOPIC = "plant.smoke.alerts"

RECORD_KEY = ["topic", "partition", "offset"]


def read_topic(
    spark: SparkSession,
    topic: str,
    *,
    bootstrap_servers: str | None = None,
    starting_offsets: str | None = None,
    tables_dir: str | None = None,
    table: str | None = None,
    streaming: bool = True,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a topic's records as Kafka-shaped rows.

    With ``bootstrap_servers`` the Kafka source subscribes to ``topic`` and
    starts at ``starting_offsets``: by default "latest" for a stream and
    "earliest" for a batch read.  A running query resumes from its checkpoint
    instead.  With
    ``tables_dir`` and ``table`` the records come from a landed table of the
    same shape, filtered to ``topic``.
    """
    if bootstrap_servers:
        reader = spark.readStream if streaming else spark.read
        reader = (
            reader.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets or ("latest" if streaming else "earliest"))
            .option("failOnDataLoss", "true")
        )
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(*schemas.TOPIC_RECORD.fieldNames())
    if not (tables_dir and table):
        raise ValueError("give either bootstrap_servers or tables_dir and table")
    if streaming:
        records = stream_table(spark, tables_dir, table, schemas.TOPIC_RECORD)
    else:
        records = read_table(spark, tables_dir, table).select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.TOPIC_RECORD]
        )
    return records.where(F.col("topic") == F.lit(topic))


def distinct_records(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per record: rows repeating a topic position are copies.

    A consumer restart can land a run of records twice; the copies share the
    topic, partition and offset and are equal in every column, so a
    ``distinct`` over the wanted ``columns`` plus the position keeps each
    record once.  It is a hash aggregation combined map-side, and the
    shuffle spreads evenly whatever the message keys are.
    """
    if columns:
        records = records.select(*dict.fromkeys([*columns, *RECORD_KEY]))
    return records.distinct()


def readings_source(records: DataFrame) -> DataFrame:
    """The readings topic's records, each record once, all columns unchanged."""
    return distinct_records(records).select(*schemas.TOPIC_RECORD.fieldNames())


def payload_text(value: Column) -> Column:
    """Decode a payload as UTF-8 text, replacing each invalid byte sequence.

    Every maximal invalid subsequence becomes U+FFFD, as the Unicode standard
    recommends, so a bad byte is visible in the text instead of failing the
    task.  Null stays null and empty bytes give the empty text.
    """
    return F.make_valid_utf8(value.cast("string"))


def smoke_messages(records: DataFrame) -> DataFrame:
    """Smoke-topic records as ``partition, offset, message, arrival_ts``.

    The message is the payload text, untrimmed; ``arrival_ts`` is the record
    timestamp set when the message reached the topic.  Stateless, so it
    serves streams as well; copies are not removed here.
    """
    return records.select(
        "partition",
        "offset",
        payload_text(F.col("value")).alias("message"),
        F.col("timestamp").alias("arrival_ts"),
    )


def smoke_source(records: DataFrame) -> DataFrame:
    """Smoke messages, one row per distinct topic position."""
    return smoke_messages(distinct_records(records))
