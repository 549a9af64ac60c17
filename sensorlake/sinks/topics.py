"""Publishing encoded readings to a message-queue topic.

Frames from ``operators.frames.encode_readings`` (or a re-encoded topic) are
written with Spark's Kafka sink, batch or streaming.  Rows without a payload
(readings that do not fit the writer schema) are not sent; they are returned
so the caller can keep them in a rejects table instead of losing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def split_publishable(frames: DataFrame, value_col: str = "payload") -> tuple[DataFrame, DataFrame]:
    """``(sendable, unsendable)``: rows with and without a payload."""
    has_value = F.col(value_col).isNotNull()
    return frames.where(has_value), frames.where(~has_value)


def publish_frames(
    frames: DataFrame,
    topic: str,
    bootstrap_servers: str,
    *,
    key_col: str | None = "key",
    value_col: str = "payload",
    checkpoint: str | None = None,
    kafka_options: dict[str, str] | None = None,
) -> DataFrame | StreamingQuery:
    """Write frames to ``topic``; returns the unsendable rows (or the query).

    A streaming ``frames`` needs ``checkpoint`` and returns the started query;
    its unsendable rows are filtered out, so keep them with a second sink.
    """
    sendable, unsendable = split_publishable(frames, value_col)
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    records = sendable.select(key.alias("key"), F.col(value_col).alias("value"))
    options = {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, **(kafka_options or {})}
    if records.isStreaming:
        if not checkpoint:
            raise ValueError("a streaming publish needs a checkpoint location")
        writer = records.writeStream.format("kafka").option("checkpointLocation", checkpoint)
        for name, value in options.items():
            writer = writer.option(name, value)
        return writer.start()
    writer = records.write.format("kafka")
    for name, value in options.items():
        writer = writer.option(name, value)
    writer.save()
    return unsendable
