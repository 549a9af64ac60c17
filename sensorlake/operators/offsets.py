"""Consumed topic positions per partition: what a checkpoint records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.sources.topics import distinct_records


def source_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, their range and arrival span.

    ``next_offset`` is where a resumed reader starts.  Records repeated by a
    consumer restart count once.
    """
    return (
        distinct_records(records.select("topic", "partition", "offset", "timestamp"))
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.min("timestamp").alias("first_arrival"),
            F.max("timestamp").alias("last_arrival"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "min_offset",
            "max_offset",
            (F.col("max_offset") + F.lit(1)).alias("next_offset"),
            "first_arrival",
            "last_arrival",
        )
    )
