"""Idempotent appends for micro-batch sinks.

``foreachBatch`` runs a batch at least once: after a failure between writing
and committing, the batch runs again with the same records.  Records can also
repeat across batches when a consumer restart landed them twice upstream.
``append_new_records`` makes a keyed table safe against both: a record whose
key is already in the target is not written again.

To keep the check cheap on a large target, only the key range the batch
covers is read from it: per source partition, offsets between the batch's
least and greatest.  Offsets ascend within a partition, so that range maps to
few Parquet row groups, which the scan skips by their statistics.  In a target
partitioned by a column of the record, only the folders of the batch's own values
are opened: copies of a record are equal, so they share its folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.sinks.point_store import _exists


def distinct_stream(stream: DataFrame, key: list[str], copies_within: str = "7 days") -> DataFrame:
    """The stream's records, each once, without reading what was written before.

    Keys are remembered for ``copies_within`` after a record is processed.  The time
    of processing, not that of the record, ends it: a record is never too late, and a
    copy that comes later still than that is kept.  The stream can declare no other
    event time.
    """
    seen = stream.withColumn("processed_at", F.current_timestamp()).withWatermark("processed_at", copies_within)
    return seen.dropDuplicatesWithinWatermark(key).drop("processed_at")


def append_new_records(
    batch: DataFrame,
    target: str,
    partition_col: str = "partition",
    offset_col: str = "offset",
    partition_by: list[str] | None = None,
    more_keys: tuple[str, ...] = (),
) -> None:
    """Append rows of ``batch`` whose (partition, offset) key is not in ``target``.

    ``more_keys`` names further columns, never null, that tell rows of one record apart.
    """
    spark: SparkSession = batch.sparkSession
    key = [partition_col, offset_col, *more_keys]
    rows = batch.dropDuplicates(key)
    if _exists(spark, target):
        ranges = rows.groupBy(partition_col).agg(
            F.min(offset_col).alias("lo"), F.max(offset_col).alias("hi")
        ).collect()
        if not ranges:
            return
        window = reduce(
            lambda a, b: a | b,
            [
                (F.col(partition_col) == r[partition_col]) & F.col(offset_col).between(r["lo"], r["hi"])
                for r in ranges
            ],
        )
        for column in partition_by or []:
            values = [row[0] for row in rows.select(column).distinct().collect()]
            window &= F.col(column).isin([v for v in values if v is not None]) | (F.col(column).isNull() if None in values else F.lit(False))
        present = spark.read.schema(batch.schema).parquet(target).where(window).select(*key)
        rows = rows.join(present, key, "left_anti")
    if partition_by:
        rows = rows.repartitionByRange(*partition_by, *key)
    writer = rows.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
