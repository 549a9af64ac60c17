"""Join events to the samples next to them in time, per key.

Events and samples are merged into one order of key and time.  That order is cut
into slices of like size, so a key, or even one instant, with a large share of the
rows spreads over many tasks.  Within a slice the last sample is carried forward
and the next one back; a key that crosses slices gets them from the slices around.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.operators.sizing import fits
from sensorlake.session import shared_dir


def nearest_samples(events: DataFrame, samples: DataFrame, slices: int | None = None) -> DataFrame:
    """``events`` with ``before`` and ``after``: the samples around each event.

    ``events`` has ``key``, ``at`` and other columns; ``samples`` has ``key``,
    ``at`` and ``value``, with each key and instant once.  ``before`` is the
    latest sample at or before the event and ``after`` the first one later, both
    as a struct of ``at`` and ``value``, or null.  An event without a key or a
    time has neither.  ``slices`` defaults to the session's shuffle partitions.
    """
    spark = events.sparkSession
    shared_dir(spark)
    count = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    merged = events.select("key", "at", F.struct(*events.columns).alias("event")).unionByName(
        samples.where(F.col("key").isNotNull()).select("key", "at", F.struct("at", "value").alias("sample")), allowMissingColumns=True
    )
    # A sample comes before the events of its instant.
    merged = merged.withColumn("is_event", F.col("event").isNotNull())
    ranged = (
        merged.repartitionByRange(count, "key", "at", "is_event", F.xxhash64("event"))
        .withColumn("slice", F.spark_partition_id())
        .checkpoint()
    )
    upto, earlier = (Window.unboundedPreceding, Window.currentRow), (Window.unboundedPreceding, -1)
    own = Window.partitionBy("slice", "key")
    forward = own.orderBy("at", "is_event").rowsBetween(*upto)
    backward = own.orderBy(F.desc("at"), F.desc("is_event")).rowsBetween(*upto)

    # Only the first and the last key of a slice can reach into another one.
    ends = ranged.where(F.col("key").isNotNull()).groupBy("slice", "key").agg(F.min("sample").alias("first"), F.max("sample").alias("last"))
    slices_of_key = Window.partitionBy("key")
    carried = F.broadcast(
        ends.withColumn("parts", F.count("*").over(slices_of_key))
        .withColumn("earlier", F.last("last", True).over(slices_of_key.orderBy("slice").rowsBetween(*earlier)))
        .withColumn("later", F.last("first", True).over(slices_of_key.orderBy(F.desc("slice")).rowsBetween(*earlier)))
        .where("parts > 1")
        .select("slice", "key", "earlier", "later")
    )
    around = ranged.select(
        "*", F.last("sample", True).over(forward).alias("before"), F.last("sample", True).over(backward).alias("after")
    ).where("is_event")

    def timed(sample: Column) -> Column:
        return F.when(F.col("at").isNotNull(), sample)

    return around.join(carried, ["slice", "key"], "left").select(
        "event.*", timed(F.coalesce("before", "earlier")).alias("before"), timed(F.coalesce("after", "later")).alias("after")
    )


def steps_at(events: DataFrame, steps: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """``events`` with ``step``: the value that holds for the key at the event's time.

    ``events`` has ``key``, a timestamp ``at`` and other columns.  ``steps`` has
    ``key``, ``valid_from`` (null: from the beginning), ``valid_to`` (exclusive;
    null: until today) and ``value``; the steps of a key do not overlap.  Steps
    are broadcast if they are at most ``max_broadcast_rows``.
    """
    if fits(steps, max_broadcast_rows):
        side = F.broadcast(steps.withColumnRenamed("key", "step_key"))
        held = (
            (F.col("key") == F.col("step_key"))
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("at")))
            & (F.col("valid_to").isNull() | (F.col("at") < F.col("valid_to")))
        )
        return events.join(side, held, "left").select(*events.columns, F.col("value").alias("step"))
    beginning = F.lit(-(2**63)).cast("long")
    samples = steps.select(
        "key", F.coalesce(F.unix_micros("valid_from"), beginning).alias("at"), F.struct("valid_to", "value").alias("value")
    )
    timed = events.withColumnRenamed("at", "event_at").withColumn("at", F.unix_micros("event_at"))
    held = F.col("before.value.valid_to").isNull() | (F.col("event_at") < F.col("before.value.valid_to"))
    found = nearest_samples(timed, samples).withColumn("step", F.when(held, F.col("before.value.value")))
    return found.drop("at").withColumnRenamed("event_at", "at").select(*events.columns, "step")
