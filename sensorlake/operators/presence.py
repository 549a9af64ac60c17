"""The pressure lookup table over time, deleted rows included.

A row is present from ``updated_at`` on, or always if that is null, until just
before ``deleted_at``.  So the best row of a key changes when rows come and when
they go, and a key can lose its last row and get one again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.ids import sensor_key
from sensorlake.operators.lookup import pick_order
from sensorlake.operators.nearest import steps_at
from sensorlake.operators.points import PRESSURE, to_points


def rows_over_time(current: DataFrame, deleted: DataFrame) -> DataFrame:
    """All rows that were ever present, with ``deleted_at`` null for current ones."""
    rows = current.select("sensor_id", "pressure", "version", "updated_at").unionByName(
        deleted.select("sensor_id", "pressure", "version", "updated_at", "deleted_at"), allowMissingColumns=True
    )
    return rows.where("updated_at is null or deleted_at is null or updated_at < deleted_at")


def pressure_changes(rows: DataFrame) -> DataFrame:
    """Each change of a key's looked-up pressure: sensor_id, changed_at, pressure.

    The pressure comes from the best row present; 0.0 stands for a stored null
    and for no row.

    The instants at which rows of a key come or go are numbered.  A row is present
    for a stretch of these numbers, which is cut into blocks of 1, 2, 4, ... of
    them.  Each block keeps its best row, and an instant takes the best of the
    blocks around it, so no row is compared with all others of its key.
    """
    key = Window.partitionBy("sensor_id")
    instants = (
        rows.select("sensor_id", F.explode(F.array(F.lit(None).cast("timestamp"), "updated_at", "deleted_at")).alias("changed_at"))
        .distinct()
        .withColumn("place", F.row_number().over(key.orderBy(F.col("changed_at").asc_nulls_first())) - 1)
        .withColumn("size", F.count("*").over(key).cast("int"))
    )
    begin = instants.select("sensor_id", F.col("changed_at").alias("updated_at"), F.col("place").alias("begin"), "size")
    end = instants.where("changed_at is not null").select("sensor_id", F.col("changed_at").alias("deleted_at"), F.col("place").alias("end"))
    best = rows.groupBy("sensor_id", "updated_at", "deleted_at").agg(F.max(pick_order()).alias("best"))
    present = (
        best.join(begin, (best["sensor_id"] == begin["sensor_id"]) & best["updated_at"].eqNullSafe(begin["updated_at"]))
        .select(best["sensor_id"], "deleted_at", "best", "begin", "size")
        .join(end, ["sensor_id", "deleted_at"], "left")
        .withColumn("end", F.coalesce("end", "size"))
    )
    stretch = """transform(sequence(0, length(bin(size)) - 1), level -> struct(
        level, shiftright(begin + shiftleft(1, level) - 1, level) as low, shiftright(end, level) as high))"""
    blocks = (
        present.select("sensor_id", "best", F.explode(F.expr(stretch)).alias("s"))
        .where("s.low < s.high")
        .select("sensor_id", "best", "s.level", F.explode(F.expr("array(if(s.low % 2 = 1, s.low, -1), if(s.high % 2 = 1, s.high - 1, -1))")).alias("block"))
        .where("block >= 0")
        .groupBy("sensor_id", "level", "block")
        .agg(F.max("best").alias("best"))
    )
    around = instants.select("*", F.explode(F.expr("sequence(0, length(bin(size)) - 1)")).alias("level")).withColumn("block", F.expr("shiftright(place, level)"))
    held = (
        around.join(blocks, ["sensor_id", "level", "block"], "left")
        .groupBy("sensor_id", "place", "changed_at")
        .agg(F.coalesce(F.max("best").getField("pressure"), F.lit(0.0)).alias("pressure"))
    )
    before = F.lag("pressure").over(key.orderBy("place"))
    return held.withColumn("before", before).where("place > 0 and pressure != before").select("sensor_id", "changed_at", "pressure")


def pressure_change_points(rows: DataFrame) -> DataFrame:
    """Each change of a looked-up pressure as a point at the time of the change."""
    return to_points(
        pressure_changes(rows),
        measurement=PRESSURE[0],
        field=PRESSURE[1],
        time=F.col("changed_at"),
        sensor=F.col("sensor_id"),
        value_double=F.col("pressure"),
    )


def removals(rows: DataFrame) -> DataFrame:
    """When keys lost their last row and got one again: sensor_id, removed_at, restored_at.

    ``restored_at`` is null if the key never came back.
    """
    always, never = F.lit(-(2**63)).cast("long"), F.lit(2**63 - 1).cast("long")
    present = rows.groupBy("sensor_id", F.coalesce(F.unix_micros("updated_at"), always).alias("begin")).agg(
        F.max(F.coalesce(F.unix_micros("deleted_at"), never)).alias("end")
    )
    in_order = Window.partitionBy("sensor_id").orderBy("begin")
    merged = present.withColumn("upto", F.max("end").over(in_order)).withColumn("next", F.lead("begin").over(in_order))
    return merged.where((F.col("upto") < never) & (F.col("next").isNull() | (F.col("upto") < F.col("next")))).select(
        "sensor_id", F.timestamp_micros("upto").alias("removed_at"), F.timestamp_micros("next").alias("restored_at")
    )


def readings_after_removal(readings: DataFrame, rows: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Per removal of a key, the readings its sensor still sent, if any.

    Columns: sensor_id (the key), removed_at, restored_at, records, first_arrival
    and last_arrival.  ``readings`` has each record once.
    """
    steps = removals(rows).select(
        F.col("sensor_id").alias("key"),
        F.col("removed_at").alias("valid_from"),
        F.col("restored_at").alias("valid_to"),
        F.struct("removed_at", "restored_at").alias("value"),
    )
    sent = readings.select(sensor_key(F.col("sensor_id")).cast("long").alias("key"), F.col("arrival_ts").alias("at")).where("key is not null")
    return (
        steps_at(sent, steps, max_broadcast_rows)
        .where("step is not null")
        .groupBy(F.col("key").alias("sensor_id"), "step.removed_at", "step.restored_at")
        .agg(F.count("*").alias("records"), F.min("at").alias("first_arrival"), F.max("at").alias("last_arrival"))
    )
