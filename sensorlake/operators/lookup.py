"""Pressure lookup: enrich readings with their sensor's pressure.

The live service answered every reading with exactly one pressure by querying
the lookup table per record.  Here the table is reduced once to the single
row a lookup returns per key, and readings are left-joined to it, so a batch
or micro-batch costs one table read instead of one query per record.

Three outcomes stay distinct: a pressure value; 0.0 for a key with no row or
a stored null; and null for a sensor id that is not an int32 key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.ids import invalid_reason, sensor_key
from sensorlake.operators.nearest import steps_at
from sensorlake.operators.sizing import bounded_broadcast

OUTCOMES = ["hit", "stored_null", "miss", "bad_id"]


def pick_order() -> Column:
    """What a lookup picks the greatest of.

    Greatest version; ties to the greatest pressure with null counted as 0.0; a
    stored value wins an exact tie with a stored null.
    """
    return F.struct(
        F.col("version"),
        F.coalesce(F.col("pressure"), F.lit(0.0)).alias("pressure"),
        F.col("pressure").isNotNull().alias("stored"),
    )


def current_pressure(table: DataFrame) -> DataFrame:
    """The row a lookup returns per sensor key.

    Columns: ``sensor_id`` (bigint), ``pressure`` (0.0 for a stored null),
    ``version``, ``rows`` (table rows of the key) and ``stored_null``.  The
    reduction is a partial aggregate, so duplicate rows are combined before
    the shuffle on the key.
    """
    chosen = F.max_by(F.struct("pressure", "version"), pick_order())
    return (
        table.groupBy("sensor_id")
        .agg(chosen.alias("c"), F.count(F.lit(1)).alias("rows"))
        .select(
            "sensor_id",
            F.coalesce(F.col("c.pressure"), F.lit(0.0)).alias("pressure"),
            F.col("c.version").alias("version"),
            "rows",
            F.col("c.pressure").isNull().alias("stored_null"),
        )
    )


def rows_of_batch(table: DataFrame, readings: DataFrame, max_keys: int = 10_000) -> DataFrame:
    """The rows of the lookup table that a micro-batch of readings can ask for.

    The batch's keys become a filter that a database or a Parquet scan applies
    itself, so a small batch does not fetch a large table.  A batch with more than
    ``max_keys`` keys reads the table whole.
    """
    keys = readings.select(sensor_key(F.col("sensor_id")).alias("key")).where("key is not null").distinct().limit(max_keys + 1).collect()
    return table if len(keys) > max_keys else table.where(F.col("sensor_id").isin([row.key for row in keys]))


def _lookup_side(current: DataFrame, max_broadcast_rows: int) -> DataFrame:
    side = current.where(F.col("sensor_id").between(-(2**31), 2**31 - 1)).select(
        F.col("sensor_id").cast("int").alias("lk_key"),
        F.col("pressure").alias("lk_pressure"),
        F.col("stored_null").alias("lk_stored_null"),
    )
    return bounded_broadcast(side, max_broadcast_rows)


def join_pressure(
    readings: DataFrame, table: DataFrame, max_broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Readings with ``pressure`` and ``lookup_outcome`` appended.

    The reduced table is broadcast when its row count is checked to be at most
    ``max_broadcast_rows``; otherwise both sides shuffle on the key and
    adaptive execution splits the partitions of hot sensors.
    """
    side = _lookup_side(current_pressure(table), max_broadcast_rows)
    keyed = readings.withColumn("lk_probe", sensor_key(F.col("sensor_id")))
    joined = keyed.join(side, keyed["lk_probe"] == side["lk_key"], "left")
    outcome = (
        F.when(F.col("lk_probe").isNull(), F.lit("bad_id"))
        .when(F.col("lk_key").isNull(), F.lit("miss"))
        .when(F.col("lk_stored_null"), F.lit("stored_null"))
        .otherwise(F.lit("hit"))
    )
    pressure = F.when(F.col("lk_probe").isNotNull(), F.coalesce(F.col("lk_pressure"), F.lit(0.0)))
    return joined.withColumn("pressure", pressure).withColumn("lookup_outcome", outcome).drop(
        "lk_probe", "lk_key", "lk_pressure", "lk_stored_null"
    )


LOOKUP_COLUMNS = [
    "source_partition",
    "source_offset",
    "reading_id",
    "sensor_id",
    "reading_timestamp",
    "arrival_ts",
    "pressure",
]


def lookup_pressure(readings: DataFrame, table: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """Exactly one output row per reading, with the looked-up pressure."""
    return join_pressure(readings, table, max_broadcast_rows).select(*LOOKUP_COLUMNS)


def lookup_outcome_counts(readings: DataFrame, table: DataFrame, max_broadcast_rows: int = 2_000_000) -> DataFrame:
    """How many readings hit, found a stored null, missed, or had a bad id.

    Always four rows; outcomes with no reading count 0.  One aggregation with
    conditional counts, then the four counts unpivoted.
    """
    looked_up = join_pressure(readings, table, max_broadcast_rows)
    counts = looked_up.agg(
        *[F.count_if(F.col("lookup_outcome") == o).alias(o) for o in OUTCOMES]
    )
    stack = ", ".join(f"'{o}', `{o}`" for o in OUTCOMES)
    return counts.select(F.expr(f"stack({len(OUTCOMES)}, {stack}) AS (outcome, records)")).select(
        "outcome", F.col("records").cast("long")
    )


def invalid_sensor_ids(readings: DataFrame) -> DataFrame:
    """Sensor id spellings that are not lookup keys, with reason and count."""
    return (
        readings.where(sensor_key(F.col("sensor_id")).isNull())
        .groupBy("sensor_id")
        .agg(F.count(F.lit(1)).alias("records"))
        .select("sensor_id", invalid_reason(F.col("sensor_id")).alias("reason"), "records")
    )


def pressure_duplicate_keys(table: DataFrame) -> DataFrame:
    """Keys with several table rows, and whether their greatest version is tied.

    Two partial aggregations: per (key, version), then per key, taking the
    counts of the greatest version with ``max_by``.
    """
    per_version = table.groupBy("sensor_id", "version").agg(
        F.count(F.lit(1)).alias("n"),
        (
            F.count_distinct("pressure")
            + F.max(F.col("pressure").isNull().cast("int"))
        ).alias("d"),
    )
    return (
        per_version.groupBy("sensor_id")
        .agg(
            F.sum("n").alias("rows"),
            F.max("version").alias("max_version"),
            F.max_by("n", "version").alias("rows_at_max"),
            F.max_by("d", "version").alias("distinct_at_max"),
        )
        .where(F.col("rows") > 1)
        .select(
            "sensor_id",
            F.col("rows").cast("long"),
            F.col("max_version").cast("int"),
            F.col("rows_at_max").cast("long"),
            F.col("distinct_at_max").cast("long"),
        )
    )


def pressure_history(table: DataFrame) -> DataFrame:
    """The lookup answer per key as a step function of time.

    One row per key and distinct ``updated_at``: from ``valid_from`` until
    ``valid_to`` (null: still current), a lookup returns ``pressure``, the
    best row visible by then.  Rows with a null ``updated_at`` count from the
    beginning of time and give ``valid_from`` null, which sorts first.

    Rows are first reduced to the best one per key and instant (a partial
    aggregate), so the running best per key orders one row per distinct
    update instant, however many rows a key has.
    """
    order = pick_order()
    steps = table.groupBy("sensor_id", F.col("updated_at").alias("valid_from")).agg(
        F.max_by(F.struct(F.col("pressure"), order.alias("o")), order).alias("step")
    )
    upto = Window.partitionBy("sensor_id").orderBy(F.col("valid_from").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    following = Window.partitionBy("sensor_id").orderBy(F.col("valid_from").asc_nulls_first())
    best = F.max_by(F.col("step"), F.col("step.o")).over(upto)
    return steps.select(
        "sensor_id",
        "valid_from",
        F.lead("valid_from").over(following).alias("valid_to"),
        F.coalesce(best.getField("pressure"), F.lit(0.0)).alias("pressure"),
    )


def lookup_pressure_as_of(
    readings: DataFrame, table: DataFrame, max_broadcast_rows: int = 2_000_000
) -> DataFrame:
    """Pressure for each reading as the table stood when the reading arrived.

    Rebuilds the live lookup's answers after the fact.  A key's history has one
    row per table update, and its intervals do not overlap.  A history of more
    than ``max_broadcast_rows`` rows is merged with the readings in time order
    instead of being compared with them.
    """
    steps = pressure_history(table).select(F.col("sensor_id").alias("key"), "valid_from", "valid_to", F.col("pressure").alias("value"))
    keyed = readings.select(
        sensor_key(F.col("sensor_id")).cast("long").alias("key"),
        F.col("arrival_ts").alias("at"),
        "source_partition",
        "source_offset",
        "reading_id",
        "sensor_id",
    )
    pressure = F.when(F.col("key").isNotNull(), F.coalesce(F.col("step"), F.lit(0.0)))
    return steps_at(keyed, steps, max_broadcast_rows).select(
        "source_partition",
        "source_offset",
        "reading_id",
        "sensor_id",
        F.col("at").alias("arrival_ts"),
        pressure.alias("pressure"),
    )
