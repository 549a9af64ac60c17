"""Time-series points: one row per point field.

A point has a measurement, a time, tags and fields.  Every point written here
has the single tag ``sensor`` and a single field, so a point is one row:
``measurement, time, sensor, field, value_double, value_long``.  Integer
fields go to ``value_long`` and stay integers; others go to ``value_double``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.timefn import hour_start
from sensorlake.schemas import POINT_COLUMNS

TEMPERATURE = ("temperature_readings", "temperature")
SMOKE = ("smoke_alerts", "count")
PRESSURE = ("sensor_pressure", "pressure")


def to_points(
    rows: DataFrame,
    *,
    measurement: str,
    field: str,
    time: Column,
    sensor: Column,
    value_double: Column | None = None,
    value_long: Column | None = None,
    carry: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Map each row to one point; ``carry`` columns are passed through first."""
    return rows.select(
        *carry,
        F.lit(measurement).alias("measurement"),
        time.alias("time"),
        sensor.cast("string").alias("sensor"),
        F.lit(field).alias("field"),
        (value_double if value_double is not None else F.lit(None)).cast("double").alias("value_double"),
        (value_long if value_long is not None else F.lit(None)).cast("long").alias("value_long"),
    )


def temperature_points(readings: DataFrame, carry=("source_partition", "source_offset")) -> DataFrame:
    """A temperature point per reading at the reading's own (event) time.

    Null sensors, null, NaN and infinite values are kept; whether a sink can
    store them is the sink's decision.
    """
    return to_points(
        readings,
        measurement=TEMPERATURE[0],
        field=TEMPERATURE[1],
        time=F.col("reading_timestamp"),
        sensor=F.col("sensor_id"),
        value_double=F.col("reading_value"),
        carry=carry,
    )


def smoke_points(alerts: DataFrame, carry=("partition", "offset")) -> DataFrame:
    """An integer ``count`` point per smoke alert at the alert's time."""
    return to_points(
        alerts,
        measurement=SMOKE[0],
        field=SMOKE[1],
        time=F.col("alert_ts"),
        sensor=F.col("sensor_id"),
        value_long=F.col("count"),
        carry=carry,
    )


def pressure_points(looked_up: DataFrame, carry=("source_partition", "source_offset")) -> DataFrame:
    """A pressure point per looked-up reading, at the reading's arrival time.

    The live service stamps pressure with the moment the reading arrived, not
    when it was measured; the arrival time is the deterministic form of that.
    """
    return to_points(
        looked_up,
        measurement=PRESSURE[0],
        field=PRESSURE[1],
        time=F.col("arrival_ts"),
        sensor=F.col("sensor_id"),
        value_double=F.col("pressure"),
        carry=carry,
    )


def flatten_tags(points: DataFrame) -> DataFrame:
    """Store rows (with a ``tags`` map) to flat points with a ``sensor`` column."""
    return points.withColumn("sensor", F.col("tags").getItem("sensor"))


def with_tags(points: DataFrame) -> DataFrame:
    """Flat points to store rows: ``sensor`` becomes the tag map ``{sensor: id}``."""
    return points.withColumn("tags", F.create_map(F.lit("sensor"), F.col("sensor")))


def point_columns(points: DataFrame) -> DataFrame:
    return points.select(*POINT_COLUMNS)


def hourly_overview(points: DataFrame) -> DataFrame:
    """Temperature, alerts and pressure of each sensor side by side per UTC hour.

    Columns: sensor, hour, mean_temperature, alerts (0 if none) and pressure, the
    latest one in the hour.  ``points`` holds each point once; null values count
    for nothing but keep their hour's row.  All three come from one grouping that
    is combined before the shuffle.
    """

    def of(kind: tuple[str, str], value: str):
        return F.when((F.col("measurement") == kind[0]) & (F.col("field") == kind[1]), F.col(value))

    known = [F.struct(F.lit(measurement), F.lit(field)) for measurement, field in (TEMPERATURE, SMOKE, PRESSURE)]
    pressure = of(PRESSURE, "value_double")
    return (
        points.where(F.struct("measurement", "field").isin(known))
        .groupBy("sensor", hour_start(F.col("time")).alias("hour"))
        .agg(
            F.avg(of(TEMPERATURE, "value_double")).alias("mean_temperature"),
            F.coalesce(F.sum(of(SMOKE, "value_long")), F.lit(0)).alias("alerts"),
            F.max_by(pressure, F.when(pressure.isNotNull(), F.col("time"))).alias("pressure"),
        )
    )
