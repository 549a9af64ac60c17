"""Read time-series line protocol back into points.

Takes lines as ``sinks.line_protocol`` writes them: one optional ``sensor`` tag, one
field, and the time in epoch milliseconds.  Everything else is kept with the reason
why it is no point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.timefn import from_epoch_ms
from sensorlake.sinks.point_store import POINT_KEY, append_to_store, store_rows_from_points

# Field, value and time hold no space, so a tag is all that stands before them.
_LINE = r"(?s)^([^, ]+)(?:,sensor=(.+))? ([^ =,]+)=([^ ]+) (-?[0-9]+)\z"
_INTEGER = r"^[+-]?[0-9]+i\z"
_DOUBLE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_MAX_MS = 2**63 // 1000 - 1

#: Written before anything the service writes itself, so its own points win.
HISTORY = -1


def parse_lines(lines: DataFrame) -> DataFrame:
    """Each ``line`` with its point's columns, or the ``reason`` why it is none.

    Reasons: ``not_a_point`` (another form, such as several fields), ``bad_value``
    (no finite number that fits) and ``bad_time``.
    """
    part = [F.regexp_extract("line", _LINE, group) for group in range(6)]
    value = part[4]
    number = F.when(value.rlike(_DOUBLE), value.try_cast("double"))
    parsed = lines.select(
        "line",
        (F.coalesce(part[0], F.lit("")) != "").alias("is_line"),
        part[1].alias("measurement"),
        F.when(part[2] != "", F.regexp_replace(part[2], r"\\([ ,=])", "$1")).alias("sensor"),
        part[3].alias("field"),
        F.when(F.abs(number) < float("inf"), number).alias("value_double"),
        F.when(value.rlike(_INTEGER), F.substring_index(value, "i", 1).try_cast("long")).alias("value_long"),
        part[5].try_cast("long").alias("ms"),
    )
    in_range = F.coalesce(F.col("ms").between(-_MAX_MS, _MAX_MS), F.lit(False))
    reason = (
        F.when(~F.col("is_line"), "not_a_point")
        .when(F.col("value_double").isNull() & F.col("value_long").isNull(), "bad_value")
        .when(~in_range, "bad_time")
    )
    return parsed.select(
        "line", reason.alias("reason"), "measurement", "sensor",
        from_epoch_ms(F.when(in_range, F.col("ms"))).alias("time"), "field", "value_double", "value_long",
    )


def restore_points(spark: SparkSession, lines_path: str, store_path: str, quarantine_path: str) -> None:
    """Load exported lines (text files, gzip too) into the point store.

    Of lines for one point the greatest value counts, an integer before an equal
    double.  Points that the service has written itself stay as they are.  Loading an
    export again changes nothing that a reader sees.
    """
    parsed = parse_lines(spark.read.schema("line string").text(lines_path))
    number = F.coalesce(F.col("value_long").cast("double"), F.col("value_double"))
    greatest = F.max(F.struct(number.alias("number"), F.col("value_long").isNotNull().alias("whole"), "value_long", "value_double"))
    points = parsed.where("reason is null").groupBy(*POINT_KEY).agg(greatest.alias("p"))
    rows = points.select(*POINT_KEY, "p.value_double", "p.value_long")
    append_to_store(store_rows_from_points(rows, HISTORY, None, None), store_path, "restored")
    parsed.where("reason is not null").select("line", "reason").write.mode("append").parquet(quarantine_path)
