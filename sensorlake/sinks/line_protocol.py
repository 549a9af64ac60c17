"""Export of points as time-series line protocol.

A line is ``measurement[,sensor=<tag>] field=<value> <epoch ms>``.  In the tag,
space, comma and ``=`` are escaped with a backslash.  Integer values carry an
``i`` suffix; doubles are the shortest text that reads back as the same
value.  Points line protocol cannot express (no value, NaN or infinite values,
a line break in the tag) are never dropped silently: they go to a rejects
output with the reason, and lines plus rejects cover every point once.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Callable, Iterable

from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.text import with_double_text
from sensorlake.functions.timefn import epoch_ms
from sensorlake.session import new_work_dir

MAX_CHUNK = 1000
REJECT_COLUMNS = ["measurement", "sensor", "time", "field", "value_double", "value_long", "reason"]


def _reason():
    vd, vl = F.col("value_double"), F.col("value_long")
    non_finite = vl.isNull() & (F.isnan(vd) | (F.abs(vd) == F.lit(float("inf"))))
    return (
        F.when(vd.isNull() & vl.isNull(), F.lit("null_value"))
        .when(non_finite, F.lit("non_finite"))
        .when(F.col("sensor").rlike("[\\n\\r]"), F.lit("newline_in_tag"))
    )


def with_reject_reason(points: DataFrame) -> DataFrame:
    return points.withColumn("reason", _reason())


def line_protocol_rejects(points: DataFrame) -> DataFrame:
    """Points that cannot be written as lines, with the first reason that applies."""
    return with_reject_reason(points).where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def escape_tag(text):
    return F.regexp_replace(text, "([ ,=])", "\\\\$1")


def with_lines(points: DataFrame) -> DataFrame:
    """All points with their ``line``, or the ``reason`` why they have none."""
    judged = with_reject_reason(points)
    writable = F.col("reason").isNull()
    judged = with_double_text(
        judged.withColumn("finite_double", F.when(writable & F.col("value_long").isNull(), F.col("value_double"))),
        "finite_double",
        "double_text",
    )
    value = F.when(
        F.col("value_long").isNotNull(), F.concat(F.col("value_long").cast("string"), F.lit("i"))
    ).otherwise(F.col("double_text"))
    sensor = F.col("sensor")
    tag = F.when(sensor.isNotNull() & (sensor != ""), F.concat(F.lit(",sensor="), escape_tag(sensor))).otherwise(
        F.lit("")
    )
    line = F.concat(
        F.col("measurement"),
        tag,
        F.lit(" "),
        F.col("field"),
        F.lit("="),
        value,
        F.lit(" "),
        epoch_ms(F.col("time")).cast("string"),
    )
    return judged.select(*points.columns, "reason", F.when(writable, line).alias("line"))


def line_protocol_lines(points: DataFrame) -> DataFrame:
    """One ``line`` per writable point, with the point's key columns."""
    return with_lines(points.where(_reason().isNull())).select("measurement", "sensor", "time", "field", "line")


def write_lines_gzip(lines: DataFrame, path: str) -> None:
    """Write the lines as gzip-compressed text files, one line per point."""
    lines.select("line").write.mode("errorifexists").option("compression", "gzip").text(path)


def write_rejects(rejects: DataFrame, path: str) -> None:
    rejects.write.mode("errorifexists").parquet(path)


def export_lines(points: DataFrame, lines_path: str, rejects_path: str) -> DataFrame:
    """Write every point either as a line or as a reject; returns the lines with their keys.

    Lines are worked out once, by many tasks, and saved beside their points.  Both
    outputs come from that copy, so a point that changes in the meantime is neither
    missing from both nor in both.
    """
    spark = points.sparkSession
    copy = f"{new_work_dir(spark, 'exported_points')}/points"
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_lines(points.repartition(tasks)).write.parquet(copy)
    saved = spark.read.parquet(copy)
    lines = saved.where(F.col("reason").isNull())
    write_lines_gzip(lines, lines_path)
    write_rejects(saved.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS), rejects_path)
    return lines.select("measurement", "sensor", "time", "field", "line")


def send_lines(
    lines: DataFrame,
    make_transport: Callable[[], Callable[[list[str]], None]],
    chunk_size: int = MAX_CHUNK,
) -> None:
    """Send lines in chunks of at most ``chunk_size`` through a transport.

    ``make_transport`` is called once per task on the executor and returns a
    function that sends one list of lines (for example an HTTP write to the
    database); a failed send raises, which fails and retries the task.
    Chunks are built per partition as rows stream by, so no partition is
    held in memory whole.
    """
    if not 0 < chunk_size <= MAX_CHUNK:
        raise ValueError(f"chunk_size must be between 1 and {MAX_CHUNK}")

    def send_partition(rows: Iterable) -> None:
        send = make_transport()
        chunk: list[str] = []
        for row in rows:
            chunk.append(row["line"])
            if len(chunk) == chunk_size:
                send(chunk)
                chunk = []
        if chunk:
            send(chunk)

    lines.select("line").foreachPartition(send_partition)


def send_lines_in_order(
    lines: DataFrame,
    make_transport: Callable[[], Callable[[bytes], None]],
    order: tuple[str, ...] = ("partition", "offset"),
    chunk_size: int = MAX_CHUNK,
) -> None:
    """Send lines as gzip chunks, those of one measurement, sensor and time in ``order``.

    The database keeps the last line it receives for a point, so lines that
    overwrite each other go through one task.  Other lines spread freely, also
    those of a busy sensor.  ``make_transport`` is as for ``send_lines``, but its
    function gets the compressed text of a chunk.
    """
    point = ["measurement", "sensor", "time"]
    tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def make_compressed() -> Callable[[list[str]], None]:
        send = make_transport()
        return lambda chunk: send(gzip.compress("\n".join(chunk).encode(), mtime=0))

    send_lines(lines.repartition(tasks, *point).sortWithinPartitions(*point, *order), make_compressed, chunk_size)


def folder_transport(folder: str) -> Callable[[], Callable[[bytes], None]]:
    """A transport that keeps every chunk as a file, for dry runs and archives.

    Files are named by their content: a chunk that is sent again is kept once.
    ``folder`` is a path or URI that executors can write to.
    """

    def make() -> Callable[[bytes], None]:
        system, path = fs.FileSystem.from_uri(folder)
        system.create_dir(path)

        def send(chunk: bytes) -> None:
            with system.open_output_stream(f"{path}/{hashlib.sha256(chunk).hexdigest()}.gz", compression=None) as file:
                file.write(chunk)

        return send

    return make
