"""The point store: a Parquet table of point fields with last-write-wins reads.

Rows are ``measurement, time, tags, field, value_double, value_long`` plus the
write sequence ``batch_id, source_partition, source_offset``, partitioned on
disk by measurement and UTC date.  Like a time-series database, a reader sees
one value per (measurement, tags, time, field): the last write by sequence.
Writes only ever append, so replaying a batch with the same sequence changes
nothing a reader sees, and compaction later keeps one row per point.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions.timefn import utc_day
from sensorlake.schemas import POINT_STORE

STORE_COLUMNS = POINT_STORE.fieldNames()
PARTITION_COLUMNS = ["measurement", "date"]
POINT_KEY = ["measurement", "sensor", "time", "field"]


def _store_rows(points: DataFrame) -> DataFrame:
    return points.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in POINT_STORE],
    )


def store_rows_from_points(
    points: DataFrame,
    batch_id,
    partition_col: str | None = "source_partition",
    offset_col: str | None = "source_offset",
) -> DataFrame:
    """Flat points (with ``sensor``) as store rows of one write batch.

    ``batch_id`` is a number or a column.  The source position, when given,
    orders the rows inside the batch.
    """
    batch = batch_id if not isinstance(batch_id, int) else F.lit(batch_id)
    return _store_rows(
        points.select(
            "measurement",
            "time",
            F.create_map(F.lit("sensor"), F.col("sensor")).alias("tags"),
            "field",
            "value_double",
            "value_long",
            batch.cast("long").alias("batch_id"),
            (F.col(partition_col) if partition_col else F.lit(None)).alias("source_partition"),
            (F.col(offset_col) if offset_col else F.lit(None)).alias("source_offset"),
        )
    )


def append_to_store(rows: DataFrame, store_path: str, writer: str = "main") -> None:
    """Append store rows, partitioned by measurement and UTC date.

    Each concurrent writer (for example the readings and the smoke query)
    appends under its own ``writer=<name>`` folder, so their output commits
    never share a temporary folder; readers see all writers as one table.

    Rows are range-partitioned on (measurement, date, time) first: each
    write task then covers one contiguous stretch of time and writes one or
    two files, instead of every task writing a small file into every date,
    and a busy date is still split over several tasks.
    """
    (
        _store_rows(rows)
        .withColumn("date", utc_day(F.col("time")))
        .repartitionByRange(*PARTITION_COLUMNS, "time")
        .write.mode("append")
        .partitionBy(*PARTITION_COLUMNS)
        .parquet(f"{store_path.rstrip('/')}/writer={writer}")
    )


def write_changed_points(points: DataFrame, store_path: str, writer: str = "main") -> None:
    """Append the points that the store does not show yet, as one newer batch.

    Running it again with the same points writes nothing.  Only the measurements
    of ``points`` are read from the store.
    """
    spark = points.sparkSession
    measurements = [row.measurement for row in points.select("measurement").distinct().collect()]
    stored = latest_points(read_store(spark, store_path).where(F.col("measurement").isin(measurements)))
    columns = [*POINT_KEY, "value_double", "value_long"]
    same = reduce(and_, [points[name].eqNullSafe(stored[name]) for name in columns])
    changed = points.join(stored, same, "left_anti")
    if not changed.isEmpty():
        append_to_store(store_rows_from_points(changed, next_batch_id(spark, store_path), None, None), store_path, writer)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def read_store(
    spark: SparkSession,
    store_path: str,
    start=None,
    end=None,
) -> DataFrame:
    """Stored rows (every write, not yet reduced), in store columns.

    ``start`` and ``end`` (instants, end exclusive) limit the rows by point
    time; they also bound the ``date`` partition column, so only the
    matching date folders are listed and read.
    """
    if not _exists(spark, store_path):
        return spark.createDataFrame([], POINT_STORE)
    schema = T.StructType(
        POINT_STORE.fields
        + [T.StructField("writer", T.StringType()), T.StructField("date", T.DateType())]
    )
    raw = spark.read.schema(schema).option("basePath", store_path).parquet(store_path)
    if start is not None:
        raw = raw.where((F.col("date") >= utc_day(F.lit(start).cast("timestamp"))) & (F.col("time") >= F.lit(start)))
    if end is not None:
        raw = raw.where((F.col("date") <= utc_day(F.lit(end).cast("timestamp"))) & (F.col("time") < F.lit(end)))
    return raw.select(*STORE_COLUMNS)


def latest_points(rows: DataFrame, keep_store_columns: bool = False) -> DataFrame:
    """One row per (measurement, sensor, time, field): the last write.

    ``sensor`` is ``tags['sensor']``, null when absent.  The last write has
    the greatest ``(batch_id, source_partition, source_offset)``; exact ties
    go to the greater ``value_double`` (null lowest, NaN highest), then
    ``value_long``.  ``max_by`` is combined map-side, so a hot point key is
    reduced in every task before the shuffle.
    """
    flat = rows.withColumn("sensor", F.col("tags").getItem("sensor"))
    order = F.struct(
        "batch_id", "source_partition", "source_offset", "value_double", "value_long"
    )
    payload = F.struct("tags", "value_double", "value_long", "batch_id", "source_partition", "source_offset")
    picked = flat.groupBy(*POINT_KEY).agg(F.max_by(payload, order).alias("p"))
    columns = [
        "measurement",
        "time",
        "sensor",
        "field",
        F.col("p.value_double").alias("value_double"),
        F.col("p.value_long").alias("value_long"),
        F.col("p.batch_id").alias("batch_id"),
    ]
    if keep_store_columns:
        columns += [
            F.col("p.tags").alias("tags"),
            F.col("p.source_partition").alias("source_partition"),
            F.col("p.source_offset").alias("source_offset"),
        ]
    return picked.select(*columns)


def next_batch_id(spark: SparkSession, store_path: str) -> int:
    """One more than the greatest batch id in the store (0 for a new store)."""
    top = read_store(spark, store_path).agg(F.max("batch_id").alias("m")).first()["m"]
    return 0 if top is None else int(top) + 1


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def _date_folders(spark: SparkSession, store_path: str, first, last) -> list[str]:
    """Folders ``writer=*/measurement=*/date=D`` with ``first <= D <= last``."""
    fs, Path = _hadoop_fs(spark, store_path)
    found = []
    for writer in fs.listStatus(Path(store_path)):
        if not writer.isDirectory() or not writer.getPath().getName().startswith("writer="):
            continue
        for measurement in fs.listStatus(writer.getPath()):
            if not measurement.isDirectory():
                continue
            for date in fs.listStatus(measurement.getPath()):
                name = date.getPath().getName()
                if not date.isDirectory() or not name.startswith("date="):
                    continue
                day = name.split("=", 1)[1]
                if (first is None or day >= first) and (last is None or day <= last):
                    found.append(date.getPath().toString())
    return found


def compact_store(spark: SparkSession, store_path: str, start=None, end=None) -> str:
    """Rewrite stored rows so each point is stored once; returns the store path.

    With ``start`` or ``end`` given, only the UTC date folders from the day of
    ``start`` through the day of ``end`` are rewritten, each one whole.  The compacted rows are
    written and committed in a staging folder first, then moved into the
    store as a new writer folder; only after that are the files that were read
    moved aside to ``<store>.replaced-<id>`` (kept for the operator to remove
    after checking).  At every moment a reader sees every point: at worst a
    point is stored twice with the same write sequence, which reads the same.
    """
    fs, Path = _hadoop_fs(spark, store_path)
    root = store_path.rstrip("/")
    if not fs.exists(Path(root)):
        return store_path
    if start is not None or end is not None:
        bounds = spark.range(1).select(
            (utc_day(F.lit(start).cast("timestamp")) if start is not None else F.lit(None)).cast("string").alias("a"),
            (utc_day(F.lit(end).cast("timestamp")) if end is not None else F.lit(None)).cast("string").alias("b"),
        ).first()
        first, last = bounds["a"], bounds["b"]
    else:
        first = last = None
    old_folders = _date_folders(spark, root, first, last)
    if not old_folders:
        return store_path
    rows = read_store(spark, root)
    if first is not None:
        rows = rows.where(utc_day(F.col("time")) >= F.lit(first).cast("date"))
    if last is not None:
        rows = rows.where(utc_day(F.col("time")) <= F.lit(last).cast("date"))
    kept = latest_points(rows, keep_store_columns=True)
    token = uuid.uuid4().hex[:12]
    writer = f"compacted-{token}"
    staging = f"{root}.compacting-{token}"
    append_to_store(kept.select(*STORE_COLUMNS), staging, writer=writer)
    if not fs.rename(Path(f"{staging}/writer={writer}"), Path(f"{root}/writer={writer}")):
        raise OSError(f"could not move the compacted rows into the store: {store_path}")
    aside = f"{root}.replaced-{token}"
    # Files that a live job has added since the read are in no compacted row: they stay.
    read_folders = set(old_folders)
    for name in rows.inputFiles():
        file = Path(spark.sparkContext._jvm.java.net.URI(name))
        if file.getParent().toString() not in read_folders:
            continue
        path = file.toString()
        target = Path(f"{aside}/{path[path.index('/writer=') + 1 :]}")
        fs.mkdirs(target.getParent())
        if not fs.rename(file, target):
            raise OSError(f"could not move an old file aside: {path}")
    return store_path
