"""Retention: points older than a cutoff are replaced by hourly summaries.

Summaries lie beside the store in ``<store>.hourly``, one folder ``until=<epoch ms>``
per run.  Renaming that folder into place is the only moment at which anything
changes for a reader: from then on points before the cutoff no longer count and
their summaries do.  Wherever a run is stopped, each point is read once, either
itself or within one summary, and the next run finishes the work.

A point written for an hour that is summarised already does not change its summary,
so the cutoff belongs well behind the latest points that may still arrive.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.timefn import hour_start
from sensorlake.sinks.point_store import _date_folders, _hadoop_fs, latest_points, read_store

RETAINED = (
    "measurement string, sensor string, time timestamp, field string, resolution string, "
    "value_double double, value_long bigint, points bigint, lowest double, highest double"
)
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
_HOUR = dt.timedelta(hours=1)


def hourly_summaries(points: DataFrame) -> DataFrame:
    """One row per measurement, sensor, field and UTC hour, stamped with the hour's end.

    ``value_double`` is the mean (NaN if any value is), ``lowest`` and ``highest``
    leave NaN out, ``value_long`` is the sum, and ``points`` counts all points, those
    without a value too.
    """
    number = F.when(~F.isnan("value_double"), F.col("value_double"))
    return (
        points.groupBy("measurement", "sensor", "field", hour_start(F.col("time")).alias("hour"))
        .agg(
            F.avg("value_double").alias("value_double"),
            F.sum("value_long").alias("value_long"),
            F.count(F.lit(1)).alias("points"),
            F.min(number).alias("lowest"),
            F.max(number).alias("highest"),
        )
        .withColumn("time", F.col("hour") + F.expr("INTERVAL 1 HOUR"))
        .withColumn("resolution", F.lit("hour"))
        .select(*_names())
    )


def summarise_before(spark: SparkSession, store_path: str, cutoff: dt.datetime) -> None:
    """Replace the store's points before ``cutoff``, a full UTC hour, by hourly summaries.

    Only what lies between the last cutoff and this one is read.  The date folders
    that hold nothing newer are then moved to ``<store>.replaced-<id>``, for the operator
    to remove; the folder of the cutoff's own day stays until a later run.
    """
    if (cutoff - _EPOCH) % _HOUR:
        raise ValueError(f"the cutoff is not a full UTC hour: {cutoff}")
    root = store_path.rstrip("/")
    fs, Path = _hadoop_fs(spark, root)
    done = summarised_until(spark, root)
    token = uuid.uuid4().hex[:12]
    if done is None or done < cutoff:
        staging = f"{root}.summarising-{token}"
        hourly_summaries(latest_points(read_store(spark, root, start=done, end=cutoff))).write.parquet(staging)
        fs.mkdirs(Path(f"{root}.hourly"))
        if not fs.rename(Path(staging), Path(f"{root}.hourly/until={(cutoff - _EPOCH) // dt.timedelta(milliseconds=1)}")):
            raise OSError(f"could not move the summaries into place: {store_path}")
        done = cutoff
    if fs.exists(Path(root)):
        last_whole_day = (done.astimezone(dt.timezone.utc) - dt.timedelta(days=1)).date().isoformat()
        for folder in _date_folders(spark, root, None, last_whole_day):
            target = Path(f"{root}.replaced-{token}/{folder[folder.index('/writer=') + 1 :]}")
            fs.mkdirs(target.getParent())
            if not fs.rename(Path(folder), target):
                raise OSError(f"could not move old points aside: {folder}")


def summarised_until(spark: SparkSession, store_path: str) -> dt.datetime | None:
    """The cutoff up to which points are summarised, none if none are."""
    folder = f"{store_path.rstrip('/')}.hourly"
    fs, Path = _hadoop_fs(spark, folder)
    if not fs.exists(Path(folder)):
        return None
    cutoffs = [int(entry.getPath().getName().removeprefix("until=")) for entry in fs.listStatus(Path(folder))]
    return _EPOCH + dt.timedelta(milliseconds=max(cutoffs)) if cutoffs else None


def read_retained(spark: SparkSession, store_path: str) -> DataFrame:
    """The store with ``resolution`` 'raw' for points and 'hour' for summaries."""
    done = summarised_until(spark, store_path)
    raw = latest_points(read_store(spark, store_path, start=done)).select(
        "measurement", "sensor", "time", "field", F.lit("raw").alias("resolution"), "value_double", "value_long",
        F.lit(None).cast("long").alias("points"),
        F.lit(None).cast("double").alias("lowest"),
        F.lit(None).cast("double").alias("highest"),
    )
    if done is None:
        return raw
    return raw.unionByName(spark.read.schema(RETAINED).parquet(f"{store_path.rstrip('/')}.hourly").select(*_names()))


def _names() -> list[str]:
    return [column.split()[0] for column in RETAINED.split(", ")]
