"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorlake.session import new_work_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame once and read it back.

    What follows starts from the files: nothing is computed twice, and an
    executor lost later costs no more than a read.
    """
    spark = frame.sparkSession
    path = f"{new_work_dir(spark, name)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
