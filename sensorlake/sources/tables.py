"""Landed Parquet tables, read as batch tables or as streams.

A folder of landed tables holds one ``<name>.parquet`` per table.  Streams over
such a table read its folder with a file-name filter, because a file source
takes folders, not single files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one landed table."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files of one landed table with a declared schema.

    ``tables_dir/name.parquet`` may be a single file or a folder of files; in
    the first case the stream reads the parent folder filtered to that file.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_folder(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(tables_dir)


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Ask the file system that holds the path, which need not be a local one."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()
