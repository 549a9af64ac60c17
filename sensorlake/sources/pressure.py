"""The pressure lookup table and the writer-schema registry.

The lookup table lives in a relational database and changes while jobs run.
``pressure_table`` reads it over JDBC (split on the key for parallel reads) or,
for offline runs, from a landed table with the same columns.  A failed read
raises, which fails the batch; a streaming batch is then retried from its
checkpoint rather than writing pressures of 0.0 that look like real misses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.sources.tables import read_table

PRESSURE_COLUMNS = ["sensor_id", "pressure", "version", "updated_at"]


def _conform(table: DataFrame) -> DataFrame:
    cols = []
    for field in schemas.SENSOR_PRESSURE:
        if field.name in table.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return table.select(*cols)


def pressure_table(
    spark: SparkSession,
    *,
    jdbc_url: str | None = None,
    dbtable: str = "sensor_pressure",
    jdbc_properties: dict[str, str] | None = None,
    num_partitions: int | None = None,
    key_bounds: tuple[int, int] | None = None,
    query_timeout_s: int = 5,
    tables_dir: str | None = None,
    table: str = "sensor_pressure",
) -> DataFrame:
    """Read the lookup table as ``sensor_id, pressure, version, updated_at``.

    Over JDBC, ``num_partitions`` with ``key_bounds`` splits the read into key
    ranges so a large table is fetched by many tasks; ``query_timeout_s``
    bounds each statement as the live lookup bounded each request.
    """
    if jdbc_url:
        reader = (
            spark.read.format("jdbc")
            .option("url", jdbc_url)
            .option("dbtable", dbtable)
            .option("queryTimeout", str(query_timeout_s))
        )
        for key, value in (jdbc_properties or {}).items():
            reader = reader.option(key, value)
        if num_partitions and key_bounds:
            reader = (
                reader.option("partitionColumn", "sensor_id")
                .option("lowerBound", str(key_bounds[0]))
                .option("upperBound", str(key_bounds[1]))
                .option("numPartitions", str(num_partitions))
            )
        return _conform(reader.load())
    if not tables_dir:
        raise ValueError("give jdbc_url or tables_dir")
    return _conform(read_table(spark, tables_dir, table))


def read_schema_registry(spark: SparkSession, tables_dir: str) -> dict[int, str]:
    """Writer schemas by id, as ``{schema_id: schema_json}``.

    The registry holds one row per schema version, a handful in total, so it is
    read once on the driver and shipped to tasks with the decoder instead of
    being fetched per record.
    """
    rows = read_table(spark, tables_dir, "schema_registry").select("schema_id", "schema").collect()
    return {int(r["schema_id"]): r["schema"] for r in rows}
