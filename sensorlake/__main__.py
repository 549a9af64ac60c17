"""Command-line entry points, for ``spark-submit`` or ``python -m sensorlake``.

    telemetry     run the streaming service: topics -> point store (runs until stopped)
    backfill      write the points of landed topic tables once, as a batch
    compact       compact the point store, optionally for a time range only
    export-lines  write the store's latest points as gzip line-protocol files,
                  and the points lines cannot express to a rejects table
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sensorlake")
    commands = parser.add_subparsers(dest="command", required=True)

    telemetry = commands.add_parser("telemetry", help="run the streaming telemetry service")
    telemetry.add_argument("--bootstrap-servers", required=True)
    telemetry.add_argument("--readings-topic", default="plant.sensor.readings.v1")
    telemetry.add_argument("--smoke-topic", default="plant.smoke.alerts")
    telemetry.add_argument("--registry-dir", required=True, help="folder holding schema_registry.parquet")
    telemetry.add_argument("--jdbc-url", required=True, help="database holding the pressure table")
    telemetry.add_argument("--pressure-table", default="sensor_pressure")
    telemetry.add_argument("--jdbc-option", action="append", default=[], metavar="NAME=VALUE",
                           help="option of the database connection, such as user=... or driver=...; may repeat")
    telemetry.add_argument("--jdbc-password-env", help="environment variable that holds the database password")
    telemetry.add_argument("--jdbc-partitions", type=int, help="read the pressure table with this many connections")
    telemetry.add_argument("--jdbc-key-bounds", type=int, nargs=2, metavar=("LOW", "HIGH"), help="range of sensor keys to split")
    telemetry.add_argument("--generation", type=int, default=0, help="at least that of any backfill whose points may be rewritten")
    telemetry.add_argument("--store", required=True)
    telemetry.add_argument("--quarantine", required=True)
    telemetry.add_argument("--checkpoints", required=True)

    backfill = commands.add_parser("backfill", help="write points of landed topic tables")
    backfill.add_argument("--tables-dir", required=True)
    backfill.add_argument("--store", required=True)
    backfill.add_argument("--quarantine", required=True)
    backfill.add_argument("--generation", type=int, default=0)

    compact = commands.add_parser("compact", help="store each point once")
    compact.add_argument("--store", required=True)
    compact.add_argument("--start", help="first instant to compact, e.g. 2026-11-01T00:00:00Z")
    compact.add_argument("--end", help="instant to compact up to")

    export = commands.add_parser("export-lines", help="export the latest points as line protocol")
    export.add_argument("--store", required=True)
    export.add_argument("--lines", required=True, help="folder for the gzip text files")
    export.add_argument("--rejects", required=True, help="folder for the rejected points")
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"sensorlake-{args.command}").getOrCreate()

    from sensorlake.sinks import line_protocol
    from sensorlake.sinks.point_store import compact_store, latest_points, read_store
    from sensorlake.sources import pressure_table, read_schema_registry, read_topic
    from sensorlake.streaming.jobs import JobPaths, backfill_points, run_telemetry_job

    if args.command == "telemetry":
        paths = JobPaths(args.store, args.quarantine, args.checkpoints)
        options = dict(option.split("=", 1) for option in args.jdbc_option)
        if args.jdbc_password_env:
            options["password"] = os.environ[args.jdbc_password_env]
        run_telemetry_job(
            read_topic(spark, args.readings_topic, bootstrap_servers=args.bootstrap_servers),
            read_topic(spark, args.smoke_topic, bootstrap_servers=args.bootstrap_servers, starting_offsets="earliest"),
            lambda: read_schema_registry(spark, args.registry_dir),
            lambda: pressure_table(
                spark,
                jdbc_url=args.jdbc_url,
                dbtable=args.pressure_table,
                jdbc_properties=options,
                num_partitions=args.jdbc_partitions,
                key_bounds=args.jdbc_key_bounds,
            ),
            paths,
            generation=args.generation,
        )
    elif args.command == "backfill":
        from sensorlake.plans.topics import reading_records, smoke_records

        backfill_points(
            reading_records(spark, args.tables_dir),
            smoke_records(spark, args.tables_dir),
            lambda: read_schema_registry(spark, args.tables_dir),
            lambda: pressure_table(spark, tables_dir=args.tables_dir),
            JobPaths(args.store, args.quarantine, checkpoints=""),
            generation=args.generation,
        )
    elif args.command == "compact":
        compact_store(spark, args.store, args.start, args.end)
    elif args.command == "export-lines":
        points = latest_points(read_store(spark, args.store))
        line_protocol.export_lines(points, args.lines, args.rejects)
    return 0


if __name__ == "__main__":
    sys.exit(main())
