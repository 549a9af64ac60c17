"""The long-running telemetry jobs.

* readings job: the readings topic is decoded once per micro-batch; each
  batch writes temperature points (at the reading's time) and pressure points
  (looked up against the lookup table as it stands for that batch, at the
  arrival time) to the point store, and undecodable records to a quarantine.
* smoke job: every smoke message becomes an alert of count 1 and a point.

Both are ``foreachBatch`` queries with their own checkpoint location.  The
point store keeps the last write per point, ordered by (generation, source
partition, source offset), so a replayed batch rewrites identical points and
readers see no change; the quarantine and landed tables skip records already
present.  A job resumes from the committed offsets of its checkpoint.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorlake.functions.timefn import utc_day
from sensorlake.operators.alerts import smoke_alerts
from sensorlake.operators.frames import decode_records, decoded_readings, quarantine
from sensorlake.operators.lookup import join_pressure, rows_of_batch
from sensorlake.operators.points import pressure_points, smoke_points, temperature_points
from sensorlake.sinks.line_protocol import REJECT_COLUMNS, send_lines_in_order, with_lines
from sensorlake.sinks.point_store import append_to_store, store_rows_from_points
from sensorlake.sources.topics import smoke_messages
from sensorlake.streaming.event_time import alerts_event_time
from sensorlake.streaming.landing import append_new_records

RECORD_POSITION = ["partition", "offset"]


@dataclass
class JobPaths:
    """Where a job writes: point store, quarantine and checkpoint root."""

    store: str
    quarantine: str
    checkpoints: str


def start_batch_query(
    stream: DataFrame, handle, checkpoint: str, available_now: bool, name: str, output_mode: str = "append"
) -> StreamingQuery:
    """Start a ``foreachBatch`` query with its own checkpoint location.

    The query is named ``name``, with a suffix when a query of that name is
    already running in the session (two runs of one job side by side).
    """
    if name in {query.name for query in stream.sparkSession.streams.active}:
        name = f"{name}-{uuid.uuid4().hex[:8]}"
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


#: Takes a batch's points, with their record's partition and offset, and the name of the job.
WritePoints = Callable[[DataFrame, str], None]


def to_store(paths: JobPaths, generation: int = 0) -> WritePoints:
    """Write points to the job's point store."""

    def write(points: DataFrame, writer: str) -> None:
        append_to_store(store_rows_from_points(points, generation, "partition", "offset"), paths.store, writer)

    return write


def to_database(make_transport: Callable[[], Callable[[bytes], None]], rejects: str) -> WritePoints:
    """Send points to the time-series database as line protocol, in gzip chunks.

    A failed send fails the batch, which is then sent again as a whole.  Points
    that have no line go to the ``rejects`` table with the reason, each once.
    """

    def write(points: DataFrame, writer: str) -> None:
        judged = with_lines(points).persist()
        try:
            send_lines_in_order(judged.where("reason is null"), make_transport)
            rejected = judged.where("reason is not null").select(*RECORD_POSITION, *REJECT_COLUMNS)
            append_new_records(rejected, f"{rejects.rstrip('/')}/{writer}", more_keys=("measurement",))
        finally:
            judged.unpersist()

    return write


def readings_batch_handler(
    paths: JobPaths,
    writer_schemas: Callable[[], dict[int, str]],
    *,
    temperature: bool = True,
    pressure_table: Callable[[], DataFrame] | None = None,
    generation: int = 0,
    max_broadcast_rows: int = 2_000_000,
    write: WritePoints | None = None,
):
    """The per-batch work of the readings job, on records as they arrived.

    Points go to the job's store, or to ``write`` if given.

    ``writer_schemas`` and ``pressure_table`` are called once per batch: a
    schema registered while the job runs decodes from the next batch on,
    and table changes count from there too.  A failed read fails the batch, which is retried from
    the checkpoint, instead of producing false misses.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch.dropDuplicates(RECORD_POSITION), writer_schemas(), keep=["value"]).persist()
        try:
            readings = decoded_readings(decoded)
            outputs = []
            if temperature:
                outputs.append(temperature_points(readings, carry=RECORD_POSITION))
            if pressure_table is not None:
                looked_up = join_pressure(readings, rows_of_batch(pressure_table(), readings), max_broadcast_rows)
                outputs.append(pressure_points(looked_up, carry=RECORD_POSITION))
            if outputs:
                points = outputs[0]
                for more in outputs[1:]:
                    points = points.unionByName(more)
                (write or to_store(paths, generation))(points, "readings")
            append_new_records(quarantine(decoded), paths.quarantine)
        finally:
            decoded.unpersist()

    return handle


def smoke_alert_stream(records: DataFrame) -> DataFrame:
    """Smoke-topic records as alerts with event time declared."""
    return alerts_event_time(smoke_alerts(smoke_messages(records)))


def smoke_batch_handler(paths: JobPaths, generation: int = 0, write: WritePoints | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        alerts = batch.dropDuplicates(RECORD_POSITION)
        points = smoke_points(alerts, carry=RECORD_POSITION)
        (write or to_store(paths, generation))(points, "smoke")

    return handle


def start_readings_job(
    records: DataFrame,
    writer_schemas: Callable[[], dict[int, str]],
    paths: JobPaths,
    *,
    temperature: bool = True,
    pressure_table: Callable[[], DataFrame] | None = None,
    available_now: bool = False,
    generation: int = 0,
    name: str = "readings_points",
    write: WritePoints | None = None,
) -> StreamingQuery:
    """Start the readings query (temperature and/or pressure points)."""
    handle = readings_batch_handler(
        paths, writer_schemas, temperature=temperature, pressure_table=pressure_table, generation=generation, write=write
    )
    return start_batch_query(records, handle, f"{paths.checkpoints}/readings", available_now, name)


def start_smoke_job(
    records: DataFrame,
    paths: JobPaths,
    *,
    available_now: bool = False,
    generation: int = 0,
    name: str = "smoke_points",
    write: WritePoints | None = None,
) -> StreamingQuery:
    """Start the smoke query: one alert point per smoke message."""
    stream = smoke_alert_stream(records)
    return start_batch_query(stream, smoke_batch_handler(paths, generation, write), f"{paths.checkpoints}/smoke", available_now, name)


def run_telemetry_job(
    reading_records: DataFrame,
    smoke_records: DataFrame,
    writer_schemas: Callable[[], dict[int, str]],
    pressure_table: Callable[[], DataFrame],
    paths: JobPaths,
    *,
    available_now: bool = False,
    generation: int = 0,
    write: WritePoints | None = None,
) -> None:
    """The whole service: start both queries and wait on them.

    One read and decode of each readings batch feeds temperature and
    pressure points; smoke messages run as a second query.  With
    ``available_now`` both stop once the input present at start is consumed.
    Points go to the store, or to ``write`` if given (see ``to_database``).
    """
    queries = [
        start_readings_job(
            reading_records,
            writer_schemas,
            paths,
            pressure_table=pressure_table,
            available_now=available_now,
            generation=generation,
            write=write,
        ),
        start_smoke_job(smoke_records, paths, available_now=available_now, generation=generation, write=write),
    ]
    try:
        # Waiting raises a query's error, so neither runs on without the other.
        while any(query.isActive for query in queries):
            for query in queries:
                query.awaitTermination(1)
    finally:
        for query in queries:
            if query.isActive:
                query.stop()
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def backfill_points(
    reading_records: DataFrame,
    smoke_records: DataFrame,
    writer_schemas: Callable[[], dict[int, str]],
    pressure_table: Callable[[], DataFrame],
    paths: JobPaths,
    *,
    generation: int = 0,
) -> None:
    """Write the points of landed topic records as one batch.

    Runs the streaming jobs' own per-batch work on static tables, so a
    backfill writes exactly the points the live jobs would have written;
    the point store's write sequence makes re-running it harmless.
    """
    readings = readings_batch_handler(paths, writer_schemas, pressure_table=pressure_table, generation=generation)
    smoke = smoke_batch_handler(paths, generation)
    # The two parts write to separate writer folders, so they run side by
    # side as concurrent Spark jobs, as the two live queries do.
    with ThreadPoolExecutor(max_workers=2) as pool:
        parts = [
            pool.submit(readings, reading_records, 0),
            pool.submit(smoke, smoke_alert_stream(smoke_records), 0),
        ]
        for part in parts:
            part.result()


def land_decoded_readings(
    records: DataFrame,
    writer_schemas: Callable[[], dict[int, str]],
    landed: str,
    quarantine_path: str,
    checkpoint: str,
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Land the readings topic as a decoded table partitioned by UTC date.

    Each record lands once, even when a batch is replayed after a restart;
    undecodable records go to the quarantine table, also once.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_records(batch.dropDuplicates(RECORD_POSITION), writer_schemas(), keep=["value"]).persist()
        try:
            rows = decoded_readings(decoded).withColumn("date", utc_day(F.col("reading_timestamp")))
            append_new_records(rows, landed, partition_by=["date"])
            append_new_records(quarantine(decoded), quarantine_path)
        finally:
            decoded.unpersist()

    return start_batch_query(records, handle, checkpoint, available_now, "land_decoded_readings")


def land_stream(
    stream: DataFrame,
    target: str,
    checkpoint: str,
    *,
    partition_col: str,
    offset_col: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = False,
    name: str = "land",
) -> StreamingQuery:
    """Land a keyed stream as a table, each record once.

    ``transform`` runs on every micro-batch (as a batch DataFrame) before the
    idempotent append, which is where per-batch work such as re-reading a
    lookup table belongs.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform else batch
        append_new_records(rows, target, partition_col=partition_col, offset_col=offset_col)

    return start_batch_query(stream, handle, checkpoint, available_now, name)


def write_downsampled_points(
    window_means: DataFrame,
    store: str,
    checkpoint: str,
    *,
    generation: int = 0,
    available_now: bool = False,
) -> StreamingQuery:
    """Write closed window means as temperature points to a point store.

    Each mean becomes a point at the window end.  A replayed batch rewrites
    the same points with the same sequence, so the store reads unchanged.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        points = temperature_points(batch, carry=())
        append_to_store(store_rows_from_points(points, generation, None, None), store, "downsample")

    return start_batch_query(window_means, handle, checkpoint, available_now, "downsample_points")


def append_stream_table(
    stream: DataFrame, target: str, checkpoint: str, *, available_now: bool = False
) -> StreamingQuery:
    """Append a stream's rows to a Parquet table in append output mode.

    The file sink's commit log makes the output exactly-once across restarts.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
