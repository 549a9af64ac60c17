"""sensorlake: device-telemetry processing on Apache Spark.

Readings arrive as framed Avro records on a readings topic, smoke alarms as
plain-text sensor ids on a smoke topic, and each sensor's current pressure is
kept in a relational lookup table.  The library turns these into time-series
points (measurement, tags, time, one field) and writes them to a point store,
either continuously with Structured Streaming or as batch jobs over landed
tables.  Every transform is a ``DataFrame -> DataFrame`` function, so the same
code runs on static tables and on streams.

Layout:

* ``sources``   - readers for topics (Kafka or Kafka-shaped files), the lookup
                  table (JDBC or files) and landed tables.
* ``functions`` - column expressions: sensor-key parsing, UTC days, Avro
                  framing and bodies, JSON text, line-protocol numbers.
* ``operators`` - the relational work: de-duplication, alerts, points,
                  lookups, window means, lateness, sketches, frame reports.
* ``sinks``     - the point store table and the line-protocol export.
* ``streaming`` - event time, streaming window means and the long-running jobs.
* ``plans``     - ready-made queries over a folder of tables, one function per
                  query, each taking ``(spark, tables_dir)``.

``python -m sensorlake`` runs the service, backfills, compaction and export
from the command line.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
