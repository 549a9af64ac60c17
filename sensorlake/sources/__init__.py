"""Readers at the edge of the library: topics, the lookup table, landed tables."""

from sensorlake.sources.tables import read_table, stream_table
from sensorlake.sources.topics import read_topic, readings_source, smoke_source
from sensorlake.sources.pressure import pressure_table, read_schema_registry

__all__ = [
    "read_table",
    "stream_table",
    "read_topic",
    "readings_source",
    "smoke_source",
    "pressure_table",
    "read_schema_registry",
]
