"""Event time with a bounded out-of-order delay.

Readings carry the time they were measured; alerts the time they arrived.
Each stream declares that column as event time, and the watermark trails the
greatest event time seen by the delay bound (5 seconds by default).  A
watermark alone drops nothing: only a stateful step after it (a window) treats
rows behind it as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

DEFAULT_DELAY = "5 seconds"


def readings_event_time(readings: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Declare ``reading_timestamp`` as event time."""
    return readings.withWatermark("reading_timestamp", delay)


def alerts_event_time(alerts: DataFrame, delay: str = DEFAULT_DELAY) -> DataFrame:
    """Declare ``alert_ts`` as event time."""
    return alerts.withWatermark("alert_ts", delay)
