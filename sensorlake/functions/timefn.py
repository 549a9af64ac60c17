"""Time expressions that do not depend on the session time zone.

Points and windows are defined on UTC instants.  Spark's ``to_date`` and
``date_trunc`` follow the session time zone, so UTC days are computed from the
instant's microseconds instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp (floor for sub-ms parts)."""
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def hour_start(ts: Column) -> Column:
    """The start of the instant's UTC hour."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_day_end(ts: Column) -> Column:
    """The exclusive end of the instant's UTC day: the next UTC midnight."""
    days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)) + F.lit(1)
    return F.timestamp_micros(days.cast("long") * F.lit(MICROS_PER_DAY))


def truncate_ms(ts: Column) -> Column:
    """Drop sub-millisecond digits, as millisecond-precision systems store them."""
    return F.timestamp_millis(F.unix_millis(ts))
