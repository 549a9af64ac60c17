"""Sensor ids: the text spellings devices send, and the integer lookup key.

Devices send the sensor id as text.  The lookup table is keyed by a signed
32-bit integer, and a text is a key only if all of it is an optional sign and
ASCII digits, in range.  Leading zeros and a plus sign are fine ("007" and
"+7" are both 7); spaces, line ends, decimals, letters and other scripts'
digits are not.  Everything here is a built-in column expression.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text: optional sign, then one or more ASCII digits.  \A and \z anchor
# the true start and end (Java's `$` would also match before a final newline).
SIGNED_DIGITS = r"\A[+-]?[0-9]+\z"


def is_signed_digits(sensor_id: Column) -> Column:
    """True when the whole text is an optional sign and ASCII digits."""
    return sensor_id.rlike(SIGNED_DIGITS)


def sensor_key(sensor_id: Column) -> Column:
    """The int32 lookup key of a sensor id text; null if it has none.

    The pattern check runs first because a bare cast would accept padding
    (" 7") and decimals ("7.0"); the cast then rejects values out of range.
    """
    return F.when(is_signed_digits(sensor_id), sensor_id.try_cast("int"))


def invalid_reason(sensor_id: Column) -> Column:
    """Why a sensor id has no key: 'null', 'out_of_range' or 'not_integer'.

    Null for ids that parse.
    """
    return (
        F.when(sensor_id.isNull(), F.lit("null"))
        .when(~is_signed_digits(sensor_id), F.lit("not_integer"))
        .when(sensor_id.try_cast("int").isNull(), F.lit("out_of_range"))
    )
