"""Text renderings of readings and numbers, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.schemas import READING_FIELDS

# JSON options for reading text: every field is written, nulls included, and
# instants are ISO-8601 in UTC with milliseconds and an explicit offset.
JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timeZone": "UTC",
}


def reading_json(
    reading_id: Column,
    reading_guid: Column,
    reading_timestamp: Column,
    reading_value: Column,
    reading_description: Column,
    sensor_id: Column,
) -> Column:
    """One line of JSON with the six reading fields, in schema order."""
    fields = [reading_id, reading_guid, reading_timestamp, reading_value, reading_description, sensor_id]
    return F.to_json(
        F.struct(*[c.alias(n) for c, n in zip(fields, READING_FIELDS)]),
        JSON_OPTIONS,
    )


# Longest significant-digit count any double needs to read back exactly.
_MAX_DIGITS = 17
_SCI = r"^(-?)([0-9])\.?([0-9]*)e([+-][0-9]+)$"


def with_double_text(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Add ``out_col``: a finite double as the shortest decimal that reads back.

    The format is the one time-series line protocol and Java use: at least
    one digit after the point (``21.5``, ``0.0``, ``-999.0``), and E notation
    (``1.0E7``, ``9.9E-4``) when the magnitude is at least 1e7 or below 1e-3.
    Null, NaN and infinite values give null.

    Candidates with 1, 2, ... 17 significant digits are formatted and parsed
    back; ``coalesce`` stops at the first that round-trips, so typical values
    cost a few tries.  The work is split over three projections so each stays
    small enough for whole-stage code generation.
    """
    value = F.col(value_col)
    finite = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    candidates = []
    for width in range(1, _MAX_DIGITS + 1):
        text = F.format_string(f"%.{width - 1}e", value)
        candidates.append(F.when(text.cast("double") == value, text))
    staged = df.withColumn("__sci", F.when(finite, F.coalesce(*candidates)))

    sci = F.col("__sci")
    mantissa = F.concat(F.regexp_extract(sci, _SCI, 2), F.regexp_extract(sci, _SCI, 3))
    stripped = F.regexp_replace(mantissa, "0+$", "")
    staged = staged.withColumn("__sign", F.regexp_extract(sci, _SCI, 1)).withColumn(
        "__digits", F.when(stripped == "", F.lit("0")).otherwise(stripped)
    )
    staged = staged.withColumn(
        "__exp",
        F.when(F.col("__digits") == "0", F.lit(0)).otherwise(F.regexp_extract(sci, _SCI, 4).cast("int")),
    )

    sign, digits, exponent = F.col("__sign"), F.col("__digits"), F.col("__exp")
    n = F.length(digits)
    one = F.lit(1)
    sci_fraction = F.when(n > 1, digits.substr(F.lit(2), n - one)).otherwise(F.lit("0"))
    scientific = F.concat(
        sign, digits.substr(one, one), F.lit("."), sci_fraction, F.lit("E"), exponent.cast("string")
    )
    int_len = exponent + one
    int_part = F.when(
        n <= int_len, F.concat(digits, F.repeat(F.lit("0"), int_len - n))
    ).otherwise(digits.substr(one, int_len))
    fraction = F.when(n > int_len, digits.substr(int_len + one, n - int_len)).otherwise(F.lit("0"))
    above_one = F.concat(sign, int_part, F.lit("."), fraction)
    below_one = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - one), digits)
    plain = F.when(exponent >= 0, above_one).otherwise(below_one)
    use_plain = (exponent >= -3) & (exponent < 7)
    text = F.when(sci.isNotNull(), F.when(use_plain, plain).otherwise(scientific))
    return staged.withColumn(out_col, text).drop("__sci", "__sign", "__digits", "__exp")
