"""Property tests: the Avro codec round-trips, and double text is shortest."""

from __future__ import annotations

import math
import random
import struct
from decimal import Decimal

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.functions import avro
from sensorlake.functions.text import with_double_text

SCHEMA_1 = (
    '{"type":"record","name":"Reading","fields":[{"name":"reading_id","type":"int"},'
    '{"name":"reading_guid","type":["null","string"],"default":null},'
    '{"name":"reading_timestamp","type":{"type":"long","logicalType":"timestamp-millis"}},'
    '{"name":"reading_value","type":["null","double"],"default":null},'
    '{"name":"reading_description","type":["null","string"],"default":null},'
    '{"name":"sensor_id","type":["null","string"],"default":null}]}'
)

text = st.one_of(st.none(), st.text(max_size=300))
records = st.tuples(
    st.integers(-(2**31), 2**31 - 1),
    text,
    st.integers(-(2**62), 2**62),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
    text,
    text,
)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
        return True
    return a == b


@settings(max_examples=500, deadline=None)
@given(records)
def test_encode_then_decode_is_identity(record):
    values = list(record)
    body = avro.Encoder(SCHEMA_1).encode(values)
    decoded = avro.Resolver(SCHEMA_1).decode(body)
    assert all(same(a, b) for a, b in zip(decoded, values))


@settings(max_examples=300, deadline=None)
@given(records, st.integers(min_value=0, max_value=400))
def test_a_cut_body_never_decodes(record, cut):
    body = avro.Encoder(SCHEMA_1).encode(list(record))
    if cut >= len(body):
        return
    try:
        avro.Resolver(SCHEMA_1).decode(body[:cut])
    except avro.AvroError:
        return
    raise AssertionError("a truncated body decoded")


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(records, st.integers(0, 40)), max_size=30))
def test_a_batch_reads_like_its_bodies_one_by_one(batch):
    """Bodies cut short, on purpose, must not disturb their neighbours."""
    encoder, resolver = avro.Encoder(SCHEMA_1), avro.Resolver(SCHEMA_1)
    bodies = [body[: len(body) - cut // 4 if cut % 4 else None] for body, cut in ((encoder.encode(list(r)), cut) for r, cut in batch)]
    side_by_side = resolver.decode_all(pa.array(bodies, pa.binary()))
    for body, together in zip(bodies, side_by_side, strict=True):
        try:
            alone = resolver.decode(body)
        except avro.AvroError:
            alone = None
        assert (alone is None) == (together is None)
        assert alone is None or all(same(a, b) for a, b in zip(alone, together))


def java_style(value: float) -> str:
    """Python's shortest repr re-spelled in line protocol's number format."""
    if value == 0:
        return "-0.0" if math.copysign(1, value) < 0 else "0.0"
    sign, digits, exponent = Decimal(repr(value)).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    power = exponent + len(digits) - 1
    lead = "-" if sign else ""
    if -3 <= power < 7:
        if power >= 0:
            return f"{lead}{text[: power + 1].ljust(power + 1, '0')}.{text[power + 1:] or '0'}"
        return f"{lead}0.{'0' * (-power - 1)}{text}"
    return f"{lead}{text[0]}.{text[1:] or '0'}E{power}"


def test_double_text_matches_shortest_repr(spark):
    rng = random.Random(11)
    values = [struct.unpack("<d", struct.pack("<Q", rng.getrandbits(64)))[0] for _ in range(5000)]
    values += [round(rng.uniform(-1e4, 1e4), rng.randint(0, 7)) for _ in range(5000)]
    values = [v for v in values if math.isfinite(v)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    rows = with_double_text(df, "v", "t").collect()
    misses = [(r["v"], r["t"]) for r in rows if r["t"] != java_style(r["v"])]
    # Where two different shortest texts read back to the same double, either
    # one is shortest; everything else must match exactly.
    for value, got in misses:
        assert float(got) == value and len(got.replace("-", "")) == len(java_style(value).replace("-", ""))
    assert len(misses) <= len(values) // 1000
