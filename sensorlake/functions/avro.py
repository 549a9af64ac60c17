"""Framed Avro payloads of the readings topic.

A framed payload is byte 0x00, the writer schema id as 4 big-endian bytes, then
one record in Avro binary encoding.  The frame header is split and checked with
built-in column expressions.  Spark has no built-in Avro body codec without
the external Avro package, so the bodies of a whole Arrow batch are read and
written side by side with numpy, one field at a time, in ``mapInArrow``.

The fields of a reading are primitives or unions of them.  A reader schema is
resolved against each writer schema by field name: writer-only fields of any
Avro type are skipped, reader fields the writer lacks become null, and
int/long/float/double promote as Avro allows.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Frame-check outcomes, in the order they are tested.
NULL_VALUE = "null_value"
SHORT_FRAME = "short_frame"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

HEADER_BYTES = 5
# Instants Spark timestamps can hold, in epoch milliseconds: 64 bits of microseconds.
_MS_MIN, _MS_MAX = -(2**63 // 1000), (2**63 - 1) // 1000
_FIXED_SIZES = {"null": 0, "boolean": 1, "float": 4, "double": 8}
_PRIMITIVES = {*_FIXED_SIZES, "int", "long", "string", "bytes"}
# What each reader type can be read from.
_READABLE = {
    "int": {"int"},
    "long": {"int", "long"},
    "double": {"int", "long", "float", "double"},
    "string": {"string", "bytes"},
}

# Reader view of a reading: name -> (Avro primitive it resolves to, nullable).
READING_READER = [
    ("reading_id", "int", False),
    ("reading_guid", "string", True),
    ("reading_timestamp", "long", False),
    ("reading_value", "double", True),
    ("reading_description", "string", True),
    ("sensor_id", "string", True),
]


class AvroError(ValueError):
    """A body that is not one complete record of its writer schema."""


# Ship this module's code with the tasks that run it, so executors decode and
# encode without the package being installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# --------------------------------------------------------------------------
# Frame header, as column expressions.


def frame_magic(value: Column) -> Column:
    return F.substring(value, 1, 1)


def frame_schema_id(value: Column) -> Column:
    """Bytes 1 to 4 as a big-endian integer; null when fewer than 5 bytes."""
    return F.when(
        F.octet_length(value) >= 5,
        F.conv(F.hex(F.substring(value, 2, 4)), 16, 10).cast("bigint"),
    )


def frame_body(value: Column) -> Column:
    return F.substring(value, 6, 2**31 - 1)


def frame_error(value: Column, known_ids: list[int]) -> Column:
    """The first frame-level failure, or null when the body should be decoded."""
    return (
        F.when(value.isNull(), F.lit(NULL_VALUE))
        .when(F.octet_length(value) < 5, F.lit(SHORT_FRAME))
        .when(frame_magic(value) != F.unhex(F.lit("00")), F.lit(BAD_MAGIC))
        .when(~frame_schema_id(value).isin(list(known_ids)), F.lit(UNKNOWN_SCHEMA))
    )


def frame(schema_id: int, body: Column) -> Column:
    """Prefix a body with the frame header of ``schema_id``."""
    header = bytes([0]) + int(schema_id).to_bytes(4, "big")
    return F.when(body.isNotNull(), F.concat(F.unhex(F.lit(header.hex())), body))


# --------------------------------------------------------------------------
# Schemas.


def _linked(spec, named: dict[str, dict], space: str) -> dict:
    """A type as ``{"type": kind, "parts": [types inside it]}``, names replaced by what they stand for."""
    if isinstance(spec, list):
        return {"type": "union", "parts": [_linked(branch, named, space) for branch in spec]}
    kind = spec["type"] if isinstance(spec, dict) else spec
    if isinstance(kind, (dict, list)):
        return _linked(kind, named, space)
    if kind in _PRIMITIVES:
        return {"type": kind}
    if kind == "array":
        return {"type": "blocks", "parts": [_linked(spec["items"], named, space)]}
    if kind == "map":
        return {"type": "blocks", "parts": [{"type": "string"}, _linked(spec["values"], named, space)]}
    if kind in ("record", "enum", "fixed"):
        name = _full_name(spec["name"], spec.get("namespace", space))
        found = named[name] = {"type": kind, "size": spec.get("size"), "parts": []}
        # A record may hold itself, so it is named before its fields are read.
        found["parts"] += [_linked(field["type"], named, name.rpartition(".")[0]) for field in spec.get("fields", [])]
        return found
    name = _full_name(kind, space)
    if name not in named:
        raise ValueError(f"unknown type {name}")
    return named[name]


def _full_name(name: str, space: str) -> str:
    return name if "." in name or not space else f"{space}.{name}"


def record_fields(schema_json: str) -> list[tuple[str, list[dict], bool]]:
    """``(name, branches, is_union)`` for each field of a record schema."""
    schema = json.loads(schema_json)
    if not isinstance(schema, dict) or schema.get("type") != "record":
        raise ValueError("writer schema is not a record")
    types = _linked({"name": "", **schema}, {}, "")["parts"]
    return [
        (field["name"], kind["parts"] if kind["type"] == "union" else [kind], kind["type"] == "union")
        for field, kind in zip(schema["fields"], types)
    ]


# --------------------------------------------------------------------------
# Reading bodies.


def _each(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Every position of the given stretches, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(int(sizes.sum())) + np.repeat(starts - before, sizes)


class Bodies:
    """The bodies of a batch, each with the position up to which it has been read.

    Methods take the rows to advance.  A body that cannot be read on is marked
    in ``bad``; what is read from it afterwards means nothing.
    """

    def __init__(self, values: pa.Array, skip: int = 0):
        # Room behind the last body lets every read stay inside the array.
        padded = pa.concat_arrays([values.cast(pa.binary()), pa.array([bytes(8)], pa.binary())])
        _, offsets, data = padded.buffers()
        offsets = np.frombuffer(offsets, np.int32)[padded.offset :][: len(padded)].astype(np.int64)
        self.data = np.frombuffer(data, np.uint8)
        self.at, self.end = offsets[:-1] + skip, offsets[1:]
        self.bad = np.zeros(len(values), bool)

    def step(self, rows: np.ndarray, sizes) -> np.ndarray:
        """Move past ``sizes`` bytes; where they began."""
        begin = self.at[rows]
        fits = (sizes >= 0) & (sizes <= self.end[rows] - begin)
        self.at[rows] += np.where(fits, sizes, 0)
        self.bad[rows[~fits]] = True
        return begin

    def longs(self, rows: np.ndarray) -> np.ndarray:
        value = np.zeros(len(rows), np.uint64)
        more = np.arange(len(rows))
        for k in range(10):
            byte = self.data[np.minimum(self.step(rows[more], 1), len(self.data) - 1)]
            value[more] |= (byte & 0x7F).astype(np.uint64) << np.uint64(7 * k)
            if k == 9:  # only one bit of 64 is left
                self.bad[rows[more[byte > 1]]] = True
            more = more[(byte > 0x7F) & ~self.bad[rows[more]]]
            if not len(more):
                break
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def ints(self, rows: np.ndarray) -> np.ndarray:
        value = self.longs(rows)
        self.bad[rows[value != value.astype(np.int32)]] = True
        return value

    def floats(self, rows: np.ndarray, size: int) -> np.ndarray:
        begin = np.minimum(self.step(rows, size), len(self.data) - size)
        return self.data[begin[:, None] + np.arange(size)].view(f"<f{size}")[:, 0]

    def branches(self, rows: np.ndarray, count: int) -> np.ndarray:
        branch = self.longs(rows)
        self.bad[rows[(branch < 0) | (branch >= count)]] = True
        return branch

    def skip(self, kind: dict, rows: np.ndarray) -> None:
        """Read past one value of any type."""
        rows = rows[~self.bad[rows]]
        if not len(rows):
            return
        name = kind["type"]
        if name == "int":
            self.ints(rows)
        elif name in ("long", "enum"):
            self.longs(rows)
        elif name in ("string", "bytes"):
            self.step(rows, self.longs(rows))
        elif name == "record":
            for part in kind["parts"]:
                self.skip(part, rows)
        elif name == "union":
            branch = self.branches(rows, len(kind["parts"]))
            for k, part in enumerate(kind["parts"]):
                self.skip(part, rows[branch == k])
        elif name == "blocks":
            self._skip_blocks(kind["parts"], rows)
        else:
            self.step(rows, kind["size"] if name == "fixed" else _FIXED_SIZES[name])

    def _skip_blocks(self, parts: list[dict], rows: np.ndarray) -> None:
        """Arrays and maps: blocks of items, each led by its count, until a count of 0."""
        while len(rows):
            left = self.longs(rows)
            sized = rows[left < 0]  # the block's size in bytes follows
            self.step(sized, self.longs(sized))
            rows, left = rows[left != 0], left[left != 0]
            items, left = rows[left > 0], left[left > 0]
            while len(items):
                begin = self.at[items]
                for part in parts:
                    self.skip(part, items)
                # Items without bytes, such as nulls, need no further steps.
                on = (left > 1) & (self.at[items] > begin) & ~self.bad[items]
                items, left = items[on], left[on] - 1
            rows = rows[~self.bad[rows]]


class _Values:
    """One reader field of a batch while it is being read."""

    def __init__(self, kind: str, rows: int):
        self.kind = kind
        self.known = np.zeros(rows, bool)
        # Texts are kept as where they begin and how long they are.
        self.value = np.zeros(rows, np.float64 if kind == "double" else np.int64)
        self.size = np.zeros(rows, np.int64)

    def read(self, bodies: Bodies, kind: str, rows: np.ndarray) -> None:
        if kind in ("string", "bytes"):
            self.size[rows] = size = bodies.longs(rows)
            self.value[rows] = bodies.step(rows, size)
        elif kind in ("float", "double"):
            self.value[rows] = bodies.floats(rows, _FIXED_SIZES[kind])
        else:
            self.value[rows] = bodies.ints(rows) if kind == "int" else bodies.longs(rows)
        self.known[rows] = True

    def to_arrow(self, bodies: Bodies, good: np.ndarray) -> pa.Array:
        """The values of the good rows, null elsewhere."""
        known = self.known & good
        if self.kind != "string":
            kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
            return pa.array(np.where(known, self.value, 0), mask=~known).cast(kinds[self.kind])
        size = np.where(known, self.size, 0)
        ends = np.concatenate([[0], np.cumsum(size)]).astype(np.int32)
        text = bodies.data[_each(self.value, size)]
        valid = np.packbits(known, bitorder="little")
        raw = pa.Array.from_buffers(pa.binary(), len(known), [pa.py_buffer(valid), pa.py_buffer(ends), pa.py_buffer(text)])
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:  # bytes that are not UTF-8 stay visible
            return pa.array([None if one is None else one.decode("utf-8", "replace") for one in raw.to_pylist()], pa.string())


class Resolver:
    """Decodes bodies of one writer schema into the fields of a reader schema."""

    def __init__(self, writer_json: str, reader=READING_READER):
        self.reader = reader
        self.fields = record_fields(writer_json)
        wanted = {name: kind for name, kind, _ in reader}
        for name, branches, _ in self.fields:
            if name in wanted and not any(branch["type"] in _READABLE[wanted[name]] for branch in branches):
                raise ValueError(f"field {name!r} cannot resolve to {wanted[name]}")
        missing = {name for name, _, nullable in reader if not nullable} - {name for name, _, _ in self.fields}
        if missing:
            raise ValueError(f"writer lacks required fields {sorted(missing)}")

    def read(self, bodies: Bodies, rows: np.ndarray, values: list[_Values]) -> None:
        """Read the given rows into ``values``, one entry per reader field."""
        target = {name: (into, nullable) for (name, _, nullable), into in zip(self.reader, values)}
        for name, branches, is_union in self.fields:
            branch = bodies.branches(rows, len(branches)) if is_union else np.zeros(len(rows), np.int64)
            for k, kind in enumerate(branches):
                own = rows[(branch == k) & ~bodies.bad[rows]]
                if name not in target:
                    bodies.skip(kind, own)
                    continue
                into, nullable = target[name]
                if kind["type"] in _READABLE[into.kind]:
                    into.read(bodies, kind["type"], own)
                elif kind["type"] != "null" or not nullable:
                    bodies.bad[own] = True

    def decode_all(self, values: pa.Array) -> list[list | None]:
        """The reader's field values of each body, None for a bad one."""
        bodies = Bodies(values)
        columns = [_Values(kind, len(values)) for _, kind, _ in self.reader]
        self.read(bodies, np.arange(len(values)), columns)
        rows = zip(*(column.to_arrow(bodies, ~bodies.bad).to_pylist() for column in columns))
        return [None if bad else list(row) for bad, row in zip(bodies.bad, rows)]

    def decode(self, body: bytes) -> list:
        """The reader's field values of one body, or ``AvroError`` for a bad one."""
        (values,) = self.decode_all(pa.array([body], pa.binary()))
        if values is None:
            raise AvroError("not a complete record of the writer schema")
        return values


# --------------------------------------------------------------------------
# Writing bodies.


def _varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values one after another, and how many each takes."""
    rest = (values.astype(np.int64) << 1 ^ values.astype(np.int64) >> 63).view(np.uint64)
    place = np.arange(max(1, -(-int(rest.max(initial=0)).bit_length() // 7)))
    digits = rest[:, None] >> (place * 7).astype(np.uint64)
    sizes = np.maximum((digits > 0).sum(axis=1), 1)
    coded = (digits & np.uint64(0x7F)).astype(np.uint8) | np.where(place < sizes[:, None] - 1, 0x80, 0).astype(np.uint8)
    return coded[place < sizes[:, None]], sizes


class Encoder:
    """Encodes reader-ordered values as bodies of one writer schema."""

    def __init__(self, writer_json: str, reader=READING_READER):
        self.reader = reader
        source = {name: (k, kind) for k, (name, kind, _) in enumerate(reader)}
        # One step per writer field: (source column or None, kind to write,
        # union index of a value, union index of null; None without a union).
        self.steps = []
        for name, branches, is_union in record_fields(writer_json):
            kinds = [branch["type"] for branch in branches]
            at, kind = source.get(name, (None, None))
            fitting = [k for k, one in enumerate(kinds) if kind and one != "null" and _writable(kind, one)]
            if not fitting and (kind or "null" not in kinds):
                raise ValueError(f"no value for writer field {name!r}")
            value_index = fitting[0] if fitting else None
            null_index = kinds.index("null") if "null" in kinds else None
            self.steps.append((at, kinds[value_index] if fitting else None, value_index, null_index, is_union))

    def encode_columns(self, columns: list[pa.Array]) -> pa.Array:
        """A body per row, null where the values do not fit the writer schema."""
        rows = len(columns[0])
        good, parts = np.ones(rows, bool), []
        for at, kind, value_index, null_index, is_union in self.steps:
            known = np.zeros(rows, bool) if at is None else columns[at].is_valid().to_numpy(zero_copy_only=False)
            if is_union:
                parts.append(_varints(np.where(known, value_index or 0, null_index or 0)))
            if null_index is None:
                good &= known
            if kind is not None:
                parts += _written(columns[at], kind, known, good)
        total = np.sum([sizes for _, sizes in parts], axis=0, dtype=np.int64)
        ends = np.concatenate([[0], np.cumsum(total)])
        out, at = np.empty(ends[-1], np.uint8), ends[:-1].copy()
        for data, sizes in parts:
            out[_each(at, sizes)] = data
            at += sizes
        valid = np.packbits(good, bitorder="little")
        return pa.Array.from_buffers(pa.binary(), rows, [pa.py_buffer(valid), pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(out)])

    def encode(self, values: list) -> bytes:
        """The body for one record, or ``AvroError`` when its values do not fit."""
        kinds = {"int": pa.int64(), "long": pa.int64(), "double": pa.float64(), "string": pa.string()}
        body = self.encode_columns([pa.array([value], kinds[kind]) for value, (_, kind, _) in zip(values, self.reader)])[0].as_py()
        if body is None:
            raise AvroError("values do not fit the writer schema")
        return body


def _writable(kind: str, as_kind: str) -> bool:
    if kind in ("int", "long"):
        return as_kind in ("int", "long", "float", "double")
    return as_kind in (("float", "double") if kind == "double" else ("string", "bytes"))


def _written(column: pa.Array, kind: str, known: np.ndarray, good: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """The bytes of a column's values, none for nulls; clears ``good`` where a value does not fit."""
    if kind in ("string", "bytes"):
        texts = Bodies(column.cast(pa.binary()))
        size = np.where(known, texts.end - texts.at, 0)
        lengths, taken = _varints(size)
        return [(lengths[np.repeat(known, taken)], np.where(known, taken, 0)), (texts.data[_each(texts.at, size)], size)]
    values = column.fill_null(0).to_numpy(zero_copy_only=False)
    if kind in ("int", "long"):
        if kind == "int":
            good &= values == values.astype(np.int32)
        data, taken = _varints(values)
        return [(data[np.repeat(known, taken)], np.where(known, taken, 0))]
    size = _FIXED_SIZES[kind]
    # All NaNs are written with the same bits.
    data = np.where(np.isnan(values), np.nan, values)[known].astype(f"<f{size}")
    return [(data.view(np.uint8), np.where(known, size, 0))]


# --------------------------------------------------------------------------
# Spark jobs over batches of records.


def decode_bodies(
    frames: DataFrame,
    writer_schemas: dict[int, str],
    *,
    schema_id_col: str = "schema_id",
    value_col: str = "value",
    error_col: str = "frame_error",
    keep_value: bool = False,
) -> DataFrame:
    """Decode the bodies of framed payloads into the reading fields.

    ``frames`` carries the framed payload, its writer schema id and the
    frame-check error (null when the frame is sound).  Each payload crosses
    into Python once; the body is the payload after its 5-byte header.  The
    result keeps the input columns (the payload only with ``keep_value``) and
    adds the six reading fields (the timestamp as epoch milliseconds in
    ``reading_timestamp_ms``) and ``body_ok``: true when the body decoded,
    false when it did not, null for frames that failed their check.
    """
    resolvers = {}
    for schema_id, text in writer_schemas.items():
        try:
            resolvers[int(schema_id)] = Resolver(text)
        except ValueError:
            continue  # its bodies cannot be read

    keep = [f for f in frames.schema.fields if keep_value or f.name != value_col]
    types = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "string": T.StringType()}
    fields = [T.StructField(name, types[kind], True) for name, kind, _ in READING_READER]
    fields[2] = T.StructField("reading_timestamp_ms", T.LongType(), True)
    out_schema = T.StructType(keep + fields + [T.StructField("body_ok", T.BooleanType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sound = batch.column(error_col).is_null().to_numpy(zero_copy_only=False)
            sound &= batch.column(value_col).is_valid().to_numpy(zero_copy_only=False)
            ids = batch.column(schema_id_col).fill_null(-1).to_numpy()
            bodies = Bodies(batch.column(value_col), HEADER_BYTES)
            values = [_Values(kind, len(ids)) for _, kind, _ in READING_READER]
            good = np.zeros(len(ids), bool)
            for schema_id, resolver in resolvers.items():
                rows = np.flatnonzero(sound & (ids == schema_id))
                resolver.read(bodies, rows, values)
                good[rows] = ~bodies.bad[rows]
            good &= (values[2].value >= _MS_MIN) & (values[2].value <= _MS_MAX)
            arrays = [batch.column(f.name) for f in keep]
            arrays += [column.to_arrow(bodies, good) for column in values]
            arrays.append(pa.array(good, mask=~sound))
            yield pa.RecordBatch.from_arrays(arrays, names=out_schema.fieldNames())

    return frames.mapInArrow(run, out_schema)


def encode_bodies(
    readings: DataFrame,
    writer_json: str,
    *,
    body_col: str = "body",
) -> DataFrame:
    """Encode the six reading fields of each row as a body of ``writer_json``.

    ``readings`` must hold the reading fields with ``reading_timestamp_ms`` as
    epoch milliseconds.  The result keeps every input column and adds the
    body; a row whose values do not fit the writer schema (an id beyond 32
    bits, a null in a required field) gets a null body.
    """
    encoder = Encoder(writer_json)
    names = [name for name, _, _ in READING_READER]
    names[2] = "reading_timestamp_ms"
    out_schema = T.StructType(readings.schema.fields + [T.StructField(body_col, T.BinaryType(), True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bodies = encoder.encode_columns([batch.column(name) for name in names])
            yield pa.RecordBatch.from_arrays([*batch.columns, bodies], names=out_schema.fieldNames())

    return readings.mapInArrow(run, out_schema)
