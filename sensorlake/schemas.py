"""Declared schemas of every record the library reads or writes.

Schemas are fixed, never inferred: streaming sources need them up front, and a
declared schema keeps a malformed file from silently changing column types.
"""

from pyspark.sql import types as T

# A reading as produced by the sensors (six fields of the reading record) plus
# the position of the record in the landing feed.
READING_FIELDS = [
    "reading_id",
    "reading_guid",
    "reading_timestamp",
    "reading_value",
    "reading_description",
    "sensor_id",
]

READING_FEED = T.StructType(
    [
        T.StructField("reading_id", T.LongType(), False),
        T.StructField("reading_guid", T.StringType()),
        T.StructField("reading_timestamp", T.TimestampType(), False),
        T.StructField("reading_value", T.DoubleType()),
        T.StructField("reading_description", T.StringType()),
        T.StructField("sensor_id", T.StringType()),
        T.StructField("arrival_ts", T.TimestampType(), False),
        T.StructField("source_partition", T.IntegerType(), False),
        T.StructField("source_offset", T.LongType(), False),
    ]
)

# Records of a message-queue topic, in the shape of Spark's Kafka source.
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("timestamp", T.TimestampType(), False),
        T.StructField("timestampType", T.IntegerType(), False),
    ]
)

SENSOR_PRESSURE = T.StructType(
    [
        T.StructField("sensor_id", T.LongType(), False),
        T.StructField("pressure", T.DoubleType()),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

SCHEMA_REGISTRY = T.StructType(
    [
        T.StructField("schema_id", T.LongType(), False),
        T.StructField("subject", T.StringType(), False),
        T.StructField("version", T.IntegerType(), False),
        T.StructField("schema", T.StringType(), False),
    ]
)

# One row per point field, with the write sequence that orders rewrites.
POINT_STORE = T.StructType(
    [
        T.StructField("measurement", T.StringType(), False),
        T.StructField("time", T.TimestampType(), False),
        T.StructField("tags", T.MapType(T.StringType(), T.StringType(), True), False),
        T.StructField("field", T.StringType(), False),
        T.StructField("value_double", T.DoubleType()),
        T.StructField("value_long", T.LongType()),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("source_partition", T.IntegerType()),
        T.StructField("source_offset", T.LongType()),
    ]
)

# Columns of a flattened point: the single tag `sensor` is a column.
POINT_COLUMNS = ["measurement", "time", "sensor", "field", "value_double", "value_long"]

# A decoded reading with its topic position, as landed from the readings topic.
DECODED_READING_COLUMNS = READING_FIELDS + ["partition", "offset", "arrival_ts"]
