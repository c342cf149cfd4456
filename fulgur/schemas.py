"""Declared schemas.  Nothing in the package infers a schema from data."""

from pyspark.sql import types as T

COORDINATES = T.StructType([
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
])

# A strike event as it travels in the topic's JSON payload.
EVENT = T.StructType([
    T.StructField("timestamp", T.LongType()),  # epoch ms
    T.StructField("power", T.LongType()),  # watts, any 64-bit value
    T.StructField("struckTheGround", T.BooleanType()),
    T.StructField("coordinates", COORDINATES),
])

# Records as a Kafka consumer sees them, plus the broker append time that a
# recorded topic keeps so that arrival order can be replayed.
TOPIC = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
    T.StructField("arrival", T.TimestampType()),
])

# The stored event collection: typed fields plus the fields that are not part
# of the event shape, as a JSON object text.
ARCHIVE = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("power", T.LongType()),
    T.StructField("struckTheGround", T.BooleanType()),
    T.StructField("coordinates", COORDINATES),
    T.StructField("extra", T.StringType()),
])

# The stored count collection: one row per emitted pane.
PANES = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("strikes", T.LongType()),
    T.StructField("from", T.LongType()),
    T.StructField("to", T.LongType()),
])

# Typed events waiting to be published.
OUTGOING = T.StructType([
    T.StructField("key", T.LongType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("power", T.LongType()),
    T.StructField("struckTheGround", T.BooleanType()),
    T.StructField("coordinates", COORDINATES),
])

# The event table written by the ingest.
STORED_EVENT = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("power", T.LongType()),
    T.StructField("struckTheGround", T.BooleanType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("doc", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

# Shared table of the shared-data adapter (see operators.adapter).
SHARED_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])
