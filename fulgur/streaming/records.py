"""Continuous reads of the topic: decoded records, and records without
producer retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fulgur.functions.keys import key_to_long
from fulgur.functions.payload import payload_text
from fulgur.operators.records import RECORD_ID
from fulgur.sources.topic import read_topic_stream

# State for a group of copies is kept this long after its first arrival.  The
# watermark is on arrival, not record time: a streaming dedupe also discards
# rows older than its watermark, and late strikes must not be discarded.
RETRY_HORIZON = "1 day"


def decoded_stream(stream: DataFrame) -> DataFrame:
    """Decoded records: long key, UTF-8 value text, record time, arrival."""
    return stream.select(*RECORD_ID, key_to_long(F.col("key")).alias("key_long"),
                         payload_text(F.col("value")).alias("value_text"),
                         F.col("timestamp").alias("event_time"), "arrival")


def without_retries(stream: DataFrame) -> DataFrame:
    """Drop producer retries: later records with the same key bytes, value
    bytes and record time.  The first arrival of each group is kept; the
    value is compared through its SHA-256 so state holds 32 bytes a record."""
    keyed = stream.select(*RECORD_ID, "key", F.sha2(F.col("value"), 256).alias("value_sha"),
                          "timestamp", "arrival")
    return (keyed.withWatermark("arrival", RETRY_HORIZON)
            .dropDuplicatesWithinWatermark(["key", "value_sha", "timestamp"])
            .select("partition", "offset", F.col("timestamp").alias("event_time")))


def _start(df: DataFrame, path: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start(path)


def start_read_records(spark: SparkSession, source: str | None, path: str, checkpoint: str,
                       fmt: str = "parquet", starting: str = "earliest",
                       trigger: dict | None = None, **options: str) -> StreamingQuery:
    """Land decoded records continuously until stopped."""
    stream = read_topic_stream(spark, source, fmt=fmt, starting=starting, **options)
    return _start(decoded_stream(stream), path, checkpoint, trigger)


def start_dedupe(spark: SparkSession, source: str | None, path: str, checkpoint: str,
                 fmt: str = "parquet", trigger: dict | None = None,
                 **options: str) -> StreamingQuery:
    """Land records without producer retries; the dedupe state lives in the
    checkpoint, so a restart keeps dropping the same retries."""
    stream = read_topic_stream(spark, source, fmt=fmt, **options)
    return _start(without_retries(stream), path, checkpoint, trigger)
