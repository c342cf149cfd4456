"""Health checks of a topic: retries, gaps, clock skew, schema drift, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.functions import payload as P
from fulgur.functions.keys import key_to_long
from fulgur.functions.windows import DAY_MS, HOUR_MS, millis
from fulgur.operators.ordered import previous_value
from fulgur.operators.records import RECORD_ID, distinct_records, with_payload

# Upper bounds (exclusive, ms) of the arrival-delay buckets, in order.
DELAY_BUCKETS = [
    ("negative", 0),
    ("under_1s", 1_000),
    ("1s_to_1m", 60_000),
    ("1m_to_1h", HOUR_MS),
    ("1h_to_24h", DAY_MS),
    ("24h_to_26h", 26 * HOUR_MS),
]
LAST_DELAY_BUCKET = "26h_and_more"

# Offsets per bucket when ordering offsets within a partition.
OFFSET_BUCKET = 1 << 20


def _copy_identity(topic: DataFrame) -> DataFrame:
    """Records with the identity of their content: key bytes, a SHA-256 of the
    value bytes (so the shuffle carries 32 bytes, not the payload) and the
    record time.  Null keys and values group together."""
    return distinct_records(
        topic.select(*RECORD_ID, "key", F.sha2(F.col("value"), 256).alias("value_sha"),
                     "timestamp", "arrival"),
        "key", "value_sha", "timestamp", "arrival")


def redelivered(topic: DataFrame) -> DataFrame:
    """Groups of records sent more than once with equal key, value and time."""
    first = F.min(F.struct("arrival", "partition", "offset"))
    return (_copy_identity(topic)
            .groupBy("key", "value_sha", "timestamp")
            .agg(F.count("*").alias("copies"), first.alias("first"))
            .where(F.col("copies") >= 2)
            .select(F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"), "copies"))


def first_arrivals(topic: DataFrame) -> DataFrame:
    """One record per group of equal key, value and record time: the first
    by arrival, then partition, then offset."""
    first = F.min(F.struct("arrival", "partition", "offset"))
    return (_copy_identity(topic)
            .groupBy("key", "value_sha", "timestamp")
            .agg(first.alias("first"))
            .select(F.col("first.partition").alias("partition"),
                    F.col("first.offset").alias("offset"),
                    F.col("timestamp").alias("event_time")))


def offset_gaps(topic: DataFrame) -> DataFrame:
    """Runs of offsets missing between a partition's first and last offset.

    The predecessor of each offset is found within buckets of offsets, and a
    bucket's first offset takes the last offset of the nearest earlier
    bucket, so no task holds a whole partition.
    """
    offsets = topic.select("partition", "offset").distinct()
    with_prev = previous_value(offsets, ["partition"], "offset",
                               F.floor(F.col("offset") / OFFSET_BUCKET), name="prev")
    return (with_prev.where(F.col("prev").isNotNull() & (F.col("offset") > F.col("prev") + 1))
            .select("partition", (F.col("prev") + 1).alias("gap_start"),
                    (F.col("offset") - 1).alias("gap_end"))
            .withColumn("missing", F.col("gap_end") - F.col("gap_start") + 1))


def clock_skew(topic: DataFrame) -> DataFrame:
    """Events whose integer payload timestamp differs from the record time."""
    parsed = with_payload(topic)
    payload_ms = P.json_long(F.col("_obj"), "$.timestamp")
    return (distinct_records(parsed.select(*RECORD_ID, F.col("t").alias("event_ms"),
                                           payload_ms.alias("payload_ms")),
                             "event_ms", "payload_ms")
            .where(F.col("payload_ms").isNotNull() & (F.col("payload_ms") != F.col("event_ms")))
            .select("partition", "offset", "event_ms", "payload_ms",
                    F.try_subtract("payload_ms", "event_ms").alias("skew_ms")))


def unknown_fields(topic: DataFrame) -> DataFrame:
    """Events carrying each top-level name outside the event shape."""
    parsed = with_payload(topic).select(
        *RECORD_ID, P.unknown_field_names(F.col("_obj")).alias("names"))
    names = distinct_records(parsed, "names").select(F.explode("names").alias("field"))
    return names.groupBy("field").agg(F.count("*").alias("events"))


def delay_bucket(delay_ms):
    expr = F.lit(LAST_DELAY_BUCKET)
    for name, upper in reversed(DELAY_BUCKETS):
        expr = F.when(delay_ms < upper, F.lit(name)).otherwise(expr)
    return expr


def lateness_profile(topic: DataFrame) -> DataFrame:
    """Records per arrival-delay bucket."""
    delay = millis(F.col("arrival")) - millis(F.col("timestamp"))
    records = distinct_records(topic.select(*RECORD_ID, delay.alias("delay")), "delay")
    return (records.groupBy(delay_bucket(F.col("delay")).alias("bucket"))
            .agg(F.count("*").alias("records")))


def partition_report(topic: DataFrame) -> DataFrame:
    """Per partition: records, offset range, keys and event-time range."""
    records = distinct_records(topic, "key", "timestamp")
    distinct_keys = (records.where(F.col("key").isNotNull()).select("partition", "key").distinct()
                     .groupBy("partition").agg(F.count("*").alias("distinct_keys")))
    summary = records.groupBy("partition").agg(
        F.count("*").alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.count_if(F.col("key").isNull()).alias("null_keys"),
        F.min("timestamp").alias("min_event_time"), F.max("timestamp").alias("max_event_time"))
    return (summary.join(distinct_keys, "partition", "left")
            .select("partition", "records", "min_offset", "max_offset",
                    F.coalesce("distinct_keys", F.lit(0)).alias("distinct_keys"),
                    "null_keys", "min_event_time", "max_event_time"))


def station_activity(records: DataFrame) -> DataFrame:
    """Per station: records, ground strikes and event-time range.

    ``records`` comes from :func:`fulgur.operators.records.strike_records`.
    The aggregate is partial before the shuffle, so the busiest station is
    combined map-side.
    """
    return records.groupBy("station").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("ground")).alias("ground"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"))


def station_health(topic: DataFrame, delayed_ms: int = 60_000) -> DataFrame:
    """Per station: records, records that are not events, events without a
    boolean ground flag, producer retries (copies after the first of equal
    key, value and record time) and records that arrived more than
    ``delayed_ms`` after their record time.

    Both parts are partial aggregates keyed by station (or by copy group,
    then station); a null station (missing or malformed key) is one group.
    """
    parsed = with_payload(topic)
    flag_kind = P.json_kind(F.col("_obj"), "$.struckTheGround")
    delay = millis(F.col("arrival")) - F.col("t")
    per_record = distinct_records(
        parsed.select(*RECORD_ID, "station", "is_event",
                      (F.col("is_event") & F.coalesce(flag_kind != "BOOLEAN", F.lit(True)))
                      .alias("bad_flag"),
                      (delay > delayed_ms).alias("delayed")),
        "station", "is_event", "bad_flag", "delayed")
    counts = per_record.groupBy("station").agg(
        F.count("*").alias("records"), F.count_if(~F.col("is_event")).alias("not_events"),
        F.count_if("bad_flag").alias("bad_flag"), F.count_if("delayed").alias("delayed"),
        F.lit(0).cast("bigint").alias("retries"))
    copies = (_copy_identity(topic).groupBy("key", "value_sha", "timestamp")
              .agg(F.count("*").alias("n"))
              .groupBy(key_to_long(F.col("key")).alias("station"))
              .agg((F.sum("n") - F.count("*")).alias("retries")))
    zero = F.lit(0).cast("bigint")
    return (counts.unionByName(copies.select("station", zero.alias("records"),
                                             zero.alias("not_events"), zero.alias("bad_flag"),
                                             zero.alias("delayed"), "retries"))
            .groupBy("station")
            .agg(*[F.sum(c).alias(c) for c in
                   ("records", "not_events", "bad_flag", "retries", "delayed")]))
