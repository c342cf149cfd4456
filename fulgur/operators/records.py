"""Topic records: decoding, record identity and validation.

A record is identified by (topic, partition, offset).  Recorded topics can
hold the same record twice (overlapping exports); those copies are equal in
every column and count once.  A producer retry is a different record at a
later offset and always counts.

Every derived column is computed before the deduplicating shuffle, so the
shuffle moves a few fixed-width columns instead of the payload bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.functions import payload as P
from fulgur.functions.keys import key_to_long
from fulgur.functions.windows import HOUR_MS, TICK_MS, has_date, millis, tick_ms, window_from, window_to

RECORD_ID = ["topic", "partition", "offset"]


def distinct_records(topic: DataFrame, *columns: str | Column) -> DataFrame:
    """One row per (topic, partition, offset), keeping ``columns``.

    Export copies are equal in every column, so any row of a group is the
    record.  Keys are unique per record, so partition skew of the topic does
    not skew this shuffle.

    The kept columns are aggregate outputs, not grouping keys, so a later
    filter on a parsed column (the ground flag, a reason) stays above this
    step.  That is deliberate: pushed further down, the filter would carry a
    second copy of the payload parse with it.  Parse, deduplicate, then
    filter.
    """
    cols = list(RECORD_ID) + [c for c in columns if c not in RECORD_ID]
    return topic.select(*cols).dropDuplicates(RECORD_ID)


def with_payload(topic: DataFrame) -> DataFrame:
    """Add the parsed payload (``_obj`` VARIANT) and the record-level fields.

    Added: ``doc`` (UTF-8 text or null), ``_obj`` (object or null),
    ``is_event``, ``event_time`` (record time), ``t`` (its epoch ms) and
    ``station`` (decoded key or null).
    """
    text = P.payload_text(F.col("value"))
    return (topic
            .withColumn("doc", text)
            .withColumn("_obj", P.parse_object(F.col("doc")))
            .withColumn("is_event", F.col("_obj").isNotNull())
            .withColumn("event_time", F.col("timestamp"))
            .withColumn("t", millis(F.col("timestamp")))
            .withColumn("station", key_to_long(F.col("key"))))


def ground_flag(obj: Column) -> Column:
    """True only for an event whose struckTheGround is JSON true."""
    return F.coalesce(P.json_bool(obj, "$.struckTheGround"), F.lit(False))


STRIKE_COLUMNS = ["station", "t", "event_time", "arrival", "tick", "is_event", "ground",
                  "from", "to"]


def parse_topic(topic: DataFrame, size_ms: int = HOUR_MS, tick: int = TICK_MS,
                with_extra: bool = False) -> DataFrame:
    """Parse every record once and derive all that later steps need.

    Columns: the record id, ``key``, ``value``, ``arrival``, ``event_time``,
    ``t``, ``station``, ``doc``, ``is_event``, the typed payload fields
    (``timestamp``, ``power``, ``struckTheGround``, ``longitude``,
    ``latitude``), ``ground``, ``tick``, ``from``, ``to`` and, if asked,
    ``extra``.
    """
    parsed = with_payload(topic)
    obj = F.col("_obj")
    cols = [*RECORD_ID, "key", "value", "arrival", "event_time", "t", "station", "doc",
            "is_event", *P.typed_event_columns(obj), ground_flag(obj).alias("ground"),
            tick_ms(F.col("arrival"), tick).alias("tick"),
            window_from(F.col("t"), size_ms).alias("from"),
            window_to(F.col("t"), size_ms).alias("to")]
    if with_extra:
        cols.append(P.extra_fields(obj).alias("extra"))
    return parsed.select(*cols)


def by_payload_time(parsed: DataFrame, size_ms: int = HOUR_MS) -> DataFrame:
    """Output of :func:`parse_topic` with the payload's time as event time.

    For topics whose records carry the time they were appended.  Records without
    a usable payload time keep the record's.
    """
    own = F.col("timestamp")
    t = F.when(has_date(own), own).otherwise(F.col("t"))
    return (parsed.withColumn("t", t).withColumn("event_time", F.timestamp_millis("t"))
            .withColumn("from", window_from(F.col("t"), size_ms)).withColumn("to", window_to(F.col("t"), size_ms)))


def strike_rows(parsed: DataFrame) -> DataFrame:
    """One row per record with the columns window counts need, from the
    output of :func:`parse_topic` (export copies removed here)."""
    return distinct_records(parsed.select(*RECORD_ID, *STRIKE_COLUMNS), *STRIKE_COLUMNS)


def strike_records(topic: DataFrame, size_ms: int = HOUR_MS, tick: int = TICK_MS) -> DataFrame:
    """Deduplicated records with what the window counts need.

    Columns: topic, partition, offset, station, t, event_time, arrival,
    tick (ms), is_event, ground, from, to.  Only these fixed-width columns
    cross the deduplicating shuffle.
    """
    return strike_rows(parse_topic(topic, size_ms, tick))


def decoded_records(topic: DataFrame) -> DataFrame:
    """Records as a consumer decodes them: long key, text value, record time."""
    return (topic.select(
        *RECORD_ID,
        key_to_long(F.col("key")).alias("key_long"),
        P.payload_text(F.col("value")).alias("value_text"),
        F.col("timestamp").alias("event_time"),
        "arrival")
        .dropDuplicates(RECORD_ID))


# Reasons a record cannot be stored or counted, in the order they are tested.
REASONS = ("bad_key", "null_value", "not_utf8", "not_object", "bad_flag")


def rejection_reason(key: Column, value: Column, text: Column, obj: Column) -> Column:
    """The first reason that holds for a record, or null for a good one."""
    flag_kind = P.json_kind(obj, "$.struckTheGround")
    return (F.when(key.isNotNull() & (F.octet_length(key) != 8), F.lit("bad_key"))
            .when(value.isNull(), F.lit("null_value"))
            .when(text.isNull(), F.lit("not_utf8"))
            .when(obj.isNull(), F.lit("not_object"))
            .when(flag_kind.isNull() | (flag_kind != "BOOLEAN"), F.lit("bad_flag")))


def validate_records(topic: DataFrame, keep_raw: bool = False) -> DataFrame:
    """One row per bad record with its reason (and raw bytes if asked)."""
    parsed = with_payload(topic)
    reason = rejection_reason(F.col("key"), F.col("value"), F.col("doc"), F.col("_obj"))
    extra = ["key", "value", "timestamp", "arrival"] if keep_raw else []
    records = distinct_records(parsed.select(*RECORD_ID, reason.alias("reason"), *extra),
                               "reason", *extra)
    return records.where(F.col("reason").isNotNull())
