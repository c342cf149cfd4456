"""Encode tables as keyed topic records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.functions.keys import long_to_key
from fulgur.functions.payload import event_json


def encode_events(events: DataFrame, key: Column | None = None,
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of typed events: 8-byte key, compact JSON value, and record
    time equal to the event's timestamp.  ``key`` defaults to the ``key``
    column; pass ``F.lit(None)`` for unkeyed records.  ``keep`` names
    columns to carry along."""
    key = F.col("key") if key is None else key
    value = event_json(F.col("timestamp"), F.col("power"), F.col("struckTheGround"),
                       F.col("coordinates"))
    return events.select(*keep, long_to_key(key.cast("bigint")).alias("key"),
                         value.alias("value"),
                         F.timestamp_millis("timestamp").alias("timestamp"))


def encode_counts(current: DataFrame) -> DataFrame:
    """Records of window counts: key = ``from`` as 8 bytes, value = JSON of
    strikes, from and to, record time = ``to``."""
    value = F.to_json(F.struct("strikes", "from", "to"))
    return current.select(long_to_key(F.col("from")).alias("key"), value.alias("value"),
                          F.timestamp_millis("to").alias("timestamp"))
