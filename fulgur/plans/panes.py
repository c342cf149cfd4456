"""Watermark, lateness and pane jobs over the recorded topic.

These are the batch (replay) form of the streaming count: the arrival
column of the recorded topic stands in for processing time, so the result
is what a streaming run over the same log emits, computed in one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.operators import lateness as L
from fulgur.operators.adapter import adapter_records
from fulgur.operators.records import strike_records
from fulgur.plans.sql_common import ADAPTER_RECORDS, CLASSES, PANES, TOPIC_RECORDS
from fulgur.session import apply_defaults
from fulgur.sources.store import read_table


def recorded_clock(spark: SparkSession, tables: str) -> DataFrame:
    """Tick and record time of every topic row, read without spreading: the
    watermark needs only these two columns."""
    return L.topic_clock(read_table(spark, tables, "strike_topic"))


def _classified(spark: SparkSession, tables: str) -> DataFrame:
    apply_defaults(spark)
    topic = read_table(spark, tables, "strike_topic")
    return L.classify(strike_records(topic), clock=recorded_clock(spark, tables))


def _counted(spark: SparkSession, tables: str, *keys: str) -> DataFrame:
    """Strikes per window and tick (and ``keys``) with their timing."""
    apply_defaults(spark)
    topic = read_table(spark, tables, "strike_topic")
    return L.classify_counts(strike_records(topic), (*keys, "from", "to"),
                             clock=recorded_clock(spark, tables))


def pane_latency(spark: SparkSession, tables: str) -> DataFrame:
    """When each pane of the hourly count fires, and how long after the end
    of its window: on-time counts appear about a day after their hour."""
    return L.pane_firing(_counted(spark, tables), L.tick_watermarks(recorded_clock(spark, tables)))


def watermark_per_tick(spark: SparkSession, tables: str) -> DataFrame:
    """The watermark in force during each arrival tick of the topic."""
    apply_defaults(spark)
    clock = recorded_clock(spark, tables)
    return (L.tick_watermarks(clock)
            .select(F.timestamp_millis("tick").alias("tick"), "tick_max", "watermark"))


def lateness_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Every ground strike record with its window, tick and timing."""
    return _classified(spark, tables).select(
        "partition", "offset", "from", "to",
        F.timestamp_millis("tick").alias("tick"), "timing")


def on_time_panes(spark: SparkSession, tables: str) -> DataFrame:
    """Each window's count when the watermark passes its end."""
    return (_counted(spark, tables).where(F.col("timing") == L.ON_TIME)
            .groupBy("from", "to").agg(F.sum("n").alias("strikes"))
            .select("strikes", "from", "to"))


def late_panes(spark: SparkSession, tables: str) -> DataFrame:
    """Late corrections as running totals, numbered within their window."""
    panes = L.window_panes(_counted(spark, tables))
    return (panes.select("from", "to", F.posexplode("late_totals").alias("i", "strikes"))
            .select("strikes", "from", "to", (F.col("i") + 1).cast("int").alias("late_index")))


def strike_pane_history(spark: SparkSession, tables: str) -> DataFrame:
    """All panes of the hourly count in firing order, with index and timing."""
    return L.pane_history(_counted(spark, tables))


def live_strike_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each window's settled total once the whole log is read."""
    return L.settled_counts(_counted(spark, tables))


def dropped_strikes(spark: SparkSession, tables: str) -> DataFrame:
    """Ground strikes that arrived after their window expired."""
    return (_classified(spark, tables).where(F.col("timing") == L.DROPPED)
            .select("partition", "offset", "from", "to", "event_time", "arrival"))


def late_share_by_station(spark: SparkSession, tables: str) -> DataFrame:
    """Per station, its ground strikes by timing."""
    return (_counted(spark, tables, "station").groupBy("station")
            .agg(L.strikes_of(L.ON_TIME).alias("on_time"), L.strikes_of(L.LATE).alias("late"),
                 L.strikes_of(L.DROPPED).alias("dropped")))


def station_counts_stream(spark: SparkSession, tables: str) -> DataFrame:
    """Per station and window, the strikes counted when the window closes."""
    return (_counted(spark, tables, "station").where(F.col("timing") == L.ON_TIME)
            .groupBy("station", "from", "to").agg(F.sum("n").alias("strikes")))


def events_adapter_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly ground-strike counts of the stand-in records (nothing late)."""
    apply_defaults(spark)
    records = adapter_records(read_table(spark, tables, "events"))
    return (records.where(F.col("ground")).groupBy("from", "to")
            .agg(F.count("*").alias("strikes")).select("strikes", "from", "to"))


def events_adapter_panes(spark: SparkSession, tables: str) -> DataFrame:
    """Pane history of the stand-in records under their replayed arrival."""
    apply_defaults(spark)
    return L.pane_history(L.classify_counts(adapter_records(read_table(spark, tables, "events"))))


# Reference SQL (DuckDB) of the jobs above.

WATERMARK_PER_TICK_SQL = TOPIC_RECORDS + CLASSES + """
SELECT to_timestamp(tick / 1000) AS tick, tick_max, w AS watermark FROM wm
"""

LATENESS_CLASSES_SQL = TOPIC_RECORDS + CLASSES + """
SELECT "partition", "offset", "from", "to", to_timestamp(tick / 1000) AS tick, timing FROM cls
"""

ON_TIME_PANES_SQL = TOPIC_RECORDS + CLASSES + """
SELECT count(*) AS strikes, "from", "to" FROM cls WHERE timing = 'ON_TIME' GROUP BY ALL
"""

LATE_PANES_SQL = TOPIC_RECORDS + CLASSES + PANES + """
SELECT strikes, "from", "to", late_index FROM late_panes
"""

STRIKE_PANE_HISTORY_SQL = TOPIC_RECORDS + CLASSES + PANES + """
SELECT strikes, "from", "to", pane_index, timing FROM history
"""

LIVE_STRIKE_COUNTS_SQL = TOPIC_RECORDS + CLASSES + """
SELECT "from", "to", count(*) AS strikes,
       count(*) FILTER (WHERE timing = 'ON_TIME') AS on_time_strikes,
       count(*) FILTER (WHERE timing = 'LATE') AS late_strikes
FROM cls WHERE timing <> 'DROPPED' GROUP BY ALL
"""

DROPPED_STRIKES_SQL = TOPIC_RECORDS + CLASSES + """
SELECT "partition", "offset", "from", "to", "timestamp" AS event_time, arrival
FROM cls WHERE timing = 'DROPPED'
"""

LATE_SHARE_BY_STATION_SQL = TOPIC_RECORDS + CLASSES + """
SELECT station, count(*) FILTER (WHERE timing = 'ON_TIME') AS on_time,
       count(*) FILTER (WHERE timing = 'LATE') AS late,
       count(*) FILTER (WHERE timing = 'DROPPED') AS dropped
FROM cls GROUP BY ALL
"""

STATION_COUNTS_STREAM_SQL = TOPIC_RECORDS + CLASSES + """
SELECT station, "from", "to", count(*) AS strikes FROM cls WHERE timing = 'ON_TIME' GROUP BY ALL
"""

EVENTS_ADAPTER_COUNTS_SQL = ADAPTER_RECORDS + """
SELECT count(*) AS strikes, ws - 1 AS "from", ws + 3599999 AS "to" FROM r WHERE ground GROUP BY ws
"""

EVENTS_ADAPTER_PANES_SQL = ADAPTER_RECORDS + CLASSES + PANES + """
SELECT strikes, "from", "to", pane_index, timing FROM history
"""

PANE_LATENCY_SQL = TOPIC_RECORDS + CLASSES + PANES + """
, closes AS (
  SELECT o."from", o."to", (SELECT min(tick) FROM wm WHERE wm.w > o."to") AS closes,
         (SELECT min(tick) FROM wm WHERE wm.w > o."to" + 7200000) AS expires
  FROM (SELECT DISTINCT "from", "to" FROM history) o),
fired AS (
  SELECT "from", "to", 0 AS pane_index, 'ON_TIME' AS timing, on_time AS strikes,
         c.closes AS fired
  FROM ot JOIN closes c USING ("from", "to")
  UNION ALL
  SELECT lp."from", lp."to",
         CAST(lp.late_index - 1 + CASE WHEN lp.has_on_time THEN 1 ELSE 0 END AS INTEGER),
         'LATE', lp.strikes, least(lp.t0 + 600000, c.expires)
  FROM late_panes lp JOIN closes c USING ("from", "to"))
SELECT "from", "to", CAST(pane_index AS INTEGER) AS pane_index, timing, strikes,
       make_timestamp(fired * 1000) AS fired_at, fired - "to" - 1 AS delay_ms
FROM fired
"""
