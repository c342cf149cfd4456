"""Live pane counts: on-time panes, late corrections and expiry on a stream.

Spark's built-in aggregates have one watermark threshold and no per-window
timer, so the pane logic runs in ``applyInPandasWithState`` keyed by window:

* Each micro-batch is first reduced per partition (``mapInPandas``) to one
  row per window with its ground-strike count and greatest event time, so
  a window holding most of the strikes never reaches the state function as
  raw rows.  Sky events and non-events are kept as zero counts: they still
  move the watermark.
* ``withWatermark(event_time, max_delay)`` gives the watermark ``W`` in
  force for the batch: the greatest event time of earlier batches minus
  the delay, as the count's rules require.
* Per window the state keeps the on-time count, the late count, whether
  the on-time pane was sent, the due time of the open late pane and the
  next pane index.  Strikes are on time while ``W <= to``, late while
  ``W <= to + lateness``, and dropped afterwards; the on-time pane fires
  once ``W > to``; a late pane fires ``late_delay`` after its first row;
  the window expires (flushing an open pane) once ``W > to + lateness``.
* The clock of the late-pane timer is processing time on a live stream.
  For a replayed log (one micro-batch per arrival tick) ``clock="arrival"``
  uses the arrival tick instead, which makes the panes reproducible and
  equal to the batch form in :mod:`fulgur.operators.lateness`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fulgur.functions.windows import HOUR_MS
from fulgur.operators.lateness import LATE, LATE_DELAY_MS, LATENESS_MS, ON_TIME
from fulgur.operators.records import RECORD_ID, parse_topic
from fulgur.streaming.ingest import topic_from

REDUCED = T.StructType([
    T.StructField("from", T.LongType()),
    T.StructField("to", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("tick", T.LongType()),
])

STATION_REDUCED = T.StructType([T.StructField("station", T.LongType()), *REDUCED.fields])

STATION_COUNT = T.StructType([
    T.StructField("station", T.LongType()),
    T.StructField("from", T.LongType()),
    T.StructField("to", T.LongType()),
    T.StructField("strikes", T.LongType()),
])

PANE = T.StructType([
    T.StructField("strikes", T.LongType()),
    T.StructField("from", T.LongType()),
    T.StructField("to", T.LongType()),
    T.StructField("pane_index", T.IntegerType()),
    T.StructField("timing", T.StringType()),
])

STATE = T.StructType([
    T.StructField("on_time", T.LongType()),
    T.StructField("late", T.LongType()),
    T.StructField("on_time_sent", T.BooleanType()),
    T.StructField("due", T.LongType()),
    T.StructField("next_index", T.IntegerType()),
])

# A quiet window is revisited this often, so that it sees the watermark move.
REVISIT_MS = 1_000


def reducer(keys: tuple[str, ...]):
    """Per partition: ground strikes, greatest event time and greatest tick
    per key (null keys, such as an unknown station, form their own group)."""
    cols = [*keys, "n", "event_time", "tick"]

    def reduce_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            pdf = pdf.assign(n=pdf["ground"].astype("int64"))
            out = pdf.groupby(list(keys), as_index=False, dropna=False).agg(
                n=("n", "sum"), event_time=("event_time", "max"), tick=("tick", "max"))
            yield out[cols]

    return reduce_partition


def pane_state_function(lateness_ms: int = LATENESS_MS, late_delay_ms: int = LATE_DELAY_MS,
                        clock: str = "processing", on_time_only: bool = False):
    """The per-window state machine (see the module docstring).  The last two
    grouping keys are the window's ``from`` and ``to``; keys before them (a
    station) are copied to the output.  With ``on_time_only`` only the
    on-time pane is emitted, once, as (keys, strikes)."""
    def step(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        lead = tuple(None if pd.isna(k) else int(k) for k in key[:-2])
        w_from, w_to = int(key[-2]), int(key[-1])
        rows = [p for p in pdfs if not p.empty]
        data = pd.concat(rows) if rows else None
        watermark = state.getCurrentWatermarkMs()
        if clock == "arrival":
            now = int(data["tick"].max()) if data is not None else None
        else:
            now = state.getCurrentProcessingTimeMs()
        on_time, late, sent, due, index = state.get if state.exists else (0, 0, False, -1, 0)
        panes = []

        def emit(strikes: int, timing: str) -> None:
            nonlocal index
            if on_time_only:
                if timing == ON_TIME:
                    panes.append((*lead, w_from, w_to, strikes))
            else:
                panes.append((strikes, w_from, w_to, index, timing))
            index += 1

        if due >= 0 and now is not None and now >= due:
            emit(on_time + late, LATE)
            due = -1
        n = int(data["n"].sum()) if data is not None else 0
        if n:
            if watermark <= w_to:
                on_time += n
            elif watermark <= w_to + lateness_ms:
                late += n
                if due < 0:
                    due = (now if now is not None else state.getCurrentProcessingTimeMs()) \
                        + late_delay_ms
        if not sent and watermark > w_to:
            if on_time:
                emit(on_time, ON_TIME)
            sent = True
        if watermark > w_to + lateness_ms:
            if due >= 0:
                emit(on_time + late, LATE)
            state.remove()
        elif on_time or late:
            state.update((on_time, late, sent, due, index))
            state.setTimeoutDuration(REVISIT_MS)
        if panes:
            schema = STATION_COUNT if on_time_only else PANE
            yield pd.DataFrame(panes, columns=[f.name for f in schema.fields])

    return step


def live_panes(records: DataFrame, max_delay: str = "1 day", lateness_ms: int = LATENESS_MS,
               late_delay_ms: int = LATE_DELAY_MS, clock: str = "processing") -> DataFrame:
    """Panes of a stream of parsed records (``from``, ``to``, ``ground``,
    ``event_time``, ``tick``)."""
    reduced = (records.select("from", "to", "ground", "event_time", "tick")
               .mapInPandas(reducer(("from", "to")), REDUCED)
               .withWatermark("event_time", max_delay))
    return reduced.groupBy("from", "to").applyInPandasWithState(
        pane_state_function(lateness_ms, late_delay_ms, clock), PANE, STATE, "append",
        GroupStateTimeout.ProcessingTimeTimeout)


def live_station_counts(records: DataFrame, max_delay: str = "1 day",
                        lateness_ms: int = LATENESS_MS, clock: str = "processing") -> DataFrame:
    """Per station and window, the on-time ground-strike count, appended once
    when the watermark passes the window (never updated afterwards)."""
    keys = ("station", "from", "to")
    reduced = (records.select(*keys, "ground", "event_time", "tick")
               .mapInPandas(reducer(keys), STATION_REDUCED)
               .withWatermark("event_time", max_delay))
    return reduced.groupBy(*keys).applyInPandasWithState(
        pane_state_function(lateness_ms, LATE_DELAY_MS, clock, on_time_only=True),
        STATION_COUNT, STATE, "append", GroupStateTimeout.ProcessingTimeTimeout)


def _parsed_once(spark: SparkSession, source: str | None, checkpoint: str, fmt: str,
                 starting: str | int = "earliest", size_ms: int = HOUR_MS, **options: str) -> DataFrame:
    """Parsed records of the topic, each one once.

    Exports of a topic to files can overlap, and copies can come however late,
    so for files the checkpoint remembers the ids of all records seen (three
    short values each; choose Spark's RocksDB state store for long runs).
    Kafka delivers each offset once.
    """
    stream = topic_from(spark, source, checkpoint, fmt, starting, **options)
    return parse_topic(stream if fmt == "kafka" else stream.dropDuplicates(RECORD_ID), size_ms=size_ms)


def start_station_counts(spark: SparkSession, source: str | None, counts_path: str,
                         checkpoint: str, fmt: str = "parquet", clock: str = "processing",
                         trigger: dict | None = None, **options: str) -> StreamingQuery:
    """Stream per-station hourly on-time counts into a table (append once)."""
    records = _parsed_once(spark, source, checkpoint, fmt, **options)
    writer = (live_station_counts(records, clock=clock).writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start(counts_path)


def start_live_counts(spark: SparkSession, source: str | None, counts_path: str,
                      checkpoint: str, fmt: str = "parquet", starting: str | int = "earliest",
                      size_ms: int = HOUR_MS, clock: str = "processing",
                      trigger: dict | None = None, **options: str) -> StreamingQuery:
    """Stream the topic into the count table: one appended row per pane.

    The file sink commits each micro-batch once (its log sits next to the
    data), and the state lives in ``checkpoint``, so a restart neither loses
    nor repeats panes.
    """
    records = _parsed_once(spark, source, checkpoint, fmt, starting, size_ms, **options)
    panes = live_panes(records, clock=clock)
    writer = (panes.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start(counts_path)
