"""The whole ingest as one checkpointed stream: events first, then their counts.

Each micro-batch is parsed once and stored by :mod:`fulgur.streaming.ingest`.  The
count then reads only three narrow columns of what that batch stored, non-events
included, as their times move the watermark too.  It reduces them to tallies (one
row per window and arrival tick) and appends the panes that have fired since.

Events, tallies and panes carry the batch's id, and a batch that is done again
after a failure replaces its own rows, so a restart neither loses nor repeats any.
Batches must come in order of arrival, as they do from a live topic.

Folders under ``tables``: ``ingest`` (see :mod:`fulgur.streaming.ingest`), ``tallies``
and ``counts``, the append-only count table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fulgur.functions.windows import HOUR_MS, millis, tick_ms, window_from, window_to
from fulgur.operators import ingest as I
from fulgur.operators import lateness as L
from fulgur.sources.topic import any_path
from fulgur.streaming.ingest import start_ingest

STORED = "event_time timestamp, arrival timestamp, struckTheGround boolean"
TALLIES = "tick long, `from` long, `to` long, n long, t long, batch_id long"
PANES = "strikes long, `from` long, `to` long, pane_index int, timing string, batch_id long"
#: The batch id of the panes that :func:`close_panes` adds.
CLOSING = -1


def _declared(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table that may have no rows yet, or no folder."""
    return (spark.read.schema(schema).parquet(path) if any_path(spark, path)
            else spark.createDataFrame([], schema))


def stored_panes(spark: SparkSession, tables: str) -> DataFrame:
    """The count table: one row per pane."""
    return _declared(spark, f"{tables}/counts", PANES).drop("batch_id")


def stored_tallies(spark: SparkSession, tables: str) -> DataFrame:
    """All batches' tallies (see :func:`fulgur.operators.lateness.tallies`)."""
    return _declared(spark, f"{tables}/tallies", TALLIES).drop("batch_id")


def store_tallies(spark: SparkSession, tables: str, batch_id: int, size_ms: int = HOUR_MS) -> None:
    """Tally the records that a batch has just stored."""
    own = f"{tables}/ingest/kind=*/day=*/batch_id={batch_id}"
    if not any_path(spark, own):
        return
    t = millis(F.col("event_time"))
    records = spark.read.schema(STORED).parquet(own).select(
        F.coalesce("struckTheGround", F.lit(False)).alias("ground"), t.alias("t"), tick_ms(F.col("arrival")).alias("tick"),
        window_from(t, size_ms).alias("from"), window_to(t, size_ms).alias("to"))
    I.write_batch(L.tallies(records).repartition(1), f"{tables}/tallies", batch_id)


def append_fired_panes(spark: SparkSession, tables: str, batch_id: int) -> None:
    """Append the panes that have fired by the newest tick and are not stored yet."""
    tallied = stored_tallies(spark, tables)
    now = tallied.agg(F.max("tick")).first()[0]
    if now is None:
        return
    fired = (L.pane_firing(L.classify_tallies(tallied), L.tick_watermarks(tallied))
             .where(F.col("fired_at") <= F.timestamp_millis(F.lit(now))))
    _append(spark, fired, tables, batch_id)


def close_panes(spark: SparkSession, tables: str) -> None:
    """At the end of a log, append the panes that still wait for their time."""
    panes = L.pane_history(L.classify_tallies(stored_tallies(spark, tables)))
    _append(spark, panes, tables, CLOSING)


def _append(spark: SparkSession, panes: DataFrame, tables: str, batch_id: int) -> None:
    held = _declared(spark, f"{tables}/counts", PANES).where(F.col("batch_id") != batch_id)
    new = panes.join(held.select("from", "to", "pane_index"), ["from", "to", "pane_index"], "left_anti")
    I.write_batch(new.select("strikes", "from", "to", "pane_index", "timing").repartition(1), f"{tables}/counts", batch_id)


def start_pipeline(spark: SparkSession, source: str | None, tables: str, checkpoint: str,
                   trigger: dict | None = None, **options) -> StreamingQuery:
    """Start the ingest with its counts; ``options`` are those of
    :func:`fulgur.streaming.ingest.start_ingest`."""
    def count(session: SparkSession, batch_id: int) -> None:
        store_tallies(session, tables, batch_id)
        append_fired_panes(session, tables, batch_id)

    return start_ingest(spark, source, f"{tables}/ingest", checkpoint, trigger=trigger, after=count, **options)


def run_pipeline(spark: SparkSession, source: str, tables: str, checkpoint: str, **options) -> None:
    """Ingest and count everything available now, then close the log."""
    start_pipeline(spark, source, tables, checkpoint, trigger={"availableNow": True}, **options).awaitTermination()
    close_panes(spark, tables)
