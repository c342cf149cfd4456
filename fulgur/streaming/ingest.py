"""Continuous ingest: topic stream to the event table and the quarantine.

One streaming query reads the topic and hands each micro-batch to
``foreachBatch``, which parses it once, leaves out records that are stored
already (overlapping exports bring copies, however late) and writes both
outputs in a single write partitioned by kind: ``<table>/kind=event`` is the event table and
``<table>/kind=quarantine`` the quarantine.  Writes replace the
micro-batch's own partitions, so a batch replayed after a failure does not
add rows twice, and the checkpoint makes a restart resume where the last
committed batch ended.

What is stored is known from ``<table>/_offsets``: the intervals of offsets that
each batch brought.  A partition's offsets follow each other, so a batch adds a
few intervals, however many records it has.  ``<table>/_newest`` has the greatest payload
time of each day's events by batch: events are stored by the day of their record
time, and readers of recent ones skip the days that hold none.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fulgur.operators import ingest as I
from fulgur.operators.records import RECORD_ID, by_payload_time, parse_topic
from fulgur.sources.topic import any_path, path_exists, read_topic, read_topic_stream


def event_table(path: str) -> str:
    """Location of the event table inside an ingest table folder."""
    return f"{path.rstrip('/')}/kind=event"


def quarantine_table(path: str) -> str:
    """Location of the quarantine inside an ingest table folder."""
    return f"{path.rstrip('/')}/kind=quarantine"


def stored_batch_id(checkpoint: str, batch_id: int) -> int:
    """A batch id that differs between queries, whose own ids all start at 0, so
    that a new query never replaces what another one stored."""
    return (zlib.crc32(checkpoint.rstrip("/").encode()) << 31) + batch_id


#: Intervals end at multiples of this, so that a join finds them by equality first.
OFFSET_BUCKET = 1_000_000


def _bucket(offset: Column) -> Column:
    return F.floor(offset / OFFSET_BUCKET)


def offset_intervals(records: DataFrame) -> DataFrame:
    """Runs of offsets without a gap: ``topic``, ``partition``, ``bucket``, ``first`` and ``last``.

    Offsets become bits of 64-bit words before the shuffle, so a task never sorts
    single records.  A bucket is a whole number of words.
    """
    words = (records.groupBy("topic", "partition", F.shiftright("offset", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, int(offset & 63)))").alias("bits")))
    ones = "filter(sequence(0, 63), i -> shiftright({}, i) & 1 = 1)"
    runs = words.select("topic", "partition", F.shiftleft("word", 6).alias("start"), F.explode(F.arrays_zip(
        F.expr(ones.format("bits & ~shiftleft(bits, 1)")).alias("first"),
        F.expr(ones.format("bits & ~shiftrightunsigned(bits, 1)")).alias("last"))).alias("run"))
    keys = ["topic", "partition", "bucket"]
    in_bucket = Window.partitionBy(*keys).orderBy("first")
    return (runs.select("topic", "partition", _bucket(F.col("start")).alias("bucket"),
                        (F.col("start") + F.col("run.first")).alias("first"), (F.col("start") + F.col("run.last")).alias("last"))
            .withColumn("run", F.col("last") - F.sum(F.col("last") - F.col("first") + 1).over(in_bucket))
            .groupBy(*keys, "run").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("run"))


def _without_stored(rows: DataFrame, brought: DataFrame, table_path: str, batch_id: int) -> DataFrame:
    """Drop copies within the batch and records that other batches have stored.

    ``brought`` has the batch's own intervals of offsets.  Only stored intervals that reach the batch's least offset are read; files of older
    ones are skipped by their statistics.  Intervals of this batch id are an
    earlier try, to be replaced.
    """
    records, least = brought.agg(F.sum(F.col("last") - F.col("first") + 1), F.min("first")).first()
    rows = I.dedupe_copies(rows, records or 0)
    spark = rows.sparkSession
    path = f"{table_path}/_offsets"
    if least is None or not path_exists(spark, path):
        return rows
    stored = (spark.read.schema(INTERVALS).parquet(path)
              .where((F.col("batch_id") != batch_id) & (F.col("last") >= least)).drop("batch_id").alias("s"))
    held = ((F.col("s.topic") == rows["topic"]) & (F.col("s.partition") == rows["partition"])
            & (F.col("s.bucket") == _bucket(rows["offset"])) & rows["offset"].between(F.col("s.first"), F.col("s.last")))
    return rows.join(stored, held, "left_anti")


INTERVALS = "topic string, `partition` int, bucket long, first long, last long, batch_id long"


def _all_good(rows: DataFrame) -> DataFrame:
    """``rows``, but a job over them fails at a record that is no event or has no boolean ground flag."""
    bad = (F.col("kind") == "quarantine") | F.col("struckTheGround").isNull()
    name = F.concat_ws(":", *(F.col(c).cast("string") for c in RECORD_ID))
    return rows.withColumn("kind", F.when(bad, F.raise_error(F.concat(F.lit("bad record "), name))).otherwise(F.col("kind")))


def ingest_batch(batch: DataFrame, batch_id: int, table_path: str,
                 may_repeat: bool = True, strict: bool = False, payload_time: bool = False) -> None:
    """Store one micro-batch: events by UTC day and non-events, in one write.

    ``may_repeat`` says whether the source delivers copies of records.  With
    ``strict``, the first bad record fails the write before anything of the batch
    is committed.  ``payload_time`` takes the payload's time as event time.
    """
    parsed = parse_topic(batch)
    rows = I.ingest_rows(by_payload_time(parsed) if payload_time else parsed)
    if strict:
        rows = _all_good(rows)
    if may_repeat:
        # One file; only the few intervals go through one task, not the records.
        brought = offset_intervals(batch).repartition(1).persist()
        try:
            I.write_batch(_without_stored(rows, brought, table_path, batch_id), table_path, batch_id, ("kind", "day"))
            I.write_batch(brought, f"{table_path}/_offsets", batch_id)
        finally:
            brought.unpersist()
    else:
        I.write_batch(rows, table_path, batch_id, ("kind", "day"))
    _store_newest(batch.sparkSession, table_path, batch_id)


def _store_newest(spark: SparkSession, table_path: str, batch_id: int) -> None:
    """The greatest payload time of each day that a batch has just stored events for."""
    own = f"{table_path}/kind=event/day=*/batch_id={batch_id}"
    if any_path(spark, own):
        events = spark.read.schema("`timestamp` long, day date").option("basePath", table_path).parquet(own)
        newest = events.groupBy("day").agg(F.max("timestamp").alias("newest"))
        I.write_batch(newest.repartition(1), f"{table_path}/_newest", batch_id)


def read_events(spark: SparkSession, table_path: str, since: int | None = None) -> DataFrame:
    """The event table; with ``since`` (ms) only events whose payload time is later,
    from the days that hold such events."""
    path = event_table(table_path)
    if not any_path(spark, path):
        return spark.createDataFrame([], EVENTS)
    events = spark.read.schema(EVENTS).parquet(path)
    if since is None:
        return events
    days = (spark.read.schema("day date, newest long").parquet(f"{table_path}/_newest")
            .where(F.col("newest") > since).select("day").distinct().collect())
    return events.where(F.col("day").isin([row.day for row in days]) & (F.col("timestamp") > since))


EVENTS = ("id string, `timestamp` long, power long, struckTheGround boolean, longitude double, latitude double, "
          "doc string, event_time timestamp, arrival timestamp, day date")


def start_position(spark: SparkSession, source: str, starting: str | int, checkpoint: str) -> int | None:
    """The arrival (ms) from which on a folder topic is read; null for all of it.

    ``starting`` is ``earliest``, ``latest`` (after all records that the topic holds
    now) or a time in ms.  The first start keeps its position with the checkpoint,
    and later ones go on from there.
    """
    if starting == "earliest":
        return None
    path = f"{checkpoint.rstrip('/')}/_start"
    if not path_exists(spark, path):
        begin = starting
        if starting == "latest":
            newest = read_topic(spark, source).agg(F.unix_millis(F.max("arrival"))).first()[0]
            begin = 0 if newest is None else newest + 1
        spark.range(1).select(F.lit(int(begin)).cast("long").alias("begin")).write.parquet(path)
    return spark.read.schema("begin long").parquet(path).first()[0]


def topic_from(spark: SparkSession, source: str | None, checkpoint: str, fmt: str = "parquet",
               starting: str | int = "earliest", **options: str) -> DataFrame:
    """The topic as a stream from a start position on (see :func:`start_position`)."""
    if fmt == "kafka":
        return read_topic_stream(spark, source, fmt=fmt, starting=starting, **options)
    begin = start_position(spark, source, starting, checkpoint)
    stream = read_topic_stream(spark, source, fmt=fmt, **options)
    return stream if begin is None else stream.where(F.col("arrival") >= F.timestamp_millis(F.lit(begin)))


def start_ingest(spark: SparkSession, source: str | None, table_path: str, checkpoint: str,
                 fmt: str = "parquet", starting: str | int = "earliest", trigger: dict | None = None,
                 strict: bool = False, payload_time: bool = False,
                 after: Callable[[SparkSession, int], None] | None = None,
                 **options: str) -> StreamingQuery:
    """Start the ingest query; ``trigger`` defaults to a micro-batch a minute.

    ``after(spark, batch_id)`` runs once a batch is stored and belongs to it: if it
    fails, both are done again.
    """
    def store(batch: DataFrame, i: int) -> None:
        batch_id = stored_batch_id(checkpoint, i)
        ingest_batch(batch, batch_id, table_path, may_repeat=fmt != "kafka", strict=strict,
                     payload_time=payload_time)
        if after:
            after(batch.sparkSession, batch_id)

    stream = topic_from(spark, source, checkpoint, fmt, starting, **options)
    writer = stream.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()


def run_ingest(spark: SparkSession, source: str, table_path: str, checkpoint: str,
               fmt: str = "parquet", **options) -> None:
    """Ingest everything available now, then stop (a bounded catch-up run)."""
    query = start_ingest(spark, source, table_path, checkpoint, fmt=fmt,
                         trigger={"availableNow": True}, **options)
    query.awaitTermination()
