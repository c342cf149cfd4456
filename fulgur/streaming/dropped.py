"""Side output of strikes that arrive too late to count in any pane.

The classification needs the watermark in force for each micro-batch: the
greatest event time of all earlier batches minus the delay.  A small clock
table keeps, per batch id, the greatest event time seen up to that batch,
so every batch (and a replay of it after a failure) reads exactly the
watermark of the batches before it.  Writes replace the batch's own
partition, so a replay adds nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fulgur.operators.ingest import write_batch
from fulgur.operators.lateness import DROPPED, LATENESS_MS, MAX_DELAY_MS, timing
from fulgur.operators.records import RECORD_ID, parse_topic
from fulgur.sources.topic import path_exists, read_topic_stream


def _watermark_before(spark: SparkSession, clock_path: str, batch_id: int,
                      max_delay_ms: int) -> int | None:
    """Greatest event time of batches before ``batch_id`` minus the delay."""
    if not path_exists(spark, clock_path):
        return None
    earlier = spark.read.parquet(clock_path).where(F.col("batch_id") < batch_id)
    latest = earlier.agg(F.max("max_t")).first()[0]
    return None if latest is None else latest - max_delay_ms


def dropped_batch(batch: DataFrame, batch_id: int, dropped_path: str, clock_path: str,
                  max_delay_ms: int = MAX_DELAY_MS, lateness_ms: int = LATENESS_MS) -> None:
    """Write one micro-batch's dropped ground strikes and advance the clock."""
    spark = batch.sparkSession
    parsed = parse_topic(batch).dropDuplicates(RECORD_ID).persist()
    try:
        watermark = _watermark_before(spark, clock_path, batch_id, max_delay_ms)
        w = F.lit(watermark).cast("bigint")
        dropped = (parsed.where(F.col("ground"))
                   .where(timing(w, F.col("to"), lateness_ms) == DROPPED)
                   .select("partition", "offset", "from", "to", "event_time", "arrival"))
        write_batch(dropped, dropped_path, batch_id)
        seen = parsed.agg(F.max("t").alias("max_t"))
        if watermark is not None:
            seen = seen.select(F.greatest("max_t", F.lit(watermark + max_delay_ms)).alias("max_t"))
        write_batch(seen, clock_path, batch_id)
    finally:
        parsed.unpersist()


def start_dropped_strikes(spark: SparkSession, source: str | None, dropped_path: str,
                          checkpoint: str, fmt: str = "parquet", trigger: dict | None = None,
                          **options: str) -> StreamingQuery:
    """Stream the topic and write the dropped ground strikes to their table."""
    clock_path = f"{checkpoint}/clock"
    stream = read_topic_stream(spark, source, fmt=fmt, **options)
    writer = (stream.writeStream
              .foreachBatch(lambda df, i: dropped_batch(df, i, dropped_path, clock_path))
              .option("checkpointLocation", f"{checkpoint}/query"))
    return writer.trigger(**(trigger or {"processingTime": "60 seconds"})).start()
