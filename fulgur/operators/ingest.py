"""From topic records to stored tables.

Every event is stored, sky strikes, late and retried ones included; only
records that are not events (null value, bytes that are not UTF-8, JSON
that is not an object) go to the quarantine with their reason.  Writes are
idempotent per batch id: a retried batch overwrites exactly the partitions
it wrote before, so it never adds a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.windows import utc_day
from fulgur.operators.records import RECORD_ID, parse_topic

EVENT_COLUMNS = ["id", "timestamp", "power", "struckTheGround", "longitude", "latitude",
                 "doc", "event_time"]
ARCHIVE_COLUMNS = ["id", "timestamp", "power", "struckTheGround", "longitude", "latitude",
                   "extra"]


def record_id() -> F.Column:
    """Store id of a record: ``topic:partition:offset``."""
    return F.concat_ws(":", "topic", F.col("partition").cast("string"),
                       F.col("offset").cast("string"))


def event_rows(parsed: DataFrame, with_extra: bool = False) -> DataFrame:
    """Rows of the event table (plus the broker ``arrival`` and ``day``, the
    UTC day of event_time) from the output of
    :func:`fulgur.operators.records.parse_topic`."""
    cols = [record_id().alias("id"), "timestamp", "power", "struckTheGround", "longitude",
            "latitude", "doc", "event_time", "arrival", utc_day(F.col("t")).alias("day")]
    if with_extra:
        cols.append("extra")
    return parsed.where(F.col("is_event")).select(*cols)


def quarantine_rows(parsed: DataFrame) -> DataFrame:
    """Records that are not events, with their reason and raw bytes."""
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("doc").isNull(), F.lit("not_utf8"))
              .otherwise(F.lit("not_object")))
    return (parsed.where(~F.col("is_event"))
            .select(*RECORD_ID, reason.alias("reason"), "key", "value",
                    F.col("event_time").alias("timestamp"), "arrival"))


def ingest_rows(parsed: DataFrame) -> DataFrame:
    """Events and quarantined records as one frame with a ``kind`` column.

    Written partitioned by ``kind``, one pass over the parsed records stores
    both tables: ``kind=event`` holds the event table and
    ``kind=quarantine`` the records that are not events.  This replaces
    keeping the whole parsed topic in memory to feed two writes.
    """
    event = F.col("is_event")
    reason = (F.when(event, F.lit(None).cast("string"))
              .when(F.col("value").isNull(), F.lit("null_value"))
              .when(F.col("doc").isNull(), F.lit("not_utf8"))
              .otherwise(F.lit("not_object")))
    return parsed.select(
        F.when(event, F.lit("event")).otherwise(F.lit("quarantine")).alias("kind"),
        utc_day(F.col("t")).alias("day"),
        F.when(event, record_id()).alias("id"), "timestamp", "power", "struckTheGround",
        "longitude", "latitude", F.when(event, F.col("doc")).alias("doc"), "event_time",
        "arrival", *RECORD_ID, reason.alias("reason"),
        F.when(~event, F.col("key")).alias("key"), F.when(~event, F.col("value")).alias("value"))


def parsed_records(topic: DataFrame, with_extra: bool = False) -> DataFrame:
    """Parse every record once, then drop export copies.  Filters applied
    afterwards (``is_event``, ``ground``) stay above the deduplication and
    so never repeat the parse."""
    return dedupe_copies(parse_topic(topic, with_extra=with_extra))


#: Records that a task looks through at once for copies, payloads included.
ROWS_PER_TASK = 200_000


def dedupe_copies(topic: DataFrame, records: int | None = None) -> DataFrame:
    """Drop rows repeated by overlapping exports of a recorded topic.

    Rows are dealt out first: copies are few, and looking for them before the
    shuffle too would sort everything that a task reads, payloads included.  A large
    topic is dealt out by its number of ``records``, counted here if not given: Spark
    goes by compressed bytes, and payloads take many times that in memory.
    """
    tasks = (topic.count() if records is None else records) // ROWS_PER_TASK
    large = tasks > topic.sparkSession.sparkContext.defaultParallelism
    return topic.repartition(*([tasks] if large else []), *RECORD_ID).dropDuplicates(RECORD_ID)


def write_batch(df: DataFrame, path: str, batch_id: int,
                partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch so that a retry replaces it instead of adding to it.

    The batch id is a partition column; dynamic partition overwrite then
    replaces only the partitions this batch writes.
    """
    (df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by, "batch_id").parquet(path))


def read_counts(spark: SparkSession, path: str) -> DataFrame:
    """A count table written by :func:`write_batch`; its columns are declared, as it
    may have no row to take them from."""
    return (spark.read.schema("strikes long, `from` long, `to` long").parquet(path)
            .select("strikes", "from", "to"))
