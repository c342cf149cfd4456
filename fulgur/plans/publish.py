"""Jobs that publish tables to a topic (a folder with topic columns offline)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.keys import key_to_long
from fulgur.functions.windows import millis, window_from, window_to
from fulgur.operators import stored_counts as C
from fulgur.operators.ingest import read_counts, write_batch
from fulgur.operators.publish import encode_counts, encode_events
from fulgur.plans.sql_common import CURRENT, EVENT_JSON
from fulgur.session import apply_defaults, fresh_dir
from fulgur.sources.store import read_table
from fulgur.sources.topic import append_topic, topic_records_frame
from fulgur.streaming.ingest import event_table, read_events, run_ingest

# Topic names used when a job publishes to a topic folder.
TOPIC_NAME = "strikes"
COUNTS_TOPIC = "strike_counts"


def _publish(spark: SparkSession, records: DataFrame, name: str, topic: str) -> str:
    path = fresh_dir(spark, name) + "/topic"
    append_topic(topic_records_frame(records, topic), path)
    return path


def _as_text(df: DataFrame) -> DataFrame:
    return df.select("key", F.col("value").cast("string").alias("value"), "timestamp")


def publish_events(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the outgoing events; returns the records read back from the topic."""
    apply_defaults(spark)
    records = encode_events(read_table(spark, tables, "outgoing_events"))
    return _as_text(spark.read.parquet(_publish(spark, records, "publish_events", TOPIC_NAME)))


def export_counts_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Publish each window's current count; returns the records read back."""
    apply_defaults(spark)
    current = C.current_counts(read_table(spark, tables, "strike_panes"))
    records = encode_counts(current)
    path = _publish(spark, records, "export_counts_to_topic", COUNTS_TOPIC)
    return _as_text(spark.read.parquet(path))


def replay_archive_to_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Replay stored events that have a timestamp into the topic, unkeyed,
    so that the ingest can rebuild its tables.  Returns each document's id
    with the record written for it."""
    apply_defaults(spark)
    archive = read_table(spark, tables, "strike_archive").where(F.col("timestamp").isNotNull())
    _publish(spark, encode_events(archive, key=F.lit(None)), "replay_archive_to_topic", TOPIC_NAME)
    return encode_events(archive, key=F.lit(None), keep=("id",)).select(
        "id", F.col("value"), "timestamp")


def roundtrip_publish_ingest(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the outgoing events, ingest that topic, and read the stored
    events back as typed rows with the decoded key."""
    apply_defaults(spark)
    records = encode_events(read_table(spark, tables, "outgoing_events"))
    topic_path = _publish(spark, records, "roundtrip_publish_ingest", TOPIC_NAME)
    out = topic_path.rsplit("/", 1)[0]
    run_ingest(spark, topic_path, table_path=f"{out}/ingest", checkpoint=f"{out}/_checkpoint")
    stored = spark.read.parquet(event_table(f"{out}/ingest")).select(
        "id", "timestamp", "power", "struckTheGround", "longitude", "latitude")
    topic = spark.read.parquet(topic_path).select(
        F.concat_ws(":", "topic", F.col("partition").cast("string"),
                    F.col("offset").cast("string")).alias("id"),
        key_to_long(F.col("key")).alias("key"))
    return (stored.join(topic, "id")
            .select("key", "timestamp", "power", "struckTheGround", "longitude", "latitude"))


def count_published_events(spark: SparkSession, tables: str) -> DataFrame:
    """Publish the outgoing events to a topic that dates records when they are
    appended, ingest it by the payload's time as one bounded run, and append each
    window's ground strikes to a count table, which is returned."""
    apply_defaults(spark)
    records = encode_events(read_table(spark, tables, "outgoing_events")).withColumn("timestamp", F.current_timestamp())
    topic_path = _publish(spark, records, "count_published_events", TOPIC_NAME)
    out = topic_path.rsplit("/", 1)[0]
    run_ingest(spark, topic_path, f"{out}/ingest", f"{out}/checkpoint", payload_time=True)
    t = millis(F.col("event_time"))
    counts = (read_events(spark, f"{out}/ingest").where("struckTheGround")
              .groupBy(window_from(t).alias("from"), window_to(t).alias("to")).agg(F.count("*").alias("strikes")))
    write_batch(counts.select("strikes", "from", "to"), f"{out}/counts", 0)
    return read_counts(spark, f"{out}/counts")


# Reference SQL (DuckDB) of the jobs above; JSON values compare as parsed JSON.

COUNT_PUBLISHED_EVENTS_SQL = """
SELECT count(*) AS strikes, ws - 1 AS "from", ws + 3599999 AS "to"
FROM (SELECT "timestamp" - (("timestamp" % 3600000) + 3600000) % 3600000 AS ws FROM outgoing_events WHERE struckTheGround)
GROUP BY ws
"""

PUBLISH_EVENTS_SQL = f"""
SELECT unhex(lpad(hex(key), 16, '0')) AS key, {EVENT_JSON} AS value,
       make_timestamp("timestamp" * 1000) AS "timestamp"
FROM outgoing_events
"""

EXPORT_COUNTS_TO_TOPIC_SQL = CURRENT + """
SELECT unhex(lpad(hex("from"), 16, '0')) AS key,
       json_object('strikes', strikes, 'from', "from", 'to', "to") AS value,
       make_timestamp("to" * 1000) AS "timestamp"
FROM cur
"""

REPLAY_ARCHIVE_TO_TOPIC_SQL = f"""
SELECT id, {EVENT_JSON} AS value, make_timestamp("timestamp" * 1000) AS "timestamp"
FROM strike_archive WHERE "timestamp" IS NOT NULL
"""

ROUNDTRIP_PUBLISH_INGEST_SQL = """
SELECT key, "timestamp", power, struckTheGround, coordinates.longitude AS longitude,
       coordinates.latitude AS latitude
FROM outgoing_events
"""
