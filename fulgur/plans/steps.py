"""Single pipeline steps as jobs over a folder of tables.

Each function runs one step of the ingest, count or publish pipeline over
the whole tables, so a step can be run and inspected on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.operators import ingest as I
from fulgur.operators import lateness as L
from fulgur.operators.publish import encode_events as encode
from fulgur.operators.records import RECORD_ID, distinct_records, parse_topic, strike_records
from fulgur.plans.panes import recorded_clock
from fulgur.plans.sql_common import CLASSES, EVENT_JSON, PANES, TOPIC_RECORDS, TYPED_PAYLOAD
from fulgur.session import apply_defaults, fresh_dir
from fulgur.sources.store import read_table, table_path
from fulgur.sources.topic import TOPIC_COLUMNS, append_topic, read_topic_stream, topic_records_frame


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, tables, "strike_topic")


def stream_source(spark: SparkSession, tables: str) -> DataFrame:
    """Read the topic as a stream from its earliest record and land every
    record it delivers (a checkpointed file sink); returns what was read."""
    apply_defaults(spark)
    out = fresh_dir(spark, "stream_source")
    query = (read_topic_stream(spark, table_path(tables, "strike_topic"))
             .writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .trigger(availableNow=True).start(f"{out}/records"))
    query.awaitTermination()
    return spark.read.parquet(f"{out}/records").select(*TOPIC_COLUMNS)


def bounded_source(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The first ``n`` records (by arrival, partition, offset) as a batch."""
    return (I.dedupe_copies(_topic(spark, tables))
            .orderBy("arrival", "partition", "offset").limit(n))


def parse_events(spark: SparkSession, tables: str) -> DataFrame:
    """Topic records turned into typed events (non-events left out)."""
    return I.event_rows(I.parsed_records(_topic(spark, tables))).select(*I.EVENT_COLUMNS)


def ground_filter(spark: SparkSession, tables: str) -> DataFrame:
    """Topic events whose struckTheGround is JSON true."""
    parsed = I.parsed_records(_topic(spark, tables))
    return I.event_rows(parsed.where(F.col("ground"))).select(*I.EVENT_COLUMNS)


def event_time(spark: SparkSession, tables: str) -> DataFrame:
    """Each event's two clocks: the record time that windows use and the
    payload timestamp that reads use."""
    parsed = parse_topic(_topic(spark, tables))
    return (distinct_records(
        parsed.select(*RECORD_ID, "is_event", "event_time", F.col("t").alias("event_ms"),
                      F.col("timestamp").alias("payload_ms")),
        "is_event", "event_time", "event_ms", "payload_ms")
        .where(F.col("is_event")).drop("topic", "is_event"))


def encode_events(spark: SparkSession, tables: str) -> DataFrame:
    """Outgoing events as records: 8-byte key, JSON value, record time."""
    apply_defaults(spark)
    return encode(read_table(spark, tables, "outgoing_events")).select(
        "key", F.col("value").cast("string").alias("value"), "timestamp")


def topic_publish(spark: SparkSession, tables: str) -> DataFrame:
    """Append the encoded outgoing events to a topic folder; returns the
    topic rows as stored, with partitions and offsets."""
    apply_defaults(spark)
    path = fresh_dir(spark, "topic_publish") + "/topic"
    append_topic(topic_records_frame(encode(read_table(spark, tables, "outgoing_events")),
                                     "strikes"), path)
    return spark.read.parquet(path).select(*TOPIC_COLUMNS)


def count_sink(spark: SparkSession, tables: str, batch_id: int = 0) -> DataFrame:
    """Append one row per pane of the topic's count to a count table (one
    partition per batch, replaced on retry); returns the stored rows."""
    topic = _topic(spark, tables)
    history = L.pane_history(L.classify_counts(strike_records(topic), clock=recorded_clock(spark, tables)))
    out = fresh_dir(spark, "count_sink")
    I.write_batch(history.select("strikes", "from", "to"), f"{out}/counts", batch_id)
    return I.read_counts(spark, f"{out}/counts")


# Reference SQL (DuckDB) of the jobs above.

BOUNDED_SOURCE_SQL = """
SELECT * FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM strike_topic)
ORDER BY arrival, "partition", "offset" LIMIT 100
"""

STREAM_SOURCE_SQL = "SELECT * FROM strike_topic"

PARSE_EVENTS_SQL = TOPIC_RECORDS + f"""
SELECT topic || ':' || "partition" || ':' || "offset" AS id, {TYPED_PAYLOAD},
       txt AS doc, "timestamp" AS event_time
FROM r WHERE obj IS NOT NULL
"""

GROUND_FILTER_SQL = PARSE_EVENTS_SQL.replace("WHERE obj IS NOT NULL", "WHERE ground")

EVENT_TIME_SQL = TOPIC_RECORDS + """
SELECT "partition", "offset", "timestamp" AS event_time, t AS event_ms,
       CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(json_extract_string(obj, '$.timestamp') AS BIGINT) END AS payload_ms
FROM r WHERE obj IS NOT NULL
"""

ENCODE_EVENTS_SQL = f"""
SELECT unhex(lpad(hex(key), 16, '0')) AS key, {EVENT_JSON} AS value,
       make_timestamp("timestamp" * 1000) AS "timestamp"
FROM outgoing_events
"""

COUNT_SINK_SQL = TOPIC_RECORDS + CLASSES + PANES + """
SELECT strikes, "from", "to" FROM history
"""
