"""Ingest jobs: topic to event table, count table and archive.

Outputs go to fresh folders under the shared scratch root; each job
returns what it stored, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.windows import TICK_MS, millis, tick_ms, window_from, window_to
from fulgur.operators import ingest as I
from fulgur.operators import lateness as L
from fulgur.operators.records import parse_topic, strike_records
from fulgur.operators.store_reads import stored_event_defaults
from fulgur.operators.stored_counts import current_counts
from fulgur.operators.topic_quality import first_arrivals
from fulgur.plans.panes import recorded_clock
from fulgur.plans.sql_common import CLASSES, PANES, TOPIC_RECORDS, TYPED_PAYLOAD, records_from
from fulgur.session import apply_defaults, fresh_dir
from fulgur.sources.store import read_table, table_path
from fulgur.streaming.ingest import event_table, offset_intervals, read_events, run_ingest
from fulgur.streaming.pipeline import close_panes, run_pipeline, start_pipeline, stored_panes, stored_tallies


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, tables, "strike_topic")


def _stored_events(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*I.EVENT_COLUMNS)


def ingest_events(spark: SparkSession, tables: str) -> DataFrame:
    """Stream the topic into the event table (partitioned by UTC day) and the
    quarantine, with a checkpoint, and return the stored events."""
    apply_defaults(spark)
    out = fresh_dir(spark, "ingest_events")
    run_ingest(spark, f"{tables.rstrip('/')}/strike_topic.parquet",
               table_path=f"{out}/ingest", checkpoint=f"{out}/_checkpoint")
    return _stored_events(spark, event_table(f"{out}/ingest"))


def ingest_with_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Run the whole ingest as one checkpointed stream and return the count table:
    one row per pane, on-time and late."""
    return stored_panes(spark, _ingested(spark, tables, "ingest_with_counts")).select("strikes", "from", "to")


def _ingested(spark: SparkSession, tables: str, name: str, **options) -> str:
    """A new folder with the tables of a whole ingest (see :mod:`fulgur.streaming.pipeline`)."""
    apply_defaults(spark)
    out = fresh_dir(spark, name)
    run_pipeline(spark, table_path(tables, "strike_topic"), f"{out}/tables", f"{out}/checkpoint", **options)
    return f"{out}/tables"


def ingest_from_latest(spark: SparkSession, tables: str, begin: int = 1_751_932_800_000) -> DataFrame:
    """Join the running topic at ``begin`` (ms): only what arrives from then on is
    stored, counted and moves the watermark.  Returns each window's final counts."""
    out = _ingested(spark, tables, "ingest_from_latest", starting=begin)
    return L.settled_counts(L.classify_tallies(stored_tallies(spark, out)))


def ingested_events_since(spark: SparkSession, tables: str, since: int | None = 1_752_148_800_000) -> DataFrame:
    """Ingest the topic, then answer from the event table: events with a payload time
    after ``since`` (ms), or without it all events, newest first."""
    apply_defaults(spark)
    out = fresh_dir(spark, "ingested_events_since")
    run_ingest(spark, table_path(tables, "strike_topic"), f"{out}/ingest", f"{out}/checkpoint")
    events = read_events(spark, f"{out}/ingest", since)
    served = stored_event_defaults(events)
    return served if since is not None else served.orderBy(F.desc_nulls_last("timestamp"), "id")


def ingest_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Ingest the topic in two runs, the second from the first one's checkpoint, and
    balance each partition's records against the tables written."""
    topic = _topic(spark, tables)
    out = fresh_dir(spark, "ingest_audit")
    middle = topic.agg(F.percentile_approx(F.unix_millis("arrival"), 0.5)).first()[0] or 0
    half = F.timestamp_millis(F.lit(middle - middle % TICK_MS))
    for part in (F.col("arrival") < half, F.col("arrival") >= half):
        topic.where(part).write.mode("append").parquet(f"{out}/topic")
        start_pipeline(spark, f"{out}/topic", f"{out}/tables", f"{out}/checkpoint",
                       trigger={"availableNow": True}).awaitTermination()
    close_panes(spark, f"{out}/tables")
    return audit(topic, f"{out}/tables")


def audit(topic: DataFrame, stored: str) -> DataFrame:
    """One row per topic partition: its ``records``, how many of them the tables in
    ``stored`` hold as events (``stored``) or ``quarantined``, and the ``ground`` strikes among the
    events that were ``counted`` or ``dropped``."""
    spark, keys = topic.sparkSession, ["topic", "partition"]
    records = offset_intervals(topic).groupBy(*keys).agg(F.sum(F.col("last") - F.col("first") + 1).alias("records"))
    kept = spark.read.schema("kind string, topic string, `partition` int, event_time timestamp, arrival timestamp, "
                             "struckTheGround boolean").parquet(f"{stored}/ingest")
    t = millis(F.col("event_time"))
    strikes = kept.where("kind = 'event' and struckTheGround").select(
        *keys, F.lit(True).alias("ground"), tick_ms(F.col("arrival")).alias("tick"),
        window_from(t).alias("from"), window_to(t).alias("to"))
    timed = L.classify_counts(strikes, (*keys, "from", "to"), clock=stored_tallies(spark, stored))
    ground = timed.groupBy(*keys).agg(F.sum("n").alias("ground"), L.strikes_of(L.DROPPED).alias("dropped"))
    tables = kept.groupBy(*keys).agg(F.count_if(F.col("kind") == "event").alias("stored"),
                                     F.count_if(F.col("kind") != "event").alias("quarantined"))
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (records.join(tables, keys, "full").join(ground, keys, "left")
            .select(*keys, *map(zero, ("records", "stored", "quarantined", "ground")),
                    (F.coalesce("ground", F.lit(0)) - F.coalesce("dropped", F.lit(0))).alias("counted"), zero("dropped")))


def out_of_balance(audited: DataFrame) -> DataFrame:
    """Partitions of an :func:`audit` with lost or doubled rows."""
    return audited.where("records <> stored + quarantined or ground <> counted + dropped")


def bounded_ingest(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """Ingest the first ``n`` records (by arrival, partition, offset) as one
    batch: store their events and count ground strikes per hourly window.
    Nothing is late in a batch, so each window gets exactly one count."""
    topic = I.dedupe_copies(_topic(spark, tables))
    first = topic.orderBy("arrival", "partition", "offset").limit(n)
    out = fresh_dir(spark, "bounded_ingest")
    parsed = parse_topic(first).persist()
    try:
        I.write_batch(I.ingest_rows(parsed), f"{out}/ingest", 0, ("kind", "day"))
        counts = (parsed.where(F.col("ground"))
                  .groupBy("from", "to").agg(F.count("*").alias("strikes")))
        I.write_batch(counts.select("strikes", "from", "to"), f"{out}/counts", 0)
    finally:
        parsed.unpersist()
    return I.read_counts(spark, f"{out}/counts")


def append_to_archive(spark: SparkSession, tables: str, batch_id: int = 0) -> DataFrame:
    """Append the topic's events to the stored event collection and return
    the whole collection.

    Only the new rows are written, into the batch's own partition of the
    appended folder, which a retry of the same batch overwrites; the
    existing collection is read where it is and never rewritten.
    """
    apply_defaults(spark)
    out = fresh_dir(spark, "append_to_archive")
    existing = read_table(spark, tables, "strike_archive").select(
        "id", "timestamp", "power", "struckTheGround",
        F.col("coordinates.longitude").alias("longitude"),
        F.col("coordinates.latitude").alias("latitude"), "extra")
    new = I.event_rows(I.parsed_records(_topic(spark, tables), with_extra=True),
                       with_extra=True)
    I.write_batch(new.select(*I.ARCHIVE_COLUMNS), f"{out}/appended", batch_id)
    appended = spark.read.parquet(f"{out}/appended").select(*I.ARCHIVE_COLUMNS)
    return existing.unionByName(appended)


def _new_panes(spark: SparkSession, tables: str) -> DataFrame:
    topic = _topic(spark, tables)
    records = strike_records(topic)
    return L.pane_history(L.classify_counts(records, clock=recorded_clock(spark, tables))).select(
        "from", "to", "strikes")


def append_panes(spark: SparkSession, tables: str, batch_id: int = 0) -> DataFrame:
    """Append newly computed panes to the count table and return all rows.

    The new panes go into the batch's own partition (a retry overwrites
    it); stored panes are never rewritten.
    """
    out = fresh_dir(spark, "append_panes")
    I.write_batch(_new_panes(spark, tables), f"{out}/appended", batch_id)
    old = read_table(spark, tables, "strike_panes").select("from", "to", "strikes")
    return old.unionByName(I.read_counts(spark, f"{out}/appended"))


def merge_current_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert new panes into the table of current counts per window.

    The merge keeps the greatest count per (from, to), so merging the same
    panes twice leaves the table unchanged.  The merged table is written to
    a new version folder, the way a table without MERGE support is updated.
    """
    out = fresh_dir(spark, "merge_current_counts")
    current = current_counts(read_table(spark, tables, "strike_panes")).select(
        "from", "to", "strikes")
    current.write.parquet(f"{out}/v0")
    merged = upsert_max(spark.read.parquet(f"{out}/v0"), _new_panes(spark, tables))
    merged.write.parquet(f"{out}/v1")
    return spark.read.parquet(f"{out}/v1")


def upsert_max(current: DataFrame, panes: DataFrame) -> DataFrame:
    """Current counts after merging ``panes``: the greatest count per window."""
    return (current.select("from", "to", "strikes")
            .unionByName(panes.select("from", "to", "strikes"))
            .groupBy("from", "to").agg(F.max("strikes").alias("strikes")))


def dedupe_events(spark: SparkSession, tables: str) -> DataFrame:
    """Records without producer retries: the first arrival of each group of
    equal key, value and record time."""
    return first_arrivals(_topic(spark, tables))


# Reference SQL (DuckDB) of the jobs above.

INGEST_EVENTS_SQL = TOPIC_RECORDS + f"""
SELECT topic || ':' || "partition" || ':' || "offset" AS id, {TYPED_PAYLOAD},
       txt AS doc, "timestamp" AS event_time
FROM r WHERE obj IS NOT NULL
"""

INGEST_WITH_COUNTS_SQL = TOPIC_RECORDS + CLASSES + PANES + """
SELECT strikes, "from", "to" FROM history
"""

INGEST_FROM_LATEST_SQL = records_from(1_751_932_800_000) + CLASSES + """
SELECT "from", "to", count(*) AS strikes, count(*) FILTER (timing = 'ON_TIME') AS on_time_strikes,
       count(*) FILTER (timing = 'LATE') AS late_strikes
FROM cls WHERE timing <> 'DROPPED' GROUP BY ALL
"""

INGESTED_EVENTS_SINCE_SQL = TOPIC_RECORDS + f"""
, e AS (SELECT topic || ':' || "partition" || ':' || "offset" AS id, {TYPED_PAYLOAD},
               json_type(obj, '$.coordinates') = 'OBJECT' AS placed
        FROM r WHERE obj IS NOT NULL)
SELECT id, "timestamp", coalesce(power, 0) AS power, coalesce(struckTheGround, false) AS struckTheGround,
       CASE WHEN placed THEN coalesce(longitude, 0) END AS longitude,
       CASE WHEN placed THEN coalesce(latitude, 0) END AS latitude
FROM e WHERE "timestamp" > 1752148800000
"""

INGEST_AUDIT_SQL = TOPIC_RECORDS + CLASSES + """
, late AS (SELECT topic, "partition", count(*) AS ground, count(*) FILTER (timing = 'DROPPED') AS dropped
           FROM cls GROUP BY ALL)
SELECT topic, "partition", count(*) AS records, count(*) FILTER (is_event) AS stored,
       count(*) FILTER (NOT is_event) AS quarantined, coalesce(any_value(late.ground), 0) AS ground,
       coalesce(any_value(late.ground - late.dropped), 0) AS counted, coalesce(any_value(late.dropped), 0) AS dropped
FROM r LEFT JOIN late USING (topic, "partition") GROUP BY topic, "partition"
"""

BOUNDED_INGEST_SQL = """
WITH RECURSIVE first_n AS (
  SELECT * FROM (SELECT DISTINCT ON (topic, "partition", "offset") * FROM strike_topic)
  ORDER BY arrival, "partition", "offset" LIMIT 100),
x AS (
  SELECT epoch_us("timestamp") // 1000 AS t, try(decode(value)) AS txt FROM first_n),
g AS (
  SELECT t - ((t % 3600000) + 3600000) % 3600000 AS ws FROM x
  WHERE txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
    AND json_type(txt, '$.struckTheGround') = 'BOOLEAN'
    AND json_extract(txt, '$.struckTheGround')::BOOLEAN)
SELECT count(*) AS strikes, ws - 1 AS "from", ws + 3599999 AS "to" FROM g GROUP BY ws
"""

APPEND_TO_ARCHIVE_SQL = TOPIC_RECORDS + f"""
, extra AS (
  SELECT topic, "partition", "offset",
         json_group_object(k, json_extract(obj, '$."' || k || '"')) AS extra
  FROM (SELECT topic, "partition", "offset", obj, unnest(json_keys(obj)) AS k
        FROM r WHERE obj IS NOT NULL)
  WHERE NOT (
    (k IN ('timestamp', 'power')
       AND json_type(obj, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'NULL'))
    OR (k = 'struckTheGround' AND json_type(obj, '$."' || k || '"') IN ('BOOLEAN', 'NULL'))
    OR (k = 'coordinates' AND json_type(obj, '$."' || k || '"') IN ('OBJECT', 'NULL')))
  GROUP BY ALL)
SELECT id, "timestamp", power, struckTheGround, coordinates.longitude AS longitude,
       coordinates.latitude AS latitude, extra
FROM strike_archive
UNION ALL
SELECT topic || ':' || "partition" || ':' || "offset" AS id, {TYPED_PAYLOAD}, extra.extra
FROM r LEFT JOIN extra USING (topic, "partition", "offset") WHERE obj IS NOT NULL
"""

APPEND_PANES_SQL = TOPIC_RECORDS + CLASSES + PANES + """
SELECT "from", "to", strikes FROM strike_panes
UNION ALL
SELECT "from", "to", strikes FROM history
"""

MERGE_CURRENT_COUNTS_SQL = TOPIC_RECORDS + CLASSES + PANES + """
SELECT "from", "to", max(strikes) AS strikes FROM (
  SELECT "from", "to", strikes FROM strike_panes
  UNION ALL
  SELECT "from", "to", strikes FROM history)
GROUP BY ALL
"""

DEDUPE_EVENTS_SQL = TOPIC_RECORDS + """
SELECT arg_min("partition", (arrival, "partition", "offset")) AS "partition",
       arg_min("offset", (arrival, "partition", "offset")) AS "offset",
       "timestamp" AS event_time
FROM r GROUP BY key, value, "timestamp"
"""
