"""Jobs that read the recorded topic: decoding, checks and batch counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.windows import HOUR_MS, millis, window_from, window_to
from fulgur.operators import topic_quality as Q
from fulgur.operators.counting import sliding_window_count, window_count
from fulgur.operators.records import decoded_records, strike_records, validate_records
from fulgur.plans.sql_common import TOPIC_RECORDS
from fulgur.session import apply_defaults
from fulgur.sources.store import read_table


def _topic(spark: SparkSession, tables: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, tables, "strike_topic")


def read_topic_records(spark: SparkSession, tables: str) -> DataFrame:
    """Every record decoded: long key, UTF-8 value text, record time."""
    return decoded_records(_topic(spark, tables))


def first_records(spark: SparkSession, tables: str, n: int = 100) -> DataFrame:
    """The first ``n`` records by arrival, partition and offset, as a batch.

    ``orderBy().limit()`` plans a TakeOrderedAndProject: each task keeps its
    own top ``n`` and only those reach the final merge.
    """
    return (decoded_records(_topic(spark, tables))
            .orderBy("arrival", "partition", "offset").limit(n)
            .drop("arrival"))


def distinct_topic_records(spark: SparkSession, tables: str) -> DataFrame:
    """The topic without the rows repeated by overlapping exports."""
    return _topic(spark, tables).dropDuplicates(["topic", "partition", "offset"])


def assign_windows(spark: SparkSession, tables: str) -> DataFrame:
    """Each record's event time (record time) and hourly window."""
    return strike_records(_topic(spark, tables)).select(
        "partition", "offset", F.col("t").alias("event_ms"), "from", "to", "ground")


def topic_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Records the ingest cannot store or count, with the first reason."""
    return validate_records(_topic(spark, tables)).select("partition", "offset", "reason")


def redelivered_records(spark: SparkSession, tables: str) -> DataFrame:
    """Producer retries: groups of equal key, value and record time."""
    return Q.redelivered(_topic(spark, tables))


def offset_gaps(spark: SparkSession, tables: str) -> DataFrame:
    """Offset ranges missing inside each partition."""
    return Q.offset_gaps(_topic(spark, tables))


def payload_clock_skew(spark: SparkSession, tables: str) -> DataFrame:
    """Events whose payload time differs from the record time."""
    return Q.clock_skew(_topic(spark, tables))


def unknown_field_inventory(spark: SparkSession, tables: str) -> DataFrame:
    """Events per top-level field name outside the event shape."""
    return Q.unknown_fields(_topic(spark, tables))


def lateness_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Records per arrival-delay bucket."""
    return Q.lateness_profile(_topic(spark, tables))


def partition_report(spark: SparkSession, tables: str) -> DataFrame:
    """Per-partition volume, offsets, keys and event-time range."""
    return Q.partition_report(_topic(spark, tables))


def station_activity(spark: SparkSession, tables: str) -> DataFrame:
    """Per-station volume, ground strikes and event-time range."""
    return Q.station_activity(strike_records(_topic(spark, tables)))


def station_health(spark: SparkSession, tables: str) -> DataFrame:
    """Per-station data quality: non-events, bad flags, retries and delays."""
    return Q.station_health(_topic(spark, tables))


def window_strike_counts(spark: SparkSession, tables: str, size: int = 3600) -> DataFrame:
    """Ground strikes per tumbling window of ``size`` seconds; nothing is late."""
    records = strike_records(_topic(spark, tables), size_ms=size * 1000)
    return window_count(records).select("strikes", "from", "to")


def station_hourly_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Ground strikes per station and hourly window; nothing is late."""
    return window_count(strike_records(_topic(spark, tables)), keys=("station",))


def sliding_window_counts(spark: SparkSession, tables: str, size: int = 3600,
                          slide: int = 600) -> DataFrame:
    """Ground strikes per one-hour window sliding every ten minutes."""
    return sliding_window_count(strike_records(_topic(spark, tables)),
                                size * 1000, slide * 1000)


# Register size of the station sketch: 2^14 registers, about 0.8 % standard
# error, so the 5 % bound is six standard errors; small counts are exact
# because the sketch keeps a list of distinct hashes until it fills.
STATION_SKETCH_LG_K = 14


def approx_distinct_stations(spark: SparkSession, tables: str) -> DataFrame:
    """Estimated distinct stations per hourly window, from mergeable HLL
    sketches of the 8-byte keys (null and malformed keys are skipped).

    Export copies repeat a key in the same window, so they need no
    deduplication here; the sketch aggregate is partial before the shuffle.
    """
    t = millis(F.col("timestamp"))
    station = F.when(F.octet_length("key") == 8, F.col("key"))
    sketch = F.hll_sketch_agg(station, STATION_SKETCH_LG_K)
    return (_topic(spark, tables)
            .groupBy(window_from(t, HOUR_MS).alias("from"), window_to(t, HOUR_MS).alias("to"))
            .agg(sketch.alias("sketch"))
            .select("from", "to", F.hll_sketch_estimate("sketch").alias("stations")))


# Reference SQL (DuckDB) of the jobs above.

READ_TOPIC_RECORDS_SQL = TOPIC_RECORDS + """
SELECT topic, "partition", "offset", station AS key_long, txt AS value_text,
       "timestamp" AS event_time, arrival
FROM r
"""

FIRST_RECORDS_SQL = TOPIC_RECORDS + """
SELECT topic, "partition", "offset", station AS key_long, txt AS value_text,
       "timestamp" AS event_time
FROM r ORDER BY arrival, "partition", "offset" LIMIT 100
"""

DISTINCT_TOPIC_RECORDS_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM strike_topic
"""

ASSIGN_WINDOWS_SQL = TOPIC_RECORDS + """
SELECT "partition", "offset", t AS event_ms, ws - 1 AS "from", ws + 3599999 AS "to", ground FROM r
"""

TOPIC_VALIDATION_SQL = TOPIC_RECORDS + """
SELECT "partition", "offset", reason FROM (
  SELECT *, CASE
    WHEN key IS NOT NULL AND octet_length(key) <> 8 THEN 'bad_key'
    WHEN value IS NULL THEN 'null_value'
    WHEN txt IS NULL THEN 'not_utf8'
    WHEN obj IS NULL THEN 'not_object'
    WHEN coalesce(json_type(obj, '$.struckTheGround'), 'MISSING') <> 'BOOLEAN' THEN 'bad_flag'
  END AS reason FROM r)
WHERE reason IS NOT NULL
"""

REDELIVERED_RECORDS_SQL = TOPIC_RECORDS + """
SELECT arg_min("partition", (arrival, "partition", "offset")) AS first_partition,
       arg_min("offset", (arrival, "partition", "offset")) AS first_offset,
       count(*) AS copies
FROM r GROUP BY key, value, "timestamp" HAVING count(*) >= 2
"""

OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM strike_topic),
n AS (SELECT "partition", "offset",
             lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS nxt FROM o)
SELECT "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt > "offset" + 1
"""

PAYLOAD_CLOCK_SKEW_SQL = TOPIC_RECORDS + """
SELECT "partition", "offset", t AS event_ms, p AS payload_ms, p - t AS skew_ms FROM (
  SELECT *, CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                 THEN try_cast(json_extract_string(obj, '$.timestamp') AS BIGINT) END AS p
  FROM r WHERE obj IS NOT NULL)
WHERE p IS NOT NULL AND p <> t
"""

UNKNOWN_FIELD_INVENTORY_SQL = TOPIC_RECORDS + """
SELECT field, count(*) AS events FROM (
  SELECT DISTINCT topic, "partition", "offset", unnest(json_keys(obj)) AS field
  FROM r WHERE obj IS NOT NULL)
WHERE field NOT IN ('timestamp', 'power', 'struckTheGround', 'coordinates')
GROUP BY field
"""

LATENESS_PROFILE_SQL = TOPIC_RECORDS + """
SELECT CASE WHEN a - t < 0 THEN 'negative' WHEN a - t < 1000 THEN 'under_1s'
            WHEN a - t < 60000 THEN '1s_to_1m' WHEN a - t < 3600000 THEN '1m_to_1h'
            WHEN a - t < 86400000 THEN '1h_to_24h' WHEN a - t < 93600000 THEN '24h_to_26h'
            ELSE '26h_and_more' END AS bucket,
       count(*) AS records
FROM r GROUP BY ALL
"""

PARTITION_REPORT_SQL = TOPIC_RECORDS + """
SELECT "partition", count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT key) AS distinct_keys, count(*) FILTER (WHERE key IS NULL) AS null_keys,
       min("timestamp") AS min_event_time, max("timestamp") AS max_event_time
FROM r GROUP BY ALL
"""

STATION_ACTIVITY_SQL = TOPIC_RECORDS + """
SELECT station, count(*) AS records, count(*) FILTER (WHERE ground) AS ground,
       min("timestamp") AS first_event_time, max("timestamp") AS last_event_time
FROM r GROUP BY ALL
"""

WINDOW_STRIKE_COUNTS_SQL = TOPIC_RECORDS + """
SELECT count(*) AS strikes, ws - 1 AS "from", ws + 3599999 AS "to" FROM r WHERE ground GROUP BY ws
"""

STATION_HOURLY_COUNTS_SQL = TOPIC_RECORDS + """
SELECT station, ws - 1 AS "from", ws + 3599999 AS "to", count(*) AS strikes
FROM r WHERE ground GROUP BY ALL
"""

SLIDING_WINDOW_COUNTS_SQL = TOPIC_RECORDS + """
SELECT s - 1 AS "from", s + 3599999 AS "to", count(*) AS strikes FROM (
  SELECT unnest(generate_series(t - ((t % 600000) + 600000) % 600000 - 3000000,
                                t - ((t % 600000) + 600000) % 600000, 600000)) AS s
  FROM r WHERE ground)
GROUP BY s
"""

APPROX_DISTINCT_STATIONS_SQL = """
WITH x AS (SELECT epoch_us("timestamp") // 1000 AS t,
                  CASE WHEN octet_length(key) = 8 THEN key END AS k FROM strike_topic)
SELECT t - ((t % 3600000) + 3600000) % 3600000 - 1 AS "from",
       t - ((t % 3600000) + 3600000) % 3600000 + 3599999 AS "to",
       count(DISTINCT k) AS stations
FROM x GROUP BY ALL
"""

STATION_HEALTH_SQL = TOPIC_RECORDS + """
, per AS (
  SELECT station, count(*) AS records, count(*) FILTER (WHERE obj IS NULL) AS not_events,
         count(*) FILTER (WHERE obj IS NOT NULL
                          AND coalesce(json_type(obj, '$.struckTheGround'), 'MISSING') <> 'BOOLEAN')
           AS bad_flag,
         count(*) FILTER (WHERE a - t > 60000) AS delayed
  FROM r GROUP BY station),
copies AS (
  SELECT station, CAST(sum(n - 1) AS BIGINT) AS retries FROM (
    SELECT any_value(station) AS station, count(*) AS n FROM r GROUP BY key, value, "timestamp")
  GROUP BY station)
SELECT station, CAST(sum(records) AS BIGINT) AS records,
       CAST(sum(not_events) AS BIGINT) AS not_events, CAST(sum(bad_flag) AS BIGINT) AS bad_flag,
       CAST(sum(retries) AS BIGINT) AS retries, CAST(sum(delayed) AS BIGINT) AS delayed
FROM (SELECT station, records, not_events, bad_flag, 0 AS retries, delayed FROM per
      UNION ALL
      SELECT station, 0, 0, 0, retries, 0 FROM copies)
GROUP BY station
"""
