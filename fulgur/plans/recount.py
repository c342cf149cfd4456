"""Jobs that look at the whole history again: other delays, other windows, repaired fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions import payload as P
from fulgur.functions.windows import HOUR_MS, window_from, window_to
from fulgur.operators import ingest as I
from fulgur.operators import lateness as L
from fulgur.operators.records import RECORD_ID, ground_flag, strike_records, with_payload
from fulgur.plans.panes import recorded_clock
from fulgur.plans.sql_common import TOPIC_RECORDS
from fulgur.session import apply_defaults, fresh_dir
from fulgur.sources.store import read_table

DELAYS = tuple(hours * HOUR_MS for hours in (1, 6, 12, 24, 30))


def watermark_tradeoff(spark: SparkSession, tables: str, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """How many ground strikes each watermark delay (ms) would count on time, late or not at all."""
    apply_defaults(spark)
    topic = read_table(spark, tables, "strike_topic")
    return L.delay_tradeoff(strike_records(topic), delays, recorded_clock(spark, tables))


def rebuild_counts(spark: SparkSession, tables: str, size: int = 60) -> DataFrame:
    """Count the ground strikes of the stored events and the topic together, in
    windows of ``size`` seconds, and write them as a new count table.

    The payload's time decides, as a replay changes record times; a topic event
    without one takes its record time.  Each history is counted by itself before
    the few counts meet.
    """
    apply_defaults(spark)
    stored = (read_table(spark, tables, "strike_archive")
              .where(F.col("struckTheGround") & F.col("timestamp").isNotNull()).select(F.col("timestamp").alias("t")))
    obj = F.col("_obj")
    topic = (with_payload(read_table(spark, tables, "strike_topic"))
             .select(*RECORD_ID, ground_flag(obj).alias("ground"),
                     F.coalesce(P.json_long(obj, "$.timestamp"), F.col("t")).alias("t"))
             .dropDuplicates(RECORD_ID).where("ground").select("t"))
    size_ms = size * 1000
    counted = [strikes.groupBy(window_from(F.col("t"), size_ms).alias("from"), window_to(F.col("t"), size_ms).alias("to"))
               .agg(F.count("*").alias("strikes")) for strikes in (stored, topic)]
    counts = counted[0].unionByName(counted[1]).groupBy("from", "to").agg(F.sum("strikes").alias("strikes"))
    out = fresh_dir(spark, "rebuild_counts")
    counts.select("strikes", "from", "to").write.parquet(out)
    return spark.read.schema("strikes long, `from` long, `to` long").parquet(out)


def repair_events(spark: SparkSession, tables: str) -> DataFrame:
    """Topic events with a field that came in the wrong JSON type but can be read:
    integers as strings of digits, the ground flag as a string or as 1 or 0.
    ``repaired`` names the fields put right."""
    apply_defaults(spark)
    obj = F.col("_obj")
    fields = {"timestamp": (P.json_long, P.repaired_long), "power": (P.json_long, P.repaired_long),
              "struckTheGround": (P.json_bool, P.repaired_bool)}
    given = {name: read(obj, f"$.{name}") for name, (read, _) in fields.items()}
    mended = {name: repair(obj, f"$.{name}") for name, (_, repair) in fields.items()}
    names = F.concat_ws(",", *(F.when(mended[name].isNotNull(), F.lit(name)) for name in fields))
    return (with_payload(read_table(spark, tables, "strike_topic"))
            .select(*RECORD_ID, I.record_id().alias("id"),
                    *(F.coalesce(given[name], mended[name]).alias(name) for name in fields), names.alias("repaired"))
            .dropDuplicates(RECORD_ID).where("repaired <> ''").drop(*RECORD_ID))


# Reference SQL (DuckDB) of the jobs above.

WATERMARK_TRADEOFF_SQL = TOPIC_RECORDS + """
, ticks AS (SELECT tick, max(t) AS tick_max FROM r GROUP BY tick),
wm AS (SELECT tick, max(tick_max) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
       FROM ticks),
d AS (SELECT unnest([1, 6, 12, 24, 30]) * 3600000 AS delay_ms),
c AS (SELECT delay_ms, CASE WHEN newest IS NULL OR newest - delay_ms <= ws + 3599999 THEN 1
                            WHEN newest - delay_ms <= ws + 3599999 + 7200000 THEN 2 ELSE 3 END AS class
      FROM r JOIN wm USING (tick), d WHERE ground)
SELECT delay_ms, count(*) FILTER (class = 1) AS on_time, count(*) FILTER (class = 2) AS late,
       count(*) FILTER (class = 3) AS dropped
FROM c GROUP BY delay_ms
"""

REBUILD_COUNTS_SQL = TOPIC_RECORDS + """
, s AS (
  SELECT "timestamp" AS t FROM strike_archive WHERE struckTheGround AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT coalesce(CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                       THEN try_cast(json_extract_string(obj, '$.timestamp') AS BIGINT) END, t)
  FROM r WHERE ground),
w AS (SELECT t - ((t % 60000) + 60000) % 60000 AS ws FROM s)
SELECT count(*) AS strikes, ws - 1 AS "from", ws + 59999 AS "to" FROM w GROUP BY ws
"""


def _repaired_sql(name: str) -> str:
    """The given or repaired integer ``name`` and whether it was repaired."""
    text = f"json_extract_string(obj, '$.{name}')"
    digits = f"json_type(obj, '$.{name}') = 'VARCHAR' AND regexp_full_match({text}, '\\s*-?[0-9]+\\s*')"
    return f"""CASE WHEN json_type(obj, '$.{name}') IN ('BIGINT', 'UBIGINT') OR {digits}
                    THEN try_cast(trim({text}, ' \t\n\r') AS BIGINT) END AS "{name}",
               {digits} AND try_cast(trim({text}, ' \t\n\r') AS BIGINT) IS NOT NULL AS mended_{name}"""


REPAIR_EVENTS_SQL = TOPIC_RECORDS + f"""
, x AS (SELECT *, json_type(obj, '$.struckTheGround') AS kind,
               lower(trim(json_extract_string(obj, '$.struckTheGround'), ' \t\n\r')) AS flag
        FROM (SELECT topic, "partition", "offset", obj FROM r WHERE is_event)),
f AS (SELECT topic || ':' || "partition" || ':' || "offset" AS id, {_repaired_sql("timestamp")}, {_repaired_sql("power")},
        CASE WHEN kind = 'BOOLEAN' OR (kind = 'VARCHAR' AND flag IN ('true', 'false')) THEN flag = 'true'
             WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND try_cast(flag AS DOUBLE) IN (0, 1)
             THEN try_cast(flag AS DOUBLE) = 1 END AS struckTheGround, kind
      FROM x)
SELECT id, "timestamp", power, struckTheGround, repaired
FROM (SELECT *, concat_ws(',', CASE WHEN mended_timestamp THEN 'timestamp' END, CASE WHEN mended_power THEN 'power' END,
        CASE WHEN kind <> 'BOOLEAN' AND struckTheGround IS NOT NULL THEN 'struckTheGround' END) AS repaired FROM f)
WHERE repaired <> ''
"""
