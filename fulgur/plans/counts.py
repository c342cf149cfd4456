"""Jobs over the stored count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fulgur.functions.windows import HOUR_MS
from fulgur.operators import stored_counts as C
from fulgur.plans.archive import archive_window_counts
from fulgur.plans.sql_common import CURRENT
from fulgur.session import apply_defaults
from fulgur.sources.store import read_table

# Hourly windows of the week before a window.
WEEK_HOURS = 168


def _panes(spark: SparkSession, tables: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, tables, "strike_panes")


def all_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored pane, superseded and repeated ones included."""
    return _panes(spark, tables).select("strikes", "from", "to")


def current_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each window's current count (its latest correction) and pane count."""
    return C.current_counts(_panes(spark, tables))


def counts_in_range(spark: SparkSession, tables: str, lo: int = 1_749_427_200_000,
                    hi: int = 1_750_032_000_000) -> DataFrame:
    """Current counts of the windows inside ``[lo, hi)``."""
    current = C.current_counts(_panes(spark, tables))
    return C.in_range(current, lo, hi).select("from", "to", "strikes")


def late_correction_deltas(spark: SparkSession, tables: str) -> DataFrame:
    """What each correction added to its window's count."""
    return C.correction_deltas(_panes(spark, tables)).select(
        "from", "to", "strikes", "pane_rank", "delta")


def rolling_24h_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each hourly window with the total of the trailing 24 hours."""
    hourly = C.hourly(C.current_counts(_panes(spark, tables))).select("from", "to", "strikes")
    return C.rolling_sum(hourly).select("from", "to", "strikes", "last_24h")


def count_anomalies(spark: SparkSession, tables: str, sigmas: float = 3.0) -> DataFrame:
    """Hourly windows far above the level of the week before them."""
    hourly = C.hourly(C.current_counts(_panes(spark, tables))).select("from", "to", "strikes")
    first_from = hourly.agg(F.min("from")).scalar()
    stats = C.preceding_stats(hourly, WEEK_HOURS)
    return (hourly.join(stats, "from")
            .where(F.col("from") - WEEK_HOURS * HOUR_MS >= first_from)
            .where(F.col("strikes") > F.col("mean") + sigmas * F.col("sd"))
            .select("from", "to", "strikes", "mean", "sd"))


def count_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly windows whose stored count differs from a recount of events."""
    stored = C.hourly(C.current_counts(_panes(spark, tables))).select(
        "from", "to", F.col("strikes").alias("stored"))
    recount = archive_window_counts(spark, tables).withColumnRenamed("strikes", "recount")
    both = stored.join(recount, ["from", "to"], "full_outer")
    diff = F.coalesce("recount", F.lit(0)) - F.coalesce("stored", F.lit(0))
    return (both.select("from", "to", "stored", "recount", diff.alias("diff"))
            .where(~F.col("stored").eqNullSafe(F.col("recount"))))


# Reference SQL (DuckDB) of the jobs above.

ALL_COUNTS_SQL = 'SELECT strikes, "from", "to" FROM strike_panes'

CURRENT_COUNTS_SQL = CURRENT + "SELECT * FROM cur"

COUNTS_IN_RANGE_SQL = CURRENT + """
SELECT "from", "to", strikes FROM cur
WHERE "from" + 1 >= 1749427200000 AND "to" + 1 <= 1750032000000
"""

LATE_CORRECTION_DELTAS_SQL = """
WITH d AS (SELECT DISTINCT "from", "to", strikes FROM strike_panes)
SELECT "from", "to", strikes,
       CAST(row_number() OVER (PARTITION BY "from", "to" ORDER BY strikes) AS INTEGER) AS pane_rank,
       strikes - coalesce(lag(strikes) OVER (PARTITION BY "from", "to" ORDER BY strikes), 0) AS delta
FROM d
"""

ROLLING_24H_COUNTS_SQL = CURRENT + """
, h AS (SELECT "from", "to", strikes FROM cur WHERE "to" - "from" = 3600000)
SELECT a."from", a."to", a.strikes, CAST(sum(b.strikes) AS BIGINT) AS last_24h
FROM h a JOIN h b ON b."from" > a."from" - 86400000 AND b."from" <= a."from"
GROUP BY ALL
"""

COUNT_ANOMALIES_SQL = CURRENT + """
, h AS (SELECT "from", "to", strikes FROM cur WHERE "to" - "from" = 3600000),
k AS (SELECT h."from", h."to", h.strikes, g.k FROM h, range(1, 169) g(k)),
s AS (
  SELECT k."from", k."to", k.strikes,
         sum(coalesce(p.strikes, 0)) / 168.0 AS mean,
         sqrt(greatest(sum(coalesce(p.strikes, 0) * coalesce(p.strikes, 0)) / 168.0
                       - pow(sum(coalesce(p.strikes, 0)) / 168.0, 2), 0)) AS sd
  FROM k LEFT JOIN h p ON p."from" = k."from" - k.k * 3600000
  GROUP BY ALL)
SELECT * FROM s
WHERE "from" - 168 * 3600000 >= (SELECT min("from") FROM h) AND strikes > mean + 3 * sd
"""

COUNT_RECONCILIATION_SQL = CURRENT + """
, st AS (SELECT "from", "to", strikes AS stored FROM cur WHERE "to" - "from" = 3600000),
g AS (
  SELECT *, "timestamp" - (("timestamp" % 3600000) + 3600000) % 3600000 AS ws
  FROM strike_archive WHERE struckTheGround AND "timestamp" IS NOT NULL),
rc AS (SELECT ws - 1 AS "from", ws + 3599999 AS "to", count(*) AS recount FROM g GROUP BY ALL)
SELECT "from", "to", stored, recount, coalesce(recount, 0) - coalesce(stored, 0) AS diff
FROM st FULL OUTER JOIN rc USING ("from", "to")
WHERE stored IS DISTINCT FROM recount
"""
