"""Jobs over the stored event collection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fulgur.functions.geo import haversine_km
from fulgur.functions.windows import HOUR_MS
from fulgur.operators import storms as S
from fulgur.operators import store_reads as R
from fulgur.operators.clusters import strike_clusters as cluster_strikes
from fulgur.operators.counting import with_window
from fulgur.operators.ordered import sessions, with_position
from fulgur.plans.sql_common import ARCHIVE_GROUND_WINDOWS, UTC_DAY
from fulgur.session import apply_defaults, scratch_root
from fulgur.sources.store import read_table


def _archive(spark: SparkSession, tables: str) -> DataFrame:
    apply_defaults(spark)
    return read_table(spark, tables, "strike_archive")


def _ground_windows(spark: SparkSession, tables: str) -> DataFrame:
    df = R.ground(_archive(spark, tables)).where(F.col("timestamp").isNotNull())
    return with_window(df, "timestamp", HOUR_MS)


def typed_event_scan(spark: SparkSession, tables: str) -> DataFrame:
    """All stored events as typed events with the store's defaults."""
    return R.typed_defaults(_archive(spark, tables))


def events_newest_first(spark: SparkSession, tables: str) -> DataFrame:
    """All stored events, newest payload timestamp first, with positions.

    Sorting uses the stored timestamp (nulls last); the store's defaults are
    applied afterwards.
    """
    scratch_root(spark)
    ordered = with_position(_archive(spark, tables), F.col("timestamp").desc_nulls_last())
    return R.typed_defaults(ordered, keep=("position",))


def events_since(spark: SparkSession, tables: str, since: int = 1_750_000_000_000) -> DataFrame:
    """Stored events with a timestamp strictly after ``since`` (ms)."""
    return R.typed_defaults(R.since(_archive(spark, tables), since))


def ground_strikes(spark: SparkSession, tables: str) -> DataFrame:
    """Stored events that struck the ground, values as stored."""
    return R.ground(_archive(spark, tables)).select(
        "id", "timestamp", "power",
        F.col("coordinates.longitude").alias("longitude"),
        F.col("coordinates.latitude").alias("latitude"))


def coordinate_range_check(spark: SparkSession, tables: str) -> DataFrame:
    """Stored events with out-of-range latitude or longitude."""
    return R.coordinate_problems(_archive(spark, tables))


def archive_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents stored more than once."""
    return R.duplicate_documents(_archive(spark, tables))


def daily_ground_strikes(spark: SparkSession, tables: str) -> DataFrame:
    """Stored events per UTC day: ground, sky and unknown."""
    flag = F.col("struckTheGround")
    return (R.with_day(_archive(spark, tables)).groupBy("day")
            .agg(F.count_if(flag).alias("ground"), F.count_if(~flag).alias("sky"),
                 F.count_if(flag.isNull()).alias("unknown")))


def archive_window_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Ground strikes per hourly window of the payload time."""
    return (_ground_windows(spark, tables).groupBy("from", "to")
            .agg(F.count("*").alias("strikes")))


def hourly_cell_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Ground strikes per hourly window and one-degree cell."""
    return (R.with_cells(_ground_windows(spark, tables))
            .groupBy("from", "to", "cell_lon", "cell_lat").agg(F.count("*").alias("strikes")))


def top_cells_per_day(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` cells with most ground strikes per UTC day.

    The rank filter plans a group limit before the shuffle, so each task
    sends at most ``k`` cells per day.
    """
    counts = (R.with_cells(R.with_day(R.ground(_archive(spark, tables))))
              .groupBy("day", "cell_lon", "cell_lat").agg(F.count("*").alias("strikes")))
    w = Window.partitionBy("day").orderBy(F.desc("strikes"), "cell_lat", "cell_lon")
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "cell_lon", "cell_lat", "strikes"))


def power_stats_per_window(spark: SparkSession, tables: str) -> DataFrame:
    """Count, min, max and exact mean power of ground strikes per hour.

    Powers are summed as DECIMAL(38,0), which cannot overflow; the mean is
    the exact integral quotient plus the remainder over the count, so the
    double is within an ulp of the true mean even at the 64-bit limits.
    """
    df = _ground_windows(spark, tables).where(F.col("power").isNotNull())
    stats = df.groupBy("from", "to").agg(
        F.count("*").alias("strikes"), F.min("power").alias("min_power"),
        F.max("power").alias("max_power"),
        F.sum(F.col("power").cast("decimal(38,0)")).alias("_sum"))
    q = F.floor(F.col("_sum") / F.col("strikes"))
    r = F.col("_sum") - q * F.col("strikes")
    mean = q.cast("double") + r.cast("double") / F.col("strikes")
    return stats.select("from", "to", "strikes", "min_power", "max_power",
                        mean.alias("mean_power"))


def strongest_strikes_per_day(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """The ``k`` most powerful ground strikes of each UTC day."""
    df = R.with_day(R.ground(_archive(spark, tables))).where(F.col("power").isNotNull())
    w = Window.partitionBy("day").orderBy(F.desc("power"), "id")
    return (df.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("day", "rank", "id", "power", "timestamp"))


def ground_share_per_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Per hourly window, the share of stored events that struck the ground."""
    df = _archive(spark, tables).where(
        F.col("timestamp").isNotNull() & F.col("struckTheGround").isNotNull())
    return (with_window(df, "timestamp", HOUR_MS).groupBy("from", "to")
            .agg(F.count("*").alias("events"), F.count_if("struckTheGround").alias("ground"))
            .withColumn("share", F.col("ground") / F.col("events")))


def strikes_near_point(spark: SparkSession, tables: str, lon0: float = 10.0,
                       lat0: float = 45.0, radius_km: float = 2500.0,
                       lo: int = 1_748_736_000_000, hi: int = 1_751_328_000_000) -> DataFrame:
    """Ground strikes within ``radius_km`` of a point during ``[lo, hi)``."""
    df = (R.ground(_archive(spark, tables))
          .where((F.col("timestamp") >= lo) & (F.col("timestamp") < hi))
          .where(F.col("coordinates.longitude").isNotNull()
                 & F.col("coordinates.latitude").isNotNull()))
    dist = haversine_km(F.lit(lon0), F.lit(lat0),
                        F.col("coordinates.longitude"), F.col("coordinates.latitude"))
    return (df.select("id", "timestamp", dist.alias("distance_km"))
            .where(F.col("distance_km") <= radius_km))


def approx_power_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of ground-strike power per UTC day.

    ``percentile_approx`` keeps a mergeable quantile summary per day with
    rank error at most ``strikes / accuracy``; the values are powers that
    occur that day.
    """
    df = R.with_day(R.ground(_archive(spark, tables))).where(F.col("power").isNotNull())
    q = F.percentile_approx("power", [0.5, 0.9, 0.99], accuracy)
    return (df.groupBy("day").agg(F.count("*").alias("strikes"), q.alias("q"))
            .select("day", "strikes", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def heavy_hitter_cells(spark: SparkSession, tables: str, share: float = 0.005) -> DataFrame:
    """Cells holding at least ``share`` of all ground strikes.

    Counting per cell is a partial aggregate, so even a cell with a third of
    the strikes is combined map-side; the total is a scalar subquery over the
    small per-cell table (bounded by the grid, about 65,000 cells).
    """
    cells = (R.with_cells(R.ground(_archive(spark, tables)))
             .groupBy("cell_lon", "cell_lat").agg(F.count("*").alias("strikes")))
    total = cells.agg(F.sum("strikes")).scalar()
    return cells.where(F.col("strikes") >= total * share)


def storm_sessions(spark: SparkSession, tables: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Storm sessions per one-degree cell: ground strikes separated by more
    than ``gap_ms`` start a new session."""
    df = R.with_cells(R.ground(_archive(spark, tables)).where(F.col("timestamp").isNotNull()))
    return sessions(df, ["cell_lon", "cell_lat"], "timestamp", gap_ms, bucket_width=HOUR_MS)


def strike_clusters(spark: SparkSession, tables: str, radius_km: float = 10.0,
                    gap_ms: int = 600_000) -> DataFrame:
    """Storm clusters of ground strikes: within ``radius_km`` and ``gap_ms``,
    linked transitively; each strike with its cluster's smallest id and size."""
    df = (R.ground(_archive(spark, tables))
          .where(F.col("timestamp").isNotNull()
                 & F.col("coordinates.longitude").isNotNull()
                 & F.col("coordinates.latitude").isNotNull())
          .select("id", F.col("timestamp").alias("t"),
                  F.col("coordinates.longitude").alias("lon"),
                  F.col("coordinates.latitude").alias("lat")))
    scratch_root(spark)
    return cluster_strikes(df, radius_km, gap_ms)


def _located_ground(spark: SparkSession, tables: str) -> DataFrame:
    return (R.ground(_archive(spark, tables))
            .where(F.col("timestamp").isNotNull()
                   & F.col("coordinates.longitude").isNotNull()
                   & F.col("coordinates.latitude").isNotNull())
            .select("id", F.col("timestamp").alias("t"),
                    F.col("coordinates.longitude").alias("lon"),
                    F.col("coordinates.latitude").alias("lat")))


def storm_centers_kmeans(spark: SparkSession, tables: str, k: int = 5) -> DataFrame:
    """``k`` storm centres per UTC day by spherical k-means of ground-strike
    locations: day, center, longitude, latitude, strikes assigned."""
    x, y, z = S.unit_vector(F.col("lon"), F.col("lat"))
    pts = R.with_day(_located_ground(spark, tables), F.col("t")).select(
        "id", "day", x.alias("x"), y.alias("y"), z.alias("z"))
    scratch_root(spark)
    centers = S.kmeans_by_group(pts, "day", k)
    lon, lat = S.to_degrees(F.col("x"), F.col("y"), F.col("z"))
    return centers.select("day", "center", lon.alias("longitude"), lat.alias("latitude"), "strikes")


def storm_tracks(spark: SparkSession, tables: str, window_ms: int = 600_000,
                 radius_km: float = 10.0, gap_ms: int = 600_000) -> DataFrame:
    """Storm tracks: each storm cluster (strikes linked within ``radius_km``
    and ``gap_ms``) followed through consecutive windows of ``window_ms``,
    with its centroid, distance moved, speed and heading per step.  Only
    clusters seen in two or more windows are tracks."""
    located = _located_ground(spark, tables)
    scratch_root(spark)
    clusters = cluster_strikes(located, radius_km, gap_ms).where(F.col("cluster_size") > 1)
    strikes = located.join(clusters.select("id", "cluster_id"), "id")
    centroids = S.window_centroids(strikes, "cluster_id", window_ms)
    windows = F.count("*").over(Window.partitionBy("cluster_id"))
    moving = centroids.withColumn("windows", windows).where(F.col("windows") >= 2).drop("windows")
    return (S.tracks(moving, "cluster_id", window_ms)
            .select(F.col("cluster_id").alias("track_id"), "step", "window_start", "window_end",
                    "strikes", F.col("lon").alias("longitude"), F.col("lat").alias("latitude"),
                    "distance_km", "speed_kmh", "heading_deg"))


# Reference SQL (DuckDB) of the jobs above.

_TYPED = """
SELECT id, coalesce("timestamp", 0) AS "timestamp", coalesce(power, 0) AS power,
       coalesce(struckTheGround, false) AS struckTheGround,
       CASE WHEN coordinates IS NOT NULL THEN coalesce(coordinates.longitude, 0.0) END AS longitude,
       CASE WHEN coordinates IS NOT NULL THEN coalesce(coordinates.latitude, 0.0) END AS latitude
"""

TYPED_EVENT_SCAN_SQL = _TYPED + "FROM strike_archive"

EVENTS_SINCE_SQL = _TYPED + "FROM strike_archive WHERE \"timestamp\" > 1750000000000"

GROUND_STRIKES_SQL = """
SELECT id, "timestamp", power, coordinates.longitude AS longitude,
       coordinates.latitude AS latitude
FROM strike_archive WHERE struckTheGround
"""

COORDINATE_RANGE_CHECK_SQL = """
SELECT * FROM (
  SELECT id, coordinates.longitude AS longitude, coordinates.latitude AS latitude,
    CASE WHEN coalesce(NOT coordinates.latitude BETWEEN -90 AND 90, false)
              AND coalesce(NOT coordinates.longitude BETWEEN -180 AND 180, false) THEN 'both'
         WHEN coalesce(NOT coordinates.latitude BETWEEN -90 AND 90, false) THEN 'latitude'
         WHEN coalesce(NOT coordinates.longitude BETWEEN -180 AND 180, false) THEN 'longitude'
    END AS problem
  FROM strike_archive)
WHERE problem IS NOT NULL
"""

ARCHIVE_DUPLICATES_SQL = """
SELECT min(id) AS first_id, count(*) AS copies FROM strike_archive
GROUP BY "timestamp", power, struckTheGround, coordinates, extra HAVING count(*) >= 2
"""

DAILY_GROUND_STRIKES_SQL = f"""
SELECT {UTC_DAY} AS day, count(*) FILTER (WHERE struckTheGround) AS ground,
       count(*) FILTER (WHERE NOT struckTheGround) AS sky,
       count(*) FILTER (WHERE struckTheGround IS NULL) AS unknown
FROM strike_archive WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""

ARCHIVE_WINDOW_COUNTS_SQL = ARCHIVE_GROUND_WINDOWS + """
SELECT ws - 1 AS "from", ws + 3599999 AS "to", count(*) AS strikes FROM g GROUP BY ALL
"""

HOURLY_CELL_COUNTS_SQL = ARCHIVE_GROUND_WINDOWS + """
SELECT ws - 1 AS "from", ws + 3599999 AS "to",
       CAST(floor(coordinates.longitude) AS INTEGER) AS cell_lon,
       CAST(floor(coordinates.latitude) AS INTEGER) AS cell_lat, count(*) AS strikes
FROM g WHERE coordinates.longitude IS NOT NULL AND coordinates.latitude IS NOT NULL
GROUP BY ALL
"""

TOP_CELLS_PER_DAY_SQL = f"""
WITH c AS (
  SELECT {UTC_DAY} AS day, CAST(floor(coordinates.longitude) AS INTEGER) AS cell_lon,
         CAST(floor(coordinates.latitude) AS INTEGER) AS cell_lat, count(*) AS strikes
  FROM strike_archive
  WHERE struckTheGround AND "timestamp" IS NOT NULL
    AND coordinates.longitude IS NOT NULL AND coordinates.latitude IS NOT NULL
  GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY strikes DESC, cell_lat, cell_lon)
                AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, cell_lon, cell_lat, strikes FROM k WHERE rank <= 10
"""

POWER_STATS_PER_WINDOW_SQL = ARCHIVE_GROUND_WINDOWS + """
SELECT ws - 1 AS "from", ws + 3599999 AS "to", count(*) AS strikes, min(power) AS min_power,
       max(power) AS max_power, CAST(avg(CAST(power AS HUGEINT)) AS DOUBLE) AS mean_power
FROM g WHERE power IS NOT NULL GROUP BY ALL
"""

STRONGEST_STRIKES_PER_DAY_SQL = f"""
WITH k AS (
  SELECT {UTC_DAY} AS day, id, power, "timestamp",
         row_number() OVER (PARTITION BY {UTC_DAY} ORDER BY power DESC, id) AS rank
  FROM strike_archive
  WHERE struckTheGround AND "timestamp" IS NOT NULL AND power IS NOT NULL)
SELECT day, CAST(rank AS INTEGER) AS rank, id, power, "timestamp" FROM k WHERE rank <= 5
"""

GROUND_SHARE_PER_HOUR_SQL = """
WITH g AS (
  SELECT *, "timestamp" - (("timestamp" % 3600000) + 3600000) % 3600000 AS ws
  FROM strike_archive WHERE "timestamp" IS NOT NULL AND struckTheGround IS NOT NULL)
SELECT ws - 1 AS "from", ws + 3599999 AS "to", count(*) AS events,
       count(*) FILTER (WHERE struckTheGround) AS ground,
       count(*) FILTER (WHERE struckTheGround) / count(*) AS share
FROM g GROUP BY ALL
"""

STRIKES_NEAR_POINT_SQL = """
WITH d AS (
  SELECT id, "timestamp",
    2 * 6371.0 * asin(sqrt(least(greatest(
      pow(sin(radians(coordinates.latitude - 45.0) / 2), 2)
      + cos(radians(45.0)) * cos(radians(coordinates.latitude))
        * pow(sin(radians(coordinates.longitude - 10.0) / 2), 2), 0.0), 1.0))) AS distance_km
  FROM strike_archive
  WHERE struckTheGround AND "timestamp" >= 1748736000000 AND "timestamp" < 1751328000000
    AND coordinates.longitude IS NOT NULL AND coordinates.latitude IS NOT NULL)
SELECT * FROM d WHERE distance_km <= 2500.0
"""

STORM_SESSIONS_SQL = """
WITH s AS (
  SELECT CAST(floor(coordinates.longitude) AS INTEGER) AS cell_lon,
         CAST(floor(coordinates.latitude) AS INTEGER) AS cell_lat, "timestamp" AS t
  FROM strike_archive
  WHERE struckTheGround AND "timestamp" IS NOT NULL
    AND coordinates.longitude IS NOT NULL AND coordinates.latitude IS NOT NULL),
p AS (SELECT *, lag(t) OVER (PARTITION BY cell_lon, cell_lat ORDER BY t) AS prev FROM s),
n AS (SELECT *, sum(CASE WHEN prev IS NULL OR t - prev > 1800000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY cell_lon, cell_lat ORDER BY t
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session FROM p)
SELECT cell_lon, cell_lat, min(t) AS session_start, max(t) AS session_end, count(*) AS strikes
FROM n GROUP BY cell_lon, cell_lat, session
"""

HEAVY_HITTER_CELLS_SQL = """
WITH c AS (
  SELECT CAST(floor(coordinates.longitude) AS INTEGER) AS cell_lon,
         CAST(floor(coordinates.latitude) AS INTEGER) AS cell_lat, count(*) AS strikes
  FROM strike_archive
  WHERE struckTheGround AND coordinates.longitude IS NOT NULL AND coordinates.latitude IS NOT NULL
  GROUP BY ALL)
SELECT * FROM c WHERE strikes >= 0.005 * (SELECT sum(strikes) FROM c)
"""
