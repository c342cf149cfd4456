"""Reads of the stored event collection as the store's typed mapping sees it.

The store maps a document to the event class: unknown fields vanish,
missing primitives become 0 or false, and a missing coordinates object
stays null.  Filters and sorts run on the stored values first; the
defaults are applied last, as the store applies them after its query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fulgur.functions.geo import cell
from fulgur.functions.payload import json_kind, parse_object
from fulgur.functions.windows import utc_day

TYPED_COLUMNS = ["id", "timestamp", "power", "struckTheGround", "longitude", "latitude"]


def typed_defaults(df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Apply the store's defaults to archive rows and drop ``extra``;
    ``keep`` names further columns to carry along."""
    coords = F.col("coordinates")
    return df.select(
        "id",
        F.coalesce("timestamp", F.lit(0).cast("bigint")).alias("timestamp"),
        F.coalesce("power", F.lit(0).cast("bigint")).alias("power"),
        F.coalesce("struckTheGround", F.lit(False)).alias("struckTheGround"),
        F.when(coords.isNotNull(), F.coalesce(coords["longitude"], F.lit(0.0))).alias("longitude"),
        F.when(coords.isNotNull(), F.coalesce(coords["latitude"], F.lit(0.0))).alias("latitude"),
        *keep,
    )


def stored_event_defaults(events: DataFrame) -> DataFrame:
    """The same defaults for rows of the ingest's event table, which keeps each
    event's JSON.  It is looked at only where a coordinate is missing."""
    lon, lat = F.col("longitude"), F.col("latitude")
    placed = (lon.isNotNull() & lat.isNotNull()) | F.coalesce(
        json_kind(parse_object(F.col("doc")), "$.coordinates").startswith("OBJECT"), F.lit(False))
    return events.select(
        "id", "timestamp", F.coalesce("power", F.lit(0).cast("bigint")).alias("power"),
        F.coalesce("struckTheGround", F.lit(False)).alias("struckTheGround"),
        F.when(placed, F.coalesce(lon, F.lit(0.0))).alias("longitude"),
        F.when(placed, F.coalesce(lat, F.lit(0.0))).alias("latitude"))


def since(df: DataFrame, t_ms: int) -> DataFrame:
    """Rows whose stored timestamp is strictly greater than ``t_ms``.  The
    comparison reaches the Parquet scan as a pushed filter."""
    return df.where(F.col("timestamp") > F.lit(t_ms))


def ground(df: DataFrame) -> DataFrame:
    """Rows stored as ground strikes; false and null are left out."""
    return df.where(F.col("struckTheGround"))


def with_cells(df: DataFrame) -> DataFrame:
    """Add one-degree cells; rows lacking a coordinate are left out."""
    lon, lat = F.col("coordinates.longitude"), F.col("coordinates.latitude")
    return (df.where(lon.isNotNull() & lat.isNotNull())
            .withColumn("cell_lon", cell(lon)).withColumn("cell_lat", cell(lat)))


def with_day(df: DataFrame, t: Column | None = None) -> DataFrame:
    """Add the UTC day of the payload timestamp; null timestamps are left out."""
    t = F.col("timestamp") if t is None else t
    return df.where(t.isNotNull()).withColumn("day", utc_day(t))


def coordinate_problems(df: DataFrame) -> DataFrame:
    """Rows whose latitude or longitude lies outside valid degrees."""
    lon, lat = F.col("coordinates.longitude"), F.col("coordinates.latitude")
    bad_lat = F.coalesce(~lat.between(-90.0, 90.0), F.lit(False))
    bad_lon = F.coalesce(~lon.between(-180.0, 180.0), F.lit(False))
    problem = (F.when(bad_lat & bad_lon, F.lit("both"))
               .when(bad_lat, F.lit("latitude")).when(bad_lon, F.lit("longitude")))
    return (df.select("id", lon.alias("longitude"), lat.alias("latitude"), problem.alias("problem"))
            .where(F.col("problem").isNotNull()))


def duplicate_documents(df: DataFrame) -> DataFrame:
    """Groups of documents equal in every column but ``id``.

    ``extra`` is compared through its SHA-256, so the shuffle does not carry
    texts of several KB; grouping treats null as equal to null.
    """
    return (df.groupBy("timestamp", "power", "struckTheGround", "coordinates",
                       F.sha2(F.col("extra"), 256).alias("extra_sha"),
                       F.col("extra").isNull().alias("extra_null"))
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
            .where(F.col("copies") >= 2)
            .select("first_id", "copies"))
