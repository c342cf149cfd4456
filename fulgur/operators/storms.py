"""Storm centres and storm tracks from ground-strike locations."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulgur.functions.geo import EARTH_RADIUS_KM, haversine_km


def unit_vector(lon: Column, lat: Column) -> list[Column]:
    lo, la = F.radians(lon), F.radians(lat)
    return [F.cos(la) * F.cos(lo), F.cos(la) * F.sin(lo), F.sin(la)]


def to_degrees(x: Column, y: Column, z: Column) -> tuple[Column, Column]:
    """Longitude and latitude of a (not necessarily unit) vector."""
    return F.degrees(F.atan2(y, x)), F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))


#: Centres up to this number are kept by the driver and go to every task; more are joined by group.
BROADCAST_CENTERS = 100_000


def kmeans_by_group(points: DataFrame, group: str, k: int,
                    tolerance_km: float = 1.0) -> DataFrame:
    """Spherical k-means of unit vectors (``x``, ``y``, ``z``) within each
    ``group``; returns group, ``center``, ``x``, ``y``, ``z``, ``strikes``.

    Seeds are the ``k`` points of each group with the smallest hash of
    ``id`` (a reproducible random choice; the rank filter runs map-side).
    Each round assigns points to the nearest centre of their group and
    recomputes centres from partial sums, so a large group is never held by
    one task.  Rounds end when no centre moves more than ``tolerance_km``;
    each longer move lowers the summed squared distance, so that happens.
    Dense groups take a hundred rounds and more.
    """
    seed_order = Window.partitionBy(group).orderBy(F.xxhash64("id"), "id")
    centers = (points.withColumn("_r", F.row_number().over(seed_order)).where(F.col("_r") <= k)
               .select(group, (F.col("_r") - 1).cast("int").alias("center"), "x", "y", "z")
               .checkpoint())
    few_centers = centers.count() <= BROADCAST_CENTERS
    return (_few_centers if few_centers else _many_centers)(points, centers, group, k, tolerance_km)


def _packed(points: DataFrame, group: str, groups: pa.Array) -> DataFrame:
    """Points as blocks of doubles: the number of the group in ``groups``, x, y and z."""
    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = pc.index_in(batch[group], value_set=groups).to_numpy(zero_copy_only=False)
            block = np.column_stack([number, *(batch[a].to_numpy() for a in "xyz")]).astype(float)
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()])], ["block"])

    return points.select(group, *"xyz").mapInArrow(pack, "block binary")


def _block_sums(block: bytes, centers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each group in a block, the summed x, y and z and the number of the points nearest to each centre."""
    points = np.frombuffer(block).reshape(-1, 4)
    number, k = points[:, 0].astype(int), centers.shape[1]
    present, place = np.unique(number, return_inverse=True)
    distance = ((points[:, None, 1:] - centers[number]) ** 2).sum(axis=2)
    cell = place * k + np.where(np.isnan(distance), np.inf, distance).argmin(axis=1)
    sums = [np.bincount(cell, weights, len(present) * k) for weights in (*points.T[1:], None)]
    yield from zip(present.tolist(), np.stack(sums, axis=1).reshape(-1, k, 4))


def _few_centers(points: DataFrame, seeds: DataFrame, group: str, k: int, tolerance_km: float) -> DataFrame:
    """Rounds over points packed once; only the centres and their sums pass through the driver."""
    spark, table = points.sparkSession, seeds.toArrow()
    groups = table[group].combine_chunks().unique()
    at = pc.index_in(table[group], value_set=groups).to_numpy(), table["center"].to_numpy()
    centers = np.full((len(groups), k, 3), np.nan)
    centers[at] = np.column_stack([table[a].to_numpy() for a in "xyz"])
    strikes = np.zeros((len(groups), k), int)
    blocks = _packed(points, group, groups).rdd.map(lambda row: bytes(row.block)).persist(StorageLevel.MEMORY_AND_DISK)
    moving = len(groups) > 0
    while moving:
        sent = spark.sparkContext.broadcast(centers)
        sums = np.zeros((len(groups), k, 4))
        for number, found in blocks.flatMap(lambda block: _block_sums(block, sent.value)).reduceByKey(add).collect():
            sums[number] = found
        sent.unpersist()
        strikes = sums[:, :, 3].astype(int)
        length = np.linalg.norm(sums[:, :, :3], axis=2, keepdims=True)
        updated = np.where(strikes[:, :, None] > 0, sums[:, :, :3] / np.where(length > 0, length, np.nan), centers)
        moved_km = np.linalg.norm(updated - centers, axis=2) * EARTH_RADIUS_KM
        centers, moving = updated, bool((moved_km > tolerance_km).any())
    blocks.unpersist()
    columns = {group: table[group], "center": table["center"]}
    columns |= {a: pa.array(centers[at][:, i]) for i, a in enumerate("xyz")} | {"strikes": pa.array(strikes[at])}
    schema = seeds.select(group, "center", *"xyz", F.lit(0).cast("long").alias("strikes")).schema
    return spark.createDataFrame(pa.table(columns), schema)


def _many_centers(points: DataFrame, centers: DataFrame, group: str, k: int, tolerance_km: float) -> DataFrame:
    """The same rounds with the centres in checkpointed tables, one array per group."""
    points = points.persist()
    moving = True
    while moving:
        per_group = centers.groupBy(group).agg(
            F.collect_list(F.struct("center", "x", "y", "z")).alias("cs"))
        nearest = F.array_min(F.transform(
            "cs", lambda c: F.struct(
                ((F.col("x") - c["x"]) ** 2 + (F.col("y") - c["y"]) ** 2
                 + (F.col("z") - c["z"]) ** 2).alias("d"), c["center"].alias("center"))))
        assigned = points.join(per_group, group).withColumn("center", nearest["center"])
        moved = (assigned.groupBy(group, "center")
                 .agg(F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.sum("z").alias("sz"),
                      F.count("*").alias("strikes")))
        norm = F.sqrt(F.col("sx") ** 2 + F.col("sy") ** 2 + F.col("sz") ** 2)
        updated = (centers.select(group, "center", "x", "y", "z")
                   .join(moved, [group, "center"], "left")
                   .select(group, "center",
                           F.coalesce(F.col("sx") / norm, F.col("x")).alias("x"),
                           F.coalesce(F.col("sy") / norm, F.col("y")).alias("y"),
                           F.coalesce(F.col("sz") / norm, F.col("z")).alias("z"),
                           F.coalesce("strikes", F.lit(0)).alias("strikes")))
        updated = updated.checkpoint()
        moved_by = F.sqrt(sum((F.col(f"n.{a}") - F.col(f"o.{a}")) ** 2 for a in "xyz"))
        shift = (updated.alias("n").join(centers.alias("o"), [group, "center"])
                 .select((moved_by * EARTH_RADIUS_KM).alias("s"))
                 .agg(F.max("s")).first()[0])
        centers = updated
        moving = shift is not None and shift > tolerance_km
    points.unpersist()
    return centers


def window_centroids(strikes: DataFrame, key: str, window_ms: int) -> DataFrame:
    """Per ``key`` and time window: strikes and the centroid's lon/lat."""
    x, y, z = unit_vector(F.col("lon"), F.col("lat"))
    start = F.col("t") - F.pmod(F.col("t"), F.lit(window_ms))
    agg = (strikes.groupBy(key, start.alias("window_start"))
           .agg(F.count("*").alias("strikes"), F.sum(x).alias("sx"), F.sum(y).alias("sy"),
                F.sum(z).alias("sz")))
    lon, lat = to_degrees(F.col("sx"), F.col("sy"), F.col("sz"))
    return agg.select(key, "window_start", "strikes", lon.alias("lon"), lat.alias("lat"))


def initial_bearing(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Initial great-circle bearing from point 1 to point 2, degrees in [0, 360)."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dl = F.radians(lon2) - F.radians(lon1)
    b = F.degrees(F.atan2(F.sin(dl) * F.cos(p2),
                          F.cos(p1) * F.sin(p2) - F.sin(p1) * F.cos(p2) * F.cos(dl)))
    return F.pmod(b + 360.0, F.lit(360.0))


def tracks(centroids: DataFrame, key: str, window_ms: int) -> DataFrame:
    """Movement of each ``key`` between consecutive windows: distance, speed
    (km/h) and heading of its centroid.  A key's rows are its windows, a
    number bounded by its duration, so the per-key window is small."""
    w = Window.partitionBy(key).orderBy("window_start")
    prev_lon, prev_lat = F.lag("lon").over(w), F.lag("lat").over(w)
    prev_start = F.lag("window_start").over(w)
    hours = (F.col("window_start") - prev_start) / 3_600_000.0
    dist = haversine_km(prev_lon, prev_lat, F.col("lon"), F.col("lat"))
    return (centroids
            .withColumn("step", F.row_number().over(w).cast("int") - 1)
            .withColumn("distance_km", dist)
            .withColumn("speed_kmh", dist / hours)
            .withColumn("heading_deg",
                        initial_bearing(prev_lon, prev_lat, F.col("lon"), F.col("lat")))
            .withColumn("window_end", F.col("window_start") + window_ms))
