"""Jobs whose result is checked by a property or a brute-force model."""

import math
import os
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from fulgur.operators import storms
from fulgur.operators.records import distinct_records, parse_topic
from fulgur.plans import archive, learning
from fulgur.sources.store import read_table
from tests.conftest import data_dir


def _archive_rows(tables):
    return pq.read_table(f"{tables}/strike_archive.parquet").to_pylist()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_newest_first_positions(spark, scale):
    tables = data_dir(scale)
    rows = archive.events_newest_first(spark, tables).collect()
    stored = {r["id"]: r["timestamp"] for r in _archive_rows(tables)}
    assert sorted(r["position"] for r in rows) == list(range(1, len(stored) + 1))
    by_position = sorted(rows, key=lambda r: r["position"])
    keys = [stored[r["id"]] for r in by_position]
    # Descending stored timestamp with nulls last; defaults come afterwards.
    nulls = keys.index(None) if None in keys else len(keys)
    assert all(k is None for k in keys[nulls:])
    assert all(a >= b for a, b in zip(keys[:nulls], keys[1:nulls]))
    assert all(r["timestamp"] == 0 for r in by_position[nulls:])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_power_quantiles_within_rank_bound(spark, scale):
    tables = data_dir(scale)
    per_day = defaultdict(list)
    for r in _archive_rows(tables):
        if r["struckTheGround"] and r["timestamp"] is not None and r["power"] is not None:
            per_day[r["timestamp"] // 86_400_000].append(r["power"])
    got = archive.approx_power_quantiles(spark, tables).collect()
    assert len(got) == len(per_day)
    for row in got:
        powers = sorted(per_day[(row["day"].toordinal() - 719163)])
        n = len(powers)
        assert row["strikes"] == n
        for q, name in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(powers) if p == row[name]]
            assert ranks, (name, row[name])
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def _brute_force_clusters(points, radius_km=10.0, gap_ms=600_000):
    n = len(points)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    t = np.array([p[1] for p in points], dtype=np.int64)
    lon = np.radians([p[2] for p in points])
    lat = np.radians([p[3] for p in points])
    for i in range(n):
        a = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat[i]) * np.cos(lat) * np.sin((lon - lon[i]) / 2) ** 2
        d = 2 * 6371.0 * np.arcsin(np.sqrt(np.clip(a, 0, 1)))
        for j in np.nonzero((d <= radius_km) & (np.abs(t - t[i]) <= gap_ms))[0]:
            ri, rj = find(i), find(int(j))
            if ri != rj:
                parent[ri] = rj
    groups = defaultdict(list)
    for i in range(n):
        groups[find(i)].append(points[i][0])
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_strike_clusters_equal_brute_force(spark, scale):
    tables = data_dir(scale)
    points = [(r["id"], r["timestamp"], r["coordinates"]["longitude"], r["coordinates"]["latitude"])
              for r in _archive_rows(tables)
              if r["struckTheGround"] and r["timestamp"] is not None and r["coordinates"]
              and r["coordinates"]["longitude"] is not None and r["coordinates"]["latitude"] is not None]
    got = {r["id"]: (r["cluster_id"], r["cluster_size"])
           for r in archive.strike_clusters(spark, tables).collect()}
    assert got == _brute_force_clusters(points)


def test_kmeans_centres_cover_each_day(spark):
    tables = data_dir("sf0.01")
    centres = archive.storm_centers_kmeans(spark, tables, k=5).collect()
    counts = defaultdict(int)
    for r in _archive_rows(tables):
        c = r["coordinates"]
        if (r["struckTheGround"] and r["timestamp"] is not None and c
                and c["longitude"] is not None and c["latitude"] is not None):
            counts[r["timestamp"] // 86_400_000] += 1
    per_day = defaultdict(list)
    for c in centres:
        per_day[c["day"].toordinal() - 719163].append(c)
        assert -180.0 <= c["longitude"] <= 180.0 and -90.0 <= c["latitude"] <= 90.0
    assert per_day.keys() == counts.keys()
    for day, cs in per_day.items():
        assert len(cs) == min(5, counts[day])
        assert sum(c["strikes"] for c in cs) == counts[day]


def _two_groups(spark, points):
    """A made-up group of points around the equator, and one of two points."""
    turn = F.col("id") * 0.7
    x, y, z = storms.unit_vector(turn % 360, F.sin(turn) * 30)
    placed = spark.range(points).select(F.col("id").cast("string").alias("id"), F.when(F.col("id") < 2, "small").otherwise("large").alias("g"),
                                        x.alias("x"), y.alias("y"), z.alias("z"))
    return placed.repartition(3)


def test_kmeans_rounds_write_no_tables(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(os.listdir(folder))
    assert storms.kmeans_by_group(_two_groups(spark, 40), "g", 4).count() == 6
    assert len(set(os.listdir(folder)) - before) == 1, "only the seeds are checkpointed"


def test_kmeans_is_the_same_with_many_centres(spark, monkeypatch):
    def centres():
        return {(r.g, r.center): (r.x, r.y, r.z, r.strikes) for r in storms.kmeans_by_group(_two_groups(spark, 12), "g", 3).collect()}

    few = centres()
    monkeypatch.setattr(storms, "BROADCAST_CENTERS", 0)
    many = centres()
    assert few.keys() == many.keys()
    for key, centre in few.items():
        assert centre == pytest.approx(many[key])


def test_classifier_ranks_ground_strikes(spark):
    tables = data_dir("sf0.01")
    scored = learning.ground_strike_classifier(spark, tables)
    assert scored.where((F.col("p_ground") < 0) | (F.col("p_ground") > 1)).count() == 0
    labels = distinct_records(
        parse_topic(read_table(spark, tables, "strike_topic"))
        .where(F.col("struckTheGround").isNotNull())
        .select("topic", "partition", "offset", F.col("struckTheGround").cast("double").alias("label")),
        "label")
    joined = scored.join(labels, ["partition", "offset"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p_ground", labelCol="label").evaluate(joined)
    assert auc >= 0.70


def test_forecast_covers_the_next_day(spark):
    rows = learning.strike_rate_forecast(spark, data_dir("sf0.01")).collect()
    assert [r["h"] for r in sorted(rows, key=lambda r: r["h"])] == list(range(1, 25))
    assert all(r["forecast"] >= 0 and r["to"] - r["from"] == 3_599_999 for r in rows)


def test_forecast_beats_the_mean_on_a_held_out_day(spark):
    from fulgur.operators import learn as M
    from fulgur.operators import stored_counts as C

    hourly = C.hourly(C.current_counts(read_table(spark, data_dir("sf0.01"), "strike_panes")))
    hourly = hourly.select("from", "strikes")
    cut = hourly.agg(F.max("from")).first()[0] - 86_400_000
    train = hourly.where(F.col("from") <= cut)
    actual = {r["from"]: r["strikes"] for r in hourly.where(F.col("from") > cut).collect()}
    forecast = {r["from"]: r["forecast"] for r in M.seasonal_forecast(train, 24).collect()}
    mean = train.agg(F.avg("strikes")).first()[0]
    error = sum(abs(f - actual.get(h, 0)) for h, f in forecast.items()) / 24
    baseline = sum(abs(mean - actual.get(h, 0)) for h in forecast) / 24
    assert error < baseline
