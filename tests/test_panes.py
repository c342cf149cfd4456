"""Watermark, lateness and pane jobs against their reference SQL."""

import pytest

from fulgur.plans import panes
from tests.compare import assert_same, duck
from tests.conftest import data_dir

CASES = [
    (panes.watermark_per_tick, panes.WATERMARK_PER_TICK_SQL),
    (panes.lateness_classes, panes.LATENESS_CLASSES_SQL),
    (panes.on_time_panes, panes.ON_TIME_PANES_SQL),
    (panes.late_panes, panes.LATE_PANES_SQL),
    (panes.strike_pane_history, panes.STRIKE_PANE_HISTORY_SQL),
    (panes.live_strike_counts, panes.LIVE_STRIKE_COUNTS_SQL),
    (panes.dropped_strikes, panes.DROPPED_STRIKES_SQL),
    (panes.late_share_by_station, panes.LATE_SHARE_BY_STATION_SQL),
    (panes.station_counts_stream, panes.STATION_COUNTS_STREAM_SQL),
    (panes.events_adapter_counts, panes.EVENTS_ADAPTER_COUNTS_SQL),
    (panes.events_adapter_panes, panes.EVENTS_ADAPTER_PANES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, scale, job, sql):
    tables = data_dir(scale)
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_pane_latency_matches_reference_sql(spark, scale):
    tables = data_dir(scale)
    assert_same(panes.pane_latency(spark, tables), duck(tables), panes.PANE_LATENCY_SQL)


def test_pane_latency_on_the_trace(spark, scratch_dir):
    import os

    from fulgur.operators import lateness as L
    from fulgur.operators.records import strike_records
    from fulgur.sources.topic import read_topic
    from tests.trace import trace_records, write_files

    folder = os.path.join(scratch_dir, "topic")
    write_files(folder, trace_records(), per_file=12)
    topic = read_topic(spark, folder)
    clock = L.topic_clock(topic)
    got = L.pane_firing(L.classify(strike_records(topic), clock=clock), L.tick_watermarks(clock))
    minutes = sorted((r["pane_index"], r["strikes"], (r["delay_ms"] + 3_600_000) // 60_000)
                     for r in got.collect())
    # Fired at minutes 1505 (watermark passes), 1515 and 1525 (timers) and
    # 1622 (expiry), counted from the window's start.
    assert minutes == [(0, 3, 1505), (1, 5, 1515), (2, 6, 1525), (3, 7, 1622)]


@pytest.mark.parametrize("scale,expected", [
    ("sf0.001", (412, 306, 363, 35, 14, 278, 34, 398)),
    ("sf0.01", (3987, 718, 3096, 687, 204, 703, 569, 3783)),
    ("sf0.1", (39947, 720, 30403, 7650, 1894, 720, 4101, 38053)),
])
def test_adapter_totals(spark, scale, expected):
    """Ground strikes, hourly windows, strikes by timing, panes by timing and
    the sum of each window's last pane for the shared-events stand-in log."""
    from pyspark.sql import functions as F

    from fulgur.operators import lateness as L
    from fulgur.operators.adapter import adapter_records
    from fulgur.sources.store import read_table

    tables = data_dir(scale)
    records = adapter_records(read_table(spark, tables, "events"))
    classes = {r["timing"]: r["count"] for r in
               L.classify(records).groupBy("timing").count().collect()}
    history = panes.events_adapter_panes(spark, tables)
    timings = {r["timing"]: r["count"] for r in history.groupBy("timing").count().collect()}
    last = (history.groupBy("from", "to").agg(F.max_by("strikes", "pane_index").alias("s"))
            .agg(F.sum("s")).first()[0])
    got = (sum(classes.values()), panes.events_adapter_counts(spark, tables).count(),
           classes["ON_TIME"], classes["LATE"], classes["DROPPED"],
           timings["ON_TIME"], timings["LATE"], last)
    assert got == expected
