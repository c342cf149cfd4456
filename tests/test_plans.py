"""Properties of the physical plans that the jobs rely on at scale."""

import re

import pytest
from fulgur.operators import ingest as writes
from fulgur.plans import archive, counts, ingest, panes, steps, topic
from fulgur.sources.topic import read_topic
from fulgur.streaming.ingest import ingest_batch, offset_intervals
from fulgur.streaming.pipeline import append_fired_panes, store_tallies
from tests.conftest import data_dir
from tests.trace import trace_records, write_files

TOPIC_JOBS = [
    panes.strike_pane_history, panes.live_strike_counts, panes.lateness_classes,
    panes.station_counts_stream, topic.window_strike_counts, topic.topic_validation,
    topic.unknown_field_inventory, topic.payload_clock_skew, topic.station_activity,
    topic.station_health,
    steps.parse_events, steps.ground_filter, steps.event_time, ingest.dedupe_events,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", TOPIC_JOBS, ids=[j.__name__ for j in TOPIC_JOBS])
def test_each_payload_is_parsed_once(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    value_scans = len(re.findall(r"FileScan parquet \[[^\]]*\bvalue\b", plan))
    assert plan.count("parseJson") <= value_scans


def test_copies_are_dropped_without_sorting_what_a_task_reads(spark):
    plan = _plan(writes.parsed_records(read_topic(spark, f"{data_dir('sf0.001')}/strike_topic.parquet")))
    before_shuffle = plan[plan.rindex("Exchange"):]
    assert "FileScan" in before_shuffle and "Sort" not in before_shuffle


@pytest.mark.parametrize("job", [archive.top_cells_per_day, archive.strongest_strikes_per_day])
def test_top_k_limits_each_group_before_the_shuffle(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_time_filter_reaches_the_scan(spark):
    plan = _plan(archive.events_since(spark, data_dir("sf0.001")))
    assert "GreaterThan(timestamp,1750000000000)" in plan
    scanned = re.search(r"FileScan parquet \[([^\]]*)\]", plan).group(1)
    assert "timestamp" in scanned and "extra" not in scanned


@pytest.mark.parametrize("job", [archive.heavy_hitter_cells, counts.count_anomalies])
def test_no_cartesian_products(spark, job):
    plan = _plan(job(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_tick_table_is_broadcast_after_measuring(spark):
    df = panes.strike_pane_history(spark, data_dir("sf0.01"))
    df.collect()
    final = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in final


def test_strikes_are_counted_before_they_meet_the_ticks(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(panes.strike_pane_history(spark, data_dir("sf0.001")))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("FileScan parquet") == 2  # records and clock, once each
    below = plan[plan.index("SortMergeJoin"):]
    by_tick = re.search(r"Exchange hashpartitioning\(tick#\d+L?, \d+\)[^\n]*\n[^\n]*HashAggregate", below)
    assert by_tick, below


def test_no_ingest_write_draws_its_work_into_one_task(spark, scratch_dir, monkeypatch):
    """A coalesce to one partition would also run the aggregations before it in one task."""
    plans, write = {}, writes.write_batch

    def noted(df, path, *rest):
        plans[path.rsplit("/", 1)[-1]] = df._jdf.queryExecution().optimizedPlan().toString()
        write(df, path, *rest)

    monkeypatch.setattr(writes, "write_batch", noted)
    write_files(f"{scratch_dir}/topic", trace_records(), per_file=12)
    ingest_batch(read_topic(spark, f"{scratch_dir}/topic"), 0, f"{scratch_dir}/tables/ingest")
    store_tallies(spark, f"{scratch_dir}/tables", 0)
    append_fired_panes(spark, f"{scratch_dir}/tables", 0)
    assert set(plans) == {"ingest", "_offsets", "_newest", "tallies", "counts"}
    assert not [name for name, plan in plans.items() if re.search(r"Repartition 1, false", plan)]


def test_offsets_meet_as_bits_of_words(spark, scratch_dir):
    """Single offsets compress so well that one task would sort millions of them."""
    write_files(f"{scratch_dir}/topic", trace_records(), per_file=12)
    plan = _plan(offset_intervals(read_topic(spark, f"{scratch_dir}/topic")))
    assert not re.search(r"Exchange hashpartitioning\([^)]*offset", plan), plan


def test_large_topics_are_dealt_out_by_their_records(spark, monkeypatch):
    monkeypatch.setattr(writes, "ROWS_PER_TASK", 10)
    topic = spark.range(500).selectExpr("string(id % 2) topic", "cast(id % 3 as int) partition", "id div 2 offset", "'{}' value")
    once = writes.dedupe_copies(topic)
    assert once.rdd.getNumPartitions() == 50
    assert once.count() == topic.select("topic", "partition", "offset").distinct().count()


def test_tracks_place_strikes_in_clusters_once(spark):
    plan = archive.storm_tracks(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1, plan
