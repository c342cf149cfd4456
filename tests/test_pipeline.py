"""The ingest with its counts: restarts, copies, start positions and bad records.

All records are made up for the tests.
"""

import os

import pytest
from pyspark.sql import functions as F

from fulgur.functions.payload import parse_object, repaired_bool, repaired_long
from fulgur.functions.windows import utc_day
from fulgur.operators import lateness as L
from fulgur.operators.records import strike_records
from fulgur.operators.topic_quality import offset_gaps
from fulgur.plans import ingest, steps
from fulgur.plans.ingest import audit, out_of_balance
from fulgur.schemas import PANES as PANES_SCHEMA
from fulgur.sources.topic import append_topic, read_topic, topic_records_frame
from fulgur.streaming.ingest import event_table, offset_intervals, quarantine_table, read_events, run_ingest
from fulgur.streaming.pipeline import close_panes, run_pipeline, start_pipeline, stored_panes
from tests.trace import BASE_MS, MINUTE, record, trace_records, write_files

WINDOW = (BASE_MS - 1, BASE_MS + 3_599_999)
PANES = [(3, *WINDOW, 0, "ON_TIME"), (5, *WINDOW, 1, "LATE"), (6, *WINDOW, 2, "LATE"), (7, *WINDOW, 3, "LATE")]


@pytest.fixture
def places(scratch_dir):
    return [os.path.join(scratch_dir, name) for name in ("topic", "tables", "checkpoint")]


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_restart_gives_the_same_events_and_panes(spark, places):
    """The second run brings a late copy of a record that the first one stored."""
    topic, tables, checkpoint = places
    records = trace_records()
    write_files(topic, records[:6], per_file=3)
    start_pipeline(spark, topic, tables, checkpoint, trigger={"availableNow": True}, maxFilesPerTrigger="1").awaitTermination()
    assert rows(stored_panes(spark, tables)) == PANES[:1]
    write_files(topic, [*records[6:], records[3]], per_file=4, first_mtime=2_000_000)
    run_pipeline(spark, topic, tables, checkpoint, maxFilesPerTrigger="1")
    assert rows(stored_panes(spark, tables)) == PANES
    assert rows(L.pane_history(L.classify(strike_records(read_topic(spark, topic))))) == PANES
    events = spark.read.parquet(event_table(f"{tables}/ingest"))
    assert rows(events.select("id")) == sorted((f"strikes:0:{i}",) for i in range(12))
    close_panes(spark, tables)
    assert stored_panes(spark, tables).count() == 4


def test_non_events_move_the_watermark_and_no_strike_gives_no_pane(spark, places):
    topic, tables, checkpoint = places
    broken = [dict(record(i, BASE_MS + i * 1500 * MINUTE, BASE_MS + i * 1500 * MINUTE, True), value=None) for i in range(2)]
    write_files(topic, broken)
    run_pipeline(spark, topic, tables, checkpoint)
    assert stored_panes(spark, tables).count() == 0
    late = record(5, BASE_MS, BASE_MS + 1505 * MINUTE, True)
    write_files(topic, [late], first_mtime=2_000_000)
    run_pipeline(spark, topic, tables, checkpoint)
    assert rows(stored_panes(spark, tables)) == [(1, *WINDOW, 0, "LATE")]


@pytest.mark.parametrize("starting", ["latest", BASE_MS + 1505 * MINUTE])
def test_earlier_records_are_left_out(spark, places, starting):
    topic, tables, checkpoint = places
    records = trace_records()
    write_files(topic, records[:5], per_file=5)
    if starting == "latest":
        run_pipeline(spark, topic, tables, checkpoint, starting=starting)
    write_files(topic, records[5:], per_file=7, first_mtime=2_000_000)
    for _ in range(2):
        run_pipeline(spark, topic, tables, checkpoint, starting=starting)
    later = spark.createDataFrame([(i,) for i in range(5, 12)], "offset long")
    expected = L.pane_history(L.classify(strike_records(read_topic(spark, topic).join(later, "offset"))))
    assert rows(stored_panes(spark, tables)) == rows(expected)
    assert spark.read.parquet(event_table(f"{tables}/ingest")).count() == 7


def test_strict_ingest_stores_nothing_of_a_bad_batch(spark, places):
    topic, tables, checkpoint = places
    records = trace_records()
    write_files(topic, records[:3], per_file=3)
    run_ingest(spark, topic, f"{tables}/ingest", checkpoint, strict=True)
    bad = dict(records[4], value=b'{"timestamp": 5, "struckTheGround": "true"}')
    write_files(topic, [records[3], bad], per_file=2, first_mtime=2_000_000)
    with pytest.raises(Exception, match="bad record strikes:0:4"):
        run_ingest(spark, topic, f"{tables}/ingest", checkpoint, strict=True)
    assert spark.read.parquet(event_table(f"{tables}/ingest")).count() == 3
    run_ingest(spark, topic, f"{tables}/ingest", checkpoint)
    assert spark.read.parquet(event_table(f"{tables}/ingest")).count() == 5
    assert not os.path.exists(quarantine_table(f"{tables}/ingest"))


def test_offsets_are_kept_as_intervals(spark):
    offsets = [*range(5), *range(5, 9), 3, 20, 999_999, 1_000_000]
    records = spark.createDataFrame([("t", 0, i) for i in offsets] + [("t", 1, 4)], "topic string, partition int, offset long")
    found = offset_intervals(records).orderBy("partition", "first").select("partition", "first", "last", F.col("bucket"))
    assert rows(found) == [(0, 0, 8, 0), (0, 20, 20, 0), (0, 999_999, 999_999, 0), (0, 1_000_000, 1_000_000, 1), (1, 4, 4, 0)]


def test_published_topics_have_dense_offsets(spark, scratch_dir):
    path = os.path.join(scratch_dir, "topic")
    sent = spark.range(40).selectExpr("cast(cast(id as string) as binary) key", "cast('{}' as binary) value",
                                      "timestamp_millis(id) timestamp")
    for part in (sent.repartition(5), sent.repartition(3)):
        append_topic(topic_records_frame(part, "strikes", partitions=3), path)
    topic = read_topic(spark, path)
    assert offset_gaps(topic).count() == 0
    held = topic.groupBy("partition").agg(F.min("offset"), F.max("offset") - F.count("*"), F.count_distinct("offset") - F.count("*"))
    assert [tuple(row)[1:] for row in held.collect()] == [(0, -1, 0)] * 3


def test_audit_finds_lost_and_doubled_rows(spark, places):
    topic, tables, checkpoint = places
    write_files(topic, [*trace_records(), dict(record(12, BASE_MS, BASE_MS, True), value=b"[]")])
    run_pipeline(spark, topic, tables, checkpoint)
    records = read_topic(spark, topic)
    assert rows(audit(records, tables)) == [("strikes", 0, 13, 12, 1, 8, 7, 1)]
    assert out_of_balance(audit(records, tables)).count() == 0
    lost = records.where("offset <> 3")
    assert out_of_balance(audit(lost, tables)).count() == 1
    doubled = spark.read.parquet(f"{tables}/ingest").where("offset = 3")
    doubled.write.mode("append").partitionBy("kind", "day", "batch_id").parquet(f"{tables}/ingest")
    assert out_of_balance(audit(records, tables)).count() == 1


def test_reads_skip_days_without_newer_events(spark, places):
    topic, tables, checkpoint = places
    day = 1440 * MINUTE
    write_files(topic, [record(i, BASE_MS + i * day, BASE_MS + i * day, True) for i in range(5)], per_file=5)
    run_ingest(spark, topic, f"{tables}/ingest", checkpoint)
    newer = read_events(spark, f"{tables}/ingest", BASE_MS + 2 * day)
    assert rows(newer.select("id")) == [("strikes:0:3",), ("strikes:0:4",)]
    plan = newer._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [day" in plan and "GreaterThan(timestamp" in plan
    assert len(newer.inputFiles()) >= 2 and newer.rdd.getNumPartitions() <= 2


def test_one_tradeoff_equals_separate_runs(spark, scratch_dir):
    topic = os.path.join(scratch_dir, "topic")
    write_files(topic, trace_records(), per_file=12)
    records = strike_records(read_topic(spark, topic))
    delays = tuple(hours * 60 * MINUTE for hours in (0, 1, 23, 24, 30))
    expected = []
    for delay in delays:
        timing = [r.timing for r in L.classify(records, max_delay_ms=delay).collect()]
        expected.append((delay, *(timing.count(kind) for kind in (L.ON_TIME, L.LATE, L.DROPPED))))
    assert rows(L.delay_tradeoff(records, delays, records)) == expected


def test_only_whole_json_objects_are_events(spark):
    texts = {'{"a":1} {"b":2}': False, '{"a":1},{"b":2}': False, '{"a":1} x }': False, '[{}]': False, "null": False,
             ' {"a":{"b":[1]}} \n': True, '{"struckTheGround":false,"struckTheGround":true}': True}
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    found = df.select("text", parse_object(F.col("text")).isNotNull().alias("event")).collect()
    assert {row.text: row.event for row in found} == texts


def test_repairs(spark):
    fields = [('" TRUE "', True, '" -12 "', -12), ('"yes"', None, '"99999999999999999999"', None), ("1", True, '"+5"', None),
              ("0", False, '"1.5"', None), ("2", None, "5", None), ("null", None, '"007"', 7)]
    df = spark.createDataFrame([(f'{{"flag":{flag},"n":{n}}}',) for flag, _, n, _ in fields], "text string")
    obj = parse_object(F.col("text"))
    found = df.select(repaired_bool(obj, "$.flag"), repaired_long(obj, "$.n")).collect()
    assert [tuple(row) for row in found] == [(flag, n) for _, flag, _, n in fields]


def test_times_without_a_date(spark):
    times = spark.createDataFrame([(2 ** 63 - 1,), (-2 ** 63,), (0,)], "t long")
    assert [row[0] and row[0].isoformat() for row in times.select(utc_day(F.col("t"))).collect()] == [None, None, "1970-01-01"]


def test_topics_without_ground_strikes_give_no_counts(spark, scratch_dir):
    write_files(os.path.join(scratch_dir, "strike_topic.parquet"), [record(i, BASE_MS, BASE_MS, False) for i in range(3)])
    spark.createDataFrame([], PANES_SCHEMA).write.parquet(os.path.join(scratch_dir, "strike_panes.parquet"))
    for job in (steps.count_sink, ingest.ingest_with_counts, ingest.append_panes, ingest.bounded_ingest):
        assert job(spark, scratch_dir).count() == 0
