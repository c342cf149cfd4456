"""Streaming jobs: live panes against the hand-worked trace, the batch form
on the same log, and restarts from a checkpoint."""

import os
import time

from pyspark.sql import functions as F

from fulgur.operators import lateness as L
from fulgur.operators.records import strike_records
from fulgur.sources.topic import read_topic
from fulgur.streaming.ingest import event_table, run_ingest
from fulgur.streaming.panes import start_live_counts
from tests.trace import BASE_MS, record, trace_records, write_files

def await_rows(query, rows: int, timeout_s: float) -> None:
    """Wait until the query has read ``rows`` input rows and run one batch
    after that.  Timeouts keep a stateful query running empty batches, so
    ``processAllAvailable`` would not return."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        progress = query.recentProgress
        seen = sum(p["numInputRows"] for p in progress)
        if seen >= rows and progress and progress[-1]["numInputRows"] == 0:
            return
        assert query.exception() is None, query.exception()
        time.sleep(1)
    raise TimeoutError(f"stream read {seen} of {rows} rows")


WINDOW = (BASE_MS - 1, BASE_MS + 3_599_999)
EXPECTED = [(3, *WINDOW, 0, "ON_TIME"), (5, *WINDOW, 1, "LATE"),
            (6, *WINDOW, 2, "LATE"), (7, *WINDOW, 3, "LATE")]


def test_batch_form_follows_the_trace(spark, scratch_dir):
    topic_dir = os.path.join(scratch_dir, "topic")
    write_files(topic_dir, trace_records(), per_file=12)
    history = L.pane_history(L.classify(strike_records(read_topic(spark, topic_dir))))
    assert sorted(tuple(r) for r in history.collect()) == EXPECTED


def test_live_stream_follows_the_trace(spark, scratch_dir):
    topic_dir = os.path.join(scratch_dir, "topic")
    write_files(topic_dir, trace_records())
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    query = start_live_counts(spark, topic_dir, out, ckpt, clock="arrival",
                              trigger={"processingTime": "0 seconds"}, maxFilesPerTrigger="1")
    try:
        await_rows(query, len(trace_records()), timeout_s=300)
    finally:
        query.stop()
    got = spark.read.parquet(out).select("strikes", "from", "to", "pane_index", "timing")
    assert sorted(tuple(r) for r in got.collect()) == EXPECTED


def test_live_counts_ignore_copies_and_survive_a_restart(spark, scratch_dir):
    """Each file holds its record twice, and the log is read in two runs."""
    topic_dir = os.path.join(scratch_dir, "topic")
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    doubled = [r for r in trace_records() for _ in range(2)]
    for part, mtime in ((doubled[:12], 1_000_000), (doubled[12:], 2_000_000)):
        write_files(topic_dir, part, per_file=2, first_mtime=mtime)
        query = start_live_counts(spark, topic_dir, out, ckpt, clock="arrival",
                                  trigger={"processingTime": "0 seconds"}, maxFilesPerTrigger="1")
        try:
            await_rows(query, len(part), timeout_s=300)
        finally:
            query.stop()
    got = spark.read.parquet(out).select("strikes", "from", "to", "pane_index", "timing")
    assert sorted(tuple(r) for r in got.collect()) == EXPECTED


def test_ingest_restart_neither_loses_nor_repeats(spark, scratch_dir):
    topic_dir = os.path.join(scratch_dir, "topic")
    records = trace_records()
    write_files(topic_dir, records[:5], per_file=5, first_mtime=1_000_000)
    args = dict(table_path=os.path.join(scratch_dir, "ingest"),
                checkpoint=os.path.join(scratch_dir, "ckpt"))
    run_ingest(spark, topic_dir, **args)
    write_files(topic_dir, records[5:], per_file=7, first_mtime=2_000_000)
    run_ingest(spark, topic_dir, **args)
    stored = spark.read.parquet(event_table(args["table_path"]))
    ids = [r["id"] for r in stored.select("id").collect()]
    assert sorted(ids) == sorted(f"strikes:0:{i}" for i in range(12))
    assert stored.where(F.col("struckTheGround")).count() == 8


def test_station_stream_emits_on_time_counts_once(spark, scratch_dir):
    from fulgur.streaming.panes import start_station_counts

    topic_dir = os.path.join(scratch_dir, "topic")
    write_files(topic_dir, trace_records())
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    query = start_station_counts(spark, topic_dir, out, ckpt, clock="arrival",
                                 trigger={"processingTime": "0 seconds"}, maxFilesPerTrigger="1")
    try:
        await_rows(query, len(trace_records()), timeout_s=300)
    finally:
        query.stop()
    got = [tuple(r) for r in spark.read.parquet(out).select("station", "from", "to", "strikes").collect()]
    assert got == [(7, *WINDOW, 3)]


def test_dropped_side_output_follows_the_trace(spark, scratch_dir):
    from fulgur.streaming.dropped import start_dropped_strikes

    topic_dir = os.path.join(scratch_dir, "topic")
    write_files(topic_dir, trace_records())
    out, ckpt = os.path.join(scratch_dir, "dropped"), os.path.join(scratch_dir, "ckpt")
    query = start_dropped_strikes(spark, topic_dir, out, ckpt,
                                  trigger={"processingTime": "0 seconds"}, maxFilesPerTrigger="1")
    try:
        await_rows(query, len(trace_records()), timeout_s=300)
    finally:
        query.stop()
    got = [r["offset"] for r in spark.read.parquet(out).collect()]
    assert got == [11]


def test_dedupe_stream_keeps_first_arrival_across_restart(spark, scratch_dir):
    from fulgur.streaming.records import start_dedupe

    records = trace_records()
    retry = dict(records[1], offset=100, arrival=records[1]["arrival"] + 5 * 60_000_000)
    topic_dir = os.path.join(scratch_dir, "topic")
    out, ckpt = os.path.join(scratch_dir, "kept"), os.path.join(scratch_dir, "ckpt")
    write_files(topic_dir, records[:6], per_file=6, first_mtime=1_000_000)
    for part in range(2):
        if part:
            write_files(topic_dir, records[6:] + [retry], per_file=7, first_mtime=2_000_000)
        query = start_dedupe(spark, topic_dir, out, ckpt, trigger={"availableNow": True})
        query.awaitTermination(300)
    kept = sorted(r["offset"] for r in spark.read.parquet(out).collect())
    assert kept == list(range(12))


def test_live_stream_equals_batch_form(spark, scratch_dir):
    """A made-up log over three windows with late, very late and sky
    records, replayed one micro-batch per arrival tick."""
    import random

    rng = random.Random(7)
    hour, minute = 3_600_000, 60_000
    records, offset = [], 0
    for tick in range(24):
        arrival = BASE_MS + 26 * hour + tick * 10 * minute
        for _ in range(rng.randint(1, 4)):
            kind = rng.random()
            if kind < 0.5:  # current events: move the watermark
                event = arrival - rng.randint(0, 30) * minute
            else:  # events of the first three windows, now late or dropped
                event = BASE_MS + rng.randint(0, 3 * 60 - 1) * minute
            records.append(record(offset, event, arrival, rng.random() < 0.7))
            offset += 1
    by_tick = {}
    for r in records:
        by_tick.setdefault(r["arrival"], []).append(r)
    topic_dir = os.path.join(scratch_dir, "topic")
    for n, tick in enumerate(sorted(by_tick)):
        write_files(topic_dir, by_tick[tick], per_file=len(by_tick[tick]),
                    first_mtime=1_000_000 + n * 10)
    batch = L.pane_history(L.classify(strike_records(read_topic(spark, topic_dir))))
    out, ckpt = os.path.join(scratch_dir, "counts"), os.path.join(scratch_dir, "ckpt")
    query = start_live_counts(spark, topic_dir, out, ckpt, clock="arrival",
                              trigger={"processingTime": "0 seconds"}, maxFilesPerTrigger="1")
    try:
        await_rows(query, len(records), timeout_s=600)
    finally:
        query.stop()
    live = spark.read.parquet(out).select("strikes", "from", "to", "pane_index", "timing")
    expected = sorted(tuple(r) for r in batch.collect())
    got = sorted(tuple(r) for r in live.collect())
    # The stream keeps windows open until the watermark passes them, while
    # the batch form flushes at the end of the log: compare every window the
    # stream has expired, in full.
    final_watermark = max(r["timestamp"] for r in records) // 1000 - L.MAX_DELAY_MS
    expired = {(p[1], p[2]) for p in expected if p[2] + L.LATENESS_MS < final_watermark}
    assert expired
    assert any(p[4] == "LATE" for p in got if (p[1], p[2]) in expired)
    assert [p for p in got if (p[1], p[2]) in expired] == \
        [p for p in expected if (p[1], p[2]) in expired]
    assert set(got) <= set(expected)
