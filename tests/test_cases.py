"""Ingest and publish scenarios and edge cases, on rows built here.

All records below are made up for the tests.
"""

import json
import os


from fulgur.operators import lateness as L
from fulgur.operators.counting import window_count
from fulgur.operators.ingest import event_rows, quarantine_rows
from fulgur.operators.publish import encode_events
from fulgur.operators.records import parse_topic, strike_records, validate_records
from fulgur.operators.store_reads import since, typed_defaults
from fulgur.sources.topic import append_topic, read_topic, topic_records_frame
from fulgur.streaming.ingest import event_table, run_ingest
from tests.trace import record, write_files

NOW = 1_704_067_230_000


def _topic(spark, folder, records):
    write_files(folder, records, per_file=len(records))
    return read_topic(spark, folder)


def test_one_window_counts_only_ground_strikes(spark, scratch_dir):
    """Sixty strikes over half a minute, every third one to the ground."""
    records = []
    for i in range(60):
        r = record(i, NOW + 500 * i, NOW + 500 * i, i % 3 == 1, station=7)
        r["value"] = json.dumps({"power": 4000 - i, "struckTheGround": i % 3 == 1, "timestamp": NOW + 500 * i,
                                 "coordinates": {"latitude": 47.25, "longitude": 8.5 + i / 64}}).encode()
        records.append(r)
    topic = _topic(spark, os.path.join(scratch_dir, "t"), records)
    counts = window_count(strike_records(topic, size_ms=3_600_000)).collect()
    start = NOW - NOW % 3_600_000
    assert [(r["strikes"], r["from"], r["to"]) for r in counts] == [(20, start - 1, start + 3_599_999)]
    stored = event_rows(parse_topic(topic)).orderBy("timestamp").collect()
    assert [r["longitude"] for r in stored] == [8.5 + i / 64 for i in range(60)]


def test_published_events_keep_values_keys_and_times(spark):
    rows = [(-5, NOW + 7, 12_345, False, (8.54, 47.37)), (2**62, NOW, -1, True, (-70.66, -33.45)),
            (31, NOW + 3, 0, True, None)]
    events = spark.createDataFrame(
        rows, "key long, timestamp long, power long, struckTheGround boolean, "
              "coordinates struct<longitude:double,latitude:double>")
    topic = topic_records_frame(encode_events(events), "strikes")
    back = event_rows(parse_topic(topic)).select("timestamp", "power", "struckTheGround", "longitude", "latitude")
    assert {tuple(r) for r in back.collect()} == {row[1:4] + (row[4] or (None, None)) for row in rows}
    sent = {(int.from_bytes(r["key"], "big", signed=True), r["ms"])
            for r in topic.selectExpr("key", "unix_millis(timestamp) ms").collect()}
    assert sent == {row[:2] for row in rows}


def test_two_appends_to_a_topic_are_all_ingested(spark, scratch_dir):
    """Appends continue the offsets; copies in a later file and a new checkpoint
    neither lose nor double a record."""
    path, table = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "table")
    events = lambda first: spark.createDataFrame(
        [(k, NOW - k * 86_400_000, k, True, None) for k in range(first, first + 4)],
        "key long, timestamp long, power long, struckTheGround boolean, "
        "coordinates struct<longitude:double,latitude:double>")
    append_topic(topic_records_frame(encode_events(events(0)), "strikes"), path)
    run_ingest(spark, path, table, os.path.join(scratch_dir, "first"))
    append_topic(topic_records_frame(encode_events(events(4)), "strikes"), path)
    read_topic(spark, path).write.parquet(os.path.join(scratch_dir, "copy"))
    read_topic(spark, os.path.join(scratch_dir, "copy")).write.mode("append").parquet(path)
    for checkpoint in ("first", "second"):
        run_ingest(spark, path, table, os.path.join(scratch_dir, checkpoint))
        stored = [r["power"] for r in spark.read.parquet(event_table(table)).select("power").collect()]
        assert sorted(stored) == list(range(8))


def test_window_edges(spark, scratch_dir):
    records = [record(i, t, t, True) for i, t in enumerate([0, 59_999, 60_000])]
    topic = _topic(spark, os.path.join(scratch_dir, "t"), records)
    got = sorted(tuple(r) for r in window_count(strike_records(topic, size_ms=60_000))
                 .select("strikes", "from", "to").collect())
    assert got == [(1, 59_999, 119_999), (2, -1, 59_999)]


def test_sky_only_window_gives_no_row(spark, scratch_dir):
    topic = _topic(spark, os.path.join(scratch_dir, "t"), [record(0, NOW, NOW, False)])
    assert window_count(strike_records(topic)).count() == 0
    assert L.pane_history(L.classify(strike_records(topic))).count() == 0


def test_strict_since_filter(spark):
    df = spark.createDataFrame([("a", 99), ("b", 100), ("c", 101)], "id string, timestamp long")
    assert [r["id"] for r in since(df, 100).collect()] == ["c"]


def test_duplicates_are_stored_and_counted_twice(spark, scratch_dir):
    a, b = record(0, NOW, NOW, True), record(1, NOW, NOW + 1, True)
    b["value"] = a["value"]
    topic = _topic(spark, os.path.join(scratch_dir, "t"), [a, b])
    assert event_rows(parse_topic(topic)).count() == 2
    assert window_count(strike_records(topic)).first()["strikes"] == 2


def test_extreme_values_round_trip(spark):
    lo, hi = -(2**63), 2**63 - 1
    events = spark.createDataFrame(
        [(lo, 1, lo, True, None), (hi, 2, hi, False, (1e300, -91.5))],
        "key long, timestamp long, power long, struckTheGround boolean, "
        "coordinates struct<longitude:double,latitude:double>")
    topic = topic_records_frame(encode_events(events), "t")
    parsed = parse_topic(topic).select("station", "power", "longitude", "latitude").orderBy("power")
    assert [tuple(r) for r in parsed.collect()] == [(lo, lo, None, None), (hi, hi, 1e300, -91.5)]


def test_unknown_fields_and_wrong_types(spark, scratch_dir):
    r = record(0, NOW, NOW, True)
    r["value"] = b'{"struckTheGround":true,"x":1,"power":"5","coordinates":{"longitude":1}}'
    topic = _topic(spark, os.path.join(scratch_dir, "t"), [r])
    row = parse_topic(topic, with_extra=True).first()
    assert (row["timestamp"], row["power"], row["struckTheGround"]) == (None, None, True)
    assert (row["longitude"], row["latitude"]) == (1.0, None)
    assert json.loads(row["doc"])["x"] == 1
    assert json.loads(row["extra"]) == {"x": 1, "power": "5"}
    typed = typed_defaults(spark.createDataFrame(
        [("i", None, None, True, (1.0, None), None)],
        "id string, timestamp long, power long, struckTheGround boolean, "
        "coordinates struct<longitude:double,latitude:double>, extra string")).first()
    assert tuple(typed)[1:] == (0, 0, True, 1.0, 0.0)


def test_bad_records_are_quarantined(spark, scratch_dir):
    bad_values = [b"{bad", b"[1]", b"", None, b"null", b"\xff\xfe", b'"text"',
                  b'{"struckTheGround":"true"}', b'{"struckTheGround":1}', b'{"power":5}',
                  b'  {"struckTheGround":false}\n']
    records = []
    for i, v in enumerate(bad_values):
        r = record(i, NOW, NOW, True)
        r["value"] = v
        records.append(r)
    records[0]["key"] = b"\x00\x01"
    topic = _topic(spark, os.path.join(scratch_dir, "t"), records)
    reasons = {r["offset"]: r["reason"] for r in validate_records(topic).collect()}
    assert reasons == {0: "bad_key", 1: "not_object", 2: "not_object", 3: "null_value",
                       4: "not_object", 5: "not_utf8", 6: "not_object", 7: "bad_flag",
                       8: "bad_flag", 9: "bad_flag"}
    parsed = parse_topic(topic)
    quarantined = {r["offset"]: r["reason"] for r in quarantine_rows(parsed).collect()}
    assert quarantined == {0: "not_object", 1: "not_object", 2: "not_object", 3: "null_value",
                           4: "not_object", 5: "not_utf8", 6: "not_object"}
    assert {r["id"] for r in event_rows(parsed).collect()} == {
        f"strikes:0:{i}" for i in (7, 8, 9, 10)}


def test_batch_writes_are_idempotent(spark, scratch_dir):
    from fulgur.operators.ingest import write_batch

    path = os.path.join(scratch_dir, "counts")
    first = spark.createDataFrame([(3, -1, 59_999), (5, -1, 59_999)], "strikes long, `from` long, `to` long")
    second = spark.createDataFrame([(7, -1, 59_999)], "strikes long, `from` long, `to` long")
    write_batch(first, path, 0)
    write_batch(second, path, 1)
    write_batch(first, path, 0)  # a retry of batch 0 replaces it
    got = sorted((r["strikes"], r["batch_id"]) for r in spark.read.parquet(path).collect())
    assert got == [(3, 0), (5, 0), (7, 1)]
