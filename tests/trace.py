"""Small hand-built topics for streaming tests.

The records are made up for the tests: a late-data trace over one hourly
window, written one file per arrival tick so that a file stream source
replays it one micro-batch per tick.
"""

from __future__ import annotations

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq

BASE_MS = 1_704_067_200_000  # 2024-01-01 00:00 UTC
MINUTE = 60_000

# (arrival minute, event minute, ground) after BASE_MS; window [0, 60).
LATE_TRACE = [
    (10, 10, True), (20, 20, True), (30, 30, False), (1470, 40, True),
    (1500, 1500, False), (1505, 45, True), (1514, 50, True), (1515, 55, True),
    (1619, 1619, False), (1620, 58, True), (1621, 1620, False), (1622, 59, True),
]

TOPIC_SCHEMA = pa.schema([
    ("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
    ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32()),
    ("arrival", pa.timestamp("us", tz="UTC")),
])


def record(offset: int, event_ms: int, arrival_ms: int, ground: bool, station: int = 7) -> dict:
    value = {"timestamp": event_ms, "power": 1000 + offset, "struckTheGround": ground,
             "coordinates": {"longitude": 10.0, "latitude": 45.0}}
    return {"key": station.to_bytes(8, "big", signed=True),
            "value": json.dumps(value).encode(), "topic": "strikes", "partition": 0,
            "offset": offset, "timestamp": event_ms * 1000, "timestampType": 0,
            "arrival": arrival_ms * 1000}


def trace_records(trace=LATE_TRACE) -> list[dict]:
    return [record(i, BASE_MS + e * MINUTE, BASE_MS + a * MINUTE, g)
            for i, (a, e, g) in enumerate(trace)]


def write_files(folder: str, records: list[dict], per_file: int = 1, first_mtime: int = 1_000_000) -> None:
    """Write records in order, ``per_file`` per Parquet file, with increasing
    modification times so that a file source reads them in this order."""
    os.makedirs(folder, exist_ok=True)
    for n, start in enumerate(range(0, len(records), per_file)):
        chunk = records[start:start + per_file]
        path = os.path.join(folder, f"part-{first_mtime + n:08d}.parquet")
        pq.write_table(pa.Table.from_pylist(chunk, schema=TOPIC_SCHEMA), path)
        os.utime(path, (first_mtime + n, first_mtime + n))
