"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import json
from collections import Counter

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["strike_topic", "strike_archive", "strike_panes", "outgoing_events", "events"]


def duck(tables: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return round(v.timestamp() * 1000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return round(v, digits)
    if isinstance(v, int):
        return v
    return v


def spark_rows(df: DataFrame, digits: int = 6, json_cols: tuple[str, ...] = ()) -> Counter:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append((F.unix_micros(F.col(f.name).cast("timestamp")) / 1000).cast("bigint").alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return Counter(tuple(_cell(r[i], f.name, digits, json_cols) for i, f in enumerate(df.schema.fields))
                   for r in rows)


def duck_rows(con, sql: str, digits: int = 6, json_cols: tuple[str, ...] = ()) -> tuple[list[str], Counter]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_cell(v, names[i], digits, json_cols) for i, v in enumerate(r))
                          for r in cur.fetchall())


def _cell(v, name, digits, json_cols):
    if name in json_cols and v is not None:
        return json.dumps(json.loads(v), sort_keys=True)
    return _norm(v, digits)


def assert_same(df: DataFrame, con, sql: str, digits: int = 6,
                json_cols: tuple[str, ...] = ()) -> None:
    names, expected = duck_rows(con, sql, digits, json_cols)
    assert df.columns == names, (df.columns, names)
    got = spark_rows(df, digits, json_cols)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
