"""Shared DuckDB SQL fragments for the reference SQL of the jobs.

The reference SQL states, table by table, what a job returns; it runs in
DuckDB over the tables registered as views under their names.
"""

# Topic records: one row per (topic, partition, offset), with the record
# time ``t`` and arrival ``a`` in ms, the payload text, the payload as a JSON
# object (or null), the ground flag, the hourly window start ``ws``, the
# arrival tick and the decoded station key.
TOPIC_RECORDS = """
WITH RECURSIVE rec AS (
  SELECT DISTINCT ON (topic, "partition", "offset") * FROM strike_topic
),
parsed AS (
  SELECT *, epoch_us("timestamp") // 1000 AS t, epoch_us(arrival) // 1000 AS a,
         try(decode(value)) AS txt
  FROM rec
),
ev AS (
  SELECT *,
    CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT'
         THEN txt END AS obj
  FROM parsed
),
r AS (
  SELECT *,
    obj IS NOT NULL AS is_event,
    coalesce(obj IS NOT NULL AND json_type(obj, '$.struckTheGround') = 'BOOLEAN'
             AND json_extract(obj, '$.struckTheGround')::BOOLEAN, false) AS ground,
    t - ((t % 3600000) + 3600000) % 3600000 AS ws,
    a - ((a % 60000) + 60000) % 60000 AS tick,
    CASE WHEN octet_length(key) = 8 THEN
      CASE WHEN ('0x' || hex(key))::UBIGINT >= 9223372036854775808
           THEN (('0x' || hex(key))::UBIGINT::HUGEINT - 18446744073709551616)::BIGINT
           ELSE ('0x' || hex(key))::UBIGINT::BIGINT END
    END AS station
  FROM ev
)
"""


def records_from(begin: int) -> str:
    """TOPIC_RECORDS without the records that arrived before ``begin`` (ms)."""
    return TOPIC_RECORDS.replace("FROM strike_topic", f"FROM strike_topic WHERE epoch_us(arrival) // 1000 >= {begin}")


# Ground strikes with their watermark and timing (needs TOPIC_RECORDS or an
# ``r`` relation with t, tick, ws and ground).
CLASSES = """
, ticks AS (SELECT tick, max(t) AS tick_max FROM r GROUP BY tick),
wm AS (
  SELECT tick, tick_max,
         max(tick_max) OVER (ORDER BY tick ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - 86400000 AS w
  FROM ticks
),
cls AS (
  SELECT r.*, ws - 1 AS "from", ws + 3599999 AS "to", wm.w,
    CASE WHEN wm.w IS NULL OR wm.w <= ws + 3599999 THEN 'ON_TIME'
         WHEN wm.w <= ws + 3599999 + 7200000 THEN 'LATE'
         ELSE 'DROPPED' END AS timing
  FROM r JOIN wm USING (tick)
  WHERE ground
)
"""

# Pane history from ``cls``: the on-time pane, then late panes found by
# stepping from each window's first late tick to the first late tick at or
# after the open pane's end.
PANES = """
, lt AS (SELECT "from", "to", tick, count(*) AS n FROM cls WHERE timing = 'LATE' GROUP BY ALL),
ot AS (SELECT "from", "to", count(*) AS on_time FROM cls WHERE timing = 'ON_TIME' GROUP BY ALL),
chain AS (
  SELECT "from", "to", min(tick) AS t0 FROM lt GROUP BY ALL
  UNION ALL
  SELECT c."from", c."to", nx.t1
  FROM chain c, LATERAL (
    SELECT min(l.tick) AS t1 FROM lt l
    WHERE l."from" = c."from" AND l."to" = c."to" AND l.tick >= c.t0 + 600000) nx
  WHERE nx.t1 IS NOT NULL
),
late_panes AS (
  SELECT c."from", c."to", c.t0,
    CAST(coalesce(ot.on_time, 0)
      + (SELECT sum(l.n) FROM lt l WHERE l."from" = c."from" AND l."to" = c."to"
           AND l.tick < c.t0 + 600000) AS BIGINT) AS strikes,
    CAST(row_number() OVER (PARTITION BY c."from", c."to" ORDER BY c.t0) AS INTEGER) AS late_index,
    ot.on_time IS NOT NULL AS has_on_time
  FROM chain c LEFT JOIN ot USING ("from", "to")
),
history AS (
  SELECT on_time AS strikes, "from", "to", CAST(0 AS INTEGER) AS pane_index,
         'ON_TIME' AS timing FROM ot
  UNION ALL
  SELECT strikes, "from", "to",
         CAST(late_index - 1 + CASE WHEN has_on_time THEN 1 ELSE 0 END AS INTEGER) AS pane_index,
         'LATE' AS timing
  FROM late_panes
)
"""

# Stand-in records from the shared events table, shaped like ``r``.
ADAPTER_RECORDS = """
WITH RECURSIVE base AS (
  SELECT event_id, epoch_us(ts) // 1000 AS t,
         coalesce(event_type IN ('click', 'purchase'), false) AS ground
  FROM events WHERE ts IS NOT NULL
),
d AS (
  SELECT *, t - ((t % 3600000) + 3600000) % 3600000 AS ws,
    t + CASE event_id % 20 WHEN 0 THEN 6 WHEN 1 THEN 25 WHEN 2 THEN 25 WHEN 3 THEN 25
                           WHEN 4 THEN 26 WHEN 5 THEN 28 ELSE 0 END * 3600000 AS a
  FROM base
),
r AS (SELECT *, a - ((a % 60000) + 60000) % 60000 AS tick FROM d)
"""

# Current counts of the stored count table.
CURRENT = """
WITH cur AS (
  SELECT "from", "to", max(strikes) AS strikes, count(*) AS panes
  FROM strike_panes GROUP BY ALL
)
"""

# Archive ground strikes with the hourly window of the payload time.
ARCHIVE_GROUND_WINDOWS = """
WITH g AS (
  SELECT *, "timestamp" - (("timestamp" % 3600000) + 3600000) % 3600000 AS ws
  FROM strike_archive WHERE struckTheGround AND "timestamp" IS NOT NULL
)
"""

UTC_DAY = "(DATE '1970-01-01' + CAST(floor(\"timestamp\" / 86400000) AS INTEGER))"

# Typed payload fields of ``r`` (after TOPIC_RECORDS): JSON integers that fit
# 64 bits, a JSON boolean, and JSON numbers under coordinates.
TYPED_PAYLOAD = """
CASE WHEN json_type(obj, '$.timestamp') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(json_extract_string(obj, '$.timestamp') AS BIGINT) END AS "timestamp",
CASE WHEN json_type(obj, '$.power') IN ('BIGINT', 'UBIGINT')
     THEN try_cast(json_extract_string(obj, '$.power') AS BIGINT) END AS power,
CASE WHEN json_type(obj, '$.struckTheGround') = 'BOOLEAN'
     THEN json_extract(obj, '$.struckTheGround')::BOOLEAN END AS struckTheGround,
CASE WHEN json_type(obj, '$.coordinates.longitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN json_extract(obj, '$.coordinates.longitude')::DOUBLE END AS longitude,
CASE WHEN json_type(obj, '$.coordinates.latitude') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
     THEN json_extract(obj, '$.coordinates.latitude')::DOUBLE END AS latitude
"""

# JSON text of a typed event (timestamp, power, struckTheGround, coordinates).
EVENT_JSON = """json_object('timestamp', "timestamp", 'power', power,
  'struckTheGround', struckTheGround,
  'coordinates', CASE WHEN coordinates IS NULL THEN NULL
                      ELSE json_object('longitude', coordinates.longitude,
                                       'latitude', coordinates.latitude) END)"""
