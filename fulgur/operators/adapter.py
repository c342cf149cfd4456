"""Stand-in strike records derived from the shared ``events`` table.

The shared table has no disorder, so the adapter gives each row an arrival
delay from its id; the result then exercises the watermark, late panes and
dropped rows like a real recorded topic.  ``event_type`` 'click' or
'purchase' stands for a ground strike.  Rows with a null ``ts`` are not
records; repeated ids are separate records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.functions.windows import HOUR_MS, TICK_MS, window_from, window_to

GROUND_TYPES = ("click", "purchase")

# Arrival delay in hours by event_id % 20 (SQL sign): residues without an
# entry arrive at once.
DELAY_HOURS = {0: 6, 1: 25, 2: 25, 3: 25, 4: 26, 5: 28}


def adapter_records(events: DataFrame, size_ms: int = HOUR_MS, tick: int = TICK_MS) -> DataFrame:
    """Columns: offset (event_id), t, ground, arrival_ms, tick, from, to."""
    t = F.unix_millis(F.col("ts").cast("timestamp"))
    residue = F.col("event_id") % 20
    delay = F.lit(0).cast("bigint")
    for r, hours in sorted(DELAY_HOURS.items()):
        delay = F.when(residue == r, F.lit(hours * HOUR_MS)).otherwise(delay)
    ground = F.coalesce(F.col("event_type").isin(*GROUND_TYPES), F.lit(False))
    return (events.where(F.col("ts").isNotNull())
            .select(F.col("event_id").alias("offset"), t.alias("t"), ground.alias("ground"),
                    (t + delay).alias("arrival_ms"))
            .withColumn("tick", F.col("arrival_ms") - F.pmod(F.col("arrival_ms"), F.lit(tick)))
            .withColumn("from", window_from(F.col("t"), size_ms))
            .withColumn("to", window_to(F.col("t"), size_ms)))
