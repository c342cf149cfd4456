"""Watermark, lateness classes and pane history over a recorded log.

This is the batch form of the streaming count: given records with an
arrival time it reproduces, deterministically, what the streaming job emits.

* Arrival is floored to a tick (60 s by default), which stands for one
  micro-batch.  The watermark ``W`` in force during a tick is the greatest
  event time of all records in earlier ticks minus ``max_delay``; it is
  null during the first tick.  All records move it, sky events and
  non-events included.
* A ground strike in window ``(from, to]`` is ON_TIME if ``W`` is null or
  ``W <= to``, LATE if ``W <= to + lateness`` and DROPPED otherwise.
* ON_TIME strikes make one ON_TIME pane.  The first LATE tick ``t0`` of a
  window opens a late pane that closes ``late_delay`` later: it totals the
  on-time strikes and every late strike with tick ``< t0 + late_delay``.
  The next pane opens at the first late tick at or after that, and so on;
  the end of the log flushes the last pane.  Panes hold running totals.

Scale: the tick table has one row per tick that holds a record, so it is
bounded by the arrival span (20,160 rows for two weeks), not by the row
count; its running maximum is taken per day and over a one-row-per-day
summary.  Strikes are
reduced to counts per (window, tick) with a map-side partial aggregate
before they meet the tick table or are grouped per window, so a window holding a
large share of all strikes still yields at most one small entry per tick.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fulgur.functions.windows import DAY_MS, TICK_MS, millis, tick_ms

ON_TIME, LATE, DROPPED = "ON_TIME", "LATE", "DROPPED"

MAX_DELAY_MS = DAY_MS  # watermark trails the greatest event time by a day
LATENESS_MS = 120 * 60_000  # allowed lateness after the window's end
LATE_DELAY_MS = 10 * 60_000  # a late pane fires this long after its first row


def tick_watermarks(records: DataFrame, max_delay_ms: int = MAX_DELAY_MS) -> DataFrame:
    """One row per tick: ``tick`` (ms), ``tick_max`` and ``watermark``.

    ``records`` needs ``tick`` and ``t`` (ms).  Export copies of a record
    share both values, so the input need not be deduplicated.  It is read
    once.  The running maximum over earlier ticks is taken in two levels:
    over one row per day, which carries its ticks along, and within each day
    (one window per day, in parallel).
    """
    day = F.floor(F.col("tick") / DAY_MS).alias("_day")
    ticks = records.groupBy("tick").agg(F.max("t").alias("tick_max"))
    earlier_days = Window.orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = (ticks.groupBy(day).agg(F.collect_list(F.struct("tick", "tick_max")).alias("_ticks"),
                                   F.max("tick_max").alias("_day_max"))
            .select("_day", "_ticks", F.max("_day_max").over(earlier_days).alias("_before_day")))
    in_day = (Window.partitionBy("_day").orderBy("tick")
              .rowsBetween(Window.unboundedPreceding, -1))
    before = F.greatest(F.max("tick_max").over(in_day), F.col("_before_day"))
    return (days.select("_day", "_before_day", F.inline("_ticks"))
            .select("tick", "tick_max", (before - F.lit(max_delay_ms)).alias("watermark")))


def topic_clock(topic: DataFrame, tick: int = TICK_MS) -> DataFrame:
    """``tick`` and ``t`` of every topic row: all the watermark needs."""
    return topic.select(tick_ms(F.col("arrival"), tick).alias("tick"),
                        millis(F.col("timestamp")).alias("t"))


def timing(watermark: Column, to: Column, lateness_ms: int = LATENESS_MS) -> Column:
    return (F.when(watermark.isNull() | (watermark <= to), F.lit(ON_TIME))
            .when(watermark <= to + F.lit(lateness_ms), F.lit(LATE))
            .otherwise(F.lit(DROPPED)))


def classify(records: DataFrame, max_delay_ms: int = MAX_DELAY_MS,
             lateness_ms: int = LATENESS_MS, clock: DataFrame | None = None) -> DataFrame:
    """Ground strikes of ``records`` with the watermark, ``timing`` and ``n`` = 1.

    ``records`` needs ``tick``, ``t``, ``ground``, ``from`` and ``to``, one
    row per record.  ``clock`` (``tick`` and ``t`` of every record, copies
    allowed) feeds the watermark; it defaults to ``records``.  Passing the
    raw topic's two time columns avoids deduplicating for the watermark.
    Where counts are enough, :func:`classify_counts` moves far fewer rows.
    """
    strikes = records.where(F.col("ground")).withColumn("n", F.lit(1).cast("bigint"))
    return _timed(strikes, records if clock is None else clock, max_delay_ms, lateness_ms)


def classify_counts(records: DataFrame, keys: tuple[str, ...] = ("from", "to"),
                    max_delay_ms: int = MAX_DELAY_MS, lateness_ms: int = LATENESS_MS,
                    clock: DataFrame | None = None) -> DataFrame:
    """Ground strikes counted (``n``) per ``keys`` and tick, with ``timing``.

    Strikes of a window and tick share their timing, so they are counted
    before they meet the tick table; ``keys`` must hold ``from`` and ``to``.
    """
    counts = records.where(F.col("ground")).groupBy(*keys, "tick").agg(F.count("*").alias("n"))
    return _timed(counts, records if clock is None else clock, max_delay_ms, lateness_ms)


def tallies(records: DataFrame) -> DataFrame:
    """Records of all kinds reduced to one row per window and tick: ``n`` ground
    strikes and the greatest event time ``t``.  Nothing else is needed to find
    their panes later, and tallies of several batches can be put together."""
    return (records.groupBy("tick", "from", "to")
            .agg(F.sum(F.col("ground").cast("bigint")).alias("n"), F.max("t").alias("t")))


def classify_tallies(tallied: DataFrame, max_delay_ms: int = MAX_DELAY_MS,
                     lateness_ms: int = LATENESS_MS) -> DataFrame:
    """:func:`classify_counts` over the output of :func:`tallies`."""
    counts = tallied.where(F.col("n") > 0).groupBy("from", "to", "tick").agg(F.sum("n").alias("n"))
    return _timed(counts, tallied, max_delay_ms, lateness_ms)


def _timed(strikes: DataFrame, clock: DataFrame, max_delay_ms: int, lateness_ms: int) -> DataFrame:
    """Joins the watermark of each row's tick.  The kind of join is left to
    the planner, which measures the tick table before it broadcasts it."""
    marks = tick_watermarks(clock, max_delay_ms).select("tick", "watermark")
    return (strikes.join(marks, "tick", "left")
            .withColumn("timing", timing(F.col("watermark"), F.col("to"), lateness_ms)))


def _fold_late_panes(on_time: Column, late: Column, late_delay_ms: int) -> Column:
    """Running totals of the late panes of one window.

    ``late`` is the window's array of (tick, n) sorted by tick.  The fold
    keeps the open pane's due time, the running total and the totals of the
    closed panes; it is a JVM higher-order function, so no Python runs.
    """
    init = F.struct(F.lit(None).cast("bigint").alias("due"),
                    F.coalesce(on_time, F.lit(0)).cast("bigint").alias("total"),
                    F.array().cast("array<bigint>").alias("panes"))

    def closed(acc: Column) -> Column:
        return F.when(acc["due"].isNull(), acc["panes"]).otherwise(
            F.concat(acc["panes"], F.array(acc["total"])))

    def step(acc: Column, x: Column) -> Column:
        opens = acc["due"].isNull() | (x["tick"] >= acc["due"])
        return F.struct(
            F.when(opens, x["tick"] + F.lit(late_delay_ms)).otherwise(acc["due"]).alias("due"),
            (acc["total"] + x["n"]).alias("total"),
            F.when(opens, closed(acc)).otherwise(acc["panes"]).alias("panes"))

    return F.aggregate(late, init, step, closed)


def _late_pane_starts(late: Column, late_delay_ms: int) -> Column:
    """First tick of each late pane, in firing order (same rule as the fold)."""
    init = F.struct(F.lit(None).cast("bigint").alias("due"),
                    F.array().cast("array<bigint>").alias("starts"))

    def step(acc: Column, x: Column) -> Column:
        opens = acc["due"].isNull() | (x["tick"] >= acc["due"])
        return F.when(opens, F.struct((x["tick"] + F.lit(late_delay_ms)).alias("due"),
                                      F.concat(acc["starts"], F.array(x["tick"])).alias("starts"))
                      ).otherwise(acc)

    return F.aggregate(late, init, step, lambda acc: acc["starts"])


def window_panes(classified: DataFrame, late_delay_ms: int = LATE_DELAY_MS,
                 keys: tuple[str, ...] = ("from", "to")) -> DataFrame:
    """One row per window with ``on_time`` (count or null), ``late`` (count),
    ``late_totals`` (running totals of the late panes in firing order) and
    ``late_starts`` (the first tick of each late pane)."""
    keys = list(keys)
    per_tick = (classified.where(F.col("timing") != DROPPED)
                .groupBy(*keys, "tick", "timing").agg(F.sum("n").alias("n")))
    late_entry = F.when(F.col("timing") == LATE, F.struct("tick", "n"))
    per_window = per_tick.groupBy(*keys).agg(
        F.sum(F.when(F.col("timing") == ON_TIME, F.col("n"))).alias("on_time"),
        F.coalesce(F.sum(F.when(F.col("timing") == LATE, F.col("n"))), F.lit(0)).alias("late"),
        F.array_sort(F.collect_list(late_entry)).alias("late_ticks"))
    return (per_window
            .withColumn("late_totals",
                        _fold_late_panes(F.col("on_time"), F.col("late_ticks"), late_delay_ms))
            .withColumn("late_starts", _late_pane_starts(F.col("late_ticks"), late_delay_ms)))


def pane_history(classified: DataFrame, late_delay_ms: int = LATE_DELAY_MS,
                 keys: tuple[str, ...] = ("from", "to")) -> DataFrame:
    """Every emitted pane: strikes, the window keys, pane_index and timing."""
    w = window_panes(classified, late_delay_ms, keys)
    on_time_pane = F.when(
        F.col("on_time").isNotNull(),
        F.array(F.struct(F.col("on_time").cast("bigint").alias("strikes"),
                         F.lit(ON_TIME).alias("timing")))
    ).otherwise(F.array().cast("array<struct<strikes:bigint,timing:string>>"))
    late = F.transform(F.col("late_totals"),
                       lambda s: F.struct(s.alias("strikes"), F.lit(LATE).alias("timing")))
    return (w.select(*keys, F.posexplode(F.concat(on_time_pane, late)).alias("pane_index", "p"))
            .select(F.col("p.strikes").alias("strikes"), *keys,
                    F.col("pane_index").cast("int").alias("pane_index"),
                    F.col("p.timing").alias("timing")))


def strikes_of(kind: str) -> Column:
    """How many strikes of a group have this timing."""
    return F.coalesce(F.sum(F.when(F.col("timing") == kind, F.col("n"))), F.lit(0))


def settled_counts(classified: DataFrame, keys: tuple[str, ...] = ("from", "to")) -> DataFrame:
    """Each window's final total after on-time and late panes."""
    keys = list(keys)
    return (classified.where(F.col("timing") != DROPPED)
            .groupBy(*keys)
            .agg(strikes_of(ON_TIME).alias("on_time_strikes"),
                 strikes_of(LATE).alias("late_strikes"))
            .select(*keys,
                    (F.col("on_time_strikes") + F.col("late_strikes")).alias("strikes"),
                    "on_time_strikes", "late_strikes"))


def delay_tradeoff(records: DataFrame, delays: tuple[int, ...], clock: DataFrame,
                   lateness_ms: int = LATENESS_MS) -> DataFrame:
    """How many ground strikes are ``on_time``, ``late`` and ``dropped`` under each watermark delay.

    The newest event time before a strike's tick, less the end of its window, is
    the least delay that counts it on time.  It is found once and serves all delays.
    """
    newest = classify_counts(records, max_delay_ms=0, clock=clock)
    least = F.coalesce(F.col("watermark") - F.col("to"), F.lit(-2 ** 63))
    total = lambda holds: F.coalesce(F.sum(F.when(holds, F.col("n"))), F.lit(0))
    classes = [F.struct(F.lit(delay).cast("bigint").alias("delay_ms"), total(least <= delay).alias("on_time"),
                        total((least > delay) & (least <= delay + lateness_ms)).alias("late"),
                        total(least > delay + lateness_ms).alias("dropped")) for delay in delays]
    return newest.agg(F.array(*classes).alias("classes")).select(F.inline("classes"))


def first_tick_past(marks: DataFrame, thresholds: DataFrame, name: str) -> DataFrame:
    """For each row of ``thresholds`` (``from``, ``to``, ``limit``), the
    earliest tick whose watermark is strictly greater than ``limit``.

    The watermark never decreases from tick to tick, so the tick table and the
    thresholds are merged in watermark order and each threshold takes the
    earliest tick among those ordered after it: a running minimum over the
    merged rows in descending order (a frame that grows row by row).  At
    equal keys thresholds come first in that order, so a tick whose
    watermark equals the limit does not count.  The pass runs per day of the
    key; a threshold whose tick lies in a later day takes the least tick of
    all later days from a one-row-per-day summary.
    """
    ticks = marks.where(F.col("watermark").isNotNull()).select(
        F.col("watermark").alias("key"), F.lit(0).alias("kind"), "tick",
        F.lit(None).cast("bigint").alias("from"), F.lit(None).cast("bigint").alias("to"))
    wants = thresholds.select(F.col("limit").alias("key"), F.lit(1).alias("kind"),
                              F.lit(None).cast("bigint").alias("tick"), "from", "to")
    merged = ticks.unionByName(wants).withColumn("_b", F.floor(F.col("key") / DAY_MS))
    after = (Window.partitionBy("_b").orderBy(F.desc("key"), F.desc("kind"), F.desc("tick"))
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    later_buckets = Window.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    buckets = (merged.groupBy("_b").agg(F.min("tick").alias("_bmin"))
               .select("_b", F.min("_bmin").over(later_buckets).alias("_later")))
    return (merged.withColumn("_here", F.min("tick").over(after))
            .where(F.col("kind") == 1)
            .join(buckets, "_b")
            .select("from", "to", F.least("_here", "_later").alias(name)))


def pane_firing(classified: DataFrame, marks: DataFrame, lateness_ms: int = LATENESS_MS,
                late_delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Every pane with the tick at which it fires and its delay after the end
    of its window.

    The on-time pane fires in the first tick whose watermark passes the
    window; a late pane fires when its timer (``late_delay`` after its first
    tick) runs out or when the window expires, whichever comes first.  A pane
    still pending at the end of the log has no firing tick.
    """
    w = window_panes(classified, late_delay_ms)
    windows = w.select("from", "to")
    closes = first_tick_past(marks, windows.withColumn("limit", F.col("to")), "closes")
    expires = first_tick_past(
        marks, windows.withColumn("limit", F.col("to") + F.lit(lateness_ms)), "expires")
    on_time = (w.where(F.col("on_time").isNotNull())
               .select("from", "to", F.col("on_time").cast("bigint").alias("strikes"),
                       F.lit(0).alias("pane_index"), F.lit(ON_TIME).alias("timing"),
                       F.lit(None).cast("bigint").alias("start")))
    late = (w.select("from", "to", F.col("on_time").isNotNull().cast("int").alias("first"),
                     F.posexplode(F.arrays_zip("late_totals", "late_starts")).alias("i", "p"))
            .select("from", "to", F.col("p.late_totals").alias("strikes"),
                    (F.col("i") + F.col("first")).alias("pane_index"),
                    F.lit(LATE).alias("timing"), F.col("p.late_starts").alias("start")))
    fired = (on_time.unionByName(late).join(closes, ["from", "to"], "left")
             .join(expires, ["from", "to"], "left")
             .withColumn("fired", F.when(F.col("timing") == ON_TIME, F.col("closes"))
                         .otherwise(F.least(F.col("start") + F.lit(late_delay_ms),
                                            F.col("expires")))))
    return fired.select("from", "to", F.col("pane_index").cast("int").alias("pane_index"),
                        "timing", "strikes", F.timestamp_millis("fired").alias("fired_at"),
                        (F.col("fired") - F.col("to") - 1).alias("delay_ms"))
