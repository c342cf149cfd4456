"""The stored count table: one row per emitted pane, never merged.

A window's current count is its greatest ``strikes`` (panes hold running
totals), so summing panes would overcount.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fulgur.functions.windows import DAY_MS, HOUR_MS


def current_counts(panes: DataFrame) -> DataFrame:
    """One row per (from, to): the latest correction and the pane count."""
    return panes.groupBy("from", "to").agg(F.max("strikes").alias("strikes"),
                                           F.count("*").alias("panes"))


def hourly(current: DataFrame) -> DataFrame:
    """Only one-hour windows."""
    return current.where(F.col("to") - F.col("from") == HOUR_MS)


def in_range(current: DataFrame, lo: int, hi: int) -> DataFrame:
    """Windows lying inside ``[lo, hi)``."""
    return current.where((F.col("from") + 1 >= lo) & (F.col("to") + 1 <= hi))


def correction_deltas(panes: DataFrame) -> DataFrame:
    """What each distinct pane added to its window's count.

    The window of panes per (from, to) is bounded by the corrections of one
    window (a handful), not by the data volume.
    """
    distinct = panes.select("from", "to", "strikes").distinct()
    w = Window.partitionBy("from", "to").orderBy("strikes")
    return (distinct.withColumn("pane_rank", F.row_number().over(w).cast("int"))
            .withColumn("delta", F.col("strikes") - F.coalesce(F.lag("strikes").over(w), F.lit(0))))


def preceding_stats(current: DataFrame, n: int) -> DataFrame:
    """For each hourly window, mean and population standard deviation of
    the current counts of the ``n`` hourly windows before it (missing ones
    count 0).

    Each window is expanded to the starts of its ``n`` predecessors and
    joined to the counts on the start: an equi-join with ``n`` rows per
    window, so the work spreads over all tasks.  Sums are exact integers.
    """
    targets = current.select(F.col("from").alias("t_from"),
                             F.explode(F.sequence(F.lit(1), F.lit(n))).alias("k"))
    targets = targets.withColumn("s_from", F.col("t_from") - F.col("k") * HOUR_MS)
    # Squares of counts pass 64 bits long before the counts do.
    source = current.select(F.col("from").alias("s_from"), F.col("strikes").cast("decimal(19,0)").alias("c"))
    stats = (targets.join(source, "s_from", "left")
             .groupBy("t_from")
             .agg(F.coalesce(F.sum("c"), F.lit(0)).alias("s"),
                  F.coalesce(F.sum(F.col("c") * F.col("c")), F.lit(0)).alias("ss")))
    var = (F.col("ss") * n - F.col("s") * F.col("s")).cast("double") / float(n * n)
    return stats.select(F.col("t_from").alias("from"),
                        (F.col("s") / float(n)).alias("mean"),
                        F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd"))


def rolling_sum(current: DataFrame, span_ms: int = DAY_MS, name: str = "last_24h") -> DataFrame:
    """Add ``name``: the sum of ``strikes`` over rows whose ``from`` lies in
    ``(from - span, from]``.

    Rows are placed in buckets of ``span`` by ``from``; each row is also
    copied into the next bucket, so a bucket holds every row its own rows
    can reach.  A range frame inside each bucket then gives the exact sum,
    and only the bucket's own rows are kept.
    """
    bucket = F.floor(F.col("from") / span_ms)
    copies = current.withColumn("_home", bucket).withColumn(
        "_b", F.explode(F.array(F.col("_home"), F.col("_home") + 1)))
    w = Window.partitionBy("_b").orderBy("from").rangeBetween(-(span_ms - 1), 0)
    return (copies.withColumn(name, F.sum("strikes").over(w))
            .where(F.col("_b") == F.col("_home")).drop("_b", "_home"))
