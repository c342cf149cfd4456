"""Order-dependent helpers that stay distributed.

A window partitioned only by a key sends the whole key to one task, and a
window with no partition sends everything to one task.  These helpers
split the order into buckets: the per-bucket work is a bounded window, and
only a small summary (one row per bucket) is ordered per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_value(df: DataFrame, keys: list[str], order: str, bucket: Column,
                   name: str = "prev") -> DataFrame:
    """Add ``name``: the greatest ``order`` value before this row within
    ``keys`` (null for the first row).  Rows with equal ``order`` see the
    value before all of them.

    ``bucket`` must be a non-decreasing function of ``order`` (for example
    a time floored to a day); the previous value of a bucket's first row is
    the maximum of the nearest earlier non-empty bucket.
    """
    with_bucket = df.withColumn("_bucket", bucket)
    # Within a bucket: max of strictly smaller order values.  Distinct values
    # first, so equal values share one predecessor.
    values = with_bucket.select(*keys, "_bucket", order).distinct()
    w = Window.partitionBy(*keys, "_bucket").orderBy(order)
    values = values.withColumn("_local_prev", F.lag(order).over(w))
    summary = (values.groupBy(*keys, "_bucket").agg(F.max(order).alias("_bucket_max"))
               .withColumn("_before", F.lag("_bucket_max").over(
                   Window.partitionBy(*keys).orderBy("_bucket")))
               .select(*keys, "_bucket", "_before"))
    prev = (values.join(summary, [*keys, "_bucket"])
            .select(*keys, "_bucket", order,
                    F.coalesce("_local_prev", "_before").alias(name)))
    return with_bucket.join(prev, [*keys, "_bucket", order]).drop("_bucket")


def with_position(df: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """Add a 1-based position in a global order without a one-task window.

    The sorted rows are checkpointed with their partition and in-partition
    row number so that every later read sees the same order; positions are
    then those numbers shifted by the sizes of the earlier partitions, a
    table of one row per partition.
    """
    sorted_rows = (df.orderBy(*order)
                   .withColumn("_pid", F.spark_partition_id())
                   .withColumn("_mid", F.monotonically_increasing_id())
                   .checkpoint(eager=True))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sorted_rows.groupBy("_pid").agg(F.count("*").alias("_n"))
              .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
              .select("_pid", "_start"))
    # One row per partition of the sort: a bound fixed by the plan, not the data.
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (sorted_rows.join(F.broadcast(starts), "_pid")
            .withColumn(name, F.col("_start") + local + 1)
            .drop("_pid", "_mid", "_start"))


def sessions(df: DataFrame, keys: list[str], t: str, gap: int,
             bucket_width: int = 86_400_000) -> DataFrame:
    """Split each key's rows into sessions: a row more than ``gap`` after the
    previous one opens a new session; equal times share one.

    Returns one row per session: keys, ``session_start``, ``session_end`` and
    ``strikes`` (rows).  Rows are first reduced to distinct times with
    counts; the order-dependent steps run per (key, bucket) and a
    one-row-per-bucket summary carries the open session across buckets.
    """
    times = df.groupBy(*keys, t).agg(F.count("*").alias("_n"))
    times = previous_value(times, keys, t, F.floor(F.col(t) / bucket_width), name="_prev")
    start = F.when(F.col("_prev").isNull() | (F.col(t) - F.col("_prev") > gap), F.col(t))
    times = times.withColumn("_b", F.floor(F.col(t) / bucket_width)).withColumn("_start", start)
    upto = Window.partitionBy(*keys, "_b").orderBy(t).rowsBetween(Window.unboundedPreceding, 0)
    times = times.withColumn("_local", F.max("_start").over(upto))
    earlier = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = (times.groupBy(*keys, "_b").agg(F.max("_start").alias("_bstart"))
             .withColumn("_carry", F.max("_bstart").over(earlier))
             .select(*keys, "_b", "_carry"))
    return (times.join(carry, [*keys, "_b"])
            .withColumn("session_start", F.coalesce("_local", "_carry"))
            .groupBy(*keys, "session_start")
            .agg(F.max(t).alias("session_end"), F.sum("_n").alias("strikes")))
