"""Window counts of ground strikes.

An empty window yields no row, never a zero.  Counting is a partial and a
final hash aggregate, so a window holding a large share of the strikes is
combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fulgur.functions.windows import window_from, window_to


def window_count(records: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """``strikes`` per (keys, from, to) over rows with ``ground`` true.

    ``records`` needs ``ground``, ``from`` and ``to``.  On a watermarked
    stream use :func:`window_count_streaming` instead, which keeps sky
    events in the plan so that they still move the watermark.
    """
    return (records.where(F.col("ground"))
            .groupBy(*keys, "from", "to").agg(F.count("*").alias("strikes")))


def window_count_streaming(records: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Like :func:`window_count` but filters after counting (``count_if``), so
    the optimizer cannot push the ground filter below the watermark."""
    return (records.groupBy(*keys, "from", "to")
            .agg(F.count_if(F.col("ground")).alias("strikes"))
            .where(F.col("strikes") > 0))


def sliding_window_count(records: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Ground strikes per window ``[s, s + size)`` for every ``s`` divisible by
    ``slide``.  Each strike is expanded to its ``size / slide`` windows with a
    generator, then counted; ``records`` needs ``t`` and ``ground``."""
    if size_ms % slide_ms:
        raise ValueError("size must be a multiple of slide")
    n = size_ms // slide_ms
    last = F.col("t") - F.pmod(F.col("t"), F.lit(slide_ms))
    starts = F.sequence(last - F.lit((n - 1) * slide_ms), last, F.lit(slide_ms))
    return (records.where(F.col("ground"))
            .select(F.explode(starts).alias("s"))
            .groupBy("s").agg(F.count("*").alias("strikes"))
            .select((F.col("s") - 1).alias("from"),
                    (F.col("s") + (size_ms - 1)).alias("to"), "strikes"))


def with_window(df: DataFrame, t_col: str, size_ms: int) -> DataFrame:
    """Add ``from`` and ``to`` of the tumbling window of ``t_col`` (ms)."""
    return (df.withColumn("from", window_from(F.col(t_col), size_ms))
            .withColumn("to", window_to(F.col(t_col), size_ms)))
