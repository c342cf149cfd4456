"""Epoch-millisecond window arithmetic.

Windows are epoch-aligned and half-open, ``[start, start + size)``.  A count
row names its window by ``from = start - 1`` and ``to = end - 1``: the
window's last millisecond is the pane's timestamp, so a row covers
``(from, to]``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
TICK_MS = 60_000


def millis(ts: Column) -> Column:
    """Epoch milliseconds of a TIMESTAMP column (truncating, like the store)."""
    return F.unix_millis(ts)


def window_start(t_ms: Column, size_ms: int = HOUR_MS) -> Column:
    return t_ms - F.pmod(t_ms, F.lit(size_ms))


def window_from(t_ms: Column, size_ms: int = HOUR_MS) -> Column:
    return window_start(t_ms, size_ms) - 1


def window_to(t_ms: Column, size_ms: int = HOUR_MS) -> Column:
    return window_start(t_ms, size_ms) + (size_ms - 1)


def tick_ms(arrival: Column, tick: int = TICK_MS) -> Column:
    """Arrival floored to a tick; a tick stands for one micro-batch."""
    a = millis(arrival)
    return a - F.pmod(a, F.lit(tick))


#: Days since 1970 of the first and last date that all readers know (years 1 to 9999).
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def has_date(t_ms: Column) -> Column:
    """Whether an epoch-millisecond time lies in the years 1 to 9999."""
    return t_ms.between(FIRST_DAY * DAY_MS, (LAST_DAY + 1) * DAY_MS - 1)


def utc_day(t_ms: Column) -> Column:
    """UTC calendar day of an epoch-millisecond time; null if no date holds it."""
    return F.when(has_date(t_ms), F.date_from_unix_date(F.floor(t_ms / DAY_MS).cast("int")))
