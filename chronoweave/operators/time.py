"""Event time, the arrival clock and time windows.

Event times arrive as epoch milliseconds (or seconds) in ``long`` columns.
Windows are epoch-aligned and half-open, ``[start, end)``; ``F.window`` does
the assignment, so sliding windows become one ``Expand`` with no shuffle.

The arrival clock is the watermark a single-threaded stream processor would
hold when a row arrives: the greatest event time among rows that arrived
strictly earlier, over all keys.  It is an exclusive running maximum in
arrival order, computed with :func:`chronoweave.operators.scan.ordered_scan`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoweave.operators.scan import Prefix, ordered_scan


# A timestamp counts microseconds in 64 bits.
MAX_MILLIS = (2**63 - 1) // 1000


def millis_to_time(c) -> Column:
    """Epoch milliseconds to a UTC ``timestamp`` (not ``timestamp_ntz``, which watermarks reject); null if out of its range."""
    millis = F.col(c) if isinstance(c, str) else c
    return F.when(millis.between(-MAX_MILLIS, MAX_MILLIS), F.timestamp_millis(millis))


def seconds_to_time(c) -> Column:
    """Epoch seconds to a UTC ``timestamp``."""
    return F.timestamp_seconds(F.col(c) if isinstance(c, str) else c)


def time_millis(c) -> Column:
    return F.unix_millis(F.col(c) if isinstance(c, str) else c)


def with_window(df: DataFrame, time_col: str, size: str, slide: str | None = None,
                start: str = "window_start", end: str = "window_end") -> DataFrame:
    """Assign each row to its tumbling (or sliding) windows on a timestamp column.

    A sliding window of ``size`` every ``slide`` repeats the row once per window.
    """
    w = F.window(time_col, size, slide) if slide else F.window(time_col, size)
    return (df.withColumn("_window", w)
            .withColumn(start, F.col("_window.start"))
            .withColumn(end, F.col("_window.end"))
            .drop("_window"))


def with_arrival_clock(df: DataFrame, time_ms: str, order: list[str], out: str = "clock_ms",
                       keys: list[str] | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the greatest ``time_ms`` among rows strictly earlier in ``order``.

    Null times do not advance the clock.  With ``keys`` the clock is kept per key.
    """
    return ordered_scan(df, order, [Prefix(out, "max", time_ms, inclusive=False)], keys=keys,
                        num_partitions=num_partitions)


def lateness_status(clock_ms: Column, window_end_ms: Column, allowed_lateness_ms: int, delay_ms: int = 0) -> Column:
    """``on_time``, ``late`` or ``too_late`` for a row, classified by its window's end.

    ``clock_ms`` is the arrival clock; the watermark is the clock minus the
    out-of-order delay.  A row is on time while the watermark is below the end,
    late while it is below the end plus the allowed lateness, and too late after.
    """
    watermark = clock_ms - F.lit(delay_ms)
    return (F.when(clock_ms.isNull() | (watermark < window_end_ms), F.lit("on_time"))
            .when(watermark < window_end_ms + F.lit(allowed_lateness_ms), F.lit("late"))
            .otherwise(F.lit("too_late")))
