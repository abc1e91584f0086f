"""Count windows: windows of the n-th rows in arrival order rather than of time.

Rows are numbered per key with an ordered scan (no single-task window), then
windows are ordinary ``groupBy`` aggregates on a window id derived from the
row number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoweave.operators.scan import Prefix, ordered_scan


def with_row_number(df: DataFrame, order: list[str], keys: list[str] | None = None, out: str = "rn",
                    num_partitions: int | None = None) -> DataFrame:
    """Number rows 1..n per key in ``order``."""
    return ordered_scan(df, order, [Prefix(out, "count")], keys=keys, num_partitions=num_partitions)


def tumbling_count_windows(df: DataFrame, order: list[str], size: int, aggs: list, keys: list[str] | None = None,
                           num_partitions: int | None = None) -> DataFrame:
    """Every ``size`` rows per key form window ``window_id`` = 1, 2, ...; a short tail never fires.

    ``aggs`` are aggregate Columns; ``events`` (the window's row count) is always added.
    """
    keys = list(keys or [])
    numbered = with_row_number(df, order, keys, num_partitions=num_partitions)
    windows = numbered.withColumn("window_id", F.floor((F.col("rn") - F.lit(1)) / F.lit(size)).cast("bigint") + 1)
    grouped = windows.groupBy(*keys, "window_id").agg(F.count(F.lit(1)).alias("events"), *aggs)
    return grouped.filter(F.col("events") == F.lit(size))


def sliding_count_windows(df: DataFrame, order: list[str], size: int, slide: int, aggs: list,
                          keys: list[str] | None = None, count_name: str = "rows",
                          num_partitions: int | None = None) -> DataFrame:
    """After every ``slide``-th row per key, a window of the last ``size`` rows (fewer at the start).

    Window k holds rows ``max(1, slide*k - size + 1) .. slide*k`` and fires only once
    row ``slide*k`` exists.  Each row joins at most ``ceil(size / slide)`` windows.
    """
    keys = list(keys or [])
    numbered = with_row_number(df, order, keys, num_partitions=num_partitions)
    first_k = F.ceil(F.col("rn") / F.lit(slide)).cast("bigint")
    last_k = F.floor((F.col("rn") + F.lit(size - 1)) / F.lit(slide)).cast("bigint")
    exploded = numbered.withColumn("window_id", F.explode(F.sequence(first_k, last_k)))
    grouped = exploded.groupBy(*keys, "window_id").agg(
        F.count(F.lit(1)).alias(count_name), F.max("rn").alias("_last_rn"), *aggs)
    return grouped.filter(F.col("_last_rn") == F.col("window_id") * F.lit(slide)).drop("_last_rn")
