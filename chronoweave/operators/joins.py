"""Window joins and co-groups: pair or gather two inputs per key and time window.

Both sides get the same epoch-aligned tumbling window on their own event
time; the join key is ``(key, window_start)``, so each shuffle partition holds
whole windows and the join is an ordinary sort-merge (or broadcast) equi-join.
They work on tables; :func:`chronoweave.streaming.windows.window_join_stream`
joins two streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def window_start_ms(time_ms, size_ms: int):
    """Start of the epoch-aligned ``size_ms`` window holding ``time_ms`` (floor, also for negatives)."""
    c = F.col(time_ms) if isinstance(time_ms, str) else time_ms
    return c - F.pmod(c, F.lit(size_ms))


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ms: str, right_ms: str,
                size_ms: int, how: str = "inner") -> DataFrame:
    """Join rows of equal key whose times fall in the same tumbling window.

    Adds ``window_start`` and ``window_end`` timestamps; ``key`` takes whichever side exists.
    ``how`` is ``inner``, ``left``, ``right`` or ``full``.
    """
    lw = left.withColumn("_lw", window_start_ms(left_ms, size_ms)).withColumn("_lk", F.col(left_key))
    rw = right.withColumn("_rw", window_start_ms(right_ms, size_ms)).withColumn("_rk", F.col(right_key))
    joined = lw.join(rw, (F.col("_lk") == F.col("_rk")) & (F.col("_lw") == F.col("_rw")), how)
    start = F.coalesce(F.col("_lw"), F.col("_rw"))
    return (joined
            .withColumn("window_start", F.timestamp_millis(start))
            .withColumn("window_end", F.timestamp_millis(start + F.lit(size_ms)))
            .withColumn("key", F.coalesce(F.col("_lk"), F.col("_rk")))
            .drop("_lw", "_rw", "_lk", "_rk"))


def window_cogroup(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ms: str, right_ms: str,
                   size_ms: int, left_aggs: list, right_aggs: list) -> DataFrame:
    """One row per (key, window) with rows on either side; each side aggregated separately.

    A tagged union and one ``groupBy``: ``left_aggs``/``right_aggs`` are
    functions of a Column that is null on the other side's rows (so ``count``
    and ``collect_list`` see only their own side), returning aggregate Columns.
    """
    lcols = [c for c in left.columns]
    rcols = [c for c in right.columns]
    tagged_left = left.select(
        F.col(left_key).alias("key"), window_start_ms(left_ms, size_ms).alias("_w"),
        F.struct(*[F.col(c) for c in lcols]).alias("_l"),
        F.lit(None).cast(right.select(F.struct(*[F.col(c) for c in rcols])).schema[0].dataType).alias("_r"))
    tagged_right = right.select(
        F.col(right_key).alias("key"), window_start_ms(right_ms, size_ms).alias("_w"),
        F.lit(None).cast(tagged_left.schema["_l"].dataType).alias("_l"),
        F.struct(*[F.col(c) for c in rcols]).alias("_r"))
    grouped = tagged_left.unionByName(tagged_right).groupBy("key", "_w").agg(
        *[agg(F.col("_l")) for agg in left_aggs], *[agg(F.col("_r")) for agg in right_aggs])
    return (grouped
            .withColumn("window_start", F.timestamp_millis("_w"))
            .withColumn("window_end", F.timestamp_millis(F.col("_w") + F.lit(size_ms)))
            .drop("_w"))
