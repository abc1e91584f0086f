"""Window firings under allowed lateness, data-driven triggers and eviction.

All three take rows that already carry their window (``window_start`` /
``window_end`` timestamps), their arrival clock (``clock_ms``, see
:func:`chronoweave.operators.time.with_arrival_clock`) and arrival-order
columns.  Firings accumulate: no firing purges the window.

* :func:`lateness_firings`: one ``on_time`` firing per window over its on-time
  rows, then one ``late`` firing per late row over the on-time rows plus the late
  rows up to and including it.  Too-late rows are excluded (and can be sent
  to a side output by the caller).
* :func:`marker_firings`: windows fire early at each marker row, on time, and
  per late row; markers never count, as if evicted before every evaluation.
* :func:`evicting_marker_firings`: the same firings where each evaluation first
  removes, for good, markers and rows ``keep_ms`` or more older than the
  window's newest row.  Removal is sequential, so each (key, window) is
  replayed in arrival order; windows are bounded in time, so one group is one
  window of one key.
"""

from __future__ import annotations

import heapq
from itertools import repeat

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.operators.scan import Prefix, ordered_scan
from chronoweave.operators.udfs import fold_sorted_groups


def _end_ms() -> Column:
    return F.unix_millis(F.col("window_end"))


def lateness_firings(rows: DataFrame, keys: list[str], order: list[str], value: str, lateness_ms: int,
                     fire_ids: list[str]) -> DataFrame:
    """Firings of windows with allowed lateness: ``kind``, the late row's ids, ``rows`` and ``total``.

    ``fire_ids`` are renamed ``late_<id>`` and are null on ``on_time`` firings.
    """
    end = _end_ms()
    clock = F.col("clock_ms")
    on_time = clock.isNull() | (clock < end)
    late = ~on_time & (clock < end + F.lit(lateness_ms))
    group = keys + ["window_start", "window_end"]
    base = rows.withColumn("_on_time", on_time).withColumn("_late", late)

    on_time_fire = (base.filter("_on_time").groupBy(*group)
                    .agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total")))
    late_rows = base.filter("_late")
    # Late rows of one window arrive within the lateness span after its end, so
    # the per-window running aggregate over them is small.
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    late_running = late_rows.select(
        *group, *[F.col(i).alias(f"late_{i}") for i in fire_ids],
        F.count(F.lit(1)).over(w).alias("_late_n"), F.sum(value).over(w).alias("_late_sum"))
    on_time_totals = on_time_fire.select(*group, F.col("rows").alias("_on_n"), F.col("total").alias("_on_sum"))
    late_fire = (late_running.join(on_time_totals, group, "left")
                 .select(*group, *[f"late_{i}" for i in fire_ids],
                         (F.coalesce(F.col("_on_n"), F.lit(0)) + F.col("_late_n")).alias("rows"),
                         _null_sum(F.col("_on_sum"), F.col("_late_sum")).alias("total"))
                 .withColumn("kind", F.lit("late")))
    on_fire = on_time_fire.withColumn("kind", F.lit("on_time"))
    for i in fire_ids:
        on_fire = on_fire.withColumn(f"late_{i}", F.lit(None).cast(rows.schema[i].dataType))
    return on_fire.unionByName(late_fire)


def _null_sum(a: Column, b: Column) -> Column:
    """a + b where null means 'no values': null only when both are null."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def marker_firings(rows: DataFrame, keys: list[str], order: list[str], value: str, marker: Column,
                   lateness_ms: int, fire_ids: list[str], num_partitions: int | None = None) -> DataFrame:
    """Early (per marker), on-time and late (per row) firings; markers are never counted.

    ``rows`` must already be restricted to accepted rows (clock below end plus lateness).
    ``fire_ids`` are renamed ``fire_<id>`` and are null on ``on_time`` firings.
    """
    end = _end_ms()
    clock = F.col("clock_ms")
    group = keys + ["window_start", "window_end"]
    base = (rows.withColumn("_marker", F.coalesce(marker, F.lit(False)))
            .withColumn("_on_time", clock.isNull() | (clock < end))
            .withColumn("_counted", F.when(~F.col("_marker"), F.lit(1)))
            .withColumn("_val", F.when(~F.col("_marker"), F.col(value))))
    scanned = ordered_scan(
        base, order,
        [Prefix("_n", "count", "_counted"), Prefix("_s", "sum", "_val"), Prefix("_nv", "count", "_val")],
        keys=group, num_partitions=num_partitions)
    total = F.when(F.col("_nv") > 0, F.col("_s"))
    early = scanned.filter(F.col("_marker")).select(
        *group, F.lit("early").alias("kind"), *[F.col(i).alias(f"fire_{i}") for i in fire_ids],
        F.col("_n").alias("rows"), total.alias("total"))
    late = scanned.filter(~F.col("_marker") & ~F.col("_on_time")).select(
        *group, F.lit("late").alias("kind"), *[F.col(i).alias(f"fire_{i}") for i in fire_ids],
        F.col("_n").alias("rows"), total.alias("total"))
    on_time = (base.filter(~F.col("_marker") & F.col("_on_time")).groupBy(*group)
               .agg(F.count(F.lit(1)).alias("rows"), F.sum(value).alias("total"))
               .withColumn("kind", F.lit("on_time")))
    for i in fire_ids:
        on_time = on_time.withColumn(f"fire_{i}", F.lit(None).cast(rows.schema[i].dataType))
    return early.unionByName(late).unionByName(on_time)


class _EvictingWindow:
    """One window replayed in arrival order: a heap of the rows not yet evicted, oldest first, with running totals."""

    def __init__(self, key: tuple, group: list[str], time_ms: str, value: str, keep_ms: int, fire_ids: list[str]):
        self.key = dict(zip(group, key))
        self.time_ms = time_ms
        self.value = value
        self.keep_ms = keep_ms
        self.fire_ids = fire_ids
        self.kept: list[tuple[int, bool, int]] = []
        self.newest = None
        self.numbers = self.total = 0
        self.on_time_due = self.on_time_done = False

    def _keep(self, time: int, value: int | None) -> None:
        heapq.heappush(self.kept, (time, value is not None, value or 0))
        self.newest = time if self.newest is None else max(self.newest, time)
        self.numbers += value is not None
        self.total += value or 0

    def _fire(self, out: dict, kind: str, newest: int | None, ids: list) -> None:
        while self.kept and self.kept[0][0] <= newest - self.keep_ms:
            _, is_number, value = heapq.heappop(self.kept)
            self.numbers -= is_number
            self.total -= value
        if not self.kept:
            self.newest = None
        for column, v in self.key.items():
            out[column].append(v)
        for column, v in zip(self.fire_ids, ids):
            out[f"fire_{column}"].append(v)
        out["kind"].append(kind)
        out["rows"].append(len(self.kept))
        out["total"].append(self.total if self.numbers else None)

    def finish(self, out: dict) -> None:
        if self.on_time_due and not self.on_time_done:
            self._fire(out, "on_time", self.newest, [None] * len(self.fire_ids))
            self.on_time_done = True

    def add(self, rows: dict, out: dict) -> None:
        end_ms = self.key["window_end"] // 1000
        ids = zip(*[rows[i] for i in self.fire_ids]) if self.fire_ids else repeat(())
        for time, value, marker, clock, at in zip(rows[self.time_ms], rows[self.value], rows["_marker"], rows["clock_ms"], ids):
            on_time = clock is None or clock < end_ms
            if not on_time:
                self.finish(out)
            if marker:  # its time counts in the firing that removes it
                self._fire(out, "early", time if self.newest is None else max(self.newest, time), at)
                continue
            self._keep(time, value)
            if on_time:
                self.on_time_due = True
            else:
                self._fire(out, "late", self.newest, at)


def evicting_marker_firings(rows: DataFrame, keys: list[str], order: list[str], time_ms: str, value: str,
                            marker: Column, keep_ms: int, fire_ids: list[str]) -> DataFrame:
    """Marker-triggered firings where each evaluation first evicts markers and old rows for good.

    Before a firing counts, with ``m`` the greatest ``time_ms`` among the window's
    current rows (markers included), every marker and every row with
    ``time_ms <= m - keep_ms`` is removed permanently.  The on-time firing happens
    after the last on-time row and before the first late row of the window.
    ``value`` is a whole number or null.

    Each (key, window) is replayed in arrival order over key-partitioned, sorted
    rows.  A row enters and leaves a heap once, so a window takes time in
    proportion to its rows, and only rows not yet evicted are in memory.
    """
    group = keys + ["window_start", "window_end"]
    cols = list(dict.fromkeys(group + order + fire_ids + [time_ms, value, "clock_ms"]))
    base = rows.withColumn("_marker", F.coalesce(marker, F.lit(False))).select(*cols, "_marker")
    schema = base.schema
    out_schema = T.StructType(
        [schema[c] for c in group] + [T.StructField("kind", T.StringType())]
        + [T.StructField(f"fire_{i}", schema[i].dataType) for i in fire_ids]
        + [T.StructField("rows", T.LongType()), T.StructField("total", T.LongType())])
    return fold_sorted_groups(base, group, order, lambda key: _EvictingWindow(key, group, time_ms, value, keep_ms, fire_ids), out_schema)
