"""Window firings over a log that is delivered in rounds of many small files.

Nothing arrives between two rounds, so the clock is shared by all keys and advances once per round: in a round
it stands at the greatest event time of all earlier ones.  Each micro-batch holds one or more whole rounds.  It
updates a table of open windows, and windows that the clock has passed fire from that table, whether their key has
sent anything more or not.

Everything a micro-batch writes lies under ``batch=<id>``: firings, excluded records, the clock, and the windows that can
still change.  It reads only what the batch before it wrote, so a batch that is run again after a stop replaces its own
output and changes nothing else.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.streaming.replays import first_deliveries
from chronoweave.streaming.runs import run_available

# Per window: records it has accepted, the sum of their values and how many have one; then the same of those on time.
_SUMS = ["rows", "total", "values", "on_time_rows", "on_time_total", "on_time_values"]


@dataclass(frozen=True)
class RoundWindows:
    """Tumbling windows of ``size_ms`` on ``time_ms`` per ``keys``, as a ``foreachBatch`` writer.

    A record is on time while the clock is below its window's end, late while it is below the end plus ``lateness_ms``, and
    excluded after.  A window fires ``on_time`` once the clock has passed its end, if it has on-time records, and ``late`` for each
    late one.  Records for which ``marker`` holds are never counted, but make the window fire ``early``.  A firing covers what the window
    has accepted up to its record, by ``round``, then ``order``, and gives the number of records and the sum of ``value``.  No
    firing empties a window.  Records without an event time are ignored.
    """

    out_dir: str
    round: str
    keys: list[str]
    order: list[str]
    fire_ids: list[str]  # of the record that made a window fire; among ``order``
    time_ms: str
    value: str
    size_ms: int
    lateness_ms: int
    marker: Column | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        held = []

        def once(rows: DataFrame) -> DataFrame:
            """Rows that several steps use and only the first computes."""
            held.append(rows.persist())
            return held[-1]

        try:
            self._advance(once(batch.filter(F.col(self.time_ms).isNotNull())), batch_id, once)
        finally:
            for rows in reversed(held):
                rows.unpersist()

    def _advance(self, batch: DataFrame, batch_id: int, once: Callable[[DataFrame], DataFrame]) -> None:
        before, windows = self._state(batch.sparkSession, batch.schema, batch_id - 1)
        # The clock of each round: one row for each, so a task and a broadcast hold them all.
        rounds = once(batch.groupBy(F.col(self.round).alias("_round")).agg(F.max(self.time_ms).alias("newest")))
        earlier = F.max("newest").over(Window.orderBy("_round").rowsBetween(Window.unboundedPreceding, -1))
        clocks = rounds.select("_round", F.greatest(earlier, F.lit(before).cast("long")).alias("clock"))
        after = max((t for t in (before, rounds.agg(F.max("newest")).first()[0]) if t is not None), default=None)

        start = F.col(self.time_ms) - F.pmod(F.col(self.time_ms), F.lit(self.size_ms))
        timed = batch.join(F.broadcast(clocks), F.col(self.round) == F.col("_round")).withColumn("start", start)
        passed = F.coalesce(F.col("clock") - F.col("start") - self.size_ms, F.lit(-1))  # since the window's end
        timed = timed.withColumn("late", passed >= 0).withColumn("excluded", passed >= self.lateness_ms)
        self._write(timed.filter("excluded").select(batch.columns), "excluded", batch_id)

        records = self._records(timed.filter("not excluded"))
        if self.marker is None:  # then on-time records come before all firings of their window and need no order
            on_time = records.filter("kind is null").groupBy(*self.keys, "start").agg(*[F.sum(c).alias(c) for c in _SUMS])
            records = records.filter("kind is not null").unionByName(on_time, allowMissingColumns=True)
            records = once(records)  # late records and a row per window
        parts = records.unionByName(windows, allowMissingColumns=True)
        sums = once(parts.groupBy(*self.keys, "start").agg(*[F.sum(c).alias(c) for c in _SUMS]))
        self._write(self._by_record(parts).unionByName(self._on_time(sums, before, after), allowMissingColumns=True), "firings", batch_id)
        self._write(sums.filter(self._end() + self.lateness_ms > after) if after is not None else sums, "windows", batch_id)
        self._write(batch.sparkSession.createDataFrame([(after,)], "clock long"), "clock", batch_id)

    def _records(self, accepted: DataFrame) -> DataFrame:
        """Records in the columns of a window's sums, with their place in order and the kind of firing they cause."""
        marker = F.coalesce(self.marker, F.lit(False)) if self.marker is not None else F.lit(False)
        value = F.when(~marker, F.col(self.value).cast("long"))
        each = [(~marker).cast("long"), F.coalesce(value, F.lit(0)), value.isNotNull().cast("long")]
        sums = each + [F.when(F.col("late"), 0).otherwise(c) for c in each]
        return accepted.select(*self.keys, "start", self.round, *self.order, F.when(marker, "early").when(F.col("late"), "late").alias("kind"),
                               *[c.alias(name) for c, name in zip(sums, _SUMS)])

    def _end(self) -> Column:
        return F.col("start") + self.size_ms

    def _by_record(self, parts: DataFrame) -> DataFrame:
        """Early and late firings.  What a window held before, and sums without a place in order, come first."""
        so_far = Window.partitionBy(*self.keys, "start").orderBy(*[F.asc_nulls_first(c) for c in [self.round, *self.order]]) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = parts.select(*self.keys, "start", "kind", *self.fire_ids, *[F.sum(c).over(so_far).alias(c) for c in _SUMS[:3]])
        return running.filter("kind is not null").select(
            *self.keys, "start", "kind", *self.fire_ids, "rows", F.when(F.col("values") > 0, F.col("total")).alias("total"))

    def _on_time(self, sums: DataFrame, before: int | None, after: int | None) -> DataFrame:
        """On-time firings of the windows whose end the clock has passed on its way from ``before`` to ``after``; None is the beginning."""
        due = F.lit(after is not None) & F.coalesce(self._end() <= F.lit(after).cast("long"), F.lit(False))
        if before is not None:
            due = due & (self._end() > before)
        return sums.filter(due & (F.col("on_time_rows") > 0)).select(
            *self.keys, "start", F.lit("on_time").alias("kind"), F.col("on_time_rows").alias("rows"),
            F.when(F.col("on_time_values") > 0, F.col("on_time_total")).alias("total"))

    def _path(self, name: str, batch_id: int) -> str:
        return os.path.join(self.out_dir, name, f"batch={batch_id}")

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(self._path(name, batch_id))

    def _state(self, spark: SparkSession, records: T.StructType, batch_id: int) -> tuple[int | None, DataFrame]:
        """The clock and the open windows as a micro-batch left them; before the first there are none."""
        schema = T.StructType([records[k] for k in self.keys] + [T.StructField(c, T.LongType()) for c in ["start", *_SUMS]])
        if batch_id < 0:
            return None, spark.createDataFrame([], schema)
        clock = spark.read.schema("clock long").parquet(self._path("clock", batch_id)).first()[0]
        return clock, spark.read.schema(schema).parquet(self._path("windows", batch_id))

    def run(self, log: DataFrame, checkpoint: str) -> None:
        """Read all rounds available now from the stream ``log``, then stop; call again to go on with later ones.

        Each (shard, offset) counts in the first round that brings it.
        """
        run_available(first_deliveries(log, prefer=self.round), checkpoint, foreach_batch=self)

    def firings(self, spark: SparkSession) -> DataFrame:
        """All firings so far, and the on-time ones of open windows as if the log ended here.

        Columns: keys, start (ms), kind, ``fire_ids`` (null for ``on_time``), rows, and total, null if no record has a value.
        """
        fired = spark.read.option("basePath", os.path.join(self.out_dir, "firings")).parquet(os.path.join(self.out_dir, "firings"))
        last = fired.sparkSession.read.parquet(os.path.join(self.out_dir, "clock")).orderBy(F.desc("batch")).first()
        windows = spark.read.parquet(self._path("windows", last["batch"]))
        return fired.drop("batch").unionByName(self._on_time(windows, last["clock"], 1 << 62), allowMissingColumns=True)

    def excluded(self, spark: SparkSession) -> DataFrame:
        """The records that came too late for their window."""
        return spark.read.parquet(os.path.join(self.out_dir, "excluded")).drop("batch")
