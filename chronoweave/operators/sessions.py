"""Gap-based sessions, keyed or over all rows, without sending a key to one task.

A row starts a new session when the gap to the previous row of its key (in
time order) exceeds ``gap``; rows exactly ``gap`` apart share a session, which
ends at its last time plus the gap.

Spark's ``session_window`` shuffles every row of a key to one task before
merging, so a hot key (or an unkeyed stream) lands on a single executor.
Here the rows are cut into slices by key and time, and each slice finds its own
sessions in one pass.  Only the first and the last session of a slice can go on in another;
these, two rows per slice at most, are joined into whole ones, whatever number of slices they span.
The final ``groupBy`` is partially aggregated before its shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.context import delete_at_exit, work_dir
from chronoweave.operators.scan import differs_from_previous, slice_count

_MARKS = T.StructType([T.StructField("_start", T.LongType()), T.StructField("_first", T.BooleanType()), T.StructField("_scan_last", T.BooleanType())])


def _mark_sessions(keys: list[str], time: str, gap: int):
    """Add to the sorted rows of a slice: when their session starts in it, if that is the slice's first, and if they are its last row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, latest, start, in_first, held = None, 0, 0, True, None
        for batch in batches:
            if not batch.num_rows:
                continue
            times, columns = batch.column(time).to_numpy(), [batch.column(k) for k in keys]
            opens = np.diff(times, prepend=latest) > gap
            for column in columns:
                opens[1:] |= differs_from_previous(column)
            opens[0] |= key is None or key != [c[0].as_py() for c in columns]
            at = np.maximum.accumulate(np.where(opens, np.arange(len(times)), -1))
            starts = np.where(at >= 0, times[at], start)
            first = np.cumsum(opens) == (held is None) if in_first else np.zeros(len(times), bool)
            key, latest, start, in_first = [c[-1].as_py() for c in columns], times[-1], starts[-1], bool(first[-1])
            if held is not None:
                yield pa.record_batch([*held, pa.array(np.zeros(len(held[0]), bool))], names)
            names = [*batch.schema.names, *_MARKS.names]
            held = [*batch.columns, pa.array(starts), pa.array(first)]
        if held is not None:
            yield pa.record_batch([*held, pa.array(np.arange(len(held[0])) == len(held[0]) - 1)], names)

    return run


def with_session_start(df: DataFrame, time_ms: str, gap_ms: int, keys: list[str] | None = None,
                       tiebreak: list[str] | None = None, out: str = "session_start_ms",
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the time of the first row of the row's session (rows with null time are dropped).

    Runs one job at once, which writes the marked rows to the shared checkpoint folder.
    """
    keys, spark = list(keys or []), df.sparkSession
    order = [*keys, time_ms, *(tiebreak or [])]
    timed = df.filter(F.col(time_ms).isNotNull()).withColumn(time_ms, F.col(time_ms).cast("long"))
    sliced = timed.repartitionByRange(num_partitions or slice_count(df), *order).sortWithinPartitions(*order).withColumn("_slice", F.spark_partition_id())
    schema = T.StructType([*sliced.schema, *_MARKS])
    path = work_dir(spark, "sessions")
    sliced.mapInArrow(_mark_sessions(keys, time_ms, gap_ms), schema).write.parquet(path)
    delete_at_exit(spark, path)
    rows = spark.read.schema(schema).parquet(path)

    edges = rows.filter("_first or _scan_last").groupBy("_slice", *keys, "_start").agg(F.max(time_ms).alias("_latest"))
    along = Window.orderBy("_slice", *keys, "_start")
    goes_on = F.coalesce(F.col("_start") - F.lag("_latest").over(along) <= gap_ms, F.lit(False))
    for k in keys:
        goes_on = goes_on & F.lag(k).over(along).eqNullSafe(F.col(k))
    edges = edges.withColumn("_goes_on", goes_on).select(
        "*", F.last(F.when(~F.col("_goes_on"), F.col("_start")), ignorenulls=True).over(along).alias("_whole"))
    moved = edges.filter("_goes_on").select(F.col("_slice").alias("_s"), F.col("_start").alias("_from"), "_whole", *[F.col(k).alias(f"_k_{k}") for k in keys])
    same = (F.col("_slice") == F.col("_s")) & (F.col("_start") == F.col("_from"))
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    return rows.join(F.broadcast(moved), same, "left").select(*df.columns, F.coalesce("_whole", "_start").alias(out))


def sessions(df: DataFrame, time_ms: str, gap_ms: int, keys: list[str] | None = None,
             tiebreak: list[str] | None = None, aggs: list | None = None, unit: str = "ms",
             num_partitions: int | None = None) -> DataFrame:
    """One row per session: keys, ``session_start``, ``session_end`` (timestamps), ``events`` and ``aggs``.

    ``unit`` is the unit of the time column and the gap: ``ms`` or ``us``.
    """
    to_time = F.timestamp_millis if unit == "ms" else F.timestamp_micros
    keys = list(keys or [])
    labelled = with_session_start(df, time_ms, gap_ms, keys, tiebreak, num_partitions=num_partitions)
    grouped = labelled.groupBy(*keys, "session_start_ms").agg(
        F.count(F.lit(1)).alias("events"), F.max(time_ms).alias("_last_ms"), *(aggs or []))
    return (grouped
            .withColumn("session_start", to_time(F.col("session_start_ms")))
            .withColumn("session_end", to_time(F.col("_last_ms") + F.lit(gap_ms)))
            .drop("session_start_ms", "_last_ms"))
