"""Streaming windowed statistics with a watermark: each window's row is written once it closes.

The watermark trails the greatest event time seen by ``delay`` (zero by
default), is advanced after every micro-batch, and rows behind it for a
window are dropped for that window.  With one row per micro-batch this is
exactly the batch rule (a row joins a window while the arrival clock is below
its end); with larger micro-batches the clock advances per batch instead of
per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.operators.time import millis_to_time
from chronoweave.sources.tables import stream_table
from chronoweave.streaming.runs import run_available


def user_window_stats_stream(events: DataFrame, size: str = "30 seconds", slide: str = "10 seconds",
                             delay: str = "0 seconds") -> DataFrame:
    """Per user and sliding window: events, mean duration and the two longest durations (append mode).

    Ties between equal durations go to the earlier arrival.
    """
    timed = (events.filter(F.col("ts_ms").isNotNull())
             .withColumn("event_time", millis_to_time("ts_ms"))
             .withWatermark("event_time", delay))
    arrival_rank = F.struct(F.col("duration_ms"), -F.unix_micros("log_time"), -F.col("shard").cast("long"),
                            -F.col("offset"))
    grouped = timed.groupBy("guid", F.window("event_time", size, slide).alias("w")).agg(
        F.count(F.lit(1)).alias("events"),
        (F.sum(F.col("duration_ms").cast("bigint")) / F.count("duration_ms")).alias("avg_duration_ms"),
        F.slice(F.sort_array(F.collect_list(F.when(F.col("duration_ms").isNotNull(), arrival_rank)), asc=False),
                1, 2).alias("_top"))
    return grouped.select("guid", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "events", "avg_duration_ms",
                          F.transform("_top", lambda s: s["duration_ms"]).alias("top2_duration_ms"))


def window_join_stream(left: DataFrame, right: DataFrame, left_key: str, right_key: str, left_ms: str, right_ms: str,
                       size_ms: int, how: str = "full", delay: str = "0 seconds") -> DataFrame:
    """Join rows of two streams that have equal keys and times in the same tumbling window.

    Gives the columns of :func:`chronoweave.operators.joins.window_join`.  Pairs come out at once; a row without a
    partner comes out once, with nulls, after the watermark has passed its window, and then leaves the state.  The
    watermark trails the slower stream by ``delay``, and Spark drops rows behind it.  Rows without a time are left out.
    """
    def timed(stream: DataFrame, key: str, time_ms: str, side: str) -> DataFrame:
        return (stream.withColumn(f"_{side}_time", millis_to_time(time_ms)).withWatermark(f"_{side}_time", delay)
                .withColumn(f"_{side}_window", F.window(f"_{side}_time", f"{size_ms} milliseconds"))
                .withColumn(f"_{side}_key", F.col(key)).drop(f"_{side}_time"))

    same = (F.col("_left_key") == F.col("_right_key")) & (F.col("_left_window") == F.col("_right_window"))
    joined = timed(left, left_key, left_ms, "left").join(timed(right, right_key, right_ms, "right"), same, how)
    window = F.coalesce("_left_window", "_right_window")
    return (joined.withColumn("window_start", window["start"]).withColumn("window_end", window["end"])
            .withColumn("key", F.coalesce("_left_key", "_right_key"))
            .drop("_left_window", "_right_window", "_left_key", "_right_key"))


def run_user_window_stats(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the event files available now into closed windows under ``out_dir``; rerun to continue."""
    events = stream_table(spark, source_dir, "user_events", max_files_per_trigger=max_files_per_trigger)
    run_available(user_window_stats_stream(events), checkpoint, fmt="parquet", path=out_dir)
    return spark.read.parquet(out_dir)
