"""Declared schemas of the raw inputs and loaders for them.

Nothing is inferred: each table is read with its declared schema, so a
batch job and a file-stream job over the same folder see the same types.
Times that arrive as epoch milliseconds stay ``long``; arrival times are
``timestamp``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.context import input_bytes

USER_EVENTS = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("guid", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("page_id", T.StringType()),
    T.StructField("duration_ms", T.IntegerType()),
])

EVENT_LINES = T.StructType([
    T.StructField("shard", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

WORD_LINES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("line", T.StringType()),
])

PROFILE_UPDATES = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("gender", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("update_ms", T.LongType()),
])

ACTIVITY_COUNTS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_time", T.TimestampType()),
    T.StructField("id", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("cnt", T.IntegerType()),
])

SENSOR_READINGS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("ts_s", T.LongType()),
    T.StructField("temperature", T.DoubleType()),
])

STATUS_CURRENT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("updated_time", T.TimestampType()),
])

STATUS_UPDATES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("service", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("change_time", T.TimestampType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "user_events": USER_EVENTS,
    "event_lines": EVENT_LINES,
    "word_lines": WORD_LINES,
    "profile_updates": PROFILE_UPDATES,
    "activity_counts": ACTIVITY_COUNTS,
    "sensor_readings": SENSOR_READINGS,
    "status_current": STATUS_CURRENT,
    "status_updates": STATUS_UPDATES,
}

# The unique identity of a record in the partitioned event logs.
LOG_KEY = ["shard", "offset"]
# Arrival order of the partitioned event logs; total once copies are removed.
ARRIVAL_ORDER = ["log_time", "shard", "offset"]


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the Parquet files of one table (``<name>*.parquet`` in ``base_dir``) as a stream.

    The declared schema is used; files added later with the same prefix are picked up
    by later micro-batches.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("basePath", base_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(os.path.join(base_dir, f"{name}*.parquet"))


#: Bytes of the files read whose records one task compares; they take some 20 times as much in memory.
COMPARED_BYTES = 8 << 20


def spread_log(df: DataFrame, *keys: str, copies: int = 1) -> DataFrame:
    """Bring rows with equal ``keys`` together, in as many tasks as the size of the files read asks for.

    What a task holds thus stays as much however long the log is.  ``copies`` is how many rows each record has become.  Rows
    that come from no files are left as they are.
    """
    known = input_bytes(df)
    if not known:
        return df
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-known * copies // COMPARED_BYTES)), *keys)


def distinct_log_records(df: DataFrame) -> DataFrame:
    """Drop records a restarted log reader delivered twice: one row per (shard, offset).

    A re-delivered record is an exact copy of the original, so removing exact
    duplicate rows keeps one row per (shard, offset).
    """
    return spread_log(df, *LOG_KEY).distinct()


def event_log(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The typed event log with re-delivered records removed, optionally only some columns.

    ``(shard, offset)`` identifies a record, so projecting columns (always keeping
    the identity) before removing copies gives the same rows and shuffles less.
    """
    log = load_table(spark, base_dir, "user_events")
    if columns:
        log = log.select(*dict.fromkeys(LOG_KEY + list(columns)))
    return distinct_log_records(log)


def timed_events(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct events that carry an event time (the filter reaches the Parquet scan)."""
    log = load_table(spark, base_dir, "user_events").filter(F.col("ts_ms").isNotNull())
    if columns:
        log = log.select(*dict.fromkeys(LOG_KEY + list(columns) + ["ts_ms"]))
    return distinct_log_records(log)
