"""Jobs built from user-written functions, custom sources and literal rows.

Each shows one extension point on real inputs: a vectorised value function,
a mapper with per-task set-up, a row-to-rows function with tagged outputs, an
incremental accumulator, a per-window function, a keyed stateful processor
with timers, a user-written partitioned source, and rows written in the job.
"""

from __future__ import annotations

import os
import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.context import work_dir
from chronoweave.operators.udfs import aggregate_with, apply_per_window, flat_map, map_values, map_with_lifecycle
from chronoweave.sources.custom import read_partitioned
from chronoweave.sources.tables import SCHEMAS, distinct_log_records, load_table, stream_table, table_path, timed_events
from chronoweave.streaming.replays import first_deliveries
from chronoweave.streaming.runs import run_available
from chronoweave.streaming.state import current_sessions, gap_sessions, session_schema

# Free-text spellings of gender seen in profile changelogs, and what they mean.
GENDER_SPELLINGS = {"male": "male", "m": "male", "man": "male",
                    "female": "female", "f": "female", "femail": "female", "woman": "female"}


def normalize_gender(values: pd.Series) -> pd.Series:
    """``male``, ``female`` or ``unknown`` for any non-null spelling; null stays null."""
    cleaned = values.str.strip().str.lower()
    mapped = cleaned.map(GENDER_SPELLINGS).fillna("unknown")
    return mapped.where(values.notna(), None)


def udf_scalar_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each profile version with its gender normalised by a vectorised user function."""
    norm = map_values(normalize_gender, T.StringType())
    return load_table(spark, base_dir, "profile_updates").select("seq", "user_id", "gender",
                                                                  norm("gender").alias("gender_norm"))


class CityKeyMapper:
    """Maps city names to a matching key; the Unicode tables are set up once per task."""

    def open(self) -> None:
        self.space = re.compile(r"\s+")
        self.cache: dict[str, str] = {}

    def key(self, city):
        if city is None or (isinstance(city, float) and pd.isna(city)):
            return None
        if city not in self.cache:
            folded = unicodedata.normalize("NFKC", city).casefold()
            self.cache[city] = self.space.sub(" ", folded).strip()
        return self.cache[city]

    def map(self, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"seq": batch["seq"], "user_id": batch["user_id"], "city": batch["city"],
                             "city_key": [self.key(c) for c in batch["city"]]})

    def close(self) -> None:
        self.cache = {}


def udf_lifecycle_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each profile version with a city matching key from a mapper set up once per task."""
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("user_id", T.LongType()),
                           T.StructField("city", T.StringType()), T.StructField("city_key", T.StringType())])
    return map_with_lifecycle(load_table(spark, base_dir, "profile_updates").select("seq", "user_id", "city"),
                              CityKeyMapper, schema)


def java_split(line: str | None, sep: str = ",") -> list[str]:
    """``String.split`` on a literal separator: trailing empty fields dropped, ``""`` gives ``[""]``."""
    if line is None:
        return []
    if line == "":
        return [""]
    stripped = line.rstrip(sep)
    return stripped.split(sep) if stripped else []


def tagged_tokens(row: dict):
    """One row per token, tagged ``blank`` (empty or only spaces) for the side output, else ``word``."""
    for pos, token in enumerate(java_split(row["line"]), start=1):
        yield {"seq": row["seq"], "pos": pos, "token": token, "tag": "blank" if not token.strip() else "word"}


def udtf_process_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines turned into zero or more tagged token rows by a user function."""
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                           T.StructField("token", T.StringType()), T.StructField("tag", T.StringType())])
    return flat_map(load_table(spark, base_dir, "word_lines"), tagged_tokens, schema)


class MeanAccumulator:
    """Mean of non-null values as a (count, sum) accumulator."""

    state_schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("total", T.LongType())])

    def create(self):
        return (0, 0)

    def add(self, state, value):
        if value is None or pd.isna(value):
            return state
        return (state[0] + 1, state[1] + int(value))

    def merge(self, a, b):
        return (a[0] + b[0], a[1] + b[1])

    def result(self, state):
        return state[1] / state[0] if state[0] else None


def udaf_incremental_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time spent per user in 30 s tumbling event-time windows, by a user accumulator."""
    events = timed_events(spark, base_dir, ["guid", "duration_ms"])
    windowed = events.withColumn("window_start_ms", F.col("ts_ms") - F.pmod("ts_ms", F.lit(30_000)))
    means = aggregate_with(windowed, ["guid", "window_start_ms"], "duration_ms", MeanAccumulator(),
                           "avg_duration_ms", T.DoubleType())
    return means.select("guid", F.timestamp_millis("window_start_ms").alias("window_start"), "avg_duration_ms")


UDAF_INCREMENTAL_WINDOW_SQL = """
SELECT guid, make_timestamp((ts_ms - (((ts_ms % 30000) + 30000) % 30000)) * 1000) AS window_start,
       avg(CAST(duration_ms AS BIGINT)) AS avg_duration_ms
FROM (SELECT DISTINCT * FROM user_events WHERE ts_ms IS NOT NULL)
GROUP BY guid, ts_ms - (((ts_ms % 30000) + 30000) % 30000)
"""


def first_and_last(key, rows):
    """A window function: the window's first and last event kinds, its event count and time span.

    ``rows`` holds the window's columns as lists, in (ts_ms, shard, offset) order.
    """
    names, times = rows["event_name"], rows["ts_ms"]
    return {"guid": [key[0]], "window_start_ms": [key[1]], "first_event": [names[0]], "last_event": [names[-1]],
            "events": [len(times)], "span_ms": [times[-1] - times[0]]}


def udf_window_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 30 s tumbling window, a user function over all the window's rows."""
    events = timed_events(spark, base_dir, ["guid", "event_name"]).select(
        "guid", "shard", "offset", "ts_ms", "event_name",
        (F.col("ts_ms") - F.pmod("ts_ms", F.lit(30_000))).alias("window_start_ms"))
    schema = T.StructType([T.StructField("guid", T.LongType()), T.StructField("window_start_ms", T.LongType()),
                           T.StructField("first_event", T.StringType()), T.StructField("last_event", T.StringType()),
                           T.StructField("events", T.LongType()), T.StructField("span_ms", T.LongType())])
    out = apply_per_window(events, ["guid", "window_start_ms"], first_and_last, schema,
                           order=["ts_ms", "shard", "offset"])
    return out.select("guid", F.timestamp_millis("window_start_ms").alias("window_start"), "first_event",
                      "last_event", "events", "span_ms")


UDF_WINDOW_FUNCTION_SQL = """
WITH e AS (SELECT *, ts_ms - (((ts_ms % 30000) + 30000) % 30000) AS ws
           FROM (SELECT DISTINCT * FROM user_events WHERE ts_ms IS NOT NULL))
SELECT guid, make_timestamp(ws * 1000) AS window_start,
       arg_min_null(event_name, (ts_ms, shard, "offset")) AS first_event,
       arg_max_null(event_name, (ts_ms, shard, "offset")) AS last_event,
       count(*) AS events, max(ts_ms) - min(ts_ms) AS span_ms
FROM e GROUP BY guid, ws
"""


def udf_keyed_stateful(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Arrival-time sessions per user from a keyed processor with its own state.

    The event log is read as a stream.  Sessions are complete after every micro-batch, those still open included, and
    late records correct them.  Calling again with the same ``out_dir`` resumes with the stored sessions.
    """
    out_dir = out_dir or work_dir(spark, "keyed-sessions")
    events = first_deliveries(stream_table(spark, base_dir, "user_events")).select("guid", "log_time")
    schema = session_schema("guid", T.LongType())
    sessions = gap_sessions(events, "guid", "log_time", 30_000)
    run_available(sessions, os.path.join(out_dir, "_checkpoint"), fmt="parquet", path=os.path.join(out_dir, "sessions"))
    return current_sessions(spark.read.schema(schema).parquet(os.path.join(out_dir, "sessions")), "guid")


def source_custom_partitioned(spark: SparkSession, base_dir: str) -> DataFrame:
    """The event log read through a user-written partitioned source, re-deliveries removed."""
    raw = read_partitioned(spark, table_path(base_dir, "user_events"), SCHEMAS["user_events"])
    return distinct_log_records(raw)


SOURCE_CUSTOM_PARTITIONED_SQL = """
SELECT DISTINCT shard, "offset", log_time AT TIME ZONE 'UTC' AS log_time, guid, event_name, ts_ms, page_id, duration_ms
FROM user_events
"""

# Severity of each service status, as rows written in the job itself.
STATUS_SEVERITY_ROWS = [("UP", 0, "healthy"), ("DEGRADED", 1, "impaired"), ("DOWN", 2, "failed")]
STATUS_SEVERITY_SCHEMA = T.StructType([T.StructField("status", T.StringType(), False),
                                       T.StructField("severity", T.IntegerType(), False),
                                       T.StructField("meaning", T.StringType(), False)])


def literal_rows_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status changes per service and severity, with severities from literal rows in the job.

    The literal table has three rows, so broadcasting it is bounded.
    """
    severity = spark.createDataFrame(STATUS_SEVERITY_ROWS, STATUS_SEVERITY_SCHEMA)
    changes = load_table(spark, base_dir, "status_updates").distinct().withColumn("status_upper", F.upper("status"))
    joined = changes.join(F.broadcast(severity), changes["status_upper"] == severity["status"], "left")
    return joined.groupBy("service", "severity", "meaning").agg(F.count(F.lit(1)).alias("changes"))


LITERAL_ROWS_SOURCE_SQL = """
WITH sev(status, severity, meaning) AS (VALUES ('UP', 0, 'healthy'), ('DEGRADED', 1, 'impaired'), ('DOWN', 2, 'failed'))
SELECT c.service, s.severity, s.meaning, count(*) AS changes
FROM (SELECT DISTINCT * FROM status_updates) c LEFT JOIN sev s ON upper(c.status) = s.status
GROUP BY c.service, s.severity, s.meaning
"""
