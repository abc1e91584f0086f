"""Who did what: the most visited pages of each hour, and one summary row per user kept up to date from the log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoweave.context import work_dir
from chronoweave.sources.tables import spread_log, stream_table, timed_events
from chronoweave.streaming.replays import first_deliveries
from chronoweave.streaming.runs import run_available
from chronoweave.streaming.tables import BatchTableSink, read_batch_table

HOUR_MS = 3_600_000


def hot_pages(spark: SparkSession, base_dir: str, most: int = 10) -> DataFrame:
    """The ``most`` visited pages of every hour of event time, ranked by events, then users, then page_id.

    Events are first counted per page and user, which spreads a very popular page over
    many tasks and makes the count of distinct users a plain count.  Those tasks follow the size of the log.
    """
    events = timed_events(spark, base_dir, ["guid", "page_id"]).filter("page_id is not null")
    start = F.col("ts_ms") - F.pmod("ts_ms", F.lit(HOUR_MS))
    by_user = spread_log(events.withColumn("start", start), "start", "page_id", "guid").groupBy("start", "page_id", "guid").count()
    pages = by_user.groupBy("start", "page_id").agg(F.sum("count").alias("events"), F.count("*").alias("users"))
    rank = F.row_number().over(Window.partitionBy("start").orderBy(F.desc("events"), F.desc("users"), "page_id"))
    return pages.withColumn("rank", rank).filter(F.col("rank") <= most).select(
        F.timestamp_millis("start").alias("window_start"), F.timestamp_millis(F.col("start") + HOUR_MS).alias("window_end"),
        "rank", "page_id", "events", "users")


HOT_PAGES_SQL = """
WITH c AS (SELECT ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS ws, page_id, count(*) AS events, count(DISTINCT guid) AS users
           FROM (SELECT DISTINCT * FROM user_events WHERE ts_ms IS NOT NULL AND page_id IS NOT NULL) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY events DESC, users DESC, page_id) AS rank FROM c)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end, rank, page_id, events, users
FROM r WHERE rank <= 10
"""


def activity_parts(events: DataFrame) -> DataFrame:
    """What a batch of events adds, per user and event name; parts of any batches merge into the same summary."""
    seen = F.when(F.col("ts_ms").isNotNull() & F.col("page_id").isNotNull(), F.struct("ts_ms", "shard", "offset", "page_id"))
    return events.groupBy("guid", "event_name").agg(
        F.count("*").alias("events"), F.min("ts_ms").alias("first_ts_ms"), F.max("ts_ms").alias("last_ts_ms"),
        F.sum("duration_ms").alias("total_duration_ms"), F.max(seen).alias("last_seen"))


def merge_activity(parts: DataFrame) -> DataFrame:
    """One row per user from the parts of all batches."""

    def merged() -> list:
        return [F.sum("events").alias("events"), F.min("first_ts_ms").alias("first_ts_ms"), F.max("last_ts_ms").alias("last_ts_ms"),
                F.sum("total_duration_ms").alias("total_duration_ms"), F.max("last_seen").alias("last_seen")]

    by_name = parts.groupBy("guid", "event_name").agg(*merged())
    top = F.min(F.when(F.col("event_name").isNotNull(), F.struct(-F.col("events"), F.col("event_name").alias("name"))))
    return by_name.groupBy("guid").agg(*merged(), top.alias("top")).select(
        "guid", "events", "first_ts_ms", "last_ts_ms", "total_duration_ms", F.col("top.name").alias("top_event"),
        F.col("last_seen.page_id").alias("last_page"))


def user_activity_summary(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per user: events, first and last time, time spent, most frequent event and last page.

    The log is read as a stream.  Each micro-batch writes its parts under its own batch id, so a
    batch that runs again replaces them; calling again with the same ``out_dir`` reads only new files.
    """
    out_dir = out_dir or work_dir(spark, "user-activity")
    events = first_deliveries(stream_table(spark, base_dir, "user_events"))
    parts = os.path.join(out_dir, "parts")
    run_available(events, os.path.join(out_dir, "_checkpoint"), foreach_batch=BatchTableSink(parts, activity_parts))
    return merge_activity(read_batch_table(spark, parts))


USER_ACTIVITY_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM user_events),
n AS (SELECT guid, event_name, row_number() OVER (PARTITION BY guid ORDER BY count(*) DESC, event_name) AS rk
      FROM e WHERE event_name IS NOT NULL GROUP BY guid, event_name),
p AS (SELECT guid, page_id, row_number() OVER (PARTITION BY guid ORDER BY ts_ms DESC, shard DESC, "offset" DESC) AS rk
      FROM e WHERE ts_ms IS NOT NULL AND page_id IS NOT NULL),
a AS (SELECT guid, count(*) AS events, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms,
             CAST(sum(duration_ms) AS BIGINT) AS total_duration_ms FROM e GROUP BY guid)
SELECT a.*, n.event_name AS top_event, p.page_id AS last_page
FROM a LEFT JOIN n ON n.guid = a.guid AND n.rk = 1 LEFT JOIN p ON p.guid = a.guid AND p.rk = 1
"""
