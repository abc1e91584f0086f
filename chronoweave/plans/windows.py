"""Windowing jobs over the event log: time, session and count windows.

Every job starts from the distinct event records (a record re-delivered with
the same ``(shard, offset)`` counts once).  Jobs that drop late rows test a
row against each of its windows with the arrival clock: the greatest event
time among rows that arrived earlier (arrival order is ``log_time``, then
``shard``, then ``offset``), over all users.  A row joins a window only while
that clock is below the window's end (zero out-of-order delay, no lateness).

Each ``*_SQL`` constant states the same result for DuckDB over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoweave.operators.count_windows import tumbling_count_windows
from chronoweave.operators.scan import Prefix, ordered_scan
from chronoweave.operators.sessions import sessions
from chronoweave.operators.time import millis_to_time, time_millis, with_arrival_clock, with_window
from chronoweave.sources.tables import ARRIVAL_ORDER, event_log, spread_log, timed_events

SLIDE_SIZE = "30 seconds"
SLIDE_STEP = "10 seconds"
SESSION_GAP_MS = 30_000

# Shared SQL fragments: distinct records, then the arrival clock over timed rows.
_DISTINCT_SQL = "SELECT DISTINCT * FROM user_events"
_CLOCKED_SQL = f"""
WITH ev AS ({_DISTINCT_SQL} WHERE ts_ms IS NOT NULL),
clocked AS (
  SELECT *, max(ts_ms) OVER (ORDER BY log_time, shard, "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms
  FROM ev),
win AS (
  SELECT c.*, (c.ts_ms - (((c.ts_ms % 10000) + 10000) % 10000)) - k * 10000 AS ws
  FROM clocked c, (SELECT unnest([0, 1, 2]) AS k) ks),
joined AS (SELECT * FROM win WHERE clock_ms IS NULL OR clock_ms < ws + 30000)
"""


def _ts_sql(ms: str) -> str:
    return f"make_timestamp(({ms}) * 1000)"


# The event columns the windowing jobs read; page ids are never needed.
WINDOW_COLUMNS = ["log_time", "guid", "event_name", "ts_ms", "duration_ms"]


def windowed_on_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct timed events, once per 30 s sliding window they join under zero lateness."""
    events = timed_events(spark, base_dir, WINDOW_COLUMNS)
    clocked = with_arrival_clock(events, "ts_ms", ARRIVAL_ORDER)
    windowed = with_window(clocked.withColumn("event_time", millis_to_time("ts_ms")), "event_time",
                           SLIDE_SIZE, SLIDE_STEP)
    joins = F.col("clock_ms").isNull() | (F.col("clock_ms") < time_millis("window_end"))
    return windowed.filter(joins)


def user_window_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per user in 30 s windows sliding every 10 s; late rows dropped per window."""
    return (windowed_on_time(spark, base_dir)
            .groupBy("guid", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("events")))


USER_WINDOW_COUNT_SQL = _CLOCKED_SQL + f"""
SELECT guid, {_ts_sql('ws')} AS window_start, {_ts_sql('ws + 30000')} AS window_end, count(*) AS events
FROM joined GROUP BY guid, ws
"""


def user_window_avg_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean time spent per user in the same windows, over non-null durations (sum widened to long)."""
    return (windowed_on_time(spark, base_dir)
            .groupBy("guid", "window_start", "window_end")
            .agg(F.count("duration_ms").alias("n"),
                 (F.sum(F.col("duration_ms").cast("bigint")) / F.count("duration_ms")).alias("avg_duration_ms")))


USER_WINDOW_AVG_DURATION_SQL = _CLOCKED_SQL + f"""
SELECT guid, {_ts_sql('ws')} AS window_start, {_ts_sql('ws + 30000')} AS window_end,
       count(duration_ms) AS n, avg(CAST(duration_ms AS BIGINT)) AS avg_duration_ms
FROM joined GROUP BY guid, ws
"""


def _ranked_durations(windowed: DataFrame) -> DataFrame:
    """Joined rows with a duration, ranked longest first (earlier arrival wins ties), top two kept.

    ``row_number() <= 2`` is planned with a partial group limit before the shuffle,
    so a busy user's window sends at most two rows per map task.
    """
    rows = windowed.filter(F.col("duration_ms").isNotNull())
    w = Window.partitionBy("guid", "window_start", "window_end").orderBy(F.col("duration_ms").desc(), *ARRIVAL_ORDER)
    return rows.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 2)


def user_window_top2(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two longest events per user and sliding window, one row per rank."""
    return _ranked_durations(windowed_on_time(spark, base_dir)).select(
        "guid", "window_start", "window_end", F.col("rank").cast("int"), "shard", "offset", "duration_ms")


USER_WINDOW_TOP2_SQL = _CLOCKED_SQL + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY guid, ws ORDER BY duration_ms DESC, log_time, shard, "offset") AS rnk
  FROM joined WHERE duration_ms IS NOT NULL)
SELECT guid, {_ts_sql('ws')} AS window_start, {_ts_sql('ws + 30000')} AS window_end, CAST(rnk AS INTEGER) AS rank,
       shard, "offset", duration_ms
FROM ranked WHERE rnk <= 2
"""


def user_window_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole windowing job: count, mean duration and two longest durations per user and window."""
    windowed = windowed_on_time(spark, base_dir)
    stats = (windowed
             .groupBy("guid", "window_start", "window_end")
             .agg(F.count(F.lit(1)).alias("events"),
                  (F.sum(F.col("duration_ms").cast("bigint")) / F.count("duration_ms")).alias("avg_duration_ms")))
    top = (_ranked_durations(windowed)
           .groupBy("guid", "window_start", "window_end")
           .agg(F.sort_array(F.collect_list(F.struct(F.col("rank"), F.col("duration_ms")))).alias("_top")))
    joined = stats.join(top, ["guid", "window_start", "window_end"], "left")
    top2 = F.coalesce(F.transform("_top", lambda s: s["duration_ms"]), F.array().cast("array<int>"))
    return joined.select("guid", "window_start", "window_end", "events", "avg_duration_ms",
                         top2.alias("top2_duration_ms"))


USER_WINDOW_STATS_SQL = _CLOCKED_SQL + f"""
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY guid, ws ORDER BY duration_ms DESC, log_time, shard, "offset") AS rnk
  FROM joined WHERE duration_ms IS NOT NULL),
top AS (SELECT guid, ws, list(duration_ms ORDER BY rnk) AS top2 FROM ranked WHERE rnk <= 2 GROUP BY guid, ws)
SELECT j.guid, {_ts_sql('j.ws')} AS window_start, {_ts_sql('j.ws + 30000')} AS window_end, count(*) AS events,
       avg(CAST(j.duration_ms AS BIGINT)) AS avg_duration_ms,
       coalesce(any_value(t.top2), CAST([] AS INTEGER[])) AS top2_duration_ms
FROM joined j LEFT JOIN top t ON j.guid = t.guid AND j.ws = t.ws
GROUP BY j.guid, j.ws
"""


def window_rows_tagged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event once per sliding window it joins, tagged with that window."""
    return windowed_on_time(spark, base_dir).select(
        "guid", "window_start", "window_end", "shard", "offset", "event_name", "ts_ms")


WINDOW_ROWS_TAGGED_SQL = _CLOCKED_SQL + f"""
SELECT guid, {_ts_sql('ws')} AS window_start, {_ts_sql('ws + 30000')} AS window_end, shard, "offset",
       event_name, ts_ms
FROM joined
"""


def _windowed(events: DataFrame, time_col: str, size: str, slide: str | None = None) -> DataFrame:
    return with_window(events, time_col, size, slide)


def _events_and_users(windowed: DataFrame, keys: list[str], copies: int = 1, total: str | None = None) -> DataFrame:
    """Events, distinct users and, with ``total``, the sum of that column per window and ``keys``.

    Counting per user first makes the count of distinct users a plain count.  That step holds a row for each user of each window, so
    its tasks follow the size of the log; ``copies`` is the number of windows that an event is in.
    """
    window = [*keys, "window_start", "window_end"]

    def sums(column: Column) -> list[Column]:
        return [F.sum(column).alias(f"total_{total}")] if total else []

    by_user = spread_log(windowed, *window, "guid", copies=copies).groupBy(*window, "guid").agg(
        F.count(F.lit(1)).alias("events"), *sums(F.col(total or "guid").cast("bigint")))
    return by_user.groupBy(*window).agg(F.sum("events").alias("events"), F.count("guid").alias("users"), *sums(F.col(f"total_{total}")))


def kind_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct users per event kind in 30 s tumbling event-time windows."""
    events = timed_events(spark, base_dir, ["guid", "event_name"]).withColumn("event_time", millis_to_time("ts_ms"))
    return _events_and_users(_windowed(events, "event_time", SLIDE_SIZE), ["event_name"])


KIND_TUMBLING_COUNTS_SQL = f"""
WITH ev AS ({_DISTINCT_SQL} WHERE ts_ms IS NOT NULL),
w AS (SELECT *, ts_ms - (((ts_ms % 30000) + 30000) % 30000) AS ws FROM ev)
SELECT event_name, {_ts_sql('ws')} AS window_start, {_ts_sql('ws + 30000')} AS window_end,
       count(*) AS events, count(DISTINCT guid) AS users
FROM w GROUP BY event_name, ws
"""


def global_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, distinct users and time spent over all keys in 30 s windows every 10 s."""
    events = timed_events(spark, base_dir, ["guid", "duration_ms"]).withColumn("event_time", millis_to_time("ts_ms"))
    return _events_and_users(_windowed(events, "event_time", SLIDE_SIZE, SLIDE_STEP), [], copies=3, total="duration_ms")


GLOBAL_SLIDING_COUNTS_SQL = f"""
WITH ev AS ({_DISTINCT_SQL} WHERE ts_ms IS NOT NULL),
w AS (SELECT e.*, (ts_ms - (((ts_ms % 10000) + 10000) % 10000)) - k * 10000 AS ws
      FROM ev e, (SELECT unnest([0, 1, 2]) AS k) ks)
SELECT {_ts_sql('ws')} AS window_start, {_ts_sql('ws + 30000')} AS window_end,
       count(*) AS events, count(DISTINCT guid) AS users, sum(CAST(duration_ms AS BIGINT)) AS total_duration_ms
FROM w GROUP BY ws
"""


def global_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events, distinct users and time spent over all keys in 30 s tumbling windows."""
    events = timed_events(spark, base_dir, ["guid", "duration_ms"]).withColumn("event_time", millis_to_time("ts_ms"))
    return _events_and_users(_windowed(events, "event_time", SLIDE_SIZE), [], total="duration_ms")


GLOBAL_TUMBLING_COUNTS_SQL = f"""
WITH ev AS ({_DISTINCT_SQL} WHERE ts_ms IS NOT NULL),
w AS (SELECT *, ts_ms - (((ts_ms % 30000) + 30000) % 30000) AS ws FROM ev)
SELECT {_ts_sql('ws')} AS window_start, {_ts_sql('ws + 30000')} AS window_end,
       count(*) AS events, count(DISTINCT guid) AS users, sum(CAST(duration_ms AS BIGINT)) AS total_duration_ms
FROM w GROUP BY ws
"""


def arrival_tumbling_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events per kind in 30 s tumbling windows of arrival (processing) time."""
    return (_windowed(event_log(spark, base_dir, ["log_time", "event_name"]), "log_time", SLIDE_SIZE)
            .groupBy("event_name", "window_start", "window_end")
            .agg(F.count(F.lit(1)).alias("events")))


_ARRIVAL_MS = "(epoch_us(log_time) // 1000)"

ARRIVAL_TUMBLING_COUNTS_SQL = f"""
WITH ev AS ({_DISTINCT_SQL}),
w AS (SELECT *, epoch_us(log_time) - (((epoch_us(log_time) % 30000000) + 30000000) % 30000000) AS ws_us FROM ev)
SELECT event_name, make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 30000000) AS window_end,
       count(*) AS events
FROM w GROUP BY event_name, ws_us
"""


def arrival_sliding_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct users over all keys in 30 s arrival-time windows every 10 s."""
    return _events_and_users(_windowed(event_log(spark, base_dir, ["log_time", "guid"]), "log_time", SLIDE_SIZE, SLIDE_STEP), [], copies=3)


ARRIVAL_SLIDING_COUNTS_SQL = f"""
WITH ev AS ({_DISTINCT_SQL}),
w AS (SELECT e.*, (epoch_us(log_time) - (((epoch_us(log_time) % 10000000) + 10000000) % 10000000)) - k * 10000000 AS ws_us
      FROM ev e, (SELECT unnest([0, 1, 2]) AS k) ks)
SELECT make_timestamp(ws_us) AS window_start, make_timestamp(ws_us + 30000000) AS window_end,
       count(*) AS events, count(DISTINCT guid) AS users
FROM w GROUP BY ws_us
"""


def user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user event-time sessions closed by a 30 s gap, with count and total time spent."""
    return sessions(timed_events(spark, base_dir, ["guid", "duration_ms"]), "ts_ms", SESSION_GAP_MS, keys=["guid"],
                    tiebreak=["shard", "offset"],
                    aggs=[F.sum(F.col("duration_ms").cast("bigint")).alias("total_duration_ms")]).select(
        "guid", "session_start", "session_end", "events", "total_duration_ms")


def _sessions_sql(keys: str, time_expr: str, gap: str, extra: str, where: str = "WHERE ts_ms IS NOT NULL") -> str:
    part = f"PARTITION BY {keys}" if keys else ""
    key_sel = f"{keys}, " if keys else ""
    return f"""
WITH ev AS ({_DISTINCT_SQL} {where}),
t AS (SELECT *, {time_expr} AS t FROM ev),
p AS (SELECT *, lag(t) OVER ({part} ORDER BY t, shard, "offset") AS prev_t FROM t),
s AS (SELECT *, sum(CASE WHEN prev_t IS NULL OR t - prev_t > {gap} THEN 1 ELSE 0 END)
                OVER ({part} ORDER BY t, shard, "offset" ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT {key_sel}min(t) AS s_start, max(t) + {gap} AS s_end, count(*) AS events{extra}
FROM s GROUP BY {key_sel}sid
"""


USER_SESSIONS_SQL = f"""
SELECT guid, {_ts_sql('s_start')} AS session_start, {_ts_sql('s_end')} AS session_end, events, total_duration_ms
FROM ({_sessions_sql('guid', 'ts_ms', '30000', ', sum(CAST(duration_ms AS BIGINT)) AS total_duration_ms')})
"""


def arrival_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user arrival-time sessions that close after 30 s without arrivals."""
    events = event_log(spark, base_dir, ["guid", "log_time"]).withColumn("arrival_us", F.unix_micros("log_time"))
    labelled = sessions(events, "arrival_us", SESSION_GAP_MS * 1000, keys=["guid"], tiebreak=["shard", "offset"],
                        unit="us")
    return labelled.select("guid", "session_start", "session_end", "events")


ARRIVAL_SESSIONS_SQL = f"""
SELECT guid, make_timestamp(s_start) AS session_start, make_timestamp(s_end) AS session_end, events
FROM ({_sessions_sql('guid', 'epoch_us(log_time)', '30000000', '', where='')})
"""


def global_event_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions over all events together, closed by 30 s with no event at all."""
    return sessions(timed_events(spark, base_dir, ["guid"]), "ts_ms", SESSION_GAP_MS, keys=[],
                    tiebreak=["shard", "offset"], aggs=[F.countDistinct("guid").alias("users")]).select(
        "session_start", "session_end", "events", "users")


GLOBAL_EVENT_SESSIONS_SQL = f"""
SELECT {_ts_sql('s_start')} AS session_start, {_ts_sql('s_end')} AS session_end, events, users
FROM ({_sessions_sql('', 'ts_ms', '30000', ', count(DISTINCT guid) AS users')})
"""


def global_count_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ten distinct events in arrival order form one window over all keys; a short tail never fires."""
    return tumbling_count_windows(
        event_log(spark, base_dir, ["log_time", "guid", "duration_ms"]), ARRIVAL_ORDER, 10,
        aggs=[F.countDistinct("guid").alias("users"),
              F.sum(F.col("duration_ms").cast("bigint")).alias("total_duration_ms"),
              F.min("log_time").alias("first_log_time"), F.max("log_time").alias("last_log_time")]).select(
        "window_id", "events", "users", "total_duration_ms", "first_log_time", "last_log_time")


GLOBAL_COUNT_WINDOWS_SQL = f"""
WITH ev AS ({_DISTINCT_SQL}),
n AS (SELECT *, row_number() OVER (ORDER BY log_time, shard, "offset") AS rn FROM ev),
w AS (SELECT (rn - 1) // 10 + 1 AS window_id, * FROM n)
SELECT window_id, count(*) AS events, count(DISTINCT guid) AS users, sum(CAST(duration_ms AS BIGINT)) AS total_duration_ms,
       min(log_time) AT TIME ZONE 'UTC' AS first_log_time, max(log_time) AT TIME ZONE 'UTC' AS last_log_time
FROM w GROUP BY window_id HAVING count(*) = 10
"""


def running_duration_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every event in arrival order, the user's running event count and time spent so far."""
    return ordered_scan(
        event_log(spark, base_dir, ["log_time", "guid", "duration_ms"]), ARRIVAL_ORDER,
        [Prefix("running_events", "count"), Prefix("running_duration_ms", "sum", "duration_ms")],
        keys=["guid"]).select("shard", "offset", "guid", "running_events", "running_duration_ms")


RUNNING_DURATION_SUM_SQL = f"""
WITH ev AS ({_DISTINCT_SQL})
SELECT shard, "offset", guid,
       count(*) OVER w AS running_events,
       coalesce(sum(CAST(duration_ms AS BIGINT)) OVER w, 0) AS running_duration_ms
FROM ev
WINDOW w AS (PARTITION BY guid ORDER BY log_time, shard, "offset" ROWS UNBOUNDED PRECEDING)
"""


def watermark_annotate(spark: SparkSession, base_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Each event with its processing time and the watermark in force when it arrived.

    The watermark is the greatest earlier event time minus the out-of-order bound
    minus 1 ms; rows without an event time get one but do not advance it.
    """
    events = event_log(spark, base_dir, ["log_time", "ts_ms"])
    clocked = with_arrival_clock(events, "ts_ms", ARRIVAL_ORDER)
    wm = F.col("clock_ms") - F.lit(delay_ms + 1)
    return clocked.select("shard", "offset", "ts_ms", "log_time", wm.alias("watermark_ms"),
                          (F.col("ts_ms") <= wm).alias("behind"))


WATERMARK_ANNOTATE_SQL = f"""
WITH ev AS ({_DISTINCT_SQL}),
c AS (SELECT *, max(ts_ms) OVER (ORDER BY log_time, shard, "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 5001 AS watermark_ms FROM ev)
SELECT shard, "offset", ts_ms, log_time AT TIME ZONE 'UTC' AS log_time, watermark_ms, ts_ms <= watermark_ms AS behind FROM c
"""
