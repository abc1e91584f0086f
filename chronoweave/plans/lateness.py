"""Allowed lateness, late-row side output, marker triggers and eviction.

The jobs use 10 s tumbling event-time windows, zero out-of-order delay and
2 s of allowed lateness.  A row's status comes from the arrival clock (the
greatest event time among rows that arrived earlier, over all keys) compared
with *its window's* end, not with its own time:

* ``on_time``: clock null or below the end; the row joins the window, which
  fires once when the clock passes the end.
* ``late``: end <= clock < end + 2 s; the row joins and the window fires again.
* ``too_late``: anything later; the row goes to the side output only.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.operators.firings import evicting_marker_firings, lateness_firings, marker_firings
from chronoweave.operators.time import lateness_status as status_of
from chronoweave.operators.time import millis_to_time, time_millis, with_arrival_clock, with_window
from chronoweave.sources.tables import ARRIVAL_ORDER, timed_events
from chronoweave.streaming.rounds import RoundWindows

WINDOW = "10 seconds"
LATENESS_MS = 2000
MARKER = "e0x"
# The event columns the lateness and trigger jobs read.
LATENESS_COLUMNS = ["log_time", "guid", "event_name", "ts_ms", "duration_ms"]


def _clocked_windows(events: DataFrame) -> DataFrame:
    clocked = with_arrival_clock(events, "ts_ms", ARRIVAL_ORDER)
    return with_window(clocked.withColumn("event_time", millis_to_time("ts_ms")), "event_time", WINDOW)


def classified_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct events with time and kind, their 10 s window, clock and lateness status."""
    events = timed_events(spark, base_dir, LATENESS_COLUMNS).filter(F.col("event_name").isNotNull())
    windowed = _clocked_windows(events)
    return windowed.withColumn("status", status_of(F.col("clock_ms"), time_millis("window_end"), LATENESS_MS))


def lateness_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every event classified as on_time, late or too_late against its window."""
    return classified_events(spark, base_dir).select(
        "shard", "offset", "event_name", "ts_ms", "window_start", "clock_ms", "status")


_CLOCKED_10S_SQL = """
WITH ev AS (SELECT DISTINCT * FROM user_events WHERE ts_ms IS NOT NULL AND event_name IS NOT NULL),
c AS (SELECT *, max(ts_ms) OVER (ORDER BY log_time, shard, "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms FROM ev),
w AS (SELECT *, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws FROM c),
s AS (SELECT *, CASE WHEN clock_ms IS NULL OR clock_ms < ws + 10000 THEN 'on_time'
                     WHEN clock_ms < ws + 12000 THEN 'late' ELSE 'too_late' END AS status FROM w)
"""

LATENESS_STATUS_SQL = _CLOCKED_10S_SQL + """
SELECT shard, "offset", event_name, ts_ms, make_timestamp(ws * 1000) AS window_start, clock_ms, status FROM s
"""


def late_rows_side_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """The side output: rows arriving after their window's end plus the allowed lateness."""
    return (classified_events(spark, base_dir).filter(F.col("status") == "too_late")
            .select("shard", "offset", "event_name", "ts_ms", "window_start", "window_end", "clock_ms"))


LATE_ROWS_SIDE_OUTPUT_SQL = _CLOCKED_10S_SQL + """
SELECT shard, "offset", event_name, ts_ms, make_timestamp(ws * 1000) AS window_start,
       make_timestamp((ws + 10000) * 1000) AS window_end, clock_ms
FROM s WHERE status = 'too_late'
"""


def late_event_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per hour of event time and kind, how many events were on time, late and too late."""
    # the hour is cut from epoch milliseconds, so it is UTC whatever the session time zone
    classified = classified_events(spark, base_dir).withColumn(
        "hour_start", F.timestamp_millis(F.col("ts_ms") - F.pmod("ts_ms", F.lit(3_600_000))))
    return classified.groupBy("hour_start", "event_name").agg(
        F.count(F.when(F.col("status") == "on_time", 1)).alias("on_time"),
        F.count(F.when(F.col("status") == "late", 1)).alias("late"),
        F.count(F.when(F.col("status") == "too_late", 1)).alias("too_late"))


LATE_EVENT_AUDIT_SQL = _CLOCKED_10S_SQL + """
SELECT make_timestamp((ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000)) * 1000) AS hour_start, event_name,
       count(*) FILTER (WHERE status = 'on_time') AS on_time,
       count(*) FILTER (WHERE status = 'late') AS late,
       count(*) FILTER (WHERE status = 'too_late') AS too_late
FROM s GROUP BY 1, 2
"""


def late_window_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The whole lateness job: per kind, an on-time firing plus one re-firing per late row."""
    classified = classified_events(spark, base_dir).filter(F.col("status") != "too_late")
    fired = lateness_firings(classified, ["event_name"], ARRIVAL_ORDER, "duration_ms", LATENESS_MS,
                             fire_ids=["shard", "offset"])
    return fired.select("event_name", "window_start", "window_end", "kind", "late_shard", "late_offset",
                        "rows", F.col("total").cast("bigint").alias("total_duration_ms"))


LATE_WINDOW_FIRINGS_SQL = _CLOCKED_10S_SQL + """
, ok AS (SELECT * FROM s WHERE status <> 'too_late'),
ontime AS (SELECT event_name, ws, count(*) AS n, sum(CAST(duration_ms AS BIGINT)) AS tot
           FROM ok WHERE status = 'on_time' GROUP BY event_name, ws),
late AS (SELECT event_name, ws, shard, "offset",
                count(*) OVER w AS n, sum(CAST(duration_ms AS BIGINT)) OVER w AS tot
         FROM ok WHERE status = 'late'
         WINDOW w AS (PARTITION BY event_name, ws ORDER BY log_time, shard, "offset" ROWS UNBOUNDED PRECEDING))
SELECT event_name, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 10000) * 1000) AS window_end,
       'on_time' AS kind, CAST(NULL AS INTEGER) AS late_shard, CAST(NULL AS BIGINT) AS late_offset, n AS rows,
       tot AS total_duration_ms
FROM ontime
UNION ALL
SELECT l.event_name, make_timestamp(l.ws * 1000), make_timestamp((l.ws + 10000) * 1000), 'late', l.shard, l."offset",
       coalesce(o.n, 0) + l.n,
       CASE WHEN o.tot IS NULL AND l.tot IS NULL THEN NULL ELSE coalesce(o.tot, 0) + coalesce(l.tot, 0) END
FROM late l LEFT JOIN ontime o ON l.event_name = o.event_name AND l.ws = o.ws
"""


def _accepted_user_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct timed events per user window, kept while the clock is below end plus lateness."""
    windowed = _clocked_windows(timed_events(spark, base_dir, LATENESS_COLUMNS))
    accepted = F.col("clock_ms").isNull() | (F.col("clock_ms") < time_millis("window_end") + F.lit(LATENESS_MS))
    return windowed.filter(accepted)


def _is_marker():
    return F.lower(F.col("event_name")) == F.lit(MARKER)


def marker_trigger_firings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The trigger job: per user, 10 s windows fire at each marker, on time and per late row."""
    fired = marker_firings(_accepted_user_windows(spark, base_dir), ["guid"], ARRIVAL_ORDER, "duration_ms",
                           _is_marker(), LATENESS_MS, fire_ids=["shard", "offset"])
    return fired.select("guid", "window_start", "kind", "fire_shard", "fire_offset", "rows",
                        F.col("total").cast("bigint").alias("total_duration_ms"))


MARKER_TRIGGER_FIRINGS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM user_events WHERE ts_ms IS NOT NULL),
c AS (SELECT *, max(ts_ms) OVER (ORDER BY log_time, shard, "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock_ms FROM ev),
w AS (SELECT *, ts_ms - (((ts_ms % 10000) + 10000) % 10000) AS ws,
             coalesce(lower(event_name) = 'e0x', false) AS marker FROM c),
a AS (SELECT *, clock_ms IS NULL OR clock_ms < ws + 10000 AS on_time FROM w
      WHERE clock_ms IS NULL OR clock_ms < ws + 12000),
r AS (SELECT *,
             count(CASE WHEN NOT marker THEN 1 END) OVER x AS n,
             sum(CASE WHEN NOT marker THEN CAST(duration_ms AS BIGINT) END) OVER x AS tot
      FROM a WINDOW x AS (PARTITION BY guid, ws ORDER BY log_time, shard, "offset" ROWS UNBOUNDED PRECEDING))
SELECT guid, make_timestamp(ws * 1000) AS window_start, 'early' AS kind, shard AS fire_shard,
       "offset" AS fire_offset, n AS rows, tot AS total_duration_ms FROM r WHERE marker
UNION ALL
SELECT guid, make_timestamp(ws * 1000), 'late', shard, "offset", n, tot FROM r WHERE NOT marker AND NOT on_time
UNION ALL
SELECT guid, make_timestamp(ws * 1000), 'on_time', NULL, NULL, count(*), sum(CAST(duration_ms AS BIGINT))
FROM a WHERE NOT marker AND on_time GROUP BY guid, ws
"""


def marker_trigger_evict_5s(spark: SparkSession, base_dir: str, keep_ms: int = 5000) -> DataFrame:
    """The trigger job with a 5 s evictor that permanently removes markers and old rows before each firing."""
    fired = evicting_marker_firings(_accepted_user_windows(spark, base_dir), ["guid"], ARRIVAL_ORDER, "ts_ms",
                                    "duration_ms", _is_marker(), keep_ms, fire_ids=["shard", "offset"])
    return fired.select("guid", "window_start", "kind", "fire_shard", "fire_offset", "rows",
                        F.col("total").alias("total_duration_ms"))


def late_firings_by_round(log: DataFrame, out_dir: str) -> RoundWindows:
    """The lateness job on a stream of the event log that is read in rounds (column ``read_time``).

    Processes all rounds available now and stops; call again with the same ``out_dir`` to go on.  Events without a kind are ignored.
    """
    windows = RoundWindows(out_dir, "read_time", ["event_name"], ARRIVAL_ORDER, ["shard", "offset"], "ts_ms", "duration_ms", 10_000, LATENESS_MS)
    windows.run(log.withColumn("ts_ms", F.when(F.col("event_name").isNotNull(), F.col("ts_ms"))), os.path.join(out_dir, "checkpoint"))
    return windows


def marker_firings_by_round(log: DataFrame, out_dir: str) -> RoundWindows:
    """The trigger job on the same kind of stream: per user, 10 s windows fire at each marker, on time and per late record."""
    windows = RoundWindows(out_dir, "read_time", ["guid"], ARRIVAL_ORDER, ["shard", "offset"], "ts_ms", "duration_ms", 10_000, LATENESS_MS, _is_marker())
    windows.run(log, os.path.join(out_dir, "checkpoint"))
    return windows
