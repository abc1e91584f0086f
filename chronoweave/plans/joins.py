"""Window joins of events and profile updates: pairs, co-groups and outer joins.

Events (distinct records with an event time, ``ts_ms``) and profile updates
(``update_ms``) of the same user are matched when both times fall in the same
5 ms epoch-aligned tumbling window ``[5k, 5k + 5)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.operators.joins import window_cogroup, window_join
from chronoweave.sources.tables import load_table, timed_events

WINDOW_MS = 5


def _sides(spark: SparkSession, base_dir: str):
    events = timed_events(spark, base_dir, ["guid", "event_name"])
    updates = load_table(spark, base_dir, "profile_updates").select("seq", "user_id", "update_ms", "city")
    return events, updates


def user_profile_window_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event paired with each update of its user in the same 5 ms window."""
    events, updates = _sides(spark, base_dir)
    joined = window_join(events, updates, "guid", "user_id", "ts_ms", "update_ms", WINDOW_MS, "inner")
    return joined.select("shard", "offset", "seq", "guid", "window_start", "window_end", "ts_ms", "update_ms", "city")


_WIN_SQL = """
ev AS (SELECT DISTINCT * FROM user_events WHERE ts_ms IS NOT NULL),
e AS (SELECT *, ts_ms - (((ts_ms % 5) + 5) % 5) AS ws FROM ev),
u AS (SELECT *, update_ms - (((update_ms % 5) + 5) % 5) AS ws FROM profile_updates)"""

USER_PROFILE_WINDOW_JOIN_SQL = f"""
WITH {_WIN_SQL}
SELECT e.shard, e."offset", u.seq, e.guid, make_timestamp(e.ws * 1000) AS window_start,
       make_timestamp((e.ws + 5) * 1000) AS window_end, e.ts_ms, u.update_ms, u.city
FROM e JOIN u ON e.guid = u.user_id AND e.ws = u.ws
"""


def user_profile_window_outer_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer window join: matched pairs plus unmatched rows of either side with nulls."""
    events, updates = _sides(spark, base_dir)
    joined = window_join(events, updates, "guid", "user_id", "ts_ms", "update_ms", WINDOW_MS, "full")
    return joined.select(F.col("key").alias("guid"), "window_start", "window_end", "shard", "offset", "ts_ms",
                         "seq", "update_ms")


USER_PROFILE_WINDOW_OUTER_JOIN_SQL = f"""
WITH {_WIN_SQL}
SELECT coalesce(e.guid, u.user_id) AS guid, make_timestamp(coalesce(e.ws, u.ws) * 1000) AS window_start,
       make_timestamp((coalesce(e.ws, u.ws) + 5) * 1000) AS window_end, e.shard, e."offset", e.ts_ms,
       u.seq, u.update_ms
FROM e FULL OUTER JOIN u ON e.guid = u.user_id AND e.ws = u.ws
"""


def user_profile_window_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user and 5 ms window with rows on either side: both sides gathered, either may be empty."""
    events, updates = _sides(spark, base_dir)
    grouped = window_cogroup(
        events, updates, "guid", "user_id", "ts_ms", "update_ms", WINDOW_MS,
        left_aggs=[lambda l: F.count(l).alias("n_events"),
                   lambda l: F.array_sort(F.collect_list(F.when(l.isNotNull(), F.struct(l["event_name"]))))
                   .alias("_names")],
        right_aggs=[lambda r: F.count(r).alias("n_updates"),
                    lambda r: F.array_sort(F.collect_list(r["seq"])).alias("update_seqs")])
    # names sort ascending by code point with nulls first; wrapping in a struct keeps the nulls
    names = F.transform("_names", lambda s: s["event_name"])
    return grouped.select(F.col("key").alias("guid"), "window_start", "window_end", "n_events", "n_updates",
                          names.alias("event_names"), "update_seqs")


USER_PROFILE_WINDOW_COGROUP_SQL = f"""
WITH {_WIN_SQL},
ge AS (SELECT guid AS k, ws, count(*) AS n_events,
              list(event_name ORDER BY event_name ASC NULLS FIRST) AS event_names FROM e GROUP BY guid, ws),
gu AS (SELECT user_id AS k, ws, count(*) AS n_updates, list(seq ORDER BY seq) AS update_seqs FROM u GROUP BY user_id, ws)
SELECT coalesce(ge.k, gu.k) AS guid, make_timestamp(coalesce(ge.ws, gu.ws) * 1000) AS window_start,
       make_timestamp((coalesce(ge.ws, gu.ws) + 5) * 1000) AS window_end,
       coalesce(ge.n_events, 0) AS n_events, coalesce(gu.n_updates, 0) AS n_updates,
       coalesce(ge.event_names, CAST([] AS VARCHAR[])) AS event_names,
       coalesce(gu.update_seqs, CAST([] AS BIGINT[])) AS update_seqs
FROM ge FULL OUTER JOIN gu ON ge.k = gu.k AND ge.ws = gu.ws
"""
