"""Enrichment jobs: facts joined to the user profile changelog.

``profile_updates`` is a changelog: the version with the greatest ``seq`` per
user is current, nothing is ever deleted, and null attributes are values too.
Facts are either enriched from the current versions (a snapshot) or from the
version that had arrived before the fact (as-of, never revised).
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.context import work_dir
from chronoweave.operators.enrich import enrich_as_of, enrich_latest, latest_versions
from chronoweave.operators.routing import repeat_rows
from chronoweave.operators.scan import Prefix, ordered_scan
from chronoweave.operators.sessions import sessions
from chronoweave.operators.time import millis_to_time, with_window
from chronoweave.functions.random import uniform_int, uniform_int_sql
from chronoweave.plans.records import PARSED_LINES_SQL, parse_event_lines
from chronoweave.sinks.files import LabelFanout, read_fanout
from chronoweave.sinks.keyed_table import KeyedTable
from chronoweave.sources.tables import event_log, load_table, stream_table, timed_events
from chronoweave.streaming.replays import first_deliveries
from chronoweave.streaming.runs import run_available

SCORE_SEED = 42


def profile_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile per user: the version with the greatest seq, fields as given."""
    return latest_versions(load_table(spark, base_dir, "profile_updates"), "user_id", "seq").select(
        "user_id", "seq", "gender", "city", "age", "update_ms")


_LATEST_SQL = """latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq DESC) AS rn FROM profile_updates)
  WHERE rn = 1)"""

PROFILE_LATEST_SQL = f"""
WITH {_LATEST_SQL}
SELECT user_id, seq, gender, city, age, update_ms FROM latest
"""


def event_enrich_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct event with its user's current profile, or nulls and matched = false."""
    latest = latest_versions(load_table(spark, base_dir, "profile_updates"), "user_id", "seq",
                             ["gender", "city", "age"])
    events = event_log(spark, base_dir, ["guid", "event_name", "ts_ms"])
    return enrich_latest(events, latest, "guid", "user_id", ["gender", "city", "age"]).select(
        "shard", "offset", "guid", "event_name", "ts_ms", "gender", "city", "age", "matched")


EVENT_ENRICH_SNAPSHOT_SQL = f"""
WITH {_LATEST_SQL}, ev AS (SELECT DISTINCT * FROM user_events)
SELECT e.shard, e."offset", e.guid, e.event_name, e.ts_ms, l.gender, l.city, l.age, l.user_id IS NOT NULL AS matched
FROM ev e LEFT JOIN latest l ON e.guid = l.user_id
"""


def event_enrich_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct event with the profile version that had arrived by its arrival time."""
    events = event_log(spark, base_dir, ["guid", "log_time"])
    versions = load_table(spark, base_dir, "profile_updates")
    enriched = enrich_as_of(events, versions, "guid", "log_time", ["shard", "offset"], "user_id", "log_time", "seq",
                            ["gender", "city", "age"], out_seq="profile_seq")
    return enriched.select("shard", "offset", "guid", "log_time", "profile_seq", "gender", "city", "age")


_ASOF_SQL = """asof_pick AS (
  SELECT e.*, (SELECT max(p.seq) FROM profile_updates p
               WHERE p.user_id = e.guid AND p.log_time <= e.log_time) AS profile_seq
  FROM (SELECT DISTINCT * FROM user_events) e)"""

EVENT_ENRICH_ASOF_SQL = f"""
WITH {_ASOF_SQL}
SELECT a.shard, a."offset", a.guid, a.log_time AT TIME ZONE 'UTC' AS log_time, a.profile_seq, p.gender, p.city, p.age
FROM asof_pick a LEFT JOIN profile_updates p ON p.seq = a.profile_seq
"""


def event_enrich_split_unmatched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity facts with current profiles; route = main when matched, else unmatched with null attributes."""
    latest = latest_versions(load_table(spark, base_dir, "profile_updates"), "user_id", "seq", ["gender", "city"])
    facts = load_table(spark, base_dir, "activity_counts").select("seq", "id", "event_name", "cnt")
    enriched = enrich_latest(facts, latest, "id", "user_id", ["gender", "city"])
    return enriched.select("seq", "id", "event_name", "cnt", "gender", "city",
                           F.when(F.col("matched"), F.lit("main")).otherwise(F.lit("unmatched")).alias("route"))


def split_unmatched_outputs(enriched: DataFrame) -> dict[str, DataFrame]:
    """The two outputs of the split job: ``main`` and ``unmatched``."""
    return {label: enriched.filter(F.col("route") == label) for label in ("main", "unmatched")}


EVENT_ENRICH_SPLIT_UNMATCHED_SQL = f"""
WITH {_LATEST_SQL}
SELECT a.seq, a.id, a.event_name, a.cnt, l.gender, l.city,
       CASE WHEN l.user_id IS NULL THEN 'unmatched' ELSE 'main' END AS route
FROM activity_counts a LEFT JOIN latest l ON a.id = l.user_id
"""


def scored(facts: DataFrame) -> DataFrame:
    """Activity rows repeated cnt times, each copy with a repeatable pseudo-random score in 1..999."""
    copies = repeat_rows(facts.select("seq", "id", "event_name", "cnt"), "cnt", "copy")
    return copies.select("seq", "copy", "id", "event_name", "cnt",
                         uniform_int(SCORE_SEED, 1, 999, "seq", "copy").alias("score"))


def activity_expand_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeat each activity row cnt times with a repeatable pseudo-random score in 1..999."""
    return scored(load_table(spark, base_dir, "activity_counts"))


ACTIVITY_EXPAND_SCORES_SQL = f"""
SELECT seq, CAST(c AS INTEGER) AS copy, id, event_name, cnt, {uniform_int_sql(SCORE_SEED, 1, 999, 'seq', 'c')} AS score
FROM activity_counts, range(1, cnt + 1) t(c)
WHERE cnt > 0
"""


def scored_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity copies with scores, enriched with current profiles (the first half of the job)."""
    latest = latest_versions(load_table(spark, base_dir, "profile_updates"), "user_id", "seq", ["gender", "city"])
    return enrich_latest(activity_expand_scores(spark, base_dir), latest, "id", "user_id", ["gender", "city"])


BEST_COLUMNS = "gender string, seq long, copy int, id long, event_name string, city string, cnt int, score int, before_seq long, before_copy int"


class BestByGender:
    """``foreachBatch`` writer of the enrichment job: matched copies update the best row per gender, others go to a folder.

    ``profiles`` loads the current profiles, again for every micro-batch.  Ties go to the smallest (seq, copy).  A batch that runs again
    replaces its own unmatched copies and finds itself in the table's ledger.
    """

    def __init__(self, spark: SparkSession, out_dir: str, profiles: Callable[[], DataFrame]):
        self.unmatched_dir, self.profiles = os.path.join(out_dir, "unmatched"), profiles
        table, schema, order = os.path.join(out_dir, "best"), T.StructType.fromDDL(BEST_COLUMNS), ["score", "before_seq", "before_copy"]
        started = KeyedTable.exists(spark, table)
        self.table = KeyedTable(spark, table, schema, ["gender"], order, 1) if started else \
            KeyedTable.create(spark.createDataFrame([], schema), table, ["gender"], order, 1)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        copies = enrich_latest(scored(batch), self.profiles(), "id", "user_id", ["gender", "city"]).persist()
        try:
            copies.filter(~F.col("matched")).select("seq", "copy", "id", "event_name", "cnt", "score") \
                .write.mode("overwrite").parquet(os.path.join(self.unmatched_dir, f"batch={batch_id}"))
            ordered = copies.filter("matched").withColumns({"before_seq": -F.col("seq"), "before_copy": -F.col("copy")})
            self.table.apply(ordered, [batch_id])
        finally:
            copies.unpersist()


def best_by_gender(facts: DataFrame, profiles: Callable[[], DataFrame], out_dir: str) -> BestByGender:
    """Run the enrichment job over all that a stream of activity rows has now; call again with the same ``out_dir`` to go on."""
    job = BestByGender(facts.sparkSession, out_dir, profiles)
    run_available(facts, os.path.join(out_dir, "checkpoint"), foreach_batch=job)
    return job


def count_enrich_max_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best-scored matched copy per gender, from a table that the stream of activity rows keeps up to date."""
    def profiles() -> DataFrame:
        return latest_versions(load_table(spark, base_dir, "profile_updates"), "user_id", "seq", ["gender", "city"])

    job = best_by_gender(stream_table(spark, base_dir, "activity_counts"), profiles, work_dir(spark, "best-by-gender"))
    return job.table.read().drop("before_seq", "before_copy")


COUNT_ENRICH_MAX_BY_GENDER_SQL = f"""
WITH {_LATEST_SQL},
copies AS (SELECT seq, CAST(c AS INTEGER) AS copy, id, event_name, cnt,
                  {uniform_int_sql(SCORE_SEED, 1, 999, 'seq', 'c')} AS score
           FROM activity_counts, range(1, cnt + 1) t(c) WHERE cnt > 0),
m AS (SELECT c.*, l.gender, l.city FROM copies c JOIN latest l ON c.id = l.user_id),
r AS (SELECT *, row_number() OVER (PARTITION BY gender ORDER BY score DESC, seq, copy) AS rk FROM m)
SELECT gender, seq, copy, id, event_name, city, cnt, score FROM r WHERE rk = 1
"""


def running_best_by_gender(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every matched copy in (seq, copy) order, the best-scored copy of its gender so far.

    The running form of :func:`count_enrich_max_by_gender`: an ordered scan
    keyed by gender, so a dominant gender is spread over many tasks.
    """
    matched = scored_copies(spark, base_dir).filter(F.col("matched")).select(
        "gender", "seq", "copy", "id", "event_name", "city", "cnt", "score")
    scanned = ordered_scan(matched, ["seq", "copy"],
                           [Prefix("best_score", "argmax", "score", carry=("seq", "copy", "id"))], keys=["gender"])
    return scanned.select("gender", "seq", "copy", F.col("best_score_seq").alias("best_seq"),
                          F.col("best_score_copy").alias("best_copy"), F.col("best_score_id").alias("best_id"),
                          "best_score")


RUNNING_BEST_BY_GENDER_SQL = f"""
WITH {_LATEST_SQL},
copies AS (SELECT seq, CAST(c AS INTEGER) AS copy, id, cnt,
                  {uniform_int_sql(SCORE_SEED, 1, 999, 'seq', 'c')} AS score
           FROM activity_counts, range(1, cnt + 1) t(c) WHERE cnt > 0),
m AS (SELECT c.*, l.gender FROM copies c JOIN latest l ON c.id = l.user_id),
b AS (SELECT gender, seq, copy,
             arg_max(struct_pack(s := seq, c := copy, i := id, v := score), (score, -seq, -copy))
               OVER (PARTITION BY gender ORDER BY seq, copy ROWS UNBOUNDED PRECEDING) AS best
      FROM m)
SELECT gender, seq, copy, best.s AS best_seq, best.c AS best_copy, best.i AS best_id, best.v AS best_score FROM b
"""


def enriched_user_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user 30 s-gap sessions with the user's current gender and city."""
    latest = latest_versions(load_table(spark, base_dir, "profile_updates"), "user_id", "seq", ["gender", "city"])
    per_session = sessions(timed_events(spark, base_dir, ["guid", "duration_ms"]), "ts_ms", 30_000, keys=["guid"],
                           tiebreak=["shard", "offset"],
                           aggs=[F.sum(F.col("duration_ms").cast("bigint")).alias("total_duration_ms")])
    return enrich_latest(per_session, latest, "guid", "user_id", ["gender", "city"], matched=None).select(
        "guid", "session_start", "session_end", "events", "total_duration_ms", "gender", "city")


ENRICHED_USER_SESSIONS_SQL = f"""
WITH {_LATEST_SQL},
ev AS (SELECT DISTINCT * FROM user_events WHERE ts_ms IS NOT NULL),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY guid ORDER BY ts_ms, shard, "offset") AS prev FROM ev),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 30000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY guid ORDER BY ts_ms, shard, "offset" ROWS UNBOUNDED PRECEDING) AS sid FROM p),
g AS (SELECT guid, min(ts_ms) AS s0, max(ts_ms) + 30000 AS s1, count(*) AS events,
             sum(CAST(duration_ms AS BIGINT)) AS total_duration_ms FROM s GROUP BY guid, sid)
SELECT g.guid, make_timestamp(g.s0 * 1000) AS session_start, make_timestamp(g.s1 * 1000) AS session_end,
       g.events, g.total_duration_ms, l.gender, l.city
FROM g LEFT JOIN latest l ON g.guid = l.user_id
"""


def city_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and distinct users per city and hour of event time; each event's city is as of its arrival."""
    events = timed_events(spark, base_dir, ["guid", "log_time"])
    versions = load_table(spark, base_dir, "profile_updates")
    enriched = enrich_as_of(events, versions, "guid", "log_time", ["shard", "offset"], "user_id", "log_time", "seq",
                            ["city"], out_seq="profile_seq")
    windowed = with_window(enriched.withColumn("event_time", millis_to_time("ts_ms")), "event_time", "1 hour")
    return windowed.groupBy("city", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("guid").alias("users"))


CITY_WINDOW_COUNTS_SQL = f"""
WITH {_ASOF_SQL.replace('FROM (SELECT DISTINCT * FROM user_events) e', 'FROM (SELECT DISTINCT * FROM user_events WHERE ts_ms IS NOT NULL) e')},
c AS (SELECT a.*, p.city FROM asof_pick a LEFT JOIN profile_updates p ON p.seq = a.profile_seq),
w AS (SELECT *, ts_ms - (((ts_ms % 3600000) + 3600000) % 3600000) AS ws FROM c)
SELECT city, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*) AS events, count(DISTINCT guid) AS users
FROM w GROUP BY city, ws
"""


LINE_ROUTES = ["rejected", "unmatched", "main"]


def route_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Parsed lines with the profile that had arrived before each, and their route: rejected, unmatched or main."""
    parsed = parse_event_lines(lines)
    enriched = enrich_as_of(parsed.filter("valid"), versions, "guid", "log_time", ["shard", "offset"], "user_id", "log_time", "seq",
                            ["gender", "city"], out_seq="profile_seq")
    route = F.when(~F.col("valid"), "rejected").when(F.col("profile_seq").isNull(), "unmatched").otherwise("main")
    return enriched.unionByName(parsed.filter("not valid"), allowMissingColumns=True).withColumn("route", route)


def enriched_line_ingest(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw lines as they arrive, add the profile known at that moment, and write each route to a folder of its own.

    The changelog is loaded again for every micro-batch.  Rejected lines keep their text and a reason.  Calling again with the
    same ``out_dir`` goes on with new files; a batch that runs again replaces what it wrote.
    """
    out_dir = out_dir or work_dir(spark, "enriched-lines")
    fanout = LabelFanout(out_dir, LINE_ROUTES, label_col="route")

    def write(batch: DataFrame, batch_id: int) -> None:
        fanout(route_lines(batch, load_table(batch.sparkSession, base_dir, "profile_updates")), batch_id)

    run_available(first_deliveries(stream_table(spark, base_dir, "event_lines")), os.path.join(out_dir, "_checkpoint"), foreach_batch=write)
    return read_fanout(spark, out_dir, LINE_ROUTES).select(
        "shard", "offset", F.col("label").alias("route"), "guid", "event_name", "ts_ms", "page_id", "profile_seq", "gender", "city")


ENRICHED_LINE_INGEST_SQL = PARSED_LINES_SQL + """,
v AS (SELECT shard, "offset", log_time, CAST(parts[1] AS BIGINT) AS guid, parts[2] AS event_name, CAST(parts[3] AS BIGINT) AS ts_ms,
             parts[4] AS page_id FROM q WHERE reason IS NULL),
m AS (SELECT v.*, (SELECT max(p.seq) FROM profile_updates p WHERE p.user_id = v.guid AND p.log_time <= v.log_time) AS profile_seq FROM v)
SELECT m.shard, m."offset", CASE WHEN profile_seq IS NULL THEN 'unmatched' ELSE 'main' END AS route, guid, event_name, ts_ms, page_id,
       profile_seq, gender, city
FROM m LEFT JOIN profile_updates p ON p.seq = m.profile_seq
UNION ALL
SELECT shard, "offset", 'rejected', NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM q WHERE reason IS NOT NULL
"""
