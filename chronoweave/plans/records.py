"""Record jobs: parsing raw lines, de-duplicating replays, bounded log reads, routing and maps.

Raw event lines are ``guid,event_name,ts_ms,page_id`` with no quoting.  A line
parses when, split like ``String.split(",")``, it has at least four fields and
fields 1 and 3 are base-10 signed 64-bit integers with nothing around them.
Fields past the fourth are ignored; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.functions.text import join_rendered, split_fields, strict_long, upper_full
from chronoweave.operators.routing import outputs, with_route
from chronoweave.operators.time import millis_to_time
from chronoweave.sources.tables import distinct_log_records, event_log, load_table


def parse_event_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add typed fields, ``valid`` and ``reason`` (``too_few_fields``, ``bad_guid``, ``bad_ts`` or null)."""
    parts = split_fields(line)
    guid = strict_long(F.get(parts, 0))
    ts = strict_long(F.get(parts, 2))
    reason = (F.when(F.size(parts) < 4, F.lit("too_few_fields"))
              .when(guid.isNull(), F.lit("bad_guid"))
              .when(ts.isNull(), F.lit("bad_ts")))
    return (lines.withColumn("_parts", parts)
            .withColumn("reason", reason)
            .withColumn("guid", F.when(F.col("reason").isNull(), strict_long(F.get("_parts", 0))))
            .withColumn("event_name", F.when(F.col("reason").isNull(), F.get("_parts", 1)))
            .withColumn("ts_ms", F.when(F.col("reason").isNull(), strict_long(F.get("_parts", 2))))
            .withColumn("page_id", F.when(F.col("reason").isNull(), F.get("_parts", 3)))
            .withColumn("valid", F.col("reason").isNull())
            .drop("_parts"))


def typed_event_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter("valid").select("shard", "offset", "log_time", "guid", "event_name", "ts_ms", "page_id",
                                         millis_to_time("ts_ms").alias("event_time"))


def rejected_event_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(~F.col("valid")).select("shard", "offset", "log_time", "line", "reason")


def event_line_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid distinct raw lines as typed events with a UTC event time."""
    lines = distinct_log_records(load_table(spark, base_dir, "event_lines"))
    return typed_event_lines(parse_event_lines(lines))


# The line grammar in SQL: Java-style split, then strict integer checks.
PARSED_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM event_lines),
p AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
                     ELSE string_split(rtrim(line, ','), ',') END AS parts FROM l),
q AS (SELECT *,
        CASE WHEN len(parts) < 4 THEN 'too_few_fields'
             WHEN NOT regexp_full_match(parts[1], '[+-]?[0-9]+') OR TRY_CAST(parts[1] AS BIGINT) IS NULL THEN 'bad_guid'
             WHEN NOT regexp_full_match(parts[3], '[+-]?[0-9]+') OR TRY_CAST(parts[3] AS BIGINT) IS NULL THEN 'bad_ts'
        END AS reason FROM p)
"""

EVENT_LINE_INGEST_SQL = PARSED_LINES_SQL + """
SELECT shard, "offset", log_time AT TIME ZONE 'UTC' AS log_time, CAST(parts[1] AS BIGINT) AS guid, parts[2] AS event_name,
       CAST(parts[3] AS BIGINT) AS ts_ms, parts[4] AS page_id, make_timestamp(CAST(parts[3] AS BIGINT) * 1000) AS event_time
FROM q WHERE reason IS NULL
"""


def event_line_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw line that fails parsing, with the first reason it fails."""
    lines = distinct_log_records(load_table(spark, base_dir, "event_lines"))
    return rejected_event_lines(parse_event_lines(lines))


EVENT_LINE_REJECTS_SQL = PARSED_LINES_SQL + """
SELECT shard, "offset", log_time AT TIME ZONE 'UTC' AS log_time, line, reason FROM q WHERE reason IS NOT NULL
"""


def event_replay_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per (shard, offset) with all columns; nothing else is removed."""
    return event_log(spark, base_dir)


EVENT_REPLAY_DEDUP_SQL = """
SELECT DISTINCT shard, "offset", log_time AT TIME ZONE 'UTC' AS log_time, guid, event_name, ts_ms, page_id, duration_ms
FROM user_events
"""


def bounded_log_read(log: DataFrame, end_offset: int) -> DataFrame:
    """Records of every shard from the start up to (excluding) ``end_offset``; the filter reaches the scan."""
    return distinct_log_records(log.filter(F.col("offset") < F.lit(end_offset)))


def kafka_bounded_read(spark: SparkSession, base_dir: str, end_offset: int = 50_000) -> DataFrame:
    """The partitioned event log read up to an ending offset per shard, as a bounded job."""
    return bounded_log_read(load_table(spark, base_dir, "user_events"), end_offset)


KAFKA_BOUNDED_READ_SQL = """
SELECT DISTINCT shard, "offset", log_time AT TIME ZONE 'UTC' AS log_time, guid, event_name, ts_ms, page_id, duration_ms
FROM user_events WHERE "offset" < 50000
"""


def union_event_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed log events and parsed raw lines as one stream, every row kept (repeats included)."""
    typed = load_table(spark, base_dir, "user_events").select(
        F.lit("typed").alias("source"), "guid", "event_name", "ts_ms", "page_id")
    lines = parse_event_lines(load_table(spark, base_dir, "event_lines")).filter("valid").select(
        F.lit("line").alias("source"), "guid", "event_name", "ts_ms", "page_id")
    return typed.unionByName(lines)


UNION_EVENT_SOURCES_SQL = """
WITH p AS (SELECT *, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ',') = '' THEN CAST([] AS VARCHAR[])
                          ELSE string_split(rtrim(line, ','), ',') END AS parts FROM event_lines),
ok AS (SELECT * FROM p WHERE len(parts) >= 4
         AND regexp_full_match(parts[1], '[+-]?[0-9]+') AND TRY_CAST(parts[1] AS BIGINT) IS NOT NULL
         AND regexp_full_match(parts[3], '[+-]?[0-9]+') AND TRY_CAST(parts[3] AS BIGINT) IS NOT NULL)
SELECT 'typed' AS source, guid, event_name, ts_ms, page_id FROM user_events
UNION ALL
SELECT 'line', CAST(parts[1] AS BIGINT), parts[2], CAST(parts[3] AS BIGINT), parts[4] FROM ok
"""


def connect_counts_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two differently typed inputs mapped into one stream of tagged text records."""
    activity = load_table(spark, base_dir, "activity_counts").select(
        F.lit("activity").alias("source"), "seq",
        F.concat(join_rendered(["id", "event_name", "cnt"]), F.lit("_activity")).alias("text"))
    status = load_table(spark, base_dir, "status_updates").distinct().select(
        F.lit("status").alias("source"), "seq",
        F.concat(join_rendered(["id", "status"]), F.lit("_status")).alias("text"))
    return activity.unionByName(status)


CONNECT_COUNTS_STATUS_SQL = """
SELECT 'activity' AS source, seq,
       concat_ws(',', CAST(id AS VARCHAR), coalesce(event_name, 'null'), coalesce(CAST(cnt AS VARCHAR), 'null'))
         || '_activity' AS text
FROM activity_counts
UNION ALL
SELECT 'status', seq, concat_ws(',', CAST(id AS VARCHAR), coalesce(status, 'null')) || '_status'
FROM (SELECT DISTINCT * FROM status_updates)
"""


def sevens_rule() -> list[tuple[str, Column]]:
    """Counts divisible by seven (0 and negatives included) go to the side output 'seven'."""
    return [("seven", F.col("cnt").isNotNull() & (F.pmod(F.col("cnt"), F.lit(7)) == 0))]


def activity_route_sevens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each activity row with its route: 'seven' or 'main'."""
    routed = with_route(load_table(spark, base_dir, "activity_counts"), sevens_rule())
    return routed.select("seq", "route")


def activity_route_outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The routes delivered as separate outputs, each holding exactly its rows."""
    routed = with_route(load_table(spark, base_dir, "activity_counts"), sevens_rule())
    return outputs(routed, ["seven", "main"])


ACTIVITY_ROUTE_SEVENS_SQL = """
SELECT seq, CASE WHEN cnt IS NOT NULL AND cnt % 7 = 0 THEN 'seven' ELSE 'main' END AS route FROM activity_counts
"""


def activity_upper_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Activity counts keyed by user, each mapped to its id and upper-cased event name.

    Keying only scopes later state; this map needs no shuffle.
    """
    return load_table(spark, base_dir, "activity_counts").select(
        "seq", "id", upper_full("event_name").alias("event_name_upper"))


ACTIVITY_UPPER_BY_ID_SQL = "SELECT seq, id, upper(event_name) AS event_name_upper FROM activity_counts"


def fanout_rules() -> list[tuple[str, Column]]:
    """marker: e0x in any case; else no_page: page_id null; else main."""
    return [("marker", F.lower(F.col("event_name")) == F.lit("e0x")), ("no_page", F.col("page_id").isNull())]


def label_events(events: DataFrame) -> DataFrame:
    return with_route(events, fanout_rules(), out="label")
