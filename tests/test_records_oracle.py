"""Parsing, de-duplication, bounded reads, routing and maps against their SQL statements, on the sf0.01 and odd tables."""

import pytest

from chronoweave.plans import records as R
from tests.conftest import assert_same_rows, duck

CASES = [
    (R.event_line_ingest, R.EVENT_LINE_INGEST_SQL),
    (R.event_line_rejects, R.EVENT_LINE_REJECTS_SQL),
    (R.event_replay_dedup, R.EVENT_REPLAY_DEDUP_SQL),
    (R.kafka_bounded_read, R.KAFKA_BOUNDED_READ_SQL),
    (R.union_event_sources, R.UNION_EVENT_SOURCES_SQL),
    (R.connect_counts_status, R.CONNECT_COUNTS_STATUS_SQL),
    (R.activity_route_sevens, R.ACTIVITY_ROUTE_SEVENS_SQL),
    (R.activity_upper_by_id, R.ACTIVITY_UPPER_BY_ID_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, fn, sql):
    assert_same_rows(fn(spark, table_dir), duck(table_dir), sql)


def test_ingest_and_rejects_partition_the_input(spark, sf001):
    from chronoweave.sources.tables import load_table

    good = {(r.shard, r.offset) for r in R.event_line_ingest(spark, sf001).select("shard", "offset").collect()}
    bad = {(r.shard, r.offset) for r in R.event_line_rejects(spark, sf001).select("shard", "offset").collect()}
    every = {(r.shard, r.offset) for r in load_table(spark, sf001, "event_lines").select("shard", "offset").collect()}
    assert not good & bad
    assert good | bad == every


def test_route_outputs_hold_exactly_their_rows(spark, sf001):
    outs = R.activity_route_outputs(spark, sf001)
    seven = outs["seven"].select("cnt").collect()
    assert seven and all(r.cnt is not None and r.cnt % 7 == 0 for r in seven)
    main = outs["main"].select("cnt").collect()
    assert all(r.cnt is None or r.cnt % 7 != 0 for r in main)


def test_parse_rules_on_odd_lines(spark):
    # made-up raw lines covering the grammar's edge cases
    lines = [
        (0, 1, "12,e01,1000,p1"), (0, 2, " 12,e01,1000,p1"), (0, 3, "12,e01,1000"), (0, 4, ""),
        (0, 5, "12,,1000,p1,extra"), (0, 6, "12;e01;1000;p1"), (0, 7, "12,e01,2026-05-04T00:00:00,p1"),
        (0, 8, "+12,e01,-5,p1,,"), (0, 9, "99999999999999999999,e01,1,p"), (0, 10, "12,e01,1000,,"),
    ]
    df = spark.createDataFrame(lines, "shard int, offset long, line string")
    got = {r.offset: (r.reason, r.guid, r.event_name, r.ts_ms, r.page_id)
           for r in R.parse_event_lines(df).collect()}
    assert got[1] == (None, 12, "e01", 1000, "p1")
    assert got[2][0] == "bad_guid"
    assert got[3][0] == "too_few_fields"
    assert got[4][0] == "too_few_fields"
    assert got[5] == (None, 12, "", 1000, "p1")
    assert got[6][0] == "too_few_fields"
    assert got[7][0] == "bad_ts"
    assert got[8] == (None, 12, "e01", -5, "p1")
    assert got[9][0] == "bad_guid"
    assert got[10][0] == "too_few_fields"
