"""Histories, summaries and the enriching ingest against their SQL statements, on the regular and the odd tables."""

import pytest

from chronoweave.plans import activity, enrichment, history
from tests.conftest import assert_same_rows, duck

CASES = [
    (activity.hot_pages, activity.HOT_PAGES_SQL),
    (activity.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL),
    (history.profile_history, history.PROFILE_HISTORY_SQL),
    (history.service_outages, history.SERVICE_OUTAGES_SQL),
    (history.sensor_anomalies, history.SENSOR_ANOMALIES_SQL),
    (enrichment.enriched_line_ingest, enrichment.ENRICHED_LINE_INGEST_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, fn, sql):
    assert_same_rows(fn(spark, table_dir), duck(table_dir), sql)


def test_baseline_reaches_back_over_chunks(spark, sf0001):
    readings = spark.read.parquet(f"{sf0001}/sensor_readings.parquet")
    rows = [sorted(map(tuple, history.anomalies(readings, chunk=chunk).collect())) for chunk in (11, 10_000)]
    assert rows[0] and [r[:4] for r in rows[0]] == [r[:4] for r in rows[1]]


def test_summary_grows_with_new_files(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/user_events.parquet")
    for shards in ("shard >= 4", "shard < 4"):  # one half of the shards comes in a later run
        log.filter(shards).coalesce(1).write.mode("append").parquet(str(tmp_path / "in/user_events.parquet"))
        got = activity.user_activity_summary(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    again = activity.user_activity_summary(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert_same_rows(got, duck(sf0001), activity.USER_ACTIVITY_SUMMARY_SQL)
    assert_same_rows(again, duck(sf0001), activity.USER_ACTIVITY_SUMMARY_SQL)
