"""Sensor, word and status jobs against their SQL statements or a Python model, on the sf0.01 and odd tables."""

import pytest

from chronoweave.plans import sensors as S
from chronoweave.plans import status as T
from chronoweave.plans import words as W
from tests.conftest import assert_same_rows, duck

CASES = [
    (S.sensor_ingest, S.SENSOR_INGEST_SQL),
    (S.sensor_window_stats, S.SENSOR_WINDOW_STATS_SQL),
    (S.sensor_count_windows, S.SENSOR_COUNT_WINDOWS_SQL),
    (S.sensor_count_sliding, S.SENSOR_COUNT_SLIDING_SQL),
    (S.sensor_running_max, S.SENSOR_RUNNING_MAX_SQL),
    (W.word_tokens, W.WORD_TOKENS_SQL),
    (W.word_count_totals, W.WORD_COUNT_TOTALS_SQL),
    (W.word_count_running, W.WORD_COUNT_RUNNING_SQL),
    (T.status_history_concat, T.STATUS_HISTORY_CONCAT_SQL),
    (T.status_flap_ttl, T.STATUS_FLAP_TTL_SQL),
    (T.status_upsert, T.STATUS_UPSERT_SQL),
    (T.status_shard_concat, T.STATUS_SHARD_CONCAT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, fn, sql):
    assert_same_rows(fn(spark, table_dir), duck(table_dir), sql)


def test_map_upper_suffix_uses_full_unicode_mapping(spark, sf001):
    import pyarrow.parquet as pq

    lines = pq.read_table(f"{sf001}/word_lines.parquet").to_pylist()
    expected = {r["seq"]: r["line"].upper() + "123" for r in lines}
    got = {r["seq"]: r["value"] for r in W.map_upper_suffix(spark, sf001).collect()}
    assert got == expected


def test_java_split_cases(spark):
    from chronoweave.functions.text import split_fields

    df = spark.createDataFrame([("a,,b,,",), ("",), (",,",), (",a",), ("a",), (None,)], "line string")
    got = [r[0] for r in df.select(split_fields("line")).collect()]
    assert got == [["a", "", "b"], [""], [], ["", "a"], ["a"], None]
