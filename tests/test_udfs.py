"""User-function jobs, custom source and literal rows against SQL or a Python model."""

import unicodedata

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from chronoweave.operators.udfs import aggregate_with
from chronoweave.plans import udfs as U
from chronoweave.plans import windows, words
from tests.conftest import assert_same_rows, duck

CASES = [
    (U.udaf_incremental_window, U.UDAF_INCREMENTAL_WINDOW_SQL),
    (U.udf_window_function, U.UDF_WINDOW_FUNCTION_SQL),
    (U.source_custom_partitioned, U.SOURCE_CUSTOM_PARTITIONED_SQL),
    (U.literal_rows_source, U.LITERAL_ROWS_SOURCE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, fn, sql):
    assert_same_rows(fn(spark, table_dir), duck(table_dir), sql)


def test_scalar_map_matches_python(spark, table_dir):
    rows = pq.read_table(f"{table_dir}/profile_updates.parquet").to_pylist()
    expected = {r["seq"]: (None if r["gender"] is None else
                           U.GENDER_SPELLINGS.get(r["gender"].strip().lower(), "unknown")) for r in rows}
    got = {r.seq: r.gender_norm for r in U.udf_scalar_map(spark, table_dir).collect()}
    assert got == expected


def test_lifecycle_map_matches_python(spark, table_dir):
    rows = pq.read_table(f"{table_dir}/profile_updates.parquet").to_pylist()
    expected = {r["seq"]: (None if r["city"] is None else
                           " ".join(unicodedata.normalize("NFKC", r["city"]).casefold().split())) for r in rows}
    got = {r.seq: r.city_key for r in U.udf_lifecycle_map(spark, table_dir).collect()}
    assert got == expected


def test_udtf_tokens_agree_with_column_split(spark, table_dir):
    got = {(r.seq, r.pos): (r.token, r.tag) for r in U.udtf_process_rows(spark, table_dir).collect()}
    exp = {(r.seq, r.pos): r.token for r in words.word_tokens(spark, table_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == exp
    assert all((tag == "blank") == (tok.strip() == "") for tok, tag in got.values())


def test_keyed_stateful_sessions_are_all_sessions(spark, table_dir):
    assert_same_rows(U.udf_keyed_stateful(spark, table_dir), duck(table_dir), windows.ARRIVAL_SESSIONS_SQL)


def test_accumulator_passes_partial_states_on(spark):
    """Few states held at a time: keys met again later, and null keys, still get one result each."""
    rows = spark.range(0, 25_000, 1, 1).selectExpr("nullif(id % 700, 0) AS k", "id AS v")
    means = aggregate_with(rows, ["k"], "v", U.MeanAccumulator(), "mean", T.DoubleType(), held=100).collect()
    expected = {k or None: [v for v in range(k, 25_000, 700)] for k in range(700)}
    assert len(means) == 700 and {r["k"]: r["mean"] for r in means} == {k: sum(v) / len(v) for k, v in expected.items()}
