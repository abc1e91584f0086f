"""Sessions found in slices equal those found by walking over all rows."""

import random

import pytest

from chronoweave.operators.sessions import with_session_start


@pytest.mark.parametrize("slices", [1, 3, 40])
@pytest.mark.parametrize("keys", [[], ["k"], ["k", "j"]])
def test_sessions_across_slices(spark, slices, keys, request):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(size, "17")  # a slice then comes in several batches
    request.addfinalizer(lambda: spark.conf.unset(size))
    rng = random.Random(9)
    # One key has most rows and a session that spans many slices; times repeat, and the gap is met exactly.
    rows = [("hot", 1, i * 10 + rng.choice([0, 0, 5]), i) for i in range(300)] + [("hot", 1, 5000 + i * 30, 1000 + i) for i in range(20)]
    rows += [(rng.choice(["a", None, "zoo"]), rng.choice([None, 1, 2]), rng.randrange(4000), 2000 + i) for i in range(150)] + [("a", 1, None, 9000)]
    expected, last = {}, {}
    for k, j, t, i in sorted((r for r in rows if r[2] is not None), key=lambda r: (r[2], r[3])):
        key = tuple({"k": k, "j": j}[c] for c in keys)
        start, before = last.get(key, (t, None))
        start = t if before is None or t - before > 30 else start
        last[key] = (start, t)
        expected[i] = start
    df = spark.createDataFrame(rows, "k string, j int, t long, i long").repartition(5)
    out = with_session_start(df, "t", 30, keys, ["i"], num_partitions=slices)
    assert out.columns == [*df.columns, "session_start_ms"]
    assert {r["i"]: r["session_start_ms"] for r in out.collect()} == expected


def test_no_rows(spark):
    assert with_session_start(spark.createDataFrame([], "t long"), "t", 30).count() == 0
