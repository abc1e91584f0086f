"""Window joins of two streams: pairs at once, rows without a partner once their window has closed."""

import pytest

from chronoweave.operators.joins import window_join
from chronoweave.streaming.runs import run_available
from chronoweave.streaming.windows import window_join_stream

LEFT, RIGHT = "id long, a string, ts_ms long", "rid long, b string, rts long"
ROUNDS = [
    ([(1, "a1", 1), (1, "a2", 4), (2, "a3", 3), (None, "a4", 2), (3, "a5", None)], [(1, "b1", 3), (4, "b2", 0)]),
    ([(1, "a6", 7), (2, "a7", 5)], [(2, "b3", 4), (2, "b4", 9)]),
    ([(9, "z", 1000)], [(9, "y", 1000)]),  # closes every window before
    ([(9, "z", 2000)], [(9, "y", 2000)]),
]


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_stream_join_equals_the_join_of_tables(spark, tmp_path, how):
    sides, seen = {"left": LEFT, "right": RIGHT}, []
    for k, rows in enumerate(ROUNDS):
        for side, data in zip(sides, rows):
            spark.createDataFrame(data, sides[side]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/{side}")
        left, right = (spark.readStream.schema(schema).parquet(f"{tmp_path}/{side}") for side, schema in sides.items())
        joined = window_join_stream(left, right, "id", "rid", "ts_ms", "rts", 5, how, delay="100 milliseconds")
        run_available(joined, f"{tmp_path}/c", fmt="parquet", path=f"{tmp_path}/o")
        seen.append({(r.a, r.b) for r in spark.read.parquet(f"{tmp_path}/o").collect()})
    assert ("a1", "b1") in seen[0] and ("a2", "b1") in seen[0]
    assert all(None not in pair for pair in seen[1])  # no window has closed yet
    left, right = (spark.read.parquet(f"{tmp_path}/{side}") for side in sides)
    expected = window_join(left.filter("ts_ms is not null"), right, "id", "rid", "ts_ms", "rts", 5, how)
    got = spark.read.parquet(f"{tmp_path}/o")
    assert got.columns == expected.columns
    assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
