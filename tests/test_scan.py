"""The ordered scan against a row-at-a-time model, on generated inputs with nulls, NaN, ties and hot keys."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from chronoweave.operators.scan import Prefix, ordered_scan, slice_count

ROWS = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]),
              st.one_of(st.none(), st.just(float("nan")), st.integers(min_value=-5, max_value=5).map(float)),
              st.one_of(st.none(), st.integers(min_value=-3, max_value=3))),
    min_size=0, max_size=60)


def model(rows):
    """Per key, in seq order: running count, sum of ints, exclusive max of doubles, first argmax."""
    out = {}
    state = {}
    for seq, (k, x, n) in enumerate(rows):
        s = state.setdefault(k, {"cnt": 0, "sum": 0, "max": None, "best": None, "best_seq": None})
        s["cnt"] += 1
        s["sum"] += n or 0
        prev_max = s["max"]
        if x is not None and not math.isnan(x):
            s["max"] = x if s["max"] is None else max(s["max"], x)
            if s["best"] is None or x > s["best"]:
                s["best"], s["best_seq"] = x, seq
        out[seq] = (s["cnt"], s["sum"], prev_max, s["best"], s["best_seq"])
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, parts=st.integers(min_value=1, max_value=7))
def test_scan_matches_model(spark, rows, parts):
    records = [(k, i, x, n) for i, (k, x, n) in enumerate(rows)]
    df = spark.createDataFrame(records, "k string, seq long, x double, n int")
    prefixes = [Prefix("cnt", "count"), Prefix("total", "sum", "n"), Prefix("prev_max", "max", "x", inclusive=False),
                Prefix("best", "argmax", "x", carry=("seq",))]
    got = {r.seq: (r.cnt, r.total, r.prev_max, r.best, r.best_seq)
           for r in ordered_scan(df.repartition(3), ["seq"], prefixes, keys=["k"], num_partitions=parts).collect()}
    assert got == model(rows)


def test_larger_inputs_get_more_slices(spark, sf0001, sf001):
    small, large = (slice_count(spark.read.parquet(f"{d}/user_events.parquet"), slice_bytes=10_000) for d in (sf0001, sf001))
    assert large > 5 * small > 8
    assert slice_count(spark.createDataFrame([(1,)], "a int")) == 8  # the session's shuffle partitions
