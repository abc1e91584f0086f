"""Small hand-made inputs with known answers for the order-dependent operators.

All rows here are made up for the tests.  Arrival order is ``seq``.
"""

import datetime as dt

from pyspark.sql import functions as F

from chronoweave.operators.count_windows import sliding_count_windows, tumbling_count_windows
from chronoweave.operators.firings import evicting_marker_firings, lateness_firings, marker_firings
from chronoweave.operators.sessions import sessions
from chronoweave.operators.state import expiring_lists, running_concat
from chronoweave.operators.time import lateness_status, millis_to_time, time_millis, with_arrival_clock, with_window

EPOCH = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)


def _events(spark, rows):
    """rows: (seq, guid, event_name, ts_ms, duration_ms)."""
    data = [(0, seq, EPOCH + dt.timedelta(seconds=seq), g, e, t, d) for seq, g, e, t, d in rows]
    return spark.createDataFrame(
        data, "shard int, offset long, log_time timestamp, guid long, event_name string, ts_ms long, duration_ms int")


ORDER = ["log_time", "shard", "offset"]


def _windowed(df, size="10 seconds"):
    clocked = with_arrival_clock(df, "ts_ms", ORDER)
    return with_window(clocked.withColumn("event_time", millis_to_time("ts_ms")), "event_time", size)


def test_lateness_statuses_and_firings(spark):
    times = [1000, 9999, 10000, 2000, 11999, 3000, 12000, 4000]
    df = _events(spark, [(i + 1, 1, "e01", t, 1) for i, t in enumerate(times)])
    w = _windowed(df).withColumn("status", lateness_status(F.col("clock_ms"), time_millis("window_end"), 2000))
    status = {r.offset: r.status for r in w.collect()}
    assert status == {1: "on_time", 2: "on_time", 3: "on_time", 4: "late", 5: "on_time", 6: "late",
                      7: "on_time", 8: "too_late"}
    fired = lateness_firings(w.filter(F.col("status") != "too_late"), ["guid"], ORDER, "duration_ms", 2000,
                             fire_ids=["offset"])
    got = sorted((r.window_start.second if r.window_start else None, r.kind, r.late_offset, r.rows)
                 for r in fired.collect())
    assert got == sorted([(0, "on_time", None, 2), (0, "late", 4, 3), (0, "late", 6, 4), (10, "on_time", None, 3)])


def _trigger_rows(spark):
    rows = [(1, 1, "e01", 1000, 1), (2, 1, "e01", 2000, 1), (3, 1, "e0x", 3000, 1), (4, 1, "e01", 6000, 1),
            (5, 1, "E0X", 7000, 1), (6, 1, "e01", 10000, 1)]
    return _windowed(_events(spark, rows))


def _firings(df):
    return sorted((r.window_start.second, r.kind, r.fire_offset, r.rows) for r in df.collect())


def test_marker_trigger_firings(spark):
    marker = F.lower(F.col("event_name")) == "e0x"
    fired = marker_firings(_trigger_rows(spark), ["guid"], ORDER, "duration_ms", marker, 2000, fire_ids=["offset"])
    assert _firings(fired) == sorted([(0, "early", 3, 2), (0, "early", 5, 3), (0, "on_time", None, 3),
                                      (10, "on_time", None, 1)])


def test_evictor_keeping_ten_seconds_only_removes_markers(spark):
    marker = F.lower(F.col("event_name")) == "e0x"
    fired = evicting_marker_firings(_trigger_rows(spark), ["guid"], ORDER, "ts_ms", "duration_ms", marker, 10_000,
                                    fire_ids=["offset"])
    assert _firings(fired) == sorted([(0, "early", 3, 2), (0, "early", 5, 3), (0, "on_time", None, 3),
                                      (10, "on_time", None, 1)])


def test_evictor_keeping_five_seconds_removes_rows_for_good(spark):
    marker = F.lower(F.col("event_name")) == "e0x"
    fired = evicting_marker_firings(_trigger_rows(spark), ["guid"], ORDER, "ts_ms", "duration_ms", marker, 5_000,
                                    fire_ids=["offset"])
    assert _firings(fired) == sorted([(0, "early", 3, 2), (0, "early", 5, 1), (0, "on_time", None, 1),
                                      (10, "on_time", None, 1)])


def test_count_windows(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 24)], "seq long")
    tumbling = tumbling_count_windows(df, ["seq"], 10, aggs=[F.min("seq").alias("lo"), F.max("seq").alias("hi")])
    assert sorted((r.lo, r.hi) for r in tumbling.collect()) == [(1, 10), (11, 20)]
    sliding = sliding_count_windows(df, ["seq"], 10, 5, aggs=[F.min("seq").alias("lo"), F.max("seq").alias("hi")])
    assert sorted((r.lo, r.hi) for r in sliding.collect()) == [(1, 5), (1, 10), (6, 15), (11, 20)]


def test_global_sessions_share_exact_gap(spark):
    rows = [(1, 1, "e01", 1000, 1), (2, 1, "e01", 5000, 1), (3, 1, "e01", 10000, 1), (4, 1, "e01", 40000, 1),
            (5, 1, "e01", 70001, 1), (6, 2, "e01", 9999, 1)]
    out = sessions(_events(spark, rows), "ts_ms", 30_000, keys=[], tiebreak=["shard", "offset"])
    got = sorted((int(r.session_start.timestamp() * 1000), int(r.session_end.timestamp() * 1000), r.events)
                 for r in out.collect())
    assert got == [(1000, 70000, 5), (70001, 100001, 1)]


def test_keyed_list_state_and_ttl(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a"), (4, "a")], "seq long, v string")
    keyed = running_concat(df, ["v"], ["seq"], "v", out="h")
    assert [r.h for r in keyed.orderBy("seq").collect()] == ["a", "b", "aa", "aaa"]
    ttl_rows = [(1, "k", "a", EPOCH), (2, "k", "b", EPOCH + dt.timedelta(seconds=4)),
                (3, "k", "c", EPOCH + dt.timedelta(seconds=8)), (4, "k", "d", EPOCH + dt.timedelta(seconds=13))]
    ttl = spark.createDataFrame(ttl_rows, "seq long, k string, v string, t timestamp")
    lists = expiring_lists(ttl, ["k"], ["seq"], "t", 5, "v", out="h")
    assert [r.h for r in lists.orderBy("seq").collect()] == ["a", "ab", "abc", "d"]


def _join_sides(spark, sh_ts=1):
    left = spark.createDataFrame([("1", "aa", 1), ("2", "bb", 1), ("2", "bbbb", 1), ("3", "cc", 1)],
                                 "id string, name string, ts_ms long")
    right = spark.createDataFrame([("1", "10", "bj", 1), ("1", "12", "sh", sh_ts), ("2", "30", "xian", 1),
                                   ("4", "60", "guangzhou", 1)], "rid string, age string, city string, rts long")
    return left, right


def test_window_join_kinds(spark):
    from chronoweave.operators.joins import window_join

    left, right = _join_sides(spark)

    def pairs(how):
        return sorted(((r.name, r.city) for r in window_join(left, right, "id", "rid", "ts_ms", "rts", 5, how)
                       .collect()), key=repr)

    assert pairs("inner") == [("aa", "bj"), ("aa", "sh"), ("bb", "xian"), ("bbbb", "xian")]
    assert (None, "guangzhou") in pairs("right") and ("cc", None) in pairs("left")
    assert len(pairs("full")) == 6
    left, right = _join_sides(spark, sh_ts=5)
    assert ("aa", "sh") not in pairs("inner")


def test_window_cogroup_groups(spark):
    from chronoweave.operators.joins import window_cogroup

    left, right = _join_sides(spark)
    grouped = window_cogroup(left, right, "id", "rid", "ts_ms", "rts", 5,
                             left_aggs=[lambda l: F.count(l).alias("n_left")],
                             right_aggs=[lambda r: F.count(r).alias("n_right")])
    got = sorted((r.key, r.n_left, r.n_right) for r in grouped.collect())
    assert got == [("1", 1, 2), ("2", 2, 1), ("3", 1, 0), ("4", 0, 1)]


def test_as_of_enrichment_sees_only_earlier_versions(spark):
    from chronoweave.operators.enrich import enrich_as_of

    facts = spark.createDataFrame([(1, 1, 1), (3, 1, 3), (5, 1, 5)], "seq long, id long, t long")
    users = spark.createDataFrame([(2, 1, "10", "bj", 2), (4, 1, "12", "sh", 4)],
                                  "vseq long, uid long, age string, address string, vt long")
    got = enrich_as_of(facts, users, "id", "t", ["seq"], "uid", "vt", "vseq", ["address"])
    assert sorted((r.seq, r.address) for r in got.collect()) == [(1, None), (3, "bj"), (5, "sh")]
