"""Lateness, marker triggers and eviction against a row-at-a-time model on generated inputs.

Rows are made up by the generator: event times near window borders, arrival
order shuffled, some markers and some missing durations.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chronoweave.operators.firings import evicting_marker_firings, lateness_firings, marker_firings
from chronoweave.operators.time import lateness_status, millis_to_time, time_millis, with_arrival_clock, with_window

SIZE, LATE = 10_000, 2_000
EPOCH = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
ORDER = ["log_time", "shard", "offset"]

ROWS = st.lists(st.tuples(st.integers(min_value=1, max_value=2),                      # key
                          st.sampled_from([0, 1, 9_999, 10_000, 11_999, 12_000, 19_999, 20_000, 25_000, 5_000]),
                          st.booleans(),                                                # marker
                          st.one_of(st.none(), st.integers(min_value=0, max_value=9))),  # duration
                min_size=1, max_size=25)


def _frame(spark, rows):
    data = [(0, i, EPOCH + dt.timedelta(seconds=i), k, "e0x" if m else "e01", t, d)
            for i, (k, t, m, d) in enumerate(rows)]
    df = spark.createDataFrame(
        data, "shard int, offset long, log_time timestamp, guid long, event_name string, ts_ms long, duration_ms int")
    clocked = with_arrival_clock(df, "ts_ms", ORDER)
    return with_window(clocked.withColumn("event_time", millis_to_time("ts_ms")), "event_time", f"{SIZE // 1000} seconds")


def _model(rows):
    clock = None
    out = []
    for i, (k, t, m, d) in enumerate(rows):
        out.append((i, k, t, m, d, clock))
        clock = t if clock is None else max(clock, t)
    return out


def _total(vals):
    vals = [v for v in vals if v is not None]
    return sum(vals) if vals else None


def model_lateness(rows):
    status, firings = {}, set()
    windows = {}
    for i, k, t, m, d, clock in _model(rows):
        ws = t - t % SIZE
        end = ws + SIZE
        s = "on_time" if clock is None or clock < end else "late" if clock < end + LATE else "too_late"
        status[i] = s
        if s != "too_late":
            windows.setdefault((k, ws), []).append((i, s, d))
    for (k, ws), members in windows.items():
        on = [d for _, s, d in members if s == "on_time"]
        if on:
            firings.add((k, ws, "on_time", None, len(on), _total(on)))
        late = []
        for i, s, d in members:
            if s == "late":
                late.append(d)
                firings.add((k, ws, "late", i, len(on) + len(late), _total(on + late)))
    return status, firings


def model_markers(rows, keep_ms=None):
    windows = {}
    for i, k, t, m, d, clock in _model(rows):
        ws = t - t % SIZE
        if clock is None or clock < ws + SIZE + LATE:
            windows.setdefault((k, ws), []).append((i, t, m, d, clock))
    firings = set()
    for (k, ws), members in windows.items():
        end = ws + SIZE
        current, due, done = [], False, False

        def fire(kind, at):
            nonlocal current
            if current:
                newest = max(x[1] for x in current)
                current = [x for x in current if not x[2] and (keep_ms is None or x[1] > newest - keep_ms)]
            firings.add((k, ws, kind, at, len(current), _total([x[3] for x in current])))

        for i, t, m, d, clock in members:
            on_time = clock is None or clock < end
            if not on_time and due and not done:
                fire("on_time", None)
                done = True
            current.append((i, t, m, d))
            if m:
                fire("early", i)
            elif on_time:
                due = True
            else:
                fire("late", i)
        if due and not done:
            fire("on_time", None)
    return firings


def _rows_of(df, at):
    return {(r.guid, int(r.window_start.timestamp() * 1000), r.kind, r[at], r.rows, r.total) for r in df.collect()}


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(rows=ROWS)
def test_lateness_matches_model(spark, rows):
    w = _frame(spark, rows).withColumn("status", lateness_status(F.col("clock_ms"), time_millis("window_end"), LATE))
    status, firings = model_lateness(rows)
    assert {r.offset: r.status for r in w.collect()} == status
    fired = lateness_firings(w.filter(F.col("status") != "too_late"), ["guid"], ORDER, "duration_ms", LATE,
                             fire_ids=["offset"])
    assert _rows_of(fired, "late_offset") == firings


@SETTINGS
@given(rows=ROWS)
def test_marker_triggers_match_model(spark, rows):
    w = _frame(spark, rows)
    accepted = w.filter(F.col("clock_ms").isNull() | (F.col("clock_ms") < time_millis("window_end") + F.lit(LATE)))
    marker = F.col("event_name") == "e0x"
    fired = marker_firings(accepted, ["guid"], ORDER, "duration_ms", marker, LATE, fire_ids=["offset"])
    assert _rows_of(fired, "fire_offset") == model_markers(rows)
    evicted = evicting_marker_firings(accepted, ["guid"], ORDER, "ts_ms", "duration_ms", marker, 5_000,
                                      fire_ids=["offset"])
    assert _rows_of(evicted, "fire_offset") == model_markers(rows, keep_ms=5_000)
