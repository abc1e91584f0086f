"""The evicting marker trigger against a row-at-a-time model of the same rules, on real tables."""

from collections import defaultdict

import pyarrow.parquet as pq

from chronoweave.plans import lateness


def model_firings(path, keep_ms=5000, lateness_ms=2000, size=10_000):
    rows = {}
    for r in pq.read_table(path).to_pylist():
        if r["ts_ms"] is not None:
            rows[(r["shard"], r["offset"])] = r
    ordered = sorted(rows.values(), key=lambda r: (r["log_time"], r["shard"], r["offset"]))
    clock = None
    windows = defaultdict(list)
    for r in ordered:
        ws = r["ts_ms"] - r["ts_ms"] % size
        end = ws + size
        if clock is None or clock < end + lateness_ms:
            windows[(r["guid"], ws)].append((r, clock))
        clock = r["ts_ms"] if clock is None else max(clock, r["ts_ms"])
    out = set()
    for (guid, ws), members in windows.items():
        end = ws + size
        current, due, done = [], False, False

        def fire(kind, at):
            nonlocal current
            if current:
                m = max(x["ts_ms"] for x in current)
                current = [x for x in current
                           if not (x["event_name"] or "").lower() == "e0x" and x["ts_ms"] > m - keep_ms]
            vals = [x["duration_ms"] for x in current if x["duration_ms"] is not None]
            out.add((guid, ws, kind, None if at is None else (at["shard"], at["offset"]), len(current),
                     sum(vals) if vals else None))

        for r, c in members:
            on_time = c is None or c < end
            if not on_time and due and not done:
                fire("on_time", None)
                done = True
            current.append(r)
            if (r["event_name"] or "").lower() == "e0x":
                fire("early", r)
            elif on_time:
                due = True
            else:
                fire("late", r)
        if due and not done:
            fire("on_time", None)
    return out


def test_evicting_trigger_matches_model(spark, sf001):
    got = set()
    for r in lateness.marker_trigger_evict_5s(spark, sf001).collect():
        ws = int(r.window_start.timestamp() * 1000)
        at = None if r.fire_shard is None else (r.fire_shard, r.fire_offset)
        got.add((r.guid, ws, r.kind, at, r.rows, r.total_duration_ms))
    assert got == model_firings(f"{sf001}/user_events.parquet")
