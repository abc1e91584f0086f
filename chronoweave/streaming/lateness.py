"""Allowed lateness on a stream: on-time firings, one re-firing per late row, and a too-late side output.

The stream's watermark (the greatest event time of earlier micro-batches
minus the delay) plays the arrival clock of the batch form
(:func:`chronoweave.operators.firings.lateness_firings`): a row is on time
while the watermark is below its window's end, late while it is below the end
plus the allowed lateness, and too late after.  With one row per micro-batch
the two forms give the same firings.

Each key's open windows live in the state of ``applyInPandasWithState``
without a timeout, because an event-time timeout would drop late rows before
they reach the function.  A window's on-time firing is therefore emitted with
the key's first micro-batch after the watermark passes its end, and always
before any late firing of that window; windows of a key that receives no more
rows stay open, so a bounded run ends with a closing row per key.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout


def lateness_firings_stream(events: DataFrame, keys: list[str], time_ms: str, value: str, order: list[str],
                            fire_ids: list[str], size_ms: int, lateness_ms: int, delay: str = "0 seconds") -> DataFrame:
    """Firings per key and tumbling window: ``kind`` is ``on_time``, ``late`` or ``too_late`` (side output).

    ``rows`` and ``total`` count the window's accepted rows the firing covers;
    ``too_late`` rows carry their own ids and no counts.
    """
    schema = events.schema
    out_fields = ([schema[k] for k in keys]
                  + [T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
                     T.StructField("kind", T.StringType())]
                  + [T.StructField(f"fire_{i}", schema[i].dataType) for i in fire_ids]
                  + [T.StructField("rows", T.LongType()), T.StructField("total", T.LongType())])
    out_schema = T.StructType(out_fields)
    state_schema = T.StructType([T.StructField("windows", T.StringType())])
    names = [f.name for f in out_fields]

    def fire(key, out, ws, kind, ids, rows, total):
        rec = list(key) + [pd.Timestamp(ws, unit="ms", tz="UTC"), pd.Timestamp(ws + size_ms, unit="ms", tz="UTC"),
                           kind] + list(ids) + [rows, total]
        out.append(rec)

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        windows = json.loads(state.get[0]) if state.exists else {}
        out: list = []
        none_ids = [None] * len(fire_ids)

        def due_on_time(ws_key):
            w = windows[ws_key]
            if not w["fired"] and w["on_n"] > 0 and wm >= int(ws_key) + size_ms:
                fire(key, out, int(ws_key), "on_time", none_ids, w["on_n"], w["on_sum"] if w["on_v"] else None)
                w["fired"] = True

        for ws_key in sorted(windows, key=int):
            due_on_time(ws_key)
        frames = [b for b in batches if len(b)]
        if frames:
            pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
            for rec in pdf.to_dict("records"):
                ts = int(rec[time_ms])
                ws = ts - ts % size_ms
                end = ws + size_ms
                v = rec[value]
                v = None if v is None or pd.isna(v) else int(v)
                ids = [rec[i] for i in fire_ids]
                if wm < end:
                    w = windows.setdefault(str(ws), {"on_n": 0, "on_sum": 0, "on_v": 0, "late_n": 0,
                                                     "late_sum": 0, "late_v": 0, "fired": False})
                    w["on_n"] += 1
                    if v is not None:
                        w["on_sum"] += v
                        w["on_v"] += 1
                elif wm < end + lateness_ms:
                    w = windows.setdefault(str(ws), {"on_n": 0, "on_sum": 0, "on_v": 0, "late_n": 0,
                                                     "late_sum": 0, "late_v": 0, "fired": False})
                    due_on_time(str(ws))
                    w["late_n"] += 1
                    if v is not None:
                        w["late_sum"] += v
                        w["late_v"] += 1
                    has_v = w["on_v"] + w["late_v"] > 0
                    fire(key, out, ws, "late", ids, w["on_n"] + w["late_n"],
                         w["on_sum"] + w["late_sum"] if has_v else None)
                else:
                    fire(key, out, ws, "too_late", ids, None, None)
        # a window past its lateness can take no more rows: drop it from state
        for ws_key in list(windows):
            if wm >= int(ws_key) + size_ms + lateness_ms and (windows[ws_key]["fired"] or windows[ws_key]["on_n"] == 0):
                del windows[ws_key]
        state.update((json.dumps(windows),))
        if out:
            yield pd.DataFrame(out, columns=names)

    timed = events.withColumn("_event_time", F.timestamp_millis(time_ms)).withWatermark("_event_time", delay)
    return timed.groupBy(*keys).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)


def marker_trigger_stream(events: DataFrame, keys: list[str], time_ms: str, value: str, order: list[str],
                          fire_ids: list[str], is_marker: str, size_ms: int, lateness_ms: int,
                          keep_ms: int | None = None, delay: str = "0 seconds") -> DataFrame:
    """Marker-triggered firings on a stream: ``early`` at each marker, ``on_time``, ``late`` per late row.

    Rows are accepted while the watermark is below their window's end plus the
    lateness; ``is_marker`` names a boolean column.  Before every firing the
    window's markers are removed for good and, with ``keep_ms``, so is every row
    ``keep_ms`` or more older than the window's newest row; the firing counts
    what remains.  As in :func:`lateness_firings_stream`, an on-time firing is
    emitted with the key's first micro-batch after the watermark passes the end.
    """
    schema = events.schema
    out_fields = ([schema[k] for k in keys]
                  + [T.StructField("window_start", T.TimestampType()), T.StructField("kind", T.StringType())]
                  + [T.StructField(f"fire_{i}", schema[i].dataType) for i in fire_ids]
                  + [T.StructField("rows", T.LongType()), T.StructField("total", T.LongType())])
    out_schema = T.StructType(out_fields)
    names = [f.name for f in out_fields]
    state_schema = T.StructType([T.StructField("windows", T.StringType())])

    def step(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        wm = state.getCurrentWatermarkMs()
        windows = json.loads(state.get[0]) if state.exists else {}
        out: list = []

        def fire(ws_key, kind, ids):
            w = windows[ws_key]
            rows = w["rows"]
            if rows:
                newest = max(r[0] for r in rows)
                rows = [r for r in rows if not r[2] and (keep_ms is None or r[0] > newest - keep_ms)]
                w["rows"] = rows
            vals = [r[1] for r in rows if r[1] is not None]
            out.append(list(key) + [pd.Timestamp(int(ws_key), unit="ms", tz="UTC"), kind] + list(ids)
                       + [len(rows), sum(vals) if vals else None])

        def on_time_if_due(ws_key):
            w = windows[ws_key]
            if w["due"] and not w["done"] and wm >= int(ws_key) + size_ms:
                fire(ws_key, "on_time", [None] * len(fire_ids))
                w["done"] = True

        for ws_key in sorted(windows, key=int):
            on_time_if_due(ws_key)
        frames = [b for b in batches if len(b)]
        if frames:
            pdf = pd.concat(frames, ignore_index=True).sort_values(order, kind="stable")
            for rec in pdf.to_dict("records"):
                ts = int(rec[time_ms])
                ws = ts - ts % size_ms
                end = ws + size_ms
                if wm >= end + lateness_ms:
                    continue
                ws_key = str(ws)
                w = windows.setdefault(ws_key, {"rows": [], "due": False, "done": False})
                on_time = wm < end
                if not on_time:
                    on_time_if_due(ws_key)
                v = rec[value]
                marker = bool(rec[is_marker])
                w["rows"].append([ts, None if v is None or pd.isna(v) else int(v), marker])
                ids = [rec[i] for i in fire_ids]
                if marker:
                    fire(ws_key, "early", ids)
                elif on_time:
                    w["due"] = True
                else:
                    fire(ws_key, "late", ids)
        for ws_key in list(windows):
            w = windows[ws_key]
            if wm >= int(ws_key) + size_ms + lateness_ms and (w["done"] or not w["due"]):
                del windows[ws_key]
        state.update((json.dumps(windows),))
        if out:
            yield pd.DataFrame(out, columns=names)

    timed = events.withColumn("_event_time", F.timestamp_millis(time_ms)).withWatermark("_event_time", delay)
    return timed.groupBy(*keys).applyInPandasWithState(
        step, out_schema, state_schema, "append", GroupStateTimeout.NoTimeout)
