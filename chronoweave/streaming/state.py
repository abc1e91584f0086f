"""Keyed stateful stream operators built on ``transformWithStateInPandas``.

Each processor keeps its state in the checkpointed state store (RocksDB), so
a restarted query resumes with the state of the last committed micro-batch.
Rows of a key arrive unsorted and in chunks within a micro-batch; every
processor gathers them and sorts by its order columns first.  Order across
micro-batches is the source's.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark) -> None:
    """Keyed state of ``transformWithState`` operators lives in RocksDB."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def keyed_state_stream(df: DataFrame, keys: list[str], processor: StatefulProcessor, output_schema: T.StructType,
                       output_mode: str = "Append", time_mode: str = "None") -> DataFrame:
    """Run a user-written keyed processor (state and timers) over a stream or a table."""
    use_rocksdb_state(df.sparkSession)
    return df.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=output_schema, outputMode=output_mode, timeMode=time_mode)


def _epoch(times: pd.Series, unit: str) -> list[int]:
    """Whole units since the epoch of a timestamp column (naive values are UTC)."""
    if getattr(times.dt, "tz", None) is not None:
        times = times.dt.tz_convert("UTC").dt.tz_localize(None)
    return ((times - pd.Timestamp(0)) // pd.Timedelta(1, unit=unit)).astype("int64").tolist()


def _gather(rows: Iterator[pd.DataFrame], order: list[str]) -> pd.DataFrame:
    frames = [r for r in rows if len(r)]
    if not frames:
        return pd.DataFrame()
    return pd.concat(frames, ignore_index=True).sort_values(order, kind="stable").reset_index(drop=True)


class RunningCount(StatefulProcessor):
    """Per key, the running number of rows so far, emitted for every row in ``order``."""

    def __init__(self, key: str, order: list[str], out: str = "running_count"):
        self.key = key
        self.order = order
        self.out = out

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.count = handle.getValueState("count", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, self.order)
        if pdf.empty:
            return
        start = self.count.get()[0] if self.count.exists() else 0
        pdf[self.out] = range(start + 1, start + 1 + len(pdf))
        self.count.update((start + len(pdf),))
        yield pdf[self.order + [self.key, self.out]]

    def close(self) -> None:
        pass


class ExpiringList(StatefulProcessor):
    """Per key, a list of values that expires ``ttl_ms`` after its last access.

    Every row is an access; a null value appends nothing.  When a row comes
    ``ttl_ms`` or more after the previous access, the old list is removed from
    state first and a new list starts with this row.  Emits, per row, the list
    so far concatenated and the time the list started.

    With ``timers``, in the time mode ``EventTime`` over a stream with a watermark
    on ``time_col``, a list is also removed once the watermark is ``ttl_ms`` past
    its last access, so ids that go quiet leave nothing in state.  Spark drops
    rows behind the watermark, so its delay must cover how late rows can be.
    """

    def __init__(self, key: str, order: list[str], time_col: str, value: str, ttl_ms: int, sep: str = "", timers: bool = False):
        self.key = key
        self.order = order
        self.time_col = time_col
        self.value = value
        self.ttl_us = ttl_ms * 1000
        self.sep = sep
        self.timers = timers

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.items = handle.getListState("items", T.StructType([T.StructField("v", T.StringType())]))
        self.meta = handle.getValueState("meta", T.StructType([T.StructField("start_us", T.LongType()),
                                                                T.StructField("last_us", T.LongType())]))

    def _expiry_ms(self, last_us: int) -> int:
        return -(-(last_us + self.ttl_us) // 1000)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, self.order)
        if pdf.empty:
            return
        items = [r[0] for r in self.items.get()] if self.meta.exists() else []
        start_us, last_us = self.meta.get() if self.meta.exists() else (None, None)
        if self.timers and last_us is not None:
            self.handle.deleteTimer(self._expiry_ms(last_us))
        out_start, out_hist = [], []
        for t_us, v in zip(_epoch(pdf[self.time_col], "us"), pdf[self.value]):
            if last_us is not None and t_us - last_us >= self.ttl_us:
                items, start_us = [], None
                self.items.clear()
            if start_us is None:
                start_us = t_us
            if v is not None and not pd.isna(v):
                items.append(v)
                self.items.appendValue((v,))
            last_us = t_us
            out_start.append(pd.Timestamp(start_us, unit="us", tz="UTC"))
            out_hist.append(self.sep.join(items))
        self.meta.update((start_us, last_us))
        if self.timers:
            self.handle.registerTimer(self._expiry_ms(last_us))
        pdf["burst_start"] = out_start
        pdf["history"] = out_hist
        yield pdf[self.order + [self.key, self.time_col, "burst_start", "history"]]

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.items.clear()
        self.meta.clear()
        return iter(())

    def close(self) -> None:
        pass


class GapSessions(StatefulProcessor):
    """Per key, gap-based sessions that are right after every micro-batch, whatever order rows arrive in.

    Each batch emits the sessions it changed: start, end, events and a version.  A start that no longer
    opens a session, because an earlier row joined it to another, is emitted with 0 events.  An idle session thus
    needs no further input to get its end; :func:`current_sessions` keeps the last version of each.

    In a stream that keeps running, with ``time_mode="ProcessingTime"``, a timer looks at each key every ``keep_ms`` and
    removes its state when its last time is as long ago; rows after that start sessions of their own.  A run
    over available input must use the mode ``None``, since timers would keep it from ending.

    ``time_col`` holds lists of epoch milliseconds, and times are given as such; :func:`gap_sessions` makes those lists, since
    Spark hands rows to a processor one by one.
    """

    def __init__(self, key: str, time_col: str, gap_ms: int, keep_ms: int = 7 * 86_400_000):
        self.key = key
        self.time_col = time_col
        self.gap_ms = gap_ms
        self.keep_ms = keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        # One value per key, as every call to the state store costs a round trip.
        self.sessions = handle.getValueState("sessions", "start_ms array<long>, last_ms array<long>, events array<long>, version long")

    def _stored(self) -> tuple[dict[int, tuple[int, int]], int]:
        if not self.sessions.exists():
            return {}, 0
        *columns, version = self.sessions.get()
        return {t: (last, events) for t, last, events in zip(*columns)}, version

    def _merge(self, parts: list[tuple[int, int, int]]) -> dict[int, tuple[int, int]]:
        """Sessions by start from parts (first time, last time, events); parts a gap or less apart become one."""
        merged: list[list[int]] = []
        for first, last, events in sorted(parts):
            if merged and first - merged[-1][1] <= self.gap_ms:
                merged[-1][1] = max(merged[-1][1], last)
                merged[-1][2] += events
            else:
                merged.append([first, last, events])
        return {first: (last, events) for first, last, events in merged}

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        fresh: dict[int, tuple[int, int]] = {}
        for chunk in rows:  # a busy key's rows are never held all at once
            fresh = self._merge([(t, *v) for t, v in fresh.items()] + [(int(t), int(t), 1) for times in chunk[self.time_col] for t in times])
        before, version = self._stored()
        version = max(version + 1, time.time_ns() // 1_000_000)
        after = self._merge([(t, *v) for now in (before, fresh) for t, v in now.items()])
        changed = {t: v for t, v in after.items() if before.get(t) != v}
        changed |= {t: (t, 0) for t in before.keys() - after.keys()}
        self.sessions.update((list(after), [last for last, _ in after.values()], [events for _, events in after.values()], version))
        now = timerValues.getCurrentProcessingTimeInMs()
        if not before and now > 0:  # there is no such time without timers
            self.handle.registerTimer(now + self.keep_ms)
        yield pd.DataFrame({self.key: [key[0]] * len(changed),
                            "session_start": list(changed), "session_end": [last + self.gap_ms for last, _ in changed.values()],
                            "events": [events for _, events in changed.values()], "version": [version] * len(changed)})

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        now = timerValues.getCurrentProcessingTimeInMs()
        if max(last for last, _ in self._stored()[0].values()) > now - self.keep_ms:
            self.handle.registerTimer(now + self.keep_ms)
        else:
            self.sessions.clear()
        return iter(())

    def close(self) -> None:
        pass


#: Rows that a task gathers before it lists the times of each key.
GATHERED_ROWS = 2_000_000


def _times_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key with all its times, from rows of a key and a time."""

    def listed(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        key, times = rows.column_names
        lists = rows.group_by(key).aggregate([(times, "list")])
        yield from lists.select([key, f"{times}_list"]).rename_columns([key, times]).to_batches(max_chunksize=10_000)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch)
        if size >= GATHERED_ROWS:
            yield from listed(held)
            held, size = [], 0
    if held:
        yield from listed(held)


def gap_sessions(events: DataFrame, key: str, time_col: str, gap_ms: int, time_mode: str = "None") -> DataFrame:
    """What :class:`GapSessions` emits for a stream of events, in the columns of :func:`session_schema`."""
    key_type = events.schema[key].dataType
    times = events.select(key, F.unix_millis(time_col).alias("times")).repartition(key)
    lists = times.mapInArrow(_times_by_key, T.StructType([T.StructField(key, key_type), T.StructField("times", T.ArrayType(T.LongType()))]))
    schema = session_schema(key, key_type)
    in_millis = T.StructType([T.StructField(f.name, T.LongType() if isinstance(f.dataType, T.TimestampType) and f.name != key else f.dataType) for f in schema])
    emitted = keyed_state_stream(lists, [key], GapSessions(key, "times", gap_ms), in_millis, time_mode=time_mode)
    return emitted.select(key, *[F.timestamp_millis(c).alias(c) for c in ("session_start", "session_end")], "events", "version")


def session_schema(key: str, key_type: T.DataType) -> T.StructType:
    """The columns that :class:`GapSessions` emits."""
    return T.StructType([T.StructField(key, key_type), T.StructField("session_start", T.TimestampType()),
                         T.StructField("session_end", T.TimestampType()), T.StructField("events", T.LongType()),
                         T.StructField("version", T.LongType())])


def current_sessions(emitted: DataFrame, key: str) -> DataFrame:
    """One row per session from all that :class:`GapSessions` has emitted."""
    last = emitted.groupBy(key, "session_start").agg(F.max_by(F.struct("session_end", "events"), "version").alias("last"))
    return last.select(key, "session_start", "last.*").filter("events > 0")


class CountWindows(StatefulProcessor):
    """Per key, every ``size`` rows (in ``order``) form a count window, emitted when it fills.

    The open window's rows wait in list state across micro-batches; an
    incomplete window at the end of the input never fires.  ``value`` rows are
    summarised as the window's row count, first and last order value and the
    mean and maximum of ``value`` over numbers (nulls and NaN skipped).
    """

    def __init__(self, key: str, order: str, value: str, size: int):
        self.key = key
        self.order = order
        self.value = value
        self.size = size

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.buffer = handle.getListState("buffer", T.StructType([T.StructField("o", T.LongType()),
                                                                  T.StructField("v", T.DoubleType())]))
        self.fired = handle.getValueState("fired", T.StructType([T.StructField("n", T.LongType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        pdf = _gather(rows, [self.order])
        if pdf.empty:
            return
        held = [(r[0], r[1]) for r in self.buffer.get()]
        fired = self.fired.get()[0] if self.fired.exists() else 0
        out = []
        for o, v in zip(pdf[self.order], pdf[self.value]):
            v = None if v is None or pd.isna(v) else float(v)
            held.append((int(o), v))
            if len(held) == self.size:
                fired += 1
                nums = [x for _, x in held if x is not None]
                out.append((key[0], fired, held[0][0], held[-1][0],
                            sum(nums) / len(nums) if nums else None, max(nums) if nums else None))
                held = []
        self.buffer.clear()
        if held:
            self.buffer.put(held)
        self.fired.update((fired,))
        if out:
            yield pd.DataFrame(out, columns=[self.key, "window_id", "first_seq", "last_seq",
                                             "avg_temperature", "max_temperature"])

    def close(self) -> None:
        pass
