"""Streaming forms: replayed file streams give the batch results; restarts lose and repeat nothing."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from chronoweave.plans import records, status, windows, words
from chronoweave.sources.tables import SCHEMAS, stream_table
from chronoweave.streaming import ingest, state
from chronoweave.streaming import windows as swindows
from chronoweave.streaming import words as swords
from chronoweave.streaming.runs import run_available
from tests.conftest import rows_of


def _split(src_file, out_dir, name, parts, order):
    """Write the table as `parts` files, in `order`, named so a file stream picks them up in turn."""
    table = pq.read_table(src_file).sort_by([(order, "ascending")])
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"{name}-{i:03d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
        paths.append(path)
    return paths


def _same(a, b):
    cols = a.columns
    assert rows_of([r.asDict() for r in a.collect()], cols) == rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


def test_running_word_count_stream_matches_batch(spark, sf0001):
    feed = tempfile.mkdtemp(prefix="words-")
    _split(f"{sf0001}/word_lines.parquet", feed, "word_lines", 3, "seq")
    out = os.path.join(feed, "_out")
    lines = stream_table(spark, feed, "word_lines", max_files_per_trigger=1)
    run_available(swords.running_counts_stream(lines), os.path.join(feed, "_ckpt"), fmt="parquet", path=out)
    _same(words.word_count_running(spark, sf0001), spark.read.parquet(out))


def test_resumable_word_count_survives_restarts(spark, sf0001):
    staged = tempfile.mkdtemp(prefix="staged-")
    chunks = _split(f"{sf0001}/word_lines.parquet", staged, "word_lines", 3, "seq")
    feed = tempfile.mkdtemp(prefix="feed-")
    out, ckpt = os.path.join(feed, "_totals"), os.path.join(feed, "_ckpt")
    for chunk in chunks:
        os.link(chunk, os.path.join(feed, os.path.basename(chunk)))
        swords.resume_word_count(spark, feed, out, ckpt)
    swords.resume_word_count(spark, feed, out, ckpt)
    _same(words.word_count_totals(spark, sf0001), swords.read_totals(spark, out))


def test_stream_ingest_matches_batch_and_restarts_cleanly(spark, sf0001):
    feed = tempfile.mkdtemp(prefix="lines-")
    _split(f"{sf0001}/event_lines.parquet", feed, "event_lines", 2, "log_time")
    table, quarantine, ckpt = (os.path.join(feed, d) for d in ("_table", "_quarantine", "_ckpt"))
    ingest.ingest_event_lines(spark, feed, table, quarantine, ckpt)
    ingest.ingest_event_lines(spark, feed, table, quarantine, ckpt)
    _same(records.event_line_ingest(spark, sf0001), ingest.read_batches(spark, table))
    _same(records.event_line_rejects(spark, sf0001), ingest.read_batches(spark, quarantine))


def test_window_stats_stream_one_row_per_batch(spark):
    # made-up events, one per file, sent in time order
    feed = tempfile.mkdtemp(prefix="win-")
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    rows = [(1, 1000), (1, 5000), (1, 10000), (2, 9999), (1, 40000), (1, 70001), (3, 500_000)]
    schema = pa.schema([(f.name, t) for f, t in zip(SCHEMAS["user_events"].fields,
                        [pa.int32(), pa.int64(), pa.timestamp("us", "UTC"), pa.int64(), pa.string(), pa.int64(),
                         pa.string(), pa.int32()])])
    for i, (guid, ts) in enumerate(sorted(rows, key=lambda r: r[1])):
        batch = pa.table([[0], [i], [base + dt.timedelta(seconds=i)], [guid], ["e01"], [ts], ["p"], [ts]],
                         schema=schema)
        path = os.path.join(feed, f"user_events-{i:03d}.parquet")
        pq.write_table(batch, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    out = swindows.run_user_window_stats(spark, feed, os.path.join(feed, "_out"), os.path.join(feed, "_ckpt"),
                                         max_files_per_trigger=1)
    got = {(r.guid, int(r.window_start.timestamp())): (r.events, r.avg_duration_ms, list(r.top2_duration_ms))
           for r in out.filter(F.col("guid") < 3).collect()}
    assert got[(1, -20)] == (2, 3000.0, [5000, 1000])
    assert got[(1, -10)] == (3, 16000 / 3, [10000, 5000])
    assert got[(1, 0)] == (3, 16000 / 3, [10000, 5000])
    assert got[(1, 10)] == (1, 10000.0, [10000])
    assert got[(2, 0)] == (1, 9999.0, [9999])
    assert got[(1, 60)] == (1, 70001.0, [70001])


def test_expiring_list_stream_matches_batch(spark, sf0001):
    changes = (stream_table(spark, sf0001, "status_updates")
               .withWatermark("change_time", "1 hour").dropDuplicates(["seq", "change_time"]))
    proc = state.ExpiringList("id", ["seq"], "change_time", "status", 5000)
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("id", T.LongType()),
                           T.StructField("change_time", T.TimestampType()),
                           T.StructField("burst_start", T.TimestampType()),
                           T.StructField("history", T.StringType())])
    out_dir = tempfile.mkdtemp(prefix="ttl-")
    stream = state.keyed_state_stream(changes.select("seq", "id", "change_time", "status"), ["id"], proc, schema)
    run_available(stream, os.path.join(out_dir, "c"), fmt="parquet", path=os.path.join(out_dir, "o"))
    _same(status.status_flap_ttl(spark, sf0001), spark.read.parquet(os.path.join(out_dir, "o")))


@pytest.mark.parametrize("shards", [("shard >= 4", "shard < 4"), ("offset % 2 = 0", "offset % 2 = 1", "shard = 1")])
def test_keyed_sessions_are_whole_however_the_log_arrives(spark, sf0001, tmp_path, shards):
    from chronoweave.plans import udfs

    log = spark.read.parquet(f"{sf0001}/user_events.parquet")
    for part in shards:
        log.filter(part).coalesce(1).write.mode("append").parquet(str(tmp_path / "in/user_events.parquet"))
        got = udfs.udf_keyed_stateful(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    _same(windows.arrival_sessions(spark, sf0001), got)


def test_sessions_are_made_from_one_row_per_key():
    batches = [pa.RecordBatch.from_pydict({"k": keys, "t": times}) for keys, times in [([7, 8, 7], [30, 10, 20]), ([None, 7], [5, 40])]]
    rows = [r for batch in state._times_by_key(iter(batches)) for r in batch.to_pylist()]
    assert sorted((r["k"] or 0, sorted(r["t"])) for r in rows) == [(0, [5]), (7, [20, 30, 40]), (8, [10])]


def test_timer_removes_only_the_state_of_idle_keys():
    from types import SimpleNamespace

    timers, cleared = [], []
    sessions = state.GapSessions("k", "t", 10, keep_ms=100)
    sessions.handle = SimpleNamespace(registerTimer=timers.append)
    sessions.sessions = SimpleNamespace(exists=lambda: True, get=lambda: ([0, 500], [20, 530], [2, 3], 1), clear=lambda: cleared.append(1))
    for now in (600, 700):
        assert not list(sessions.handleExpiredTimer(("a",), SimpleNamespace(getCurrentProcessingTimeInMs=lambda: now), None))
    assert timers == [700] and cleared == [1]


def test_count_windows_stream_matches_batch(spark, sf0001):
    from pyspark.sql import types as T

    from chronoweave.plans import sensors

    feed = tempfile.mkdtemp(prefix="cw-")
    _split(f"{sf0001}/sensor_readings.parquet", feed, "sensor_readings", 3, "seq")
    readings = stream_table(spark, feed, "sensor_readings", max_files_per_trigger=1)
    schema = T.StructType([T.StructField("sensor_id", T.StringType()), T.StructField("window_id", T.LongType()),
                           T.StructField("first_seq", T.LongType()), T.StructField("last_seq", T.LongType()),
                           T.StructField("avg_temperature", T.DoubleType()),
                           T.StructField("max_temperature", T.DoubleType())])
    stream = state.keyed_state_stream(readings, ["sensor_id"], state.CountWindows("sensor_id", "seq", "temperature", 10),
                                      schema)
    run_available(stream, os.path.join(feed, "_c"), fmt="parquet", path=os.path.join(feed, "_o"))
    _same(sensors.sensor_count_windows(spark, sf0001), spark.read.parquet(os.path.join(feed, "_o")))


def test_lateness_stream_one_row_per_batch_matches_batch(spark):
    from chronoweave.streaming.lateness import lateness_firings_stream

    # made-up events of one kind, one file each; the last two close the open windows
    times = [1000, 9999, 10000, 2000, 11999, 3000, 12000, 4000, 100_000, 100_001]
    feed = tempfile.mkdtemp(prefix="late-")
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    schema = pa.schema([("shard", pa.int32()), ("offset", pa.int64()), ("log_time", pa.timestamp("us", "UTC")),
                        ("event_name", pa.string()), ("ts_ms", pa.int64()), ("duration_ms", pa.int32())])
    for i, ts in enumerate(times):
        path = os.path.join(feed, f"ev-{i:03d}.parquet")
        pq.write_table(pa.table([[0], [i + 1], [base + dt.timedelta(seconds=i)], ["e01"], [ts], [i + 1]],
                                schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    events = (spark.readStream.schema("shard int, offset long, log_time timestamp, event_name string, ts_ms long, "
                                      "duration_ms int").option("maxFilesPerTrigger", 1).parquet(feed))
    fired = lateness_firings_stream(events, ["event_name"], "ts_ms", "duration_ms", ["log_time", "shard", "offset"],
                                    ["offset"], 10_000, 2_000)
    run_available(fired, os.path.join(feed, "_c"), fmt="parquet", path=os.path.join(feed, "_o"))
    got = sorted((int(r.window_start.timestamp()), r.kind, r.fire_offset, r.rows, r.total)
                 for r in spark.read.parquet(os.path.join(feed, "_o")).collect() if r.window_start.timestamp() < 90)
    assert got == sorted([(0, "on_time", None, 2, 3), (0, "late", 4, 3, 7), (0, "late", 6, 4, 13),
                          (0, "too_late", 8, None, None), (10, "on_time", None, 3, 15)])


@pytest.mark.parametrize("keep_ms,expected", [
    (None, [(0, "early", 3, 2), (0, "early", 5, 3), (0, "on_time", None, 3), (10, "on_time", None, 1)]),
    (5000, [(0, "early", 3, 2), (0, "early", 5, 1), (0, "on_time", None, 1), (10, "on_time", None, 1)]),
])
def test_marker_trigger_stream_one_row_per_batch(spark, keep_ms, expected):
    from chronoweave.streaming.lateness import marker_trigger_stream

    # made-up events of one user, one file each; the last two close the open windows
    rows = [(1000, "e01"), (2000, "e01"), (3000, "e0x"), (6000, "e01"), (7000, "E0X"), (10000, "e01"),
            (100_000, "e01"), (100_001, "e01")]
    feed = tempfile.mkdtemp(prefix="mark-")
    base = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
    schema = pa.schema([("shard", pa.int32()), ("offset", pa.int64()), ("log_time", pa.timestamp("us", "UTC")),
                        ("guid", pa.int64()), ("event_name", pa.string()), ("ts_ms", pa.int64()),
                        ("duration_ms", pa.int32())])
    for i, (ts, name) in enumerate(rows):
        path = os.path.join(feed, f"ev-{i:03d}.parquet")
        pq.write_table(pa.table([[0], [i + 1], [base + dt.timedelta(seconds=i)], [1], [name], [ts], [1]],
                                schema=schema), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    events = (spark.readStream.schema("shard int, offset long, log_time timestamp, guid long, event_name string, "
                                      "ts_ms long, duration_ms int").option("maxFilesPerTrigger", 1).parquet(feed)
              .withColumn("marker", F.coalesce(F.lower("event_name") == "e0x", F.lit(False))))
    fired = marker_trigger_stream(events, ["guid"], "ts_ms", "duration_ms", ["log_time", "shard", "offset"],
                                  ["offset"], "marker", 10_000, 2_000, keep_ms=keep_ms)
    run_available(fired, os.path.join(feed, "_c"), fmt="parquet", path=os.path.join(feed, "_o"))
    got = sorted((int(r.window_start.timestamp()), r.kind, r.fire_offset, r.rows)
                 for r in spark.read.parquet(os.path.join(feed, "_o")).collect() if r.window_start.timestamp() < 90)
    assert got == sorted(expected)


def test_dedup_log_table_survives_restarts(spark, sf0001):
    from chronoweave.plans import records
    from chronoweave.streaming import tables

    staged = tempfile.mkdtemp(prefix="staged-log-")
    chunks = _split(f"{sf0001}/user_events.parquet", staged, "user_events", 3, "log_time")
    feed = tempfile.mkdtemp(prefix="log-")
    out, ckpt = os.path.join(feed, "_table"), os.path.join(feed, "_ckpt")
    for chunk in chunks:
        os.link(chunk, os.path.join(feed, os.path.basename(chunk)))
        tables.dedup_log_to_table(spark, feed, out, ckpt)
    tables.dedup_log_to_table(spark, feed, out, ckpt)
    _same(records.event_replay_dedup(spark, sf0001), tables.read_batch_table(spark, out))


def test_enrichment_reloads_the_dimension_per_batch(spark, sf0001):
    from chronoweave.operators.enrich import latest_versions
    from chronoweave.plans import enrichment
    from chronoweave.sources.tables import load_table
    from chronoweave.streaming import tables

    feed = tempfile.mkdtemp(prefix="facts-")
    _split(f"{sf0001}/user_events.parquet", feed, "user_events", 2, "log_time")
    facts = (stream_table(spark, feed, "user_events", max_files_per_trigger=1)
             .withWatermark("log_time", "1 hour").dropDuplicates(["shard", "offset", "log_time"])
             .select("shard", "offset", "guid", "event_name", "ts_ms"))
    loads = []

    def load_latest(session):
        loads.append(1)
        return latest_versions(load_table(session, sf0001, "profile_updates"), "user_id", "seq",
                               ["gender", "city", "age"])

    out = os.path.join(feed, "_out")
    tables.enrich_with_reloaded_dimension(facts, load_latest, "guid", "user_id", ["gender", "city", "age"], out,
                                          os.path.join(feed, "_ckpt"))
    assert len(loads) >= 2
    _same(enrichment.event_enrich_snapshot(spark, sf0001), tables.read_batch_table(spark, out))


def test_sensor_ingest_stream_matches_table(spark, sf0001):
    from chronoweave.plans import sensors

    out = tempfile.mkdtemp(prefix="sensors-")
    run_available(sensors.sensor_ingest_stream(spark, sf0001), os.path.join(out, "c"), fmt="parquet",
                  path=os.path.join(out, "o"))
    _same(sensors.sensor_ingest(spark, sf0001), spark.read.parquet(os.path.join(out, "o")))


def test_word_count_recovers_from_a_crash_mid_batch(spark, sf0001):
    from chronoweave.plans import words
    from chronoweave.streaming.words import TotalsSink, read_totals, totals_stream

    class CrashAfterWrite(TotalsSink):
        """A sink that fails once, after writing batch 1, as a lost executor would leave it."""

        crashed = False

        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            if batch_id == 1 and not CrashAfterWrite.crashed:
                CrashAfterWrite.crashed = True
                raise RuntimeError("made-up crash for the test")

    feed = tempfile.mkdtemp(prefix="crash-")
    _split(f"{sf0001}/word_lines.parquet", feed, "word_lines", 3, "seq")
    out, ckpt = os.path.join(feed, "_totals"), os.path.join(feed, "_ckpt")
    lines = stream_table(spark, feed, "word_lines", max_files_per_trigger=1)
    with pytest.raises(Exception):
        run_available(totals_stream(lines), ckpt, foreach_batch=CrashAfterWrite(out), output_mode="update")
    lines = stream_table(spark, feed, "word_lines", max_files_per_trigger=1)
    run_available(totals_stream(lines), ckpt, foreach_batch=TotalsSink(out), output_mode="update")
    _same(words.word_count_totals(spark, sf0001), read_totals(spark, out))
