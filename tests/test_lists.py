"""Lists built in blocks, eviction of long windows, and list state that expires without another row."""

import datetime as dt
import random
import time

import pytest
from pyspark.sql import functions as F

from chronoweave.operators.firings import evicting_marker_firings
from chronoweave.operators.state import expiring_lists, running_concat
from chronoweave.streaming import state
from chronoweave.streaming.runs import run_available

START = dt.datetime(2026, 5, 4, tzinfo=dt.timezone.utc)
SCHEMA = "seq long, id long, t timestamp, v string"


@pytest.fixture(scope="module")
def changes():
    """One id with most rows, a null id, and null and empty values."""
    rng = random.Random(7)
    rows, now = [], START
    for seq in range(300):
        now += dt.timedelta(microseconds=rng.choice([10, 900_000, 4_999_999, 5_000_000]))
        rows.append((seq, rng.choice([1, 1, 1, 1, 2, None]), now, rng.choice(["a", "bc", "", None])))
    return rows


@pytest.mark.parametrize("block_rows", [1, 7, 1000])
def test_lists_are_the_same_for_any_block_size(spark, changes, block_rows):
    histories, bursts, last = {}, {}, {}
    expected, expected_bursts = [], []
    for seq, key, t, v in changes:
        seen = histories.setdefault(key, [])
        if key in last and t - last[key] >= dt.timedelta(seconds=5):
            bursts[key] = []
        burst = bursts.setdefault(key, [])
        last[key] = t
        if v is not None:
            seen.append(v)
            burst.append(v)
        expected.append((seq, "|".join(seen), len(seen)))
        expected_bursts.append((seq, "|".join(burst)))
    df = spark.createDataFrame(changes, SCHEMA)
    got = running_concat(df, ["id"], ["seq"], "v", out="h", items="n", sep="|", block_rows=block_rows)
    assert got.columns == ["seq", "id", "t", "v", "h", "n"]
    assert [tuple(r) for r in got.select("seq", "h", "n").orderBy("seq").collect()] == expected
    lists = expiring_lists(df, ["id"], ["seq"], "t", 5, "v", out="h", sep="|", block_rows=block_rows)
    assert [tuple(r) for r in lists.select("seq", "h").orderBy("seq").collect()] == expected_bursts


def test_eviction_takes_time_in_proportion_to_a_windows_rows(spark):
    """A window of one user where every second row fires: rescanning the kept rows each time would take hours."""
    n = 400_000
    window = [F.timestamp_millis(F.lit(0)).alias("window_start"), F.timestamp_millis(F.lit(10 * n)).alias("window_end")]
    rows = spark.range(n).select(F.lit(1).alias("guid"), F.col("id").alias("seq"), F.col("id").alias("ts_ms"), F.lit(2).alias("v"),
                                 F.lit(None).cast("long").alias("clock_ms"), *window)
    began = time.monotonic()
    fired = evicting_marker_firings(rows, ["guid"], ["seq"], "ts_ms", "v", F.col("seq") % 2 == 1, n // 2, ["seq"])
    last = fired.groupBy("kind").agg(F.count("*"), F.max_by("rows", "fire_seq"), F.max_by("total", "fire_seq")).collect()
    # The last marker has time n - 1 and removes what is n / 2 or more older; every second row left is no marker.
    assert {tuple(r) for r in last if r.kind == "early"} == {("early", n // 2, n // 4, n // 2)}
    assert fired.filter("kind = 'on_time'").count() == 1
    assert time.monotonic() - began < 120


def test_a_quiet_ids_list_leaves_the_state_store(spark, tmp_path):
    source, checkpoint = str(tmp_path / "in"), str(tmp_path / "c")
    processor = state.ExpiringList("id", ["seq"], "t", "v", 5000, timers=True)

    def deliver(*rows):
        data = [(seq, key, START + dt.timedelta(seconds=at), v) for seq, key, at, v in rows]
        spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(SCHEMA).parquet(source).withWatermark("t", "1 second")
        lists = state.keyed_state_stream(stream, ["id"], processor, "seq long, id long, t timestamp, burst_start timestamp, history string",
                                         time_mode="EventTime")
        run_available(lists, checkpoint, fmt="parquet", path=str(tmp_path / "o"))
        held = spark.read.format("statestore").option("stateVarName", "items").load(checkpoint)
        return {r.id for r in held.select("key.id").collect()}

    assert deliver((1, 1, 0, "a"), (2, 2, 0, "x"), (3, 1, 1, "b")) == {1, 2}
    assert deliver((4, 2, 4.5, "y")) == {1, 2}
    assert deliver((5, 2, 9, "z")) == {2}  # id 1 has no further row
    assert deliver((6, 1, 10, "c")) == {1, 2}
    got = spark.read.parquet(str(tmp_path / "o")).orderBy("seq")
    assert [r.history for r in got.collect()] == ["a", "x", "ab", "xy", "xyz", "c"]
