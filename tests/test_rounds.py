"""Firings over rounds of a log against a record-at-a-time model, however the rounds are split into runs."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from chronoweave.sources.tables import ARRIVAL_ORDER
from chronoweave.streaming.rounds import RoundWindows

SCHEMA = "shard int, offset long, log_time timestamp, k string, ts_ms long, v int, round timestamp"
BASE = datetime.datetime(2026, 5, 4)


def rounds(seed):
    """Made-up rounds: shards move ahead unevenly, some records repeat in later rounds, users go quiet."""
    rng, out, offsets = random.Random(seed), [], [0, 0]
    for r in range(8):
        rows = []
        for shard in (0, 1):
            for _ in range(rng.randrange(0, 12)):
                t = None if rng.random() < 0.05 else r * 9000 + rng.randrange(-14000, 9000)
                rows.append((shard, offsets[shard], BASE + datetime.timedelta(milliseconds=len(out) * 9000 + offsets[shard]),
                             rng.choice(["a", "b", "b", f"only{r}", None]), t, rng.choice([None, 0, 5, 7]), BASE + datetime.timedelta(minutes=r)))
                offsets[shard] += 1
        if out:
            rows += [(*row[:6], BASE + datetime.timedelta(minutes=r)) for row in rng.sample(out[-1], len(out[-1]) // 3)]
        out.append(rows)
    return out


def model(rows_by_round, markers):
    fired, excluded, windows, seen, clock = [], [], {}, set(), None
    for rows in rows_by_round:
        fresh = sorted({r for r in rows if r[:2] not in seen and r[4] is not None}, key=lambda r: (r[2], r[0], r[1]))
        seen |= {r[:2] for r in rows}
        for shard, offset, _, k, t, v, _ in fresh:
            start = t - t % 10_000
            if clock is not None and clock >= start + 12_000:
                excluded.append((shard, offset))
                continue
            late, marker = clock is not None and clock >= start + 10_000, markers and k == "a"
            window = windows.setdefault((None if markers else k, start), [])
            if not marker:
                window.append((v, late))
            if marker or late:
                values = [x for x, _ in window if x is not None]
                fired.append((None if markers else k, start, "early" if marker else "late", shard, offset, len(window), sum(values) if values else None))
        clock = max([clock] * (clock is not None) + [r[4] for r in fresh], default=None)
    for (k, start), window in windows.items():
        on_time = [v for v, late in window if not late]
        if on_time:
            values = [v for v in on_time if v is not None]
            fired.append((k, start, "on_time", None, None, len(on_time), sum(values) if values else None))
    return sorted(fired, key=repr), sorted(excluded)


@pytest.mark.parametrize("markers, runs", [(False, [8]), (False, [1, 2, 5]), (True, [3, 5])])
def test_firings_equal_the_model(spark, tmp_path, markers, runs):
    made = rounds(225)
    windows = RoundWindows(f"{tmp_path}/out", "round", ["key"], ARRIVAL_ORDER, ["shard", "offset"], "ts_ms", "v", 10_000, 2000,
                           F.col("k") == "a" if markers else None)
    left = list(made)
    for n in runs:
        rows, left = sum(left[:n], []), left[n:]
        spark.createDataFrame(rows, SCHEMA).repartition(2).write.mode("append").parquet(f"{tmp_path}/log")
        log = spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/log")
        windows.run(log.withColumn("key", F.lit(None).cast("string") if markers else F.col("k")), f"{tmp_path}/checkpoint")
    fired, excluded = model(made, markers)
    got = windows.firings(spark).select("key", "start", "kind", "shard", "offset", "rows", "total").collect()
    assert sorted(map(tuple, got), key=repr) == fired
    assert {r["kind"] for r in got} == {"on_time", "late", "early"} - ({"early"} if not markers else set())
    assert sorted((r["shard"], r["offset"]) for r in windows.excluded(spark).collect()) == excluded and excluded
