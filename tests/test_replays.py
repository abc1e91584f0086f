"""Re-delivered records on a stream: each offset comes out once, and full blocks cost next to nothing."""

import datetime
import random
from types import SimpleNamespace

import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from chronoweave.streaming import replays
from chronoweave.streaming.replays import FirstDeliveries, first_deliveries
from chronoweave.streaming.runs import run_available

SCHEMA = "shard int, offset long, at timestamp, big long, part double, name string, round long"


def record(shard, offset, round_):
    odd = offset % 3 == 0
    return (shard, offset, datetime.datetime(2026, 5, 4, 1, 2, 3, offset % 1000), None if odd else 2**60 + offset,
            None if odd else float("nan") if offset % 3 == 1 else 0.1, None if odd else f"ü{offset}", round_)


def deliver(spark, folder, records, name):
    spark.createDataFrame(records, SCHEMA).repartition(3).write.parquet(f"{folder}/in/{name}")
    stream = spark.readStream.schema(SCHEMA).parquet(f"{folder}/in/*")
    run_available(first_deliveries(stream, prefer="round", block=64), f"{folder}/checkpoint", fmt="parquet", path=f"{folder}/out")


def bitmaps(spark, folder):
    state = spark.read.format("statestore").option("stateVarName", "seen").load(f"{folder}/checkpoint")
    return {(r[0], r[1]): len(r[2]) for r in state.select("key.shard", "key._block", "value.bits").collect()}


def test_each_offset_once_and_full_blocks_shrink(spark, tmp_path):
    rng = random.Random(8)
    folder, expected = str(tmp_path), {}
    for run in range(3):
        # Offsets of this run in any order, some twice and in a later round, and copies from all earlier runs.
        fresh = [(s, o) for s in range(3) for o in range(run * 100, run * 100 + 100) if (s, o) != (2, 5)]
        again = rng.sample(sorted(expected), 50 if expected else 0)
        rows = [record(s, o, run * 10 + rng.randrange(3)) for s, o in fresh + fresh[::4] + again]
        for row in rows:
            key = row[:2]
            if key in fresh:
                expected[key] = min(expected.get(key, row), row, key=lambda r: r[6])
        rng.shuffle(rows)
        deliver(spark, folder, rows, f"run{run}")
    deliver(spark, folder, [record(2, 5, 99)], "a late one")
    expected[2, 5] = record(2, 5, 99)
    got = spark.read.parquet(f"{folder}/out").select(F.struct("*").alias("r")).collect()
    assert sorted(map(repr, (tuple(r["r"]) for r in got))) == sorted(map(repr, expected.values()))
    sizes = bitmaps(spark, folder)
    assert sizes == {(s, b): 0 if b < 4 else 8 for s in range(3) for b in range(5)}


def test_a_processor_is_handed_few_rows(spark):
    # Records of two shards alternate; each block of each shard makes one row.
    rows = [record(shard, offset, 1) for offset in range(2000) for shard in (0, 1)]
    parcels = replays.parcels(spark.createDataFrame(rows, SCHEMA).coalesce(1), block=500).select("shard", "_block").collect()
    assert sorted(map(tuple, parcels)) == [(shard, block) for shard in (0, 1) for block in range(4)]


def test_a_block_in_many_parcels_is_compared_few_times():
    compared = []

    class Counting(FirstDeliveries):
        def _first(self, records):
            compared.append(len(records))
            return super()._first(records)

    records = pa.table({"offset": [*range(64)] * 5, "round": [r for r in (3, 1, 2, 5, 4) for _ in range(64)]})
    parcels = [parcel for i in range(len(records)) for parcel in replays._packed(records.slice(i, 1))]
    processor = Counting(records.schema, "offset", 64, "round")
    processor.seen = SimpleNamespace(exists=lambda: False, update=lambda _: None)
    out = pd.concat(processor.handleInputRows((0, 0), iter([pd.DataFrame({"records": parcels})]), None))
    first = pa.Table.from_batches([replays._opened(parcel, records.schema) for parcel in out["records"]])
    assert sorted(first.to_pylist(), key=lambda r: r["offset"]) == [{"offset": i, "round": 1} for i in range(64)]
    assert sum(compared) <= 3 * len(records)
