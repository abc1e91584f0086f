"""Records survive any order of arrival, and odd text survives parsing."""

import os

from pyspark.sql import functions as F

from chronoweave.functions.text import split_fields, strict_long
from chronoweave.operators.state import expiring_lists
from chronoweave.operators.time import millis_to_time
from chronoweave.streaming.tables import dedup_log_to_table, read_batch_table


def test_shards_that_arrive_in_a_later_run_are_kept(spark, sf0001, tmp_path):
    log = spark.read.parquet(os.path.join(sf0001, "user_events.parquet"))
    feed, out, ckpt = (str(tmp_path / d) for d in ("feed", "out", "ckpt"))
    for run, part in enumerate((F.col("shard") >= 4, F.col("shard") < 4, F.col("shard") == 5)):  # the last is a replay
        log.filter(part).coalesce(1).write.parquet(f"{feed}/user_events-{run}.parquet")
        dedup_log_to_table(spark, feed, out, ckpt)
    assert read_batch_table(spark, out).count() == log.select("shard", "offset").distinct().count()


def test_newlines_and_extreme_numbers(spark):
    # Made-up fields: a newline beside a number, one at the end of a line, and the largest 64-bit time.
    row = spark.range(1).select(strict_long(F.lit("5\n")), strict_long(F.lit("+5")), split_fields(F.lit("a,,\n")),
                                millis_to_time(F.lit(2**63 - 1))).first()
    assert tuple(row) == (None, 5, ["a", "", "\n"], None)


def test_bursts_that_start_at_the_same_time(spark):
    rows = [(1, 1, 10, "a"), (1, 2, 4, "b"), (1, 3, 10, "c")]
    df = spark.createDataFrame(rows, "id long, seq long, s long, v string").withColumn("t", F.timestamp_seconds("s"))
    got = expiring_lists(df, ["id"], ["seq"], "t", 5, "v").orderBy("seq")
    assert [r["history"] for r in got.collect()] == ["a", "ab", "c"]
