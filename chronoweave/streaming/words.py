"""Streaming word counts: a running count per token, and checkpointed totals that survive restarts.

Totals are kept in the streaming aggregation's checkpointed state.  Each
micro-batch's updated totals are written to ``<out>/batch=<id>``, replacing
an earlier attempt of the same batch, so the sink is idempotent; the current
total of a word is its row in the latest batch that updated it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chronoweave.operators.enrich import latest_versions
from chronoweave.plans.words import tokens
from chronoweave.sources.tables import stream_table
from chronoweave.streaming.runs import run_available
from chronoweave.streaming.state import RunningCount, keyed_state_stream


def running_counts_stream(lines: DataFrame) -> DataFrame:
    """For every token of a stream of lines, that word's running count, in (seq, pos) order."""
    toks = tokens(lines).withColumnRenamed("token", "word")
    schema = T.StructType([T.StructField("seq", T.LongType()), T.StructField("pos", T.IntegerType()),
                           T.StructField("word", T.StringType()), T.StructField("running_count", T.LongType())])
    return keyed_state_stream(toks, ["word"], RunningCount("word", ["seq", "pos"]), schema)


def totals_stream(lines: DataFrame) -> DataFrame:
    """Updated totals per word (emit in ``update`` mode)."""
    return tokens(lines).groupBy(F.col("token").alias("word")).agg(F.count(F.lit(1)).alias("count"))


class TotalsSink:
    """``foreachBatch`` writer of updated totals, keyed by batch id (replays overwrite)."""

    def __init__(self, out_dir: str):
        self.out_dir = out_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            os.path.join(self.out_dir, f"batch={batch_id}"))


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current total of every word: its row in the latest batch that updated it."""
    updates = spark.read.option("basePath", out_dir).parquet(os.path.join(out_dir, "batch=*"))
    return latest_versions(updates.select("word", "count", "batch_id"), "word", "batch_id").select("word", "count")


def resume_word_count(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str) -> None:
    """One run of the resumable word count: process the lines not yet seen, then stop.

    ``source_dir`` holds the line files (``word_lines*.parquet``); rerunning on the
    same checkpoint reads only files added since the last run.
    """
    run_available(totals_stream(stream_table(spark, source_dir, "word_lines")), checkpoint,
                  foreach_batch=TotalsSink(out_dir), output_mode="update")
