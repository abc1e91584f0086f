"""Restartable stream-to-table jobs: de-duplicated log tables and enrichment with a reloaded dimension.

Both write through ``foreachBatch`` under ``batch=<id>`` folders, replacing an
earlier attempt of the same batch, and resume from their checkpoints, so a
restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chronoweave.operators.enrich import enrich_latest
from chronoweave.sources.tables import stream_table
from chronoweave.streaming.replays import first_deliveries
from chronoweave.streaming.runs import run_available


class BatchTableSink:
    """``foreachBatch`` writer of each micro-batch (optionally transformed) to ``<out>/batch=<id>``."""

    def __init__(self, out_dir: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.out_dir = out_dir
        self.transform = transform

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.transform(batch) if self.transform else batch
        rows.write.mode("overwrite").parquet(os.path.join(self.out_dir, f"batch={batch_id}"))


def read_batch_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.option("basePath", out_dir).parquet(os.path.join(out_dir, "batch=*")).drop("batch")


def dedup_log_to_table(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> None:
    """Write each (shard, offset) of the event log once; rerun after a stop to continue."""
    log = first_deliveries(stream_table(spark, source_dir, "user_events", max_files_per_trigger=max_files_per_trigger))
    run_available(log, checkpoint, foreach_batch=BatchTableSink(out_dir))


def enrich_with_reloaded_dimension(facts: DataFrame, load_latest: Callable[[SparkSession], DataFrame],
                                   fact_key: str, dim_key: str, attrs: list[str], out_dir: str,
                                   checkpoint: str) -> None:
    """Enrich every micro-batch of ``facts`` with the dimension as loaded for that batch.

    ``load_latest`` is called once per micro-batch, so changes to the dimension
    are picked up while the stream runs; each fact is enriched with the version
    current when its batch ran.
    """

    def enrich(batch: DataFrame) -> DataFrame:
        return enrich_latest(batch, load_latest(batch.sparkSession), fact_key, dim_key, attrs)

    run_available(facts, checkpoint, foreach_batch=BatchTableSink(out_dir, enrich))
