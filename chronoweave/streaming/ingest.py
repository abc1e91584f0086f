"""Restartable stream ingest of raw event lines into a typed table and a quarantine table.

Lines are read as a stream with the declared schema, re-delivered copies are
dropped within the replay horizon, and each micro-batch writes its valid rows
and its rejects (with the reason) under ``batch=<id>``; a replayed batch
replaces its own earlier output, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from chronoweave.plans.records import parse_event_lines, rejected_event_lines, typed_event_lines
from chronoweave.sources.tables import stream_table
from chronoweave.streaming.replays import first_deliveries
from chronoweave.streaming.runs import run_available


class IngestSink:
    def __init__(self, table_dir: str, quarantine_dir: str):
        self.table_dir = table_dir
        self.quarantine_dir = quarantine_dir

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        parsed = parse_event_lines(batch).persist()
        try:
            typed_event_lines(parsed).write.mode("overwrite").parquet(
                os.path.join(self.table_dir, f"batch={batch_id}"))
            rejected_event_lines(parsed).write.mode("overwrite").parquet(
                os.path.join(self.quarantine_dir, f"batch={batch_id}"))
        finally:
            parsed.unpersist()


def ingest_event_lines(spark: SparkSession, source_dir: str, table_dir: str, quarantine_dir: str,
                       checkpoint: str) -> None:
    """Ingest every line file available now, then stop; rerun to continue."""
    lines = first_deliveries(stream_table(spark, source_dir, "event_lines"))
    run_available(lines, checkpoint, foreach_batch=IngestSink(table_dir, quarantine_dir))


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.option("basePath", folder).parquet(os.path.join(folder, "batch=*")).drop("batch")
