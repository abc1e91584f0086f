"""Running streaming queries as restartable, bounded runs.

``availableNow`` processes everything available when the run starts, in as
many micro-batches as the source limits allow, then stops; restarting on the
same checkpoint resumes exactly where the last run ended.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from chronoweave.streaming.state import use_rocksdb_state


def run_available(stream: DataFrame, checkpoint: str, foreach_batch: Callable | None = None,
                  fmt: str | None = None, path: str | None = None, output_mode: str = "append",
                  partition_by: list[str] | None = None, timeout_s: int | None = None) -> None:
    """Process all currently available input on ``checkpoint`` and return when done, or fail after ``timeout_s``."""
    use_rocksdb_state(stream.sparkSession)  # state may outgrow an executor's memory
    # A log may come in very many small files; a task lists a share of them, not a single one.
    spark = stream.sparkSession
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
    query = writer.trigger(availableNow=True).start()
    try:
        if timeout_s is None:
            query.awaitTermination()
        elif not query.awaitTermination(timeout_s):
            raise TimeoutError(f"stream on {checkpoint} still running after {timeout_s} s")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
