"""File outputs: text folders, rolling hourly files and one folder per routed label.

Streaming writers here are ``foreachBatch`` functions.  ``foreachBatch`` is
at least once (a batch may be replayed after a failure), so every write is
keyed by the batch id and overwrites what a previous attempt of the same
batch wrote: replays change nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text(df: DataFrame, path: str, mode: str = "error") -> None:
    """Write one line per row (a single string column) into ``path``, one file per task.

    ``mode`` is ``error`` (fail and write nothing when the folder exists) or ``overwrite``.
    """
    if mode not in ("error", "overwrite"):
        raise ValueError("mode must be 'error' or 'overwrite'")
    df.write.mode("errorifexists" if mode == "error" else "overwrite").text(path)


def hour_bucket(ts) -> F.Column:
    """``yyyy-MM-dd--HH`` of a timestamp in UTC, whatever the session time zone."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    day = F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int"))
    hour = F.floor(F.pmod(ms, F.lit(86_400_000)) / F.lit(3_600_000)).cast("int")
    return F.concat(F.date_format(day, "yyyy-MM-dd"), F.lit("--"), F.lpad(hour.cast("string"), 2, "0"))


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


class HourlyFileWriter:
    """``foreachBatch`` writer of text lines into one folder per hour bucket.

    Each micro-batch is written to a staging folder, partitioned by bucket and
    rolled into part files of at most ``max_lines_per_file`` lines.  Completed
    files are then renamed into ``<out>/<bucket>/<prefix>-<batch>-<n><suffix>``.
    Readers of ``<out>`` never see a partial file, and a replayed batch
    rewrites the same names.
    """

    def __init__(self, out_dir: str, bucket_col: str = "bucket", line_col: str = "line",
                 prefix: str = "ha", suffix: str = ".hh", max_lines_per_file: int = 10_000):
        self.out_dir = out_dir
        self.bucket_col = bucket_col
        self.line_col = line_col
        self.prefix = prefix
        self.suffix = suffix
        self.max_lines = max_lines_per_file

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staging = os.path.join(self.out_dir, "_staging", f"batch-{batch_id}")
        (batch.select(F.col(self.bucket_col).alias("bucket"), F.col(self.line_col).alias("value"))
         .write.mode("overwrite").option("maxRecordsPerFile", self.max_lines)
         .partitionBy("bucket").text(staging))
        fs, root = _fs(spark, staging)
        jvm = spark._jvm
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not status.isDirectory() or not name.startswith("bucket="):
                continue
            bucket = name[len("bucket="):]
            target_dir = jvm.org.apache.hadoop.fs.Path(os.path.join(self.out_dir, bucket))
            fs.mkdirs(target_dir)
            parts = sorted(s.getPath().getName() for s in fs.listStatus(status.getPath())
                           if s.getPath().getName().startswith("part-"))
            for n, part in enumerate(parts):
                src = jvm.org.apache.hadoop.fs.Path(status.getPath(), part)
                dst = jvm.org.apache.hadoop.fs.Path(target_dir, f"{self.prefix}-{batch_id:08d}-{n:05d}{self.suffix}")
                if fs.exists(dst):
                    fs.delete(dst, False)
                fs.rename(src, dst)
        fs.delete(root, True)


def read_hourly_files(spark: SparkSession, out_dir: str, prefix: str = "ha", suffix: str = ".hh") -> DataFrame:
    """All completed lines with their bucket (the folder name)."""
    pattern = os.path.join(out_dir, "*", f"{prefix}-*{suffix}")
    lines = spark.read.text(pattern).withColumn("_file", F.input_file_name())
    bucket = F.element_at(F.split(F.col("_file"), "/"), -2)
    return lines.select(bucket.alias("bucket"), F.col("value").alias("line"))


class LabelFanout:
    """``foreachBatch`` writer of each label's rows into its own folder, from one pass.

    The labelled batch is computed once (persisted), then each label is written
    to ``<out>/<label>/batch=<id>``, overwriting an earlier attempt of the same batch.
    """

    def __init__(self, out_dir: str, labels: list[str], label_col: str = "label", fmt: str = "parquet"):
        self.out_dir = out_dir
        self.labels = labels
        self.label_col = label_col
        self.fmt = fmt

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for label in self.labels:
                path = os.path.join(self.out_dir, label, f"batch={batch_id}")
                (batch.filter(F.col(self.label_col) == F.lit(label)).drop(self.label_col)
                 .write.mode("overwrite").format(self.fmt).save(path))
        finally:
            batch.unpersist()


def read_fanout(spark: SparkSession, out_dir: str, labels: list[str], fmt: str = "parquet") -> DataFrame:
    """The label folders read back together, with the label column restored."""
    frames = []
    for label in labels:
        path = os.path.join(out_dir, label)
        frames.append(spark.read.format(fmt).option("basePath", path).load(path)
                      .drop("batch").withColumn("label", F.lit(label)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
