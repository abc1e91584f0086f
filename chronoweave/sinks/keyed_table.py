"""A table with one row per key that batches update, each exactly once.

Rows lie in buckets by key, and a commit writes anew only the buckets it touches.  It becomes visible through one file, its
manifest, which names the folder of every bucket and the batches it applied.  Until that file is there readers see
the table as before, and a job that stopped on the way applies its batches again from the start; after, they are in the
ledger and are skipped.  So rows and ledger cannot disagree, without a database or a transaction manager.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MANIFEST = "version long, buckets map<string, string>, applied array<long>"


class KeyedTable:
    """Of all rows ever applied for a key, the one with the greatest ``order`` columns stays; nulls are least.

    :meth:`create` makes a table; the constructor opens one that is there.  Null keys are a key of their own.  There is one writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, keys: list[str], order: list[str], n_buckets: int = 16):
        self.spark, self.folder, self.schema = spark, folder.rstrip("/"), schema
        self.keys, self.order, self.n_buckets = keys, order, n_buckets

    @classmethod
    def create(cls, rows: DataFrame, folder: str, keys: list[str], order: list[str], n_buckets: int = 16) -> KeyedTable:
        table = cls(rows.sparkSession, folder, rows.schema, keys, order, n_buckets)
        table._publish(0, table._write(table._greatest(rows)), [])
        return table

    @staticmethod
    def exists(spark: SparkSession, folder: str) -> bool:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/manifests")
        return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)

    def read(self) -> DataFrame:
        """The rows as the last commit left them."""
        return self._rows(self._latest()["buckets"])

    def ledger(self) -> DataFrame:
        """(batch_id, version): every batch applied, and the commit that did."""
        return self._manifests().select(F.explode("applied").alias("batch_id"), "version")

    def batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """The ids as a table to join with; there may be too many for a condition."""
        return self.spark.createDataFrame([(list(batch_ids),)], "ids array<long>").select(F.explode("ids").alias("batch_id"))

    def apply(self, changes: DataFrame, batch_ids: Iterable[int]) -> bool:
        """Commit the rows of ``changes`` as those of ``batch_ids``, all or none; False if these batches were applied before.

        Some of the batches being in the ledger and others not is an error, as rows are not told apart here.
        """
        batch_ids = sorted(set(batch_ids))
        known = self.ledger().join(F.broadcast(self.batches(batch_ids)), "batch_id", "left_semi").count()
        if known == len(batch_ids):
            return False
        if known:
            raise ValueError("some of these batches were applied before; leave them out")
        latest = self._latest()
        fresh = self._greatest(changes.select(self.schema.names)).persist()
        try:
            touched = [str(r[0]) for r in fresh.select(self._bucket()).distinct().collect()]
            old = self._rows({b: path for b, path in latest["buckets"].items() if b in touched})
            written = self._write(self._greatest(old.unionByName(fresh))) if touched else {}
        finally:
            fresh.unpersist()
        self._publish(latest["version"] + 1, {**latest["buckets"], **written}, batch_ids)
        return True

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.n_buckets)).cast("int").alias("bucket")

    def _greatest(self, rows: DataFrame) -> DataFrame:
        """One row per key; a key with very many rows costs one row per task in the shuffle."""
        best = F.max_by(F.struct(*self.schema.names), F.struct(*self.order)).alias("best")
        return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in self.keys]).agg(best).select("best.*")

    def _rows(self, buckets: dict[str, str]) -> DataFrame:
        if not buckets:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.folder}/{path}" for path in buckets.values()])

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write the rows to a new folder, a file per bucket; return the path of each bucket written."""
        folder = f"rows/{uuid.uuid4().hex}"
        by_bucket = rows.withColumn("bucket", self._bucket()).repartition(self.n_buckets, "bucket")
        by_bucket.write.partitionBy("bucket").parquet(f"{self.folder}/{folder}")
        found = self._files(f"{self.folder}/{folder}")
        return {name.split("=")[1]: f"{folder}/{name}" for name in found if name.startswith("bucket=")}

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _store(self):
        return self._path(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _files(self, folder: str) -> list[str]:
        return [status.getPath().getName() for status in self._store().listStatus(self._path(folder))]

    def _manifests(self) -> DataFrame:
        return self.spark.read.schema(_MANIFEST).json(f"{self.folder}/manifests")

    def _latest(self) -> dict:
        name = max(n for n in self._files(f"{self.folder}/manifests") if n.endswith(".json"))
        return self.spark.read.schema(_MANIFEST).json(f"{self.folder}/manifests/{name}").first().asDict()

    def _publish(self, version: int, buckets: dict[str, str], applied: list[int]) -> None:
        """Make a commit visible: its manifest gets its name only when it is complete."""
        store, name = self._store(), f"{self.folder}/manifests/{version:012d}.json"
        hidden = self._path(f"{self.folder}/manifests/.{uuid.uuid4().hex}")
        out = store.create(hidden, False)
        out.write(bytearray(json.dumps({"version": version, "buckets": buckets, "applied": applied}).encode()))
        out.close()
        if store.exists(self._path(name)) or not store.rename(hidden, self._path(name)):
            raise RuntimeError(f"another writer has made version {version} of {self.folder}")
