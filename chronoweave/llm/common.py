"""What the corpus operators share: reading tables, cutting lineage, Python passes over texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.context import checkpoint_root


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the shared checkpoint folder, so lost executors cost no rerun."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def per_text(make: Callable[[], Callable[[list], pa.Array]], return_type: str) -> Callable[..., Column]:
    """A column function run in Python on Arrow batches of texts.

    ``make`` is called once per task and returns the function from a list of
    texts (or None) to an Arrow array of results, one for each.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of_texts = make()
        for texts in batches:
            yield of_texts(texts.to_numpy(zero_copy_only=False).tolist())

    return F.arrow_udf(run, return_type)


class Memo(dict):
    """Results of ``compute`` by word, filled on first use and emptied at ``most`` words to bound memory."""

    def __init__(self, compute: Callable, most: int = 200_000):
        super().__init__()
        self.compute, self.most = compute, most

    def __missing__(self, word):
        if len(self) >= self.most:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def fold(doc_id: Column, folds: int) -> Column:
    """The evaluation fold of a document: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int,
                    fits: Column | None = None) -> DataFrame:
    """Texts with a 0/1 label for fitting: at most ``per_class`` rows of each class, chosen by hash of the id.

    Ids are chosen from the slim label table first, so the join back to the texts
    broadcasts at most ``2 * per_class`` ids.  Rows with a null label are left out.
    """
    rows = labels.filter(F.col(label).isin(0, 1))
    if fits is not None:
        rows = rows.filter(fits)
    rows = rows.select(F.col("doc_id").alias("_id"), F.col(label).alias("label"))
    chosen = [rows.filter(F.col("label") == k).orderBy(F.xxhash64("_id"), "_id").limit(per_class) for k in (0, 1)]
    return docs.select("doc_id", "text").join(F.broadcast(chosen[0].union(chosen[1])), F.col("doc_id") == F.col("_id")) \
        .select("text", "label")
