"""Quality by importance resampling: keep the documents that look drawn from known good text.

Two generative models of hashed n-grams, one of good text and one of the whole corpus, give each document
a weight: how much likelier the first makes it.  Gumbel noise added to the logarithm of
the weight turns "take the k largest" into a sample without replacement by weight.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.common import labelled_sample, per_text, saved, table

#: Hash buckets for n-grams of characters, and as many for those of words.
BUCKETS = 1 << 13
#: N-grams of raw text that the model of good text starts from, so a small sample doesn't speak against rare ones.
PRIOR = BUCKETS
#: Labelled documents that the model of good text is fitted on, at most.
TARGET_DOCS = 5000


def ngram_buckets(text: str | None) -> np.ndarray:
    """Buckets of all character trigrams and word pairs of a text.

    A pair is hashed by the difference of its words' hashes, so a word followed by itself is
    one and the same n-gram whatever the word.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), "<u4").astype("u8")
    words = np.fromiter(map(zlib.crc32, data.split()), "u8")
    chars = (points[:-2] * np.uint64(0x9E3779B97F4A7C15)) ^ (points[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ (points[2:] * np.uint64(0x165667B19E3779F9))
    pairs = np.diff(words) * np.uint64(0x9E3779B97F4A7C15)
    return np.concatenate([chars >> np.uint64(51), (pairs >> np.uint64(51)) + np.uint64(BUCKETS)]).astype("i4")


def ngram_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all rows of column text, added up within tasks first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * BUCKETS, "i8")
        for batch in batches:
            for text in batch.column(0).to_numpy(zero_copy_only=False):
                counts += np.bincount(ngram_buckets(text), minlength=len(counts))
        found = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": found, "n": counts[found]})

    total = np.zeros(2 * BUCKETS)
    for row in texts.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """By bucket, the log of its probability in target text over that in raw text; both are smoothed alike."""
    found = np.zeros(len(target))
    for part in (slice(0, BUCKETS), slice(BUCKETS, None)):
        share = (raw[part] + 1) / (raw[part] + 1).sum()
        found[part] = np.log((target[part] + PRIOR * share) / (target[part].sum() + PRIOR) / share)
    return found


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """Column: log of the importance weight of a whole text; 0 for null texts and those too short for an n-gram."""

    def make():
        return lambda texts: pa.array(np.array([ratios[ngram_buckets(t)].sum() for t in texts], float))

    return per_text(make, "double")(text)


def gumbel(*keys: Column) -> Column:
    """Column: Gumbel noise that depends on ``keys`` alone, so a repeated task draws the same."""
    uniform = (F.shiftrightunsigned(F.xxhash64(*keys, F.lit("gumbel")), 11) + 0.5) / F.lit(float(1 << 53))
    return -F.log(-F.log(uniform))


def kth_largest(values: DataFrame, k: int, most: int = 10_000) -> float:
    """The k-th largest value of the only column, exactly, by counting in ever finer bins; no sort, no large collect."""
    (name,) = values.columns
    col = F.col(name)
    low, high, n = values.agg(F.min(col), F.max(col), F.count(col)).first()
    if not 1 <= k <= (n or 0):
        raise ValueError(f"k is {k}, with {n} values")
    while n > most and high > low:
        place = F.least(F.floor((col - low) / ((high - low) / 1000)), F.lit(999))
        bins = values.filter(col.between(low, high)).groupBy(place.alias("bin")) \
            .agg(F.count(col).alias("n"), F.min(col).alias("low"), F.max(col).alias("high")).collect()
        for row in sorted(bins, key=lambda r: -r["bin"]):
            if k <= row["n"]:
                low, high, n = row["low"], row["high"], row["n"]
                break
            k -= row["n"]
    if high == low:
        return high
    return sorted((r[0] for r in values.filter(col.between(low, high)).collect()), reverse=True)[k - 1]


def resample(docs: DataFrame, ratios: np.ndarray, share: float) -> tuple[Column, float]:
    """The key to sample by, a column over ``docs``, and its threshold: rows from there on are the sample.

    The sample has ``share`` of all rows, by importance weight without replacement; rows with equal keys
    stay or go together, so repeated rows can make it a little larger.
    """
    key = log_weight(F.col("text"), ratios) + gumbel(F.col("doc_id"))
    keys = saved(docs.select(key.alias("key")))
    n = keys.count()
    return key, kth_largest(keys, min(n, max(1, round(share * n)))) if n else 0.0


def train(docs: DataFrame, labels: DataFrame, target_docs: int = TARGET_DOCS) -> tuple[np.ndarray, float]:
    """Log ratios of good text to the whole corpus, and the share of good documents among all labelled ones.

    Good text is at most ``target_docs`` documents labelled with quality 1.  Without any
    the ratios are zero and the share is one.
    """
    good = labelled_sample(docs, labels, "quality", target_docs).filter("label = 1")
    share = labels.filter("quality in (0, 1)").agg(F.avg("quality")).first()[0]
    target = ngram_counts(good)
    return (log_ratios(target, ngram_counts(docs)), share) if target.sum() else (np.zeros(2 * BUCKETS), 1.0)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that importance resampling keeps, all columns as they are."""
    key, threshold = resample(docs, *train(docs, labels))
    return docs.filter(key >= threshold)


def resampled_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the log of its importance weight, its sampling key, and whether the sample keeps it."""
    docs = table(spark, base_dir, "documents")
    ratios, share = train(docs, table(spark, base_dir, "labels"))
    scored = saved(docs.select("doc_id", log_weight(F.col("text"), ratios).alias("log_weight"))
                   .withColumn("sample_key", F.col("log_weight") + gumbel(F.col("doc_id"))))
    n = scored.count()
    threshold = kth_largest(scored.select("sample_key"), max(1, round(share * n))) if n else 0.0
    return scored.withColumn("kept", F.col("sample_key") >= threshold)
