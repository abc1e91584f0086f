"""Document fingerprints: bottom-k sketches of shingle hashes.

The k smallest distinct hashes of a text's shingles are a fair sample of them.  Two sketches estimate
resemblance (shared shingles over all), containment (the share of one text's shingles found in the other) and the number of
distinct shingles; sketches of parts merge into that of the whole.  All of it is Column
expressions, so it runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SHINGLE = 5
#: Hashes kept: the standard error of a resemblance is at most 0.5 / sqrt(K), here 0.044.
K = 128


def sketch(text: Column, shingle: int = SHINGLE, k: int = K) -> Column:
    """Column: up to ``k`` smallest distinct hashes of the ``shingle``-word shingles of a whole text, ascending.

    Words are lower-cased runs without white space.  A shorter text is one shingle; null and wordless
    texts have an empty sketch.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != "")

    def smallest(hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(hashes) - shingle, F.lit(0)))
        # Single elements, as a slice would copy the whole array for every shingle; past the end they are null and ignored.
        shingles = F.transform(starts, lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(shingle))))
        return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")) \
            .otherwise(F.slice(F.sort_array(F.array_distinct(shingles)), 1, k))

    # As a lambda's variable the word hashes are computed once, not again for every shingle.
    return F.element_at(F.transform(F.array(F.transform(words, lambda w: F.xxhash64(w))), smallest), 1)


def _union(a: Column, b: Column, k: int) -> Column:
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Column: estimated share of distinct shingles common to two texts, 0 to 1; two empty sketches are alike."""
    union = _union(a, b, k)
    shared = F.size(F.array_intersect(union, F.array_intersect(a, b)))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / F.greatest(F.size(union), F.lit(1)))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Column: estimated number of distinct shingles; exact below ``k``."""
    place = (F.element_at(F.when(F.size(a) == k, a), -1) / F.lit(2.0**64)) + 0.5  # of the largest hash among all
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / place)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Column: estimated share of the first text's distinct shingles that the second has; an empty text is contained."""
    union = distinct_shingles(_union(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), resemblance(a, b, k) * union / distinct_shingles(a, k)))


def merged(sketches: DataFrame, key: str, k: int = K) -> DataFrame:
    """(key, sketch): the sketch of each group's texts taken together, from column sketch of its parts.

    Only the ``k`` smallest hashes of a key leave a task, so a key with most of the rows is no burden.
    Groups without a single hash have an empty sketch.
    """
    hashes = sketches.select(key, F.explode_outer("sketch").alias("hash")).distinct()
    ranked = hashes.withColumn("rank", F.row_number().over(W.partitionBy(key).orderBy(F.col("hash").asc_nulls_last()))).filter(F.col("rank") <= k)
    return ranked.groupBy(key).agg(F.sort_array(F.collect_list("hash")).alias("sketch"))


def as_text(sketch: Column) -> Column:
    """Column: a sketch as hexadecimal digits, 16 for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")
