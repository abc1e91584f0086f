"""Mixing sources to target weights by Poisson replication.

A source's repetition rate is its target share of the mixture over its share of the corpus.  Each
document is repeated as often as a Poisson variable of that mean says; the variable comes from inverting its
distribution at a hash of the document, so a repeated task or a rerun makes the same mixture.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.common import saved, table

#: Without given weights a source weighs its size to this power: below 1, small sources are repeated and large ones thinned.
FLATTEN = 0.7
#: Rates for so many sources are broadcast; more are joined by shuffle.
BROADCAST_SOURCES = 10_000


def uniform(*keys: Column) -> Column:
    """Column: a number in (0, 1) that depends on ``keys`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*keys), 11) + 0.5) / F.lit(float(1 << 53))


def poisson_steps(mean: Column) -> Column:
    """Column: the cumulative distribution of a Poisson variable at 0, 1, 2, ... until next to nothing is left.

    Terms are built from logarithms, so large means don't underflow.  Counts over nine standard deviations below the
    mean have next to no share and are not summed, so a large mean takes time in proportion to itself.
    """
    spread = 9 * F.sqrt(mean) + 20
    first, last = F.greatest(F.floor(mean - spread), F.lit(0)).cast("int"), F.ceil(mean + spread).cast("int")
    # The logarithm of first!, by Stirling's series.
    log_factorial = F.when(first > 0, first * F.log(first) - first + F.log(2 * math.pi * first) / 2 + 1 / (12 * first)).otherwise(0.0)
    log = F.when(first > 0, first * F.log(mean)).otherwise(0.0) - mean - log_factorial
    start = F.struct(log.alias("log"), F.array(F.exp(log)).alias("steps"))

    def add(acc: Column, k: Column) -> Column:
        log = acc["log"] + F.log(mean) - F.log(k)
        return F.struct(log.alias("log"), F.array_append(acc["steps"], F.element_at(acc["steps"], -1) + F.exp(log)).alias("steps"))

    summed = F.aggregate(F.sequence(first + 1, last), start, add, lambda acc: acc["steps"])
    return F.when(mean > 0, F.concat(F.array_repeat(F.lit(0.0), first), summed)).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: dict[str | None, float] | None = None, flatten: float = FLATTEN) -> DataFrame:
    """(source, rate): mean repetitions that bring each source to its target share of all characters.

    ``weights`` gives target shares, in any unit; sources not in it get none.  By default a source weighs its
    size to the power ``flatten``.  The mixture is about as large as the corpus.  Null is a source like any other.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + 1).alias("size"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        given = docs.sparkSession.createDataFrame([(name, float(w)) for name, w in weights.items()], "name string, weight double")
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").fillna(0.0, ["weight"])
    weighed = saved(weighed)
    total, weight = weighed.agg(F.sum("size"), F.sum("weight")).first()
    return weighed.select("source", (F.col("weight") / F.lit(float(weight or 1)) * F.lit(float(total or 0)) / F.col("size")).alias("rate"))


def replicate(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with column copies: how often the mixture has each row, 0 included.

    Repeated rows have the same number; rows of a source without a rate have none.
    """
    steps = saved(rates.select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps")))
    if steps.count() <= BROADCAST_SOURCES:
        steps = F.broadcast(steps)
    draw = uniform(F.col("doc_id"), F.lit(seed))
    copies = F.size(F.filter("_steps", lambda step: step <= draw))
    return docs.join(steps, F.col("source").eqNullSafe(F.col("_source")), "left") \
        .withColumn("copies", F.when(F.col("_steps").isNull(), 0).otherwise(copies)).drop("_source", "_steps")


def mix(docs: DataFrame, weights: dict[str | None, float] | None = None, seed: int = 0) -> DataFrame:
    """The mixture, in random order: each document as often as its draw says, all columns as they are.

    An empty table gives an empty mixture.  Columns named copies, _source or _steps in ``docs`` are not allowed to clash,
    so rows travel in a struct of their own.
    """
    slim = docs.select("doc_id", "source", "text", F.struct(*(docs[c] for c in docs.columns)).alias("_row"))
    drawn = replicate(slim, source_rates(docs, weights), seed).filter("copies > 0")
    copies = drawn.select("_row", F.explode(F.sequence(F.lit(1), "copies")).alias("_copy"))
    place = F.xxhash64("_row.doc_id", "_copy", F.lit(seed))
    return copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").select("_row.*")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The mixture of all documents, sources flattened: each document as often as drawn, in random order."""
    return mix(table(spark, base_dir, "documents"))
