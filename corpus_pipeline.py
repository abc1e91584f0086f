"""From raw documents to packed training sequences, in stages that each read what the one before wrote.

Every stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return the columns
of ``documents``.  ``sf_dir`` gives access to the tables beside it, such as labels.  Null texts count as
empty throughout; an empty table passes through every stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.context import checkpoint_root
from chronoweave.llm import language, mixing, packing, quality, simhash
from chronoweave.llm.common import table
from chronoweave.llm.tokens import load_spec


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that importance resampling draws towards text labelled good."""
    return quality.keep_good(docs, table(spark, sf_dir, "labels"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, those where no learned language has a third of them, and those in other languages."""
    found = language.main_language(F.col("text"), language.train(docs))
    placed = docs.withColumn("_found", found).filter((F.col("_found.score") >= 1 / 3) & (F.col("_found.fit") >= language.LEAST_FIT))
    return placed.drop("_found")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: that with the smallest doc_id, if any has one."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin documents so that no source dominates, in random order."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in sequences of 1,024, with the pieces of documents they are made of."""
    return packing.pack(docs, load_spec())


STAGES = [
    ("quality", keep_good_text),
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; each result is written to the shared checkpoint folder."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = table(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
