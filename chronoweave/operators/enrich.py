"""Enrichment of facts from a changing dimension (a changelog of versions).

* :func:`latest_versions` keeps the last version per key: one partially
  aggregated ``max_by``, so a key updated millions of times costs one row per
  map task before the shuffle.
* :func:`enrich_latest` joins facts to the latest versions.  The join is a
  plain equi-join: Catalyst and AQE broadcast the dimension only when its
  measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and fall
  back to a sort-merge join (with skew splitting) beyond it.
* :func:`enrich_as_of` gives each fact the version that had arrived before it,
  never revised later.  Facts and versions are merged into one arrival-ordered
  sequence per key and an ordered scan carries the latest version seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoweave.operators.scan import Prefix, ordered_scan


def latest_versions(changelog: DataFrame, key: str, order: str, columns: list[str] | None = None) -> DataFrame:
    """One row per ``key``: the version with the greatest ``order``; nulls are values too.

    ``columns`` limits the attributes carried (the key and order are always kept),
    so the scan reads only what the caller needs.
    """
    cols = list(dict.fromkeys([key, order] + list(columns))) if columns else list(changelog.columns)
    best = changelog.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_v"))
    return best.select("_v.*")


def enrich_latest(facts: DataFrame, latest: DataFrame, fact_key: str, dim_key: str, attrs: list[str],
                  matched: str | None = "matched") -> DataFrame:
    """Left-join each fact to its key's latest version; unmatched facts keep null attributes."""
    dim = latest.select(F.col(dim_key).alias("_dim_key"), *[F.col(a) for a in attrs],
                        F.lit(True).alias("_matched"))
    out = facts.join(dim, facts[fact_key] == dim["_dim_key"], "left").drop("_dim_key")
    if matched:
        out = out.withColumn(matched, F.coalesce(F.col("_matched"), F.lit(False)))
    return out.drop("_matched")


def split_matched(enriched: DataFrame, matched: str = "matched") -> tuple[DataFrame, DataFrame]:
    """The main output (facts with a version) and the side output (facts without)."""
    return enriched.filter(F.col(matched)), enriched.filter(~F.col(matched))


def enrich_as_of(facts: DataFrame, versions: DataFrame, fact_key: str, fact_time: str, fact_ids: list[str],
                 dim_key: str, dim_time: str, dim_seq: str, attrs: list[str], out_seq: str = "version_seq",
                 num_partitions: int | None = None) -> DataFrame:
    """Give each fact the version with the greatest ``dim_seq`` among those of its key
    whose ``dim_time`` is at or before the fact's ``fact_time``.

    A version arriving at the same instant as a fact counts as earlier.  Facts
    without a candidate get null attributes.  ``fact_ids`` must identify a fact.
    The scan carries the chosen version's attributes with it (an argmax over
    ``dim_seq``), so no join back to the changelog is needed and a hot key's
    current version cannot skew one.
    """
    fact_cols = facts.columns
    tagged_facts = facts.select(
        F.col(fact_key).alias("_key"), F.col(fact_time).alias("_t"), F.lit(1).alias("_tag"),
        *[F.col(c).cast("bigint").alias(f"_id{i}") for i, c in enumerate(fact_ids)],
        F.lit(None).cast("bigint").alias("_vseq"),
        *[F.lit(None).cast(versions.schema[a].dataType).alias(f"_a_{a}") for a in attrs],
        F.struct(*[F.col(c) for c in fact_cols]).alias("_fact"))
    tagged_versions = versions.select(
        F.col(dim_key).alias("_key"), F.col(dim_time).alias("_t"), F.lit(0).alias("_tag"),
        *[F.col(dim_seq).cast("bigint").alias(f"_id{i}") if i == 0 else F.lit(0).cast("bigint").alias(f"_id{i}")
          for i in range(len(fact_ids))],
        F.col(dim_seq).cast("bigint").alias("_vseq"),
        *[F.col(a).alias(f"_a_{a}") for a in attrs],
        F.lit(None).cast(tagged_facts.schema["_fact"].dataType).alias("_fact"))
    merged = tagged_facts.unionByName(tagged_versions)
    order = ["_t", "_tag"] + [f"_id{i}" for i in range(len(fact_ids))]
    carry = tuple(f"_a_{a}" for a in attrs)
    scanned = ordered_scan(merged, order, [Prefix(out_seq, "argmax", "_vseq", carry=carry)], keys=["_key"],
                           num_partitions=num_partitions)
    return scanned.filter(F.col("_tag") == 1).select(
        "_fact.*", F.col(out_seq), *[F.col(f"{out_seq}__a_{a}").alias(a) for a in attrs])
