"""Compression of vectors to short codes: each part of a vector becomes the number of its codebook's nearest entry.

Components are scaled to integers, so results do not depend on the order of sums.  Within a batch, the distinct parts
of one position form a trie: parts in lexicographic order, each prefix a node.  A traversal carries the
squared distances from a node's prefix to all entries, so parts that begin alike share that work; leaves
take the nearest entry, and their weight is the number of vectors that have the part.  Codebooks are the only thing
that tasks exchange: sums per entry come back, new entries go out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.common import saved, table

PARTS = 16
ENTRIES = 64
ROUNDS = 2
#: A component x counts as floor(SCALE * x); results are exact while that is below 2**29 in size.
SCALE = 256
#: Leaves below one node that are taken together; bounds the memory of a traversal.
BLOCK = 2048


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(entry, squared distance) for each row of ``parts``, which are distinct and in lexicographic order.

    Of entries equally near the first is taken.
    """
    codes, errors = np.empty(len(parts), "i8"), np.empty(len(parts), "i8")
    # opens[i, d]: leaf i is the first below its prefix of d + 1 components.
    opens = np.ones(parts.shape, bool)
    opens[1:] = np.logical_or.accumulate(parts[1:] != parts[:-1], axis=1)

    def visit(first: int, end: int, depth: int, distances: np.ndarray) -> None:
        """The leaves from ``first`` to ``end``, which share a prefix of ``depth`` components with these distances."""
        if end - first > BLOCK:
            children = first + np.flatnonzero(opens[first:end, depth])
            children[0] = first
            for child, after in zip(children, [*children[1:], end]):
                visit(child, after, depth + 1, distances + (parts[child, depth] - entries[:, depth]) ** 2)
            return
        below, parent = distances[None, :], np.zeros(end - first, "i8")
        for d in range(depth, parts.shape[1]):
            node = opens[first:end, d].copy()
            node[0] = True
            leaves = np.flatnonzero(node)
            below = below[parent[leaves]] + (parts[first + leaves, d, None] - entries[None, :, d]) ** 2
            parent = np.cumsum(node) - 1
        codes[first:end] = below.argmin(axis=1)
        errors[first:end] = below.min(axis=1)

    if len(parts):
        visit(0, len(parts), 0, np.zeros(len(entries), "i8"))
    return codes, errors


def distinct_parts(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct rows in lexicographic order, each row's place among them, number of rows with each)."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(parts), "i8")
    place[order] = np.cumsum(new) - 1
    return ordered[new], place, np.diff(np.flatnonzero(new), append=len(parts))


def _integers(vectors: pa.Array, width: int) -> np.ndarray:
    """(row, position, component) of vectors that all have ``width`` components."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype("f8")
    return np.floor(flat * SCALE).astype("i8").reshape(len(vectors), PARTS, width // PARTS)


def usable(vector: Column) -> Column:
    """Column: whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & finite


def _entry_sums(vectors: DataFrame, width: int, codebooks: np.ndarray) -> np.ndarray:
    """Number and component sums of the parts nearest each entry: an array (position, entry, 1 + component)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), "i8")
        for batch in batches:
            rows = _integers(batch.column(0), width)
            for p in range(PARTS):
                parts, _, weights = distinct_parts(rows[:, p])
                codes, _ = nearest_entries(parts, codebooks[p])
                np.add.at(sums[p], codes, np.column_stack([weights, parts * weights[:, None]]))
        at = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(at), pa.array(sums.ravel()[at])], ["at", "total"])

    totals = np.zeros((*codebooks.shape[:2], codebooks.shape[2] + 1), "i8")
    for at, total in vectors.mapInArrow(run, "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        totals.flat[at] = total
    return totals


def fit_codebooks(vectors: DataFrame, width: int, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (position, entry, component) from columns id and vector.

    They begin as the parts of the ``ENTRIES`` vectors with the smallest ids, or of all if there are fewer; ids may repeat,
    then the smaller vector comes first.  Each round moves every entry to the floor of the mean of the parts nearest it.
    """
    first = vectors.orderBy(F.asc_nulls_last("id"), "vector").limit(ENTRIES).select("vector").toArrow().column(0).combine_chunks()
    codebooks = _integers(first, width).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        sums = _entry_sums(vectors.select("vector"), width, codebooks)
        count = sums[:, :, :1]
        codebooks = np.where(count > 0, sums[:, :, 1:] // np.maximum(count, 1), codebooks)
    return codebooks


def compress(vectors: DataFrame, id_column: str, vector_column: str) -> tuple[DataFrame, np.ndarray]:
    """All columns of the usable rows with ``code`` (the entry numbers as bytes) and ``error``, and the codebooks.

    Rows whose vector is null or empty, or has a null or non-finite component, are left out.  Vectors have the length of the
    one with the smallest id, which must be a multiple of ``PARTS``; code and error are null where it differs.
    Null ids come last and repeated rows stay.
    """
    kept = vectors.filter(usable(F.col(vector_column)))
    first = kept.orderBy(F.asc_nulls_last(id_column), vector_column).select(F.size(vector_column)).first()
    width = first[0] if first else PARTS
    if width % PARTS:
        raise ValueError(f"vectors of {width} components cannot be cut into {PARTS} equal parts")
    fitting = kept.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).filter(F.size("vector") == width)
    codebooks = fit_codebooks(fitting, width)
    result = pa.struct([("code", pa.binary()), ("error", pa.int64())])

    def assign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            fits = pc.equal(pc.list_value_length(batch), width)
            rows = _integers(batch.filter(fits), width)
            codes, error = np.empty(rows.shape[:2], "u1"), np.zeros(len(rows), "i8")
            for p in range(PARTS):
                parts, place, _ = distinct_parts(rows[:, p])
                code, distance = nearest_entries(parts, codebooks[p])
                codes[:, p] = code[place]
                error += distance[place]
            found = pa.StructArray.from_arrays([pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error)], fields=list(result))
            places = np.cumsum(fits.to_numpy(zero_copy_only=False)) - 1
            yield found.take(pc.if_else(fits, pa.array(places), None))

    coded = F.arrow_udf(assign, "code binary, error long")(F.col(vector_column))
    return kept.withColumn("_coded", coded).select(*vectors.columns, "_coded.code", "_coded.error"), codebooks


def compressed_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code and error of every embedding, the error summed over its label, and a digest of the codebooks."""
    vectors = table(spark, base_dir, "embeddings").select("vec_id", "embedding", "label")
    coded, codebooks = compress(vectors, "vec_id", "embedding")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = saved(coded.select("vec_id", "label", F.lower(F.hex("code")).alias("code"), "error"))
    totals = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("_label"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
