"""SimHash near-duplicates: 64-bit fingerprints, linked when at most three bits differ.

Fingerprints are compared exactly, in tiles, with exclusive-or and bit counts in numpy.
Comparing each tile with every other would cost the square of the corpus, so
tiles only hold fingerprints that can match: of five bit groups, three differing
bits leave at least two untouched, hence two fingerprints within three bits agree
on one of the ten pairs of groups.  Equal pairs form a block; a block
is split into tiles by population count, and two tiles meet only if
their counts are within three, because counts differ no more than the fingerprints do.
A block too large for one tile per count is split further by hash, tile against tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.common import per_text, saved, table
from chronoweave.llm.components import connected_components, roots

#: Bit groups as (lowest bit, width); together they cover all 64 bits.
GROUPS = [(0, 13), (13, 13), (26, 13), (39, 13), (52, 12)]
MOST_BITS = len(GROUPS) - 2
#: Fingerprints per tile; a tile meets another in one task.
TILE = 1024


def _fingerprint(text: str | None, shingle: int) -> int:
    words = (text or "").encode().lower().split()  # of bytes: lowers A-Z only, splits at ASCII white space only
    if not words:
        return 0
    parts = [b" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = np.array([xxhash.xxh64_intdigest(p, 42) for p in parts], "<u8")
    ones = sum(np.unpackbits(hashes[i:i + 65536].view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype="i8")
               for i in range(0, len(hashes), 65536))
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text, shingle: int = 3):
    """Column: the SimHash of a whole text as a signed 64-bit number; null and wordless texts give 0.

    Words are runs without ASCII white space, A-Z lower-cased; shingles are ``shingle``
    consecutive words, repeats included; a shorter text is one shingle.
    """

    def make():
        return lambda texts: pa.array(np.array([_fingerprint(t, shingle) for t in texts], "u8").view("i8"))

    return per_text(make, "long")(text)


def _matches(group: np.ndarray, tile: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of rows within ``most_bits``, in rows sorted by group and population count.

    Row i is compared with row i + d for d = 1, 2, ... while they share the group
    and their population counts are near; tile tells halves apart: rows of equal non-zero tile
    have met elsewhere.
    """
    counts = np.bitwise_count(prints)
    at, step, left, right = np.arange(len(prints)), 1, [], []
    while True:
        at = at[at + step < len(prints)]
        to = at + step
        go = (group[at] == group[to]) & (counts[to] - counts[at].astype("i2") <= most_bits)
        at, to = at[go], to[go]
        if not len(at):
            break
        near = (np.bitwise_count(prints[at] ^ prints[to]) <= most_bits) & ((tile[at] != tile[to]) | (tile[at] == 0))
        left.append(at[near])
        right.append(to[near])
        step += 1
    return (np.concatenate(left), np.concatenate(right)) if left else (at, at)


def _link_tiles(most_bits: int):
    """Arrow pass over rows (group, tile, print) sorted by group: links to the first fingerprint each row can reach.

    A spanning link per row keeps every component whole without listing all pairs.
    """

    def links(rows: pa.Table) -> pa.RecordBatch:
        group, tile, prints = (rows.column(c).to_numpy() for c in ("group", "tile", "print"))
        left, right = _matches(group, tile, prints.view("u8"), most_bits)
        root = roots(left, right, len(prints))
        moved = np.flatnonzero(root != np.arange(len(root)))
        return pa.record_batch({"a": prints[moved], "b": prints[root[moved]]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            group = rows.column("group").to_numpy()
            end = int(np.searchsorted(group, group[-1])) if len(group) else 0  # the last group may go on
            if end:
                yield links(rows.slice(0, end))
            rest = rows.slice(end)
        if rest is not None and len(rest):
            yield links(rest)

    return run


def link_fingerprints(prints: DataFrame, most_bits: int = MOST_BITS, tile: int = TILE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (column print) within ``most_bits`` into one component each.

    Blocks with one fingerprint are dropped early.  A block above ``tile`` rows is
    dealt into k parts by hash, and part i meets part j in a task of its own, so no
    task holds more than two parts and no comparison is left out.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    bits = [F.shiftrightunsigned("print", low).bitwiseAND((1 << width) - 1) for low, width in GROUPS]
    keys = [F.lit(k << 26) + F.shiftleft(bits[i], 13) + bits[j] for k, (i, j) in enumerate(combinations(range(len(GROUPS)), 2))]
    blocks = prints.select("print", F.explode(F.array(*keys)).alias("block"))
    sizes = saved(blocks.groupBy("block").count().filter("count > 1"))
    parts = F.ceil(F.col("count") / tile).cast("int")
    own = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (blocks.join(sizes, "block").withColumn("parts", parts)
             .select("block", "print", "parts", own.alias("own"), other.alias("other")))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    # Inside a pair of different parts only rows of different parts are compared: tile 1 against tile 2.
    tiles = dealt.select(F.xxhash64("block", low, high).alias("group"), "print",
                         F.when(low == high, 0).when(F.col("own") == low, 1).otherwise(2).alias("tile"))
    dealt_out = tiles.repartition("group").sortWithinPartitions("group", F.bit_count("print"))
    return dealt_out.mapInArrow(_link_tiles(most_bits), "a long, b long")


def _grouped(docs: DataFrame, shingle: int, most_bits: int) -> DataFrame:
    """(doc_id, text_hash, print, first): every row with the first of its component, by doc_id (null last), then hash of the text."""
    known = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), fingerprint(F.col("text"), shingle).alias("print")))
    # Copies collapse before any comparison: a group of equal texts is one fingerprint.
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    firsts = saved(known.groupBy("print").agg(F.min(row).alias("first")))
    members = connected_components(link_fingerprints(firsts.select("print"), most_bits))
    linked = firsts.join(members.withColumnRenamed("node", "print"), "print", "left") \
        .select("print", "first", F.coalesce("component", "print").alias("component"))
    lowest = saved(linked.groupBy("component").agg(F.min("first").alias("first")))
    found = saved(linked.drop("first").join(lowest, "component").select("print", "first"))
    return known.join(found, "print")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, print (its SimHash) and component_id, the smallest doc_id reachable over links.

    Null and wordless texts have fingerprint 0 and are linked like others; repeated
    rows share a component; a null doc_id takes part but never names a component that has another id;
    an empty table gives no rows; other columns of ``docs`` play no part.
    """
    return _grouped(docs, shingle, most_bits).select("doc_id", "print", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """One row of each near-duplicate group of ``docs``, all columns as they are.

    It is the row with the smallest doc_id, null ids last, and of several texts with that id the one with the smallest hash.  So a
    text without near-duplicates stays, with or without an id of its own; of repeated rows one stays.
    """
    found = _grouped(docs, shingle, most_bits)
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))
    extra = saved(found.filter(~is_first).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    text_hash = F.xxhash64(docs["text"])
    kept = docs.join(extra, docs["doc_id"].eqNullSafe(extra["_id"]) & (text_hash == extra["_hash"]), "left_anti")
    repeated = found.filter(is_first).groupBy("doc_id", "text_hash").count().filter("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def near_duplicate_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its SimHash in hexadecimal and the smallest doc_id of its near-duplicate component."""
    found = near_duplicates(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
