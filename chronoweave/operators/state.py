"""Keyed list state over arrival order: running concatenation and expiring lists.

Batch forms of list state.  Each row carries the whole list so far, so the
output grows with the square of a list's length.  Lists are therefore built in
blocks of consecutive rows, each of which starts from the text of the blocks
before it: an id with a very long history is spread over many tasks.  The
streaming forms keep the list in state (see :mod:`chronoweave.streaming.state`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chronoweave.operators.scan import Prefix, ordered_scan


# Consecutive rows of a key whose lists are built in one group.
BLOCK_ROWS = 1000


def running_concat(df: DataFrame, keys: list[str], order: list[str], value: str, out: str = "history",
                   items: str | None = None, sep: str = "", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Append ``value`` to the key's list in ``order`` and emit the concatenation so far.

    A null value appends nothing.  ``items`` optionally names the list length.
    """
    counts = [Prefix("_row", "count")] + ([Prefix("_items", "count", value)] if items else [])
    counted = ordered_scan(df, order, counts, keys=keys)
    lists = _concat_in_blocks(counted, keys, value, out, sep, block_rows).drop("_row")
    return lists.withColumn(items, F.col("_items").cast("int")).drop("_items") if items else lists


def _concat_in_blocks(df: DataFrame, keys: list[str], value: str, out: str, sep: str, block_rows: int) -> DataFrame:
    """Running concatenation per key in the order of ``_row``, a row number that increases within each key."""
    rows = df.withColumn("_block", F.floor(F.col("_row") / block_rows)).withColumn("_item", F.col(value).cast("string"))
    held = F.array_sort(F.collect_list(F.when(F.col("_item").isNotNull(), F.struct("_row", "_item"))))
    texts = rows.groupBy(*keys, "_block").agg(held.alias("_held"))
    texts = texts.withColumn("_text", F.when(F.size("_held") > 0, F.array_join("_held._item", sep)))
    earlier = F.collect_list("_text").over(Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    # What came before a block goes in as its first item, so no join is needed.
    carried = (texts.withColumn("_earlier", earlier).filter(F.size("_earlier") > 0)
               .select(*keys, "_block", F.lit(-1).cast("long").alias("_row"), F.array_join("_earlier", sep).alias("_item")))
    so_far = Window.partitionBy(*keys, "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lists = rows.unionByName(carried, allowMissingColumns=True).withColumn(out, F.array_join(F.collect_list("_item").over(so_far), sep))
    return lists.filter("_row >= 0").drop("_block", "_item")


def expiring_lists(df: DataFrame, keys: list[str], order: list[str], access_time: str, ttl_seconds: float,
                   value: str, out: str = "history", burst_start: str = "burst_start", sep: str = "",
                   block_rows: int = BLOCK_ROWS) -> DataFrame:
    """List state that expires ``ttl_seconds`` after its last access.

    Every row is an access (a null value appends nothing but still refreshes the
    list).  When a row comes ``ttl`` or more after the key's previous access, the
    old list is discarded first and a new list starts with this row.

    Bursts are found with two ordered scans (the previous access of the key,
    then the latest burst start), so a key with a very long history is spread
    over many tasks, and so is a very long burst.  ``order`` must be a single
    numeric column that totally orders a key's rows.
    """
    if len(order) != 1:
        raise ValueError("expiring_lists needs one numeric order column")
    seq = order[0]
    prev = ordered_scan(df, order, [Prefix("_prev", "argmax", seq, inclusive=False, carry=(access_time,))],
                        keys=keys)
    gap = F.unix_micros(F.col(access_time)) - F.unix_micros(F.col(f"_prev_{access_time}"))
    starts = prev.withColumn(
        "_start_seq", F.when(F.col("_prev").isNull() | (gap >= F.lit(int(ttl_seconds * 1_000_000))), F.col(seq)))
    labelled = ordered_scan(starts.drop("_prev", f"_prev_{access_time}"), order,
                            [Prefix("_burst", "argmax", "_start_seq", carry=(access_time,)), Prefix("_row", "count")], keys=keys)
    labelled = (labelled.withColumn(burst_start, F.col(f"_burst_{access_time}"))
                .drop("_start_seq", f"_burst_{access_time}"))
    # A burst is told by the row that starts it: two of them may start at the same time.
    return _concat_in_blocks(labelled, keys + ["_burst"], value, out, sep, block_rows).drop("_burst", "_row")
