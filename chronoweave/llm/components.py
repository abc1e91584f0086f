"""Connected components of a graph given as links.

Links are dealt into tasks of bounded size, and each task replaces its own by stars with
the same components.  If one task held all of them, that is the answer.  Otherwise nodes are
merged with a neighbour and the links between merged nodes go into the next round: a node points to the
neighbour of least priority, where priorities are hashes that change every round, so
the graph shrinks by a constant share per round whatever its shape.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoweave.llm.common import saved

#: Links that one task holds.
TASK_LINKS = 1_000_000


def roots(left: np.ndarray, right: np.ndarray, n: int) -> np.ndarray:
    """The smallest index reachable from each of ``n`` indexes over the links left-right."""
    root = np.arange(n)
    while True:
        before = root.copy()
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, left, low)
        np.minimum.at(root, right, low)
        root = root[root]
        if (root == before).all():
            return root


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, component) within the links of one task."""
    ends = [np.stack([batch.column(c).to_numpy() for c in ("a", "b")]) for batch in batches if batch.num_rows]
    if ends:
        nodes, (left, right) = np.unique(np.concatenate(ends, axis=1), return_inverse=True)
        yield pa.record_batch({"node": nodes, "component": nodes[roots(left, right, len(nodes))]})


def _follow(labels: DataFrame | None, to: DataFrame) -> DataFrame:
    """Labels after their components have moved as ``to`` (node, component) says."""
    if labels is None:
        return to
    moved = to.toDF("_from", "_to")
    return saved(labels.join(moved, F.col("component") == F.col("_from"), "left").select("node", F.coalesce("_to", "component").alias("component")))


def connected_components(links: DataFrame, task_links: int = TASK_LINKS) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b, long); component is one of its nodes.

    Links with a null end are ignored; loops and repeated links do no harm; no links give no rows.
    """
    links, labels, turn = saved(links.filter("a is not null and b is not null")), None, 0
    while True:
        tasks = links.count() // task_links + 1
        stars = saved(links.repartition(tasks).mapInArrow(_stars, "node long, component long"))
        if tasks == 1:
            return _follow(labels, stars)
        links = stars.toDF("a", "b")
        ends = links.union(links.select("b", "a"))
        rank = F.struct(F.xxhash64("b", F.lit(turn)).alias("rank"), F.col("b").alias("node"))
        to = saved(ends.groupBy(F.col("a").alias("node")).agg(F.min(F.least(rank, F.struct(F.xxhash64("a", F.lit(turn)).alias("rank"), F.col("a").alias("node"))))["node"].alias("component")))
        labels, turn = _follow(labels, to), turn + 1
        links = saved(links.join(to.toDF("a", "x"), "a").join(to.toDF("b", "y"), "b").filter("x <> y")
                      .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct())
