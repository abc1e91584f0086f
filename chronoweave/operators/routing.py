"""Routing rows to named outputs (side outputs), and the simple row-wise maps.

A route is a column: the first matching rule wins, the rest stay in ``main``.
Each output is then a filter of the same DataFrame, so one scan feeds all of
them when the routed frame is written once per micro-batch (see
:mod:`chronoweave.sinks.files`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route(rules: list[tuple[str, Column]], default: str = "main") -> Column:
    """A label Column: the label of the first rule whose condition holds (null counts as false)."""
    expr = None
    for label, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def with_route(df: DataFrame, rules: list[tuple[str, Column]], default: str = "main", out: str = "route") -> DataFrame:
    return df.withColumn(out, route(rules, default))


def outputs(routed: DataFrame, labels: list[str], column: str = "route") -> dict[str, DataFrame]:
    """One DataFrame per label, each holding exactly its rows."""
    return {label: routed.filter(F.col(column) == F.lit(label)) for label in labels}


def repeat_rows(df: DataFrame, count_col: str, copy_col: str = "copy") -> DataFrame:
    """Emit ``count_col`` copies of each row, numbered 1..n; none when the count is null or <= 0."""
    n = F.col(count_col)
    reps = F.when(n.isNotNull() & (n > 0), F.array_repeat(F.lit(1), n)).otherwise(F.array().cast("array<int>"))
    return (df.select("*", F.posexplode(reps).alias("_pos", "_one"))
            .withColumn(copy_col, (F.col("_pos") + 1).cast("int"))
            .drop("_pos", "_one"))
