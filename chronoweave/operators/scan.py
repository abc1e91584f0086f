"""Ordered scans: running aggregates over a total order, without a hot task.

Arrival order drives running sums, watermark clocks, count windows, as-of
lookups and sessions.  The obvious ``Window.partitionBy(key).orderBy(seq)``
sends every row of a key to one task, and an unkeyed ``Window.orderBy``
sends the whole table to one task.  This module computes the same prefixes
as a parallel scan:

1. ``repartitionByRange`` on ``keys + order`` splits the rows into
   contiguous, balanced slices of the total order.  A hot key spans several
   slices instead of owning one task.
2. One Arrow pass per slice computes the prefixes local to the slice and
   marks the slice's first key and last row.
   The pass is written to the shared checkpoint folder (``spark.checkpoint.dir``)
   so every consumer sees the same slices.
3. The last rows form a summary of at most ``num_partitions`` rows.  For each
   slice, the aggregate of the earlier slices' rows of its first key is
   computed from that summary with a window over the small table, and joined
   back; it is broadcast while the number of slices allows.
4. Catalyst expressions combine the carried value with the local prefix.

The order must be total (unique per row); otherwise ties are broken by
whatever order the shuffle delivers.  The scan is for tables: calling
:func:`ordered_scan` runs the slice pass at once (a job writing to the
checkpoint folder); streams keep running state in keyed state stores instead
(:mod:`chronoweave.streaming.state`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from chronoweave.context import delete_at_exit, input_bytes, work_dir

# Input bytes per slice, as Spark estimates them; a session with more shuffle partitions gets as many slices.
SLICE_BYTES = 256 << 20
# The slice summary has one row per slice and is broadcast up to this many; beyond, Spark chooses the join.
BROADCAST_SLICES = 200_000

_PART = "_scan_part"
_LAST = "_scan_last"  # marks the last row of a slice


@dataclass(frozen=True)
class Prefix:
    """One running aggregate.

    kind: ``count`` (non-null values of ``column``, or rows when ``column`` is None),
    ``sum`` (of non-null values, 0 over none), ``max`` (null over none), or
    ``argmax`` (the first row with the greatest value; ``carry`` names the
    columns taken from it, output as ``{name}_{column}``).  Doubles treat NaN as
    missing.  ``inclusive=False`` covers only strictly earlier rows.
    """

    name: str
    kind: str
    column: str | None = None
    inclusive: bool = True
    carry: tuple[str, ...] = field(default_factory=tuple)

    def outputs(self) -> list[str]:
        if self.kind == "argmax":
            return [self.name] + [f"{self.name}_{c}" for c in self.carry]
        return [self.name]


def _inc(name: str) -> str:
    return f"_inc_{name}"


def _loc(name: str) -> str:
    return f"_loc_{name}"


def _first(key: str) -> str:
    return f"_first_{key}"


def _value_type(schema: T.StructType, p: Prefix) -> T.DataType:
    if p.kind == "count":
        return T.LongType()
    src = schema[p.column].dataType
    if p.kind == "sum":
        return T.DoubleType() if isinstance(src, (T.DoubleType, T.FloatType)) else T.LongType()
    return src


def _local_fields(schema: T.StructType, keys: list[str], prefixes: list[Prefix]) -> list[T.StructField]:
    out = [T.StructField(_LAST, T.BooleanType())]
    out += [T.StructField(_first(k), schema[k].dataType) for k in keys]
    for p in prefixes:
        types = [_value_type(schema, p)] + [schema[c].dataType for c in p.carry]
        for name, t in zip(p.outputs(), types):
            out.append(T.StructField(_inc(name), t))
            if not p.inclusive:
                out.append(T.StructField(_loc(name), t))
    return out


def _as_series(arr: pa.Array) -> pd.Series:
    """A nullable pandas view of a numeric Arrow column; NaN counts as missing."""
    if pa.types.is_floating(arr.type):
        arr = pc.if_else(pc.is_nan(arr), pa.scalar(None, arr.type), arr).cast(pa.float64())
        return pd.Series(arr.to_pandas(types_mapper={pa.float64(): pd.Float64Dtype()}.get))
    if pa.types.is_integer(arr.type):
        arr = arr.cast(pa.int64())
        return pd.Series(arr.to_pandas(types_mapper={pa.int64(): pd.Int64Dtype()}.get))
    raise TypeError(f"scan values must be numeric, got {arr.type}")


def differs_from_previous(arr: pa.Array) -> np.ndarray:
    """For rows 1..n-1: does the value differ from the previous row's? Nulls equal nulls."""
    n = len(arr)
    if n < 2:
        return np.zeros(0, dtype=bool)
    x, y = arr.slice(1), arr.slice(0, n - 1)
    both_null = pc.and_(pc.is_null(x), pc.is_null(y))
    differ = pc.fill_null(pc.not_equal(x, y), True)
    return np.asarray(pc.if_else(both_null, False, differ).to_numpy(zero_copy_only=False), dtype=bool)


def _to_arrow(values, target: pa.DataType) -> pa.Array:
    if isinstance(values, pd.Series):
        return pa.array(values.array, from_pandas=True).cast(target)
    return values.cast(target)


def _exclusive(values, start: np.ndarray, prev):
    """Shift an inclusive prefix by one row within runs; ``prev`` is the value before row 0."""
    n = len(start)
    if isinstance(values, pd.Series):
        shifted = values.shift(1)
        shifted.iloc[0] = pd.NA if prev is None else prev
        shifted[start & (np.arange(n) > 0)] = pd.NA
        return shifted
    head = pa.array([prev], type=values.type)
    shifted = pa.concat_arrays([head, values.slice(0, n - 1)])
    mask = start & (np.arange(n) > 0)
    return pc.if_else(pa.array(mask), pa.scalar(None, values.type), shifted)


class _LocalScan:
    """The per-slice Arrow pass: local prefixes, the slice's first key and its last row."""

    def __init__(self, keys: list[str], prefixes: list[Prefix], out_schema: pa.Schema):
        self.keys = keys
        self.prefixes = prefixes
        self.out_schema = out_schema

    def __call__(self, batches):
        state_key = None      # keys of the previous row
        state = {}            # output name -> inclusive value at the previous row
        first_key = None
        pending = None        # the previous batch's output, held until we know whether it is last
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            key_arrays = [batch.column(k) for k in self.keys]
            head = tuple(a[0].as_py() for a in key_arrays)
            if first_key is None:
                first_key = head
            start = np.zeros(n, dtype=bool)
            start[0] = state_key is None or head != state_key
            for a in key_arrays:
                start[1:] |= differs_from_previous(a)
            continuing = not start[0]
            run_id = np.cumsum(start)           # run 0 continues the previous batch's run
            in_first = run_id == 0
            cols = {}
            for p in self.prefixes:
                values = self._prefix(batch, p, run_id, in_first, continuing, state)
                for name, vals in values.items():
                    cols[_inc(name)] = vals
                    if not p.inclusive:
                        empty = 0 if p.kind in ("count", "sum") else None
                        prev = state.get(name) if continuing else empty
                        if p.kind in ("count", "sum"):
                            vals_exc = _exclusive(vals, start, prev if prev is not None else 0)
                            vals_exc[start & (np.arange(n) > 0)] = 0
                        else:
                            vals_exc = _exclusive(vals, start, prev)
                        cols[_loc(name)] = vals_exc
            for name, vals in ((nm, cols[_inc(nm)]) for p in self.prefixes for nm in p.outputs()):
                last = vals.iloc[-1] if isinstance(vals, pd.Series) else vals[n - 1].as_py()
                state[name] = None if last is None or last is pd.NA or (isinstance(last, float) and np.isnan(last)) else last
            state_key = tuple(a[n - 1].as_py() for a in key_arrays)
            if pending is not None:
                yield self._finish(pending, first_key, last=False)
            pending = (batch, cols)
        if pending is not None:
            yield self._finish(pending, first_key, last=True)

    def _prefix(self, batch, p, run_id, in_first, continuing, state) -> dict:
        n = batch.num_rows
        if p.kind == "count":
            if p.column is None:
                v = pd.Series(np.ones(n, dtype=np.int64))
            else:
                v = pd.Series(batch.column(p.column).is_valid().to_numpy(zero_copy_only=False).astype(np.int64))
            inc = v.groupby(run_id).cumsum()
            if continuing:
                inc[in_first] += state[p.name]
            return {p.name: inc}
        if p.kind == "sum":
            v = _as_series(batch.column(p.column)).fillna(0)
            inc = v.groupby(run_id).cumsum()
            if continuing:
                inc[in_first] += state[p.name]
            return {p.name: inc}
        v = _as_series(batch.column(p.column))
        cm = v.groupby(run_id).cummax().groupby(run_id).ffill()
        if p.kind == "max":
            carried = state.get(p.name) if continuing else None
            if carried is not None:
                head_vals = cm[in_first]
                keep = (head_vals.notna() & (head_vals > carried)).fillna(False)
                cm[in_first] = head_vals.where(keep, carried)
            return {p.name: cm}
        if p.kind != "argmax":
            raise ValueError(f"unknown prefix kind {p.kind}")
        prev_cm = cm.groupby(run_id).shift()
        newbest = (v.notna() & (prev_cm.isna() | (v > prev_cm))).fillna(False).to_numpy(dtype=bool)
        idx = pd.Series(np.where(newbest, np.arange(n), np.nan)).groupby(run_id).ffill()
        best_val = cm.copy()
        carried = state.get(p.name) if continuing else None
        if carried is not None:
            use_state = in_first & (cm.isna() | (cm <= carried)).fillna(True).to_numpy(dtype=bool)
            best_val[use_state] = carried
            idx[use_state] = n          # points at the appended state row
        take = pa.array(idx.to_numpy(dtype=float, na_value=np.nan), from_pandas=True).cast(pa.int64())
        values = {p.name: best_val}
        for c in p.carry:
            src = batch.column(c)
            extra = state.get(f"{p.name}_{c}") if carried is not None else None
            src = pa.concat_arrays([src, pa.array([extra], type=src.type)])
            values[f"{p.name}_{c}"] = src.take(take)
        return values

    def _finish(self, pending, first_key, last: bool) -> pa.RecordBatch:
        batch, cols = pending
        n = batch.num_rows
        schema = self.out_schema
        arrays = list(batch.columns)
        flags = np.zeros(n, dtype=bool)
        if last:
            flags[-1] = True
        arrays.append(pa.array(flags))
        for i, k in enumerate(self.keys):
            vals = [None] * n
            if last:
                vals[-1] = first_key[i]
            arrays.append(pa.array(vals, type=schema.field(_first(k)).type))
        for f in list(schema)[len(arrays):]:
            arrays.append(_to_arrow(cols[f.name], f.type))
        return pa.RecordBatch.from_arrays(arrays, schema=schema)


def _combine(p: Prefix, local: Column, carried: Column, carried_val: Column, local_val: Column,
             applies: Column) -> Column:
    """Merge a slice-local prefix with the value carried from earlier slices."""
    if p.kind in ("count", "sum"):
        return local + F.when(applies, F.coalesce(carried, F.lit(0))).otherwise(F.lit(0))
    if p.kind == "max":
        return F.when(applies, F.greatest(local, carried)).otherwise(local)
    # argmax: the carried best wins unless a local row is strictly greater
    use_carry = applies & carried_val.isNotNull() & (local_val.isNull() | (carried_val >= local_val))
    return F.when(use_carry, carried).otherwise(local)


def slice_count(df: DataFrame, slice_bytes: int = SLICE_BYTES) -> int:
    """How many slices to scan ``df`` in: one per ``slice_bytes`` of the files it reads, and at least the shuffle partitions."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-input_bytes(df) // slice_bytes))


def ordered_scan(df: DataFrame, order: list[str], prefixes: list[Prefix], keys: list[str] | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Add running aggregates over ``order`` (within ``keys``) to every row of ``df``."""
    keys = list(keys or [])
    spark = df.sparkSession
    n = num_partitions or slice_count(df)
    base_cols = df.columns
    sort_cols = keys + list(order)
    ranged = (df.repartitionByRange(n, *sort_cols)
              .sortWithinPartitions(*sort_cols)
              .withColumn(_PART, F.spark_partition_id()))

    out_struct = T.StructType(list(ranged.schema.fields) + _local_fields(df.schema, keys, prefixes))
    local = ranged.mapInArrow(_LocalScan(keys, prefixes, to_arrow_schema(out_struct)), out_struct)
    # The slice ids must mean the same rows to every consumer below.  Two range
    # shuffles of one input may sample different bounds, and exchange reuse is
    # not guaranteed, so the local pass is written once to the shared checkpoint
    # folder and read back; this also cuts the lineage.
    path = work_dir(spark, "scan")
    local.write.parquet(path)
    delete_at_exit(spark, path)
    local = spark.read.schema(out_struct).parquet(path)

    # Slice summary: the last row of every non-empty slice.
    inc_cols = [_inc(name) for p in prefixes for name in p.outputs()]
    summary = local.filter(F.col(_LAST)).select(
        _PART, *[F.col(k).alias(f"_lastk_{k}") for k in keys], *[F.col(_first(k)) for k in keys], *inc_cols)

    # For each slice, aggregate the earlier slices' last runs that share its first key.  Every
    # summary row contributes its last run (kind 1) and requests the carry for its first key
    # (kind 0); one pass over the summary feeds both.
    null_incs = [F.lit(None).cast(out_struct[c].dataType).alias(c) for c in inc_cols]
    both = F.array(
        F.struct(F.lit(1).alias("_kind"), *[F.col(f"_lastk_{k}").alias(f"_k_{k}") for k in keys],
                 *[F.col(c) for c in inc_cols]),
        F.struct(F.lit(0).alias("_kind"), *[F.col(_first(k)).alias(f"_k_{k}") for k in keys], *null_incs))
    rows = summary.select(F.col(_PART), F.inline(both))
    w = Window.partitionBy(*[F.col(f"_k_{k}") for k in keys]) if keys else Window.partitionBy(F.lit(0))
    w = w.orderBy(_PART, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = []
    for p in prefixes:
        if p.kind in ("count", "sum"):
            carried.append(F.sum(_inc(p.name)).over(w).alias(f"_c_{p.name}"))
        elif p.kind == "max":
            carried.append(F.max(_inc(p.name)).over(w).alias(f"_c_{p.name}"))
        else:
            rank = F.when(F.col(_inc(p.name)).isNotNull(), F.struct(F.col(_inc(p.name)), -F.col(_PART)))
            best = F.max_by(F.struct(*[F.col(_inc(nm)) for nm in p.outputs()]), rank).over(w)
            for nm in p.outputs():
                carried.append(best.getField(_inc(nm)).alias(f"_c_{nm}"))
    carry = (rows
             .select(_PART, "_kind", *[f"_k_{k}" for k in keys], *carried)
             .filter(F.col("_kind") == 0)
             .drop("_kind"))

    joined = local.join(F.broadcast(carry) if n <= BROADCAST_SLICES else carry, on=_PART, how="left")
    applies = F.lit(True)
    for k in keys:
        applies = applies & F.col(k).eqNullSafe(F.col(f"_k_{k}"))
    applies = F.coalesce(applies, F.lit(False))
    outs = []
    for p in prefixes:
        src = _inc if p.inclusive else _loc
        for name in p.outputs():
            outs.append(_combine(p, F.col(src(name)), F.col(f"_c_{name}"), F.col(f"_c_{p.name}"),
                                 F.col(src(p.name)), applies).alias(name))
    return joined.select(*[F.col(c) for c in base_cols], *outs)
