"""User-function operators: the fallbacks for logic Column expressions cannot state.

All of them run batches of rows through Arrow (never one row per call across
the JVM boundary) and keep Spark's partitioning:

* :func:`map_values` - a vectorised one-value-in, one-value-out function (``pandas_udf``).
* :func:`map_with_lifecycle` - a row mapper with ``open`` once per task before any
  rows and ``close`` after the last, like a rich map function (``mapInPandas``).
* :func:`flat_map` - zero or more output rows per input row, optionally tagged
  with a side-output label (``mapInPandas``).
* :func:`aggregate_with` - an incremental accumulator with create, add, merge and
  result steps: partial accumulators per key are built inside each map task
  (a combiner) and merged after one shuffle of the partials only.
* :func:`apply_per_window` - a function of one key's window: key, bounds and all
  rows in, any rows out; groups are cut from key-partitioned, sorted rows in
  one Arrow pass (:func:`sorted_groups`), and a window is bounded in time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema


def map_values(fn: Callable[[pd.Series], pd.Series], return_type: T.DataType | str) -> Callable[..., Column]:
    """Wrap a Series-to-Series function as a Column function."""
    return F.pandas_udf(fn, returnType=return_type)


class RowMapper(Protocol):
    def open(self) -> None: ...

    def map(self, batch: pd.DataFrame) -> pd.DataFrame: ...

    def close(self) -> None: ...


def map_with_lifecycle(df: DataFrame, make_mapper: Callable[[], RowMapper], schema: T.StructType | str) -> DataFrame:
    """Map every batch of rows with a mapper set up once per task and closed after its last batch."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mapper = make_mapper()
        mapper.open()
        try:
            for batch in batches:
                yield mapper.map(batch)
        finally:
            mapper.close()

    return df.mapInPandas(run, schema)


def flat_map(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: T.StructType) -> DataFrame:
    """Turn each row (as a dict) into zero or more output rows (dicts with the schema's fields)."""
    names = schema.names

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [row for rec in batch.to_dict("records") for row in fn(rec)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)


class Accumulator(Protocol):
    """An incremental aggregate: ``state`` is a tuple of plain values."""

    state_schema: T.StructType

    def create(self) -> tuple: ...

    def add(self, state: tuple, value) -> tuple: ...

    def merge(self, a: tuple, b: tuple) -> tuple: ...

    def result(self, state: tuple): ...


#: Partial accumulators that a map task holds before it passes them on.
HELD_STATES = 50_000


def aggregate_with(df: DataFrame, keys: list[str], value: str, acc: Accumulator, result_name: str,
                   result_type: T.DataType, held: int = HELD_STATES) -> DataFrame:
    """Aggregate ``value`` per key with a user accumulator, combining inside map tasks first.

    Map tasks fold their rows into partial states (``create`` and ``add``), of at most ``held`` keys at a
    time; only the partials are shuffled, by key, and sorted.  Each reducer task folds the partials of one
    key after the other (``merge``) and emits ``result``, so memory doesn't grow with the number of keys.
    Python is called once per batch of rows, never once per group.
    """
    key_fields = [df.schema[k] for k in keys]
    partial_schema = T.StructType(key_fields + list(acc.state_schema.fields))
    out_schema = T.StructType(key_fields + [T.StructField(result_name, result_type)])
    partial_arrow, out_arrow, n_keys = to_arrow_schema(partial_schema), to_arrow_schema(out_schema), len(keys)

    def rows_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        return zip(*[column.to_pylist() for column in batch.columns])

    def built(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, type=f.type, from_pandas=True) for c, f in zip(columns, schema)], schema=schema)

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict = {}
        for batch in batches:
            for *k, v in rows_of(batch):
                k = tuple(k)
                states[k] = acc.add(states[k] if k in states else acc.create(), v)
            if len(states) >= held:
                yield built([k + tuple(s) for k, s in states.items()], partial_arrow)
                states = {}
        yield built([k + tuple(s) for k, s in states.items()], partial_arrow)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            out = []
            for row in rows_of(batch):
                k, part = row[:n_keys], row[n_keys:]
                if k == key:
                    state = acc.merge(state, part)
                    continue
                if key is not None:
                    out.append(key + (acc.result(state),))
                key, state = k, acc.merge(acc.create(), part)
            yield built(out, out_arrow)
        if key is not None:
            yield built([key + (acc.result(state),)], out_arrow)

    shuffled = df.select(*keys, value).mapInArrow(partials, partial_schema).repartition(*keys).sortWithinPartitions(*keys)
    return shuffled.mapInArrow(finish, out_schema)


def _key_changes(table: pa.Table, keys: list[str]) -> np.ndarray:
    """For every row: does its key differ from the previous row's? Nulls equal nulls; row 0 is False."""
    n = table.num_rows
    change = np.zeros(n, dtype=bool)
    if n < 2:
        return change
    for k in keys:
        col = table.column(k).combine_chunks()
        x, y = col.slice(1), col.slice(0, n - 1)
        both_null = pc.and_(pc.is_null(x), pc.is_null(y))
        differ = pc.fill_null(pc.not_equal(x, y), True)
        change[1:] |= np.asarray(pc.if_else(both_null, False, differ).to_numpy(zero_copy_only=False), dtype=bool)
    return change


def sorted_groups(df: DataFrame, keys: list[str], order: list[str], fn: Callable,
                  schema: T.StructType, as_lists: bool = False) -> DataFrame:
    """Call ``fn(key, rows)`` for every group of ``keys``, its rows sorted by ``order``.

    The rows are hash-partitioned by the keys and sorted within each partition,
    then one Arrow pass per partition cuts the sorted rows into groups, so
    Python is entered once per batch rather than once per group.  A group is
    held in memory, so keys should bound it (for example a key and a time window).

    By default ``rows`` is a ``pyarrow.Table`` and ``fn`` returns one (or None).
    With ``as_lists`` the batch is converted to Python lists once, ``rows`` is a
    dict of column lists (timestamps as epoch microseconds) and ``fn`` returns
    a dict of output column lists; one Arrow table is built per batch.
    """
    arrow_schema = to_arrow_schema(schema)
    names = [f.name for f in arrow_schema]

    def emit(outs):
        if as_lists:
            merged = {n: [] for n in names}
            for out in outs:
                for n in names:
                    merged[n].extend(out[n])
            table = pa.table({n: pa.array(merged[n], type=arrow_schema.field(n).type) for n in names})
            yield from table.to_batches()
            return
        for out in outs:
            if out is not None and out.num_rows:
                yield from out.cast(arrow_schema).to_batches()

    def groups(table):
        change = _key_changes(table, keys)
        starts = [0] + list(np.flatnonzero(change)) + [table.num_rows]
        if as_lists:
            cols = {c: _pylist(table.column(c)) for c in table.column_names}
            for a, b in zip(starts[:-1], starts[1:]):
                key = tuple(cols[k][a] for k in keys)
                yield a, b, key, {c: v[a:b] for c, v in cols.items()}
        else:
            for a, b in zip(starts[:-1], starts[1:]):
                rows = table.slice(a, b - a)
                yield a, b, tuple(rows.column(k)[0].as_py() for k in keys), rows

    def run(batches):
        pending = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if table.num_rows == 0:
                continue
            if pending is not None:
                table = pa.concat_tables([pending, table])
            cut = list(groups(table))
            last_start = cut[-1][0]
            outs = [fn(key, rows) for a, b, key, rows in cut[:-1]]
            pending = table.slice(last_start)
            yield from emit(outs)
        if pending is not None and pending.num_rows:
            yield from emit([fn(key, rows) for a, b, key, rows in groups(pending)])

    ordered = df.repartition(*keys).sortWithinPartitions(*keys, *order)
    return ordered.mapInArrow(run, schema)


def fold_sorted_groups(df: DataFrame, keys: list[str], order: list[str], begin: Callable, schema: T.StructType) -> DataFrame:
    """Replay the rows of every group of ``keys`` in ``order`` without holding them all.

    ``begin(key)`` returns an object that keeps what the group needs between rows.  Its ``add(rows, out)`` is called
    with the group's next rows, a dict of column lists (timestamps as epoch microseconds), and ``finish(out)`` after the
    last; both append to the lists of ``out``, one for each column of ``schema``.
    """
    arrow_schema = to_arrow_schema(schema)

    def built(out):
        return pa.table([pa.array(out[f.name], type=f.type) for f in arrow_schema], schema=arrow_schema).to_batches()

    def run(batches):
        key = group = None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table = pa.Table.from_batches([batch])
            columns = {c: _pylist(table.column(c)) for c in table.column_names}
            starts = [0, *np.flatnonzero(_key_changes(table, keys)), table.num_rows]
            out = {name: [] for name in arrow_schema.names}
            for a, b in zip(starts[:-1], starts[1:]):
                here = tuple(columns[k][a] for k in keys)
                if group is None or here != key:
                    if group is not None:
                        group.finish(out)
                    key, group = here, begin(here)
                group.add({c: v[a:b] for c, v in columns.items()}, out)
            yield from built(out)
        if group is not None:
            out = {name: [] for name in arrow_schema.names}
            group.finish(out)
            yield from built(out)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInArrow(run, schema)


def _pylist(col) -> list:
    """Python values of an Arrow column; timestamps become epoch microseconds (no datetime objects)."""
    if pa.types.is_timestamp(col.type):
        col = col.cast(pa.timestamp("us", tz=col.type.tz)).cast(pa.int64())
    return col.to_pylist()


def apply_per_window(df: DataFrame, keys: list[str], fn: Callable, schema: T.StructType,
                     order: list[str] | None = None, as_lists: bool = True) -> DataFrame:
    """Call ``fn(key, rows)`` once per group of ``keys`` (which include the window bounds).

    ``key`` is a tuple of Python values and ``rows`` holds the group's rows sorted
    by ``order``: a dict of column lists returning a dict of output lists, or
    with ``as_lists=False`` a ``pyarrow.Table`` returning one.  A window is
    bounded in time, so a group fits in a task.
    """
    return sorted_groups(df, keys, list(order or []), fn, schema, as_lists=as_lists)
