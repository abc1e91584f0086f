"""Dropping re-delivered log records on a stream, with state that stays small.

A restarted reader may deliver a record again at any time, so every offset ever seen must be known.  Offsets
of a shard are cut into blocks of ``BLOCK``; the state of a block is a bitmap, one bit per offset, until
all have come, and then only a mark that it is full.  A log without gaps thus costs a few bytes per block.

Spark hands rows to a keyed processor one by one, which costs far more than looking at their offsets.  The records of a block
therefore travel in parcels: one row holds many records as Arrow data, and only the processor and the last step open it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from chronoweave.sources.tables import LOG_KEY
from chronoweave.streaming.state import keyed_state_stream

#: Offsets per block; a bitmap takes an eighth as many bytes.
BLOCK = 8192
#: Bytes of records that a task gathers before it sorts them into parcels.
GATHERED_BYTES = 32 << 20
#: Records in a parcel at most.
PARCEL = 8192


def _opened(parcel: bytes, schema: pa.Schema) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(pa.py_buffer(parcel), schema)


def _packed(records: pa.Table) -> Iterator[bytes]:
    for part in records.combine_chunks().to_batches(max_chunksize=PARCEL):
        yield part.serialize().to_pybytes()


class _Pack:
    """Turns records into parcels, each of one shard and block."""

    def __init__(self, schema: pa.Schema, shard: str, offset: str, block: int):
        self.schema, self.shard, self.offset, self.block = schema, shard, offset, block

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= GATHERED_BYTES:
                yield from self._sorted(held)
                held, size = [], 0
        if held:
            yield from self._sorted(held)

    def _sorted(self, batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = pa.Table.from_batches(batches).cast(self.schema)
        if not len(records):
            return
        shards, blocks = records[self.shard].to_numpy(), records[self.offset].to_numpy() // self.block
        order = np.lexsort((blocks, shards))
        records, shards, blocks = records.take(order).combine_chunks(), shards[order], blocks[order]
        starts = np.flatnonzero(np.r_[True, (shards[1:] != shards[:-1]) | (blocks[1:] != blocks[:-1])])
        for start, end in zip(starts, [*starts[1:], len(records)]):
            for parcel in _packed(records.slice(start, end - start)):
                yield pa.RecordBatch.from_arrays([pa.array(shards[start:start + 1]), pa.array(blocks[start:start + 1]), pa.array([parcel], pa.binary())],
                                                 [self.shard, "_block", "records"])


class _Unpack:
    def __init__(self, schema: pa.Schema):
        self.schema = schema

    def __call__(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for parcel in batch.column(0):
                yield _opened(parcel.as_buffer(), self.schema)


class FirstDeliveries(StatefulProcessor):
    """Lets each offset of a block through once; takes and gives parcels of records.

    With ``prefer`` the copy with the smallest value of that column is taken among those of one micro-batch;
    the block's records are then held until all have been seen.
    """

    def __init__(self, schema: pa.Schema, offset: str, block: int, prefer: str | None = None):
        self.schema, self.offset, self.block, self.prefer = schema, offset, block, prefer

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.seen = handle.getValueState("seen", "bits binary")  # empty for a full block

    def _places(self, records: pa.Table) -> np.ndarray:
        return records[self.offset].to_numpy() % self.block

    def _first(self, records: pa.Table) -> pa.Table:
        """One record per offset: the one with the smallest ``prefer``, or else the first."""
        places = self._places(records)
        if np.bincount(places, minlength=1).max() <= 1:
            return records
        order = np.lexsort((places,) if self.prefer is None else (records[self.prefer].to_numpy(), places))
        first = order[np.r_[True, np.diff(places[order]) > 0]]
        return records.combine_chunks().take(np.sort(first))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        bits = bytes(self.seen.get()[0]) if self.seen.exists() else bytes(-(-self.block // 8))
        if not bits:  # the block is full, so all of this came before
            for _ in rows:
                pass
            return
        seen = np.unpackbits(np.frombuffer(bits, "u1"), count=self.block).astype(bool)
        before, held, size = seen.copy(), [], 0
        for parcel in (parcel for chunk in rows for parcel in chunk["records"]):
            records = pa.Table.from_batches([_opened(parcel, self.schema)])
            places = self._places(records)
            fresh = records.filter(~(seen if self.prefer is None else before)[places])
            seen[places] = True
            if self.prefer is None:
                if len(fresh):
                    yield pd.DataFrame({"records": list(_packed(self._first(fresh)))})
                continue
            held.append(fresh)
            size += len(fresh)
            if size >= 2 * self.block:  # at most a block remains, so each record is compared a few times, however many parcels come
                held = [self._first(pa.concat_tables(held))]
                size = len(held[0])
        if size:
            yield pd.DataFrame({"records": list(_packed(self._first(pa.concat_tables(held))))})
        self.seen.update((b"" if seen.all() else np.packbits(seen).tobytes(),))

    def close(self) -> None:
        pass


def parcels(log: DataFrame, block: int = BLOCK) -> DataFrame:
    """The records of a log in parcels, each of one shard and ``_block`` of its offsets."""
    shard, offset = LOG_KEY
    packed = f"{shard} {log.schema[shard].dataType.simpleString()}, _block long, records binary"
    return log.mapInArrow(_Pack(to_arrow_schema(log.schema), shard, offset, block), packed)


def first_deliveries(stream: DataFrame, prefer: str | None = None, block: int = BLOCK) -> DataFrame:
    """Each (shard, offset) of a log stream once, however late a copy or a shard arrives.

    Shard and offset are never null.  ``prefer`` names a timestamp or number, not null, whose smallest value is kept among copies in
    one micro-batch; else any copy may be.
    """
    shard, offset = LOG_KEY
    schema = to_arrow_schema(stream.schema)
    first = keyed_state_stream(parcels(stream, block), [shard, "_block"], FirstDeliveries(schema, offset, block, prefer), "records binary")
    return first.mapInArrow(_Unpack(schema), stream.schema)
