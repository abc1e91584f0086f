"""Packing documents into training sequences of bounded length with hardly any padding.

Every partition keeps a fixed number of open windows.  What is left of a document
after its full windows goes into the open window it fits best; when it fits none, the
fullest window is topped up with the document's next ids and emitted.  The windows
still open when a partition ends are merged: laid end to end and cut at the window size.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.llm.common import saved, table
from chronoweave.llm.tokens import WordwiseEncoder, encode_documents, load_spec, slices

SEQUENCE = 1024
OPEN_WINDOWS = 32
#: Windows left open that one merging task takes.
MERGED = 4096

PIECES = "array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint>>"
SCHEMA = f"sequence_id long, full boolean, tokens array<int>, pieces {PIECES}"
_PIECE = pa.struct([(name, pa.int64()) for name in ("doc_id", "start", "length", "doc_tokens")])
_ARROW = pa.schema([("sequence_id", pa.int64()), ("full", pa.bool_()), ("tokens", pa.list_(pa.int32())), ("pieces", pa.list_(_PIECE))])


class Windows:
    """The open windows of one partition, and the sequences it has emitted."""

    def __init__(self, size: int, most_open: int, first_id: int):
        self.size, self.most_open, self.next_id = size, most_open, first_id
        self.open: list = []  # (ids free, number, pieces), ascending: the first is the fullest
        self.rows: list = []

    def emit(self, pieces: list, full: bool = True) -> None:
        self.rows.append((self.next_id, full, np.concatenate([ids for _, ids in pieces]), [about for about, _ in pieces]))
        self.next_id += 1

    def put(self, doc_id: int | None, start: int, ids: np.ndarray, doc_tokens: int) -> None:
        """Place ids of a document from ``start`` on, cutting them only into full windows."""
        while len(ids):
            best = bisect_left(self.open, (len(ids),))
            if len(ids) >= self.size:
                take, free, pieces = self.size, self.size, []
            elif best < len(self.open):
                free, _, pieces = self.open.pop(best)
                take = len(ids)
            elif len(self.open) < self.most_open:
                take, free, pieces = len(ids), self.size, []
            else:
                free, _, pieces = self.open.pop(0)
                take = free
            # A copy, so that an open window doesn't hold on to the ids of a whole batch.
            pieces.append(((doc_id, start, take, doc_tokens), ids[:take].copy()))
            if take == free:
                self.emit(pieces)
            else:
                insort(self.open, (free - take, self.next_id + len(self.rows) + start, pieces), key=lambda w: w[0])
            start, ids = start + take, ids[take:]

    def close(self) -> None:
        for _, _, pieces in self.open:
            self.emit(pieces, full=False)
        self.open = []

    def taken(self) -> pa.RecordBatch:
        """The sequences emitted since the last call."""
        rows, self.rows = self.rows, []
        ends = np.cumsum([0] + [len(r[2]) for r in rows], dtype="i4")
        ids = np.concatenate([r[2] for r in rows]).astype("i4") if rows else np.empty(0, "i4")
        pieces = pa.array([[dict(zip(_PIECE.names, p)) for p in r[3]] for r in rows], pa.list_(_PIECE))
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.bool_()),
                                           pa.ListArray.from_arrays(pa.array(ends), pa.array(ids)), pieces], schema=_ARROW)


def _pack(spec: str, end_id: int, size: int, most_open: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = WordwiseEncoder(spec), Windows(size, most_open, TaskContext.get().partitionId() << 32)
        for batch in slices(batches):
            ids, ends = encode_documents(batch.column("text"), encoder, end_id)
            for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                windows.put(doc_id, 0, ids[a:b], b - a)
            yield windows.taken()
        windows.close()
        yield windows.taken()

    return run


def _merge(size: int):
    """Lay windows end to end and cut them at ``size``; only the last sequence of a task may be short."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(size, 1, (1 << 62) + (TaskContext.get().partitionId() << 32))
        for batch in batches:
            for ids, pieces in zip(batch.column("tokens"), batch.column("pieces").to_pylist()):
                ids, at = ids.values.to_numpy(), 0
                for p in pieces:
                    windows.put(p["doc_id"], p["start"], ids[at:at + p["length"]], p["doc_tokens"])
                    at += p["length"]
            yield windows.taken()
        windows.close()
        yield windows.taken()

    return run


def pack(docs: DataFrame, spec: str, end_id: int = 0, size: int = SEQUENCE, most_open: int = OPEN_WINDOWS) -> DataFrame:
    """Sequences of at most ``size`` token ids: sequence_id, tokens, and the pieces they are made of, in order.

    Every id of every document (its text's ids and ``end_id``) lies in exactly one piece; pieces say which
    document they come from, how many of its ids stand before, and how many it has.  A null text counts as empty, a
    null doc_id stays null, repeated rows are packed each for itself, an empty table gives no rows.  All sequences but one per
    merging task are full.
    """
    packed = saved(docs.select("doc_id", "text").mapInArrow(_pack(spec, end_id, size, most_open), SCHEMA))
    left = packed.filter("not full")
    tasks = left.count() // MERGED + 1
    # Dealt by id in runs, so the result doesn't depend on the order in which rows arrive.
    merged = left.repartitionByRange(tasks, "sequence_id").sortWithinPartitions("sequence_id").mapInArrow(_merge(size), SCHEMA)
    return packed.filter("full").union(merged).drop("full")


def piece_digests(sequences: DataFrame) -> DataFrame:
    """One row per piece of packed sequences: its place in document and sequence, and the CRC-32 of its ids.

    The CRC-32 is taken over the ids as little-endian unsigned 32-bit integers.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, pieces = batch.column("tokens"), batch.column("pieces")
            flat = memoryview(tokens.values.to_numpy().astype("<u4")).cast("B")
            about = pieces.flatten()
            per = np.diff(pieces.offsets.to_numpy())
            lengths = about.field("length").to_numpy()
            at = np.cumsum(lengths) - lengths + tokens.offsets[0].as_py()  # pieces follow each other without gaps
            begins = np.repeat(tokens.offsets.to_numpy()[:-1], per)
            crc = [zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(at.tolist(), (at + lengths).tolist())]
            yield pa.record_batch([about.field("doc_id"), about.field("start"), about.field("length"), pa.array(crc, pa.int64()),
                                   about.field("doc_tokens"), pa.array(np.repeat(batch.column("sequence_id").to_numpy(), per)),
                                   pa.array(at - begins)], names)

    return sequences.select("sequence_id", "tokens", "pieces").mapInArrow(run, ", ".join(f"{n} long" for n in names))


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pieces of all documents, packed into sequences of 1,024 ids."""
    return piece_digests(pack(table(spark, base_dir, "documents"), load_spec()))
