"""Token-id files for training: Arrow files of equal-length sequences with masks.

Ids of all documents follow each other in ascending doc_id order and are cut into
sequences of fixed length.  A file holds record batches of fixed-size lists, all of
the same number of rows, so sequence i lies in batch ``i // rows`` at row ``i % rows`` and
can be read from a memory map without copying or decoding.  Masks tell ids from the
padding that ends a file.  An index file beside each lists its documents.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoweave.context import checkpoint_root
from chronoweave.llm.common import table
from chronoweave.llm.tokens import WordwiseEncoder, encode_documents, load_spec, slices

SEQUENCE = 2048
#: Sequences per record batch of a file.
BATCH = 256


class SequenceWriter:
    """Writes runs of ids as one file of sequences: columns ids and mask."""

    def __init__(self, sink, length: int, rows: int, id_type: str):
        ids = pa.list_(pa.from_numpy_dtype(id_type), length)
        self.schema = pa.schema([("ids", ids), ("mask", pa.list_(pa.bool_(), length))], {"rows_per_batch": str(rows)})
        self.length, self.rows, self.id_type = length, rows, id_type
        self.file, self.rest = pa.ipc.new_file(sink, self.schema), np.empty(0, id_type)

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        lists = (pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, np.arange(len(ids)) < n_real))
        self.file.write_batch(pa.RecordBatch.from_arrays(list(lists), schema=self.schema))

    def add(self, ids: np.ndarray) -> None:
        ids, step = np.concatenate([self.rest, ids.astype(self.id_type)]), self.length * self.rows
        for at in range(0, len(ids) - step + 1, step):
            self._write(ids[at:at + step], step)
        self.rest = ids[len(ids) // step * step:].copy()

    def close(self) -> None:
        if len(self.rest):
            padding = -len(self.rest) % self.length
            self._write(np.pad(self.rest, (0, padding)), len(self.rest))
        self.file.close()


def read_sequence(file: pa.ipc.RecordBatchFileReader, i: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and mask of sequence ``i``; the ids are a view of the file's memory."""
    batch, row = divmod(i, int(file.schema.metadata[b"rows_per_batch"]))
    ids, mask = (file.get_batch(batch).column(c)[row].values for c in ("ids", "mask"))
    return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


def write_sequences(docs: DataFrame, folder: str, spec: str, end_id: int = 0, length: int = SEQUENCE,
                    rows: int = BATCH) -> list[dict]:
    """Write the ids of all documents, each followed by ``end_id``, as files in ``folder``; return the files in order.

    A file is named by its position and a random part, and counts only once its task has
    succeeded and is in the list returned, so a repeated task leaves no half file in use.
    The list has one entry per file: name, number of documents and of ids, ids before it.
    A null text counts as empty; null ids come first and equal ids in order of text; an
    empty table gives no files.
    """
    where, folder = _opened(folder)
    where.create_dir(folder)
    kind = "u2" if len(WordwiseEncoder(spec).opens_word) <= 1 << 16 else "u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, index = WordwiseEncoder(spec), None, None
        part = TaskContext.get().partitionId()
        name, n_docs, n_ids = f"{part:06d}-{uuid.uuid4().hex[:12]}", 0, 0
        for batch in slices(batches):
            if writer is None:
                where.create_dir(folder)
                sinks = [where.open_output_stream(f"{folder}/{name}.{end}") for end in ("arrow", "index.arrow")]
                writer = SequenceWriter(sinks[0], length, rows, kind)
                index = pa.ipc.new_file(sinks[1], pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64())]))
            ids, ends = encode_documents(batch.column("text"), encoder, end_id)
            writer.add(ids)
            index.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(np.diff(ends))], ["doc_id", "n_tokens"]))
            n_docs, n_ids = n_docs + batch.num_rows, n_ids + len(ids)
        if writer is not None:
            writer.close()
            index.close()
            for sink in sinks:
                sink.close()
            yield pa.record_batch({"part": [part], "name": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    files = [row.asDict() for row in ordered.mapInArrow(run, "part long, name string, n_docs long, n_ids long").collect()]
    before = 0
    for file in sorted(files, key=lambda f: f["part"]):
        file["before"], before = before, before + file["n_ids"]
    return sorted(files, key=lambda f: f["part"])


def read_documents(spark: SparkSession, folder: str, files: list[dict]) -> DataFrame:
    """Read the files back, a task each: per document its id, the ids before it, its own, and their CRC-32.

    The CRC-32 is taken over the ids as little-endian unsigned 32-bit integers.
    """
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    where, folder = _opened(folder)

    def documents(name: str, before: int) -> Iterator[pa.RecordBatch]:
        with where.open_input_file(f"{folder}/{name}.arrow") as data, where.open_input_file(f"{folder}/{name}.index.arrow") as index:
            file, index, batch, rest = pa.ipc.open_file(data), pa.ipc.open_file(index), 0, np.empty(0, "u4")
            for k in range(index.num_record_batches):
                docs = index.get_batch(k)
                sizes, crcs = docs.column("n_tokens").to_numpy(), []
                for size in sizes.tolist():
                    crc = 0
                    while size:
                        if not len(rest):
                            rows = file.get_batch(batch)
                            keep = rows.column("mask").flatten().to_numpy(zero_copy_only=False)
                            rest, batch = rows.column("ids").flatten().to_numpy()[keep].astype("<u4"), batch + 1
                        crc = zlib.crc32(rest[:size].data, crc)
                        size, rest = size - min(size, len(rest)), rest[size:]
                    crcs.append(crc)
                starts = before + np.cumsum(sizes) - sizes
                yield pa.record_batch([docs.column("doc_id"), pa.array(starts), docs.column("n_tokens"), pa.array(crcs, pa.int64())],
                                      ["doc_id", "start", "n_tokens", "ids_crc32"])
                before += int(sizes.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                yield from documents(file["name"], file["before"])

    rows = spark.createDataFrame([(f["name"], f["before"]) for f in files], "name string, before long")
    return rows.repartition(max(1, len(files))).mapInArrow(run, schema)


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token-id files in the shared checkpoint folder and describe them from the files."""
    folder = f"{checkpoint_root(spark)}/sequences-{uuid.uuid4().hex[:12]}"
    return read_documents(spark, folder, write_sequences(table(spark, base_dir, "documents"), folder, load_spec()))
