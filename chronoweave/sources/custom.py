"""User-written partitioned sources with open, read, cancel and close hooks, as tables or streams.

A :class:`PartitionReader` subclass says how to read one partition: a byte range of a Parquet file.
The Python data source below plans the ranges from file sizes alone, runs ``open`` before and
``close`` after each partition's rows on the executors, and ``cancel`` when Spark stops reading early.
As a stream, each round of new files is noted in a log folder, so every file is read
once, whatever its name or time, also after a restart.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

#: Bytes of a file that one partition covers.
PART_BYTES = 128 << 20


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(path) if ":" in path.split("/")[0] else (fs.LocalFileSystem(), path)


class FileRange(InputPartition):
    """The row groups of a file whose middle lies in a range of its bytes; ``root`` tells the file system."""

    def __init__(self, root: str, path: str, start: int, end: int):
        super().__init__((root, path, start, end))
        self.root, self.path, self.start, self.end = root, path, start, end


class PartitionReader:
    """Hooks of a user-written source: ``open`` once per partition, ``read`` batches, ``close`` always."""

    def __init__(self, columns: list[str]):
        self.columns = columns
        self.cancelled = False

    def open(self, partition: FileRange) -> None:
        self.file = pq.ParquetFile(_opened(partition.root)[0].open_input_file(partition.path),
                                   coerce_int96_timestamp_unit="us")

    def _has(self, partition: FileRange, group: int) -> bool:
        meta = self.file.metadata.row_group(group)
        columns = [meta.column(i) for i in range(meta.num_columns)]
        middle = columns[0].data_page_offset + sum(c.total_compressed_size for c in columns) // 2
        return partition.start <= middle < partition.end

    def read(self, partition: FileRange) -> Iterator:
        groups = [i for i in range(self.file.metadata.num_row_groups) if self._has(partition, i)]
        if groups:
            yield from self.file.iter_batches(row_groups=groups, columns=self.columns)

    def cancel(self) -> None:
        self.cancelled = True

    def close(self) -> None:
        self.file.close()


def _files(root: str) -> dict[str, int]:
    """Path and size of the file at ``root``, or of all files below it that aren't hidden."""
    where, path = _opened(root)
    info = where.get_file_info(path)
    found = [info] if info.is_file else where.get_file_info(fs.FileSelector(path, recursive=True))
    return {f.path: f.size for f in found if f.is_file and not any(p[0] in "._" for p in f.path[len(path):].split("/") if p)}


def _ranges(root: str, files: dict[str, int]) -> list[FileRange]:
    return [FileRange(root, path, start, start + PART_BYTES) for path, size in sorted(files.items())
            for start in range(0, size, PART_BYTES)]


def _run(reader_cls, columns, partition) -> Iterator:
    reader = reader_cls(columns)
    reader.open(partition)
    try:
        for batch in reader.read(partition):
            if reader.cancelled:
                break
            yield batch
    except GeneratorExit:
        reader.cancel()
        raise
    finally:
        reader.close()


class _BatchReader(DataSourceReader):
    def __init__(self, options, schema, reader_cls):
        self.root = options["path"]
        self.columns = [f.name for f in schema.fields]
        self.reader_cls = reader_cls

    def partitions(self):
        return _ranges(self.root, _files(self.root))

    def read(self, partition):
        yield from _run(self.reader_cls, self.columns, partition)


class _StreamReader(DataSourceStreamReader):
    """Offsets count rounds of new files; the log folder holds one JSON file of paths and sizes per round."""

    def __init__(self, options, schema, reader_cls):
        self.root, self.log = options["path"], options["log"]
        self.columns = [f.name for f in schema.fields]
        self.reader_cls = reader_cls
        self.rounds = None

    def _known(self) -> list[dict[str, int]]:
        if self.rounds is None:
            where, log = _opened(self.log)
            where.create_dir(log)
            self.rounds = [json.loads(where.open_input_file(path).read()) for path in sorted(_files(self.log)) if path.endswith(".json")]
        return self.rounds

    def initialOffset(self):
        return {"round": 0}

    def latestOffset(self):
        rounds = self._known()
        seen = {path for files in rounds for path in files}
        fresh = {path: size for path, size in _files(self.root).items() if path not in seen}
        if fresh:
            where, log = _opened(self.log)
            name = f"{log}/{len(rounds):09d}"
            with where.open_output_stream(f"{name}.part") as out:
                out.write(json.dumps(fresh).encode())
            where.move(f"{name}.part", f"{name}.json")
            rounds.append(fresh)
        return {"round": len(rounds)}

    def partitions(self, start, end):
        return [part for files in self._known()[start["round"]:end["round"]] for part in _ranges(self.root, files)]

    def read(self, partition):
        yield from _run(self.reader_cls, self.columns, partition)

    def commit(self, end):
        pass


class PartitionedFileSource(DataSource):
    """A source over ``path`` (a Parquet file or a folder of them) read by :attr:`reader_cls`.

    The schema is declared by the caller; :func:`register_source` binds a reader class.
    """

    reader_cls = PartitionReader

    @classmethod
    def name(cls):
        return "partitioned_files"

    def schema(self):
        raise ValueError("declare the schema with .schema(...) when reading this source")

    def reader(self, schema):
        return _BatchReader(self.options, schema, self.reader_cls)

    def streamReader(self, schema):
        return _StreamReader(self.options, schema, self.reader_cls)


def register_source(spark: SparkSession, reader_cls=PartitionReader, name: str = "partitioned_files"):
    """Register a source whose partitions are read by ``reader_cls``; returns the format name."""
    source = type(f"{reader_cls.__name__}Source", (PartitionedFileSource,),
                  {"reader_cls": reader_cls, "name": classmethod(lambda cls: name)})
    spark.dataSource.register(source)
    return name


def read_partitioned(spark: SparkSession, path: str, schema, reader_cls=PartitionReader, log: str | None = None) -> DataFrame:
    """Read a file or folder through the user-written reader: as a table, or as a stream if a ``log`` folder is given.

    The log belongs to the stream's checkpoint: use it for that stream alone.  Files must be complete when they appear.
    """
    fmt = register_source(spark, reader_cls)
    reader = spark.read if log is None else spark.readStream.option("log", log)
    return reader.format(fmt).schema(schema).option("path", path).load()
