"""Executor-side file reading for formats that have no Spark data source.

Files are opened through PyArrow, which supports range reads on local and mounted files, HDFS, S3,
Google Cloud Storage and Azure.
"""

import io
import math
import re
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import Any, BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

BYTES_PER_READ = 1 << 20
# Target total input size per task. A larger file counts as one full task.
BYTES_PER_TASK = 32 << 20
# A task flushes its output batch when it reaches either the row or the character limit.
ROWS_PER_BATCH, CHARS_PER_BATCH = 10_000, 8 << 20

_URI_PATTERN = re.compile("([^:]+:(?://[^/]*)?)/?(.*)", re.DOTALL)
# Connecting to storage costs extra requests, so connections are cached and reused across files.
_connections: dict[str, tuple[FileSystem, str]] = {}


class StorageError(Exception):
    """A storage I/O failure. It does not imply a corrupt file, so the task must be retried."""


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow file system and path."""
    root, relative_path = _URI_PATTERN.match(uri).groups()
    if root not in _connections:
        _connections[root] = FileSystem.from_uri(root.replace("s3a:", "s3:", 1) + "/")
    fs, base_path = _connections[root]
    return fs, f"{base_path.rstrip('/')}/{relative_path}"


class _RangedFile(io.RawIOBase):
    """A file backed by range reads. Raises `StorageError` to separate I/O errors from bad data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}
        if origins[whence] + offset < 0:
            raise OSError("there is nothing before the start of the file")
        self._position = origins[whence] + offset
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._size - self._position)
        try:
            content = (
                self._file.read_at(read_size, self._position) if read_size > 0 else b""
            )
        except OSError as exc:
            raise StorageError(exc) from exc
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        self._file.close()
        super().close()


def open_file(uri: str) -> BinaryIO:
    """Open a seekable binary reader that buffers only the most recently read range."""
    fs, path = resolve_uri(uri)
    return io.BufferedReader(_RangedFile(fs.open_input_file(path)), BYTES_PER_READ)


def iter_byte_chunks(content: BinaryIO) -> Iterator[bytes]:
    """Iterate over the rest of an open file in chunks of up to `BYTES_PER_READ` bytes."""
    return iter(partial(content.read, BYTES_PER_READ), b"")


def flat_map(
    rows: DataFrame,
    func: Callable[[dict[str, Any]], Iterable[tuple]],
    added_schema: pa.Schema,
    drop_cols: tuple[str, ...] = (),
) -> DataFrame:
    """Emit each row once per tuple from `func`, with the tuple appended as `added_schema` columns.

    Output is streamed in batches, so one input row may produce more data than fits in task memory.
    """
    passthrough_schema = rows.drop(*drop_cols).schema

    def build_batch(
        batch: pa.RecordBatch, row_indices: list[int], outputs: list[tuple]
    ) -> pa.RecordBatch:
        added_cols = [
            pa.array(values, field.type)
            for field, values in zip(added_schema, zip(*outputs))
        ]
        passthrough_cols = [
            batch[name].take(row_indices) for name in passthrough_schema.names
        ]
        return pa.record_batch(
            passthrough_cols + added_cols, passthrough_schema.names + added_schema.names
        )

    def expand_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, outputs, n_chars = [], [], 0
            for row_index in range(len(batch)):
                for values in func(batch.slice(row_index, 1).to_pylist()[0]):
                    row_chars = sum(
                        len(value) for value in values if isinstance(value, str)
                    )
                    if outputs and (
                        n_chars + row_chars > CHARS_PER_BATCH
                        or len(outputs) >= ROWS_PER_BATCH
                    ):
                        yield build_batch(batch, row_indices, outputs)
                        row_indices, outputs, n_chars = [], [], 0
                    row_indices.append(row_index)
                    outputs.append(values)
                    n_chars += row_chars
            if outputs:
                yield build_batch(batch, row_indices, outputs)

    return rows.mapInArrow(
        expand_batches,
        StructType([*passthrough_schema, *from_arrow_schema(added_schema)]),
    )


def repartition_by_size(work: DataFrame, n_bytes: str) -> DataFrame:
    """Repartition narrow work-item rows based on the input sizes in their `n_bytes` column."""
    task_fraction = F.least(F.col(n_bytes) / BYTES_PER_TASK, F.lit(1))
    n_rows, n_full_tasks = work.agg(
        F.count("*"), F.zeroifnull(F.sum(task_fraction))
    ).first()
    # Hashing may put several large items in one partition, so over-partition to limit skew.
    n_tasks = 4 * max(
        math.ceil(n_full_tasks), work.sparkSession.sparkContext.defaultParallelism
    )
    return work.repartitionByRange(
        max(1, min(n_rows, n_tasks)), F.xxhash64(*work.columns)
    )
