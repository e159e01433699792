"""Write pages to WARC files (ISO 28500) and scan existing files for records.

Tasks stream the files through PyArrow, so they can be of any size and reside on any file system
supported by both Spark and PyArrow.
"""

import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import islice
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from recordfold import filesystem
from recordfold.scratch import materialize

CHUNK_BYTES = 16 << 10
ROWS_PER_BATCH = 10_000
SPAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
        "record_id": pa.string(),
        "is_readable": pa.bool_(),
    }
)

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_START = b"\x1f\x8b\x08"
_WARC_START = b"WARC/1."
_BLANK_LINE = b"\r\n\r\n"
_RECORD_ID = re.compile(rb"^WARC-Record-ID:[ \t]*(\S+)", re.IGNORECASE | re.MULTILINE)
_CONTENT_LENGTH = re.compile(rb"Content-Length:[ \t]*(\d{1,15})\s*", re.IGNORECASE)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Spark directory URI to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(uri, safe="/:@").replace("s3a://", "s3://", 1))


def _record(
    location: str, url: str | None, html: bytes, date: str
) -> tuple[str, bytes]:
    """Serialize a WARC resource record and return its id and bytes."""
    record_id = (
        f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date} {location} {url}')}>"
    )
    target_uri = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )
    header = (
        "WARC/1.1\r\n"
        "WARC-Type: resource\r\n"
        f"WARC-Record-ID: {record_id}\r\n"
        f"WARC-Date: {date}\r\n"
        f"WARC-Target-URI: {target_uri}\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(html).hexdigest()}\r\n"
        "Content-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(html)}"
    )
    return record_id, _BLANK_LINE.join([header.encode(), html, b""])


def write_warc(
    pages: DataFrame, output_dir: str, captured_at: datetime, level: int = 3
) -> DataFrame:
    """Write `pages` (page_id, url, html) to an empty directory and return the record index.

    Each partition becomes a `.warc.gz` file with one gzip member per page, compressed at `level`.
    Files are committed atomically, and a retried task writes identical bytes. Null HTML produces
    an empty record, a null URL becomes `about:blank`, and duplicate rows each get a record. Pages
    are never truncated, extra columns are ignored, and empty input produces no files.
    """
    if filesystem.list_names(pages.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    uri = filesystem.qualify_path(pages.sparkSession, output_dir)
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(uri)
        file = f"part-{TaskContext.get().partitionId():05}.warc.gz"
        offset = 0
        temp_path = f"{path}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as sink:
            for batch in batches:
                index_rows = []
                for url, html in zip(batch["url"], batch["html"]):
                    record_id, record = _record(
                        f"{file} {offset}", url.as_py(), html.as_py(), date
                    )
                    length = sink.write(zlib.compress(record, level, _GZIP_WBITS))
                    index_rows.append((file, offset, length, record_id))
                    offset += length
                yield pa.record_batch(
                    [batch["page_id"], *zip(*index_rows)], index_columns
                )
        if offset:
            fs.move(temp_path, f"{path}/{file}")
        else:
            fs.delete_file(temp_path)

    fs, path = resolve_filesystem(uri)
    fs.create_dir(path)
    html = F.coalesce("html", F.lit("")).cast("binary").alias("html")
    sorted_pages = pages.select("page_id", "url", html).sortWithinPartitions(
        "page_id", "url", "html"
    )
    id_type = sorted_pages.schema["page_id"].dataType.simpleString()
    index_columns = ["page_id", "file", "offset", "length", "record_id"]
    schema = (
        f"page_id {id_type}, file string, offset long, length long, record_id string"
    )
    return materialize(sorted_pages.mapInArrow(write_partition, schema), "warc-index")


def _skip_member(source: BinaryIO) -> bytes | None:
    """Skip one gzip member and return its first decompressed chunk, or None if it is corrupt."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    first_chunk = b""
    try:
        while not decompressor.eof and (chunk := source.read(CHUNK_BYTES)):
            decompressed = decompressor.decompress(chunk)
            first_chunk = first_chunk or decompressed
    except zlib.error:
        return None
    source.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return first_chunk if decompressor.eof else None


def _skip_record(source: BinaryIO) -> bytes | None:
    """Skip one uncompressed record and return its header, or None if its framing is corrupt."""
    header, content_length = b"", None
    while (line := source.readline(CHUNK_BYTES)) not in (b"\r\n", b""):
        header = (header + line)[:CHUNK_BYTES]
        if length_match := _CONTENT_LENGTH.fullmatch(line):
            content_length = int(length_match[1])
    if content_length is None or source.tell() + content_length > source.raw.size():
        return None
    source.seek(content_length, io.SEEK_CUR)
    return header if source.read(len(_BLANK_LINE)) == _BLANK_LINE else None


def _find_marker(source: BinaryIO, marker: bytes, start: int) -> int:
    """Return the offset of the first marker at or after `start`, or the EOF offset if not found."""
    while True:
        source.seek(start)
        chunk = source.read(CHUNK_BYTES + len(marker))
        if marker in chunk or len(chunk) <= CHUNK_BYTES:
            return start + len(chunk.partition(marker)[0])
        start += CHUNK_BYTES


def _iter_spans(source: BinaryIO, skip_fn: Callable, marker: bytes) -> Iterator[tuple]:
    """Split a file into records and corrupt byte ranges, resyncing at the next record marker."""
    offset, file_size = 0, source.raw.size()
    while offset < file_size:
        header = skip_fn(source) or b""
        is_readable = header.startswith(_WARC_START)
        end = source.tell() if is_readable else _find_marker(source, marker, offset + 1)
        source.seek(offset)
        digest = hashlib.sha256()
        for chunk_start in range(offset, end, CHUNK_BYTES):
            digest.update(source.read(min(CHUNK_BYTES, end - chunk_start)))
        id_match = _RECORD_ID.search(header)
        record_id = id_match[1].decode(errors="replace") if id_match else None
        yield offset, end - offset, digest.hexdigest(), record_id, is_readable
        offset = end


def hash_records(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the SHA-256 of each record as stored in a directory's `.warc` and `.warc.gz` files.

    Corrupt or incomplete byte ranges also get a row, with `is_readable` set to false. Every byte of
    a file therefore belongs to exactly one row, and records after a corrupt range are still found.
    """
    uri = filesystem.qualify_path(spark, input_dir)

    def scan_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = resolve_filesystem(uri)
        for file in (file for batch in batches for file in batch["file"].to_pylist()):
            is_gzipped = file.endswith(".gz")
            framing = (
                (_skip_member, _GZIP_START)
                if is_gzipped
                else (_skip_record, _WARC_START)
            )
            with io.BufferedReader(
                fs.open_input_file(f"{path}/{file}"), 1 << 20
            ) as source:
                rows = ((file, *span) for span in _iter_spans(source, *framing))
                while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
                    yield pa.record_batch(list(zip(*batch_rows)), SPAN_SCHEMA)

    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    listing = spark.read.format("binaryFile").options(**options).load(input_dir)
    files = listing.select(F.substr("path", F.lit(len(uri) + 2)).alias("file"))
    return files.mapInArrow(scan_files, from_arrow_schema(SPAN_SCHEMA))
