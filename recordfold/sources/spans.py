"""Split a large uncompressed file at record boundaries so that it can be read in parallel.

The meaning of a byte depends on the quote state and, in JSON, on the nesting depth. Each task
therefore first scans a byte range for both initial states, outside and inside quotes. Running
totals over a file's ranges then resolve the actual state, and with it a record boundary in each.

A *span* runs from one such boundary to the next. With the file's prefix prepended (its header row
or the opening of its array), it is a standalone file that the `pieces` module splits into chunks
like any other. A file is valid if and only if all its spans are.
"""

import re
from collections.abc import Iterator
from typing import Any, BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.operators.joins import broadcast_if_small, join_lookup
from recordfold.scratch import materialize, materialize_with_count
from recordfold.sources.pieces import (
    ENVELOPE_KEYS,
    FIELD_PATTERN,
    HEADER_PATTERN,
    SPLITTERS,
    keep_latest_attempts,
    read_file_chunks,
)
from recordfold.sources.tasks import (
    BYTES_PER_READ,
    iter_byte_chunks,
    repartition_by_size,
    flat_map,
    open_file,
)

RANGE_BYTES = 16 << 20

# Attempt number for an unreadable span. It supersedes every attempt of the file's other spans.
_INVALID_ATTEMPT = 2**31 - 1
_RANGE_SCHEMA = pa.schema(
    {"n_head": pa.int64(), "start": pa.int64(), "n_range": pa.int64()}
)
_SCAN_RESULT_TYPE = pa.struct(
    {
        "ends_quoted": pa.int32(),
        "cut": pa.int64(),
        "depth": pa.int64(),
        "lowest": pa.int64(),
    }
)
_RANGE_SCAN_SCHEMA = pa.schema(
    {"outside": _SCAN_RESULT_TYPE, "inside": _SCAN_RESULT_TYPE}
)
_CHUNK_SCHEMA = pa.schema(
    {
        "file_text": pa.string(),
        "n_before": pa.int64(),
        "n_records": pa.int64(),
        "draft": pa.int32(),
    }
)


class _ScanResult(NamedTuple):
    """The result of scanning a byte range from one initial quote state.

    `cut` is a candidate split point. `depth` and `lowest` are the final and minimum nesting depths,
    relative to the start of the range.
    """

    ends_quoted: int
    cut: int | None
    depth: int = 0
    lowest: int = 0


class _DelimitedFormat:
    """Ranges are aligned to lines, which either start a record or continue a quoted field."""

    border = re.compile(b"\n")
    separator = b""
    _record = re.compile(rf"{FIELD_PATTERN}(?:;{FIELD_PATTERN})*+\n".encode())
    _records = re.compile(b"(?:%s)*+" % _record.pattern)

    def head(self, start: bytes) -> bytes:
        header_match = HEADER_PATTERN.match(start.decode(errors="surrogateescape"))
        return header_match[0].encode(errors="surrogateescape") if header_match else b""

    def closing(self, prefix: bytes) -> bytes:
        return b""

    def survey(self, text: bytes, offset: int) -> Iterator[_ScanResult]:
        first_record = self._record.match(b'"' + text)
        for split_point in 0, first_record and first_record.end() - 1:
            ends_quoted = split_point is None or self._records.match(
                text, split_point
            ).end() < len(text)
            yield _ScanResult(
                int(ends_quoted),
                None if split_point in (None, len(text)) else offset + split_point,
            )


class _JsonFormat:
    """Ranges start anywhere outside an escape sequence. Spans end between objects in the array."""

    border = re.compile(rb"[^\\]")
    separator = b","
    _opening = re.compile(
        rf'\s*(?:\{{\s*"(?:{"|".join(ENVELOPE_KEYS)})"\s*:\s*)?\[|'.encode()
    )
    _joint = re.compile(rb"\}\s*,(?=\s*\{)")

    def head(self, start: bytes) -> bytes:
        return self._opening.match(start)[0]

    def closing(self, prefix: bytes) -> bytes:
        return b"]}" if b"{" in prefix else b"]"

    def survey(self, text: bytes, offset: int) -> Iterator[_ScanResult]:
        unescaped = np.frombuffer(
            text.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
        )
        quote_positions = np.flatnonzero(unescaped == ord('"'))
        bracket_positions = np.flatnonzero(np.isin(unescaped, list(b"[]{}")))
        depth_deltas = np.where(
            np.isin(unescaped[bracket_positions], list(b"[{")), 1, -1
        )
        parities = np.searchsorted(quote_positions, bracket_positions) % 2
        for starts_quoted in 0, 1:
            is_unquoted = parities == starts_quoted
            depths = np.append(0, np.cumsum(depth_deltas[is_unquoted]))
            candidate_ends = bracket_positions[is_unquoted][depths[1:] == depths.min()]
            boundaries = filter(
                None, (self._joint.match(text, end) for end in candidate_ends)
            )
            split_point = next(
                (offset + boundary.end() for boundary in boundaries), None
            )
            yield _ScanResult(
                (starts_quoted + len(quote_positions)) % 2,
                split_point,
                depths[-1],
                depths.min(),
            )


_FORMATS = {"csv": _DelimitedFormat(), "json": _JsonFormat()}


def _file_extension(file: dict[str, Any]) -> str:
    return file["path"].rpartition(".")[2]


def _plan_byte_ranges(file: dict[str, Any]) -> Iterator[tuple[int, int, int]]:
    """Yield the byte ranges after a file's prefix; none if it has no prefix to prepend to spans."""
    with open_file(file["path"]) as content:
        prefix_length = len(
            _FORMATS[_file_extension(file)].head(content.read(BYTES_PER_READ))
        )
    if prefix_length:
        yield from (
            (prefix_length, start, RANGE_BYTES)
            for start in range(prefix_length, file["n_bytes"], RANGE_BYTES)
        )


def _find_next_boundary(content: BinaryIO, offset: int, pattern: re.Pattern) -> int:
    """Return the first position at or after `offset` that follows a match of `pattern`, or EOF."""
    content.seek(offset - 1)
    for chunk in iter_byte_chunks(content):
        if boundary_match := pattern.search(chunk):
            return content.tell() - len(chunk) + boundary_match.end()
    return content.tell()


def _scan_range(part: dict[str, Any]) -> Iterator[tuple[_ScanResult, ...]]:
    file_format = _FORMATS[_file_extension(part)]
    bounds = (part["start"], part["start"] + part["n_range"])
    with open_file(part["path"]) as content:
        start, stop = (
            _find_next_boundary(
                content, min(offset, part["n_bytes"]), file_format.border
            )
            for offset in bounds
        )
        content.seek(start)
        yield tuple(file_format.survey(content.read(stop - start), start))


def _find_split_points(scans: DataFrame) -> DataFrame:
    """Return record start offsets, at most one per range, with `file_no` and `n_head`."""
    file_window = Window.partitionBy("file_no").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(value: Column) -> Column:
        return F.zeroifnull(F.sum(value).over(preceding_window))

    # A range preserves the quote state, flips it, or resets it to a fixed value. A range's initial
    # state is the result of the latest reset, with all subsequent flips applied.
    flips = F.col("outside.ends_quoted")
    with_flip_counts = scans.withColumn("n_turns", sum_preceding(flips))
    n_flips_at_reset = F.when(flips == F.col("inside.ends_quoted"), F.col("n_turns"))
    n_flips = F.col("n_turns") - F.zeroifnull(
        F.max(n_flips_at_reset).over(preceding_window)
    )
    actual_scan = F.when(n_flips % 2 == 0, F.col("outside")).otherwise(F.col("inside"))
    resolved = with_flip_counts.withColumn("case", actual_scan).select(
        "file_no", "n_head", "start", "case.*"
    )
    with_depths = resolved.withColumn(
        "lowest", sum_preceding(F.col("depth")) + F.col("lowest")
    )
    # Once the array of records has ended, the rest of the file belongs to the last span.
    with_end_flag = with_depths.withColumn(
        "has_ended", F.min("lowest").over(file_window) < 0
    )
    return (
        with_end_flag.filter("lowest = 0 AND NOT has_ended")
        .select("file_no", "n_head", "cut")
        .dropna()
    )


def _plan_spans(files: DataFrame) -> DataFrame:
    """Return `start` and `stop` for each span of multi-span files. A file's last `stop` is null."""
    ranges = materialize(
        flat_map(
            repartition_by_size(files, "n_bytes"), _plan_byte_ranges, _RANGE_SCHEMA
        ),
        "ranges",
    )
    split_points = _find_split_points(
        flat_map(
            repartition_by_size(ranges, "n_range"), _scan_range, _RANGE_SCAN_SCHEMA
        )
    )
    file_window = Window.partitionBy("file_no").orderBy("cut")
    first_span = F.when(F.row_number().over(file_window) == 1, F.array(F.lit(0), "cut"))
    spans = split_points.withColumn(
        "ends", F.array(first_span, F.array("cut", F.lead("cut").over(file_window)))
    )
    spans = spans.withColumn("ends", F.explode(F.array_compact("ends")))
    return spans.selectExpr("file_no", "n_head", "ends[0] AS start", "ends[1] AS stop")


def _read_span_as_file(content: BinaryIO, span: dict[str, Any]) -> Iterator[bytes]:
    """Yield a span's bytes, adding the prefix and suffix needed to make it a standalone file."""
    start = span.get("start")
    stop = span.get("stop")
    file_format = _FORMATS.get(_file_extension(span))
    yield (prefix := content.read(span.get("n_head") or 0))
    if start:
        content.seek(start)
    if stop is None:
        yield from iter_byte_chunks(content)
        return
    for n_remaining in range(
        stop - len(file_format.separator) - content.tell(), 0, -BYTES_PER_READ
    ):
        yield content.read(min(n_remaining, BYTES_PER_READ))
    yield file_format.closing(prefix)


def _pieces(span: dict[str, Any]) -> Iterator[tuple[str | None, int, int, int]]:
    splitter = SPLITTERS.get(_file_extension(span))
    with open_file(span["path"]) as content:
        for chunk in read_file_chunks(
            _read_span_as_file(content, span), span["n_bytes"], splitter
        ):
            attempt = _INVALID_ATTEMPT if chunk.text is None else chunk.draft
            yield chunk.text, chunk.n_before, chunk.n_records, attempt


def _adjust_record_offsets(chunks: DataFrame, n_spans: int) -> DataFrame:
    """Add the record count of a file's earlier spans to each chunk's `n_before`."""
    span_key = ["file_no", "start"]
    record_counts = (
        chunks.dropna(subset=span_key)
        .groupBy(span_key)
        .agg(F.sum("n_records").alias("size"))
    )
    running_total = F.sum("size").over(Window.partitionBy("file_no").orderBy("start"))
    offsets = record_counts.select(
        *span_key, (running_total - F.col("size")).alias("offset")
    )
    n_before = F.col("n_before") + F.zeroifnull("offset")
    return join_lookup(chunks, offsets, span_key, n_spans).withColumn(
        "n_before", n_before
    )


def read_in_chunks(files: DataFrame) -> DataFrame:
    """Read files, given by `file_no`, `path` and `n_bytes`, as rows of `file_text` and `n_before`.

    Large delimited files, and large JSON files that start with their record array, are read in
    parallel. Any other file is streamed by one task. An unreadable file yields one null-text row.
    """
    columns = [*files.columns, "file_text", "n_before"]
    is_splittable = F.substring_index("path", ".", -1).isin(*_FORMATS)
    large_files = files.filter(is_splittable & (F.col("n_bytes") > 2 * RANGE_BYTES))
    if large_files.isEmpty():
        chunks = flat_map(repartition_by_size(files, "n_bytes"), _pieces, _CHUNK_SCHEMA)
        return keep_latest_attempts(chunks, ["file_no"]).select(columns)

    spans, n_spans = materialize_with_count(_plan_spans(large_files), "spans")
    length = F.coalesce("stop", "n_bytes") - F.zeroifnull("start")
    file_spans = files.join(broadcast_if_small(spans, n_spans), "file_no", "left")
    file_spans = repartition_by_size(file_spans.withColumn("length", length), "length")
    chunks = keep_latest_attempts(
        flat_map(file_spans, _pieces, _CHUNK_SCHEMA), ["file_no"]
    )
    valid_chunks = _adjust_record_offsets(chunks, n_spans).filter(
        F.isnotnull("file_text")
    )
    invalid_chunks = chunks.filter(F.isnull("file_text"))
    return valid_chunks.select(columns).union(invalid_chunks.select(columns).distinct())
