"""Zip archive extraction. Spark has no zip reader, so this step runs in Python tasks.

Each archive is a row with either inline `zip_bytes` or a file `path`. An inline archive is
extracted by the task that processes its row. For a file, only the central directory is read up
front. Its entries are distributed across tasks, each streaming just its own byte ranges, so
archives and members can be any size. The results are then combined: corruption in any entry
invalidates the whole archive.
"""

import io
import lzma
import struct
import zipfile
import zlib
from collections import deque
from collections.abc import Callable, Collection, Iterator
from functools import partial
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.operators.joins import anti_join
from recordfold.scratch import Materializer, materialize
from recordfold.sources.pieces import (
    SPLITTERS,
    Splitter,
    keep_latest_attempts,
    read_file_chunks,
    split_text,
)
from recordfold.sources.tables import bytes_per_core
from recordfold.sources.tasks import (
    iter_byte_chunks,
    repartition_by_size,
    flat_map,
    open_file,
)

OK = "ok"
NOT_UTF8 = "not_utf8"
EXCLUDED = "excluded"
BAD_ARCHIVE = "bad_archive"
NO_DATA = "no_data"

# Maximum size of a Spark string value.
MAX_MEMBER_BYTES = 2**31 - 64
# Adjacent entries are grouped, and may be buffered by a task, up to this many uncompressed bytes.
RUN_BYTES = 8 << 20
# Every entry range rereads the central directory, so the range size grows by this much per entry.
RUN_BYTES_PER_ENTRY = 1 << 10
# With this many bytes of archives per core, no single row can cause a straggler task.
AMPLE_BYTES_PER_CORE = 256 << 20

_MEMBER_SCHEMA = pa.schema(
    {
        "member_no": pa.int32(),
        "member_name": pa.string(),
        "n_bytes": pa.int64(),
        "member_text": pa.string(),
        "outcome": pa.string(),
        "is_first": pa.bool_(),
        "n_before": pa.int64(),
        "draft": pa.int32(),
    }
)
_ENTRY_RANGE_SCHEMA = pa.schema(
    {"run_start": pa.int32(), "run_stop": pa.int32(), "run_bytes": pa.int64()}
)

# Exceptions that reading a truncated, corrupt or encrypted archive can raise.
_CORRUPTION_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


class _CorruptArchiveError(Exception):
    """Raised when an archive is not a complete, valid zip file."""


class _Member(NamedTuple):
    """A data file in an archive, a chunk of one, or a placeholder if the archive yields none."""

    member_no: int
    member_name: str | None
    n_bytes: int | None
    member_text: str | None
    outcome: str
    is_first: bool = True
    n_before: int = 0
    draft: int = 0


class MemberFilter(NamedTuple):
    """Selects members by name. Excluded members are checksummed and listed, but never decoded."""

    only: Collection[str] | None = None
    without: Collection[str] = ()

    def takes(self, name: str) -> bool:
        """Return whether the named member should be read."""
        return name not in self.without and (self.only is None or name in self.only)


def _open(source: BinaryIO) -> zipfile.ZipFile:
    try:
        return zipfile.ZipFile(source)
    except _CORRUPTION_ERRORS as exc:
        raise _CorruptArchiveError from exc


def _read_entry_sizes(source: BinaryIO) -> list[int]:
    """Return the uncompressed sizes from the central directory, or [] if it is unreadable."""
    try:
        return [entry.file_size for entry in _open(source).infolist()]
    except _CorruptArchiveError:
        return []


def _decompress_entry(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo
) -> Iterator[bytes]:
    """Yield an entry's content in chunks. The checksum is verified after the last chunk."""
    try:
        with archive.open(entry) as stream:
            yield from iter_byte_chunks(stream)
    except _CORRUPTION_ERRORS as exc:
        raise _CorruptArchiveError from exc


class _ArchiveReader(NamedTuple):
    """Reads large members in record-aligned chunks (`in_pieces`), using `split`, or else whole."""

    choice: MemberFilter = MemberFilter()
    in_pieces: bool = False
    split: Splitter | None = None

    def _member(
        self,
        member_no: int,
        entry: zipfile.ZipInfo,
        chunks: Iterator[bytes],
        file_format: str,
    ) -> Iterator[_Member]:
        member_info = member_no, entry.filename, entry.file_size
        if not self.choice.takes(entry.filename):
            yield _Member(*member_info, None, EXCLUDED)
            return
        split = SPLITTERS.get(file_format) if self.in_pieces else self.split
        if split is None and entry.file_size > MAX_MEMBER_BYTES:
            # Only a full read can distinguish an oversized member from a corrupt size field.
            if sum(map(len, chunks)) != entry.file_size:
                raise _CorruptArchiveError
            raise ValueError(
                f"{entry.filename} exceeds the 2 GiB of one text; read it in parts"
            )
        for text, offset, attempt, is_utf8, _ in read_file_chunks(
            chunks, entry.file_size, split
        ):
            yield _Member(
                *member_info, text, OK if is_utf8 else NOT_UTF8, True, offset, attempt
            )

    def _members(
        self, source: BinaryIO, file_format: str, run: slice
    ) -> Iterator[_Member]:
        """Yield the data members in an entry range. On corruption, yield a placeholder and stop."""
        try:
            archive = _open(source)
            entries = list(enumerate(archive.infolist(), start=1))
            data_member_nos = {
                n for n, entry in entries if entry.filename.endswith(f".{file_format}")
            }
            first_member_no = min(data_member_nos, default=None)
            if not data_member_nos and not run.start:
                yield _Member(0, None, None, None, NO_DATA)
            for member_no, entry in entries[run]:
                chunks = _decompress_entry(archive, entry)
                if member_no in data_member_nos:
                    for member in self._member(member_no, entry, chunks, file_format):
                        yield member._replace(is_first=member_no == first_member_no)
                deque(chunks, 0)
        except _CorruptArchiveError:
            yield _Member(0, None, None, None, BAD_ARCHIVE)

    def read_run(self, run: dict[str, Any]) -> Iterator[_Member]:
        """Yield the members in one entry range of an archive file."""
        with open_file(run["path"]) as source:
            entry_range = slice(run["run_start"], run["run_stop"])
            yield from self._members(source, run["file_format"], entry_range)

    def read_row(self, archive: dict[str, Any]) -> Iterator[_Member]:
        """Read an inline archive, keeping only the latest read attempt of each member.

        A corrupt archive yields only a placeholder. An archive too large to buffer is read twice.
        """
        source = io.BytesIO(archive["zip_bytes"] or b"")
        read_members = partial(
            self._members, source, archive["file_format"], slice(None)
        )
        validation_pass, members = read_members(), read_members()
        if sum(_read_entry_sizes(source)) <= RUN_BYTES:
            validation_pass = members = list(members)
        latest_attempts = {}
        for member in validation_pass:
            if member.outcome == BAD_ARCHIVE:
                return iter([member])
            latest_attempts[member.member_no] = member.draft
        return (
            member
            for member in members
            if member.draft == latest_attempts[member.member_no]
        )


def _plan_entry_ranges(archive: dict[str, Any]) -> Iterator[tuple[int, int, int]]:
    """Split a file's entries into per-task ranges. An empty or corrupt archive yields one range."""
    with open_file(archive["path"]) as source:
        sizes = _read_entry_sizes(source)
    start = 0
    n_bytes = 0
    max_bytes = max(RUN_BYTES, RUN_BYTES_PER_ENTRY * len(sizes))
    for index, size in enumerate(sizes):
        if index > start and n_bytes + size > max_bytes:
            yield start, index, n_bytes
            start, n_bytes = index, 0
        n_bytes += min(size, 1 << 60)
    yield start, len(sizes), n_bytes


def _unpack_files(
    archives: DataFrame, reader: _ArchiveReader, save: Materializer
) -> DataFrame:
    entry_ranges = repartition_by_size(
        save(flat_map(archives, _plan_entry_ranges, _ENTRY_RANGE_SCHEMA), "entries"),
        "run_bytes",
    )
    extracted_df = flat_map(
        entry_ranges,
        reader.read_run,
        _MEMBER_SCHEMA,
        ("path", *_ENTRY_RANGE_SCHEMA.names),
    )
    members = keep_latest_attempts(extracted_df, ["archive_no", "member_no"], save)
    corrupt_df = members.filter(F.col("outcome") == BAD_ARCHIVE)
    if n_corrupt := corrupt_df.count():
        valid_df = anti_join(members, corrupt_df.select("archive_no"), n_corrupt)
        return corrupt_df.distinct().unionByName(valid_df)
    return members


def is_file_backed(archives: DataFrame) -> bool:
    """Return whether the rows reference archives by path rather than holding their bytes inline."""
    return "zip_bytes" not in archives.columns


def _unpack(
    archives: DataFrame, reader: _ArchiveReader, save: Materializer = materialize
) -> DataFrame:
    if is_file_backed(archives):
        return _unpack_files(archives, reader, save)
    return flat_map(archives, reader.read_row, _MEMBER_SCHEMA, ("zip_bytes",)).drop(
        "draft"
    )


def unpack(archives: DataFrame) -> DataFrame:
    """Extract the full text of each member whose extension is its archive's `file_format`.

    Returns one row per member, with `outcome` 'ok' or 'not_utf8'. All columns except `zip_bytes`
    or `path` are passed through. An archive without such members yields one row with `member_no` 0
    instead: 'bad_archive' if any part is corrupt, otherwise 'no_data'. `is_first` flags one row per
    archive, so archives can be counted.
    """
    return _unpack(archives, _ArchiveReader()).drop("n_before")


def unpack_in_parts(archives: DataFrame, save: Materializer = materialize) -> DataFrame:
    """Like `unpack`, but supports members of any size by splitting them into rows of about 1 MB.

    Concatenating a member's parts in `part_no` order (1-based) gives its full text. Each part has
    the `n_bytes` of the whole member. An unreadable member yields one row, wherever the error is.
    """
    parts = _unpack(archives, _ArchiveReader(split=split_text), save)
    position_columns = {
        "is_first": F.expr("is_first AND n_before = 0"),
        "part_no": F.col("n_before") + 1,
    }
    return parts.withColumns(position_columns).drop("n_before")


def unpack_as_files(
    archives: DataFrame, file_format: str, member_filter: MemberFilter = MemberFilter()
) -> DataFrame:
    """Extract the archives of one format into the schema used for unarchived input files.

    Each archive maps to a bundle, and large members are split into chunks; see `pieces`. Rows whose
    `unpacked` outcome isn't 'ok' have no text, including those 'excluded' by `member_filter`.
    """
    matching_archives = archives.filter(F.col("file_format") == file_format)
    return _unpack(
        matching_archives, _ArchiveReader(member_filter, in_pieces=True)
    ).select(
        F.col("archive_no").alias("bundle_no"),
        F.col("member_no").alias("file_no"),
        "programme",
        "priority",
        F.col("member_name").alias("file_name"),
        F.col("member_text").alias("file_text"),
        "n_before",
        F.col("outcome").alias("unpacked"),
    )


def unpack_records(
    archives: DataFrame,
    file_format: str,
    split: Callable[[DataFrame], DataFrame],
    member_filter: MemberFilter = MemberFilter(),
) -> DataFrame:
    """Parse the output of `unpack_as_files` into records using `split`.

    Chunks of a large member are parsed in parallel. Those from file-backed archives are
    materialized, so they are distributed across tasks on read. Those from inline archives are
    repartitioned, unless the input is already large enough to keep all cores busy.
    """
    chunks = unpack_as_files(archives, file_format, member_filter)
    if not is_file_backed(archives) and bytes_per_core(archives) < AMPLE_BYTES_PER_CORE:
        chunks = chunks.repartition(
            "bundle_no", "file_no", "n_before", F.hash("file_text")
        )
    return split(chunks)


def with_member_outcome(files: DataFrame, *detail_columns: str) -> DataFrame:
    """Return `unpack_as_files` rows with their `outcome`, or the reason they weren't extracted."""
    outcome = F.when(F.col("unpacked") != OK, F.col("unpacked")).otherwise(
        F.col("outcome")
    )
    return files.select(
        F.col("bundle_no").alias("archive_no"),
        F.col("file_no").alias("member_no"),
        "programme",
        F.col("file_name").alias("member_name"),
        *detail_columns,
        outcome.alias("outcome"),
    )
