"""Split a large file, in one streaming pass, into chunks that can be parsed in parallel.

Each chunk is a small standalone file: consecutive records wrapped in the source file's JSON
envelope or preceded by its header row. `n_before` is the chunk's record offset. The whole-file
parsers therefore accept chunks too, and produce the same records with the same numbers.

Chunks already emitted may be invalidated, because the file turns out to be truncated or a later key
holds the actual records. Subsequent chunks belong to a new attempt, numbered by `draft`, and only a
file's latest attempt is kept. This way a file is read once, buffering at most one chunk or record.
"""

import codecs
import json
import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.json_fallback import JSON_SPACE, parse_from
from recordfold.operators.joins import join_lookup
from recordfold.scratch import Materializer, materialize

PIECE_CHARS = 256 << 10
# The keys under which an object may wrap the array of records, in order of precedence.
ENVELOPE_KEYS = ("projects", "project")

# Small row groups let many tasks read the chunks written by a single task.
SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(4 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "16",
}
# On a truncated JSON literal, escape or exponent, parsing stops less than this far from the end.
_LOOKAHEAD = 16
_WHITESPACE_PATTERN = re.compile(f"[{JSON_SPACE}]*")
# Matches the separator between two records in an array, plus the second record's first key.
_RECORD_BOUNDARY_PATTERN = re.compile("[^:]{0,32}")
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
# A field of a delimited record. A quoted field matches only once its closing quote has been read.
FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^;\n]*+'
# At EOF, an unclosed quote is treated as a literal character.
_LAST_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+[^;\n]*+"
_EMPTY_LINES_PATTERN = r"(?:\r?\n)*+"
HEADER_PATTERN = re.compile(
    rf"\ufeff?+{_EMPTY_LINES_PATTERN}({FIELD_PATTERN}(?:;{FIELD_PATTERN})*+)\n"
)


class FileChunk(NamedTuple):
    """A chunk of a file. `text` is None if the file as a whole is unreadable."""

    text: str | None
    n_before: int = 0
    draft: int = 0
    is_utf8: bool = True
    n_records: int = 0


Splitter = Callable[[Iterator[str]], Iterator[FileChunk]]


class _TextBuffer:
    """A sliding buffer over a file, where `at` is the read position in the buffered `text`."""

    def __init__(self, parts: Iterator[str]):
        self._parts = parts
        self.text = ""
        self.at = 0
        self.is_last = False

    def read_on(self) -> None:
        """Discard consumed text, then read until the remainder has more than doubled or EOF."""
        parts = [self.text[self.at :]]
        n_needed = len(parts[0]) + 1
        while n_needed > 0 and (part := next(self._parts, None)) is not None:
            parts.append(part)
            n_needed -= len(part)
        self.text, self.at, self.is_last = "".join(parts), 0, n_needed > 0

    def take_line(self, pattern: re.Pattern) -> re.Match | None:
        """Consume a match of the pattern, refilling the buffer as needed."""
        while (
            not (line_match := pattern.match(self.text, self.at)) and not self.is_last
        ):
            self.read_on()
        if line_match:
            self.at = line_match.end()
        return line_match


class _JsonBuffer(_TextBuffer):
    def peek(self) -> str:
        """Skip whitespace and return the next character without consuming it, or '' at EOF."""
        self.at = _WHITESPACE_PATTERN.match(self.text, self.at).end()
        while self.at == len(self.text) and not self.is_last:
            self.read_on()
            self.at = _WHITESPACE_PATTERN.match(self.text).end()
        return self.text[self.at : self.at + 1]

    def take(self, *expected: str) -> str:
        """Consume and return the next character, which must be one of `expected`."""
        if (token := self.peek()) not in expected:
            raise json.JSONDecodeError(
                f"Expecting one of {expected}", self.text, self.at
            )
        self.at += len(token)
        return token

    def take_value(self) -> str:
        """Consume the next JSON value and return its raw text."""
        self.peek()
        while True:
            try:
                start, (_, end) = self.at, parse_from(self.text, self.at)
                if self.is_last or end + _LOOKAHEAD < len(self.text):
                    self.at = end
                    return self.text[start:end]
            except json.JSONDecodeError as error:
                is_near_end = error.pos + _LOOKAHEAD >= len(self.text)
                if self.is_last or not (
                    is_near_end or error.msg.startswith("Unterminated")
                ):
                    raise
            self.read_on()

    def items(self, open_token: str, close_token: str) -> Iterator[str]:
        """Yield each array element or object key. The caller must consume each key's value."""
        self.take(open_token)
        token = self.take(close_token) if self.peek() == close_token else ","
        while token != close_token:
            yield self.take_value()
            token = self.take(",", close_token)

    def runs(self) -> Iterator[tuple[str, int]]:
        """Yield runs of consecutive array elements as (text, element count).

        Records usually start with the same key, so a run is assumed to end where that boundary
        text recurs, and is validated with a single parser call. If validation fails, that section
        is parsed one element at a time.
        """
        n_fallback_chars = 0
        for element in self.items("[", "]"):
            yield element, 1
            if (n_fallback_chars := n_fallback_chars - len(element)) > 0:
                continue
            lookahead = self.text[self.at : self.at + PIECE_CHARS // 4]
            run = lookahead[
                : lookahead.rfind(_RECORD_BOUNDARY_PATTERN.match(lookahead)[0])
            ]
            n_fallback_chars = len(lookahead)
            with suppress(json.JSONDecodeError):
                (_, *elements), end = parse_from(array := f"[{{}}{run}]", 0)
                if elements and end == len(array):
                    self.at, n_fallback_chars = self.at + len(run), 0
                    yield run.partition(",")[2], len(elements)


def _batch_records(
    records: Iterable[tuple[str, int]],
) -> Iterator[tuple[list[str], int, int]]:
    """Yield one or more chunk-sized batches as (texts, record offset, record count)."""
    batch, n_chars, n_before, n_records = [], 0, 0, 0
    for text, record_count in records:
        if batch and n_chars + len(text) > PIECE_CHARS:
            yield batch, n_before, n_records
            batch = []
            n_chars = 0
            n_before = n_before + n_records
            n_records = 0
        batch.append(text)
        n_chars += len(text)
        n_records += record_count
    yield batch, n_before, n_records


def _split_array(
    buffer: _JsonBuffer, key: str | None, draft: int
) -> Iterator[FileChunk]:
    prefix, suffix = (f'{{"{key}":[', "]}") if key else ("[", "]")
    for batch, n_before, n_records in _batch_records(buffer.runs()):
        yield FileChunk(
            f"{prefix}{','.join(batch)}{suffix}", n_before, draft, n_records=n_records
        )


def _split_object(buffer: _JsonBuffer) -> Iterator[FileChunk]:
    """Split an object's envelope into chunks, or yield the object as one record if it has none.

    The latest attempt holds the last occurrence of the highest-precedence envelope key.
    """
    members, candidate_keys = [], ENVELOPE_KEYS
    attempt = -1
    for raw_key in buffer.items("{", "}"):
        if not raw_key.startswith('"'):
            raise json.JSONDecodeError("Expecting a key", raw_key, 0)
        buffer.take(":")
        if (key := json.loads(raw_key)) in candidate_keys:
            members = None
            candidate_keys = candidate_keys[: candidate_keys.index(key) + 1]
            attempt = attempt + 1
            if buffer.peek() == "[":
                yield from _split_array(buffer, key, attempt)
            else:
                yield FileChunk(f"{{{raw_key}:{buffer.take_value()}}}", 0, attempt)
        elif members is not None:
            members.append(f"{raw_key}:{buffer.take_value()}")
        elif buffer.peek() == "[":
            deque(buffer.runs(), 0)
        else:
            buffer.take_value()
    if members is not None:
        yield FileChunk(f"{{{','.join(members)}}}")


def split_json(parts: Iterator[str]) -> Iterator[FileChunk]:
    """Split a JSON file into chunks. If it is not one valid value, its last attempt has no text.

    An object without an envelope key is a single record, so everything before that key is buffered.
    """
    buffer, next_attempt = _JsonBuffer(parts), 0
    try:
        match buffer.peek():
            case "[":
                chunks = _split_array(buffer, None, 0)
            case "{":
                chunks = _split_object(buffer)
            case _:
                chunks = [FileChunk(buffer.take_value())]
        for chunk in chunks:
            next_attempt = chunk.draft + 1
            yield chunk
        buffer.take("")
    except json.JSONDecodeError:
        yield FileChunk(None, 0, next_attempt)


def _iter_delimited_records(
    buffer: _TextBuffer, n_columns: int
) -> Iterator[tuple[str, bool]]:
    """Yield each record's text and whether it fits the header, followed by any trailing text."""
    for field in FIELD_PATTERN, _LAST_FIELD_PATTERN:
        allowed_fields = rf"{field}(?:;{field}){{0,{n_columns - 1}}}+"
        record_pattern = re.compile(
            rf"{_EMPTY_LINES_PATTERN}{allowed_fields}((?:;{field})*+)\n"
        )
        while record_match := buffer.take_line(record_pattern):
            yield record_match[0], not record_match[1]
    if remainder := buffer.text[buffer.at :]:
        yield remainder, False


def split_delimited(parts: Iterator[str]) -> Iterator[FileChunk]:
    """Split a semicolon-delimited file into chunks. Records with too many fields are not counted.

    Text after an opening quote is buffered until the closing quote or EOF.
    """
    buffer = _TextBuffer(parts)
    if not (header := buffer.take_line(HEADER_PATTERN)):
        yield FileChunk(buffer.text)
        return
    n_columns = len(re.findall(f"{FIELD_PATTERN};", f"{header[1]};"))
    for batch, n_before, n_records in _batch_records(
        _iter_delimited_records(buffer, n_columns)
    ):
        yield FileChunk("".join([header[0], *batch]), n_before, n_records=n_records)


def split_text(parts: Iterator[str]) -> Iterator[FileChunk]:
    """Yield one chunk per text part, and always at least one. `n_before` counts parts."""
    yield FileChunk(next(parts, ""))
    for n_before, part in enumerate(parts, start=1):
        yield FileChunk(part, n_before)


SPLITTERS: dict[str, Splitter] = {"json": split_json, "csv": split_delimited}


def read_file_chunks(
    byte_chunks: Iterator[bytes], n_bytes: int, split: Splitter | None
) -> Iterator[FileChunk]:
    """Decode a UTF-8 file of `n_bytes` into chunks; just one if it is small or `split` is None."""
    parts = codecs.iterdecode(byte_chunks, "utf-8")
    next_attempt = 0
    try:
        for chunk in (
            split(parts)
            if split and n_bytes > PIECE_CHARS
            else [FileChunk("".join(parts))]
        ):
            next_attempt = chunk.draft + 1
            yield chunk
        deque(parts, 0)
    except UnicodeDecodeError:
        yield FileChunk(None, 0, next_attempt, is_utf8=False)


def keep_latest_attempts(
    chunks: DataFrame, file_key: Sequence[str], save: Materializer = materialize
) -> DataFrame:
    """Materialize the chunks and keep those from each file's latest attempt.

    The join is skipped unless some file has a superseded attempt.
    """
    materialized = save(chunks, "pieces", SMALL_ROW_GROUP_OPTIONS)
    latest_attempts = (
        materialized.filter("draft > 0")
        .groupBy(*file_key)
        .agg(F.max("draft").alias("last_draft"))
    )
    if n_files := latest_attempts.count():
        materialized = join_lookup(
            materialized, latest_attempts, file_key, n_files
        ).filter("draft = zeroifnull(last_draft)")
    return materialized.drop("draft", "last_draft")


def record_offset(files: DataFrame) -> Column:
    """Return each row's record offset in its file: `n_before` for chunks, 0 for whole files."""
    return F.col("n_before") if "n_before" in files.columns else F.lit(0)
