"""Parse JSON files into records, detecting each file's envelope.

The input has one row per file, with `file_name` and `file_text`; other columns are passed through.
A large file may be split across several rows; see the `pieces` module.
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from recordfold.functions.expressions import expand_struct, bind_once
from recordfold.functions.json_fallback import to_record, to_json_text
from recordfold.functions.json_values import (
    RECORD,
    PathReader,
    as_type,
    try_parse_exact,
    extract_from_json,
    with_parsed_json,
)
from recordfold.sources.pieces import ENVELOPE_KEYS, record_offset

# A variant holds at most 128 MiB. Files of this size or more are parsed element by element instead.
LARGE_FILE_BYTES = 16 << 20

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _content(envelope: str, elements: Column) -> Column:
    texts = F.lit(None).cast("array<string>").alias("exact_texts")
    return F.struct(
        F.lit(envelope).alias("envelope"), elements.alias("elements"), texts
    )


def _parse_envelope(read: PathReader) -> Column:
    array_type = f"array<{RECORD}>"
    content = F.when(
        F.isnotnull(read("", "array<struct<>>")),
        _content("array", read("", array_type)),
    )
    for key in ENVELOPE_KEYS:
        has_key = F.map_contains_key(read("", "map<string, struct<>>"), key)
        content = content.when(has_key, _content(key, read(f".{key}", array_type)))
    return content.when(
        F.isnotnull(read("", "struct<>")), _content("object", F.array(read("", RECORD)))
    ).otherwise(_content("scalar", F.lit(None)))


def _parse_large_file(text: Column, key: str | None) -> Column:
    """Parse a file whose record array is under `key` or at the top level; return null on failure.

    As in `extract_from_json`, a sentinel is appended to verify that the text is one complete value.
    """
    sentinel = F.xxhash64(text)
    prefix, suffix = (f'{{"{key}":[', "]}") if key else ("[", "]")
    schema = f"struct<{key}: array<variant>>" if key else "array<variant>"
    wrapped = F.concat(
        F.lit('{"pair":['),
        text,
        F.lit(f",{prefix}"),
        sentinel.cast("string"),
        F.lit(f"{suffix}]}}"),
    )

    def extract_if_valid(parsed: Column) -> Column:
        arrays = parsed["pair"][key] if key else parsed["pair"]
        has_sentinel = as_type(F.get(F.get(arrays, 1), 0), "bigint") == sentinel
        records = F.transform(
            F.get(arrays, 0), lambda element: as_type(element, RECORD)
        )
        return F.when(
            F.isnull(parsed["error"]) & has_sentinel, _content(key or "array", records)
        )

    options = {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"}
    return bind_once(
        F.from_json(wrapped, f"pair array<{schema}>, error string", options),
        extract_if_valid,
    )


def _parse_file(text: Column) -> Column:
    """Parse a file into a struct of `envelope` and `elements`, or null if it isn't valid JSON."""
    top_keys = F.json_object_keys(text)
    large_content = F.when(F.octet_length(text) < LARGE_FILE_BYTES, None)
    for key in ENVELOPE_KEYS:
        large_content = large_content.when(
            F.array_contains(top_keys, key), _parse_large_file(text, key)
        )
    return F.coalesce(
        large_content.otherwise(_parse_large_file(text, None)),
        extract_from_json(text, _parse_envelope),
    )


def _parse_files(files: DataFrame, keep_texts: bool) -> DataFrame:
    """Parse files. `exact_texts` holds the elements' JSON where variants would not round-trip."""

    def unwrap_envelope(value: Any) -> tuple:
        envelope, elements = "array" if isinstance(value, list) else "scalar", value
        if isinstance(value, dict):
            candidates = ((key, value[key]) for key in ENVELOPE_KEYS if key in value)
            envelope, elements = next(candidates, ("object", [value]))
        if not isinstance(elements, list):
            return envelope, None, None
        texts = [to_json_text(element) for element in elements] if keep_texts else None
        return envelope, [to_record(element) for element in elements], texts

    return with_parsed_json(files, F.col("file_text"), _parse_file, unwrap_envelope)


def parse_files(files: DataFrame) -> DataFrame:
    """Add each file's `envelope` and `elements`. Elements that are not JSON objects become null.

    The envelope is 'array', 'projects', 'project', 'object' (a single record) or 'scalar'. It is
    null if the text is not exactly one valid JSON value; no records are recovered from such a file.
    """
    return _parse_files(files, keep_texts=False).drop("exact_texts")


def json_files(files: DataFrame) -> DataFrame:
    """Return the files with a `.json` extension."""
    return files.filter(F.col("file_name").endswith(".json"))


def count_records() -> Column:
    """Count the records in a parsed file."""
    return F.coalesce(F.array_size(F.array_compact("elements")), F.lit(0)).cast(
        "bigint"
    )


def explode_records(parsed: DataFrame) -> DataFrame:
    """Explode parsed files into one row per element, with `record` and a 1-based `record_no`.

    A file without elements keeps one row, in which both are null.
    """
    passthrough_columns = parsed.drop("file_text", "elements").columns
    elements = parsed.select(
        *passthrough_columns,
        F.posexplode_outer("elements").alias("record_no", "record"),
    )
    return elements.withColumn(
        "record_no", F.col("record_no") + 1 + record_offset(parsed)
    )


def read_records(files: DataFrame) -> DataFrame:
    """Parse files into one row per record, with `envelope`, `record_no` and `record`."""
    return explode_records(parse_files(files)).filter(F.isnotnull("record"))


def write_records(files: DataFrame, append: Callable[[DataFrame], None]) -> None:
    """Write the rows of `read_records` as they are parsed, in one or two calls to `append`.

    Spark buffers every row that passes through a Python UDF, so a `read_records` task holds all its
    parsed files. Here only files that Spark's parser rejects go through Python, in a second pass.
    """
    content = expand_struct(try_parse_exact(F.col("file_text"), _parse_file))
    parsed = files.select("*", content).drop("exact_texts")
    is_rejected = F.isnull("envelope")
    observation = Observation()
    observed = parsed.observe(observation, F.count_if(is_rejected).alias("n_refused"))
    append(explode_records(observed).filter(F.isnotnull("record")))
    if observation.get["n_refused"]:
        append(read_records(parsed.filter(is_rejected).select(*files.columns)))


def read_record_texts(files: DataFrame) -> DataFrame:
    """Return one row per record, with `n_fields` and `record_json`, plus one per invalid file.

    Rows for invalid files have a null `envelope` and are the only ones that keep their `file_text`.
    """
    is_invalid = F.isnull("envelope")
    passthrough_columns = files.drop("file_text").columns
    elements = _parse_files(files, keep_texts=True).select(
        *passthrough_columns,
        "envelope",
        F.when(is_invalid, F.col("file_text")).alias("file_text"),
        F.posexplode_outer(
            F.arrays_zip("elements", F.coalesce("exact_texts", F.array()))
        ),
    )
    record = F.col("col.elements")
    exact_text = F.col("col.1")
    return elements.filter(is_invalid | F.isnotnull(record)).select(
        *files.columns,
        "envelope",
        (F.col("pos") + 1 + record_offset(files)).alias("record_no"),
        F.size(record).alias("n_fields"),
        F.coalesce(exact_text, F.to_json(record)).alias("record_json"),
    )
