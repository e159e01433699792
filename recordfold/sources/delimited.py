"""Parse semicolon-delimited files into records, using each file's own header.

The input has one row per file, with `file_name` and `file_text`; other columns are passed through.
A large file may be split across several rows; see the `pieces` module.

Spark's CSV reader applies one header to all files in a scan, and cannot split a string column into
multiline records. Headers differ between these files, so records and fields are extracted with
regular expressions instead. The patterns never backtrack, so they run in linear time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.expressions import expand_struct, bind_once
from recordfold.sources.pieces import record_offset

_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^;\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = rf"{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+"
_BOM_PATTERN = r"(?:\A\x{FEFF})?+"
_NEXT_RECORD_PATTERN = rf"\G{_BOM_PATTERN}(?:\r?\n)*+({_RECORD_PATTERN})(?:\r?\n|\z)"
_NEXT_FIELD_PATTERN = rf"({_FIELD_PATTERN});"


def _split_lines(text: Column) -> Column:
    """Split the text into raw records, including the header and skipping empty lines."""
    return F.array_remove(
        F.regexp_extract_all(text, F.lit(_NEXT_RECORD_PATTERN), 1), ""
    )


def _split_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(line, F.lit(";")), F.lit(_NEXT_FIELD_PATTERN), 1
    )


def _unquote(field: Column) -> Column:
    """Unquote and unescape a field. Empty fields, quoted or not, become null."""
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    return (
        F.when(field.isin("", '""'), None)
        .when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"')))
        .otherwise(field)
    )


def _parse_fields(line: Column) -> Column:
    return F.transform(_split_raw_fields(line), _unquote)


def _split_data_lines(text: Column) -> Column:
    return F.filter(_split_lines(text), lambda _, index: index > 0)


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Return the files with a `.csv` extension."""
    return files.filter(F.col("file_name").endswith(".csv"))


def with_header(files: DataFrame) -> DataFrame:
    """Add `header`: the lowercased column names from the first record, or null if there is none."""

    def parse_header(line: Column) -> Column:
        return F.struct(
            F.when(line != "", F.transform(_parse_fields(line), F.lower)).alias(
                "header"
            )
        )

    first_line = F.regexp_extract("file_text", _NEXT_RECORD_PATTERN, 1)
    return files.select("*", expand_struct(bind_once(first_line, parse_header)))


def count_fields_per_record(text: Column) -> Column:
    """Count the fields in each record after the header."""
    return F.transform(
        _split_data_lines(text), lambda line: F.size(_split_raw_fields(line))
    )


def split_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per data record, with `header`, `record_no` and `fields`.

    A record with more fields than the header is malformed: its raw text goes in `overlong`, and
    `record_no` and `fields` are null. Valid records are numbered from 1. A file without records
    keeps one row, with all three null. `is_first` flags the first row of each file or chunk.
    """

    def parse_record(line: Column) -> Column:
        def validate_field_count(fields: Column) -> Column:
            is_valid = F.size(fields) <= F.size("header")
            return F.struct(
                F.when(is_valid, fields).alias("fields"),
                F.when(~is_valid, line).alias("text"),
            )

        return bind_once(_parse_fields(line), validate_field_count)

    def sort_overlong_last(records: Column) -> Column:
        return F.concat(
            F.filter(records, lambda record: F.isnull(record["text"])),
            F.filter(records, lambda record: F.isnotnull(record["text"])),
        )

    passthrough_columns = [*files.drop("file_text").columns, "header"]
    records = bind_once(
        F.transform(_split_data_lines(F.col("file_text")), parse_record),
        sort_overlong_last,
    )
    record_no = F.col("index") + 1 + record_offset(files)
    return (
        with_header(files)
        .select(
            *passthrough_columns, F.posexplode_outer(records).alias("index", "record")
        )
        .select(
            *passthrough_columns,
            F.when(F.isnull("record.text"), record_no).alias("record_no"),
            F.col("record.fields").alias("fields"),
            F.col("record.text").alias("overlong"),
            (F.coalesce("index", F.lit(0)) == 0).alias("is_first"),
        )
        .drop("n_before")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the records from `split_records` with no more fields than their header."""
    return records.filter(F.isnotnull("record_no")).drop("overlong", "is_first")


def filter_overlong_records(records: DataFrame) -> DataFrame:
    """Return the records from `split_records` with more fields than their header."""
    return records.filter(F.isnotnull("overlong")).drop(
        "record_no", "fields", "is_first"
    )


def has_column(name: str) -> Column:
    """Check whether the record's header contains the named column, ignoring case."""
    return F.array_position("header", name.lower()) > 0


def field(name: str) -> Column:
    """Return the named column's value, or null if empty or missing from the record or header."""
    return F.get("fields", (F.array_position("header", name.lower()) - 1).cast("int"))
