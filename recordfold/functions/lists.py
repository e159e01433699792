"""Helpers for list columns, which are processed as arrays and stored as pipe-delimited strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordfold.functions.text import trim

PIPE = "|"
SEPARATOR = f" {PIPE} "


def clean_items(values: Column) -> Column:
    """Trim array values, drop nulls and blanks, and deduplicate in first-seen order."""
    return F.array_distinct(
        F.array_compact(F.array_remove(F.transform(values, trim), ""))
    )


def join_items(items: Column) -> Column:
    """Join an array into a pipe-delimited string: '' for an empty array, null for null."""
    return F.array_join(items, SEPARATOR)


def split_items(text: Column) -> Column:
    """Split a string on pipes into trimmed, non-empty items. Spaces around pipes are optional."""
    return F.array_remove(F.transform(F.split(text, rf"\{PIPE}"), trim), "")


def count_pieces(text: Column) -> Column:
    """Count the pipe-delimited segments of a string, including empty ones."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(PIPE))) + 1
