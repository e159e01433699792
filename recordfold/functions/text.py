"""Trimming and cleaning of free text. Lengths are measured in code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim only strips spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
ELLIPSIS = "..."
MAX_LENGTH = 10_000
LEGACY_MAX_LENGTH = 50_000


def _has_visible_ascii_ends(text: Column) -> Column:
    """Check whether the text starts and ends with visible ASCII, using its first and last bytes."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return text.between("!", "~") & last_byte.between(b"!", b"~")


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    # Trimming a character set decodes the whole string, and most values don't need trimming.
    return F.when(_has_visible_ascii_ends(text), text).otherwise(
        F.btrim(text, F.lit(WHITE_SPACE))
    )


def has_text(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    # Fast path: a leading visible ASCII character avoids decoding the string.
    return F.isnotnull(text) & (
        text.between("!", "~") | text.rlike(r"\P{IsWhite_Space}")
    )


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def can_fill(value: Column, fallback: Column) -> Column:
    """Check that `value` is missing (null or '') and `fallback` is not. Whitespace is a value."""
    return (null_to_empty(value) == "") & (null_to_empty(fallback) != "")


def fill_missing(value: Column, fallback: Column) -> Column:
    """Replace a null or empty `value` with a non-empty `fallback`; otherwise leave it unchanged."""
    return F.when(value != "", value).when(fallback != "", fallback).otherwise(value)


def _truncate_with_ellipsis(text: Column, threshold: int, prefix_length: int) -> Column:
    truncated = F.concat(F.substring(text, 1, prefix_length), F.lit(ELLIPSIS))
    return F.when(F.length(text) > threshold, truncated).otherwise(text)


def _to_one_line(text: Column, *separators: str) -> Column:
    line = F.replace(text, F.lit("\0"))
    for separator in separators:
        line = F.replace(line, F.lit(separator), F.lit(" "))
    return line


def _is_short_line(text: Column, max_length: int, disallowed_chars: str) -> Column:
    """Cheaply detect text that needs no truncation or character replacement."""
    is_clean = F.octet_length(text).between(1, max_length)
    for character in disallowed_chars:
        is_clean &= ~text.contains(character)
    return is_clean


def preview(text: Column, length: int) -> Column:
    """Truncate text to `length` code points, appending an ellipsis if it was longer."""
    return _truncate_with_ellipsis(text, length, length)


def scrub_text(text: Column) -> Column:
    """Trim, convert blanks to null, remove NUL and replace each CR and each LF with a space."""
    return _to_one_line(empty_to_null(F.btrim(text, F.lit(WHITE_SPACE))), "\r", "\n")


def clean_text(text: Column, max_length: int = MAX_LENGTH) -> Column:
    """Scrub text for the main load and truncate it to `max_length`, including the ellipsis."""
    is_clean = _has_visible_ascii_ends(text) & _is_short_line(
        text, max_length, "\0\r\n"
    )
    cleaned = _truncate_with_ellipsis(
        scrub_text(text), max_length, max_length - len(ELLIPSIS)
    )
    return F.when(is_clean, text).otherwise(cleaned)


def scrub_legacy_text(text: Column) -> Column:
    """Remove NUL and replace each line break and tab with a space, without trimming."""
    return _to_one_line(text, "\r\n", "\r", "\n", "\t")


def clean_legacy_text(text: Column, max_length: int = LEGACY_MAX_LENGTH) -> Column:
    """Scrub text for the legacy load and truncate it after `max_length`; null if empty."""
    is_clean = _is_short_line(text, max_length, "\0\r\n\t")
    line = scrub_legacy_text(text)
    return F.when(is_clean, text).when(line != "", preview(line, max_length))
