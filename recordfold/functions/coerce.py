"""Type coercion for source strings. Invalid values become null instead of failing the job.

Every cast is guarded by a regex, because Spark's built-in casts are too permissive for the source
formats: they parse '12d' as a number and '2024' as a date.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordfold.schema import AMOUNT_FIELDS, DATE_FIELDS


def _anchor_with_whitespace(pattern: str) -> str:
    """Anchor a pattern to match the entire string, allowing surrounding whitespace."""
    return rf"\A\p{{IsWhite_Space}}*+{pattern}\p{{IsWhite_Space}}*+\z"


_CANONICAL_INTEGER = r"\A[1-9][0-9]*+\z"
_NUMBER = _anchor_with_whitespace(
    r"([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)"
)
_SIGN_AND_DIGITS = _anchor_with_whitespace(r"(?:(-)|\+)?0*+([0-9]++)(?:\.[0-9]*+)?")
_NOT_FINITE = _anchor_with_whitespace("[+-]?(?i:nan|inf|infinity)")
_DATE_PATTERN = _anchor_with_whitespace(
    "([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[ T](?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2})?"
)
# Dates outside this range are sentinel values, such as 9999-12-31 for "no end date".
FIRST_DAY, LAST_DAY = "1678-01-01", "2261-12-31"


def non_finite_to_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(number) < math.inf, number)


def _to_double(text: Column) -> Column:
    return F.regexp_extract(text, _NUMBER, 1).try_cast("double")


def _extract_integer_part(text: Column) -> Column:
    """Return a number's integer part as a string, in a `when` chain that callers may extend.

    Without an exponent, the digits are extracted directly to avoid precision loss.
    """
    value = _to_double(text)
    truncated_text = F.when(
        F.abs(value) < math.inf, F.format_string("%.0f", value - value % 1)
    )
    return (
        F.when(text.rlike(_CANONICAL_INTEGER), text)
        .when(
            text.rlike(_SIGN_AND_DIGITS),
            F.regexp_replace(text, _SIGN_AND_DIGITS, "$1$2"),
        )
        .when(text.rlike(_NUMBER), truncated_text)
    )


def canonical_id(text: Column) -> Column:
    """Normalize an id so that '0042', '42.0' and ' 4.2e1 ' all become '42'.

    'nan' and 'inf' become null. Other non-numeric strings are returned unchanged and untrimmed.
    """
    return _extract_integer_part(text).when(~text.rlike(_NOT_FINITE), text)


def to_integer(text: Column) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero. Return null on overflow."""
    return _extract_integer_part(text).try_cast("bigint")


def to_amount(text: Column) -> Column:
    """Parse a decimal string as a finite double. Any value containing a comma becomes null."""
    return non_finite_to_null(F.when(text.rlike(_NUMBER), _to_double(text)))


def to_date(text: Column) -> Column:
    """Parse 'YYYY-MM-DD' with an optional time as a date, regardless of the session time zone."""
    date_text = F.regexp_extract(text, _DATE_PATTERN, 1)
    return F.when(date_text.between(FIRST_DAY, LAST_DAY), date_text.try_cast("date"))


_COERCIONS = {
    "id": canonical_id,
    "rcn": to_integer,
    **dict.fromkeys(DATE_FIELDS, to_date),
    **dict.fromkeys(AMOUNT_FIELDS, to_amount),
}


def coerce_field(field: str) -> Column:
    """Read the named column as a string and coerce it to its type in the flat table schema."""
    return _COERCIONS[field](F.col(field).cast("string"))
