"""DuckDB SQL expressions for cleaning and parsing values, shared by the `*_sql` modules."""

from collections.abc import Callable, Iterable

from recordfold.schema import AMOUNT_FIELDS, DATE_FIELDS, TEXT_COLUMNS

LOAD_TIME = "TIMESTAMPTZ '2026-01-01 00:00:00+00'"

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_NON_FINITE_PATTERN = "[+-]?(nan|inf|infinity)"
_DATE_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
)


def join_exprs(
    names: Iterable[str], build_expr: Callable[[str], str], separator: str = ", "
) -> str:
    """Build an expression for each name and join them with `separator`."""
    return separator.join(map(build_expr, names))


def union_all(names: Iterable[str], build_query: Callable[[str], str]) -> str:
    """Build a query for each name and combine them with UNION ALL."""
    return join_exprs(names, lambda name: f"({build_query(name)})", "\nUNION ALL\n")


def trim(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def has_text(text: str) -> str:
    """Return a predicate that checks that the text is neither null nor blank."""
    return f"coalesce({trim(text)} <> '', false)"


def scrubbed(text: str) -> str:
    """Return SQL for the main load's text cleaning, before truncation."""
    return f"translate(replace(nullif({trim(text)}, ''), chr(0), ''), chr(13) || chr(10), '  ')"


def legacy_scrubbed(text: str) -> str:
    """Return SQL for the legacy load's text cleaning, before truncation."""
    return rf"nullif(regexp_replace(replace({text}, chr(0), ''), '\r\n|[\r\n\t]', ' ', 'g'), '')"


def truncate(text: str, max_length: int, prefix_length: int) -> str:
    """Return SQL that truncates text over `max_length` to `prefix_length` plus an ellipsis."""
    return f"IF(length({text}) > {max_length}, left({text}, {prefix_length}) || '...', {text})"


def clean_text(text: str) -> str:
    """Return SQL that cleans and truncates text as the main load does."""
    return truncate(scrubbed(text), 10_000, 9_997)


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def _is_number(text: str) -> str:
    return f"regexp_full_match({trim(text)}, '{_NUMBER_PATTERN}')"


def _parse_integer(text: str) -> str:
    trimmed = trim(text)
    return f"""CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS HUGEINT)
        WHEN {_is_number(text)} THEN TRY_CAST(trunc(TRY_CAST({trimmed} AS DOUBLE)) AS HUGEINT) END"""


def canonicalize_id(text: str) -> str:
    """Return SQL that converts an ID of up to 38 digits to its canonical form."""
    return f"""CASE WHEN {_is_number(text)} THEN CAST({_parse_integer(text)} AS VARCHAR)
        WHEN NOT regexp_full_match(lower({trim(text)}), '{_NON_FINITE_PATTERN}') THEN {text} END"""


def cast_field(field: str) -> str:
    """Return SQL that casts a date or numeric field to its type, leaving others unchanged."""
    trimmed = trim(field)
    if field in DATE_FIELDS:
        date_expr = f"TRY_CAST(left({trimmed}, 10) AS DATE)"
        return f"""CASE WHEN regexp_full_match({trimmed}, '{_DATE_PATTERN}')
            AND year({date_expr}) BETWEEN 1678 AND 2261 THEN {date_expr} END"""
    if field in AMOUNT_FIELDS:
        return f"CASE WHEN {_is_number(field)} THEN {finite_or_null(f'TRY_CAST({trimmed} AS DOUBLE)')} END"
    return f"TRY_CAST({_parse_integer(field)} AS BIGINT)" if field == "rcn" else field


def is_populated(column: str, table_alias: str = "") -> str:
    """Return a predicate that checks whether a column of the flat table is populated."""
    column_ref = f"{table_alias}.{column}" if table_alias else column
    if column in TEXT_COLUMNS:
        return has_text(column_ref)
    if column in AMOUNT_FIELDS:
        return f"coalesce(NOT isnan({column_ref}), false)"
    return f"({column_ref} IS NOT NULL)"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching `condition`."""
    return f"count(*) FILTER (WHERE {condition})"


def items(text: str) -> str:
    """Return SQL that splits a pipe-delimited string into trimmed, non-empty items."""
    return f"[{trim('piece')} FOR piece IN string_split({text}, '|') IF {has_text('piece')}]"


HAS_CONTENT = f"({join_exprs(('title', 'acronym', 'objective'), has_text, ' OR ')})"
FINITE_AMOUNTS = join_exprs(
    AMOUNT_FIELDS, lambda name: f"{finite_or_null(name)} AS {name}"
)
CANONICAL_PROJECTS = (
    f"(SELECT * REPLACE ({canonicalize_id('id')} AS id) FROM raw_projects)"
)
KEYED_PROJECTS = (
    f"(SELECT * REPLACE ({clean_text('id')} AS id) FROM {CANONICAL_PROJECTS})"
)
