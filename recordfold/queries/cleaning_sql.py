"""DuckDB SQL reference implementations of the `cleaning` queries."""

from collections.abc import Callable

from recordfold.queries import sql_terms as sql
from recordfold.schema import CONTENT_FIELDS, DATE_FIELDS, NUMBER_FIELDS, PROJECT_FIELDS


def _clean_content_sql(
    sanitize: Callable[[str], str], max_length: int, keep: int
) -> str:
    return f"""
SELECT row_no, {sql.join_exprs(CONTENT_FIELDS, lambda c: f"{sql.truncate(c, max_length, keep)} AS {c}")},
    coalesce({sql.join_exprs(CONTENT_FIELDS, lambda c: f"length({c}) > {max_length}", " OR ")}, false)
        AS was_cut
FROM (SELECT row_no, {sql.join_exprs(CONTENT_FIELDS, lambda c: f"{sanitize(c)} AS {c}")} FROM raw_projects)
"""


def _typed_field_sql(field: str) -> str:
    return f"{sql.cast_field(field)} AS {field}"


def _coercion_losses_sql(field: str) -> str:
    return f"""
SELECT programme, '{field}' AS column_name,
    {sql.count_where("given")} AS n_given,
    {sql.count_where("given AND lost")} AS n_lost,
    100 * n_lost / nullif(n_given, 0) AS lost_pct,
    arg_min({field}, row_no) FILTER (WHERE given AND lost) AS example
FROM (
    SELECT *, {sql.has_text(field)} AS given, {sql.cast_field(field)} IS NULL AS lost FROM raw_projects
)
GROUP BY programme
"""


def _text_anomalies_sql(field: str) -> str:
    return f"""
SELECT programme, '{field}' AS column_name,
    {sql.count_where(f"{field} IS NULL")} AS n_null,
    {sql.count_where(f"{sql.trim(field)} = ''")} AS n_blank,
    {sql.count_where(f"contains({field}, chr(0))")} AS n_with_nul,
    {sql.count_where(f"contains({field}, chr(10)) OR contains({field}, chr(13))")} AS n_with_break,
    {sql.count_where(f"length({field}) > 10000")} AS n_too_long,
    max(length({field})) AS max_chars,
    max(strlen({field})) AS max_bytes
FROM raw_projects
GROUP BY programme
"""


ID_CANONICAL = (
    f"SELECT row_no, id AS raw_id, {sql.canonicalize_id('id')} AS id FROM raw_projects"
)
CLEAN_TEXT = _clean_content_sql(sql.scrubbed, 10_000, 9_997)
CLEAN_TEXT_CSV = _clean_content_sql(sql.legacy_scrubbed, 50_000, 50_000)
DATE_COERCE = (
    f"SELECT row_no, {sql.join_exprs(DATE_FIELDS, _typed_field_sql)} FROM raw_projects"
)
NUMERIC_COERCE = f"SELECT row_no, {sql.join_exprs(NUMBER_FIELDS, _typed_field_sql)} FROM raw_projects"
COERCION_LOSSES = sql.union_all((*DATE_FIELDS, *NUMBER_FIELDS), _coercion_losses_sql)
TEXT_ANOMALIES = sql.union_all(PROJECT_FIELDS, _text_anomalies_sql)

COUNTRY_LOOKUP = f"""
SELECT row_no, country_code, coalesce(c.country_name, country_code) AS country_name,
    c.code IS NOT NULL AS is_known
FROM (
    SELECT row_no, coalesce(upper({sql.trim("country")}), '') AS country_code
    FROM raw_organizations
) LEFT JOIN countries c ON c.code = country_code AND c.code <> ''
"""

UNKNOWN_COUNTRY_CODES = f"""
SELECT country_code, count(*) AS n_rows, min(row_no) AS first_row_no
FROM ({COUNTRY_LOOKUP})
WHERE NOT is_known AND country_code <> ''
GROUP BY country_code
"""
