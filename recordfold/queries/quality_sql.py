"""DuckDB reference SQL for the `quality` queries that have exact results."""

from recordfold.operators.completeness import COLUMN_TO_CATEGORY
from recordfold.operators.verification import (
    LEGACY_COLUMNS,
    ORGANIZATION_LISTS,
    PRODUCTION_COLUMNS,
)
from recordfold.queries import sql_terms as sql
from recordfold.queries.consolidation_sql import DEDUPE_PRIORITY
from recordfold.queries.loading_sql import REPROCESS_AND_UPLOAD
from recordfold.queries.quality import MULTI_VALUE_COLUMNS
from recordfold.schema import FLAT_COLUMNS, LIST_COLUMNS

_SOURCE = "coalesce(programmesource, '(none)')"
_CATEGORY_RATING = """CASE WHEN score >= 80 THEN 'Excellent' WHEN score >= 60 THEN 'Good'
    WHEN score >= 40 THEN 'Fair' ELSE 'Needs Improvement' END"""
_ACTUAL_COLUMNS = """(
    SELECT lower(column_name) AS column_name, CAST(row_number() OVER () AS INTEGER) AS ordinal,
        CASE WHEN column_type = 'VARCHAR' THEN 'string'
            ELSE lower(split_part(column_type, ' ', 1)) END AS data_type
    FROM (DESCRIBE SELECT * FROM stored_projects)
)"""


def _populated_flags_sql(column: str) -> str:
    return f"""
SELECT {_SOURCE} AS source, '{column}' AS column_name, '{COLUMN_TO_CATEGORY.get(column, "")}' AS category,
    {sql.is_populated(column)} AS filled
FROM stored_projects
"""


_SCORED_COLUMN_FLAGS = f"({sql.union_all(COLUMN_TO_CATEGORY, _populated_flags_sql)})"

COMPLETENESS_PROFILE = f"""
SELECT column_name, category, {sql.count_where("filled")} AS n_populated,
    100 * n_populated / count(*) AS pct,
    CASE WHEN pct >= 90 THEN 'Excellent' WHEN pct >= 70 THEN 'Good' WHEN pct >= 40 THEN 'Fair'
        ELSE 'Poor' END AS rating
FROM {_SCORED_COLUMN_FLAGS}
GROUP BY column_name, category
"""

QUALITY_REPORT = f"""
WITH categories AS (
    SELECT category, 100 * {sql.count_where("filled")} / count(*) AS score
    FROM {_SCORED_COLUMN_FLAGS}
    GROUP BY category
)
SELECT 'column' AS section, column_name AS item, n_populated AS n, pct AS score, rating,
    CAST(NULL AS BOOLEAN) AS passed
FROM ({COMPLETENESS_PROFILE})
UNION ALL
SELECT 'category', category, NULL, score, {_CATEGORY_RATING}, NULL FROM categories
UNION ALL
SELECT 'overall', 'all', NULL, score,
    CASE WHEN score >= 80 THEN 'EXCELLENT' WHEN score >= 70 THEN 'GOOD' WHEN score >= 60 THEN 'FAIR'
        ELSE 'POOR' END,
    score >= 70
FROM (SELECT coalesce(avg(score), 0) AS score FROM categories)
UNION ALL
SELECT 'programmesource', programmesource, count(*), NULL, NULL, NULL
FROM stored_projects WHERE programmesource IS NOT NULL GROUP BY programmesource
UNION ALL
SELECT 'frameworkprogramme', frameworkprogramme, count(*), NULL, NULL, NULL
FROM stored_projects WHERE frameworkprogramme IS NOT NULL GROUP BY frameworkprogramme
"""

QUALITY_BY_SOURCE = f"""
SELECT *, {_CATEGORY_RATING} AS rating,
    CAST(row_number() OVER (PARTITION BY source ORDER BY score DESC, category) AS INTEGER) AS place,
    avg(score) OVER (PARTITION BY source) AS overall_score
FROM (
    SELECT source, category, count(*) // count(DISTINCT column_name) AS n_rows,
        100 * {sql.count_where("filled")} / count(*) AS score
    FROM {_SCORED_COLUMN_FLAGS}
    GROUP BY source, category
)
"""

LIST_COVERAGE_BY_SOURCE = f"""
SELECT source, column_name, count(*) AS n_rows, {sql.count_where("filled")} AS n_populated,
    100 * n_populated / n_rows AS coverage_pct
FROM ({sql.union_all(LIST_COLUMNS, _populated_flags_sql)})
GROUP BY source, column_name
"""


def _list_checks_sql(column: str) -> str:
    return f"""
SELECT 'not_null', '{column}', count({column}), NULL FROM stored_projects
UNION ALL
SELECT 'multi_value', '{column}', {sql.count_where(f"contains({column}, '|')")}, NULL
FROM stored_projects
"""


PRODUCTION_VERIFICATION = f"""
WITH checks AS (
    SELECT 'missing_columns' AS check_name, 'all' AS item, count(*) AS n, n = 0 AS passed
    FROM (SELECT unnest({list(PRODUCTION_COLUMNS)}) AS column_name)
    ANTI JOIN {_ACTUAL_COLUMNS} USING (column_name)
    UNION ALL
    SELECT 'rows', 'all', count(*), count(*) > 0 FROM stored_projects
)
SELECT * FROM checks
UNION ALL
SELECT 'verdict', 'all', NULL, bool_and(passed) FROM checks
UNION ALL
SELECT 'framework', frameworkprogramme, count(*), NULL
FROM stored_projects WHERE frameworkprogramme IS NOT NULL GROUP BY frameworkprogramme
UNION ALL
{sql.union_all(ORGANIZATION_LISTS, _list_checks_sql)}
"""

SCHEMA_VERIFICATION = f"""
SELECT column_name,
    CASE WHEN ordinal IS NULL THEN 'missing' WHEN expected THEN 'present'
        WHEN column_name IN ('created_at', 'updated_at') THEN 'stamp' ELSE 'extra' END AS state,
    ordinal, data_type,
    (SELECT list_value(*COLUMNS(*)) FROM (SELECT count(*) - count(COLUMNS(*)) FROM stored_projects))
        [ordinal] AS n_null
FROM {_ACTUAL_COLUMNS}
FULL JOIN (SELECT unnest({list(LEGACY_COLUMNS)}) AS column_name, true AS expected)
    USING (column_name)
"""


def _completeness_delta_sql(column: str) -> str:
    populated_before = sql.is_populated(column, "s")
    populated_after = sql.is_populated(column, "r")
    return f"""
SELECT '{column}' AS column_name,
    {sql.count_where(populated_before)} AS n_before, {sql.count_where(populated_after)} AS n_after,
    100 * n_before / nullif(count(s.id), 0) AS pct_before,
    100 * n_after / nullif(count(*), 0) AS pct_after,
    {sql.count_where(f"s.id IS NOT NULL AND {populated_after} AND NOT {populated_before}")} AS n_gained,
    {sql.count_where(f"{populated_before} AND NOT {populated_after}")} AS n_lost
FROM reloaded r LEFT JOIN stored_projects s ON r.id = s.id
"""


QUALITY_BEFORE_AFTER = f"""
WITH reloaded AS MATERIALIZED ({REPROCESS_AND_UPLOAD})
{sql.union_all(FLAT_COLUMNS, _completeness_delta_sql)}
"""


def _list_sizes_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, count(*) AS n_populated, {sql.count_where("size > 1")} AS n_multi,
    CAST(max(size) AS INTEGER) AS max_size, avg(size) AS mean_size
FROM (
    SELECT len(string_split({column}, '|')) AS size
    FROM stored_projects
    WHERE {sql.has_text(column)}
)
"""


def _sample_values_sql(column: str) -> str:
    return f"""
SELECT '{column}' AS column_name, CAST(row_number() OVER (ORDER BY id) AS INTEGER) AS sample_no, id,
    {sql.truncate(column, 100, 100)} AS preview
FROM stored_projects
WHERE {column} IS NOT NULL
QUALIFY sample_no <= 2
"""


MULTIVALUE_PROFILE = sql.union_all(MULTI_VALUE_COLUMNS, _list_sizes_sql)
SAMPLE_VALUES = sql.union_all(ORGANIZATION_LISTS, _sample_values_sql)

LOAD_RECONCILIATION = f"""
SELECT coalesce(r.id, s.id) AS id,
    CASE WHEN s.id IS NULL THEN 'missing' WHEN r.id IS NULL THEN 'unlisted'
        WHEN coalesce(s.contentupdatedate, DATE '-infinity') < source_date THEN 'outdated'
    END AS finding,
    source_date, s.contentupdatedate AS stored_date
FROM (
    SELECT winner.id, {sql.cast_field("contentupdatedate")} AS source_date
    FROM ({DEDUPE_PRIORITY}) winner JOIN raw_projects USING (row_no)
    WHERE winner.id IS NOT NULL
) r
FULL JOIN stored_projects s ON r.id = s.id
WHERE finding IS NOT NULL
"""
