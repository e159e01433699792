"""DuckDB reference SQL for the `stored` queries that have exact results."""

from recordfold.queries import sql_terms as sql
from recordfold.queries.loading_sql import UPSERT_MERGE
from recordfold.schema import LIST_COLUMNS


def _list_items_sql(column: str) -> str:
    return f"""
SELECT id, '{column}' AS column_name, CAST(generate_subscripts(items, 1) AS INTEGER) AS item_no,
    unnest(items) AS item, CAST(len(items) AS INTEGER) AS n_items
FROM (SELECT id, {sql.items(column)} AS items FROM stored_projects)
"""


def _size(column: str) -> str:
    return f"CAST(len({sql.items(column)}) AS INTEGER) AS n_{column}"


_PROJECT_COUNTRIES = f"""(
    SELECT id, coalesce(c.country_name, upper(item)) AS country_name, min(item_no) AS first_item
    FROM ({_list_items_sql("org_countries")}) LEFT JOIN countries c ON c.code = upper(item)
    GROUP BY 1, 2
)"""

LIST_SPLIT = sql.union_all(LIST_COLUMNS, _list_items_sql)

PROJECT_SEARCH = f"""
SELECT id, acronym, title, startdate, frameworkprogramme, org_countries, ecmaxcontribution
FROM stored_projects
WHERE status = 'SIGNED'
    AND startdate BETWEEN DATE '2018-01-01' AND DATE '2025-12-31'
    AND list_has_any({sql.items("upper(org_countries)")}, ['UK', 'GB', 'NA'])
    AND list_contains({sql.items("lower(roles)")}, 'coordinator')
"""

TOP_LIST_VALUES = f"""
SELECT programmesource, column_name,
    CAST(row_number() OVER (
        PARTITION BY programmesource, column_name ORDER BY count(DISTINCT id) DESC, item
    ) AS INTEGER) AS place,
    item, count(DISTINCT id) AS n_projects
FROM ({sql.union_all(("org_names", "org_countries", "topics_codes", "euroscivoc_labels"), _list_items_sql)})
JOIN stored_projects USING (id)
WHERE programmesource IS NOT NULL
GROUP BY programmesource, column_name, item
QUALIFY place <= 10
"""

FUNDING_BY_COUNTRY_YEAR = f"""
SELECT country_name, CAST(year(startdate) AS INTEGER) AS start_year, count(*) AS n_projects,
    {sql.count_where("n_countries > 1")} AS n_international,
    sum({sql.finite_or_null("ecmaxcontribution")}) AS contribution
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS n_countries FROM {_PROJECT_COUNTRIES})
JOIN stored_projects USING (id)
WHERE startdate IS NOT NULL
GROUP BY country_name, start_year
"""

PAGED_EXPORT = """
SELECT id, place // 1000 + 1 AS page_no, CAST(place % 1000 + 1 AS INTEGER) AS line_no, acronym,
    programmesource
FROM (SELECT *, row_number() OVER (ORDER BY id) - 1 AS place FROM stored_projects)
"""

TRIAL_ROW_LISTING = f"""
SELECT id, acronym, title,
    {sql.join_exprs(("org_names", "roles", "organization_urls", "cities"), _size)}, created_at
FROM stored_projects
WHERE starts_with(id, 'TEST')
"""

DELETE_TEST_ROWS = "SELECT * FROM stored_projects WHERE NOT starts_with(id, 'TEST')"
DELETE_ABSENT_PROJECTS = (
    f"SELECT * FROM stored_projects SEMI JOIN {sql.KEYED_PROJECTS} USING (id)"
)

STORED_VALUE_INDEX = f"""
WITH final AS (SELECT * FROM ({UPSERT_MERGE}) WHERE NOT starts_with(id, 'TEST'))
SELECT column_name, value, id
FROM (UNPIVOT final ON acronym, status, frameworkprogramme INTO NAME column_name VALUE value)
UNION
SELECT 'org_countries', lower(unnest({sql.items("org_countries")})), id FROM final
UNION
SELECT 'roles', lower(unnest({sql.items("roles")})), id FROM final
"""

COUNTRY_NAMES_BACKFILL = f"""
SELECT id, org_countries,
    CASE WHEN was_filled THEN derived ELSE org_country_names END AS org_country_names,
    CASE WHEN was_filled THEN {sql.LOAD_TIME} ELSE updated_at END AS updated_at, was_filled
FROM (
    SELECT *, derived IS NOT NULL AND NOT {sql.has_text("org_country_names")} AS was_filled
    FROM stored_projects
    LEFT JOIN (
        SELECT id, string_agg(country_name, ' | ' ORDER BY first_item) AS derived
        FROM {_PROJECT_COUNTRIES}
        GROUP BY id
    ) USING (id)
)
"""
