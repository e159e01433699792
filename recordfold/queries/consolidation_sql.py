"""DuckDB SQL reference implementations of the `consolidation` queries."""

from recordfold.queries import sql_terms as sql
from recordfold.schema import FLAT_COLUMNS, TEXT_COLUMNS

_CHILD_TABLES = (
    "raw_organizations",
    "raw_topics",
    "raw_science_terms",
    "raw_web_links",
    "raw_legal_bases",
)


def _with_project_id_sql(table: str) -> str:
    return f"(SELECT *, {sql.canonicalize_id('projectid')} AS id FROM {table})"


def _list_rollup_sql(table: str, **item_exprs: str) -> str:
    def build_list_join(name: str) -> str:
        return f"""
LEFT JOIN (
    SELECT programme, id, string_agg(item, ' | ' ORDER BY first_row) AS items
    FROM (
        SELECT programme, id, {sql.trim(item_exprs[name])} AS item, min(row_no) AS first_row
        FROM keyed GROUP BY ALL
    )
    WHERE item <> ''
    GROUP BY programme, id
) {name}_list USING (programme, id)"""

    return f"""
WITH keyed AS {_with_project_id_sql(table)}
SELECT programme, id, {sql.join_exprs(item_exprs, lambda name: f"coalesce({name}_list.items, '') AS {name}")}
FROM (SELECT DISTINCT programme, id FROM keyed WHERE id IS NOT NULL)
{sql.join_exprs(item_exprs, build_list_join, "")}
"""


_COUNTRY_CODE = f"upper({sql.trim('country')})"

ORGANIZATION_ROLLUP = _list_rollup_sql(
    f"raw_organizations LEFT JOIN countries ON code = {_COUNTRY_CODE} AND code <> ''",
    org_names="name",
    roles="role",
    org_countries="country",
    org_country_names=f"coalesce(country_name, {_COUNTRY_CODE})",
    organization_urls="organizationurl",
    contact_forms="contactform",
    cities="city",
)
TOPICS_ROLLUP = _list_rollup_sql(
    "raw_topics", topics_codes="topic", topics_desc="title"
)
SCIENCE_TERMS_ROLLUP = _list_rollup_sql(
    "raw_science_terms",
    euroscivoc_codes="coalesce(euroscivoccode, code, euroscivoc)",
    euroscivoc_labels="coalesce(euroscivoctitle, title, label, euroscivoclabel)",
)
WEB_LINKS_ROLLUP = _list_rollup_sql(
    "raw_web_links", project_urls="coalesce(physurl, url)"
)

COORDINATOR_ROLLUP = f"""
SELECT programme, id, coalesce(string_agg(item, ' | ' ORDER BY first_row), '') AS coordinator_names,
    count(item) AS n_coordinators
FROM (
    SELECT programme, id, min(row_no) AS first_row,
        CASE WHEN lower({sql.trim("role")}) = 'coordinator'
            THEN nullif({sql.trim("name")}, '') END AS item
    FROM {_with_project_id_sql("raw_organizations")}
    WHERE id IS NOT NULL
    GROUP BY ALL
)
GROUP BY programme, id
"""

LEGAL_BASIS_FILL = f"""
SELECT row_no, id, child_legalbasis,
    CASE WHEN was_filled THEN child_legalbasis ELSE legalbasis END AS legalbasis, was_filled
FROM (
    SELECT *, coalesce(legalbasis, '') = '' AND coalesce(child_legalbasis, '') <> '' AS was_filled
    FROM {sql.CANONICAL_PROJECTS}
    LEFT JOIN (
        SELECT programme, id, arg_min(coalesce(legalbasis, ''), row_no) AS child_legalbasis
        FROM {_with_project_id_sql("raw_legal_bases")}
        GROUP BY programme, id
    ) USING (programme, id)
)
"""


def _flat_column_sql(column: str) -> str:
    return f"{sql.clean_text(column) if column in TEXT_COLUMNS else sql.cast_field(column)} AS {column}"


RANKED_FLAT_ROWS = f"""
SELECT *
FROM (
    SELECT {sql.join_exprs(FLAT_COLUMNS, _flat_column_sql)}, priority, row_no
    FROM (SELECT * EXCLUDE (id, legalbasis), programme AS programmesource FROM raw_projects)
    JOIN ({LEGAL_BASIS_FILL}) USING (row_no)
    LEFT JOIN ({ORGANIZATION_ROLLUP}) USING (programme, id)
    LEFT JOIN ({TOPICS_ROLLUP}) USING (programme, id)
    LEFT JOIN ({SCIENCE_TERMS_ROLLUP}) USING (programme, id)
    LEFT JOIN ({WEB_LINKS_ROLLUP}) USING (programme, id)
)
WHERE id IS NOT NULL AND coalesce(title, acronym, objective) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY priority, row_no) = 1
"""

FLAT_PROJECT = f"SELECT * EXCLUDE (priority, row_no) FROM ({RANKED_FLAT_ROWS})"

DEDUPE_PRIORITY = f"""
SELECT row_no, id, programme, title, count(*) OVER (PARTITION BY id) AS n_candidates
FROM {sql.KEYED_PROJECTS}
WHERE {sql.HAS_CONTENT}
QUALIFY row_number() OVER (PARTITION BY id ORDER BY priority, row_no) = 1
"""

DEDUPE_LAST_WINS = f"""
SELECT id, row_no, programme, title, count(*) OVER (PARTITION BY id) - 1 AS n_overwritten,
    first_value(programme) OVER (PARTITION BY id ORDER BY priority, row_no) AS first_programme
FROM {sql.CANONICAL_PROJECTS}
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY priority DESC, row_no DESC) = 1
"""

PROGRAMME_FUNNEL = f"""
SELECT programme, count(*) AS n_rows,
    {sql.count_where("fate = 'no_content'")} AS n_no_content,
    {sql.count_where("fate = 'no_id'")} AS n_no_id,
    {sql.count_where("fate = 'kept'")} AS n_kept,
    {sql.count_where("fate = 'repeated'")} AS n_repeated,
    {sql.count_where("fate = 'superseded'")} AS n_superseded
FROM (
    SELECT p.programme,
        CASE WHEN NOT has_content THEN 'no_content'
            WHEN p.id IS NULL THEN 'no_id'
            WHEN p.row_no = winner.row_no THEN 'kept'
            WHEN p.programme = winner.programme THEN 'repeated'
            ELSE 'superseded' END AS fate
    FROM (SELECT *, {sql.HAS_CONTENT} AS has_content FROM {sql.KEYED_PROJECTS}) p
    LEFT JOIN ({DEDUPE_PRIORITY}) winner ON p.id = winner.id
)
GROUP BY programme
"""


def _child_coverage_sql(table: str) -> str:
    return f"""
WITH child AS {_with_project_id_sql(table)}
SELECT programme, '{table}' AS child_table,
    (SELECT count(*) FROM projects WHERE programme = g.programme) AS n_projects,
    (SELECT count(*) FROM projects SEMI JOIN child USING (programme, id)
        WHERE programme = g.programme) AS n_covered,
    (SELECT count(*) FROM child WHERE programme = g.programme) AS n_child_rows,
    (SELECT count(*) FROM child WHERE programme = g.programme AND id IS NULL) AS n_no_key,
    (SELECT count(id) FROM child ANTI JOIN projects USING (programme, id)
        WHERE programme = g.programme) AS n_orphans
FROM programmes g
"""


CHILD_COVERAGE = f"""
WITH projects AS (SELECT DISTINCT programme, id FROM {sql.CANONICAL_PROJECTS} WHERE id IS NOT NULL),
programmes AS (
    {sql.join_exprs(("raw_projects", *_CHILD_TABLES), "SELECT programme FROM {}".format, " UNION ")}
)
SELECT programme, child_table, n_projects, n_covered,
    100 * n_covered / nullif(n_projects, 0) AS coverage_pct, n_child_rows, n_no_key, n_orphans
FROM ({sql.union_all(_CHILD_TABLES, _child_coverage_sql)})
"""
