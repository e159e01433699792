"""DuckDB reference SQL for the `loading` queries that do not require archive extraction."""

from recordfold.queries import sql_terms as sql
from recordfold.queries.consolidation_sql import FLAT_PROJECT, RANKED_FLAT_ROWS
from recordfold.schema import AMOUNT_FIELDS, FLAT_COLUMNS, TEXT_COLUMNS

_LATEST_STAGED_ROWS = f"""
SELECT * REPLACE ({sql.FINITE_AMOUNTS})
FROM staged_projects
WHERE id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY id)
"""


def _upsert_result_sql(source_query: str) -> str:
    return f"""
WITH incoming AS ({source_query})
SELECT {sql.join_exprs(FLAT_COLUMNS, "i.{}".format)},
    CASE WHEN s.id IS NULL THEN {sql.LOAD_TIME} ELSE s.created_at END AS created_at,
    {sql.LOAD_TIME} AS updated_at
FROM incoming i LEFT JOIN stored_projects s ON i.id = s.id
UNION ALL BY NAME
SELECT * FROM stored_projects ANTI JOIN incoming USING (id)
"""


UPSERT_MERGE = _upsert_result_sql(_LATEST_STAGED_ROWS)
REPROCESS_AND_UPLOAD = _upsert_result_sql(FLAT_PROJECT)

TRIAL_LOAD = f"""
SELECT CAST(row_number() OVER (ORDER BY priority, row_no) AS INTEGER) AS upload_no,
    * EXCLUDE (priority, row_no),
    CASE WHEN id IN (SELECT id FROM stored_projects) THEN 'update' ELSE 'insert' END AS action
FROM ({RANKED_FLAT_ROWS})
QUALIFY upload_no <= 100
"""

UPSERT_PARTIAL = f"""
WITH incoming AS (
    SELECT id, arg_max_null(acronym, row_no) AS acronym, arg_max_null(title, row_no) AS title,
        arg_min_null(programmesource, row_no) AS programmesource
    FROM staged_projects
    WHERE id IS NOT NULL
    GROUP BY id
)
SELECT * FROM stored_projects ANTI JOIN incoming USING (id)
UNION ALL BY NAME
SELECT s.* REPLACE (i.acronym AS acronym, i.title AS title, {sql.LOAD_TIME} AS updated_at)
FROM stored_projects s JOIN incoming i ON i.id = s.id
UNION ALL BY NAME
SELECT *, {sql.LOAD_TIME} AS created_at, {sql.LOAD_TIME} AS updated_at
FROM incoming ANTI JOIN stored_projects USING (id)
"""

STAGED_INSERT_UPLOAD = """
SELECT row_no, id,
    CASE WHEN id IS NULL THEN 'no_id'
        WHEN id IN (SELECT id FROM stored_projects) THEN 'exists'
        WHEN row_no > min(row_no) OVER (PARTITION BY id) THEN 'repeat'
        ELSE 'inserted' END AS outcome
FROM staged_projects
"""


def _changed_column_name_sql(column: str) -> str:
    is_changed = f"s.id IS NOT NULL AND s.{column} IS DISTINCT FROM i.{column}"
    return f"CASE WHEN {is_changed} THEN '{column}' END"


def _erased_flag_sql(column: str) -> str:
    return f"CAST(s.{column} IS NOT NULL AND i.{column} IS NULL AS INTEGER)"


LOAD_CHANGE_PREVIEW = f"""
SELECT id, row_no,
    CASE WHEN is_new THEN 'insert' WHEN changed_columns = '' THEN 'unchanged' ELSE 'update' END
        AS action,
    changed_columns, n_erased
FROM (
    SELECT i.id, i.row_no, s.id IS NULL AS is_new,
        concat_ws(',', {sql.join_exprs(sorted(FLAT_COLUMNS), _changed_column_name_sql)}) AS changed_columns,
        {sql.join_exprs(FLAT_COLUMNS, _erased_flag_sql, " + ")} AS n_erased
    FROM ({_LATEST_STAGED_ROWS}) i
    LEFT JOIN (SELECT * REPLACE ({sql.FINITE_AMOUNTS}) FROM stored_projects) s ON i.id = s.id
)
"""

UPLOAD_BATCH_ACCOUNTING = """
WITH numbered AS (
    SELECT load_no, id, row_number() OVER (PARTITION BY load_no ORDER BY row_no) - 1 AS place,
        unnest([25, 50, 1000]) AS batch_size
    FROM staged_projects
),
batches AS (
    SELECT load_no, batch_size, count(*) AS n_rows, count(*) - count(id) AS n_bad,
        CASE WHEN batch_size = 25 THEN 'retry_rows' ELSE 'skip_batch' END AS policy,
        CASE WHEN batch_size = 25 OR n_bad = 0 THEN n_bad ELSE n_rows END AS n_lost
    FROM numbered
    GROUP BY load_no, batch_size, place // batch_size
)
SELECT load_no, batch_size, policy, count(*) AS n_batches,
    count(*) FILTER (WHERE n_bad > 0) AS n_failed_batches,
    CAST(sum(n_rows - n_lost) AS BIGINT) AS n_ok, CAST(sum(n_lost) AS BIGINT) AS n_failed,
    100 * n_ok / (n_ok + n_failed) AS success_pct
FROM batches
GROUP BY load_no, batch_size, policy
"""


def _invalid_values_sql(column: str) -> str:
    if column in AMOUNT_FIELDS:
        fault_expr = f"CASE WHEN NOT isfinite({column}) THEN 'not_finite' END"
    else:
        fault_expr = f"""CASE WHEN contains({column}, chr(0)) THEN 'nul_character'
            WHEN strlen({column}) > 1048576 THEN 'oversize'
            WHEN '{column}' = 'id' AND id IS NULL THEN 'missing' END"""
    return f"""
SELECT load_no, row_no, '{column}' AS column_name, {fault_expr} AS fault
FROM staged_projects
WHERE fault IS NOT NULL
"""


STAGED_ROW_FAULTS = sql.union_all((*TEXT_COLUMNS, *AMOUNT_FIELDS), _invalid_values_sql)
