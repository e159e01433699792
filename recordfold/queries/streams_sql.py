"""DuckDB reference SQL for the streaming organization rollup."""

from recordfold.queries import sql_terms as sql
from recordfold.queries.consolidation_sql import ORGANIZATION_ROLLUP

STREAM_ORGANIZATION_ROLLUP = f"""
SELECT programme, id, org_names, roles, org_countries, n_rows
FROM ({ORGANIZATION_ROLLUP})
JOIN (
    SELECT programme, {sql.canonicalize_id("projectid")} AS id, count(*) AS n_rows
    FROM raw_organizations
    GROUP BY ALL
) USING (programme, id)
"""
