"""Maintenance jobs for the stored table: lookups, deletes, layout changes and backfills."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators.consolidate import with_ids
from recordfold.operators.joins import anti_join
from recordfold.operators.shape import evolve_schema
from recordfold.operators.stored_lists import fill_country_names
from recordfold.schema import COLUMN_TYPES, STORED_COLUMNS
from recordfold.scratch import materialize, materialize_with_count
from recordfold.sinks.projects import ProjectTable
from recordfold.sinks.workspace import Workspace
from recordfold.sources.tables import read_input

TRIAL_ID_PATTERN = "TEST%"
# Columns missing from tables with the old schema.
ADDED_COLUMNS = ("org_country_names",)
# Audit tables written by the delete jobs.
DELETED_TABLE = "deleted"
NOT_FOUND_TABLE = "not_found"


def _record_and_delete(
    target: ProjectTable, work_dir: str, rows_to_delete: DataFrame
) -> int:
    """Write the rows to the `deleted` audit table, then delete exactly the recorded ids."""
    workspace = Workspace(target.spark, work_dir)
    audit_table = workspace.table(DELETED_TABLE)
    n_deleted = audit_table.replace(rows_to_delete).n_rows
    if n_deleted:
        target.delete(audit_table.read(), n_deleted)
    workspace.write_summary("deletion", {"table": target.path, "n_deleted": n_deleted})
    return n_deleted


def delete_matching(
    target: ProjectTable, work_dir: str, id_pattern: str = TRIAL_ID_PATTERN
) -> int:
    """Record and then delete the rows whose id matches a case-sensitive SQL LIKE pattern."""
    return _record_and_delete(
        target, work_dir, target.read().filter(F.col("id").like(id_pattern))
    )


def look_up_ids(table: ProjectTable, ids: DataFrame) -> DataFrame:
    """Return the stored values and an `is_found` flag for each distinct non-null `id` in `ids`."""
    distinct_ids, n_ids = materialize_with_count(
        ids.select("id").dropna().distinct(), "ids"
    )
    matched = table.look_up(distinct_ids, n_ids).withColumn("is_found", F.lit(True))
    return distinct_ids.join(matched, "id", "left").fillna(False, ["is_found"])


def delete_ids(target: ProjectTable, work_dir: str, ids: DataFrame) -> int:
    """Record and then delete the rows whose id is in the `id` column of `ids`.

    Unmatched ids do not fail the job; they are written to the `not_found` table.
    """
    lookup_result = materialize(look_up_ids(target, ids), "look-up")
    unmatched_ids = lookup_result.filter(~F.col("is_found")).select("id")
    Workspace(target.spark, work_dir).table(NOT_FOUND_TABLE).replace(unmatched_ids)
    return _record_and_delete(
        target, work_dir, lookup_result.filter("is_found").drop("is_found")
    )


def delete_unlisted(
    spark: SparkSession, data_dir: str, work_dir: str, target: ProjectTable
) -> int:
    """Delete the projects that are no longer in the release, recording their ids first."""
    release = with_ids(read_input(spark, data_dir, "raw_projects"))
    release_ids = release.select(F.col("stored_id").alias("id")).distinct()
    return _record_and_delete(
        target,
        work_dir,
        target.read().select("id").join(release_ids, "id", "left_anti"),
    )


def lay_out(target: ProjectTable) -> None:
    """Rewrite the table with a bucket count based on its size. Later writes preserve this layout.

    Each row group covers a narrow range of sources and start dates, so filters on either can skip
    row groups using Parquet statistics. Each source, regardless of size, is spread over all buckets.
    """
    rows = target.read()
    target.lay_out(rows, rows.count())


def migrate_layout(target: ProjectTable, work_dir: str) -> list[tuple[str, str]]:
    """Lowercase the table's known column names and add the newer columns as nulls.

    Skips the rewrite if the schema is unchanged. Returns the resulting column names and types.
    """
    stored = target.read()
    renames = {
        name: name.lower() for name in stored.columns if name.lower() in STORED_COLUMNS
    }
    migrated = evolve_schema(
        stored, renames, {name: COLUMN_TYPES[name] for name in ADDED_COLUMNS}
    )
    if migrated.columns != stored.columns:
        known_columns = [name for name in STORED_COLUMNS if name in migrated.columns]
        migrated = migrated.select(
            *known_columns, *migrated.drop(*known_columns).columns
        )
        target.lay_out(migrated, migrated.count())
    Workspace(target.spark, work_dir).write_summary("columns", dict(migrated.dtypes))
    return migrated.dtypes


def backfill_country_names(
    spark: SparkSession, data_dir: str, target: ProjectTable, load_time: datetime
) -> DataFrame:
    """Backfill blank `org_country_names` from country codes; return all rows with `was_filled`.

    Only the backfilled rows are upserted, and the write is skipped if there are none.
    """
    rows = fill_country_names(
        target.read(), read_input(spark, data_dir, "countries"), load_time
    )
    filled, n_filled = materialize_with_count(rows.filter("was_filled"), "filled")
    if n_filled:
        target.put(filled.drop("was_filled"), n_filled)
    unchanged = anti_join(target.read(), filled.select("id"), n_filled)
    return filled.unionByName(unchanged.withColumn("was_filled", F.lit(False)))
