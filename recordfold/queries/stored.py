"""Queries and maintenance operations on the stored table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.functions.lists import split_items
from recordfold.operators import stored_lists
from recordfold.plans import enrichment, exports, maintenance, uploads
from recordfold.queries.sandbox import (
    LOAD_TIME,
    create_sandbox,
    staged_table_path,
    stored_table_path,
)
from recordfold.schema import LIST_COLUMNS
from recordfold.scratch import new_scratch_path
from recordfold.sinks.workspace import Workspace
from recordfold.sources.tables import read_input

EXAMPLE_SEARCH = stored_lists.Search(
    status="SIGNED",
    first_start=date(2018, 1, 1),
    last_start=date(2025, 12, 31),
    countries=("UK", "GB", "NA"),
    roles=("coordinator",),
)


def _read_stored_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_projects")


def project_search(
    spark: SparkSession, data_dir: str, search: stored_lists.Search = EXAMPLE_SEARCH
) -> DataFrame:
    """Filter the stored projects by status, start date, country and role."""
    return search.run(_read_stored_projects(spark, data_dir)).select(
        "id",
        "acronym",
        "title",
        "startdate",
        "frameworkprogramme",
        "org_countries",
        "ecmaxcontribution",
    )


def stored_table_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the table layout, upsert the staged rows and summarize by source and year."""
    work_dir, target = create_sandbox(spark, data_dir, "layout")
    maintenance.lay_out(target)
    uploads.upsert_staged(
        spark, staged_table_path(data_dir), work_dir, target, LOAD_TIME
    )
    return stored_lists.summarize_by_source_and_year(target.read())


def stored_value_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table's index entries after upserting staged rows and deleting trial rows."""
    work_dir, target = create_sandbox(spark, data_dir, "index")
    target.update_index()
    uploads.upsert_staged(
        spark, staged_table_path(data_dir), work_dir, target, LOAD_TIME
    )
    maintenance.delete_matching(target, work_dir)
    return target.index.read()


def lookup_and_delete_by_id(
    spark: SparkSession, data_dir: str, ids: DataFrame | None = None
) -> DataFrame:
    """Delete `ids` (default: the staged IDs) and return the outcome per stored or requested ID."""
    work_dir, target = create_sandbox(spark, data_dir, "delete-ids")
    maintenance.delete_ids(
        target, work_dir, ids or read_input(spark, data_dir, "staged_projects")
    )
    workspace = Workspace(spark, work_dir)
    deleted_df, not_found_df, retained_df = (
        table.read().withColumn("outcome", F.lit(outcome))
        for outcome, table in {
            "deleted": workspace.table(maintenance.DELETED_TABLE),
            "not_found": workspace.table(maintenance.NOT_FOUND_TABLE),
            "kept": target,
        }.items()
    )
    return retained_df.unionByName(deleted_df).unionByName(
        not_found_df, allowMissingColumns=True
    )


def list_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored list columns into one row per item for joins and counts."""
    return stored_lists.explode_lists(
        _read_stored_projects(spark, data_dir), LIST_COLUMNS
    )


def top_list_values(
    spark: SparkSession, data_dir: str, n_places: int = 10
) -> DataFrame:
    """Return each programme's most frequent organizations, countries, topics and science labels."""
    columns = ("org_names", "org_countries", "topics_codes", "euroscivoc_labels")
    return stored_lists.get_top_items(
        _read_stored_projects(spark, data_dir), columns, n_places
    )


def funding_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate project counts and grant amounts by participating country and start year."""
    countries_df = read_input(spark, data_dir, "countries")
    return stored_lists.aggregate_funding_by_country(
        _read_stored_projects(spark, data_dir), countries_df
    )


def paged_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table with stable pagination and return each project's page and line number."""
    pages_df = exports.export_pages(
        spark, stored_table_path(data_dir), new_scratch_path(spark, "pages")
    )
    return pages_df.select("id", "page_no", "line_no", "acronym", "programmesource")


def trial_row_listing(
    spark: SparkSession, data_dir: str, id_pattern: str = maintenance.TRIAL_ID_PATTERN
) -> DataFrame:
    """Return the stored trial rows and their list sizes to verify a trial load before cleanup."""
    trial_df = stored_lists.Search(id_like=id_pattern).run(
        _read_stored_projects(spark, data_dir)
    )
    list_columns = ("org_names", "roles", "organization_urls", "cities")
    size_exprs = [
        F.array_size(split_items(F.col(name))).alias(f"n_{name}")
        for name in list_columns
    ]
    return trial_df.select("id", "acronym", "title", *size_exprs, "created_at")


def delete_test_rows(
    spark: SparkSession, data_dir: str, id_pattern: str = maintenance.TRIAL_ID_PATTERN
) -> DataFrame:
    """Delete trial rows whose IDs match a LIKE pattern and return the remaining rows."""
    work_dir, target = create_sandbox(spark, data_dir, "delete-matching")
    maintenance.delete_matching(target, work_dir, id_pattern)
    return target.read()


def delete_absent_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete projects that are absent from the current release and return the remaining rows."""
    work_dir, target = create_sandbox(spark, data_dir, "delete-unlisted")
    maintenance.delete_unlisted(spark, data_dir, work_dir, target)
    return target.read()


def country_names_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing country names from country codes and return the result for every row."""
    _, target = create_sandbox(spark, data_dir, "backfill")
    backfilled_df = maintenance.backfill_country_names(
        spark, data_dir, target, LOAD_TIME
    )
    return backfilled_df.select(
        "id", "org_countries", "org_country_names", "updated_at", "was_filled"
    )


def science_label_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a science label for each project with text, training on labelled projects' text."""
    work_dir = new_scratch_path(spark, "labels")
    return enrichment.suggest_science_labels(
        spark, stored_table_path(data_dir), work_dir
    )


def total_cost_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the total cost of each project with a grant, training on those with known costs."""
    work_dir = new_scratch_path(spark, "costs")
    return enrichment.estimate_total_costs(spark, stored_table_path(data_dir), work_dir)
