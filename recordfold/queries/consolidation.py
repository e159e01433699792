"""Queries that consolidate a release's raw tables into one denormalized row per project."""

from pyspark.sql import DataFrame, SparkSession

from recordfold.operators import children, consolidate, identity, raw_profiles
from recordfold.plans.loads import stage_release
from recordfold.schema import FLAT_COLUMNS, LIST_COLUMNS
from recordfold.scratch import new_scratch_path
from recordfold.sources.tables import read_input


def _read_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_projects")


def _roll_up_child_table(
    spark: SparkSession,
    data_dir: str,
    child: children.Child,
    countries: DataFrame | None = None,
) -> DataFrame:
    return children.roll_up_children(
        {child: read_input(spark, data_dir, child.table)}, countries
    )


def organization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each project's organizations into seven ordered, deduplicated lists."""
    countries = read_input(spark, data_dir, "countries")
    rollup = _roll_up_child_table(spark, data_dir, children.ORGANIZATIONS, countries)
    return rollup.select(
        *children.PROJECT_KEY, *(c for c in LIST_COLUMNS if c in rollup.columns)
    )


def topics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each project's call topics into a list of codes and a list of titles."""
    return _roll_up_child_table(spark, data_dir, children.TOPICS)


def science_terms_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each project's science terms into code and label lists, coalescing field aliases."""
    return _roll_up_child_table(spark, data_dir, children.SCIENCE_TERMS)


def web_links_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each project's web links into one list."""
    return _roll_up_child_table(spark, data_dir, children.WEB_LINKS)


def coordinator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count each project's coordinators, to identify projects with none or several."""
    return children.roll_up_coordinators(
        read_input(spark, data_dir, "raw_organizations")
    )


def legal_basis_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each project row's legal basis, falling back to its first legal-basis child row."""
    legal_bases = read_input(spark, data_dir, "raw_legal_bases")
    return consolidate.fill_legal_basis(_read_projects(spark, data_dir), legal_bases)


def flat_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the release as a flat, typed, cleaned table with one row per project and read it back."""
    return stage_release(spark, data_dir, new_scratch_path(spark, "flat")).rows.select(
        *FLAT_COLUMNS
    )


def dedupe_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate non-empty project rows across programmes by priority, as the main load does."""
    return consolidate.deduplicate_by_priority(_read_projects(spark, data_dir))


def dedupe_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the last row per project, matching the legacy load, which upserts every row in order."""
    return consolidate.deduplicate_last_write_wins(_read_projects(spark, data_dir))


def programme_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each programme's source rows by outcome: kept, empty, no id, duplicate or superseded."""
    return consolidate.compute_programme_funnel(_read_projects(spark, data_dir))


def child_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each child table's project coverage and orphan row count."""
    tables = {
        child.table: read_input(spark, data_dir, child.table)
        for child in children.CHILDREN
    }
    return raw_profiles.profile_child_coverage(_read_projects(spark, data_dir), tables)


def organization_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster name variants of the same organization, linked by shared websites."""
    return identity.cluster_organizations(
        read_input(spark, data_dir, "raw_organizations")
    )


def project_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster rows linked by id, record number or DOI to find duplicates that ids alone miss."""
    return identity.cluster_projects(_read_projects(spark, data_dir))
