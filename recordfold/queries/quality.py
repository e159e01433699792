"""Data quality queries: completeness, verification and approximate profiling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.functions.coerce import canonical_id
from recordfold.functions.text import empty_to_null, trim
from recordfold.operators import completeness, sketches, stored_lists, verification
from recordfold.operators.shape import with_typed_values
from recordfold.plans import checks
from recordfold.plans.loads import consolidate_release
from recordfold.queries.sandbox import stored_table_path
from recordfold.schema import AMOUNT_FIELDS, LIST_COLUMNS
from recordfold.scratch import new_scratch_path
from recordfold.sources.tables import read_input

MULTI_VALUE_COLUMNS = (
    *verification.ORGANIZATION_LISTS,
    "topics_codes",
    "topics_desc",
    "euroscivoc_labels",
)
QUANTILE_PERCENTS = (1, 25, 50, 75, 99)
# Allowing for sketch error, this finds all values with a frequency of at least 1% and none
# below 0.5%.
MIN_FREQUENT_SHARE = 0.0075


def _read_stored_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stored_projects")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness by column and category, row counts by source and the overall score."""
    work_dir = new_scratch_path(spark, "quality")
    return checks.check_quality(spark, stored_table_path(data_dir), work_dir).report


def production_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report post-load checks on columns, row count and list coverage, with a pass/fail result."""
    work_dir = new_scratch_path(spark, "verification")
    return checks.verify_production(spark, stored_table_path(data_dir), work_dir).report


def schema_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored columns with the legacy schema and report types and null counts."""
    work_dir = new_scratch_path(spark, "schema")
    return checks.verify_schema(spark, stored_table_path(data_dir), work_dir).report


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completeness, category and rating of each stored column."""
    return completeness.score_columns(_read_stored_projects(spark, data_dir))


def quality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category scores per source programme to show which ones lower the overall score."""
    return completeness.score_sources(_read_stored_projects(spark, data_dir))


def list_coverage_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of stored projects with each list column populated, per programme."""
    return completeness.compute_coverage_by_source(
        _read_stored_projects(spark, data_dir), LIST_COLUMNS
    )


def quality_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how reloading the current release would change each column's completeness."""
    release_df = consolidate_release(spark, data_dir)
    return completeness.compare_completeness_after_upsert(
        _read_stored_projects(spark, data_dir), release_df
    )


def sampled_completeness(
    spark: SparkSession, data_dir: str, sample_size: int = 1000
) -> DataFrame:
    """Estimate each column's completeness from a single random sample of stored rows."""
    return completeness.estimate_completeness(
        _read_stored_projects(spark, data_dir), sample_size
    )


def multivalue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the stored list columns to check that they are populated and multi-valued."""
    return stored_lists.profile_list_sizes(
        _read_stored_projects(spark, data_dir), MULTI_VALUE_COLUMNS
    )


def sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first two values of each organization list column for manual inspection."""
    columns = verification.ORGANIZATION_LISTS
    return stored_lists.preview_values(
        _read_stored_projects(spark, data_dir), columns, n_samples=2, length=100
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find projects that were never loaded, are no longer in the source, or are outdated."""
    projects_df = read_input(spark, data_dir, "raw_projects")
    return verification.reconcile(projects_df, _read_stored_projects(spark, data_dir))


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each organization column per programme to size the rollup."""
    organizations_df = read_input(spark, data_dir, "raw_organizations").drop("row_no")
    return sketches.estimate_distinct_counts(
        organizations_df, ["programme"], organizations_df.drop("programme").columns
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of grant amounts and total costs per programme to spot outliers."""
    raw_df = read_input(spark, data_dir, "raw_projects").select(
        "programme", *AMOUNT_FIELDS
    )
    amounts_df = with_typed_values(raw_df)
    return sketches.estimate_quantiles(
        amounts_df, ["programme"], AMOUNT_FIELDS, QUANTILE_PERCENTS
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent project IDs, names and countries in the organization rows."""
    organizations_df = read_input(spark, data_dir, "raw_organizations").select(
        canonical_id(F.col("projectid")).alias("projectid"), "name", "country"
    )
    cleaned_df = organizations_df.withColumns(
        {name: empty_to_null(trim(F.col(name))) for name in organizations_df.columns}
    )
    return sketches.estimate_frequent_values(
        cleaned_df, cleaned_df.columns, MIN_FREQUENT_SHARE
    )
