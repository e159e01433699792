"""Streaming queries that each run until all files in their input table are processed."""

from pyspark.sql import DataFrame, SparkSession

from recordfold.queries.sandbox import LOAD_TIME, create_sandbox, stored_table_path
from recordfold.scratch import new_scratch_path
from recordfold.sinks.projects import open_projects
from recordfold.sinks.workspace import Workspace
from recordfold.sources.tables import read_input, stream_input
from recordfold.streaming import archives, feed, organizations


def stream_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each project from the feed and return the stored table."""
    work_dir, target = create_sandbox(spark, data_dir, "feed-upsert")
    feed_df = stream_input(spark, data_dir, "project_feed")
    countries_df = read_input(spark, data_dir, "countries")
    feed.start_feed_upsert(
        feed_df, countries_df, work_dir, target, LOAD_TIME
    ).awaitTermination()
    return target.read()


def stream_daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the completeness of streamed project records by programme and publication date."""
    work_dir = new_scratch_path(spark, "daily-completeness")
    feed_df = stream_input(spark, data_dir, "project_feed")
    feed.start_daily_completeness(feed_df, work_dir).awaitTermination()
    return Workspace(spark, work_dir).table(feed.DAILY_TABLE).read()


def stream_new_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed projects that are not in the stored table, each emitted exactly once."""
    work_dir = new_scratch_path(spark, "new-projects")
    feed_df = stream_input(spark, data_dir, "project_feed")
    stored_projects = open_projects(spark, stored_table_path(data_dir))
    feed.start_new_projects(feed_df, stored_projects, work_dir).awaitTermination()
    return Workspace(spark, work_dir).table(feed.NEW_PROJECTS_TABLE).read()


def stream_archive_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract archives as they arrive and return totals by programme and format."""
    work_dir = new_scratch_path(spark, "archive-intake")
    archives_df = stream_input(spark, data_dir, "archives")
    archives.start_archive_intake(archives_df, work_dir).awaitTermination()
    return Workspace(spark, work_dir).table(archives.TOTALS_TABLE).read()


def stream_organization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed organization rows into list columns and a row count per project."""
    work_dir = new_scratch_path(spark, "organization-lists")
    organizations_df = stream_input(spark, data_dir, "raw_organizations")
    organizations.start_organization_lists(
        organizations_df, work_dir
    ).awaitTermination()
    return Workspace(spark, work_dir).table(organizations.LISTS_TABLE).read()
