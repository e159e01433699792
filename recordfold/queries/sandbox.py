"""Sandbox helpers for running a job without modifying its input."""

from datetime import datetime, timezone

from pyspark.sql import SparkSession

from recordfold.scratch import new_scratch_path
from recordfold.sinks.projects import ProjectTable, get_project_table
from recordfold.sources.tables import table_path

# A fixed load time keeps results reproducible.
LOAD_TIME = datetime(2026, 1, 1, tzinfo=timezone.utc)


def stored_table_path(data_dir: str) -> str:
    """Return the path of the stored table in `data_dir`."""
    return table_path(data_dir, "stored_projects")


def staged_table_path(data_dir: str) -> str:
    """Return the path of the staging table in `data_dir`."""
    return table_path(data_dir, "staged_projects")


def create_sandbox(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[str, ProjectTable]:
    """Return a new working directory and a target table in it, seeded from the stored table."""
    work_dir = new_scratch_path(spark, label)
    return work_dir, get_project_table(
        spark, f"{work_dir}/stored_projects", stored_table_path(data_dir)
    )
