"""Data quality and schema checks on the stored table. Each writes a report and returns pass/fail."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordfold.functions.text import has_text, preview
from recordfold.operators import completeness, verification
from recordfold.operators.shape import conform_to_schema
from recordfold.session import run_concurrently
from recordfold.sinks.table import read_table
from recordfold.sinks.workspace import Workspace

# Columns sampled in the quality report for manual inspection.
SAMPLED_COLUMNS = ("frameworkprogramme", "ecmaxcontribution", "roles", "topics_codes")
SAMPLE_LENGTH = 50


@dataclass(frozen=True)
class CheckResult:
    """A check's pass/fail status and the report it wrote."""

    passed: bool
    report: DataFrame


def _sample_values(stored: DataFrame) -> dict[str, str | None]:
    """Return a preview of each sampled column, from the lowest-id row where it is populated."""
    string_cols = {name: F.col(name).cast("string") for name in SAMPLED_COLUMNS}
    samples = [
        preview(
            F.min_by(text, F.when(has_text(text), F.col("id"))), SAMPLE_LENGTH
        ).alias(name)
        for name, text in string_cols.items()
    ]
    return (
        conform_to_schema(stored, ["id", *SAMPLED_COLUMNS])
        .agg(*samples)
        .first()
        .asDict()
    )


def write_quality_report(stored: DataFrame, workspace: Workspace) -> CheckResult:
    """Score completeness and write the report. An overall score of at least 70 passes."""
    observation = Observation()
    report = completeness.build_quality_report(stored).observe(
        observation,
        F.max(F.when(F.col("section") == "overall", F.col("score"))).alias(
            "overall_score"
        ),
        F.bool_and("passed").alias("passed"),
    )
    saved_report, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.write_report("quality", report),
        lambda: workspace.write_summary("quality_samples", _sample_values(stored)),
    )
    workspace.write_summary("quality_verdict", observation.get)
    return CheckResult(observation.get["passed"], saved_report)


def check_quality(
    spark: SparkSession, table_location: str, work_dir: str
) -> CheckResult:
    """Report the table's completeness per column and category, its sources and overall score."""
    return write_quality_report(
        read_table(spark, table_location), Workspace(spark, work_dir)
    )


def verify_production(
    spark: SparkSession, table_location: str, work_dir: str
) -> CheckResult:
    """Check that the loaded table is non-empty and has all required columns; profile list columns."""
    workspace = Workspace(spark, work_dir)
    stored = read_table(spark, table_location)
    observation = Observation()
    checks = verification.run_production_checks(stored)
    saved_report = workspace.write_report(
        "production", checks.observe(observation, F.bool_and("passed").alias("passed"))
    )
    drift = verification.detect_schema_drift(stored, verification.PRODUCTION_COLUMNS)
    workspace.write_summary(
        "production_verdict", {**observation.get, **drift._asdict()}
    )
    return CheckResult(observation.get["passed"], saved_report)


def verify_schema(
    spark: SparkSession,
    table_location: str,
    work_dir: str,
    expected: Sequence[str] = verification.LEGACY_COLUMNS,
) -> CheckResult:
    """Report column types and null counts. The check fails if an expected column is missing."""
    workspace = Workspace(spark, work_dir)
    stored = read_table(spark, table_location)
    saved_report = workspace.write_report(
        "schema", verification.describe_columns(stored, expected)
    )
    drift = verification.detect_schema_drift(stored, expected)
    workspace.write_summary(
        "schema_verdict", {"passed": not drift.missing, **drift._asdict()}
    )
    return CheckResult(not drift.missing, saved_report)
