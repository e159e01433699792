"""Test that quality and schema checks validate tables as stored and report the result."""

import pytest
from pyspark.sql import functions as F

from recordfold.plans import checks
from recordfold.schema import FLAT_COLUMNS
from recordfold.sources.tables import table_path
from tests.support.reports import read_report, read_summary
from tests.support.tables import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("n_filled", "ratings", "passed"),
    [
        (210, {"column": "Good", "category": "Good", "overall": "GOOD"}, True),
        (209, {"column": "Fair", "category": "Good", "overall": "FAIR"}, False),
    ],
)
def test_quality_threshold_boundary(
    spark, workspace, target, n_filled, ratings, passed
):
    value = F.when(F.col("id") < n_filled, "x")
    target.replace(
        spark.range(300).select(*(value.alias(name) for name in FLAT_COLUMNS))
    )
    result = checks.check_quality(spark, target.path, workspace.folder)
    actual_ratings = (
        result.report.select("section", "rating").dropna().distinct().collect()
    )
    assert (sorted(actual_ratings), result.passed) == (sorted(ratings.items()), passed)
    summary = read_summary(workspace.folder, "quality_verdict")
    assert summary == {"overall_score": n_filled / 3, "passed": passed}
    assert_same_rows(
        read_report(workspace.folder, "quality"), collect_rows(result.report)
    )


def test_missing_columns_are_reported_and_counted_as_empty(spark, workspace, target):
    renames = {"title": "Title", "cities": "towns"}
    target.replace(target.read().drop("frameworkprogramme").withColumnsRenamed(renames))

    assert not checks.verify_production(spark, target.path, workspace.folder).passed
    assert read_summary(workspace.folder, "production_verdict") == {
        "passed": False,
        "missing": ["frameworkprogramme", "cities"],
        "extra": ["org_country_names", "towns"],
    }
    report_df = checks.check_quality(spark, target.path, workspace.folder).report
    counts = dict(report_df.filter("section = 'column'").select("item", "n").collect())
    assert counts["cities"] == counts["frameworkprogramme"] == 0 < counts["title"]


def test_empty_table_fails_verification(spark, empty_dir, odd_dir, workspace):
    for data_dir, passed in ((empty_dir, False), (odd_dir, True)):
        path = table_path(data_dir, "stored_projects")
        assert checks.verify_production(spark, path, workspace.folder).passed is passed


def test_schema_check_passes_after_missing_column_is_added(spark, workspace, target):
    assert not checks.verify_schema(spark, target.origin, workspace.folder).passed
    assert read_summary(workspace.folder, "schema_verdict")["missing"] == [
        "coordinator_names"
    ]
    target.replace(target.read().withColumn("Coordinator_Names", F.lit("")))
    assert checks.verify_schema(spark, target.path, workspace.folder).passed


def test_quality_report_includes_sample_values(spark, workspace):
    rows = [("3", "late", 3.0, None), ("1", " ", None, None), ("2", "F" * 60, 2.5, "")]
    schema = (
        "id string, frameworkprogramme string, ecmaxcontribution double, roles string"
    )
    checks.write_quality_report(spark.createDataFrame(rows, schema), workspace)
    assert read_summary(workspace.folder, "quality_samples") == {
        "frameworkprogramme": "F" * 50 + "...",
        "ecmaxcontribution": "2.5",
        "roles": None,
        "topics_codes": None,
    }
