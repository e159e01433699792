"""Tests that deletes, migrations and backfills are auditable and idempotent."""

from recordfold.plans import maintenance
from recordfold.schema import STORED_COLUMNS
from tests.support.model import LOAD_TIME
from tests.support.reports import read_summary
from tests.support.tables import assert_same_rows, read_rows, collect_rows


def collect_ids(df):
    return {row.id for row in df.select("id").collect()}


def test_matching_rows_are_recorded_and_deleted(workspace, target):
    initial_ids = collect_ids(target.read())
    assert maintenance.delete_matching(target, workspace.folder, "%TEST%") == 3
    deleted_ids = collect_ids(workspace.table("deleted").read())
    assert deleted_ids == {"TEST_1", " TEST3", "4_TEST"}
    assert collect_ids(target.read()) == initial_ids - deleted_ids
    assert maintenance.delete_matching(target, workspace.folder, "%TEST%") == 0


def test_rows_are_deleted_by_key(spark, workspace, target):
    initial_ids = collect_ids(target.read())
    keys_df = spark.createDataFrame([("2",), ("2",), (None,), ("absent",)], "id string")
    assert maintenance.delete_ids(target, workspace.folder, keys_df) == 1
    assert collect_ids(target.read()) == initial_ids - {"2"}


def test_delete_unlisted_records_deleted_ids(spark, odd_dir, workspace, target):
    initial_ids = collect_ids(target.read())
    assert maintenance.delete_unlisted(spark, odd_dir, workspace.folder, target) > 0
    assert collect_ids(workspace.table("deleted").read()) == initial_ids - collect_ids(
        target.read()
    )
    assert maintenance.delete_unlisted(spark, odd_dir, workspace.folder, target) == 0


def test_migration_uses_existing_schema_and_is_idempotent(odd_dir, workspace, target):
    legacy_names = {"startdate": "startDate", "org_country_names": "Notes"}
    target.replace(target.read().withColumnsRenamed(legacy_names))
    dtypes = maintenance.migrate_layout(target, workspace.folder)
    assert target.read().columns == [*STORED_COLUMNS, "Notes"]
    assert (
        read_summary(workspace.folder, "columns")
        == dict(dtypes)
        == dict(target.read().dtypes)
    )
    expected = [
        row | {"Notes": row["org_country_names"], "org_country_names": None}
        for row in read_rows(odd_dir, "stored_projects")
    ]
    assert_same_rows(collect_rows(target.read()), expected)

    migrated_version = target.latest()
    maintenance.migrate_layout(target, workspace.folder)
    assert target.latest() == migrated_version


def test_backfill_writes_returned_rows_and_is_idempotent(spark, odd_dir, target):
    initial_rows = collect_rows(target.read().drop("org_country_names", "updated_at"))
    result_df = maintenance.backfill_country_names(spark, odd_dir, target, LOAD_TIME)
    assert result_df.filter("was_filled").count() > 0
    assert_same_rows(
        collect_rows(target.read()), collect_rows(result_df.drop("was_filled"))
    )
    assert_same_rows(
        collect_rows(target.read().drop("org_country_names", "updated_at")),
        initial_rows,
    )
    rerun_df = maintenance.backfill_country_names(spark, odd_dir, target, LOAD_TIME)
    assert rerun_df.filter("was_filled").count() == 0
