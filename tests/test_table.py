"""Tests that commits are atomic and that upserts and deletes rewrite only the affected buckets."""

import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recordfold.schema import STORED_COLUMNS
from recordfold.sinks import buckets
from recordfold.sinks.buckets import BucketedTable
from recordfold.sinks.projects import get_project_table
from recordfold.sinks.table import Table, read_table
from tests.support.tables import get_physical_plan


@pytest.fixture
def table(spark, tmp_path):
    return BucketedTable(spark, str(tmp_path / "a table's 100%"), key=("id",))


def create_labelled_df(spark, start, end, label):
    return spark.range(start, end).withColumn("label", F.lit(label))


def test_failed_write_preserves_previous_version(spark, table):
    table.replace(create_labelled_df(spark, 0, 3, 0))
    failing_df = create_labelled_df(spark, 0, 100, 1).filter(
        F.isnull(F.assert_true(F.col("id") < 99, "made-up"))
    )
    with pytest.raises(Exception, match="made-up"):
        table.replace(failing_df)
    assert dict(table.read().collect()) == {0: 0, 1: 0, 2: 0}
    table.replace(create_labelled_df(spark, 5, 6, 2))
    assert dict(table.read().collect()) == {5: 2}


def test_uncommitted_data_is_not_visible(spark, table):
    create_labelled_df(spark, 0, 3, 0).write.parquet(f"{table.path}/v00000001")
    assert not table.exists()
    with pytest.raises(FileNotFoundError, match="no table has been committed"):
        read_table(spark, table.path)


def test_failed_upsert_leaves_all_buckets_unchanged(spark, table):
    table.put(create_labelled_df(spark, 0, 100, 0), 100)
    failing_df = spark.range(100).selectExpr(
        "id", "IF(id < 99, 1, raise_error('made-up')) AS label"
    )
    with pytest.raises(Exception, match="made-up"):
        table.put(failing_df, 100)
    assert dict(table.read().collect()) == dict.fromkeys(range(100), 0)
    assert not [
        entry
        for entry in spark.catalog.listTables()
        if entry.name.startswith("recordfold")
    ]


def test_upserts_by_key_and_doubles_bucket_count_as_table_grows(
    spark, table, monkeypatch
):
    monkeypatch.setattr(buckets, "ROWS_PER_BUCKET", 10)
    expected, bucket_counts = {}, []
    for step, (start, end) in enumerate([(0, 20), (17, 40), (39, 150), (5, 6)]):
        bucket_counts.append(
            table.put(
                create_labelled_df(spark, start, end, step), end - start
            ).n_buckets
        )
        expected |= dict.fromkeys(range(start, end), step)
        assert sorted(read_table(spark, table.path).collect()) == sorted(
            expected.items()
        )
    assert bucket_counts == [8, 8, 16, 16]
    assert not re.search("Exchange|Join|Union", get_physical_plan(table.read()))


def test_delete_rewrites_only_affected_bucket_and_drops_empty_buckets(spark, table):
    table.put(create_labelled_df(spark, 0, 100, 0), 100)
    initial_contents = {
        path: path.read_bytes() for path in Path(table.path).rglob("*.parquet")
    }
    initial_files = set(table.read().inputFiles())
    # The key's type differs from the stored key's type, so it hashes differently.
    version = table.delete(spark.sql("SELECT CAST(7 AS INT) AS id"), 1)
    assert (
        len(initial_files - set(table.read().inputFiles())) == 1 and version.n_rows < 25
    )
    assert all(
        path.read_bytes() == content for path, content in initial_contents.items()
    )
    assert sorted(dict(table.read().collect())) == [n for n in range(100) if n != 7]

    bucket_df = spark.read.parquet(f"{table.path}/{version.name}")
    assert len(table.delete(bucket_df, version.n_rows).folders) == 7
    assert table.read().count() == 99 - version.n_rows
    assert (
        table.delete(spark.range(100), 100).folders == []
        and table.read().collect() == []
    )
    table.put(create_labelled_df(spark, 7, 8, 1), 1)
    assert table.read().collect() == [(7, 1)]


def test_repeated_upserts_keep_bucket_file_count_bounded(spark, table):
    for step in range(4):
        table.put(create_labelled_df(spark, 50 * step, 50 * step + 100, step), 100)
    assert len(table.read().inputFiles()) <= 2 * buckets.MIN_BUCKETS


def test_unkeyed_table_appends_rows(spark, tmp_path):
    log_table = Table(spark, str(tmp_path))
    for step in range(3):
        log_table.append(create_labelled_df(spark, 0, 1, step))
    assert sorted(log_table.read().collect()) == [(0, 0), (0, 1), (0, 2)]


def test_reads_have_snapshot_isolation(spark, table):
    table.replace(create_labelled_df(spark, 0, 2, 0))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("label", F.lit(1)))
    assert dict(snapshot_df.collect()) == {0: 0, 1: 0}


def test_first_upsert_copies_source_without_modifying_it(spark, tmp_path):
    source_dir = tmp_path / "origin"
    create_labelled_df(spark, 0, 2, 0).write.parquet(str(source_dir))
    initial_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    table_copy = BucketedTable(
        spark, str(tmp_path / "copy"), str(source_dir), key=("id",)
    )
    table_copy.put(create_labelled_df(spark, 1, 3, 1), 2)
    assert dict(read_table(spark, str(tmp_path / "copy")).collect()) == {
        0: 0,
        1: 1,
        2: 1,
    }
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == initial_contents


def test_rejects_plain_parquet_as_target(spark, table):
    create_labelled_df(spark, 0, 2, 0).write.parquet(table.path)
    with pytest.raises(ValueError, match="plain files"):
        get_project_table(spark, table.path)


def test_new_project_table_is_empty(spark, table):
    df = get_project_table(spark, table.path).read()
    assert (tuple(df.columns), df.count()) == (STORED_COLUMNS, 0)
    assert not Path(table.path).exists()
