"""Tests for staged uploads: load metrics, idempotency and crash recovery."""

import math
from datetime import datetime

import pytest

from recordfold import filesystem
from recordfold.plans import uploads
from recordfold.queries import loading
from recordfold.schema import AMOUNT_FIELDS, FLAT_COLUMNS
from recordfold.sources.tables import table_path
from tests.support import model
from tests.support.model import LOAD_TIME
from tests.support.reports import read_report, read_summary
from tests.support.tables import assert_same_rows, read_rows, collect_rows


@pytest.fixture
def job(spark, odd_dir, workspace, target):
    """Return the positional arguments for uploading the edge-case staging table."""
    return (
        spark,
        table_path(odd_dir, "staged_projects"),
        workspace.folder,
        target,
        LOAD_TIME,
    )


def to_storable_row(row):
    amounts = {
        name: row[name] if math.isfinite(row[name] or 0) else None
        for name in AMOUNT_FIELDS
    }
    return {name: row[name] for name in FLAT_COLUMNS} | amounts


def get_staged_rows(data_dir, *sort_by):
    rows = sorted(
        read_rows(data_dir, "staged_projects"),
        key=lambda r: [r[col] for col in sort_by],
    )
    return [to_storable_row(row) for row in rows if row["id"] is not None]


def get_expected_progress(data_dir):
    stored_ids = {row["id"] for row in read_rows(data_dir, "stored_projects")}
    progress = []
    loads = model.group_rows(read_rows(data_dir, "staged_projects"), "load_no")
    for (load_no,), rows in sorted(loads.items()):
        ids = [row["id"] for row in rows if row["id"] is not None]
        progress.append(
            {
                "load_no": load_no,
                "n_rows": len(rows),
                "n_rejected": len(rows) - len(ids),
                "n_inserted": len(set(ids) - stored_ids),
                "n_updated": len(set(ids) & stored_ids),
                "n_stored": len(set(ids) | stored_ids),
            }
        )
        stored_ids.update(ids)
    return progress


def test_upsert_counts_every_row_and_is_idempotent(odd_dir, workspace, target, job):
    staged_ids = [row["id"] for row in read_rows(odd_dir, "staged_projects")]
    stored_ids = {row["id"] for row in read_rows(odd_dir, "stored_projects")}
    summary = uploads.upsert_staged(*job)
    assert summary == uploads.LoadSummary(
        n_loaded=len(staged_ids) - staged_ids.count(None),
        n_failed=staged_ids.count(None),
        n_inserted=len(set(staged_ids) - stored_ids - {None}),
        n_updated=len(set(staged_ids) & stored_ids),
    )
    assert read_summary(workspace.folder, "load") == summary.as_dict()

    first_run_rows = collect_rows(target.read())
    uploads.upsert_staged(*job)
    assert_same_rows(collect_rows(target.read()), first_run_rows)
    assert workspace.quarantine("no_id").read().count() == staged_ids.count(None) > 0


@pytest.mark.parametrize("columns", [None, ["title"]], ids=["whole_rows", "one_column"])
def test_bucketed_upsert_matches_full_rewrite(target, job, columns):
    initial_df = target.read()
    rewrite_summary = uploads.upsert_staged(*job, update_columns=columns)
    rewritten_rows = collect_rows(target.read())

    target.lay_out(initial_df, initial_df.count())
    assert uploads.upsert_staged(*job, update_columns=columns) == rewrite_summary
    assert_same_rows(collect_rows(target.read()), rewritten_rows)


def test_partial_upsert_is_idempotent(target, job):
    uploads.upsert_staged(
        *job, update_columns=["totalcost"], insert_only_columns=["title"]
    )
    first_run_rows = collect_rows(target.read())
    uploads.upsert_staged(
        *job, update_columns=["totalcost"], insert_only_columns=["title"]
    )
    assert_same_rows(collect_rows(target.read()), first_run_rows)


def test_upsert_rejects_invalid_arguments_and_unmigrated_schema(target, job):
    with pytest.raises(ValueError, match="time zone"):
        uploads.upsert_staged(*job[:-1], datetime(2026, 1, 1))
    with pytest.raises(ValueError, match="cannot update"):
        uploads.upsert_staged(*job, update_columns=["id"])
    target.replace(target.read().withColumnRenamed("startdate", "startDate"))
    with pytest.raises(ValueError, match="migrate"):
        uploads.upsert_staged(*job)


def test_insert_adds_only_the_first_row_of_each_new_id(odd_dir, workspace, target, job):
    stored_ids = {row["id"] for row in read_rows(odd_dir, "stored_projects")}
    new_rows = [
        row for row in get_staged_rows(odd_dir, "row_no") if row["id"] not in stored_ids
    ]
    summary, outcomes_df = uploads.insert_staged(*job)
    assert_same_rows(
        collect_rows(target.read()), model.apply_upserts(odd_dir, reversed(new_rows))
    )
    assert summary.n_loaded == len({row["id"] for row in new_rows})
    assert summary.n_failed == outcomes_df.filter("outcome <> 'inserted'").count()
    assert read_report(workspace.folder, "quality")

    version = target.latest()
    rerun, _ = uploads.insert_staged(*job)
    assert (rerun.n_loaded, rerun.quality_passed, target.latest()) == (0, None, version)


def test_insert_raises_when_staging_table_is_missing(spark, tmp_path, job):
    with pytest.raises(FileNotFoundError, match="no table at .*absent"):
        uploads.insert_staged(spark, str(tmp_path / "absent"), *job[2:])


def test_resumed_upload_reports_expected_progress(rows_from, data_dir):
    actual = rows_from(loading.resumable_upload)
    assert_same_rows(actual, get_expected_progress(data_dir))


@pytest.mark.parametrize(
    "is_committed", [False, True], ids=["before_commit", "after_commit"]
)
def test_upload_recovers_from_commit_crash_without_data_loss_or_duplicates(
    odd_dir, workspace, target, job, monkeypatch, is_committed
):
    write_text = filesystem.write_text
    monkeypatch.setattr(uploads, "LOADS_PER_PAGE", 1)

    def crash_at_second_load(spark, path, text):
        should_crash = path == f"{target.path}/_commits/v00000002.json"
        if is_committed or not should_crash:
            write_text(spark, path, text)
        if should_crash:
            raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(filesystem, "write_text", crash_at_second_load)
        uploads.upload_runs(*job)
    progress = get_expected_progress(odd_dir)
    assert target.read().count() == progress[is_committed]["n_stored"]

    assert_same_rows(collect_rows(uploads.upload_runs(*job)), progress)
    expected_rows = model.apply_upserts(
        odd_dir, get_staged_rows(odd_dir, "load_no", "row_no")
    )
    assert_same_rows(collect_rows(target.read()), expected_rows)
    assert workspace.quarantine("no_id").read().count() == sum(
        r["n_rejected"] for r in progress
    )


def test_replacing_staging_table_starts_new_run(spark, workspace, target):
    staged = workspace.table("staged")
    for title in ("first", "second"):
        staged.replace(
            spark.createDataFrame([("new", title)], "id string, title string")
        )
        progress = uploads.upload_runs(
            spark, staged.path, workspace.folder, target, LOAD_TIME
        )
    assert progress.select("load_no", "n_inserted", "n_updated").collect() == [
        (1, 1, 0),
        (2, 0, 1),
    ]
    assert target.read().filter("id = 'new'").first().title == "second"
