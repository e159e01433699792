"""Tests for full-load side effects: staging, quarantine, reporting and restart recovery."""

import json
from datetime import timedelta

import pytest

from recordfold.plans import loads
from recordfold.queries import loading_sql
from recordfold.sinks.projects import get_project_table
from recordfold.sources.countries import read_countries
from recordfold.sources.folders import read_zip_folders
from tests.support.model import LOAD_TIME
from tests.support.odd_data import make_zip
from tests.support.reports import read_report, read_summary
from tests.support.tables import assert_same_rows, collect_rows, run_sql, write_tables


def write_archive_table(folder, file_format, *contents):
    metadata = {"programme": "lead", "priority": 1, "file_format": file_format}
    rows = [
        {"archive_no": n, "zip_bytes": c, **metadata}
        for n, c in enumerate(contents, start=1)
    ]
    return write_tables(folder, archives=rows)


def get_skipped_members(workspace):
    df = (
        workspace.quarantine("members")
        .read()
        .select("archive_no", "member_name", "outcome")
    )
    return set(map(tuple, df.collect()))


def test_json_load_reports_skipped_input_and_continues(
    spark, tmp_path, workspace, target
):
    # The corrupt members and the error page are synthetic.
    members = {
        "project.json": json.dumps(
            [{"id": 2, "title": "old"}, {"id": 3, "title": "new"}, {}]
        ),
        "topics.json": '[{"projectID": 3, "topic"',
        "organization.json": b"\xff",
        "webLink.json": '[{"url": "u"}]',
        "webItem.json": "[]",
    }
    data_dir = write_archive_table(
        tmp_path / "in", "json", make_zip(members.items()), b"<html>"
    )
    summary = loads.load_json_archives(
        spark, data_dir, workspace.folder, target, LOAD_TIME
    )

    assert (summary.n_loaded, summary.n_failed) == (2, 1)
    assert (summary.n_inserted, summary.n_updated) == (1, 1)
    assert read_summary(workspace.folder, "load") == summary.as_dict()
    per_programme = read_report(workspace.folder, "rows_per_programme")
    assert per_programme == [{"programmesource": "lead", "n_rows": 2}]
    assert workspace.table("staged").read().count() == 2
    assert [
        row.record_no for row in workspace.quarantine("no_id").read().collect()
    ] == [3]
    assert get_skipped_members(workspace) == {
        (1, "topics.json", "unreadable"),
        (1, "organization.json", "not_utf8"),
        (1, "webLink.json", "no_key"),
        (1, "webItem.json", "excluded"),
        (2, None, "bad_archive"),
    }


def test_csv_load_quarantines_bad_rows_and_continues(
    spark, tmp_path, workspace, target
):
    members = {
        "project.csv": "id;title\n2;first\n;nameless\n3;too;long\n3;new\n2.0;second\n",
        "topics.csv": "code\nX\n",
        "webLink.csv": "projectID;physUrl\n",
    }
    data_dir = write_archive_table(
        tmp_path / "in", "csv", make_zip(members.items()), None
    )
    summary = loads.load_csv_archives(
        spark, data_dir, workspace.folder, target, LOAD_TIME
    )

    assert read_summary(workspace.folder, "load")["success_pct"] == 75
    assert (summary.n_loaded, summary.n_inserted, summary.n_updated) == (3, 1, 1)
    assert workspace.quarantine("no_id").read().first().title == "nameless"
    assert workspace.quarantine("records").read().first().overlong == "3;too;long"
    assert get_skipped_members(workspace) == {
        (1, "topics.csv", "no_key"),
        (1, "webLink.csv", "empty"),
        (2, None, "bad_archive"),
    }


@pytest.mark.parametrize("load", [loads.load_json_archives, loads.load_csv_archives])
def test_reload_is_idempotent_with_one_member_per_batch(
    spark, odd_dir, workspace, target, monkeypatch, load
):
    load(spark, odd_dir, workspace.folder, target, LOAD_TIME)
    initial_rows = collect_rows(target.read())
    skipped = get_skipped_members(workspace)
    monkeypatch.setattr("recordfold.sources.tasks.CHARS_PER_BATCH", 0)
    rerun_summary = load(spark, odd_dir, workspace.folder, target, LOAD_TIME)
    assert (rerun_summary.n_inserted, get_skipped_members(workspace)) == (0, skipped)
    assert_same_rows(collect_rows(target.read()), initial_rows)


def test_empty_input_leaves_target_unchanged(spark, empty_dir, workspace, target):
    archive_summary = loads.load_json_archives(
        spark, empty_dir, workspace.folder, target, LOAD_TIME
    )
    release_summary, _ = loads.load_release(
        spark, empty_dir, workspace.folder, target, LOAD_TIME
    )
    assert not archive_summary.passed and not release_summary.passed
    assert target.latest() is None


def test_zip_folders_load_by_programme_priority(spark, empty_dir, tmp_path, workspace):
    ids_by_programme = {"second": [3, 1, 2], "third": [4, 3]}
    for programme, ids in ids_by_programme.items():
        records = json.dumps(
            [{"id": project_id, "title": programme} for project_id in ids]
        )
        (tmp_path / programme).mkdir()
        (tmp_path / programme / "bundle.zip").write_bytes(
            make_zip([("project.json", records)])
        )
    folders_by_priority = {name: str(tmp_path / name) for name in ("third", "second")}
    target = get_project_table(spark, str(tmp_path / "target"))
    options = {
        "archives": read_zip_folders(spark, folders_by_priority, "json"),
        "test_mode": True,
    }
    loads.load_json_archives(
        spark, empty_dir, workspace.folder, target, LOAD_TIME, test_rows=3, **options
    )
    titles_by_id = dict(target.read().select("id", "title").collect())
    assert titles_by_id == {"4": "third", "3": "third", "1": "second"}
    assert workspace.table("staged").read().count() == 4


def test_interrupted_load_resumes_from_staged_rows(
    spark, odd_dir, workspace, target, monkeypatch
):
    def simulate_crash(*_args, **_kwargs):
        raise OSError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loads, "upsert_into", simulate_crash)
        loads.load_release(spark, odd_dir, workspace.folder, target, LOAD_TIME)
    staged_version = workspace.table("staged").latest()
    assert loads.get_unfinished_load_time(spark, odd_dir, workspace.folder) == LOAD_TIME

    summary, _ = loads.load_release(spark, odd_dir, workspace.folder, target, LOAD_TIME)
    assert workspace.table("staged").latest() == staged_version
    assert loads.get_unfinished_load_time(spark, odd_dir, workspace.folder) is None
    expected = run_sql(odd_dir, loading_sql.REPROCESS_AND_UPLOAD).to_pylist()
    assert_same_rows(collect_rows(target.read()), expected)
    assert (
        read_summary(workspace.folder, "quality_verdict")["passed"]
        == summary.quality_passed
    )

    loads.load_release(
        spark, odd_dir, workspace.folder, target, LOAD_TIME + timedelta(days=1)
    )
    assert workspace.table("staged").latest() != staged_version


def test_increasing_test_row_limit_only_adds_rows(spark, odd_dir, workspace, target):
    def load_and_collect_ids(limit):
        summary, df = loads.load_release(
            spark,
            odd_dir,
            workspace.folder,
            target,
            LOAD_TIME,
            test_mode=True,
            test_rows=limit,
        )
        assert summary.n_inserted + summary.n_updated == summary.n_loaded == limit
        return [row.id for row in df.orderBy("upload_no").collect()]

    small_load_ids = load_and_collect_ids(3)
    large_load_ids = load_and_collect_ids(7)
    assert large_load_ids[:3] == small_load_ids
    upserted_ids = [
        row["id"]
        for row in collect_rows(target.read())
        if row["updated_at"] == LOAD_TIME
    ]
    assert sorted(upserted_ids) == sorted(large_load_ids)


def test_folder_load_reports_status_and_counts_per_source(
    spark, tmp_path, workspace, target
):
    def make_project_zip(*ids):
        records = [{"id": n, "title": "t"} for n in ids]
        return make_zip([("project.json", json.dumps(records))])

    # The empty download and the error page are synthetic.
    downloads = {
        "lead": [make_project_zip(-1, 2, 2, None), b""],
        "bare": [],
        "broken": [b"<html>", make_zip([("topics.json", "[]")])],
        "last": [make_project_zip(-1, 3)],
    }
    for source, files in downloads.items():
        (tmp_path / source).mkdir()
        for file_no, content in enumerate(files):
            (tmp_path / source / f"{file_no}.zip").write_bytes(content)
    folders = {source: str(tmp_path / source) for source in ("gone", *downloads)}
    load_args = read_countries(spark, None), workspace.folder, target, LOAD_TIME
    with pytest.raises(FileNotFoundError, match="gone"):
        loads.load_source_folders(spark, folders, *load_args)

    missing_folders = {"gone": folders["gone"]}
    summary, sources_df = loads.load_source_folders(
        spark, missing_folders, *load_args, skip_absent=True
    )
    assert not summary.passed and target.latest() is None and sources_df.count() == 1

    _, sources_df = loads.load_source_folders(
        spark, folders, *load_args, skip_absent=True
    )
    assert sorted(sources_df.collect()) == [
        ("bare", "no_data", 0, 0, 0, 0, 0),
        ("broken", "no_data", 2, 1, 0, 0, 0),
        ("gone", "absent", 0, 0, 0, 0, 0),
        ("last", "processed", 1, 0, 2, 1, 0),
        ("lead", "processed", 2, 1, 4, 1, 1),
    ]
    assert len(read_summary(workspace.folder, "quality_samples")) == 4
