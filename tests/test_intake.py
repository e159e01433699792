"""Tests for ingesting folders of files and quarantining invalid input."""

from recordfold.plans import intake
from recordfold.sources.folders import read_file_folders, read_zip_folders
from recordfold.sources.tables import read_input
from tests.support import model
from tests.support.odd_data import make_zip
from tests.support.reports import read_report


def create_programme_folder(tmp_path, files):
    """Write the files and return a programme-to-folder mapping. Any corruption is synthetic."""
    for name, content in files.items():
        path = tmp_path / "down loads" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return {"lead": str(tmp_path / "down loads")}


def test_unpacks_zip_folder_and_quarantines_any_corruption(spark, tmp_path, workspace):
    valid_zip = make_zip(
        [("notes.txt", "n" * 500), ("project.json", "[]"), ("bad.json", b"\xff")]
    )
    notes_offset = valid_zip.index(b"notes.txt") + len(b"notes.txt")
    corrupt_zip = valid_zip[:notes_offset] + b"\xff\xff" + valid_zip[notes_offset + 2 :]
    folders = create_programme_folder(
        tmp_path,
        {"a.zip": valid_zip, "b.zip": corrupt_zip, "c.zip": b"", "notes.txt": b""},
    )
    result = intake.unpack_archives(
        read_zip_folders(spark, folders, "json"), workspace.folder
    )
    columns = ("archive_no", "member_no", "outcome")
    assert result.accepted.select(*columns).collect() == [(1, 2, "ok")]
    quarantined = sorted(result.quarantined.select(*columns).collect())
    assert quarantined == [
        (1, 3, "not_utf8"),
        (2, 0, "bad_archive"),
        (3, 0, "bad_archive"),
    ]


def test_reads_json_folder_by_bundle(spark, tmp_path, workspace):
    files = {
        "one/project.json": b'{"projects": [1, {"id": 7}]}',
        "one/topics.json": b'[{"projectID": 7}, {"proj',
        "two/empty.json": b"",
        "two/latin.json": b'{"id": "\xe9"}',
        "two/project.json": b'{"id": 8}',
    }
    records = intake.read_json_records(
        read_file_folders(spark, create_programme_folder(tmp_path, files)),
        workspace.folder,
    )
    actual = sorted(
        records.select("bundle_no", "record_no", "envelope", "record_json").collect()
    )
    assert actual == [(1, 2, "projects", '{"id":7}'), (2, 1, "object", '{"id":8}')]
    quarantined = workspace.quarantine("files").read().select("file_name", "file_text")
    truncated_json = files["one/topics.json"].decode()
    expected = {"topics.json": truncated_json, "empty.json": "", "latin.json": None}
    assert dict(quarantined.collect()) == expected


def test_unions_csv_files_by_column_name(spark, tmp_path, workspace):
    files = {
        "a/project.csv": b"id;title\n1;x;y\n2;NA\n",
        "b/project.csv": b"TITLE;extra;id\nshort\n",
    }
    projects = intake.append_csv_projects(
        read_file_folders(spark, create_programme_folder(tmp_path, files)),
        workspace.folder,
    )
    actual = sorted(projects.select("file_no", "record_no", "id", "title").collect())
    assert actual == [(1, 1, "2", "NA"), (2, 1, None, "short")]
    assert [
        row.overlong for row in workspace.quarantine("records").read().collect()
    ] == ["1;x;y"]


def test_rejected_deliveries_keep_their_body(spark, odd_dir, workspace):
    result = intake.validate_feed(
        read_input(spark, odd_dir, "project_feed"), workspace.folder
    )
    deliveries = model.read_deliveries(odd_dir)
    rejected = {
        row["delivery_no"]: row["body"] for row in deliveries if row["outcome"] != "ok"
    }
    assert dict(result.quarantined.select("delivery_no", "body").collect()) == rejected
    assert (
        result.accepted.count() == result.n_accepted == len(deliveries) - len(rejected)
    )


def test_discovered_mapping_is_written_per_programme(spark, tmp_path, workspace):
    records = '[{"projectID": null}, {"startdate": 1, "rcn": 2}]'
    members = [("project.json", records), ("x.json", "{")]
    folders = create_programme_folder(
        tmp_path, {"a.zip": make_zip(members), "b.zip": b"<html>"}
    )
    intake.discover_field_mapping(
        read_zip_folders(spark, folders, "json"), workspace.folder
    )
    assert read_report(workspace.folder, "field_mapping") == [
        {"programme": "lead", "mapping": {"projectID": "id", "rcn": "rcn"}}
    ]
    quarantined = workspace.quarantine("members").read().select("archive_no", "outcome")
    assert sorted(quarantined.collect()) == [(1, "unreadable"), (2, "bad_archive")]
