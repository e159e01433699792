"""Archives are unpacked exactly once, regardless of arrival time or member size."""

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from recordfold import cli, filesystem, scratch
from recordfold.plans import intake
from recordfold.sources import archives, tasks
from recordfold.sources.folders import read_zip_folders, stream_zip_folders
from recordfold.sources.tables import stream_input
from recordfold.streaming.archives import (
    DOWNLOADS_TABLE,
    MEMBERS_TABLE,
    TOTALS_TABLE,
    start_archive_intake,
)
from tests.support.odd_data import make_zip
from tests.support.tables import write_rows
from tests.test_large_files import corrupt_checksum, write_file

# Synthetic non-JSON text whose multi-byte characters span read boundaries.
LONG_TEXT = "é😀€\r\n" * 300_000
LARGE_ARCHIVE = make_zip(
    [("a.json", LONG_TEXT), ("b.json", LONG_TEXT.encode() + b"\xff"), ("c.json", "")]
)
SMALL_ARCHIVE = make_zip([("a.json", "[]"), ("notes.txt", "note")])
OLD_FILE_TIMES = (1_000_000_000, 1_000_000_000)


def reassemble_members(parts_df):
    """Return the full text of each member, keyed by archive number and member name."""
    parts_by_member = {}
    for row in parts_df.orderBy("part_no").collect():
        parts_by_member.setdefault((row.archive_no, row.member_name), []).append(
            row.member_text
        )
    return {member: "".join(parts) for member, parts in parts_by_member.items()}


def test_large_member_is_split_losslessly_into_bounded_parts(
    spark, tmp_path, workspace
):
    write_file(tmp_path / "in" / "1.zip", LARGE_ARCHIVE)
    write_file(tmp_path / "in" / "2.zip", corrupt_checksum(LARGE_ARCHIVE, "c.json"))
    downloads = read_zip_folders(spark, {"lead": str(tmp_path / "in")}, "json")
    members = intake.unpack_archives(downloads, workspace.folder)
    assert reassemble_members(members.accepted) == {
        (1, "a.json"): LONG_TEXT,
        (1, "c.json"): "",
    }
    sizes = members.rows.selectExpr(
        "max(octet_length(member_text)) AS most", "max(part_no) AS n"
    )
    assert sizes.first().most <= tasks.BYTES_PER_READ + 3 and sizes.first().n == 4
    quarantined = members.quarantined.select("archive_no", "member_name", "outcome")
    assert sorted(quarantined.collect()) == [
        (1, "b.json", "not_utf8"),
        (2, None, "bad_archive"),
    ]


def test_ingests_zip_files_exactly_once_despite_crash_between_commits(
    spark, tmp_path, workspace, monkeypatch
):
    monkeypatch.setattr(archives, "RUN_BYTES", 1)
    monkeypatch.setattr(scratch, "_shared_folder", lambda _: str(tmp_path / "shared"))
    lead_dir = tmp_path / "lead [1] 100%"
    last_dir = tmp_path / "last"
    write_file(lead_dir / "deep" / "large #1.zip", LARGE_ARCHIVE)
    write_file(lead_dir / "small.zip.part", SMALL_ARCHIVE)
    write_file(last_dir / "bad.zip", corrupt_checksum(SMALL_ARCHIVE, "notes.txt"))
    original_write_text = filesystem.write_text

    def fail_on_members_commit(spark, path, text):
        if path.startswith(workspace.table(MEMBERS_TABLE).path):
            raise OSError("made-up crash")
        original_write_text(spark, path, text)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(filesystem, "write_text", fail_on_members_commit)
        stream_df = stream_zip_folders(
            spark, {"lead": str(lead_dir), "last": str(last_dir)}, "json"
        )
        start_archive_intake(stream_df, workspace.folder).awaitTermination()
    assert (
        workspace.table(TOTALS_TABLE).exists()
        and not workspace.table(MEMBERS_TABLE).exists()
    )

    os.utime(write_file(last_dir / "old.zip", SMALL_ARCHIVE), OLD_FILE_TIMES)
    options = [
        "--work",
        workspace.folder,
        "--zips",
        f"lead={lead_dir}",
        f"last={last_dir}",
    ]
    assert cli.main(["stream-archives", *options], spark) == 0
    downloads = workspace.table(DOWNLOADS_TABLE).read().collect()
    archive_numbers = {Path(row.path).name: row.archive_no for row in downloads}
    assert len(downloads) == len(set(archive_numbers.values())) == 3
    assert reassemble_members(workspace.table(MEMBERS_TABLE).read()) == {
        (archive_numbers["large #1.zip"], "a.json"): LONG_TEXT,
        (archive_numbers["large #1.zip"], "c.json"): "",
        (archive_numbers["old.zip"], "a.json"): "[]",
    }
    assert sorted(workspace.table(TOTALS_TABLE).read().collect()) == [
        ("last", "json", 2, 1, 1, 2, 0),
        ("lead", "json", 1, 0, 2, len(LONG_TEXT.encode()), 1),
    ]
    assert workspace.quarantine(MEMBERS_TABLE).read().count() == 2
    assert not list((tmp_path / "shared").iterdir())


def test_stream_ingests_new_file_with_old_modification_time(spark, tmp_path):
    ingested_rows = []

    def write_and_ingest(delivery_no, times=None):
        path = tmp_path / "project_feed.parquet" / f"{delivery_no}.parquet"
        os.utime(
            write_rows(path, "project_feed", [{"delivery_no": delivery_no}]), times
        )
        writer = stream_input(spark, str(tmp_path), "project_feed").writeStream
        writer = writer.foreachBatch(
            lambda batch, _: ingested_rows.extend(batch.collect())
        )
        writer = writer.option("checkpointLocation", str(tmp_path / "progress"))
        writer.trigger(availableNow=True).start().awaitTermination()

    write_and_ingest(1)
    write_and_ingest(2, OLD_FILE_TIMES)
    assert [row.delivery_no for row in ingested_rows] == [1, 2]


def test_stream_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="gone"):
        stream_zip_folders(spark, {"lead": str(tmp_path / "gone")}, "json")
