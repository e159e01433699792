"""Splitting an archive or file across tasks yields the same rows as a single-task read."""

import json
import zipfile
from collections import Counter
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from recordfold import cli, filesystem
from recordfold.operators import json_bundles
from recordfold.plans import extraction, intake, loads
from recordfold.queries import bundles, consolidation
from recordfold.sinks.projects import get_project_table
from recordfold.sinks.workspace import Workspace
from recordfold.sources import archives, pieces, spans, tasks
from recordfold.sources.folders import list_files, read_file_folders, read_zip_folders
from recordfold.sources.tables import SCHEMAS, read_input, table_path
from tests.support.model import LOAD_TIME
from tests.support.odd_data import PROGRAMMES, make_zip
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    read_rows,
    collect_rows,
    write_rows,
)


@pytest.fixture
def in_small_parts(monkeypatch):
    """Return a function that forces one task per member and chunks of only a few records."""

    def reduce_split_sizes():
        monkeypatch.setattr(archives, "RUN_BYTES", 1)
        monkeypatch.setattr(archives, "RUN_BYTES_PER_ENTRY", 0)
        monkeypatch.setattr(pieces, "PIECE_CHARS", 150)
        monkeypatch.setattr(spans, "RANGE_BYTES", 400)

    return reduce_split_sizes


def write_file(path, content):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    return str(path)


def corrupt_checksum(content, name):
    """Return a copy of the archive with one entry's CRC corrupted in the central directory."""
    crc_offset = content.rindex(name.encode()) - 30
    return (
        content[:crc_offset]
        + bytes([content[crc_offset] ^ 1])
        + content[crc_offset + 1 :]
    )


def make_records_json(n_records, key="id"):
    return json.dumps([{key: n, "title": f"t{n}"} for n in range(n_records)])


@pytest.mark.parametrize("file_format", ["json", "csv"])
def test_chunked_loads_from_table_and_files_match_unchunked_load(
    spark, odd_dir, tmp_path, in_small_parts, file_format
):
    def run_load(name, **options):
        workspace = Workspace(spark, str(tmp_path / name))
        target = get_project_table(spark, f"{workspace.folder}/target")
        job = getattr(loads, f"load_{file_format}_archives")
        summary = job(spark, odd_dir, workspace.folder, target, LOAD_TIME, **options)
        skipped_df = workspace.quarantine("members").read().drop("archive_no")
        missing_id_df = workspace.quarantine("no_id").read().drop("bundle_no")
        return summary, *(
            Counter(df.collect()) for df in (target.read(), skipped_df, missing_id_df)
        )

    for programme in PROGRAMMES:
        (tmp_path / programme).mkdir()
    for row in read_rows(odd_dir, "archives"):
        if row["file_format"] == file_format:
            path = tmp_path / row["programme"] / f"{row['archive_no']:03}.zip"
            write_file(path, row["zip_bytes"] or b"")
    folders = {programme: str(tmp_path / programme) for programme in PROGRAMMES}
    expected = run_load("whole")
    in_small_parts()
    assert run_load("rows") == expected
    assert (
        run_load("files", archives=read_zip_folders(spark, folders, file_format))
        == expected
    )


def test_archive_is_split_across_tasks_and_rejected_if_any_split_is_corrupt(
    spark, tmp_path, in_small_parts
):
    in_small_parts()
    valid_zip = make_zip(
        [
            *((f"{name}.json", make_records_json(40)) for name in "abcd"),
            ("notes.txt", "note"),
        ]
    )
    write_file(tmp_path / "1.zip", valid_zip)
    write_file(tmp_path / "2.zip", corrupt_checksum(valid_zip, "notes.txt"))
    write_file(
        tmp_path / "3.zip",
        corrupt_checksum(corrupt_checksum(valid_zip, "a.json"), "d.json"),
    )
    write_file(tmp_path / "4.zip", make_zip([("a.txt", "a"), ("b.txt", "b")]))
    downloads = read_zip_folders(spark, {"lead": str(tmp_path)}, "json")
    assert "zip_bytes" not in downloads.columns
    files = archives.unpack_as_files(downloads, "json")
    rejected_df = files.filter("bundle_no > 1").select(
        "bundle_no", "file_no", "unpacked"
    )
    expected = [(2, 0, "bad_archive"), (3, 0, "bad_archive"), (4, 0, "no_data")]
    assert sorted(rejected_df.collect()) == expected

    # Each task writes its chunks to a separate file.
    valid_df = archives.unpack_as_files(downloads.filter("archive_no = 1"), "json")
    chunk_counts = Counter(valid_df.select("file_name", F.input_file_name()).collect())
    assert (
        len(chunk_counts) == len({file for _, file in chunk_counts}) == 4
        and min(chunk_counts.values()) > 5
    )


def test_limits_task_count_for_archive_with_many_entries(tmp_path, monkeypatch):
    monkeypatch.setattr(archives, "RUN_BYTES", 1)
    content = make_zip(
        (f"{n}.json", " " * 4 * archives.RUN_BYTES_PER_ENTRY) for n in range(2000)
    )
    splits = archives._plan_entry_ranges(
        {"path": f"file:{write_file(tmp_path / 'a.zip', content)}"}
    )
    assert [split[:2] for split in splits] == [
        (start, start + 500) for start in range(0, 2000, 500)
    ]


def test_skips_shuffle_when_archives_saturate_all_cores(spark, odd_dir, monkeypatch):
    downloads = read_input(spark, odd_dir, "archives")
    shuffled_df = json_bundles.read_archives(downloads).drop("record")
    monkeypatch.setattr(archives, "AMPLE_BYTES_PER_CORE", 1)
    unshuffled_df = json_bundles.read_archives(downloads).drop("record")
    assert "Exchange" in get_physical_plan(
        shuffled_df
    ) and "Exchange" not in get_physical_plan(unshuffled_df)
    assert_same_rows(collect_rows(unshuffled_df), collect_rows(shuffled_df))


def test_task_reads_only_its_byte_ranges_and_propagates_storage_errors(
    tmp_path, monkeypatch
):
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as archive:
        for name, size in {
            "a.json": 20_000_000,
            "b.json": 10,
            "c.json": 20_000_000,
        }.items():
            archive.writestr(name, b" " * size)
    split = {
        "path": f"file:{tmp_path}/a.zip",
        "file_format": "json",
        "run_start": 1,
        "run_stop": 2,
    }
    read_sizes, ranged_file_cls = [], tasks._RangedFile

    class FileSpy:
        def __init__(self, file):
            self.file = file
            self.size = file.size
            self.close = file.close

        def read_at(self, n_bytes, offset):
            if read_sizes is None:
                raise OSError("made-up outage")
            read_sizes.append(n_bytes)
            return self.file.read_at(n_bytes, offset)

    monkeypatch.setattr(
        tasks, "_RangedFile", lambda file: ranged_file_cls(FileSpy(file))
    )
    reader = archives._ArchiveReader(archives.MemberFilter(), in_pieces=True)
    assert [member.member_name for member in reader.read_run(split)] == ["b.json"]
    assert sum(read_sizes) < 2 * tasks.BYTES_PER_READ
    read_sizes = None
    with pytest.raises(tasks.StorageError, match="made-up outage"):
        list(reader.read_run(split))


def test_task_reuses_object_store_connection(monkeypatch):
    # The object store and bucket are mocked.
    connect = Mock(return_value=("store", "bucket"))
    monkeypatch.setattr(tasks, "FileSystem", Mock(from_uri=connect))
    monkeypatch.setattr(tasks, "_connections", {})
    for name in "a.zip", "100% #1/b?.zip":
        assert tasks.resolve_uri(f"s3a://bucket/{name}") == ("store", f"bucket/{name}")
    connect.assert_called_once_with("s3://bucket/")


def test_excluded_members_are_checksummed_and_listed_but_not_decoded(spark):
    members = {
        "project.json": "[]",
        "webItem.json": b"\xff",
        "policyPriorities.json": "1",
    }
    bundle = make_zip(members.items())
    contents = [bundle, corrupt_checksum(bundle, "webItem.json")]
    rows = [(n, "lead", 1, "json", content) for n, content in enumerate(contents)]
    downloads = spark.createDataFrame(rows, SCHEMAS["archives"])
    files = archives.unpack_as_files(downloads, "json", json_bundles.LOADED_MEMBERS)
    assert sorted(
        files.select("bundle_no", "file_no", "file_text", "unpacked").collect()
    ) == [
        (0, 1, "[]", "ok"),
        (0, 2, None, "excluded"),
        (0, 3, None, "excluded"),
        (1, 0, None, "bad_archive"),
    ]


@pytest.mark.parametrize(
    ("query", "job"),
    [
        (bundles.json_member_records, intake.read_json_records),
        (bundles.csv_project_append, intake.append_csv_projects),
    ],
)
def test_chunked_reads_match_whole_file_reads(
    spark, odd_dir, tmp_path, workspace, in_small_parts, query, job
):
    files = sorted(read_rows(odd_dir, "member_files"), key=lambda file: file["file_no"])
    for index, file in enumerate(files):
        content = (file["file_text"] or "").encode()
        write_file(tmp_path / "in" / f"{index:03}" / file["file_name"], content)
    file_numbers = [
        file["file_no"]
        for file in files
        if file["file_name"].endswith((".json", ".csv"))
    ]
    in_small_parts()
    chunks_df = read_file_folders(spark, {"lead": str(tmp_path / "in")})
    assert chunks_df.count() > 2 * len(file_numbers)
    ignored_columns = ("bundle_no", "programmesource")
    actual = collect_rows(job(chunks_df, workspace.folder).drop(*ignored_columns))
    renumbered = [row | {"file_no": file_numbers[row["file_no"] - 1]} for row in actual]
    assert_same_rows(
        renumbered, collect_rows(query(spark, odd_dir).drop(*ignored_columns))
    )


def test_distributed_listing_includes_nested_and_empty_files(
    spark, tmp_path, monkeypatch
):
    matching_names = [
        f"a 100%/{n // 20}/{'deep/' * (n % 2)}{n} #?.zip" for n in range(200)
    ]
    for name in [
        *matching_names,
        "a 100%/_hidden/1.zip",
        "a 100%/.2.zip",
        "a 100%/3.txt",
        "single",
    ]:
        write_file(tmp_path / name, b"")
    locate_calls = []
    original_locate = filesystem._locate
    monkeypatch.setattr(
        filesystem,
        "_locate",
        lambda *args: locate_calls.append(args) or original_locate(*args),
    )
    locations = {"many": str(tmp_path / "a 100%"), "one": str(tmp_path / "single")}
    expected = [("many", 1, name) for name in matching_names] + [("one", 2, "single")]
    assert sorted(list_files(spark, locations, (".zip",)).collect()) == sorted(
        (*source, f"file:{tmp_path}/{name}", 0) for *source, name in expected
    )
    assert len(locate_calls) <= 2 * len(locations)
    with pytest.raises(FileNotFoundError, match="gone"):
        list_files(spark, {"a": str(tmp_path / "gone")}, (".zip",))


def test_opens_only_matching_files_through_viewfs_mount(spark, tmp_path, monkeypatch):
    def open_expected_file(uri, open_file=spans.open_file):
        assert uri.endswith("project.csv")
        return open_file(uri)

    monkeypatch.setattr(spans, "open_file", open_expected_file)
    for name in "a.json", "project.csv", "topics.csv":
        write_file(tmp_path / name, b"id\n1")
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.lab.link./in", tmp_path.as_uri()
    )
    files = read_file_folders(spark, {"lead": "viewfs://lab/in"}, "project.csv")
    assert files.collect() == [(2, 1, "lead", "project.csv", "id\n1", 0)]


def test_extracted_release_preserves_values_and_consolidation_result(
    spark, odd_dir, tmp_path, in_small_parts
):
    def read_sorted_rows(table, programme):
        rows = sorted(read_rows(odd_dir, table.name), key=lambda row: row["row_no"])
        return [
            {c: row[c] for c in table.keys}
            for row in rows
            if row["programme"] == programme
        ]

    def make_member(table, programme):
        rows = read_sorted_rows(table, programme)
        source_records = [
            {table.keys[column][-1]: row[column] for column in row} for row in rows
        ]
        return table.member_names[-1], json.dumps(source_records)

    in_small_parts()
    sources = [
        f"{name}={write_file(tmp_path / name, make_zip(make_member(t, name) for t in extraction.RAW_TABLES))}"
        for name in PROGRAMMES
    ]
    output_dir = str(tmp_path / "out")
    assert (
        cli.main(
            ["extract-release", "--sources", *sources, "--output", output_dir], spark
        )
        == 0
    )
    for table in extraction.RAW_TABLES:
        expected = [
            {"programme": programme, "record_no": record_no, "other_values": [], **row}
            for programme in PROGRAMMES
            for record_no, row in enumerate(read_sorted_rows(table, programme), start=1)
        ]
        actual = read_rows(output_dir, table.name)
        assert len({row["row_no"] for row in actual}) == len(actual)
        assert_same_rows(
            [{name: row[name] for name in expected[0]} for row in actual], expected
        )

    write_rows(
        Path(output_dir, "countries.parquet"),
        "countries",
        read_rows(odd_dir, "countries"),
    )
    assert_same_rows(
        *(
            collect_rows(consolidation.flat_project(spark, d))
            for d in (output_dir, odd_dir)
        )
    )
    with pytest.raises(FileExistsError):
        extraction.extract_release(spark, {}, output_dir)


def test_extraction_quarantines_corrupt_input_drops_its_records_and_continues(
    spark, tmp_path, in_small_parts
):
    in_small_parts()
    elements = '{"id": 7, "projectID": "é", "more": [1]}, 3, {"id": null}'
    # The truncated members and the checksum mismatch are synthetic.
    members = {
        "project.json": f'{{"projects": [{elements}]}}',
        "topics.json": make_records_json(50, "projectID")[:-9],
        "webLink.json": "[{",
        "legalBasis.json": make_records_json(50, "projectID").encode() + b"\xff",
        "closures.json": "[]",
    }
    contents = {"lead": make_zip(members.items())}
    contents["last"] = corrupt_checksum(contents["lead"], "closures.json")
    files = {
        name: write_file(tmp_path / f"{name}.zip", content)
        for name, content in contents.items()
    }
    output_dir = str(tmp_path / "out")
    assert extraction.extract_release(spark, files, output_dir) == 1
    assert sorted(extraction.measure_records(spark, output_dir).collect()) == [
        ("lead", "project.json", 1, "7", 3, 6),
        ("lead", "project.json", 3, None, 0, 0),
    ]
    quarantined = Workspace(spark, output_dir).quarantine("members").read()
    assert set(quarantined.select("programme", "member_name", "outcome").collect()) == {
        ("lead", "topics.json", "unreadable"),
        ("lead", "webLink.json", "unreadable"),
        ("lead", "legalBasis.json", "not_utf8"),
        ("lead", "closures.json", "excluded"),
        ("last", None, "bad_archive"),
    }


@pytest.mark.parametrize(
    ("title", "n_refused"),
    [("7", 0), (str(10**40 + 1), 1), ("[" * 1001 + "]" * 1001, 1)],
    ids=["plain", "long_number", "deep_nesting"],
)
def test_extraction_uses_python_fallback_only_for_chunks_spark_rejects(
    spark, tmp_path, monkeypatch, in_small_parts, title, n_refused
):
    in_small_parts()
    # Each record is long enough to form its own chunk.
    titles = [title if n == 30 else str(n) for n in range(50)]
    member = ",".join(
        f'{{"topic": "{"t" * 200}", "title": {value}}}' for value in titles
    )
    files = {
        "lead": write_file(
            tmp_path / "a.zip", make_zip([("topics.json", f"[{member}]")])
        )
    }
    output_dir = str(tmp_path / "out")
    original_write = DataFrameWriter.parquet
    fallback_counts = []

    def spy_write(writer, path, *options):
        original_write(writer, path, *options)
        if path == table_path(
            output_dir, "raw_topics"
        ) and "EvalPython" in get_physical_plan(writer._df):
            fallback_counts.append(writer._df.count())

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    assert extraction.extract_release(spark, files, output_dir) == 1
    actual = sorted(
        (row["record_no"], row["title"]) for row in read_rows(output_dir, "raw_topics")
    )
    assert actual == list(enumerate(titles, start=1))
    assert sum(fallback_counts) == n_refused


def test_empty_release_produces_empty_tables(spark, tmp_path):
    assert extraction.extract_release(spark, {}, str(tmp_path)) == 0
    assert read_input(spark, str(tmp_path), "raw_topics").isEmpty()
    assert extraction.measure_records(spark, str(tmp_path)).isEmpty()
