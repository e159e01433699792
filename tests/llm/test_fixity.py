"""WARC files preserve their pages, and the fixity audit identifies exactly the corrupt records."""

import gzip
import random
import re
import shutil
from datetime import UTC, datetime

import pytest

from recordfold.llm import queries
from recordfold.llm.fixity import audit_replicas, build_merkle_forest
from recordfold.llm.tables import SCHEMAS
from recordfold.llm.warc import hash_records, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, prose, with_clashing_columns

CAPTURE_TIME = datetime(2025, 1, 1, tzinfo=UTC)
WARC_FILE = "part-00000.warc.gz"
PAGES = [
    *((n, f"http://a.example/{n}", prose(n)) for n in range(60)),
    *((100 + n, None, html) for n, html in enumerate(EDGE_CASE_TEXTS)),
    *[
        (
            200,
            "http://a.example/\r\nX: y",
            "WARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        )
    ]
    * 2,
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    """Write all pages to one WARC file and return its directory and record index."""
    archive_dir = tmp_path_factory.mktemp("archive") / "first copy"
    pages = with_clashing_columns(
        spark.createDataFrame(PAGES, SCHEMAS["pages"])
    ).coalesce(1)
    return (
        archive_dir,
        write_warc(pages, str(archive_dir), CAPTURE_TIME).orderBy("offset").collect(),
    )


def replica(replica_dir, content, filename=WARC_FILE):
    replica_dir.mkdir()
    (replica_dir / filename).write_bytes(content)
    return str(replica_dir)


def collect_audit_statuses(spark, **replicas):
    forest = build_merkle_forest(spark, replicas, range_bytes=4096, fan_out=32)
    return {
        (row.offset, row.replica): row.status
        for row in audit_replicas(forest).collect()
    }


def test_each_record_is_independently_readable(archive):
    archive_dir, index = archive
    content = (archive_dir / WARC_FILE).read_bytes()
    assert len({row.record_id for row in index}) == len(PAGES)
    for row, (page_id, _, html) in zip(index, PAGES, strict=True):
        record = gzip.decompress(content[row.offset : row.offset + row.length])
        header, _, block = record.partition(b"\r\n\r\n")
        assert (row.page_id, block) == (page_id, (html or "").encode() + b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        assert row.record_id.encode() in header and b"\nX: y" not in header


def test_write_warc_rejects_non_empty_directory(spark, archive):
    with pytest.raises(FileExistsError):
        write_warc(
            spark.createDataFrame([], SCHEMAS["pages"]), str(archive[0]), CAPTURE_TIME
        )


def test_locates_bit_flips_and_truncation(spark, archive, tmp_path):
    archive_dir, index = archive
    # Simulate corruption: flip a bit in a record body and in a gzip header, then truncate the file.
    content = bytearray((archive_dir / WARC_FILE).read_bytes())
    content[index[7].offset + 40] ^= 1
    content[index[30].offset] ^= 1
    mirror = replica(tmp_path / "mirror", content[: index[-2].offset + 20])
    expected_statuses = {
        7: "unreadable",
        30: "unreadable",
        -2: "unreadable",
        -1: "missing",
    }
    assert collect_audit_statuses(spark, a=str(archive_dir), b=mirror) == {
        **{(index[n].offset, "a"): "intact" for n in expected_statuses},
        **{(index[n].offset, "b"): status for n, status in expected_statuses.items()},
    }


def test_deleted_bytes_corrupt_one_record_and_only_shift_later_records(
    spark, archive, tmp_path
):
    archive_dir, index = archive
    # Simulate corruption: delete three bytes from a record body.
    content = bytearray((archive_dir / WARC_FILE).read_bytes())
    del content[index[7].offset + 40 : index[7].offset + 43]
    assert collect_audit_statuses(
        spark,
        a=str(archive_dir),
        b=replica(tmp_path / "b", content),
        c=str(archive_dir),
    ) == {
        (index[7].offset, "a"): "intact",
        (index[7].offset, "b"): "unreadable",
        (index[7].offset, "c"): "intact",
        **{(row.offset - 3, "b"): "moved" for row in index[8:]},
    }


def test_duplicate_record_is_not_reported_as_moved(spark, archive, tmp_path):
    archive_dir, index = archive
    content = (archive_dir / WARC_FILE).read_bytes()
    mirror = replica(tmp_path / "mirror", content + content[: index[0].length])
    expected = {(len(content), "a"): "missing", (len(content), "b"): "intact"}
    assert collect_audit_statuses(spark, a=str(archive_dir), b=mirror) == expected


def test_record_in_only_one_of_three_replicas_is_surplus(spark, archive, tmp_path):
    archive_dir, index = archive
    content = (archive_dir / WARC_FILE).read_bytes()
    mirror = replica(tmp_path / "stray", content + content[: index[0].length])
    statuses = {"a": "intact", "b": "surplus", "c": "intact"}
    expected = {(len(content), name): status for name, status in statuses.items()}
    assert (
        collect_audit_statuses(spark, a=str(archive_dir), b=mirror, c=str(archive_dir))
        == expected
    )


def test_merkle_traversal_matches_full_leaf_diff_and_reports_ties_as_conflicts(
    spark, archive, tmp_path
):
    uncompressed = gzip.decompress((archive[0] / WARC_FILE).read_bytes())
    # Simulate corruption: flip bits in record bodies and headers.
    corrupted = bytearray(uncompressed)
    for pos in random.Random(0).sample(range(40_000), 25):
        corrupted[pos] ^= 1
    contents = {"a": uncompressed, "b": corrupted}
    replicas = {
        name: replica(tmp_path / name, data, "x.warc")
        for name, data in contents.items()
    }
    a, b = (
        {row.offset: row for row in hash_records(spark, path).collect()}
        for path in replicas.values()
    )
    diff_offsets = {offset for offset in a | b if a.get(offset) != b.get(offset)}
    statuses = collect_audit_statuses(spark, **replicas)
    assert statuses.keys() == {
        (offset, name) for offset in diff_offsets for name in "ab"
    }
    tied = {
        offset for offset in diff_offsets & a.keys() & b.keys() if b[offset].is_readable
    }
    assert len(tied) > 10 and {
        statuses[offset, name] for offset in tied for name in "ab"
    } == {"conflicting"}


def test_query_flags_records_with_differing_bytes(spark, archive, tmp_path):
    archive_dir, index = archive
    content = (archive_dir / WARC_FILE).read_bytes()
    # Simulate corruption: truncate the file and flip bits.
    corrupted = bytearray(content[:-300])
    for pos in random.Random(1).sample(range(20_000), 10):
        corrupted[pos] ^= 1
    replicas = {"a": str(archive_dir), "b": replica(tmp_path / "b", corrupted)}
    actual = queries.record_statuses(
        spark.createDataFrame(index), replicas, "b"
    ).collect()
    spans = {row.offset: slice(row.offset, row.offset + row.length) for row in index}
    expected = {
        offset: content[span] == corrupted[span] for offset, span in spans.items()
    }
    assert {row.offset: row.status == "intact" for row in actual} == expected


def test_majority_vote_detects_silent_corruption_in_uncompressed_files(
    spark, archive, tmp_path
):
    uncompressed = gzip.decompress((archive[0] / WARC_FILE).read_bytes())
    # Simulate corruption that leaves the record framing intact.
    corrupted = uncompressed.replace(prose(5).encode(), prose(5).upper().encode())
    offset = uncompressed.rindex(b"WARC/1.1", 0, uncompressed.index(prose(5).encode()))
    contents = {"a": uncompressed, "b": corrupted, "c": uncompressed}
    replicas = {
        name: replica(tmp_path / name, data, "x.warc")
        for name, data in contents.items()
    }
    assert collect_audit_statuses(spark, **replicas) == {
        (offset, "a"): "intact",
        (offset, "b"): "conflicting",
        (offset, "c"): "intact",
    }
    records = hash_records(spark, replicas["b"]).collect()
    assert [row.is_readable for row in records] == [True] * len(PAGES)
    assert sum(row.length for row in records) == len(uncompressed)


def test_identical_replicas_share_root_hash_and_empty_file_is_missing_all_records(
    spark, archive, tmp_path
):
    archive_dir, index = archive
    identical_replicas = {
        "a": str(archive_dir),
        "b": str(shutil.copytree(archive_dir, tmp_path / "twin")),
    }
    forest = build_merkle_forest(spark, identical_replicas)
    assert forest.roots.select("digest").distinct().count() == 1
    assert audit_replicas(forest).count() == 0
    statuses = collect_audit_statuses(
        spark, a=str(archive_dir), b=replica(tmp_path / "emptied", b"")
    )
    assert [statuses[row.offset, "b"] for row in index] == ["missing"] * len(index)


def test_empty_input_produces_no_files_or_audit_findings(spark, tmp_path):
    empty_df = spark.createDataFrame([], SCHEMAS["pages"])
    assert write_warc(empty_df, str(tmp_path / "a"), CAPTURE_TIME).count() == 0
    assert not list((tmp_path / "a").iterdir())
    assert (
        collect_audit_statuses(spark, a=str(tmp_path / "a"), b=str(tmp_path / "a"))
        == {}
    )
