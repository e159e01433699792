"""Test JSON payload exports, batching, pagination and uploads to the remote service."""

import hashlib
import io
import json
import math
import urllib.error
import urllib.request
from contextlib import nullcontext
from datetime import date
from operator import itemgetter
from types import SimpleNamespace

import pytest

from recordfold.operators import payloads
from recordfold.plans import exports
from recordfold.queries import loading
from recordfold.schema import FLAT_COLUMNS, TEXT_COLUMNS
from recordfold.sinks.remote import NO_RESPONSE, Response, RestTable
from recordfold.sources.tables import read_input, table_path
from tests.support import model
from tests.support.odd_data import NON_BMP_CHAR
from tests.support.reports import read_json_lines
from tests.support.tables import assert_same_rows, read_rows, collect_rows, write_rows


def as_record(row):
    def to_json_value(value):
        if isinstance(value, float) and not math.isfinite(value):
            return None
        return value.isoformat() if isinstance(value, date) else value

    return {name: to_json_value(row[name]) for name in FLAT_COLUMNS}


def test_payloads_deserialize_to_staged_values(spark, data_dir):
    expected = {
        row["row_no"]: as_record(row) for row in read_rows(data_dir, "staged_projects")
    }
    rows = loading.json_payload_export(spark, data_dir).collect()
    assert {row.row_no: json.loads(row.payload) for row in rows} == expected
    assert len(rows) == len(expected) and not any("\n" in row.payload for row in rows)


def test_payload_files_are_utf8_and_partitioned_by_load(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "payloads"
    exports.export_payloads(
        spark, table_path(odd_dir, "staged_projects"), str(output_dir)
    )
    for (load_no,), rows in model.group_rows(
        read_rows(odd_dir, "staged_projects"), "load_no"
    ).items():
        actual = read_json_lines(output_dir / f"load_no={load_no}")
        assert_same_rows(actual, list(map(as_record, rows)))
    assert any(
        NON_BMP_CHAR.encode() in file.read_bytes()
        for file in output_dir.rglob("*.json")
    )


def test_batch_sizes_are_computed_in_row_order(spark, data_dir):
    payloads_df = loading.json_payload_export(spark, data_dir)
    payload_by_row_no = dict(payloads_df.select("row_no", "payload").collect())
    staged_rows = sorted(
        read_rows(data_dir, "staged_projects"), key=itemgetter("row_no")
    )
    expected = []
    for (load_no,), rows in model.group_rows(staged_rows, "load_no").items():
        for start in range(0, len(rows), 50):
            row_sizes = {
                row["row_no"]: sum(
                    len((row[name] or "").encode()) for name in TEXT_COLUMNS
                )
                for row in rows[start : start + 50]
            }
            json_bytes = len(
                f"[{','.join(map(payload_by_row_no.get, row_sizes))}]".encode()
            )
            expected.append(
                {
                    "load_no": load_no,
                    "batch_no": start // 50 + 1,
                    "n_rows": len(row_sizes),
                    "text_bytes": sum(row_sizes.values()),
                    "heaviest_row_no": max(row_sizes, key=row_sizes.get),
                    "json_bytes": json_bytes,
                    "oversize": json_bytes > 5_242_880,
                }
            )
    assert_same_rows(collect_rows(loading.payload_size(spark, data_dir)), expected)


def test_single_large_row_flags_batch_as_oversize(spark, tmp_path):
    rows = [{"row_no": n, "load_no": 1, "title": "é"} for n in range(70)]
    rows[60]["title"] *= 3 << 20
    write_rows(tmp_path / "staged_projects.parquet", "staged_projects", rows)
    batches_df = payloads.measure_batches(
        read_input(spark, str(tmp_path), "staged_projects")
    )
    actual = batches_df.select("batch_no", "heaviest_row_no", "oversize").collect()
    assert sorted(actual) == [(1, 0, False), (2, 60, True)]


def test_pagination_returns_all_rows_in_order(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(exports, "PAGES_PER_VOLUME", 2)
    output_dir = str(tmp_path / "pages")
    exports.export_pages(
        spark, table_path(odd_dir, "stored_projects"), output_dir, page_size=20
    )
    stored_rows = sorted(read_rows(odd_dir, "stored_projects"), key=itemgetter("id"))
    for index in range(4):
        page = collect_rows(
            exports.fetch_page(spark, output_dir, index + 1).drop("page_no", "line_no")
        )
        expected = stored_rows[20 * index : 20 * index + 20]
        assert [row["id"] for row in page] == [row["id"] for row in expected]
        assert_same_rows(page, expected)


def test_manifest_covers_latest_row_per_id(rows_from, data_dir):
    staged_rows = sorted(
        read_rows(data_dir, "staged_projects"), key=itemgetter("row_no")
    )
    latest_row_nos = {
        row["id"]: row["row_no"] for row in staged_rows if row["id"] is not None
    }
    ids = sorted(latest_row_nos, key=latest_row_nos.get)
    batches = [ids[start : start + 50] for start in range(0, len(ids), 50)]
    manifest = sorted(
        rows_from(loading.remote_store_upload), key=itemgetter("batch_no")
    )
    assert [itemgetter("n_rows", "first_id", "last_id")(row) for row in manifest] == [
        (len(batch), batch[0], batch[-1]) for batch in batches
    ]


def test_written_requests_match_uploaded_requests(spark, odd_dir, tmp_path, workspace):
    def fake_service(body):
        (tmp_path / f"{hashlib.sha256(body).hexdigest()}.sent").write_bytes(body)
        return Response(201)

    staged_path = table_path(odd_dir, "staged_projects")
    exports.write_requests(spark, staged_path, workspace.folder)
    assert not (tmp_path / "work" / "reports").exists()
    exports.upload_remote(spark, staged_path, workspace.folder, fake_service)
    sent = {file.stem: file.read_bytes().decode() for file in tmp_path.glob("*.sent")}
    assert (
        dict(workspace.table("requests").read().select("sha256", "body").collect())
        == sent
    )


@pytest.mark.parametrize(
    ("policy", "lost"),
    [(payloads.SKIP_BATCH, ["d", "e", "f"]), (payloads.RETRY_ROWS, ["e"])],
)
def test_rejected_batch_does_not_block_other_batches(
    spark, tmp_path, workspace, policy, lost
):
    ids = ["g", None, *"abcdefg"]
    rows = [{"row_no": n, "load_no": 1, "id": i, "rcn": n} for n, i in enumerate(ids)]
    path = write_rows(tmp_path / "staged.parquet", "staged_projects", rows)
    store_dir = tmp_path / "store"
    store_dir.mkdir()

    def fake_service(body):
        records = json.loads(body)
        if any(record["id"] == "e" for record in records):
            return Response(400, "made-up refusal")
        for record in records:
            (store_dir / record["id"]).write_text(str(record["rcn"]))
        return Response(201)

    upload_policy = payloads.UploadRule(3, policy)
    summary, results_df = exports.upload_remote(
        spark, path, workspace.folder, fake_service, upload_policy
    )
    assert (summary.n_loaded, summary.n_failed) == (7 - len(lost), 1 + len(lost))
    assert sorted(results_df.select("batch_no", "status", "failed_ids").collect()) == [
        (1, 201, []),
        (2, 400, lost),
        (3, 201, []),
    ]
    expected = {i: str(n) for n, i in enumerate(ids) if i and i not in lost}
    assert {file.name: file.read_text() for file in store_dir.iterdir()} == expected


@pytest.fixture
def post(monkeypatch):
    """Provide a function that POSTs against mocked responses and returns (response, requests)."""

    def send(*responses):
        requests, response_iter = [], iter(responses)

        def fake_urlopen(request, timeout):
            requests.append(request)
            response = next(response_iter)
            if isinstance(response, Exception):
                raise response
            return nullcontext(SimpleNamespace(**{"url": request.full_url, **response}))

        monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
        # The URL and API key are dummy values.
        table = RestTable(
            "https://store.example/projects", "made-up-key", backoff_seconds=0
        )
        assert "made-up-key" not in repr(table)
        return table(b"[]"), requests

    return send


def make_http_error(status):
    return urllib.error.HTTPError("", status, "", {}, io.BytesIO(b"no"))


def test_transient_failures_are_retried(post):
    response, requests = post(make_http_error(503), TimeoutError(), {"status": 201})
    assert response.accepted and len(requests) == 3
    assert requests[0].full_url == "https://store.example/projects?on_conflict=id"
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"
    assert "merge-duplicates" in requests[0].get_header("Prefer")


def test_persistent_failures_return_error_responses(post):
    assert post(make_http_error(400))[0] == Response(400, "no")
    assert post(*[ConnectionResetError()] * 3)[0].status == NO_RESPONSE
    assert not post({"status": 200, "url": "https://store.example/login"})[0].accepted
