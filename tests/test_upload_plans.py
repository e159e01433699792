"""Tests that uploads preserve all input values regardless of column name casing."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from recordfold.plans import exports, uploads
from tests.support.model import LOAD_TIME
from tests.support.tables import collect_rows

MIXED_CASE_ROW = {
    "ID": "new",
    "frameworkProgramme": "F",
    "euroSciVoc_labels": "x",
    "totalCost": 2.5,
}
LOWER_CASE_ROW = {name.lower(): value for name, value in MIXED_CASE_ROW.items()}


def write_staged_parquet(folder, row):
    pq.write_table(pa.Table.from_pylist([row]), folder / "staged.parquet")
    return str(folder / "staged.parquet")


@pytest.mark.parametrize("upload", [uploads.upsert_staged, uploads.upload_runs])
def test_mixed_case_columns_are_stored(spark, tmp_path, workspace, target, upload):
    upload(
        spark,
        write_staged_parquet(tmp_path, MIXED_CASE_ROW),
        workspace.folder,
        target,
        LOAD_TIME,
    )
    assert collect_rows(target.read().filter("id = 'new'").select(*LOWER_CASE_ROW)) == [
        LOWER_CASE_ROW
    ]


def test_mixed_case_columns_are_included_in_exports_and_requests(
    spark, tmp_path, workspace
):
    staged_path = write_staged_parquet(tmp_path, MIXED_CASE_ROW)
    exported_df = exports.export_payloads(spark, staged_path, str(tmp_path / "out"))
    assert json.loads(exported_df.first().payload) == LOWER_CASE_ROW
    exports.write_requests(spark, staged_path, workspace.folder)
    assert json.loads(workspace.table("requests").read().first().body) == [
        LOWER_CASE_ROW
    ]


@pytest.mark.parametrize("case_sensitive", ["true", "false"])
def test_rejects_column_names_differing_only_in_case(
    spark, tmp_path, workspace, target, configure, case_sensitive
):
    configure({"spark.sql.caseSensitive": case_sensitive})
    staged_path = write_staged_parquet(
        tmp_path, {"id": "1", "title": "a", "Title": "b"}
    )
    with pytest.raises(ValueError, match="differ only in case"):
        uploads.upsert_staged(spark, staged_path, workspace.folder, target, LOAD_TIME)
    assert target.latest() is None
