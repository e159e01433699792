"""Query tests on small datasets with hand-computed expected results."""

import json
import math
from datetime import date

import pytest

from recordfold.queries import bundles, consolidation, loading, quality, stored
from tests.support.odd_data import make_zip
from tests.support.tables import write_tables


@pytest.fixture
def result(spark, tmp_path):
    """Return a helper that runs a query and collects its rows as a set of tuples.

    Each input table is a list holding a string of space-separated column names, then its rows.
    """

    def run_query(query, **tables):
        rows_by_table = {
            name: [dict(zip(columns.split(), row, strict=True)) for row in rows]
            for name, (columns, *rows) in tables.items()
        }
        actual = query(spark, write_tables(tmp_path, **rows_by_table)).collect()
        assert len(actual) == len(set(actual))
        return set(map(tuple, actual))

    return run_query


def test_funnel_assigns_each_row_to_first_matching_category(result):
    projects = [
        "row_no programme priority id title",
        (1, "late", 2, "7", "superseded"),
        (2, "lead", 1, "7.0", "kept"),
        (3, "lead", 1, " 007", "repeated"),
        (4, "lead", 1, "8", " "),
        (5, "late", 2, "8", "kept, as the leading row is empty"),
        (6, "late", 2, " ", "no id"),
        (7, "late", 2, None, None),
    ]
    assert result(consolidation.programme_funnel, raw_projects=projects) == {
        ("lead", 3, 1, 0, 1, 1, 0),
        ("late", 4, 1, 1, 1, 0, 1),
    }


def test_child_coverage_matches_projects_only_within_same_programme(result):
    projects = ["programme id", ("a", "1"), ("a", "1.0"), ("a", "2"), ("a", None)]
    topics = [
        "programme projectid",
        ("a", "+1"),
        ("a", "1"),
        ("a", "3"),
        ("a", None),
        ("b", "2"),
    ]
    rows = result(
        consolidation.child_coverage, raw_projects=projects, raw_topics=topics
    )
    assert len(rows) == 10
    assert rows >= {
        ("a", "raw_topics", 2, 1, 50.0, 4, 1, 1),
        ("b", "raw_topics", 0, 0, None, 1, 0, 1),
        ("a", "raw_web_links", 2, 0, 0.0, 0, 0, 0),
    }


def test_change_preview_reports_changed_and_nulled_columns(result):
    old = [
        "id title acronym totalcost",
        ("same", "t", None, math.nan),
        ("other", "t", "A", 1.0),
    ]
    new = [
        "row_no id title acronym totalcost",
        (1, "same", "overtaken", None, 5.0),
        (2, "same", "t", None, math.inf),
        (3, "other", "", None, 1.0),
        (4, "Other", "t", "A", 1.0),
        (5, None, "t", None, None),
    ]
    assert result(
        loading.load_change_preview, stored_projects=old, staged_projects=new
    ) == {
        ("same", 2, "unchanged", "", 0),
        ("other", 3, "update", "acronym,title", 1),
        ("Other", 4, "insert", "", 0),
    }


def test_reconciliation_reports_only_outdated_missing_and_unlisted_projects(result):
    may, june = date(2024, 5, 1), date(2024, 6, 1)
    dates = {
        1: "2024-06-01",
        2: "2024-06-01",
        3: "2024-05-01",
        4: "unknown",
        5: "2024-05-01",
    }
    source_rows = [
        (n, "a", 1, f"{n}.0", "t", raw_date) for n, raw_date in dates.items()
    ]
    assert result(
        quality.load_reconciliation,
        raw_projects=[
            "row_no programme priority id title contentupdatedate",
            *source_rows,
        ],
        stored_projects=[
            "id contentupdatedate",
            *{"1": may, "2": None, "3": june, "4": may, "6": june}.items(),
        ],
    ) == {
        ("1", "outdated", june, may),
        ("2", "outdated", june, None),
        ("5", "missing", may, None),
        ("6", "unlisted", None, june),
    }


def test_funding_counts_full_grant_once_per_country(result):
    projects = [
        "id org_countries startdate ecmaxcontribution",
        ("1", "uk | GB", date(2020, 1, 1), 10.0),
        ("2", "GB|EL| ", date(2020, 12, 31), 5.0),
        ("3", "EL", date(2021, 1, 1), math.nan),
        ("4", "GB", None, 99.0),
        ("5", " | ", date(2020, 1, 1), 99.0),
    ]
    countries = ["code country_name", ("UK", "Albion"), ("GB", "Albion")]
    rows = result(
        stored.funding_by_country_year, stored_projects=projects, countries=countries
    )
    assert rows == {
        ("Albion", 2020, 2, 1, 15.0),
        ("EL", 2020, 1, 1, 5.0),
        ("EL", 2021, 1, 0, None),
    }


def test_invalid_row_fails_whole_batch_unless_rows_are_retried(result):
    rows = [(10 * n, 1, None if n in (60, 80) else "repeated") for n in range(1, 81)]
    staged = ["row_no load_no id", *rows]
    assert result(loading.upload_batch_accounting, staged_projects=staged) == {
        (1, 25, "retry_rows", 4, 2, 78, 2, 97.5),
        (1, 50, "skip_batch", 2, 1, 50, 30, 62.5),
        (1, 1000, "skip_batch", 1, 1, 0, 80, 0.0),
    }


def test_table_layout_counts_updated_project_only_in_new_partition(result):
    apr_2020 = date(2020, 4, 1)
    oct_2020 = date(2020, 10, 1)
    jan_2022 = date(2022, 1, 1)
    old = [
        ("1", "a", apr_2020),
        ("2", "a", oct_2020),
        ("3", "a", jan_2022),
        ("4", "", None),
    ]
    new = [(1, "3", "A", jan_2022), (2, "5", None, None), (3, None, "a", apr_2020)]
    assert result(
        stored.stored_table_layout,
        stored_projects=["id programmesource startdate", *old],
        staged_projects=["row_no id programmesource startdate", *new],
    ) == {
        ("a", 2020, 2, apr_2020, oct_2020),
        ("A", 2022, 1, jan_2022, jan_2022),
        ("", None, 1, None, None),
        (None, None, 1, None, None),
    }


def test_lookup_and_delete_requires_exact_id_match(result):
    rows = result(
        stored.lookup_and_delete_by_id,
        stored_projects=[
            "id acronym",
            ("a1", "gone"),
            ("A1", "stays"),
            ("a12", "stays"),
        ],
        staged_projects=["id", ("a1",), ("a1",), ("a_",), ("a1 ",), (None,)],
    )
    assert {(row[0], row[1], row[-1]) for row in rows} == {
        ("a1", "gone", "deleted"),
        ("A1", "stays", "kept"),
        ("a12", "stays", "kept"),
        ("a_", None, "not_found"),
        ("a1 ", None, "not_found"),
    }


def build_archive_table(*archives):
    rows = [
        (n, "lead", 1, fmt, make_zip(files.items()))
        for n, (fmt, files) in enumerate(archives)
    ]
    return ["archive_no programme priority file_format zip_bytes", *rows]


def test_loaders_are_compared_on_shared_ids(result):
    records = [{"id": n, "title": " t", "acronym": "A", "status": "s"} for n in (1, 2)]
    legacy_csv = "id;title;acronym;rcn\n1.0;old;A;\n1; t;A;5\n3;t;;6\n"
    table = build_archive_table(
        ("json", {"project.json": json.dumps(records)}),
        ("csv", {"project.csv": legacy_csv}),
    )
    rows = result(loading.loader_comparison, archives=table)
    assert len(rows) == 30
    assert {row for row in rows if any(row[1:])} == {
        ("id", 2, 2, 1, 0, 0, 0),
        ("title", 2, 2, 0, 1, 0, 0),
        ("acronym", 2, 1, 1, 0, 0, 0),
        ("status", 2, 0, 0, 0, 1, 0),
        ("rcn", 0, 2, 0, 0, 0, 1),
        ("programmesource", 2, 2, 1, 0, 0, 0),
    }


def test_loader_comparison_returns_zero_counts_without_archives(result):
    rows = result(loading.loader_comparison)
    assert len(rows) == 30 and {row[1:] for row in rows} == {(0,) * 6}


def test_inventory_marks_files_that_affect_the_load_as_used(result):
    files = {
        "project.json": '{"id": 1, "title": "t"}',
        "closures.json": '[{"projectid": 1, "status": "CLOSED"}]',
        "notes.json": '[{"project": 1, "acronym": "unused"}]',
    }
    table = build_archive_table(("json", files))
    assert {row[:3] for row in result(loading.json_full_load, archives=table)} == {
        ("1", None, "CLOSED")
    }
    outcomes = {
        row[3]: row[-1] for row in result(bundles.archive_inventory, archives=table)
    }
    assert outcomes == {
        "project.json": "used",
        "closures.json": "used",
        "notes.json": "no_key",
    }
