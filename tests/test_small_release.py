"""Tests each report against hand-computed results for a small release and stored table."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from recordfold.cli import QUERIES
from tests.support.model import LOAD_TIME
from tests.support.tables import collect_rows, write_tables

START = date(2018, 1, 1)
TABLES = {
    "raw_projects": [
        "row_no programme priority id title legalbasis totalcost",
        (1, "b", 2, "7", "late", None, "1,5"),
        (2, "a", 1, "7.0", " ", "", " "),
        (3, "a", 1, "+7", "é\nx", None, "12d"),
        (4, "a", 1, "8", "t\0", " ", "2.5"),
        (5, "a", 1, None, "lost", None, None),
    ],
    "raw_organizations": [
        "row_no programme projectid name role country",
        (4, "a", "7", "Acme", " Coordinator", "GB"),
        (1, "a", "07", " Lab", "partner", "uk"),
        (2, "a", "7", "Acme ", "partner", "EL"),
        (3, "a", "8", " ", "coordinator", None),
        (5, "a", None, "Stray", None, "el "),
    ],
    "raw_topics": [
        "row_no programme projectid topic title",
        (2, "a", "7", "T1", None),
        (1, "a", "7", "t1", "Same"),
        (3, "b", "7", None, "Other"),
    ],
    "raw_science_terms": [
        "row_no programme projectid euroscivoccode code label",
        (1, "a", "7", "", "hidden", "L"),
        (2, "a", "7", None, "C", "L "),
    ],
    "raw_web_links": [
        "row_no programme projectid physurl url",
        (1, "a", "7", "", "hidden"),
        (2, "a", "7", None, "u"),
        (3, "a", "7", "u/", "hidden"),
    ],
    "raw_legal_bases": [
        "row_no programme projectid legalbasis",
        (1, "b", "7", None),
        (2, "b", "7", "too late"),
        (3, "a", "7", " B"),
        (4, "a", "8", "C"),
    ],
    "countries": ["code country_name", ("UK", "Albion"), ("GB", "Albion")],
    "stored_projects": [
        "id title status startdate roles org_countries totalcost programmesource",
        ("10", "ten", "SIGNED", START, "x|Coordinator", "gb | EL||EL", 0.0, "a"),
        ("8", " ", "SIGNED", START, "coordinators", "EL", math.nan, "a"),
        ("TEST1", None, None, None, "", None, None, None),
    ],
    "staged_projects": [
        "row_no load_no id title totalcost programmesource",
        (1, 1, "new", "first", math.inf, "p"),
        (2, 1, "new", "second", 1.0, "q"),
        (3, 1, "10", None, None, "r"),
        (4, 1, None, "\0", None, None),
    ],
}
# Query name -> columns to compare, row filter, then the expected rows.
EXPECTED = {
    "organization_rollup": [
        "id org_names org_countries org_country_names cities",
        {},
        ("7", "Lab | Acme", "uk | EL | GB", "Albion | EL", ""),
        ("8", "", "", "", ""),
    ],
    "stream_organization_rollup": [
        "id org_names roles n_rows",
        {},
        ("7", "Lab | Acme", "partner | Coordinator", 3),
        ("8", "", "coordinator", 1),
    ],
    "topics_rollup": [
        "programme topics_codes topics_desc",
        {},
        ("a", "t1 | T1", "Same"),
        ("b", "", "Other"),
    ],
    "science_terms_rollup": [
        "id euroscivoc_codes euroscivoc_labels",
        {},
        ("7", "C", "L"),
    ],
    "web_links_rollup": ["id project_urls", {}, ("7", "u | u/")],
    "coordinator_rollup": [
        "coordinator_names n_coordinators",
        {},
        ("Acme", 1),
        ("", 0),
    ],
    "legal_basis_fill": [
        "row_no child_legalbasis legalbasis was_filled",
        {},
        (1, "", None, False),
        (2, " B", " B", True),
        (3, " B", " B", True),
        (4, "C", " ", False),
        (5, None, None, False),
    ],
    "flat_project": [
        "id title legalbasis totalcost org_names topics_desc programmesource",
        {},
        ("7", "é x", "B", None, "Lab | Acme", "Same", "a"),
        ("8", "t", None, 2.5, None, None, "a"),
    ],
    "dedupe_priority": [
        "id row_no n_candidates",
        {},
        ("7", 3, 2),
        ("8", 4, 1),
        (None, 5, 1),
    ],
    "dedupe_last_wins": [
        "id row_no n_overwritten first_programme",
        {},
        ("7", 1, 2, "a"),
        ("8", 4, 0, "a"),
    ],
    "coercion_losses": [
        "programme n_given n_lost lost_pct example",
        {"column_name": "totalcost"},
        ("a", 2, 1, 50.0, "12d"),
        ("b", 1, 1, 100.0, "1,5"),
    ],
    "text_anomalies": [
        "n_null n_blank n_with_nul n_with_break max_chars max_bytes",
        {"column_name": "title", "programme": "a"},
        (0, 1, 1, 1, 4, 4),
    ],
    "country_lookup": [
        "row_no country_code country_name is_known",
        {},
        (1, "UK", "Albion", True),
        (2, "EL", "EL", False),
        (3, "", "", False),
        (4, "GB", "Albion", True),
        (5, "EL", "EL", False),
    ],
    "unknown_country_codes": ["country_code", {}, ("EL",)],
    "list_split": [
        "item_no item n_items",
        {"id": "10", "column_name": "org_countries"},
        (1, "gb", 3),
        (2, "EL", 3),
        (3, "EL", 3),
    ],
    "top_list_values": ["place item n_projects", {}, (1, "EL", 2), (2, "gb", 1)],
    "multivalue_profile": [
        "n_populated n_multi max_size mean_size",
        {"column_name": "roles"},
        (2, 1, 2, 1.5),
    ],
    "sample_values": [
        "sample_no id preview",
        {},
        (1, "10", "x|Coordinator"),
        (2, "8", "coordinators"),
    ],
    "project_search": ["id", {}, ("10",)],
    "trial_row_listing": ["id n_roles n_cities", {}, ("TEST1", 0, None)],
    "completeness_profile": [
        "column_name n_populated rating",
        {"category": "Core Project Info"},
        ("id", 3, "Excellent"),
        ("acronym", 0, "Poor"),
        ("title", 1, "Poor"),
        ("objective", 0, "Poor"),
        ("status", 2, "Fair"),
    ],
    "quality_by_source": [
        "source category n_rows score rating",
        {"place": 1},
        ("a", "Core Project Info", 2, 50.0, "Fair"),
        ("(none)", "Core Project Info", 1, 20.0, "Needs Improvement"),
    ],
    "list_coverage_by_source": [
        "source coverage_pct",
        {"column_name": "roles"},
        ("a", 100.0),
        ("(none)", 0.0),
    ],
    "quality_before_after": [
        "n_before n_after pct_after n_gained n_lost",
        {"column_name": "status"},
        (2, 1, 25.0, 0, 1),
    ],
    "staged_row_faults": [
        "row_no column_name fault",
        {},
        (1, "totalcost", "not_finite"),
        (4, "id", "missing"),
        (4, "title", "nul_character"),
    ],
    "staged_insert_upload": [
        "row_no outcome",
        {},
        *enumerate(["inserted", "repeat", "exists", "no_id"], start=1),
    ],
    "upsert_merge": [
        "id title status programmesource created_at",
        {"updated_at": LOAD_TIME},
        ("new", "second", None, "q", LOAD_TIME),
        ("10", None, None, "r", None),
    ],
    "upsert_partial": [
        "id title totalcost programmesource",
        {"updated_at": LOAD_TIME},
        ("new", "second", None, "p"),
        ("10", None, 0.0, "a"),
    ],
    "reprocess_and_upload": [
        "id title status",
        {},
        ("10", "ten", "SIGNED"),
        ("7", "é x", None),
        ("8", "t", None),
        ("TEST1", None, None),
    ],
    "trial_load": ["upload_no id action", {}, (1, "7", "insert"), (2, "8", "update")],
    "delete_test_rows": ["id", {}, ("10",), ("8",)],
    "delete_absent_projects": ["id", {}, ("8",)],
    "country_names_backfill": [
        "id org_country_names was_filled",
        {},
        ("10", "Albion | EL", True),
        ("8", "EL", True),
        ("TEST1", None, False),
    ],
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory, chosen):
    tables = {
        name: [dict(zip(columns.split(), row, strict=True)) for row in rows]
        for name, (columns, *rows) in TABLES.items()
    }
    data_dir = write_tables(tmp_path_factory.mktemp("release"), **tables)

    def run_query(name):
        return collect_rows(QUERIES[name](spark, data_dir))

    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in chosen(__name__, "name")}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_expected_rows(reports, name):
    columns, row_filter, *expected = EXPECTED[name]
    rows = [row for row in reports[name].result() if row.items() >= row_filter.items()]
    actual = [tuple(row[column] for column in columns.split()) for row in rows]
    assert len(actual) == len(expected) and set(actual) == set(expected)
