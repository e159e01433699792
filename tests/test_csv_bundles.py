"""Test ingestion of delimited files, bundles and archives against Python's CSV reader."""

from collections import Counter, defaultdict
from operator import itemgetter

from recordfold.queries import bundles, loading
from recordfold.schema import PROJECT_FIELDS
from tests.support import model
from tests.support.tables import assert_same_rows, read_rows

# Maps each list column to its source file and column.
LIST_SOURCES = {
    "org_names": ("organization.csv", "name"),
    "roles": ("organization.csv", "role"),
    "org_countries": ("organization.csv", "country"),
    "topics_codes": ("topics.csv", "code"),
    "topics_desc": ("topics.csv", "description"),
    "euroscivoc_codes": ("euroSciVoc.csv", "code"),
    "euroscivoc_labels": ("euroSciVoc.csv", "label"),
    "project_urls": ("webLink.csv", "physurl"),
}


def read_csv_files(data_dir):
    files = sorted(read_rows(data_dir, "member_files"), key=itemgetter("file_no"))
    return [file for file in files if file["file_name"].endswith(".csv")]


def read_project_files(data_dir):
    return [
        file for file in read_csv_files(data_dir) if file["file_name"] == "project.csv"
    ]


def parse_project_fields(text):
    return [
        {name: row.get(name) for name in PROJECT_FIELDS}
        for row in model.parse_csv_records(text)
    ]


def expected_child_lists(files):
    """Return the expected list columns per project ID from a bundle's (file name, text) pairs."""
    records_by_id = defaultdict(list)
    for name, text in files:
        for record in (
            model.parse_csv_records(text) if name in dict(LIST_SOURCES.values()) else []
        ):
            records_by_id[model.canonicalize_id(record.get("projectid"))].append(
                (name, record)
            )
    records_by_id.pop(None, None)

    def concat_values(children, file_name, column):
        values = [
            row[column] for name, row in children if name == file_name and column in row
        ]
        return model.join_values(values) if values else None

    return {
        project_id: {
            name: concat_values(children, *source)
            for name, source in LIST_SOURCES.items()
        }
        for project_id, children in records_by_id.items()
    }


def test_project_files_are_unioned_by_column_name(rows_from, data_dir):
    expected = [
        dict(
            row,
            file_no=file["file_no"],
            record_no=record_no,
            programmesource=file["programme"],
        )
        for file in read_project_files(data_dir)
        for record_no, row in enumerate(
            parse_project_fields(file["file_text"]), start=1
        )
    ]
    assert_same_rows(rows_from(bundles.csv_project_append), expected)


def test_audit_counts_full_short_and_skipped_records(rows_from, data_dir):
    expected = []
    for file in read_csv_files(data_dir):
        n_columns, *field_counts = map(
            len, model.parse_csv_lines(file["file_text"]) or [[]]
        )
        expected.append(
            {
                "file_no": file["file_no"],
                "file_name": file["file_name"],
                "n_columns": n_columns,
                "n_full": field_counts.count(n_columns),
                "n_short": sum(n_fields < n_columns for n_fields in field_counts),
                "n_skipped": sum(n_fields > n_columns for n_fields in field_counts),
            }
        )
    assert_same_rows(rows_from(bundles.csv_read_audit), expected)


def test_header_drift_reports_missing_and_extra_columns(rows_from, data_dir):
    expected = []
    for (programme,), files in model.group_rows(
        read_project_files(data_dir), "programme"
    ).items():
        headers = [
            line
            for file in files
            for line in model.parse_csv_lines(file["file_text"])[:1]
        ]
        drift_counts = Counter()
        for header in headers:
            drift_counts.update(
                {name.lower() for name in header if name} ^ set(PROJECT_FIELDS)
            )
        expected += [
            {
                "programme": programme,
                "column_name": name,
                "state": "missing" if name in PROJECT_FIELDS else "extra",
                "n_files": n_files,
                "n_programme_files": len(headers),
            }
            for name, n_files in drift_counts.items()
        ]
    assert_same_rows(rows_from(bundles.csv_header_drift), expected)


def test_child_files_roll_up_per_bundle(rows_from, data_dir):
    get_name_and_text = itemgetter("file_name", "file_text")
    expected = [
        {"bundle_no": bundle_no, "id": project_id, **lists}
        for (bundle_no,), files in model.group_rows(
            read_csv_files(data_dir), "bundle_no"
        ).items()
        for project_id, lists in expected_child_lists(
            map(get_name_and_text, files)
        ).items()
    ]
    assert_same_rows(rows_from(bundles.csv_child_rollup), expected)


def test_legacy_load_matches_sequential_upserts(rows_from, data_dir):
    rows = []
    upload_order = itemgetter("priority", "archive_no")
    for archive in sorted(read_rows(data_dir, "archives"), key=upload_order):
        members = (
            model.read_archive_members(archive)
            if archive["file_format"] == "csv"
            else None
        )
        files = {name: text for _, name, _, text in members or []}
        lists_by_id = expected_child_lists(files.items())
        for fields in parse_project_fields(files.get("project.csv")):
            lists = lists_by_id.get(
                model.canonicalize_id(fields["id"]), dict.fromkeys(LIST_SOURCES)
            )
            rows.append(
                model.flat_row(fields | lists, archive["programme"], model.legacy_clean)
            )
    expected = model.apply_upserts(
        data_dir, [row for row in rows if row["id"] is not None]
    )
    assert_same_rows(rows_from(loading.csv_full_load), expected)
