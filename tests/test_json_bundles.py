"""Test JSON file, bundle and archive queries against the row-by-row reference model."""

import json
from collections import Counter
from operator import itemgetter

import pytest

from recordfold.queries import bundles, loading
from recordfold.schema import SOURCE_FIELD_NAMES
from tests.support import model
from tests.support.odd_data import JSON_CHILDREN
from tests.support.tables import assert_same_rows, read_rows, collect_rows

ROLES = {
    "project.json": "main",
    "policyPriorities.json": "excluded",
    "webItem.json": "excluded",
    **JSON_CHILDREN,
}
# For each role, map each list column to the source keys to coalesce, in priority order.
CHILD_LISTS = {
    "organizations": {
        "org_names": "name",
        "roles": "role",
        "org_countries": "country",
        "org_country_names": "country",
        "organization_urls": "organizationURL",
        "contact_forms": "contactForm",
        "cities": "city",
    },
    "topics": {"topics_codes": "topic", "topics_desc": "title"},
    "science_terms": {
        "euroscivoc_codes": "euroSciVocCode code euroSciVoc",
        "euroscivoc_labels": "euroSciVocTitle title label euroSciVocLabel",
    },
    "web_links": {"project_urls": "physUrl url"},
}


@pytest.fixture(params=["small_files", "large_files"])
def either_parser(request, monkeypatch):
    if request.param == "large_files":
        monkeypatch.setattr("recordfold.sources.json_files.LARGE_FILE_BYTES", 0)


def parse_member(name, text):
    envelope, records = model.parse_json_records(text)
    return {
        "role": ROLES.get(name, "generic"),
        "is_json": model.parse_json(text) is not model.INVALID,
        "envelope": envelope,
        "records": records,
    }


def json_files(data_dir):
    rows = sorted(read_rows(data_dir, "member_files"), key=itemgetter("file_no"))
    files = [row for row in rows if row["file_name"].endswith(".json")]
    return [
        {**file, **parse_member(file["file_name"], file["file_text"])} for file in files
    ]


def read_json_archives(data_dir):
    archives = sorted(
        read_rows(data_dir, "archives"), key=itemgetter("priority", "archive_no")
    )
    return [
        (
            archive,
            [
                parse_member(name, text)
                for _, name, _, text in model.read_archive_members(archive) or []
            ],
        )
        for archive in archives
        if archive["file_format"] == "json"
    ]


def get_main_records(files):
    return [
        record for f in files if f["role"] == "main" for record in f["records"].values()
    ]


def get_project_values(file, project_id, countries):
    """Return the column values that a file provides for the given project."""
    records = file["records"].values()
    if file["role"] == "generic":
        rows = map(model.picked_fields, records)
        matching = (
            row for row in rows if model.canonicalize_id(row["id"]) == project_id
        )
        return next(matching, {}) | {"id": None}
    children = [
        r
        for r in records
        if model.canonicalize_id(model.as_text(r.get("projectID"))) == project_id
    ]
    if children and file["role"] == "legal_bases":
        return {"legalbasis": children[0].get("legalBasis")}
    lists = {}
    for column, keys in CHILD_LISTS.get(file["role"], {}).items():
        values = [
            next((r[k] for k in keys.split() if r.get(k) is not None), None)
            for r in children
        ]
        is_country_name = column == "org_country_names"
        lists[column] = model.join_values(
            model.resolve_country_names(values, countries)
            if is_country_name
            else values
        )
    return lists


def enrich_values(values, files, countries):
    project_id = model.canonicalize_id(values["id"])
    values = dict(values)
    for file in files if project_id is not None else []:
        for name, value in get_project_values(file, project_id, countries).items():
            values[name] = values[name] or value or values[name]
    return values


def test_unpacking_lists_members_and_corrupt_archives(rows_from, data_dir):
    expected = []
    for archive in read_rows(data_dir, "archives"):
        members = model.read_archive_members(archive)
        for member_no, name, size, text in (
            [(0, None, None, None)] if members is None else members
        ):
            outcome = "not_utf8" if text is None else "ok"
            expected.append(
                {
                    "archive_no": archive["archive_no"],
                    "member_no": member_no,
                    "programme": archive["programme"],
                    "member_name": name,
                    "n_bytes": size,
                    "member_text": text,
                    "outcome": outcome if member_no else "bad_archive",
                }
            )
    assert_same_rows(rows_from(bundles.archive_unpack), expected)


def test_extracts_records_unchanged_from_any_envelope(spark, data_dir, either_parser):
    expected = [
        {
            **{
                name: file[name]
                for name in ("file_no", "bundle_no", "file_name", "envelope")
            },
            "record_no": record_no,
            "n_fields": len(record),
            "record_json": record,
        }
        for file in json_files(data_dir)
        for record_no, record in file["records"].items()
    ]
    actual = collect_rows(bundles.json_member_records(spark, data_dir))
    decoded = [row | {"record_json": json.loads(row["record_json"])} for row in actual]
    assert_same_rows(decoded, expected)


def get_dispatch_outcome(file, bundle):
    role = file["role"]
    records = file["records"].values()
    join_keys = {"projectID", "id"} if role == "generic" else {"projectID"}
    skip_reasons = {
        "excluded": role == "excluded",
        "unreadable": not file["is_json"],
        "empty": not records,
        "no_main": not get_main_records(bundle),
        "no_key": role != "main" and all(map(join_keys.isdisjoint, records)),
    }
    return {
        "member_role": role,
        "n_records": 0 if role == "excluded" else len(records),
        "outcome": next(filter(skip_reasons.get, skip_reasons), "used"),
    }


def test_dispatch_assigns_role_and_outcome_to_each_file(spark, data_dir, either_parser):
    expected = [
        {c: file[c] for c in ("file_no", "bundle_no", "file_name")}
        | get_dispatch_outcome(file, files)
        for files in model.group_rows(json_files(data_dir), "bundle_no").values()
        for file in files
    ]
    assert_same_rows(collect_rows(bundles.member_dispatch(spark, data_dir)), expected)


def test_inventory_accounts_for_every_archive_and_member(rows_from, data_dir):
    expected = []
    for archive, files in read_json_archives(data_dir):
        metadata = {
            "archive_no": archive["archive_no"],
            "programme": archive["programme"],
        }
        members = model.read_archive_members(archive)
        if not members:
            placeholder = {
                "member_no": 0,
                "member_name": None,
                "member_role": None,
                "n_records": 0,
            }
            outcome = "bad_archive" if members is None else "no_data"
            expected.append({**metadata, **placeholder, "outcome": outcome})
        for (member_no, name, _, text), file in zip(members or [], files):
            row = {
                **metadata,
                "member_no": member_no,
                "member_name": name,
                **get_dispatch_outcome(file, files),
            }
            is_undecodable = text is None and file["role"] != "excluded"
            expected.append(row | {"outcome": "not_utf8"} if is_undecodable else row)
    assert_same_rows(rows_from(bundles.archive_inventory), expected)


def test_generic_files_fill_missing_values_in_file_order(rows_from, data_dir):
    expected = []
    by_role = model.group_rows(json_files(data_dir), "bundle_no", "role")
    for file in json_files(data_dir):
        for record_no, record in (
            file["records"].items() if file["role"] == "main" else []
        ):
            original = model.picked_fields(record)
            enriched = enrich_values(
                original, by_role[file["bundle_no"], "generic"], {}
            )
            n_filled = sum(original[name] != enriched[name] for name in original)
            record_key = {"file_no": file["file_no"], "record_no": record_no}
            expected.append(
                {**record_key, **model.cast_row(enriched), "n_filled": n_filled}
            )
    assert_same_rows(rows_from(bundles.generic_member_fill), expected)


def test_field_frequency_counts_exact_keys(rows_from, data_dir):
    expected = []
    file_groups = model.group_rows(json_files(data_dir), "programme", "file_name")
    for (programme, name), files in file_groups.items():
        records = [record for file in files for record in file["records"].values()]
        expected += [
            {
                "programme": programme,
                "file_name": name,
                "field": key,
                "n_present": n_present,
                "n_non_null": sum(record.get(key) is not None for record in records),
                "n_records": len(records),
            }
            for key, n_present in Counter(
                key for record in records for key in record
            ).items()
        ]
    assert_same_rows(rows_from(bundles.field_frequency), expected)


def test_wide_append_preserves_all_leaf_values(rows_from, data_dir):
    wide_rows = rows_from(bundles.wide_source_append)
    rows_by_key = {(row.pop("file_no"), row.pop("record_no")): row for row in wide_rows}
    assert (
        len(rows_by_key)
        == len(wide_rows)
        == len(get_main_records(json_files(data_dir)))
    )
    for file in json_files(data_dir):
        for record_no, record in (
            file["records"].items() if file["role"] == "main" else []
        ):
            row = rows_by_key[file["file_no"], record_no]
            assert row.pop("programmesource") == file["programme"]
            for field, (text, number) in model.flatten_record(record).items():
                value = row.pop(field)
                assert value == text if number is None else float(value) == number
            assert set(row.values()) <= {None}


def test_mapping_discovery_counts_expected_keys(rows_from, data_dir):
    records = [
        {"programme": archive["programme"], "record": record}
        for archive, files in read_json_archives(data_dir)
        for record in get_main_records(files)
    ]
    expected = [
        {
            "programme": programme,
            "source_field": key,
            "target_column": column,
            "n_records": len(rows),
            "n_present": sum(key in row["record"] for row in rows),
            "mapped": any(key in row["record"] for row in rows),
        }
        for (programme,), rows in model.group_rows(records, "programme").items()
        for column, key in SOURCE_FIELD_NAMES.items()
    ]
    assert_same_rows(rows_from(bundles.field_mapping_discovery), expected)


def test_full_load_upserts_first_non_empty_row_per_id(rows_from, data_dir):
    countries = model.read_country_names(data_dir)
    first_row_by_id = {}
    for archive, files in read_json_archives(data_dir):
        for record in get_main_records(files):
            original = model.picked_fields(record) | model.extract_embedded_lists(
                record, countries
            )
            enriched = enrich_values(original, files, countries)
            row = model.flat_row(enriched, archive["programme"])
            if model.has_content(enriched) and row["id"] is not None:
                first_row_by_id.setdefault(row["id"], row)
    expected = model.apply_upserts(data_dir, first_row_by_id.values())
    assert_same_rows(rows_from(loading.json_full_load), expected)
