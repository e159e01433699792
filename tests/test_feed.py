"""Test queries over individual JSON records against the row-by-row reference model."""

from collections import Counter, defaultdict

from recordfold.queries import consolidation_sql, feed
from tests.support import model
from tests.support.tables import assert_same_rows, run_sql


def read_object_deliveries(data_dir):
    return [
        row
        for row in model.read_deliveries(data_dir)
        if isinstance(row["record"], dict)
    ]


def read_delivery_records(data_dir):
    return [
        (row["delivery_no"], row["record"]) for row in read_object_deliveries(data_dir)
    ]


def test_validation_reports_first_failure_reason_per_delivery(rows_from, data_dir):
    expected = [
        {name: row[name] for name in ("delivery_no", "id", "outcome")}
        for row in model.read_deliveries(data_dir)
    ]
    assert_same_rows(rows_from(feed.feed_validation), expected)


def test_edge_case_feed_covers_all_validation_outcomes(odd_dir):
    outcomes = {row["outcome"] for row in model.read_deliveries(odd_dir)}
    assert outcomes == {
        "ok",
        "no_body",
        "bad_json",
        "not_object",
        "no_id",
        "no_content",
    }


def test_field_mapping_resolves_aliases_and_casts_types(rows_from, data_dir):
    expected = [
        {"delivery_no": delivery_no, **model.cast_row(model.picked_fields(record))}
        for delivery_no, record in read_delivery_records(data_dir)
    ]
    assert_same_rows(rows_from(feed.project_field_mapping), expected)


def test_flatten_returns_one_row_per_leaf_field(rows_from, data_dir):
    expected = [
        {
            "delivery_no": delivery_no,
            "field": field,
            "text_value": text,
            "number_value": number,
        }
        for delivery_no, record in read_delivery_records(data_dir)
        for field, (text, number) in model.flatten_record(record).items()
    ]
    assert_same_rows(rows_from(feed.json_flatten), expected)


def test_embedded_child_records_roll_up_into_lists(rows_from, data_dir):
    country_names = model.read_country_names(data_dir)
    expected = [
        {
            "delivery_no": delivery_no,
            **model.extract_embedded_lists(record, country_names),
        }
        for delivery_no, record in read_delivery_records(data_dir)
    ]
    assert_same_rows(rows_from(feed.embedded_rollup), expected)


def test_unmapped_object_arrays_are_extracted_as_lists(rows_from, data_dir):
    expected = []
    for delivery_no, record in read_delivery_records(data_dir):
        for key in record.keys() - model.EMBEDDING_KEYS:
            match record[key]:
                case [dict(), *_]:
                    names = model.extract_element_names(record[key])
                    row = {
                        "field": key,
                        "joined": " | ".join(names),
                        "n_values": len(names),
                    }
                    expected.append({"delivery_no": delivery_no, **row})
    assert_same_rows(rows_from(feed.list_struct_extract), expected)


def test_child_tables_fill_only_empty_embedded_lists(rows_from, data_dir):
    child_rollups = defaultdict(dict)
    for statement in (
        consolidation_sql.ORGANIZATION_ROLLUP,
        consolidation_sql.TOPICS_ROLLUP,
    ):
        for row in run_sql(data_dir, statement).to_pylist():
            child_rollups[row["programme"], row["id"]].update(row)
    expected = []
    for row in read_object_deliveries(data_dir):
        project_id = model.canonicalize_id(model.picked_fields(row["record"])["id"])
        embedded = model.extract_embedded_lists(row["record"], {})
        fallback = child_rollups[row["programme"], project_id]
        lists = {
            col: embedded[col] or fallback.get(col) or embedded[col]
            for col in feed.FILLED_LISTS
        }
        n_filled = sum(lists[col] != embedded[col] for col in lists)
        expected.append(
            {
                "delivery_no": row["delivery_no"],
                "id": project_id,
                **lists,
                "n_filled": n_filled,
            }
        )
    assert_same_rows(rows_from(feed.embedded_child_fill), expected)


def test_type_profile_distinguishes_numeric_strings_from_numbers(rows_from, data_dir):
    json_types = {
        str: "string",
        list: "array",
        dict: "object",
        bool: "boolean",
        type(None): "null",
    }
    grouped_values = defaultdict(list)
    for _, record in read_delivery_records(data_dir):
        for key, value in record.items():
            grouped_values[key, json_types.get(type(value), "number")].append(value)
    expected = [
        {
            "field": key,
            "json_type": json_type,
            "n_records": len(values),
            "max_size": (
                max(map(len, values))
                if json_type in ("string", "array", "object")
                else None
            ),
        }
        for (key, json_type), values in grouped_values.items()
    ]
    assert_same_rows(rows_from(feed.field_type_profile), expected)


def test_field_report_counts_non_nulls_and_uses_first_string_as_example(
    rows_from, data_dir
):
    expected = []
    for (programme,), rows in model.group_rows(
        read_object_deliveries(data_dir), "programme"
    ).items():
        flat_records = [model.flatten_record(row["record"]) for row in rows]
        for field in set().union(*flat_records):
            values = [record[field] for record in flat_records if field in record]
            text = next((text for text, _ in values if text is not None), None)
            expected.append(
                {
                    "programme": programme,
                    "field": field,
                    "n_records": len(rows),
                    "n_non_null": len(values) - values.count((None, None)),
                    "example": f"{text[:50]}..." if text and len(text) > 50 else text,
                }
            )
    assert_same_rows(rows_from(feed.extracted_field_report), expected)


def test_similar_field_names_are_reported_only_for_missing_keys(rows_from, data_dir):
    expected = []
    for key in (
        *("startDate", "endDate", "contentUpdateDate"),
        *("frameworkProgramme", "legalBasis", "ecMaxContribution", "totalCost"),
    ):
        without_key = [
            record for _, record in read_delivery_records(data_dir) if key not in record
        ]
        expected += [
            dict(
                expected_field=key,
                similar_field=name,
                n_records=n,
                n_lacking=len(without_key),
            )
            for name, n in Counter(
                name for record in without_key for name in record
            ).items()
            if key.lower() in name.lower().replace("_", "")
        ]
    assert_same_rows(rows_from(feed.similar_field_names), expected)
