"""Edge-case tests for value parsing, type coercion and text cleaning."""

import json
import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from recordfold.functions import coerce, lists, text
from recordfold.functions.flatten import flatten_record
from recordfold.operators.deliveries import with_raw_fields
from recordfold.sources import delimited
from recordfold.sources.feed import parse_bodies
from tests.support.odd_data import NON_BMP_CHAR, WIDE_SPACE


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, configure, request):
    """Return a helper that checks a column function against an {input: expected} mapping."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_cases(column_fn, cases):
        df = spark.createDataFrame([(value,) for value in cases], "value string")
        assert dict(df.select("value", column_fn(F.col("value"))).collect()) == cases

    return assert_cases


def test_canonical_id(check):
    cases = {
        **dict.fromkeys(
            ["105617", "105617.0", "+0105617", " 105617\n", "1.05617e5"], "105617"
        ),
        **dict.fromkeys(
            ["0", "0.0", "-0", "-0.9", ".5", "-1e-3", "0e999999999999"], "0"
        ),
        **dict.fromkeys([None, "nan", " NaN ", "-inf", "+Infinity", "1e999"], None),
        **{
            raw: raw
            for raw in ["", " ", "abc123", " a ", "12d", "1_000", "1.2.3", ".", "٤٢"]
        },
        **{raw: raw for raw in ["9007199254740993", "7" * 60, "-" + "7" * 60]},
        "-3.7": "-3",
        "1e20": "1" + "0" * 20,
        "9007199254740993.0": "9007199254740993",
    }
    check(coerce.canonical_id, cases)
    check(coerce.canonical_id, {result: result for result in cases.values()})


def test_canonical_id_from_numeric_column(spark):
    numbers = [(105617.0,), (200000007.0,), (math.nan,), (None,), (0.0,)]
    ids_df = spark.createDataFrame(numbers, "id double").select(
        coerce.coerce_field("id")
    )
    assert [row[0] for row in ids_df.collect()] == [
        "105617",
        "200000007",
        None,
        None,
        "0",
    ]


def test_amount_parsing(check):
    invalid = [
        None,
        "",
        "1234,56",
        "1,234.5",
        "12d",
        "1f",
        "NaN",
        "inf",
        "1e999",
        "0x10",
        "1 2",
    ]
    valid = {
        "0": 0.0,
        "-2.5": -2.5,
        f"{WIDE_SPACE}1e3\n": 1000.0,
        "5.": 5.0,
        "+.5": 0.5,
    }
    check(coerce.to_amount, dict.fromkeys(invalid) | valid)


def test_integer_parsing(check):
    invalid = [None, "", "N/A", str(2**63), "1e19", "12d"]
    valid = {
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
        "-7.9": -7,
        " 273193.0": 273193,
    }
    check(coerce.to_integer, dict.fromkeys(invalid) | valid)


def test_date_parsing(check):
    invalid = [None, "", "2024", "03/04/2024", "2024-02-30", "9999-12-31", "1677-12-31"]
    invalid += [
        "2024-01-02 24:00:00",
        "2024-01-02 10:00",
        "2024-01-02T10:00:00Z",
        "2024-1-2",
    ]
    valid = [
        "2024-02-29",
        "\xa02024-02-29\n",
        "2024-02-29 23:59:59",
        "2024-02-29T00:00:00",
    ]
    check(
        coerce.to_date, dict.fromkeys(invalid) | dict.fromkeys(valid, date(2024, 2, 29))
    )


def test_clean_text(check):
    cases = {
        **dict.fromkeys([None, "", f" \t\xa0{WIDE_SPACE}\x85"]),
        "\0": "",
        " a\r\nb\tc \0": "a  b\tc ",
        NON_BMP_CHAR * 10_000: NON_BMP_CHAR * 10_000,
        "\0" + NON_BMP_CHAR * 10_000: NON_BMP_CHAR * 10_000,
        NON_BMP_CHAR * 10_001: NON_BMP_CHAR * 9_997 + "...",
    }
    check(text.clean_text, cases)


def test_clean_legacy_text(check):
    cases = {
        **dict.fromkeys([None, "", "\0"]),
        "  ": "  ",
        " a\r\nb\tc\r\0\nd\n\r": " a b c d  ",
        "x" * 50_000: "x" * 50_000,
        "x" * 50_001: "x" * 50_000 + "...",
    }
    check(text.clean_legacy_text, cases)


def test_splitting_lists(check):
    check(lists.split_items, {None: None, " | ": [], "a|b |\xa0a||": ["a", "b", "a"]})
    check(lists.count_pieces, {None: None, "": 1, "é||b": 3})


def decode_single_body(spark, body):
    return parse_bodies(spark.createDataFrame([(body,)], "body string"))


def test_duplicate_json_keys_do_not_invalidate_record(spark):
    body = '{"id": 1, "id": 2, "startDate": null, "startdate": "x", "office": {"a": 1, "a": 1}}'
    fields = with_raw_fields(decode_single_body(spark, body)).first()
    assert (fields.id, fields.startdate) == ("2", "x")


def test_string_zero_is_kept_and_numeric_zero_is_only_a_fallback(spark):
    body = '{"totalCost": "0", "budget": 5, "ecMaxContribution": 0, "id": 0, "projectID": 9}'
    fields = with_raw_fields(decode_single_body(spark, body)).first()
    assert (fields.totalcost, fields.ecmaxcontribution, fields.id) == ("0", "0", "9")


def test_flattening_has_no_depth_limit(spark):
    body = '{"K":' * 150 + json.dumps("{deep}") + "}" * 150
    leaves = (
        decode_single_body(spark, body)
        .select(flatten_record(F.col("record")))
        .first()[0]
    )
    assert leaves == [("_".join("k" * 150), "{deep}", None)]


def test_delimited_parser_handles_long_fields_and_byte_order_mark(spark):
    value = 'line "one";\r\n' * 50_000
    escaped = value.replace('"', '""')
    content = f'\N{BYTE ORDER MARK}"ID";title\r\n1;"{escaped}"\r\n2;lone\rreturn'
    records_df = delimited.split_records(
        spark.createDataFrame([(content,)], "file_text string")
    )
    actual = records_df.select(
        delimited.field("id"), delimited.field("title")
    ).collect()
    assert actual == [("1", value), ("2", "lone\rreturn")]
