"""Valid JSON is parsed losslessly even when Spark's parser would reject it or lose precision."""

import json
from itertools import product

import pytest
from pyspark.sql import functions as F

from recordfold.functions import json_fallback, json_values
from recordfold.operators import deliveries
from recordfold.operators.structure import profile_key_types, flatten_to_columns
from recordfold.queries import bundles, loading
from recordfold.sources.feed import parse_bodies
from recordfold.sources.tables import read_input
from tests.support import model
from tests.support.odd_data import make_zip
from tests.support.tables import assert_same_rows, collect_rows, write_tables

LONG_ID = 10**40 + 1


def decode_records(spark, *bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "n int, body string")
    return parse_bodies(df).select("n", "record")


def test_loads_oversized_strings_and_long_ids(spark, tmp_path):
    files = [
        [{"id": 1, "objective": "x" * 21_000_000}, {"id": 2, "title": "beside it"}],
        [{"id": LONG_ID, "title": "first"}, {"id": LONG_ID + 1, "title": "second"}],
    ]
    metadata = {"programme": "lead", "priority": 1, "file_format": "json"}
    archives = [
        {
            "archive_no": n,
            "zip_bytes": make_zip([("project.json", json.dumps(records))]),
            **metadata,
        }
        for n, records in enumerate(files)
    ]
    loaded_df = loading.json_full_load(spark, write_tables(tmp_path, archives=archives))
    assert dict(loaded_df.select("id", F.coalesce("title", "objective")).collect()) == {
        "1": "x" * 9997 + "...",
        "2": "beside it",
        str(LONG_ID): "first",
        str(LONG_ID + 1): "second",
    }


def test_flattens_deeply_nested_records(spark):
    objects = [f'{{"top": 1, "a": {'{"a":' * n}"deep"{"}" * n}}}' for n in (1100, 5000)]
    arrays = f'{{"top": {LONG_ID}, "a": {"[" * 3000}{"]" * 3000}}}'
    leaves = sorted(
        deliveries.explode_leaves(decode_records(spark, *objects, arrays)).collect()
    )
    assert leaves[:4] == [
        (0, "_".join("a" * 1101), "deep", None),
        (0, "top", None, 1),
        (1, "_".join("a" * 5001), "deep", None),
        (1, "top", None, 1),
    ]
    assert [leaf.number_value for leaf in leaves[4:]] == [None, float(LONG_ID)]


def test_large_numbers_keep_type_and_precision(spark, tmp_path):
    text = f'{{"id":{LONG_ID},"big":-1e400,"deep":{"[" * 1100}{"]" * 1100}}}'
    types = profile_key_types(decode_records(spark, text)).select("field", "json_type")
    assert dict(types.collect()) == {"id": "number", "big": "number", "deep": "array"}
    file = {
        "file_no": 1,
        "bundle_no": 1,
        "file_name": "a.json",
        "file_text": f"[0, {text}]",
    }
    records = bundles.json_member_records(
        spark, write_tables(tmp_path, member_files=[file])
    )
    assert records.select("record_no", "n_fields", "record_json").collect() == [
        (2, 3, text)
    ]


def test_fallback_matches_native_parser_on_ordinary_records(
    spark, odd_dir, monkeypatch
):
    def parse_feed():
        parsed_df = parse_bodies(read_input(spark, odd_dir, "project_feed"))
        return collect_rows(
            parsed_df.select(
                "delivery_no", "is_json", F.to_json("record").alias("json")
            )
        )

    native_rows = parse_feed()
    monkeypatch.setattr(json_values, "_LONG_NUMBER", "")
    assert_same_rows(parse_feed(), native_rows)


def test_python_fallback_runs_only_on_input_spark_rejects(spark, monkeypatch):
    monkeypatch.setattr(json_fallback, "_parse", lambda text: {"seen": text})
    parsed_df = decode_records(spark, '{"a": 1}', "[]", "{cut", None).select(
        F.to_json("record")
    )
    assert [text for (text,) in parsed_df.collect()] == [
        '{"a":1}',
        None,
        '{"seen":"{cut"}',
        None,
    ]


@pytest.mark.parametrize("n_fields", [2, 600])
def test_flatten_creates_typed_column_per_field(spark, n_fields):
    common = {"a.b": 2**53 + 1, "c": 1, "n": "x", "record_n": "y"}
    sparse = {f"f{n}": n for n in range(n_fields)}
    wide_df = flatten_to_columns(
        decode_records(spark, json.dumps(common), json.dumps({"c": 0.5, **sparse}))
    )
    first = {
        "n": 0,
        "a.b": 2**53 + 1,
        "c": 1.0,
        "record_record_n": "x",
        "record_n": "y",
    }
    second = dict.fromkeys(first) | {"n": 1, "c": 0.5}
    assert_same_rows(
        collect_rows(wide_df), [first | dict.fromkeys(sparse), second | sparse]
    )


def test_flatten_fails_fast_when_fields_exceed_max_columns(spark):
    with pytest.raises(ValueError, match="3 fields, too many for 2 columns"):
        flatten_to_columns(
            decode_records(spark, '{"a": 1, "b": {"c": 1, "d": 2}}'), max_columns=2
        )


def test_embedded_lists_drop_empty_values_and_cast_others_to_string(spark):
    record = {
        "organizations": [
            {"name": 0, "role": False, "city": {"x": 1}, "country": []},
            {"name": "0", "role": "false", "city": "{}", "country": 7.5},
            {"name": 12, "role": True, "city": {}, "country": 0.0},
        ],
        "webLinks": [
            {"url": url, "physUrl": f"p{n}"}
            for n, url in enumerate([False, "", [], " ", 7])
        ],
    }
    lists_df = deliveries.with_embedded_lists(
        decode_records(spark, json.dumps(record)), None
    )
    row = lists_df.select(
        "org_names", "roles", "cities", "org_countries", "project_urls"
    ).first()
    assert row == ("0 | 12", "false | true", '{"x":1} | {}', "7.5", "p0 | p1 | p2 | 7")


def test_leaf_values_are_consistent_across_depths_and_parsers(spark):
    def make_nested_json(value, depth):
        return '{"a":' * depth + json.dumps(value) + "}" * depth

    innermost = {
        "topics": [{"topic": "left out"}],
        "webLinks": "kept",
        "X": {"y": "deeper", "organizations": {"name": "left out"}, "empty": {}},
        "x_Y": "shallower",
        "funders": [{"name": " a ", "ref": {"n": 1}}, {"label": "b"}],
        "plain": [1, 0, "", "t"],
        "none": [],
        "flag": True,
    }
    depths = [3, 450, 995, 998, 999, 1000, 1200]
    bodies = []
    expected = []
    for depth, number in product(depths, [1, LONG_ID]):
        # The second branch flattens to the same field names with one less level of nesting.
        first = make_nested_json(innermost, depth - 1)
        second = make_nested_json({"flag": 5}, depth - 2)
        bodies.append(f'{{"n": {number}, "a": {first}, "a_a": {second}}}')
        prefix = "_".join("a" * depth)
        leaves = {
            f"{prefix}_{field}": leaf
            for field, leaf in model.flatten_record(innermost).items()
        }
        leaves |= {"n": (None, float(number)), f"{prefix}_flag": (None, 5.0)}
        expected += [(len(bodies) - 1, field, *leaf) for field, leaf in leaves.items()]
    assert sorted(
        deliveries.explode_leaves(decode_records(spark, *bodies)).collect()
    ) == sorted(expected)


def test_validates_deeply_nested_json(spark):
    nested_json = f'{{"a": {"[" * 100_000}{"]" * 100_000}}}'
    df = spark.createDataFrame(
        [(0, nested_json), (1, nested_json[:-2])], "n int, body string"
    )
    assert dict(parse_bodies(df).select("n", "is_json").collect()) == {0: True, 1: None}


def test_oversized_value_raises_instead_of_being_marked_invalid(spark, monkeypatch):
    monkeypatch.setattr(json_fallback, "MAX_VALUE_BYTES", 100)
    with pytest.raises(Exception, match="valid JSON record has a value of over"):
        decode_records(spark, json.dumps({"id": LONG_ID, "title": "x" * 101})).collect()
