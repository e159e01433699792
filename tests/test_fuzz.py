"""Fuzz the parsers against their Python equivalents with random and mutated synthetic inputs."""

import json
import random
import re

import pytest
from pyspark.sql import functions as F

from recordfold.functions import coerce, text
from recordfold.sources import delimited, json_files
from tests.support import model
from tests.support.odd_data import NON_BMP_CHAR, WIDE_SPACE, EdgeCaseGenerator

N_CASES = 4000


def generate_random_texts(alphabet, max_length):
    rng = random.Random(0)
    return {
        "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))
        for _ in range(N_CASES)
    }


def mutate_texts(seed_texts, alphabet):
    """Return variants of the seed texts with up to two characters deleted, replaced or inserted."""
    rng = random.Random(0)

    def mutate(value):
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(value))
            value = (
                value[:pos]
                + rng.choice(["", *alphabet])
                + value[pos + rng.randint(0, 1) :]
            )
        return value

    return {mutate(rng.choice(seed_texts)) for _ in range(N_CASES)}


def evaluate_column_function(spark, values, function):
    df = spark.createDataFrame([(value,) for value in values], "value string")
    return dict(df.select("value", function(F.col("value"))).collect())


def create_files_df(spark, texts):
    """Create a DataFrame of files, using each text as both the file name and its content."""
    return spark.createDataFrame(
        list(zip(texts, texts)), "file_name string, file_text string"
    )


@pytest.mark.parametrize(
    ("field", "function"),
    [
        ("id", coerce.canonical_id),
        ("rcn", coerce.to_integer),
        ("totalcost", coerce.to_amount),
    ],
)
def test_numeric_coercion_matches_reference(spark, field, function):
    # Exclude long exponents: the library rejects values outside the double range; the model doesn't.
    candidates = generate_random_texts("00159..+-eE d\xa0\n", 7)
    values = {value for value in candidates if not re.search(r"[eE][+-]?\d{3}", value)}
    assert evaluate_column_function(spark, values, function) == {
        v: model.typed_value(field, v) for v in values
    }


def test_date_parsing_matches_reference(spark):
    values = mutate_texts(
        ["2024-02-29", "1678-01-01 23:59:59", "2261-12-31T00:00:00"], "012369-: T\n"
    )
    expected = {value: model.typed_value("startdate", value) for value in values}
    assert evaluate_column_function(spark, values, coerce.to_date) == expected


@pytest.mark.parametrize(
    ("function", "rule"),
    [
        (text.trim, model.trim),
        (text.has_text, lambda value: bool(model.trim(value))),
        (text.clean_text, model.clean),
        (text.clean_legacy_text, model.legacy_clean),
    ],
)
def test_text_functions_match_reference(spark, function, rule):
    values = generate_random_texts(
        f"a!~ \t\r\n\0\x1f\x7f\x85\xa0é{WIDE_SPACE}{NON_BMP_CHAR}", 5
    )
    assert evaluate_column_function(spark, values, function) == {
        value: rule(value) for value in values
    }


@pytest.mark.parametrize(
    "large_from", [json_files.LARGE_FILE_BYTES, 0], ids=["small", "large"]
)
def test_json_parsing_matches_reference(spark, monkeypatch, large_from):
    monkeypatch.setattr(json_files, "LARGE_FILE_BYTES", large_from)
    elements = [{"a": 1.5, "b": [True, {"c": None}]}, 'x"', {"d": "\n"}]
    documents = [
        elements,
        {"n": [-1, {"m": "y"}], "projects": elements},
        {"project": elements},
        10,
    ]
    texts = mutate_texts(
        [json.dumps(document) for document in documents], "[]{}\",:\\'0e- \n\0N"
    )
    parsed_df = json_files.parse_files(create_files_df(spark, texts))
    counts_df = parsed_df.select(
        "file_name", F.when(F.isnotnull("envelope"), json_files.count_records())
    )
    assert dict(counts_df.collect()) == {
        doc: (
            None
            if model.parse_json(doc) is model.INVALID
            else len(model.parse_json_records(doc)[1])
        )
        for doc in texts
    }


def test_csv_parsing_matches_reference(spark):
    rng = EdgeCaseGenerator(0)
    values = sorted(generate_random_texts('ab;;""\r\n\\ ', 4))

    def generate_csv():
        rows = [
            ["a", "b", "c"],
            *(rng.choices(values, k=rng.randint(0, 4)) for _ in range(3)),
        ]
        return "".join(rng.csv_line(row) + rng.choice(["\n", "\r\n"]) for row in rows)

    expected = {
        doc: model.parse_csv_records(doc)
        for doc in (generate_csv() for _ in range(N_CASES))
    }
    records_df = delimited.filter_valid_records(
        delimited.split_records(create_files_df(spark, expected))
    )
    record_col = F.struct(*(delimited.field(name).alias(name) for name in "abc"))
    actual = {doc: [] for doc in expected}
    for doc, fields in (
        records_df.orderBy("record_no").select("file_name", record_col).collect()
    ):
        actual[doc].append(fields.asDict())
    assert actual == expected
