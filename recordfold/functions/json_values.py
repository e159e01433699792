"""Type checks and conversions for JSON values of unknown type, stored as Spark variants.

A *record* is a JSON object stored as `map<string, variant>`. It needs no schema, preserves key
case, and distinguishes a missing key from a null and 0 from "0".
"""

from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions import json_fallback
from recordfold.functions.expressions import expand_struct, bind_once

RECORD = "map<string, variant>"

# The results of casting false and numeric zeros to string.
_ZERO_TEXTS = ("0", "0.0", "-0.0", "false")
# Matches every number too long for a decimal or too large for a double, with few false positives.
_LONG_NUMBER = r"[:,\[]\s*+-?(?:[0-9]{39}|[0-9.]++[eE]\+?[0-9]{3})"

PathReader = Callable[[str, str], Column]


def try_parse_exact(text: Column, parse: Callable[[Column], Column]) -> Column:
    """Apply `parse` to a JSON string; return null if it would round any number."""
    return F.when(~text.rlike(_LONG_NUMBER), parse(text))


def with_parsed_json(
    rows: DataFrame,
    text: Column,
    parse: Callable[[Column], Column],
    convert: Callable[[Any], tuple],
) -> DataFrame:
    """Add the fields of the struct returned by `parse` as columns; null for invalid JSON.

    A string leaves the JVM only if `parse` returns null for it or would round its numbers. If the
    fallback parser can read it, `convert` builds the same struct from the parsed value.
    """
    parsed_df = rows.select(
        "*", expand_struct(F.struct(try_parse_exact(text, parse).alias("_parsed")))
    )
    unparsed_text = F.when(F.isnull("_parsed"), text)
    fallback = json_fallback.parse_with_converter(
        convert, unparsed_text, parsed_df.schema["_parsed"].dataType
    )
    return parsed_df.select("*", expand_struct(F.coalesce("_parsed", fallback))).drop(
        "_parsed"
    )


def extract_from_json(text: Column, extract: Callable[[PathReader], Column]) -> Column:
    """Apply `extract` to a JSON string; return null unless it is exactly one valid value.

    `extract` receives a function that reads the value at a path ('' or '.key') as a given type.

    Spark's parser stops after the first value and ignores trailing content. The input is therefore
    parsed as `[text, sentinel]`, with its own hash as the sentinel: the sentinel is the second
    element only if the input was a single complete value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def extract_if_valid(pair: Column) -> Column:
        is_valid = F.try_variant_get(pair, "$[1]", "bigint") == sentinel
        return F.when(
            is_valid,
            extract(lambda path, ddl: F.try_variant_get(pair, f"$[0]{path}", ddl)),
        )

    return bind_once(F.try_parse_json(wrapped), extract_if_valid)


def as_type(value: Column, ddl: str) -> Column:
    """Cast a variant to the given Spark type, with null for any part that can't be cast."""
    return F.try_variant_get(value, "$", ddl)


def is_object(value: Column) -> Column:
    """Check whether the value is a JSON object."""
    return F.isnotnull(as_type(value, "struct<>"))


def is_array(value: Column) -> Column:
    """Check whether the value is a JSON array."""
    return F.isnotnull(as_type(value, "array<struct<>>"))


def is_string(scalar: Column) -> Column:
    """Check whether the value is a JSON string."""
    return F.schema_of_variant(scalar) == "STRING"


def is_boolean(scalar: Column) -> Column:
    """Check whether the value is a JSON boolean."""
    return F.schema_of_variant(scalar) == "BOOLEAN"


def json_type(value: Column) -> Column:
    """Return the JSON type name: 'object', 'array', 'null', 'string', 'boolean' or 'number'."""
    return (
        F.when(is_object(value), "object")
        .when(is_array(value), "array")
        .when(F.is_variant_null(value), "null")
        .when(is_string(value), "string")
        .when(is_boolean(value), "boolean")
        .otherwise("number")
    )


def json_size(value: Column) -> Column:
    """Count an object's keys, an array's elements or a string's code points; otherwise null."""
    return (
        F.when(is_object(value), F.size(as_type(value, "map<string, struct<>>")))
        .when(is_array(value), F.size(as_type(value, "array<struct<>>")))
        .when(is_string(value), F.length(as_type(value, "string")))
    )


def is_scalar(value: Column, text: Column) -> Column:
    """Check that a non-null value, whose string form is `text`, is not an array or object."""
    return ~F.substring(text, 1, 1).isin("[", "{") | is_string(value)


def is_given(value: Column, text: Column) -> Column:
    """Check that a non-null value, whose string form is `text`, is not '', 0 or false.

    Sources use these three as placeholders for missing values.
    """
    return (text != "") & (~text.isin(*_ZERO_TEXTS) | is_string(value))


def scalar_text(value: Column) -> Column:
    """Cast a string, number or boolean to string; return null for null, arrays and objects."""
    return bind_once(
        as_type(value, "string"), lambda text: F.when(is_scalar(value, text), text)
    )


def given_text(value: Column) -> Column:
    """Cast a value to string, with arrays and objects as JSON; null for null, '', 0 and false."""
    return bind_once(
        as_type(value, "string"), lambda text: F.when(is_given(value, text), text)
    )


def filled_text(value: Column) -> Column:
    """Cast a value to string like `given_text`, but also return null for [] and {}."""

    def null_if_empty(text: Column) -> Column:
        maybe_empty = text.isin(*_ZERO_TEXTS, "[]", "{}")
        return F.when((text != "") & (~maybe_empty | is_string(value)), text)

    return bind_once(as_type(value, "string"), null_if_empty)
