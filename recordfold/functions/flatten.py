"""Flatten an arbitrarily nested JSON record into named leaf fields without exploding its row."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordfold.functions.expressions import typed_literal, bind_once
from recordfold.functions.json_values import (
    RECORD,
    as_type,
    given_text,
    is_array,
    is_boolean,
    is_object,
    is_string,
    scalar_text,
)
from recordfold.functions.lists import join_items, clean_items
from recordfold.schema import EMBEDDED_LISTS

# Candidate keys for the name of an object in an array, in priority order.
NAME_KEYS = ("name", "title", "label", "description", "value")
EMPTY_ARRAY_TEXT = "[]"


def starts_with_object(value: Column) -> Column:
    """Return whether the value is an array whose first element is an object."""
    return F.isnotnull(F.try_variant_get(value, "$[0]", "struct<>"))


def _extract_element_name(element: Column) -> Column:
    def coalesce_name_fields(record: Column) -> Column:
        keys = typed_literal(NAME_KEYS, "array<string>")
        return F.get(
            F.array_compact(F.transform(keys, lambda key: given_text(record[key]))), 0
        )

    return F.coalesce(
        scalar_text(element), bind_once(as_type(element, RECORD), coalesce_name_fields)
    )


def extract_element_names(array: Column) -> Column:
    """Return a cleaned array of names, from scalars or each object's first populated name field."""
    return clean_items(
        F.transform(as_type(array, "array<variant>"), _extract_element_name)
    )


def _array_to_text(array: Column) -> Column:
    def join_elements(elements: Column) -> Column:
        return F.when(F.size(elements) == 0, EMPTY_ARRAY_TEXT).otherwise(
            join_items(F.transform(elements, given_text))
        )

    return F.when(
        starts_with_object(array), join_items(extract_element_names(array))
    ).otherwise(bind_once(as_type(array, "array<variant>"), join_elements))


def _members(record: Column, prefix: Column) -> Column:
    """Return an object's entries as (field, value), excluding embedded child collections."""

    def is_regular_field(key: Column, value: Column) -> Column:
        return ~(key.isin(*EMBEDDED_LISTS) & (is_object(value) | is_array(value)))

    def to_prefixed_field(entry: Column) -> Column:
        field = F.concat(prefix, F.lower(entry["key"]))
        return F.struct(field.alias("field"), entry["value"].alias("value"))

    return F.transform(
        F.map_entries(F.map_filter(record, is_regular_field)), to_prefixed_field
    )


def _split_leaves_and_objects(leaves: Column, members: Column) -> Column:
    """Append leaf members to `leaves`, and keep nested objects for the next level."""
    new_leaves = F.filter(members, lambda member: ~is_object(member["value"]))
    objects = F.filter(members, lambda member: is_object(member["value"]))
    return F.struct(
        F.concat(leaves, new_leaves).alias("leaves"), objects.alias("objects")
    )


def _flatten_level(level: Column, _step: Column) -> Column:
    def expand_object(parent: Column) -> Column:
        return _members(
            as_type(parent["value"], RECORD), F.concat(parent["field"], F.lit("_"))
        )

    members = F.flatten(F.transform(level["objects"], expand_object))
    return F.when(F.size(level["objects"]) == 0, level).otherwise(
        bind_once(
            members,
            lambda children: _split_leaves_and_objects(level["leaves"], children),
        )
    )


def _extract_leaves(top: Column) -> Column:
    """Flatten objects level by level, using the opening brace count as an upper bound on depth."""
    n_braces = F.regexp_count(F.to_json(top["objects"]["value"]), F.lit(r"\{"))
    return F.aggregate(F.array_repeat(F.lit(0), n_braces), top, _flatten_level)[
        "leaves"
    ]


def _deduplicate_fields(leaves: Column) -> Column:
    def keep_first_occurrences(fields: Column) -> Column:
        unique_leaves = F.filter(
            leaves, lambda leaf, i: F.array_position(fields, leaf["field"]) == i + 1
        )
        return F.when(
            F.size(F.array_distinct(fields)) == F.size(fields), leaves
        ).otherwise(unique_leaves)

    return bind_once(leaves["field"], keep_first_occurrences)


def _render_leaf(leaf: Column) -> Column:
    value = leaf["value"]
    text_value = F.when(is_array(value), _array_to_text(value)).when(
        is_string(value), as_type(value, "string")
    )
    number_text = (
        F.when(is_array(value) | is_string(value), None)
        .when(is_boolean(value), as_type(value, "int").cast("string"))
        .otherwise(as_type(value, "string"))
    )
    return F.struct(
        leaf["field"].alias("field"),
        text_value.alias("text_value"),
        number_text.alias("number_text"),
    )


def flatten_record(record: Column) -> Column:
    """Flatten a record into an array of (field, text_value, number_text) structs, one per leaf.

    `field` is the lowercase key path joined with '_'; on a name collision, the shallowest path is
    kept. Arrays become a single string. Numbers are kept as strings so long ids do not lose
    precision, and booleans map to 1 and 0. Embedded child collections are excluded because they
    have their own list columns.
    """
    top_level = bind_once(
        _members(record, F.lit("")),
        lambda members: _split_leaves_and_objects(F.array(), members),
    )
    return F.transform(
        bind_once(bind_once(top_level, _extract_leaves), _deduplicate_fields),
        _render_leaf,
    )
