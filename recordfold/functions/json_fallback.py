"""Fallback parser for the rare JSON strings that Spark's native parser rejects or would round.

The native parser fails on strings over 20 million characters and nesting over 1,000 levels, and
reads numbers with more than 38 digits as doubles. Python decomposes such input into non-variant
columns, with one list of nodes per nesting level, and Spark casts rebuild the variants, so
downstream steps see no difference. A number that fits no numeric type is stored as the bytes of
its literal, which casts to the original digits without being typed as a string.
"""

import json
import math
import sys
from collections import deque
from collections.abc import Callable
from json.scanner import py_make_scanner
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

from recordfold.functions.expressions import bind_once
from recordfold.schema import EMBEDDED_LISTS

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

JSON_SPACE = " \t\n\r"
# Maximum nesting depth of Spark's parser. Spark traverses variants recursively, so much deeper
# nesting would overflow an executor's stack.
MAX_PARSER_DEPTH = 1000
# Spark's variant size limit. Each top-level value of a record is a separate variant.
MAX_VALUE_BYTES = 128 << 20

_MAX_DECIMAL_DIGITS = 38
# A node holds a scalar in one of three forms, or its child indices (`places`) in the level below.
_LEVELS_SCHEMA = """array<array<struct<
    literal string, text string, digits binary, keys array<string>, places array<int>>>>"""


def _reject_constant(constant: str) -> None:
    raise json.JSONDecodeError("Expecting value", constant, 0)


_PARSER_HOOKS = {
    "parse_int": str.encode,
    "parse_float": str.encode,
    "parse_constant": _reject_constant,
}


def parse_from(text: str, start: int) -> tuple[Any, int]:
    """Return the JSON value at `start`, of any depth, and its end offset. Numbers stay as bytes."""
    decoder = json.JSONDecoder(**_PARSER_HOOKS)
    try:
        return decoder.raw_decode(text, start)
    except RecursionError:
        # The pure-Python scanner is slower, but keeps its frames off the native stack.
        decoder.scan_once, original_limit = (
            py_make_scanner(decoder),
            sys.getrecursionlimit(),
        )
    sys.setrecursionlimit(2**31 - 1)
    try:
        return decoder.raw_decode(text, start)
    finally:
        sys.setrecursionlimit(original_limit)


def _parse(text: str) -> Any:
    text = text.strip(JSON_SPACE)
    value, end = parse_from(text, 0)
    if end < len(text):
        raise json.JSONDecodeError("Extra data", text, end)
    return value


def to_json_text(value: Any) -> str:
    """Serialize a parsed value back to JSON, with no precision loss or depth limit."""
    chunks, stack = [], [value]
    while stack:
        match stack.pop():
            case dict() as members:
                parts = [
                    part for key in members for part in (b",", key, b":", members[key])
                ]
                stack += reversed([b"{", *parts[1:], b"}"])
            case list() as elements:
                parts = [part for element in elements for part in (b",", element)]
                stack += reversed([b"[", *parts[1:], b"]"])
            case bytes() as literal:
                chunks.append(literal.decode())
            case scalar:
                chunks.append(json.dumps(scalar))
    return "".join(chunks)


def _lift_deep_leaves(record: dict) -> None:
    """Flatten leaves nested beyond the parser's depth limit to that depth, joining paths with '_'.

    This applies the first steps of `flatten.flatten_record` with the same rules, so the leaves are
    unchanged: embedded child collections are skipped, and the shallowest path wins a collision.
    """
    seen_paths = set()
    queue = deque([(record, 0, "", {}, 0)])
    while queue:
        members, depth, prefix, target, path_offset = queue.popleft()
        entries = sorted(members.items())
        if depth == MAX_PARSER_DEPTH:
            target, path_offset = members, len(prefix)
            target.clear()
        for key, value in entries:
            path = prefix + key
            if key in EMBEDDED_LISTS and isinstance(value, dict | list):
                continue
            if isinstance(value, dict):
                queue.append((value, depth + 1, f"{path}_", target, path_offset))
            elif path.lower() not in seen_paths:
                seen_paths.add(path.lower())
                target[path[path_offset:]] = value


def _encode_keys(members: dict) -> dict[bytes, Any]:
    return {key.encode(errors="replace"): members[key] for key in sorted(members)}


def _build_number_node(literal: bytes) -> dict[str, Any]:
    integer_part, _, fraction = literal.lstrip(b"-").partition(b".")
    if len(integer_part) > _MAX_DECIMAL_DIGITS or not math.isfinite(float(literal)):
        return {"digits": literal}
    return {
        "literal": (
            literal
            if len(fraction) <= _MAX_DECIMAL_DIGITS
            else f"{float(literal):.17e}"
        )
    }


def _build_node(value: Any, next_level: list) -> dict[str, Any]:
    """Build the node for a value, appending any children to `next_level`."""
    match value:
        case dict():
            members = _encode_keys(value)
            return {
                "keys": list(members),
                **_build_node(list(members.values()), next_level),
            }
        case list():
            next_level += value
            return {"places": range(len(next_level) - len(value), len(next_level))}
        case str():
            return {"text": value.encode(errors="replace")}
        case bytes():
            return _build_number_node(value)
    return {"literal": json.dumps(value)}


def _to_levels(value: Any) -> list[list[dict[str, Any]]]:
    """Return the nodes of a value grouped by nesting level, deepest first."""
    levels, values = [], [value]
    while values:
        # Values this deep are inside a list element, and are only ever rendered as text.
        if len(levels) > MAX_PARSER_DEPTH + 2:
            values = [
                to_json_text(item) if isinstance(item, dict | list) else item
                for item in values
            ]
        next_level = []
        levels.append([_build_node(item, next_level) for item in values])
        values = next_level
    if (
        sum(len(node.get("text", "")) for level in levels for node in level)
        >= MAX_VALUE_BYTES
    ):
        raise ValueError(
            "a valid JSON record has a value of over 128 MiB, which Spark cannot hold"
        )
    return levels[::-1]


def to_record(value: Any) -> list[tuple[bytes, list]] | None:
    """Encode a parsed object as a record for `parse_with_converter`; None for non-objects."""
    if not isinstance(value, dict):
        return None
    _lift_deep_leaves(value)
    return [(key, _to_levels(member)) for key, member in _encode_keys(value).items()]


def _levels_to_variant(levels: Column) -> Column:
    def build_level(child_level: Column, nodes: Column) -> Column:
        def build_variant(node: Column) -> Column:
            children = F.transform(node["places"], lambda index: child_level[index])
            return F.coalesce(
                F.parse_json(node["literal"]),
                node["text"].cast("variant"),
                node["digits"].cast("variant"),
                F.to_variant_object(F.map_from_arrays(node["keys"], children)),
                F.to_variant_object(children),
            )

        return F.transform(nodes, build_variant)

    return F.aggregate(levels, F.lit(None).cast("array<variant>"), build_level)[0]


def _restore_variants(plain: Column, data_type: DataType) -> Column:
    """Convert `plain` to `data_type` by rebuilding each variant from its levels of nodes."""
    match data_type:
        case VariantType():
            return _levels_to_variant(plain)
        case ArrayType(elementType=inner_type):
            return F.transform(
                plain, lambda element: _restore_variants(element, inner_type)
            )
        case MapType(valueType=inner_type):
            return F.transform_values(
                plain, lambda _, value: _restore_variants(value, inner_type)
            )
        case StructType(fields=fields):
            columns = (
                _restore_variants(plain[field.name], field.dataType).alias(field.name)
                for field in fields
            )
            return F.when(F.isnotnull(plain), F.struct(*columns))
    return plain


def parse_with_converter(
    convert: Callable[[Any], tuple], text: Column, result_type: DataType
) -> Column:
    """Parse a JSON string in Python and apply `convert`; return null for null or invalid input.

    Valid JSON is never treated as invalid: a value too large for Spark fails the job.
    """
    encoded_type = DataType.fromDDL(
        result_type.simpleString().replace("variant", _LEVELS_SCHEMA)
    )
    arrow_type = to_arrow_type(encoded_type)

    def try_convert(json_text: str | None) -> tuple | None:
        try:
            return None if json_text is None else convert(_parse(json_text))
        except json.JSONDecodeError:
            return None

    @F.arrow_udf(encoded_type)
    def read_refused_json(texts: pa.Array) -> pa.Array:
        return pa.array(map(try_convert, texts.to_pylist()), arrow_type)

    encoded = read_refused_json(F.try_validate_utf8(text))
    return bind_once(encoded, lambda value: _restore_variants(value, result_type))
