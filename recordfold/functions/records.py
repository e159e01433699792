"""Extract project fields and embedded child lists from a JSON project record."""

from collections.abc import Collection, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from recordfold.functions.expressions import typed_literal, bind_once
from recordfold.functions.json_values import as_type, filled_text, is_given, scalar_text
from recordfold.functions.lists import clean_items
from recordfold.schema import EMBEDDED_LISTS, PROJECT_FIELDS

# Lowercase aliases of project fields, in priority order.
ALIASES = {
    "id": ("projectid",),
    "startdate": ("start_date",),
    "enddate": ("end_date",),
    "frameworkprogramme": ("programme", "framework"),
    "legalbasis": ("legal_basis",),
    "mastercall": ("call",),
    "ecmaxcontribution": ("maxcontribution", "ec_max_contribution"),
    "totalcost": ("budget", "total_cost", "totalbudget"),
    "contentupdatedate": ("content_update_date",),
    "grantdoi": ("doi", "grant_doi"),
}

# A link has a single URL, so its keys are coalesced; in other columns every key adds a value.
_ONE_VALUE_PER_CHILD = ("project_urls",)


def _extract_scalars(record: Column, keys: Collection[str]) -> Column:
    """Extract the record's scalars for the requested keys as parallel lookup arrays.

    In the result, `keys` holds each lowercased key, and `given` only those whose value passes
    `is_given`. `texts` starts with a null so it can be indexed by a key's 1-based position, which
    is 0 for a missing key.
    """

    def parse_entry(entry: Column) -> Column:
        key, value = F.lower(entry["key"]), entry["value"]

        def build_struct(text: Column) -> Column:
            populated_key = F.when(is_given(value, text), key)
            return F.struct(
                key.alias("key"), populated_key.alias("given"), text.alias("text")
            )

        return bind_once(scalar_text(value), build_struct)

    def to_parallel_arrays(entries: Column) -> Column:
        texts = F.concat(F.array(F.lit(None)), entries["text"])
        return F.struct(
            entries["key"].alias("keys"),
            entries["given"].alias("given"),
            texts.alias("texts"),
        )

    matched_entries = F.filter(
        F.map_entries(record), lambda entry: F.lower(entry["key"]).isin(*keys)
    )
    return bind_once(F.transform(matched_entries, parse_entry), to_parallel_arrays)


def extract_project_fields(
    record: Column, fields: Sequence[str] = PROJECT_FIELDS
) -> Column:
    """Extract the given project fields from a record as an array of raw strings.

    Key matching is case-insensitive. Each field takes the first value among its canonical key and
    aliases that isn't null, '', 0 or false, falling back to any scalar under the canonical key.
    """
    candidate_keys = [(field, *ALIASES.get(field, ())) for field in fields]

    def resolve_field(scalars: Column, keys: Column) -> Column:
        populated_positions = F.transform(
            keys, lambda key: F.array_position(scalars["given"], key)
        )
        canonical_position = F.array_position(scalars["keys"], keys[0])
        position = F.coalesce(
            F.get(F.array_remove(populated_positions, 0), 0), canonical_position
        )
        return F.get(scalars["texts"], position.cast("int"))

    def resolve_fields(scalars: Column) -> Column:
        keys_by_field = typed_literal(candidate_keys, "array<array<string>>")
        return F.transform(keys_by_field, lambda keys: resolve_field(scalars, keys))

    return F.when(
        F.isnotnull(record),
        bind_once(
            _extract_scalars(record, list(chain(*candidate_keys))), resolve_fields
        ),
    )


def _extract_child_objects(record: Column, key: str) -> Column:
    """Read the array or single object under a key as a struct array; null if scalar or empty."""
    value = record[key]
    fields = (f"{name} variant" for name in chain(*EMBEDDED_LISTS[key].values()))
    child_schema = f"struct<{', '.join(fields)}>"
    has_elements = F.size(as_type(value, "array<struct<>>")) > 0
    has_keys = F.size(as_type(value, "map<string, struct<>>")) > 0
    return F.when(has_elements, as_type(value, f"array<{child_schema}>")).when(
        has_keys, F.array(as_type(value, child_schema))
    )


def _extract_list_values(children: Column, column: str, keys: Sequence[str]) -> Column:
    def get_first_non_empty(child: Column) -> Column:
        return F.coalesce(
            *(F.when(F.isnotnull(filled_text(child[k])), child[k]) for k in keys)
        )

    if len(keys) == 1:
        return children[keys[0]]
    if column in _ONE_VALUE_PER_CHILD:
        return F.transform(children, get_first_non_empty)
    return F.flatten(
        F.transform(children, lambda child: F.array(*(child[k] for k in keys)))
    )


def get_embedded_columns(keys: Sequence[str]) -> list[str]:
    """Return the names of the list columns derived from the child objects under these keys."""
    return [column for key in keys for column in EMBEDDED_LISTS[key]]


def extract_embedded_lists(record: Column, keys: Sequence[str]) -> Column:
    """Return an array holding one cleaned array per column in `get_embedded_columns(keys)`.

    Child values of null, '', false, 0, [] and {} are treated as missing; the rest are cast to
    string. A key's lists are null if it is missing or holds null, a scalar, [] or {}.
    """

    def build_lists(children: Column) -> Column:
        values = [
            _extract_list_values(children[key], column, child_keys)
            for key in keys
            for column, child_keys in EMBEDDED_LISTS[key].items()
        ]
        return F.transform(
            F.array(*values), lambda raw: clean_items(F.transform(raw, filled_text))
        )

    children = F.struct(
        *(_extract_child_objects(record, key).alias(key) for key in keys)
    )
    return F.when(F.isnotnull(record), bind_once(children, build_lists))
