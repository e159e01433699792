"""Transform individual JSON project records from the feed into fields, lists and flat rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.functions.coerce import coerce_field
from recordfold.functions.flatten import (
    extract_element_names,
    flatten_record,
    starts_with_object,
)
from recordfold.functions.lists import join_items
from recordfold.functions.records import (
    get_embedded_columns,
    extract_embedded_lists,
    extract_project_fields,
)
from recordfold.functions.text import has_text
from recordfold.operators.children import (
    PROJECT_KEY,
    Child,
    finalize_list_columns,
    roll_up_children,
)
from recordfold.operators.consolidate import to_flat_schema, with_ids
from recordfold.operators.joins import fill_missing_values
from recordfold.operators.shape import has_content, unpack_array_to_columns
from recordfold.schema import (
    CONTENT_FIELDS,
    EMBEDDED_LISTS,
    FLAT_COLUMNS,
    PROJECT_FIELDS,
)
from recordfold.sources.feed import parse_bodies

OK = "ok"


def with_raw_fields(
    records: DataFrame, fields: Sequence[str] = PROJECT_FIELDS
) -> DataFrame:
    """Add the raw project fields of each `record` as string columns."""
    return unpack_array_to_columns(
        records, extract_project_fields(F.col("record"), fields), fields
    )


def with_fields(
    records: DataFrame, fields: Sequence[str] = PROJECT_FIELDS
) -> DataFrame:
    """Add the project fields of each `record` as string columns, with `id` in canonical form."""
    return with_raw_fields(records, fields).withColumn("id", coerce_field("id"))


def with_embedded_lists(
    records: DataFrame,
    countries: DataFrame | None,
    keys: Sequence[str] = tuple(EMBEDDED_LISTS),
) -> DataFrame:
    """Add list columns from the children embedded in each `record`, without a shuffle."""
    unpacked = unpack_array_to_columns(
        records,
        extract_embedded_lists(F.col("record"), keys),
        get_embedded_columns(keys),
    )
    return finalize_list_columns(unpacked, countries)


def validate_deliveries(
    deliveries: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Add each delivery's parsed `record`, cleaned `id`, `extra_fields` as strings and `outcome`.

    The outcome is 'ok' or the first failed check: 'no_body', 'bad_json', 'not_object', 'no_id'
    or 'no_content'. Invalid dates and amounts do not fail validation.
    """
    parsed = with_raw_fields(
        parse_bodies(deliveries), ["id", *CONTENT_FIELDS, *extra_fields]
    )
    outcome = (
        F.when(~has_text(F.col("body")), "no_body")
        .when(F.isnull("is_json"), "bad_json")
        .when(F.isnull("record"), "not_object")
        .when(F.isnull("stored_id"), "no_id")
        .when(~has_content(), "no_content")
        .otherwise(OK)
    )
    added_columns = (
        "record",
        F.col("stored_id").alias("id"),
        *extra_fields,
        outcome.alias("outcome"),
    )
    return with_ids(parsed).select(*deliveries.columns, *added_columns)


def to_flat_rows(deliveries: DataFrame, countries: DataFrame) -> DataFrame:
    """Expand each delivery's `record` into the typed and cleaned flat columns."""
    records = with_embedded_lists(with_fields(deliveries), countries)
    return to_flat_schema(
        records, extra=deliveries.drop("record", *FLAT_COLUMNS).columns
    )


def fill_from_children(
    records: DataFrame, children: Mapping[Child, DataFrame]
) -> DataFrame:
    """Add `id` and the embedded organization and topic lists, falling back to the child tables."""
    embedded = with_embedded_lists(
        with_fields(records, ["id"]), None, ["organizations", "topics"]
    )
    return fill_missing_values(
        embedded, roll_up_children(children), PROJECT_KEY, count_as="n_filled"
    )


def explode_leaves(records: DataFrame) -> DataFrame:
    """Explode each `record` into one row per leaf, with `field`, `text_value` and `number_value`."""
    passthrough_columns = records.drop("record").columns
    return records.select(
        *passthrough_columns, F.inline(flatten_record(F.col("record")))
    ).select(
        *passthrough_columns,
        "field",
        "text_value",
        F.col("number_text").cast("double").alias("number_value"),
    )


def extract_object_lists(records: DataFrame) -> DataFrame:
    """Return one row of concatenated names per top-level object array, except embedded children."""
    arrays = F.map_filter(
        "record",
        lambda key, value: ~key.isin(*EMBEDDED_LISTS) & starts_with_object(value),
    )
    names = F.transform_values(arrays, lambda _, value: extract_element_names(value))
    passthrough_columns = records.drop("record").columns
    return records.select(
        *passthrough_columns, F.explode(names).alias("field", "names")
    ).select(
        *passthrough_columns,
        "field",
        join_items(F.col("names")).alias("joined"),
        F.size("names").alias("n_values"),
    )
