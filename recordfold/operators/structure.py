"""Schema discovery for raw JSON records: profile their keys, types and key name variants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.expressions import typed_literal
from recordfold.functions.flatten import flatten_record
from recordfold.functions.json_values import json_size, json_type
from recordfold.functions.text import preview
from recordfold.operators.tally import aggregate_array_items
from recordfold.scratch import materialize, materialize_with_count

EXAMPLE_LENGTH = 50
# Spark plans each column on the driver. More fields than this suggests data is used as keys.
MAX_WIDE_COLUMNS = 10_000


def profile_key_frequency(
    records_df: DataFrame, group_columns: Sequence[str]
) -> DataFrame:
    """Return the present, non-null and total record counts per group and top-level key."""
    agg_exprs = {
        "n_present": F.count("*"),
        "n_non_null": F.count_if(~F.is_variant_null("item.value")),
    }
    entries = F.map_entries("record")
    counts_df = aggregate_array_items(
        records_df, group_columns, entries, {"field": F.col("item.key")}, agg_exprs
    )
    return counts_df.withColumnRenamed("n_group_rows", "n_records")


def profile_key_types(records_df: DataFrame) -> DataFrame:
    """Return the record count and maximum value size per top-level key and JSON type."""
    value = F.col("value")
    return (
        records_df.select(F.explode("record").alias("field", "value"))
        .select(
            "field", json_type(value).alias("json_type"), json_size(value).alias("size")
        )
        .groupBy("field", "json_type")
        .agg(
            F.count("*").alias("n_records"),
            F.max("size").cast("bigint").alias("max_size"),
        )
    )


def profile_leaf_fields(
    records_df: DataFrame, group_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Return the non-null count and first string example per group and flattened field."""
    text = F.col("item.text_value")
    agg_exprs = {
        "n_non_null": F.count_if(F.isnotnull(text) | F.isnotnull("item.number_text")),
        "example": F.min_by(
            preview(text, EXAMPLE_LENGTH),
            F.when(F.isnotnull(text), F.col(order_column)),
        ),
    }
    leaves = flatten_record(F.col("record"))
    counts_df = aggregate_array_items(
        records_df, group_columns, leaves, {"field": F.col("item.field")}, agg_exprs
    )
    return counts_df.select(
        *group_columns, "field", F.col("n_group_rows").alias("n_records"), *agg_exprs
    )


def find_similar_keys(records_df: DataFrame, expected_keys: Sequence[str]) -> DataFrame:
    """For each expected key, find similarly named keys in the records where it is missing.

    A key is similar if it contains the expected key after lowercasing and removing underscores.
    """

    def is_similar(key: Column) -> Column:
        return F.replace(F.lower(key), F.lit("_")).contains(F.lower("expected_field"))

    missing_key = F.explode(
        F.array_except(typed_literal(expected_keys, "array<string>"), "keys")
    )
    missing_keys_df = records_df.select(F.map_keys("record").alias("keys")).withColumn(
        "expected_field", missing_key
    )
    counts_df = aggregate_array_items(
        missing_keys_df,
        ["expected_field"],
        F.filter("keys", is_similar),
        {"similar_field": F.col("item")},
        {"n_records": F.count("*")},
    )
    return counts_df.withColumnRenamed("n_group_rows", "n_lacking")


def profile_key_presence(
    records_df: DataFrame,
    group_columns: Sequence[str],
    column_mapping: Mapping[str, str],
) -> DataFrame:
    """Count the records whose `keys` contain each source key, per group, with its target column."""
    counts = F.array(
        *(F.count_if(F.array_contains("keys", key)) for key in column_mapping)
    )
    totals_df = records_df.groupBy(*group_columns).agg(
        F.count("*").alias("n_records"), counts.alias("counts")
    )
    counts_by_key = F.map_from_arrays(
        typed_literal(list(column_mapping), "array<string>"), "counts"
    )
    target_column = typed_literal(column_mapping, "map<string, string>")[
        F.col("source_field")
    ]
    return totals_df.select(
        "*", F.explode(counts_by_key).alias("source_field", "n_present")
    ).select(
        *group_columns,
        "source_field",
        target_column.alias("target_column"),
        "n_records",
        "n_present",
        (F.col("n_present") > 0).alias("mapped"),
    )


def _leaf_text(leaf: Column) -> Column:
    return F.coalesce(leaf["text_value"], leaf["number_text"])


def flatten_to_columns(
    records_df: DataFrame, max_columns: int = MAX_WIDE_COLUMNS
) -> DataFrame:
    """Replace `record` with one column per flattened field found in any record.

    Types are inferred as bigint for integer-only fields, double for other numeric-only fields and
    string otherwise. Field names that are empty or collide with an existing column are prefixed
    with `record_`. Raises ValueError if there are more than `max_columns` fields; use
    `deliveries.explode_leaves` to get any number of fields as rows.
    """
    passthrough_columns = records_df.drop("record").columns
    flattened_df = materialize(
        records_df.select(
            *passthrough_columns, flatten_record(F.col("record")).alias("_leaves")
        ),
        "leaves",
    )
    needs_double = F.isnotnull("number_text") & F.isnull(
        F.col("number_text").try_cast("bigint")
    )
    data_type = (
        F.when((F.count("text_value") > 0) | (F.count("number_text") == 0), "string")
        .when(F.bool_or(needs_double), "double")
        .otherwise("bigint")
    )
    fields_df = (
        flattened_df.select(F.inline("_leaves"))
        .groupBy("field")
        .agg(data_type.alias("ddl"))
    )
    fields_df, n_fields = materialize_with_count(fields_df, "fields")
    if n_fields > max_columns:
        raise ValueError(
            f"the records have {n_fields} fields, too many for {max_columns} columns"
        )
    field_types = dict(sorted(fields_df.collect()))
    reserved_names = {"", *(name.lower() for name in passthrough_columns)}

    def resolve_column_name(field: str) -> str:
        name = field
        while name in reserved_names or (name != field and name in field_types):
            name = f"record_{name}"
        return name

    text_by_field = F.map_from_arrays(
        "_leaves.field", F.transform("_leaves", _leaf_text)
    )
    columns = [
        F.col("_texts")[key].cast(ddl).alias(resolve_column_name(key))
        for key, ddl in field_types.items()
    ]
    return flattened_df.select(
        *passthrough_columns, text_by_field.alias("_texts")
    ).select(*passthrough_columns, *columns)
