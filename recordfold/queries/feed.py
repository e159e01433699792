"""Queries over the fields, lists and structure of the feed's individual JSON project records."""

from pyspark.sql import DataFrame, SparkSession

from recordfold.operators import deliveries, structure
from recordfold.operators.children import ORGANIZATIONS, TOPICS
from recordfold.operators.shape import with_typed_values
from recordfold.plans import intake
from recordfold.schema import (
    AMOUNT_FIELDS,
    DATE_FIELDS,
    LIST_COLUMNS,
    PROJECT_FIELDS,
    SOURCE_FIELD_NAMES,
)
from recordfold.scratch import new_scratch_path
from recordfold.sources.feed import parse_feed_records
from recordfold.sources.tables import read_input

# List columns that can be filled from the child tables when empty.
FILLED_LISTS = (
    "org_names",
    "roles",
    "org_countries",
    "cities",
    "topics_codes",
    "topics_desc",
)
# Fields whose names often vary between sources.
COMMONLY_RENAMED_FIELDS = (
    *DATE_FIELDS,
    *AMOUNT_FIELDS,
    "frameworkprogramme",
    "legalbasis",
)


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_feed_records(read_input(spark, data_dir, "project_feed"))


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivery, returning its id and whether it is loadable or why it was rejected."""
    feed = read_input(spark, data_dir, "project_feed")
    validated = intake.validate_feed(feed, new_scratch_path(spark, "feed-validation"))
    return validated.rows.select("delivery_no", "id", "outcome")


def project_field_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and cast each record's project fields, resolving aliases and fallbacks."""
    fields = deliveries.with_fields(_records(spark, data_dir))
    return with_typed_values(fields).select("delivery_no", *PROJECT_FIELDS)


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each record into named leaf values, at any nesting depth."""
    return deliveries.explode_leaves(
        _records(spark, data_dir).select("delivery_no", "record")
    )


def embedded_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each record's embedded organizations, topics, terms and links into list columns."""
    countries = read_input(spark, data_dir, "countries")
    rollup = deliveries.with_embedded_lists(_records(spark, data_dir), countries)
    return rollup.select("delivery_no", *LIST_COLUMNS)


def list_struct_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each array of objects not covered by `embedded_rollup` into a readable list."""
    return deliveries.extract_object_lists(
        _records(spark, data_dir).select("delivery_no", "record")
    )


def embedded_child_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's organization and topic lists, filling empty ones from the child tables."""
    children = {
        child.only(FILLED_LISTS): read_input(spark, data_dir, child.table)
        for child in (ORGANIZATIONS, TOPICS)
    }
    filled = deliveries.fill_from_children(_records(spark, data_dir), children)
    return filled.select("delivery_no", "id", *FILLED_LISTS, "n_filled")


def field_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON types and sizes of each key's values to detect mixed-type fields."""
    return structure.profile_key_types(_records(spark, data_dir))


def extracted_field_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each flattened field is populated per programme, with a short example."""
    return structure.profile_leaf_fields(
        _records(spark, data_dir), ["programme"], "delivery_no"
    )


def similar_field_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similarly named keys in records that are missing an expected key."""
    expected_keys = [SOURCE_FIELD_NAMES[field] for field in COMMONLY_RENAMED_FIELDS]
    return structure.find_similar_keys(_records(spark, data_dir), expected_keys)
