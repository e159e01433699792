"""Classify the files in JSON bundles and consolidate them into project rows.

A bundle is the files sharing a `bundle_no`, ordered by `file_no`. Its `project.json` holds the
projects; other files can only fill missing values. All bundles are processed together, with the
bundle as part of every key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.coerce import coerce_field
from recordfold.functions.expressions import typed_literal, bind_once
from recordfold.functions.json_values import as_type
from recordfold.functions.records import ALIASES
from recordfold.operators.children import (
    CHILDREN,
    FIRST_ROW_COLUMNS,
    finalize_list_columns,
    with_project_id,
)
from recordfold.operators.consolidate import (
    STORED_TRUNCATION,
    to_flat_schema,
    deduplicate_projects,
    with_ids,
)
from recordfold.operators.dedupe import keep_first
from recordfold.operators.deliveries import with_embedded_lists, with_raw_fields
from recordfold.operators.joins import fill_missing_values, join_lookup
from recordfold.operators.rollup import Rollup
from recordfold.operators.shape import with_typed_values
from recordfold.schema import LIST_COLUMNS, PROJECT_FIELDS
from recordfold.scratch import materialize
from recordfold.sources.archives import EXCLUDED, MemberFilter, unpack_records
from recordfold.sources.json_files import (
    count_records,
    explode_records,
    parse_files,
    read_records,
)
from recordfold.sources.pieces import record_offset

MAIN = "main"
GENERIC = "generic"
USED = "used"

MAIN_FILE = "project.json"
ROLES = {
    MAIN_FILE: MAIN,
    **{name: child.role for child in CHILDREN for name in child.file_names},
    "policyPriorities.json": EXCLUDED,
    "webItem.json": EXCLUDED,
}
LOADED_MEMBERS = MemberFilter(
    without=[name for name, role in ROLES.items() if role == EXCLUDED]
)
CHILD_KEY = "projectID"
# Sort by programme priority, then by download, file and record order.
BUNDLE_ORDER = ("priority", "bundle_no", "file_no", "record_no")

_ID_KEYS = ("id", *ALIASES["id"])
_FILE_KEY = ("bundle_no", "file_no", "id")
_BUNDLE_KEY = ("bundle_no", "id")


def with_role(files: DataFrame) -> DataFrame:
    """Add `member_role` based on the exact file name. Unknown names default to 'generic'."""
    role = typed_literal(ROLES, "map<string, string>")[F.col("file_name")]
    fallback = F.when(F.isnotnull("file_name"), GENERIC)
    return files.withColumn("member_role", F.coalesce(role, fallback))


def _has_role(*roles: str) -> Column:
    return F.col("member_role").isin(*roles)


def parse_members(files: DataFrame, usual_keys_only: bool = False) -> DataFrame:
    """Parse all but the excluded files, adding `member_role`, `n_records` and `has_key`.

    A load matches the `id` or `projectID` key of a generic record case-insensitively. With
    `usual_keys_only`, `has_key` requires exactly these spellings.
    """

    def has_project_key(record: Column) -> Column:
        has_id = F.map_contains_key(record, "id")
        if not usual_keys_only:
            has_id = F.exists(
                F.map_keys(record), lambda key: F.lower(key).isin(*_ID_KEYS)
            )
        return F.map_contains_key(record, CHILD_KEY) | (_has_role(GENERIC) & has_id)

    to_parse = with_role(files).withColumn(
        "file_text", F.when(~_has_role(EXCLUDED), F.col("file_text"))
    )
    has_key = F.coalesce(F.exists("elements", has_project_key), F.lit(False))
    return parse_files(to_parse).withColumns(
        {"n_records": count_records(), "has_key": has_key}
    )


def _merge_member_chunks(parsed: DataFrame) -> DataFrame:
    """Return one row per member, aggregating members that were parsed in chunks."""
    if "n_before" not in parsed.columns:
        return parsed
    totals = F.sum("n_records").alias("n_records"), F.bool_or("has_key").alias(
        "has_key"
    )
    return parsed.groupBy(parsed.drop("n_before", "n_records", "has_key").columns).agg(
        *totals
    )


def with_outcome(parsed: DataFrame) -> DataFrame:
    """Add `outcome` to each parsed member: 'used', or the first reason a load skips it."""
    members = _merge_member_chunks(parsed)
    main_files = parsed.filter(_has_role(MAIN) & (F.col("n_records") > 0))
    bundles = main_files.select("bundle_no", F.lit(True).alias("has_main")).distinct()
    outcome = (
        F.when(_has_role(EXCLUDED), EXCLUDED)
        .when(F.isnull("envelope"), "unreadable")
        .when(F.col("n_records") == 0, "empty")
        .when(F.isnull("has_main"), "no_main")
        .when(~_has_role(MAIN) & ~F.col("has_key"), "no_key")
        .otherwise(USED)
    )
    return (
        join_lookup(members, bundles, ["bundle_no"])
        .withColumn("outcome", outcome)
        .drop("has_main")
    )


def classify_members(files: DataFrame, usual_keys_only: bool = False) -> DataFrame:
    """Add `member_role`, `n_records` and `outcome` to each file, and drop its text."""
    members = parse_members(files, usual_keys_only).drop("file_text", "elements")
    return with_outcome(materialize(members, "members"))


def _extract_child_values(record: Column) -> Column:
    """Build a struct of a child record's project id and its value for each output column."""

    def get_string(key: str) -> Column:
        return as_type(record[key], "string")

    values = [
        F.when(F.col("member_role") == child.role, value).alias(name)
        for child in CHILDREN
        for name, value in child.values(get_string).items()
    ]
    return F.struct(get_string(CHILD_KEY).alias("projectid"), *values)


def split_members(files: DataFrame) -> DataFrame:
    """Parse members into one row per element. A member with no elements still yields one row."""
    return explode_records(parse_members(files))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read JSON archives into one row per element. Excluded members are listed, but not read."""
    return unpack_records(archives, "json", split_members, LOADED_MEMBERS)


def extract_records(elements: DataFrame, countries: DataFrame) -> DataFrame:
    """Extract everything a load needs into plain columns, so members are parsed only once.

    Main and generic records get their project fields and embedded lists; child records get the
    `child` struct.
    """
    record = F.col("record")
    has_fields = _has_role(MAIN, GENERIC)
    routed = elements.withColumns(
        {
            "is_record": F.isnotnull(record),
            "child": F.when(~has_fields, bind_once(record, _extract_child_values)),
            "record": F.when(has_fields, record),
        }
    )
    return with_embedded_lists(with_raw_fields(routed), countries).drop("record")


def get_extracted_members(extracted: DataFrame) -> DataFrame:
    """Return one row per source file or chunk, in the schema that `with_outcome` expects."""
    is_first = F.col("record_no") == record_offset(extracted) + 1
    first_rows = extracted.filter(F.isnull("record_no") | is_first)
    return first_rows.drop(
        "record_no", "is_record", "child", *PROJECT_FIELDS, *LIST_COLUMNS
    )


def _filter_records_by_role(extracted: DataFrame, role: str) -> DataFrame:
    return extracted.filter(_has_role(role) & F.col("is_record"))


def get_main_records(extracted: DataFrame) -> DataFrame:
    """Return the extracted project records as strings, with each row's source position."""
    columns = ["programme", *BUNDLE_ORDER, *PROJECT_FIELDS, *LIST_COLUMNS]
    return _filter_records_by_role(extracted, MAIN).select(columns)


def _roll_up_child_candidates(extracted: DataFrame, countries: DataFrame) -> DataFrame:
    """Aggregate child records into one row per file and id."""
    children = with_project_id(
        extracted.select("bundle_no", "file_no", "record_no", "child.*")
    )
    file_rollup = Rollup(_FILE_KEY, "record_no", FIRST_ROW_COLUMNS)
    return finalize_list_columns(
        file_rollup.gather(children, STORED_TRUNCATION), countries
    )


def _deduplicate_generic_candidates(records: DataFrame) -> DataFrame:
    """Keep the fields of the first record per file and id, to prevent join fan-out."""
    keyed = with_project_id(records.withColumnRenamed("id", "projectid"))
    deduplicated = keep_first(keyed, _FILE_KEY, ["record_no"])
    return deduplicated.select("bundle_no", "file_no", *PROJECT_FIELDS)


def _coalesce_candidates(candidates: DataFrame) -> DataFrame:
    """Take each column's first non-empty value, in file order, per bundle and id.

    Filling from the resulting row is equivalent to filling from each file in turn.
    """
    first_values = [
        F.min_by(name, F.when(F.col(name) != "", F.col("file_no"))).alias(name)
        for name in candidates.columns
        if name not in _FILE_KEY
    ]
    return candidates.groupBy(*_BUNDLE_KEY).agg(*first_values)


def consolidate_bundles(extracted: DataFrame, countries: DataFrame) -> DataFrame:
    """Build the flat table from the extracted bundles, with each row's source position.

    Missing values are filled before deduplication, as a generic file can supply missing content.
    """
    candidates = _roll_up_child_candidates(extracted, countries).unionByName(
        _deduplicate_generic_candidates(_filter_records_by_role(extracted, GENERIC)),
        allowMissingColumns=True,
    )
    projects = with_ids(get_main_records(extracted))
    filled = fill_missing_values(
        projects, _coalesce_candidates(candidates), _BUNDLE_KEY
    )
    return to_flat_schema(deduplicate_projects(filled, BUNDLE_ORDER), BUNDLE_ORDER)


def fill_from_generic_files(files: DataFrame) -> DataFrame:
    """Fill missing project fields from generic files, returning typed fields and `n_filled`."""
    records = with_raw_fields(read_records(with_role(files)))
    candidates = _coalesce_candidates(
        _deduplicate_generic_candidates(records.filter(_has_role(GENERIC)))
    )
    projects = records.filter(_has_role(MAIN)).withColumn("id", coerce_field("id"))
    filled = fill_missing_values(projects, candidates, _BUNDLE_KEY, count_as="n_filled")
    return with_typed_values(filled).select(
        "file_no", "record_no", *PROJECT_FIELDS, "n_filled"
    )
