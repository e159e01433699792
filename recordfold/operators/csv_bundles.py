"""Extract project rows and child lists from bundles of delimited files, and audit their quality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.expressions import typed_literal
from recordfold.functions.text import clean_legacy_text, null_to_empty
from recordfold.operators.children import finalize_list_columns, with_project_id
from recordfold.operators.consolidate import to_flat_schema, with_ids
from recordfold.operators.dedupe import keep_last
from recordfold.operators.rollup import Rollup
from recordfold.operators.shape import with_column_evaluated_once
from recordfold.operators.tally import aggregate_array_items
from recordfold.schema import FLAT_COLUMNS, LIST_COLUMNS, PROJECT_FIELDS
from recordfold.sources import delimited
from recordfold.sources.archives import MemberFilter, unpack_records

MAIN_FILE = "project.csv"
CHILD_KEY = "projectID"
# Child file name -> {output list column: source column}.
CHILD_FILES = {
    "organization.csv": {
        "org_names": "name",
        "roles": "role",
        "org_countries": "country",
    },
    "topics.csv": {"topics_codes": "code", "topics_desc": "description"},
    "euroSciVoc.csv": {"euroscivoc_codes": "code", "euroscivoc_labels": "label"},
    "webLink.csv": {"project_urls": "physUrl"},
}
CHILD_LISTS = tuple(name for mapping in CHILD_FILES.values() for name in mapping)
# Columns populated from delimited bundles. A load leaves all other columns unchanged.
SUPPLIED_COLUMNS = tuple(
    c for c in FLAT_COLUMNS if c not in LIST_COLUMNS or c in CHILD_LISTS
)
UPLOAD_ORDER = ("priority", "bundle_no", "file_no", "record_no")

_BUNDLE_KEY = ("bundle_no", "id")
_PROJECT_ROLLUP = Rollup(_BUNDLE_KEY, "place")


def split_members(files: DataFrame) -> DataFrame:
    """Split project and child files into records. Any other file yields one empty row."""
    text = F.when(F.col("file_name").isin(MAIN_FILE, *CHILD_FILES), F.col("file_text"))
    return delimited.split_records(files.withColumn("file_text", text))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read delimited archives into records. Members that no load needs are not read."""
    return unpack_records(
        archives, "csv", split_members, MemberFilter(only=[MAIN_FILE, *CHILD_FILES])
    )


def filter_project_records(records: DataFrame) -> DataFrame:
    """Return the project file records that are valid for their header."""
    return delimited.filter_valid_records(records).filter(
        F.col("file_name") == MAIN_FILE
    )


def parse_project_rows(records: DataFrame) -> DataFrame:
    """Parse project records into string columns, aligning files by column name."""
    valid_records = filter_project_records(records)
    fields = [delimited.field(name).alias(name) for name in PROJECT_FIELDS]
    return valid_records.select(
        *valid_records.drop("header", "fields").columns, *fields
    )


def _extract_child_values(records: DataFrame) -> DataFrame:
    """Extract each child record's value for every list; null if its file lacks the column."""

    def extract_value(file_name: str, column: str) -> Column:
        has_source = (F.col("file_name") == file_name) & delimited.has_column(column)
        return F.when(has_source, null_to_empty(delimited.field(column)))

    values = [
        extract_value(file_name, column).alias(name)
        for file_name, mapping in CHILD_FILES.items()
        for name, column in mapping.items()
    ]
    children = delimited.filter_valid_records(records).filter(
        F.col("file_name").isin(*CHILD_FILES)
    )
    keyed = with_project_id(
        with_column_evaluated_once(children, "projectid", delimited.field(CHILD_KEY))
    )
    return keyed.select(
        *_BUNDLE_KEY, F.struct("file_no", "record_no").alias("place"), *values
    )


def roll_up_child_lists(records: DataFrame) -> DataFrame:
    """Aggregate records from any number of child files into one row of lists per bundle and id.

    A list is null if the id has no record in a file with that column, and '' if it has records
    there but no value.
    """
    return finalize_list_columns(_PROJECT_ROLLUP.gather(_extract_child_values(records)))


def consolidate_archives(records: DataFrame) -> DataFrame:
    """Return `SUPPLIED_COLUMNS` for the last row per id, typed and with legacy text cleaning."""
    projects = with_ids(parse_project_rows(records), clean_legacy_text).filter(
        F.isnotnull("stored_id")
    )
    last_rows = keep_last(projects, ["stored_id"], UPLOAD_ORDER)
    joined = last_rows.join(roll_up_child_lists(records), list(_BUNDLE_KEY), "left")
    return to_flat_schema(joined, clean=clean_legacy_text).select(*SUPPLIED_COLUMNS)


def find_skipped_files(records: DataFrame) -> DataFrame:
    """Return the source files that a load skips, with the reason in `outcome`."""
    file_name = F.col("file_name")
    outcome = (
        F.when(
            F.isnull(file_name) | ~file_name.isin(MAIN_FILE, *CHILD_FILES), "excluded"
        )
        .when(F.isnull("record_no"), "empty")
        .when((file_name != MAIN_FILE) & ~delimited.has_column(CHILD_KEY), "no_key")
    )
    chunks = records.filter("is_first").drop("fields", "overlong")
    first_record_no = F.min("record_no").alias("record_no")
    files = chunks.groupBy(chunks.drop("record_no").columns).agg(first_record_no)
    return files.withColumn("outcome", outcome).filter(F.isnotnull("outcome"))


def audit_record_widths(files: DataFrame) -> DataFrame:
    """Report each file's header width and how many records have equal, fewer or more fields."""
    widths = delimited.count_fields_per_record(null_to_empty(F.col("file_text")))
    file_widths = with_column_evaluated_once(
        delimited.with_header(files), "widths", widths
    ).withColumn("n_columns", F.coalesce(F.array_size("header"), F.lit(0)))

    def count_by_width(name: str, sign: int) -> Column:
        matching = F.filter(
            "widths", lambda width: F.signum(width - F.col("n_columns")) == sign
        )
        return F.size(matching).cast("bigint").alias(name)

    counts = [
        count_by_width("n_full", 0),
        count_by_width("n_short", -1),
        count_by_width("n_skipped", 1),
    ]
    return file_widths.select("file_no", "file_name", "n_columns", *counts)


def detect_header_drift(files: DataFrame) -> DataFrame:
    """Report missing project fields and unexpected header columns for each programme."""
    expected = typed_literal(PROJECT_FIELDS, "array<string>")
    headers = delimited.with_header(files).filter(F.isnotnull("header"))
    actual = F.array_compact("header")
    mismatched = F.concat(
        F.array_except(expected, actual), F.array_except(actual, expected)
    )
    drift_counts = aggregate_array_items(
        headers,
        ["programme"],
        mismatched,
        {"column_name": F.col("item")},
        {"n_files": F.count("*")},
    )
    state = F.when(
        F.array_contains(expected, F.col("column_name")), "missing"
    ).otherwise("extra")
    return drift_counts.select(
        "programme",
        "column_name",
        state.alias("state"),
        "n_files",
        F.col("n_group_rows").alias("n_programme_files"),
    )
