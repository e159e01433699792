"""Ingestion jobs that unpack, parse or validate incoming data and quarantine invalid input.

Each job takes a DataFrame, so its input can come from either an input table (`sources.tables`)
or a directory of files (`sources.folders`).
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordfold.operators import csv_bundles, deliveries, json_bundles
from recordfold.operators.structure import profile_key_presence
from recordfold.schema import PROJECT_FIELDS, SOURCE_FIELD_NAMES
from recordfold.scratch import materialize
from recordfold.session import run_concurrently
from recordfold.sinks.workspace import ValidationResult, Workspace
from recordfold.sources import archives as zips
from recordfold.sources import delimited, json_files
from recordfold.sources.feed import deduplicate_deliveries
from recordfold.sources.pieces import SMALL_ROW_GROUP_OPTIONS


def unpack_archives(archives: DataFrame, work_dir: str) -> ValidationResult:
    """Write the archives' data members to the `members` table and quarantine corrupt ones.

    File-backed archives may be of any size, so their members are written with a `part_no`; see
    `archives.unpack_in_parts`.
    """
    spark = archives.sparkSession
    outcome = F.col("outcome")
    columns = [
        "archive_no",
        "member_no",
        "programme",
        "member_name",
        "n_bytes",
        "member_text",
    ]
    if zips.is_file_backed(archives):
        workspace = Workspace(spark, work_dir, SMALL_ROW_GROUP_OPTIONS)
        members = zips.unpack_in_parts(archives).select(*columns, outcome, "part_no")
    else:
        workspace = Workspace(spark, work_dir)
        members = zips.unpack(archives.drop("priority")).select(*columns, outcome)
    return workspace.triage(
        "members", members.filter(outcome != zips.NO_DATA), outcome == zips.OK
    )


def read_json_records(files: DataFrame, work_dir: str) -> DataFrame:
    """Return the numbered records of all JSON files, quarantining files that fail to parse."""
    records = materialize(
        json_files.read_record_texts(json_files.json_files(files)), "json-records"
    )
    unreadable = records.filter(F.isnull("envelope")).select(files.columns)
    Workspace(files.sparkSession, work_dir).set_aside("files", unreadable)
    return records.filter(F.isnotnull("envelope")).select(
        "file_no",
        "record_no",
        "bundle_no",
        "file_name",
        "envelope",
        "n_fields",
        "record_json",
    )


def append_csv_projects(files: DataFrame, work_dir: str) -> DataFrame:
    """Union all project.csv files by column name, quarantining overlong records."""
    project_files = files.filter(F.col("file_name") == csv_bundles.MAIN_FILE)
    records = materialize(delimited.split_records(project_files), "csv-records")
    workspace = Workspace(files.sparkSession, work_dir)
    workspace.set_aside("records", delimited.filter_overlong_records(records))
    return csv_bundles.parse_project_rows(records).select(
        "file_no",
        "record_no",
        *PROJECT_FIELDS,
        F.col("programme").alias("programmesource")
    )


def validate_feed(feed: DataFrame, work_dir: str) -> ValidationResult:
    """Deduplicate the feed, write valid rows to `deliveries` and quarantine rejects with a reason."""
    validated = deliveries.validate_deliveries(deduplicate_deliveries(feed)).drop(
        "record"
    )
    workspace = Workspace(feed.sparkSession, work_dir)
    return workspace.triage("deliveries", validated, F.col("outcome") == deliveries.OK)


def discover_field_mapping(archives: DataFrame, work_dir: str) -> DataFrame:
    """Profile which expected source fields appear in the JSON project records of each programme.

    The fields found and their target columns are written to the `field_mapping` report.
    Unreadable archives and members are quarantined.
    """
    spark = archives.sparkSession
    workspace = Workspace(spark, work_dir)
    parsed = json_files.parse_files(zips.unpack_as_files(archives, "json"))
    record_keys = F.transform(F.array_compact("elements"), F.map_keys)
    members = materialize(
        parsed.withColumn(
            "record_keys",
            F.when(F.col("file_name") == json_bundles.MAIN_FILE, record_keys),
        ).drop("file_text", "elements"),
        "record-keys",
    )
    unreadable = members.filter(F.isnull("envelope")).withColumn(
        "outcome", F.lit("unreadable")
    )
    presence = profile_key_presence(
        members.select("programme", F.explode("record_keys").alias("keys")),
        ["programme"],
        {key: column for column, key in SOURCE_FIELD_NAMES.items()},
    )
    map_entries = F.collect_list(
        F.when(F.col("mapped"), F.struct("source_field", "target_column"))
    )
    mapping = presence.groupBy("programme").agg(
        F.map_from_entries(F.sort_array(map_entries)).alias("mapping")
    )
    run_concurrently(
        spark,
        lambda: workspace.write_report("field_mapping", mapping),
        lambda: workspace.set_aside("members", zips.with_member_outcome(unreadable)),
    )
    return presence
