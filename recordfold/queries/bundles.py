"""Queries over archives and the JSON and delimited files they contain."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators import csv_bundles, json_bundles, structure
from recordfold.plans import intake
from recordfold.scratch import new_scratch_path
from recordfold.sources import delimited
from recordfold.sources.archives import with_member_outcome, unpack_as_files
from recordfold.sources.json_files import json_files, read_records
from recordfold.sources.tables import read_input, read_repartitioned


def _read_member_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_repartitioned(spark, data_dir, "member_files")


def archive_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack all archives, returning one row per data member and one per corrupt archive."""
    archives = read_repartitioned(spark, data_dir, "archives")
    return intake.unpack_archives(archives, new_scratch_path(spark, "unpack")).rows


def field_mapping_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which expected source fields occur in each programme's archives, and their columns."""
    archives = read_repartitioned(spark, data_dir, "archives")
    return intake.discover_field_mapping(
        archives, new_scratch_path(spark, "field-mapping")
    )


def json_member_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and number the records in the JSON files, regardless of envelope format."""
    work_dir = new_scratch_path(spark, "json-records")
    return intake.read_json_records(_read_member_files(spark, data_dir), work_dir)


def member_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each JSON file by its role in the bundle and whether it can be loaded."""
    files = json_bundles.classify_members(
        json_files(_read_member_files(spark, data_dir)), usual_keys_only=True
    )
    return files.select(
        "file_no", "bundle_no", "file_name", "member_role", "n_records", "outcome"
    )


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the main load would classify each JSON archive member, without loading it."""
    archives = read_repartitioned(spark, data_dir, "archives")
    files = unpack_as_files(archives, "json", json_bundles.LOADED_MEMBERS)
    return with_member_outcome(
        json_bundles.classify_members(files), "member_role", "n_records"
    )


def generic_member_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing values in project records from the bundle's unrecognised JSON files."""
    return json_bundles.fill_from_generic_files(
        json_files(_read_member_files(spark, data_dir))
    )


def field_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the frequency of record keys per programme and JSON file name."""
    records = read_records(json_files(_read_member_files(spark, data_dir)))
    return structure.profile_key_frequency(records, ["programme", "file_name"])


def wide_source_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all programmes' project records into a wide table with the union of their fields."""
    files = _read_member_files(spark, data_dir).filter(
        F.col("file_name") == json_bundles.MAIN_FILE
    )
    source = F.col("programme").alias("programmesource")
    return structure.flatten_to_columns(
        read_records(files).select("file_no", "record_no", source, "record")
    )


def csv_project_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all delimited project files by column name, tagging each record with its source."""
    work_dir = new_scratch_path(spark, "csv-append")
    return intake.append_csv_projects(_read_member_files(spark, data_dir), work_dir)


def csv_read_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept, padded and skipped when reading each delimited file."""
    return csv_bundles.audit_record_widths(
        delimited.filter_csv_files(_read_member_files(spark, data_dir))
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected columns in project file headers."""
    files = read_input(spark, data_dir, "member_files")
    return csv_bundles.detect_header_drift(
        files.filter(F.col("file_name") == csv_bundles.MAIN_FILE)
    )


def csv_child_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each bundle's delimited child files into one row of list columns per project."""
    files = _read_member_files(spark, data_dir).filter(
        F.col("file_name").isin(*csv_bundles.CHILD_FILES)
    )
    return csv_bundles.roll_up_child_lists(delimited.split_records(files))
