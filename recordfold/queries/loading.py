"""Full loads and uploads into a copy of the stored table."""

from pyspark.sql import DataFrame, SparkSession

from recordfold.operators import payloads
from recordfold.plans import comparison, exports, loads, uploads
from recordfold.queries.sandbox import (
    LOAD_TIME,
    create_sandbox,
    staged_table_path,
    stored_table_path,
)
from recordfold.scratch import new_scratch_path
from recordfold.sinks.projects import open_projects
from recordfold.sinks.remote import Sender
from recordfold.sources.tables import read_input, read_repartitioned


def json_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main load on all programmes' zipped JSON bundles and return the target table."""
    work_dir, target = create_sandbox(spark, data_dir, "json-load")
    loads.load_json_archives(spark, data_dir, work_dir, target, LOAD_TIME)
    return target.read()


def csv_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy load on the zipped semicolon-delimited bundles and return the target table."""
    work_dir, target = create_sandbox(spark, data_dir, "csv-load")
    loads.load_csv_archives(spark, data_dir, work_dir, target, LOAD_TIME)
    return target.read()


def reprocess_and_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate and upsert the extracted release, then return the target table."""
    work_dir, target = create_sandbox(spark, data_dir, "release-load")
    loads.load_release(spark, data_dir, work_dir, target, LOAD_TIME)
    return target.read()


def trial_load(spark: SparkSession, data_dir: str, n_rows: int = 100) -> DataFrame:
    """Load the release's first `n_rows` rows in test mode and return each with the action taken."""
    work_dir, target = create_sandbox(spark, data_dir, "trial-load")
    _, uploaded = loads.load_release(
        spark, data_dir, work_dir, target, LOAD_TIME, test_mode=True, test_rows=n_rows
    )
    return uploaded


def upsert_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged row for each id and return the target table."""
    work_dir, target = create_sandbox(spark, data_dir, "upsert")
    uploads.upsert_staged(
        spark, staged_table_path(data_dir), work_dir, target, LOAD_TIME
    )
    return target.read()


def upsert_partial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update acronyms and titles, insert partial rows for new projects and return the target table."""
    work_dir, target = create_sandbox(spark, data_dir, "partial-upsert")
    uploads.upsert_staged(
        spark,
        staged_table_path(data_dir),
        work_dir,
        target,
        LOAD_TIME,
        update_columns=["acronym", "title"],
        insert_only_columns=["programmesource"],
    )
    return target.read()


def staged_insert_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only upload and return the outcome of each staged row."""
    work_dir, target = create_sandbox(spark, data_dir, "insert")
    _, rows = uploads.insert_staged(
        spark, staged_table_path(data_dir), work_dir, target, LOAD_TIME
    )
    return rows.select("row_no", "id", "outcome")


def resumable_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upload all staged runs, stopping and resuming after the first; return the upload progress."""
    work_dir, target = create_sandbox(spark, data_dir, "resumable-upload")
    staged_path = staged_table_path(data_dir)
    uploads.upload_runs(spark, staged_path, work_dir, target, LOAD_TIME, max_loads=1)
    return uploads.upload_runs(spark, staged_path, work_dir, target, LOAD_TIME)


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how upserting the staged rows would change each project, including cleared values."""
    stored = open_projects(spark, stored_table_path(data_dir))
    return uploads.preview_upsert(spark, staged_table_path(data_dir), stored)


def upload_batch_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate delivered and lost row counts per staged run, batch size and failure policy."""
    return payloads.simulate_batch_failures(
        read_input(spark, data_dir, "staged_projects")
    )


def payload_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and largest row of each upload batch to catch oversized requests."""
    return payloads.measure_batches(read_input(spark, data_dir, "staged_projects"))


def staged_row_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged values that would fail a request, by row and column, to help debug an upload."""
    return payloads.find_invalid_values(read_input(spark, data_dir, "staged_projects"))


def json_payload_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export staged rows as strictly valid JSON, one directory per run, and return the payloads."""
    rows = exports.export_payloads(
        spark, staged_table_path(data_dir), new_scratch_path(spark, "payloads")
    )
    return rows.select("row_no", "load_no", "id", "payload")


def remote_store_upload(
    spark: SparkSession, data_dir: str, send: Sender | None = None
) -> DataFrame:
    """Build the requests that upload staged rows to the remote service and return their manifest.

    By default, request bodies are written to the shared directory and no rows count as loaded. Given
    a sender such as a `RestTable`, send the requests instead and return a receipt for each.
    """
    staged_path = staged_table_path(data_dir)
    work_dir = new_scratch_path(spark, "remote-upload")
    if send is None:
        return exports.write_requests(spark, staged_path, work_dir)
    policy = payloads.UploadRule(payloads.BATCH_SIZE, payloads.RETRY_ROWS)
    return exports.upload_remote(spark, staged_path, work_dir, send, policy)[1]


def loader_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the main and legacy loads, reporting populated values and mismatches per column."""
    archives = read_repartitioned(spark, data_dir, "archives")
    return comparison.compare_loaders(
        archives, read_input(spark, data_dir, "countries")
    )
