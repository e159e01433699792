"""Export rows to JSON files, paginated Parquet or the remote table service.

An export creates its destination directory and fails if it already exists.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators import payloads
from recordfold.operators.merge import get_latest_records
from recordfold.operators.numbering import get_batch_number, with_row_number
from recordfold.operators.shape import flat_columns_of, with_finite_amounts
from recordfold.plans.uploads import LoadSummary, read_staged
from recordfold.session import run_concurrently
from recordfold.sinks.remote import Sender, send_batches
from recordfold.sinks.table import read_table
from recordfold.sinks.workspace import Workspace

PAGE_SIZE = 1000
# Partitioning by page would create millions of small files. Pages are grouped into `volume_no`
# partitions instead, where Parquet statistics let readers skip to the requested page.
PAGES_PER_VOLUME = 1000
# Limit concurrency: a cluster can send far more requests than the table service can handle.
MAX_CONNECTIONS = 16


def export_payloads(
    spark: SparkSession, staged_location: str, destination: str
) -> DataFrame:
    """Write staged rows as UTF-8 JSON Lines partitioned by load, and return them with `payload`."""
    staged = read_staged(spark, staged_location)
    records = with_finite_amounts(staged).select("load_no", *flat_columns_of(staged))
    records.write.partitionBy("load_no").json(
        destination, ignoreNullFields=False, encoding="UTF-8"
    )
    return payloads.with_payload(staged)


def export_pages(
    spark: SparkSession,
    table_location: str,
    destination: str,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Export the table paginated in id order, with `page_no` and `line_no`, and read it back."""
    position = F.col("position")
    page_no = get_batch_number(position, page_size)
    pagination_cols = {
        "page_no": page_no,
        "line_no": ((position - 1) % page_size + 1).cast("int"),
        "volume_no": get_batch_number(page_no, PAGES_PER_VOLUME),
    }
    numbered = with_row_number(read_table(spark, table_location), "id")
    pages = numbered.withColumns(pagination_cols).drop("position")
    sorted_pages = pages.sortWithinPartitions("volume_no", "page_no", "line_no")
    sorted_pages.write.partitionBy("volume_no").parquet(destination)
    return spark.read.schema(pages.schema).parquet(destination).drop("volume_no")


def fetch_page(spark: SparkSession, export_location: str, page_no: int) -> DataFrame:
    """Return one exported page ordered by `line_no`, using partition pruning on `volume_no`."""
    volume_no = (page_no - 1) // PAGES_PER_VOLUME + 1
    pages = spark.read.parquet(export_location).filter(F.col("volume_no") == volume_no)
    return (
        pages.filter(F.col("page_no") == page_no).drop("volume_no").orderBy("line_no")
    )


def _write_batches(
    staged: DataFrame, workspace: Workspace, batch_size: int
) -> tuple[DataFrame, int]:
    """Save the upload batches and return them with the count of rows quarantined for a null id."""
    batches = workspace.table("batches")
    _, n_missing_id = run_concurrently(
        workspace.spark,
        lambda: batches.replace(
            payloads.to_batches(get_latest_records(staged), batch_size)
        ),
        lambda: workspace.set_aside("no_id", staged.filter(F.isnull("id"))),
    )
    return batches.read(), n_missing_id


def write_requests(
    spark: SparkSession,
    staged_location: str,
    work_dir: str,
    batch_size: int = payloads.BATCH_SIZE,
) -> DataFrame:
    """Dry-run `upload_remote`: write the request bodies to the `requests` table without sending.

    Returns a manifest with each batch's row count, first and last id, byte size and SHA-256.
    """
    workspace = Workspace(spark, work_dir)
    batches, _ = _write_batches(
        read_staged(spark, staged_location), workspace, batch_size
    )
    body = F.concat(F.lit("["), F.array_join("records.payload", ","), F.lit("]"))
    requests = workspace.table("requests")
    requests.replace(
        batches.withColumn("body", body).select(
            "batch_no",
            F.size("records").alias("n_rows"),
            F.element_at("records.id", 1).alias("first_id"),
            F.element_at("records.id", -1).alias("last_id"),
            F.octet_length("body").alias("n_bytes"),
            F.sha2("body", 256).alias("sha256"),
            "body",
        )
    )
    return requests.read().drop("body")


def upload_remote(
    spark: SparkSession,
    staged_location: str,
    work_dir: str,
    send: Sender,
    rule: payloads.UploadRule = payloads.DEFAULT_POLICY,
    max_connections: int = MAX_CONNECTIONS,
) -> tuple[LoadSummary, DataFrame]:
    """Upsert the staged rows into the remote service, in JSON batches sent from the executors.

    Batches are built and saved at full parallelism, then sent by at most `max_connections` tasks.
    Only the latest row per id is sent, so out-of-order or duplicate delivery is safe. Rows with no
    id are quarantined instead of failing their batch. Returns the load summary and the `receipts`
    table, which holds each batch's status and failed ids.
    """
    workspace = Workspace(spark, work_dir)
    staged = read_staged(spark, staged_location)
    batches, n_missing_id = _write_batches(staged, workspace, rule.batch_size)
    receipts = workspace.table("receipts")
    retry_rows = rule.policy == payloads.RETRY_ROWS
    receipts.replace(send_batches(batches.coalesce(max_connections), send, retry_rows))
    totals = receipts.read().agg(F.sum("n_rows"), F.sum(F.size("failed_ids")))
    n_sent, n_rejected = totals.fillna(0).first()
    summary = LoadSummary(
        n_loaded=n_sent - n_rejected, n_failed=n_rejected + n_missing_id
    )
    workspace.write_summary("remote_upload", summary.as_dict())
    return summary, receipts.read()
