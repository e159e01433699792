"""Serialize staged rows to JSON and group them into upload batches."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.coerce import non_finite_to_null
from recordfold.functions.expressions import typed_literal
from recordfold.operators.numbering import get_batch_number, with_row_number
from recordfold.operators.shape import flat_columns_of, with_finite_amounts
from recordfold.schema import AMOUNT_FIELDS, TEXT_COLUMNS

BATCH_SIZE = 50
MAX_REQUEST_BYTES = 5 << 20
MAX_VALUE_BYTES = 1 << 20

SKIP_BATCH = "skip_batch"
RETRY_ROWS = "retry_rows"


class UploadRule(NamedTuple):
    """Batch size and failure handling: skip a failed batch or retry it row by row."""

    batch_size: int
    policy: str


DEFAULT_POLICY = UploadRule(BATCH_SIZE, SKIP_BATCH)
UPLOAD_POLICIES = (
    UploadRule(25, RETRY_ROWS),
    DEFAULT_POLICY,
    UploadRule(1000, SKIP_BATCH),
)


def with_payload(staged_df: DataFrame) -> DataFrame:
    """Add the flat columns as a strict JSON `payload`, keeping nulls to clear existing values."""
    payload = F.to_json(
        F.struct(*flat_columns_of(staged_df)), {"ignoreNullFields": "false"}
    )
    return with_finite_amounts(staged_df).withColumn("payload", payload)


def find_invalid_values(staged_df: DataFrame) -> DataFrame:
    """Return one row per value that cannot be uploaded as is, with its `column_name` and `fault`.

    `fault` is 'missing' for ids, 'nul_character' or 'oversize' for strings, and 'not_finite' for
    amounts.
    """

    def validate_column(name: str) -> Column:
        value = F.col(name)
        if name in AMOUNT_FIELDS:
            return F.when(
                F.isnotnull(value) & F.isnull(non_finite_to_null(value)), "not_finite"
            )
        error_code = F.when(value.contains("\0"), "nul_character").when(
            F.octet_length(value) > MAX_VALUE_BYTES, "oversize"
        )
        return (
            error_code.when(F.isnull(value), "missing") if name == "id" else error_code
        )

    row_keys = ["load_no", "row_no"]
    errors_df = staged_df.select(
        *row_keys,
        *(validate_column(c).alias(c) for c in (*TEXT_COLUMNS, *AMOUNT_FIELDS))
    )
    return errors_df.unpivot(row_keys, None, "column_name", "fault").filter(
        F.isnotnull("fault")
    )


def measure_batches(
    staged_df: DataFrame,
    batch_size: int = BATCH_SIZE,
    max_bytes: int = MAX_REQUEST_BYTES,
) -> DataFrame:
    """Return the text and JSON byte sizes and the largest row for each batch of each load."""
    row_sizes_df = with_payload(staged_df).select(
        "load_no",
        "row_no",
        F.octet_length(F.concat_ws("", *TEXT_COLUMNS)).alias("weight"),
        F.octet_length("payload").alias("payload_bytes"),
    )
    batch_no = get_batch_number(F.col("position"), batch_size).alias("batch_no")
    # Add one byte per record for the comma or closing bracket, plus one for the opening bracket.
    json_bytes = F.sum("payload_bytes") + F.count("*") + 1
    return (
        with_row_number(row_sizes_df, "row_no", ["load_no"])
        .groupBy("load_no", batch_no)
        .agg(
            F.count("*").cast("int").alias("n_rows"),
            F.sum("weight").alias("text_bytes"),
            F.min(F.struct(-F.col("weight"), "row_no"))["row_no"].alias(
                "heaviest_row_no"
            ),
            json_bytes.alias("json_bytes"),
            (json_bytes > max_bytes).alias("oversize"),
        )
    )


def simulate_batch_failures(
    staged_df: DataFrame, policies: Sequence[UploadRule] = UPLOAD_POLICIES
) -> DataFrame:
    """Count successful and failed rows per load and policy, assuming a null id fails its batch."""
    flagged_df = staged_df.select("load_no", "row_no", F.isnull("id").alias("is_bad"))
    policies_ddl = "array<struct<batch_size: int, policy: string>>"
    exploded_policies = F.inline(
        typed_literal([policy._asdict() for policy in policies], policies_ddl)
    )
    group_columns = ["load_no", "batch_size", "policy"]
    batches_df = (
        with_row_number(flagged_df, "row_no", ["load_no"])
        .select("*", exploded_policies)
        .groupBy(
            *group_columns, get_batch_number(F.col("position"), F.col("batch_size"))
        )
        .agg(F.count("*").alias("n_rows"), F.count_if("is_bad").alias("n_bad"))
    )
    is_failed = F.col("n_bad") > 0
    is_skipped = is_failed & (F.col("policy") == SKIP_BATCH)
    n_failed = F.when(is_skipped, F.col("n_rows")).otherwise(F.col("n_bad"))
    n_ok = F.sum("n_rows") - F.sum(n_failed)
    return batches_df.groupBy(group_columns).agg(
        F.count("*").alias("n_batches"),
        F.count_if(is_failed).alias("n_failed_batches"),
        n_ok.alias("n_ok"),
        F.sum(n_failed).alias("n_failed"),
        (100 * n_ok / F.sum("n_rows")).alias("success_pct"),
    )


def to_batches(df: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Batch rows in `row_no` order, returning `batch_no` and `records` with `id` and `payload`."""
    numbered_df = with_row_number(
        with_payload(df).select("row_no", "id", "payload"), "row_no"
    )
    records = F.sort_array(F.collect_list(F.struct("row_no", "id", "payload")))
    batch_no = get_batch_number(F.col("position"), batch_size).alias("batch_no")
    return numbered_df.groupBy(batch_no).agg(records.alias("records"))
