"""Gapless row numbering without sorting an entire table or group in a single task."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.functions.expressions import typed_literal
from recordfold.operators.sampling import uniform_sample

ROWS_PER_SLICE = 250_000
# Slice sizes vary, so assign several to each task to reduce skew.
SLICES_PER_TASK = 8
# Caps the size of the query plan, which embeds one boundary value per slice.
MAX_SLICES = 200_000


def assign_range_slice(df: DataFrame, order_column: str) -> Column:
    """Return the index of each row's range slice, with boundaries sampled from `order_column`."""
    n_rows = df.count()
    n_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_boundaries = min(
        MAX_SLICES, max(SLICES_PER_TASK * n_tasks, math.ceil(n_rows / ROWS_PER_SLICE))
    )
    sample = uniform_sample(
        df.select(order_column), order_column, n_boundaries, n_rows
    ).collect()
    boundaries = typed_literal(
        sorted(row[order_column] for row in sample),
        f"array<{df.schema[order_column].dataType.simpleString()}>",
    )

    def binary_search_step(low: Column, step: Column) -> Column:
        return F.when(
            F.get(boundaries, low + step - 1) <= F.col(order_column), low + step
        ).otherwise(low)

    steps = [2**power for power in reversed(range(len(sample).bit_length()))]
    return F.aggregate(typed_literal(steps, "array<int>"), F.lit(0), binary_search_step)


def _with_offset(
    df: DataFrame, slice_counts_df: DataFrame, partition_by: Sequence[str]
) -> DataFrame:
    """Add `_offset`, the total row count of the preceding slices in the row's group.

    Each group has at most MAX_SLICES + 1 slices. Without `partition_by`, the offsets are embedded
    in the query plan as a literal.
    """
    if not partition_by:
        counts = dict(slice_counts_df.collect())
        ordered_counts = (
            counts.get(slice_index, 0) for slice_index in range(max(counts, default=0))
        )
        offsets = typed_literal(
            list(accumulate(ordered_counts, initial=0)), "array<bigint>"
        )
        return df.withColumn("_offset", F.get(offsets, "_slice"))
    running_total = F.sum("count").over(
        Window.partitionBy(*partition_by).orderBy("_slice")
    )
    offsets_df = slice_counts_df.select(
        *partition_by, "_slice", (running_total - F.col("count")).alias("_offset")
    )
    return df.join(offsets_df, [*partition_by, "_slice"], "left")


def with_row_number(
    df: DataFrame,
    order_column: str,
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number per `partition_by` group, ordered by `order_column`.

    `order_column` must be a unique numeric or string column, and none of these columns may be
    null. Rows are split into range slices, numbered within each slice and offset by the row count
    of the preceding slices. Full rows are shuffled once; the other passes read only `order_column`
    and the `partition_by` columns.
    """
    slice_keys = [*partition_by, "_slice"]
    sliced_df = df.withColumn("_slice", assign_range_slice(df, order_column))
    local_row_number = F.row_number().over(
        Window.partitionBy(slice_keys).orderBy(order_column)
    )
    slice_counts_df = sliced_df.groupBy(slice_keys).count()
    numbered_df = _with_offset(
        sliced_df.withColumn("_place", local_row_number), slice_counts_df, partition_by
    )
    return numbered_df.select(
        *df.columns, (F.col("_offset") + F.col("_place")).alias(name)
    )


def get_batch_number(position: Column, batch_size: Column | int) -> Column:
    """Return the 1-based batch number of a row position, with `batch_size` rows per batch."""
    return F.floor((position - 1) / batch_size) + 1
