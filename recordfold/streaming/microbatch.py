"""Exactly-once building blocks for streams that write to a `Table`.

Streaming state lives in Spark's state store, so a batch touches only its own keys. After a
restart, Spark replays the unfinished batch with the same id. Each commit records its batch id,
which makes table writes idempotent. A job's checkpoint and its tables must therefore stay in
sync, and are stored in the same work directory.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordfold.scratch import scratch_space
from recordfold.sinks.table import Table
from recordfold.sinks.workspace import Workspace

# Number of rows a task pre-aggregates at a time before the shuffle to the stateful operator.
ROWS_PER_MERGE = 200_000

BatchHandler = Callable[[DataFrame, int], None]


def start(
    stream_df: DataFrame,
    handler: BatchHandler,
    workspace: Workspace,
    interval: str | None,
) -> StreamingQuery:
    """Start a query that calls `handler` on each batch, resuming from the workspace's checkpoint.

    With an `interval` such as '5 minutes' the query keeps running; otherwise it stops after
    processing all available data.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(handler)
        .option("checkpointLocation", workspace.progress_folder)
        .trigger(**trigger)
        .start()
    )


def with_materialized_batch(
    spark: SparkSession, handler: Callable[[DataFrame, int, int], None]
) -> BatchHandler:
    """Wrap `handler` to receive each batch materialized in scratch space, its row count and its id.

    State advances only if a batch is fully computed, even one already committed to the tables
    before a restart. Reading the rows back in `spark` also re-enables adaptive query execution.
    """

    def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(spark, "batch") as scratch:
            handler(*scratch.save(batch_df), batch_id)

    return materialize_and_process


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether the batch is still uncommitted. If so, its commit must record `batch_id`."""
    latest = table.latest()
    if latest and latest.facts["batch_id"] > batch_id:
        raise RuntimeError(
            f"{table.path} is ahead of the stream, whose saved progress is lost"
        )
    return latest is None or latest.facts["batch_id"] < batch_id


def append_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Append `df` to the table unless the batch is already committed."""
    if is_new_batch(table, batch_id):
        table.append(df, {"batch_id": batch_id})


def replace_once(table: Table, df: DataFrame, batch_id: int) -> None:
    """Overwrite a small table with `df` unless the batch is already committed."""
    if is_new_batch(table, batch_id):
        table.replace(df, {"batch_id": batch_id})


def with_running_totals(
    table: Table, increments_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return the totals from a small table of counts plus a batch's counts, summed per group."""
    if not table.exists():
        return increments_df
    sum_exprs = [
        F.sum(name).alias(name) for name in increments_df.drop(*group_cols).columns
    ]
    previous_df = table.read().select(increments_df.columns)
    return increments_df.union(previous_df).groupBy(*group_cols).agg(*sum_exprs)


def preaggregate_partitions(
    stream_df: DataFrame, aggregations: Mapping[str, str]
) -> DataFrame:
    """Aggregate columns map-side with 'first', 'min' or 'sum', grouping by all other columns.

    Spark shuffles every row to the task that holds its key's state. Pre-aggregating limits skew,
    as each task then sends only a few rows for a hot key.
    """
    columns = stream_df.columns
    group_cols = [name for name in columns if name not in aggregations]

    def aggregate_batches(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(batches).group_by(group_cols, use_threads=False)
        result_cols = [
            f"{name}_{aggregations[name]}" if name in aggregations else name
            for name in columns
        ]
        aggregated = grouped.aggregate(list(aggregations.items())).select(result_cols)
        return aggregated.rename_columns(columns).to_batches()

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= ROWS_PER_MERGE:
                yield from aggregate_batches(buffer)
                buffer = []
        yield from aggregate_batches(buffer) if buffer else ()

    return stream_df.mapInArrow(aggregate_partition, stream_df.schema.toNullable())


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, from the first batch that contains it. No watermark is used."""
    aggregations = dict.fromkeys(stream_df.drop(key).columns, "first")
    return preaggregate_partitions(stream_df, aggregations).dropDuplicates([key])
