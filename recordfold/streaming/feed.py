"""Streaming jobs over the feed of individual project records.

Deliveries can be duplicated and arbitrarily late, so these jobs set no watermark. Their results
are independent of arrival order, micro-batch boundaries and restarts.
"""

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordfold.functions.coerce import coerce_field
from recordfold.operators.completeness import percent
from recordfold.operators.deliveries import OK, to_flat_rows, validate_deliveries
from recordfold.operators.joins import anti_join
from recordfold.plans.uploads import upsert_into
from recordfold.scratch import scratch_space
from recordfold.session import run_concurrently
from recordfold.sinks.projects import ProjectTable
from recordfold.sinks.workspace import Workspace
from recordfold.sources.feed import parse_bodies
from recordfold.streaming.microbatch import (
    append_once,
    deduplicate_stream,
    with_materialized_batch,
    replace_once,
    start,
    with_running_totals,
)

# Output tables in the jobs' work directory.
DAILY_TABLE = "daily_completeness"
NEW_PROJECTS_TABLE = "new_projects"

_VERSION_ORDER = ("published_at", "delivery_no")
_MONITORED_FIELDS = ("startdate", "totalcost")
_SECONDS_PER_DAY = 86_400


def _track_latest_deliveries(feed_df: DataFrame) -> DataFrame:
    """Track each project's latest delivery and each rejected delivery's running count, `n_seen`.

    Valid deliveries are grouped by id, and rejected ones only with their own duplicates. Bodies
    are not kept in state.
    """
    is_ok = F.col("outcome") == OK
    grouped = validate_deliveries(feed_df).groupBy(
        "id", F.when(~is_ok, F.col("delivery_no")).alias("reject_no")
    )
    latest_version = F.max(F.struct(*_VERSION_ORDER, "outcome")).alias("leader")
    latest_df = grouped.agg(latest_version, F.count("*").alias("n_seen"))
    return latest_df.select("leader.delivery_no", "leader.outcome", "n_seen")


def _select_pending_deliveries(batch_df: DataFrame) -> DataFrame:
    """Select latest versions and first-seen rejects from a batch of deliveries and state rows."""
    value_aggs = (
        F.any_value(name, True).alias(name)
        for name in batch_df.drop("delivery_no").columns
    )
    n_copies = F.count_if(F.isnull("outcome")).alias("n_copies")
    merged_df = batch_df.groupBy("delivery_no").agg(*value_aggs, n_copies)
    is_pending = F.when(F.col("outcome") == OK, F.expr("n_copies > 0"))
    return merged_df.filter(is_pending.otherwise(F.expr("n_copies = n_seen"))).drop(
        "n_copies", "n_seen"
    )


def start_feed_upsert(
    feed_df: DataFrame,
    countries_df: DataFrame,
    work_dir: str,
    target: ProjectTable,
    load_time: datetime | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest published version of each project in the feed into the target table.

    Streaming state tracks the latest version per id, so a late or duplicate delivery never
    overwrites a newer one. Each rejected delivery is quarantined once. Rows are timestamped with
    `load_time`, which defaults to the batch's processing time. A replayed batch upserts the same
    rows again.
    """
    spark = feed_df.sparkSession
    workspace = Workspace(spark, work_dir)
    quarantine_table = workspace.quarantine("deliveries")
    is_ok = F.col("outcome") == OK

    def upsert(valid_df: DataFrame) -> None:
        if n_rows := valid_df.count():
            upsert_into(
                target, valid_df, n_rows, load_time or datetime.now(timezone.utc)
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_bodies(_select_pending_deliveries(batch_df)).withColumn(
            "body", F.when(~is_ok, F.col("body"))
        )
        with scratch_space(spark, "deliveries") as scratch:
            flat_df, _ = scratch.save(to_flat_rows(parsed_df, countries_df))
            rejected_df = flat_df.filter(~is_ok).select(*feed_df.columns, "outcome")
            run_concurrently(
                spark,
                lambda: upsert(flat_df.filter(is_ok)),
                lambda: append_once(quarantine_table, rejected_df, batch_id),
            )

    combined_df = feed_df.unionByName(
        _track_latest_deliveries(feed_df), allowMissingColumns=True
    )
    return start(combined_df, process_batch, workspace, interval)


def start_daily_completeness(
    feed_df: DataFrame, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain delivery, validity and field completeness counts per programme and UTC day."""
    workspace = Workspace(feed_df.sparkSession, work_dir)
    daily_table = workspace.table(DAILY_TABLE)
    group_cols = ("programme", "published_day")
    is_ok = F.col("outcome") == OK
    flags = {
        "n_ok": is_ok,
        **{
            f"n_with_{field}": is_ok & F.isnotnull(coerce_field(field))
            for field in _MONITORED_FIELDS
        },
    }
    utc_day = F.floor(F.unix_seconds("published_at") / _SECONDS_PER_DAY).cast("int")
    deliveries_df = validate_deliveries(feed_df, _MONITORED_FIELDS).select(
        "delivery_no",
        "programme",
        F.date_from_unix_date(utc_day).alias("published_day"),
        *(flag.alias(name) for name, flag in flags.items()),
    )

    def process_batch(batch_df: DataFrame, _n_rows: int, batch_id: int) -> None:
        measures = F.count("*").alias("n_deliveries"), *(
            F.count_if(name).alias(name) for name in flags
        )
        totals_df = with_running_totals(
            daily_table, batch_df.groupBy(*group_cols).agg(*measures), group_cols
        )
        ok_pct = percent(F.col("n_ok"), F.col("n_deliveries"))
        replace_once(daily_table, totals_df.withColumn("ok_pct", ok_pct), batch_id)

    handler = with_materialized_batch(workspace.spark, process_batch)
    return start(
        deduplicate_stream(deliveries_df, "delivery_no"), handler, workspace, interval
    )


def start_new_projects(
    feed_df: DataFrame,
    stored_table: ProjectTable,
    work_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each valid project missing from `stored_table` once, with one of its deliveries.

    Each batch looks up only first-seen ids and reads only the table buckets for those ids.
    """
    workspace = Workspace(feed_df.sparkSession, work_dir)
    new_projects_table = workspace.table(NEW_PROJECTS_TABLE)
    valid_df = (
        validate_deliveries(feed_df)
        .filter(F.col("outcome") == OK)
        .select("id", "delivery_no", "programme")
    )

    def process_batch(batch_df: DataFrame, n_rows: int, batch_id: int) -> None:
        existing_df = stored_table.look_up(batch_df, n_rows, ["id"])
        append_once(
            new_projects_table, anti_join(batch_df, existing_df, n_rows), batch_id
        )

    handler = with_materialized_batch(workspace.spark, process_batch)
    return start(deduplicate_stream(valid_df, "id"), handler, workspace, interval)
