"""Streaming ingestion that unpacks archives as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recordfold.scratch import cached, scratch_space
from recordfold.session import run_concurrently
from recordfold.sinks.workspace import Workspace
from recordfold.sources import archives as zips
from recordfold.sources.archives import BAD_ARCHIVE, NOT_UTF8, OK
from recordfold.sources.folders import assign_archive_numbers
from recordfold.sources.pieces import SMALL_ROW_GROUP_OPTIONS
from recordfold.streaming.microbatch import (
    append_once,
    replace_once,
    start,
    with_running_totals,
)

# Output tables in the job's work directory. `MEMBERS_TABLE` also names the quarantine table.
MEMBERS_TABLE = "members"
TOTALS_TABLE = "intake_totals"
DOWNLOADS_TABLE = "downloads"


def _ingest_batch(
    workspace: Workspace, unpacked_df: DataFrame, members_df: DataFrame, batch_id: int
) -> None:
    """Write a batch's unpacked rows and update totals from `members_df` (one row per member)."""
    members_table = workspace.table(MEMBERS_TABLE)
    quarantine_table = workspace.quarantine(MEMBERS_TABLE)
    totals_table = workspace.table(TOTALS_TABLE)
    group_cols = ("programme", "file_format")
    outcome = F.col("outcome")
    counts_df = members_df.groupBy(*group_cols).agg(
        F.count_if("is_first").alias("n_archives"),
        F.count_if(outcome == BAD_ARCHIVE).alias("n_bad_archives"),
        F.count_if(outcome == OK).alias("n_members"),
        F.sum(F.when(outcome == OK, F.col("n_bytes")).otherwise(0)).alias("n_bytes"),
        F.count_if(outcome == NOT_UTF8).alias("n_bad_members"),
    )
    unpacked_df = unpacked_df.drop("is_first")
    invalid_df = unpacked_df.filter(outcome.isin(BAD_ARCHIVE, NOT_UTF8))
    run_concurrently(
        workspace.spark,
        lambda: append_once(
            members_table, unpacked_df.filter(outcome == OK).drop("outcome"), batch_id
        ),
        lambda: append_once(quarantine_table, invalid_df, batch_id),
        lambda: replace_once(
            totals_table,
            with_running_totals(totals_table, counts_df, group_cols),
            batch_id,
        ),
    )


def _start_intake_from_rows(
    archives: DataFrame, work_dir: str, interval: str | None
) -> StreamingQuery:
    workspace = Workspace(archives.sparkSession, work_dir)

    def process_batch(members_df: DataFrame, batch_id: int) -> None:
        with cached(members_df):
            _ingest_batch(workspace, members_df, members_df, batch_id)

    return start(zips.unpack(archives), process_batch, workspace, interval)


def _start_intake_from_files(
    archives: DataFrame, work_dir: str, interval: str | None
) -> StreamingQuery:
    workspace = Workspace(archives.sparkSession, work_dir, SMALL_ROW_GROUP_OPTIONS)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_space(workspace.spark, "intake") as scratch:
            files_df = assign_archive_numbers(*scratch.save(batch_df), batch_id)
            parts_df = zips.unpack_in_parts(files_df, scratch.materialize)
            append_once(workspace.table(DOWNLOADS_TABLE), files_df, batch_id)
            _ingest_batch(workspace, parts_df, parts_df.filter("part_no = 1"), batch_id)

    return start(archives, process_batch, workspace, interval)


def start_archive_intake(
    archives: DataFrame, work_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append archive members to a table exactly once and maintain totals per programme and format.

    Corrupt archives and non-UTF-8 members are quarantined without failing the stream.

    Files from `folders.stream_zip_folders` may be of any size, and each is split across tasks.
    Their members are written with a `part_no` (see `archives.unpack_in_parts`), and the
    `downloads` table maps each `archive_no` to its path.
    """
    start_intake = (
        _start_intake_from_files
        if zips.is_file_backed(archives)
        else _start_intake_from_rows
    )
    return start_intake(archives, work_dir, interval)
