"""Upload staged rows into the stored table: upsert, partial upsert, insert-only and resumable.

Staged rows contain the flat columns, `row_no` for ordering and `load_no` for the run that staged
them. Each job takes the staged table's location, the target table, a directory for quarantined
rows and reports, and the load time used for row timestamps.
"""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime
from itertools import islice
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from recordfold.operators import merge
from recordfold.operators.shape import (
    conform_to_schema,
    with_finite_amounts,
    with_lower_case_names,
)
from recordfold.plans.checks import write_quality_report
from recordfold.schema import FLAT_COLUMNS, TIMESTAMP_COLUMNS
from recordfold.scratch import materialize
from recordfold.session import run_concurrently
from recordfold.sinks.projects import ProjectTable
from recordfold.sinks.table import CommitMetadata, count_commits, read_table
from recordfold.sinks.workspace import Workspace

LOADS_PER_PAGE = 1000

_LOAD_METRICS = ("load_no", "n_rows", "n_rejected", "n_inserted", "n_updated")


@dataclass(frozen=True)
class LoadSummary:
    """Metrics for a load: counts of loaded and failed rows, and of inserted and updated ids."""

    n_loaded: int
    n_failed: int
    n_inserted: int | None = None
    n_updated: int | None = None
    quality_passed: bool | None = None

    @property
    def success_pct(self) -> float | None:
        """The percentage of input rows that were loaded, or None if the input was empty."""
        n_total = self.n_loaded + self.n_failed
        return 100 * self.n_loaded / n_total if n_total else None

    @property
    def passed(self) -> bool:
        """False if nothing was loaded, or if a quality check ran and the table failed it."""
        return self.n_loaded > 0 and self.quality_passed is not False

    def as_dict(self) -> dict[str, Any]:
        """Return the metrics, including the success rate, omitting any that are None."""
        metrics = {**asdict(self), "success_pct": self.success_pct}
        return {name: value for name, value in metrics.items() if value is not None}


def read_staged(spark: SparkSession, location: str) -> DataFrame:
    """Read staged rows, adding `row_no` and `load_no` if missing. Fails if the table doesn't exist.

    A table staged by a full load may lack both columns. Each of its versions is a separate run, and
    its ids are unique, so any deterministic order works. Column names may be in any case, but no
    two may differ only in case.
    """
    try:
        staged = with_lower_case_names(read_table(spark, location))
    except AnalysisException as exc:
        if exc.getCondition() != "COLUMN_ALREADY_EXISTS":
            raise
        raise ValueError(f"two column names of {location} differ only in case") from exc
    load_no = F.lit(count_commits(spark, location)).cast("bigint")
    defaults = {"row_no": F.xxhash64("id"), "load_no": load_no}
    missing_columns = {
        name: value for name, value in defaults.items() if name not in staged.columns
    }
    return staged.withColumns(missing_columns)


def upsert_into(
    target: ProjectTable,
    incoming: DataFrame,
    n_rows: int,
    load_time: datetime,
    *,
    update_columns: Sequence[str] | None = None,
    facts: CommitMetadata = None,
) -> dict[str, int]:
    """Commit an upsert of at most `n_rows` rows, one per id; return `n_inserted` and `n_updated`.

    Only the buckets that the ids map to are rewritten, and their rows are not shuffled.
    """

    def apply_upsert(
        stored: DataFrame, updates: DataFrame, n_buckets: int
    ) -> DataFrame:
        rows = merge.build_upsert_rows(
            stored, updates, n_rows, load_time, update_columns, n_buckets
        )
        return rows.withColumnRenamed("action", "_action")

    actions = {"n_inserted": merge.INSERT, "n_updated": merge.UPDATE}
    counts = [
        F.count_if(F.col("_action") == actions[name]).alias(name) for name in actions
    ]
    version = target.change(incoming, n_rows, apply_upsert, facts, counts)
    return {name: version.facts[name] for name in actions}


def finalize_load(
    summary: LoadSummary,
    target: ProjectTable,
    workspace: Workspace,
    check_quality: bool = False,
) -> LoadSummary:
    """Write the load summary, first running quality checks if requested and any rows were loaded."""
    if check_quality and summary.n_loaded:
        quality = write_quality_report(target.read(), workspace)
        summary = replace(summary, quality_passed=quality.passed)
    workspace.write_summary("load", summary.as_dict())
    return summary


def _filter_null_ids(staged: DataFrame) -> DataFrame:
    return staged.filter(F.isnull("id"))


def upsert_staged(
    spark: SparkSession,
    staged_location: str,
    work_dir: str,
    target: ProjectTable,
    load_time: datetime,
    *,
    update_columns: Sequence[str] | None = None,
    insert_only_columns: Sequence[str] = (),
) -> LoadSummary:
    """Upsert the staged rows by id, in `row_no` order. Rows with a null id are quarantined.

    By default, whole rows are overwritten. If `update_columns` is set, only those columns are
    updated, and new ids are inserted with only those columns and `insert_only_columns`.
    """
    workspace = Workspace(spark, work_dir)
    staged = read_staged(spark, staged_location)
    if update_columns is None:
        incoming = merge.get_latest_records(staged)
    else:
        write_columns = dict.fromkeys([*update_columns, *insert_only_columns])
        if (
            not write_columns
            or "id" in write_columns
            or not write_columns.keys() <= set(FLAT_COLUMNS)
        ):
            raise ValueError(
                f"cannot update {list(write_columns)}: name flat columns other than id"
            )
        incoming = merge.compute_net_changes(
            staged.select("row_no", "id", *write_columns), update_columns
        )
    n_rows = staged.count()
    upsert_counts, n_failed = run_concurrently(
        spark,
        lambda: upsert_into(
            target, incoming, n_rows, load_time, update_columns=update_columns
        ),
        lambda: workspace.set_aside("no_id", _filter_null_ids(staged)),
    )
    return finalize_load(
        LoadSummary(n_rows - n_failed, n_failed, **upsert_counts), target, workspace
    )


def insert_staged(
    spark: SparkSession,
    staged_location: str,
    work_dir: str,
    target: ProjectTable,
    load_time: datetime,
) -> tuple[LoadSummary, DataFrame]:
    """Insert staged rows with new ids, leaving existing rows unchanged, then run quality checks.

    Rejected rows are quarantined with a reason. Returns the summary and all rows with `outcome`.
    """
    workspace = Workspace(spark, work_dir)
    staged = read_staged(spark, staged_location)
    classified = merge.with_insert_outcome(
        staged, target.look_up(staged, staged.count(), ["id"])
    )
    is_inserted = F.col("outcome") == merge.INSERTED
    split = workspace.triage("offered", classified, is_inserted)
    if split.n_accepted:
        timestamps = dict.fromkeys(
            TIMESTAMP_COLUMNS, merge.to_load_timestamp(load_time)
        )
        new_rows = with_finite_amounts(
            conform_to_schema(split.accepted, FLAT_COLUMNS)
        ).withColumns(timestamps)
        target.put(new_rows, split.n_accepted)
    summary = LoadSummary(
        split.n_accepted, split.n_quarantined, n_inserted=split.n_accepted
    )
    return finalize_load(summary, target, workspace, check_quality=True), split.rows


def preview_upsert(
    spark: SparkSession, staged_location: str, stored: ProjectTable
) -> DataFrame:
    """Preview the change `upsert_staged` would make for each staged id; see `merge.preview_changes`.

    Only the stored rows with those ids are fetched, and the table is not modified.
    """
    staged = read_staged(spark, staged_location)
    return merge.preview_changes(staged, stored.look_up(staged, staged.count()))


def read_upload_progress(target: ProjectTable, staged_location: str) -> DataFrame:
    """Return metrics for each load that `upload_runs` has committed from this staged table."""
    metrics_ddl = ", ".join(
        f"{name} bigint" for name in (*_LOAD_METRICS, "n_stored_before")
    )
    commits = target.recorded_facts(f"staged_location string, {metrics_ddl}")
    loads = commits.filter(F.col("staged_location") == staged_location).orderBy(
        "load_no"
    )
    return loads.selectExpr(*_LOAD_METRICS, "n_stored_before + n_inserted AS n_stored")


def _iter_loads_in_order(loads: DataFrame) -> Iterator[Row]:
    """Yield rows in ascending `load_no` order, fetching one page at a time."""
    remaining = loads
    while page := remaining.orderBy("load_no").take(LOADS_PER_PAGE):
        yield from page
        remaining = loads.filter(F.col("load_no") > page[-1].load_no)


def upload_runs(
    spark: SparkSession,
    staged_location: str,
    work_dir: str,
    target: ProjectTable,
    load_time: datetime,
    *,
    max_loads: int | None = None,
) -> DataFrame:
    """Upsert each `load_no` in order, skipping completed loads, and return the upload progress.

    A load's metrics are committed atomically with its rows, so if the job is interrupted, each load
    is either both applied and recorded, or neither. `max_loads` limits the loads per call.
    """
    workspace = Workspace(spark, work_dir)
    staged = read_staged(spark, staged_location)
    metrics = F.count("*").alias("n_rows"), F.count_if(F.isnull("id")).alias(
        "n_rejected"
    )
    load_counts = materialize(staged.groupBy("load_no").agg(*metrics), "loads")
    pending = load_counts.join(
        read_upload_progress(target, staged_location), "load_no", "left_anti"
    )
    checksum_df = load_counts.agg(F.bit_xor(F.xxhash64("load_no")))
    (loads_checksum,), n_stored = run_concurrently(
        spark, checksum_df.first, lambda: target.read().count()
    )

    # Quarantine rejected rows from all loads in one write, which a restart can then skip.
    quarantine_metadata = {"staged_location": staged_location, "loads": loads_checksum}
    latest_version = workspace.quarantine("no_id").latest()
    if latest_version is None or latest_version.facts != quarantine_metadata:
        workspace.set_aside("no_id", _filter_null_ids(staged), quarantine_metadata)

    for load in islice(_iter_loads_in_order(pending), max_loads):
        incoming = merge.get_latest_records(
            staged.filter(F.col("load_no") == load.load_no)
        )
        commit_metadata = {
            "staged_location": staged_location,
            "n_stored_before": n_stored,
            **load.asDict(),
        }
        upsert_counts = upsert_into(
            target, incoming, load.n_rows, load_time, facts=commit_metadata
        )
        n_stored += upsert_counts["n_inserted"]
    return read_upload_progress(target, staged_location)
