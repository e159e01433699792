"""Full loads of a release (JSON archives, CSV archives or extracted tables) into the target table.

Each load consolidates its input to one flat row per project, writes the rows to the `staged`
table in its staging directory, and upserts from there. Invalid input is quarantined in the same
directory and does not stop the load. If no valid rows remain, the target is left unchanged and
the summary's `passed` is false.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordfold import filesystem
from recordfold.functions.text import clean_legacy_text
from recordfold.operators import csv_bundles, json_bundles
from recordfold.operators.children import CHILDREN
from recordfold.operators.consolidate import (
    RELEASE_ORDER,
    consolidate,
    filter_missing_ids,
)
from recordfold.operators.merge import INSERT, UPDATE, with_action
from recordfold.plans.uploads import LoadSummary, finalize_load, upsert_into
from recordfold.schema import FLAT_COLUMNS
from recordfold.scratch import scratch_table
from recordfold.session import run_concurrently
from recordfold.sinks.projects import ProjectTable
from recordfold.sinks.table import CommitMetadata
from recordfold.sinks.workspace import Workspace
from recordfold.sources import delimited
from recordfold.sources.archives import BAD_ARCHIVE, with_member_outcome
from recordfold.sources.countries import read_countries
from recordfold.sources.folders import read_zip_folders
from recordfold.sources.tables import read_input, read_repartitioned

log = logging.getLogger(__name__)

TEST_ROWS = 1000


@dataclass(frozen=True)
class StagingResult:
    """The staged rows, their count, and the count of rows quarantined for a missing id."""

    rows: DataFrame
    n_rows: int
    n_failed: int


def _stage(
    workspace: Workspace, rows: DataFrame, no_id: DataFrame, run: CommitMetadata = None
) -> StagingResult:
    table = workspace.table("staged")
    version, n_failed = run_concurrently(
        workspace.spark,
        lambda: table.replace(rows, run),
        lambda: workspace.set_aside("no_id", no_id, run),
    )
    return StagingResult(table.read(), version.n_rows, n_failed)


def _find_staged_checkpoint(
    workspace: Workspace, run: CommitMetadata
) -> StagingResult | None:
    """Return the completed staging result of an earlier attempt of this run, if there is one."""
    table = workspace.table("staged")
    staged_version = table.latest()
    quarantine_version = workspace.quarantine("no_id").latest()
    if (
        staged_version
        and quarantine_version
        and staged_version.facts == quarantine_version.facts == run
    ):
        log.info("uploading from the rows staged in %s", table.path)
        return StagingResult(
            table.read(), staged_version.n_rows, quarantine_version.n_rows
        )
    return None


def _limit_staged_rows(
    staged: StagingResult, order: Sequence[str], limit: int
) -> StagingResult:
    """Keep the first `limit` staged rows and add `upload_no`. Only the `order` columns are sorted."""
    numbered_keys = (
        staged.rows.select(*order)
        .orderBy(*order)
        .limit(limit)
        .withColumn("upload_no", F.row_number().over(Window.orderBy(*order)))
    )
    rows = staged.rows.join(numbered_keys, list(order))
    return StagingResult(rows, min(limit, staged.n_rows), staged.n_failed)


def _upload(
    staged: StagingResult,
    workspace: Workspace,
    target: ProjectTable,
    load_time: datetime,
) -> LoadSummary:
    upsert_metrics = {}
    if staged.n_rows:
        programme_counts = staged.rows.groupBy("programmesource").agg(
            F.count("*").alias("n_rows")
        )
        upsert_metrics, _ = run_concurrently(
            workspace.spark,
            lambda: upsert_into(target, staged.rows, staged.n_rows, load_time),
            lambda: workspace.write_report("rows_per_programme", programme_counts),
        )
    else:
        log.error("nothing to upload; %s is left as it was", target.path)
    return LoadSummary(staged.n_rows, staged.n_failed, **upsert_metrics)


def _stage_json(
    archives: DataFrame, countries: DataFrame, workspace: Workspace
) -> StagingResult:
    """Stage the archives' projects, quarantine skipped input and write the `members` manifest."""
    extracted = json_bundles.extract_records(
        json_bundles.read_archives(archives), countries
    )

    def stage_projects(records: DataFrame) -> StagingResult:
        no_id = filter_missing_ids(json_bundles.get_main_records(records))
        return _stage(
            workspace, json_bundles.consolidate_bundles(records, countries), no_id
        )

    def write_member_manifest(records: DataFrame) -> None:
        members = json_bundles.with_outcome(json_bundles.get_extracted_members(records))
        manifest = workspace.table("members")
        manifest.replace(with_member_outcome(members, "member_role", "n_records"))
        workspace.set_aside(
            "members", manifest.read().filter(F.col("outcome") != json_bundles.USED)
        )

    with scratch_table(extracted, "json-records") as rows:
        return run_concurrently(
            workspace.spark,
            lambda: stage_projects(rows),
            lambda: write_member_manifest(rows),
        )[0]


def load_json_archives(
    spark: SparkSession,
    data_dir: str | None,
    staging_dir: str,
    target: ProjectTable,
    load_time: datetime,
    *,
    archives: DataFrame | None = None,
    countries: DataFrame | None = None,
    test_mode: bool = False,
    test_rows: int = TEST_ROWS,
) -> LoadSummary:
    """Run the main load from zipped JSON bundles.

    Rows are deduplicated by id, keeping the first row from the highest-priority programme.
    `archives` (e.g. from `read_zip_folders`) and `countries` override those tables in `data_dir`.
    In test mode all rows are staged, but only the first `test_rows` are uploaded.
    """
    workspace = Workspace(spark, staging_dir)
    archives = archives or read_repartitioned(spark, data_dir, "archives")
    staged = _stage_json(
        archives, countries or read_countries(spark, data_dir), workspace
    )
    if test_mode:
        staged = _limit_staged_rows(staged, json_bundles.BUNDLE_ORDER, test_rows)
    summary = _upload(staged, workspace, target, load_time)
    return finalize_load(summary, target, workspace)


def _build_source_report(
    source_exists: Mapping[str, bool], members: DataFrame, uploaded: DataFrame
) -> DataFrame:
    is_main = F.col("member_role") == json_bundles.MAIN
    input_counts = members.groupBy(F.col("programme").alias("source")).agg(
        F.count_distinct("archive_no").alias("n_archives"),
        F.count_if(F.col("outcome") == BAD_ARCHIVE).alias("n_bad_archives"),
        F.sum(F.when(is_main, F.col("n_records"))).alias("n_records"),
    )
    upsert_counts = uploaded.groupBy("priority").agg(
        F.count_if(F.col("action") == INSERT).alias("n_inserted"),
        F.count_if(F.col("action") == UPDATE).alias("n_updated"),
    )
    priorities = count(1)
    sources = [
        (source, next(priorities) if exists else None)
        for source, exists in source_exists.items()
    ]
    count_cols = [*input_counts.columns[1:], *upsert_counts.columns[1:]]
    outcome = (
        F.when(F.isnull("priority"), "absent")
        .when(F.col("n_records") == 0, "no_data")
        .otherwise("processed")
    )
    return (
        members.sparkSession.createDataFrame(sources, "source string, priority int")
        .join(input_counts, "source", "left")
        .join(upsert_counts, "priority", "left")
        .fillna(0, count_cols)
        .select("source", outcome.alias("outcome"), *count_cols)
    )


def load_source_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    countries: DataFrame,
    staging_dir: str,
    target: ProjectTable,
    load_time: datetime,
    *,
    skip_absent: bool = False,
) -> tuple[LoadSummary, DataFrame]:
    """Run the production job: the main load from each source's zip folder, then the quality check.

    `folders` lists the highest-priority source first. Unless `skip_absent` is set, a missing folder
    fails the run before anything is written, because lower-priority sources would overwrite its
    projects. Returns the load summary and the `sources` report of per-source outcomes and counts.
    """
    source_exists = {
        source: filesystem.exists(spark, folder) for source, folder in folders.items()
    }
    if missing_sources := [
        source for source, exists in source_exists.items() if not exists
    ]:
        if not skip_absent:
            raise FileNotFoundError(
                f"the folders of the sources {missing_sources} don't exist"
            )
        log.warning("carrying on without the sources %s", missing_sources)

    workspace = Workspace(spark, staging_dir)
    stored = target.read()
    existing_folders = {
        source: folder for source, folder in folders.items() if source_exists[source]
    }
    staged = _stage_json(
        read_zip_folders(spark, existing_folders, "json"), countries, workspace
    )
    uploaded = with_action(staged.rows.select("id", "priority"), stored)
    report = _build_source_report(
        source_exists, workspace.table("members").read(), uploaded
    )
    summary = _upload(staged, workspace, target, load_time)
    summary, report = run_concurrently(
        spark,
        lambda: finalize_load(summary, target, workspace, check_quality=True),
        lambda: workspace.write_report("sources", report),
    )
    return summary, report


def load_csv_archives(
    spark: SparkSession,
    data_dir: str | None,
    staging_dir: str,
    target: ProjectTable,
    load_time: datetime,
    *,
    archives: DataFrame | None = None,
) -> LoadSummary:
    """Run the legacy load from zipped CSV bundles, keeping the last row for each id.

    These bundles do not provide four of the list columns, which keep their stored values.
    `archives` (e.g. from `read_zip_folders`) overrides the archive table in `data_dir`.
    """
    workspace = Workspace(spark, staging_dir)
    if archives is None:
        archives = read_repartitioned(spark, data_dir, "archives")
    extracted = csv_bundles.read_archives(archives)

    def stage_projects(records: DataFrame) -> StagingResult:
        no_id = filter_missing_ids(
            csv_bundles.parse_project_rows(records), clean_legacy_text
        )
        return _stage(workspace, csv_bundles.consolidate_archives(records), no_id)

    def quarantine_skipped(records: DataFrame) -> None:
        workspace.set_aside(
            "members", with_member_outcome(csv_bundles.find_skipped_files(records))
        )
        workspace.set_aside(
            "records", delimited.filter_overlong_records(records).drop("unpacked")
        )

    with scratch_table(extracted, "csv-records") as records:
        staged, _, n_input_rows = run_concurrently(
            spark,
            lambda: stage_projects(records),
            lambda: quarantine_skipped(records),
            lambda: csv_bundles.filter_project_records(records).count(),
        )
    summary = _upload(staged, workspace, target, load_time)
    # Count every row with an id as loaded, duplicates included, to match a row-by-row upsert.
    return finalize_load(
        replace(summary, n_loaded=n_input_rows - summary.n_failed), target, workspace
    )


def consolidate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extracted release in `data_dir` as flat rows, with `priority` and `row_no`."""
    return consolidate(
        read_input(spark, data_dir, "raw_projects"),
        {child: read_input(spark, data_dir, child.table) for child in CHILDREN},
        read_input(spark, data_dir, "countries"),
    )


def stage_release(
    spark: SparkSession, data_dir: str, staging_dir: str, run: CommitMetadata = None
) -> StagingResult:
    """Consolidate an extracted release and overwrite the `staged` table with the result.

    `run` identifies the load run. If that run has already finished staging, its output is
    reused.
    """
    workspace = Workspace(spark, staging_dir)
    if run and (staged := _find_staged_checkpoint(workspace, run)):
        return staged
    no_id = filter_missing_ids(read_input(spark, data_dir, "raw_projects"))
    return _stage(workspace, consolidate_release(spark, data_dir), no_id, run)


def get_unfinished_load_time(
    spark: SparkSession, data_dir: str, staging_dir: str
) -> datetime | None:
    """Return the load time of a staged but unfinished `load_release` run on this input, if any."""
    workspace = Workspace(spark, staging_dir)
    staged = workspace.table("staged").latest()
    if not staged or staged.facts.get("data_dir") != str(data_dir):
        return None
    is_finished = filesystem.exists(spark, _completion_marker_path(workspace))
    return None if is_finished else datetime.fromisoformat(staged.facts["load_time"])


def _completion_marker_path(workspace: Workspace) -> str:
    return f"{workspace.folder}/finished/{workspace.table('staged').latest().name}"


def load_release(
    spark: SparkSession,
    data_dir: str,
    staging_dir: str,
    target: ProjectTable,
    load_time: datetime,
    *,
    test_mode: bool = False,
    test_rows: int = TEST_ROWS,
) -> tuple[LoadSummary, DataFrame]:
    """Run the production reload: consolidate the extracted tables, upsert them and check quality.

    A retry with the same input and load time resumes from the staged table. In test mode all rows
    are staged, but only the first `test_rows` are uploaded (numbered in `upload_no`) and the
    quality check is skipped. Returns the load summary and the uploaded rows with their `action`.
    """
    run = {"data_dir": str(data_dir), "load_time": load_time.isoformat()}
    staged = stage_release(spark, data_dir, staging_dir, run)
    if test_mode:
        staged = _limit_staged_rows(staged, RELEASE_ORDER, test_rows)
    columns = ["upload_no", *FLAT_COLUMNS] if test_mode else FLAT_COLUMNS
    uploaded = with_action(staged.rows.select(*columns), target.read())
    workspace = Workspace(spark, staging_dir)
    summary = _upload(staged, workspace, target, load_time)
    summary = finalize_load(summary, target, workspace, check_quality=not test_mode)
    if not filesystem.exists(spark, marker_path := _completion_marker_path(workspace)):
        filesystem.write_text(spark, marker_path, "")
    return summary, uploaded
