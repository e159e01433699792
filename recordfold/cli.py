"""Consolidate, load and validate research-grant records on Spark.

The exit status is 0 if the job succeeded, and 1 if it loaded nothing or a check failed.
"""

import argparse
import inspect
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators import csv_bundles, payloads
from recordfold.operators.stored_lists import Search
from recordfold.plans import (
    checks,
    enrichment,
    exports,
    extraction,
    intake,
    loads,
    maintenance,
    uploads,
)
from recordfold.queries import (
    bundles,
    cleaning,
    consolidation,
    feed,
    loading,
    quality,
    stored,
    streams,
)
from recordfold.session import build_session
from recordfold.sinks import remote
from recordfold.sinks.projects import ProjectTable, open_projects, get_project_table
from recordfold.sinks.table import read_table
from recordfold.sources.countries import read_countries
from recordfold.sources.folders import (
    read_file_folders,
    read_zip_folders,
    stream_zip_folders,
)
from recordfold.sources.tables import read_input, read_repartitioned, stream_input
from recordfold.streaming.archives import start_archive_intake
from recordfold.streaming.feed import (
    start_daily_completeness,
    start_feed_upsert,
    start_new_projects,
)
from recordfold.streaming.organizations import start_organization_lists

API_KEY_VARIABLE = "RECORDFOLD_API_KEY"

QUERIES = {
    name: function
    for module in (
        loading,
        bundles,
        feed,
        cleaning,
        consolidation,
        quality,
        stored,
        streams,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def _instant(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=timezone.utc)


def _labelled_folder(text: str) -> tuple[str, str]:
    programme, folder = text.split("=", maxsplit=1)
    return programme, folder


class _FolderByProgramme(argparse.Action):
    """Store PROGRAMME=FOLDER pairs as a dict, rejecting repeats that would overwrite a folder."""

    def __call__(self, parser, namespace, values, option_string=None) -> None:
        if len(folders := dict(values)) < len(values) or getattr(namespace, self.dest):
            raise argparse.ArgumentError(
                self, "give it once, with one folder for each programme"
            )
        setattr(namespace, self.dest, folders)


def _positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


_PROGRAMME_FOLDER_KWARGS = {
    "nargs": "+",
    "type": _labelled_folder,
    "action": _FolderByProgramme,
    "metavar": "PROGRAMME=FOLDER",
}
_OPTIONS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of those below",
    },
    "--input": {"required": True, "help": "folder of the input tables"},
    "--work": {
        "required": True,
        "help": "folder for staged rows, quarantine and reports",
    },
    "--target": {"required": True, "help": "the stored table to change"},
    "--start-from": {
        "help": "plain Parquet table that a new target starts as a copy of"
    },
    "--table": {"required": True, "help": "the stored table to read"},
    "--staged": {"required": True, "help": "the table of staged rows"},
    "--output": {"required": True, "help": "folder to create for the result"},
    "--load-time": {
        "type": _instant,
        "help": "ISO time, UTC unless it says; default: now",
    },
    "--zips": {
        **_PROGRAMME_FOLDER_KWARGS,
        "help": "folders of zip files to read, leading programme first",
    },
    "--files": {
        **_PROGRAMME_FOLDER_KWARGS,
        "help": "folders of unpacked files to read",
    },
    "--sources": {
        **_PROGRAMME_FOLDER_KWARGS,
        "required": True,
        "help": "zip files or folders, leading one first",
    },
    "--skip-absent": {
        "action": "store_true",
        "help": "carry on if a source's folder is absent",
    },
    "--countries": {
        "help": "Parquet table or .csv file with the columns code and country_name"
    },
    "--format": {
        "choices": ("json", "csv"),
        "default": "json",
        "help": "format of --zips",
    },
    "--test": {
        "action": "store_true",
        "help": "process everything, upload only the first rows",
    },
    "--test-rows": {
        "type": _positive,
        "default": loads.TEST_ROWS,
        "help": "default: %(default)s",
    },
    "--update": {
        "nargs": "+",
        "metavar": "COLUMN",
        "help": "overwrite only these columns",
    },
    "--on-insert": {
        "nargs": "+",
        "default": (),
        "metavar": "COLUMN",
        "help": "also set if new",
    },
    "--max-loads": {"type": _positive, "help": "stop after this many saved runs"},
    "--pattern": {
        "default": maintenance.TRIAL_ID_PATTERN,
        "help": "SQL LIKE pattern for ids",
    },
    "--page-size": {
        "type": _positive,
        "default": exports.PAGE_SIZE,
        "help": "rows per page",
    },
    "--url": {
        "help": f"address of the remote table; its key is read from {API_KEY_VARIABLE}"
    },
    "--dry-run": {
        "action": "store_true",
        "help": "write the request bodies, send none",
    },
    "--batch-size": {
        "type": _positive,
        "default": payloads.BATCH_SIZE,
        "help": "rows per request",
    },
    "--retry-rows": {
        "action": "store_true",
        "help": "send a failed batch again row by row",
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, as in '5 minutes'; default: once",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the rows as Parquet; default: print JSON lines",
    },
    "--ids": {"nargs": "+", "default": (), "metavar": "ID", "help": "project ids"},
    "--ids-from": {
        "metavar": "TABLE",
        "help": "table whose column id lists the projects",
    },
    "--id-like": {"metavar": "PATTERN", "help": "SQL LIKE pattern for ids"},
    "--acronym": {"help": "exact acronym"},
    "--status": {"help": "exact status"},
    "--framework": {"dest": "frameworkprogramme", "help": "exact framework programme"},
    "--source": {"dest": "programmesource", "help": "exact source programme"},
    "--first-start": {"type": date.fromisoformat, "help": "earliest start date"},
    "--last-start": {"type": date.fromisoformat, "help": "latest start date"},
    "--country": {
        "dest": "countries",
        "nargs": "+",
        "default": (),
        "help": "any of these codes",
    },
    "--role": {
        "dest": "roles",
        "nargs": "+",
        "default": (),
        "help": "any of these roles",
    },
    "--export": {"required": True, "help": "folder that export-pages wrote"},
    "--page": {
        "type": _positive,
        "required": True,
        "help": "number of the page, from 1",
    },
}
_FILTER_OPTIONS = (
    *("--ids", "--id-like", "--acronym", "--status", "--framework", "--source"),
    *("--first-start", "--last-start", "--country", "--role"),
)
_TARGET_OPTIONS = ("--target", "--start-from")
_UPLOAD_OPTIONS = ("--work", *_TARGET_OPTIONS, "--load-time")

# A command returns False to exit with a non-zero status.
Command = Callable[[SparkSession, Namespace], bool | None]
_COMMANDS: dict[Command, Sequence[str]] = {}


def _register_command(*options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = options
        return command

    return register


def _get_target_table(spark: SparkSession, args: Namespace) -> ProjectTable:
    return get_project_table(spark, args.target, args.start_from)


def _get_upload_args(
    spark: SparkSession, args: Namespace
) -> tuple[str, ProjectTable, datetime]:
    return (
        args.work,
        _get_target_table(spark, args),
        args.load_time or datetime.now(timezone.utc),
    )


def _archives(spark: SparkSession, args: Namespace, file_format: str) -> DataFrame:
    if args.zips:
        return read_zip_folders(spark, args.zips, file_format)
    if not args.input:
        raise SystemExit("give --input or --zips")
    return read_repartitioned(spark, args.input, "archives")


def _read_member_files(
    spark: SparkSession, args: Namespace, name_pattern: str
) -> DataFrame:
    if args.files:
        return read_file_folders(spark, args.files, name_pattern)
    if not args.input:
        raise SystemExit("give --input or --files")
    return read_repartitioned(spark, args.input, "member_files")


def _ids(spark: SparkSession, args: Namespace) -> DataFrame:
    if bool(args.ids) == bool(args.ids_from):
        raise SystemExit("give either --ids or --ids-from")
    if args.ids_from:
        return read_table(spark, args.ids_from)
    return spark.createDataFrame(pa.table({"id": args.ids}))


def _write_output(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
        return
    json_col = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    for (line,) in df.select(json_col).toLocalIterator():
        print(line)


@_register_command(
    "--input", *_UPLOAD_OPTIONS, "--zips", "--countries", "--test", "--test-rows"
)
def load_json(spark: SparkSession, args: Namespace) -> bool:
    """Load zipped JSON bundles into the stored table."""
    return loads.load_json_archives(
        spark,
        args.input,
        *_get_upload_args(spark, args),
        archives=_archives(spark, args, "json"),
        countries=read_countries(spark, args.input, args.countries),
        test_mode=args.test,
        test_rows=args.test_rows,
    ).passed


@_register_command("--sources", "--skip-absent", "--countries", *_UPLOAD_OPTIONS)
def load_sources(spark: SparkSession, args: Namespace) -> bool:
    """Load folders of zipped JSON bundles, check quality, and report results per source."""
    countries_df = read_countries(spark, None, args.countries)
    summary, report_df = loads.load_source_folders(
        spark,
        args.sources,
        countries_df,
        *_get_upload_args(spark, args),
        skip_absent=args.skip_absent,
    )
    report_df.show(len(args.sources), truncate=False)
    return summary.passed


@_register_command("--input", *_UPLOAD_OPTIONS, "--zips")
def load_csv(spark: SparkSession, args: Namespace) -> bool:
    """Load zipped semicolon-delimited CSV bundles into the stored table."""
    archives_df = _archives(spark, args, "csv")
    return loads.load_csv_archives(
        spark, args.input, *_get_upload_args(spark, args), archives=archives_df
    ).passed


@_register_command("--sources", "--output")
def extract_release(spark: SparkSession, args: Namespace) -> bool:
    """Extract large zip archives of JSON files into the six raw tables of a release."""
    return extraction.extract_release(spark, args.sources, args.output) > 0


@_register_command("--input", *_UPLOAD_OPTIONS, "--test", "--test-rows")
def load_release(spark: SparkSession, args: Namespace) -> bool:
    """Load the extracted raw tables and check quality, resuming any interrupted run."""
    args.load_time = args.load_time or loads.get_unfinished_load_time(
        spark, args.input, args.work
    )
    summary, _ = loads.load_release(
        spark,
        args.input,
        *_get_upload_args(spark, args),
        test_mode=args.test,
        test_rows=args.test_rows,
    )
    return summary.passed


@_register_command("--staged", *_UPLOAD_OPTIONS, "--update", "--on-insert")
def upsert(spark: SparkSession, args: Namespace) -> bool:
    """Upsert staged rows by id."""
    return uploads.upsert_staged(
        spark,
        args.staged,
        *_get_upload_args(spark, args),
        update_columns=args.update,
        insert_only_columns=args.on_insert,
    ).passed


@_register_command("--staged", "--table", "--save")
def preview_upsert(spark: SparkSession, args: Namespace) -> None:
    """Show what an upsert would do to each project, and how many values it would erase."""
    _write_output(
        uploads.preview_upsert(spark, args.staged, open_projects(spark, args.table)),
        args,
    )


@_register_command("--staged", *_UPLOAD_OPTIONS)
def insert(spark: SparkSession, args: Namespace) -> bool:
    """Insert the staged rows that have new ids, and check quality."""
    summary, _ = uploads.insert_staged(
        spark, args.staged, *_get_upload_args(spark, args)
    )
    return summary.passed


@_register_command("--staged", *_UPLOAD_OPTIONS, "--max-loads")
def upload_runs(spark: SparkSession, args: Namespace) -> None:
    """Upsert the saved runs sequentially, skipping those already completed."""
    uploads.upload_runs(
        spark, args.staged, *_get_upload_args(spark, args), max_loads=args.max_loads
    ).show()


@_register_command(
    "--staged", "--work", "--url", "--dry-run", "--batch-size", "--retry-rows"
)
def upload_remote(spark: SparkSession, args: Namespace) -> bool:
    """Upsert staged rows into a REST table service."""
    if args.dry_run:
        exports.write_requests(spark, args.staged, args.work, args.batch_size).show()
        return True
    api_key = os.environ.get(API_KEY_VARIABLE)
    if not (args.url and api_key):
        raise SystemExit(
            f"give --url and set {API_KEY_VARIABLE}, or ask for a --dry-run"
        )
    client = remote.RestTable(args.url, api_key)
    on_failure = payloads.RETRY_ROWS if args.retry_rows else payloads.SKIP_BATCH
    upload_policy = payloads.UploadRule(args.batch_size, on_failure)
    summary, _ = exports.upload_remote(
        spark, args.staged, args.work, client, upload_policy
    )
    return summary.passed


@_register_command("--table", "--work")
def check_quality(spark: SparkSession, args: Namespace) -> bool:
    """Score the stored table's completeness; fail if it is below the threshold."""
    return checks.check_quality(spark, args.table, args.work).passed


@_register_command("--table", "--work")
def verify_production(spark: SparkSession, args: Namespace) -> bool:
    """Verify that the stored table has the expected columns and is not empty."""
    return checks.verify_production(spark, args.table, args.work).passed


@_register_command("--table", "--work")
def verify_schema(spark: SparkSession, args: Namespace) -> bool:
    """Compare the stored columns with those that the legacy load expects."""
    return checks.verify_schema(spark, args.table, args.work).passed


@_register_command("--table", *_FILTER_OPTIONS, "--save")
def search(spark: SparkSession, args: Namespace) -> None:
    """Find the stored projects that match all of the given filters."""
    project_filter = Search(
        **{field.name: getattr(args, field.name) for field in fields(Search)}
    )
    _write_output(open_projects(spark, args.table).find(project_filter), args)


@_register_command("--table", "--ids", "--ids-from", "--save")
def look_up(spark: SparkSession, args: Namespace) -> None:
    """Fetch stored projects by id, and report the ids that are not found."""
    _write_output(
        maintenance.look_up_ids(open_projects(spark, args.table), _ids(spark, args)),
        args,
    )


@_register_command(*_TARGET_OPTIONS, "--work", "--ids", "--ids-from")
def delete_ids(spark: SparkSession, args: Namespace) -> None:
    """Delete stored projects by id."""
    maintenance.delete_ids(_get_target_table(spark, args), args.work, _ids(spark, args))


@_register_command(*_TARGET_OPTIONS, "--work", "--pattern")
def delete_matching(spark: SparkSession, args: Namespace) -> None:
    """Delete the stored rows whose id matches a pattern (trial rows by default)."""
    maintenance.delete_matching(_get_target_table(spark, args), args.work, args.pattern)


@_register_command("--input", *_TARGET_OPTIONS, "--work")
def delete_unlisted(spark: SparkSession, args: Namespace) -> None:
    """Delete the stored projects that are no longer in the current release."""
    maintenance.delete_unlisted(
        spark, args.input, args.work, _get_target_table(spark, args)
    )


@_register_command(*_TARGET_OPTIONS)
def lay_out(spark: SparkSession, args: Namespace) -> None:
    """Bucket and sort the stored table to reduce I/O for lookups and updates."""
    maintenance.lay_out(_get_target_table(spark, args))


@_register_command(*_TARGET_OPTIONS)
def index(spark: SparkSession, args: Namespace) -> None:
    """Build and maintain a table index on acronym, status, framework, country and role."""
    _get_target_table(spark, args).update_index()


@_register_command(*_TARGET_OPTIONS, "--work")
def migrate(spark: SparkSession, args: Namespace) -> None:
    """Migrate a stored table from the legacy layout to the current one."""
    maintenance.migrate_layout(_get_target_table(spark, args), args.work)


@_register_command("--input", *_TARGET_OPTIONS, "--load-time")
def backfill_countries(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing country names from the stored country codes."""
    load_time = args.load_time or datetime.now(timezone.utc)
    maintenance.backfill_country_names(
        spark, args.input, _get_target_table(spark, args), load_time
    )


@_register_command("--staged", "--output")
def export_payloads(spark: SparkSession, args: Namespace) -> None:
    """Write staged rows as JSON records, one folder per saved run."""
    exports.export_payloads(spark, args.staged, args.output)


@_register_command("--table", "--output", "--page-size")
def export_pages(spark: SparkSession, args: Namespace) -> None:
    """Export the stored table as numbered pages."""
    exports.export_pages(spark, args.table, args.output, args.page_size)


@_register_command("--export", "--page", "--save")
def fetch_page(spark: SparkSession, args: Namespace) -> None:
    """Fetch one page of an export."""
    _write_output(exports.fetch_page(spark, args.export, args.page), args)


@_register_command("--input", "--work", "--zips", "--format")
def unpack(spark: SparkSession, args: Namespace) -> None:
    """Unpack archives into a table of member files."""
    intake.unpack_archives(_archives(spark, args, args.format), args.work)


@_register_command("--input", "--work", "--output", "--files")
def read_json(spark: SparkSession, args: Namespace) -> None:
    """Parse JSON files and write their records as a table."""
    intake.read_json_records(
        _read_member_files(spark, args, "%.json"), args.work
    ).write.parquet(args.output)


@_register_command("--input", "--work", "--output", "--files")
def read_csv(spark: SparkSession, args: Namespace) -> None:
    """Parse delimited project files and write their records as a table."""
    files_df = _read_member_files(spark, args, csv_bundles.MAIN_FILE)
    intake.append_csv_projects(files_df, args.work).write.parquet(args.output)


@_register_command("--input", "--work")
def validate_feed(spark: SparkSession, args: Namespace) -> None:
    """Split the feed into valid and rejected records."""
    intake.validate_feed(read_input(spark, args.input, "project_feed"), args.work)


@_register_command("--input", "--work", "--zips")
def discover_mapping(spark: SparkSession, args: Namespace) -> None:
    """Report which expected source fields occur in the JSON archives."""
    intake.discover_field_mapping(_archives(spark, args, "json"), args.work)


@_register_command("--table", "--work")
def suggest_labels(spark: SparkSession, args: Namespace) -> None:
    """Suggest a science label for each stored project."""
    enrichment.suggest_science_labels(spark, args.table, args.work)


@_register_command("--table", "--work")
def estimate_costs(spark: SparkSession, args: Namespace) -> None:
    """Estimate the total cost of each stored project."""
    enrichment.estimate_total_costs(spark, args.table, args.work)


@_register_command("--input", *_UPLOAD_OPTIONS, "--every")
def stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Stream upserts from the feed into the stored table."""
    feed_df = stream_input(spark, args.input, "project_feed")
    countries_df = read_input(spark, args.input, "countries")
    start_feed_upsert(
        feed_df,
        countries_df,
        args.work,
        _get_target_table(spark, args),
        args.load_time,
        args.every,
    ).awaitTermination()


@_register_command("--input", "--work", "--every")
def stream_completeness(spark: SparkSession, args: Namespace) -> None:
    """Maintain daily completeness metrics for the feed."""
    feed_df = stream_input(spark, args.input, "project_feed")
    start_daily_completeness(feed_df, args.work, args.every).awaitTermination()


@_register_command("--input", "--table", "--work", "--every")
def stream_new_projects(spark: SparkSession, args: Namespace) -> None:
    """Emit deduplicated feed projects that are not in the stored table."""
    feed_df = stream_input(spark, args.input, "project_feed")
    existing_projects = open_projects(spark, args.table)
    start_new_projects(
        feed_df, existing_projects, args.work, args.every
    ).awaitTermination()


@_register_command("--input", "--work", "--zips", "--format", "--every")
def stream_archives(spark: SparkSession, args: Namespace) -> None:
    """Unpack archives as they arrive in the input table or in folders of zip files."""
    if args.zips:
        archives_df = stream_zip_folders(spark, args.zips, args.format)
    elif args.input:
        archives_df = stream_input(spark, args.input, "archives")
    else:
        raise SystemExit("give --input or --zips")
    start_archive_intake(archives_df, args.work, args.every).awaitTermination()


@_register_command("--input", "--work", "--every")
def stream_organizations(spark: SparkSession, args: Namespace) -> None:
    """Keep each project's organization lists up to date."""
    organizations_df = stream_input(spark, args.input, "raw_organizations")
    start_organization_lists(organizations_df, args.work, args.every).awaitTermination()


@_register_command("name", "--input", "--output")
def query(spark: SparkSession, args: Namespace) -> None:
    """Write the result of a named query as Parquet. The input is never modified."""
    QUERIES[args.name](spark, args.input).write.parquet(args.output)


def _describe_queries() -> str:
    descriptions = (
        f"  {name}\n      {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in QUERIES.items()
    )
    return "\n".join(["queries:", *sorted(descriptions)])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="recordfold", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            epilog=_describe_queries() if command is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(run=command)
        for option in options:
            argument = subparser.add_argument(option, **_OPTIONS[option])
            if option == "--input" and ("--zips" in options or "--files" in options):
                argument.required = False
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the job specified by the arguments and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("recordfold").setLevel(logging.INFO)
    passed = args.run(spark or build_session(f"recordfold {args.job}"), args)
    return 1 if passed is False else 0
