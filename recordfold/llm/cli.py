"""Prepare web text for training: run one operator and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recordfold.llm import queries
from recordfold.llm.fixity import audit_replicas, build_merkle_forest
from recordfold.llm.tables import read_table
from recordfold.llm.url_filter import classify_urls
from recordfold.session import build_session

TABLE_JOBS = {
    "score": queries.language_model_scores,
    "dedup-texts": queries.near_duplicate_documents,
    "judge-hosts": queries.host_quality,
    "plan-mix": queries.source_mix,
    "dedup-vectors": queries.near_duplicate_embeddings,
    "resample": queries.importance_sample,
    "extract": queries.page_texts,
    "encode": queries.encoded_documents,
    "align": queries.aligned_documents,
    "rate-links": queries.token_alignment,
    "find-runs": queries.repeating_passages,
    "fingerprint": queries.document_fingerprints,
    "fingerprint-sources": queries.source_fingerprints,
}
_RULE_SCHEMA = "host string, path string, verdict string"


def _filter_urls(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Classify each page's URL using a blocklist and host and path rules."""
    if args.rules:
        rules_df = spark.read.csv(args.rules, _RULE_SCHEMA).fillna("", ["path"])
    else:
        rules_df = spark.createDataFrame([], _RULE_SCHEMA)
    blocklist_df = spark.read.text(args.blocked).toDF("url")
    return classify_urls(read_table(spark, args.input, "pages"), blocklist_df, rules_df)


def _audit_replicas(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Find records that differ between replicas of a WARC directory."""
    return audit_replicas(
        build_merkle_forest(spark, {folder: folder for folder in args.replicas})
    )


def _run_table_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return TABLE_JOBS[args.job](spark, args.input)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per operator."""
    parser = argparse.ArgumentParser(prog="recordfold.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, handler in {
        "filter-urls": _filter_urls,
        "audit": _audit_replicas,
        **TABLE_JOBS,
    }.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=_run_table_job if name in TABLE_JOBS else handler)
        subparser.add_argument(
            "--output", required=True, help="folder to create for the result"
        )
        if handler is _audit_replicas:
            subparser.add_argument(
                "replicas", nargs="+", metavar="FOLDER", help="one per replica"
            )
        else:
            subparser.add_argument(
                "--input", required=True, help="folder of the corpus tables"
            )
        if handler is _filter_urls:
            subparser.add_argument(
                "--blocked", required=True, help="text file with one URL per line"
            )
            subparser.add_argument(
                "--rules", help="file with lines such as example.net,/en/,allow"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = build_parser().parse_args(argv)
    args.run(spark or build_session(f"recordfold {args.job}"), args).write.parquet(
        args.output
    )
