"""Validate the stored table against its expected schema and source release."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.coerce import coerce_field
from recordfold.functions.expressions import typed_literal
from recordfold.functions.lists import PIPE
from recordfold.operators.completeness import value_counts
from recordfold.operators.consolidate import deduplicate_projects, with_ids
from recordfold.operators.shape import conform_to_schema
from recordfold.schema import FLAT_COLUMNS, PROJECT_FIELDS, TIMESTAMP_COLUMNS

# `org_country_names` is optional because it was added after the table went into production.
PRODUCTION_COLUMNS = tuple(name for name in FLAT_COLUMNS if name != "org_country_names")
LEGACY_COLUMNS = (
    *PROJECT_FIELDS,
    "org_names",
    "coordinator_names",
    "org_countries",
    "topics_codes",
    "topics_desc",
    "euroscivoc_labels",
    "euroscivoc_codes",
    "project_urls",
    "programmesource",
)
ORGANIZATION_LISTS = (
    "org_names",
    "roles",
    "organization_urls",
    "contact_forms",
    "cities",
)


class SchemaDrift(NamedTuple):
    """A table's missing and unexpected columns. Audit timestamps never count as unexpected."""

    missing: list[str]
    extra: list[str]


def detect_schema_drift(df: DataFrame, expected: Sequence[str]) -> SchemaDrift:
    """Compare the table's lowercased column names with the expected ones."""
    actual = [name.lower() for name in df.columns]
    return SchemaDrift(
        missing=[name for name in expected if name not in actual],
        extra=[name for name in actual if name not in (*expected, *TIMESTAMP_COLUMNS)],
    )


def describe_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return the state, position, data type and null count of each actual or expected column."""

    def classify_column(name: str) -> str:
        if name in expected:
            return "present"
        return "stamp" if name in TIMESTAMP_COLUMNS else "extra"

    column_metadata = [
        {
            "column_name": name.lower(),
            "state": classify_column(name.lower()),
            "ordinal": i,
            "data_type": dtype,
        }
        for i, (name, dtype) in enumerate(df.dtypes, start=1)
    ] + [
        {"column_name": name, "state": "missing"}
        for name in detect_schema_drift(df, expected).missing
    ]
    ddl = "array<struct<column_name: string, state: string, ordinal: int, data_type: string>>"

    # Rename by position to handle any column names, even two that differ only in case.
    by_position = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    null_counts = F.array(*(F.count_if(F.isnull(name)) for name in by_position.columns))
    return (
        by_position.agg(null_counts.alias("nulls"))
        .select("nulls", F.inline(typed_literal(column_metadata, ddl)))
        .withColumn("n_null", F.get("nulls", F.col("ordinal") - 1))
        .drop("nulls")
    )


def run_production_checks(stored: DataFrame) -> DataFrame:
    """Return post-load check results, one row per `check_name` and `item`, and the overall result."""

    def build_check(
        name: str, item: str, n: Column | int | None, passed: Column | bool | None
    ) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            F.lit(item).alias("item"),
            F.lit(n).cast("bigint").alias("n"),
            F.lit(passed).cast("boolean").alias("passed"),
        )

    n_missing = len(detect_schema_drift(stored, PRODUCTION_COLUMNS).missing)
    has_rows = F.count("*") > 0
    checks = F.array(
        build_check("missing_columns", "all", n_missing, n_missing == 0),
        build_check("rows", "all", F.count("*"), has_rows),
        *(
            build_check("not_null", name, F.count(name), None)
            for name in ORGANIZATION_LISTS
        ),
        *(
            build_check(
                "multi_value", name, F.count_if(F.col(name).contains(PIPE)), None
            )
            for name in ORGANIZATION_LISTS
        ),
        build_check("verdict", "all", None, has_rows & F.lit(n_missing == 0)),
    )
    totals = conform_to_schema(stored, ORGANIZATION_LISTS).agg(checks.alias("checks"))
    framework_counts = value_counts(stored, ["frameworkprogramme"]).select(
        F.lit("framework").alias("check_name"), "item", "n"
    )
    return totals.select(F.inline_outer("checks")).unionByName(
        framework_counts, allowMissingColumns=True
    )


def reconcile(projects: DataFrame, stored: DataFrame) -> DataFrame:
    """Return ids that are 'missing' from the table, 'unlisted' in the release, or 'outdated'."""
    source = deduplicate_projects(with_ids(projects)).select(
        F.col("stored_id").alias("id"),
        coerce_field("contentupdatedate").alias("source_date"),
        F.lit(True).alias("is_listed"),
    )
    target = stored.select(
        "id",
        F.col("contentupdatedate").alias("stored_date"),
        F.lit(True).alias("is_stored"),
    )
    source_date = F.col("source_date")
    stored_date = F.col("stored_date")
    is_outdated = F.isnotnull(source_date) & (
        F.isnull(stored_date) | (stored_date < source_date)
    )
    finding = (
        F.when(F.isnull("is_stored"), "missing")
        .when(F.isnull("is_listed"), "unlisted")
        .when(is_outdated, "outdated")
    )
    return (
        source.join(target, "id", "full")
        .select("id", finding.alias("finding"), source_date, stored_date)
        .filter(F.isnotnull("finding"))
    )
