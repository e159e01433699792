"""Exact data quality profiles of the raw tables, showing what a load would drop or change."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.coerce import canonical_id, coerce_field
from recordfold.functions.text import MAX_LENGTH, has_text
from recordfold.operators.completeness import percent
from recordfold.operators.countries import resolve_country


def coercion_losses(projects_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count non-blank values coerced to null per programme and field, with the first example."""

    def check_coercion(name: str) -> Column:
        is_populated = has_text(F.col(name))
        invalid_text = F.when(is_populated & F.isnull(coerce_field(name)), F.col(name))
        return F.struct(
            F.lit(name).alias("column_name"),
            is_populated.alias("is_given"),
            invalid_text.alias("lost"),
        )

    n_populated = F.sum(F.when(F.col("is_given"), F.col("n")).otherwise(0))
    n_invalid = F.sum(F.when(F.isnotnull("lost"), F.col("n")).otherwise(0))
    # Aggregating a string forces a sort-based aggregation, so pre-aggregate the counts first.
    return (
        projects_df.select(
            "programme", "row_no", F.inline(F.array(*map(check_coercion, fields)))
        )
        .groupBy("programme", "column_name", "is_given", "lost")
        .agg(F.count("*").alias("n"), F.min("row_no").alias("row_no"))
        .groupBy("programme", "column_name")
        .agg(
            n_populated.alias("n_given"),
            n_invalid.alias("n_lost"),
            percent(n_invalid, n_populated).alias("lost_pct"),
            F.min_by("lost", F.when(F.isnotnull("lost"), F.col("row_no"))).alias(
                "example"
            ),
        )
    )


def text_anomalies(projects_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count the values that would break or bloat an upload, per programme and field."""
    text = F.col("text")
    return (
        projects_df.unpivot("programme", list(fields), "column_name", "text")
        .groupBy("programme", "column_name")
        .agg(
            F.count_if(F.isnull(text)).alias("n_null"),
            F.count_if(F.isnotnull(text) & ~has_text(text)).alias("n_blank"),
            F.count_if(text.contains("\0")).alias("n_with_nul"),
            F.count_if(text.contains("\r") | text.contains("\n")).alias("n_with_break"),
            F.count_if(F.length(text) > MAX_LENGTH).alias("n_too_long"),
            F.max(F.length(text)).cast("bigint").alias("max_chars"),
            F.max(F.octet_length(text)).cast("bigint").alias("max_bytes"),
        )
    )


def profile_child_coverage(
    projects_df: DataFrame, child_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Report project coverage and orphan row counts per programme and child table.

    Ids from all tables are counted in a single aggregation to avoid joins.
    """

    def select_ids(df: DataFrame, id_column: str, table_index: int) -> DataFrame:
        return df.select(
            "programme", F.col(id_column).alias("id"), F.lit(table_index).alias("slot")
        )

    table_indexes = {name: index for index, name in enumerate(child_dfs, start=1)}
    id_dfs = [
        select_ids(projects_df, "id", 0),
        *(
            select_ids(child_dfs[name], "projectid", i)
            for name, i in table_indexes.items()
        ),
    ]
    id_counts_df = (
        reduce(DataFrame.union, id_dfs)
        .groupBy("programme", canonical_id(F.col("id")).alias("id"))
        .agg(
            F.bool_or(F.col("slot") == 0).alias("is_listed"),
            *(
                F.count_if(F.col("slot") == index).alias(name)
                for name, index in table_indexes.items()
            ),
        )
        .unpivot(["programme", "id", "is_listed"], list(child_dfs), "child_table", "n")
    )
    has_key = F.isnotnull("id")
    project_exists = F.col("is_listed")
    child_count = F.col("n")
    n_projects = F.count_if(has_key & project_exists)
    n_covered = F.count_if(has_key & project_exists & (child_count > 0))
    return id_counts_df.groupBy("programme", "child_table").agg(
        n_projects.alias("n_projects"),
        n_covered.alias("n_covered"),
        percent(n_covered, n_projects).alias("coverage_pct"),
        F.sum(child_count).alias("n_child_rows"),
        F.sum(F.when(~has_key, child_count).otherwise(0)).alias("n_no_key"),
        F.sum(F.when(has_key & ~project_exists, child_count).otherwise(0)).alias(
            "n_orphans"
        ),
    )


def find_unknown_countries(
    organizations_df: DataFrame, countries_df: DataFrame
) -> DataFrame:
    """Return codes missing from the country lookup, with their row count and first row number."""
    country_counts_df = organizations_df.groupBy("country").agg(
        F.count("*").alias("n_rows"), F.min("row_no").alias("first_row_no")
    )
    return (
        resolve_country(country_counts_df, countries_df, F.col("country"))
        .filter(~F.col("is_known") & (F.col("country_code") != ""))
        .groupBy("country_code")
        .agg(
            F.sum("n_rows").alias("n_rows"), F.min("first_row_no").alias("first_row_no")
        )
    )
