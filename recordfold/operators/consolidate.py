"""Consolidate project and child rows from multiple programmes into one row per project."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.functions.coerce import canonical_id, coerce_field
from recordfold.functions.text import MAX_LENGTH, can_fill, clean_text, fill_missing
from recordfold.operators.children import (
    LEGAL_BASES,
    PROJECT_KEY,
    Child,
    extract_child_values,
    roll_up_children,
)
from recordfold.operators.dedupe import keep_first
from recordfold.operators.joins import (
    fill_missing_values,
    offered,
    with_fill_candidates,
)
from recordfold.operators.rollup import Truncation
from recordfold.operators.shape import (
    transform_columns,
    has_content,
    add_missing_columns,
    with_column_evaluated_once,
    with_typed_values,
)
from recordfold.schema import FLAT_COLUMNS, LIST_COLUMNS, TEXT_COLUMNS

# Sort by programme priority, then by position in the file.
RELEASE_ORDER = ("priority", "row_no")
# Cleaning truncates every list. Country codes must stay complete, as the names derive from them.
STORED_TRUNCATION = Truncation(set(TEXT_COLUMNS) - {"org_countries"}, MAX_LENGTH)

Cleaner = Callable[[Column], Column]


def with_ids(projects: DataFrame, clean: Cleaner = clean_text) -> DataFrame:
    """Add the raw, canonical and stored forms of the project id.

    `raw_id` is the source value. `id` becomes the canonical form, the join key for child rows.
    `stored_id` is `id` after standard text cleaning: the key of the flat table, null if blank.
    """
    renamed = projects.withColumnRenamed("id", "raw_id")
    canonical = with_column_evaluated_once(renamed, "id", canonical_id(F.col("raw_id")))
    return with_column_evaluated_once(canonical, "stored_id", clean(F.col("id")))


def filter_missing_ids(projects: DataFrame, clean: Cleaner = clean_text) -> DataFrame:
    """Return the raw project rows that cannot be stored because they have no usable id."""
    rejected = with_ids(projects, clean).filter(F.isnull("stored_id"))
    return rejected.withColumn("id", F.col("raw_id")).select(projects.columns)


def deduplicate_projects(
    projects: DataFrame, order_by: Sequence[str] = RELEASE_ORDER
) -> DataFrame:
    """Keep the first row per `stored_id`, after dropping rows with no content or no id."""
    candidates = projects.filter(has_content() & F.isnotnull("stored_id"))
    return keep_first(candidates, ["stored_id"], order_by)


def to_flat_schema(
    projects: DataFrame, extra: Sequence[str] = (), clean: Cleaner = clean_text
) -> DataFrame:
    """Cast and clean string columns to the flat schema. Requires a canonical id and `programme`."""
    typed = with_typed_values(projects).withColumn(
        "programmesource", F.col("programme")
    )
    cleaned = transform_columns(typed, TEXT_COLUMNS, clean)
    return add_missing_columns(cleaned, LIST_COLUMNS).select(*FLAT_COLUMNS, *extra)


def consolidate(
    projects: DataFrame, children: Mapping[Child, DataFrame], countries: DataFrame
) -> DataFrame:
    """Build the flat table for a release, including each row's `priority` and `row_no`.

    Child rows do not affect which duplicate is kept, so projects are deduplicated first. Only the
    remaining rows are joined and cleaned, and the join is one-to-one.
    """
    deduplicated = add_missing_columns(
        deduplicate_projects(with_ids(projects)), LIST_COLUMNS
    )
    child_lists = roll_up_children(children, countries, STORED_TRUNCATION)
    filled = fill_missing_values(
        deduplicated, child_lists, PROJECT_KEY, one_to_one=True
    )
    return to_flat_schema(filled, RELEASE_ORDER)


def fill_legal_basis(projects: DataFrame, legal_bases: DataFrame) -> DataFrame:
    """Return each project row's legal basis, filled from its first legal-basis row if missing."""
    df = projects.select(
        "row_no", "programme", coerce_field("id").alias("id"), "legalbasis"
    )
    first_rows = keep_first(
        extract_child_values({LEGAL_BASES: legal_bases}), PROJECT_KEY, ["row_no"]
    )
    existing = F.col("legalbasis")
    candidate = offered("legalbasis")
    return with_fill_candidates(df, first_rows.drop("row_no"), PROJECT_KEY).select(
        "row_no",
        "id",
        candidate.alias("child_legalbasis"),
        fill_missing(existing, candidate).alias("legalbasis"),
        can_fill(existing, candidate).alias("was_filled"),
    )


def deduplicate_by_priority(projects: DataFrame) -> DataFrame:
    """Return the row the main load keeps per id and its candidate count. Null ids form one group."""
    first_row = F.min(F.struct(*RELEASE_ORDER, "programme", "title"))
    return (
        with_ids(projects.filter(has_content()))
        .groupBy(F.col("stored_id").alias("id"))
        .agg(first_row.alias("first"), F.count("*").alias("n_candidates"))
        .select("first.row_no", "id", "first.programme", "first.title", "n_candidates")
    )


def deduplicate_last_write_wins(projects: DataFrame) -> DataFrame:
    """Return the row left per id after upserting all rows in order, with overwrite details."""
    return (
        with_ids(projects)
        .filter(F.col("id") != "")
        .groupBy("id")
        .agg(
            F.max(F.struct(*RELEASE_ORDER, "programme", "title")).alias("last"),
            (F.count("*") - 1).alias("n_overwritten"),
            F.min(F.struct(*RELEASE_ORDER, "programme"))["programme"].alias(
                "first_programme"
            ),
        )
        .select(
            "id",
            "last.row_no",
            "last.programme",
            "last.title",
            "n_overwritten",
            "first_programme",
        )
    )


def compute_programme_funnel(projects: DataFrame) -> DataFrame:
    """Count rows per programme by outcome: no content, no id, kept, repeated or superseded."""
    per_id = (
        with_ids(projects)
        .withColumn("has_content", has_content())
        .withColumn("key", F.when(F.col("has_content"), F.col("stored_id")))
        .groupBy("programme", "has_content", "key")
        .agg(F.count("*").alias("n"), F.min(F.struct(*RELEASE_ORDER)).alias("first"))
    )
    # Each id now has one row per programme, so window partitions stay small even for hot keys.
    is_first = F.row_number().over(Window.partitionBy("key").orderBy("first")) == 1
    is_candidate = F.isnotnull("key")
    n = F.col("n")
    metrics = {
        "n_rows": n,
        "n_no_content": F.when(~F.col("has_content"), n),
        "n_no_id": F.when(F.col("has_content") & ~is_candidate, n),
        "n_kept": F.when(is_candidate & F.col("wins"), 1),
        "n_repeated": F.when(is_candidate & F.col("wins"), n - 1),
        "n_superseded": F.when(is_candidate & ~F.col("wins"), n),
    }
    totals = [
        F.coalesce(F.sum(expr), F.lit(0)).alias(name) for name, expr in metrics.items()
    ]
    return per_id.withColumn("wins", is_first).groupBy("programme").agg(*totals)
