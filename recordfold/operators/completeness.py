"""Completeness metrics for the stored table: per column, per category and overall.

Scores are kept as integer ratios until output, so ratings and ties are exact.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordfold.functions.expressions import typed_literal
from recordfold.functions.text import has_text
from recordfold.operators.sampling import uniform_sample
from recordfold.operators.shape import conform_to_schema
from recordfold.schema import FLAT_COLUMNS

# The columns to score, grouped by category.
CATEGORIES = {
    "Core Project Info": ("id", "acronym", "title", "objective", "status"),
    "Dates": ("startdate", "enddate", "contentupdatedate"),
    "Programme Info": (
        "frameworkprogramme",
        "legalbasis",
        "mastercall",
        "subcall",
        "fundingscheme",
    ),
    "Financial": ("ecmaxcontribution", "totalcost"),
    "Organizations": ("org_names", "roles", "org_countries", "cities"),
    "Contact & URLs": ("organization_urls", "contact_forms", "project_urls"),
    "Topics & Classification": (
        "topics_codes",
        "topics_desc",
        "euroscivoc_labels",
        "euroscivoc_codes",
    ),
    "Technical": ("rcn", "grantdoi", "programmesource"),
}
COLUMN_TO_CATEGORY = {
    column: category for category, columns in CATEGORIES.items() for column in columns
}
DISTRIBUTION_COLUMNS = ("programmesource", "frameworkprogramme")
NO_SOURCE = "(none)"
PASS_THRESHOLD = 70


class RatingScale(NamedTuple):
    """Ratings keyed by minimum percentage, highest first, with a fallback below all thresholds."""

    marks: dict[int, str]
    lowest: str

    def rate(self, populated: Column, total: Column) -> Column:
        """Return the rating for the ratio of `populated` to `total`."""
        cases = (
            F.when(100 * populated >= min_pct * total, rating)
            for min_pct, rating in self.marks.items()
        )
        return F.coalesce(*cases, F.lit(self.lowest))


COLUMN_SCALE = RatingScale({90: "Excellent", 70: "Good", 40: "Fair"}, "Poor")
CATEGORY_SCALE = RatingScale(
    {80: "Excellent", 60: "Good", 40: "Fair"}, "Needs Improvement"
)
OVERALL_SCALE = RatingScale({80: "EXCELLENT", 70: "GOOD", 60: "FAIR"}, "POOR")


def percent(part: Column, total: Column) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is 0."""
    return F.try_divide(100 * part, total)


def populated_flags(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Return a flag per column that is true if it exists and is not null, NaN or blank."""
    types = {name.lower(): data_type for name, data_type in df.dtypes}

    def is_populated(name: str) -> Column:
        if name not in types:
            return F.lit(False)
        if types[name] == "string":
            return has_text(F.col(name))
        if types[name] in ("float", "double"):
            return F.isnotnull(name) & ~F.isnan(name)
        return F.isnotnull(name)

    return [is_populated(name) for name in columns]


def count_populated(
    df: DataFrame, columns: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_populated` and `n_rows` per group and `column_name` in a single pass."""
    counts = F.array(*map(F.count_if, populated_flags(df, columns)))
    totals = df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"), counts.alias("counts")
    )
    count_map = F.map_from_arrays(typed_literal(columns, "array<string>"), "counts")
    return totals.select(
        *group_by, "n_rows", F.explode(count_map).alias("column_name", "n_populated")
    )


def _count_by_category(df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    category = typed_literal(COLUMN_TO_CATEGORY, "map<string, string>")[
        F.col("column_name")
    ]
    return count_populated(df, list(COLUMN_TO_CATEGORY), group_by).withColumn(
        "category", category
    )


def score_columns(df: DataFrame) -> DataFrame:
    """Return the category, populated row count, percentage and rating of each scored column."""
    populated = F.col("n_populated")
    total = F.col("n_rows")
    return (
        _count_by_category(df)
        .filter(total > 0)
        .select(
            "column_name",
            "category",
            populated,
            percent(populated, total).alias("pct"),
            COLUMN_SCALE.rate(populated, total).alias("rating"),
        )
    )


def _scores(df: DataFrame) -> DataFrame:
    """Compute the column, category and overall rows of the quality report in a single rollup."""
    # Weight columns so each category contributes equally overall, regardless of its column count.
    category_weight = math.lcm(*map(len, CATEGORIES.values()))
    weights = {
        name: category_weight // len(CATEGORIES[category])
        for name, category in COLUMN_TO_CATEGORY.items()
    }
    weight = typed_literal(weights, "map<string, bigint>")[F.col("column_name")]
    rolled_up = (
        _count_by_category(df)
        .withColumn("weight", weight)
        .rollup("category", "column_name")
        .agg(
            F.sum("n_populated").alias("n"),
            F.sum(F.col("weight") * F.col("n_populated")).alias("filled"),
            F.sum(F.col("weight") * F.col("n_rows")).alias("cells"),
        )
    )
    is_column = F.isnotnull("column_name")
    is_overall = F.isnull("category")
    populated = F.col("filled")
    total = F.greatest("cells", F.lit(1))
    section = (
        F.when(is_column, "column").when(is_overall, "overall").otherwise("category")
    )
    rating = (
        F.when(is_column, COLUMN_SCALE.rate(populated, total))
        .when(is_overall, OVERALL_SCALE.rate(populated, total))
        .otherwise(CATEGORY_SCALE.rate(populated, total))
    )
    return rolled_up.filter(is_overall | (F.col("cells") > 0)).select(
        section.alias("section"),
        F.coalesce("column_name", "category", F.lit("all")).alias("item"),
        F.when(is_column, F.col("n")).alias("n"),
        percent(populated, total).alias("score"),
        rating.alias("rating"),
        F.when(is_overall, 100 * populated >= PASS_THRESHOLD * total).alias("passed"),
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count `n` for each `column_name` and non-null value (`item`)."""
    unpivoted = conform_to_schema(df, columns).unpivot(
        [], list(columns), "column_name", "item"
    )
    return (
        unpivoted.dropna().groupBy("column_name", "item").agg(F.count("*").alias("n"))
    )


def build_quality_report(df: DataFrame) -> DataFrame:
    """Build a report of column, category and overall scores, plus row counts per programme."""
    distribution = value_counts(df, DISTRIBUTION_COLUMNS).toDF("section", "item", "n")
    return _scores(df).unionByName(distribution, allowMissingColumns=True)


def with_source(df: DataFrame) -> DataFrame:
    """Add a `source` column with the row's source programme, or '(none)' if it is null."""
    return df.withColumn("source", F.coalesce("programmesource", F.lit(NO_SOURCE)))


def score_sources(df: DataFrame) -> DataFrame:
    """Return category scores, ratings and ranks, plus the overall score, per source programme."""
    populated = F.sum("n_populated")
    total = F.sum("n_rows")
    scores = (
        _count_by_category(with_source(df), ["source"])
        .groupBy("source", "category", "n_rows")
        .agg(
            percent(populated, total).alias("score"),
            CATEGORY_SCALE.rate(populated, total).alias("rating"),
        )
    )
    source_window = Window.partitionBy("source")
    return scores.withColumns(
        {
            "place": F.row_number().over(
                source_window.orderBy(F.desc("score"), "category")
            ),
            "overall_score": F.avg("score").over(source_window),
        }
    )


def compute_coverage_by_source(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the count and percentage of populated rows per source programme and column."""
    counts = count_populated(with_source(df), columns, ["source"])
    coverage_pct = percent(F.col("n_populated"), F.col("n_rows")).alias("coverage_pct")
    return counts.select("source", "column_name", "n_rows", "n_populated", coverage_pct)


def estimate_completeness(df: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Estimate each flat column's populated percentage from a single random sample."""
    sample = uniform_sample(df, "id", sample_size, df.count(), seed)
    return (
        count_populated(sample, FLAT_COLUMNS)
        .filter(F.col("n_rows") > 0)
        .select(
            "column_name",
            F.col("n_rows").alias("n_sampled"),
            percent(F.col("n_populated"), F.col("n_rows")).alias("approx_pct"),
        )
    )


def compare_completeness_after_upsert(
    target: DataFrame, release: DataFrame
) -> DataFrame:
    """Count populated rows per flat column before and after upserting the flat `release`.

    Only one flag per cell is joined, and rows with identical flags are aggregated before being
    exploded, so the upserted table is never materialized.
    """

    def select_flags(df: DataFrame, name: str) -> DataFrame:
        return df.select("id", F.array(*populated_flags(df, FLAT_COLUMNS)).alias(name))

    pattern_counts = (
        select_flags(target, "before")
        .join(select_flags(release, "loaded"), "id", "full")
        .groupBy("before", F.coalesce("loaded", "before").alias("after"))
        .agg(F.count("*").alias("n"))
    )
    # A zero-count placeholder row keeps every column in the result when both tables are empty.
    placeholder = target.sparkSession.range(1, numPartitions=1).toDF("n")
    columns = F.posexplode(typed_literal(FLAT_COLUMNS, "array<string>")).alias(
        "index", "column_name"
    )
    exploded = pattern_counts.unionByName(placeholder, allowMissingColumns=True).select(
        "*", columns
    )
    was_populated = F.get("before", "index")
    is_populated = F.get("after", "index")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    return exploded.groupBy("column_name").agg(
        count_where(was_populated).alias("n_before"),
        count_where(is_populated).alias("n_after"),
        percent(
            count_where(was_populated), count_where(F.isnotnull(was_populated))
        ).alias("pct_before"),
        percent(
            count_where(is_populated), count_where(F.isnotnull(is_populated))
        ).alias("pct_after"),
        count_where(is_populated & ~was_populated).alias("n_gained"),
        count_where(was_populated & ~is_populated).alias("n_lost"),
    )
