"""Single-pass approximate profiling. Only fixed-size sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**15 HyperLogLog registers give a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# The rank error of a quantile is at most n_values / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
# The error of a count is at most 3.5 * n_values / MAX_TRACKED_ITEMS.
MAX_TRACKED_ITEMS = 4096


def estimate_distinct_counts(
    df: DataFrame, group_columns: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per group and column."""

    def profile_column(name: str) -> Column:
        # Hash the values first, because the HLL sketch ignores empty strings.
        sketch = F.hll_sketch_agg(
            F.when(F.isnotnull(name), F.xxhash64(name)), DISTINCT_SKETCH_BITS
        )
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_values"),
            F.hll_sketch_estimate(sketch).alias("approx_distinct"),
        )

    profiles_df = df.groupBy(*group_columns).agg(
        F.array(*map(profile_column, columns)).alias("profiles")
    )
    return profiles_df.select(*group_columns, F.inline_outer("profiles"))


def estimate_quantiles(
    df: DataFrame,
    group_columns: Sequence[str],
    columns: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Return approximate percentiles per group and numeric column, without interpolation."""
    fractions = [pct / 100 for pct in percentiles]
    quantiles_df = (
        df.unpivot(list(group_columns), list(columns), "column_name", "amount")
        .groupBy(*group_columns, "column_name")
        .agg(
            F.count("amount").alias("n_values"),
            F.percentile_approx("amount", fractions, QUANTILE_ACCURACY).alias(
                "amounts"
            ),
        )
    )
    exploded_quantiles = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "amounts")
    ).alias("pct", "amount")
    return quantiles_df.select("*", exploded_quantiles).select(
        *group_columns, "column_name", "pct", "n_values", "amount"
    )


def estimate_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return each column's non-null values whose estimated row fraction is >= `min_support`."""
    k = int(1 / min_support) + 1
    if k > MAX_TRACKED_ITEMS:
        raise ValueError(f"a share of {min_support} is below the sketch's error")

    def estimate_top_k(name: str) -> Column:
        top_k = F.call_function(
            "approx_top_k", F.col(name), F.lit(k), F.lit(MAX_TRACKED_ITEMS)
        )
        return F.struct(F.lit(name).alias("column_name"), top_k.alias("leaders"))

    return (
        df.agg(
            F.count("*").alias("n_rows"),
            F.array(*map(estimate_top_k, columns)).alias("columns"),
        )
        .select("n_rows", F.inline_outer("columns"))
        .select("n_rows", "column_name", F.inline("leaders"))
        .filter(F.isnotnull("item") & (F.col("count") >= min_support * F.col("n_rows")))
        .select("column_name", "item", F.col("count").alias("approx_rows"))
    )
