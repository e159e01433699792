"""Aggregate array elements per group, along with each group's total row count."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def aggregate_array_items(
    df: DataFrame,
    group_cols: Sequence[str],
    items: Column,
    keys: Mapping[str, Column],
    aggregations: Mapping[str, Column],
) -> DataFrame:
    """Explode the `items` array, aggregate by `group_cols` and `keys`, and add `n_group_rows`.

    `keys` and `aggregations` refer to an element as the column `item`. `n_group_rows` counts all
    input rows in the group, including those with a null or empty array. Each input row is counted
    at its first element, so an expensive input is evaluated only once.
    """
    exploded = df.select("*", F.posexplode_outer(items).alias("_index", "item"))
    aggregated = exploded.groupBy(
        *group_cols,
        F.isnotnull("_index").alias("_has_item"),
        *(key.alias(name) for name, key in keys.items()),
    ).agg(
        F.count_if(F.coalesce("_index", F.lit(0)) == 0).alias("_n_rows"),
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items()),
    )
    return (
        aggregated.withColumn(
            "n_group_rows", F.sum("_n_rows").over(Window.partitionBy(*group_cols))
        )
        .filter("_has_item")
        .drop("_has_item", "_n_rows")
    )
