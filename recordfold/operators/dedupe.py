"""Deduplicate by key with an explicit ordering. `dropDuplicates` would keep an arbitrary row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keep_top_n(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    # Spark also applies a small row_number limit before the shuffle, so a skewed key shuffles
    # only its top n rows from each input partition.
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") <= n).drop("_place")
    )


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int = 1
) -> DataFrame:
    """Keep the first `n` rows per key, sorted by `order_by`. Null is treated as a key value."""
    return _keep_top_n(df, keys, [F.asc(name) for name in order_by], n)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep the last row per key, sorted by `order_by`. Null is treated as a key value."""
    return _keep_top_n(df, keys, [F.desc(name) for name in order_by], 1)
