"""Join helpers that avoid shuffling large tables or handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.text import can_fill, fill_missing

# Row limit for broadcasting a narrow table, equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000


def is_broadcastable(n_rows: int) -> bool:
    """Return whether a narrow table of at most `n_rows` rows is small enough to broadcast."""
    return n_rows <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow table if `n_rows` is within the broadcast limit."""
    return F.broadcast(rows) if is_broadcastable(n_rows) else rows


def semi_join(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return rows matching `keys`. Avoids shuffling `rows` if `n_keys`, an upper bound, is small."""
    return rows.join(broadcast_if_small(keys, n_keys), keys.columns, "left_semi")


def anti_join(rows: DataFrame, keys: DataFrame, n_keys: int) -> DataFrame:
    """Return rows with no match in `keys`, the complement of `semi_join`."""
    return rows.join(broadcast_if_small(keys, n_keys), keys.columns, "left_anti")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    n_values: int | None = None,
    *,
    one_to_one: bool = False,
) -> DataFrame:
    """Left-join `lookup`, which must have one row per key. Null keys never match.

    A narrow `lookup` is broadcast if `n_values`, an upper bound on its rows, is given and small.

    Adaptive query execution splits a skewed join partition across tasks, but only if both sides
    come directly from a shuffle. `lookup` is usually an aggregate already partitioned by the join
    keys, which prevents the split. Packing the keys into a struct forces a separate shuffle of
    `lookup`, at one row per key, and so lets Spark split the skewed keys of `rows`.

    Set `one_to_one` if `rows` also has one row per key. There is no skew in that case, so an
    aggregate is joined using its existing partitioning. The result is the same either way.
    """
    if one_to_one:
        value_columns = [name for name in lookup.columns if name not in keys]
        right = lookup if n_values is None else broadcast_if_small(lookup, n_values)
        return rows.join(right, list(keys), "left").select(
            *rows.columns, *value_columns
        )
    packed = (
        lookup.dropna(subset=list(keys))
        .withColumn("_keys", F.struct(*keys))
        .drop(*keys)
    )
    if n_values is not None:
        packed = broadcast_if_small(packed, n_values)
    return rows.join(packed, F.struct(*keys) == F.col("_keys"), "left").drop("_keys")


def offered(column: str) -> Column:
    """Return the fill candidate that `with_fill_candidates` added for `column`."""
    return F.col(f"offered_{column}")


def with_fill_candidates(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], *, one_to_one: bool = False
) -> DataFrame:
    """Left-join `lookup`, renaming each of its non-key columns to `offered_<column>`."""
    renames = {name: f"offered_{name}" for name in lookup.columns if name not in keys}
    return join_lookup(
        rows, lookup.withColumnsRenamed(renames), keys, one_to_one=one_to_one
    )


def fill_missing_values(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_as: str | None = None,
    *,
    one_to_one: bool = False,
) -> DataFrame:
    """Fill null and empty strings in `rows` from the same columns of `lookup` (one row per key).

    Rows are never dropped or duplicated, and values are never merged. `count_as` names a column
    for the number of values filled in each row. See `join_lookup` for `one_to_one`.
    """
    shared_columns = [
        name for name in lookup.columns if name in rows.columns and name not in keys
    ]
    columns = [
        (
            fill_missing(F.col(name), offered(name)).alias(name)
            if name in shared_columns
            else name
        )
        for name in rows.columns
    ]
    if count_as:
        fill_flags = (
            can_fill(F.col(name), offered(name)).cast("int") for name in shared_columns
        )
        columns.append(sum(fill_flags, F.lit(0)).alias(count_as))
    return with_fill_candidates(rows, lookup, keys, one_to_one=one_to_one).select(
        columns
    )
