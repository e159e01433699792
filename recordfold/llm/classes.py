"""Build near-duplicate clusters from the edges between distinct contents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.operators.joins import join_lookup


def distinct_contents(rows: DataFrame, id_column: str, *kept: Column) -> DataFrame:
    """Deduplicate by `fingerprint`, returning a `node` id, `first_id` and the `kept` aggregates.

    Partial aggregation merges any number of duplicates before the shuffle. Node ids are stable only
    after the result has been materialized.
    """
    contents_df = rows.groupBy("fingerprint").agg(
        F.min(id_column).alias("first_id"), *kept
    )
    return contents_df.withColumn("node", F.monotonically_increasing_id())


def relabel(
    rows: DataFrame, join_key: str, labels_df: DataFrame, n_labels: int
) -> DataFrame:
    """Set `cluster` to the label matching `join_key`, or to the key itself if there is no match.

    `n_labels` is an upper bound on the row count of `labels_df`.
    """
    joined_df = join_lookup(
        rows, labels_df.toDF(join_key, "label_found"), [join_key], n_labels
    )
    return joined_df.withColumn("cluster", F.coalesce("label_found", join_key)).drop(
        "label_found"
    )


def assign_components(
    rows: DataFrame, id_column: str, contents_df: DataFrame, n_contents: int
) -> DataFrame:
    """Add `component_id`, the minimum id in each cluster, and a `kept` flag for rows with that id.

    `contents_df` has a `cluster` and a `first_id` per fingerprint; its other columns are also
    added. A row with no matching fingerprint forms a singleton component.
    """
    min_ids_df = contents_df.groupBy("cluster").agg(
        F.min("first_id").alias("component_id")
    )
    components_df = join_lookup(contents_df, min_ids_df, ["cluster"], n_contents).drop(
        "cluster", "first_id"
    )
    assigned_df = join_lookup(rows, components_df, ["fingerprint"], n_contents)
    assigned_df = assigned_df.withColumn(
        "component_id", F.coalesce("component_id", id_column)
    )
    return assigned_df.withColumn(
        "kept", F.col(id_column).eqNullSafe(F.col("component_id"))
    )
