"""Merge staged records into the target table: upserts, inserts and change previews.

Id comparison is exact, so it is case- and whitespace-sensitive.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.operators.dedupe import keep_last
from recordfold.operators.joins import semi_join, join_lookup
from recordfold.operators.shape import flat_columns_of, with_finite_amounts
from recordfold.schema import TIMESTAMP_COLUMNS

INSERT = "insert"
UPDATE = "update"
UNCHANGED = "unchanged"
INSERTED = "inserted"


def to_load_timestamp(load_time: datetime) -> Column:
    """Convert `load_time` to a timestamp literal. Requires a time zone to be host-independent."""
    if load_time.utcoffset() is None:
        raise ValueError(f"the load time needs a time zone: {load_time}")
    return F.lit(load_time)


def get_latest_records(staged_df: DataFrame) -> DataFrame:
    """Return the latest record by `row_no` for each non-null id."""
    return keep_last(staged_df.filter(F.isnotnull("id")), ["id"], ["row_no"])


def compute_net_changes(
    staged_df: DataFrame, update_columns: Sequence[str]
) -> DataFrame:
    """Return one row per non-null id, equivalent to upserting all of its rows in order.

    `update_columns` take their values from the last row. The remaining columns are only written
    on insert, so they take their values from the first row.
    """
    agg_exprs = [
        (F.max_by if name in update_columns else F.min_by)(name, "row_no").alias(name)
        for name in staged_df.columns
        if name not in ("id", "row_no")
    ]
    return staged_df.filter(F.isnotnull("id")).groupBy("id").agg(*agg_exprs)


def build_upsert_rows(
    target_df: DataFrame,
    source_df: DataFrame,
    n_rows: int,
    load_time: datetime,
    update_columns: Sequence[str] | None = None,
    n_buckets: int | None = None,
) -> DataFrame:
    """Build the rows to write when upserting `source_df` into `target_df`.

    `source_df` must have at most `n_rows` rows, one per non-null id. For existing ids,
    `update_columns` (default: all source columns) are overwritten, even with nulls. New ids get
    all source columns. `updated_at` is set to the load time, as is `created_at` for inserts. An
    added `action` column marks each row as an insert or update. Only the target columns that are
    not overwritten are read.

    If the table's `n_buckets` is given, full-row upserts are joined with one partition per bucket,
    ready to be written. Each task then only holds its bucket's ids and timestamps for the join.
    """
    source_columns = flat_columns_of(source_df.drop("id"))
    if missing := {*source_columns, *TIMESTAMP_COLUMNS} - set(target_df.columns):
        raise ValueError(
            f"the stored table lacks {sorted(missing)}; migrate its layout first"
        )
    columns_to_update = source_columns if update_columns is None else update_columns
    if unknown := set(columns_to_update) - set(source_columns):
        raise ValueError(
            f"cannot update {sorted(unknown)}: the rows supply only {source_columns}"
        )

    old_df = semi_join(
        target_df.drop(*columns_to_update, "updated_at"), source_df.select("id"), n_rows
    )
    if n_buckets and set(old_df.columns) == {"id", "created_at"}:
        source_df = source_df.repartition(n_buckets, "id")
        old_df = old_df.repartition(n_buckets, "id").hint("shuffle_hash")
    new_df = with_finite_amounts(source_df).select(
        "id", *source_columns, to_load_timestamp(load_time).alias("load_time")
    )
    joined_df = new_df.alias("new").join(
        old_df.withColumn("is_stored", F.lit(1)).alias("old"), "id", "left"
    )

    is_new = "old.is_stored IS NULL"
    select_exprs = {name: f"`{name}`" for name in target_df.columns}
    for name in set(source_columns) - set(columns_to_update):
        select_exprs[name] = f"IF({is_new}, new.{name}, old.{name})"
    select_exprs["created_at"] = f"IF({is_new}, new.load_time, old.created_at)"
    select_exprs["updated_at"] = "new.load_time"
    select_exprs["action"] = f"IF({is_new}, '{INSERT}', '{UPDATE}')"
    return joined_df.selectExpr(
        *(f"{expr} AS `{name}`" for name, expr in select_exprs.items())
    )


def with_action(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add an `action` column: 'update' if the id exists in the target, otherwise 'insert'."""
    matched_df = target_df.select("id", F.lit(UPDATE).alias("action")).join(
        source_df, "id", "left_semi"
    )
    joined_df = source_df.join(matched_df, "id", "left")
    return joined_df.select(
        *source_df.columns, F.coalesce("action", F.lit(INSERT)).alias("action")
    )


def with_insert_outcome(staged_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Add each staged row's `outcome` for an insert-only load in `row_no` order.

    The outcome is 'no_id', 'exists' (id already in the target), 'repeat' (duplicate of an earlier
    row's id) or 'inserted'.
    """
    new_ids_df = (
        staged_df.groupBy("id")
        .agg(F.min("row_no").alias("first_row_no"))
        .join(target_df.select("id"), "id", "left_anti")
    )
    outcome = (
        F.when(F.isnull("id"), "no_id")
        .when(F.isnull("first_row_no"), "exists")
        .when(F.col("row_no") > F.col("first_row_no"), "repeat")
        .otherwise(INSERTED)
    )
    return join_lookup(staged_df, new_ids_df, ["id"]).select(
        *staged_df.columns, outcome.alias("outcome")
    )


def preview_changes(staged_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Dry-run an upsert, returning each id's action, changed columns and count of nulled values.

    Columns missing from `staged_df` keep their target values, so they never count as changed.
    """
    new_df = with_finite_amounts(get_latest_records(staged_df)).alias("new")
    old_df = (
        with_finite_amounts(target_df).withColumn("is_stored", F.lit(True)).alias("old")
    )
    changed_exprs, nulled_exprs = [], []
    for name in sorted(flat_columns_of(staged_df.drop("id"))):
        before = F.col(f"old.{name}")
        after = F.col(f"new.{name}")
        changed_exprs.append(F.when(~F.equal_null(before, after), name))
        nulled_exprs.append(F.when(F.isnotnull(before) & F.isnull(after), 1))
    changed_columns = F.when(
        F.col("is_stored"), F.concat_ws(",", *changed_exprs)
    ).otherwise("")
    diff_df = new_df.join(old_df, "id", "left").select(
        "id",
        "row_no",
        "is_stored",
        changed_columns.alias("changed_columns"),
        F.size(F.array_compact(F.array(*nulled_exprs))).alias("n_erased"),
    )
    action = (
        F.when(F.isnull("is_stored"), INSERT)
        .when(F.col("changed_columns") == "", UNCHANGED)
        .otherwise(UPDATE)
    )
    return diff_df.select(
        "id", "row_no", action.alias("action"), "changed_columns", "n_erased"
    )
