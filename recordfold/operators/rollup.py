"""Aggregate child rows into one row of ordered lists per key."""

import math
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordfold.functions.expressions import bind_once
from recordfold.functions.lists import SEPARATOR
from recordfold.functions.text import trim
from recordfold.operators.dedupe import keep_first
from recordfold.operators.shape import unpack_array_to_columns

# The largest window group limit that Spark will apply before the shuffle.
MAX_PARTIAL_LIMIT = 1000


@dataclass(frozen=True)
class Truncation:
    """List columns that will be truncated to `length` code points after concatenation."""

    columns: Collection[str]
    length: int


@dataclass(frozen=True)
class Rollup:
    """Aggregate rows that consist of `keys`, an `order` column and any number of string columns.

    Each string column becomes an array of its distinct, trimmed, non-blank values, sorted by their
    lowest `order`. The array is empty if the key has only blank strings in that column, and null
    if it has only nulls. Columns in `first_only` yield their first non-null value, untrimmed.

    Values are deduplicated across all tasks first, so a single task only collects the values that
    a key will output. The plan is the same regardless of key skew and scans the input once.
    """

    keys: tuple[str, ...]
    order: str
    first_only: Collection[str] = ()

    def to_entries(self, df: DataFrame) -> DataFrame:
        """Unpivot to long format: the column index `slot`, raw `cell` and normalized `value`."""
        is_first_only = self._in_slot_of(df, self.first_only)
        cells = F.posexplode(F.array(*self._text_columns(df))).alias("slot", "cell")
        value = F.when(is_first_only, F.col("cell")).otherwise(trim(F.col("cell")))
        return df.select(*self.keys, self.order, cells).withColumn("value", value)

    def thin_out(
        self, df: DataFrame, truncation: Truncation | None = None
    ) -> DataFrame:
        """Deduplicate entries, keeping the first occurrence of each value per key and column.

        Grouping by value as well as by key distributes a skewed key across all tasks.

        Pass `truncation` if the concatenated lists will be truncated. Of the values that
        separators alone would push past the length limit, only a bounded number are kept. The
        truncated string is unchanged, and the list fits in one task regardless of cardinality.
        """
        # Keep nulls in the first column so that a key with no values still has a row.
        deduplicated_df = (
            self.to_entries(df)
            .filter(F.isnotnull("cell") | (F.col("slot") == 0))
            .groupBy(*self.keys, "slot", "value")
            .agg(F.min(self.order).alias(self.order))
        )
        if truncation:
            return self._before_cut(
                deduplicated_df,
                self._in_slot_of(df, truncation.columns),
                truncation.length,
            )
        return deduplicated_df

    def gather(self, df: DataFrame, truncation: Truncation | None = None) -> DataFrame:
        """Return one row per key with each string column aggregated."""
        columns = self._text_columns(df)

        def extract_values(column_index: Column) -> Column:
            def remove_blanks(values: Column) -> Column:
                return F.when(F.size(values) > 0, F.array_remove(values, ""))

            column_values = F.array_compact(
                F.filter("entries", lambda x: x["slot"] == column_index)["value"]
            )
            is_first_only = column_index.isin(
                [columns.index(name) for name in first_value_exprs]
            )
            return F.when(is_first_only, column_values).otherwise(
                bind_once(column_values, remove_blanks)
            )

        first_value_exprs = {
            name: F.get(name, 0) for name in columns if name in self.first_only
        }
        entry = F.struct(self.order, "slot", "value")
        # Map-side aggregation doesn't shrink a collect_list. After the shuffle, Spark sorts by
        # the grouping columns, which is fastest with the most selective column first.
        collected_df = (
            self.thin_out(df, truncation)
            .repartition(*self.keys)
            .groupBy(*reversed(self.keys))
            .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        )
        lists_df = unpack_array_to_columns(
            collected_df,
            F.transform(F.lit([*range(len(columns))]), extract_values),
            columns,
        )
        return lists_df.withColumns(first_value_exprs).select(*self.keys, *columns)

    def _text_columns(self, df: DataFrame) -> list[str]:
        return [name for name in df.columns if name not in (*self.keys, self.order)]

    def _in_slot_of(self, df: DataFrame, columns: Collection[str]) -> Column:
        column_indexes = [
            index
            for index, name in enumerate(self._text_columns(df))
            if name in columns
        ]
        return F.col("slot").isin(column_indexes)

    def _before_cut(
        self, entries_df: DataFrame, is_truncated: Column, max_length: int
    ) -> DataFrame:
        """Prune each list that will be truncated to its leading entries plus a bounded surplus.

        Values are hashed into buckets so that each bucket's expected number of leading values is
        half of MAX_PARTIAL_LIMIT. Keeping the full limit per bucket leaves a margin of over twenty
        standard deviations.
        """
        # Enough values for the separators to exceed max_length, plus '' and null (dropped later).
        n_values = (max_length // len(SEPARATOR) + 2) + 2
        value_hash = F.xxhash64("value")
        n_buckets = math.ceil(2 * n_values / MAX_PARTIAL_LIMIT)
        # In untruncated lists each value gets its own bucket, so none are dropped.
        bucketed_df = entries_df.withColumn(
            "_part",
            F.when(is_truncated, F.pmod(value_hash, n_buckets)).otherwise(value_hash),
        )
        # Entries are sorted by these columns in this shuffle and the next. Putting the keys last
        # clusters values by column, which compresses better than clustering by key.
        partition_by = ["slot", "_part", *self.keys]
        return keep_first(
            bucketed_df, partition_by, [self.order], MAX_PARTIAL_LIMIT
        ).drop("_part")
