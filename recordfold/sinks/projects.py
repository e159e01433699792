"""The projects table and its inverted index on acronym, status, framework, country and role.

The index is a second table with one entry per project and value. It is bucketed like the projects
table, so frequent values are spread across all buckets, and a write only requires reindexing the
buckets it changed. Entries are sorted by value within each bucket, so a search reads few of them.

The index records which table folders it was built from. If a job fails between the two writes,
searches compute the entries of stale buckets on the fly, and the next write persists them.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold.operators.joins import semi_join, is_broadcastable
from recordfold.operators.stored_lists import Search, build_inverted_index
from recordfold.schema import STORED_COLUMNS, typed_ddl
from recordfold.scratch import materialize_with_count, new_scratch_path
from recordfold.sinks.buckets import MAX_PUSHDOWN_KEYS, BucketedTable, bucket_number
from recordfold.sinks.table import Version, has_unversioned_data

# Maps each indexed column to a list of values, of which a project must match at least one.
Conditions = Mapping[str, list[Column]]


def _find_stale_buckets(
    table_version: Version, index_version: Version | None
) -> set[int] | None:
    """Return the buckets changed since the index was written, or None if it needs a rebuild."""
    if index_version is None or index_version.n_buckets != table_version.n_buckets:
        return None
    return set(
        map(
            bucket_number,
            set(table_version.folders) ^ set(index_version.facts["made_from"]),
        )
    )


@dataclass(frozen=True, kw_only=True)
class ProjectTable(BucketedTable):
    """Projects keyed by id, optimized for lookups by id, acronym, source and start date."""

    key: tuple[str, ...] = ("id",)
    order: tuple[str, ...] = ("programmesource", "startdate")
    filtered: tuple[str, ...] = ("id", "acronym")

    @property
    def index(self) -> BucketedTable:
        """The index table (`column_name`, `value`, `id`), populated by `update_index`."""
        sort_columns = ("column_name", "value")
        path = f"{self.path}/_index"
        return BucketedTable(
            self.spark, path, key=self.key, order=sort_columns, filtered=("value",)
        )

    def update_index(self) -> None:
        """Build or refresh the index. Once it exists, every write refreshes it automatically."""
        table_version = self.latest()
        if not (table_version and table_version.n_buckets):
            table_version = self.lay_out(self.read(), self._size(table_version))
        stale_buckets = _find_stale_buckets(table_version, self.index.latest())
        if stale_buckets is None or stale_buckets:
            entries = build_inverted_index(
                self.read_buckets(
                    table_version, stale_buckets or range(table_version.n_buckets)
                )
            )
            self.index.write_buckets(
                entries,
                table_version.n_buckets,
                stale_buckets,
                {"made_from": table_version.folders},
            )

    def find(self, project_filter: Search) -> DataFrame:
        """Return the projects matching the filter, via an id lookup or the index where possible."""
        if project_filter.ids:
            ids = self.spark.createDataFrame(pa.table({"id": list(project_filter.ids)}))
            return project_filter.run(self.look_up(ids, len(project_filter.ids)))
        conditions = project_filter.indexed_values()
        table_version = self.latest()
        index_version = self.index.latest()
        if not conditions or _find_stale_buckets(table_version, index_version) is None:
            return project_filter.run(self.read())
        return project_filter.run(
            self._candidates(conditions, table_version, index_version)
        )

    def _candidates(
        self, conditions: Conditions, table_version: Version, index_version: Version
    ) -> DataFrame:
        """Use the index to return a small superset of the rows that match all conditions.

        Matching entries are first counted per bucket. The most selective condition then supplies
        the ids, which avoids shuffling those of frequent values. If no condition is selective, the
        candidate buckets are scanned instead.
        """
        column_filters = {name: F.col("column_name") == name for name in conditions}
        matches = self._hits(
            conditions, table_version, index_version, range(table_version.n_buckets)
        )
        count_exprs = (
            F.count_if(column_filters[name]).alias(name) for name in conditions
        )
        bucket_counts = (
            matches.groupBy(self._bucket(table_version.n_buckets).alias("number"))
            .agg(*count_exprs)
            .collect()
        )
        candidate_buckets = {
            row.number: row
            for row in bucket_counts
            if all(row[name] for name in conditions)
        }
        n_ids, most_selective = min(
            (sum(row[name] for row in candidate_buckets.values()), name)
            for name in conditions
        )
        if not is_broadcastable(n_ids) or (
            len(conditions) == 1 and n_ids > MAX_PUSHDOWN_KEYS
        ):
            return self.read_buckets(table_version, candidate_buckets)

        matches = self._hits(
            conditions, table_version, index_version, candidate_buckets
        )
        if len(conditions) == 1:
            return self.look_up(matches, n_ids)
        matches_by_id = semi_join(
            matches, matches.filter(column_filters[most_selective]).select("id"), n_ids
        ).groupBy("id")
        meets_all = F.size(F.collect_set("column_name")) == len(conditions)
        ids = matches_by_id.agg(meets_all.alias("meets_all")).filter("meets_all")
        return self.look_up(*materialize_with_count(ids, "found"))

    def _hits(
        self,
        conditions: Conditions,
        table_version: Version,
        index_version: Version,
        bucket_ids: Collection[int],
    ) -> DataFrame:
        """Return the up-to-date index entries in the given buckets that match any condition."""
        stale_buckets = _find_stale_buckets(table_version, index_version) & set(
            bucket_ids
        )
        entries = self.index.read_buckets(
            index_version, set(bucket_ids) - stale_buckets
        )
        if stale_buckets:
            entries = entries.unionByName(
                build_inverted_index(self.read_buckets(table_version, stale_buckets))
            )
        predicates = (
            (F.col("column_name") == c) & F.col("value").isin(conditions[c])
            for c in conditions
        )
        return entries.filter(reduce(or_, predicates))

    def _commit(self, version: Version) -> Version:
        super()._commit(version)
        if version.n_buckets and self.index.latest():
            self.update_index()
        return version


def get_project_table(
    spark: SparkSession, path: str, origin: str | None = None
) -> ProjectTable:
    """Return the projects table at `path`, seeded from `origin` or initially empty."""
    return ProjectTable(spark, path, origin, typed_ddl(STORED_COLUMNS))


def open_projects(spark: SparkSession, location: str) -> ProjectTable:
    """Open a projects table or plain Parquet data at `location` for reading."""
    if has_unversioned_data(spark, location):
        return ProjectTable(spark, new_scratch_path(spark, "unwritten"), location)
    return ProjectTable(spark, location)
