"""Keyed tables stored as native Spark bucketed tables, with one partition per bucket.

    projects/v00000001/bucket_no=0/
    projects/v00000001/bucket_no=1/
    projects/v00000002/bucket_no=1/    the same bucket after one of its rows was updated

A merge reads the buckets that contain its keys and rewrites them with an anti join and a union.
Spark knows how the files are bucketed, so only the incoming rows are shuffled, regardless of their
size. All other buckets are left untouched. When the table outgrows its buckets, the bucket count
doubles and each task splits its own bucket, so even then no stored rows are shuffled.
"""

import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordfold import filesystem
from recordfold.operators.joins import semi_join, is_broadcastable, anti_join
from recordfold.scratch import materialize
from recordfold.sinks.table import CommitMetadata, Table, Version

# Target number of rows per bucket. The bucket count doubles as the table grows.
ROWS_PER_BUCKET = 250_000
MIN_BUCKETS, MAX_BUCKETS = 8, 1 << 16
# A task splits a bucket into at most this many. Beyond that, the incoming data is much larger than
# the table, so the table is shuffled too.
MAX_SPLIT_FACTOR = 4
# Statistics and Bloom filters let readers skip whole row groups.
ROWS_PER_ROW_GROUP = 10_000
# Lookups of up to this many keys are pushed down to those filters.
MAX_PUSHDOWN_KEYS = 1000

_BUCKET_COLUMN = "bucket_no"


def bucket_number(folder: str) -> int:
    """Parse the bucket number from a partition folder name."""
    return int(folder.rpartition("=")[2])


def _get_bucket_folders(
    version: Version, bucket_ids: Collection[int] | None
) -> list[str]:
    return [
        folder
        for folder in version.folders
        if bucket_ids is None or bucket_number(folder) in bucket_ids
    ]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, and drop it on exit. Its files are not deleted."""
    name = f"recordfold_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


@dataclass(frozen=True, kw_only=True)
class BucketedTable(Table):
    """A bucketed table with one row per `key`.

    Each bucket is sorted by `order`, so Parquet statistics can prune range scans on those columns,
    and has Bloom filters on the `filtered` columns for point lookups. Unbucketed data, such as an
    origin, is bucketed by the next write.
    """

    key: tuple[str, ...]
    order: tuple[str, ...] = ()
    filtered: tuple[str, ...] = ()

    def read_buckets(self, version: Version, bucket_ids: Collection[int]) -> DataFrame:
        """Read the given buckets of a bucketed version."""
        return self._scan(version, _get_bucket_folders(version, bucket_ids))

    def look_up(
        self, keys: DataFrame, n_keys: int, columns: Sequence[str] = ("*",)
    ) -> DataFrame:
        """Return `columns` of the rows matching `keys` (at most `n_keys`, duplicates allowed).

        Only buckets containing the keys are read. Keys too numerous to broadcast are shuffled to
        their buckets, and the result is materialized. Stored rows are shuffled only if the keys
        far outnumber them.
        """
        version = self.latest()
        keys = keys.select(*self.key).dropna()
        if (
            not version
            or self._buckets_for(n_keys, version) > MAX_SPLIT_FACTOR * version.n_buckets
        ):
            return semi_join(self.read(), keys.distinct(), n_keys).select(*columns)
        keys = self._keyed_like(keys, self._scan(version, []))
        if n_keys <= MAX_PUSHDOWN_KEYS and len(self.key) == 1:
            bucket_by_key = dict(
                keys.select("*", self._bucket(version.n_buckets)).collect()
            )
            df = self.read_buckets(version, set(bucket_by_key.values()))
            return df.filter(F.col(*self.key).isin(list(bucket_by_key))).select(
                *columns
            )
        bucket_ids = self._buckets_of(keys, version.n_buckets)
        if is_broadcastable(n_keys):
            return semi_join(
                self.read_buckets(version, bucket_ids), keys, n_keys
            ).select(*columns)
        partitioned_keys = (
            keys.distinct()
            .repartition(version.n_buckets, *self.key)
            .hint("shuffle_hash")
        )
        with self._bucketed(version, bucket_ids) as stored:
            matched_df = stored.join(partitioned_keys, list(self.key), "left_semi")
            return materialize(matched_df.select(*columns), "found")

    def put(
        self, rows: DataFrame, n_rows: int, facts: CommitMetadata = None
    ) -> Version:
        """Upsert at most `n_rows` rows, which must be unique by key."""
        if not self.exists():
            return self.lay_out(rows, n_rows, facts)
        return self.change(
            rows, n_rows, lambda _stored, incoming_df, _: incoming_df, facts
        )

    def delete(self, keys: DataFrame, n_keys: int) -> Version:
        """Delete the rows matching `keys`. `n_keys` is an upper bound on the key count."""
        return self.change(
            keys, n_keys, lambda stored, *_: stored.limit(0), may_grow=False
        )

    def change(
        self,
        incoming_df: DataFrame,
        n_rows: int,
        merge_fn: Callable[[DataFrame, DataFrame, int], DataFrame],
        facts: CommitMetadata = None,
        metrics: Sequence[Column] = (),
        may_grow: bool = True,
    ) -> Version:
        """Merge at most `n_rows` incoming rows, replacing the stored rows with matching keys.

        `merge_fn` builds the replacement rows from the stored rows of the affected buckets and the
        incoming rows. It also receives a partition count: output partitioned by key into that many
        partitions is written without another shuffle. `metrics` are aggregated over the written
        rows and added to the commit metadata; columns prefixed with '_' are used only for metrics.
        """
        version = self.latest()
        n_buckets = self._buckets_for(self._size(version) + may_grow * n_rows, version)
        if not version or n_buckets > MAX_SPLIT_FACTOR * version.n_buckets:
            stored = self.read()
            incoming_df = self._keyed_like(incoming_df, stored)
            unchanged_df = anti_join(stored, incoming_df.select(*self.key), n_rows)
            upserts_df = merge_fn(stored, incoming_df, n_buckets)
            return self.write_buckets(
                unchanged_df, n_buckets, None, facts, metrics, upserts_df
            )

        incoming_df = self._keyed_like(incoming_df, self._scan(version, []))
        bucket_ids = (
            self._buckets_of(incoming_df, n_buckets)
            if n_buckets == version.n_buckets
            else None
        )
        # If the incoming side had more partitions, Spark would shuffle the stored rows to match it.
        incoming_df = incoming_df.repartition(version.n_buckets, *self.key)
        with self._bucketed(version, bucket_ids) as stored:
            # A broadcast join would avoid shuffling the keys, but lose the task-per-bucket layout.
            keys = incoming_df.select(*self.key).hint("shuffle_hash")
            unchanged_df = stored.join(keys, list(self.key), "left_anti")
            upserts_df = merge_fn(stored, incoming_df, version.n_buckets)
            upserts_df = upserts_df.repartition(version.n_buckets, *self.key)
            merged_df = unchanged_df.select(stored["*"]).unionByName(
                upserts_df, allowMissingColumns=True
            )
            return self._write_placed(merged_df, n_buckets, bucket_ids, facts, metrics)

    def lay_out(
        self, rows: DataFrame, n_rows: int, facts: CommitMetadata = None
    ) -> Version:
        """Overwrite the table with `rows`, sizing the bucket count for about `n_rows` rows."""
        return self.write_buckets(rows, self._buckets_for(n_rows, None), None, facts)

    def write_buckets(
        self,
        rows: DataFrame,
        n_buckets: int,
        bucket_ids: Collection[int] | None,
        facts: CommitMetadata = None,
        metrics: Sequence[Column] = (),
        upserts_df: DataFrame | None = None,
    ) -> Version:
        """Overwrite the given buckets with `rows`, or the whole table if `bucket_ids` is None.

        `upserts_df` is written along with `rows`. It is repartitioned separately, so Spark can skip
        its shuffle if it already has one partition per bucket.
        """
        partitioned_df = rows.repartition(n_buckets, *self.key)
        if upserts_df is not None:
            upserts_df = upserts_df.repartition(n_buckets, *self.key)
            partitioned_df = partitioned_df.unionByName(
                upserts_df, allowMissingColumns=True
            )
        return self._write_placed(partitioned_df, n_buckets, bucket_ids, facts, metrics)

    def _bucket(self, n_buckets: int) -> Column:
        """Return an expression for the bucket number that Spark assigns to a row."""
        return F.pmod(F.hash(*self.key), F.lit(n_buckets))

    def _keyed_like(self, rows: DataFrame, stored: DataFrame) -> DataFrame:
        """Cast the keys to the stored types, as equal values of other types hash differently."""
        key_types = (field.dataType for field in stored.select(*self.key).schema)
        return rows.withColumns(
            {name: F.col(name).cast(dtype) for name, dtype in zip(self.key, key_types)}
        )

    def _buckets_of(self, keys: DataFrame, n_buckets: int) -> set[int]:
        return {
            bucket_id
            for (bucket_id,) in keys.select(self._bucket(n_buckets))
            .distinct()
            .collect()
        }

    def _size(self, version: Version | None) -> int:
        """Estimate the row count by extrapolating from the most recently written buckets."""
        if version is None:
            return self.read().count()
        n_written = sum(folder.startswith(version.name) for folder in version.folders)
        return version.n_rows * len(version.folders) // max(n_written, 1)

    def _buckets_for(self, n_rows: int, version: Version | None) -> int:
        n_buckets = (version and version.n_buckets) or MIN_BUCKETS
        while n_rows > n_buckets * ROWS_PER_BUCKET and n_buckets < MAX_BUCKETS:
            n_buckets *= 2
        return n_buckets

    @contextmanager
    def _bucketed(
        self, version: Version, bucket_ids: Collection[int] | None
    ) -> Iterator[DataFrame]:
        """Like `read_buckets`, but read through the catalog so Spark knows the bucketing."""
        schema_ddl = StructType.fromJson(version.schema).toNullable().toDDL()
        root = filesystem.qualify_path(self.spark, self.path)
        partitions = " ".join(
            f"PARTITION ({_BUCKET_COLUMN} = {bucket_number(folder)}) LOCATION {_quote_sql_string(f'{root}/{folder}')}"
            for folder in _get_bucket_folders(version, bucket_ids)
        )
        with _temp_table_name(self.spark) as table_name:
            self.spark.sql(
                f"""CREATE TABLE {table_name} ({schema_ddl}, {_BUCKET_COLUMN} INT) USING parquet
                PARTITIONED BY ({_BUCKET_COLUMN})
                CLUSTERED BY ({", ".join(self.key)}) INTO {version.n_buckets} BUCKETS
                LOCATION {_quote_sql_string(root)}"""
            )
            if partitions:
                self.spark.sql(f"ALTER TABLE {table_name} ADD {partitions}")
            yield self.spark.table(table_name).drop(_BUCKET_COLUMN)

    def _parquet_options(self) -> dict[str, str | int]:
        options = {
            "parquet.block.row.count.limit": ROWS_PER_ROW_GROUP,
            **(self.options or {}),
        }
        for column in self.filtered:
            options[f"parquet.bloom.filter.enabled#{column}"] = "true"
            options[f"parquet.bloom.filter.expected.ndv#{column}"] = ROWS_PER_ROW_GROUP
        return options

    def _write_placed(
        self,
        rows: DataFrame,
        n_buckets: int,
        bucket_ids: Collection[int] | None,
        facts: CommitMetadata,
        metrics: Sequence[Column],
    ) -> Version:
        """Like `write_buckets`, for rows already partitioned by bucket. Drops empty buckets."""
        version_name = self._next_name()
        observation = Observation()
        metric_columns = [
            column for column in rows.columns if metrics and column.startswith("_")
        ]
        rows = rows.observe(observation, F.count("*").alias("_n_rows"), *metrics).drop(
            *metric_columns
        )
        available_columns = {column.lower() for column in rows.columns}
        sort_columns = [
            column for column in (*self.order, *self.key) if column in available_columns
        ]
        writer = rows.withColumn(
            _BUCKET_COLUMN, self._bucket(n_buckets)
        ).write.partitionBy(_BUCKET_COLUMN)
        writer = writer.bucketBy(n_buckets, *self.key).sortBy(*sort_columns)
        # The catalog would resolve a relative path against the warehouse directory.
        location = filesystem.qualify_path(self.spark, f"{self.path}/{version_name}")
        with _temp_table_name(rows.sparkSession) as table_name:
            writer.saveAsTable(
                table_name, "parquet", path=location, **self._parquet_options()
            )

        previous_folders = [] if bucket_ids is None else self.latest().folders
        folders = [
            folder
            for folder in previous_folders
            if bucket_number(folder) not in bucket_ids
        ]
        written_names = filesystem.list_names(self.spark, location)
        folders += [
            f"{version_name}/{name}"
            for name in written_names
            if name.startswith(_BUCKET_COLUMN)
        ]
        metadata = {**(facts or {}), **observation.get}
        n_rows = metadata.pop("_n_rows")
        schema = rows.schema.jsonValue()
        return self._commit(
            Version(version_name, n_rows, folders, metadata, schema, n_buckets)
        )
