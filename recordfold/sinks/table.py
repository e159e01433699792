"""Versioned Parquet tables with atomic commits.

Spark's overwrite modes delete files before the new ones are in place, so a job that fails
mid-write loses data. Here every write goes to a new version folder, and becomes visible only once
a commit marker references it:

    members/v00000001/
    members/v00000002/               a failed write, which readers ignore
    members/_commits/v00000001.json

The table consists of the Parquet files in the folders listed by the latest commit marker. Nothing
is ever deleted. Concurrent writers are not supported.
"""

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordfold import filesystem

_VERSION_NAME_PATTERN = re.compile(r"v[0-9]{8}")

CommitMetadata = Mapping[str, Any] | None


def has_unversioned_data(spark: SparkSession, location: str) -> bool:
    """Return whether a location has data that is neither hidden nor in a version folder."""
    names = filesystem.list_names(spark, location)
    return not all(
        name.startswith(("_", ".")) or _VERSION_NAME_PATTERN.fullmatch(name)
        for name in names
    )


@dataclass(frozen=True)
class Version:
    """A committed write of `n_rows` rows, after which the table consists of `folders`.

    `facts` is the commit metadata recorded with the data. `n_buckets` is 0 unless the table is
    bucketed.
    """

    name: str
    n_rows: int
    folders: list[str]
    facts: dict[str, Any]
    schema: dict[str, Any]
    n_buckets: int = 0


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table at `path`.

    `origin` is the path of plain Parquet data that seeds the table. It is never modified: the
    first write copies it into the table with the changes applied. A table with an
    `initial_schema` and no origin starts empty; one with neither cannot be read until written.
    `options` are passed to the Parquet writer.
    """

    spark: SparkSession
    path: str
    origin: str | None = None
    initial_schema: str | None = None
    options: Mapping[str, str] | None = None

    def __post_init__(self) -> None:
        if has_unversioned_data(self.spark, self.path):
            raise ValueError(
                f"{self.path} holds plain files; make it the origin of a new table"
            )

    def latest(self) -> Version | None:
        """Return the latest committed version, or None if there are no commits."""
        commits_dir = f"{self.path}/_commits"
        for name in reversed(filesystem.list_names(self.spark, commits_dir)):
            if name.endswith(".json"):
                return Version(
                    **json.loads(
                        filesystem.read_text(self.spark, f"{commits_dir}/{name}")
                    )
                )
        return None

    def recorded_facts(self, schema_ddl: str) -> DataFrame:
        """Return one row per commit, with the metadata fields declared in `schema_ddl`."""
        commit_paths = [f"{self.path}/_commits/*.json"] if self.latest() else []
        return self.spark.read.json(commit_paths, f"facts struct<{schema_ddl}>").select(
            "facts.*"
        )

    def exists(self) -> bool:
        """Return whether the table has an origin, an initial schema or a committed version."""
        return bool(self.origin or self.initial_schema or self.latest())

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the returned DataFrame."""
        if version := self.latest():
            return self._scan(version, version.folders)
        if self.origin:
            return self.spark.read.parquet(self.origin)
        if self.initial_schema:
            return self.spark.createDataFrame([], self.initial_schema).limit(0)
        raise FileNotFoundError(f"no table has been committed at {self.path}")

    def replace(
        self,
        df: DataFrame,
        facts: CommitMetadata = None,
        observed: Observation | None = None,
        partition_by: Sequence[str] = (),
    ) -> Version:
        """Overwrite the table with `df`, adding any `observed` metrics to the commit metadata."""
        return self._write(df, [], facts, observed, partition_by)

    def append(self, df: DataFrame, facts: CommitMetadata = None) -> Version:
        """Append `df` to the previously committed rows."""
        version = self.latest()
        return self._write(df, version.folders if version else [], facts, None, ())

    def _scan(self, version: Version, folders: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(version.schema)
        df = self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )
        # Restore the column order, since Spark moves partition columns to the end.
        return df if df.columns == schema.names else df.select(schema.names)

    def _write(
        self,
        df: DataFrame,
        retained_folders: Sequence[str],
        facts: CommitMetadata,
        observed: Observation | None,
        partition_by: Sequence[str],
    ) -> Version:
        version_name = self._next_name()
        count_observation = Observation()
        observed_df = df.observe(count_observation, F.count("*").alias("n_rows"))
        writer = observed_df.write.options(**self.options or {}).partitionBy(
            *partition_by
        )
        writer.parquet(f"{self.path}/{version_name}")
        facts = {**(facts or {}), **(observed.get if observed else {})}
        n_rows = count_observation.get["n_rows"]
        schema = df.schema.jsonValue()
        return self._commit(
            Version(
                version_name, n_rows, [*retained_folders, version_name], facts, schema
            )
        )

    def _next_name(self) -> str:
        existing_names = filter(
            _VERSION_NAME_PATTERN.fullmatch,
            filesystem.list_names(self.spark, self.path),
        )
        return f"v{max((int(name[1:]) for name in existing_names), default=0) + 1:08d}"

    def _commit(self, version: Version) -> Version:
        commit_path = f"{self.path}/_commits/{version.name}.json"
        filesystem.write_text(self.spark, commit_path, json.dumps(asdict(version)))
        return version


def count_commits(spark: SparkSession, location: str) -> int:
    """Count the commits of the table at `location`. Plain Parquet data counts as one."""
    commits = filesystem.list_names(spark, f"{location}/_commits")
    return max(1, sum(name.endswith(".json") for name in commits))


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read a versioned `Table` or plain Parquet data from `location`."""
    if not filesystem.list_names(spark, location):
        raise FileNotFoundError(f"there is no table at {location}")
    is_unversioned = has_unversioned_data(spark, location)
    return (
        spark.read.parquet(location)
        if is_unversioned
        else Table(spark, location).read()
    )
