"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordfold import filesystem

SCRATCH_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Either `materialize` or a bound `ScratchSpace.materialize` method.
Materializer = Callable[..., DataFrame]


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SCRATCH_DIR_CONFIG_KEY, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SCRATCH_DIR_CONFIG_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recordfold-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return filesystem.make_unique_path(_shared_folder(spark), f"recordfold-{label}")


def _write_and_read(
    spark: SparkSession,
    rows: DataFrame,
    folder: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    rows.write.options(**options or {}).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def materialize(
    rows: DataFrame, label: str, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back for reuse by multiple downstream steps.

    This truncates the lineage like a checkpoint, but also allows column pruning and gives
    Spark size statistics for join planning. `options` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_scratch_path(spark, label), options)


def _write_and_count(
    spark: SparkSession, rows: DataFrame, folder: str
) -> tuple[DataFrame, int]:
    observation = Observation()
    materialized_df = _write_and_read(
        spark, rows.observe(observation, F.count("*").alias("n_rows")), folder
    )
    return materialized_df, observation.get["n_rows"]


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and return it with the row count observed during the write."""
    return _write_and_count(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, label)
    )


@dataclass(frozen=True)
class ScratchSpace:
    """A directory for a job's temporary tables, with the Spark session used to read them."""

    spark: SparkSession
    folder: str

    def save(self, rows: DataFrame) -> tuple[DataFrame, int]:
        """Like `materialize_with_count`, but write to this scratch directory."""
        return _write_and_count(
            self.spark, rows, filesystem.make_unique_path(self.folder, "rows")
        )

    def materialize(
        self, rows: DataFrame, label: str, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Like the module-level `materialize`, but write to this scratch directory."""
        folder = filesystem.make_unique_path(self.folder, label)
        return _write_and_read(self.spark, rows, folder, options)


@contextmanager
def scratch_space(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Yield a temporary scratch space under the shared directory and delete it on exit."""
    with filesystem.temporary_folder(
        spark, _shared_folder(spark), f"recordfold-{label}"
    ) as folder:
        yield ScratchSpace(spark, folder)


@contextmanager
def scratch_table(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a DataFrame to a temporary directory that is deleted on exit."""
    with scratch_space(rows.sparkSession, label) as scratch:
        yield _write_and_read(scratch.spark, rows, f"{scratch.folder}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
