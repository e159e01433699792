"""A job's working directory, which holds all of its output except the target table."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recordfold import filesystem
from recordfold.sinks.buckets import BucketedTable
from recordfold.sinks.table import CommitMetadata, Table

log = logging.getLogger(__name__)

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def _warn_if_quarantined(n_quarantined: int, folder: str) -> None:
    if n_quarantined:
        log.warning("%d rows set aside in %s", n_quarantined, folder)


@dataclass(frozen=True)
class ValidationResult:
    """All written rows, along with the accepted and quarantined subsets and their counts."""

    rows: DataFrame
    accepted: DataFrame
    quarantined: DataFrame
    n_accepted: int
    n_quarantined: int


@dataclass(frozen=True)
class Workspace:
    """A job's tables, `quarantine/` tables, timestamped `reports/` and `progress/` checkpoints.

    `options` are passed to the Parquet writer of each table.
    """

    spark: SparkSession
    folder: str
    options: Mapping[str, str] | None = None

    @property
    def progress_folder(self) -> str:
        """The checkpoint location for a streaming job."""
        return f"{self.folder}/progress"

    def table(self, name: str) -> Table:
        """Return the workspace table with the given name."""
        return Table(self.spark, f"{self.folder}/{name}", options=self.options)

    def keyed_table(self, name: str, key: tuple[str, ...]) -> BucketedTable:
        """Return the named workspace table, bucketed by `key` for upserts and deletes."""
        return BucketedTable(
            self.spark, f"{self.folder}/{name}", options=self.options, key=key
        )

    def quarantine(self, name: str) -> Table:
        """Return the quarantine table with the given name."""
        return self.table(f"quarantine/{name}")

    def set_aside(self, name: str, df: DataFrame, facts: CommitMetadata = None) -> int:
        """Overwrite the named quarantine table with `df` and return the row count."""
        table = self.quarantine(name)
        version = table.replace(df, facts)
        _warn_if_quarantined(version.n_rows, table.path)
        return version.n_rows

    def triage(self, name: str, df: DataFrame, is_accepted: Column) -> ValidationResult:
        """Write accepted and quarantined rows to separate partitions of one table, in one pass.

        The partitions are `disposition=accepted` and `disposition=quarantined`.
        """
        disposition = F.col("disposition")
        counts = Observation()
        labeled_df = df.withColumn(
            "disposition", F.when(is_accepted, ACCEPTED).otherwise(QUARANTINED)
        ).observe(
            counts,
            *(F.count_if(disposition == d).alias(d) for d in (ACCEPTED, QUARANTINED)),
        )
        table = self.table(name)
        version = table.replace(
            labeled_df, observed=counts, partition_by=["disposition"]
        )
        _warn_if_quarantined(version.facts[QUARANTINED], table.path)
        written_df = table.read()
        return ValidationResult(
            rows=written_df.drop("disposition"),
            accepted=written_df.filter(disposition == ACCEPTED).drop("disposition"),
            quarantined=written_df.filter(disposition == QUARANTINED).drop(
                "disposition"
            ),
            n_accepted=version.facts[ACCEPTED],
            n_quarantined=version.facts[QUARANTINED],
        )

    def write_report(self, name: str, df: DataFrame) -> DataFrame:
        """Write `df` as JSON Lines to a new report folder, then read it back and return it."""
        folder = self._new_report(name)
        df.write.json(folder, ignoreNullFields=False)
        return self.spark.read.schema(df.schema).json(folder)

    def write_summary(self, name: str, summary: Mapping[str, Any]) -> None:
        """Log summary metrics and write them to a new JSON file under `reports/`."""
        log.info("%s: %s", name, summary)
        text = json.dumps(summary, indent=2, ensure_ascii=False)
        filesystem.write_text(self.spark, f"{self._new_report(name)}.json", text)

    def _new_report(self, name: str) -> str:
        return f"{self.folder}/reports/{name}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%fZ}"
