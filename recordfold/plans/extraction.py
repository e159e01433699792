"""Extract a release, delivered as one large zip file per programme, into six raw tables.

The output uses the input table layout, so it can be passed directly to `loads.load_release` or
any release report. No cleaning or type casting is applied.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold import filesystem
from recordfold.functions.expressions import typed_literal, bind_once
from recordfold.functions.json_values import as_type
from recordfold.operators.children import CHILDREN
from recordfold.operators.joins import join_lookup
from recordfold.operators.json_bundles import CHILD_KEY, MAIN_FILE
from recordfold.operators.numbering import with_row_number
from recordfold.schema import SOURCE_FIELD_NAMES
from recordfold.scratch import materialize_with_count
from recordfold.session import run_concurrently
from recordfold.sinks.workspace import Workspace
from recordfold.sources.archives import (
    MemberFilter,
    with_member_outcome,
    unpack_as_files,
)
from recordfold.sources.folders import read_zip_folders
from recordfold.sources.json_files import parse_files, write_records
from recordfold.sources.tables import table_path

EXTRACTED = "extracted"
# `row_no` packs the member rank into the high bits and the record number into this many low bits.
_RECORD_BITS = 36


@dataclass(frozen=True)
class RawTable:
    """A raw table definition: its source archive members and the candidate keys for each column.

    Each column takes the value of the first key present. The first column is the project id.
    """

    name: str
    member_names: tuple[str, ...]
    keys: Mapping[str, tuple[str, ...]]


RAW_TABLES = (
    RawTable(
        "raw_projects",
        (MAIN_FILE,),
        {column: (key,) for column, key in SOURCE_FIELD_NAMES.items()}
        | {"id": ("id", CHILD_KEY)},
    ),
    *(
        RawTable(
            child.table,
            child.file_names,
            {
                key.lower(): (key,)
                for key in chain([CHILD_KEY], *child.columns.values())
            },
        )
        for child in CHILDREN
    ),
)


def _list_members(chunks: DataFrame, workspace: Workspace) -> DataFrame:
    """Write a manifest of archive and member outcomes, and return the extractable members."""
    # Multi-chunk members were validated during splitting, so checking the first chunk is enough.
    first_chunks = parse_files(chunks.filter("n_before = 0"))
    outcome = F.when(F.isnull("envelope"), "unreadable").otherwise(EXTRACTED)
    manifest = workspace.table("members")
    manifest.replace(with_member_outcome(first_chunks.withColumn("outcome", outcome)))
    workspace.set_aside(
        "members", manifest.read().filter(F.col("outcome") != EXTRACTED)
    )
    return manifest.read().filter(F.col("outcome") == EXTRACTED)


def _rank_members(members: DataFrame) -> tuple[DataFrame, int]:
    """Return each member's `member_rank` in release order, and the member count."""
    sort_key = F.shiftleft("archive_no", 32) + F.col("member_no")
    keyed = members.select("archive_no", "member_no", sort_key).toDF(
        "bundle_no", "file_no", "place"
    )
    ranked = with_row_number(keyed, "place", name="member_rank").drop("place")
    return materialize_with_count(ranked, "members")


def _extract_unmapped_values(table: RawTable, record: Column) -> Column:
    """Return a string map of the record's values that are not mapped to a column."""

    def get_first_present_key(keys: Column) -> Column:
        return F.get(F.filter(keys, lambda key: F.isnotnull(record[key])), 0)

    def drop_mapped_keys(mapped_keys: Column) -> Column:
        unmapped = F.map_filter(
            record, lambda key, _: F.array_position(mapped_keys, key) == 0
        )
        return F.transform_values(unmapped, lambda _, value: as_type(value, "string"))

    candidate_keys = typed_literal(list(table.keys.values()), "array<array<string>>")
    return bind_once(
        F.transform(candidate_keys, get_first_present_key), drop_mapped_keys
    )


def _build_raw_rows(table: RawTable, records: DataFrame) -> DataFrame:
    record = F.col("record")
    values = {
        name: F.coalesce(*(record[key] for key in keys))
        for name, keys in table.keys.items()
    }
    has_unmapped = F.size(record) > sum(
        F.isnotnull(value).cast("int") for value in values.values()
    )
    unmapped = F.when(has_unmapped, _extract_unmapped_values(table, record)).otherwise(
        F.create_map()
    )
    return records.select(
        (F.shiftleft("member_rank", _RECORD_BITS) + F.col("record_no")).alias("row_no"),
        "programme",
        "priority",
        *(as_type(value, "string").alias(name) for name, value in values.items()),
        unmapped.alias("other_values"),
        F.col("file_name").alias("member_name"),
        "record_no",
    )


def extract_release(
    spark: SparkSession, zip_files: Mapping[str, str], output_dir: str
) -> int:
    """Extract each programme's zip file into the raw tables; return the extracted member count.

    `zip_files` lists the highest-priority programme first; a directory expands to all its zip
    files. Archives and members may be of any size, and each is processed by multiple tasks. A row
    holds its record's values as unmodified strings, any unmapped keys in the `other_values` map,
    and its `member_name` and `record_no`. `row_no` preserves file order.

    Corrupt archives and unreadable members produce no records and do not fail the job. They are
    listed in `members` and `quarantine/members`. The output directory must be new or empty.
    """
    if filesystem.list_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    member_filter = MemberFilter(
        only=[name for table in RAW_TABLES for name in table.member_names]
    )
    chunks = unpack_as_files(
        read_zip_folders(spark, zip_files, "json"), "json", member_filter
    )
    ranks, n_members = _rank_members(
        _list_members(chunks, Workspace(spark, output_dir))
    )
    ranked = join_lookup(chunks, ranks, ["bundle_no", "file_no"], n_members)

    def write_raw_table(table: RawTable) -> None:
        table_chunks = ranked.filter(F.col("file_name").isin(*table.member_names))
        path = table_path(output_dir, table.name)
        write_records(
            table_chunks,
            lambda records: _build_raw_rows(table, records).write.parquet(
                path, "append"
            ),
        )

    run_concurrently(spark, *(partial(write_raw_table, table) for table in RAW_TABLES))
    return n_members


def measure_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each extracted record's source position, `raw_id`, value count and total value bytes."""

    def measure_table(table: RawTable) -> DataFrame:
        values = F.array_compact(
            F.concat(F.array(*table.keys), F.map_values("other_values"))
        )
        return spark.read.parquet(table_path(output_dir, table.name)).select(
            "programme",
            "member_name",
            "record_no",
            F.col(next(iter(table.keys))).alias("raw_id"),
            F.size(values).alias("n_values"),
            F.octet_length(F.array_join(values, "")).cast("bigint").alias("n_bytes"),
        )

    return reduce(DataFrame.union, map(measure_table, RAW_TABLES))
