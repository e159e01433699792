"""Read download folders into the layout of the `archives` and `member_files` tables.

Listing and reading run on the executors, so folders and files may be of any number and size.
"""

import re
from collections.abc import Iterator, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordfold import filesystem
from recordfold.operators.joins import join_lookup
from recordfold.operators.numbering import with_row_number
from recordfold.scratch import materialize
from recordfold.sources.pieces import SPLITTERS
from recordfold.sources.spans import read_in_chunks
from recordfold.sources.tables import FILES_PER_BATCH, empty_input, build_stream_reader
from recordfold.sources.tasks import flat_map, resolve_uri

# Target number of storage requests per task. Listing a folder or opening a file costs one request.
REQUESTS_PER_TASK = 1000

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "n_bytes": pa.int64(), "is_folder": pa.bool_()}
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_WILDCARD_PATTERN = re.compile(r"[\\*?\[\]{}]")
# A streamed archive's number is its batch ID, followed by this many bits for its batch position.
_POSITION_BITS = 32


def _list_entries(location: dict[str, Any]) -> Iterator[tuple[str, int | None, bool]]:
    """Yield a folder's non-hidden direct children, or the location itself if it is a file."""
    fs, path = resolve_uri(uri := location["path"])
    if (file_info := fs.get_file_info(path)).is_file:
        yield uri, file_info.size, False
        return
    for entry in fs.get_file_info(FileSelector(path)):
        if not entry.base_name.startswith(("_", ".")):
            is_folder = entry.type == FileType.Directory
            yield f"{uri.rstrip('/')}/{entry.base_name}", entry.size, is_folder


def _repartition_locations(locations: DataFrame, n_locations: int) -> DataFrame:
    n_cores = locations.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(min(n_locations, n_cores), n_locations // REQUESTS_PER_TASK, 1)
    return locations.repartition(n_partitions)


def list_files(
    spark: SparkSession, locations: Mapping[str, str], extensions: tuple[str, ...]
) -> DataFrame:
    """List `path` and `n_bytes` of the files with these extensions under each programme's folder.

    A location may also be a single file with any name. `priority` is the location's 1-based
    position in `locations`. Empty files are included. Traversal is breadth-first, listing all
    folders at the same depth in parallel.
    """
    if missing_paths := [
        path for path in locations.values() if not filesystem.exists(spark, path)
    ]:
        raise FileNotFoundError(f"there is nothing at {missing_paths}")
    roots = [filesystem.resolve_path(spark, path) for path in locations.values()]
    priorities = pa.array(range(1, len(roots) + 1), pa.int32())
    pending = spark.createDataFrame(
        pa.table({"programme": list(locations), "priority": priorities, "path": roots})
    )
    levels, n_pending = [], len(roots)
    while n_pending:
        entries = flat_map(
            _repartition_locations(pending, n_pending),
            _list_entries,
            _ENTRY_SCHEMA,
            ("path",),
        )
        levels.append(materialize(entries, "listing"))
        pending = levels[-1].filter("is_folder").select(pending.columns)
        n_pending = pending.count()
    is_included = F.col("path").isin(roots)
    for extension in extensions:
        is_included |= F.col("path").endswith(extension)
    return (
        reduce(DataFrame.union, levels)
        .filter(~F.col("is_folder") & is_included)
        .drop("is_folder")
    )


def _number_by_path(df: DataFrame, path_column: str, output_column: str) -> DataFrame:
    """Add a row number ordered by path, using priority to break ties between programmes."""
    keyed = df.withColumn(
        "place", F.concat_ws("\0", path_column, F.lpad("priority", 10, "0"))
    )
    return with_row_number(keyed, "place", name=output_column).drop("place")


def read_zip_folders(
    spark: SparkSession, folders: Mapping[str, str], file_format: str
) -> DataFrame:
    """Return the zip files in each programme's folder, numbered in path order.

    `folders` maps programmes to folders or single files, highest priority first. Each row holds
    the archive's `path` instead of its bytes.
    """
    if not folders:
        return empty_input(spark, "archives")
    files = list_files(spark, folders, (".zip",))
    archives = _number_by_path(files, "path", "archive_no").select(
        "archive_no",
        "programme",
        "priority",
        F.lit(file_format).alias("file_format"),
        "path",
    )
    return _repartition_locations(archives, files.count())


def stream_zip_folders(
    spark: SparkSession,
    folders: Mapping[str, str],
    file_format: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving zip files; the streaming version of `read_zip_folders`.

    Only paths are read. `assign_archive_numbers` adds `archive_no` to each micro-batch. A download
    must not be given its '.zip' extension until it is complete. Spark's file source skips
    zero-byte files, so unlike a batch load the stream does not report them.
    """

    def stream_folder(priority: int, programme: str, folder: str) -> DataFrame:
        if not filesystem.exists(spark, folder) or filesystem.is_file(spark, folder):
            raise FileNotFoundError(f"there is no folder at {folder}")
        reader = build_stream_reader(spark, _BINARY_FILE_SCHEMA, files_per_batch)
        escaped_path = _WILDCARD_PATTERN.sub(
            r"\\\g<0>", filesystem.resolve_path(spark, folder)
        )
        files = reader.load(
            escaped_path, "binaryFile", pathGlobFilter="*.zip", recursiveFileLookup=True
        )
        metadata = {
            "programme": programme,
            "priority": priority,
            "file_format": file_format,
        }
        return files.select(
            *(F.lit(value).alias(name) for name, value in metadata.items()), "path"
        )

    sources = enumerate(folders.items(), start=1)
    return reduce(
        DataFrame.union,
        (stream_folder(priority, *source) for priority, source in sources),
    )


def assign_archive_numbers(
    archives: DataFrame, n_archives: int, batch_id: int
) -> DataFrame:
    """Add `archive_no` to a `stream_zip_folders` micro-batch. Numbers are stable across replays."""
    numbered = _number_by_path(archives, "path", "archive_no")
    archive_no = F.col("archive_no") + (batch_id << _POSITION_BITS)
    return _repartition_locations(
        numbered.withColumn("archive_no", archive_no), n_archives
    )


def read_file_folders(
    spark: SparkSession, folders: Mapping[str, str], name_like: str = "%"
) -> DataFrame:
    """Read the JSON and delimited files in each programme's folder, numbered in path order.

    Files in the same folder form a bundle. All are numbered, but only those whose name matches the
    SQL LIKE pattern `name_like` are opened. A large file is split across several rows; see `spans`.
    A file that isn't UTF-8, or a large file with invalid JSON, yields one row with null text.
    """
    if not folders:
        return empty_input(spark, "member_files")
    files = list_files(
        spark, folders, tuple(f".{extension}" for extension in SPLITTERS)
    )
    files = files.withColumn("folder", F.regexp_replace("path", "/[^/]*$", ""))
    bundle_key = ["folder", "priority"]
    bundles = _number_by_path(
        files.select(bundle_key).distinct(), "folder", "bundle_no"
    )
    numbered = join_lookup(
        _number_by_path(files, "path", "file_no"), bundles, bundle_key
    )
    named = numbered.withColumn("file_name", F.substring_index("path", "/", -1))
    chunks = read_in_chunks(
        materialize(named.filter(F.col("file_name").like(name_like)), "files")
    )
    return chunks.select(
        "file_no", "bundle_no", "programme", "file_name", "file_text", "n_before"
    )
