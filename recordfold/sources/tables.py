"""Input table schemas and readers. Each is a file or folder at `<data_dir>/<table>.parquet`."""

from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from recordfold import filesystem
from recordfold.schema import (
    FLAT_COLUMNS,
    PROJECT_FIELDS,
    STORED_COLUMNS,
    string_ddl,
    typed_ddl,
)


def _child_schema(columns: str) -> str:
    return f"row_no bigint, programme string, projectid string, {string_ddl(columns.split())}"


SCHEMAS = {
    "raw_projects": f"row_no bigint, programme string, priority int, {string_ddl(PROJECT_FIELDS)}",
    "raw_organizations": _child_schema(
        "name role country organizationurl contactform city"
    ),
    "raw_topics": _child_schema("topic title"),
    "raw_science_terms": _child_schema(
        "euroscivoccode code euroscivoc euroscivoctitle title label euroscivoclabel"
    ),
    "raw_web_links": _child_schema("physurl url"),
    "raw_legal_bases": _child_schema("legalbasis"),
    "archives": (
        "archive_no bigint, programme string, priority int, file_format string, zip_bytes binary"
    ),
    "member_files": (
        "file_no bigint, bundle_no bigint, programme string, file_name string, file_text string"
    ),
    "project_feed": "delivery_no bigint, programme string, published_at timestamp, body string",
    "stored_projects": typed_ddl(STORED_COLUMNS),
    "staged_projects": f"row_no bigint, load_no bigint, {typed_ddl(FLAT_COLUMNS)}",
    "countries": "code string, country_name string",
}

# Below this many compressed bytes, task startup overhead outweighs the gain in parallelism.
MIN_BYTES_PER_TASK = 256 << 10
# A stream processes a backlog in micro-batches of this many files, checkpointing after each.
FILES_PER_BATCH = 1000
# By default Spark skips files more than a week older than the newest it has seen, and files that
# are moved or restored into a folder keep their modification time.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema. Columns missing from its files are null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_input(spark: SparkSession, name: str) -> DataFrame:
    """Return an empty DataFrame with the named input table's schema."""
    return spark.createDataFrame([], SCHEMAS[name]).limit(0)


def repartition_if_needed(rows: DataFrame, path: str) -> DataFrame:
    """Repartition the table at `path` if scanning its files cannot keep half the cores busy.

    A Parquet row group is read by a single task. Tables with enough row groups, which includes all
    large tables, keep their scan partitioning and avoid a shuffle.
    """
    spark = rows.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    file_sizes = dict(islice(filesystem.iter_data_files(spark, path), n_cores // 2 + 1))
    if 2 * len(file_sizes) > n_cores:
        return rows
    n_partitions = min(n_cores, sum(file_sizes.values()) // MIN_BYTES_PER_TASK)
    if (
        n_partitions < 2
        or 2 * sum(filesystem.count_row_groups(spark, f) for f in file_sizes)
        > n_partitions
    ):
        return rows
    return rows.repartition(n_partitions)


def bytes_per_core(rows: DataFrame) -> int:
    """Estimate the input size in bytes per core, or return 0 if there are no input files."""
    # Keep the file names in the JVM, as there may be millions of them.
    if not len(rows._jdf.inputFiles()):
        return 0
    n_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return n_bytes // rows.sparkSession.sparkContext.defaultParallelism


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, repartitioned if needed for costly work such as unzipping or parsing."""
    return repartition_if_needed(
        read_input(spark, data_dir, name), table_path(data_dir, name)
    )


def build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    """Build a stream reader that reads each file once, regardless of age, in bounded batches."""
    reader = spark.readStream.schema(schema)
    return reader.options(maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE)


def stream_input(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read an input table as a stream of its existing and newly arriving files."""
    path = table_path(data_dir, name)
    reader = build_stream_reader(spark, SCHEMAS[name], files_per_batch)
    if not filesystem.is_file(spark, path):
        return reader.parquet(path)
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    stream = reader.parquet(table_path(data_dir, f"{{{name}}}"))
    return repartition_if_needed(stream, path)
