"""Small-file utilities for any Hadoop-compatible file system that Spark can read."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, name: str):
    """Look up a JVM class with a single Py4J call instead of one per name segment."""
    return getattr(spark._jvm, name)


def _locate(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _locate(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """List a directory's sorted entry names or a file's own name; empty if the path is missing."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the paths from the JVM as one string to avoid several Py4J calls per path.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(uri.rpartition("/")[2] for uri in joined_paths.split("\0") if uri)


def iter_data_files(spark: SparkSession, path: str) -> Iterator[tuple[str, int]]:
    """Lazily yield the URI and size of each non-hidden file at or below a path."""
    fs, hadoop_path = _locate(spark, path)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        status = statuses.next()
        uri = status.getPath().toString()
        if uri.rpartition("/")[2].startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from iter_data_files(spark, uri)
        else:
            yield uri, status.getLen()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark uses for a path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount table to its URI on the underlying file system."""
    fs, hadoop_path = _locate(spark, path)
    return fs.resolvePath(hadoop_path).toString()


def count_row_groups(spark: SparkSession, path: str) -> int:
    """Count the row groups in a Parquet file, which determine its maximum read parallelism."""
    fs, hadoop_path = _locate(spark, path)
    reader = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        fs.getConf(), hadoop_path
    )
    try:
        return reader.getRowGroups().size()
    finally:
        reader.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file. The file must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"could not create {path}")


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a path under the parent directory that is unique across runs."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named temporary directory and delete it when the context exits."""
    temp_dir = make_unique_path(parent, prefix)
    fs, hadoop_path = _locate(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)
