"""Helpers for reading and writing input tables without Spark and for comparing results."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from recordfold.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_rows(path, table_name, rows):
    """Write dicts to one Parquet file using an input table's schema. Missing keys become null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(","))
    schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)
    return str(path)


def write_tables(data_dir, **rows):
    """Write all input tables to a directory. Unspecified tables are written empty."""
    for table_name in SCHEMAS:
        write_rows(
            Path(data_dir) / f"{table_name}.parquet",
            table_name,
            rows.get(table_name, []),
        )
    return str(data_dir)


def read_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against the input tables in a directory and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            connection.read_parquet(
                str(Path(data_dir) / f"{table}.parquet")
            ).create_view(table)
        return connection.sql(query).to_arrow_table()


def collect_rows(df):
    """Collect a DataFrame as a list of dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def get_physical_plan(df):
    """Return the physical plan of a DataFrame as a string."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _sort_key(value):
    if isinstance(value, datetime):
        return repr(value.astimezone(timezone.utc))
    return f"{value + 0.0:.6g}" if isinstance(value, float) else repr(value)


def _equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that two lists of dicts contain the same rows, ignoring order."""

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: [_sort_key(row.get(name)) for name in actual[0]]
        )

    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for left, right in zip(sort_rows(actual), sort_rows(expected)):
        assert left.keys() == right.keys(), left.keys() ^ right.keys()
        differences = {
            c: (left[c], right[c]) for c in left if not _equal(left[c], right[c])
        }
        assert not differences, f"{list(left.items())[:2]}: {str(differences)[:1500]}"


def count_scanned_rows(df):
    """Execute a DataFrame and return how many rows its Parquet scans read after data skipping."""

    def sum_scan_rows(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_scan_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_scan_rows(node.plan())
        if node.nodeName().startswith("Scan parquet"):
            return node.metrics().apply("numOutputRows").value()
        return sum(
            sum_scan_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_scan_rows(df._jdf.queryExecution().executedPlan())
