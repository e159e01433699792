"""Fixtures for the shared Spark session and the datasets that every query is tested on."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from recordfold.sinks.projects import get_project_table
from recordfold.sinks.workspace import Workspace
from recordfold.sources.tables import table_path
from tests.support import odd_data
from tests.support.tables import write_tables

JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # On tables this small, planning, compilation and memory allocation dominate the runtime.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.buffer.pageSize", "1m")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        # A time zone far from UTC exposes results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    return session


def _test_data_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(f"set TEST_DATA_DIR to the folder that holds {name}", returncode=4)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return _test_data_path("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _test_data_path("sf0.1")


@pytest.fixture(scope="session")
def chosen(request):
    """Return a function that lists a parameter's values across a module's selected tests.

    Jobs on tiny tables leave most cores idle, so a module may run all of its jobs concurrently.
    """

    def get_param_values(module_name, param_name):
        tests = [
            test
            for test in request.session.items
            if test.module.__name__ == module_name
        ]
        param_sets = [
            test.callspec.params for test in tests if hasattr(test, "callspec")
        ]
        return list(
            dict.fromkeys(
                params[param_name] for params in param_sets if param_name in params
            )
        )

    return get_param_values


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_data.make_tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def results(spark, sample_dir, odd_dir, empty_dir):
    """Provide cached query results per dataset, computed concurrently as each leaves cores idle."""

    @cache
    def compute_results(query):
        def run_query(input_dir):
            return query(spark, input_dir).toArrow()

        with ThreadPoolExecutor() as pool:
            return {
                input_dir: pool.submit(run_query, input_dir)
                for input_dir in (sample_dir, odd_dir, empty_dir)
            }

    return compute_results


@pytest.fixture
def rows_from(results, data_dir):
    """Return a function that collects a query's rows on the current dataset as dicts."""
    return lambda query: results(query)[data_dir].result().to_pylist()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work"))


@pytest.fixture
def target(spark, odd_dir, tmp_path):
    """Return a target table seeded with the stored projects of the edge-case dataset."""
    return get_project_table(
        spark, str(tmp_path / "target"), table_path(odd_dir, "stored_projects")
    )
