"""Test that queries with a SQL equivalent match DuckDB's rows, column names and types."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from recordfold.queries import (
    cleaning,
    cleaning_sql,
    consolidation,
    consolidation_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    stored,
    stored_sql,
    streams,
    streams_sql,
)
from tests.support.tables import assert_same_rows, run_sql

MODULES = {
    cleaning: cleaning_sql,
    consolidation: consolidation_sql,
    loading: loading_sql,
    quality: quality_sql,
    stored: stored_sql,
    streams: streams_sql,
}
CASES = [
    pytest.param(getattr(module, name.lower()), statement, id=name.lower())
    for module, sql_module in MODULES.items()
    for name, statement in vars(sql_module).items()
    if name.isupper() and hasattr(module, name.lower())
]


@pytest.fixture(scope="module", autouse=True)
def computed_ahead(results, chosen):
    with ThreadPoolExecutor(3) as pool:
        pool.map(results, chosen(__name__, "query"))


@pytest.mark.parametrize(("query", "statement"), CASES)
def test_query_matches_reference_sql(results, data_dir, query, statement):
    actual = results(query)[data_dir].result()
    expected = run_sql(data_dir, statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
