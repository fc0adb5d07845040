"""Check that each query matches the schema and rows of its DuckDB reference SQL, if it has any."""

import importlib
import importlib.util

import pytest

from aislewise.queries import discover_queries
from tests.support import assert_same_rows, create_duckdb_views

DUCKDB_TYPES = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
}


def collect_sql_statements() -> dict[str, str]:
    statements = {}
    for name, query in discover_queries().items():
        module = f"{query.__module__}_sql"
        if importlib.util.find_spec(module):
            statements[name] = getattr(
                importlib.import_module(module), name.upper(), None
            )
    return {name: statement for name, statement in statements.items() if statement}


@pytest.mark.parametrize("name", collect_sql_statements())
def test_query_matches_reference_sql(spark, any_dir, name):
    expected = create_duckdb_views(any_dir).sql(collect_sql_statements()[name])
    actual = discover_queries()[name](spark, any_dir)
    types = [
        (column, DUCKDB_TYPES.get(dtype, dtype.upper()))
        for column, dtype in actual.dtypes
    ]
    assert types == list(zip(expected.columns, map(str, expected.types)))
    assert_same_rows(actual, expected.fetchall())
