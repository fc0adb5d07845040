"""Helpers for building small tables and comparing results."""

from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise.sources.snapshot import SCHEMAS

INPUT_TABLES = [name for name in SCHEMAS if name != "user_segmentation"]


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that two multisets of rows are equal, comparing floats within a tolerance."""
    actual = (
        collect_rows(actual)
        if isinstance(actual, DataFrame)
        else [tuple(row) for row in actual]
    )
    expected = [tuple(row) for row in expected]

    def mask_floats(row):
        return tuple(
            float if isinstance(value, float) else _to_hashable(value) for value in row
        )

    actual_counts = Counter(map(mask_floats, actual))
    expected_counts = Counter(map(mask_floats, expected))
    unexpected = list(actual_counts - expected_counts)[:5]
    missing = list(expected_counts - actual_counts)[:5]
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {unexpected}\nmissing: {missing}"

    sort_order = {key: index for index, key in enumerate(expected_counts)}

    def extract_floats(rows):
        keyed_floats = sorted(
            (
                sort_order[mask_floats(row)],
                [value for value in row if isinstance(value, float)],
            )
            for row in rows
        )
        return [value for _, values in keyed_floats for value in values]

    assert extract_floats(actual) == pytest.approx(
        extract_floats(expected), rel=1e-9, abs=1e-12
    )


def _to_hashable(value):
    return tuple(value) if isinstance(value, list) else value


def read_rows(tables_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()


def create_duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
    return connection


def write_snapshot(output_dir: Path, **tables: list) -> str:
    """Write a Parquet snapshot from tuple or dict rows; omitted tables are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in INPUT_TABLES:
        schema = SCHEMAS[name]
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
            for row in tables.get(name, [])
        ]
        table = pa.Table.from_pylist(rows, to_arrow_schema(schema))
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_stored_lines(*overrides: dict) -> list[dict]:
    """Build one fact row per dict of overrides, using default values and sequential keys."""
    defaults = {
        "order_id": "1",
        "user_id": "1",
        "order_number": "1",
        "order_dow": "0",
        "order_hour_of_day": 9,
        "days_since_prior_order": 7,
        "product": "Apple",
        "aisle": "fruit",
        "department": "produce",
        "load_id": 1,
    }
    lines = []
    for key, override in enumerate(overrides, start=1):
        line = {"prod_order_details_key": key, **defaults, **override}
        quantity = line.pop("quantity", 1)
        lines.append(
            line
            | {"add_to_cart_order": None if quantity is None else Decimal(quantity)}
        )
    return lines


def make_lines_df(spark, *overrides: dict) -> DataFrame:
    return make_table_df(spark, "order_details", make_stored_lines(*overrides))


def make_table_df(spark, table: str, rows: list) -> DataFrame:
    return spark.createDataFrame(rows, SCHEMAS[table])


def get_physical_plan(df: DataFrame, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out
