"""Column helpers for renaming, casting, unions and avoiding repeated expression evaluation."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct
from pyspark.sql.types import StructType

from aislewise.errors import DataQualityError


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, since casing varies between sources."""
    return df.toDF(*(name.lower() for name in df.columns))


def conform_to_schema(
    df: DataFrame, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Select and cast the schema's columns by name, filling missing ``optional`` ones with null."""
    present = set(df.columns)
    missing = [
        name for name in schema.names if name not in present and name not in optional
    ]
    if missing:
        raise DataQualityError(f"missing columns: {', '.join(missing)}")
    return df.selectExpr(
        *(
            f"CAST({field.name if field.name in present else 'NULL'}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in schema
        )
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines an ordinary column's expression into every filter that references it.
    The output of a single-row generator is not inlined.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
