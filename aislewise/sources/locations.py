"""Locations of the three input sources of a load."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislewise.schemas import CATALOG_RESPONSES, DB_ORDERS, ORDER_FILES, TIMESTAMP
from aislewise.sources.catalog import read_response_folder
from aislewise.sources.database import Database
from aislewise.sources.file_folders import read_file_folder
from aislewise.sources.file_pieces import split_large_files
from aislewise.sources.order_files import WINDOWS_1252


@dataclass(frozen=True)
class Folder:
    """A folder of raw documents, one per file, on any Hadoop file system."""

    path: str


@dataclass(frozen=True)
class ParquetTable:
    """A source archived as Parquet, with its schema from :mod:`aislewise.schemas`."""

    path: str


@dataclass(frozen=True)
class JdbcTable:
    """A table in a relational database."""

    url: str
    table: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8


@dataclass(frozen=True)
class Sources:
    """The input sources of a single load.

    ``arrived_from`` (inclusive) and ``arrived_before`` (exclusive) filter by arrival time, so that
    incremental loads can share growing sources. Rows with a null timestamp are only included when
    ``arrived_before`` is unset.
    """

    catalog: Folder | ParquetTable
    order_files: Folder | ParquetTable
    order_table: JdbcTable | ParquetTable
    file_encoding: str = WINDOWS_1252
    arrived_from: datetime | None = None
    arrived_before: datetime | None = None

    def read_responses(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.catalog, Folder):
            responses = read_response_folder(spark, self.catalog.path)
        else:
            responses = spark.read.schema(CATALOG_RESPONSES).parquet(self.catalog.path)
        return self._in_period(responses, "fetched_at")

    def read_order_files(self, spark: SparkSession) -> DataFrame:
        if isinstance(self.order_files, Folder):
            return self._in_period(
                read_file_folder(spark, self.order_files.path), "landed_at"
            )
        archive = spark.read.schema(ORDER_FILES).parquet(self.order_files.path)
        return split_large_files(self._in_period(archive, "landed_at"))

    def read_order_table(self, spark: SparkSession) -> DataFrame:
        source = self.order_table
        if isinstance(source, JdbcTable):
            database = Database(
                spark, source.url, source.options, source.max_connections
            )
            orders = database.read(source.table, split_column="order_id")
        else:
            orders = spark.read.schema(DB_ORDERS).parquet(source.path)
        return self._in_period(orders, "recorded_at")

    def _in_period(self, df: DataFrame, time_column: str) -> DataFrame:
        arrived_at = col(time_column)
        if self.arrived_before is not None:
            df = df.filter(
                arrived_at < lit(self.arrived_before.isoformat()).cast(TIMESTAMP)
            )
        if self.arrived_from is not None:
            start = lit(self.arrived_from.isoformat()).cast(TIMESTAMP)
            df = df.filter(arrived_at.isNull() | (arrived_at >= start))
        return df
