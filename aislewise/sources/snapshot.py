"""A read-only view of the sources and the warehouse, against which any job can be run."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.baskets import to_packed_orders, unpack_orders
from aislewise.schemas import CATALOG_RESPONSES, DB_ORDERS, ORDER_FILES
from aislewise.session import run_concurrently
from aislewise.sources.file_pieces import split_large_files
from aislewise.sources.locations import ParquetTable, Sources
from aislewise.sources.order_files import filter_accepted_records, parse_order_files
from aislewise.storage.scratch import create_scratch_folder
from aislewise.storage.tables import CORE_TABLES, TableSpec
from aislewise.storage.warehouse import Warehouse, WriteId

log = logging.getLogger(__name__)

_TABLE_SPECS = {spec.name: spec for spec in CORE_TABLES}
SCHEMAS = {
    "catalog_responses": CATALOG_RESPONSES,
    "order_files": ORDER_FILES,
    "db_orders": DB_ORDERS,
    **{name: spec.schema for name, spec in _TABLE_SPECS.items()},
}

# The write ID used when a single job writes to a working copy.
DRY_RUN_WRITE_ID = WriteId("trial run", 1)


class Snapshot:
    """A folder that holds a warehouse, or one ``<table>.parquet`` file or folder per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    def __getitem__(self, table: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[table]).parquet(*self._paths(table))

    def sources(self) -> Sources:
        """Return the three raw tables as the sources of a load."""
        return Sources(
            catalog=ParquetTable(*self._paths("catalog_responses")),
            order_files=ParquetTable(*self._paths("order_files")),
            order_table=ParquetTable(*self._paths("db_orders")),
        )

    def file_orders(self) -> DataFrame:
        """Return the packed orders from all accepted records in the order files."""
        return filter_accepted_records(
            parse_order_files(split_large_files(self["order_files"]))
        )

    def database_orders(self) -> DataFrame:
        """Return the packed orders from the order database."""
        return to_packed_orders(self["db_orders"])

    def database_lines(self) -> DataFrame:
        """Return the unpacked order lines from the database, including invalid ones."""
        return unpack_orders(self.database_orders())

    def source_lines(self) -> DataFrame:
        """Return the unpacked order lines from the files and database, including invalid ones."""
        return unpack_orders(self.file_orders().unionByName(self.database_orders()))

    def working_copy(self, *specs: TableSpec) -> Warehouse:
        """Create a scratch warehouse with shallow clones of the given snapshot tables.

        No data is copied, and writes to the warehouse do not affect the snapshot. The warehouse is
        deleted when the application ends.
        """
        warehouse = Warehouse(
            self.spark, str(create_scratch_folder(self.spark, "warehouse"))
        )
        clone_tasks = (
            partial(warehouse[spec].adopt, *self._paths(spec.name)) for spec in specs
        )
        run_concurrently(self.spark, *clone_tasks)
        log.info("writing to a working copy in %s", warehouse.location)
        return warehouse

    def _paths(self, table: str) -> list[str]:
        if table in _TABLE_SPECS:
            warehouse_table = Warehouse(self.spark, self.folder)[_TABLE_SPECS[table]]
            if warehouse_table.exists():
                return warehouse_table.paths()
        return [f"{self.folder}/{table}.parquet"]
