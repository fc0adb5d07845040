"""Parquet tables with atomic, idempotent writes.

Plain Parquet has no transactions, so each write goes to a new directory and is committed by a small
version file only after it is complete and validated. A failed job leaves the previous version
intact, a job can read the table it is replacing, and data is never overwritten.
Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from aislewise.errors import DataQualityError, WarehouseError
from aislewise.operators.columns import conform_to_schema
from aislewise.operators.keys import summarize_keys, with_compact_keys
from aislewise.storage.files import SharedPath
from aislewise.storage.tables import CORE_TABLES, QUARANTINE_TABLES, TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WriteId:
    """Idempotency key: a writer name and its monotonically increasing load or batch number."""

    writer: str
    number: int

    def __str__(self) -> str:
        return f"{self.writer} {self.number}"


@dataclass(frozen=True)
class _TableVersion:
    """Table snapshot. ``paths`` are relative to the table location unless they have a scheme."""

    number: int = 0
    schema: str = ""
    paths: list[str] = field(default_factory=list)
    highest: dict[str, int] = field(default_factory=dict)
    last_writes: dict[str, int] = field(default_factory=dict)


class Table:
    """A table in a :class:`Warehouse`. Metadata is reloaded from storage on every call."""

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location
        self.spec = spec
        self._versions = SharedPath(spark, f"{location}/versions")

    def exists(self) -> bool:
        """Return whether the table has been created or written. A missing table reads as empty."""
        return self._version_file(1).exists()

    def read(self, trail: bool = False) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        df = self._scan(self._current().paths)
        return df if trail else df.drop(*self.spec.trail)

    def paths(self) -> list[str]:
        """Return the current version's Parquet files and directories, for non-Spark readers."""
        return [self._resolve(path) for path in self._current().paths]

    def version(self) -> int:
        """Return the version number, which every write increments, or 0 for a missing table."""
        return self._current().number

    def next_value(self, column: str) -> int:
        """Return the next value above the column's high-water mark, which survives truncation."""
        return self._current().highest.get(column, 0) + 1

    def next_key(self) -> int:
        return self.next_value(self.spec.key)

    def last_write(self, writer: str) -> int | None:
        """Return the number of the last load or batch committed by ``writer``."""
        return self._current().last_writes.get(writer)

    def has(self, write_id: WriteId | None) -> bool:
        """Return whether this write, or a later one by the same writer, has been committed."""
        last_committed = self.last_write(write_id.writer) if write_id else None
        return last_committed is not None and write_id.number <= last_committed

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._commit(_TableVersion(), [], {})

    def adopt(self, *locations: str) -> None:
        """Register existing Parquet data in an empty table without copying or modifying it."""
        current = self._current()
        if current.paths:
            raise WarehouseError(f"{self.spec.name} already holds data")
        paths = [SharedPath(self.spark, location).absolute() for location in locations]
        max_exprs = [f"max({name}) AS {name}" for name in self.spec.rising_columns]
        max_values = (
            self._scan(paths).selectExpr(max_exprs).first().asDict()
            if max_exprs
            else {}
        )
        self._commit(current, paths, max_values)

    def append(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Append rows, matching columns by name. No-op if ``write_id`` is already committed.

        Unique surrogate keys are generated if ``df`` has no surrogate key column.
        """
        if not self.has(write_id):
            current = self._current()
            self._write(
                current, current.paths, df, write_id, current.highest.get(self.spec.key)
            )

    def replace(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Atomically replace all rows with ``df``. Otherwise behaves like :meth:`append`."""
        if not self.has(write_id):
            self._write(self._current(), [], df, write_id)

    def truncate(self, write_id: WriteId | None = None) -> None:
        """Remove all rows from the table."""
        if not self.has(write_id):
            self._commit(self._current(), [], {}, write_id)

    def rewrite(
        self,
        filter_affected: Callable[[DataFrame], DataFrame],
        transform: Callable[[DataFrame], DataFrame],
        write_id: WriteId | None = None,
    ) -> None:
        """Atomically update, delete and insert rows, rewriting only the affected files.

        ``filter_affected`` selects the rows that will change and must preserve their columns.
        ``transform`` receives every row of the affected files and returns the replacement rows.
        """
        if not self.has(write_id):
            current = self._current()
            affected_files, retained_files = self._split_files(current, filter_affected)
            self._write(
                current, retained_files, transform(self._scan(affected_files)), write_id
            )

    def compact(self, small_file_bytes: int = 16 << 20) -> None:
        """Compact the small files produced by frequent appends, preserving all rows."""
        current = self._current()
        large_files, small_files = self._split_files(
            current,
            lambda df: df.filter(col("_metadata.file_size") >= small_file_bytes),
        )
        if len(small_files) > 1:
            self._write(
                current, large_files, self._scan(small_files).hint("rebalance"), None
            )

    def _split_files(
        self, version: _TableVersion, row_filter: Callable[[DataFrame], DataFrame]
    ) -> tuple[list[str], list[str]]:
        """Return the files containing rows that match ``row_filter``, and the remaining files."""

        def to_relative_path(uri: str) -> str:
            return _normalize_file_uri(uri).removeprefix(f"{self.location}/")

        df = self._scan(version.paths)
        all_files = set(map(to_relative_path, df.inputFiles()))
        if not all_files:
            return [], []
        filtered_df = row_filter(df.withColumn("file", col("_metadata.file_path")))
        matched_files = {
            to_relative_path(row.file)
            for row in filtered_df.select("file").distinct().collect()
        }
        return sorted(matched_files), sorted(all_files - matched_files)

    def _version_file(self, version_number: int) -> SharedPath:
        return self._versions / f"{version_number:012}.json"

    def _current(self) -> _TableVersion:
        """Find the latest version by binary search, since streams create too many to list."""

        def is_at_or_after_latest(version_number: int) -> bool:
            return not self._version_file(version_number + 1).exists()

        low, high = 0, 1
        while not is_at_or_after_latest(high):
            low, high = high + 1, high * 4
        version_number = bisect_left(
            range(high), True, lo=low, key=is_at_or_after_latest
        )
        if version_number == 0:
            return _TableVersion()
        return _TableVersion(
            **json.loads(self._version_file(version_number).read_text())
        )

    def _resolve(self, path: str) -> str:
        return path if urlsplit(path).scheme else f"{self.location}/{path}"

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.spec.stored_schema).parquet(
            *map(self._resolve, paths)
        )

    def _write(
        self,
        current: _TableVersion,
        retained_paths: list[str],
        df: DataFrame,
        write_id: WriteId | None,
        previous_max_key: int | None = None,
    ) -> None:
        spec = self.spec
        if spec.key and spec.key not in df.columns:
            df = with_compact_keys(df, spec.key, self.next_key())
        data_dir = f"data/{uuid.uuid4().hex}"
        df = conform_to_schema(df, spec.stored_schema, optional=spec.trail)
        df.write.parquet(
            self._resolve(data_dir), partitionBy=list(spec.partition_by) or None
        )
        max_values = (
            self._check_keys(self._scan([data_dir]), previous_max_key)
            if spec.key
            else {}
        )
        self._commit(current, [*retained_paths, data_dir], max_values, write_id)
        log.info("%s: published version %d", spec.name, current.number + 1)

    def _check_keys(
        self, written_df: DataFrame, previous_max_key: int | None
    ) -> dict[str, int | None]:
        """Validate the primary key of written rows and return the key and counter maxima."""
        key_stats = summarize_keys(written_df, *self.spec.rising_columns).first()
        if key_stats.n_keys != key_stats.n_rows:
            raise DataQualityError(f"{self.spec.key} must be filled and unique")
        if (
            key_stats.n_rows
            and previous_max_key is not None
            and key_stats.lowest <= previous_max_key
        ):
            raise DataQualityError(
                f"appended {self.spec.key} values must be above {previous_max_key}"
            )
        return key_stats.highest.asDict()

    def _commit(
        self,
        current: _TableVersion,
        paths: list[str],
        max_values: Mapping[str, int | None],
        write_id: WriteId | None = None,
    ) -> None:
        high_water_marks = current.highest | {
            name: max(value, current.highest.get(name, value))
            for name, value in max_values.items()
            if value is not None
        }
        last_writes = current.last_writes | (
            {write_id.writer: write_id.number} if write_id else {}
        )
        schema = self.spec.stored_schema.simpleString()
        version = _TableVersion(
            current.number + 1, schema, paths, high_water_marks, last_writes
        )
        try:
            self._version_file(version.number).publish_text(json.dumps(asdict(version)))
        except FileExistsError as error:
            raise WarehouseError(
                f"another job changed {self.spec.name} meanwhile"
            ) from error


def _normalize_file_uri(uri: str) -> str:
    """Normalize a percent-encoded file URI, since Spark reports them in several formats."""
    parts = urlsplit(uri)
    host = f"//{parts.netloc}" if parts.netloc else ""
    return f"{parts.scheme}:{host}{unquote(parts.path)}"


class Warehouse:
    """Tables stored under one root directory as ``<location>/<namespace>/<table>``."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = SharedPath(spark, location).absolute()

    def __getitem__(self, spec: TableSpec) -> Table:
        return Table(self.spark, f"{self.location}/{spec.namespace}/{spec.name}", spec)

    def create_tables(self) -> None:
        """Create any core tables that do not exist yet."""
        for spec in CORE_TABLES:
            self[spec].create()

    def quarantine(
        self, spec: TableSpec, rejected_df: DataFrame, write_id: WriteId
    ) -> None:
        """Append rows to a quarantine table, tagged with the load or batch that rejected them."""
        self[spec].append(
            rejected_df.withColumn("rejected_by", lit(str(write_id))), write_id
        )

    def register_views(
        self, specs: Iterable[TableSpec] = CORE_TABLES + QUARANTINE_TABLES
    ) -> None:
        """Register each table's current snapshot as a temp view of the same name."""
        for spec in specs:
            self[spec].read().createOrReplaceTempView(spec.name)
