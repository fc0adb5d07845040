"""JDBC access to relational databases, as a source of orders and a sink for tables."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from decimal import Decimal

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession

from aislewise.errors import DataQualityError
from aislewise.operators.columns import normalize_column_names
from aislewise.schemas import TEXT, get_max_length
from aislewise.storage.tables import TableSpec

_JDBC_BATCH_SIZE = 10_000
_RELOAD_ATTEMPTS = 3
_DATABASE_DROPPED_SQLSTATE = "08006"


class Database:
    """A JDBC database. ``options``, such as ``user`` and ``password``, are passed to Spark.

    At most ``max_connections`` tasks connect concurrently, regardless of cluster size.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        max_connections: int = 8,
    ):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.max_connections = max_connections

    def read(self, table: str, split_column: str | None = None) -> DataFrame:
        """Read the full table with lowercase column names.

        The read is range-partitioned on ``split_column``, a numeric or string column matched
        case-insensitively, into partitions with similar row counts. Bounds are queried with the
        standard ``OFFSET`` clause, which is cheap if the column is indexed. The result is only
        repartitioned if there are fewer ranges than cores, e.g. when a skewed value spans several.
        """
        df, bounds = self._reader().option("dbtable", table).load(), []
        if split_column is not None:
            name = {name.lower(): name for name in df.columns}.get(split_column.lower())
            if name is None:
                raise DataQualityError(f"missing columns: {split_column}")
            bounds = self._even_bounds(table, f'"{name}"')
        if bounds:
            predicates = _build_partition_predicates(f'"{name}"', bounds)
            df = self._reader().jdbc(self.url, table, predicates=predicates)
        cores = self.spark.sparkContext.defaultParallelism
        return normalize_column_names(
            df.repartition(cores) if len(bounds) + 1 < cores else df
        )

    def create_table(self, table: str, spec: TableSpec) -> None:
        """Create a table with the column types and lengths of a warehouse table.

        No unique index is created, because parallel bulk inserts can deadlock on one.
        """
        definitions = [
            f"{name} {self._column_type(spec, name)}" for name in spec.columns
        ]
        self.execute(f"CREATE TABLE {table} ({', '.join(definitions)})")

    def append(self, df: DataFrame, table: str) -> None:
        """Insert rows by column name, creating the table if it does not exist."""
        self._writer(df, table).save(mode="append")

    def reload(self, df: DataFrame, table: str) -> int:
        """Truncate the table, preserving its definition, and insert each row exactly once.

        If an executor is lost right after a task commits, the task retry inserts duplicates. A row
        count check detects this and restarts the reload. Returns the number of rows written.
        """
        expected_count = df.count()
        for _ in range(_RELOAD_ATTEMPTS):
            self._writer(df, table).option("truncate", True).save(mode="overwrite")
            if (
                self._first_row(f"SELECT COUNT(*) AS n_rows FROM {table}")[0]
                == expected_count
            ):
                return expected_count
        raise DataQualityError(
            f"{table} does not hold the {expected_count} rows that were written"
        )

    def execute(self, *statements: str) -> None:
        """Execute statements that return no rows in a single transaction."""
        with closing(_connect(self.spark, self.url, self.options)) as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            finally:
                connection.rollback()

    def schemas(self) -> set[str]:
        with closing(_connect(self.spark, self.url, self.options)) as connection:
            result_set = connection.getMetaData().getSchemas()
            names = set()
            while result_set.next():
                names.add(result_set.getString(1))
            return names

    def text_type(self, length: int | None = None) -> str:
        """Return the SQL type for text of up to ``length`` code points, or unbounded if None."""
        is_derby = self.url.startswith("jdbc:derby:")
        if length is None:
            return "CLOB" if is_derby else "TEXT"
        return f"VARCHAR({2 * length if is_derby else length})"

    def _first_row(self, query: str) -> Row:
        return self._reader().option("query", query).load().first()

    def _even_bounds(self, table: str, column: str) -> list[str]:
        """Return distinct partition bounds as SQL literals, targeting one range per connection."""
        from_clause = f"FROM {table} WHERE {column} IS NOT NULL"
        with closing(_connect(self.spark, self.url, self.options)) as connection:

            def fetch_scalar(query: str) -> object:
                result_set = connection.createStatement().executeQuery(query)
                return result_set.getObject(1) if result_set.next() else None

            n_rows = int(fetch_scalar(f"SELECT COUNT(*) {from_clause}"))
            n_partitions = self.max_connections
            bounds = [
                fetch_scalar(
                    f"SELECT {column} {from_clause} ORDER BY {column}"
                    f" OFFSET {n_rows * index // n_partitions} ROWS FETCH NEXT 1 ROWS ONLY"
                )
                for index in range(1, n_partitions)
            ]
        return list(dict.fromkeys(filter(None, map(_to_sql_literal, bounds))))

    def _reader(self) -> DataFrameReader:
        defaults = {"fetchsize": _JDBC_BATCH_SIZE, "preferTimestampNTZ": True}
        return self.spark.read.format("jdbc").options(
            url=self.url, **(defaults | self.options)
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        defaults = {"batchsize": _JDBC_BATCH_SIZE}
        writer = df.repartition(self.max_connections).write.format("jdbc")
        return writer.options(url=self.url, dbtable=table, **(defaults | self.options))

    def _column_type(self, spec: TableSpec, name: str) -> str:
        if name == spec.key:
            return "BIGINT NOT NULL"
        if spec.columns[name] != TEXT:
            return spec.columns[name].simpleString()
        if self.url.startswith("jdbc:derby:"):
            # Spark binds Derby text as CLOB, and Derby counts a surrogate pair as two characters.
            return f"CLOB({2 * get_max_length(name)})"
        return f"VARCHAR({get_max_length(name)})"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Create an in-memory Derby database and drop it on exit.

    It needs no server but is only visible to this process, so it only works in local mode.
    """
    # Without this, Derby leaves a log file in the working directory.
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:aislewise{uuid.uuid4().hex}"
    _connect(spark, url, {"create": "true"}).close()
    try:
        database = Database(spark, url)
        # Parallel inserts block each other on page allocation, so use a large page size.
        database.execute(
            "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.storage.pageSize', '32768')"
        )
        yield database
    finally:
        try:
            _connect(spark, url, {"drop": "true"})
        except Py4JJavaError as error:
            # Derby reports a successful drop as an error with this SQLSTATE.
            if error.java_exception.getSQLState() != _DATABASE_DROPPED_SQLSTATE:
                raise


def _to_sql_literal(value: object) -> str | None:
    """Format a partition bound as a dialect-independent SQL literal, or None if unsupported.

    Strings are truncated at the first unsafe character.
    """
    if isinstance(value, str):
        return "'{}'".format(re.match(r"[\w .:-]*", value).group())
    return (
        str(value)
        if type(value) in (int, float, Decimal) and math.isfinite(value)
        else None
    )


def _build_partition_predicates(column: str, bounds: list[str]) -> list[str]:
    """Build predicates so each row matches exactly one, however the database sorts the bounds."""
    predicates, lower_bound_conditions = [], []
    for bound in bounds:
        predicates.append(
            " AND ".join([*lower_bound_conditions, f"{column} < {bound}"])
        )
        lower_bound_conditions.append(f"{column} >= {bound}")
    return [*predicates, f"{' AND '.join(lower_bound_conditions)} OR {column} IS NULL"]


def _connect(spark: SparkSession, url: str, options: Mapping[str, str]):
    properties = spark._jvm.java.util.Properties()
    for name, value in options.items():
        properties.setProperty(name, value)
    return spark._jvm.java.sql.DriverManager.getConnection(url, properties)
