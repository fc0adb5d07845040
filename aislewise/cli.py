"""Load grocery orders into a warehouse, and report on products and shoppers."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame

from aislewise.errors import DataQualityError, WarehouseError
from aislewise.plans.landing import LOADED_FILES
from aislewise.plans.load import LoadStep, run_load
from aislewise.plans.publishing import publish_to_database
from aislewise.plans.rollback import rollback_load
from aislewise.queries import discover_queries
from aislewise.reports import sql_functions
from aislewise.rules import REPAIR_CUTOFF, Rules
from aislewise.session import build_session
from aislewise.sources.database import Database
from aislewise.sources.locations import Folder, JdbcTable, ParquetTable, Sources
from aislewise.sources.order_files import UTF_8, WINDOWS_1252
from aislewise.storage.tables import (
    ORDER_DETAILS,
    QUARANTINE_TABLES,
    STAGING_USER_CATEGORY,
)
from aislewise.storage.warehouse import Warehouse
from aislewise.streaming.orders import start_folder_ingest
from aislewise.streaming.users import ORDER_SIZE_PARTS


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("aislewise").setLevel(logging.INFO)
    try:
        options.command(options)
    except (DataQualityError, WarehouseError) as error:
        raise SystemExit(f"aislewise: {error}") from error


def _init(options: argparse.Namespace) -> None:
    """Create the seven tables of an empty warehouse."""
    Warehouse(build_session(), options.warehouse).create_tables()


def _load(options: argparse.Namespace) -> None:
    """Run a load end to end, or resume it after a failure."""
    if options.orders.startswith("jdbc:"):
        order_table = JdbcTable(
            options.orders, options.jdbc_table, _read_jdbc_options(options)
        )
    else:
        order_table = ParquetTable(options.orders)
    sources = Sources(
        catalog=_get_document_source(options.catalog),
        order_files=_get_document_source(options.order_files),
        order_table=order_table,
        file_encoding=options.encoding,
        arrived_from=options.arrived_from,
        arrived_before=options.arrived_before,
    )
    stop_after = LoadStep(options.stop_after) if options.stop_after else None
    spark = build_session()
    run_load(
        spark,
        sources,
        options.warehouse,
        options.load_id,
        _build_rules(options),
        stop_after,
    )


def _watch(options: argparse.Namespace) -> None:
    """Ingest new order files from a folder into the fact table exactly once."""
    warehouse = Warehouse(build_session(), options.warehouse)
    start_folder_ingest(
        warehouse,
        options.order_files,
        options.interval,
        _build_rules(options),
        options.encoding,
    ).awaitTermination()


def _withdraw(options: argparse.Namespace) -> None:
    """Roll back a load and update the categories and segments."""
    rollback_load(build_session(), options.warehouse, options.load_id)


def _publish(options: argparse.Namespace) -> None:
    """Sync the seven warehouse tables to a relational database."""
    warehouse = Warehouse(build_session(), options.warehouse)
    database = Database(warehouse.spark, options.database, _read_jdbc_options(options))
    publish_to_database(warehouse, database)


def _compact(options: argparse.Namespace) -> None:
    """Compact small files in the append-only tables. No other job may write concurrently."""
    warehouse = Warehouse(build_session(), options.warehouse)
    append_only_tables = (
        ORDER_DETAILS,
        STAGING_USER_CATEGORY,
        LOADED_FILES,
        ORDER_SIZE_PARTS,
    )
    for spec in append_only_tables + QUARANTINE_TABLES:
        if warehouse[spec].exists():
            warehouse[spec].compact()


def _sql(options: argparse.Namespace) -> None:
    """Query the warehouse's tables, quarantine and table functions with Spark SQL."""
    warehouse = Warehouse(build_session(), options.warehouse)
    warehouse.register_views()
    order_lines_df = warehouse[ORDER_DETAILS].read()
    sql_functions.register_order_basket_sizes(order_lines_df)
    sql_functions.register_user_product_totals(order_lines_df)
    _write_or_show(warehouse.spark.sql(options.statement), options)


def _list(options: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in discover_queries().items():
        print(f"{name:<28}{_get_docstring_summary(query)}")


def _run(options: argparse.Namespace) -> None:
    """Run a named query against a snapshot or warehouse without modifying it."""
    _write_or_show(
        discover_queries()[options.name](build_session(), options.tables), options
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="aislewise", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(handler),
            description=_get_docstring_summary(handler),
        )
        subparser.set_defaults(command=handler)
        return subparser

    init = add_command("init", _init)
    load = add_command("load", _load)
    watch = add_command("watch", _watch)
    withdraw = add_command("withdraw", _withdraw)
    publish = add_command("publish", _publish)
    compact = add_command("compact", _compact)
    sql = add_command("sql", _sql)
    add_command("list", _list)
    run = add_command("run", _run)

    for command in (init, load, watch, withdraw, publish, compact, sql):
        command.add_argument(
            "--warehouse", required=True, help="folder of the warehouse"
        )
    for command in (load, watch):
        command.add_argument(
            "--order-files", required=True, help="folder of CSV order files"
        )
        command.add_argument(
            "--encoding", choices=(WINDOWS_1252, UTF_8), default=WINDOWS_1252
        )
        command.add_argument("--repair-cutoff", type=float, default=REPAIR_CUTOFF)
        command.add_argument("--fail-on-invalid-line", action="store_true")
        command.add_argument("--fail-on-unknown-product", action="store_true")
    for command in (load, publish):
        command.add_argument(
            "--jdbc-options", type=Path, help="JSON file with user and password"
        )
    for command in (sql, run):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )

    load.epilog = (
        "A source whose location ends in .parquet is read as an archived table."
    )
    load.add_argument(
        "--load-id", type=int, required=True, help="above all earlier load ids"
    )
    load.add_argument(
        "--catalog", required=True, help="folder of JSON catalog responses"
    )
    load.add_argument("--orders", required=True, help="JDBC URL of the order database")
    load.add_argument(
        "--jdbc-table", default="order_details", help="its table of packed orders"
    )
    load.add_argument("--arrived-from", type=datetime.fromisoformat, metavar="TIME")
    load.add_argument("--arrived-before", type=datetime.fromisoformat, metavar="TIME")
    load.add_argument("--stop-after", choices=[step.value for step in LoadStep])
    watch.add_argument(
        "--interval", help='keep running and look this often, such as "1 minute"'
    )
    publish.add_argument(
        "--database", required=True, help="JDBC URL of the target database"
    )
    withdraw.add_argument("--load-id", type=int, required=True)
    sql.add_argument("statement")
    run.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    run.add_argument(
        "--tables", required=True, help="folder of <table>.parquet, or a warehouse"
    )
    return parser


def _get_docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_document_source(location: str) -> Folder | ParquetTable:
    return (
        ParquetTable(location)
        if location.rstrip("/").endswith(".parquet")
        else Folder(location)
    )


def _read_jdbc_options(options: argparse.Namespace) -> dict[str, str]:
    return json.loads(options.jdbc_options.read_text()) if options.jdbc_options else {}


def _build_rules(options: argparse.Namespace) -> Rules:
    return Rules(
        repair_cutoff=options.repair_cutoff,
        fail_on_invalid_line=options.fail_on_invalid_line,
        fail_on_unknown_product=options.fail_on_unknown_product,
    )


def _write_or_show(result_df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=60)
