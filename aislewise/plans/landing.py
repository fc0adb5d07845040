"""Ingest order files directly into the fact table, once per file name, and report their status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col, count_if, lit, when

from aislewise.operators.joins import join_lookup
from aislewise.plans.facts import next_load_id
from aislewise.plans.ingest import admit_lines, admit_records
from aislewise.plans.ledger import LoadLedger
from aislewise.rules import DEFAULT_RULES, Rules
from aislewise.schemas import TEXT
from aislewise.sources.catalog import parse_responses
from aislewise.sources.file_folders import list_ignored_files, read_file_folder
from aislewise.sources.order_files import WINDOWS_1252, WRONG_FIELD_COUNT
from aislewise.storage.scratch import materialize, scratch_scope
from aislewise.storage.tables import (
    ORDER_DETAILS,
    PRODUCT_DETAILS,
    REJECTED_RECORDS,
    TableSpec,
)
from aislewise.storage.warehouse import Warehouse, WriteId

LOADED_FILES = TableSpec("live", "loaded_files", {"file_name": TEXT})
# File list of the latest sweep, written before ingestion so that a retry processes the same files.
SWEPT_FILES = TableSpec("live", "swept_files", {"file_name": TEXT})

_SWEEP_ID = "sweep"


@scratch_scope()
def ingest_new_files(
    warehouse: Warehouse,
    files: DataFrame,
    write_id: WriteId,
    rules: Rules = DEFAULT_RULES,
    encoding: str = WINDOWS_1252,
) -> None:
    """Ingest files with previously unseen names as a single load, then mark them as loaded.

    Fails if a batch load is still in progress, to avoid reusing its load id.
    """
    LoadLedger(warehouse).require_all_completed()
    new_names = materialize(find_unloaded_files(warehouse, files))
    new_files = join_lookup(files, new_names, ["file_name"], "left_semi")
    orders = admit_records(warehouse, new_files, write_id, encoding)
    catalog = warehouse[PRODUCT_DETAILS].read()
    fact_table = warehouse[ORDER_DETAILS]
    lines = admit_lines(warehouse, orders, catalog, fact_table, write_id, rules)
    fact_table.append(
        lines.withColumn("load_id", lit(next_load_id(warehouse))), write_id
    )
    warehouse[LOADED_FILES].append(new_names, write_id)


def find_unloaded_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return each distinct ``file_name`` in ``files`` that has not been loaded yet."""
    file_names = files.select("file_name").distinct()
    return file_names.join(warehouse[LOADED_FILES].read(), "file_name", "left_anti")


@scratch_scope()
def sweep_folder(
    warehouse: Warehouse,
    folder: str,
    rules: Rules = DEFAULT_RULES,
    encoding: str = WINDOWS_1252,
) -> None:
    """Load or quarantine a folder's empty and hidden files, which the streaming source skips."""
    spark = warehouse.spark
    sweep_table = warehouse[SWEPT_FILES]
    pending_names = list_ignored_files(spark, folder)
    while True:
        write_id = WriteId(
            _SWEEP_ID, (warehouse[LOADED_FILES].last_write(_SWEEP_ID) or 0) + 1
        )
        if not sweep_table.has(write_id):
            pending_df = spark.createDataFrame(
                [(name,) for name in pending_names], SWEPT_FILES.schema
            )
            if (
                not pending_names
                or find_unloaded_files(warehouse, pending_df).isEmpty()
            ):
                return
            sweep_table.replace(find_unloaded_files(warehouse, pending_df), write_id)
        batch_names = [row.file_name for row in sweep_table.read().collect()]
        files = read_file_folder(spark, folder, names=batch_names)
        ingest_new_files(warehouse, files, write_id, rules, encoding)
        pending_names = sorted({*pending_names} - {*batch_names})


def summarize_order_files(warehouse: Warehouse) -> DataFrame:
    """Return each loaded file's ``status``, line count and count of lines with no department."""
    loaded = warehouse[ORDER_DETAILS].read(trail=True).select("source", "department")
    rejected = (
        warehouse[REJECTED_RECORDS].read().filter(col("reason") != WRONG_FIELD_COUNT)
    )
    rows = loaded.unionByName(
        rejected.select("source", "reason"), allowMissingColumns=True
    )
    return _summarize_files(
        warehouse[LOADED_FILES].read(), rows.withColumnRenamed("source", "file_name")
    )


def summarize_catalog_responses(responses: DataFrame) -> DataFrame:
    """Return each response file's ``status``, item count and count of items with no department."""
    return _summarize_files(
        responses, parse_responses(responses.select("file_name", "body"))
    )


def _summarize_files(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Count valid ``rows`` per file. Any row with a ``reason`` marks its file as rejected."""
    is_valid = col("reason").isNull()
    totals = rows.groupBy("file_name").agg(
        when(~bool_and(is_valid), "rejected").alias("status"),
        count_if(is_valid).alias("n_rows"),
        count_if(is_valid & col("department").isNull()).alias("n_no_department"),
    )
    summary = files.select("file_name").join(totals, "file_name", "left")
    return summary.fillna({"status": "loaded", "n_rows": 0, "n_no_department": 0})
