"""End-to-end batch load from the three raw sources into all seven warehouse tables."""

from __future__ import annotations

import logging
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.errors import WarehouseError
from aislewise.operators.baskets import to_packed_orders
from aislewise.plans.catalog import (
    merge_staged_catalog,
    products_after_merge,
    stage_catalog,
)
from aislewise.plans.facts import next_load_id, promote_staged_lines
from aislewise.plans.ingest import admit_lines, admit_records
from aislewise.plans.ledger import LoadLedger, load_write_id
from aislewise.plans.users import (
    append_bucket_totals,
    refresh_user_categories,
    refresh_user_segments,
)
from aislewise.rules import DEFAULT_RULES, Rules
from aislewise.session import run_concurrently
from aislewise.sources.locations import Sources
from aislewise.storage.scratch import scratch_scope
from aislewise.storage.tables import (
    ORDER_DETAILS,
    STAGING_ORDER_DETAILS,
    STAGING_PRODUCT_DETAILS,
)
from aislewise.storage.warehouse import Warehouse, WriteId

log = logging.getLogger(__name__)


class LoadStep(Enum):
    """Steps after which a load can be paused and later resumed."""

    STAGING = "staging"
    BUCKET_HISTORY = "bucket-history"


def run_load(
    spark: SparkSession,
    sources: Sources,
    warehouse_location: str,
    load_id: int,
    rules: Rules = DEFAULT_RULES,
    stop_after: LoadStep | None = None,
) -> None:
    """Run a batch load, creating the warehouse if it does not exist.

    The call is idempotent per ``load_id`` because each table tracks the last load that wrote to it:
    a retry performs only the missing writes, and rerunning a completed load is a no-op. A new
    ``load_id`` reloads all source rows, as orders are never deduplicated. ``stop_after`` pauses the
    load, for example to inspect the staged lines and the quarantine before anything is published.
    """
    warehouse = Warehouse(spark, warehouse_location)
    ledger = LoadLedger(warehouse)
    write_id = load_write_id(load_id)
    if load_id in ledger.completed():
        log.info("%s is complete already", write_id)
        return
    if load_id not in ledger.started():
        warehouse.create_tables()
        if load_id < next_load_id(warehouse):
            raise WarehouseError(
                f"load id {load_id} is not above those in the fact table"
            )
        ledger.start(load_id)

    log.info("%s: refreshing the catalog and staging orders", write_id)
    _stage_sources(warehouse, sources, write_id, rules)
    if stop_after is LoadStep.BUCKET_HISTORY:
        append_bucket_totals(warehouse, write_id, rules)
    if stop_after is not None:
        log.info("%s is left open after %s", write_id, stop_after.value)
        return

    def publish_categories() -> None:
        refresh_user_categories(warehouse, write_id, rules)

    def publish_facts_and_segments() -> None:
        promote_staged_lines(warehouse, load_id)
        if warehouse[ORDER_DETAILS].last_write(write_id.writer) != load_id:
            raise WarehouseError(
                f"another job has used the id of {write_id}, which stays staged"
            )
        refresh_user_segments(warehouse, write_id, rules)

    log.info("%s: publishing categories, facts and segments", write_id)
    run_concurrently(spark, publish_categories, publish_facts_and_segments)
    ledger.complete(load_id)
    log.info("%s is complete", write_id)


@scratch_scope()
def _stage_sources(
    warehouse: Warehouse, sources: Sources, write_id: WriteId, rules: Rules
) -> None:
    """Truncate both staging tables, refresh the catalog, and stage all orders matched against it.

    File and database orders are resolved together, so a misspelling found in both is fuzzy-matched
    only once. Staging needs the new products but not their surrogate keys, so it runs concurrently
    with the catalog merge.
    """
    spark = warehouse.spark
    staging = warehouse[STAGING_ORDER_DETAILS]
    merge_catalog = partial(merge_staged_catalog, warehouse, write_id)
    if staging.has(write_id):
        merge_catalog()
        return
    for spec in (STAGING_PRODUCT_DETAILS, STAGING_ORDER_DETAILS):
        warehouse[spec].truncate(WriteId("start of load", write_id.number))

    def ingest_catalog() -> None:
        stage_catalog(warehouse, sources.read_responses(spark), write_id)

    def read_orders() -> DataFrame:
        files = sources.read_order_files(spark)
        file_orders = admit_records(warehouse, files, write_id, sources.file_encoding)
        return file_orders.unionByName(
            to_packed_orders(sources.read_order_table(spark))
        )

    def stage_lines(orders: DataFrame) -> None:
        catalog = products_after_merge(warehouse)
        staging.append(
            admit_lines(warehouse, orders, catalog, staging, write_id, rules), write_id
        )

    _, orders = run_concurrently(spark, ingest_catalog, read_orders)
    run_concurrently(spark, merge_catalog, partial(stage_lines, orders))
