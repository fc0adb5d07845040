"""Streaming jobs for raw orders: file ingestion, deduplication and match rate monitoring."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, hour, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType

from aislewise.functions.numbers import ratio
from aislewise.functions.text import fingerprint
from aislewise.operators.baskets import explode_items, get_item_field
from aislewise.operators.joins import join_lookup
from aislewise.operators.matching import with_in_catalog_flag
from aislewise.plans.landing import (
    LOADED_FILES,
    ingest_new_files,
    sweep_folder,
    find_unloaded_files,
)
from aislewise.plans.ledger import LoadLedger
from aislewise.rules import DEFAULT_RULES, Rules
from aislewise.schemas import BIGINT, DOUBLE, INT, ORDER_DELIVERY
from aislewise.sources.file_folders import read_file_folder, stream_file_names
from aislewise.sources.file_pieces import CHUNK_BYTES, split_large_files
from aislewise.sources.order_files import WINDOWS_1252
from aislewise.storage.scratch import materialize
from aislewise.storage.tables import (
    ORDER_DETAILS,
    REJECTED_LINES,
    REJECTED_RECORDS,
    TableSpec,
)
from aislewise.storage.warehouse import Warehouse, WriteId
from aislewise.streaming.runner import start_stream
from aislewise.streaming.upserts import upsert_batch

DISTINCT_DELIVERIES = TableSpec("live", "distinct_deliveries", ORDER_DELIVERY)
HOURLY_MATCH_RATE = TableSpec(
    "live",
    "hourly_match_rate",
    {
        "day": DateType(),
        "hour": INT,
        **dict.fromkeys(("n_orders", "n_items", "n_unmatched"), BIGINT),
        "unmatched_share": DOUBLE,
    },
    unique=("day", "hour"),
    trail={"batch_id": BIGINT},
)


def start_folder_ingest(
    warehouse: Warehouse,
    landing_dir: str,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
    encoding: str = WINDOWS_1252,
    files_per_batch: int | None = None,
    piece_bytes: int = CHUNK_BYTES,
) -> StreamingQuery:
    """Append the resolved order lines of each file in ``landing_dir`` to the fact table once.

    Only file names are streamed. Each micro-batch reads its files like a batch load, splitting
    large ones into chunks. Empty and hidden files are picked up at startup and with every batch.
    """

    def ingest_batch(arrivals: DataFrame, write_id: WriteId) -> None:
        file_names = [
            row.file_name for row in find_unloaded_files(warehouse, arrivals).collect()
        ]
        if file_names:
            files_df = read_file_folder(
                warehouse.spark, landing_dir, piece_bytes, file_names
            )
            ingest_new_files(warehouse, files_df, write_id, rules, encoding)
        sweep_folder(warehouse, landing_dir, rules, encoding)

    LoadLedger(warehouse).require_all_completed()
    sweep_folder(warehouse, landing_dir, rules, encoding)
    arrivals = stream_file_names(warehouse.spark, landing_dir, files_per_batch)
    return _start_file_stream(warehouse, arrivals, ingest_batch, interval)


def start_archive_ingest(
    warehouse: Warehouse,
    archive: DataFrame,
    arrivals: DataFrame,
    rules: Rules = DEFAULT_RULES,
    encoding: str = WINDOWS_1252,
) -> StreamingQuery:
    """Ingest archived files from a stream of ``file_name``, like :func:`start_folder_ingest`."""

    def ingest_batch(file_names_df: DataFrame, write_id: WriteId) -> None:
        files_df = join_lookup(
            archive, materialize(file_names_df), ["file_name"], "left_semi"
        )
        ingest_new_files(
            warehouse, split_large_files(files_df), write_id, rules, encoding
        )

    return _start_file_stream(warehouse, arrivals, ingest_batch)


def start_delivery_dedup(
    warehouse: Warehouse, deliveries: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct version of an order once, no matter how late its duplicates arrive.

    No watermark is set, since it would let late duplicates through or drop late originals. The
    state store therefore retains every version, but only as a 32-byte digest.
    """
    orders_df = deliveries.select(*ORDER_DELIVERY)
    deduplicated_df = (
        orders_df.mapInArrow(_deduplicate_within_partition, orders_df.schema)
        .withColumn("digest", fingerprint(*ORDER_DELIVERY))
        .dropDuplicates(["digest"])
    )
    table = warehouse[DISTINCT_DELIVERIES]
    return start_stream(
        deduplicated_df, table, table.append, interval=interval, appended=[table]
    )


def start_match_rate_monitor(
    warehouse: Warehouse,
    deliveries: DataFrame,
    catalog: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Count orders, items and unmatched items per hour. Late rows update their event-time hour."""
    orders_df = deliveries.filter(col("recorded_at").isNotNull()).select(
        to_date("recorded_at").alias("day"),
        hour("recorded_at").alias("hour"),
        "order_detail",
    )
    items_df = explode_items(orders_df).withColumns(
        {name: get_item_field(name) for name in ("product", "aisle")}
    )
    hourly_df = (
        with_in_catalog_flag(items_df, catalog)
        .groupBy("day", "hour")
        .agg(
            count_if(col("item_pos") == 0).alias("n_orders"),
            count("*").alias("n_items"),
            count_if(~col("in_catalog")).alias("n_unmatched"),
        )
        .withColumn("unmatched_share", ratio("n_unmatched", "n_items"))
    )
    table = warehouse[HOURLY_MATCH_RATE]
    return start_stream(
        hourly_df, table, partial(upsert_batch, table), "update", interval
    )


def _start_file_stream(
    warehouse: Warehouse,
    arrivals: DataFrame,
    ingest_batch: Callable[[DataFrame, WriteId], None],
    interval: str | None = None,
) -> StreamingQuery:
    target = warehouse[LOADED_FILES]
    data_tables = [
        warehouse[spec] for spec in (ORDER_DETAILS, REJECTED_LINES, REJECTED_RECORDS)
    ]
    return start_stream(
        arrivals,
        target,
        ingest_batch,
        interval=interval,
        appended=[target, *data_tables],
    )


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch before the shuffle, which Spark's streaming dedup does not do.

    A source that resends one order in a loop would otherwise skew the shuffle onto a single task.
    """
    for batch in batches:
        grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
        yield from grouped.aggregate([]).to_batches()
