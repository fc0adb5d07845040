"""Streaming jobs run by replaying a table in three micro-batches, restarting before the last."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.segments import SLOT
from aislewise.sources.snapshot import Snapshot
from aislewise.storage.tables import ORDER_DETAILS, PRODUCT_DETAILS, USER_SEGMENTATION
from aislewise.streaming.catalog import start_catalog_merge, get_stream_action
from aislewise.streaming.orders import (
    DISTINCT_DELIVERIES,
    HOURLY_MATCH_RATE,
    start_archive_ingest,
    start_delivery_dedup,
    start_match_rate_monitor,
)
from aislewise.streaming.replay import replay
from aislewise.streaming.upserts import read_current_rows
from aislewise.streaming.users import (
    LIVE_CATEGORIES,
    start_user_categories,
    start_user_segments,
)


def stream_order_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest each arriving order file exactly once into an empty fact table and return the table.

    Files are tracked by name, so a copy with a different name is also ingested.
    """
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy(PRODUCT_DETAILS)
    archive = snapshot["order_files"]
    replay(
        archive.select("file_name"), partial(start_archive_ingest, warehouse, archive)
    )
    return warehouse[ORDER_DETAILS].read().drop("load_id")


def stream_catalog_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge catalog responses as they arrive and return the final catalog with each row's action.

    Case variants are only deduplicated within a response, so variants from different responses
    remain separate rows.
    """
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy(PRODUCT_DETAILS)
    replay(snapshot["catalog_responses"], partial(start_catalog_merge, warehouse))
    catalog = warehouse[PRODUCT_DETAILS].read(trail=True)
    return catalog.withColumn("action", get_stream_action()).drop(PRODUCT_DETAILS.key)


def stream_user_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update each user's category as order lines arrive and return the final categories."""
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy()
    lines = snapshot["order_details"].select(
        "user_id", "department", "add_to_cart_order"
    )
    replay(lines, partial(start_user_categories, warehouse))
    return read_current_rows(warehouse[LIVE_CATEGORIES])


def stream_user_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh segments from the stored and incoming staged lines and return the final segments."""
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy(ORDER_DETAILS)
    replay(snapshot["staging_order_details"], partial(start_user_segments, warehouse))
    segments = warehouse[USER_SEGMENTATION].read(trail=True)
    return segments.select("user_id", *SLOT, "total_products", "user_segmentation")


def stream_order_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate the order stream and return one row per distinct order version.

    A corrected order is a new version. ``recorded_at`` is not part of the deduplication key.
    """
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy()
    replay(snapshot["db_orders"], partial(start_delivery_dedup, warehouse))
    return warehouse[DISTINCT_DELIVERIES].read()


def stream_hourly_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monitor hourly order volume and the share of unmatched items, and return the final counts.

    A rising ``unmatched_share`` signals a stale catalog before the next load would reveal it.
    """
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy()
    start_monitor = partial(
        start_match_rate_monitor, warehouse, catalog=snapshot["product_details"]
    )
    replay(snapshot["db_orders"], start_monitor)
    return read_current_rows(warehouse[HOURLY_MATCH_RATE])
