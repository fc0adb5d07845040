"""Streaming merge of catalog service responses into the product catalog."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, when
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.joins import join_lookup
from aislewise.operators.keys import with_compact_keys
from aislewise.operators.products import first_spellings
from aislewise.plans.catalog import admit_items
from aislewise.schemas import PRODUCT_COLUMNS
from aislewise.storage.tables import PRODUCT_DETAILS
from aislewise.storage.warehouse import Warehouse, WriteId
from aislewise.streaming.runner import start_stream


def start_catalog_merge(
    warehouse: Warehouse, responses: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Merge a stream of catalog responses into the stored catalog."""
    merge_batch = partial(merge_responses, warehouse)
    return start_stream(
        responses, warehouse[PRODUCT_DETAILS], merge_batch, interval=interval
    )


def merge_responses(
    warehouse: Warehouse, responses: DataFrame, write_id: WriteId
) -> None:
    """Merge one micro-batch, treating each response as a separate catalog refresh.

    Each product stores the highest response ID that listed it and whether its first occurrence
    replaced an existing row, so the result is independent of arrival order and batch boundaries.
    """
    catalog = warehouse[PRODUCT_DETAILS]
    natural_key = list(PRODUCT_COLUMNS)
    existing_df = catalog.read(trail=True)
    items_df = first_spellings(
        admit_items(warehouse, responses, write_id), within=["response_id"]
    )
    incoming_df = items_df.groupBy(*natural_key).agg(
        F.max("response_id").alias("response_id")
    )
    audit_df = existing_df.groupBy(*natural_key).agg(
        F.max("last_response_id").alias("last_response_id"),
        F.max(get_stream_action(otherwise="replaced")).alias("action"),
    )
    upserts_df = (
        join_lookup(incoming_df, audit_df, natural_key, nulls_match=True)
        .withColumn("last_response_id", greatest("last_response_id", "response_id"))
        .fillna({"action": "inserted"})
        .drop("response_id")
    )
    unchanged_df = join_lookup(
        existing_df, incoming_df, natural_key, "left_anti", nulls_match=True
    )
    keyed_df = with_compact_keys(upserts_df, PRODUCT_DETAILS.key, catalog.next_key())
    catalog.replace(unchanged_df.unionByName(keyed_df), write_id)


def get_stream_action(otherwise: str = "kept") -> Column:
    """Return a catalog row's merge action, or ``otherwise`` if no response has listed it."""
    return when(col("last_response_id").isNotNull(), col("action")).otherwise(otherwise)
