"""Incremental updates of user categories and marketing segments from streaming order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.numbers import sum_quantity
from aislewise.operators.categories import bucket_sums, category_label
from aislewise.operators.joins import join_lookup
from aislewise.operators.segments import (
    SLOT,
    label_segments,
    order_sizes,
    size_histogram,
    user_totals,
)
from aislewise.operators.sizing import estimate_partition_count
from aislewise.rules import DEFAULT_RULES, Rules
from aislewise.schemas import BIGINT, INT, QUANTITY_SUM, TEXT
from aislewise.storage.scratch import materialize, scratch_scope
from aislewise.storage.tables import ORDER_DETAILS, USER_SEGMENTATION, TableSpec
from aislewise.storage.warehouse import Warehouse, WriteId
from aislewise.streaming.runner import start_stream
from aislewise.streaming.upserts import upsert_batch

LIVE_CATEGORIES = TableSpec(
    "live",
    "user_categories",
    {
        "user_id": TEXT,
        "n_lines": BIGINT,
        "buy_total": QUANTITY_SUM,
        "user_category": TEXT,
    },
    unique=("user_id",),
    trail={"batch_id": BIGINT},
)

_SLOT_COLUMNS = {"order_dow": TEXT, "days_since_prior_order": INT}
# Per-batch size increments for each order. An order's total size is the sum of its rows.
ORDER_SIZE_PARTS = TableSpec(
    "live",
    "order_size_parts",
    {"order_id": TEXT, **_SLOT_COLUMNS, "size": QUANTITY_SUM},
)
SIZE_HISTOGRAM = TableSpec(
    "live",
    "size_histogram",
    {**_SLOT_COLUMNS, "value": QUANTITY_SUM, "frequency": BIGINT},
)
_BOOTSTRAP_WRITE_ID = WriteId("stored lines", 0)


def start_user_categories(
    warehouse: Warehouse,
    lines: DataFrame,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain running bucket totals per user and upsert the category of each user in a batch."""
    categories_df = (
        lines.groupBy("user_id")
        .agg(count("*").alias("n_lines"), *bucket_sums(rules.categories))
        .withColumn("user_category", category_label(rules.categories))
        .select(*LIVE_CATEGORIES.columns)
    )
    table = warehouse[LIVE_CATEGORIES]
    return start_stream(
        categories_df, table, partial(upsert_batch, table), "update", interval
    )


def start_user_segments(
    warehouse: Warehouse,
    lines: DataFrame,
    interval: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> StreamingQuery:
    """Publish user segments after each micro-batch, covering stored and streamed order lines.

    The fact table is read only once, to bootstrap the first run. After that the stream owns the
    segmentation table, so batch loads must not refresh it in the same warehouse.
    """
    segments_table = warehouse[USER_SEGMENTATION]
    if not segments_table.has(_BOOTSTRAP_WRITE_ID):
        _bootstrap_from_stored_lines(warehouse, rules)
    update_segments = partial(add_to_segments, warehouse, rules=rules)
    return start_stream(lines, segments_table, update_segments, interval=interval)


def add_to_segments(
    warehouse: Warehouse,
    lines: DataFrame,
    write_id: WriteId,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Merge new order lines into the size histogram and user totals, and relabel affected slots.

    Order sizes are clustered by order ID and segments by slot, so only the batch's range of order
    IDs is scanned and only the files containing its slots are rewritten.

    Each write reads only its own table, tables updated later in the batch, or the already updated
    histogram, so a batch that fails between two writes is safe to retry.
    """
    sizes_table = warehouse[ORDER_SIZE_PARTS]
    histogram_table = warehouse[SIZE_HISTOGRAM]
    segments_table = warehouse[USER_SEGMENTATION]

    batch_sizes_df = materialize(
        order_sizes(lines, rules.bands).select(*ORDER_SIZE_PARTS.columns)
    )
    histogram_df = (
        histogram_table.read()
        .unionByName(
            _compute_histogram_deltas(
                sizes_table.read().filter(
                    _build_range_filter(batch_sizes_df, "order_id")
                ),
                batch_sizes_df,
            )
        )
        .groupBy(*SLOT, "value")
        .agg(F.sum("frequency").alias("frequency"))
    )
    histogram_table.replace(histogram_df.filter("frequency > 0"), write_id)
    sizes_table.append(batch_sizes_df.sortWithinPartitions("order_id"), write_id)

    def filter_affected_slots(segments_df: DataFrame) -> DataFrame:
        pruned_df = segments_df.filter(
            _build_range_filter(batch_sizes_df, "days_since_prior_order")
        )
        return join_lookup(
            pruned_df, batch_sizes_df.select(*SLOT).distinct(), SLOT, "left_semi", True
        )

    def relabel_segments(segments_df: DataFrame) -> DataFrame:
        totals_df = _merge_user_totals(segments_df, user_totals(lines, rules.bands))
        return _repartition_by_slot(
            label_segments(totals_df, histogram_table.read(), rules.bands)
        )

    segments_table.rewrite(filter_affected_slots, relabel_segments, write_id)


@scratch_scope()
def _bootstrap_from_stored_lines(warehouse: Warehouse, rules: Rules) -> None:
    lines = warehouse[ORDER_DETAILS].read()
    sizes_table = warehouse[ORDER_SIZE_PARTS]
    histogram_table = warehouse[SIZE_HISTOGRAM]
    sizes_table.replace(
        order_sizes(lines, rules.bands).orderBy("order_id"), _BOOTSTRAP_WRITE_ID
    )
    histogram_table.replace(size_histogram(sizes_table.read()), _BOOTSTRAP_WRITE_ID)
    segments_df = label_segments(
        user_totals(lines, rules.bands), histogram_table.read(), rules.bands
    )
    warehouse[USER_SEGMENTATION].replace(
        _repartition_by_slot(segments_df), _BOOTSTRAP_WRITE_ID
    )


def _build_range_filter(batch_df: DataFrame, column_name: str) -> Column:
    """Build a min/max predicate for data skipping that covers the batch's values and any nulls."""
    column = col(column_name)
    min_value, max_value, has_nulls = batch_df.agg(
        F.min(column_name), F.max(column_name), bool_or(column.isNull())
    ).first()
    return column.between(min_value, max_value) | (
        column.isNull() & lit(bool(has_nulls))
    )


def _repartition_by_slot(segments_df: DataFrame) -> DataFrame:
    """Range-partition so that each slot spans few files, while still splitting skewed slots."""
    df = materialize(segments_df)
    return df.repartitionByRange(
        estimate_partition_count(df), *reversed(SLOT), "user_id"
    )


def _merge_user_totals(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Add a batch's user totals to the existing totals without shuffling unaffected users."""
    join_keys = ["user_id", *SLOT]
    existing_df, batch_df = (
        df.select(*join_keys, "total_products") for df in (existing_df, batch_df)
    )
    batch_df = materialize(batch_df)
    unchanged_df, matched_df = (
        join_lookup(existing_df, batch_df, join_keys, how, nulls_match=True)
        for how in ("left_anti", "left_semi")
    )
    total = sum_quantity("total_products").alias("total_products")
    return unchanged_df.unionByName(
        matched_df.unionByName(batch_df).groupBy(*join_keys).agg(total)
    )


def _compute_histogram_deltas(
    existing_sizes_df: DataFrame, batch_sizes_df: DataFrame
) -> DataFrame:
    """Return frequency deltas per batch order: -1 for its old size, if any, and +1 for the new."""
    join_keys = ["order_id", *SLOT]
    matched_df = join_lookup(
        existing_sizes_df, batch_sizes_df, join_keys, "left_semi", nulls_match=True
    )
    return (
        matched_df.withColumn("old_size", col("size"))
        .unionByName(batch_sizes_df, allowMissingColumns=True)
        .groupBy(*join_keys)
        .agg(
            sum_quantity("old_size").alias("old_size"),
            sum_quantity("size").alias("new_size"),
        )
        .selectExpr(
            *SLOT, "stack(2, old_size, -1L, new_size, 1L) AS (value, frequency)"
        )
        .dropna()
    )
