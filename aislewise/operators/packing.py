"""Serialize stored order lines back into the delimited basket format used by the sources."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    sort_array,
    struct,
)

from aislewise.schemas import FIELD_SEPARATOR, ITEM_SEPARATOR, ORDER_HEADER, TEXT


def is_packable() -> Column:
    """Return a predicate for lines that contain neither separator, as the format has no escaping."""
    text = concat_ws("", "product", "aisle")
    return ~(text.contains(ITEM_SEPARATOR) | text.contains(FIELD_SEPARATOR))


def pack_orders(lines: DataFrame) -> DataFrame:
    """Pack lines into one record per load and order header, with the line count as ``n_items``.

    Lines are serialized in key order, and unpackable lines are dropped. Each basket is a single
    string, so the job fails if one would exceed Spark's 2 GB limit.
    """
    fields = ("product", "aisle", "add_to_cart_order")
    item_text = concat_ws(
        FIELD_SEPARATOR, *(coalesce(col(name).cast(TEXT), lit("")) for name in fields)
    )
    sorted_items = sort_array(
        collect_list(struct("prod_order_details_key", item_text.alias("text")))
    )
    group_cols = ["load_id", *ORDER_HEADER]
    # Repartition first: map-side aggregation would not reduce the text shuffled, and would sort
    # and spill every input split.
    grouped = lines.filter(is_packable()).repartition(*group_cols).groupBy(*group_cols)
    return grouped.agg(
        array_join(sorted_items["text"], ITEM_SEPARATOR).alias("order_detail"),
        count("*").alias("n_items"),
    )
