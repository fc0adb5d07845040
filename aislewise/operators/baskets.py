"""Parsing of delimited basket strings into typed order lines."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode,
    split,
    struct,
    when,
)

from aislewise.functions.logic import first_match
from aislewise.functions.numbers import parse_abs_decimal, parse_abs_int
from aislewise.functions.text import strip, strip_to_null, exceeds_max_length
from aislewise.operators.columns import (
    conform_to_schema,
    normalize_column_names,
    with_columns_evaluated_once,
)
from aislewise.operators.sizing import repartition_if_small
from aislewise.schemas import (
    FIELD_SEPARATOR,
    ITEM_SEPARATOR,
    ORDER_HEADER,
    ORDER_IDENTIFIERS,
    PACKED_ORDER_COLUMNS,
    QUANTITY,
    TEXT,
    build_schema,
)

# The source name under which lines from the order database are staged.
DATABASE_SOURCE = "SQL SERVER"

_ITEM_FIELDS = ("product", "aisle", "quantity")


def to_packed_orders(table: DataFrame, source: str = DATABASE_SOURCE) -> DataFrame:
    """Conform an orders table to the all-string schema of file records, ignoring column case."""
    schema = build_schema(dict.fromkeys(PACKED_ORDER_COLUMNS, TEXT))
    orders = conform_to_schema(normalize_column_names(table), schema)
    return orders.select(lit(source).alias("source"), "*")


def explode_items(orders: DataFrame) -> DataFrame:
    """Explode orders into one row per ``item``, with its ``item_pos`` and ``fields``.

    Empty items are kept, and a null basket produces one empty item.
    """
    items = split(coalesce("order_detail", lit("")), re.escape(ITEM_SEPARATOR))
    return (
        orders.select("*", posexplode(items).alias("item_pos", "item"))
        .drop("order_detail")
        .withColumn("fields", split("item", re.escape(FIELD_SEPARATOR)))
    )


def get_item_field(name: str) -> Column:
    """Return an item's stripped ``product``, ``aisle`` or ``quantity``; null if absent or blank."""
    return strip_to_null(get("fields", _ITEM_FIELDS.index(name)))


def extract_product_names(orders: DataFrame) -> DataFrame:
    """Return the stripped product ``name`` of every basket item that has one, valid or not."""
    items = explode_items(repartition_if_small(orders.select("order_detail")))
    return (
        with_columns_evaluated_once(items, {"name": get_item_field("product")})
        .select("name")
        .dropna()
    )


def unpack_orders(orders: DataFrame) -> DataFrame:
    """Parse packed orders into one typed line per item, with a rejection ``reason`` if invalid.

    Strings are stripped. Numbers are converted to absolute values and rounded half up to fit their
    columns. ``reason`` is null for valid lines; invalid lines keep their original text in ``raw``.
    """
    items = explode_items(_with_typed_header(repartition_if_small(orders)))
    fields_df = with_columns_evaluated_once(
        items, {name: get_item_field(name) for name in _ITEM_FIELDS}
    )
    typed_df = with_columns_evaluated_once(
        fields_df, {"add_to_cart_order": parse_abs_decimal(col("quantity"), QUANTITY)}
    )
    item_reason = first_match(
        [
            (
                col("add_to_cart_order").isNull() & col("quantity").isNotNull(),
                "bad_quantity",
            ),
            (exceeds_max_length(["product"]), "long_product"),
            (exceeds_max_length(["aisle"]), "long_aisle"),
        ]
    )
    raw = struct("order_hour_of_day", "days_since_prior_order", "item")
    return typed_df.withColumn("reason", coalesce("header_reason", item_reason)).select(
        "source",
        *ORDER_IDENTIFIERS,
        col("hour").alias("order_hour_of_day"),
        col("days").alias("days_since_prior_order"),
        "item_pos",
        "product",
        "aisle",
        "add_to_cart_order",
        "reason",
        when(col("reason").isNotNull(), raw).alias("raw"),
    )


def get_valid_lines(unpacked: DataFrame) -> DataFrame:
    """Return the lines from :func:`unpack_orders` that passed validation."""
    return unpacked.filter(col("reason").isNull()).select(
        *ORDER_HEADER, "item_pos", "product", "aisle", "add_to_cart_order", "source"
    )


def get_invalid_lines(unpacked: DataFrame) -> DataFrame:
    """Return the lines that failed validation, with their raw header and item values."""
    return unpacked.filter(col("reason").isNotNull()).select(
        "source", *ORDER_IDENTIFIERS, "item_pos", "raw.*", "reason"
    )


def _with_typed_header(orders: DataFrame) -> DataFrame:
    """Add parsed ``hour`` and ``days``, and a ``header_reason`` that rejects the whole order."""
    hour = strip("order_hour_of_day")
    days = strip("days_since_prior_order")
    typed_df = with_columns_evaluated_once(
        orders, {"hour": parse_abs_int(hour), "days": parse_abs_int(days)}
    )
    reason = first_match(
        [
            (col("hour").isNull() & (hour != ""), "bad_hour"),
            (col("days").isNull() & (days != ""), "bad_days"),
            (exceeds_max_length(ORDER_IDENTIFIERS), "long_identifier"),
            (exceeds_max_length(["source"]), "long_source"),
        ]
    )
    return with_columns_evaluated_once(typed_df, {"header_reason": reason})
