"""Reports on reloaded, late-arriving and missing orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from aislewise.functions.numbers import parse_order_number, sum_quantity
from aislewise.operators.joins import join_lookup
from aislewise.operators.running import with_preceding_aggregate
from aislewise.schemas import ORDER_LINE
from aislewise.storage.scratch import materialize


def find_reloaded_orders(lines: DataFrame) -> DataFrame:
    """Return orders stored by multiple loads, with the lines and quantity that later loads added.

    ``identical`` is true if every load stored the same lines. Full rows are compared only for the
    few orders found by a first pass over the key columns.
    """
    reloaded = (
        lines.dropna(subset=["order_id"])
        .groupBy("order_id")
        .agg(
            count_distinct("load_id").alias("n_loads"),
            F.min("load_id").alias("first_load"),
        )
        .filter("n_loads > 1")
    )
    order_columns = ["order_id", "n_loads", "first_load"]
    line_columns = [
        *order_columns,
        *(name for name in ORDER_LINE if name != "order_id"),
    ]
    n_copies = col("count")
    per_line = (
        join_lookup(lines, reloaded, ["order_id"], "inner")
        .groupBy(*line_columns, "load_id")
        .count()
        .groupBy(*line_columns)
        .agg(
            F.sum(when(col("load_id") > col("first_load"), n_copies)).alias("surplus"),
            (
                (count("*") == col("n_loads")) & (F.min(n_copies) == F.max(n_copies))
            ).alias("even"),
        )
    )
    surplus_quantity = coalesce(col("surplus") * col("add_to_cart_order"), lit(0))
    return per_line.groupBy(*order_columns).agg(
        F.sum("surplus").alias("surplus_lines"),
        sum_quantity(surplus_quantity).alias("surplus_quantity"),
        bool_and("even").alias("identical"),
    )


def find_order_number_gaps(lines: DataFrame) -> DataFrame:
    """Return the ranges of missing order numbers between 1 and each user's latest order."""
    order_number = col("order_number")
    orders = with_preceding_aggregate(
        _get_numbered_orders(lines),
        "previous",
        "max",
        "order_number",
        "user_id",
        order_number,
    )
    gap_start = coalesce("previous", lit(0)) + 1
    return orders.filter(gap_start < order_number).select(
        "user_id",
        gap_start.alias("gap_start"),
        (order_number - 1).alias("gap_end"),
        (order_number - gap_start).alias("n_missing"),
    )


def find_late_orders(lines: DataFrame) -> DataFrame:
    """Return late-arriving orders, i.e. those first stored after their ``due_load``.

    ``due_load`` is the first load that contains a higher order number for the same user.
    """
    orders = with_preceding_aggregate(
        _get_numbered_orders(lines),
        "due_load",
        "min",
        "first_load",
        "user_id",
        -col("order_number"),
    )
    delay = col("first_load") - col("due_load")
    return orders.withColumn("loads_late", delay).filter(delay > 0)


def _get_numbered_orders(lines: DataFrame) -> DataFrame:
    """Return each user's valid order numbers with the ``first_load`` that stored them."""
    order_number = parse_order_number(col("order_number")).alias("order_number")
    orders = lines.groupBy("user_id", order_number).agg(
        F.min("load_id").alias("first_load")
    )
    return materialize(orders).dropna()
