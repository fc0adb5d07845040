"""Sales reports: department and aisle rollups, time profiles and reorder rates."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    grouping,
    lit,
    lower,
    sort_array,
    struct,
    upper,
)

from aislewise.functions.numbers import ratio, sum_quantity
from aislewise.operators.joins import join_on
from aislewise.operators.quantiles import histogram, histogram_quantiles
from aislewise.schemas import DOUBLE, QUANTITY_SUM

_ROLLUP_COLUMNS = ("department", "aisle")
_ROLLUP_LEVELS = ("aisle", "department", "total")


def compute_sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up lines, orders, users and quantity by lower-cased aisle, by department and overall.

    A rollup with two distinct counts would shuffle nine copies of each line. To avoid that, the
    distinct counts are first converted to additive per-aisle counts that are summed at each level.
    """
    normalized = lines.withColumns({name: lower(name) for name in _ROLLUP_COLUMNS})
    aisle_metrics = normalized.groupBy(*_ROLLUP_COLUMNS).agg(
        count("*").alias("n_lines"), sum_quantity().alias("quantity")
    )
    for id_column in ("order_id", "user_id"):
        aisle_metrics = aisle_metrics.unionByName(
            _count_distinct_by_level(normalized, id_column), allowMissingColumns=True
        )
    level_index = (grouping("department") + grouping("aisle")).cast("int")

    def distinct_count(id_column: str) -> Column:
        level_sums = array(*(F.sum(col(id_column)[level]) for level in _ROLLUP_LEVELS))
        return coalesce(level_sums[level_index], lit(0))

    totals = aisle_metrics.rollup(*_ROLLUP_COLUMNS).agg(
        lit(list(_ROLLUP_LEVELS))[level_index].alias("level"),
        F.sum("n_lines").alias("n_lines"),
        distinct_count("order_id").alias("n_orders"),
        distinct_count("user_id").alias("n_users"),
        sum_quantity("quantity").alias("quantity"),
    )
    return totals.withColumn("overall", lines.agg(sum_quantity()).scalar()).select(
        "level",
        *_ROLLUP_COLUMNS,
        "n_lines",
        "n_orders",
        "n_users",
        "quantity",
        ratio("quantity", "overall").alias("quantity_share"),
    )


def compute_time_profile(lines: DataFrame) -> DataFrame:
    """Compute orders, users, quantity and median order size per weekday and hour."""
    time_columns = ["order_dow", "order_hour_of_day"]
    valid_lines = lines.filter(col("order_id").isNotNull())
    order_size = coalesce(F.sum("add_to_cart_order"), lit(0)).alias("size")
    size_histogram = histogram(
        valid_lines.groupBy(*time_columns, "order_id").agg(order_size),
        time_columns,
        "size",
    )
    order_stats = histogram_quantiles(
        size_histogram, time_columns, {"median_size": Decimal("0.5")}
    )
    user_counts = valid_lines.groupBy(*time_columns).agg(
        count_distinct("user_id").alias("n_users")
    )
    return (
        join_on(order_stats, user_counts, time_columns, "inner", nulls_match=True)
        .withColumn(
            "day_orders", F.sum("n_values").over(Window.partitionBy("order_dow"))
        )
        .select(
            *time_columns,
            col("n_values").alias("n_orders"),
            "n_users",
            col("total").cast(QUANTITY_SUM).alias("quantity"),
            col("median_size").cast(DOUBLE),
            ratio("n_values", "day_orders").alias("day_share"),
        )
    )


def compute_reorder_rates(lines: DataFrame) -> DataFrame:
    """Compute purchases, buyers, repeat buyers and the share of repeat purchases per product."""
    buyers = (
        lines.dropna(subset=["product", "user_id", "order_id"])
        .groupBy(upper("product").alias("product_upper"), "user_id")
        .agg(count_distinct("order_id").alias("n_purchases"))
    )
    products = buyers.groupBy("product_upper").agg(
        F.sum("n_purchases").alias("n_purchases"),
        count("*").alias("n_buyers"),
        count_if(col("n_purchases") > 1).alias("n_repeat_buyers"),
    )
    return products.withColumn(
        "reorder_rate", expr("(n_purchases - n_buyers) / n_purchases")
    )


def _count_distinct_by_level(lines: DataFrame, id_column: str) -> DataFrame:
    """Return additive per-aisle distinct counts of ``id_column`` for each rollup level.

    ``aisle`` counts every id in the aisle. ``department`` counts an id only in its first aisle, in
    sort order, within each department, and ``total`` only in its first aisle overall. The set of
    aisles collected per id is bounded by the size of the report.
    """
    sorted_aisles = sort_array(collect_set(struct(*_ROLLUP_COLUMNS))).alias("places")
    aisles_per_id = (
        lines.dropna(subset=[id_column]).groupBy(id_column).agg(sorted_aisles)
    )
    is_first = col("index") == 0
    same_department = expr("get(places, index - 1).department <=> place.department")
    counts = struct(
        count("*").alias("aisle"),
        count_if(is_first | ~same_department).alias("department"),
        count_if(is_first).alias("total"),
    )
    return (
        aisles_per_id.selectExpr("places", "posexplode(places) AS (index, place)")
        .groupBy("place.department", "place.aisle")
        .agg(counts.alias(id_column))
    )
