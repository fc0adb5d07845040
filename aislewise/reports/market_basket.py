"""Market basket analysis: product affinity, frequent itemsets and shopper similarity."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    least,
    lit,
    lower,
    size,
    struct,
    try_divide,
    upper,
)

from aislewise.functions.numbers import ratio
from aislewise.operators.cooccurrence import (
    build_cooccurrence_matrix,
    count_item_frequencies,
    explode_matrix,
    assign_item_ids,
)
from aislewise.operators.graphs import page_rank
from aislewise.operators.itemsets import find_frequent_itemsets
from aislewise.operators.joins import join_lookup
from aislewise.operators.similar_sets import find_similar_sets
from aislewise.storage.scratch import materialize


def get_basket_items(lines: DataFrame, item: Column) -> DataFrame:
    """Return non-null ``(basket, item)`` rows, where a basket is one order across all loads."""
    return lines.select(col("order_id").alias("basket"), item.alias("item")).filter(
        "basket IS NOT NULL AND item IS NOT NULL"
    )


def compute_pair_affinity(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Compute lift and confidence in both directions for product pairs meeting minimum support."""
    basket_items = get_basket_items(lines, upper("product"))
    n_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(n_baskets * min_support))
    # Prune infrequent products first: a pair cannot be more frequent than either of its products.
    products = assign_item_ids(
        count_item_frequencies(basket_items).filter(col("frequency") >= min_count)
    )
    entries = explode_matrix(build_cooccurrence_matrix(basket_items, products))
    frequent = materialize(
        entries.filter(f"weight >= {min_count} AND node <= neighbour")
    )
    item_counts = frequent.filter("node = neighbour").selectExpr(
        "node AS item_id", "weight AS n_baskets"
    )
    product = struct("item", "n_baskets").alias("product")
    product_lookup = materialize(
        products.join(item_counts, "item_id").select("item_id", product)
    )
    pairs = frequent.filter("node < neighbour").withColumnRenamed("weight", "n_both")
    for join_key, side in (("node", "a"), ("neighbour", "b")):
        pairs = join_lookup(
            pairs, product_lookup.toDF(join_key, side), [join_key], "inner"
        )
    product_a = least("a", "b")
    product_b = greatest("a", "b")
    pair_counts = pairs.select(
        product_a["item"].alias("product_a"),
        product_b["item"].alias("product_b"),
        "n_both",
        product_a["n_baskets"].alias("n_a"),
        product_b["n_baskets"].alias("n_b"),
    )
    return pair_counts.withColumns(
        {
            "confidence_ab": ratio("n_both", "n_a"),
            "confidence_ba": ratio("n_both", "n_b"),
            "lift": expr(f"double(n_both) * {n_baskets} / (double(n_a) * n_b)"),
        }
    )


def find_frequent_aisle_sets(
    lines: DataFrame, min_baskets: int = 10, min_support: Fraction = Fraction(1, 100)
) -> DataFrame:
    """Return all aisle itemsets, of any size, that meet the minimum support."""
    basket_items = get_basket_items(lines, lower("aisle"))
    n_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(n_baskets * min_support))
    return find_frequent_itemsets(basket_items, min_count).select(
        col("items").alias("aisles"),
        size("items").alias("set_size"),
        "n_baskets",
        try_divide("n_baskets", lit(n_baskets)).alias("support"),
    )


def compute_copurchase_pagerank(lines: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, weighted by shared orders."""
    basket_items = get_basket_items(lines, upper("product"))
    products = assign_item_ids(count_item_frequencies(basket_items))
    ranks = page_rank(build_cooccurrence_matrix(basket_items, products), iterations)
    product_names = products.selectExpr("item_id AS node", "item AS product_upper")
    return product_names.join(ranks, "node").drop("node")


def find_similar_shoppers(
    lines: DataFrame, threshold: float = 0.4, min_products: int = 5
) -> DataFrame:
    """Return all user pairs whose product sets have a similarity of at least ``threshold``."""
    purchases = lines.dropna(subset=["user_id", "product"])
    user_items = purchases.selectExpr(
        "user_id AS owner", "xxhash64(upper(product)) AS item"
    )
    pairs = find_similar_sets(user_items, threshold, min_products)
    return pairs.withColumnsRenamed({"owner_a": "user_a", "owner_b": "user_b"})
