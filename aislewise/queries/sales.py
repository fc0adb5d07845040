"""Sales reports and market-basket analyses on the order line fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans.buyers import estimate_buyers, store_buyer_sketches
from aislewise.reports import market_basket, sales
from aislewise.sources.snapshot import DRY_RUN_WRITE_ID, Snapshot


def department_aisle_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up line, order and user counts and quantity by aisle, by department and overall.

    ``level`` distinguishes subtotal rows from rows whose department or aisle is null in the data.
    """
    return sales.compute_sales_rollup(Snapshot(spark, tables_dir)["order_details"])


def order_time_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate order counts and sizes by day of week and hour.

    ``day_share`` is the hour's fraction of that day's orders. Out-of-range hours such as 99 are
    left unchanged.
    """
    return sales.compute_time_profile(Snapshot(spark, tables_dir)["order_details"])


def product_reorder_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the reorder rate of each product.

    A purchase is a distinct (order, product) pair regardless of quantity, so reloaded orders do not
    inflate the rate.
    """
    return sales.compute_reorder_rates(Snapshot(spark, tables_dir)["order_details"])


def approx_distinct_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a buyer sketch per department and load, then estimate cumulative distinct buyers.

    Distinct counts are not additive across loads, but sketches can be merged, so earlier loads
    never need to be rescanned.
    """
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy()
    store_buyer_sketches(warehouse, snapshot["order_details"], DRY_RUN_WRITE_ID)
    return estimate_buyers(warehouse)


def product_pair_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return frequently co-purchased product pairs with their confidence and lift.

    Minimum support is five orders and 0.01% of all orders. A lift above 1 means the products
    co-occur more often than expected by chance.
    """
    return market_basket.compute_pair_affinity(
        Snapshot(spark, tables_dir)["order_details"]
    )


def frequent_aisle_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return frequent itemsets of aisles, with a minimum support of ten orders and 1% of orders."""
    return market_basket.find_frequent_aisle_sets(
        Snapshot(spark, tables_dir)["order_details"]
    )


def product_copurchase_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph.

    ``score`` is PageRank after 20 iterations, with edges weighted by shared orders. Scores sum to 1.
    """
    return market_basket.compute_copurchase_pagerank(
        Snapshot(spark, tables_dir)["order_details"]
    )


def approx_similar_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find pairs of users with similar product sets, such as accounts in the same household.

    Requires at least five products per user and a Jaccard similarity of at least 0.4. Prefix
    filtering compares only users who share one of their rarer products, with no false negatives.
    """
    return market_basket.find_similar_shoppers(
        Snapshot(spark, tables_dir)["order_details"]
    )
