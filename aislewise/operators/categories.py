"""Shopper categorization based on the share of quantity bought in each group of departments."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, when

from aislewise.functions.logic import first_match
from aislewise.functions.numbers import ratio, sum_quantity
from aislewise.rules import CATEGORIES, FALLBACK_BUCKET, FALLBACK_CATEGORY, Category


def bucket_column_names(categories: Sequence[Category] = CATEGORIES) -> list[str]:
    """Return the names of the columns produced by :func:`bucket_sums`."""
    return [*(category.bucket for category in categories), FALLBACK_BUCKET, "buy_total"]


def category_labels(categories: Sequence[Category] = CATEGORIES) -> list[str]:
    """Return all category labels, including the fallback."""
    return [*(category.label for category in categories), FALLBACK_CATEGORY]


def bucket_sums(categories: Sequence[Category] = CATEGORIES) -> list[Column]:
    """Return aggregates that sum quantity per category, for unlisted departments, and overall.

    Buckets may overlap. A null department counts only toward the total. An empty bucket is null.
    """
    department = lower("department")
    listed_departments = sorted(
        {name for category in categories for name in category.departments}
    )
    conditions = [
        *(department.isin(*category.departments) for category in categories),
        ~department.isin(listed_departments),
        lit(True),
    ]
    return [
        sum_quantity(when(condition, col("add_to_cart_order"))).alias(name)
        for condition, name in zip(conditions, bucket_column_names(categories))
    ]


def share_exceeds_threshold(bucket: str, threshold: Decimal) -> Column:
    """Check whether a bucket's share of ``buy_total`` exceeds the threshold; null if undefined.

    Multiplies rather than divides, because decimal division would round 0.5000001 to 0.5.
    """
    total = col("buy_total")
    excess = col(bucket) - total * lit(threshold)
    return when(total > 0, excess > 0).when(total < 0, excess < 0)


def category_label(categories: Sequence[Category] = CATEGORIES) -> Column:
    """Return the label of the first category whose bucket share exceeds its threshold."""
    rules = [
        (share_exceeds_threshold(category.bucket, category.threshold), category.label)
        for category in categories
    ]
    return first_match(rules, FALLBACK_CATEGORY)


def aggregate_department_totals(lines: DataFrame) -> DataFrame:
    """Aggregate line count and quantity per user and department, without normalizing either key."""
    return lines.groupBy("user_id", "department").agg(
        count("*").alias("n_lines"), sum_quantity().alias("quantity")
    )


def aggregate_bucket_totals(
    lines: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Sum each user's quantity per bucket. Lines with a null ``user_id`` form a single group."""
    return lines.groupBy("user_id").agg(*bucket_sums(categories))


def categorize_users(
    lines: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Assign each user a ``user_category`` based only on the given lines."""
    label = category_label(categories).alias("user_category")
    return aggregate_bucket_totals(lines, categories).select("user_id", label)


def compute_cumulative_shares(
    history: DataFrame, categories: Sequence[Category] = CATEGORIES
) -> DataFrame:
    """Compute each user's total, bucket shares and category from historical bucket totals."""
    totals = history.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in bucket_column_names(categories))
    )
    return totals.select(
        "user_id",
        "buy_total",
        *(
            ratio(category.bucket, "buy_total").alias(f"{category.name}_share")
            for category in categories
        ),
        ratio(FALLBACK_BUCKET, "buy_total").alias("mystery_share"),
        category_label(categories).alias("user_category"),
    )
