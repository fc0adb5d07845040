"""User categories and marketing segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislewise.operators.baskets import get_valid_lines
from aislewise.operators.categories import (
    categorize_users,
    compute_cumulative_shares,
    aggregate_department_totals,
)
from aislewise.operators.matching import resolve_lines
from aislewise.operators.segments import estimate_size_quartiles, size_quartiles
from aislewise.plans.exports import CAMPAIGN_AUDIENCE, export_campaign_audience
from aislewise.plans.users import (
    append_bucket_totals,
    refresh_user_categories,
    refresh_user_segments,
)
from aislewise.reports import audiences, sql_functions
from aislewise.sources.snapshot import DRY_RUN_WRITE_ID, Snapshot
from aislewise.storage.tables import (
    ORDER_DETAILS,
    STAGING_ORDER_DETAILS,
    STAGING_USER_CATEGORY,
    USER_CATEGORY,
    USER_SEGMENTATION,
)


def incoming_user_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview each user's category from their pending raw orders only, without running a load."""
    snapshot = Snapshot(spark, tables_dir)
    lines = get_valid_lines(snapshot.source_lines())
    lines = lines.select("user_id", "product", "aisle", "add_to_cart_order")
    return categorize_users(resolve_lines(lines, snapshot["product_details"]))


def user_department_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the staged line count and quantity per user and department."""
    return aggregate_department_totals(
        Snapshot(spark, tables_dir)["staging_order_details"]
    )


def user_bucket_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append staged quantities per user and department bucket to the history; return the new rows.

    Canned goods count toward two buckets. Lines without a department count only toward the total.
    """
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy(STAGING_ORDER_DETAILS, STAGING_USER_CATEGORY)
    history_table = warehouse[STAGING_USER_CATEGORY]
    first_new_key = history_table.next_key()
    append_bucket_totals(warehouse, DRY_RUN_WRITE_ID)
    appended_rows = history_table.read().filter(
        col("stg_user_category_key") >= first_new_key
    )
    return appended_rows.drop("user_category")


def user_cumulative_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the cumulative bucket shares across all loads that determine each user's category."""
    return compute_cumulative_shares(
        Snapshot(spark, tables_dir)["staging_user_category"]
    )


def user_category_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the staged load to the history, then upsert and return all user categories.

    ``action`` is ``updated``, ``inserted``, or ``kept`` for a published user who has no history.
    Existing rows retain their surrogate key.
    """
    warehouse = Snapshot(spark, tables_dir).working_copy(
        STAGING_ORDER_DETAILS, STAGING_USER_CATEGORY, USER_CATEGORY
    )
    refresh_user_categories(warehouse, DRY_RUN_WRITE_ID)
    return warehouse[USER_CATEGORY].read(trail=True)


def order_basket_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each stored order's size and recency band via the SQL function of the same name."""
    sql_functions.register_order_basket_sizes(
        Snapshot(spark, tables_dir)["order_details"]
    )
    return spark.sql("SELECT * FROM order_basket_sizes()")


def user_product_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum quantity by user, day of week and order interval via the SQL function of the same name."""
    sql_functions.register_user_product_totals(
        Snapshot(spark, tables_dir)["order_details"]
    )
    return spark.sql("SELECT * FROM user_product_totals()")


def basket_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute exact order size quartiles (segment thresholds) by day of week and order interval."""
    return size_quartiles(Snapshot(spark, tables_dir)["order_details"])


def approx_basket_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate order size quartiles by day of week and order interval using quantile sketches."""
    return estimate_size_quartiles(Snapshot(spark, tables_dir)["order_details"])


def user_segmentation_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overwrite the published segments and return them with the underlying totals and quartiles.

    There is one row per user, day of week and order interval. The label is empty if the user's
    total does not exceed the segment threshold.
    """
    warehouse = Snapshot(spark, tables_dir).working_copy(ORDER_DETAILS)
    refresh_user_segments(warehouse)
    segments = warehouse[USER_SEGMENTATION].read(trail=True)
    return segments.select("user_id", *USER_SEGMENTATION.trail, "user_segmentation")


def campaign_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export one audience per segment, based on each user's latest order, and return all rows.

    A user can have several published segment labels, but a campaign needs at most one.
    """
    warehouse = Snapshot(spark, tables_dir).working_copy(ORDER_DETAILS)
    export_campaign_audience(warehouse)
    audience_df = warehouse[CAMPAIGN_AUDIENCE].read()
    return audience_df.select(
        "user_id", "order_id", "user_segmentation", "total_products"
    )


def category_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return users whose published category differs from the one recomputed from the fact table.

    ``status`` is ``missing`` if the user has no published row, ``orphan`` if they have no order
    lines, and ``stale`` otherwise.
    """
    snapshot = Snapshot(spark, tables_dir)
    return audiences.detect_category_drift(
        snapshot["order_details"], snapshot["user_category"]
    )


def category_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each change in a user's cumulative category between loads.

    Useful for measuring label stability. ``old_category`` is null for a user's first load.
    """
    return audiences.compute_category_transitions(
        Snapshot(spark, tables_dir)["order_details"]
    )


def category_threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count users per category over a grid that varies each threshold by 0.1 in either direction.

    ``n_moved_in`` counts the users who are in a different category under the current thresholds.
    """
    return audiences.sweep_thresholds(Snapshot(spark, tables_dir)["order_details"])


def category_segment_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the audience size for each combination of user category and marketing segment.

    A user can belong to several segments, so a category's shares can sum to more than 1.
    """
    return audiences.build_audience_matrix(Snapshot(spark, tables_dir)["order_details"])


def segment_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the users who would enter or leave a segment if the staged load were promoted.

    New orders shift the quartiles, so users with no new orders can also change segments.
    """
    snapshot = Snapshot(spark, tables_dir)
    return audiences.compute_segment_migration(
        snapshot["order_details"], snapshot["staging_order_details"]
    )


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten products by quantity for each user category."""
    return audiences.rank_products_by_category(
        Snapshot(spark, tables_dir)["order_details"]
    )
