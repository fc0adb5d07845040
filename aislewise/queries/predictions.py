"""Models trained on the order line fact table, with outputs for evaluating each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aislewise.models.departments import predict_departments
from aislewise.models.forecasts import (
    get_churn_labels,
    predict_categories,
    predict_churn,
)
from aislewise.models.recommendations import recommend_products, with_hit_flag
from aislewise.models.reorders import predict_reorders, with_reorder_labels
from aislewise.models.substitutes import find_substitutes
from aislewise.models.tastes import cluster_shoppers
from aislewise.sources.snapshot import Snapshot


def department_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each ordered product's department with a model trained on labelled product names.

    Use the predictions for ``unlabelled`` products as suggestions, and the ``test`` rows to measure
    accuracy.
    """
    return predict_departments(Snapshot(spark, tables_dir)["order_details"])


def shopper_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster users into at most six groups by department mix, without hand-written rules.

    ``distance`` to the cluster centroid distinguishes typical members from borderline ones.
    """
    return cluster_shoppers(Snapshot(spark, tables_dir)["order_details"])


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend ten unpurchased products per user and flag those bought in the staged load.

    The staged load is held out from training and only used to populate ``hit``.
    """
    snapshot = Snapshot(spark, tables_dir)
    recommendations = recommend_products(snapshot["order_details"])
    return with_hit_flag(recommendations, snapshot["staging_order_details"])


def lapse_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each user's churn probability, where churn is 20 or more days without an order.

    This allows retention offers to be sent in time. ``lapsed`` is the actual outcome in the staged
    load, or null if no new order is staged. It is held out from training.
    """
    snapshot = Snapshot(spark, tables_dir)
    churn_labels = get_churn_labels(
        snapshot["order_details"], snapshot["staging_order_details"]
    )
    return predict_churn(snapshot["order_details"]).join(
        churn_labels, "user_id", "left"
    )


def early_category_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each user's eventual category and the category predicted from their first load.

    This allows new users to be targeted early. Use the ``test`` rows to measure accuracy.
    """
    return predict_categories(Snapshot(spark, tables_dir)["order_details"])


def product_substitutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Suggest three catalog substitutes for each discontinued or unknown product.

    Substitutes are active products in the same aisle with the most similar co-purchases. A product
    is considered discontinued if its recent lack of sales is statistically significant.
    """
    snapshot = Snapshot(spark, tables_dir)
    return find_substitutes(snapshot["order_details"], snapshot["product_details"])


def next_order_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the probability that each product a user has bought is in their next order.

    Intended for buy-again lists. ``reordered`` is the actual outcome in the staged load, or null if
    no new order is staged. It is held out from training.
    """
    snapshot = Snapshot(spark, tables_dir)
    stored_lines = snapshot["order_details"]
    return with_reorder_labels(
        predict_reorders(stored_lines), stored_lines, snapshot["staging_order_details"]
    )
