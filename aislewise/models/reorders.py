"""Reorder prediction: which previously purchased products will be in a user's next order."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    max_by,
    min_by,
    signum,
    upper,
    when,
)

from aislewise.models.classification import fit_and_predict, assemble_features
from aislewise.operators.joins import join_lookup, join_stored_lookup
from aislewise.operators.keys import with_compact_keys
from aislewise.storage.scratch import materialize

_PURCHASE = ["user_id", "product_upper"]


def predict_reorders(lines: DataFrame) -> DataFrame:
    """Return the order count and next-order ``probability`` for each user and purchased product.

    A logistic regression is trained to predict each user's latest order from the earlier ones,
    then applied to their full history. The features are built from counts, so no per-user sort is
    needed. Products are shuffled as integer ids, one row per order, and their names are joined
    back at the end.
    """
    items = _select_complete_items(lines, "prod_order_details_key")
    product_lookup = items.select("product_upper").distinct()
    product_lookup = materialize(with_compact_keys(product_lookup, "product_id", 0))
    orders = materialize(
        join_stored_lookup(items, product_lookup, ["product_upper"], "inner")
        .groupBy("user_id", "order_id")
        .agg(F.min("key").alias("first_key"), collect_set("product_id").alias("basket"))
    )
    user_stats = orders.groupBy("user_id").agg(
        count("*").alias("user_orders"), max_by("order_id", "first_key").alias("latest")
    )
    in_latest = count_if(col("order_id") == col("latest"))
    purchases = materialize(
        join_lookup(orders.drop("first_key"), user_stats, ["user_id"])
        .withColumn("product_id", explode("basket"))
        .groupBy("user_id", "user_orders", "product_id")
        .agg(count("*").alias("n_orders"), in_latest.alias("in_latest"))
    )

    prior_orders = col("n_orders") - col("in_latest")
    prior_user_orders = col("user_orders") - 1
    product_stats = purchases.groupBy("product_id").agg(
        F.sum(prior_orders).alias("product_orders"),
        count_if(prior_orders > 0).alias("product_buyers"),
    )
    examples = join_lookup(purchases, product_stats, ["product_id"])
    label = when(col("in_latest") > 0, "bought").otherwise("passed").alias("outcome")
    training = examples.filter(prior_orders > 0).select(
        label, _build_features(prior_orders, prior_user_orders)
    )
    scoring_input = examples.select(
        "*", _build_features(col("n_orders"), col("user_orders"))
    )
    scored = fit_and_predict(
        LogisticRegression(regParam=1e-4, maxIter=40),
        training,
        "outcome",
        scoring_input,
    )
    raw_probability = when(col("chances").isNull(), 0.5).otherwise(
        col("chances")["bought"]
    )
    probability = coalesce(raw_probability, lit(0.0)).alias("probability")
    predictions = scored.select("user_id", "product_id", "n_orders", probability)
    named_predictions = join_stored_lookup(predictions, product_lookup, ["product_id"])
    return named_predictions.select(*_PURCHASE, "n_orders", "probability")


def with_reorder_labels(
    predictions: DataFrame, stored: DataFrame, staged: DataFrame
) -> DataFrame:
    """Add ``reordered``: whether the product is in the user's first new staged order, if any."""
    stored_orders = (
        _select_complete_items(stored, "prod_order_details_key")
        .select("order_id")
        .distinct()
    )
    staged_orders = materialize(
        _select_complete_items(staged, "order_details_key")
        .groupBy("user_id", "order_id")
        .agg(
            F.min("key").alias("first_key"),
            collect_set("product_upper").alias("basket"),
        )
    )
    new_orders = join_lookup(staged_orders, stored_orders, ["order_id"], "left_anti")
    next_baskets = new_orders.groupBy("user_id").agg(
        min_by("basket", "first_key").alias("next_basket")
    )
    reordered = array_contains("next_basket", col("product_upper"))
    joined = join_lookup(predictions, next_baskets, ["user_id"])
    return joined.select(*predictions.columns, reordered.alias("reordered"))


def _select_complete_items(lines: DataFrame, key: str) -> DataFrame:
    return lines.dropna(subset=["user_id", "order_id", "product"]).select(
        "user_id",
        "order_id",
        upper("product").alias("product_upper"),
        col(key).alias("key"),
    )


def _build_features(n_orders: Column, user_orders: Column) -> Column:
    """Build user history and product popularity features.

    Interaction terms let popularity count for more when the user has bought the product only once.
    """
    own_prior_orders = col("n_orders") - col("in_latest")
    other_user_orders = col("product_orders") - own_prior_orders
    popularity = log1p(other_user_orders)
    loyalty = log(
        (other_user_orders + 5) / (col("product_buyers") - signum(own_prior_orders) + 5)
    )
    bought_once = (n_orders == 1).cast("double")
    history_features = [
        log(n_orders),
        log(user_orders),
        n_orders / (user_orders + 1),
        bought_once,
    ]
    return assemble_features(
        [
            *history_features,
            bought_once * log(user_orders),
            popularity,
            loyalty,
            bought_once * popularity,
            bought_once * loyalty,
        ]
    )
