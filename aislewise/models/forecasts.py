"""User-level predictions: churn, and the eventual category of a new user."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    log1p,
    struct,
    when,
)

from aislewise.functions.numbers import parse_order_number
from aislewise.models.classification import (
    fit_and_predict,
    assemble_features,
    assign_train_test_split,
)
from aislewise.operators.categories import (
    bucket_column_names,
    bucket_sums,
    category_label,
)
from aislewise.rules import DEFAULT_RULES, Rules
from aislewise.schemas import DOUBLE
from aislewise.storage.scratch import materialize

CHURN_DAYS = 20
# Smoothing terms added to the denominator of the first-load shares, so that a very small first
# basket carries little weight.
_DAMPING_QUANTITIES = (2, 10)


def predict_churn(lines: DataFrame, churn_days: int = CHURN_DAYS) -> DataFrame:
    """Predict the ``probability`` that each user waits at least ``churn_days`` to order again.

    A logistic regression is trained to predict each user's latest order gap from the earlier gaps,
    then applied to their full history. The features are built from sums, so the latest order is
    excluded by subtraction and no per-user sort is needed.
    """
    gap = col("gap")
    orders = (
        lines.filter(col("user_id").isNotNull())
        .withColumnRenamed("days_since_prior_order", "gap")
        .groupBy("user_id", "order_id", "order_number", "gap")
        .agg(F.min("prod_order_details_key").alias("first_key"))
    )
    recency = struct(parse_order_number(col("order_number")), "first_key", gap)
    users = materialize(
        orders.groupBy("user_id").agg(
            F.max(when(gap.isNotNull(), recency))["gap"].alias("gap"),
            *(F.sum(term).alias(name) for name, term in _gap_terms(churn_days).items()),
        )
    )
    sums_before_latest = {
        name: col(name) - term for name, term in _gap_terms(churn_days).items()
    }
    label = when(gap >= churn_days, "lapsed").otherwise("returned").alias("outcome")
    features = _gap_features(churn_days)
    training = (
        users.filter(gap.isNotNull())
        .withColumns(sums_before_latest)
        .select(label, features)
    )
    scored = fit_and_predict(
        _build_logistic_regression(),
        training,
        "outcome",
        users.select("user_id", features),
    )
    churn_probability = when(col("chances").isNull(), 0.5).otherwise(
        col("chances")["lapsed"]
    )
    return scored.select(
        "user_id", coalesce(churn_probability, lit(0.0)).alias("probability")
    )


def get_churn_labels(
    stored: DataFrame, staged: DataFrame, churn_days: int = CHURN_DAYS
) -> DataFrame:
    """Return whether each user ``lapsed`` before their first staged order that is not yet stored."""
    complete_lines = staged.dropna(
        subset=["user_id", "order_id", "days_since_prior_order"]
    )
    first_line = F.min(struct("order_details_key", "days_since_prior_order")).alias(
        "first"
    )
    orders = complete_lines.groupBy("user_id", "order_id").agg(first_line)
    new_orders = orders.join(
        stored.select("order_id").distinct(), "order_id", "left_anti"
    )
    gap = F.min("first")["days_since_prior_order"]
    return new_orders.groupBy("user_id").agg((gap >= churn_days).alias("lapsed"))


def predict_categories(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each user's category over all lines, and the one predicted from their first load.

    The logistic regression is trained with 20% of users held out under the role ``test``.
    """
    bucket_columns = bucket_column_names(rules.categories)
    per_load = (
        lines.filter(col("user_id").isNotNull())
        .groupBy("user_id", "load_id")
        .agg(
            *bucket_sums(rules.categories),
            F.min("prod_order_details_key").alias("first_key"),
        )
    )
    users = per_load.groupBy("user_id").agg(
        F.min(struct("load_id", *bucket_columns)).alias("first_load"),
        F.min("first_key").alias("first_key"),
        *(F.sum(name).alias(name) for name in bucket_columns),
    )
    first_load = col("first_load")
    total = F.abs(first_load["buy_total"].cast(DOUBLE))
    shares = [
        first_load[name].cast(DOUBLE) / (total + damping)
        for name in bucket_columns
        for damping in _DAMPING_QUANTITIES
    ]
    examples = materialize(users).select(
        "user_id",
        category_label(rules.categories).alias("user_category"),
        assign_train_test_split("first_key").alias("role"),
        assemble_features(shares),
    )
    training = examples.filter(col("role") == "train")
    return fit_and_predict(
        _build_logistic_regression(), training, "user_category", examples
    ).select(
        "user_id", "user_category", "role", col("predicted").alias("predicted_category")
    )


def _build_logistic_regression() -> LogisticRegression:
    return LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4)


def _gap_terms(churn_days: int) -> dict[str, Column]:
    """Return an order's contribution to each per-user sum, or null if its ``gap`` is unknown."""
    gap = col("gap")
    clipped_gap = when(
        gap.isNotNull(), least(greatest(gap, lit(0)), lit(2 * churn_days))
    )
    return {
        "n_gaps": (clipped_gap >= 0).cast(DOUBLE),
        "days": clipped_gap.cast(DOUBLE),
        "log_days": log1p(clipped_gap),
        "n_lapses": (clipped_gap >= churn_days).cast(DOUBLE),
    }


def _gap_features(churn_days: int) -> Column:
    """Return per-user means of the gap terms, shrunk towards zero for users with few gaps."""
    return assemble_features(
        [col(name) / (col("n_gaps") + 1) for name in _gap_terms(churn_days)]
    )
