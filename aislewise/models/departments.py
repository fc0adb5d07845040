"""Department prediction from product names."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    exp,
    explode,
    lit,
    log,
    log1p,
    lower,
    regexp_extract_all,
    size,
    struct,
    upper,
    when,
)

from aislewise.models.classification import assign_train_test_split
from aislewise.operators.joins import join_lookup
from aislewise.storage.scratch import materialize

_SMOOTHING = 0.3
# Vocabulary size assumed for additive smoothing, including unseen words.
_VOCABULARY_SIZE = 1 << 15


def get_mode_per_product(lines: DataFrame, column: str) -> DataFrame:
    """Return the most frequent lowercased ``column`` value and first key per ``product_upper``.

    The mode is null only if the product has no other value. Ties go to the smallest value.
    """
    counts = (
        lines.filter(col("product").isNotNull())
        .groupBy(upper("product").alias("product_upper"), lower(column).alias("value"))
        .agg(
            count("*").alias("n_lines"),
            F.min("prod_order_details_key").alias("first_key"),
        )
    )
    mode = F.min(struct(col("value").isNull(), -col("n_lines"), "value"))["value"]
    return counts.groupBy("product_upper").agg(
        mode.alias(column), F.min("first_key").alias("first_key")
    )


def predict_departments(lines: DataFrame) -> DataFrame:
    """Predict each product's department using naive Bayes on the words in its name.

    Of the products with a known department, 20% are held out with the role ``test``, so the
    output can be used to estimate accuracy on ``unlabelled`` products.
    """
    role = when(col("department").isNull(), "unlabelled").otherwise(
        assign_train_test_split("first_key")
    )
    products = materialize(get_mode_per_product(lines, "department")).withColumns(
        {"role": role, "terms": _tokenize_name(col("product_upper"))}
    )
    predictions = _predict_naive_bayes(
        products.filter(col("role") == "train"), products
    )
    labels = products.selectExpr(
        "product_upper", "department AS known_department", "role"
    )
    return labels.join(predictions, "product_upper", "left")


def _predict_naive_bayes(training: DataFrame, products: DataFrame) -> DataFrame:
    """Return each product's ``predicted_department``, with its posterior as ``confidence``.

    The model is a table of word counts, so it scales to any number of departments. A product's
    candidates are the departments that share a word with it, plus the largest department. To
    normalise the posterior, all others are pooled into one department with zero word counts.
    """
    departments = materialize(
        training.groupBy("department").agg(
            count("*").alias("n_products"), F.sum(size("terms")).alias("n_words")
        )
    )
    term_counts = (
        training.withColumn("term", explode("terms"))
        .groupBy("term", "department")
        .count()
    )
    largest_department = departments.orderBy(desc("n_products"), "department").limit(1)
    model = term_counts.union(largest_department.selectExpr("''", "department", "0L"))
    model = join_lookup(model, departments, ["department"])

    terms = explode(array_append("terms", "")).alias("term")
    product_terms = products.select(
        "product_upper", size("terms").alias("n_terms"), terms
    )
    unseen_log_prob = log(_SMOOTHING / (col("n_words") + _SMOOTHING * _VOCABULARY_SIZE))
    base_score = F.max(log("n_products") + col("n_terms") * unseen_log_prob)
    score = F.round(base_score + F.sum(log1p(col("count") / _SMOOTHING)), 9).alias(
        "score"
    )
    scores = (
        join_lookup(product_terms, model, ["term"], "inner")
        .groupBy("product_upper", "n_terms", "department", "n_products")
        .agg(score)
        .withColumn("best", F.max("score").over(Window.partitionBy("product_upper")))
    )
    score_gap = col("best") - col("score")
    n_pooled_products = training.count() - F.sum("n_products")
    pooled_score = log(n_pooled_products) - col("n_terms") * math.log(_VOCABULARY_SIZE)
    normaliser = F.sum(exp(-score_gap)) + coalesce(
        exp(pooled_score - col("best")), lit(0)
    )
    predictions = scores.groupBy("product_upper", "n_terms", "best").agg(
        F.min(struct(score_gap, "department"))["department"].alias(
            "predicted_department"
        ),
        (1 / normaliser).alias("confidence"),
    )
    return predictions.drop("n_terms", "best")


def _tokenize_name(name: Column) -> Column:
    return array_distinct(regexp_extract_all(name, lit(r"\p{L}{2,}"), 0))
