"""Substitute recommendations for unavailable products, based on basket co-occurrence."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    count,
    desc,
    expr,
    lit,
    log1p,
    row_number,
    try_divide,
    upper,
    when,
)

from aislewise.functions.logic import first_match
from aislewise.models.departments import get_mode_per_product
from aislewise.operators.cooccurrence import (
    build_cooccurrence_matrix,
    explode_matrix,
    assign_item_ids,
)
from aislewise.operators.joins import join_lookup
from aislewise.operators.matching import with_name_known_flag
from aislewise.reports.market_basket import get_basket_items
from aislewise.storage.scratch import materialize


def find_substitutes(
    lines: DataFrame,
    catalog: DataFrame,
    n_substitutes: int = 3,
    n_recent_loads: int = 2,
    max_p_value: float = 0.001,
) -> DataFrame:
    """Return the top substitutes, ranked by ``place``, for each unknown or retired ordered product.

    A product is ``unknown`` if its name is not in the catalog. It is ``retired`` if it has no sales
    in the last ``n_recent_loads`` loads and the probability of that under steady demand
    (``silence_chance``) is at most ``max_p_value``. Substitutes are catalog products from the same
    aisle that still sell and share at least one associated product with it. ``similarity`` is the
    exact cosine similarity of the two products' association vectors.
    """
    products = assign_item_ids(
        _get_product_status(lines, catalog, n_recent_loads, max_p_value)
    )
    matrix = materialize(
        build_cooccurrence_matrix(get_basket_items(lines, upper("product")), products)
    )
    eligible_products = products.filter("status IS NOT NULL OR selling").selectExpr(
        "item_id AS node", "aisle", "status IS NOT NULL AS wanted"
    )
    similarities = _cosine_similarity_by_aisle(
        materialize(_find_associated_products(matrix, eligible_products))
    )

    substitute_names = products.selectExpr("item_id AS offer", "item AS substitute")
    rank_window = Window.partitionBy("node").orderBy(desc("similarity"), "substitute")
    return (
        join_lookup(similarities, substitute_names, ["offer"])
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n_substitutes)
        .join(products.withColumnRenamed("item_id", "node"), "node")
        .select(
            col("item").alias("product_upper"),
            "status",
            "aisle",
            col("frequency").alias("n_lines"),
            "silence_chance",
            "place",
            "substitute",
            "similarity",
        )
    )


def _get_product_status(
    lines: DataFrame, catalog: DataFrame, n_recent_loads: int, max_p_value: float
) -> DataFrame:
    recent_load_counts = dict(
        lines.groupBy("load_id").count().orderBy(desc("load_id")).take(n_recent_loads)
    )
    earlier_share = 1 - sum(recent_load_counts.values()) / max(1, lines.count())
    sales = lines.groupBy(upper("product").alias("product_upper")).agg(
        count("*").alias("frequency"),
        bool_or(col("load_id").isin(list(recent_load_counts))).alias("selling"),
    )
    # Probability that all of a product's lines fall in the earlier loads, assuming steady demand.
    p_value = when(~col("selling"), F.pow(lit(earlier_share), "frequency"))
    products = get_mode_per_product(lines, "aisle").join(sales, "product_upper")
    status_rules = [
        (~col("name_known"), "unknown"),
        (p_value <= max_p_value, "retired"),
    ]
    return with_name_known_flag(products, "product_upper", catalog).select(
        col("product_upper").alias("item"),
        "aisle",
        "frequency",
        "selling",
        p_value.alias("silence_chance"),
        first_match(status_rules).alias("status"),
    )


def _find_associated_products(matrix: DataFrame, products: DataFrame) -> DataFrame:
    """Return the items that co-occur with each of ``products`` more often than expected by chance.

    ``surprise`` is the smoothed pointwise mutual information (PMI) of the pair.
    """
    off_diagonal_weights = expr(
        "zip_with(neighbours, weights, (other, n) -> if(other = node, 0, n))"
    )
    row_weight = aggregate(
        off_diagonal_weights, lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    strengths = materialize(
        matrix.groupBy("node").agg(F.sum(row_weight).alias("strength"))
    )
    total_strength = strengths.agg(F.sum("strength")).first()[0] or 0
    product_rows = join_lookup(
        matrix, products.join(strengths, "node"), ["node"], "inner"
    )
    edges = explode_matrix(product_rows).filter("node <> neighbour")
    weighted_edges = join_lookup(
        edges, strengths.toDF("neighbour", "other"), ["neighbour"], "inner"
    )
    # Add-one smoothing keeps one-off co-occurrences of rare products from dominating.
    expected_count = col("strength") * try_divide("other", lit(total_strength))
    pmi = (log1p("weight") - log1p(expected_count)).alias("surprise")
    return weighted_edges.select("aisle", "neighbour", "node", "wanted", pmi).filter(
        "surprise > 0"
    )


def _cosine_similarity_by_aisle(associations: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` of each target (``node``) and candidate (``offer``).

    The target products are few and rarely bought, so they form the inverted index. The candidates'
    much larger set of associations probes that index in place.
    """
    norms = associations.groupBy("node").agg(
        expr("sqrt(sum(surprise * surprise)) AS length")
    )
    normalized = join_lookup(associations, norms, ["node"]).withColumn(
        "x", expr("surprise / length")
    )
    candidates = normalized.filter("NOT wanted").selectExpr(
        "aisle", "neighbour", "node AS offer", "x AS y"
    )
    inverted_index = normalized.filter("wanted").select(
        "aisle", "neighbour", "node", "x"
    )
    matches = join_lookup(candidates, inverted_index, ["aisle", "neighbour"], "inner")
    return matches.groupBy("node", "offer").agg(
        expr("round(sum(x * y), 9) AS similarity")
    )
