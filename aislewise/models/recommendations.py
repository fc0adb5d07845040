"""Recommendations of popular unpurchased products, weighted by similar users' preferences."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    getbit,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    shiftright,
    struct,
    transform,
    try_divide,
    try_mod,
    upper,
)

from aislewise.models.departments import get_mode_per_product
from aislewise.models.tastes import cluster_profiles, build_department_profiles
from aislewise.operators.joins import join_lookup
from aislewise.operators.keys import with_row_numbers
from aislewise.storage.scratch import materialize


def recommend_products(
    lines: DataFrame, n_offers: int = 10, n_tastes: int = 8, prior_purchases: int = 10
) -> DataFrame:
    """Return each user's top ``n_offers`` unpurchased products, with ``place`` and ``score``.

    Users are grouped into ``n_tastes`` clusters by the departments of their distinct products.
    Each cluster ranks all products by buyer count times the cluster's lift for the department.
    A user gets the top-ranked products they have not bought, which avoids scoring every user
    against the whole catalog, so the cost scales only with the number of purchases.

    Each user's profile is smoothed with ``prior_purchases`` purchases of an average user, so a
    short history has little effect on the results. Use :func:`backtest` to compare settings.
    """
    valid_lines = lines.filter("user_id IS NOT NULL AND product IS NOT NULL")
    departments = (
        get_mode_per_product(valid_lines, "department")
        .fillna({"department": ""})
        .drop("first_key")
    )
    user_products = valid_lines.select(
        "user_id", upper("product").alias("product_upper")
    ).distinct()
    purchases = materialize(join_lookup(user_products, departments, ["product_upper"]))

    user_clusters, scores = _fit_cluster_scores(purchases, n_tastes, prior_purchases)
    numbered = with_row_numbers(
        scores, "position", 0, ["cluster", desc("score"), "product_upper"]
    )
    n_products = numbered.count() // n_tastes
    ranking = numbered.withColumn("rank", try_mod("position", lit(n_products)))

    purchased_ranks = join_lookup(purchases, user_clusters, ["user_id"], "inner")
    purchased_ranks = join_lookup(
        purchased_ranks, ranking, ["cluster", "product_upper"], "inner"
    )
    unpurchased_ranks = _find_unpurchased_ranks(purchased_ranks, n_products, n_offers)
    recommendations = join_lookup(
        unpurchased_ranks, ranking, ["cluster", "rank"], "inner"
    )
    return recommendations.select("user_id", "place", "product_upper", "score")


def with_hit_flag(recommendations: DataFrame, later_lines: DataFrame) -> DataFrame:
    """Add a ``hit`` column indicating whether the user later ordered the recommended product."""
    later_purchases = later_lines.selectExpr(
        "user_id", "upper(product) AS product_upper", "true AS hit"
    )
    joined = recommendations.join(
        later_purchases.distinct(), ["user_id", "product_upper"], "left"
    )
    return joined.select(*recommendations.columns, col("hit").isNotNull().alias("hit"))


def backtest(lines: DataFrame, **settings: int) -> int:
    """Hold out the last stored load and count the recommendations that were bought in it."""
    last_load_id = lines.agg(F.max("load_id")).first()[0]
    recommendations = recommend_products(
        lines.filter(col("load_id") < last_load_id), **settings
    )
    return (
        with_hit_flag(recommendations, lines.filter(col("load_id") == last_load_id))
        .filter("hit")
        .count()
    )


def _fit_cluster_scores(
    purchases: DataFrame, n_tastes: int, prior_purchases: int
) -> tuple[DataFrame, DataFrame]:
    """Return each user's ``cluster`` and each product's ``score`` per cluster."""
    user_weight = col("total") / (col("total") + prior_purchases)
    profiles = build_department_profiles(purchases, lit(1))
    user_clusters = cluster_profiles(profiles, n_tastes, user_weight)
    cluster_stats = user_clusters.groupBy("cluster").agg(
        count("*").alias("n"), avg(user_weight).alias("trust")
    )
    members = profiles.join(user_clusters.drop("total"), "user_id")
    weighted_shares = members.groupBy("cluster", "department").agg(
        F.sum(user_weight * col("share")).alias("own")
    )

    global_share = try_divide("count", lit(purchases.count()))
    lift = 1 - col("trust") + coalesce("own", lit(0)) / col("n") / global_share
    lifts = (
        purchases.groupBy("department")
        .count()
        .withColumn("cluster", explode(sequence(lit(0), lit(n_tastes - 1))))
        .join(weighted_shares, ["cluster", "department"], "left")
        .join(cluster_stats, "cluster", "left")
        .select("cluster", "department", lift.alias("lift"))
    )
    buyer_counts = purchases.groupBy("product_upper", "department").count()
    scores = join_lookup(buyer_counts, lifts, ["department"], "inner")
    return user_clusters.drop("total"), scores.selectExpr(
        "cluster", "product_upper", "count * lift score"
    )


def _find_unpurchased_ranks(
    purchased_ranks: DataFrame, n_products: int, n_offers: int
) -> DataFrame:
    """Return each user's first ``n_offers`` unpurchased ranks below ``n_products``.

    Purchased ranks are aggregated into a sparse bitmap, so even a user who has bought everything
    needs only one 64-bit word per 64 products.
    """
    bitmap_words = purchased_ranks.groupBy(
        "user_id", "cluster", shiftright("rank", 6).alias("word")
    ).agg(expr("bit_or(shiftleft(1L, CAST(rank & 63 AS INT)))").alias("bits"))
    user_bitmaps = bitmap_words.groupBy("user_id", "cluster").agg(
        map_from_entries(collect_list(struct("word", "bits"))).alias("bitmap"),
        F.sum(bit_count("bits")).alias("n_owned"),
    )

    def get_bits(word_index: Column) -> Column:
        return coalesce(col("bitmap")[word_index], lit(0))

    def get_unset_ranks(word_index: Column) -> Column:
        unset_bits = F.filter(
            expr("sequence(0, 63)"), lambda bit: getbit(get_bits(word_index), bit) == 0
        )
        return transform(unset_bits, lambda bit: word_index * 64 + bit)

    # At least n_offers of the first n_owned + n_offers ranks are unpurchased.
    candidate_words = sequence(lit(0), shiftright(col("n_owned") + n_offers, 6))
    non_full_words = F.slice(
        F.filter(candidate_words, lambda word_index: get_bits(word_index) != -1),
        1,
        n_offers,
    )
    unset_ranks = F.slice(
        flatten(transform(non_full_words, get_unset_ranks)), 1, n_offers
    )
    candidates = user_bitmaps.select(
        "user_id", "cluster", posexplode(unset_ranks).alias("index", "rank")
    )
    return candidates.filter(col("rank") < n_products).withColumn(
        "place", col("index") + 1
    )
