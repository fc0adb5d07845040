"""K-means clustering of users by their share of purchases per department.

Profiles are stored in long format, as ``department`` and ``share`` rows per user, so their size
depends on what each user bought rather than on the total number of departments.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_list,
    count,
    expr,
    from_json,
    lit,
    lower,
    sort_array,
    struct,
    to_json,
)

from aislewise.operators.joins import join_lookup
from aislewise.operators.keys import with_row_numbers
from aislewise.schemas import BIGINT, QUANTITY_SUM, build_schema
from aislewise.storage.scratch import materialize


def build_department_profiles(purchases: DataFrame, weight: Column) -> DataFrame:
    """Compute each user's ``total`` of a positive integer weight and its ``share`` by department."""
    department_weights = purchases.groupBy("user_id", "department").agg(
        F.sum(weight).alias("weight")
    )
    totals = department_weights.withColumn(
        "total", F.sum("weight").over(Window.partitionBy("user_id"))
    )
    return materialize(
        totals.selectExpr("user_id", "department", "total", "weight / total share")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int, sample_weight: Column
) -> DataFrame:
    """Return each user's ``total`` and k-means ``cluster``, numbered consecutively from 0.

    ``sample_weight`` is an expression over ``total`` that weights each user when fitting centroids.
    """
    feature_indices = with_row_numbers(
        profiles.select("department").distinct(), "axis", 0, ["department"]
    )
    entries = sort_array(collect_list(struct("axis", "share"))).alias("entries")
    users = (
        join_lookup(profiles, feature_indices, ["department"])
        .groupBy("user_id", "total")
        .agg(entries)
    )
    features = _sparse_vector(
        feature_indices.count(), col("entries.axis"), col("entries.share")
    )
    training_df = materialize(
        users.withColumns({"features": features, "influence": sample_weight})
    )
    if training_df.isEmpty():
        return training_df.select("user_id", "total", lit(0).alias("cluster"))
    kmeans = KMeans(k=n_clusters, maxIter=25, tol=1e-3, seed=1, weightCol="influence")
    predictions = materialize(
        kmeans.fit(training_df).transform(training_df)["user_id", "total", "prediction"]
    )
    cluster_ids = sorted(
        row.prediction for row in predictions.select("prediction").distinct().collect()
    )
    cluster = (array_position(lit(cluster_ids), col("prediction")) - 1).cast("int")
    return predictions.select("user_id", "total", cluster.alias("cluster"))


def cluster_shoppers(lines: DataFrame, n_clusters: int = 6) -> DataFrame:
    """Cluster users by share of quantity per department and add the distance to their centroid."""
    quantity = col("add_to_cart_order")
    purchases = lines.filter("user_id IS NOT NULL AND department IS NOT NULL").filter(
        quantity > 0
    )
    purchases = purchases.withColumn("department", lower("department"))
    profiles = build_department_profiles(purchases, (quantity * 100).cast(BIGINT))
    assignments = cluster_profiles(profiles, n_clusters, lit(1.0))

    members = profiles.join(assignments.drop("total"), "user_id")
    share_sums = members.groupBy("cluster", "department").agg(
        F.sum("share").alias("sum")
    )
    cluster_sizes = assignments.groupBy("cluster").count()
    centroids = materialize(
        share_sums.join(cluster_sizes, "cluster").withColumn(
            "mean", expr("sum / count")
        )
    )
    centroid_stats = centroids.groupBy("cluster").agg(
        expr("sum(mean * mean)").alias("norm"), count("*").alias("width")
    )
    joined = join_lookup(
        members, centroids.join(centroid_stats, "cluster"), ["cluster", "department"]
    )
    # Each centroid department that is missing from the user's profile contributes its squared mean.
    missing_term = (
        "if(count(*) = max(width), 0, greatest(max(norm) - sum(mean * mean), 0))"
    )
    distance = expr(f"sqrt(sum(pow(share - mean, 2)) + {missing_term})").alias(
        "distance"
    )
    buy_total = expr("total * 0.01").cast(QUANTITY_SUM).alias("buy_total")
    return joined.groupBy("user_id", buy_total, "cluster").agg(distance)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since MLlib has no column function to create one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        *(column.alias(name) for name, column in fields.items())
    ).alias("vector")
    return from_json(
        to_json(struct(vector_struct)), build_schema({"vector": VectorUDT()})
    )["vector"]
