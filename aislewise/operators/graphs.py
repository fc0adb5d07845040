"""Graph algorithms on nodes with bigint ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    when,
)

from aislewise.operators.cooccurrence import explode_matrix
from aislewise.operators.joins import join_lookup
from aislewise.operators.sizing import fits_broadcast
from aislewise.storage.scratch import materialize

_CHECKPOINT_INTERVAL = 5


def page_rank(
    matrix: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """The weighted PageRank ``score`` and ``n_neighbours`` of each ``node`` of a symmetric matrix.

    The matrix is laid out like a :func:`cooccurrence_matrix`, and its diagonal is ignored. Nodes
    without a neighbour spread their score evenly. All of those have the same score, so their part
    is one number per iteration and needs no job of its own. Scores are broadcast to their edges if
    the nodes are within the session's broadcast threshold, and otherwise shuffled.
    """
    matrix = materialize(matrix).persist()
    linked = col("node") != col("neighbour")
    try:
        nodes = materialize(
            explode_matrix(matrix)
            .groupBy("node")
            .agg(
                count_if(linked).alias("n_neighbours"),
                F.sum(when(linked, col("weight"))).alias("strength"),
            )
        )
        n_nodes, n_linked = nodes.agg(count("*"), count("strength")).first()
        strategy = "broadcast" if fits_broadcast(nodes) else "shuffle_hash"

        even_share = base = 1 / max(n_nodes, 1)
        scores = nodes.select("node", "strength", lit(base).alias("score"))
        for remaining in reversed(range(iterations)):
            base = (1 - damping + damping * (n_nodes - n_linked) * base) * even_share
            received = expr("sum(score / strength * weight)")
            # By symmetry, the weights that arrive at a node add up to its own strength.
            scores = (
                explode_matrix(matrix.join(scores.hint(strategy), "node"))
                .filter(linked)
                .groupBy(col("neighbour").alias("node"))
                .agg(
                    F.sum("weight").alias("strength"),
                    (base + damping * received).alias("score"),
                )
            )
            if remaining % _CHECKPOINT_INTERVAL == 0:
                scores = materialize(scores)
    finally:
        matrix.unpersist()
    ranked = nodes.join(scores, "node", "left")
    return ranked.select(
        "node", "n_neighbours", coalesce("score", lit(base)).alias("score")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for each linked node but the roots, a root being the least of its component.

    ``edges`` has two id columns. This is the alternating star algorithm of Kiveris et al. (2014):
    long chains need few iterations, and each step is an aggregate and a join, so hubs do no harm.
    """
    a, b = edges.columns
    links = edges.select(greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    links = materialize(links.filter("node <> root").distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(materialize(_large_star(links))))
    return links


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's greater neighbours to the least member of its neighbourhood."""
    least = links.groupBy("node").agg(F.min("root")).toDF("root", "least")
    lifted = join_lookup(links, least, ["root"])
    return lifted.select("node", coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the least of them."""
    least = links.groupBy("node").agg(F.min("root").alias("least"))
    moved = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = join_lookup(links, least, ["node"])
    return joined.select(moved.alias("node"), col("least").alias("root")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Whether every node that points to a root has no other link."""
    ends = links.selectExpr("stack(2, node, true, root, false) AS (id, points)")
    roles = ends.groupBy("id").agg(
        bool_or("points").alias("points"), count("*").alias("n")
    )
    return roles.filter("points AND n > 1").isEmpty()
