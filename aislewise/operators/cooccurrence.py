"""Item co-occurrence counts across baskets, computed as a tiled matrix product.

A basket of k items has about k * k pairs, so pairs are never materialized as rows. The item-by-item
matrix is split into fixed-size tiles. Each task accumulates basket slices into one tile at a time
and emits each non-zero cell once. A very large basket spans many tiles, and therefore many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, desc, expr

from aislewise.functions import tiles
from aislewise.operators.joins import join_lookup
from aislewise.operators.keys import with_row_numbers
from aislewise.operators.sizing import estimate_partition_count


def count_item_frequencies(basket_items: DataFrame) -> DataFrame:
    """Count the ``frequency`` of each item in ``(basket, item)`` rows.

    Rows are not deduplicated, so this is a cheap upper bound on the item's basket count.
    """
    return basket_items.groupBy("item").agg(count("*").alias("frequency"))


def assign_item_ids(items: DataFrame) -> DataFrame:
    """Add a dense ``item_id`` to the output of :func:`count_item_frequencies`.

    IDs are assigned by descending frequency, so that most baskets span only a few tiles.
    """
    return with_row_numbers(items, "item_id", 0, [desc("frequency"), "item"])


def build_cooccurrence_matrix(basket_items: DataFrame, items: DataFrame) -> DataFrame:
    """Count the baskets shared by each pair of ``items``, as ``(node, neighbours, weights)``.

    Each row holds the non-zero cells of one item in one tile, so array lengths are bounded by the
    tile size. The diagonal is included and holds each item's basket count.
    """
    indexed_items = join_lookup(
        basket_items, items.select("item", "item_id"), ["item"], "inner"
    )
    block = expr(f"item_id DIV {tiles.TILE_SIZE}")
    offset = (col("item_id") % tiles.TILE_SIZE).cast("short")
    slices = indexed_items.groupBy("basket", block).agg(collect_set(offset))
    slice_pairs = slices.toDF("basket", "row_block", "rows").join(
        slices.toDF("basket", "column_block", "columns").hint("merge"), "basket"
    )
    n_partitions = estimate_partition_count(basket_items)
    return (
        slice_pairs.repartitionByRange(
            n_partitions, "row_block", "column_block", F.hash("basket")
        )
        .drop("basket")
        .sortWithinPartitions("row_block", "column_block")
        .mapInArrow(tiles.count_in_tiles, tiles.STRIP_SCHEMA)
        .groupBy("first_row", "first_column")
        .applyInArrow(tiles.add_strips, tiles.MATRIX_SCHEMA)
    )


def explode_matrix(matrix: DataFrame) -> DataFrame:
    """Explode the matrix into ``(node, neighbour, weight)`` rows, keeping any other columns."""
    cells = matrix.selectExpr("*", "posexplode(neighbours) AS (index, neighbour)")
    return cells.selectExpr(
        "* EXCEPT (index, neighbours, weights)", "weights[index] AS weight"
    )
