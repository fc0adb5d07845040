"""Running aggregates over groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, shiftright

_AGGREGATES = {"min": (F.min, least), "max": (F.max, greatest)}
_BLOCK_BITS = 15


def with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    agg_name: str,
    value_col: str,
    group_col: str,
    position: Column,
) -> DataFrame:
    """Add the running ``min`` or ``max`` of ``value_col`` per group, excluding the current row.

    ``group_col`` must be non-null. ``position`` orders the rows and must be an integer that is
    unique within each group. One window runs within blocks of 32,768 positions and a second over
    the per-block aggregates. For positions of up to nine digits, no window partition exceeds
    32,768 rows, regardless of group size.
    """
    aggregate, combine = _AGGREGATES[agg_name]

    def aggregate_preceding(partition_cols: list[str], order_col: Column) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(order_col)
        return aggregate(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    blocked_df = df.withColumn("block", shiftright(position, _BLOCK_BITS))
    preceding_block_aggs = (
        blocked_df.groupBy(group_col, "block")
        .agg(aggregate(value_col).alias(value_col))
        .select(
            group_col,
            "block",
            aggregate_preceding([group_col], col("block")).alias("carried"),
        )
        .dropna(subset=["carried"])
    )
    return (
        blocked_df.withColumn(
            output_col, aggregate_preceding([group_col, "block"], position)
        )
        .join(preceding_block_aggs, [group_col, "block"], "left")
        .select(*df.columns, combine(output_col, "carried").alias(output_col))
    )
