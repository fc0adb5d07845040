"""Reports on column drift and cohort retention across loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lit,
    sequence,
    try_divide,
    when,
)

from aislewise.functions.numbers import ratio
from aislewise.operators.joins import join_lookup
from aislewise.operators.keys import with_row_numbers
from aislewise.schemas import ORDER_LINE, TEXT
from aislewise.storage.scratch import materialize


def compute_column_drift(stored: DataFrame, staged: DataFrame) -> DataFrame:
    """Compare null rates, distinct counts and distributions of stored and staged line columns.

    ``distance`` is the total variation distance, treating null as a value. All columns are counted
    in one pass, with partial aggregation combining frequent values before the shuffle.
    """

    def unpivot_lines(lines: DataFrame, is_staged: bool) -> DataFrame:
        stringified = lines.select(*(col(name).cast(TEXT) for name in ORDER_LINE))
        unpivoted = stringified.unpivot([], list(ORDER_LINE), "column_name", "value")
        return unpivoted.withColumn("is_staged", lit(is_staged))

    value_counts = (
        unpivot_lines(stored, False)
        .unionByName(unpivot_lines(staged, True))
        .groupBy("column_name", "value")
        .agg(
            expr("count_if(NOT is_staged) AS stored"),
            expr("count_if(is_staged) AS staged"),
        )
    )
    n_lines = {"stored": lit(stored.count()), "staged": lit(staged.count())}
    stored_share, staged_share = (try_divide(side, n) for side, n in n_lines.items())
    not_null = col("value").isNotNull()
    profiles = value_counts.groupBy("column_name").agg(
        *(
            F.sum(when(~not_null, col(side))).alias(f"{side}_null_share")
            for side in n_lines
        ),
        *(
            count_if(not_null & (col(side) > 0)).alias(f"{side}_distinct")
            for side in n_lines
        ),
        F.sum(when(not_null & (col("stored") == 0), col("staged"))).alias("n_unseen"),
        (F.sum(F.abs(stored_share - staged_share)) / 2).alias("distance"),
    )
    column_name = explode(lit(list(ORDER_LINE))).alias("column_name")
    all_columns = stored.sparkSession.range(1).select(column_name)
    null_shares = {
        f"{s}_null_share": try_divide(f"{s}_null_share", n) for s, n in n_lines.items()
    }
    return (
        all_columns.join(profiles, "column_name", "left")
        .fillna(0, profiles.columns[1:-1])
        .withColumns({**null_shares, "distance": expr("if(distance > 1, 1, distance)")})
    )


def compute_cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute activity and retention per load for cohorts defined by each user's first load.

    An order is attributed to the first load that stored it. ``n_returned`` counts users who are
    active again after being inactive in the previous load.
    """
    valid_lines = lines.dropna(subset=["user_id", "order_id"])
    loads = materialize(
        with_row_numbers(
            valid_lines.select("load_id").distinct(), "turn", 1, ["load_id"]
        )
    )
    orders = valid_lines.groupBy("user_id", "order_id").agg(
        F.min("load_id").alias("load_id")
    )
    user_loads = join_lookup(
        orders.groupBy("user_id", "load_id").count(), loads, ["load_id"]
    )

    # Each window partition has at most one row per load, regardless of the user's order count.
    window = Window.partitionBy("user_id").orderBy("turn")
    is_reactivated = lag("turn").over(window) < col("turn") - 1
    activity = materialize(
        user_loads.withColumns(
            {"cohort_load": F.min("load_id").over(window), "paused": is_reactivated}
        )
        .groupBy("cohort_load", "load_id", "turn")
        .agg(
            F.sum("count").alias("n_orders"),
            count("*").alias("n_active"),
            count_if("paused").alias("n_returned"),
        )
    )
    cohorts = activity.filter("cohort_load = load_id").select(
        "cohort_load",
        col("n_active").alias("cohort_size"),
        explode(sequence("turn", lit(loads.count()))).alias("turn"),
    )
    return (
        cohorts.join(loads, "turn")
        .join(activity.drop("turn"), ["cohort_load", "load_id"], "left")
        .drop("turn")
        .fillna(0)
        .withColumn("retention", ratio("n_active", "cohort_size"))
    )
