"""Reports on user distribution and migration across categories and segments."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lag,
    lit,
    row_number,
    struct,
    upper,
    when,
)

from aislewise.functions.logic import first_match
from aislewise.functions.numbers import parse_order_number, ratio, sum_quantity
from aislewise.operators.categories import (
    bucket_column_names,
    bucket_sums,
    aggregate_bucket_totals,
    categorize_users,
    category_label,
    category_labels,
    share_exceeds_threshold,
)
from aislewise.operators.joins import join_lookup
from aislewise.operators.segments import SLOT, segment_users
from aislewise.rules import DEFAULT_RULES, FALLBACK_CATEGORY, NO_SEGMENT, Rules
from aislewise.schemas import ORDER_LINE

# Candidate thresholds keyed by output column. Entries must follow the category order.
THRESHOLD_GRID = {
    "mom_threshold": (Decimal("0.4"), Decimal("0.5"), Decimal("0.6")),
    "single_threshold": (Decimal("0.5"), Decimal("0.6"), Decimal("0.7")),
    "pet_threshold": (Decimal("0.2"), Decimal("0.3"), Decimal("0.4")),
}


def detect_category_drift(
    lines: DataFrame, published: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return users whose published category is ``missing``, ``stale`` or ``orphan`` (no lines)."""
    computed = categorize_users(_drop_null_users(lines), rules.categories)
    latest_category = F.max(struct("user_category_key", "user_category")).alias(
        "stored"
    )
    stored = _drop_null_users(published).groupBy("user_id").agg(latest_category)
    stored_label = col("stored.user_category")
    computed_label = col("user_category")
    status = first_match(
        [
            (col("stored").isNull(), "missing"),
            (computed_label.isNull(), "orphan"),
            (~stored_label.eqNullSafe(computed_label), "stale"),
        ]
    )
    compared = computed.join(stored, "user_id", "full").select(
        "user_id",
        stored_label.alias("stored_category"),
        computed_label.alias("computed_category"),
        status.alias("status"),
    )
    return compared.dropna(subset=["status"])


def compute_category_transitions(
    lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each load in which a user's cumulative category was first assigned or changed."""
    # Pre-aggregate so the window sorts only one row per load, even for the most active users.
    per_load = (
        _drop_null_users(lines)
        .groupBy("user_id", "load_id")
        .agg(*bucket_sums(rules.categories))
    )
    window = Window.partitionBy("user_id").orderBy("load_id")
    running_totals = {
        name: F.sum(name).over(window) for name in bucket_column_names(rules.categories)
    }
    return (
        per_load.withColumns(running_totals)
        .withColumn("new_category", category_label(rules.categories))
        .withColumn("old_category", lag("new_category").over(window))
        .filter("old_category IS DISTINCT FROM new_category")
        .select("user_id", "load_id", "old_category", "new_category")
    )


def sweep_thresholds(
    lines: DataFrame,
    grid: Mapping[str, Sequence[Decimal]] = THRESHOLD_GRID,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count total and newly assigned users per category for each threshold combination.

    Users are pre-aggregated by the thresholds they exceed, so each combination is evaluated on a
    few dozen groups instead of on every user.
    """
    category_columns = list(zip(rules.categories, grid, strict=True))
    highest_passed = [
        array_max(
            array(
                *(
                    when(share_exceeds_threshold(category.bucket, value), value)
                    for value in grid[column]
                )
            )
        ).alias(f"passed_{column}")
        for category, column in category_columns
    ]
    group_counts = (
        aggregate_bucket_totals(_drop_null_users(lines), rules.categories)
        .groupBy(category_label(rules.categories).alias("current"), *highest_passed)
        .count()
    )
    # A zero-count row keeps every combination in the result even when the input is empty.
    zero_count_row = lines.sparkSession.range(1).select(lit(0).alias("count"))
    scenarios = group_counts.unionByName(zero_count_row, allowMissingColumns=True)
    for column, values in grid.items():
        scale = max(-value.as_tuple().exponent for value in values)
        thresholds = lit(list(values)).cast(f"array<decimal({scale + 1}, {scale})>")
        scenarios = scenarios.withColumn(column, explode(thresholds))
    scenarios = scenarios.withColumn(
        "user_category", explode(lit(category_labels(rules.categories)))
    )

    label = first_match(
        (
            (col(f"passed_{column}") >= col(column), category.label)
            for category, column in category_columns
        ),
        FALLBACK_CATEGORY,
    )
    user_count = when(label == col("user_category"), col("count")).otherwise(0)
    moved_in_count = when(label != col("current"), user_count).otherwise(0)
    return scenarios.groupBy(*grid, "user_category").agg(
        F.sum(user_count).alias("n_users"), F.sum(moved_in_count).alias("n_moved_in")
    )


def build_audience_matrix(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count segment rows and users per category and segment, with the share of category users."""
    categories = categorize_users(_drop_null_users(lines), rules.categories)
    category_sizes = categories.groupBy("user_category").agg(
        count("*").alias("category_size")
    )
    segment_counts = (
        segment_users(lines, rules.bands)
        .groupBy("user_id", "user_segmentation")
        .count()
    )
    return (
        segment_counts.join(categories, "user_id")
        .groupBy("user_category", "user_segmentation")
        .agg(F.sum("count").alias("n_rows"), count("*").alias("n_users"))
        .join(category_sizes, "user_category")
        .withColumn("user_share", ratio("n_users", "category_size"))
        .drop("category_size")
    )


def compute_segment_migration(
    stored: DataFrame, staged: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return users who would enter or leave a segment if the staged lines were appended."""

    def get_segment_members(lines: DataFrame, promoted: bool) -> DataFrame:
        segments = _drop_null_users(segment_users(lines, rules.bands))
        members = segments.filter(col("user_segmentation") != NO_SEGMENT)
        return members.withColumn("promoted", lit(promoted))

    combined = stored.select(*ORDER_LINE).unionByName(staged.select(*ORDER_LINE))
    movement = first_match(
        [(col("rows_before") == 0, "entered"), (col("rows_after") == 0, "left")]
    )
    return (
        get_segment_members(stored, False)
        .unionByName(get_segment_members(combined, True))
        .groupBy("user_id", "user_segmentation")
        .agg(
            count_if(~col("promoted")).alias("rows_before"),
            count_if("promoted").alias("rows_after"),
        )
        .withColumn("movement", movement)
        .dropna(subset=["movement"])
    )


def get_current_segments(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the segment of each user's latest numbered order, omitting users where it has none."""
    numbered = _drop_null_users(lines).withColumn(
        "number", parse_order_number(col("order_number"))
    )
    # Reduce the row count with a fixed-width aggregate first, since max(struct) requires a sort.
    orders = numbered.groupBy("user_id", "number", "order_id", *SLOT).agg(
        F.max("prod_order_details_key").alias("last_key")
    )
    latest_orders = (
        orders.groupBy("user_id")
        .agg(F.max(struct("number", "last_key", "order_id", *SLOT)).alias("latest"))
        .select("user_id", "latest.*")
        .dropna(subset=["number"])
    )
    segments = segment_users(lines, rules.bands).filter(
        col("user_segmentation") != NO_SEGMENT
    )
    return latest_orders.join(segments, ["user_id", *SLOT]).select(
        "user_id", "order_id", "user_segmentation", "total_products"
    )


def rank_products_by_category(
    lines: DataFrame, top_n: int = 10, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the ``top_n`` products by quantity for each user category."""
    purchases = lines.dropna(subset=["user_id", "add_to_cart_order"])
    product_lines = purchases.dropna(subset=["product"])
    rank_window = Window.partitionBy("user_category").orderBy(
        desc("quantity"), "product_upper"
    )
    return (
        join_lookup(
            product_lines,
            categorize_users(purchases, rules.categories),
            ["user_id"],
            "inner",
        )
        .groupBy("user_category", upper("product").alias("product_upper"))
        .agg(
            sum_quantity().alias("quantity"), count_distinct("user_id").alias("n_users")
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("user_category", "place", "product_upper", "quantity", "n_users")
    )


def _drop_null_users(df: DataFrame) -> DataFrame:
    return df.filter(col("user_id").isNotNull())
