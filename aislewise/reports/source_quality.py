"""Source quality reports: file audits, catalog match rates and cross-source reconciliation."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    inline,
    length,
    lit,
    nullif,
    sha2,
    struct,
    when,
)

from aislewise.functions.logic import first_match
from aislewise.functions.numbers import sum_quantity
from aislewise.functions.text import empty_to_null, fingerprint
from aislewise.operators.baskets import extract_product_names
from aislewise.operators.columns import union_all
from aislewise.operators.joins import join_lookup
from aislewise.operators.matching import (
    REPAIR_OUTCOMES,
    explain_repairs,
    get_matched_lines,
    get_unmatched_lines,
    with_name_known_flag,
)
from aislewise.rules import REPAIR_CUTOFF
from aislewise.schemas import BIGINT, PACKED_ORDER_COLUMNS
from aislewise.sources.file_pieces import split_large_files
from aislewise.sources.order_files import WRONG_FIELD_COUNT, parse_order_files
from aislewise.storage.scratch import materialize

# Sort key for picking an order's latest delivery: the maximum is kept, and later columns break ties.
_DELIVERY_PRECEDENCE = (
    "recorded_at",
    "order_detail",
    "user_id",
    "order_number",
    "order_dow",
    "order_hour_of_day",
    "days_since_prior_order",
)


def audit_order_files(files: DataFrame) -> DataFrame:
    """Report each file's size, header status, record counts and any earlier file it duplicates."""
    reason = col("reason")
    parse_stats = (
        parse_order_files(split_large_files(files))
        .groupBy(col("source").alias("file_name"))
        .agg(
            F.max(when(reason != WRONG_FIELD_COUNT, reason)).alias("status"),
            count_if(reason.isNull()).alias("n_accepted"),
            count_if(reason == WRONG_FIELD_COUNT).alias("n_rejected"),
        )
    )
    size = length("content").cast(BIGINT)
    digests = materialize(
        files.select(
            "file_name",
            "landed_at",
            size.alias("n_bytes"),
            sha2("content", 256).alias("digest"),
        )
    )
    earliest_file = F.min(struct("landed_at", "file_name"))["file_name"]
    originals = (
        digests.filter("n_bytes > 0")
        .groupBy("digest")
        .agg(earliest_file.alias("original"))
    )
    return (
        join_lookup(digests, originals, ["digest"])
        .join(parse_stats, "file_name", "left")
        .fillna({"status": "ok", "n_accepted": 0, "n_rejected": 0})
        .withColumn("copy_of", nullif("original", "file_name"))
        .select("file_name", "n_bytes", "status", "n_accepted", "n_rejected", "copy_of")
    )


def summarize_unmatched_products(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Total lines and quantity per unmatched product and aisle, flagging known catalog names."""
    unmatched_totals = (
        get_unmatched_lines(lines, catalog)
        .groupBy("product", "aisle")
        .agg(count("*").alias("n_lines"), sum_quantity().alias("quantity"))
    )
    return with_name_known_flag(unmatched_totals, "product", catalog)


def compute_match_quality(
    unpacked: DataFrame, catalog: DataFrame, cutoff: float = REPAIR_CUTOFF
) -> DataFrame:
    """Count items per source by outcome: invalid, exact match or one of the repair outcomes."""
    items = materialize(unpacked.select("source", "product", "aisle", "reason"))
    is_valid = col("reason").isNull()
    valid_lines = items.filter(is_valid)
    repairs = explain_repairs(valid_lines, catalog, cutoff)
    outcomes = union_all(
        items.filter(~is_valid).select("source", lit("invalid").alias("outcome")),
        get_matched_lines(valid_lines, catalog).select(
            "source", lit("exact").alias("outcome")
        ),
        repairs.select("source", "outcome"),
    )
    counts = [
        count_if(col("outcome") == outcome).alias(f"n_{outcome}")
        for outcome in ("invalid", "exact", *REPAIR_OUTCOMES)
    ]
    return outcomes.groupBy("source").agg(count("*").alias("n_items"), *counts)


def reconcile_sources(file_orders: DataFrame, database_orders: DataFrame) -> DataFrame:
    """Count file and database records per order id and check that users and baskets match."""
    version = fingerprint("user_id", empty_to_null("order_detail").alias("basket"))

    def get_versions(orders: DataFrame, from_file: bool) -> DataFrame:
        return orders.dropna(subset=["order_id"]).select(
            "order_id", version.alias("version"), lit(from_file).alias("from_file")
        )

    n_file, n_db = col("n_file"), col("n_db")
    orders = (
        get_versions(file_orders, True)
        .unionByName(get_versions(database_orders, False))
        .groupBy("order_id", "version")
        .agg(
            count_if("from_file").alias("n_file"),
            count_if(~col("from_file")).alias("n_db"),
        )
        .groupBy("order_id")
        .agg(
            bool_and((n_file > 0) & (n_db > 0)).alias("same"),
            F.sum(n_file).alias("n_file"),
            F.sum(n_db).alias("n_db"),
        )
    )
    status = first_match(
        [(n_db == 0, "file_only"), (n_file == 0, "db_only"), (col("same"), "agree")],
        "differ",
    )
    return orders.select("order_id", n_file, n_db, status.alias("status"))


def get_latest_order_versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate to each order's latest delivery, with delivery and distinct version counts."""
    versions = (
        deliveries.dropna(subset=["order_id"])
        .groupBy(*PACKED_ORDER_COLUMNS)
        .agg(
            F.max("recorded_at").alias("recorded_at"), count("*").alias("n_deliveries")
        )
    )
    orders = versions.groupBy("order_id").agg(
        F.max(struct(*_DELIVERY_PRECEDENCE)).alias("latest"),
        F.sum("n_deliveries").alias("n_deliveries"),
        count("*").alias("n_versions"),
    )
    flattened = orders.select("*", "latest.*")
    return flattened.select(*PACKED_ORDER_COLUMNS, "n_deliveries", "n_versions")


def find_frequent_products(
    orders: DataFrame, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find upper-cased names that make up at least ``share`` of all named items, in one pass.

    Each task emits a fixed-size frequent-items sketch, so the long tail of misspellings is not
    shuffled. Counts are accurate to within ``error * total_items``, and no name with a share below
    ``share - error`` is reported.
    """
    # Sketch error is at most 3.5 / n_counters of the total; size it for half the error budget.
    n_counters = math.ceil(3.5 / (error / 2))
    threshold = share - error / 2
    sketch = expr(
        f"approx_top_k(upper(name), {math.ceil(1 / (share - error))}, {n_counters})"
    )
    return (
        extract_product_names(orders)
        .agg(sketch.alias("top"), count("*").alias("total_items"))
        .select(inline("top").alias("product_upper", "n_items"), "total_items")
        .filter(col("n_items") >= col("total_items") * threshold)
    )
