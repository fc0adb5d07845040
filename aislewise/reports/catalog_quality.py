"""Catalog quality reports: duplicate match keys, department history and spelling variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lag,
    lit,
    lower,
    max_by,
    min_by,
    spark_partition_id,
    upper,
)

from aislewise.functions.logic import first_match
from aislewise.functions.numbers import sum_quantity
from aislewise.functions.text import empty_to_null, strip
from aislewise.operators.baskets import extract_product_names
from aislewise.operators.graphs import connected_components
from aislewise.operators.joins import join_lookup
from aislewise.operators.keys import with_monotonic_keys
from aislewise.operators.matching import (
    MATCH_KEY,
    get_matchable_products,
    with_match_key,
)
from aislewise.operators.sizing import estimate_partition_count
from aislewise.operators.typos import find_typo_edges
from aislewise.schemas import INT, QUANTITY_SUM
from aislewise.sources.catalog import parse_responses
from aislewise.storage.scratch import materialize


def compute_fanout_impact(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return duplicate catalog match keys with the lines and quantity their join fan-out adds."""
    duplicate_keys = (
        get_matchable_products(catalog)
        .groupBy(*MATCH_KEY)
        .agg(
            count("*").alias("n_catalog_rows"),
            count_distinct(lower("department")).alias("n_departments"),
        )
        .filter("n_catalog_rows > 1")
    )
    line_totals = (
        join_lookup(with_match_key(lines), duplicate_keys, MATCH_KEY, "left_semi")
        .groupBy(*MATCH_KEY)
        .agg(count("*").alias("n_lines"), sum_quantity().alias("quantity"))
    )
    n_duplicates = col("n_catalog_rows") - 1
    n_lines = coalesce("n_lines", lit(0))
    return duplicate_keys.join(line_totals, list(MATCH_KEY), "left").select(
        *duplicate_keys.columns,
        n_lines.alias("n_lines"),
        (n_lines * n_duplicates).alias("extra_lines"),
        (coalesce("quantity", lit(0)) * n_duplicates)
        .cast(QUANTITY_SUM)
        .alias("extra_quantity"),
    )


def link_to_catalog(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Link each stored line to the lowest matching catalog key, preferring its own department.

    ``link`` is ``full``, ``other_department``, or ``orphan`` if product and aisle have no match.
    """
    department = upper("department")
    products = get_matchable_products(catalog).withColumn("department", department)
    min_key = F.min("prod_product_details_key")
    full_key = [*MATCH_KEY, "department"]

    linked = with_match_key(lines).withColumn("department", department)
    linked = join_lookup(
        linked, products.groupBy(*MATCH_KEY).agg(min_key.alias("near")), MATCH_KEY
    )
    linked = join_lookup(
        linked,
        products.groupBy(*full_key).agg(min_key.alias("exact")),
        full_key,
        nulls_match=True,
    )
    link_type = first_match(
        [
            (col("exact").isNotNull(), "full"),
            (col("near").isNotNull(), "other_department"),
        ],
        "orphan",
    )
    return linked.select(
        "prod_order_details_key",
        coalesce("exact", "near").alias("prod_product_details_key"),
        link_type.alias("link"),
    )


def build_department_history(responses: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the department of each product and aisle.

    Each version is a run of consecutive listings in one department. Runs are computed within
    periods (range partitions with similar response counts) and then merged across boundaries, so
    a product that appears in every response is never sorted in a single task.
    """
    runs = materialize(_compute_runs_per_period(responses))
    periods = runs.groupBy(*MATCH_KEY, "period").agg(
        min_by("department", "run").alias("opens_with"),
        max_by("department", "run").alias("closes_with"),
        count("*").alias("n_runs"),
    )
    window = Window.partitionBy(*MATCH_KEY).orderBy("period")
    continues_run = (
        lag("closes_with").over(window).eqNullSafe(col("opens_with")).cast(INT)
    )
    offsets = periods.withColumn("n_new", col("n_runs") - continues_run).select(
        *MATCH_KEY,
        "period",
        (F.sum("n_new").over(window) - col("n_runs")).alias("run_offset"),
    )
    # Emit two rows per run: one for its own version, and one offering its start time as a
    # candidate valid_to for the previous version.
    version_rows = runs.join(offsets, [*MATCH_KEY, "period"]).selectExpr(
        *MATCH_KEY,
        """stack(2,
            run_offset + run, department, listed_from, NULL, n_items,
            run_offset + run - 1, NULL, NULL, listed_from, NULL
        ) AS (version, department, valid_from, valid_to, n_items)""",
    )
    return (
        version_rows.filter("version > 0")
        .groupBy(*MATCH_KEY, col("version").cast(INT).alias("version"))
        .agg(
            *(
                F.min(name).alias(name)
                for name in ("department", "valid_from", "valid_to")
            ),
            F.sum("n_items").alias("n_items"),
        )
    )


def cluster_spelling_variants(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cluster upper-cased product names into connected components of single-typo variants.

    A cluster's ``preferred`` spelling is chosen by presence in the catalog, then order frequency.
    """
    order_names = extract_product_names(orders).withColumn("listed", lit(False))
    catalog_names = catalog.select(
        empty_to_null(strip("product_name")), lit(True)
    ).dropna()
    spelling_counts = (
        order_names.union(catalog_names)
        .groupBy(upper("name").alias("spelling"))
        .agg(
            count_if(~col("listed")).alias("n_items"),
            bool_or("listed").alias("in_catalog"),
        )
    )
    # Assign ids in preference order, so a component's minimum id is its preferred spelling.
    by_preference = spelling_counts.orderBy(
        desc("in_catalog"), desc("n_items"), "spelling"
    )
    spellings = materialize(with_monotonic_keys(by_preference, "id", 0))
    roots = connected_components(find_typo_edges(spellings))
    clusters = (
        roots.groupBy("root")
        .agg((count("*") + 1).alias("cluster_size"))
        .join(spellings.selectExpr("id AS root", "spelling AS preferred"), "root")
    )
    members = spellings.join(roots.toDF("id", "root"), "id", "left")
    members = members.withColumn("root", coalesce("root", "id"))
    return join_lookup(members, clusters, ["root"]).select(
        *spelling_counts.columns,
        coalesce("preferred", "spelling").alias("preferred"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def _compute_runs_per_period(responses: DataFrame) -> DataFrame:
    partitioned = responses.repartitionByRange(
        estimate_partition_count(responses), "fetched_at", "response_id"
    ).withColumn("period", spark_partition_id())
    listings = (
        parse_responses(partitioned)
        .withColumns(
            {
                "product_upper": upper(strip("product_name")),
                "aisle_upper": upper(strip("aisle")),
                "department": lower(strip("department")),
            }
        )
        .filter("product_upper <> '' AND aisle_upper <> '' AND department <> ''")
    )
    window = Window.partitionBy(*MATCH_KEY, "period").orderBy(
        "fetched_at", "response_id", "item_pos"
    )
    department_changed = ~lag("department").over(window).eqNullSafe(col("department"))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        listings.withColumn("changed", department_changed)
        .withColumn("run", count_if("changed").over(cumulative_window))
        .groupBy(*MATCH_KEY, "period", "run", "department")
        .agg(F.min("fetched_at").alias("listed_from"), count("*").alias("n_items"))
    )
