"""Queries for product catalog maintenance and product name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from aislewise.operators.baskets import get_valid_lines
from aislewise.operators.closest_names import with_best_candidate, with_closest_names
from aislewise.operators.likely_names import with_approximate_match
from aislewise.operators.matching import find_unknown_names
from aislewise.plans.catalog import (
    admit_items,
    discover_products,
    merge_staged_catalog,
    refresh_catalog,
)
from aislewise.reports import catalog_quality
from aislewise.sources.snapshot import DRY_RUN_WRITE_ID, Snapshot
from aislewise.storage.tables import (
    PRODUCT_DETAILS,
    STAGING_ORDER_DETAILS,
    STAGING_PRODUCT_DETAILS,
)


def catalog_item_read(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the raw items of all parseable catalog responses and quarantine malformed responses.

    Values are exactly as the service sent them. Each item keeps its response id and position, so a
    suspect catalog row can be traced to its source.
    """
    snapshot = Snapshot(spark, tables_dir)
    responses = snapshot["catalog_responses"]
    return admit_items(
        snapshot.working_copy(), responses, DRY_RUN_WRITE_ID, clean=False
    )


def catalog_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, stage and merge catalog responses, returning the catalog with each row's merge action.

    ``action`` is ``kept`` for a row that no response listed, ``replaced`` for a listed product that
    already existed, and ``inserted`` for a new one. Only kept rows retain their surrogate key.
    """
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy(PRODUCT_DETAILS)
    refresh_catalog(warehouse, snapshot["catalog_responses"], DRY_RUN_WRITE_ID)
    return warehouse[PRODUCT_DETAILS].read(trail=True).drop("last_response_id")


def staged_catalog_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the staged catalog into the stored one and return it with each row's merge action.

    This runs only the merge step of a refresh, for a catalog that was staged or corrected earlier.
    """
    warehouse = Snapshot(spark, tables_dir).working_copy(
        PRODUCT_DETAILS, STAGING_PRODUCT_DETAILS
    )
    merge_staged_catalog(warehouse)
    return warehouse[PRODUCT_DETAILS].read(trail=True).drop("last_response_id")


def catalog_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert ordered products that are missing from the staged catalog and return the new rows.

    Their department is left null to flag them for manual completion. Batch loads skip this step.
    """
    snapshot = Snapshot(spark, tables_dir)
    warehouse = snapshot.working_copy(STAGING_PRODUCT_DETAILS, STAGING_ORDER_DETAILS)
    staging = warehouse[STAGING_PRODUCT_DETAILS]
    first_new_key = staging.next_key()
    discover_products(warehouse)
    return staging.read().filter(col("product_details_key") >= first_new_key)


def catalog_fanout_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report duplicate catalog match keys and how much their join fan-out would inflate a load.

    A load stores a line once per matching catalog row, so duplicates inflate every quantity. Use
    the ``extra`` columns to prioritize cleanup.
    """
    snapshot = Snapshot(spark, tables_dir)
    lines = get_valid_lines(snapshot.database_lines())
    return catalog_quality.compute_fanout_impact(lines, snapshot["product_details"])


def catalog_department_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each product's department history (SCD Type 2), built from the catalog responses.

    The stored catalog keeps no history, so use this to see why older lines have other departments.
    ``valid_to`` is null for the current version.
    """
    return catalog_quality.build_department_history(
        Snapshot(spark, tables_dir)["catalog_responses"]
    )


def fuzzy_name_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the closest catalog name, if any meets the cutoff, for each unknown ordered name.

    A name is unknown if it has no case-insensitive match in any aisle. Loads use the same search.
    """
    names, catalog = _load_unknown_names_and_catalog(spark, tables_dir)
    return with_best_candidate(names.select("name"), catalog)


def fuzzy_name_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top three catalog matches for each unknown name, for reviewing ambiguous repairs.

    A repair is ambiguous if the second-best candidate scores almost as well as the best.
    ``n_items`` is the number of order items affected.
    """
    names, catalog = _load_unknown_names_and_catalog(spark, tables_dir)
    return (
        with_closest_names(names, catalog, limit=3)
        .selectExpr("name", "n_items", "posexplode(matches) AS (index, match)")
        .selectExpr(
            "name", "index + 1 AS place", "match.candidate", "match.score", "n_items"
        )
    )


def approx_name_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair unknown names with an approximate search for large catalogs that may miss matches."""
    return with_approximate_match(*_load_unknown_names_and_catalog(spark, tables_dir))


def product_name_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster spellings connected by single edits and pick a canonical spelling for each cluster.

    Unlike name repair, this also finds misspelled duplicates within the catalog, and products that
    are ordered under many spellings but missing from the catalog.
    """
    snapshot = Snapshot(spark, tables_dir)
    return catalog_quality.cluster_spelling_variants(
        snapshot["db_orders"], snapshot["product_details"]
    )


def _load_unknown_names_and_catalog(
    spark: SparkSession, tables_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshot = Snapshot(spark, tables_dir)
    catalog = snapshot["product_details"]
    return find_unknown_names(snapshot["db_orders"], catalog), catalog
