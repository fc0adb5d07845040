"""Match order lines to the catalog, with a fuzzy name match as the fallback.

The join key is (product, aisle), compared case-insensitively. Null keys never match.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, length, lit, struct, upper, when

from aislewise.functions.logic import first_match
from aislewise.operators.baskets import extract_product_names
from aislewise.operators.closest_names import with_best_candidate
from aislewise.operators.joins import join_lookup
from aislewise.rules import REPAIR_CUTOFF
from aislewise.schemas import get_max_length
from aislewise.storage.scratch import materialize

MATCH_KEY = ("product_upper", "aisle_upper")

# Possible repair outcomes for a line with no exact match, from best to worst.
REPAIR_OUTCOMES = ("repaired", "wrong_aisle", "unknown")


class LineMatches(NamedTuple):
    """Materialized order lines, split by whether they have an exact catalog match.

    ``exact`` has one row per line and matching catalog row, with the line's product spelling and
    the catalog's ``aisle`` and ``department``. ``others`` holds the remaining lines, unchanged.
    """

    exact: DataFrame
    others: DataFrame


def with_match_key(df: DataFrame, product: str = "product") -> DataFrame:
    """Add the upper-cased product and aisle columns used to join lines to the catalog."""
    return df.withColumns(
        {"product_upper": upper(product), "aisle_upper": upper("aisle")}
    )


def get_matchable_products(catalog: DataFrame) -> DataFrame:
    """Return catalog rows with a non-null product name and aisle, adding the match key."""
    return with_match_key(
        catalog.dropna(subset=["product_name", "aisle"]), "product_name"
    )


def get_matched_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the lines that match at least one catalog row, without join fan-out."""
    return _join_match_keys(lines, catalog, "left_semi").select(lines.columns)


def get_unmatched_lines(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the lines that match no catalog row."""
    return _join_match_keys(lines, catalog, "left_anti").select(lines.columns)


def with_in_catalog_flag(lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``in_catalog``, true if the line has a catalog match. Supports streaming DataFrames."""
    joined = _join_match_keys(lines, catalog, "left")
    return joined.select(
        *lines.columns, col("in_catalog").isNotNull().alias("in_catalog")
    )


def with_name_known_flag(df: DataFrame, name: str, catalog: DataFrame) -> DataFrame:
    """Add ``name_known``, true if the catalog lists the name in any aisle (case-insensitive)."""
    known_names = catalog.select(
        upper("product_name").alias("name_upper"), lit(True).alias("known")
    )
    keyed = df.withColumn("name_upper", upper(name))
    joined = join_lookup(keyed, known_names.distinct(), ["name_upper"])
    return joined.select(*df.columns, col("known").isNotNull().alias("name_known"))


def find_unknown_names(orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each ordered ``name`` missing from the catalog, with its count as ``n_items``.

    Names longer than the ``product`` column's limit are excluded.
    """
    name_counts = (
        extract_product_names(orders).groupBy("name").agg(count("*").alias("n_items"))
    )
    valid_names = name_counts.filter(length("name") <= get_max_length("product"))
    return (
        with_name_known_flag(valid_names, "name", catalog)
        .filter("NOT name_known")
        .drop("name_known")
    )


def split_by_catalog_match(
    lines: DataFrame, catalog: DataFrame, eligible: Column | None = None
) -> LineMatches:
    """Join lines to the catalog, materialize the result and split it into matched and unmatched.

    Lines that fail the ``eligible`` condition are treated as unmatched.
    """
    catalog_entry = struct("aisle", "department").alias("entry")
    products = get_matchable_products(catalog).select(*MATCH_KEY, catalog_entry)
    keyed = with_match_key(lines)
    if eligible is not None:
        keyed = keyed.withColumn("product_upper", when(eligible, col("product_upper")))
    joined = join_lookup(keyed, products, MATCH_KEY, prefer_hash=True).withColumns(
        {
            "aisle": coalesce("entry.aisle", "aisle"),
            "in_catalog": col("entry").isNotNull(),
        }
    )
    flagged = joined.select(*lines.columns, "entry.department", "in_catalog")
    materialized = materialize(flagged, partition_by="in_catalog")
    return LineMatches(
        materialized.filter("in_catalog").select(*lines.columns, "department"),
        materialized.filter("NOT in_catalog").select(lines.columns),
    )


def find_name_repairs(
    unmatched: DataFrame, catalog: DataFrame, cutoff: float = REPAIR_CUTOFF
) -> DataFrame:
    """Return the best ``candidate`` and its ``score``, if any, for each unmatched ``product``.

    Names are deduplicated first, so the fuzzy search runs once per distinct name.
    """
    names = unmatched.select("product").dropna().distinct().toDF("name")
    repairs = with_best_candidate(names, catalog, cutoff)
    return materialize(repairs.withColumnRenamed("name", "product"))


def repair_lines(
    unmatched: DataFrame, catalog: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Apply name repairs to unmatched lines and left join the catalog to add ``department``.

    The aisle is unchanged. A line appears once per matching catalog row, or once if none match.
    """
    departments = get_matchable_products(catalog).select(*MATCH_KEY, "department")
    repaired_lines = with_match_key(_apply_repairs(unmatched, repairs))
    joined = join_lookup(repaired_lines, departments, MATCH_KEY, prefer_hash=True)
    return joined.select(*unmatched.columns, "department")


def resolve_lines(
    lines: DataFrame, catalog: DataFrame, cutoff: float = REPAIR_CUTOFF
) -> DataFrame:
    """Add ``department`` to all lines, repairing the product names of unmatched lines first.

    The repairs lookup grows with order volume, so only unmatched lines are joined to it. This
    avoids shuffling the bulk of the data.
    """
    exact, unmatched = split_by_catalog_match(lines, catalog)
    repairs = find_name_repairs(unmatched, catalog, cutoff)
    return exact.unionByName(repair_lines(unmatched, catalog, repairs))


def explain_repairs(
    lines: DataFrame, catalog: DataFrame, cutoff: float = REPAIR_CUTOFF
) -> DataFrame:
    """Return one row per unmatched line with its repair ``candidate``, ``score`` and ``outcome``.

    The outcome is ``repaired`` if the candidate matches in the line's aisle, ``wrong_aisle`` if it
    does not, and ``unknown`` if there is no candidate.
    """
    repaired, wrong_aisle, unknown = REPAIR_OUTCOMES
    unmatched = materialize(get_unmatched_lines(lines, catalog))
    repairs = find_name_repairs(unmatched, catalog, cutoff)
    repaired_lines = _apply_repairs(
        unmatched.withColumn("ordered_as", col("product")), repairs
    )
    flagged = with_in_catalog_flag(repaired_lines, catalog)
    outcome = first_match(
        [(col("in_catalog"), repaired), (col("candidate").isNotNull(), wrong_aisle)],
        unknown,
    )
    return flagged.withColumn("product", col("ordered_as")).select(
        *lines.columns, "candidate", "score", outcome.alias("outcome")
    )


def _join_match_keys(lines: DataFrame, catalog: DataFrame, how: str) -> DataFrame:
    catalog_keys = get_matchable_products(catalog).select(
        *MATCH_KEY, lit(True).alias("in_catalog")
    )
    return join_lookup(with_match_key(lines), catalog_keys.distinct(), MATCH_KEY, how)


def _apply_repairs(lines: DataFrame, repairs: DataFrame) -> DataFrame:
    joined = join_lookup(lines, repairs, ["product"], prefer_hash=True)
    return joined.withColumn("product", coalesce("candidate", "product"))
