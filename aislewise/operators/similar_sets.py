"""Set similarity join using prefix filtering and exact verification."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    first,
    size,
    sort_array,
)

from aislewise.functions.overlaps import OVERLAP_SCHEMA, find_overlaps_in_tile
from aislewise.functions.text import fingerprint
from aislewise.operators.joins import join_lookup
from aislewise.operators.keys import with_row_numbers, with_monotonic_keys
from aislewise.operators.sizing import repartition_if_small, estimate_partition_count
from aislewise.storage.scratch import materialize

# Prefix buckets with more sets than this are split into tiles of about this many sets per side.
TILE_SIDE = 100_000


def find_similar_sets(
    memberships: DataFrame,
    threshold: float,
    min_size: int = 1,
    tile_size: int = TILE_SIDE,
) -> DataFrame:
    """Return pairs of owners whose item sets have a Jaccard similarity of at least ``threshold``.

    Takes ``(owner, item)`` rows, with items given as 64-bit hashes, and returns ``owner_a`` and
    ``owner_b`` with their exact ``n_shared`` and ``similarity``. There are no false negatives.
    Identical sets are deduplicated before the search.
    """
    owner_sets = materialize(_collect_sets_by_owner(memberships, threshold, min_size))
    distinct_sets = owner_sets.groupBy("digest").agg(first("items").alias("items"))
    sets = materialize(with_monotonic_keys(distinct_sets, "set_id", 0))

    pairs = materialize(_find_overlapping_pairs(sets, threshold, tile_size))
    set_metadata = sets.select("set_id", "digest", size("items").alias("size"))
    for side in "ab":
        side_metadata = set_metadata.toDF(
            *(f"{name}_{side}" for name in set_metadata.columns)
        )
        pairs = join_lookup(pairs, side_metadata, [f"set_id_{side}"], "inner")
    verified_pairs = (
        pairs.withColumn("similarity", expr("n_shared / (size_a + size_b - n_shared)"))
        .filter(col("similarity") >= threshold)
        .selectExpr(
            "stack(2, digest_a, digest_b, digest_b, digest_a) AS (digest_a, digest_b)",
            "n_shared",
            "similarity",
        )
    )
    self_pairs = sets.selectExpr("digest", "digest", "size(items)", "1.0D")
    matches = materialize(verified_pairs).union(self_pairs)
    return _expand_to_owner_pairs(matches, owner_sets.select("owner", "digest"))


def _collect_sets_by_owner(
    memberships: DataFrame, threshold: float, min_size: int
) -> DataFrame:
    """Collect each owner's ``items`` as frequency ranks, rarest first, and add their ``digest``.

    Items are deduplicated, so repeated rows do not enlarge a set. The largest owner, such as a
    shared guest account, is dropped before collecting if even the second-largest set is too small
    to reach the threshold with it, since it cannot be part of any pair.
    """
    deduped = materialize(memberships.distinct())
    top_owners = (
        deduped.groupBy("owner").count().orderBy(desc("count")).limit(2).collect()
    )
    if len(top_owners) == 1 or (
        top_owners and top_owners[1]["count"] / top_owners[0]["count"] < threshold
    ):
        deduped = deduped.filter(col("owner") != top_owners[0]["owner"])
    item_ranks = with_row_numbers(
        deduped.groupBy("item").count(), "rank", 0, ["count", "item"]
    )
    ranked = join_lookup(
        deduped, item_ranks.drop("count"), ["item"], "inner", nulls_match=True
    )
    sorted_ranks = sort_array(collect_list(col("rank").cast("int")))
    sets = ranked.groupBy("owner").agg(sorted_ranks.alias("items"))
    return sets.filter(size("items") >= min_size).withColumn(
        "digest", fingerprint("items")
    )


def _build_prefix_index(sets: DataFrame, threshold: float) -> DataFrame:
    """Build an inverted index with one row per set and prefix item (``bucket``).

    The prefix covers every item that could be the rarest one shared with a similar set. ``tail``
    holds the set's suffix starting at that item.
    """
    return (
        sets.selectExpr(
            "*", "size(items) AS size", "posexplode(items) AS (place, bucket)"
        )
        .filter((col("size") - col("place")) / col("size") >= threshold)
        .selectExpr(
            "bucket", "set_id", "size", "slice(items, place + 1, size - place) AS tail"
        )
    )


def _find_overlapping_pairs(
    sets: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Return the set pairs that meet the threshold, up to rounding, with their ``n_shared``.

    Candidate pairs are verified in the task that generates them, so rejected ones are never
    written. A pair's tails contain its full intersection only in the bucket of its rarest common
    item. Other buckets undercount, so the maximum is taken.
    """

    def search_tile(tile: pa.Table) -> pa.Table:
        return find_overlaps_in_tile(tile, threshold)

    n_strips = ceil(count("*") / tile_size).alias("n_strips")
    skewed_buckets = (
        _build_prefix_index(sets, threshold)
        .groupBy("bucket")
        .agg(n_strips)
        .filter("n_strips > 1")
    )
    prefix_index = _build_prefix_index(
        repartition_if_small(sets.drop("digest")), threshold
    )
    # Hash each set to one strip of its bucket, then replicate it to every tile involving that strip.
    tiled = (
        join_lookup(prefix_index, skewed_buckets, ["bucket"])
        .fillna({"n_strips": 1})
        .withColumn("strip", expr("pmod(xxhash64(set_id), n_strips)"))
        .withColumn("facing", expr("explode(sequence(0, n_strips - 1))"))
        .selectExpr(
            *prefix_index.columns,
            "least(strip, facing) * n_strips + greatest(strip, facing) AS tile",
            "CAST(sign(strip - facing) AS TINYINT) AS side",
        )
    )
    overlaps = tiled.groupBy("bucket", "tile").applyInArrow(search_tile, OVERLAP_SCHEMA)
    return overlaps.groupBy("set_id_a", "set_id_b").agg(
        F.max("n_shared").alias("n_shared")
    )


def _expand_to_owner_pairs(matches: DataFrame, owners: DataFrame) -> DataFrame:
    """Expand set matches, which must be given in both directions, to pairs of owners."""
    with_owner_a = join_lookup(
        matches, owners.toDF("owner_a", "digest_a"), ["digest_a"], "inner"
    )
    repartitioned = with_owner_a.repartition(
        estimate_partition_count(matches), "owner_a"
    )
    owner_pairs = join_lookup(
        repartitioned, owners.toDF("owner_b", "digest_b"), ["digest_b"], "inner"
    )
    return owner_pairs.filter("owner_a < owner_b").select(
        "owner_a", "owner_b", col("n_shared").cast("bigint"), "similarity"
    )
