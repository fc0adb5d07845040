"""Frequent itemset mining with level-wise (Apriori) support counting on basket bitmaps.

Spark's FP-growth builds one tree per item from all baskets, which exceeds task memory when there
are few items and very many baskets. Here each task counts support over its own baskets, and Spark
sums the partial counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
)

from aislewise.operators.columns import union_all
from aislewise.operators.cooccurrence import count_item_frequencies
from aislewise.operators.joins import join_lookup
from aislewise.operators.sizing import estimate_size_bytes
from aislewise.storage.scratch import materialize

# Approximate per-task limits on the number of candidates and the bytes of stored bitmaps.
MAX_COUNTERS = 500_000
_BITMAP_BYTES = 32 << 20
_ITEMSET_BATCH_SIZE = 256


def find_frequent_itemsets(
    basket_items: DataFrame, min_baskets: int, max_counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return every itemset found in at least ``min_baskets`` baskets, as ``(items, n_baskets)``.

    ``basket_items`` holds ``(basket, item)`` rows with string items and may contain duplicates.
    Frequent items are collected to the driver: at a minimum support of s, there are at most
    (rows per basket) / s of them, regardless of data size.
    """
    frequent_items = (
        count_item_frequencies(basket_items)
        .filter(col("frequency") >= min_baskets)
        .toArrow()
    )
    # Itemsets are only extended with later items, so sorting rarest first yields fewer candidates.
    frequent_items = frequent_items.sort_by(
        [("frequency", "ascending"), ("item", "ascending")]
    )
    n_items = frequent_items.num_rows
    item_ids = pa.array(range(n_items), pa.int32())
    items = basket_items.sparkSession.createDataFrame(
        frequent_items.append_column("item_id", item_ids)
    )
    bitmaps = materialize(_build_basket_bitmaps(basket_items, items, n_items))

    levels = []
    candidates = items.select(array("item_id").alias("ids"))
    while (n_candidates := candidates.count()) or not levels:
        n_candidate_buckets = max(1, math.ceil(n_candidates / max_counters))
        supports = _count_support(candidates, bitmaps, n_items, n_candidate_buckets)
        levels.append(materialize(supports.filter(col("n_baskets") >= min_baskets)))
        candidates = materialize(_generate_candidates(levels[-1], len(levels)))

    item_names = lit(frequent_items["item"].to_pylist()).cast("array<string>")
    itemset = sort_array(transform("ids", lambda item_id: item_names[item_id]))
    return union_all(*levels).select(itemset.alias("items"), "n_baskets")


def _generate_candidates(itemsets: DataFrame, size: int) -> DataFrame:
    """Generate candidates of ``size + 1`` items whose ``size``-item subsets are all in ``itemsets``."""
    prefixes = itemsets.selectExpr(
        f"slice(ids, 1, {size - 1}) AS stem", "element_at(ids, -1) AS last"
    )
    joined = prefixes.join(prefixes.toDF("stem", "later"), "stem").filter(
        "last < later"
    )
    candidates = joined.selectExpr("concat(stem, array(last, later)) AS ids")
    subsets = candidates.selectExpr(
        "ids", "explode(transform(ids, i -> array_remove(ids, i))) part"
    )
    frequent_subsets = subsets.join(
        itemsets.selectExpr("ids AS part"), "part", "left_semi"
    )
    return (
        frequent_subsets.groupBy("ids")
        .count()
        .filter(col("count") > size)
        .select("ids")
    )


def _build_basket_bitmaps(
    basket_items: DataFrame, items: DataFrame, n_items: int
) -> DataFrame:
    """Encode each batch of baskets as one bitmap, with a row per item and a bit per basket."""

    def encode_bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            basket_indices = np.repeat(np.arange(len(ids)), ids.value_lengths())
            item_bits = np.zeros((n_items, -(-len(ids) // 64) * 64), dtype=bool)
            item_bits[ids.flatten().to_numpy(), basket_indices] = True
            yield pa.record_batch({"bitmap": [np.packbits(item_bits).tobytes()]})

    indexed_items = join_lookup(
        basket_items, items.select("item", "item_id"), ["item"], "inner"
    )
    baskets = indexed_items.groupBy("basket").agg(collect_set("item_id").alias("ids"))
    return baskets.select("ids").mapInArrow(encode_bitmaps, "bitmap binary")


def _count_support(
    candidates: DataFrame, bitmaps: DataFrame, n_items: int, n_candidate_buckets: int
) -> DataFrame:
    """Count each candidate's support as ``n_baskets``.

    Each task processes one candidate bucket (``page``) against one bitmap bucket (``stack``).
    """
    parallelism = bitmaps.sparkSession.sparkContext.defaultParallelism
    n_bitmap_buckets = max(
        math.ceil(parallelism / n_candidate_buckets),
        estimate_size_bytes(bitmaps) // _BITMAP_BYTES,
    )

    def hash_bucket(n_buckets: int, column: str) -> Column:
        return pmod(F.hash(column), lit(n_buckets))

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def group_by_buckets(
        df: DataFrame, candidate_bucket: Column, bitmap_bucket: Column
    ) -> GroupedData:
        return df.select(
            "*", candidate_bucket.alias("page"), bitmap_bucket.alias("stack")
        ).groupBy("page", "stack")

    def count_partial_support(
        candidate_table: pa.Table, bitmap_table: pa.Table
    ) -> pa.Table:
        ids = candidate_table["ids"].combine_chunks()
        counts = np.zeros(len(ids), dtype=np.int64)
        for bitmap in bitmap_table["bitmap"] if len(ids) else []:
            item_bits = np.frombuffer(bitmap.as_py(), dtype=np.uint64).reshape(
                n_items, -1
            )
            itemsets = ids.flatten().to_numpy().reshape(len(ids), -1)
            for start in range(0, len(itemsets), _ITEMSET_BATCH_SIZE):
                batch_slice = slice(start, start + _ITEMSET_BATCH_SIZE)
                itemset_bits = np.bitwise_and.reduce(
                    item_bits[itemsets[batch_slice]], axis=1
                )
                counts[batch_slice] += np.bitwise_count(itemset_bits).sum(
                    axis=1, dtype=np.int64
                )
        return pa.table({"ids": ids, "n_baskets": counts})

    candidate_groups = group_by_buckets(
        candidates,
        hash_bucket(n_candidate_buckets, "ids"),
        explode_buckets(n_bitmap_buckets),
    )
    bitmap_groups = group_by_buckets(
        bitmaps,
        explode_buckets(n_candidate_buckets),
        hash_bucket(n_bitmap_buckets, "bitmap"),
    )
    partial_counts = candidate_groups.cogroup(bitmap_groups).applyInArrow(
        count_partial_support, "ids array<int>, n_baskets bigint"
    )
    return partial_counts.groupBy("ids").agg(F.sum("n_baskets").alias("n_baskets"))
