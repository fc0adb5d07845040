"""Cluster similar texts in candidate buckets without an all-pairs comparison per bucket.

Each bucket member has a ``node`` id, the ``size`` of its shingle set, a ``typical`` score used to
select the bucket's leader, and a ``reach``: an upper bound on its shingle overlap with any text
whose pairing with it is handled by this bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from aislewise.llm.batches import (
    to_python_strings,
    byte_sizes,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
    make_text_udf,
)
from aislewise.llm.shingles import hash_shingles, encode_shingles
from aislewise.operators.graphs import connected_components
from aislewise.operators.joins import join_lookup, join_stored_lookup
from aislewise.storage.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicates have a word-shingle Jaccard similarity of at least ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_percent <= 100:
            raise ValueError(
                "shingles need a word, and min_percent must be from 1 to 100"
            )

    def reached(
        self, overlap: Column | int, size: Column | int, other_size: Column | int
    ):
        """Check whether sets of these sizes with ``overlap`` common shingles meet the threshold."""
        return 100 * overlap >= self.min_percent * (size + other_size - overlap)


def build_prefix_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket ``texts`` so every near-duplicate pair shares a bucket within its overlap bounds.

    Uses prefix filtering (Xiao et al., 2008). A pair is handled by the bucket of its rarest shared
    shingle, so its overlap is limited to that shingle and the more frequent ones in either text.
    Texts that share only common boilerplate have too low an overlap bound to enter its buckets.
    """

    def compute_shingles(text_batch: list[str]) -> pa.Array:
        shingle_sets = hash_shingles(text_batch, similarity.shingle_words)
        return to_list_array(
            np.concatenate(shingle_sets).view(np.int64),
            lengths_to_offsets([*map(len, shingle_sets)]),
        )

    shingles = make_text_udf(compute_shingles, "array<long>")(col("text"))
    postings = materialize(texts.select("node", shingles.alias("shingles"))).select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("bucket"),
    )
    frequencies = postings.groupBy("bucket").count().filter("count > 1")
    node_window = Window.partitionBy("node")
    max_overlap = (
        row_number().over(node_window.orderBy(desc("count"), "bucket")).cast("long")
    )
    mean_frequency = F.sum("count").over(node_window) / col("size")
    return (
        join_lookup(postings, frequencies, ["bucket"], "inner")
        .select(
            "bucket",
            "node",
            "size",
            max_overlap.alias("reach"),
            mean_frequency.alias("typical"),
        )
        .filter(similarity.reached(col("reach"), col("size"), col("reach")))
    )


def cluster_near_duplicates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, root)`` for the connected components of near-duplicates sharing a bucket.

    The first pass compares each node with a single leader, which connects most of a large cluster
    in a linear number of comparisons. The second compares only pairs still in different components.
    """
    leader_pairs = materialize(_pair_with_leaders(members, similarity))
    roots = connected_components(_confirmed(leader_pairs, texts, similarity))
    cross_component_pairs = _find_cross_component_pairs(members, roots, similarity)
    unchecked_pairs = materialize(
        cross_component_pairs.join(leader_pairs, ["node", "other"], "left_anti")
    )
    new_edges = materialize(_confirmed(unchecked_pairs, texts, similarity))
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _pair_with_leaders(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each node with its highest-scoring bucket leader that passes the position filter."""
    sort_key = struct("typical", "node", "size", "reach")
    leaders = members.groupBy("bucket").agg(F.max(sort_key).alias("other"))
    candidates = join_lookup(members, leaders, ["bucket"], "inner")
    candidates = candidates.filter(
        (col("node") != col("other.node")) & _passes_position_filter(similarity)
    )
    best_leaders = candidates.groupBy("node").agg(F.max("other").alias("other"))
    return _deduplicate_pairs(best_leaders, "node", "other.node")


def _find_cross_component_pairs(
    members: DataFrame, roots: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return same-bucket pairs that pass the position filter but are in different components.

    In any such pair, at least one node is outside the bucket's largest component, and the smaller
    of the two is ``strong``: its overlap bound is high enough to match a set of its own size.
    Strong nodes outside the largest component are therefore joined to all members, and the other
    nodes outside it only to strong members. No other pairs are generated.
    """
    with_roots = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    component_stats = with_roots.groupBy("bucket", "root").agg(
        count("*").alias("n"), F.min("size").alias("m")
    )
    mixed_buckets = (
        component_stats.groupBy("bucket")
        .agg(
            max_by("root", "n").alias("main_root"),
            F.min("m").alias("least_size"),
            count("*").alias("n_roots"),
        )
        .filter("n_roots > 1")
    )
    size, max_overlap = col("size"), col("reach")
    candidates = materialize(
        join_lookup(with_roots, mixed_buckets.drop("n_roots"), ["bucket"], "inner")
        .filter(similarity.reached(max_overlap, size, col("least_size")))
        .withColumn("strong", similarity.reached(max_overlap, size, size))
    )
    minority_members = candidates.filter("root <> main_root").select(
        "bucket",
        col("strong").alias("meets_strong"),
        struct("node", "size", "reach", "root").alias("other"),
    )
    join_flags = when(col("strong"), lit([True, False])).otherwise(lit([True]))
    exploded_candidates = candidates.withColumn("meets_strong", explode(join_flags))
    pairs = join_stored_lookup(
        exploded_candidates, minority_members, ["bucket", "meets_strong"], "inner"
    )
    pairs = pairs.filter(
        (col("root") != col("other.root")) & _passes_position_filter(similarity)
    )
    return _deduplicate_pairs(pairs, "node", "other.node")


def _passes_position_filter(similarity: SimilarityConfig) -> Column:
    return similarity.reached(
        least("reach", "other.reach"), col("size"), col("other.size")
    )


def _deduplicate_pairs(pairs: DataFrame, a: str, b: str) -> DataFrame:
    return pairs.select(
        greatest(a, b).alias("node"), least(a, b).alias("other")
    ).distinct()


def _confirmed(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity on full shingle sets meets the threshold."""

    def is_similar(first: np.ndarray, second: np.ndarray) -> bool:
        overlap = len(np.intersect1d(first, second, assume_unique=True))
        return similarity.reached(overlap, len(first), len(second))

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = batch["node_text"]
            right = batch["other_text"]
            for row_slice in slice_by_size(
                byte_sizes(left).astype(np.int64) + byte_sizes(right)
            ):
                pair_texts = to_python_strings(left[row_slice]) + to_python_strings(
                    right[row_slice]
                )
                shingle_sets = encode_shingles(pair_texts, similarity.shingle_words)
                mask = [
                    *map(is_similar, shingle_sets, shingle_sets[len(pair_texts) // 2 :])
                ]
                yield batch[row_slice].select(["node", "other"]).filter(pa.array(mask))

    for side in ("node", "other"):
        side_texts = texts.select(
            col("node").alias(side), col("text").alias(f"{side}_text")
        )
        pairs = join_stored_lookup(pairs, side_texts, [side], "inner")
    return pairs.mapInArrow(verify_pairs, "node long, other long")
