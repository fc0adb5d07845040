"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Each distinct text gets a set of *half keys* of three minhashes each, and every pair of half keys
forms the key of one hash table. 72 minhashes therefore yield 276 tables with six-minhash keys,
where standard banding would need 1,656. Texts that collide in a table are candidates, and are
linked only if their full shingle sets meet the Jaccard similarity threshold. Duplicate clusters
are the connected components of the resulting graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    xxhash64,
)

from aislewise.llm.batches import (
    matrix_to_list_array,
    lengths_to_offsets,
    splitmix64,
    make_text_udf,
)
from aislewise.llm.documents import (
    digest,
    join_texts_by_digest,
    select_id_and_text,
    filter_kept_documents,
    text_or_empty,
)
from aislewise.llm.near_links import (
    SimilarityConfig,
    cluster_near_duplicates,
    build_prefix_buckets,
)
from aislewise.llm.shingles import hash_shingles
from aislewise.operators.joins import join_lookup, join_stored_lookup, bloom_prefilter
from aislewise.storage.scratch import materialize


@dataclass(frozen=True)
class LshConfig:
    """Candidate generation settings: ``halves`` half keys of ``half_rows`` minhashes each.

    Texts in an oversized bucket (more than ``crowd`` members) are re-bucketed by their rarest
    shingles using prefix filtering, which preserves every near-duplicate pair among them.
    """

    halves: int = 24
    half_rows: int = 3
    crowd: int = 8
    seed: int = 0

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that two texts never collide (about 1e-6 at 0.8 by default)."""
        p_match = similarity**self.half_rows
        return (1 - p_match) ** (self.halves - 1) * (1 + (self.halves - 1) * p_match)

    def half_keys(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return a row of half keys per set of 64-bit hashes, each salted with its column index."""
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        values = np.concatenate(shingle_sets).astype(np.uint32)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        shape = (self.half_rows, self.halves)
        factors = np.random.default_rng(self.seed).integers(
            1 << 32, size=shape, dtype=np.uint32
        )
        keys = splitmix64(
            np.tile(np.arange(1, self.halves + 1), (len(shingle_sets), 1))
        )
        for row in factors | 1:
            minhashes = [np.minimum.reduceat(values * factor, starts) for factor in row]
            keys[sizes > 0] = splitmix64(keys[sizes > 0] + np.column_stack(minhashes))
        return keys.view(np.int64)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh: LshConfig = LshConfig(),
) -> DataFrame:
    """Cluster documents into connected components of near-duplicates.

    Returns one row per input row with its ``doc_id``, ``n_shingles`` (shingle set size),
    ``component_id`` (smallest id in its cluster), ``kept`` (whether it has that id) and ``digest``
    (SHA-256 of its text). Rows are matched on text alone, so null or duplicate ids do not affect
    clustering; null ids sort last. A text with no words never matches another.
    """
    sketches = materialize(
        select_id_and_text(docs)
        .select(
            "doc_id",
            digest("text").alias("digest"),
            _minhash_sketch(similarity, lsh).alias("s"),
        )
        .select("doc_id", "digest", "s.*")
    )
    # Collapse exact duplicates, which can be very numerous, into a single node.
    nodes = materialize(
        sketches.filter("size > 0")
        .groupBy("digest", "size", "halves")
        .agg(F.min("doc_id").alias("least_id"))
        .withColumn("node", monotonically_increasing_id())
    )
    members = materialize(_build_lsh_buckets(nodes))
    candidates = materialize(
        members.groupBy("node")
        .agg((F.max("n_members") > lsh.crowd).alias("crowded"))
        .join(nodes.select("node", "digest"), "node")
    )
    texts = materialize(
        join_texts_by_digest(docs, candidates).select("node", "crowded", "text")
    )
    # Skip small buckets whose members are all in oversized buckets; prefix filtering covers them.
    small_buckets = members.filter(col("n_members") <= lsh.crowd)
    uncovered_members = small_buckets.join(
        candidates.filter("NOT crowded"), "node", "left_semi"
    )
    retained_buckets = small_buckets.join(
        uncovered_members.select("bucket"), "bucket", "left_semi"
    )
    buckets = retained_buckets.selectExpr(
        "bucket", "node", "size", "size AS reach", "0D AS typical"
    )
    buckets = buckets.unionByName(
        build_prefix_buckets(texts.filter("crowded"), similarity)
    )
    roots = cluster_near_duplicates(materialize(buckets), texts, similarity)

    component_id = coalesce("component_id", "doc_id")
    doc_metadata = sketches.drop("halves")
    return join_lookup(
        doc_metadata, _assign_component_ids(nodes, roots), ["digest"]
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("doc_id").eqNullSafe(component_id).alias("kept"),
        "digest",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh: LshConfig = LshConfig(),
) -> DataFrame:
    """Return the rows kept by :func:`find_near_duplicates`, with repeated rows deduplicated."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, similarity, lsh), digest(text_or_empty())
    )


def _minhash_sketch(similarity: SimilarityConfig, lsh: LshConfig) -> Column:
    def compute_sketch(texts: list[str]) -> pa.Array:
        shingle_sets = hash_shingles(texts, similarity.shingle_words)
        sizes = pa.array([len(hashes) for hashes in shingle_sets], pa.int64())
        half_keys = matrix_to_list_array(lsh.half_keys(shingle_sets))
        return pa.StructArray.from_arrays([sizes, half_keys], ["size", "halves"])

    return make_text_udf(compute_sketch, "size long, halves array<long>")(col("text"))


def _build_lsh_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket``, ``node``, ``size`` and ``n_members`` for buckets with multiple members.

    Two texts can only share a bucket key if they share both of its half keys. Most half keys are
    unique to one text, so those are dropped before the pairs are generated.
    """
    half_keys = nodes.select("node", "size", explode("halves").alias("half"))
    shared = _filter_shared_keys(half_keys, "half").groupBy("node", "size")
    shared = materialize(shared.agg(sort_array(collect_list("half")).alias("halves")))
    remaining_halves = F.slice("halves", col("place") + 2, size("halves"))
    bucket_keys = (
        shared.select("*", posexplode("halves").alias("place", "first"))
        .select("node", "size", "first", explode(remaining_halves).alias("second"))
        .select("node", "size", xxhash64("first", "second").alias("bucket"))
    )
    return _filter_shared_keys(bucket_keys, "bucket")


def _filter_shared_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs more than once, with its count as ``n_members``."""
    counts = df.groupBy(key).agg(count("*").alias("n_members"))
    shared_keys = materialize(counts.filter("n_members > 1"))
    return join_stored_lookup(
        bloom_prefilter(df, shared_keys, key), shared_keys, [key], "inner"
    )


def _assign_component_ids(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Map each text ``digest`` to its ``component_id``."""
    nodes_with_roots = materialize(
        nodes.join(roots, "node", "left").select(
            "digest", "least_id", coalesce("root", "node").alias("root")
        )
    )
    components = nodes_with_roots.groupBy("root").agg(
        F.min("least_id").alias("least"), count("*").alias("n")
    )
    joined = join_lookup(nodes_with_roots, components.filter("n > 1"), ["root"])
    return joined.select("digest", coalesce("least", "least_id").alias("component_id"))
