"""Approximate maximum inner product search using an LSH forest (Bawa et al., 2005).

Each tree hashes every vector to a string of random-hyperplane bits and is stored as a sorted array
of these hashes. A query descends to its longest matching prefix, then ascends all trees in step,
one bit at a time, until it has collected enough candidates, which are scored exactly. The number
of candidates is calibrated against a brute-force search on a sample of the queries.

Vectors are hash-partitioned into shards of bounded size, each with its own forest. A task searches
one shard for one block of queries, so neither side is broadcast and frequent vectors cause no skew.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from aislewise.llm.batches import list_array_to_matrix, concat_ranges
from aislewise.storage.scratch import materialize

log = logging.getLogger(__name__)

# Hash length in bits. The remaining bits of a 64-bit key hold the tree index.
_TREE_DEPTH = 32
_QUERIES_PER_BLOCK = 16_384


@dataclass(frozen=True)
class LshForestConfig:
    """Index settings: ``trees`` per shard, and ``shard_rows``, the maximum average shard size."""

    trees: int = 96
    shard_rows: int = 16_384
    seed: int = 0


class ShardIndex:
    """LSH forest index over the vectors of one shard.

    Before hashing, vectors are augmented with an extra coordinate that equalises their norms, so a
    smaller angle to the query means a larger inner product (Neyshabur and Srebro, 2015).
    """

    def __init__(self, vectors: np.ndarray, config: LshForestConfig):
        self.size = len(vectors)
        rng = np.random.default_rng(config.seed)
        self._planes = rng.standard_normal(
            (config.trees, vectors.shape[1] + 1, _TREE_DEPTH)
        )
        scaled = vectors / np.abs(vectors).max()
        sq_norms = (scaled**2).sum(axis=1)
        keys = self._hash(
            np.column_stack([scaled, np.sqrt(sq_norms.max() - sq_norms)])
        ).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = (order // config.trees).astype(np.int32)

    def query_keys(self, queries: np.ndarray) -> np.ndarray:
        """Return the hash keys of each query, one per tree."""
        return self._hash(np.column_stack([queries, np.zeros(len(queries))]))

    def descend(self, keys: np.ndarray) -> np.ndarray:
        """Return the length of the query's longest matching prefix in each tree."""
        positions = np.searchsorted(self._keys, keys)
        adjacent_keys = self._keys.take([positions - 1, positions], mode="clip")
        return _TREE_DEPTH - np.frexp((adjacent_keys ^ keys).min(axis=0))[1]

    def ascend(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the mask of visited rows after each level, from the deepest match to the roots."""
        visited = np.zeros(self.size, bool)
        depths = self.descend(keys)
        for level in range(depths.max(), -1, -1):
            suffix_mask = (1 << (_TREE_DEPTH - level)) - 1
            prefixes = keys[depths >= level] & ~suffix_mask
            starts, ends = np.searchsorted(
                self._keys, [prefixes, prefixes + suffix_mask + 1]
            )
            visited[self._rows[concat_ranges(starts, ends - starts)]] = True
            yield visited

    def _hash(self, points: np.ndarray) -> np.ndarray:
        hashes = [
            np.packbits(points @ planes > 0, axis=1).view(">u4")
            for planes in self._planes
        ]
        return np.hstack(hashes) + (np.arange(len(hashes)) << _TREE_DEPTH)


# Maps a shard index and a query's hash keys to the rows to score and a scan fraction for each.
_CandidateSelector = Callable[[ShardIndex, np.ndarray], tuple[np.ndarray, np.ndarray]]


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.97,
    sample_queries: int = 200,
    config: LshForestConfig = LshForestConfig(),
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and inner product ``score`` for each query's top k.

    Both inputs need ``vec_id`` and ``embedding`` columns; other columns are ignored. The search
    width is calibrated to achieve ``recall`` on up to ``sample_queries`` queries. Ties are broken
    by the smaller id. A query never matches its own id or vectors of a different dimension, and
    returns fewer than ``k`` rows only if too few eligible vectors exist. Rows with a null id are
    dropped, as are embeddings that are null, all zero or contain non-finite values. Duplicate ids
    are resolved by keeping the greatest embedding.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall above 0 and at most 1")
    vectors = materialize(_clean_embeddings(vectors))
    queries = materialize(_clean_embeddings(queries))
    sample = queries.orderBy(xxhash64("vec_id", lit(config.seed))).limit(sample_queries)
    scan_fraction = _calibrate_scan_fraction(
        vectors, materialize(sample), k, recall, config
    )

    def select_candidates(
        index: ShardIndex, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        for visited in index.ascend(keys):
            if np.count_nonzero(visited) > max(k, scan_fraction * index.size):
                break
        rows = np.flatnonzero(visited)
        return rows, np.full(len(rows), len(rows) / index.size)

    return _search_top_k(vectors, queries, k, config, select_candidates).drop("share")


def _calibrate_scan_fraction(
    vectors: DataFrame,
    sample: DataFrame,
    k: int,
    recall: float,
    config: LshForestConfig,
) -> float:
    """Estimate the fraction of each shard that must be scanned to achieve ``recall``.

    Searches the sample by brute force, recording the fraction visited before each true neighbour.
    """

    def select_all_rows(
        index: ShardIndex, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        prior_fractions = np.zeros(index.size)
        for visited in index.ascend(keys):
            if visited.all():
                break
            prior_fractions = np.where(
                visited, prior_fractions, np.count_nonzero(visited) / index.size
            )
        return np.arange(index.size), prior_fractions

    fractions = (
        _search_top_k(vectors, sample, k, config, select_all_rows)
        .select("share")
        .toArrow()["share"]
    )
    if not len(fractions):
        return 1.0
    scan_fraction = float(np.quantile(fractions, recall, method="higher"))
    measured_recall = np.mean(fractions.to_numpy() <= scan_fraction)
    log.info(
        "searching over %.1f%% of each shard gives a recall of %.3f",
        100 * scan_fraction,
        measured_recall,
    )
    return scan_fraction


def _clean_embeddings(df: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    is_valid = col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    valid_df = df.filter(is_valid).select(col("vec_id").cast("long"), "embedding")
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    config: LshForestConfig,
    selector: _CandidateSelector,
) -> DataFrame:
    """Score the candidates from ``selector`` in every shard and keep the top ``k`` per query."""
    n_shards = max(1, math.ceil(vectors.count() / config.shard_rows))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = math.ceil(
        max(queries.count() / _QUERIES_PER_BLOCK, parallelism / n_shards)
    )

    def hash_partition(n_partitions: int) -> Column:
        return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")

    def replicate(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    def group_by_partition(df: DataFrame, shard: Column, block: Column):
        keyed_df = df.select("*", shard.alias("shard"), block.alias("block"))
        return keyed_df.withColumn("length", size("embedding")).groupBy(
            "length", "shard", "block"
        )

    shard_hits = (
        group_by_partition(vectors, hash_partition(n_shards), replicate(n_blocks))
        .cogroup(
            group_by_partition(queries, replicate(n_shards), hash_partition(n_blocks))
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, config, selector),
            "query_id long, vec_id long, score double, share double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = shard_hits.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score", "share")


def _search_shard(
    shard: pa.Table,
    block: pa.Table,
    k: int,
    config: LshForestConfig,
    selector: _CandidateSelector,
) -> pa.Table:
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0))]
    if len(shard) and len(block):
        ids, vectors = _cap_duplicate_vectors(shard.sort_by("vec_id"), k)
        index = ShardIndex(vectors, config)
        queries = list_array_to_matrix(block["embedding"]).astype(np.float64)
        query_ids = block["vec_id"].to_numpy()
        query_keys = index.query_keys(queries)
        for query_id, query, keys in zip(query_ids, queries, query_keys, strict=True):
            rows, fractions = selector(index, keys)
            # Unlike matmul, einsum gives identical vectors identical scores regardless of position.
            scores = np.einsum("ij,j->i", vectors.take(rows, axis=0), query)
            top = _top_k_indices(scores, k + 1)
            top = top[ids[rows[top]] != query_id][:k]
            hits.append(
                (
                    np.full(len(top), query_id),
                    ids[rows[top]],
                    scores[top],
                    fractions[top],
                )
            )
    columns = [np.concatenate(chunks) for chunks in zip(*hits, strict=True)]
    return pa.table(columns, names=["query_id", "vec_id", "score", "share"])


def _cap_duplicate_vectors(shard: pa.Table, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard's ids and vectors, keeping only the first ``k + 1`` copies of each vector.

    Later copies always lose the tie-break. Without the cap, a very frequent vector would inflate
    the candidate count and stop the search too early.
    """
    vectors = list_array_to_matrix(shard["embedding"]).astype(np.float64)
    _, group_ids, counts = np.unique(
        vectors, axis=0, return_inverse=True, return_counts=True
    )
    keep_indices = np.sort(
        np.argsort(group_ids.ravel(), kind="stable")[concat_ranges(0, counts) <= k]
    )
    return shard["vec_id"].to_numpy()[keep_indices], vectors[keep_indices]


def _top_k_indices(scores: np.ndarray, n: int) -> np.ndarray:
    """Return the indices of the top ``n`` scores in descending order, breaking ties by index."""
    n = min(n, len(scores))
    candidates = np.flatnonzero(scores >= np.partition(scores, -n)[-n])
    return candidates[np.argsort(-scores[candidates], kind="stable")[:n]]
