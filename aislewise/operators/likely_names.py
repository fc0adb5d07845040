"""Approximate fuzzy name matching with MinHash LSH, for catalogs with millions of names."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    sequence,
    transform,
    when,
    xxhash64,
)

from aislewise.functions.minhash import lsh_band_keys
from aislewise.functions.similarity import similarity
from aislewise.operators.closest_names import candidate_names, with_best_candidate
from aislewise.operators.joins import join_lookup
from aislewise.operators.sizing import repartition_if_small
from aislewise.rules import REPAIR_CUTOFF
from aislewise.storage.scratch import materialize

_NUM_BANDS = 20
_ROWS_PER_BAND = 5
# A name that hashes to a bucket with more catalog names than this falls back to exact search.
_MAX_BUCKET_SIZE = 16


def with_approximate_match(
    names: DataFrame,
    catalog: DataFrame,
    cutoff: float = REPAIR_CUTOFF,
    accept_threshold: float = 0.9,
) -> DataFrame:
    """Add a ``candidate`` that is nearly always the closest catalog name, and its exact ``score``.

    Each distinct ``name`` is scored against the few catalog names that share a MinHash band of its
    trigrams. The best is accepted if it reaches ``accept_threshold``, even though a better match
    may exist. All other names, including those in oversized buckets, fall back to exact search, so
    every name that has a valid candidate is matched.
    """
    candidates = _explode_lsh_buckets(
        repartition_if_small(candidate_names(catalog, cutoff)), "candidate"
    )
    postings = materialize(candidates)
    oversized_buckets = (
        postings.groupBy("bucket").count().filter(col("count") > _MAX_BUCKET_SIZE)
    )
    filtered_postings = join_lookup(
        postings, oversized_buckets, ["bucket"], "left_anti"
    )
    lsh_index = filtered_postings.unionByName(
        oversized_buckets, allowMissingColumns=True
    )

    bucket_matches = join_lookup(
        _explode_lsh_buckets(names.select("name"), "name"), lsh_index, ["bucket"]
    )
    parallelism = names.sparkSession.sparkContext.defaultParallelism
    shortlist = when(count("count") == 0, collect_set("candidate")).otherwise(array())
    shortlists = bucket_matches.groupBy("name").agg(shortlist.alias("shortlist"))

    @arrow_udf("score double, candidate string")
    def select_best_match(shortlist_batch: pa.Array, name_batch: pa.Array) -> pa.Array:
        best_matches = [
            max(
                (
                    (similarity(candidate, name), candidate)
                    for candidate in candidate_list
                ),
                default=(0.0, None),
            )
            for candidate_list, name in zip(
                shortlist_batch.to_pylist(), name_batch.to_pylist()
            )
        ]
        return pa.array(
            best_matches,
            pa.struct([("score", pa.float64()), ("candidate", pa.string())]),
        )

    scored = shortlists.repartition(parallelism).withColumn(
        "best", select_best_match("shortlist", "name")
    )
    lsh_matches = materialize(scored.select("name", "best.candidate", "best.score"))
    is_accepted = col("score") >= max(accept_threshold, cutoff)
    fallback_matches = with_best_candidate(
        lsh_matches.filter(~is_accepted).select("name"), catalog, cutoff
    )
    return lsh_matches.filter(is_accepted).unionByName(fallback_matches)


def _explode_lsh_buckets(df: DataFrame, column: str) -> DataFrame:
    padded = concat(lit("^"), column, lit("$"))
    starts = sequence(lit(1), greatest(length(column), lit(1)))
    trigram_hashes = transform(
        starts, lambda start: xxhash64(padded.substr(start, lit(3)))
    )
    return df.withColumn(
        "bucket", explode(lsh_band_keys(trigram_hashes, _NUM_BANDS, _ROWS_PER_BAND))
    )
