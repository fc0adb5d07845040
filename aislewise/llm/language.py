"""Language identification using multinomial naive Bayes over hashed character n-grams.

N-grams of one to three characters are extracted from lowercased runs of letters, padded with a
space on each side. Training counts them across all labelled documents. For scoring, the
language-by-bucket weight matrix is broadcast in shards (pages) of bounded size, so the number of
languages is not limited.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    floor,
    get,
    lit,
    struct,
    try_divide,
)

from aislewise.llm.batches import (
    character_windows,
    unpack_list_array,
    pieces,
    make_text_udf,
    iter_text_slices,
)
from aislewise.llm.documents import select_id_and_text
from aislewise.llm.features import classify_code_points
from aislewise.operators.keys import with_row_numbers
from aislewise.storage.scratch import materialize

UNDETERMINED = "und"

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A shard's top language, its log joint probability, and the shard's total probability as a
# multiple of the top language's.
_PREDICTION_SCHEMA = "struct<lang: string, joint: double, total: double>"


@dataclass(frozen=True)
class LanguageModelShard:
    """Log priors and per-bucket log probabilities for a subset of languages, one row each."""

    languages: pa.Array
    log_priors: np.ndarray
    log_probabilities: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """A fitted naive Bayes model for language identification.

    ``profiles`` has one row per ``lang``, with ``page``, ``prior``, ``buckets`` and ``counts``.
    ``seen`` is a mask over the ``2 ** bits`` buckets, marking those observed in training.
    """

    profiles: DataFrame
    n_pages: int
    bits: int
    seen: np.ndarray
    smoothing: float

    def page(self, shard_index: int) -> LanguageModelShard:
        """Load one shard. Languages are sharded in sort order; unseen buckets have zero weight."""
        table = (
            self.profiles.filter(col("page") == shard_index).toArrow().sort_by("lang")
        )
        (buckets, offsets), (counts, _) = unpack_list_array(
            table["buckets"]
        ), unpack_list_array(table["counts"])
        log_probs = np.zeros((len(table), 1 << self.bits), np.float32)
        for row, start, end in zip(log_probs, offsets[:-1], offsets[1:], strict=True):
            dense_counts = np.bincount(buckets[start:end], counts[start:end], len(row))
            smoothed = dense_counts[self.seen] + self.smoothing
            row[self.seen] = np.log(smoothed / smoothed.sum())
        return LanguageModelShard(
            table["lang"].combine_chunks(), np.log(table["prior"]), log_probs
        )


def fit_language_model(
    docs: DataFrame, bits: int = 16, smoothing: float = 0.1, page_languages: int = 256
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with a null ``lang``.

    Null or empty texts contribute only to their language's prior, and rows are not deduplicated.
    Each task holds at most ``page_languages`` languages at once (64 MB of weights by default).
    """
    if smoothing <= 0 or page_languages < 1:
        raise ValueError("smoothing and page_languages must be positive")
    labelled = docs.select("text", col("lang").cast("string")).filter(
        "lang IS NOT NULL"
    )
    bucket_counts = materialize(
        _count_buckets_by_language(labelled, bits, page_languages)
    )
    doc_counts = with_row_numbers(
        materialize(labelled.groupBy("lang").count()), "number", 0, ["lang"]
    )
    n_languages, n_docs = doc_counts.agg(count("*"), F.sum("count")).first()

    histograms = bucket_counts.groupBy("lang").agg(
        collect_list(struct("bucket", "n")).alias("cells")
    )
    profiles = doc_counts.join(histograms, "lang", "left").select(
        "lang",
        floor(col("number") / page_languages).alias("page"),
        (col("count") / n_docs).alias("prior"),
        col("cells.bucket").alias("buckets"),
        col("cells.n").alias("counts"),
    )
    seen = np.zeros(1 << bits, bool)
    seen[bucket_counts.select("bucket").distinct().toArrow()["bucket"].to_numpy()] = (
        True
    )
    return LanguageModel(
        profiles, math.ceil(n_languages / page_languages), bits, seen, smoothing
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, the predicted language ``lang_pred`` and its posterior ``score``.

    Every row is scored, even if its id is null or duplicated. Ties go to the first language in sort
    order. Null texts and texts without letters get ``und`` with score 0, as do all texts if the
    model has no languages. Scoring takes one pass over the texts per model shard.
    """
    scored = select_id_and_text(docs).withColumn(
        "guesses", array().cast(f"array<{_PREDICTION_SCHEMA}>")
    )
    for shard_index in range(model.n_pages):
        broadcast_shard = docs.sparkSession.sparkContext.broadcast(
            model.page(shard_index)
        )
        predictions = array_append(
            "guesses", _predict_with_shard(broadcast_shard, model.bits)
        )
        scored = scored.withColumn("guesses", array_compact(predictions))
        if shard_index < model.n_pages - 1:
            scored = materialize(scored)
            broadcast_shard.destroy()

    max_log_joint = array_max("guesses.joint")
    best = get(F.filter("guesses", lambda pred: pred["joint"] == max_log_joint), 0)
    total = aggregate(
        "guesses",
        lit(0.0),
        lambda acc, x: acc + x["total"] * exp(x["joint"] - max_log_joint),
    )
    return scored.select(
        "doc_id",
        coalesce(best["lang"], lit(UNDETERMINED)).alias("lang_pred"),
        coalesce(try_divide(lit(1.0), total), lit(0.0)).alias("score"),
    )


def _count_buckets_by_language(
    labelled: DataFrame, bits: int, page_languages: int
) -> DataFrame:
    """Count n-grams (``n``) per ``lang`` and ``bucket``, pre-aggregating before the shuffle."""

    def flush(totals: dict[str, np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            language, counts = totals.popitem()
            buckets = np.flatnonzero(counts)
            columns = {
                "lang": pa.repeat(language, len(buckets)),
                "bucket": buckets,
                "n": counts[buckets],
            }
            yield pa.record_batch(columns)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = defaultdict(lambda: np.zeros(1 << bits, np.int64))
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                if language not in totals and len(totals) == page_languages:
                    yield from flush(totals)
                language_texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for _, texts in iter_text_slices(language_texts):
                    for _, buckets, counts in _iter_ngram_counts(texts, bits):
                        np.add.at(totals[language], buckets, counts)
        yield from flush(totals)

    partial_counts = labelled.mapInArrow(
        aggregate_partition, "lang string, bucket long, n long"
    )
    return partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))


def _predict_with_shard(
    broadcast_shard: Broadcast[LanguageModelShard], bits: int
) -> Column:
    """Return one shard's prediction for ``text``, or null if the text has no letters."""

    def predict(texts: list[str]) -> pa.Array:
        shard = broadcast_shard.value
        log_joint = np.tile(shard.log_priors, (len(texts), 1))
        has_no_letters = np.ones(len(texts), bool)
        for rows, buckets, counts in _iter_ngram_counts(texts, bits):
            has_no_letters[rows] = False
            for lang_idx, weights in enumerate(shard.log_probabilities):
                log_joint[:, lang_idx] += np.bincount(
                    rows, weights[buckets] * counts, len(texts)
                )
        max_log_joint = log_joint.max(axis=1)
        total = np.exp(log_joint - max_log_joint[:, None]).sum(axis=1)
        return pa.StructArray.from_arrays(
            [shard.languages.take(log_joint.argmax(axis=1)), max_log_joint, total],
            ["lang", "joint", "total"],
            mask=pa.array(has_no_letters),
        )

    return make_text_udf(predict, _PREDICTION_SCHEMA)(col("text"))


def _iter_ngram_counts(
    texts: list[str], bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield partial text-by-bucket counts as COO (rows, columns, counts), for the caller to sum."""
    lowercased = ([text.lower() for text in chunks] for chunks in pieces(texts))
    for window, offsets in chain.from_iterable(map(character_windows, lowercased)):
        window = window * classify_code_points(window, np.strings.isalpha)
        is_letter = window[1:-1] > 0
        row_bases = np.repeat(np.arange(len(texts)) << bits, np.diff(offsets))[
            is_letter
        ]
        prev_chars = window[:-2][is_letter]
        chars = window[1:-1][is_letter]
        next_chars = window[2:][is_letter]
        is_word_end = next_chars == 0
        ngrams = (
            row_bases + _hash_ngrams(bits, chars),
            row_bases + _hash_ngrams(bits, prev_chars, chars),
            row_bases[is_word_end]
            + _hash_ngrams(bits, chars[is_word_end], next_chars[is_word_end]),
            row_bases + _hash_ngrams(bits, prev_chars, chars, next_chars),
        )
        flat_indices, counts = np.unique(np.concatenate(ngrams), return_counts=True)
        yield flat_indices >> bits, flat_indices & ((1 << bits) - 1), counts


def _hash_ngrams(bits: int, *characters: np.ndarray) -> np.ndarray:
    hashes = np.uint32(len(characters) << 24)
    for code_points in characters:
        hashes = (hashes ^ (hashes >> np.uint32(15)) ^ code_points) * _HASH_MULTIPLIER
    return hashes >> np.uint32(32 - bits)
