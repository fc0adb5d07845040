"""Corpus operators with their production settings, as functions of ``(spark, tables_dir)``.

``tables_dir`` contains ``documents.parquet`` (``doc_id``, ``text``, ``lang``), ``labels.parquet``
(``doc_id`` and 0/1 columns ``quality`` and ``toxic``) and ``embeddings.parquet`` (``vec_id``,
``embedding``). The vocabulary is read from the directory set in ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lower, sha2, when

from aislewise.llm.bpe import ByteBpe, encode_documents
from aislewise.llm.exact_dedup import find_exact_duplicates
from aislewise.llm.language import fit_language_model, identify_languages
from aislewise.llm.mixing import (
    OTHER_DOMAIN,
    DomainClassifier,
    fit_domain_classifier,
    fit_mixture,
)
from aislewise.llm.near_dedup import find_near_duplicates
from aislewise.llm.near_links import SimilarityConfig
from aislewise.llm.neighbours import find_nearest_neighbours
from aislewise.llm.quality import fit_quality_model, score_quality
from aislewise.llm.token_counts import count_tokens
from aislewise.llm.toxicity import (
    CategoryClassifier,
    fit_classifier_chain,
    score_toxicity,
)
from aislewise.storage.scratch import create_scratch_folder

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
REJECTED_CATEGORIES = ("toxic",)
# Target token shares: high-quality text by language, and low-quality text in any language.
DOMAIN_WEIGHTS = {
    "en": 0.40,
    "de": 0.19,
    "fr": 0.19,
    "es": 0.17,
    "low_quality": 0.05,
    OTHER_DOMAIN: 0.05,
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def load_corpus_tokenizer(folder: str | None = None) -> ByteBpe:
    return ByteBpe(Path(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


def fit_toxicity_chain(
    spark: SparkSession, tables_dir: str
) -> list[CategoryClassifier]:
    """Fit a classifier chain that predicts spam (defined as quality 0) and then toxicity."""
    labels = read_table(spark, tables_dir, "labels").select(
        "doc_id", (col("quality") == 0).alias("spam"), "toxic"
    )
    return fit_classifier_chain(
        read_table(spark, tables_dir, "documents"), labels, ["spam", "toxic"]
    )


def train_domain_classifier(spark: SparkSession, tables_dir: str) -> DomainClassifier:
    """Train a classifier for the domains in :data:`DOMAIN_WEIGHTS` on the labelled documents."""
    docs = read_table(spark, tables_dir, "documents")
    quality_labels = (
        read_table(spark, tables_dir, "labels")
        .select("doc_id", "quality")
        .dropna()
        .distinct()
    )
    domain = when(col("quality") == 0, "low_quality").otherwise(col("lang"))
    labels = quality_labels.join(docs.select("doc_id", "lang").distinct(), "doc_id")
    return fit_domain_classifier(
        docs, labels.withColumn("domain", domain), list(DOMAIN_WEIGHTS)
    )


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each id divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def domain_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return per-document sampling rates that give the target mixture at the same corpus size."""
    docs = read_table(spark, tables_dir, "documents")
    return fit_mixture(
        docs, train_domain_classifier(spark, tables_dir), DOMAIN_WEIGHTS
    ).document_rates()


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity flag and the underlying probabilities."""
    docs = read_table(spark, tables_dir, "documents")
    return score_toxicity(
        docs, fit_toxicity_chain(spark, tables_dir), REJECTED_CATEGORIES
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score and keep flag, learned from heuristics only."""
    docs = read_table(spark, tables_dir, "documents")
    return score_quality(docs, fit_quality_model(docs))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, tables_dir, "documents"), load_corpus_tokenizer()
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "n_chunks")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return checksums of each document's token ids and of the decoded text."""
    docs = read_table(spark, tables_dir, "documents")
    joined_ids = array_join(col("token_ids").cast("array<string>"), ",")
    return encode_documents(docs, load_corpus_tokenizer(), decode=True).select(
        "doc_id",
        "n_tokens",
        sha2(joined_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case."""
    duplicates = find_exact_duplicates(read_table(spark, tables_dir, "documents"))
    return duplicates.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, excluding the ``held_out`` 20% from training."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, at 80% similarity on four-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4)).drop("digest")
