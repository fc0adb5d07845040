"""Weakly supervised document quality classifier that needs no manual labels.

Cheap heuristics vote on every document. Expectation-maximisation (Dawid and Skene, 1979) estimates
each heuristic's accuracy from their agreement. The resulting posterior labels train a linear model
on hashed word features, which also scores documents on which the heuristics abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, length, when

from aislewise.llm.batches import character_windows, unpack_list_array, make_text_udf
from aislewise.llm.documents import select_id_and_text
from aislewise.llm.features import (
    SparseBinaryMatrix,
    WordFeatureHasher,
    classify_code_points,
    segment_sums,
)
from aislewise.llm.linear import LinearModel, LogisticRegression, sigmoid
from aislewise.llm.samples import TrainingSampler
from aislewise.llm.shingles import hash_shingles

BAD, ABSTAIN, GOOD = -1, 0, 1

_FEATURE_HASHER = WordFeatureHasher(bits=20, keep_case=True)
_TEXT_STAT_NAMES = (
    "words",
    "visible",
    "letters",
    "capitals",
    "sentences",
    "plain_words",
    "phrases",
)
# Distinct vote patterns are collected to the driver, and n heuristics can produce up to 3 ** n.
_MAX_HEURISTICS = 12
_MAX_ITERATIONS = 500
# Full stops, question and exclamation marks in Latin, Arabic, Devanagari and East Asian scripts.
_SENTENCE_TERMINATORS = [ord(mark) for mark in ".!?؟।。！？"]


@dataclass(frozen=True)
class Heuristic:
    """Labelling function defined by the SQL conditions ``bad`` and ``good``.

    Votes for the condition that is true, with ``bad`` taking precedence, and otherwise abstains.
    Conditions may reference ``text`` and these counts: ``words`` (whitespace-delimited),
    ``visible`` (non-whitespace characters), ``letters``, ``capitals``, ``sentences`` (sentence
    terminators), ``plain_words`` (words ending in a letter) and ``phrases`` (distinct word
    trigrams).
    """

    name: str
    bad: str = "false"
    good: str = "false"


# A single defect justifies a bad vote, but the absence of one defect does not justify a good vote.
HEURISTICS = (
    Heuristic("symbols", bad="letters < 0.8 * visible - 30"),
    Heuristic("stray_marks", bad="plain_words < 0.6 * words - 3"),
    Heuristic("shouting", bad="capitals > 0.5 * letters + 5"),
    Heuristic("title_case", bad="capitals > 0.7 * words + 30"),
    Heuristic("repetition", bad="phrases < 0.5 * (words - 2)"),
    Heuristic("run_on", bad="words > 100 * (sentences + 1)"),
    Heuristic("fragments", bad="words < 2 * (sentences - 3)"),
    Heuristic(
        "fresh_prose",
        good="letters > 0.9 * visible AND plain_words > 0.7 * words"
        " AND phrases > 0.8 * (words - 2)",
    ),
    Heuristic(
        "sentences",
        good="words BETWEEN 4 * sentences AND 40 * sentences AND capitals BETWEEN 1 AND 0.3 * words"
        " AND plain_words > 0.6 * words AND phrases > 0.5 * words",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Estimated accuracy of each heuristic when it does not abstain.

    The class prior is fixed and uniform. A learned prior would drift towards labelling every
    document good and treating the heuristics that detect rarer defects as unreliable.
    """

    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of the good class for each row of votes."""
        return sigmoid(votes @ np.log(self.accuracies / (1 - self.accuracies)))


@dataclass(frozen=True)
class QualityModel:
    """The trained scorer and the estimated accuracy of each heuristic used to train it."""

    scorer: LinearModel
    accuracies: dict[str, float]


def fit_label_model(patterns: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation on distinct vote patterns and their counts.

    Posteriors are initialised from the majority vote. Accuracies are floored at 0.5, so an
    uninformative heuristic gets zero weight but cannot invert the labels.
    """
    p_good = sigmoid(3.0 * patterns.sum(axis=1))
    n_votes = counts @ (patterns != ABSTAIN)
    for _ in range(_MAX_ITERATIONS):
        n_correct = (counts * p_good) @ (patterns == GOOD) + (counts * (1 - p_good)) @ (
            patterns == BAD
        )
        model = LabelModel(np.maximum((n_correct + 1) / (n_votes + 2), 0.5))
        p_good, previous = model.posterior(patterns), p_good
        if np.allclose(p_good, previous, rtol=0, atol=1e-7):
            break
    return model


def fit_quality_model(
    docs: DataFrame,
    heuristics: Sequence[Heuristic] = HEURISTICS,
    sampler: TrainingSampler = TrainingSampler(),
) -> QualityModel:
    """Estimate heuristic accuracies on all documents, then train the scorer on a sample."""
    if not 3 <= len(heuristics) <= _MAX_HEURISTICS:
        raise ValueError(f"between 3 and {_MAX_HEURISTICS} heuristics are needed")

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return unpack_list_array(table["votes"])[0].reshape(-1, len(heuristics))

    pattern_counts = (
        _with_votes(select_id_and_text(docs), heuristics)
        .groupBy("votes")
        .count()
        .toArrow()
    )
    label_model = fit_label_model(
        to_vote_matrix(pattern_counts), pattern_counts["count"].to_numpy()
    )

    sample_df = _with_votes(sampler.draw(docs), heuristics).withColumn(
        "length", length("text")
    )
    features, table = sampler.collect(sample_df, _FEATURE_HASHER)
    votes = to_vote_matrix(table)
    labels = np.where(votes.any(axis=1), label_model.posterior(votes), np.nan)
    repetition = _repetition_score(features, table["length"].to_numpy())
    scorer = LogisticRegression(_FEATURE_HASHER.width).fit(features, labels, repetition)
    names = [heuristic.name for heuristic in heuristics]
    return QualityModel(
        scorer, dict(zip(names, label_model.accuracies.tolist(), strict=True))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a ``quality`` score from 0 to 1, and ``kept`` (``quality >= threshold``).

    Every row is scored, regardless of its id. A text that is null or has no visible characters
    scores 0.
    """

    def score_batch(texts: list[str]) -> pa.Array:
        features = _FEATURE_HASHER(texts)
        repetition = _repetition_score(
            features, np.array([len(text) for text in texts])
        )
        return pa.array(
            model.scorer.probability(features, repetition) * (features.sizes > 0)
        )

    quality = make_text_udf(score_batch, "double")(col("text"))
    scored = select_id_and_text(docs).select("doc_id", quality.alias("quality"))
    return scored.withColumn("kept", col("quality") >= threshold)


def _repetition_score(features: SparseBinaryMatrix, lengths: np.ndarray) -> np.ndarray:
    """Return log characters per distinct feature, capturing repetition binary features miss."""
    return np.log((lengths + 1) / (features.sizes + 1))[:, None]


def _with_votes(texts: DataFrame, heuristics: Sequence[Heuristic]) -> DataFrame:
    stats_udf = make_text_udf(
        _compute_text_stats, ", ".join(f"{name} double" for name in _TEXT_STAT_NAMES)
    )
    votes = [
        when(expr(heuristic.bad), BAD)
        .when(expr(heuristic.good), GOOD)
        .otherwise(ABSTAIN)
        for heuristic in heuristics
    ]
    stats_df = texts.withColumn("measures", stats_udf(col("text"))).select(
        "*", "measures.*"
    )
    return stats_df.select("doc_id", "text", array(*votes).alias("votes"))


def _compute_text_stats(texts: list[str]) -> pa.Array:
    counts = sum(_count_window_stats(*window) for window in character_windows(texts))
    trigram_counts = np.array(
        [len(trigrams) for trigrams in hash_shingles(texts, 3)], float
    )
    return pa.StructArray.from_arrays([*counts, trigram_counts], _TEXT_STAT_NAMES)


def _count_window_stats(window: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count every text statistic except ``phrases`` within one window, one row per statistic."""
    code_points = window[1:-1]
    is_space = classify_code_points(window, np.strings.isspace)
    is_letter = classify_code_points(code_points, np.strings.isalpha)
    is_word_end = ~is_space[1:-1] & is_space[2:]
    masks = (
        is_word_end,
        ~is_space[1:-1],
        is_letter,
        classify_code_points(code_points, np.strings.isupper),
        np.isin(code_points, _SENTENCE_TERMINATORS, kind="sort"),
        is_word_end & is_letter,
    )
    return np.stack([segment_sums(mask, offsets) for mask in masks])
