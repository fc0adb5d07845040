"""Toxicity scoring with a classifier chain (Read et al., 2011).

Categories are predicted in sequence, and each linear model takes the probabilities of the
preceding categories as extra features. Training uses out-of-fold probabilities, so later models
do not overestimate how reliable these features are on unseen text.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, map_from_arrays

from aislewise.llm.batches import matrix_to_list_array, splitmix64, make_text_udf
from aislewise.llm.documents import select_id_and_text
from aislewise.llm.features import SparseBinaryMatrix, WordFeatureHasher
from aislewise.llm.linear import LinearModel, LogisticRegression
from aislewise.llm.samples import TrainingSampler

_FEATURE_HASHER = WordFeatureHasher(bits=20, stems=(3, 4, 5, 6))
# One-sided, so that harmless words cannot outweigh an abusive passage.
_REGRESSION = LogisticRegression(_FEATURE_HASHER.width, two_sided=False)
# Listed in tie-breaking order.
_CANDIDATE_THRESHOLDS = (0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8)


@dataclass(frozen=True)
class CategoryClassifier:
    """The model and decision threshold for one category."""

    category: str
    model: LinearModel
    threshold: float


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    sampler: TrainingSampler = TrainingSampler(),
) -> list[CategoryClassifier]:
    """Fit one classifier per category, in order. Each is a 0/1 or boolean column of ``labels``.

    A null label means unknown; the document is still used for the other categories. Labels with
    no matching document are ignored, and a category with no positive label is never predicted.
    """
    if not categories or n_folds < 2:
        raise ValueError("a chain needs a category and two folds at least")
    targets = [
        col(name).cast("double").alias(f"label_{i}")
        for i, name in enumerate(categories)
    ]
    features, label_table = sampler.collect(
        sampler.draw(docs, labels.select("doc_id", *targets)), _FEATURE_HASHER
    )
    # Assign folds by content hash so that duplicates cannot leak across folds.
    fold_ids = splitmix64(features.dot(np.arange(_FEATURE_HASHER.width))) % np.uint64(
        n_folds
    )

    chain = []
    chain_features = np.empty((len(features), 0))
    for i, category in enumerate(categories):
        y_true = label_table[f"label_{i}"].to_numpy()
        oof_probabilities = predict_out_of_fold(
            features, y_true, chain_features, fold_ids
        )
        model = _REGRESSION.fit(features, y_true, chain_features)
        chain.append(
            CategoryClassifier(
                category, model, _find_best_threshold(oof_probabilities, y_true)
            )
        )
        chain_features = np.column_stack([chain_features, oof_probabilities])
    return chain


def predict_out_of_fold(
    features: SparseBinaryMatrix,
    y_true: np.ndarray,
    chain_features: np.ndarray,
    fold_ids: np.ndarray,
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    probabilities = np.zeros(len(features))
    for fold in np.unique(fold_ids):
        held_out = fold_ids == fold
        model = _REGRESSION.fit(
            features, np.where(held_out, np.nan, y_true), chain_features
        )
        probabilities[held_out] = model.probability(features, chain_features)[held_out]
    return probabilities


def score_toxicity(
    docs: DataFrame,
    chain: Sequence[CategoryClassifier],
    rejected: Sequence[str] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``toxic``, ``toxicity`` and a map of per-category ``probabilities``.

    A document is ``toxic`` if it belongs to any of the ``rejected`` categories (default: all),
    and ``toxicity`` is its highest probability among those. Blank text has probability 0 for
    every category.
    """
    prediction = _predict_toxicity(chain, rejected).alias("verdict")
    scored = (
        select_id_and_text(docs)
        .select("doc_id", prediction)
        .select("doc_id", "verdict.*")
    )
    categories = lit([classifier.category for classifier in chain])
    return scored.withColumn(
        "probabilities", map_from_arrays(categories, "probabilities")
    )


def drop_toxic(
    docs: DataFrame,
    chain: Sequence[CategoryClassifier],
    rejected: Sequence[str] | None = None,
) -> DataFrame:
    """Filter out the rows that :func:`score_toxicity` flags as toxic, without a shuffle."""
    return docs.filter(~_predict_toxicity(chain, rejected)["toxic"])


def _predict_toxicity(
    chain: Sequence[CategoryClassifier], rejected: Sequence[str] | None
) -> Column:
    categories = [classifier.category for classifier in chain]
    rejected_indices = [categories.index(name) for name in rejected or categories]
    thresholds = np.array([classifier.threshold for classifier in chain])

    def predict_batch(texts: list[str]) -> pa.Array:
        features = _FEATURE_HASHER(texts)
        probabilities = np.empty((len(texts), 0))
        for classifier in chain:
            probabilities = np.column_stack(
                [probabilities, classifier.model.probability(features, probabilities)]
            )
        probabilities[features.sizes == 0] = 0
        is_toxic = (probabilities > thresholds)[:, rejected_indices].any(axis=1)
        return pa.StructArray.from_arrays(
            [
                is_toxic,
                probabilities[:, rejected_indices].max(axis=1),
                matrix_to_list_array(probabilities),
            ],
            ["toxic", "toxicity", "probabilities"],
        )

    result_schema = "toxic boolean, toxicity double, probabilities array<double>"
    return make_text_udf(predict_batch, result_schema)(col("text"))


def _find_best_threshold(probabilities: np.ndarray, y_true: np.ndarray) -> float:
    """Return the threshold with the highest F1 score, or 1 if there are no positive labels."""
    positives = probabilities[y_true >= 0.5]
    negatives = probabilities[y_true < 0.5]

    def f1_score(threshold: float) -> float:
        true_positives = (positives > threshold).sum()
        false_positives = (negatives > threshold).sum()
        return 2 * true_positives / (true_positives + false_positives + len(positives))

    return max(_CANDIDATE_THRESHOLDS, key=f1_score) if len(positives) else 1.0
