"""Logistic regression on hashed features, fitted on a bounded sample and applied to full tables."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from aislewise.llm.features import SparseBinaryMatrix

_LBFGS_HISTORY_SIZE = 8
_MAX_ITERATIONS = 100


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LinearModel:
    """A linear model with weights for hash buckets, optional dense features and an intercept."""

    weights: np.ndarray
    dense_weights: np.ndarray
    damping: float

    def probability(
        self, features: SparseBinaryMatrix, dense: np.ndarray | None = None
    ) -> np.ndarray:
        sparse_logits = features.dot(self.weights) * _row_scales(features, self.damping)
        return sigmoid(
            sparse_logits + _add_intercept(dense, len(features)) @ self.dense_weights
        )


@dataclass(frozen=True)
class LogisticRegression:
    """Fits a :class:`LinearModel` over ``width`` hash buckets.

    A bucket is selected if its log-odds ratio between the classes exceeds ``min_ratio`` by more
    than one standard error, and is then scaled by that ratio, as in Wang and Manning (2012). If
    ``two_sided`` is false, only buckets associated with the positive class are selected.
    ``damping`` controls length normalisation: a text's sparse score is divided by its feature
    count raised to that power.
    """

    width: int
    min_ratio: float = 1.5
    two_sided: bool = True
    damping: float = 0.25
    penalty: float = 0.1

    def fit(
        self,
        features: SparseBinaryMatrix,
        labels: np.ndarray,
        dense: np.ndarray | None = None,
    ) -> LinearModel:
        """Fit a model to ``labels`` in [0, 1], ignoring rows whose label is NaN."""
        is_labelled = ~np.isnan(labels)
        labels = np.nan_to_num(labels)
        buckets, ratios = self._telling_buckets(features, labels, is_labelled - labels)
        selected_features = features.only_columns(buckets, self.width)
        scales = _row_scales(features, self.damping)
        dense_inputs = _add_intercept(dense, len(features))

        def compute_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights, dense_weights = np.split(params, [len(buckets)])
            logits = (
                selected_features.dot(weights * ratios) * scales
                + dense_inputs @ dense_weights
            )
            residuals = (sigmoid(logits) - labels) * is_labelled
            sparse_gradient = (
                selected_features.column_sums(residuals * scales, len(buckets)) * ratios
            )
            loss = is_labelled @ (np.logaddexp(0, logits) - labels * logits)
            gradient = np.concatenate([sparse_gradient, residuals @ dense_inputs])
            return (
                loss + self.penalty * (params @ params) / 2,
                gradient + self.penalty * params,
            )

        best_params = minimize(
            compute_loss, np.zeros(len(buckets) + dense_inputs.shape[1])
        )
        weights = np.zeros(self.width, np.float32)
        weights[buckets] = best_params[: len(buckets)] * ratios
        return LinearModel(weights, best_params[len(buckets) :], self.damping)

    def _telling_buckets(
        self, features: SparseBinaryMatrix, positive: np.ndarray, negative: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Select the discriminative buckets and return them with their log-odds ratios."""
        pos_counts, neg_counts = (
            features.column_sums(w, self.width) for w in (positive, negative)
        )
        pos_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)
        ratios = np.log1p(pos_counts / pos_rate) - np.log1p(neg_counts / (1 - pos_rate))
        std_errors = np.sqrt(
            1 / (pos_counts + pos_rate + 0.5) + 1 / (neg_counts + 1 - pos_rate + 0.5)
        )
        scores = np.abs(ratios) if self.two_sided else ratios
        buckets = np.flatnonzero(scores - std_errors > self.min_ratio)
        return buckets, ratios[buckets]


def _row_scales(features: SparseBinaryMatrix, damping: float) -> np.ndarray:
    return np.maximum(features.sizes, 1.0) ** -damping


def _add_intercept(dense: np.ndarray | None, n_rows: int) -> np.ndarray:
    intercept = np.ones((n_rows, 1))
    return intercept if dense is None else np.hstack([dense, intercept])


def minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a convex function with L-BFGS. ``loss_fn`` returns the loss and its gradient."""
    loss, gradient = loss_fn(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        step = -_apply_inverse_hessian(gradient, history)
        next_loss, next_gradient = loss_fn(params + step)
        while (
            next_loss > loss + 1e-4 * (gradient @ step) and np.abs(step).max() > 1e-12
        ):
            step /= 2
            next_loss, next_gradient = loss_fn(params + step)
        if loss - next_loss <= 1e-5 * loss:
            break
        history.append((step, next_gradient - gradient))
        params = params + step
        loss = next_loss
        gradient = next_gradient
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    """Apply the L-BFGS two-loop recursion over a history of (step, gradient delta) pairs."""
    if not history:
        return vector / max(1.0, np.linalg.norm(vector))
    alphas = []
    for step, grad_delta in reversed(history):
        alphas.append((step @ vector) / (step @ grad_delta))
        vector = vector - alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    vector = vector * (step @ grad_delta) / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        vector = (
            vector + (alphas.pop() - (grad_delta @ vector) / (step @ grad_delta)) * step
        )
    return vector
