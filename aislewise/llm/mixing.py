"""Resample a corpus to target domain weights using probabilistic domain assignments.

A classifier trained on a labelled table gives each document a posterior over the domains. Each
document is then assigned a sampling rate (its expected number of copies) such that, for every
domain, the sum of ``rate * tokens * posterior`` is as close as possible to the domain's target.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    col,
    element_at,
    explode,
    expr,
    floor,
    lit,
    map_from_arrays,
    pmod,
    struct,
    when,
    xxhash64,
)

from aislewise.llm.batches import (
    list_array_to_matrix,
    matrix_to_list_array,
    pieces,
    make_text_udf,
)
from aislewise.llm.documents import select_id_and_text, text_or_empty
from aislewise.llm.features import WordFeatureHasher
from aislewise.llm.linear import LinearModel, LogisticRegression
from aislewise.llm.samples import TrainingSampler
from aislewise.storage.scratch import materialize

OTHER_DOMAIN = "other"

_FEATURE_HASHER = WordFeatureHasher(bits=18)
_RANDOM_RESOLUTION = 1 << 40


@dataclass(frozen=True)
class DomainClassifier:
    """One-vs-rest linear classifier whose per-domain scores are normalised to a posterior."""

    domains: list[str]
    models: list[LinearModel]

    def posteriors(self, texts: list[str]) -> np.ndarray:
        features = _FEATURE_HASHER(texts)
        scores = (
            np.column_stack([model.probability(features) for model in self.models])
            + 1e-12
        )
        return scores / scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class RateSchedule:
    """Step history of accelerated projected gradient descent (Beck and Teboulle, 2009).

    Each step holds a per-domain gradient and a momentum coefficient. A document's rate depends only
    on the steps and its own posterior, so tasks replay the history and no per-document state is
    written between steps.
    """

    start: float
    max_rate: float
    steps: tuple[tuple[np.ndarray, float], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = lookahead = np.full(len(posteriors), self.start)
        for gradient, momentum in self.steps:
            updated = np.clip(lookahead - posteriors @ gradient, 0, self.max_rate)
            rates, lookahead = updated, updated + momentum * (updated - rates)
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the ``target`` and ``expected`` token counts per domain."""

    classifier: DomainClassifier
    schedule: RateSchedule
    target: dict[str, float]
    expected: dict[str, float]
    memberships: DataFrame
    seed: int

    def document_rates(self) -> DataFrame:
        """Return the sampling rate and number of copies for each document.

        The columns are ``doc_id``, ``n_tokens``, the most likely ``domain``, ``posteriors``,
        ``rate`` and ``copies``. ``copies`` is the rate after stochastic rounding, driven by a hash
        of the id and text.
        """
        schedule = self.schedule
        domains = lit(self.classifier.domains)

        @arrow_udf("double")
        def rate_udf(posteriors: pa.Array) -> pa.Array:
            return pa.array(schedule.rates(list_array_to_matrix(posteriors)))

        top_domain_index = expr(
            "int(array_position(posteriors, array_max(posteriors)))"
        )
        return self.memberships.withColumn("rate", rate_udf("posteriors")).select(
            "doc_id",
            "n_tokens",
            element_at(domains, top_domain_index).alias("domain"),
            map_from_arrays(domains, "posteriors").alias("posteriors"),
            "rate",
            floor(col("rate") + col("draw")).cast("int").alias("copies"),
        )

    def resample(self, docs: DataFrame) -> DataFrame:
        """Return each row of ``docs``, unchanged, repeated ``copies`` times.

        Posteriors are recomputed because that is cheaper than shuffling the texts for a join.
        """
        classifier = self.classifier
        schedule = self.schedule
        rate_udf = make_text_udf(
            lambda texts: pa.array(schedule.rates(classifier.posteriors(texts))),
            "double",
        )
        copies = floor(rate_udf(col("text")) + _deterministic_uniform(self.seed)).cast(
            "int"
        )
        rows = docs.select(struct("*").alias("row"), copies.alias("copies"))
        return rows.select("row", explode(array_repeat(lit(0), "copies"))).select(
            "row.*"
        )


def count_words(texts: list[str]) -> np.ndarray:
    return sum(
        np.array([len(text.split()) for text in chunk]) for chunk in pieces(texts)
    )


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    domains: Sequence[str],
    sampler: TrainingSampler = TrainingSampler(),
) -> DomainClassifier:
    """Train a classifier for ``domains`` from the ``doc_id`` and ``domain`` columns of ``labels``.

    Labels outside ``domains`` are mapped to ``other``. Null labels are ignored, as are domains with
    no document in the sample. If there are no labels, every document is classified as ``other``.
    """
    domain = col("domain").cast("string")
    mapped_labels = labels.filter(domain.isNotNull()).select(
        "doc_id",
        when(domain.isin(list(domains)), domain)
        .otherwise(OTHER_DOMAIN)
        .alias("domain"),
    )
    features, table = sampler.collect(
        sampler.draw(docs, mapped_labels), _FEATURE_HASHER
    )
    y_true = table["domain"].to_numpy()
    classes = sorted(set(y_true)) or [OTHER_DOMAIN]
    estimator = LogisticRegression(_FEATURE_HASHER.width, damping=0.5)
    return DomainClassifier(
        classes, [estimator.fit(features, 1.0 * (y_true == name)) for name in classes]
    )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 4.0,
    count_tokens: Callable[[list[str]], np.ndarray] = count_words,
    tolerance: float = 1e-4,
    max_steps: int = 100,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates in ``[0, max_rate]`` that allocate ``total_tokens`` by ``weights``.

    ``total_tokens`` defaults to the corpus total. Tokens are words unless ``count_tokens`` is
    given, for example ``ByteBpe.count``. Weights are normalised over the classifier's domains, and
    a domain without a weight has a target of zero; if no domain has a weight, the existing
    proportions are preserved. Infeasible targets are approximated as closely as possible, so
    compare ``target`` with ``expected``. Fitting stops when their difference, or the change between
    steps, is below ``tolerance`` as a fraction of the total.
    """
    if max_rate <= 0 or min([total_tokens or 0, *weights.values()]) < 0:
        raise ValueError("max_rate must be positive, and no weight or total negative")

    def compute_membership(texts: list[str]) -> pa.Array:
        fields = [
            count_tokens(texts),
            matrix_to_list_array(classifier.posteriors(texts)),
        ]
        return pa.StructArray.from_arrays(fields, ["n_tokens", "posteriors"])

    membership = make_text_udf(
        compute_membership, "n_tokens long, posteriors array<double>"
    )(col("text"))
    memberships = materialize(
        select_id_and_text(docs)
        .select(
            "doc_id",
            _deterministic_uniform(seed).alias("draw"),
            membership.alias("membership"),
        )
        .select("doc_id", "draw", "membership.*")
    )

    def compute_totals(schedule: RateSchedule) -> np.ndarray:
        return _compute_expected_tokens(memberships, schedule, len(classifier.domains))

    available = compute_totals(RateSchedule(1.0, max_rate))
    total = available.sum() if total_tokens is None else total_tokens
    uniform_rate = total / available.sum() if available.any() else 1.0
    shares = np.array([weights.get(domain, 0.0) for domain in classifier.domains])
    target = total * shares / shares.sum() if shares.any() else uniform_rate * available

    initial = RateSchedule(min(uniform_rate, max_rate), max_rate)
    schedule, expected = _optimize_rates(
        compute_totals, initial, available, target, tolerance * total, max_steps
    )
    by_domain = (
        dict(zip(classifier.domains, x.tolist(), strict=True))
        for x in (target, expected)
    )
    return Mixture(classifier, schedule, *by_domain, memberships, seed)


def _optimize_rates(
    compute_totals: Callable[[RateSchedule], np.ndarray],
    schedule: RateSchedule,
    available: np.ndarray,
    target: np.ndarray,
    tolerance: float,
    max_steps: int,
) -> tuple[RateSchedule, np.ndarray]:
    """Minimise ``(expected - target) ** 2 / available`` summed over the domains.

    Taking the gradient per token makes a document's rate independent of its length and bounds the
    curvature by 1, so no line search is needed.
    """
    scale = 1 / np.maximum(available, 1)
    expected = lookahead = schedule.start * available
    steps_since_restart = 0
    while (
        len(schedule.steps) < max_steps and np.abs(expected - target).max() > tolerance
    ):
        momentum = steps_since_restart / (steps_since_restart + 3)
        schedule = replace(
            schedule, steps=(*schedule.steps, ((lookahead - target) * scale, momentum))
        )
        expected, previous = compute_totals(schedule), expected
        if np.abs([expected - previous, expected - lookahead]).max() <= tolerance / 10:
            break
        lookahead = expected + momentum * (expected - previous)
        loss_increased = (expected - target) ** 2 @ scale > (
            previous - target
        ) ** 2 @ scale
        steps_since_restart = 0 if loss_increased else steps_since_restart + 1
    return schedule, expected


def _compute_expected_tokens(
    memberships: DataFrame, schedule: RateSchedule, n_domains: int
) -> np.ndarray:
    """Compute expected tokens per domain in one pass; each task emits one sum per domain."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(n_domains)
        for batch in batches:
            posteriors = list_array_to_matrix(batch["posteriors"])
            sums += (
                schedule.rates(posteriors) * batch["n_tokens"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"domain": np.arange(n_domains), "tokens": sums})

    inputs = memberships.select("n_tokens", "posteriors")
    partial_sums = inputs.mapInArrow(sum_partition, "domain long, tokens double")
    sums = dict(partial_sums.groupBy("domain").sum("tokens").collect())
    return np.array([sums.get(domain, 0.0) for domain in range(n_domains)])


def _deterministic_uniform(seed: int) -> Column:
    """Return a pseudo-random value in ``[0, 1)`` that is stable when a row is recomputed."""
    hashed = xxhash64(col("doc_id").cast("long"), text_or_empty(), lit(seed))
    return pmod(hashed, lit(_RANDOM_RESOLUTION)) / _RANDOM_RESOLUTION
