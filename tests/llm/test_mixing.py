"""Test that fitted sampling rates yield the target expected token count per domain."""

from collections import Counter

import numpy as np
import pytest

from aislewise.llm import queries
from aislewise.llm.mixing import (
    OTHER_DOMAIN,
    RateSchedule,
    _optimize_rates,
    fit_domain_classifier,
    fit_mixture,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, collect_rows

DOMAINS = ["south"] * 6 + ["north"] * 3 + ["east"]
ROWS = [(100 + i, prose(i, 30 + i % 50, DOMAINS[i % 10])) for i in range(600)]
BILINGUAL_ROWS = [
    (i, f"{prose(i, 40, 'north')} {prose(i, 40)}") for i in range(800, 900)
]
LABEL_SCHEMA = "doc_id long, domain string"


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS + BILINGUAL_ROWS)


@pytest.fixture(scope="module")
def classifier(spark, docs):
    labels = [(100 + i, DOMAINS[i % 10]) for i in range(300)] + [
        (500, None),
        (None, "north"),
    ]
    return fit_domain_classifier(
        docs, documents(spark, labels, LABEL_SCHEMA), ["north", "south", "west"]
    )


def compute_token_shares(rates: list) -> dict[str, float]:
    tokens = Counter()
    for row in rates:
        tokens.update(
            {
                domain: row.rate * row.n_tokens * p
                for domain, p in row.posteriors.items()
            }
        )
    return {
        domain: n / sum(row.n_tokens for row in rates) for domain, n in tokens.items()
    }


def test_token_shares_match_targets_and_resampling_follows_rates(docs, classifier):
    mixture = fit_mixture(
        docs, classifier, {"north": 5, "south": 3, OTHER_DOMAIN: 2, "west": 9}
    )
    rates = mixture.document_rates().collect()
    assert compute_token_shares(rates) == pytest.approx(
        {"north": 0.5, "south": 0.3, OTHER_DOMAIN: 0.2}, abs=2e-4
    )
    assert all(0 <= row.rate <= 4 and abs(row.copies - row.rate) < 1 for row in rates)
    assert np.mean([row.copies - row.rate for row in rates]) == pytest.approx(
        0, abs=0.05
    )
    held_out = {row.doc_id % 10: row.domain for row in rates if 400 <= row.doc_id < 700}
    assert held_out == dict(enumerate([*DOMAINS[:9], OTHER_DOMAIN]))

    resampled_df = mixture.resample(docs.repartition(4))
    assert resampled_df.dtypes == docs.dtypes
    assert_same_rows(
        resampled_df.select("doc_id"),
        [(r.doc_id,) for r in rates for _ in range(r.copies)],
    )


def test_infeasible_target_is_approximated_within_max_rate(docs, classifier, tokenizer):
    mixture = fit_mixture(
        docs, classifier, {OTHER_DOMAIN: 1}, max_rate=2, count_tokens=tokenizer.count
    )
    assert mixture.expected[OTHER_DOMAIN] < mixture.target[OTHER_DOMAIN]
    rows = mixture.document_rates().collect()
    posteriors = np.array(
        [[row.posteriors[domain] for domain in classifier.domains] for row in rows]
    )
    tokens, rates = np.array([(row.n_tokens, row.rate) for row in rows]).T
    residuals = (rates * tokens) @ posteriors - [
        mixture.target[domain] for domain in classifier.domains
    ]
    # At the least-squares optimum, another projected gradient step leaves the rates unchanged.
    next_rates = np.clip(rates - posteriors @ (residuals / (tokens @ posteriors)), 0, 2)
    assert next_rates == pytest.approx(rates, abs=0.01)
    assert {row.rate for row in rows if row.domain == OTHER_DOMAIN} == {2}


def test_optimizer_converges_with_soft_posteriors_and_active_bounds():
    rng = np.random.default_rng(0)
    posteriors = rng.dirichlet([3, 1, 1], 2000)
    tokens = rng.integers(1, 500, 2000)
    target = tokens.sum() * np.array([0.35, 0.45, 0.2]) / 2
    schedule, expected = _optimize_rates(
        lambda schedule: (schedule.rates(posteriors) * tokens) @ posteriors,
        RateSchedule(0.5, 4.0),
        tokens @ posteriors,
        target,
        tolerance=1e-4 * target.sum(),
        max_steps=300,
    )
    assert expected == pytest.approx(target, rel=2e-3)
    assert (
        schedule.rates(posteriors).min() == 0 and schedule.rates(posteriors).max() <= 4
    )


def test_mixture_handles_edge_cases_empty_input_and_missing_labels(
    spark, classifier, odd_docs, no_docs
):
    rates = fit_mixture(
        odd_docs, classifier, {"south": 1}, total_tokens=500
    ).document_rates()
    expected = [(doc_id, len((text or "").split())) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        rates.filter("rate BETWEEN 0 AND 4").select("doc_id", "n_tokens"), expected
    )
    assert (
        collect_rows(fit_mixture(no_docs, classifier, {"south": 1}).document_rates())
        == []
    )
    untrained = fit_domain_classifier(
        odd_docs, documents(spark, [], LABEL_SCHEMA), ["south"]
    )
    resampled_df = fit_mixture(odd_docs, untrained, {"south": 1}).resample(odd_docs)
    assert_same_rows(resampled_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_domain_mixture_query_matches_target_weights(spark, tables_dir, corpus_rows):
    rates = queries.domain_mixture(spark, tables_dir).collect()
    expected = {
        domain: share
        for domain, share in queries.DOMAIN_WEIGHTS.items()
        if domain != OTHER_DOMAIN
    }
    assert len(rates) == len(corpus_rows)
    assert compute_token_shares(rates) == pytest.approx(expected, abs=2e-4)
