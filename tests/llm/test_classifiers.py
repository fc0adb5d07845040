"""Test the toxicity, quality and language classifiers on held-out data. Abusive words are made up."""

import random
import zlib

import numpy as np
import pytest

from aislewise.llm import queries
from aislewise.llm.features import WordFeatureHasher
from aislewise.llm.language import fit_language_model, identify_languages
from aislewise.llm.quality import (
    ABSTAIN,
    BAD,
    GOOD,
    fit_label_model,
    fit_quality_model,
    score_quality,
)
from aislewise.llm.samples import TrainingSampler
from aislewise.llm.toxicity import (
    drop_toxic,
    fit_classifier_chain,
    predict_out_of_fold,
    score_toxicity,
)
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, SYLLABLES, documents, prose
from tests.support import assert_same_rows, read_rows, collect_rows

EDGE_CASE_IDS = [(doc_id,) for doc_id, _ in EDGE_CASE_ROWS]
LABEL_SCHEMA = "doc_id long, insult int, threat int, severe boolean"


def make_abusive_example(doc_id: int) -> tuple[str, int, int, bool]:
    """Return (text, insult, threat, severe), where severe means both an insult and a threat."""
    rng = random.Random(doc_id)
    insult = int(rng.random() < 0.3)
    threat = int(rng.random() < 0.3)
    words = prose(doc_id, rng.randrange(20, 200)).split()
    words += rng.choices(["Grobnak", "grobnaks", "zwibbet"], k=2 * insult)
    words += rng.choices(["vexhurt", "VEXHURTING"], k=2 * threat)
    return (
        " ".join(rng.sample(words, len(words))),
        insult,
        threat,
        bool(insult and threat),
    )


@pytest.fixture(scope="module")
def chain(spark):
    examples = [(doc_id, *make_abusive_example(doc_id)) for doc_id in range(100, 500)]
    labels = [(doc_id, *targets) for doc_id, _, *targets in examples]
    labels += [
        labels[0],
        (101, None, None, None),
        (None, 1, 1, True),
        (9999, 1, 1, True),
    ]
    docs = documents(spark, [row[:2] for row in examples] + EDGE_CASE_ROWS)
    return fit_classifier_chain(
        docs, documents(spark, labels, LABEL_SCHEMA), ["insult", "threat", "severe"]
    )


def test_toxicity_detects_every_category_in_unseen_documents(spark, chain):
    examples = {doc_id: make_abusive_example(doc_id) for doc_id in range(1000, 1300)}
    docs = documents(
        spark, [(doc_id, example[0]) for doc_id, example in examples.items()]
    )
    for row in score_toxicity(docs, chain).collect():
        predicted = [
            row.probabilities[link.category] > link.threshold for link in chain
        ]
        assert predicted == list(examples[row.doc_id][1:])
        assert (row.toxic, row.toxicity) == (
            any(predicted),
            max(row.probabilities.values()),
        )
    non_severe_df = drop_toxic(docs, chain, ["severe"])
    assert non_severe_df.dtypes == docs.dtypes
    assert_same_rows(
        non_severe_df.select("doc_id"), [(i,) for i, e in examples.items() if not e[3]]
    )


def test_chained_classifier_uses_earlier_predictions(chain):
    insult_weight, threat_weight, _ = chain[2].model.dense_weights
    assert insult_weight > 1 and threat_weight > 1


def test_out_of_fold_predictions_do_not_leak_labels():
    features = WordFeatureHasher(20)(
        [" ".join(f"w{i // 4}x{j}" for j in range(30)) for i in range(400)]
    )
    labels = np.repeat(np.random.default_rng(0).random(100) < 0.15, 4).astype(float)
    predictions = predict_out_of_fold(
        features, labels, np.empty((400, 0)), np.arange(400) // 4 % 4
    )
    assert predictions[labels == 1].mean() < predictions[labels == 0].mean() + 0.05


def test_toxicity_handles_edge_cases_and_empty_input(spark, chain, odd_docs, no_docs):
    scores = score_toxicity(odd_docs, chain)
    assert_same_rows(scores.filter("NOT toxic").select("doc_id"), EDGE_CASE_IDS)
    assert scores.filter("toxicity = 0").count() == 4
    assert score_toxicity(no_docs, chain).count() == 0
    untrained = fit_classifier_chain(
        no_docs, documents(spark, [], LABEL_SCHEMA), ["insult", "threat"]
    )
    assert drop_toxic(odd_docs, untrained).count() == len(EDGE_CASE_ROWS)


def test_feature_hasher_does_not_truncate_long_text():
    hasher = WordFeatureHasher(20, stems=(3,))
    combined = hasher([LONG_TEXT + " Grobnak!"])
    separate = hasher([LONG_TEXT, "grobnak!"])
    assert combined.columns.tolist() == sorted(set(separate.columns.tolist()))


def test_sampler_respects_limits_regardless_of_partitioning(spark):
    docs = documents(spark, [(i % 60, f"a{i % 60} b c") for i in range(90)])
    hasher = WordFeatureHasher(20)
    sampler = TrainingSampler(max_rows=20, max_features=31)
    samples = (sampler.draw(df) for df in (docs, docs.repartition(5)))
    ids = [sampler.collect(sample_df, hasher)[1]["doc_id"] for sample_df in samples]
    assert ids[0] == ids[1] and len(set(ids[0].to_pylist())) == 10
    assert sampler.draw(docs).select("doc_id").distinct().count() == 20


def test_label_model_recovers_labeling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.75, 0.65, 0.5])
    is_good = rng.random((20_000, 1)) < 0.7
    votes = np.where((rng.random((20_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    model_preds = model.posterior(votes) >= 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert (model_preds == is_good.ravel()).mean() > (
        majority_preds == is_good.ravel()
    ).mean() + 0.03


def test_quality_filter_agrees_with_held_out_labels(spark, tables_dir):
    kept_by_id = dict(
        collect_rows(queries.quality_scores(spark, tables_dir), "doc_id", "kept")
    )
    labels = read_rows(tables_dir, "labels")
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 1])
        > 0.97
    )
    assert (
        np.mean([kept_by_id[row["doc_id"]] for row in labels if row["quality"] == 0])
        < 0.1
    )


def test_quality_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    scores = score_quality(odd_docs, fit_quality_model(odd_docs))
    assert_same_rows(
        scores.filter("quality BETWEEN 0 AND 1").select("doc_id"), EDGE_CASE_IDS
    )
    assert scores.filter("quality = 0 AND NOT kept").count() == 4
    assert score_quality(no_docs, fit_quality_model(no_docs)).count() == 0


def test_language_id_is_accurate_on_held_out_documents(spark, tables_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(tables_dir, "documents")
    }
    rows = queries.document_languages(spark, tables_dir).collect()
    assert len(rows) == len(true_langs) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out]
        )
        > 0.97
    )


def test_language_scores_are_naive_bayes_posteriors(spark):
    train_rows = [("Ab", "x"), ("b", "y"), ("b", "y")]
    model = fit_language_model(
        documents(spark, train_rows, "text string, lang string"), smoothing=1
    )
    # "b" has 4 of the 9 vocabulary n-grams. 2 of them occur once in language x; all 4 twice in y.
    joint_x = 1 / 3 * (2 / 16) ** 2 * (1 / 16) ** 2
    joint_y = 2 / 3 * (3 / 17) ** 4
    predictions = identify_languages(documents(spark, [(1, "B!")]), model)
    assert collect_rows(predictions) == [
        (1, "y", pytest.approx(joint_y / (joint_x + joint_y)))
    ]


def test_language_id_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    schema = "text string, lang string"
    train_rows = [(prose(0, 300, lang), lang) for lang in SYLLABLES] + [
        (None, "east"),
        ("x", None),
    ]
    model = fit_language_model(documents(spark, train_rows, schema))
    rows = collect_rows(identify_languages(odd_docs, model))
    assert_same_rows([row[:1] for row in rows], EDGE_CASE_IDS)
    assert {row[0] for row in rows if row[1:] == ("und", 0)} == {1, 2, 3, 4, None}
    assert {row[:2] for row in rows} >= {
        (9, "east"),
        (9, "south"),
        (None, "north"),
        (11, "south"),
    }
    assert identify_languages(no_docs, model).count() == 0
    untrained = fit_language_model(documents(spark, [], schema))
    assert set(collect_rows(identify_languages(odd_docs, untrained), "lang_pred")) == {
        ("und",)
    }
    tied = fit_language_model(documents(spark, [("same", "b"), ("same", "a")], schema))
    assert collect_rows(identify_languages(documents(spark, [(1, "same")]), tied)) == [
        (1, "a", 0.5)
    ]


def test_language_predictions_are_independent_of_page_size(spark, odd_docs):
    train_rows = [
        (prose(seed, 9, lang), f"{lang}{seed}") for lang in SYLLABLES for seed in (0, 1)
    ]
    train_rows += [(train_rows[0][0], "twin"), (None, "silent")]
    train_df = documents(spark, train_rows, "text string, lang string")
    single_page, multi_page = (
        fit_language_model(train_df, page_languages=size) for size in (8, 3)
    )
    assert (single_page.n_pages, multi_page.n_pages) == (1, 3)
    expected, actual = (
        identify_languages(odd_docs, model).selectExpr(
            "doc_id", "lang_pred", "round(score, 9)"
        )
        for model in (single_page, multi_page)
    )
    assert_same_rows(actual, collect_rows(expected))


def test_language_model_supports_many_languages(spark):
    # Each synthetic language uses a single unique character.
    rows = [(i, chr(0x4E00 + i) * 20, f"lang{i}") for i in range(600)]
    docs = documents(spark, rows, "doc_id long, text string, lang string")
    predictions = identify_languages(docs, fit_language_model(docs))
    assert_same_rows(
        predictions.select("doc_id", "lang_pred"), [(i, lang) for i, _, lang in rows]
    )
