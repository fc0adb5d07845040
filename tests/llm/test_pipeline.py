"""Integration tests for the five-stage corpus pipeline."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS
from tests.support import assert_same_rows, read_rows, collect_rows


def test_each_stage_consumes_previous_stage_output(
    spark, tables_dir, library_tokenizer, monkeypatch
):
    stage_inputs = []

    def capture_input(stage):
        return lambda spark, docs, data_dir: stage_inputs.append(docs) or stage(
            spark, docs, data_dir
        )

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    encoded_df = corpus_pipeline.run(spark, tables_dir)
    assert all(docs.dtypes == stage_inputs[0].dtypes for docs in stage_inputs)
    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        collect_rows(docs, "doc_id", "text") for docs in stage_inputs
    )

    def filter_kept_rows(rows, decisions):
        kept_ids = {decision[0] for decision in decisions if decision[-1]}
        return [row for row in rows if row[0] in kept_ids]

    labels = read_rows(tables_dir, "labels")
    misclassified = [
        row for row in labels if (row["doc_id"] in dict(non_toxic)) == row["toxic"]
    ]
    assert set(non_toxic) < set(raw) and len(misclassified) <= 0.02 * len(labels)
    assert_same_rows(
        exact_deduped, filter_kept_rows(non_toxic, brute_force.exact_copies(non_toxic))
    )
    assert_same_rows(
        near_deduped,
        filter_kept_rows(exact_deduped, brute_force.near_copies(exact_deduped, 5)),
    )
    assert set(mixed) < set(near_deduped) and len(mixed) > len(set(mixed))
    token_ids = {
        i: library_tokenizer.encode(text, add_special_tokens=False).ids
        for i, text in mixed
    }
    assert_same_rows(
        encoded_df,
        [(i, len(token_ids[i]), token_ids[i], brute_force.sha256(t)) for i, t in mixed],
    )


def test_pipeline_handles_empty_tables(spark, tables_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_schema(f"{tables_dir}/{name}").empty_table(), tmp_path / name
        )
    assert (
        collect_rows(corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "token_ids")
        == []
    )


@pytest.fixture
def odd_rows_after(spark, odd_docs, tables_dir):
    """Provide a helper that runs a filtering or sampling stage on the edge-case documents.

    The helper asserts that the schema and row values are unchanged and returns (doc_id, text) pairs.
    """
    docs = odd_docs.withColumns(
        {name: lit(None).cast("string") for name in ("lang", "source")}
    )

    def run_stage(stage) -> list[tuple]:
        output_df = stage(spark, docs, tables_dir)
        rows = collect_rows(output_df)
        assert output_df.dtypes == docs.dtypes and set(rows) <= set(collect_rows(docs))
        return [row[:2] for row in rows]

    return run_stage


def test_toxicity_stage_keeps_empty_texts_and_treats_duplicates_consistently(
    odd_rows_after,
):
    output_rows = odd_rows_after(corpus_pipeline.remove_toxic)
    texts = {text for _, text in output_rows}
    assert texts >= {None, "", " \t\n ", "Two words"}
    assert_same_rows(output_rows, [row for row in EDGE_CASE_ROWS if row[1] in texts])


def test_exact_dedup_stage_keeps_max_doc_id(odd_rows_after):
    output_rows = odd_rows_after(corpus_pipeline.remove_exact_copies)
    expected_ids = [2, 3, 4, 6, 7, 8, 9, 9, None, -5, 10, 11, 2**62]
    assert_same_rows([row[:1] for row in output_rows], zip(expected_ids))


def test_near_dedup_stage_keeps_min_doc_id(odd_rows_after):
    output_rows = odd_rows_after(corpus_pipeline.remove_near_copies)
    expected_ids = [1, 2, 3, 4, 5, 8, 9, 9, None, None, -5, 10, 11]
    assert_same_rows([row[:1] for row in output_rows], zip(expected_ids))


def test_mixing_stage_is_deterministic(odd_rows_after):
    first, second = (odd_rows_after(corpus_pipeline.mix_domains) for _ in range(2))
    assert_same_rows(first, second)
    assert first and all(
        first.count(row) % EDGE_CASE_ROWS.count(row) == 0 for row in first
    )


def test_encode_stage_tokenizes_every_edge_case_row(
    spark, odd_docs, tables_dir, library_tokenizer
):
    def build_expected_row(doc_id, text):
        token_ids = library_tokenizer.encode(text, add_special_tokens=False).ids
        return doc_id, len(token_ids), token_ids, brute_force.sha256(text)

    encoded_df = corpus_pipeline.encode(spark, odd_docs, tables_dir)
    assert_same_rows(
        encoded_df,
        [build_expected_row(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )
