"""Test exact and near-duplicate detection against the brute-force reference."""

import random

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from aislewise.llm import exact_dedup, near_links, queries, queries_sql
from aislewise.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from aislewise.llm.near_dedup import (
    LshConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from aislewise.llm.near_links import SimilarityConfig
from aislewise.llm.shingles import hash_shingles, encode_shingles
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose, replace_words
from tests.support import assert_same_rows, collect_rows


def test_exact_dedup_handles_edge_cases(odd_docs):
    assert_same_rows(
        find_exact_duplicates(odd_docs).drop("digest"),
        brute_force.exact_copies(EDGE_CASE_ROWS),
    )


def test_exact_dedup_handles_digest_collisions(spark, monkeypatch, either_join):
    monkeypatch.setattr(exact_dedup, "digest", lambda text: lit(b"always the same"))
    rng = random.Random(0)
    texts = ["".join(rng.choices(["ab", "AB", "a", "é"], k=i % 7)) for i in range(400)]
    rows = list(enumerate(texts + ["abab" * 3] * 300))
    duplicates_df = find_exact_duplicates(documents(spark, rows), block_bytes=2)
    assert_same_rows(duplicates_df.drop("digest"), brute_force.exact_copies(rows))


def test_exact_dedup_keeps_one_full_row_per_group(spark):
    docs = documents(spark, EDGE_CASE_ROWS[:-2])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(i,) for i in (2, 3, 4, 6, 7, 8, 9, 9, None, -5, 10)],
    )


def test_exact_dedup_query_matches_reference_sql(spark, tables_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{tables_dir}/documents.parquet").create_view("documents")
    expected = connection.sql(queries_sql.EXACT_COPIES).fetchall()
    assert_same_rows(queries.exact_copies(spark, tables_dir), expected)


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x1c\xa0\x00", max_size=20), min_size=2, max_size=4)
)
def test_shingle_set_sizes_and_overlaps_match_brute_force(texts):
    expected = [brute_force.shingles(text, 3) for text in texts]
    for actual in (hash_shingles(texts, 3), encode_shingles(texts, 3)):
        assert [len(shingles) for shingles in actual] == [
            len(shingles) for shingles in expected
        ]
        assert len(np.intersect1d(actual[0], actual[1])) == len(
            expected[0] & expected[1]
        )


def test_lsh_half_key_collision_rate_matches_theory():
    hashes = np.random.default_rng(0).integers(
        1 << 63, size=(2000, 100), dtype=np.uint64
    )
    lsh_config = LshConfig()
    collisions = lsh_config.half_keys(list(hashes[:, :90])) == lsh_config.half_keys(
        list(hashes[:, 10:])
    )
    assert collisions.mean() == pytest.approx(0.8**3, abs=0.01)
    assert collisions.sum(axis=1).var() == pytest.approx(24 * 0.512 * 0.488, rel=0.15)
    assert lsh_config.miss_probability(0.8) < 1e-6


def test_near_dedup_handles_edge_cases(odd_docs):
    expected = brute_force.near_copies(EDGE_CASE_ROWS, 5)
    assert_same_rows(find_near_duplicates(odd_docs).drop("digest"), expected)


def test_near_dedup_finds_all_matches_in_large_buckets_with_few_comparisons(
    spark, monkeypatch, either_join
):
    rng = random.Random(3)
    original = prose(20, 120)
    boilerplate = prose(21, 100)
    edits = [rng.sample(range(120), i % 7) for i in range(300)]
    variants = [
        replace_words(original, positions, i) for i, positions in enumerate(edits)
    ]
    boilerplate_texts = [
        f"{boilerplate} {prose(100 + i, 16 + i % 20)}" for i in range(300)
    ]
    planted_duplicates = [
        replace_words(text, [110], "twin") for text in boilerplate_texts[:5]
    ]
    numbers = [str(number) for number in range(400)]
    transitive_chain = [
        " ".join(numbers[start : start + 93]) for start in range(0, 100, 10)
    ]
    below_threshold = [" ".join(numbers[start : start + 93]) for start in (250, 261)]
    texts = (
        variants
        + boilerplate_texts
        + planted_duplicates
        + transitive_chain
        + below_threshold
    )
    rows = list(enumerate(rng.sample(texts, len(texts))))

    pair_counts = []
    original_confirmed = near_links._confirmed
    monkeypatch.setattr(
        near_links,
        "_confirmed",
        lambda pairs, *args: pair_counts.append(pairs.count())
        or original_confirmed(pairs, *args),
    )
    duplicates_df = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(shingle_words=4)
    )
    assert_same_rows(duplicates_df.drop("digest"), brute_force.near_copies(rows, 4))
    assert sum(pair_counts) < 2 * len(rows)


def test_near_dedup_keeps_one_full_row_per_cluster(spark):
    text = prose(5, 200)
    docs = documents(
        spark, [(3, text), (3, text), (7, text + " more"), (4, None), (5, None)]
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert sorted(collect_rows(deduped_df, "doc_id")) == [(3,), (4,), (5,)]


def test_near_dedup_query_matches_brute_force(spark, tables_dir, corpus_rows):
    expected = brute_force.near_copies(corpus_rows, 4)
    assert_same_rows(queries.near_copies(spark, tables_dir), expected)
