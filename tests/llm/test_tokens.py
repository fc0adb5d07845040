"""Tests that encoding, decoding and token counting match the tokenizers library."""

import os
import random
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import batches, bpe, bpe_merges, queries
from aislewise.llm.batches import unpack_binary_array
from aislewise.llm.bpe import ByteBpe, decode_documents, encode_documents
from aislewise.llm.bpe_merges import MergeTable
from aislewise.llm.token_counts import count_tokens
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, documents, prose
from tests.support import assert_same_rows, collect_rows

FRAGMENTS = [
    *(
        "'",
        "'s",
        "'ll",
        "'re",
        "s",
        "t",
        "l",
        "ve",
        "the",
        "aaaa",
        "É",
        "字",
        "😀",
        "́",
    ),
    *(" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", "᠎", "　", "\x00"),
    *("7", "½", "!", "-", "<|", "|>", "<|endoftext|>"),
]
edge_case_texts = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module")
def ids_of(library_tokenizer):
    return lambda text: library_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@settings(max_examples=300, deadline=None)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=6))
def test_encode_matches_library_for_arbitrary_text(tokenizer, ids_of, texts):
    encoded = tokenizer.encode(texts)
    assert encoded.to_pylist() == [ids_of(text) for text in texts]
    assert tokenizer.decode(encoded) == texts


def test_encode_matches_library_for_long_words(tokenizer, ids_of):
    letters = "".join(random.Random(0).choices("etaoinsh", k=5000))
    texts = [
        letters,
        "a" * 1001,
        "-" * 777,
        " " * 300,
        "字" * 400,
        "0" * 129,
        "ab" * 64,
    ]
    assert tokenizer.encode(texts).to_pylist() == [ids_of(text) for text in texts]


@pytest.mark.parametrize("stretch", [1, 7, 150])
def test_long_word_merging_is_independent_of_segment_length(
    ids_of, monkeypatch, stretch
):
    monkeypatch.setattr(bpe_merges, "_STRETCH", stretch)
    monkeypatch.setattr(batches, "SLICE_SIZE", 50)
    letters = "".join(
        random.Random(stretch).choices(["the", "ation", "er", "in", "s"], k=150)
    )
    texts = [letters, " " + "a" * 301, "-" * 277, "語字" * 40, "10" * 99]
    assert queries.load_corpus_tokenizer().encode(texts).to_pylist() == [
        *map(ids_of, texts)
    ]


def test_results_are_independent_of_slice_and_cache_size(ids_of, monkeypatch):
    monkeypatch.setattr(bpe, "ENCODING_SLICE", 40)
    monkeypatch.setattr(bpe, "_MEMO_BYTES", 300)
    text = "".join(random.Random(1).choices(FRAGMENTS, k=3000))
    small_cache_tokenizer = queries.load_corpus_tokenizer()
    assert small_cache_tokenizer.encode([text]).to_pylist() == [ids_of(text)]
    assert small_cache_tokenizer.count([text]).tolist() == [len(ids_of(text))]


def test_validation_flags_exactly_the_incorrect_proposals(tokenizer, ids_of):
    words = sorted(
        {f" {word.strip('.')}" for word in prose(0, 2000).split()} | {" the", "tokens"}
    )
    data, offsets = unpack_binary_array(pa.array(words))
    tokens_by_position = tokenizer.merges.propose(data, offsets)
    proposals = [
        part[part >= 0].tolist() for part in np.split(tokens_by_position, offsets[1:-1])
    ]
    mismatch_indices = [
        i for i, word in enumerate(words) if proposals[i] != ids_of(word)
    ]
    assert 0 < len(mismatch_indices) < len(words)
    assert (
        tokenizer.merges.failing_words(tokens_by_position, offsets).tolist()
        == mismatch_indices
    )


def test_token_unreachable_by_merges_is_never_emitted():
    tokens = [bytes([byte]) for byte in range(256)] + [b"bc", b"ab", b"abc"]
    a, b, c = b"abc"
    table = MergeTable(tokens, np.array([(b, c, 256), (a, b, 257), (257, c, 258)]))
    assert table.encode(pa.array([b"abc", b"ab"])).to_pylist() == [[a, 256], [257]]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_edge_case_documents_round_trip(odd_docs, tokenizer, ids_of):
    encoded = encode_documents(odd_docs, tokenizer)
    assert_same_rows(
        encoded, [(i, len(ids_of(text)), ids_of(text)) for i, text in EDGE_CASE_ROWS]
    )
    assert_same_rows(
        decode_documents(encoded, tokenizer), [(i, t or "") for i, t in EDGE_CASE_ROWS]
    )


def test_decode_matches_library_for_arbitrary_ids(spark, tokenizer, library_tokenizer):
    rng = random.Random(2)
    id_lists = [rng.choices([*range(120, 260), 50256, 60000], k=30) for _ in range(40)]
    rows = [*enumerate(id_lists), (-1, None), (-2, [None, -7, 64])]
    encoded = documents(spark, rows, "doc_id int, token_ids array<int>")
    decoded = decode_documents(encoded, tokenizer)
    expected = [
        library_tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert_same_rows(decoded, [*enumerate(expected), (-1, ""), (-2, "a")])


def test_count_tokens_on_edge_case_documents(odd_docs, tokenizer, ids_of):
    counts = count_tokens(odd_docs, tokenizer)
    expected = [
        (i, len((text or "").encode()), len(ids_of(text))) for i, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(counts.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert counts.filter("n_chunks > 5").count() == 2


def test_chunked_counts_are_exact_and_overlap_widens_only_when_needed(
    spark, tokenizer, ids_of
):
    mixed = [
        "".join(random.Random(seed).choices(FRAGMENTS, k=3000)) for seed in range(30)
    ]
    runs = [
        "x" * shift + unit * 1500
        for shift, unit in product(range(4), ["a", "-", "字", "ha"])
    ]
    rows = list(enumerate([*mixed, *runs, runs[1]]))
    counts = collect_rows(
        count_tokens(documents(spark, rows), tokenizer, 501, overlap_bytes=0)
    )
    assert_same_rows(
        [(r[0], r[2]) for r in counts], [(i, len(ids_of(t))) for i, t in rows]
    )
    widened_doc_ids = {row[0] for row in counts if row[4] > 256}
    assert widened_doc_ids and min(widened_doc_ids) >= len(mixed)


def test_empty_tables(no_docs, tokenizer):
    assert count_tokens(no_docs, tokenizer).count() == 0
    assert (
        decode_documents(encode_documents(no_docs, tokenizer), tokenizer).count() == 0
    )


def test_token_queries_match_library_on_corpus(spark, tables_dir, corpus_rows, ids_of):
    rows = [(doc_id, text or "", ids_of(text)) for doc_id, text in corpus_rows]
    assert_same_rows(
        queries.token_round_trip(spark, tables_dir),
        [
            (i, len(ids), sha256(",".join(map(str, ids))), sha256(text))
            for i, text, ids in rows
        ],
    )
    assert_same_rows(
        queries.token_counts(spark, tables_dir).drop("n_chunks"),
        [(i, len(text.encode()), len(ids), len(ids) > 1024) for i, text, ids in rows],
    )
