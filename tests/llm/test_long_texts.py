"""Test that processing long texts in blocks bounds memory usage without changing results."""

import tracemalloc
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import batches, features, language, quality
from aislewise.llm.shingles import hash_shingles, encode_shingles
from tests.llm import brute_force


def word_features(texts):
    rows = features.WordFeatureHasher(20, stems=(3,))(texts)
    return rows.columns.tobytes(), rows.offsets.tolist()


def character_grams(texts):
    totals = Counter()
    for rows, buckets, counts in language._iter_ngram_counts(texts, 8):
        totals.update(dict(zip(zip(rows.tolist(), buckets.tolist()), counts.tolist())))
    return totals


def shingle_hashes(texts):
    return [hashes.tobytes() for hashes in hash_shingles(texts, 3)]


def quality_measures(texts):
    return quality._compute_text_stats(texts).to_pylist()


KERNELS = [word_features, character_grams, shingle_hashes, quality_measures]


@pytest.mark.parametrize("kernel", KERNELS)
@settings(max_examples=100, deadline=None)
@given(
    texts=st.lists(
        st.text("aB7_.,Σİ語 \n\xa0\x00", max_size=40), min_size=1, max_size=3
    ),
    block_size=st.integers(1, 9),
)
def test_results_are_independent_of_block_size(kernel, texts, block_size):
    expected = kernel(texts)
    with pytest.MonkeyPatch.context() as patch:
        for module in (batches, features):
            patch.setattr(module, "SLICE_SIZE", block_size)
        assert kernel(texts) == expected


@pytest.mark.parametrize("kernel", KERNELS)
@pytest.mark.parametrize(
    "alphabet", [b"abcde ", b"abc,", b"acgt"], ids=["prose", "list", "word"]
)
def test_peak_memory_is_bounded(kernel, alphabet):
    characters = np.random.default_rng(0).choice(
        np.frombuffer(alphabet, np.uint8), 4_000_000
    )
    text = characters.tobytes().decode()
    tracemalloc.start()
    try:
        kernel([text])
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 20 * len(text)


def test_wide_shingles_are_encoded_without_collisions():
    words = np.random.default_rng(0).integers(255, size=3000).astype(str).tolist()
    texts = [
        " ".join(words),
        " ".join(["changed", *words[1:1500], "here", *words[1501:]]),
    ]
    first, second = encode_shingles(texts, 30)
    expected = [brute_force.shingles(text, 30) for text in texts]
    assert [len(first), len(second)] == [*map(len, expected)]
    assert len(np.intersect1d(first, second)) == len(expected[0] & expected[1])
