"""Word shingles for a batch of texts, as hashes or collision-free integer ids.

Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width
yields a single shingle of all its words, and a text with no words yields none.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aislewise.llm.batches import (
    unpack_binary_array,
    iter_block_slices,
    lengths_to_offsets,
    pieces,
    splitmix64,
    sorted_distinct,
)


def hash_shingles(texts: list[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes that are stable across tasks."""
    word_hashes, spans = _pad_words(*_hash_words(texts), width)
    hashes = np.zeros(len(word_hashes[width - 1 :]), np.uint64)
    for block in iter_block_slices(len(hashes)):
        for position in range(width):
            hashes[block] = splitmix64(hashes[block] + word_hashes[position:][block])
    return [sorted_distinct(hashes[span]) for span in spans]


def encode_shingles(texts: list[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles as sorted, collision-free ids valid only in this call.

    Each shingle is encoded as an integer whose digits are its word ids. Partial ids are replaced
    by their dense ranks whenever the next digit could overflow.
    """
    word_ids, spans = _pad_words(*_encode_words(texts), width)
    base = int(word_ids.max(initial=0)) + 1
    shingle_ids = np.zeros(len(word_ids[width - 1 :]), np.int64)
    for position in range(width):
        if (int(shingle_ids.max(initial=0)) + 1) * base > 1 << 63:
            _dense_rank_in_place(shingle_ids)
        shingle_ids *= base
        shingle_ids += word_ids[position:][: len(shingle_ids)]
    return [sorted_distinct(shingle_ids[span]) for span in spans]


def _split(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts and the word count of each text."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.string())))
    non_empty = pc.not_equal(word_lists.flatten(), "")
    text_indices = pc.list_parent_indices(word_lists).filter(non_empty).to_numpy()
    return word_lists.flatten().filter(non_empty), np.bincount(
        text_indices, minlength=len(texts)
    )


def _hash_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_split`, but return a hash for each word. Long texts are processed in chunks."""
    hashes, n_words = [], 0
    for words, counts in map(_split, pieces(texts)):
        encoded = words.dictionary_encode()
        hashes.append(_hash_strings(encoded.dictionary)[encoded.indices.to_numpy()])
        n_words += counts
    return np.concatenate(hashes), n_words


def _encode_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`_split`, but return dictionary-encoded word ids starting at 1."""
    words, n_words = _split(texts)
    return words.dictionary_encode().indices.to_numpy() + 1, n_words


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing the hashes of its (position, byte) pairs."""
    data, offsets = unpack_binary_array(strings)
    hashes = np.zeros(len(strings), np.uint64)
    for block in iter_block_slices(len(data)):
        string_indices = np.repeat(
            np.arange(len(strings)), np.diff(offsets.clip(block.start, block.stop))
        )
        positions = np.arange(block.start, block.stop) - offsets[string_indices]
        np.add.at(
            hashes, string_indices, splitmix64((positions + 1) * 256 + data[block])
        )
    return hashes


def _pad_words(
    words: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, list[slice]]:
    """Zero-pad short texts to ``width``; return the words and each text's shingle start range."""
    pad_lengths = np.maximum(width - n_words, 0)
    padded = np.insert(words, np.repeat(np.cumsum(n_words), pad_lengths), 0)
    starts = lengths_to_offsets(n_words + pad_lengths)[:-1]
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return padded, [*map(slice, starts, starts + n_shingles)]


def _dense_rank_in_place(values: np.ndarray) -> None:
    """Replace values in place with their zero-based dense ranks, which preserves equality."""
    order = np.argsort(values)
    ranks = values[order]
    np.cumsum(ranks[1:] != ranks[:-1], out=ranks[1:])
    ranks[0] = 0
    values[order] = ranks
