"""Executor-side helpers for a set similarity join within a single tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

OVERLAP_SCHEMA = "set_id_a bigint, set_id_b bigint, n_shared bigint"

_MAX_BITMAP_WORDS = 32
_BITS_PER_ITEM = 4
_ROW_BATCH_SIZE = 128
_COLUMN_BATCH_SIZE = 1024
_LOOKUP_BATCH_SIZE = 1 << 20
# Relax bounds by this factor so rounding errors do not drop pairs exactly at the threshold.
_ROUNDING_FACTOR = 1 - 1e-9


def find_overlaps_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Find pairs whose suffix overlap alone reaches a Jaccard similarity of ``threshold``.

    Each row has a ``set_id``, the ``size`` of the full set and a non-empty suffix (``tail``) of
    ascending item ids. Two rows are compared only if their ``side`` values sum to zero.
    """
    ids, sizes, sides = (tile[name].to_numpy() for name in ("set_id", "size", "side"))
    suffixes = _SuffixIndex(tile["tail"].combine_chunks())
    # A pair is similar if its intersection size is at least min_overlaps[a] + min_overlaps[b].
    min_overlaps = sizes * (_ROUNDING_FACTOR * threshold / (1 + threshold))
    matches = [np.empty((3, 0), dtype=np.int64)]
    for rows, columns in _blocks(min_overlaps, suffixes.lengths - min_overlaps, sides):
        a, b = suffixes.candidates(rows, columns, min_overlaps)
        is_ordered = (sizes[a] < sizes[b]) | ((sizes[a] == sizes[b]) & (a < b))
        for a, b, n_shared in suffixes.count_shared(a[is_ordered], b[is_ordered]):
            pairs = np.stack(
                [np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), n_shared]
            )
            matches.append(pairs[:, n_shared >= min_overlaps[a] + min_overlaps[b]])
    return pa.table(
        list(np.hstack(matches)), names=["set_id_a", "set_id_b", "n_shared"]
    )


def _blocks(
    min_overlaps: np.ndarray, upper_bounds: np.ndarray, sides: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of similarly sized sets with candidates of at least their size.

    As a length filter, ``upper_bounds`` gives the largest ``min_overlaps`` each set can match.
    """
    size_order = np.argsort(min_overlaps)
    for side in np.unique(sides):
        probes = size_order[
            ((sides == side) & (upper_bounds >= min_overlaps))[size_order]
        ]
        candidates = size_order[sides[size_order] == -side]
        candidate_min_overlaps = min_overlaps[candidates]
        for row_start in range(0, len(probes), _ROW_BATCH_SIZE):
            rows = probes[row_start : row_start + _ROW_BATCH_SIZE]
            lower_bound = min_overlaps[rows[0]]
            end = np.searchsorted(
                candidate_min_overlaps, upper_bounds[rows].max(), "right"
            )
            columns = candidates[
                np.searchsorted(candidate_min_overlaps, lower_bound) : end
            ]
            columns = columns[upper_bounds[columns] >= lower_bound]
            for column_start in range(0, len(columns), _COLUMN_BATCH_SIZE):
                block = columns[column_start : column_start + _COLUMN_BATCH_SIZE]
                yield rows[upper_bounds[rows] >= min_overlaps[block[0]]], block


class _SuffixIndex:
    """Index of set suffixes, with sorted keys for exact counts and bitmaps for fast pruning."""

    def __init__(self, suffixes: pa.ListArray):
        self.lengths = suffixes.value_lengths().to_numpy().astype(np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._items = suffixes.flatten().to_numpy()
        set_indices = np.repeat(np.arange(len(suffixes)), self.lengths)
        self._keys = set_indices << 32 | self._items
        words = np.zeros(_MAX_BITMAP_WORDS * len(suffixes), dtype=np.uint64)
        bits = np.uint64(1) << (self._items & 63).astype(np.uint64)
        np.bitwise_or.at(
            words,
            set_indices * _MAX_BITMAP_WORDS + (self._items >> 6) % _MAX_BITMAP_WORDS,
            bits,
        )
        self._bitmaps = [words.reshape(-1, _MAX_BITMAP_WORDS).T.copy()]
        while len(self._bitmaps[0]) > 1:
            self._bitmaps.insert(0, np.bitwise_or(*np.split(self._bitmaps[0], 2)))

    def candidates(
        self, rows: np.ndarray, columns: np.ndarray, min_overlaps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that may reach the required overlap.

        The Hamming distance of two bitmaps is a lower bound on the number of differing items.
        Longer suffixes use wider bitmaps, because saturated bitmaps cannot prune anything.
        """
        min_words = _BITS_PER_ITEM * self.lengths[rows].max() / 64
        bitmap = next(
            (level for level in self._bitmaps if len(level) >= min_words),
            self._bitmaps[-1],
        )
        distances = np.zeros((len(rows), len(columns)), dtype=np.int16)
        for word in bitmap:
            distances += np.bitwise_count(word[rows, None] ^ word[columns])
        row_slack, column_slack = (
            self.lengths[idx] - 2 * min_overlaps[idx] for idx in (rows, columns)
        )
        # Clip the slack to fit in int16; at the upper limit it already allows every bit to differ.
        row_bits, column_bits = (
            np.ceil(slack)
            .clip(-64 * _MAX_BITMAP_WORDS, 128 * _MAX_BITMAP_WORDS)
            .astype(np.int16)
            for slack in (row_slack, column_slack)
        )
        candidate_indices = np.flatnonzero(distances - column_bits <= row_bits[:, None])
        i, j = np.divmod(candidate_indices, len(columns))
        within_bound = distances[i, j] <= row_slack[i] + column_slack[j]
        return rows[i[within_bound]], columns[j[within_bound]]

    def count_shared(
        self, a: np.ndarray, b: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the pairs and their intersection sizes, in chunks with bounded lookup counts."""
        if not len(a):
            return
        chunk_ids = np.cumsum(self.lengths[a]) // _LOOKUP_BATCH_SIZE
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)), len(a)]
        ):
            left, right = a[start:end], b[start:end]
            lengths = self.lengths[left]
            offsets = np.cumsum(lengths) - lengths
            item_indices = np.repeat(self._starts[left] - offsets, lengths) + np.arange(
                lengths.sum()
            )
            lookup_keys = np.repeat(right << 32, lengths) | self._items[item_indices]
            is_match = (
                self._keys.take(np.searchsorted(self._keys, lookup_keys), mode="clip")
                == lookup_keys
            )
            yield left, right, np.add.reduceat(is_match, offsets, dtype=np.int64)
