"""Word feature hashing, computed in NumPy one slice of documents at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from aislewise.llm.batches import (
    SLICE_SIZE,
    to_code_points,
    lengths_to_offsets,
    pieces,
    splitmix64,
    slice_by_size,
    sorted_distinct,
)

# Base of the rolling hash. Any odd number works, since it is invertible modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_BLOCK_CELLS = 1 << 20
# Matches the start or end of an alphanumeric or whitespace run.
_RUN_BORDER = re.compile(r"(?<=[^\W_])[\W_]|(?<=[\W_])[^\W_]|(?<=\s)\S|(?<=\S)\s")


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A binary CSR matrix; row ``i`` has ones in ``columns[offsets[i]:offsets[i + 1]]``."""

    columns: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        sums = np.zeros(len(self))
        for rows, block in self._blocks():
            sums[rows] = segment_sums(weights.take(block.columns), block.offsets)
        return sums

    def column_sums(self, row_weights: np.ndarray, width: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        sums = np.zeros(width)
        for rows, block in self._blocks():
            sums += np.bincount(
                block.columns, np.repeat(row_weights[rows], block.sizes), width
            )
        return sums

    def only_columns(self, selected: np.ndarray, width: int) -> SparseBinaryMatrix:
        """Return the submatrix of the ``selected`` columns, reindexed from zero."""
        index_map = np.full(width, -1, np.int32)
        index_map[selected] = np.arange(len(selected))
        columns = [index_map[:0]]
        sizes = np.zeros(len(self), np.int64)
        for rows, block in self._blocks():
            reindexed = index_map.take(block.columns)
            valid_idx = np.flatnonzero(reindexed >= 0)
            columns.append(reindexed[valid_idx])
            sizes[rows] = np.diff(np.searchsorted(valid_idx, block.offsets))
        return SparseBinaryMatrix(np.concatenate(columns), lengths_to_offsets(sizes))

    def _blocks(self) -> Iterator[tuple[slice, SparseBinaryMatrix]]:
        """Yield blocks of consecutive rows, to keep temporary arrays small."""
        for rows in slice_by_size(self.sizes, _BLOCK_CELLS):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, SparseBinaryMatrix(
                self.columns[offsets[0] : offsets[-1]], offsets - offsets[0]
            )


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum ``values[offsets[i]:offsets[i + 1]]`` for each ``i``, in double precision."""
    non_empty = np.flatnonzero(np.diff(offsets))
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=np.float64)
    return sums


def classify_code_points(code_points: np.ndarray, predicate: np.ufunc) -> np.ndarray:
    """Apply a predicate such as ``np.strings.isalpha`` to code points using a lookup table."""
    all_code_points = np.arange(int(code_points.max(initial=0)) + 1, dtype=np.uint32)
    return predicate(all_code_points.view("U1")).take(code_points)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end index of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


class _SpanHasher:
    """Rolling hash of arbitrary text spans via prefix sums. For features, not equality checks."""

    def __init__(self) -> None:
        self._sums = self._inverse_powers = np.empty(0, np.uint64)

    def prepare(self, code_points: np.ndarray) -> None:
        self._sums = np.full(len(code_points) + 1, _BASE, np.uint64)
        self._sums[0], terms = 0, self._sums[1:]
        np.cumprod(terms, out=terms)
        terms *= code_points
        np.cumsum(terms, out=terms)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash spans of the prepared text. Spans must be sorted by start offset."""
        if len(starts) and starts[-1] >= len(self._inverse_powers):
            inverse = pow(_BASE, -1, 1 << 64)
            self._inverse_powers = np.cumprod(
                np.full(2 * starts[-1] + 1, inverse, np.uint64)
            )
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]


class WordFeatureHasher:
    """Hashes the words of each text into a binary feature vector with ``2 ** bits`` buckets.

    A word is an alphanumeric run. Word prefixes of the lengths in ``stems`` are also features, so
    that models generalize across inflected forms, as are runs of punctuation and symbols. Texts
    are lowercased first unless ``keep_case`` is set.
    """

    def __init__(self, bits: int, stems: Sequence[int] = (), keep_case: bool = False):
        self.bits = bits
        self.width = 1 << bits
        self._stems = tuple(stems)
        self._keep_case = keep_case
        self._hash = _SpanHasher()

    def __call__(self, texts: list[str]) -> SparseBinaryMatrix:
        flat_indices = np.empty(0, np.int64)
        for chunks in pieces(texts):
            normalised = chunks if self._keep_case else [*map(str.lower, chunks)]
            for subchunks in pieces(normalised, 2 * SLICE_SIZE, _RUN_BORDER):
                flat_indices = sorted_distinct(
                    np.concatenate([flat_indices, *self._cells(subchunks)])
                )
        offsets = np.searchsorted(flat_indices, np.arange(len(texts) + 1) << self.bits)
        return SparseBinaryMatrix(
            (flat_indices & (self.width - 1)).astype(np.int32), offsets
        )

    def _cells(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Yield arrays of flat indices, ``row * width + bucket``, one per feature occurrence."""
        code_points, offsets = to_code_points(texts, " ")
        is_alnum = classify_code_points(code_points, np.strings.isalnum)
        is_symbol = ~is_alnum & ~classify_code_points(code_points, np.strings.isspace)
        self._hash.prepare(code_points)

        def get_row_bases(starts: np.ndarray) -> np.ndarray:
            spans_per_row = np.diff(np.searchsorted(starts, offsets))
            return np.repeat(np.arange(len(texts)) << self.bits, spans_per_row)

        def hash_to_buckets(
            starts: np.ndarray, ends: np.ndarray, seed: int = 0
        ) -> np.ndarray:
            hashes = splitmix64(self._hash(starts, ends) + np.uint64(seed))
            return (hashes >> np.uint64(64 - self.bits)).view(np.int64)

        starts, ends = find_true_runs(is_alnum)
        row_bases = get_row_bases(starts)
        yield row_bases + hash_to_buckets(starts, ends)
        for length in self._stems:
            eligible = np.flatnonzero(ends - starts >= length)
            yield row_bases[eligible] + hash_to_buckets(
                starts[eligible], starts[eligible] + length, length
            )
        starts, ends = find_true_runs(is_symbol)
        yield get_row_bases(starts) + hash_to_buckets(starts, ends)
