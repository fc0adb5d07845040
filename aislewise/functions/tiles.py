"""Executor-side helpers for aggregating counts in square tiles of a large sparse matrix."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa

TILE_SIZE = 2048
STRIP_SCHEMA = (
    "first_row bigint, first_column bigint, cells array<int>, counts array<bigint>"
)
MATRIX_SCHEMA = "node bigint, neighbours array<bigint>, weights array<bigint>"

_STRIP_ROWS = 128
_STRIP_CELLS = _STRIP_ROWS * TILE_SIZE
_INCREMENT_BATCH_SIZE = 1 << 18

# Row-major cell indices and their values.
Cells = tuple[np.ndarray, np.ndarray]


def count_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Increment each cell of ``rows`` x ``columns`` and yield each tile as sparse row strips.

    The input must be sorted by tile, i.e. by ``row_block`` and ``column_block``.
    """
    for (row_block, column_block), tile_batches in groupby(
        _split_by_tile(batches), key=_get_tile_index
    ):
        increments = chain.from_iterable(map(_iter_outer_products, tile_batches))
        strip_ids, cells, counts = _split_into_segments(
            _sum_by_cell(increments, TILE_SIZE**2), _STRIP_CELLS
        )
        yield pa.record_batch(
            {
                "first_row": row_block * TILE_SIZE + strip_ids * _STRIP_ROWS,
                "first_column": np.full(len(strip_ids), column_block * TILE_SIZE),
                "cells": cells.cast(pa.list_(pa.int32())),
                "counts": counts,
            }
        )


def add_strips(
    corner: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Incrementally sum one strip's partial counts from all tasks and yield its matrix rows."""
    first_row, first_column = (scalar.as_py() for scalar in corner)
    partial_counts = (
        (batch["cells"].flatten().to_numpy(), batch["counts"].flatten().to_numpy())
        for batch in batches
    )
    rows, columns, weights = _split_into_segments(
        _sum_by_cell(partial_counts, _STRIP_CELLS), TILE_SIZE, first_column
    )
    yield pa.record_batch(
        {"node": first_row + rows, "neighbours": columns, "weights": weights}
    )


def _get_tile_index(part: pa.RecordBatch) -> tuple[int, int]:
    return part["row_block"][0].as_py(), part["column_block"][0].as_py()


def _split_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_blocks, column_blocks = (
            batch[name].to_numpy() for name in ("row_block", "column_block")
        )
        starts = np.flatnonzero(
            np.diff(row_blocks, prepend=-1) | np.diff(column_blocks, prepend=-1)
        )
        for start, end in pairwise([*starts, batch.num_rows]):
            yield batch.slice(start, end - start)


def _iter_outer_products(part: pa.RecordBatch) -> Iterator[Cells]:
    """Yield a count of 1 for each cell in each record's ``rows`` x ``columns``, in bounded chunks."""
    heights, widths = (
        part[name].value_lengths().to_numpy() for name in ("rows", "columns")
    )
    rows, columns = (part[name].flatten().to_numpy() for name in ("rows", "columns"))
    row_widths = np.repeat(widths, heights)
    column_offsets = np.repeat(np.cumsum(widths) - widths, heights)
    cumulative_cells = np.cumsum(row_widths)
    chunk_starts = np.searchsorted(
        cumulative_cells, np.arange(0, cumulative_cells[-1], _INCREMENT_BATCH_SIZE)
    )
    for start, end in pairwise([*chunk_starts, len(cumulative_cells)]):
        chunk_widths = row_widths[start:end]
        shift = column_offsets[start:end] - (np.cumsum(chunk_widths) - chunk_widths)
        column_indices = np.repeat(shift, chunk_widths) + np.arange(chunk_widths.sum())
        cells = (
            np.repeat(rows[start:end].astype(np.int64) * TILE_SIZE, chunk_widths)
            + columns[column_indices]
        )
        yield cells, np.ones_like(cells)


def _sum_by_cell(chunks: Iterator[Cells], n_cells: int) -> Cells:
    """Return totals in cell order, by sorting for small inputs and with a dense array otherwise."""
    buffered, n_buffered = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        n_buffered += len(chunk[0])
        if n_buffered * 16 > n_cells:
            dense = np.zeros(n_cells, dtype=np.int64)
            for cells, counts in chain(buffered, chunks):
                np.add.at(dense, cells, counts)
            nonzero_cells = np.flatnonzero(dense != 0)
            return nonzero_cells, dense[nonzero_cells]
    cells, counts = map(np.concatenate, zip(*buffered))
    nonzero_cells, inverse = np.unique(cells, return_inverse=True)
    return nonzero_cells.astype(np.int64), np.bincount(inverse, counts).astype(np.int64)


def _split_into_segments(
    totals: Cells, segment_length: int, base_index: int = 0
) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
    """Return each non-empty segment's id, cell positions (offset by ``base_index``) and values."""
    segment_ids, positions = np.divmod(totals[0], segment_length)
    starts = np.flatnonzero(np.diff(segment_ids, prepend=-1))
    offsets = np.append(starts, len(segment_ids)).astype(np.int32)
    list_arrays = (
        pa.ListArray.from_arrays(offsets, values)
        for values in (base_index + positions, totals[1])
    )
    return segment_ids[starts], *list_arrays
