"""Helpers for processing text with numpy inside Spark tasks, in memory-bounded batches."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

# Intermediate arrays take dozens of bytes per character, so cap the text processed at once.
SLICE_SIZE = 1 << 18

_WORD_END = re.compile(r"(?<=\S)[ \t\n\r]")
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(
    spark: SparkSession, batch_bytes: int = 4_000_000
) -> None:
    """Set a small Arrow batch size for the session, unless one is already configured.

    A task holds several off-heap copies of each batch, and Spark's default lets a batch of
    documents grow to tens of megabytes. Batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, batch_bytes)


def slice_by_size(sizes: np.ndarray, limit: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield row slices whose total size is at most ``limit``; oversized rows get their own slice."""
    ends = np.cumsum(sizes.astype(np.int64) + 1)
    start = 0
    while start < len(ends):
        start_offset = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, start_offset + limit, "right")))
        yield slice(start, stop)
        start = stop


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert to Python strings, mapping nulls to "" and invalid UTF-8 to replacement characters."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode("utf-8", "replace") if text else "" for text in encoded]


def iter_text_slices(
    texts: pa.Array, limit: int = SLICE_SIZE
) -> Iterator[tuple[slice, list[str]]]:
    """Yield the row range and strings of each size-bounded slice of an Arrow column."""
    for rows in slice_by_size(byte_sizes(texts), limit):
        yield rows, to_python_strings(texts[rows])
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def iter_block_slices(length: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``SLICE_SIZE`` that cover ``range(length)``."""
    for start in range(0, length, SLICE_SIZE):
        yield slice(start, min(start + SLICE_SIZE, length))


def pieces(
    texts: list[str], limit: int = SLICE_SIZE, boundary_pattern: re.Pattern = _WORD_END
) -> Iterator[list[str]]:
    """Split a slice that holds a single long text into chunks; yield other slices unchanged.

    Chunks end at a ``boundary_pattern`` match, by default the end of a word, so word-level
    processing gives the same result as on the whole text.
    """
    if len(texts) != 1:
        yield texts
        return
    text, start = texts[0], 0
    while boundary := boundary_pattern.search(text, start + limit):
        yield [text[start : boundary.start()]]
        start = boundary.start()
    yield [text[start:]]


def make_text_udf(
    batch_fn: Callable[[list[str]], pa.Array], return_type: str, limit: int = SLICE_SIZE
) -> Callable[[Column], Column]:
    """Build an Arrow UDF from a function that takes a list of texts and returns one value each."""

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [batch_fn(strings) for _, strings in iter_text_slices(texts, limit)]
        )

    return arrow_udf(apply, return_type)


def to_code_points(
    texts: list[str], terminator: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points of all texts, each followed by ``terminator``, and the text offsets."""
    joined = terminator.join(texts) + terminator
    lengths = [len(text) + len(terminator) for text in texts]
    return np.frombuffer(joined.encode("utf-32-le"), np.uint32), lengths_to_offsets(
        lengths
    )


def character_windows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield :func:`to_code_points` output in bounded windows, with a space after each text.

    Each window includes one character of context on either side, which the offsets exclude.
    """
    joined = " ".join(["", *texts, " "])
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    for block in iter_block_slices(offsets[-1]):
        window, _ = to_code_points([joined[block.start : block.stop + 2]])
        yield window, offsets.clip(block.start, block.stop) - block.start


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def unpack_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of an Arrow list column, treating null lists as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths)


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow array of the byte strings ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def unpack_binary_array(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow array; the inverse of :func:`to_binary_array`."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]
