"""Exact token counts, with long documents distributed across tasks.

A long text is split into overlapping chunks that are encoded independently. Adjacent chunks are
spliced at the token spanning their boundary, provided both place it at the same offsets. The
result is exact because:

- The token is far enough from the ends of both chunks that the surrounding words are
  pre-tokenized as in the full text.
- A token sequence is a word's encoding if and only if each adjacent pair is compatible, and every
  adjacent pair in the spliced sequence is also adjacent in the encoding of one chunk.

Adjacent chunks can only disagree inside a word longer than the overlap. Such a text is retried
with a larger overlap, which is guaranteed to succeed once the overlap spans the word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    count,
    expr,
    inline,
    lag,
    lit,
    make_valid_utf8,
    octet_length,
)

from aislewise.llm.batches import (
    byte_sizes,
    lengths_to_offsets,
    slice_by_size,
    make_text_udf,
)
from aislewise.llm.bpe import ENCODING_SLICE, ByteBpe
from aislewise.llm.documents import digest, select_id_and_text
from aislewise.operators.columns import union_all
from aislewise.operators.joins import join_lookup, join_stored_lookup
from aislewise.storage.scratch import materialize

_OVERLAP_GROWTH_FACTOR = 8
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SPLICE_COLUMNS = ("n_tokens", "head_start", "head_end", "tail_start", "tail_end")


def count_tokens(
    docs: DataFrame,
    tokenizer: ByteBpe,
    chunk_bytes: int = 1 << 15,
    overlap_bytes: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``n_chunks`` and ``overlap_bytes``.

    The last two describe how the text was chunked. Texts of at most ``chunk_bytes`` are encoded
    without a shuffle or overlap. The overlap is raised to the minimum needed for exact counts, and
    the chunk size to at least twice the overlap. Duplicate long texts are encoded once. Every row
    gets a result, including duplicates and null ids; null or empty text has zero bytes and tokens.
    """
    texts = select_id_and_text(docs).withColumn(
        "n_bytes", octet_length("text").cast("long")
    )
    is_long = col("n_bytes") > chunk_bytes
    count_udf = make_text_udf(
        lambda batch: pa.array(tokenizer.count(batch)), "long", ENCODING_SLICE
    )
    short_counts = texts.filter(~is_long).select(
        "doc_id",
        "n_bytes",
        count_udf(col("text")).alias("n_tokens"),
        lit(1).alias("n_chunks"),
        lit(0).alias("overlap_bytes"),
    )

    long_texts = pending = texts.filter(is_long).withColumn("digest", digest("text"))
    overlap = max(
        overlap_bytes, int(tokenizer.token_lengths.max()) + tokenizer.context_bytes + 4
    )
    aligned_counts = []
    while True:
        chunks = _split_into_chunks(pending, max(chunk_bytes, 2 * overlap), overlap)
        attempt = materialize(_merge_chunk_counts(_tokenize_chunks(chunks, tokenizer)))
        aligned_counts.append(
            attempt.filter("aligned").withColumn("overlap_bytes", lit(overlap))
        )
        misaligned = attempt.filter("NOT aligned").select("digest")
        if misaligned.isEmpty():
            break
        pending = join_lookup(long_texts, misaligned, ["digest"], "left_semi")
        overlap *= _OVERLAP_GROWTH_FACTOR
    long_counts = join_stored_lookup(
        long_texts.drop("text"), union_all(*aligned_counts), ["digest"], "inner"
    )
    return short_counts.unionByName(long_counts.select(short_counts.columns))


def _split_into_chunks(texts: DataFrame, size: int, overlap: int) -> DataFrame:
    """Split texts into chunks covering bytes ``start`` to ``end``, null for the last ``end``.

    ``content`` includes the overlap and begins at byte ``offset``.
    """
    chunks_sql = f"""
        transform(sequence(0L, length(data) - 1, {size}L), start -> named_struct(
            'start', start,
            'end', if(start + {size} < length(data), start + {size}, null),
            'offset', greatest(start - {overlap}, 0),
            'content', substring(
                data,
                int(greatest(start - {overlap}, 0) + 1),
                int(least(least(start, {overlap}) + {size + overlap}, length(data))))))
    """
    utf8_texts = texts.select(
        "digest", make_valid_utf8("text").cast("binary").alias("data")
    )
    # The deduplication shuffle also distributes the chunks of one text across tasks.
    return utf8_texts.select("digest", inline(expr(chunks_sql))).distinct()


def _tokenize_chunks(chunks: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return each chunk's token count and the offsets of the tokens spanning its start and end."""

    def find_splice_points(chunk: dict, token_ids: np.ndarray) -> tuple[int, ...]:
        skipped_bytes = len(chunk["content"]) - len(
            chunk["content"].lstrip(_CONTINUATION_BYTES)
        )
        token_offsets = (
            chunk["offset"]
            + skipped_bytes
            + lengths_to_offsets(tokenizer.token_lengths[token_ids])
        )
        head = np.searchsorted(token_offsets, chunk["start"], "right") - 1
        if chunk["end"] is None:
            return len(token_ids) - head, *token_offsets[head : head + 2], -1, -1
        tail = np.searchsorted(token_offsets, chunk["end"], "right") - 1
        return (
            tail - head,
            *token_offsets[head : head + 2],
            *token_offsets[tail : tail + 2],
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                byte_sizes(batch["content"]), ENCODING_SLICE
            ):
                rows = batch[row_slice].to_pylist()
                # The only possible invalid UTF-8 is a character truncated at either end.
                token_ids = tokenizer.encode(
                    [chunk["content"].decode(errors="ignore") for chunk in rows]
                )
                splice_points = np.array(
                    [
                        *map(
                            find_splice_points,
                            rows,
                            (x.values.to_numpy() for x in token_ids),
                        )
                    ]
                )
                key_columns = {
                    name: batch[name][row_slice] for name in ("digest", "start")
                }
                yield pa.record_batch(
                    key_columns
                    | dict(zip(_SPLICE_COLUMNS, splice_points.T, strict=True))
                )

    numeric_fields = ", ".join(f"{name} long" for name in ("start", *_SPLICE_COLUMNS))
    return chunks.mapInArrow(encode_batches, f"digest binary, {numeric_fields}")


def _merge_chunk_counts(chunk_counts: DataFrame) -> DataFrame:
    """Sum ``n_tokens`` per text. The total is exact if all adjacent chunks are ``aligned``."""
    window = Window.partitionBy("digest").orderBy("start")
    head = array("head_start", "head_end")
    tail = array("tail_start", "tail_end")
    matches_previous = coalesce(lag(tail).over(window) == head, lit(True))
    return (
        chunk_counts.withColumn("agrees", matches_previous)
        .groupBy("digest")
        .agg(
            F.sum("n_tokens").alias("n_tokens"),
            count("*").alias("n_chunks"),
            bool_and("agrees").alias("aligned"),
        )
    )
