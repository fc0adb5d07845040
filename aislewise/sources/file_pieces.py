"""Split large order files at record boundaries, so that one file does not cause a straggler task.

A chunk is a row with the same columns as a whole file. Every chunk after the first starts with a
copy of the file's header, and ``skipped_records`` counts the data records in earlier chunks. Splits
follow the parser's quoting rules, so records, positions and rejections match the unsplit file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    encode,
    last,
    least,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_extract,
    regexp_substr,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
)

from aislewise.operators.joins import join_lookup
from aislewise.operators.sizing import estimate_size_bytes, estimate_partition_count
from aislewise.schemas import ORDER_FILES
from aislewise.sources.order_files import RECORD_PATTERN
from aislewise.storage.files import escape_glob
from aislewise.storage.scratch import materialize

CHUNK_BYTES = 32 << 20

_CHUNK_SCHEMA = (
    "file_name string, landed_at timestamp_ntz, content binary, skipped_records bigint"
)
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
# Fields as the parser reads them: a complete field closes its quote, a partial one may not.
_COMPLETE_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,\n]*+'
_PARTIAL_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"?+)?+[^,\n]*+'
_COMPLETE_RECORD_PATTERN = (
    rf"{_COMPLETE_FIELD_PATTERN}(?:,{_COMPLETE_FIELD_PATTERN})*+\n"
)
_PARTIAL_RECORD_PATTERN = (
    rf"(?!\r?\n|\z){_PARTIAL_FIELD_PATTERN}(?:,{_PARTIAL_FIELD_PATTERN})*+"
)


def split_large_files(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split archived files larger than ``chunk_bytes`` into chunks and repartition the chunks.

    Finding them takes a second scan, which is skipped if the whole archive fits in one chunk.
    """
    if estimate_size_bytes(files) <= chunk_bytes:
        return files

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, content in enumerate(batch["content"]):
                metadata = batch.slice(index, 1).drop_columns("content")
                for chunk, skipped_records in _iter_chunks(
                    content.as_py(), chunk_bytes
                ):
                    row = metadata.append_column("content", pa.array([chunk]))
                    yield row.append_column(
                        "skipped_records", pa.array([skipped_records], pa.int64())
                    )

    files = files.select(ORDER_FILES.names)
    is_large = length("content") > chunk_bytes
    chunks = (
        files.filter(is_large)
        .mapInArrow(split_into_chunks, _CHUNK_SCHEMA)
        .repartition(estimate_partition_count(files))
    )
    return files.filter(~is_large).unionByName(chunks, allowMissingColumns=True)


def read_in_chunks(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Read the file at each ``path`` in chunks, without loading a whole file in any one task.

    Spark splits the files into blocks of lines. Each block is analyzed twice: assuming it starts at
    a record boundary, and assuming it starts inside a quoted field. A pass over these statistics
    resolves which case applies. If a block starts inside quotes, its leading partial record is
    appended to the previous chunk.
    """
    text = decode("content", "ISO-8859-1")
    block_stats = {
        "plain": _analyze_block(text),
        "quoted": _analyze_block(concat(lit('"'), text)),
    }
    blocks = materialize(_read_line_blocks(files, chunk_bytes).withColumns(block_stats))
    assigned_blocks = join_lookup(
        blocks.select("uri", "place", "content"),
        _assign_blocks_to_chunks(blocks.drop("content"), files),
        ["uri", "place"],
    )
    parts = assigned_blocks.selectExpr(
        "file_name",
        "landed_at",
        "place",
        "stack(2, earlier_piece, substring(content, 1, head_bytes),"
        " records_before, concat(mark, substring(content, head_bytes + 1, size - head_bytes)))"
        " AS (piece, part)",
    )
    sorted_parts = sort_array(collect_list(struct("place", "part")))["part"]
    chunks = (
        parts.filter(length("part") > 0)
        .groupBy("file_name", "landed_at", "piece")
        .agg(
            aggregate(sorted_parts, lit(b""), lambda acc, x: concat(acc, x)).alias(
                "content"
            )
        )
    )
    header = encode(regexp_extract(text, RECORD_PATTERN, 0), "ISO-8859-1")
    headers = chunks.filter("piece = 0").select("file_name", header.alias("header"))
    needs_header = col("piece") > 0
    with_header = concat("header", lit(b"\r\n"), "content")
    return join_lookup(chunks, materialize(headers), ["file_name"]).select(
        "file_name",
        "landed_at",
        when(needs_header, with_header).otherwise(col("content")).alias("content"),
        when(needs_header, col("piece") - 1).alias("skipped_records"),
    )


def _iter_chunks(
    content: bytes, chunk_bytes: int
) -> Iterator[tuple[bytes, int | None]]:
    prefix, start, skipped_records = b"", 0, None
    for position, record in enumerate(re.finditer(RECORD_PATTERN.encode(), content)):
        if position == 0:
            header = record[0] + b"\r\n"
        elif record.start() - start >= chunk_bytes:
            yield prefix + content[start : record.start()], skipped_records
            prefix = header
            start = record.start()
            skipped_records = position - 1
    yield prefix + content[start:], skipped_records


def _read_line_blocks(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Read blocks of whole lines as ``content``, with ``size``, ``uri`` and sort key ``place``."""
    paths = [escape_glob(row.path) for row in files.select("path").collect()]
    lines = files.sparkSession.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        concat(col("value").cast("binary"), lit(b"\n")).alias("text"),
    )

    def group_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block_ids = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // chunk_bytes
            )
            table = pa.table(batch).append_column("run", pa.array(block_ids))
            groups = table.group_by(["uri", "split", "run"], use_threads=False)
            blocks = groups.aggregate([("line", "min"), ("text", "list")])
            content = pc.binary_join(
                blocks["text_list"], pa.scalar(b"", batch["text"].type)
            )
            metadata = blocks.select(["uri", "split", "line_min"])
            yield from metadata.append_column("content", content).to_batches()

    blocks = lines.mapInArrow(
        group_lines, "uri string, split bigint, line_min bigint, content binary"
    )
    sort_key = array("split", "line_min").alias("place")
    return blocks.select("uri", sort_key, length("content").alias("size"), "content")


def _analyze_block(text: Column) -> Column:
    return struct(
        (~text.rlike(rf"\A(?:{_COMPLETE_RECORD_PATTERN})*+\z")).alias("ends_open"),
        regexp_count(text, lit(_PARTIAL_RECORD_PATTERN)).alias("n_records"),
        length(regexp_substr(text, lit(rf"\A{_COMPLETE_RECORD_PATTERN}"))).alias(
            "first_record_bytes"
        ),
    )


def _assign_blocks_to_chunks(block_stats: DataFrame, files: DataFrame) -> DataFrame:
    """Assign each block's first ``head_bytes`` to ``earlier_piece`` and the rest to its own chunk.

    A chunk is identified by ``records_before``, the number of records that precede it.
    """
    file_window = Window.partitionBy("uri")
    preceding_window = file_window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    plain_ends_open = col("plain.ends_open")
    quoted_ends_open = col("quoted.ends_open")
    # Each block either resets the open-quote state to a known value, preserves it, or toggles it.
    toggle_parity = (
        count_if(plain_ends_open & ~quoted_ends_open).over(preceding_window) % 2 == 1
    )
    last_known_state = last(
        when(plain_ends_open == quoted_ends_open, plain_ends_open != col("reversed")),
        True,
    )
    starts_in_quotes = col("inside")
    records_started = when(starts_in_quotes, col("quoted.n_records") - 1).otherwise(
        col("plain.n_records")
    )

    # Reading by lines drops a leading byte order mark and adds a final newline if it was missing.
    missing_bytes = col("length") - F.sum("size").over(file_window)
    is_first, is_last = (
        col("place") == agg_fn("place").over(file_window) for agg_fn in (F.min, F.max)
    )
    corrections = {
        "mark": when(is_first & (missing_bytes > 1), lit(_BYTE_ORDER_MARK)).otherwise(
            lit(b"")
        ),
        "size": col("size") - (is_last & missing_bytes.isin(-1, 2)).cast("int"),
    }
    head_bytes = least(col("quoted.first_record_bytes") - 1, "size")
    previous_chunk = F.max(when(records_started > 0, col("records_before"))).over(
        preceding_window
    )
    path = url_decode(replace("uri", lit("+"), lit("%2B")))
    return (
        block_stats.join(
            files, _strip_empty_host(path) == _strip_empty_host(col("path"))
        )
        .withColumn("reversed", toggle_parity)
        .withColumn(
            "inside",
            coalesce(last_known_state.over(preceding_window), lit(False))
            != col("reversed"),
        )
        .withColumn(
            "records_before",
            coalesce(F.sum(records_started).over(preceding_window), lit(0)),
        )
        .withColumns({"earlier_piece": previous_chunk, **corrections})
        .withColumn("head_bytes", when(starts_in_quotes, head_bytes).otherwise(0))
    )


def _strip_empty_host(path: Column) -> Column:
    return replace(path, lit(":///"), lit(":/"))
