"""Surrogate key generation without a database sequence or a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from aislewise.operators.columns import union_all
from aislewise.operators.joins import join_stored_lookup
from aislewise.operators.sizing import estimate_partition_count
from aislewise.storage.scratch import materialize

# Unique keys are ranked within ranges of 2**16 values, or 2**23 if that gives too many ranges.
_RANGE_BITS = (16, 23)
# Maximum number of range offsets to collect and broadcast; enough for four trillion dense keys.
MAX_KEY_RANGES = 500_000
# monotonically_increasing_id stores the partition ID above this many low-order bits.
_PARTITION_BITS = 33


def with_monotonic_keys(df: DataFrame, key: str, start: int) -> DataFrame:
    """Add monotonically increasing keys in row order, beginning at ``start``.

    Each partition reserves billions of values, so use these keys for intermediate results only.
    """
    return df.withColumn(key, monotonically_increasing_id() + start)


def with_compact_keys(df: DataFrame, key: str, start: int) -> DataFrame:
    """Add unique, unordered keys beginning at ``start``, without a shuffle or an extra pass.

    Keys are assigned round-robin across partitions, so gaps occur only when partition sizes differ.
    """
    n_partitions = estimate_partition_count(df)
    partition_id = shiftright(key, _PARTITION_BITS)
    row_in_partition = col(key) % (1 << _PARTITION_BITS)
    keyed_df = with_monotonic_keys(df.coalesce(n_partitions), key, 0)
    return keyed_df.withColumn(
        key, row_in_partition * n_partitions + partition_id + start
    )


def union_with_consecutive_keys(
    dfs: Sequence[DataFrame], key: str, start: int
) -> DataFrame:
    """Union ``dfs`` and add the keys ``start``, ``start + 1``, ... in no particular order.

    Each input must be a scan of whole Parquet files. A key is the row's index in its file plus the
    row count of all preceding files, so it is deterministic across tasks and repeated reads.
    """
    metadata_columns = (
        "_metadata.file_path AS file",
        "_metadata.row_index AS row_in_file",
    )
    union_df = union_all(*(df.selectExpr("*", *metadata_columns) for df in dfs))
    file_counts = union_df.groupBy("file").count().toArrow().sort_by("file")
    n_rows = file_counts["count"].to_numpy()
    offsets = pa.table(
        {"file": file_counts["file"], "file_start": start + np.cumsum(n_rows) - n_rows}
    )
    return (
        join_stored_lookup(
            union_df, union_df.sparkSession.createDataFrame(offsets), ["file"], "inner"
        )
        .withColumn(key, col("file_start") + col("row_in_file"))
        .drop("row_in_file", *offsets.column_names)
    )


def with_consecutive_keys(
    df: DataFrame, key: str, start: int, order_key: str
) -> DataFrame:
    """Add the keys ``start``, ``start + 1``, ... ordered by a unique, non-null bigint column.

    A single-column scan counts the rows in each range of ``order_key``. If the ranges have no gaps,
    as with keys from :func:`union_with_consecutive_keys`, the new key is computed arithmetically
    and no rows are shuffled.
    """
    for bits in _RANGE_BITS:
        range_stats = (
            _count_rows_per_range(df, order_key, bits)
            .limit(MAX_KEY_RANGES + 1)
            .toArrow()
        )
        if range_stats.num_rows <= MAX_KEY_RANGES:
            return _rank_within_ranges(df, key, start, order_key, bits, range_stats)
    return with_row_numbers(df, key, start, [order_key])


def with_row_numbers(
    df: DataFrame, key: str, start: int, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add the keys ``start``, ``start + 1``, ... in the given sort order.

    The sorted rows are materialized first, because a sort resamples its range boundaries each run.
    """
    sorted_df = materialize(
        with_monotonic_keys(df.orderBy(*order_by), "sort_position", 0)
    )
    range_stats = _count_rows_per_range(
        sorted_df, "sort_position", _PARTITION_BITS
    ).toArrow()
    numbered_df = _rank_within_ranges(
        sorted_df, key, start, "sort_position", _PARTITION_BITS, range_stats
    )
    return numbered_df.drop("sort_position")


def summarize_keys(df: DataFrame, key: str, *counter_columns: str) -> DataFrame:
    """Return one row with ``n_rows``, the distinct non-null count ``n_keys`` and the ``lowest`` key.

    ``highest`` is a struct with the maxima of the key and any ``counter_columns``. The distinct
    count is exact, but adjacent keys are shuffled as 64-bit bitmaps rather than as individual rows.
    """
    max_exprs = [f"max({name}) AS {name}" for name in (key, *counter_columns)]
    partial_stats = df.groupBy(shiftright(key, 6)).agg(
        expr("count(*) AS n_rows"),
        expr(f"bit_count(bit_or(shiftleft(1L, CAST({key} & 63 AS INT)))) AS n_keys"),
        expr(f"min({key}) AS lowest"),
        *map(expr, max_exprs),
    )
    return partial_stats.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_keys), 0) AS n_keys",
        "min(lowest) AS lowest",
        f"struct({', '.join(max_exprs)}) AS highest",
    )


def _count_rows_per_range(df: DataFrame, order_key: str, bits: int) -> DataFrame:
    return df.groupBy(shiftright(order_key, bits).alias("span")).agg(
        F.min(order_key).alias("lowest"),
        F.max(order_key).alias("highest"),
        count("*").alias("n_rows"),
    )


def _rank_within_ranges(
    df: DataFrame,
    key: str,
    start: int,
    order_key: str,
    bits: int,
    range_stats: pa.Table,
) -> DataFrame:
    range_ids, min_keys, max_keys, n_rows = (
        column.to_numpy() for column in range_stats.sort_by("span").columns
    )
    offsets = pa.table(
        {
            "span": range_ids,
            "span_lowest": min_keys,
            "span_start": start + np.cumsum(n_rows) - n_rows,
        }
    )
    if np.array_equal(max_keys - min_keys + 1, n_rows):
        row_in_range = col(order_key) - col("span_lowest")
    else:
        row_in_range = (
            row_number().over(Window.partitionBy("span").orderBy(order_key)) - 1
        )
    return (
        df.withColumn("span", shiftright(order_key, bits))
        .join(broadcast(df.sparkSession.createDataFrame(offsets)), "span")
        .withColumn(key, col("span_start") + row_in_range)
        .drop(*offsets.column_names)
    )
