"""Exact deduplication in pure Spark SQL, based on Karp-Miller-Rosenberg block naming (1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id
(the ``name`` column). Adjacent ids are then paired and assigned new ids in the same way, until each
document has a single id. Two documents get the same final id if and only if their texts are equal.
The comparison does not rely on hashes, texts are shuffled once, and no shuffled row holds more than
one block.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

from aislewise.llm.documents import (
    digest,
    select_id_and_text,
    filter_kept_documents,
    lower_ascii,
    text_or_empty,
)
from aislewise.operators.columns import union_all
from aislewise.operators.joins import join_lookup, row_salt, compute_salt_counts
from aislewise.storage.scratch import materialize

Normaliser = Callable[[Column], Column]

# Document key. The digest only separates the blocks of different texts that share a doc_id.
_DOCUMENT = ["doc_id", "digest"]
_MAX_LEVELS = 32


def find_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = lower_ascii, block_bytes: int = 2048
) -> DataFrame:
    """Group documents whose texts are identical after ``normalise``.

    Returns one row per input row with ``doc_id``, ``keep_id`` (the largest id in its group),
    ``group_size``, a ``kept`` flag and the SHA-256 ``digest`` of the normalised text.
    Null and empty texts form one group. Null ids sort lowest, and every row whose id equals
    ``keep_id`` is marked as kept.
    """
    if block_bytes < 1:
        raise ValueError("block_bytes must be positive")
    content_ids = materialize(
        _assign_content_ids(_blocks(docs, normalise, block_bytes))
    )
    groups = content_ids.groupBy("identity").agg(
        F.max("doc_id").alias("last"), count("*").alias("n")
    )
    keep_id = coalesce("last", "doc_id")
    return join_lookup(content_ids, groups.filter("n > 1"), ["identity"]).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("n", lit(1)).alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Normaliser = lower_ascii
) -> DataFrame:
    """Keep exactly one row per :func:`find_exact_duplicates` group, even if that row repeats."""
    return filter_kept_documents(
        docs, find_exact_duplicates(docs, normalise), digest(normalise(text_or_empty()))
    )


def _blocks(docs: DataFrame, normalise: Normaliser, block_bytes: int) -> DataFrame:
    """Explode texts into blocks (``symbol``) with their ``position`` and block count (``width``)."""
    content = col("content")
    n_blocks = greatest(ceil(length(content) / block_bytes), lit(1)).cast("int")
    blocks = transform(
        sequence(lit(0), col("width") - 1),
        lambda position: substring(content, position * block_bytes + 1, block_bytes),
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", normalise(col("text")).cast("binary").alias("content"))
        .withColumns({"digest": digest(content), "width": n_blocks})
        .select(*_DOCUMENT, "width", posexplode(blocks).alias("position", "symbol"))
    )


def _assign_content_ids(blocks: DataFrame) -> DataFrame:
    """Assign each document row an ``identity`` that encodes its final ``name`` and level."""

    def content_id(level: int) -> Column:
        return col("name") * _MAX_LEVELS + level

    ranked = _rank_symbols(blocks)
    base_ids = ranked.filter("position = 0").select(
        *_DOCUMENT, content_id(0).alias("identity")
    )
    max_width = ranked.agg(F.max("width")).first()[0] or 1
    root_ids = []
    for level in range(1, (max_width - 1).bit_length() + 1):
        ranked = _rank_symbols(_pairs(ranked.filter("width > 1")))
        root_ids.append(
            ranked.filter("width = 1").select(
                *_DOCUMENT, content_id(level).alias("top")
            )
        )
    if not root_ids:
        return base_ids
    joined = join_lookup(base_ids, union_all(*root_ids), _DOCUMENT, nulls_match=True)
    return joined.select(*_DOCUMENT, coalesce("top", "identity").alias("identity"))


def _pairs(ranked: DataFrame) -> DataFrame:
    """Build the next level's symbols by pairing each even-position ``name`` with the next one."""
    left, right = (
        F.max(when(col("position") % 2 == parity, col("name")).otherwise(-1))
        for parity in (0, 1)
    )
    return ranked.groupBy(
        *_DOCUMENT,
        shiftright(col("width") + 1, 1).alias("width"),
        shiftright("position", 1).alias("position"),
    ).agg(struct(left.alias("left"), right.alias("right")).alias("symbol"))


def _rank_symbols(symbols: DataFrame) -> DataFrame:
    """Replace each ``symbol`` with an integer ``name``: the id of its first row after sorting.

    Skewed symbols are salted across several tasks. Each salt bucket retains the symbol on one row,
    so that the ids assigned in different buckets can be remapped to their minimum.
    """
    salt_counts = compute_salt_counts(symbols, ["symbol"])
    n_salts = lit(1) if salt_counts is None else salt_counts
    partition_cols = ["symbol", "salt"]
    is_first_salted_row = (col("place") == col("name")) & (n_salts > 1)
    ranked = materialize(
        symbols.withColumn("salt", row_salt(symbols.drop("symbol"), n_salts))
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols)
        .withColumn("place", monotonically_increasing_id())
        .withColumn("name", F.min("place").over(Window.partitionBy(*partition_cols)))
        .withColumn("symbol", when(is_first_salted_row, col("symbol")))
        .drop("salt", "place")
    )
    if salt_counts is None:
        return ranked.drop("symbol")
    min_id = F.min("name").over(Window.partitionBy("symbol"))
    id_mapping = ranked.filter("symbol IS NOT NULL").select(
        "name", min_id.alias("least")
    )
    joined = join_lookup(
        ranked.drop("symbol"), id_mapping.filter("name <> least"), ["name"]
    )
    return joined.withColumn("name", coalesce("least", "name")).drop("least")
