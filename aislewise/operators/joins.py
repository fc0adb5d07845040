"""Skew-resistant joins using broadcasting and key salting."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    split,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from aislewise.operators.sizing import (
    fits_broadcast,
    fits_shuffle_hash_join,
    get_shuffle_partitions,
)
from aislewise.storage.scratch import materialize

# Below this many rows, a separate task is not worth the overhead.
MIN_ROWS_PER_SALT = 100

_MIN_KEY_SLOTS = 4096
_STREAM_SALTS = 16
_FILTER_WORDS = 1 << 17


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    prefer_hash: bool = False,
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to a ``lookup`` with few rows per key.

    A lookup within the session's broadcast threshold is broadcast, so the facts are not shuffled.
    Otherwise both sides are shuffled and each key is salted in proportion to its share of the
    facts, which costs an extra pass over the fact keys. ``how`` is ``inner``, ``left``,
    ``left_semi`` or ``left_anti``.

    Spark's default sort-merge join makes each task buffer its whole fact partition. With
    ``prefer_hash``, a shuffle hash join streams the facts instead, provided that each lookup
    partition is small enough.
    """
    if not fits_broadcast(lookup):
        # Spark overestimates the size of a small aggregate of a large table until it is materialized.
        lookup = materialize(lookup)
    return join_stored_lookup(facts, lookup, on, how, nulls_match, prefer_hash)


def join_stored_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    prefer_hash: bool = False,
) -> DataFrame:
    """Like :func:`join_lookup`, but for a file-backed lookup whose size is already known."""
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with {how!r}")
    if fits_broadcast(lookup):
        return join_on(facts, broadcast(lookup), on, how, nulls_match)
    if prefer_hash and fits_shuffle_hash_join(lookup):
        lookup = lookup.hint("shuffle_hash")
    n_salts = (
        lit(_STREAM_SALTS) if facts.isStreaming else compute_salt_counts(facts, on)
    )
    if n_salts is None:
        return join_on(facts, lookup, on, how, nulls_match)
    salted_facts = facts.withColumn("salt", row_salt(facts, n_salts))
    salted_lookup = lookup.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return join_on(salted_facts, salted_lookup, [*on, "salt"], how, nulls_match).drop(
        "salt"
    )


def join_on(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str, nulls_match: bool
) -> DataFrame:
    """Join on same-named columns, keeping the left join keys; null-safe if ``nulls_match``."""
    if not nulls_match:
        return left.join(right, list(on), how)
    right_keys = {name: f"right_{name}" for name in on}
    conditions = [
        col(name).eqNullSafe(col(right_name)) for name, right_name in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), conditions, how).drop(
        *right_keys.values()
    )


def bloom_prefilter(facts: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Filter ``facts`` to rows whose ``key`` may be in the lookup, without shuffling them.

    The lookup keys are broadcast as a fixed-size Bloom filter of about eight million bits, so some
    false positives remain. Apply this before a join that would discard most of the facts.
    """
    key_hash = xxhash64(key)
    word_index = pmod(shiftright(key_hash, 6), lit(_FILTER_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bloom_filter = lookup.groupBy(word_index.alias("filter_word")).agg(
        bit_or(bit_mask).alias("filter_bits")
    )
    is_bit_set = (word_index == col("filter_word")) & (
        col("filter_bits").bitwiseAND(bit_mask) != 0
    )
    return facts.join(broadcast(bloom_filter), is_bit_set, "left_semi")


def compute_salt_counts(facts: DataFrame, on: Sequence[str]) -> Column | None:
    """Return a column with the number of salts for each join key, or None if no key is skewed.

    Rows are counted per hash slot. The number of slots depends only on the shuffle partition count.
    """
    n_partitions = get_shuffle_partitions(facts.sparkSession)
    n_slots = max(_MIN_KEY_SLOTS, 4 * n_partitions)
    # Equal values of different numeric types hash differently, so cast both sides to the fact types.
    join_keys = [col(name).try_cast(facts.schema[name].dataType) for name in on]
    slot = pmod(xxhash64(*join_keys), lit(n_slots)).cast("int")
    row_counts = dict(facts.groupBy(slot).count().collect())
    rows_per_salt = max(MIN_ROWS_PER_SALT, sum(row_counts.values()) / n_partitions)
    salt_counts = [
        math.ceil(row_counts.get(index, 1) / rows_per_salt) for index in range(n_slots)
    ]
    if max(salt_counts) == 1:
        return None
    # Query planning is much faster with one string literal than with thousands of array literals.
    return get(
        split(lit(",".join(map(str, salt_counts))), ",").cast("array<int>"), slot
    )


def row_salt(facts: DataFrame, n_salts: Column) -> Column:
    """Return a salt in ``[0, n_salts)`` for each row that is stable across task retries.

    Hashing the row values spreads a key within an input partition, and including the partition ID
    spreads exact duplicates from different partitions.
    """
    atomic_columns = [
        field.name for field in facts.schema if isinstance(field.dataType, AtomicType)
    ]
    return pmod(xxhash64(spark_partition_id(), *atomic_columns), n_salts).cast("int")
