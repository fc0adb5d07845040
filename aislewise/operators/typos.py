"""Build graph edges between spellings at a Damerau-Levenshtein distance of one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    inline,
    least,
    lit,
    reverse,
    sequence,
    struct,
    when,
    xxhash64,
)

from aislewise.operators.joins import join_lookup
from aislewise.operators.sizing import repartition_if_small


def find_typo_edges(spellings: DataFrame) -> DataFrame:
    """Return id pairs that connect all distinct ``(id, spelling)`` rows that are one edit apart.

    An edit is an insertion, deletion, substitution or transposition of adjacent characters. Each
    spelling is expanded into patterns by inserting a wildcard, replacing a character with one, or
    sorting two adjacent characters. Two spellings share a pattern if and only if they are one edit
    apart. Each is linked only to the minimum id for that pattern, and a pattern matches at most
    one spelling per character of the alphabet.
    """
    spelling = col("spelling")
    prefix_length = col("kept")
    length = F.length(spelling)

    def hash_pattern(replacement: Column, width: int) -> Column:
        prefix = spelling.substr(lit(1), prefix_length)
        suffix = spelling.substr(prefix_length + width + 1, length)
        digest = struct(
            xxhash64(prefix, replacement, suffix).alias("forward"),
            xxhash64(suffix, replacement, prefix, prefix_length).alias("backward"),
        )
        return when(prefix_length + width <= length, digest)

    bigram = spelling.substr(prefix_length + 1, lit(2))
    wildcard = lit("")
    patterns = array(
        hash_pattern(wildcard, 0),
        hash_pattern(wildcard, 1),
        hash_pattern(least(bigram, reverse(bigram)), 2),
    )
    return (
        repartition_if_small(_filter_by_similar_length(spellings))
        .withColumn("kept", explode(sequence(lit(0), length)))
        .select("id", inline(patterns))
        .dropna()
        .select(
            "id",
            F.min("id").over(Window.partitionBy("forward", "backward")).alias("least"),
        )
        .filter(col("id") != col("least"))
    )


def _filter_by_similar_length(spellings: DataFrame) -> DataFrame:
    """Keep only spellings whose length is within one character of another spelling's.

    The rest cannot have an edge. Pattern generation is quadratic in length, so this avoids
    processing the occasional very long string from a malformed basket.
    """
    with_length = spellings.select(
        "id", "spelling", F.length("spelling").alias("length")
    )
    candidate_lengths = with_length.selectExpr(
        "explode(sequence(length - 1, length + 1)) AS length"
    )
    shared_lengths = candidate_lengths.groupBy("length").count().filter("count > 1")
    return join_lookup(with_length, shared_lengths, ["length"], "left_semi")
