"""Reading ids and texts from a document table, and applying decisions to it. No Python runs."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    struct,
    translate,
    unhex,
    when,
)

from aislewise.operators.joins import join_lookup, join_stored_lookup, bloom_prefilter
from aislewise.storage.scratch import materialize


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Just ``doc_id`` and a non-null ``text``, so that no other column can be in the way."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it was."""
    # lower() is several times faster, and does the same where there are no other letters.
    return when(octet_length(text) == length(text), lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def digest(text: Column | str) -> Column:
    """The 32 bytes of SHA-256 by which a text is addressed."""
    return unhex(sha2(text, 256))


def join_texts_by_digest(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add to each row of ``wanted`` the ``text`` of the documents that has its ``digest``.

    Unwanted texts are mostly left where they are read, and each task sends one of its copies.
    """
    addressed = docs.select(
        digest(text_or_empty()).alias("digest"), text_or_empty().alias("text")
    )
    distinct = bloom_prefilter(addressed, wanted, "digest").dropDuplicates(["digest"])
    return distinct.join(wanted, "digest")


def filter_kept_documents(
    docs: DataFrame, decisions: DataFrame, text_digest: Column
) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    ``decisions`` has ``doc_id``, ``digest`` and ``kept`` for every row. Rows that share an id are
    told apart by ``text_digest``; of those that share both, one stays.
    """
    rows = docs.select(
        col("doc_id").cast("long"),
        text_digest.alias("digest"),
        struct("*").alias("row"),
    )
    decisions = materialize(decisions.select("doc_id", "digest", "kept"))
    exceptions = materialize(
        decisions.groupBy("doc_id")
        .agg(count("*").alias("n_rows"), bool_or("kept").alias("kept"))
        .filter("n_rows > 1 OR NOT kept")
    )
    kept = join_stored_lookup(
        rows, exceptions.select("doc_id"), ["doc_id"], "left_anti", True
    )
    shared_ids = exceptions.filter("kept").select("doc_id")
    if not shared_ids.isEmpty():
        key = ["doc_id", "digest"]
        chosen = join_lookup(
            decisions.filter("kept"), shared_ids, ["doc_id"], "left_semi", True
        )
        repeated = join_lookup(
            rows, chosen.select(key).distinct(), key, "left_semi", True
        )
        kept = kept.unionByName(repeated.dropDuplicates(key))
    return kept.select("row.*")
