"""Text expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    length,
    lit,
    nullif,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)

from aislewise.schemas import BINARY, get_max_length

# All Unicode whitespace characters; the ideographic space U+3000 has the highest code point.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Remove whitespace from both ends. Unlike ``trim``, this covers tabs and no-break spaces."""
    return btrim(text, lit(WHITESPACE))


def empty_to_null(text: Column | str) -> Column:
    """Convert empty strings to null."""
    return nullif(text, lit(""))


def strip_to_null(text: Column) -> Column:
    """Strip whitespace and convert empty results to null. ``text`` should be cheap to evaluate.

    Fast path: nearly all values start and end with a visible ASCII character, and checking those
    two bytes is much cheaper than comparing both ends against every whitespace character.
    """
    first_is_visible, last_is_visible = (
        substring(text.cast(BINARY), position, 1).between(lit(b"!"), lit(b"~"))
        for position in (1, -1)
    )
    return when(first_is_visible & last_is_visible, text).otherwise(
        empty_to_null(strip(text))
    )


def exceeds_max_length(columns: Iterable[str]) -> Column:
    """Check whether any column exceeds its maximum length in the warehouse schema. Never null."""
    length_checks = (length(name) > get_max_length(name) for name in columns)
    return coalesce(reduce(or_, length_checks), lit(False))


def fingerprint(*columns: Column | str) -> Column:
    """Compute a SHA-256 digest of the columns, for comparing wide values by equality.

    The digest distinguishes nulls from empty strings and is sensitive to column boundaries.
    """
    return unhex(sha2(to_json(struct(*columns)), 256))
