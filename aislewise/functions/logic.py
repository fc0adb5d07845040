"""Conditional expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import when


def first_match(
    cases: Iterable[tuple[Column, str]], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default``. Null conditions are false."""
    (condition, label), *remaining_cases = cases
    case_expr = when(condition, label)
    for condition, label in remaining_cases:
        case_expr = case_expr.when(condition, label)
    return case_expr if default is None else case_expr.otherwise(default)
