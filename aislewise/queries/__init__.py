"""Expose each job as a function of ``(spark, tables_dir)`` that returns a DataFrame.

``tables_dir`` is a read-only snapshot directory with one ``<table>.parquet`` per table. Jobs that
write use a working copy of the warehouse in the session's checkpoint directory.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislewise.queries import catalog, predictions, sales, streams, users

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in (catalog, users, sales, streams, predictions)
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
