"""Merge-on-read upserts for tables that receive frequent small batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from aislewise.storage.warehouse import Table, WriteId

COMPACTION_INTERVAL = 16


def upsert_batch(
    table: Table,
    rows: DataFrame,
    write_id: WriteId,
    compact_every: int = COMPACTION_INTERVAL,
) -> None:
    """Upsert rows, one per natural key, into a table that has a ``batch_id`` audit column.

    A batch only appends its own rows, so its cost is independent of table size. Superseded rows are
    filtered out by :func:`read_current_rows` and removed once ``compact_every`` batches accumulate.
    """
    batch_df = rows.withColumn("batch_id", lit(write_id.number))
    if len(table.paths()) < compact_every:
        table.append(batch_df, write_id)
    else:
        table.replace(
            _get_latest_per_key(table, table.read(trail=True).unionByName(batch_df)),
            write_id,
        )


def read_current_rows(table: Table) -> DataFrame:
    """Return the latest row for each natural key of a table written by :func:`upsert_batch`."""
    return _get_latest_per_key(table, table.read(trail=True)).drop("batch_id")


def _get_latest_per_key(table: Table, rows: DataFrame) -> DataFrame:
    latest_row = max_by(struct(*rows.columns), "batch_id").alias("newest")
    return rows.groupBy(*table.spec.unique).agg(latest_row).select("newest.*")
