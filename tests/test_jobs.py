"""Tests for what individual jobs write to the warehouse and to external systems."""

import pytest
from aislewise.plans.buyers import BUYER_SKETCHES, estimate_buyers, store_buyer_sketches
from aislewise.sources.database import Database, embedded_database
from aislewise.sources.snapshot import Snapshot
from aislewise.storage import tables
from aislewise.storage.warehouse import WriteId

WRITE_ID = WriteId("test", 1)
KEYED_TABLES = [spec for spec in tables.CORE_TABLES if spec.key]


@pytest.fixture
def stocked(spark, odd_dir):
    return Snapshot(spark, odd_dir).working_copy(*KEYED_TABLES)


def test_database_reload_retries_when_a_task_writes_duplicates(spark, monkeypatch):
    original_writer, attempts = Database._writer, []

    def duplicate_rows_once(database, df, table):
        attempts.append(table)
        return original_writer(
            database, df.union(df.limit(2)) if len(attempts) == 1 else df, table
        )

    monkeypatch.setattr(Database, "_writer", duplicate_rows_once)
    with embedded_database(spark) as database:
        database.reload(spark.range(5), "numbers")
        assert database.read("numbers").count() == 5


def test_buyer_sketches_stay_small_and_merge_across_loads(spark, warehouse):
    for load_id in (1, 2):
        lines = spark.range(100_000 * load_id, 100_000 * load_id + 300_000).selectExpr(
            "CAST(id AS STRING) AS user_id",
            "'Pets' AS department",
            f"{load_id}L AS load_id",
        )
        store_buyer_sketches(warehouse, lines, WriteId("load", load_id))
    assert (
        max(len(row.buyers) for row in warehouse[BUYER_SKETCHES].read().collect())
        < 17_000
    )
    estimates = estimate_buyers(warehouse).sort("load_id").collect()
    assert [row.buyers_to_date for row in estimates] == pytest.approx(
        [300_000, 400_000], rel=0.03
    )
