"""Check that staging holds only the catalog in memory, not the items or lines that reference it."""

import random
import re

import pytest

from aislewise.operators import matching, sizing
from aislewise.operators.joins import join_lookup, join_on
from aislewise.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    make_table_df,
    get_physical_plan,
    collect_rows,
)

ITEM_SCHEMA = "response_id bigint, item_pos int, product_name string, aisle string, department string"


def test_shuffle_join_with_catalog_does_not_sort_lines(
    spark, large_joins, capsys, monkeypatch
):
    plans = []

    def spy_materialize(df, **options):
        plans.append(get_physical_plan(df, capsys))
        return materialize(df, **options)

    monkeypatch.setattr(matching, "materialize", spy_materialize)
    catalog = materialize(
        make_table_df(spark, "product_details", [(1, "Apples", "fruit", "produce")])
    )
    rows = [("Apples", "fruit")] * 20 + [("Aples", "fruit"), ("Soap", "bath")]
    resolved = matching.resolve_lines(
        spark.createDataFrame(rows, ["product", "aisle"]), catalog
    )
    plans.append(get_physical_plan(resolved, capsys))
    assert not any("Sort" in plan for plan in plans)
    assert_same_rows(
        resolved, [("Apples", "fruit", "produce")] * 21 + [("Soap", "bath", None)]
    )


@pytest.mark.parametrize(
    "room, method", [(1 << 20, "ShuffledHashJoin"), (1, "SortMergeJoin")]
)
def test_hash_join_requires_lookup_to_fit_memory(
    spark, large_joins, capsys, monkeypatch, room, method
):
    monkeypatch.setattr(sizing, "_HASHED_BYTES_PER_TASK", room)
    facts = spark.range(300).selectExpr(
        "if(id % 3 = 0, 1, nullif(id % 7, 2)) AS key", "id"
    )
    lookup = spark.range(12).selectExpr("nullif(id % 5, 3) AS key", "id AS value")
    joined = join_lookup(facts, lookup, ["key"], prefer_hash=True)
    assert method in get_physical_plan(joined, capsys)
    assert_same_rows(
        joined, collect_rows(join_on(facts, lookup, ["key"], "left", False))
    )
