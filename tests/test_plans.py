"""Tests for query plan properties that matter at scale but are not visible in results."""

import re

import pytest

from aislewise.queries import discover_queries
from tests.support import assert_same_rows, get_physical_plan, collect_rows


@pytest.fixture
def plan_of(spark, tables_dir, capsys):
    return lambda name: get_physical_plan(
        discover_queries()[name](spark, tables_dir), capsys
    )


def test_segment_totals_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("user_product_totals")
    assert "LessThanOrEqual(days_since_prior_order,7)" in plan
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 4


@pytest.mark.parametrize(
    "name",
    [
        "incoming_user_categories",
        "staged_catalog_merge",
        "user_segmentation_refresh",
        "product_name_clusters",
        "product_pair_affinity",
        "stream_hourly_match_rate",
    ],
)
def test_results_are_unchanged_without_broadcast_joins(spark, odd_dir, request, name):
    query = discover_queries()[name]
    expected = collect_rows(query(spark, odd_dir))
    request.getfixturevalue("large_joins")
    assert_same_rows(query(spark, odd_dir), expected)
