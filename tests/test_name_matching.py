"""Tests for fuzzy matching of product names against the catalog."""

import difflib
import random
import subprocess
import sys

import pytest
from hypothesis import strategies as st
from aislewise.operators.matching import get_matched_lines, get_unmatched_lines
from aislewise.sources.snapshot import Snapshot
from tests.support import assert_same_rows, make_table_df, collect_rows

WORD_STRATEGY = st.text("abcáA \U0001f375", max_size=12)


def make_catalog_df(spark, names):
    return make_table_df(
        spark, "product_details", [(0, name, "aisle", None) for name in names]
    )


def make_names_df(spark, names):
    return spark.createDataFrame([(name,) for name in names], "name string")


def test_matched_and_unmatched_lines_partition_their_input(spark, odd_dir, either_join):
    snapshot = Snapshot(spark, odd_dir)
    lines = snapshot["order_details"]
    catalog = snapshot["staging_product_details"]
    matched = collect_rows(get_matched_lines(lines, catalog))
    unmatched = collect_rows(get_unmatched_lines(lines, catalog))
    assert matched and unmatched
    assert_same_rows(matched + unmatched, collect_rows(lines))
