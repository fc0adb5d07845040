"""Tests for category and segment rules: boundary cases and non-default configurations."""

from dataclasses import replace
from decimal import Decimal

from aislewise.operators.categories import categorize_users, compute_cumulative_shares
from aislewise.rules import CATEGORIES
from tests.support import assert_same_rows, make_table_df, make_lines_df

MYSTERY_CATEGORY = "A complete mystery"


def test_share_must_strictly_exceed_threshold(spark):
    cases = {
        ("BAKERY", "5.00"): MYSTERY_CATEGORY,
        ("BAKERY", "5.01"): "Mom",
        ("snacks", "6.00"): MYSTERY_CATEGORY,
        ("snacks", "6.01"): "Single",
        ("pets", "3.00"): MYSTERY_CATEGORY,
        ("pets", "3.01"): "Pet Friendly",
        ("canned goods", "6.00"): "Pet Friendly",
        ("canned goods", "6.01"): "Single",
    }
    overrides = []
    for user_id, (department, quantity) in enumerate(cases):
        user = {"user_id": str(user_id)}
        overrides.append(user | {"department": department, "quantity": quantity})
        overrides.append(
            user | {"department": None, "quantity": 10 - Decimal(quantity)}
        )
    expected = [(str(user_id), label) for user_id, label in enumerate(cases.values())]
    assert_same_rows(categorize_users(make_lines_df(spark, *overrides)), expected)


def test_shares_are_exact_and_cover_full_history(spark):
    totals = [
        ("a", 5_000_001, 9_999_999),
        ("a", 0, 1),
        ("zero", 1, 0),
        ("refund", -6, -10),
    ]
    rows = [
        (0, user, Decimal(mom), *[None] * 3, Decimal(n), None)
        for user, mom, n in totals
    ]
    shares = compute_cumulative_shares(
        make_table_df(spark, "staging_user_category", rows)
    )
    assert_same_rows(
        shares.select("user_id", "mom_share", "user_category"),
        [
            ("a", 0.5000001, "Mom"),
            ("zero", None, MYSTERY_CATEGORY),
            ("refund", 0.6, "Mom"),
        ],
    )


def make_five_orders_per_gap(spark, *gaps):
    """Build five orders for each `days_since_prior_order` value in `gaps`.

    User n (1 to 5) has one order of quantity n, so the quartiles are 2, 3 and 4.
    """
    overrides = (
        {
            "order_id": str(n),
            "user_id": str(n),
            "quantity": n,
            "days_since_prior_order": days,
        }
        for days in gaps
        for n in range(1, 6)
    )
    return make_lines_df(spark, *overrides)
