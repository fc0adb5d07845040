"""Tests for unpacking, cleaning and packing baskets."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.errors import DataQualityError
from aislewise.operators.baskets import (
    to_packed_orders,
    get_invalid_lines,
    unpack_orders,
    get_valid_lines,
)
from aislewise.operators.packing import pack_orders
from tests import brute_force as plain
from tests.support import assert_same_rows, make_lines_df, collect_rows

PACKED_SCHEMA = ", ".join(f"{name} string" for name in ["source", *plain.ORDER_COLUMNS])


def unpack_test_orders(spark, *orders):
    """Unpack orders given as (hour, days, basket) tuples."""
    rows = [("a.csv", "1", "1", "1", "0", *order) for order in orders]
    return unpack_orders(spark.createDataFrame(rows, PACKED_SCHEMA))


def test_numbers_are_parsed_as_absolute_values_rounded_half_up(spark):
    days = {
        "7.0": 7,
        "-7": 7,
        "7.5": 8,
        "7.4" + "9" * 50: 7,
        "\xa0": None,
        "2147483647": 2**31 - 1,
    }
    lines = get_valid_lines(
        unpack_test_orders(spark, *(("99", text, f"<{text}>") for text in days))
    )
    assert_same_rows(
        lines.select("product", "days_since_prior_order", "order_hour_of_day"),
        [(f"<{text}>", value, 99) for text, value in days.items()],
    )


def test_extreme_exponents_are_parsed_without_hanging(spark):
    lines = unpack_test_orders(
        spark, ("1", "1", "a|b|1e-999999999~a|b|0e999999999~a|b|1e999999999999")
    )
    assert (
        collect_rows(get_valid_lines(lines), "add_to_cart_order") == [(Decimal(0),)] * 2
    )
    assert collect_rows(get_invalid_lines(lines), "item_pos", "reason") == [
        (2, "bad_quantity")
    ]


def test_missing_fields_are_null_and_extra_fields_are_ignored(spark):
    lines = unpack_test_orders(
        spark, ("1", "1", "\tTea\xa0| tea |2|extra~Tea|tea~"), ("1", "1", None)
    )
    assert_same_rows(
        get_valid_lines(lines).select(
            "item_pos", "product", "aisle", "add_to_cart_order"
        ),
        [
            (0, "Tea", "tea", 2),
            (1, "Tea", "tea", None),
            (2, *[None] * 3),
            (0, *[None] * 3),
        ],
    )


def test_invalid_line_keeps_raw_text_and_first_rejection_reason(spark):
    long_item = f"{'p' * 201}|{'a' * 101}|"
    lines = unpack_test_orders(
        spark,
        ("noon", "?", " a|b|x "),
        ("1", "?", "a|b|x"),
        ("1", "1", f"{long_item}10000~{long_item}~{long_item[1:]}"),
    )
    assert_same_rows(
        get_invalid_lines(lines).select("order_hour_of_day", "item", "reason"),
        [
            ("noon", " a|b|x ", "bad_hour"),
            ("1", "a|b|x", "bad_days"),
            ("1", f"{long_item}10000", "bad_quantity"),
            ("1", long_item, "long_product"),
            ("1", long_item[1:], "long_aisle"),
        ],
    )


def test_order_table_with_missing_columns_raises(spark):
    with pytest.raises(DataQualityError, match="order_detail"):
        to_packed_orders(spark.range(1).toDF("ORDER_ID"))


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(
            *[st.text("0159.-e ", max_size=4)] * 2, st.text("aß5.-|||~  ", max_size=25)
        ),
        min_size=100,
        max_size=100,
    )
)
def test_unpack_matches_reference_implementation(spark, orders):
    lines = [
        line
        for order in orders
        for line in plain.unpack_order(("a.csv", "1", "1", "1", "0", *order))
    ]
    result = unpack_test_orders(spark, *orders)
    expected = [(*line[:8], *line[9:]) for line in lines if line]
    assert_same_rows(get_valid_lines(result).drop("item_pos"), expected)
    assert get_invalid_lines(result).count() == lines.count(None)


def test_orders_of_any_size_pack_into_one_record_sorted_by_key(spark):
    large_order = ({"product": str(number)} for number in range(2500))
    lines = make_lines_df(
        spark, *large_order, *[{"order_id": "small"}] * 10
    ).repartition(5)
    records = sorted(
        collect_rows(pack_orders(lines), "order_id", "n_items", "order_detail")
    )
    assert [record[:2] for record in records] == [("1", 2500), ("small", 10)]
    assert records[0][2] == "~".join(f"{number}|fruit|1.00" for number in range(2500))
