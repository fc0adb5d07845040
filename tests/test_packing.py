"""Tests for the shuffle behavior of the packed order export."""

import re

from aislewise.operators.packing import pack_orders
from tests.support import make_lines_df, get_physical_plan, collect_rows


def test_lines_are_aggregated_only_after_a_single_shuffle(spark, capsys):
    orders = pack_orders(make_lines_df(spark, {}, {"product": "Pear"}))
    operators_top_down = re.findall(
        r"(Aggregate|Exchange) \(\d+\)", get_physical_plan(orders, capsys)
    )
    assert operators_top_down.index("Exchange") == len(operators_top_down) - 1
    assert collect_rows(orders, "order_detail") == [
        ("Apple|fruit|1.00~Pear|fruit|1.00",)
    ]
