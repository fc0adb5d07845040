"""Tests for the intermediate results that the reorder model materializes."""

from aislewise.models import reorders
from aislewise.storage.scratch import materialize
from tests.support import assert_same_rows, make_lines_df


def test_materializes_one_row_per_order_and_deduplicates_product_names(
    spark, monkeypatch
):
    lines = (
        {"order_id": str(n), "product": name}
        for n in range(10)
        for name in ("a", "A", "b")
    )
    materialized_dfs = []

    def spy_materialize(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(reorders, "materialize", spy_materialize)
    predictions = reorders.predict_reorders(make_lines_df(spark, *lines))
    assert_same_rows(predictions, [("1", "A", 10, 1.0), ("1", "B", 10, 1.0)])
    assert max(df.count() for df in materialized_dfs) == 10
    assert [df.count() for df in materialized_dfs if "product_upper" in df.columns] == [
        2
    ]
