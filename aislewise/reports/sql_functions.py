"""SQL table functions that expose order and user totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from aislewise.operators.quantiles import QUARTILES
from aislewise.operators.segments import order_sizes, user_totals
from aislewise.rules import RECENCY_BANDS, RecencyBand
from aislewise.schemas import QUANTITY_SUM


def register_order_basket_sizes(
    lines: DataFrame, bands: Sequence[RecencyBand] = RECENCY_BANDS
) -> None:
    """Register ``order_basket_sizes()``: each order's size and band, with quartiles set to zero."""
    placeholders = dict.fromkeys(QUARTILES, lit(0).cast(QUANTITY_SUM))
    sizes = order_sizes(lines, bands).withColumnRenamed("size", "add_to_cart_order")
    _register_table_function("order_basket_sizes", sizes.withColumns(placeholders))


def register_user_product_totals(
    lines: DataFrame, bands: Sequence[RecencyBand] = RECENCY_BANDS
) -> None:
    """Register ``user_product_totals()``: quantity per user, weekday and days since prior order."""
    _register_table_function("user_product_totals", user_totals(lines, bands))


def _register_table_function(name: str, df: DataFrame) -> None:
    df.createOrReplaceTempView(name)
    schema_ddl = ", ".join(f"{column} {data_type}" for column, data_type in df.dtypes)
    df.sparkSession.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE ({schema_ddl})"
        f" RETURN SELECT * FROM {name}"
    )
