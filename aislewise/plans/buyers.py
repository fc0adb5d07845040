"""Estimate buyers per department from stored HyperLogLog sketches, without rescanning old loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lower,
    xxhash64,
)

from aislewise.schemas import BIGINT, BINARY, TEXT
from aislewise.storage.tables import TableSpec
from aislewise.storage.warehouse import Warehouse, WriteId

BUYER_SKETCHES = TableSpec(
    "summaries",
    "buyer_sketches",
    {"department": TEXT, "load_id": BIGINT, "n_lines": BIGINT, "buyers": BINARY},
)

# 2**14 registers: at most 16 KiB per sketch, with a standard error of about 0.8 percent.
_REGISTER_BITS = 14


def store_buyer_sketches(
    warehouse: Warehouse, lines: DataFrame, write_id: WriteId
) -> None:
    """Append one HLL sketch of user ids per department and load, given the lines of new loads."""
    buyer_sketch = hll_sketch_agg(xxhash64("user_id"), _REGISTER_BITS)
    sketches = (
        lines.filter(col("user_id").isNotNull())
        .groupBy(lower("department").alias("department"), "load_id")
        .agg(count("*").alias("n_lines"), buyer_sketch.alias("buyers"))
    )
    warehouse[BUYER_SKETCHES].append(sketches, write_id)


def estimate_buyers(warehouse: Warehouse) -> DataFrame:
    """Estimate per-load and cumulative distinct buyers by department, using only the sketches."""
    cumulative_sketch = hll_union_agg("buyers").over(
        Window.partitionBy("department").orderBy("load_id")
    )
    sketches = warehouse[BUYER_SKETCHES].read()
    return sketches.select(
        "department",
        "load_id",
        "n_lines",
        hll_sketch_estimate("buyers").alias("load_buyers"),
        hll_sketch_estimate(cumulative_sketch).alias("buyers_to_date"),
    )
