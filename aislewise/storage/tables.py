"""Definitions of the warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, StructType

from aislewise.rules import CATEGORIES, FALLBACK_BUCKET
from aislewise.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    ORDER_HEADER,
    ORDER_LINE,
    PRODUCT_COLUMNS,
    QUANTITY_SUM,
    TEXT,
    build_schema,
)


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Name, columns and constraints of a table.

    ``key`` is the surrogate key and ``unique`` the natural key. The surrogate key and ``counters``
    increase monotonically, and the table tracks their high-water marks. ``trail`` defines audit
    columns, which are stored with the declared columns but only read on request.
    """

    namespace: str
    name: str
    columns: Mapping[str, DataType]
    key: str | None = None
    unique: tuple[str, ...] = ()
    counters: tuple[str, ...] = ()
    trail: Mapping[str, DataType] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return build_schema(self.columns)

    @property
    def stored_schema(self) -> StructType:
        return build_schema({**self.columns, **self.trail})

    @property
    def rising_columns(self) -> tuple[str, ...]:
        return (self.key, *self.counters) if self.key else ()

    @property
    def text_columns(self) -> list[str]:
        return [name for name, data_type in self.columns.items() if data_type == TEXT]


PRODUCT_DETAILS = TableSpec(
    "public",
    "product_details",
    {"prod_product_details_key": BIGINT, **PRODUCT_COLUMNS},
    key="prod_product_details_key",
    unique=tuple(PRODUCT_COLUMNS),
    trail={"action": TEXT, "last_response_id": BIGINT},
)
ORDER_DETAILS = TableSpec(
    "public",
    "order_details",
    {"prod_order_details_key": BIGINT, **ORDER_LINE, "load_id": BIGINT},
    key="prod_order_details_key",
    counters=("load_id",),
    trail={"source": TEXT},
)
USER_CATEGORY = TableSpec(
    "public",
    "user_category",
    {"user_category_key": BIGINT, "user_id": TEXT, "user_category": TEXT},
    key="user_category_key",
    unique=("user_id",),
    trail={"action": TEXT},
)
USER_SEGMENTATION = TableSpec(
    "public",
    "user_segmentation",
    {"user_id": TEXT, "user_segmentation": TEXT},
    trail={
        "order_dow": TEXT,
        "days_since_prior_order": INT,
        "segmentation": TEXT,
        "total_products": QUANTITY_SUM,
        **dict.fromkeys(("q1", "q2", "q3"), DOUBLE),
    },
)
STAGING_PRODUCT_DETAILS = TableSpec(
    "staging",
    "staging_product_details",
    {"product_details_key": BIGINT, **PRODUCT_COLUMNS},
    key="product_details_key",
    unique=tuple(PRODUCT_COLUMNS),
)
STAGING_ORDER_DETAILS = TableSpec(
    "staging",
    "staging_order_details",
    {"order_details_key": BIGINT, **ORDER_LINE, "source": TEXT},
    key="order_details_key",
)
# Unlike the other staging tables, this one is never truncated: labels derive from its history.
STAGING_USER_CATEGORY = TableSpec(
    "staging",
    "staging_user_category",
    {
        "stg_user_category_key": BIGINT,
        "user_id": TEXT,
        **{category.bucket: QUANTITY_SUM for category in CATEGORIES},
        FALLBACK_BUCKET: QUANTITY_SUM,
        "buy_total": QUANTITY_SUM,
        "user_category": TEXT,
    },
    key="stg_user_category_key",
    trail={"load_id": BIGINT},
)

CORE_TABLES = (
    PRODUCT_DETAILS,
    STAGING_PRODUCT_DETAILS,
    ORDER_DETAILS,
    STAGING_ORDER_DETAILS,
    STAGING_USER_CATEGORY,
    USER_CATEGORY,
    USER_SEGMENTATION,
)

# Rejected input is stored unmodified, with the reason and the load or batch that rejected it.
_REJECTION_COLUMNS = {"reason": TEXT, "rejected_by": TEXT}
REJECTED_CATALOG = TableSpec(
    "quarantine",
    "rejected_catalog",
    {
        "response_id": BIGINT,
        "item_pos": INT,
        **PRODUCT_COLUMNS,
        "body": TEXT,
        **_REJECTION_COLUMNS,
    },
    trail={"file_name": TEXT},
)
REJECTED_RECORDS = TableSpec(
    "quarantine",
    "rejected_records",
    {"source": TEXT, "record_pos": INT, "record": TEXT, **_REJECTION_COLUMNS},
)
REJECTED_LINES = TableSpec(
    "quarantine",
    "rejected_lines",
    {
        "source": TEXT,
        **dict.fromkeys(ORDER_HEADER, TEXT),
        "item_pos": INT,
        "item": TEXT,
        **_REJECTION_COLUMNS,
    },
)
REJECTED_EXPORTS = TableSpec(
    "quarantine",
    "rejected_exports",
    {"table_name": TEXT, "row_key": BIGINT, "row_json": TEXT, **_REJECTION_COLUMNS},
)

QUARANTINE_TABLES = (
    REJECTED_CATALOG,
    REJECTED_RECORDS,
    REJECTED_LINES,
    REJECTED_EXPORTS,
)
