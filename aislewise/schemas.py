"""Raw source schemas and column definitions shared by the order tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
BINARY = BinaryType()
TIMESTAMP = TimestampNTZType()
QUANTITY = DecimalType(6, 2)
QUANTITY_SUM = DecimalType(26, 2)
GRAND_TOTAL = DecimalType(36, 2)

# These columns form a composite key: one name can appear in several aisles and departments.
PRODUCT_COLUMNS = {"product_name": TEXT, "aisle": TEXT, "department": TEXT}

ORDER_IDENTIFIERS = ("order_id", "user_id", "order_number", "order_dow")
ORDER_HEADER = {
    **dict.fromkeys(ORDER_IDENTIFIERS, TEXT),
    "order_hour_of_day": INT,
    "days_since_prior_order": INT,
}

# Despite its name, add_to_cart_order is the quantity bought.
ORDER_LINE = {
    **ORDER_HEADER,
    "product": TEXT,
    "aisle": TEXT,
    "department": TEXT,
    "add_to_cart_order": QUANTITY,
}

# Sources encode a basket as one delimited field: product|aisle|quantity~product|aisle|quantity.
PACKED_ORDER_COLUMNS = (*ORDER_HEADER, "order_detail")
ITEM_SEPARATOR = "~"
FIELD_SEPARATOR = "|"

# Maximum length of warehouse text columns, in code points.
_DEFAULT_MAX_LENGTH = 100
_MAX_LENGTHS = {"product": 200, "product_name": 200, "source": 50, "user_category": 50}


def get_max_length(column: str) -> int:
    """Return the maximum number of characters the warehouse allows in the given text column."""
    return _MAX_LENGTHS.get(column, _DEFAULT_MAX_LENGTH)


def build_schema(columns: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CATALOG_RESPONSES = build_schema(
    {"response_id": BIGINT, "fetched_at": TIMESTAMP, "body": TEXT}
)
ORDER_FILES = build_schema(
    {"file_name": TEXT, "landed_at": TIMESTAMP, "content": BINARY}
)

ORDER_DELIVERY = {
    "order_id": BIGINT,
    "user_id": BIGINT,
    "order_number": INT,
    "order_dow": INT,
    "order_hour_of_day": TEXT,
    "days_since_prior_order": TEXT,
    "order_detail": TEXT,
}
DB_ORDERS = build_schema({**ORDER_DELIVERY, "recorded_at": TIMESTAMP})
