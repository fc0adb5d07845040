"""DuckDB reference SQL for the queries on raw orders."""

from aislewise.queries.shared_sql import (
    VALIDATED_ITEMS,
    QUANTITY,
    VALID_LINES,
    product_match_condition,
    upper,
)

ORDER_LINE_CLEAN = VALID_LINES

ORDER_LINE_QUARANTINE = f"""
SELECT order_id, user_id, item_pos, item, reason FROM ({VALIDATED_ITEMS}) WHERE reason IS NOT NULL"""

UNMATCHED_PRODUCTS = f"""
SELECT *, EXISTS (
    FROM product_details WHERE {upper("product_name")} = {upper("product")}
) AS name_known
FROM (
    SELECT l.product, l.aisle, count(*) AS n_lines, {QUANTITY} AS quantity
    FROM ({VALID_LINES}) l ANTI JOIN product_details p ON {product_match_condition("l", "p")}
    GROUP BY ALL
)"""

ORDER_LATEST_VERSION = """
SELECT * EXCLUDE (recorded_at), count(*) OVER whole_order AS n_deliveries,
    count(DISTINCT (
        user_id, order_number, order_dow, order_hour_of_day, days_since_prior_order, order_detail
    )) OVER whole_order AS n_versions
FROM db_orders WHERE order_id IS NOT NULL
WINDOW whole_order AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY recorded_at DESC NULLS LAST, order_detail DESC NULLS LAST, user_id DESC NULLS LAST,
        order_number DESC NULLS LAST, order_dow DESC NULLS LAST, order_hour_of_day DESC NULLS LAST,
        days_since_prior_order DESC NULLS LAST
) = 1"""
