"""DuckDB reference SQL for the final state of the streaming jobs."""

from aislewise.queries.shared_sql import (
    BASKET_ITEMS,
    STRIPPED_CATALOG_ITEMS,
    USER_CATEGORIES,
    product_match_condition,
    product_key_condition,
    segments_sql,
    upper,
)

STREAM_CATALOG_MERGE = f"""
WITH kept_items AS (
    FROM ({STRIPPED_CATALOG_ITEMS})
    WHERE coalesce(length(product_name), 0) <= 200
        AND greatest(0, length(aisle), length(department)) <= 100
    QUALIFY item_pos = min(item_pos) OVER (
        PARTITION BY response_id, {upper("product_name")}, {upper("aisle")}, {upper("department")}
    )
), listed AS (
    SELECT product_name, aisle, department, max(response_id) AS last_response_id
    FROM kept_items GROUP BY ALL
)
SELECT product_name, aisle, department, 'kept' AS action, NULL::BIGINT AS last_response_id
FROM product_details p WHERE NOT EXISTS (FROM listed l WHERE {product_key_condition("p", "l")})
UNION ALL
SELECT product_name, aisle, department,
    if(EXISTS (FROM product_details p WHERE {product_key_condition("p", "l")}), 'replaced', 'inserted'),
    last_response_id
FROM listed l"""

STREAM_USER_CATEGORIES = USER_CATEGORIES

STREAM_USER_SEGMENTS = f"""
SELECT user_id, order_dow, days_since_prior_order, total_products, user_segmentation
FROM ({segments_sql("(FROM order_details UNION ALL BY NAME FROM staging_order_details)")})"""

STREAM_ORDER_DEDUP = "SELECT DISTINCT * EXCLUDE (recorded_at) FROM db_orders"

STREAM_HOURLY_MATCH_RATE = f"""
SELECT recorded_at::DATE AS day, hour(recorded_at)::INT AS hour,
    count(*) FILTER (item_pos = 0) AS n_orders, count(*) AS n_items,
    count(*) FILTER (NOT matched) AS n_unmatched, avg((NOT matched)::INT) AS unmatched_share
FROM (
    SELECT *, EXISTS (FROM product_details p WHERE {product_match_condition("i", "p")}) AS matched
    FROM ({BASKET_ITEMS}) i WHERE recorded_at IS NOT NULL
) GROUP BY ALL"""
