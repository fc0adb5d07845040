"""DuckDB reference SQL for the queries on the order line fact table."""

from aislewise.queries.shared_sql import (
    LINE_COLUMNS,
    ORDER_NUMBER,
    QUANTITY,
    product_match_condition,
    upper,
)

_NEXT_LOAD_ID = "(SELECT coalesce(max(load_id), 0) + 1 FROM order_details)"

_NUMBERED_ORDERS = f"""
SELECT user_id, {ORDER_NUMBER} AS number, min(load_id) AS first_load
FROM order_details WHERE user_id IS NOT NULL AND number IS NOT NULL GROUP BY ALL"""

ORDER_LINE_PROMOTION = f"""
SELECT (SELECT coalesce(max(prod_order_details_key), 0) FROM order_details)
        + row_number() OVER (ORDER BY order_details_key) AS prod_order_details_key,
    {LINE_COLUMNS}, {_NEXT_LOAD_ID} AS load_id
FROM staging_order_details"""

ORDER_REPLACE_MERGE = f"""
SELECT order_id, load_id, count(*) AS n_lines, {QUANTITY} AS quantity
FROM (
    SELECT order_id, load_id, add_to_cart_order
    FROM order_details ANTI JOIN staging_order_details USING (order_id)
    UNION ALL
    SELECT order_id, {_NEXT_LOAD_ID}, add_to_cart_order FROM staging_order_details
) GROUP BY ALL"""

DEPARTMENT_BACKFILL = f"""
WITH evidence AS (
    SELECT prod_order_details_key, lower(p.department) AS department,
        coalesce({upper("l.aisle")} = {upper("p.aisle")}, false) AS same_aisle
    FROM order_details l
    JOIN staging_product_details p ON {upper("l.product")} = {upper("p.product_name")}
    WHERE l.department IS NULL AND p.department IS NOT NULL
    QUALIFY same_aisle = max(same_aisle) OVER (PARTITION BY prod_order_details_key)
)
SELECT prod_order_details_key, min(department) AS department,
    if(same_aisle, 'name_and_aisle', 'name') AS matched_on
FROM evidence GROUP BY ALL HAVING count(DISTINCT department) = 1"""

STAGING_DATABASE_RELOAD = """
SELECT * FROM staging_order_details
WHERE coalesce(length(product), 0) <= 200 AND coalesce(length(source), 0) <= 50
    AND greatest(0, length(order_id), length(user_id), length(order_number), length(order_dow),
        length(aisle), length(department)) <= 100"""

PACKED_ORDER_EXPORT = """
SELECT load_id, order_id, user_id, order_number, order_dow, order_hour_of_day,
    days_since_prior_order,
    string_agg(
        concat(product, '|', aisle, '|', add_to_cart_order), '~' ORDER BY prod_order_details_key
    ) AS order_detail,
    count(*) AS n_items
FROM order_details WHERE NOT regexp_matches(concat(product, aisle), '[~|]') GROUP BY ALL"""

FACT_PRODUCT_LINKS = f"""
SELECT prod_order_details_key,
    coalesce(same_department, any_department) AS prod_product_details_key,
    CASE WHEN same_department IS NOT NULL THEN 'full'
        WHEN any_department IS NOT NULL THEN 'other_department' ELSE 'orphan' END AS link
FROM (
    SELECT prod_order_details_key, min(prod_product_details_key) AS any_department,
        min(prod_product_details_key) FILTER (
            {upper("l.department")} IS NOT DISTINCT FROM {upper("p.department")}
        ) AS same_department
    FROM order_details l LEFT JOIN product_details p ON {product_match_condition("l", "p")} GROUP BY ALL
)"""

RELOADED_ORDER_AUDIT = f"""
WITH loads AS (
    SELECT order_id, load_id, count(*) AS n_lines, coalesce({QUANTITY}, 0) AS quantity,
        list_sort(list(json_array({LINE_COLUMNS})::TEXT)) AS bag,
        load_id > min(load_id) OVER (PARTITION BY order_id) AS repeated
    FROM order_details WHERE order_id IS NOT NULL GROUP BY order_id, load_id
)
SELECT order_id, count(*) AS n_loads, min(load_id) AS first_load,
    (sum(n_lines) FILTER (repeated))::BIGINT AS surplus_lines,
    (sum(quantity) FILTER (repeated))::DECIMAL(26, 2) AS surplus_quantity,
    count(DISTINCT bag) = 1 AS identical
FROM loads GROUP BY order_id HAVING count(*) > 1"""

ORDER_SEQUENCE_GAPS = f"""
SELECT user_id, lag(number, 1, 0) OVER (PARTITION BY user_id ORDER BY number) + 1 AS gap_start,
    number - 1 AS gap_end, number - gap_start AS n_missing
FROM ({_NUMBERED_ORDERS}) QUALIFY n_missing > 0"""

LATE_ORDER_ARRIVALS = f"""
SELECT user_id, number AS order_number, first_load,
    min(first_load) OVER (
        PARTITION BY user_id ORDER BY number ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS due_load,
    first_load - due_load AS loads_late
FROM ({_NUMBERED_ORDERS}) QUALIFY loads_late > 0"""
