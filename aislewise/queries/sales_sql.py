"""DuckDB reference SQL for the sales reports."""

from aislewise.queries.shared_sql import QUANTITY, upper

DEPARTMENT_AISLE_ROLLUP = f"""
SELECT CASE grouping(department, aisle) WHEN 0 THEN 'aisle' WHEN 1 THEN 'department'
        ELSE 'total' END AS level,
    department, aisle, count(*) AS n_lines, count(DISTINCT order_id) AS n_orders,
    count(DISTINCT user_id) AS n_users, {QUANTITY} AS quantity,
    quantity / (SELECT nullif({QUANTITY}, 0) FROM order_details) AS quantity_share
FROM (SELECT * REPLACE (lower(department) AS department, lower(aisle) AS aisle) FROM order_details)
GROUP BY ROLLUP (department, aisle) HAVING count(*) > 0"""

ORDER_TIME_PROFILE = f"""
WITH orders AS (
    SELECT order_dow, order_hour_of_day, order_id, coalesce({QUANTITY}, 0) AS size,
        list(DISTINCT user_id) AS users
    FROM order_details WHERE order_id IS NOT NULL GROUP BY ALL
)
SELECT order_dow, order_hour_of_day, count(*) AS n_orders,
    list_unique(flatten(list(users)))::BIGINT AS n_users, sum(size)::DECIMAL(26, 2) AS quantity,
    median(size::DOUBLE) AS median_size,
    count(*) / sum(count(*)) OVER (PARTITION BY order_dow) AS day_share
FROM orders GROUP BY order_dow, order_hour_of_day"""

PRODUCT_REORDER_RATES = f"""
SELECT product_upper, sum(n)::BIGINT AS n_purchases, count(*) AS n_buyers,
    count(*) FILTER (n > 1) AS n_repeat_buyers, (sum(n) - count(*)) / sum(n) AS reorder_rate
FROM (
    SELECT {upper("product")} AS product_upper, user_id, count(DISTINCT order_id) AS n
    FROM order_details WHERE product IS NOT NULL AND user_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
) GROUP BY ALL"""

PRODUCT_PAIR_AFFINITY = f"""
WITH baskets AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS n
    FROM (
        SELECT DISTINCT order_id, {upper("product")} AS product
        FROM order_details WHERE order_id IS NOT NULL AND product IS NOT NULL
    )
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    n_both / a.n AS confidence_ab, n_both / b.n AS confidence_ba,
    n_both * (SELECT count(DISTINCT order_id) FROM baskets) / (a.n * b.n) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n
HAVING n_both >= 5 AND n_both * 10000 >= (SELECT count(DISTINCT order_id) FROM baskets)"""
