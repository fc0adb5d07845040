"""DuckDB reference SQL for the user category and segment queries."""

from aislewise.queries.shared_sql import (
    BUCKET_AGGREGATES,
    ORDER_NUMBER,
    QUANTITY,
    USER_CATEGORIES,
    category,
    quartiles_sql,
    segments_sql,
    slot_totals_sql,
    upper,
)

USER_DEPARTMENT_TOTALS = f"""
SELECT user_id, department, count(*) AS n_lines, {QUANTITY} AS quantity
FROM staging_order_details GROUP BY ALL"""

USER_CUMULATIVE_SHARES = f"""
SELECT user_id, total::DECIMAL(36, 2) AS buy_total, mom / nullif(total, 0) AS mom_share,
    single / nullif(total, 0) AS single_share, pet / nullif(total, 0) AS pet_friendly_share,
    mystery / nullif(total, 0) AS mystery_share, {category()} AS user_category
FROM (
    SELECT user_id, sum(COLUMNS('^buy_')) FROM staging_user_category GROUP BY user_id
) totals (user_id, mom, single, pet, mystery, total)"""

ORDER_BASKET_SIZES = f"""
SELECT *, 0::DECIMAL(26, 2) AS q1, q1 AS q2, q1 AS q3
FROM ({slot_totals_sql("order_details", "order_id", "add_to_cart_order")})"""

USER_PRODUCT_TOTALS = slot_totals_sql("order_details", "user_id", "total_products")

BASKET_QUARTILES = quartiles_sql("order_details")

USER_SEGMENTATION_REFRESH = segments_sql("order_details")

CAMPAIGN_AUDIENCE = f"""
SELECT user_id, order_id, user_segmentation, total_products
FROM (
    SELECT *, {ORDER_NUMBER} AS number FROM order_details WHERE number IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY number DESC, prod_order_details_key DESC
    ) = 1
)
JOIN ({USER_SEGMENTATION_REFRESH}) USING (user_id, order_dow, days_since_prior_order)
WHERE user_segmentation <> ''"""

CATEGORY_DRIFT_AUDIT = f"""
WITH published AS (
    FROM user_category
    QUALIFY user_category_key = max(user_category_key) OVER (PARTITION BY user_id)
)
SELECT user_id, p.user_category AS stored_category, c.user_category AS computed_category,
    CASE WHEN user_category_key IS NULL THEN 'missing'
        WHEN n_lines IS NULL THEN 'orphan' ELSE 'stale' END AS status
FROM published p FULL JOIN ({USER_CATEGORIES}) c USING (user_id)
WHERE user_id IS NOT NULL AND NOT coalesce(p.user_category = c.user_category, false)"""

CATEGORY_TRANSITIONS = f"""
WITH to_date AS (
    SELECT user_id, loads.load_id, {BUCKET_AGGREGATES}
    FROM (SELECT DISTINCT user_id, load_id FROM order_details) loads
    JOIN order_details lines USING (user_id) WHERE lines.load_id <= loads.load_id GROUP BY ALL
)
SELECT user_id, load_id,
    lag({category()}) OVER (PARTITION BY user_id ORDER BY load_id) AS old_category,
    {category()} AS new_category
FROM to_date QUALIFY old_category IS DISTINCT FROM new_category"""

CATEGORY_THRESHOLD_SWEEP = f"""
SELECT mom_threshold, single_threshold, pet_threshold, user_category, count(user_id) AS n_users,
    count(user_id) FILTER ({category()} <> user_category) AS n_moved_in
FROM (VALUES (0.4), (0.5), (0.6)) m (mom_threshold)
JOIN (VALUES (0.5), (0.6), (0.7)) s (single_threshold) ON true
JOIN (VALUES (0.2), (0.3), (0.4)) p (pet_threshold) ON true
JOIN (VALUES ('Mom'), ('Single'), ('Pet Friendly'), ('A complete mystery')) c (user_category)
    ON true
LEFT JOIN (SELECT user_id, {BUCKET_AGGREGATES} FROM order_details GROUP BY user_id)
    ON {category("mom_threshold", "single_threshold", "pet_threshold")} = user_category
GROUP BY ALL"""

CATEGORY_SEGMENT_MATRIX = f"""
WITH users AS (
    SELECT *, count(user_id) OVER (PARTITION BY user_category) AS category_size
    FROM ({USER_CATEGORIES})
)
SELECT user_category, user_segmentation, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
    count(DISTINCT user_id) / max(category_size) AS user_share
FROM ({USER_SEGMENTATION_REFRESH}) JOIN users USING (user_id) GROUP BY ALL"""

SEGMENT_MIGRATION = f"""
SELECT user_id, user_segmentation, count(*) FILTER (NOT promoted) AS rows_before,
    count(*) FILTER (promoted) AS rows_after, if(bool_and(promoted), 'entered', 'left') AS movement
FROM (
    SELECT *, false AS promoted FROM ({USER_SEGMENTATION_REFRESH})
    UNION ALL
    SELECT *, true
    FROM ({segments_sql("(FROM order_details UNION ALL BY NAME FROM staging_order_details)")})
)
WHERE user_id IS NOT NULL AND user_segmentation <> ''
GROUP BY ALL HAVING count(DISTINCT promoted) = 1"""

TOP_PRODUCTS_BY_CATEGORY = f"""
SELECT user_category,
    (row_number() OVER (PARTITION BY user_category ORDER BY quantity DESC, product_upper))::INT
        AS place,
    product_upper, quantity, n_users
FROM (
    SELECT user_category, {upper("product")} AS product_upper, {QUANTITY} AS quantity,
        count(DISTINCT user_id) AS n_users
    FROM order_details JOIN ({USER_CATEGORIES}) USING (user_id)
    WHERE product IS NOT NULL AND add_to_cart_order IS NOT NULL GROUP BY ALL
) QUALIFY place <= 10"""
