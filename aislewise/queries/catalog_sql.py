"""DuckDB reference SQL for the expected results of the catalog queries."""

from aislewise.queries.shared_sql import (
    CATALOG_ITEMS,
    STRIPPED_CATALOG_ITEMS,
    VALID_LINES,
    product_key_condition,
    upper,
)

CATALOG_ITEM_READ = f"SELECT * EXCLUDE (fetched_at) FROM ({CATALOG_ITEMS})"

STAGED_CATALOG_MERGE = f"""
WITH staged AS (
    SELECT product_name, aisle, department, min(product_details_key) AS first_key
    FROM staging_product_details GROUP BY ALL
)
SELECT *, 'kept' AS action FROM product_details p
WHERE NOT EXISTS (FROM staged s WHERE {product_key_condition("p", "s")})
UNION ALL
SELECT (SELECT coalesce(max(prod_product_details_key), 0) FROM product_details)
        + row_number() OVER (ORDER BY first_key),
    product_name, aisle, department,
    if(EXISTS (FROM product_details p WHERE {product_key_condition("p", "s")}), 'replaced', 'inserted')
FROM staged s"""

CATALOG_FANOUT_IMPACT = f"""
WITH ambiguous AS (
    SELECT {upper("product_name")} AS product_upper, {upper("aisle")} AS aisle_upper,
        count(*) AS n_catalog_rows, count(DISTINCT lower(department)) AS n_departments
    FROM product_details WHERE product_name IS NOT NULL AND aisle IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1
)
SELECT ambiguous.*, count(item_pos) AS n_lines,
    count(item_pos) * (n_catalog_rows - 1) AS extra_lines,
    (coalesce(sum(add_to_cart_order), 0) * (n_catalog_rows - 1))::DECIMAL(26, 2) AS extra_quantity
FROM ambiguous
LEFT JOIN ({VALID_LINES}) ON {upper("product")} = product_upper AND {upper("aisle")} = aisle_upper
GROUP BY product_upper, aisle_upper, n_catalog_rows, n_departments"""

CATALOG_DEPARTMENT_HISTORY = f"""
WITH listings AS (
    SELECT {upper("product_name")} AS product_upper, {upper("aisle")} AS aisle_upper,
        lower(department) AS department, fetched_at,
        row_number() OVER (ORDER BY fetched_at, response_id, item_pos) AS moment
    FROM ({STRIPPED_CATALOG_ITEMS}) WHERE product_name <> '' AND aisle <> '' AND department <> ''
), changes AS (
    SELECT *, department IS DISTINCT FROM
        lag(department) OVER (PARTITION BY product_upper, aisle_upper ORDER BY moment) AS changed
    FROM listings
), runs AS (
    SELECT product_upper, aisle_upper, version::INT AS version, department,
        min(fetched_at) AS valid_from, count(*) AS n_items
    FROM (
        SELECT *, sum(changed::INT)
            OVER (PARTITION BY product_upper, aisle_upper ORDER BY moment) AS version
        FROM changes
    ) GROUP BY ALL
)
SELECT * EXCLUDE (n_items),
    lead(valid_from) OVER (PARTITION BY product_upper, aisle_upper ORDER BY version) AS valid_to,
    n_items
FROM runs"""
