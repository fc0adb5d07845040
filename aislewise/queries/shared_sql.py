"""Shared fragments for the DuckDB reference SQL in this package's ``*_sql`` modules.

The reference SQL defines each query's expected result and favors simplicity over scalability. It
shares no code or constants with the Spark jobs, so tests can use it as an independent oracle.
"""

# Regex character class of the whitespace that is stripped from strings.
_WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"
_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

LINE_COLUMNS = """order_id, user_id, order_number, order_dow, order_hour_of_day,
    days_since_prior_order, product, aisle, department, add_to_cart_order"""

QUANTITY = "sum(add_to_cart_order)::DECIMAL(26, 2)"

ORDER_NUMBER = r"""CASE WHEN regexp_full_match(order_number, '[0-9]{1,9}(\.0)?')
    THEN nullif(split_part(order_number, '.', 1)::BIGINT, 0) END"""

RECENCY_BAND = """CASE WHEN days_since_prior_order <= 7 THEN 'YGAFIM'
    WHEN days_since_prior_order BETWEEN 10 AND 19 THEN 'BCB'
    WHEN days_since_prior_order >= 20 THEN 'SO' END"""

# Departments included in each user category's bucket.
_BUCKET_DEPARTMENTS = {
    "mom": "'dairy eggs', 'bakery', 'household', 'babies'",
    "single": "'canned goods', 'meat seafood', 'alcohol', 'snacks', 'beverages'",
    "pet": "'canned goods', 'pets', 'frozen'",
}
_BUCKET_CONDITIONS = {
    **{
        bucket: f"lower(department) IN ({departments})"
        for bucket, departments in _BUCKET_DEPARTMENTS.items()
    },
    "mystery": f"lower(department) NOT IN ({', '.join(_BUCKET_DEPARTMENTS.values())})",
    "total": "true",
}
BUCKET_AGGREGATES = ", ".join(
    f"(sum(add_to_cart_order) FILTER ({condition}))::DECIMAL(26, 2) AS {bucket}"
    for bucket, condition in _BUCKET_CONDITIONS.items()
)


def upper(expr: str) -> str:
    """Return SQL that uppercases ``expr``, expanding the sharp s to SS since DuckDB does not."""
    return f"upper(replace({expr}, 'ß', 'ss'))"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def product_match_condition(line_alias: str, product_alias: str) -> str:
    """Return the case-insensitive join condition between order lines and catalog rows."""
    return f"""{upper(f"{line_alias}.product")} = {upper(f"{product_alias}.product_name")}
        AND {upper(f"{line_alias}.aisle")} = {upper(f"{product_alias}.aisle")}"""


def product_key_condition(left_alias: str, right_alias: str) -> str:
    key_columns = ("product_name", "aisle", "department")
    return " AND ".join(
        f"{left_alias}.{name} IS NOT DISTINCT FROM {right_alias}.{name}"
        for name in key_columns
    )


def category(
    mom_threshold: str = "0.5",
    single_threshold: str = "0.6",
    pet_threshold: str = "0.3",
) -> str:
    """Return SQL that derives the user category from the ``BUCKET_AGGREGATES`` columns."""
    return f"""CASE WHEN sign(total) * (mom - {mom_threshold} * total) > 0 THEN 'Mom'
        WHEN sign(total) * (single - {single_threshold} * total) > 0 THEN 'Single'
        WHEN sign(total) * (pet - {pet_threshold} * total) > 0 THEN 'Pet Friendly'
        ELSE 'A complete mystery' END"""


def slot_totals_sql(lines_table: str, entity_column: str, total_alias: str) -> str:
    return f"""
    SELECT {entity_column}, order_dow, days_since_prior_order, {RECENCY_BAND} AS segmentation,
        {QUANTITY} AS {total_alias}
    FROM {lines_table} WHERE segmentation IS NOT NULL GROUP BY ALL"""


def quartiles_sql(lines_table: str) -> str:
    return f"""
    SELECT order_dow, days_since_prior_order, segmentation, count(size) AS n_orders,
        quantile_cont((size * 100)::DOUBLE, 0.25) / 100 AS q1,
        quantile_cont((size * 100)::DOUBLE, 0.5) / 100 AS q2,
        quantile_cont((size * 100)::DOUBLE, 0.75) / 100 AS q3
    FROM ({slot_totals_sql(lines_table, "order_id", "size")}) WHERE order_dow IS NOT NULL GROUP BY ALL"""


def segments_sql(lines_table: str) -> str:
    return f"""
    SELECT * EXCLUDE (n_orders), CASE
        WHEN segmentation = 'YGAFIM' AND total_products > q3::DECIMAL(26, 4)
            THEN 'You''ve Got a Friend in Me'
        WHEN segmentation = 'BCB' AND total_products > q2::DECIMAL(26, 4) THEN 'Baby come Back'
        WHEN segmentation = 'SO' AND total_products > q1::DECIMAL(26, 4) THEN 'Special Offers'
        ELSE '' END AS user_segmentation
    FROM ({slot_totals_sql(lines_table, "user_id", "total_products")})
    LEFT JOIN ({quartiles_sql(lines_table)}) USING (order_dow, days_since_prior_order, segmentation)"""


def _parse_abs_sql(expr: str, sql_type: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}')
        THEN try_cast(abs(try_cast({expr} AS DECIMAL(38, 20))) AS {sql_type}) END"""


USER_CATEGORIES = f"""
SELECT user_id, n_lines, total AS buy_total, {category()} AS user_category
FROM (SELECT user_id, count(*) AS n_lines, {BUCKET_AGGREGATES} FROM order_details GROUP BY user_id)"""

BASKET_ITEMS = f"""
SELECT *, nullif({strip("split_part(item, '|', 1)")}, '') AS product,
    nullif({strip("split_part(item, '|', 2)")}, '') AS aisle,
    nullif({strip("split_part(item, '|', 3)")}, '') AS quantity_text,
    nullif({strip("order_hour_of_day")}, '') AS hour_text,
    nullif({strip("days_since_prior_order")}, '') AS days_text
FROM (
    SELECT * EXCLUDE (items), unnest(items) AS item, unnest(range(len(items)))::INT AS item_pos
    FROM (SELECT *, string_split(coalesce(order_detail, ''), '~') AS items FROM db_orders)
)"""

VALIDATED_ITEMS = f"""
SELECT *, CASE WHEN hour_text IS NOT NULL AND hour_value IS NULL THEN 'bad_hour'
    WHEN days_text IS NOT NULL AND days_value IS NULL THEN 'bad_days'
    WHEN quantity_text IS NOT NULL AND add_to_cart_order IS NULL THEN 'bad_quantity'
    WHEN length(product) > 200 THEN 'long_product'
    WHEN length(aisle) > 100 THEN 'long_aisle' END AS reason
FROM (
    SELECT *, {_parse_abs_sql("hour_text", "INT")} AS hour_value,
        {_parse_abs_sql("days_text", "INT")} AS days_value,
        {_parse_abs_sql("quantity_text", "DECIMAL(6, 2)")} AS add_to_cart_order
    FROM ({BASKET_ITEMS})
)"""

VALID_LINES = f"""
SELECT order_id::TEXT AS order_id, user_id::TEXT AS user_id, order_number::TEXT AS order_number,
    order_dow::TEXT AS order_dow, hour_value AS order_hour_of_day,
    days_value AS days_since_prior_order, item_pos, product, aisle, add_to_cart_order
FROM ({VALIDATED_ITEMS}) WHERE reason IS NULL"""


def _item_field_sql(field_name: str) -> str:
    return f"item ->> list_filter(json_keys(item), lambda k: lower(k) = '{field_name}')[1] AS {field_name}"


CATALOG_ITEMS = f"""
SELECT response_id, fetched_at, item_pos,
    {_item_field_sql("product_name")}, {_item_field_sql("aisle")}, {_item_field_sql("department")}
FROM (
    SELECT response_id, fetched_at, unnest(items) AS item,
        unnest(range(len(items)))::INT AS item_pos
    FROM (
        SELECT *, json_extract(if(json_valid(body), body, NULL), '$.results[0].items[*]') AS items
        FROM catalog_responses
    )
) WHERE json_type(item) = 'OBJECT'"""

STRIPPED_CATALOG_ITEMS = f"""
SELECT * REPLACE ({strip("product_name")} AS product_name, {strip("aisle")} AS aisle,
    {strip("department")} AS department)
FROM ({CATALOG_ITEMS})"""
