"""DuckDB reference SQL for the warehouse-wide queries."""

from collections.abc import Sequence

from aislewise.schemas import ORDER_LINE

_MAX_LENGTHS = {"product": 200, "product_name": 200, "source": 50, "user_category": 50}
_PRODUCT_COLUMNS = ("product_name", "aisle", "department")
_LINE_TEXT_COLUMNS = (
    "order_id",
    "user_id",
    "order_number",
    "order_dow",
    "product",
    "aisle",
    "department",
)
_USER_TEXT_COLUMNS = ("user_id", "user_category")


def _build_audit_sql(
    table: str,
    primary_key: str,
    text_columns: Sequence[str],
    unique_columns: Sequence[str] = (),
) -> str:
    violation_conditions = {
        "key": f"{primary_key} IS NULL OR count(*) OVER (PARTITION BY {primary_key}) > 1",
        "length": " OR ".join(
            f"length({name}) > {_MAX_LENGTHS.get(name, 100)}" for name in text_columns
        ),
    }
    if unique_columns:
        all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in unique_columns)
        violation_conditions["unique"] = (
            f"{all_not_null} AND count(*) OVER (PARTITION BY {', '.join(unique_columns)}) > 1"
        )
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{rule}' AS rule, count(*) AS n_rows,
            count(*) FILTER (broken) AS n_violations
        FROM (SELECT {condition} AS broken FROM {table})"""
        for rule, condition in violation_conditions.items()
    )


CONSTRAINT_AUDIT = " UNION ALL ".join(
    [
        _build_audit_sql(
            "product_details",
            "prod_product_details_key",
            _PRODUCT_COLUMNS,
            _PRODUCT_COLUMNS,
        ),
        _build_audit_sql(
            "staging_product_details",
            "product_details_key",
            _PRODUCT_COLUMNS,
            _PRODUCT_COLUMNS,
        ),
        _build_audit_sql("order_details", "prod_order_details_key", _LINE_TEXT_COLUMNS),
        _build_audit_sql(
            "staging_order_details",
            "order_details_key",
            (*_LINE_TEXT_COLUMNS, "source"),
        ),
        _build_audit_sql(
            "staging_user_category", "stg_user_category_key", _USER_TEXT_COLUMNS
        ),
        _build_audit_sql(
            "user_category", "user_category_key", _USER_TEXT_COLUMNS, ["user_id"]
        ),
    ]
)

STAGED_LOAD_DRIFT = " UNION ALL ".join(f"""
SELECT '{column}' AS column_name,
    (SELECT avg(({column} IS NULL)::int) FROM order_details) AS stored_null_share,
    (SELECT avg(({column} IS NULL)::int) FROM staging_order_details) AS staged_null_share,
    count(value) FILTER (n_stored > 0) AS stored_distinct,
    count(value) FILTER (n_staged > 0) AS staged_distinct,
    coalesce(sum(n_staged) FILTER (value IS NOT NULL AND n_stored = 0), 0)::bigint AS n_unseen,
    sum(abs(n_stored / (SELECT nullif(count(*), 0) FROM order_details)
        - n_staged / (SELECT nullif(count(*), 0) FROM staging_order_details))) / 2 AS distance
FROM (
    SELECT value, sum(1 - is_staged) AS n_stored, sum(is_staged) AS n_staged
    FROM (
        SELECT {column} AS value, 0 AS is_staged FROM order_details
        UNION ALL SELECT {column}, 1 FROM staging_order_details
    ) GROUP BY value
)""" for column in ORDER_LINE)

USER_COHORT_RETENTION = """
WITH known AS (FROM order_details WHERE user_id IS NOT NULL AND order_id IS NOT NULL),
loads AS (
    SELECT load_id, lag(load_id) OVER (ORDER BY load_id) AS load_before FROM known GROUP BY load_id
),
visits AS (
    SELECT user_id, load_id, count(*) AS n
    FROM (SELECT user_id, min(load_id) AS load_id FROM known GROUP BY user_id, order_id)
    GROUP BY ALL
),
members AS (SELECT user_id, min(load_id) AS cohort_load FROM visits GROUP BY ALL)
SELECT cohort_load, l.load_id, count(*) AS cohort_size, coalesce(sum(v.n), 0)::bigint AS n_orders,
    count(v.n) AS n_active,
    count(v.n) FILTER (b.n IS NULL AND l.load_id > cohort_load) AS n_returned,
    count(v.n) / count(*) AS retention
FROM members m JOIN loads l ON l.load_id >= cohort_load
LEFT JOIN visits v ON v.user_id = m.user_id AND v.load_id = l.load_id
LEFT JOIN visits b ON b.user_id = m.user_id AND b.load_id = l.load_before
GROUP BY cohort_load, l.load_id"""
