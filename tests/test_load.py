"""End-to-end load tests on a small dataset with hand-computed expected results."""

import json
from dataclasses import replace

import pytest

from aislewise.cli import main
from aislewise.errors import DataQualityError, WarehouseError
from aislewise.plans.load import LoadStep, run_load
from aislewise.rules import Rules
from aislewise.sources.database import embedded_database
from aislewise.sources.locations import Folder, JdbcTable, Sources
from aislewise.storage import tables
from aislewise.storage.warehouse import Table
from aislewise.streaming.orders import start_folder_ingest
from tests.brute_force import ORDER_COLUMNS
from tests.support import assert_same_rows, collect_rows

CSV_HEADER = ",".join(ORDER_COLUMNS).upper()
PRODUCTS = [
    ("Whole Milk", "milk", "dairy eggs"),
    ("WHOLE MILK", "Milk", "Dairy Eggs"),
    (" Rye Bread ", "bread", "bakery"),
    ("Tuna Can", "canned fish", "canned goods"),
    ("Cat Food", "cat care", "pets"),
    ("Cola A", "soda", "beverages"),
    ("Cola B", "soda", "beverages"),
    ("Apple", "fruit", "produce"),
    ("Trail Mix", "nuts", "snacks"),
    ("Trail Mix", "nuts", "bulk"),
]
ORDER_FILE_RECORDS = {
    "first.csv": [
        "1,1,2,0,-9,7.0,whole milk|MILK|6~Apple|fruit|4",
        "2,2,2,0,10,-7.0,Whole Mlk|MILK|-1~Apple|fruit|1",
        "3,3,2,0,24,7.0,Cola C|soda|3",
    ],
    "second.csv": [
        "4,4,2,0,8,7.0,Tuna Can|canned fish|2~Apple|wrong aisle|3",
        "5,5,2,1,8,10.0,Trail Mix|nuts|2~Apple|fruit|many",
        '6,6,2,1,8,10.0," Cat Food | cat care |1"',
        "too,short",
    ],
}
DATABASE_ORDERS = [
    (7, 7, 2, 2, 8, 20.0, "Rye Bread|bread|2"),
    (8, 7, 3, 2, 8, 20.0, "Rye Bread|bread|2"),
    (9, 7, 4, 2, 8, 8.0, "Apple|fruit|1"),
    (10, 7, 1, 2, 8, None, "Apple|fruit|1"),
]
EXPECTED_LINES = [
    ("1", "whole milk", "milk", "dairy eggs", 6),
    ("1", "Apple", "fruit", "produce", 4),
    ("2", "Whole Milk", "MILK", "dairy eggs", 1),
    ("2", "Apple", "fruit", "produce", 1),
    ("3", "Cola B", "soda", "beverages", 3),
    ("4", "Tuna Can", "canned fish", "canned goods", 2),
    ("4", "Apple", "wrong aisle", None, 3),
    ("5", "Trail Mix", "nuts", "snacks", 2),
    ("5", "Trail Mix", "nuts", "bulk", 2),
    ("6", "Cat Food", "cat care", "pets", 1),
    ("7", "Rye Bread", "bread", "bakery", 2),
    ("8", "Rye Bread", "bread", "bakery", 2),
    ("9", "Apple", "fruit", "produce", 1),
    ("10", "Apple", "fruit", "produce", 1),
]
MYSTERY_CATEGORY = "A complete mystery"
# Columns: user ID, four bucket totals, overall total, category, segment.
EXPECTED_USERS = [
    ("1", 6, None, None, 4, 10, "Mom", "You've Got a Friend in Me"),
    ("2", 1, None, None, 1, 2, MYSTERY_CATEGORY, ""),
    ("3", None, 3, None, None, 3, "Single", ""),
    ("4", None, 2, 2, None, 5, "Pet Friendly", ""),
    ("5", None, 2, None, 2, 4, MYSTERY_CATEGORY, "Baby come Back"),
    ("6", None, None, 1, None, 1, "Pet Friendly", ""),
    ("7", 4, None, None, 2, 6, "Mom", "Special Offers"),
]


def write_orders(output_dir, filename, records):
    output_dir.mkdir(exist_ok=True)
    (output_dir / filename).write_text(
        "\n".join([CSV_HEADER, *records]), encoding="cp1252"
    )


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory):
    catalog_dir = tmp_path_factory.mktemp("catalog")
    orders_dir = tmp_path_factory.mktemp("files")
    items = [
        dict(zip(("product_name", "aisle", "department"), row)) for row in PRODUCTS
    ]
    (catalog_dir / "products.json").write_text(
        json.dumps({"results": [{"items": items}]})
    )
    (catalog_dir / "retry.json").write_text('{"status": "error"}')
    for filename, records in ORDER_FILE_RECORDS.items():
        write_orders(orders_dir, filename, records)
    with embedded_database(spark) as database:
        database.append(
            spark.createDataFrame(DATABASE_ORDERS, CSV_HEADER.split(",")),
            "order_details",
        )
        order_table = JdbcTable(database.url, "order_details")
        yield Sources(Folder(str(catalog_dir)), Folder(str(orders_dir)), order_table)


def assert_loaded(warehouse, times=1):
    def read_table(spec, *columns):
        return collect_rows(warehouse[spec].read().drop(spec.key or ""), *columns)

    line_columns = ("order_id", "product", "aisle", "department", "add_to_cart_order")
    products = [
        (name.strip(), *attributes)
        for name, *attributes in PRODUCTS
        if name != "WHOLE MILK"
    ]
    assert_same_rows(read_table(tables.STAGING_PRODUCT_DETAILS), products)
    assert_same_rows(
        warehouse[tables.PRODUCT_DETAILS].read(),
        [(key, *row) for key, row in enumerate(products, start=9 * times - 8)],
    )
    assert_same_rows(
        read_table(tables.STAGING_ORDER_DETAILS, *line_columns), EXPECTED_LINES
    )
    assert_same_rows(
        read_table(tables.ORDER_DETAILS, *line_columns), EXPECTED_LINES * times
    )
    history = [(*user[:6], None) for user in EXPECTED_USERS]
    assert_same_rows(read_table(tables.STAGING_USER_CATEGORY), history * times)
    assert_same_rows(
        read_table(tables.USER_CATEGORY),
        [(user[0], user[6]) for user in EXPECTED_USERS],
    )
    assert_same_rows(
        read_table(tables.USER_SEGMENTATION),
        [(user[0], user[7]) for user in EXPECTED_USERS],
    )
    assert (
        read_table(tables.REJECTED_CATALOG, "body")
        == [('{"status": "error"}',)] * times
    )
    short_record = ("second.csv", "too,short")
    assert (
        read_table(tables.REJECTED_RECORDS, "source", "record")
        == [short_record] * times
    )
    assert (
        read_table(tables.REJECTED_LINES, "order_id", "item")
        == [("5", "Apple|fruit|many")] * times
    )


def test_initial_load_idempotent_rerun_second_load_and_withdrawal(
    spark, sources, warehouse
):
    for _ in range(2):
        run_load(spark, sources, warehouse.location, 1)
    assert_loaded(warehouse)
    labels = collect_rows(warehouse[tables.USER_CATEGORY].read())

    run_load(spark, sources, warehouse.location, 2)
    assert_loaded(warehouse, times=2)
    assert_same_rows(warehouse[tables.USER_CATEGORY].read(), labels)
    keys = collect_rows(
        warehouse[tables.ORDER_DETAILS].read(), "prod_order_details_key", "load_id"
    )
    assert sorted(keys) == [(key, 1 if key <= 14 else 2) for key in range(1, 29)]

    for _ in range(2):
        main(["withdraw", "--warehouse", warehouse.location, "--load-id", "1"])
    remaining_keys = collect_rows(
        warehouse[tables.ORDER_DETAILS].read(), "prod_order_details_key", "load_id"
    )
    assert sorted(remaining_keys) == sorted(keys)[14:]
    assert warehouse[tables.STAGING_USER_CATEGORY].read().count() == len(EXPECTED_USERS)
    assert_same_rows(warehouse[tables.USER_CATEGORY].read(), labels)


def test_unfinished_load_publishes_nothing_and_blocks_next_load(
    spark, sources, warehouse
):
    run_load(spark, sources, warehouse.location, 5, stop_after=LoadStep.BUCKET_HISTORY)
    assert warehouse[tables.STAGING_USER_CATEGORY].read().count() == len(EXPECTED_USERS)
    assert warehouse[tables.ORDER_DETAILS].read().isEmpty()
    with pytest.raises(WarehouseError, match="load 5 is unfinished"):
        run_load(spark, sources, warehouse.location, 6)
    with pytest.raises(WarehouseError, match="load 5 is unfinished"):
        start_folder_ingest(warehouse, sources.order_files.path)

    missing_sources = replace(
        sources, catalog=Folder("/gone"), order_files=Folder("/gone")
    )
    run_load(spark, missing_sources, warehouse.location, 5)
    assert_loaded(warehouse)
    with pytest.raises(WarehouseError, match="not above"):
        run_load(spark, sources, warehouse.location, 4)


@pytest.mark.parametrize(
    ("basket", "rules"),
    [
        ("Apple|fruit|10000", Rules(fail_on_invalid_line=True)),
        ("zzzz|fruit|1", Rules(fail_on_unknown_product=True)),
    ],
)
def test_strict_rules_abort_load(spark, sources, warehouse, tmp_path, basket, rules):
    write_orders(tmp_path / "files", "bad.csv", [f"1,1,1,0,1,1,{basket}"])
    invalid_sources = replace(sources, order_files=Folder(str(tmp_path / "files")))
    with pytest.raises(DataQualityError, match=basket.split("|")[0]):
        run_load(spark, invalid_sources, warehouse.location, 1, rules)
    assert warehouse[tables.STAGING_ORDER_DETAILS].read().isEmpty()
