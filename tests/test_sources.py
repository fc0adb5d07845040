"""Tests for the file, JSON and database readers. All malformed input is synthetic."""

import csv
import io
import json
import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from aislewise.session import temporary_settings
from aislewise.sources.catalog import parse_responses
from aislewise.sources.database import embedded_database
from aislewise.sources.file_folders import read_file_folder, restore_file_folder
from aislewise.sources.file_pieces import split_large_files
from aislewise.sources.order_files import (
    UTF_8,
    filter_accepted_records,
    parse_order_files,
)
from aislewise.storage.scratch import materialize
from aislewise.storage.tables import REJECTED_CATALOG, REJECTED_RECORDS
from aislewise.storage.warehouse import WriteId
from tests import brute_force as plain
from tests.support import (
    assert_same_rows,
    make_table_df,
    get_physical_plan,
    collect_rows,
)

CSV_HEADER = ",".join(plain.ORDER_COLUMNS).upper().encode() + b"\r\n"
WRITE_ID = WriteId("test", 1)
NOW = datetime(2024, 3, 4)


def files(spark, contents: dict[str, bytes]):
    return make_table_df(
        spark, "order_files", [(name, NOW, data) for name, data in contents.items()]
    )


def parse_baskets(spark, *fields: bytes, **options) -> list[str]:
    content = CSV_HEADER + b"".join(
        b"1,2,3,4,5,6," + field + b"\r\n" for field in fields
    )
    parsed = parse_order_files(files(spark, {"a.csv": content}), **options)
    return [
        row.order_detail
        for row in parsed.filter("reason IS NULL").sort("record_pos").collect()
    ]


def test_decodes_all_cp1252_characters_and_utf8(spark):
    text = bytes(range(0x80, 0x100)).decode("cp1252", errors="ignore")
    assert parse_baskets(spark, text.encode("cp1252")) == [text]
    assert parse_baskets(spark, "Чай ™".encode(), encoding=UTF_8) == ["Чай ™"]


def test_unescaped_quote_does_not_consume_later_records(spark):
    assert parse_baskets(spark, b'9" tray', b"next", b'12" tray') == [
        '9" tray',
        "next",
        '12" tray',
    ]


def test_parses_field_with_many_escaped_quotes(spark):
    assert parse_baskets(spark, b'"' + b'a"",\n' * 200_000 + b'"') == [
        'a",\n' * 200_000
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('NA",\r\n\\ é…', max_size=5), min_size=6, max_size=8),
        min_size=60,
        max_size=60,
    )
)
def test_csv_writer_output_round_trips(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    parsed = parse_order_files(
        files(spark, {"a": CSV_HEADER + buffer.getvalue().encode("cp1252")})
    )
    expected = [
        ("a", *(None if field in plain.NULL_TOKENS else field for field in record))
        for record in records
        if len(record) == 7
    ]
    assert_same_rows(filter_accepted_records(parsed), expected)


def test_read_file_folder_returns_all_files_with_original_names(spark, tmp_path):
    names = ["plain.csv", "with space (1).csv", "[2] 100%41.csv", "_late.csv", ".x.csv"]
    contents = {name: name.encode() for name in names} | {
        "empty.csv": b"",
        "_empty": b"",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    for name_filter in (None, names[2:]):
        actual = read_file_folder(spark, str(tmp_path), names=name_filter).drop(
            "landed_at"
        )
        assert_same_rows(
            actual, [(name, contents[name]) for name in name_filter or contents]
        )


@pytest.mark.parametrize("piece_bytes", [31, 1000])
def test_split_and_whole_files_parse_to_same_records(spark, tmp_path, piece_bytes):
    rng = random.Random(0)
    buffer = io.StringIO()
    for i in range(200):
        lengths = [rng.randrange(6) for _ in range(6)] + [rng.choice([5, 300])]
        csv.writer(buffer).writerow(
            "".join(rng.choices('ab",\n™', k=n)) for n in lengths
        )
        buffer.write('1,2,3,4,5,6,9" tray\n\ntoo,short\n' if i % 7 == 0 else "")
    records = buffer.getvalue().encode("cp1252")
    noise = [b"1,2,3,4,5,6,", b'"', b'""', b",", b"\n", b"\r\n", b"\r", b"x"]
    contents = {
        "large [100%] a+b.csv": b"\n" * 50 + CSV_HEADER + records,
        "_hidden.csv": CSV_HEADER + records + b"1,2,3,4,5,6,no line end\r",
        "bad header": b"a,b\n" + records,
        "marked": b"\xef\xbb\xbf" + CSV_HEADER + records,
        "long header": b'"'
        + b"note\n" * 14_000
        + b'",'
        + CSV_HEADER
        + b"0,1,2,3,4,5,6,7\n" * 90,
        "never closed": CSV_HEADER + b'1,2,3,4,5,6,"open\n' + b"1,2,3,4,5,6,7\n" * 90,
        "blank": b"\r\n" * 600,
        **{
            f"noise {n}": CSV_HEADER + b"".join(rng.choices(noise, k=900))
            for n in range(8)
        },
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    # Use a ViewFs mount, which only resolves through Hadoop with the session's configuration.
    mount_key = f"fs.viewfs.mounttable.pieces{piece_bytes}.link./in"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())

    archive = materialize(files(spark, contents))
    expected = collect_rows(parse_order_files(archive))
    assert sum(row[0].startswith("large") for row in expected) == 200 + 2 * 29
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "16k"}):
        folder_df = read_file_folder(
            spark, f"viewfs://pieces{piece_bytes}/in", piece_bytes
        )
    for splits in map(
        materialize, (folder_df, split_large_files(archive, piece_bytes))
    ):
        large_file_splits = splits.filter("startswith(file_name, 'large')")
        assert (
            max(len(row.content) for row in large_file_splits.collect())
            < piece_bytes + 900
        )
        assert_same_rows(parse_order_files(splits), expected)


def test_restore_rejects_path_traversal_and_existing_folder(spark, tmp_path):
    valid_files = {"a (1).csv": b"\xff", "empty.csv": b"", "_b [2].csv": b"b"}
    archive = files(spark, valid_files | {"../escape.csv": b"x", "..": b"y"})
    folder = tmp_path / "new folder"
    skipped_df = restore_file_folder(archive, str(folder))
    assert {
        path.name: path.read_bytes() for path in tmp_path.rglob("*.csv")
    } == valid_files
    assert sorted(collect_rows(skipped_df, "file_name")) == [
        ("..",),
        ("../escape.csv",),
    ]
    with pytest.raises(FileExistsError):
        restore_file_folder(archive, str(folder))


def test_response_body_must_be_single_json_document_with_object_as_first_result(spark):
    result = '{"items": [{"product_name": "Tea"}]}'
    valid = f'{{"results": [{result}, "anything"]}}'
    bodies = [
        f" {valid}\n",
        *(
            valid + suffix
            for suffix in (',"x":1', ',"complete":true}', "]", f",{valid}", "x")
        ),
        f'{{"results": [{result}], "n": NaN}}',
        json.dumps({"results": [result]}),
    ]
    responses = make_table_df(
        spark, "catalog_responses", [(i, NOW, b) for i, b in enumerate(bodies)]
    )
    actual = sorted(collect_rows(parse_responses(responses), "response_id", "reason"))
    assert actual == [
        (0, None),
        *((i, "unreadable_response") for i in range(1, len(bodies))),
    ]


def test_partitioned_jdbc_read_returns_all_rows(spark, capsys):
    rows = [(None, "no id"), *((order_id, None) for order_id in range(-50, 50))]
    with embedded_database(spark) as database:
        database.append(
            spark.createDataFrame(rows, "Order_ID bigint, DETAIL string"), "orders"
        )
        df = database.read("orders", split_column="order_id")
        assert df.columns == ["order_id", "detail"]
        assert "numPartitions=8" in get_physical_plan(df, capsys)
        assert_same_rows(df, rows)
        assert_same_rows(database.read("orders"), rows)


@pytest.mark.parametrize("kind", ["BIGINT", "DECIMAL(20)", "VARCHAR(20)"])
def test_jdbc_partitions_are_balanced_for_skewed_ids(spark, kind):
    ids = [*range(150), *(10**15 + i for i in range(10))]
    values = ", ".join(
        f"('{order_id}')" if "CHAR" in kind else f"({order_id})" for order_id in ids
    )
    with embedded_database(spark) as database:
        database.max_connections = n_partitions = max(
            8, spark.sparkContext.defaultParallelism
        )
        database.execute(f"CREATE TABLE orders (order_id {kind})")
        assert database.read("orders", split_column="order_id").isEmpty()
        database.execute(f"INSERT INTO orders VALUES {values}")
        df = database.read("orders", split_column="order_id")
        rows = collect_rows(df.selectExpr("bigint(order_id)", "spark_partition_id()"))
    assert sorted(order_id for order_id, _ in rows) == ids
    assert (
        max(Counter(partition for _, partition in rows).values())
        <= len(ids) / n_partitions + 1
    )


def test_edge_case_string_ids_are_read_exactly_once(spark):
    ids = [
        "",
        " ",
        "a",
        "a ",
        "a!",
        "a'b",
        "a\\",
        "' OR 1=1 --",
        "ß",
        "😀",
        *["hot"] * 6,
    ]
    values = ", ".join("('{}')".format(text.replace("'", "''")) for text in ids)
    with embedded_database(spark) as database:
        database.execute(
            "CREATE TABLE orders (id VARCHAR(20))",
            f"INSERT INTO orders VALUES {values}, (NULL)",
        )
        assert_same_rows(
            database.read("orders", "id"), [(text,) for text in [*ids, None]]
        )
