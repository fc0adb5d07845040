"""Tests for atomic, idempotent table writes and scratch space cleanup."""

from pathlib import Path
from urllib.parse import unquote, urlsplit

import pytest
from pyspark.errors import PySparkException

from aislewise.errors import DataQualityError, WarehouseError
from aislewise.session import run_concurrently
from aislewise.storage.scratch import materialize, scratch_scope
from aislewise.storage.tables import USER_CATEGORY
from aislewise.storage.warehouse import Warehouse, WriteId
from tests.support import assert_same_rows, make_table_df, collect_rows


def labels(spark, *user_ids):
    rows = [("Mom", user_id) for user_id in user_ids]
    return spark.createDataFrame(rows, "user_category string, user_id string")


def read_user_ids(table):
    return sorted(row.user_id for row in table.read().collect())


def get_input_files(df) -> set[Path]:
    return {Path(unquote(urlsplit(uri).path)) for uri in df.inputFiles()}


@pytest.fixture
def table(warehouse):
    return warehouse[USER_CATEGORY]


def test_new_warehouse_has_seven_empty_tables_in_two_namespaces(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_tables()
    assert {path.name: len(list(path.iterdir())) for path in tmp_path.iterdir()} == {
        "public": 4,
        "staging": 3,
    }
    assert warehouse[USER_CATEGORY].read().schema == USER_CATEGORY.schema
    assert warehouse[USER_CATEGORY].read().isEmpty()


def test_writes_are_idempotent_per_write_id(spark, table):
    for user_id, write_number in (("a", 1), ("b", 1), ("c", 2), ("d", 1)):
        table.append(labels(spark, user_id), WriteId("load", write_number))
    table.append(labels(spark, "e"), WriteId("stream", 1))
    table.truncate(WriteId("load", 2))
    assert read_user_ids(table) == ["a", "c", "e"]


def test_surrogate_keys_keep_increasing_after_truncate(spark, table):
    table.append(labels(spark, "a", "b"))
    max_key = max(collect_rows(table.read(), "user_category_key"))
    table.truncate()
    table.append(labels(spark, "c"))
    assert min(collect_rows(table.read(), "user_category_key")) > max_key


def test_failed_write_leaves_table_unchanged(spark, table):
    table.append(labels(spark, "a"))
    failing_df = labels(spark, *"bcdefg").filter("assert_true(user_id <> 'g') IS NULL")
    with pytest.raises(PySparkException):
        table.replace(failing_df, WriteId("load", 1))
    assert read_user_ids(table) == ["a"]
    assert not table.has(WriteId("load", 1))


@pytest.mark.parametrize("keys", [(8, 8), (8, None), (5,), (3,)])
def test_surrogate_keys_must_be_non_null_unique_and_increasing(spark, table, keys):
    table.append(make_table_df(spark, "user_category", [(5, "a", None)]))
    with pytest.raises(DataQualityError):
        table.append(
            make_table_df(spark, "user_category", [(key, "b", None) for key in keys])
        )
    assert read_user_ids(table) == ["a"]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, table):
    table.append(labels(spark, "a", "b"))
    snapshot = table.read()
    table.replace(snapshot.filter("user_id = 'b'"))
    assert (snapshot.count(), read_user_ids(table)) == (2, ["b"])


def test_rewrite_does_not_modify_unaffected_or_external_files(spark, table, tmp_path):
    external_path = str(tmp_path / "outside")
    existing_df = make_table_df(
        spark, "user_category", [(1, "a", None), (2, "b", None)]
    )
    existing_df.coalesce(1).write.parquet(external_path)
    table.adopt(external_path)
    external_files = get_input_files(table.read())
    table.append(labels(spark, "c"))
    appended_files = get_input_files(table.read()) - external_files

    table.rewrite(
        lambda df: df.filter("user_id = 'a'"), lambda df: df.filter("user_id > 'a'")
    )
    assert read_user_ids(table) == ["b", "c"]
    assert (
        get_input_files(table.read()) & (external_files | appended_files)
        == appended_files
    )
    assert spark.read.parquet(external_path).count() == 2


def test_compaction_preserves_rows_and_write_ids(spark, table):
    for write_number in range(3):
        table.append(labels(spark, "a", "b"), WriteId("load", write_number))
    expected = collect_rows(table.read())
    table.compact()
    assert_same_rows(table.read(), expected)
    assert len(get_input_files(table.read())) == 1
    assert table.has(WriteId("load", 2))


def test_resolves_latest_version_after_many_commits(table):
    for write_number in range(70):
        assert not table.has(WriteId("load", write_number))
        table.truncate(WriteId("load", write_number))
        assert table.has(WriteId("load", write_number))


def test_detects_concurrent_write_conflict(spark, table):
    table.append(labels(spark, "a"))

    def transform_with_concurrent_append(df):
        table.append(labels(spark, "b"))
        return df

    with pytest.raises(WarehouseError, match="another job"):
        table.rewrite(lambda df: df, transform_with_concurrent_append)
    assert read_user_ids(table) == ["a", "b"]


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (inner_files,) = run_concurrently(
            spark, lambda: get_input_files(materialize(outer_df))
        )
    assert not any(path.exists() for path in inner_files)
    assert outer_df.count() == 3
