"""Tests for streaming failure recovery, restarts and idempotent batch replay."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from aislewise.errors import WarehouseError
from aislewise.plans.landing import LOADED_FILES, summarize_order_files
from aislewise.queries import streams
from aislewise.storage.tables import ORDER_DETAILS, USER_SEGMENTATION
from aislewise.storage.warehouse import Table, WriteId
from aislewise.streaming import runner, users
from aislewise.streaming.orders import start_archive_ingest, start_folder_ingest
from aislewise.streaming.replay import replay
from aislewise.streaming.runner import start_stream
from aislewise.streaming.upserts import read_current_rows, upsert_batch
from aislewise.streaming.users import LIVE_CATEGORIES
from tests.brute_force import ORDER_COLUMNS
from tests.support import assert_same_rows, make_table_df, collect_rows


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_order_file_ingest,
        streams.stream_catalog_merge,
        streams.stream_user_categories,
        streams.stream_user_segments,
        streams.stream_order_dedup,
        streams.stream_hourly_match_rate,
    ],
)
def test_batch_replay_is_idempotent_after_crash_at_each_commit(
    spark, odd_dir, monkeypatch, query
):
    expected = collect_rows(query(spark, odd_dir).drop(ORDER_DETAILS.key))
    original_commit = Table._commit
    crashed_specs = set()

    def crash_after_committing(table, current, paths, maxima, write_id=None):
        original_commit(table, current, paths, maxima, write_id)
        if write_id and write_id.number == 1:
            assert table.spec not in crashed_specs, "a batch was committed twice"
            crashed_specs.add(table.spec)
            raise ConnectionError("made-up loss of the cluster")

    def replay_with_restarts(df, start_query):
        def run_with_retries(stream):
            while True:
                streaming_query = start_query(stream)
                try:
                    streaming_query.awaitTermination()
                    return streaming_query
                except StreamingQueryException as error:
                    assert "made-up loss" in str(error)

        replay(df, run_with_retries)

    monkeypatch.setattr(Table, "_commit", crash_after_committing)
    monkeypatch.setattr(streams, "replay", replay_with_restarts)
    assert_same_rows(query(spark, odd_dir).drop(ORDER_DETAILS.key), expected)
    assert crashed_specs


def test_replay_delivers_rows_exactly_once_in_three_batches_and_two_runs(
    spark, warehouse
):
    batches, run_offsets = {}, []

    def record_batch(batch, write_id):
        batches[write_id.number] = [row.id for row in batch.collect()]

    def start_query(stream):
        run_offsets.append(len(batches))
        return start_stream(stream, warehouse[LOADED_FILES], record_batch)

    replay(spark.range(0, 90, numPartitions=5), start_query)
    assert (run_offsets, list(batches)) == ([0, 2], [0, 1, 2])
    assert sorted(sum(batches.values(), [])) == list(range(90))


def test_stream_restart_fails_if_checkpoint_is_missing(spark, warehouse, tmp_path):
    warehouse[LOADED_FILES].truncate(WriteId("stream into loaded_files", 4))
    with pytest.raises(WarehouseError, match="checkpoint"):
        start_folder_ingest(warehouse, str(tmp_path))


def make_order_file(name, order_id):
    content = f"{','.join(ORDER_COLUMNS)}\n{order_id},1,1,0,9,7,a|b|1~c|d|2"
    return name, datetime(2024, 3, 4), content.encode()


def test_ingest_deduplicates_file_names_and_assigns_increasing_keys(spark, warehouse):
    archive = make_table_df(
        spark, "order_files", [make_order_file("a", 1), make_order_file("b", 2)]
    )
    arrivals = spark.createDataFrame(
        [("a",), ("b",), ("a",)], "file_name string"
    ).coalesce(1)
    replay(
        arrivals,
        partial(start_archive_ingest, warehouse, archive),
        batches_per_run=(1, 1, 1),
    )
    stored = warehouse[ORDER_DETAILS].read().sort(ORDER_DETAILS.key)
    assert collect_rows(stored, "order_id", "load_id") == [
        ("1", 1),
        ("1", 1),
        ("2", 2),
        ("2", 2),
    ]


def test_file_stream_compacts_small_files_and_resumes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_COMPACTION", 2)
    archive = make_table_df(
        spark, "order_files", [make_order_file(name, name) for name in "123"]
    )
    arrivals = spark.createDataFrame([*zip("123")], "file_name string").coalesce(1)
    replay(
        arrivals,
        partial(start_archive_ingest, warehouse, archive),
        batches_per_run=(2, 1),
    )
    stored = warehouse[ORDER_DETAILS].read(trail=True).sort(ORDER_DETAILS.key)
    assert collect_rows(stored, "source", "load_id") == [
        (name, int(name)) for name in "112233"
    ]
    assert [len(warehouse[spec].paths()) for spec in (ORDER_DETAILS, LOADED_FILES)] == [
        2,
        2,
    ]


def test_upsert_compaction_preserves_rows(spark, warehouse):
    table, expected = warehouse[LIVE_CATEGORIES], {}
    for batch_id, user_ids in enumerate([("a", None), ("a",), ("b", None), ("c",)]):
        rows = [(user_id, batch_id, None, "Mom") for user_id in user_ids]
        batch = spark.createDataFrame(rows, LIVE_CATEGORIES.schema)
        upsert_batch(table, batch, WriteId("test", batch_id), compact_every=2)
        expected.update(zip(user_ids, rows))
        assert_same_rows(read_current_rows(table), expected.values())
        assert len(table.paths()) <= 2


def test_folder_ingest_processes_large_empty_and_hidden_files_once(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    header = ",".join(ORDER_COLUMNS)
    record = '\n1,1,1,0,9,7,"a\n9"" tray|b|1"'
    for new_files in (
        {"large [1].csv": 200, "empty.csv": None},
        {"_x.csv": 2, ".x.csv": 3},
        {},
    ):
        for name, n_records in new_files.items():
            (landing_dir / name).write_text(
                header + record * n_records if n_records else ""
            )
        start_folder_ingest(
            warehouse, str(landing_dir), piece_bytes=500
        ).awaitTermination()
    assert_same_rows(
        summarize_order_files(warehouse).drop("n_no_department"),
        [
            ("large [1].csv", "loaded", 200),
            ("empty.csv", "rejected", 0),
            ("_x.csv", "loaded", 2),
            (".x.csv", "loaded", 3),
        ],
    )
