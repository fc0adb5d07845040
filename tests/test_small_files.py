"""Check that task and batch counts for many small files scale with total size, not file count."""

import pytest

from aislewise.sources.catalog import read_response_folder
from aislewise.sources.file_folders import scan_folder, stream_file_names
from tests.support import assert_same_rows

FILE_NAMES = [f"{i:04}.json" for i in range(1100)]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("landed")
    for name in FILE_NAMES:
        (path / name).write_text(name)
    return str(path)


def test_small_files_are_packed_into_few_partitions(spark, folder):
    files = scan_folder(spark, folder, FILE_NAMES).selectExpr(
        "file_name", "string(content)"
    )
    assert files.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    assert_same_rows(files, zip(FILE_NAMES, FILE_NAMES))


def test_responses_do_not_rescan_source_files(spark, folder):
    responses = read_response_folder(spark, folder)
    assert not any(folder in path for path in responses.inputFiles())
    assert_same_rows(
        responses.select("response_id", "body"), enumerate(FILE_NAMES, start=1)
    )


@pytest.mark.parametrize(("limit", "expected"), [((), [1100]), ((600,), [600, 500])])
def test_batches_are_sized_by_bytes_unless_file_limit_set(
    spark, folder, tmp_path, limit, expected
):
    batch_sizes = []
    writer = stream_file_names(spark, folder, *limit).writeStream.trigger(
        availableNow=True
    )
    writer = writer.foreachBatch(lambda batch, _: batch_sizes.append(batch.count()))
    writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert batch_sizes == expected
