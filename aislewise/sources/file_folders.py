"""Read landing folders on any Hadoop file system, including files that Spark ignores.

Spark's readers skip empty files and names that look like marker or temporary files. Their output
is therefore reconciled against a directory listing, and the missing files are added.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from aislewise.operators.joins import join_lookup
from aislewise.operators.sizing import estimate_size_bytes
from aislewise.schemas import ORDER_FILES, TIMESTAMP
from aislewise.session import temporary_settings
from aislewise.sources.file_pieces import CHUNK_BYTES, read_in_chunks
from aislewise.storage.files import SharedPath, escape_glob
from aislewise.storage.scratch import create_scratch_folder

BYTES_PER_BATCH = 512 << 20

_BYTES_PER_TASK = 32 << 20
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HIDDEN_NAME_PATTERN = re.compile(r"[._].*|.*\._COPYING_", re.DOTALL)
_PORTABLE_NAME_PATTERN = r"\A(?!\..*\.crc\z)[\w ()\[\].-]{0,200}[\w)\]]\z"


def scan_folder(
    spark: SparkSession, folder: str, names: Sequence[str] | None = None
) -> DataFrame:
    """Read a folder's files, or only ``names``, as ``file_name``, ``landed_at`` and ``content``.

    The ``length`` and Spark-readable ``path`` columns can be selected without opening the file.
    """
    root = SharedPath(spark, folder)
    listed_names = root.names() if names is None else names
    hidden_names = [
        name for name in listed_names if _HIDDEN_NAME_PATTERN.fullmatch(name)
    ]
    paths = (
        [folder]
        if names is None
        else [f"{folder}/{name}" for name in {*names} - {*hidden_names}]
    )
    files = _read_binary_files(spark, paths)
    ignored_names = _find_missing_files(files, root, listed_names)
    if not ignored_names:
        return files

    lengths, mtimes = zip(*((root / name).length_and_time() for name in ignored_names))
    copy_names = [str(index) for index in range(len(ignored_names))]
    metadata = {
        "copy": copy_names,
        "file_name": ignored_names,
        "landed_at": mtimes,
        "length": lengths,
    }
    metadata_df = spark.createDataFrame(pa.table(metadata))
    metadata_df = metadata_df.withColumn("landed_at", col("landed_at").cast(TIMESTAMP))
    empty_files = metadata_df.filter("length = 0").selectExpr(
        "*", "X'' AS content", "'' AS path"
    )
    files = files.unionByName(empty_files.drop("copy"))
    if not any(lengths):
        return files

    # Copy hidden files to names that Spark does not ignore, and read the copies.
    staging_folder = create_scratch_folder(spark, "hidden-files")
    for copy_name, name in zip(copy_names, ignored_names):
        (root / name).copy_to(staging_folder / copy_name)
    staged_files = _read_binary_files(spark, [str(staging_folder)]).withColumnRenamed(
        "file_name", "copy"
    )
    hidden_files = join_lookup(
        staged_files.drop("landed_at"), metadata_df.drop("length"), ["copy"], "inner"
    )
    return files.unionByName(hidden_files.drop("copy"))


def list_ignored_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the files that Spark's batch and streaming readers skip."""
    root = SharedPath(spark, folder)
    listed_names = root.names()
    return _find_missing_files(_read_binary_files(spark, [folder]), root, listed_names)


def read_file_folder(
    spark: SparkSession,
    folder: str,
    chunk_bytes: int = CHUNK_BYTES,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Read a folder of order files, splitting those larger than ``chunk_bytes`` into chunks."""
    files = scan_folder(spark, folder, names)
    small_files = files.filter(col("length") <= chunk_bytes).select(ORDER_FILES.names)
    large_files = files.filter(col("length") > chunk_bytes).drop("content")
    if large_files.isEmpty():
        return small_files
    return small_files.unionByName(
        read_in_chunks(large_files, chunk_bytes), allowMissingColumns=True
    )


def stream_file_names(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``file_name`` of each new file, excluding those in :func:`list_ignored_files`.

    Without ``files_per_batch``, micro-batches are limited by size, so that many small files do not
    inflate the number of batches.
    """
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch is None:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file_stream = reader.load(escape_glob(folder))
    return _select_file_columns(file_stream).select("file_name")


def restore_file_folder(archive: DataFrame, folder: str) -> DataFrame:
    """Write archived files byte for byte to a new folder, and return the skipped files.

    A file is skipped if its name is not portable across file systems.
    """
    target = SharedPath(archive.sparkSession, folder)
    if target.exists():
        raise FileExistsError(folder)
    staging = SharedPath(archive.sparkSession, f"{folder}.drafts-{uuid.uuid4().hex}")
    target.make_folder()
    staging.make_folder()
    target_uri = target.uri()
    staging_uri = staging.uri()

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (file_system, target_path), (_, staging_path) = _resolve_filesystem(
            target_uri
        ), _resolve_filesystem(staging_uri)
        for batch in batches:
            for name, content in zip(batch["file_name"], batch["content"]):
                # Stage each file so that a failed task leaves no partial file in the target folder.
                temp_path = f"{staging_path}/{uuid.uuid4().hex}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{target_path}/{name}")
            yield batch.select(["file_name"])

    is_portable = col("file_name").rlike(_PORTABLE_NAME_PATTERN)
    archive.filter(is_portable).mapInArrow(write_files, "file_name string").count()
    return archive.filter(~is_portable)


def _read_binary_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the files at ``paths``, basing the partition count on total size, not file count."""
    cores = spark.sparkContext.defaultParallelism
    reader = spark.read.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    # Cap listing parallelism; by default, Spark lists many paths with one task per path.
    with temporary_settings(
        spark, {_LISTING_PARALLELISM_KEY: str(cores)} if len(paths) > cores else {}
    ):
        files = reader.load([escape_glob(path) for path in paths])
    return _select_file_columns(files).coalesce(
        max(2 * cores, estimate_size_bytes(files) // _BYTES_PER_TASK)
    )


def _select_file_columns(files: DataFrame) -> DataFrame:
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        col("modificationTime").cast(TIMESTAMP).alias("landed_at"),
        "content",
        "length",
        "path",
    )


def _find_missing_files(
    files: DataFrame, root: SharedPath, listed_names: Sequence[str]
) -> list[str]:
    found_names = set(files.select("file_name").toArrow()["file_name"].to_pylist())
    return [
        name
        for name in listed_names
        if name not in found_names and (root / name).is_file()
    ]


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow file system and path, as tasks cannot use Hadoop's API."""
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
