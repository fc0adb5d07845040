"""Materialize intermediate results in the cluster's shared checkpoint folder.

Results are written as Parquet rather than cached: they survive executor loss, downstream steps
benefit from column pruning, and the planner gets accurate size statistics.
"""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aislewise.session import temporary_settings
from aislewise.storage.files import SharedPath

# With one open writer per partition value, a task need not buffer and sort its rows to write them.
_UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# The setting is session-wide, so one write must not reset it while another still needs it.
_unsorted_write_lock = threading.Lock()

_scratch_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class ScratchFolder(SharedPath):
    """A uniquely named temporary folder in the shared checkpoint folder.

    This is the only kind of path the package ever deletes. As a context manager, it is deleted on
    exit.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__(
            spark,
            f"{_get_checkpoint_root(spark)}/aislewise-{purpose}-{uuid.uuid4().hex}",
        )

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._fs.delete(self._path, True)

    def remove_when_application_ends(self) -> None:
        self._fs.deleteOnExit(self._path)


def create_scratch_folder(spark: SparkSession, purpose: str) -> ScratchFolder:
    """Create an empty folder with the same lifetime as the results of :func:`materialize`."""
    folder = ScratchFolder(spark, purpose)
    folder.make_folder()
    scope = _scratch_scope.get()
    if scope is None:
        folder.remove_when_application_ends()
    else:
        scope.enter_context(folder)
    return folder


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Compute ``df`` once, write it as Parquet and return a scan of the written files.

    The files are deleted when the enclosing :func:`scratch_scope` exits, or otherwise when the
    application ends. ``partition_by`` partitions the output, so filters on that column benefit from
    partition pruning. If the column has low cardinality, rows are written without sorting.
    """
    folder = create_scratch_folder(df.sparkSession, "rows")
    if partition_by is None:
        df.write.parquet(str(folder), mode="append")
    else:
        with _unsorted_write_lock, temporary_settings(
            df.sparkSession, _UNSORTED_WRITE_SETTINGS
        ):
            df.write.parquet(str(folder), mode="append", partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(str(folder))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything materialized inside the block on exit. Also usable as a decorator.

    Intended for work that ends in a write, so that long-running streams do not accumulate files.
    """
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="aislewise-"))
    return context.getCheckpointDir()
