"""Replay stored rows through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.sizing import estimate_partition_count
from aislewise.session import temporary_settings
from aislewise.storage.scratch import ScratchFolder


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    batches_per_run: Sequence[int] = (2, 1),
) -> None:
    """Stream all rows through the query created by ``start_query``, restarting it between runs.

    Rows are assigned to batches round-robin. This produces the worst-case arrival order: batches
    contain out-of-order rows, and the lines of one order are split across batches.
    """
    spark = df.sparkSession
    with ScratchFolder(spark, "replay") as scratch_dir:
        staging_dir = scratch_dir / "waiting"
        input_dir = scratch_dir / "inbox"
        batched_df = df.withColumn(
            "batch", monotonically_increasing_id() % sum(batches_per_run)
        )
        batched_df.write.partitionBy("batch").parquet(str(staging_dir))
        batch_dirs = [name for name in staging_dir.names() if name.startswith("batch=")]
        max_files = max(
            (len((staging_dir / name).names()) for name in batch_dirs), default=1
        )

        input_dir.make_folder()
        reader = spark.readStream.schema(df.schema).option(
            "maxFilesPerTrigger", max_files
        )
        pending_batches = iter(batch_dirs)
        for n_batches in batches_per_run:
            for name in islice(pending_batches, n_batches):
                (staging_dir / name).move_to(input_dir / name.replace("=", "-"))
            # State store partitions cannot be coalesced later, so size them for the input up front.
            with temporary_settings(
                spark,
                {"spark.sql.shuffle.partitions": str(estimate_partition_count(df))},
            ):
                query = start_query(
                    reader.parquet(str(input_dir), recursiveFileLookup=True)
                )
            query.awaitTermination()
