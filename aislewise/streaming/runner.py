"""Run streaming queries with exactly-once writes to the warehouse."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aislewise.errors import WarehouseError
from aislewise.session import temporary_settings
from aislewise.storage.files import SharedPath
from aislewise.storage.scratch import scratch_scope
from aislewise.storage.warehouse import Table, WriteId

BATCHES_PER_COMPACTION = 64

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_stream(
    stream_df: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, WriteId], None],
    output_mode: str = "append",
    interval: str | None = None,
    appended: Sequence[Table] = (),
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` per micro-batch, which must write ``target`` last.

    The checkpoint is stored under the target's location, so a restart resumes where it left off.
    Spark may then replay a batch, but it gets the same write ID, which tables commit only once.
    Without an ``interval`` such as ``"1 minute"``, the query processes available data and stops.

    The ``appended`` tables gain files with every batch and are compacted periodically, so their
    file counts grow with data volume rather than with the query's uptime.
    """
    writer_name = f"stream into {target.spec.name}"
    checkpoint = SharedPath(target.spark, f"{target.location}/checkpoint")
    if target.last_write(writer_name) is not None and not checkpoint.exists():
        raise WarehouseError(
            f"{checkpoint} is gone, so new batches would be taken for old ones"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_id = WriteId(writer_name, batch_id)
        if target.has(write_id):
            # Already written, but stateful operators only commit state if their output is consumed.
            batch_df.write.format("noop").save(mode="append")
            return
        aqe_settings = {"spark.sql.adaptive.enabled": "true"}
        with scratch_scope(), temporary_settings(batch_df.sparkSession, aqe_settings):
            write_batch(batch_df, write_id)
            if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
                for table in appended:
                    table.compact()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with temporary_settings(
        stream_df.sparkSession, _get_state_store_defaults(stream_df.sparkSession)
    ):
        return writer.start(checkpointLocation=str(checkpoint))


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return RocksDB defaults for state larger than the heap, omitting any the session has set."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
