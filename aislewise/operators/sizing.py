"""Join strategy and partitioning heuristics based on estimated DataFrame size."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_BYTES_PER_TASK = 4 << 20
# A join's hash table cannot spill, and is many times larger than the same rows in Parquet.
_HASHED_BYTES_PER_TASK = 1 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, as in ``explain("cost")``, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``df`` is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _get_conf_bytes(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    return estimate_size_bytes(df) <= threshold


def fits_shuffle_hash_join(df: DataFrame) -> bool:
    """Return whether each shuffle partition of ``df`` fits in memory, assuming no skew."""
    return estimate_size_bytes(df) <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(
        df.sparkSession
    )


def estimate_partition_count(source: DataFrame) -> int:
    """Choose a partition count for ``source`` where Spark cannot adjust it adaptively.

    The count scales with size up to ``spark.sql.shuffle.partitions``, but is at least one per core.
    """
    spark = source.sparkSession
    target_partitions = min(
        estimate_size_bytes(source) // _BYTES_PER_TASK, get_shuffle_partitions(spark)
    )
    return max(target_partitions, spark.sparkContext.defaultParallelism)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Input that is large enough to give every core a full split is returned without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    max_partition_bytes = _get_conf_bytes(
        df.sparkSession, "spark.sql.files.maxPartitionBytes"
    )
    if estimate_size_bytes(df) >= n_cores * max_partition_bytes:
        return df
    return df.repartition(n_cores)


def _get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Parse a Spark config value such as ``10MB``, ``512k`` or ``-1`` into bytes."""
    number, unit = re.match(
        r"(-?\d+)([kmgtp]?)", spark.conf.get(name).strip().lower()
    ).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")
