"""Tuning helpers based on the planner's size estimates. They affect performance only, never results."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from chalkreel.session import overridden

# A row with three vectors takes 16 kB of text and numeric data, so a batch of this size takes 8 MB.
VECTOR_BATCH_ROWS = 512
_BATCH_ROWS_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"

# (min, max) input bytes per task. Below the min a task is not worth its overhead; at the max Spark splits the scan.
_TASK_BYTES_RANGE = (256 << 10, 4 << 20)


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a freshly read table for expensive per-row work if its files are too small to use all cores.

    Large tables are returned unchanged.
    """
    size = estimated_bytes(table)
    cores = table.sparkSession.sparkContext.defaultParallelism
    min_task_bytes, max_task_bytes = _TASK_BYTES_RANGE
    num_partitions = min(cores, size // min_task_bytes)
    return (
        table.repartition(num_partitions)
        if num_partitions > 1 and size < cores * max_task_bytes
        else table
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that caps Arrow batches so they stay small even with several vectors per row."""
    max_rows = int(spark.conf.get(_BATCH_ROWS_SETTING))
    return overridden(
        spark,
        {
            _BATCH_ROWS_SETTING: (
                max_rows if 0 < max_rows < VECTOR_BATCH_ROWS else VECTOR_BATCH_ROWS
            )
        },
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within Spark's auto-broadcast join threshold."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is close to the file size for a scan but far too high after a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def scanned_bytes(df: DataFrame) -> int:
    """Return the size of the largest file source of ``df``, or 0 if it has none. Joins do not inflate this value."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    # Sources of unknown size, such as databases, report Long.MaxValue.
    sizes = (int(str(scan.relation().sizeInBytes())) for scan in scans)
    return max((size for size in sizes if size < 2**63 - 1), default=0)
