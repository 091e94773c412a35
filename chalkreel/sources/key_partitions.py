"""Hash-partition tables by key so that operations on a few keys touch only a few partitions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KEY_PARTITION = "key_partition"
MIN_PARTITIONS_SETTING = "spark.chalkreel.minKeyPartitions"

_ONE_PARTITION_BYTES = 256 << 10


def compute_partition_count(spark: SparkSession, table_bytes: int) -> int:
    """Return a power-of-two partition count: 64 for 1 GB, 2,048 for 1 TB, 32,768 for 100 TB.

    It scales with the square root of the table size, so neither partition count nor partition size grows linearly.
    """
    min_partitions = int(spark.conf.get(MIN_PARTITIONS_SETTING, "1"))
    return (
        1
        << (
            max(min_partitions, math.isqrt(table_bytes // _ONE_PARTITION_BYTES)) - 1
        ).bit_length()
    )


def key_partition(key_columns: Sequence[str], num_partitions: int) -> Column:
    return (
        F.pmod(F.xxhash64(*key_columns), F.lit(num_partitions))
        .cast("int")
        .alias(KEY_PARTITION)
    )


def prune_partitions_by_keys(
    df: DataFrame, keys: DataFrame, num_partitions: int
) -> DataFrame:
    """Filter ``df`` to the partitions that ``keys`` hash to. Spark prunes the other partitions at run time."""
    # Dynamic partition pruning needs a filter and a broadcast on this side, which has at most one row per partition.
    partition_ids_df = (
        keys.select(key_partition(keys.columns, num_partitions))
        .distinct()
        .filter(F.col(KEY_PARTITION) >= 0)
    )
    return df.join(F.broadcast(partition_ids_df), KEY_PARTITION, "left_semi")
