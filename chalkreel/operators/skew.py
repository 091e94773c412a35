"""Skew-resistant joins that distribute a hot key across many tasks.

Adaptive query execution (AQE) splits a skewed join partition when both sides come directly from a shuffle. It
cannot do so when one side is already partitioned by the join key, such as the output of an aggregation or another
join, and it can never split a window partitioned by the key. These helpers cover those two cases.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each salt takes one bit of a bigint bitmask. AQE splits a salted partition further if it is still too large.
NUM_SALT_BUCKETS = 64


def splittable_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, with a ``lookup`` that is already partitioned by that key.

    Adding the key's hash as a second join key gives the same result, but forces Spark to reshuffle both sides.
    """
    left, right = (side.withColumn("_key_hash", F.hash(key)) for side in (df, lookup))
    return left.join(right, [key, "_key_hash"], how).drop("_key_hash")


def with_group_totals(
    df: DataFrame,
    key_columns: Sequence[str],
    aggregates: Mapping[str, Column],
    salt_columns: Sequence[str],
    having: str = "true",
    how: str = "inner",
) -> DataFrame:
    """Add per-group aggregates to each row like a window function, without moving a group to a single partition.

    Rows are salted by ``salt_columns``, which should vary within a group. Rows with a null key, or whose group fails
    the SQL condition ``having``, are dropped; with ``how="left"`` they are kept with null aggregates.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*salt_columns), F.lit(NUM_SALT_BUCKETS))
    )
    # Replicate a group's aggregates only to the salts it uses, to avoid fanning out small groups.
    salt_bitmask = F.expr("bit_or(shiftleft(1L, _salt)) AS _salts")
    groups = salted.groupBy(*key_columns).agg(
        salt_bitmask, *(expr.alias(name) for name, expr in aggregates.items())
    )
    replicas = groups.filter(having).selectExpr(
        "*", f"explode(sequence(0, {NUM_SALT_BUCKETS - 1})) AS _salt"
    )
    return salted.join(
        replicas.filter("bit_get(_salts, _salt) = 1"), [*key_columns, "_salt"], how
    ).drop("_salt", "_salts")
