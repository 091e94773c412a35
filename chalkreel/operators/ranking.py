"""Deduplication, top-k and running offset operators that tolerate heavily skewed groups."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chalkreel.scratch import checkpoint

# Scores are compared at six decimal places, so that the order of floating-point additions cannot reorder hits.
SCORE_SCALE = 1e6


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each ``key``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, key, order, "min_by")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each ``key``, using partial aggregation before the shuffle."""
    return _deduplicate_by_key(rows, key, order, "max_by")


def top_k_rows(rows: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based ``rank`` as the first column.

    Only those ``k`` rows go through the single-partition window.
    """
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).select(rank.alias("rank"), "*")


def top_k_per_group(
    rows: DataFrame,
    group: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows of each group by ``order``, with a 1-based rank in ``rank_col``.

    For ``k`` up to the window group limit threshold, Spark limits each group to ``k`` rows per task before the
    shuffle. For a larger ``k``, the same limit is applied here in a separate pass.
    """
    if k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        with_partition_id = checkpoint(rows.withColumn("_task", F.spark_partition_id()))
        rows = _rank_and_limit(
            with_partition_id, [*group, "_task"], order, k, rank_col
        ).drop("_task", rank_col)
    return _rank_and_limit(rows, group, order, k, rank_col)


def top_k_hits(hits: DataFrame, k: int, query_col: str = "request_id") -> DataFrame:
    """Return the top ``k`` hits per query with their ``rank``, by descending ``score`` and then ascending ``id``."""
    return top_k_per_group(
        hits,
        [query_col],
        [F.expr(f"floor(score * {SCORE_SCALE}D + 0.5D)").desc(), "id"],
        k,
    )


def with_running_offset(
    rows: DataFrame, order: Sequence[str], size: Column, name: str
) -> DataFrame:
    """Add column ``name`` with the cumulative ``size`` of all preceding rows by ``order`` (an exclusive prefix sum).

    Rows are range-partitioned and summed in parallel; only the partition totals are collected to the driver.
    """
    ranged = (
        rows.withColumn("_size", size)
        .repartitionByRange(*order)
        .withColumn("_range", F.spark_partition_id())
    )
    ranged = checkpoint(ranged)
    totals = dict(ranged.groupBy("_range").sum("_size").collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    range_offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return ranged.withColumn(
        name, range_offset + F.sum("_size").over(window) - F.col("_size")
    ).drop("_size", "_range")


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    values = ", ".join(f"`{column}`" for column in rows.columns if column not in key)
    agg_expr = F.expr(
        f"{agg_func}(struct({values}), struct({', '.join(order)})) AS _chosen"
    )
    columns = [
        f"`{column}`" if column in key else f"_chosen.`{column}`"
        for column in rows.columns
    ]
    return rows.groupBy(*key).agg(agg_expr).selectExpr(*columns)


def _rank_and_limit(
    rows: DataFrame, group: Sequence, order: Sequence, k: int, rank_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)
