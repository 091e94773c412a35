"""Test that skew-aware operators return the same results as their standard equivalents."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from chalkreel.operators.merging import prune_by_batch_keys, new_rows
from chalkreel.operators.ranking import top_k_per_group, with_running_offset
from chalkreel.operators.skew import splittable_join, with_group_totals
from tests.support import rows_of

FORCE_SHUFFLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_group_totals_distribute_hot_key_across_tasks(spark, settings):
    df = spark.range(9_000).selectExpr(
        "id", "CASE WHEN id < 6000 THEN -1 WHEN id < 8999 THEN id div 2 END AS key"
    )
    with settings(FORCE_SHUFFLE_SETTINGS):
        totals = with_group_totals(
            df, ["key"], {"n": F.count("*")}, ["id"], "n > 1", "left"
        )
        assert dict(totals.groupBy("n").count().collect()) == {
            6_000: 6_000,
            2: 2_998,
            None: 2,
        }
        assert (
            max(
                count
                for _, count in totals.groupBy(F.spark_partition_id())
                .agg(F.count("n"))
                .collect()
            )
            < 3_000
        )


def test_skew_join_splits_hot_key_against_aggregated_lookup(spark, settings):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, id, -1) AS key"
    )
    lookup = (
        spark.range(60_000)
        .groupBy(F.expr("id - 1 AS key"))
        .agg(F.max("id").alias("found"))
    )
    skew_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }

    def count_rows_per_task(joined):
        return Counter(
            task
            for task, _, _ in joined.select(
                F.spark_partition_id(), "id", "found"
            ).collect()
        ).values()

    with settings(FORCE_SHUFFLE_SETTINGS | skew_settings):
        assert max(count_rows_per_task(df.join(lookup, "key"))) > 40_000
        row_counts = count_rows_per_task(splittable_join(df, lookup, "key"))
    assert sum(row_counts) == 60_000 and max(row_counts) < 12_000


def test_top_k_above_window_group_limit_threshold(spark, settings):
    df = spark.range(100).selectExpr("id % 2 AS key", "id")
    with settings({"spark.sql.optimizer.windowGroupLimitThreshold": "1"}):
        assert rows_of(top_k_per_group(df, ["key"], [F.desc("id")], 2)) == [
            (0, 96, 2),
            (0, 98, 1),
            (1, 97, 2),
            (1, 99, 1),
        ]


def test_running_offsets_across_range_partitions(spark, settings):
    with settings(FORCE_SHUFFLE_SETTINGS):
        offsets = with_running_offset(
            spark.range(500).repartition(5), ["id"], F.col("id"), "before"
        )
        assert rows_of(offsets) == [(n, n * (n - 1) // 2) for n in range(500)]


def test_table_is_pruned_only_when_batch_fits_broadcast_threshold(spark, settings):
    table = spark.range(10_000).selectExpr("id", "0 AS n")
    batch = spark.range(9_998, 10_001).selectExpr("id", "1 AS n")
    with settings({"spark.sql.autoBroadcastJoinThreshold": "1000"}):
        assert rows_of(prune_by_batch_keys(table, batch, ["id"])) == [
            (9_998, 0),
            (9_999, 0),
        ]
        assert rows_of(new_rows(table, batch, ["id"], ["n"])) == [(10_000, 1)]
        assert prune_by_batch_keys(table, table, ["id"]) is table
