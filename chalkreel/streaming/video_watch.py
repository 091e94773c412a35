"""Streaming video statistics from saved API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators.extraction import video_count_columns
from chalkreel.operators.merging import prune_by_batch_keys
from chalkreel.parallel import run_concurrently
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.api_pages import FETCH_ORDER, parse_pages
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.quarantine import quarantine
from chalkreel.sources.warehouse import Transaction, Warehouse
from chalkreel.streaming.runner import run_stream

_FETCH_KEY_COLUMNS = ["video_id", "fetched_at"]
_FETCH_SCHEMA = "video_id string, fetched_at timestamp_ntz"

# Field order matters: observation structs sort by ``fetched_at``, then ``page_id``.
_OBSERVATION_SCHEMA = "fetched_at timestamp_ntz, page_id bigint, view_count bigint, like_count bigint, comment_count bigint"
_STATISTICS_SCHEMA = f"video_id string, first struct<{_OBSERVATION_SCHEMA}>, last struct<{_OBSERVATION_SCHEMA}>, n_fetches bigint"


def stream_video_statistics(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain each video's latest counts and view growth since its first fetch in the ``video_statistics`` table.

    Each item of a valid ``videos`` page is an observation, ordered by fetch time rather than save time. Fetch times
    are tracked in ``video_fetches``, so a page saved twice counts once. Invalid pages go to ``rejected_pages``.
    """
    warehouse = Warehouse(spark, output_dir)

    def merge_batch(pages: DataFrame, txn: Transaction) -> None:
        parsed_pages = parse_pages(pages, "videos")
        fetches = materialize_scratch_table(_aggregate_fetches(parsed_pages))
        known_fetches = prune_by_batch_keys(
            warehouse.read("video_fetches", _FETCH_SCHEMA, fetches),
            fetches,
            _FETCH_KEY_COLUMNS,
        )
        flagged_fetches = fetches.join(
            known_fetches.withColumn("known", F.lit(True)), _FETCH_KEY_COLUMNS, "left"
        )
        previous_stats = warehouse.read("video_statistics", _STATISTICS_SCHEMA, fetches)
        updated_stats = _merge_statistics(
            previous_stats.join(fetches.select("video_id").distinct(), "video_id"),
            flagged_fetches,
        )
        run_concurrently(
            spark,
            [
                lambda: txn.upsert(
                    "video_fetches",
                    fetches.select(*_FETCH_KEY_COLUMNS),
                    _FETCH_KEY_COLUMNS,
                ),
                lambda: txn.upsert("video_statistics", updated_stats, ["video_id"]),
                lambda: quarantine(
                    txn,
                    "pages",
                    parsed_pages.filter("problem IS NOT NULL").drop("items"),
                ),
            ],
        )

    page_stream = Inputs(spark, data_dir).stream("api_pages", files_per_batch)
    run_stream("video_statistics", page_stream, warehouse, merge_batch, every)
    return warehouse.read("video_statistics", or_empty=_STATISTICS_SCHEMA).selectExpr(
        "video_id",
        "last.fetched_at AS last_fetched",
        "last.view_count",
        "last.like_count",
        "last.comment_count",
        "last.view_count - first.view_count AS view_growth",
        "n_fetches",
    )


def _aggregate_fetches(parsed_pages: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` observation for each video and fetch time."""
    items = (
        parsed_pages.filter("problem IS NULL")
        .selectExpr(*FETCH_ORDER, "inline(items)")
        .filter("id IS NOT NULL")
    )
    observations = items.withColumns(
        {
            "video_id": F.col("id"),
            "seen": F.struct(*FETCH_ORDER, *video_count_columns()),
        }
    )
    return observations.groupBy(*_FETCH_KEY_COLUMNS).agg(
        F.min("seen").alias("first"), F.max("seen").alias("last")
    )


def _merge_statistics(previous_stats: DataFrame, fetches: DataFrame) -> DataFrame:
    """Merge ``fetches`` into ``previous_stats``. Fetches flagged as ``known`` do not increment ``n_fetches``."""
    partial_stats = previous_stats.union(
        fetches.selectExpr(
            "video_id", "first", "last", "if(known, 0L, 1L) AS n_fetches"
        )
    )
    return partial_stats.groupBy("video_id").agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("n_fetches").alias("n_fetches"),
    )
