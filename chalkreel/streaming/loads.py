"""Streaming loads for the catalogue tables, using the same rules as the batch loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.operators import intake
from chalkreel.operators.cleaning import DEFAULT_FALLBACK_TIME, TimestampLike
from chalkreel.plans.load.catalog import Catalog
from chalkreel.schemas import TABLES
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.staged import staged_entries
from chalkreel.streaming.micro_batch import MicroBatch, run_load, with_origin


def stream_load_comments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    fallback_date: TimestampLike = DEFAULT_FALLBACK_TIME,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate and load new comments from the feed, and return the comments added by the stream.

    Each comment uses its valid row with the lowest ``row_no`` and is updated if that row arrives late. Comments
    stored by other means are never modified. Comments on an unknown video are loaded once that video is stored.
    """
    catalog = Catalog(Inputs(spark, data_dir), output_dir)

    def load_batch(feed: DataFrame, batch: MicroBatch) -> None:
        feed_with_origin = feed.selectExpr(
            "*", "row_no AS source_id", "string(NULL) AS source_name", "0 AS pos"
        )
        merge_comments(
            batch, feed_with_origin, batch.woken("video_comments"), fallback_date
        )

    feed = catalog.inputs.stream("comment_feed", files_per_batch)
    run_load("load_comments", feed, catalog, ["video_comments"], load_batch, every)
    streamed_comments = _read_table_with_origin(catalog, "video_comments").filter(
        "source_id IS NOT NULL"
    )
    return streamed_comments.selectExpr(
        "id", "source_id AS row_no", "* EXCEPT (id, source_id, source_name, pos)"
    )


def stream_upsert_channels(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert channels as their files arrive. A late-arriving older file never overwrites newer data."""
    catalog = Catalog(Inputs(spark, data_dir), output_dir)

    def load_batch(files: DataFrame, batch: MicroBatch) -> None:
        batch.merge(
            "channels", intake.validate_channels(staged_entries(files, "channels"))
        )

    file_stream = catalog.inputs.stream("staged_files", files_per_batch)
    run_load("upsert_channels", file_stream, catalog, ["channels"], load_batch, every)
    channels = _read_table_with_origin(catalog, "channels")
    return channels.selectExpr(
        "id", "name", "subscriber_count", "banner", "source_id AS source_file"
    )


def merge_videos(
    batch: MicroBatch,
    entries: DataFrame,
    retry_records: DataFrame | None,
    fallback_time: TimestampLike,
) -> None:
    """Validate and merge the staged ``entries`` along with any ``retry_records`` from quarantine."""
    if retry_records is not None:
        # Parse each record as a single-record file, packing its source position into ``file_id`` to restore afterwards.
        files = retry_records.selectExpr(
            "'videos' AS kind",
            "struct(source_id, pos) AS file_id",
            "source_name AS file_name",
            "raw_record AS content",
        )
        position_columns = {
            "file_id": F.col("file_id.source_id"),
            "pos": F.col("file_id.pos"),
        }
        entries = entries.unionByName(
            staged_entries(files, "videos").withColumns(position_columns)
        )
    channels = batch.current("channels", entries.selectExpr("id_channel AS id"))
    batch.merge(
        "videos",
        intake.screen_videos(
            entries, channels, batch.current("categories"), fallback_time
        ),
        retry_records,
    )


def merge_comments(
    batch: MicroBatch,
    feed: DataFrame,
    retry_records: DataFrame | None,
    fallback_date: TimestampLike,
) -> None:
    """Validate and merge ``feed``, which must have origin columns, along with any ``retry_records`` from quarantine."""
    if retry_records is not None:
        record = F.from_json(
            "raw_record",
            ", ".join(f"{field} string" for field in TABLES["video_comments"]),
        )
        feed = feed.unionByName(
            retry_records.select(*intake.ARRIVAL_ORDER, F.inline(F.array(record))), True
        )
    videos = batch.current("videos", feed.selectExpr("id_video AS id"))
    batch.merge(
        "video_comments",
        intake.validate_comments(feed, videos, fallback_date),
        retry_records,
    )


def _read_table_with_origin(catalog: Catalog, table: str) -> DataFrame:
    return with_origin(
        catalog.warehouse.read(table)
        if catalog.warehouse.has(table)
        else catalog.stored(table)
    )
