"""Single-table load jobs.

Each job atomically commits the table, its quarantine table (``rejected_TABLE``) and a row of ``load_reports``.
Reloading the same input leaves the table unchanged, so an interrupted job is safe to rerun.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkreel.operators.cleaning import DEFAULT_FALLBACK_TIME, TimestampLike
from chalkreel.plans.load.catalog import Catalog
from chalkreel.sources.inputs import DataDir, Inputs


def load_categories(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged categories, keeping the latest record for each id."""
    return _load_table(Catalog(Inputs(spark, data_dir), output_dir), "categories")


def load_channels(
    spark: SparkSession, data_dir: DataDir, *, output_dir: str | None = None
) -> DataFrame:
    """Validate and upsert the staged channels, keeping the latest valid record for each id."""
    return _load_table(Catalog(Inputs(spark, data_dir), output_dir), "channels")


def load_videos(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    fallback_time: TimestampLike = DEFAULT_FALLBACK_TIME,
) -> DataFrame:
    """Clean and validate the staged videos, and insert the first valid record for each new id."""
    return _load_table(
        Catalog(Inputs(spark, data_dir), output_dir), "videos", fallback_time
    )


def load_comments(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    output_dir: str | None = None,
    feed_files: Sequence[str] = (),
    fallback_date: TimestampLike = DEFAULT_FALLBACK_TIME,
) -> DataFrame:
    """Clean and validate the comment feed, and insert the first valid record for each new id.

    The feed is read from the CSV files or directories in ``feed_files``, defaulting to the ``comment_feed`` table
    in ``data_dir``.
    """
    inputs = Inputs(spark, data_dir, csv_files={"comment_feed": feed_files})
    return _load_table(Catalog(inputs, output_dir), "video_comments", fallback_date)


def _load_table(
    catalog: Catalog, table: str, fallback_time: TimestampLike = DEFAULT_FALLBACK_TIME
) -> DataFrame:
    with catalog.warehouse.transaction() as txn:
        return catalog.load(txn, table, catalog.screen(table, fallback_time))
