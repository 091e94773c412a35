"""Reports on duplicate comment texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chalkreel.operators import duplicates
from chalkreel.operators.duplicates import STOCK_PHRASE_LENGTH
from chalkreel.operators.sketches import approx_frequent_texts
from chalkreel.sources.inputs import DataDir, Inputs


def duplicate_comments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List every comment whose text was posted more than once."""
    return duplicates.find_duplicate_comments(_read_comments(spark, data_dir))


def duplicate_groups(
    spark: SparkSession, data_dir: DataDir, *, list_videos: bool = True
) -> DataFrame:
    """Summarize the occurrence count, posting times, videos and likes of each duplicate text."""
    return duplicates.duplicate_groups(_read_comments(spark, data_dir), list_videos)


def duplicate_group_videos(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List the videos on which each duplicate text was posted, one row per text and video."""
    return duplicates.count_duplicates_by_video(_read_comments(spark, data_dir))


def top_duplicates(
    spark: SparkSession, data_dir: DataDir, *, k: int = 15, label_width: int = 30
) -> DataFrame:
    """Rank the most frequently duplicated texts, with short labels for a chart."""
    return duplicates.top_duplicates(_read_comments(spark, data_dir), k, label_width)


def duplicate_examples(
    spark: SparkSession, data_dir: DataDir, *, k: int = 5
) -> DataFrame:
    """Return up to ``k`` example comments for each duplicate text."""
    return duplicates.get_duplicate_examples(_read_comments(spark, data_dir), k)


def duplicate_summary(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Summarize how much of the comment table is duplicate text."""
    return duplicates.summarize_duplicates(_read_comments(spark, data_dir))


def approx_top_duplicates(
    spark: SparkSession, data_dir: DataDir, *, k: int = 15, counters: int = 4_096
) -> DataFrame:
    """Estimate the most frequent texts (heavy hitters) without keeping a count for every distinct text."""
    return approx_frequent_texts(_read_comments(spark, data_dir), k, counters)


def copied_comment_networks(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    stock_phrase_length: int = STOCK_PHRASE_LENGTH,
) -> DataFrame:
    """Find networks of videos connected by the same copy-pasted comments."""
    return duplicates.find_copied_comment_networks(
        _read_comments(spark, data_dir), stock_phrase_length
    )


def _read_comments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return Inputs(spark, data_dir).table("video_comments")
