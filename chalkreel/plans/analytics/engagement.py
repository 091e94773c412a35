"""Reports on audience engagement with channels and videos."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkreel.operators import engagement
from chalkreel.operators.engagement import AUDIENCE_TIME_ZONE, HOLIDAY_MONTHS
from chalkreel.operators.sketches import approx_channel_profiles
from chalkreel.sources.inputs import DataDir, Inputs


def channel_engagement(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare channels by the mean duration, likes and comments of their videos."""
    inputs = Inputs(spark, data_dir)
    return engagement.compute_channel_engagement(
        inputs.table("videos"), inputs.table("channels")
    ).drop("n_videos")


def seasonal_correlation(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    holiday_months: Sequence[int] = HOLIDAY_MONTHS,
    min_videos: int = 5,
) -> DataFrame:
    """Compute the correlation between likes and comments per channel, for holiday and school months separately."""
    inputs = Inputs(spark, data_dir)
    return engagement.compute_seasonal_correlation(
        inputs.table("videos"), inputs.table("channels"), holiday_months, min_videos
    )


def seasonal_correlation_pivot(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    holiday_months: Sequence[int] = HOLIDAY_MONTHS,
    min_videos: int = 20,
    k: int = 20,
) -> DataFrame:
    """Pivot both seasonal correlations into columns for the top ``k`` channels, ranked by the stronger of the two."""
    correlations = seasonal_correlation(
        spark, data_dir, holiday_months=holiday_months, min_videos=min_videos
    )
    return engagement.pivot_seasonal_correlation(correlations, min_videos, k)


def time_slot_stats(
    spark: SparkSession, data_dir: DataDir, *, time_zone: str = AUDIENCE_TIME_ZONE
) -> DataFrame:
    """Compare engagement across the four time slots of the local day, to find the best time to publish."""
    return engagement.compute_time_slot_stats(
        Inputs(spark, data_dir).table("videos"), time_zone
    )


def sentiment_like_correlation(
    spark: SparkSession, data_dir: DataDir, *, min_comments: int = 30
) -> DataFrame:
    """Compute the correlation between comment sentiment and comment likes per channel."""
    inputs = Inputs(spark, data_dir)
    comments, videos, channels = (
        inputs.table(name) for name in ("video_comments", "videos", "channels")
    )
    return engagement.compute_sentiment_like_correlation(
        comments, videos, channels, min_comments
    )


def channel_sentiment_trend(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute the monthly trend in comment sentiment per channel."""
    inputs = Inputs(spark, data_dir)
    return engagement.compute_channel_sentiment_trend(
        inputs.table("video_comments"), inputs.table("videos")
    )


def approx_channel_profile(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate the number of distinct comment texts and the quantiles of comment likes per channel."""
    inputs = Inputs(spark, data_dir)
    return approx_channel_profiles(
        inputs.table("video_comments"), inputs.table("videos")
    )
