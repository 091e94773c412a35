"""Engagement statistics by channel and publication time.

Channel reports group by name, so channels with the same name are combined. Rows are pre-aggregated by channel or
video id, so joins process one row per id regardless of how many videos or comments it has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkreel.functions.statistics import (
    exact_sum,
    merge_moments,
    moment_aggregates,
    pearson,
    rounded_quotient,
)
from chalkreel.operators.ranking import top_k_rows

# The audience's time zone, its summer holiday months, and the names of the two periods in reports.
AUDIENCE_TIME_ZONE = "Europe/Madrid"
HOLIDAY_MONTHS = (7, 8)
HOLIDAY_PERIOD = "vacaciones"
SCHOOL_PERIOD = "escolar"

TIME_SLOTS = ("00-06", "06-12", "12-18", "18-24")

# Sentiment thresholds on a scale from 1 to 5.
HIGHEST_NEGATIVE_SCORE = 2
LOWEST_POSITIVE_SCORE = 4


def compute_channel_engagement(videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Compute mean video duration in minutes, likes and comments per channel name, longest duration first.

    Videos missing any of the three are excluded. The ratios are minutes of video per like or comment, computed
    from the displayed means after rounding to two decimal places.
    """
    measures = ["duration", "like_count", "comment_count"]
    sums = [exact_sum(measure).alias(measure) for measure in measures]
    per_channel = (
        _filter_not_null(videos, *measures)
        .groupBy("id_channel")
        .agg(F.count("*").alias("n_videos"), *sums)
    )
    totals = [F.sum(column).alias(column) for column in ["n_videos", *measures]]
    n_videos = F.col("n_videos")
    means = (
        _with_channel_name(per_channel, channels)
        .groupBy("channel")
        .agg(*totals)
        .select(
            "channel",
            "n_videos",
            rounded_quotient(F.col("duration"), n_videos * 60).alias("avg_dur_min"),
            rounded_quotient(F.col("like_count"), n_videos).alias("avg_likes"),
            rounded_quotient(F.col("comment_count"), n_videos).alias("avg_comments"),
        )
    )
    return means.selectExpr(
        "*",
        "try_divide(avg_dur_min, avg_likes) AS ratio_likes",
        "try_divide(avg_dur_min, avg_comments) AS ratio_comments",
    ).orderBy(F.desc("avg_dur_min"), "channel")


def compute_seasonal_correlation(
    videos: DataFrame,
    channels: DataFrame,
    holiday_months: Sequence[int] = HOLIDAY_MONTHS,
    min_videos: int = 5,
) -> DataFrame:
    """Compute the correlation ``r_pearson`` of likes and comments over ``n`` videos per channel name and period."""
    period = F.when(
        F.month("published_at").isin(*holiday_months), HOLIDAY_PERIOD
    ).otherwise(SCHOOL_PERIOD)
    moments = (
        _filter_not_null(videos, "like_count", "comment_count", "published_at")
        .groupBy("id_channel", period.alias("period"))
        .agg(*moment_aggregates("like_count", "comment_count"))
    )
    return _compute_correlations(
        _with_channel_name(moments, channels), ["channel", "period"], min_videos
    ).orderBy("channel", "period")


def pivot_seasonal_correlation(
    correlations: DataFrame, min_videos: int = 20, k: int = 20
) -> DataFrame:
    """Pivot ``compute_seasonal_correlation`` by period and keep the top ``k`` channels by max absolute correlation."""
    pivoted = (
        correlations.filter(F.col("n") >= min_videos)
        .groupBy("channel")
        .agg(
            F.expr(
                f"max(r_pearson) FILTER (WHERE period = '{SCHOOL_PERIOD}') AS r_school"
            ),
            F.expr(
                f"max(r_pearson) FILTER (WHERE period = '{HOLIDAY_PERIOD}') AS r_holiday"
            ),
        )
        .dropna()
    )
    max_abs_corr = F.expr("greatest(abs(r_school), abs(r_holiday))")
    return top_k_rows(pivoted, [max_abs_corr.desc(), "channel"], k).select(
        "channel", "rank", "r_school", "r_holiday"
    )


def compute_time_slot_stats(
    videos: DataFrame, time_zone: str = AUDIENCE_TIME_ZONE
) -> DataFrame:
    """Compute the mean and sample stddev of likes per comment, likes and comments for each six-hour local time slot."""
    hour = F.hour(F.convert_timezone(F.lit("UTC"), F.lit(time_zone), "published_at"))
    slot = F.get(F.lit(list(TIME_SLOTS)), (hour * len(TIME_SLOTS) / 24).cast("int"))
    aggregates = [
        F.expr("count(*) AS num_videos"),
        F.expr("round(avg(try_divide(like_count, comment_count)), 2) AS avg_ratio"),
        F.expr(
            "round(stddev_samp(try_divide(like_count, comment_count)), 2) AS sd_ratio"
        ),
    ]
    for name, column in (("likes", "like_count"), ("comments", "comment_count")):
        aggregates.append(
            rounded_quotient(exact_sum(column), F.count(column)).alias(f"avg_{name}")
        )
        aggregates.append(F.expr(f"round(stddev_samp({column}), 2) AS sd_{name}"))
    per_slot = (
        videos.filter("published_at IS NOT NULL")
        .groupBy(slot.alias("slot"))
        .agg(*aggregates)
    )
    return per_slot.orderBy("slot")


def compute_sentiment_like_correlation(
    comments: DataFrame, videos: DataFrame, channels: DataFrame, min_comments: int = 30
) -> DataFrame:
    """Compute the correlation ``r_pearson`` of likes and sentiment over ``n`` comments per channel name."""
    valid_comments = _filter_not_null(comments, "like_count", "sentiment_score")
    per_video = valid_comments.groupBy("id_video").agg(
        *moment_aggregates("like_count", "sentiment_score")
    )
    per_channel = (
        with_channel_id(per_video, videos).groupBy("id_channel").agg(*merge_moments())
    )
    correlations = _compute_correlations(
        _with_channel_name(per_channel, channels), ["channel"], min_comments
    )
    return correlations.orderBy(F.desc_nulls_first("r_pearson"), "channel")


def compute_channel_sentiment_trend(
    comments: DataFrame, videos: DataFrame
) -> DataFrame:
    """Compute monthly comment volume and sentiment per channel id, with the prior calendar month's mean sentiment."""
    per_video = (
        comments.filter("published_at IS NOT NULL")
        .groupBy("id_video", F.trunc("published_at", "month").alias("month_start"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(sentiment_score) AS score"),
            F.expr(f"count_if(sentiment_score >= {LOWEST_POSITIVE_SCORE}) AS positive"),
            F.expr(
                f"count_if(sentiment_score <= {HIGHEST_NEGATIVE_SCORE}) AS negative"
            ),
        )
    )
    per_month = (
        with_channel_id(per_video, videos)
        .groupBy("id_channel", "month_start")
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("sum(score) / sum(n) AS avg_sentiment"),
            F.expr("sum(positive) / sum(n) AS positive_share"),
            F.expr("sum(negative) / sum(n) AS negative_share"),
        )
    )
    # Each channel has at most one row per month here, so window partitions stay small.
    window = Window.partitionBy("id_channel").orderBy("month_start")
    is_consecutive_month = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    return per_month.withColumn(
        "previous_avg",
        F.when(is_consecutive_month, F.lag("avg_sentiment").over(window)),
    )


def with_channel_id(rows: DataFrame, videos: DataFrame) -> DataFrame:
    """Add ``id_channel`` by joining on ``id_video``, dropping rows with no matching video."""
    return rows.join(videos.selectExpr("id AS id_video", "id_channel"), "id_video")


def _filter_not_null(rows: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all ``columns`` are non-null. Unlike ``dropna``, this predicate is pushed down to the scan."""
    return rows.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def _with_channel_name(per_channel: DataFrame, channels: DataFrame) -> DataFrame:
    return per_channel.join(
        channels.selectExpr("id AS id_channel", "name AS channel"), "id_channel"
    )


def _compute_correlations(
    partial_moments: DataFrame, group_keys: Sequence[str], min_rows: int
) -> DataFrame:
    merged = (
        partial_moments.groupBy(*group_keys)
        .agg(*merge_moments())
        .filter(F.col("n") >= min_rows)
    )
    return merged.select(*group_keys, F.round(pearson(), 3).alias("r_pearson"), "n")
