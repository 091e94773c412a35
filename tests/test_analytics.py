from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from chalkreel.operators.sketches import approx_frequent_texts
from chalkreel.plans.analytics import duplicates, engagement
from chalkreel.plans.analytics.ad_hoc import query_catalog_sql
from tests.support import connect_duckdb, rows_of


def with_sequential_ids(rows):
    return [{"id": f"{index:03d}", **row} for index, row in enumerate(rows)]


def test_engagement_groups_by_channel_name_and_rounds_half_up(spark, tables):
    videos = [
        {
            "id_channel": f"c{n % 2}",
            "duration": 60,
            "like_count": 1 + (n == 0),
            "comment_count": 0,
        }
        for n in range(200)
    ]
    videos += [
        {"id_channel": "c0", "duration": 10**6},
        {"id_channel": "c2", "duration": 120, "like_count": 8, "comment_count": 4},
    ]
    channels = [
        {"id": "c0", "name": "Twin"},
        {"id": "c1", "name": "Twin"},
        {"id": "c2", "name": "Zeal"},
    ]
    report = engagement.channel_engagement(
        spark, tables(videos=with_sequential_ids(videos), channels=channels)
    )
    assert [tuple(row) for row in report.collect()] == [
        ("Zeal", 2.0, 8.0, 4.0, 0.25, 0.5),
        ("Twin", 1.0, 1.01, 0.0, 1 / 1.01, None),
    ]


def test_correlation_is_numerically_stable_for_large_counts_and_null_for_zero_variance(
    spark, tables
):
    def build_videos(channel, month, pairs):
        timestamp = dt.datetime(2024, month, 1)
        return [
            {
                "id_channel": channel,
                "published_at": timestamp,
                "like_count": x,
                "comment_count": y,
            }
            for x, y in pairs
        ]

    small_counts = [(1, 5), (2, 3), (3, 4), (4, -2), (6, 1)]
    large_counts = [(10**15 + x, y) for x, y in small_counts]
    constant_counts = [(7, y) for y in range(5)]
    videos = (
        build_videos("a", 7, large_counts)
        + build_videos("a", 9, constant_counts)
        + build_videos("b", 8, small_counts[:4])
    )
    data_dir = tables(
        videos=with_sequential_ids(videos),
        channels=[{"id": name, "name": name} for name in "ab"],
    )
    expected = round(np.corrcoef(np.array(small_counts).T)[0, 1], 3)
    assert [
        tuple(row) for row in engagement.seasonal_correlation(spark, data_dir).collect()
    ] == [
        ("a", "escolar", None, 5),
        ("a", "vacaciones", expected, 5),
    ]


def test_time_slots_follow_daylight_saving(spark, tables):
    videos = [
        {
            "published_at": dt.datetime(2024, month, 15, 4, 30),
            "like_count": 6,
            "comment_count": count,
        }
        for month, count in [(1, 0), (7, 4)]
    ]
    slots = engagement.time_slot_stats(
        spark, tables(videos=with_sequential_ids([*videos, {}]))
    )
    assert [tuple(row) for row in slots.collect()] == [
        ("00-06", 1, None, None, 6.0, None, 0.0, None),
        ("06-12", 1, 1.5, None, 6.0, None, 4.0, None),
    ]


def test_sentiment_correlations_sort_descending_with_nulls_first(spark, tables):
    like_fns = {
        "down": lambda score: -score,
        "flat": lambda score: 1,
        "up": lambda score: score,
    }
    comments = [
        {"id_video": name, "sentiment_score": n % 5, "like_count": like_fn(n % 5)}
        for name, like_fn in like_fns.items()
        for n in range(30)
    ]
    data_dir = tables(
        video_comments=with_sequential_ids(
            comments
            + [{"id_video": "few", "like_count": 1}] * 29
            + [{"id_video": "few"}]
        ),
        videos=[{"id": name, "id_channel": name} for name in [*like_fns, "few"]],
        channels=[{"id": name, "name": name} for name in [*like_fns, "few"]],
    )
    report = engagement.sentiment_like_correlation(spark, data_dir).collect()
    assert [tuple(row) for row in report] == [
        ("flat", None, 30),
        ("up", 1.0, 30),
        ("down", -1.0, 30),
    ]


def test_duplicate_groups_require_exact_text_match(spark, tables):
    texts = ["Hi", "Hi", "hi", "Hi ", "", "", "", "é", "é"]
    comments = [
        {"text": text, "id_video": "bBa"[n % 3], "like_count": 3 if n else None}
        for n, text in enumerate(texts)
    ]
    groups = duplicates.duplicate_groups(
        spark, tables(video_comments=with_sequential_ids(comments))
    ).collect()
    assert [tuple(row) for row in groups] == [
        ("", 3, None, None, "B,a,b", 3, 3.0),
        ("Hi", 2, None, None, "B,b", 2, 1.5),
    ]


@pytest.mark.parametrize("order", ["frequent first", "frequent last", "shuffled"])
def test_frequent_texts_stay_within_error_bound_in_any_row_order(
    spark, settings, order
):
    texts = [
        f"text {rank}" for rank in range(1, 6_000) for _ in range(max(1, 2_000 // rank))
    ]
    shuffled = random.Random(0).sample(texts, len(texts))
    texts = {
        "frequent first": texts,
        "frequent last": texts[::-1],
        "shuffled": shuffled,
    }[order]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "500"}):
        top_k = rows_of(
            approx_frequent_texts(
                spark.createDataFrame(zip(texts), "text string").coalesce(2),
                counters=200,
            )
        )
    exact_counts = Counter(texts)
    error_bound = len(texts) / 201
    assert [(rank, total) for rank, _, _, total in top_k] == [
        (rank, len(texts)) for rank in range(1, 16)
    ]
    assert all(
        exact_counts[text] - error_bound <= estimate <= exact_counts[text]
        for _, text, estimate, _ in top_k
    )
    top_k_counts = [exact_counts.pop(text) for _, text, _, _ in top_k]
    assert max(exact_counts.values()) <= min(top_k_counts) + error_bound


def test_frequency_estimates_are_exact_when_all_texts_fit_in_sketch(spark, catalog):
    counts = Counter(
        text
        for (text,) in connect_duckdb(catalog)
        .execute("SELECT text FROM video_comments")
        .fetchall()
    )
    top_k = sorted(counts, key=lambda text: (-counts[text], text))[:15]
    expected = [
        (rank, text, counts[text], counts.total()) for rank, text in enumerate(top_k, 1)
    ]
    assert rows_of(duplicates.approx_top_duplicates(spark, catalog)) == expected


def test_frequent_texts_return_full_top_k_when_all_texts_are_unique(spark):
    assert (
        approx_frequent_texts(
            spark.range(5_000).selectExpr("string(id) AS text"), counters=20
        ).count()
        == 15
    )


def test_approx_channel_profiles_are_within_tolerance(spark, catalog):
    channel_comments = defaultdict(list)
    query = "SELECT id_channel, text, c.like_count FROM video_comments c JOIN videos v ON v.id = id_video"
    for channel, *comment in connect_duckdb(catalog).execute(query).fetchall():
        channel_comments[channel].append(comment)
    profiles = engagement.approx_channel_profile(spark, catalog).collect()
    assert {row.id_channel: row.n_comments for row in profiles} == {
        name: len(rows) for name, rows in channel_comments.items()
    }
    for row in profiles:
        distinct_count = len({text for text, _ in channel_comments[row.id_channel]})
        assert abs(row.distinct_texts - distinct_count) <= max(2, 0.05 * distinct_count)
        likes = np.array(
            [
                count
                for _, count in channel_comments[row.id_channel]
                if count is not None
            ]
        )
        for quantile, estimate in [(0.5, row.median_likes), (0.95, row.p95_likes)]:
            if len(likes):
                assert (
                    estimate in likes
                    and (likes < estimate).mean() - 0.01
                    <= quantile
                    <= (likes <= estimate).mean() + 0.01
                )
            else:
                assert estimate is None


def test_sql_parameters_prevent_injection_and_temp_views_are_dropped(spark, tables):
    # A synthetic SQL injection attempt.
    payload = "x' OR '1' = '1"
    data_dir = tables(channels=[{"id": "c1", "name": payload}, {"id": "c2"}])
    result = query_catalog_sql(
        spark,
        data_dir,
        sql="SELECT id FROM channels WHERE name = :name",
        parameters={"name": payload},
    )
    assert rows_of(result) == [("c1",)]
    assert not spark.catalog.tableExists("channels")
