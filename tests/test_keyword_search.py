from __future__ import annotations

import math

import pytest

from chalkreel.plans.search import keywords
from chalkreel.plans.search.indexing import build_term_index, refresh_term_statistics
from chalkreel.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_same_rows, rows_of, write_tables

VIDEOS = [
    {"id": "a", "title_raw": "Gravity waves", "topic": "gravity, GRAVITY and light"},
    {"id": "b", "title_raw": "Light", "topic": "🔥"},
    {"id": "c", "title_raw": "Gravity", "topic": "tides", "id_channel": "c2"},
]


def bm25(term_freq, doc_length, avg_length, doc_freq, num_docs):
    return (
        math.log(1 + (num_docs - doc_freq + 0.5) / (doc_freq + 0.5))
        * 2.2
        * term_freq
        / (term_freq + 1.2 * (0.25 + 0.75 * doc_length / avg_length))
    )


def test_tokenizer_keeps_accents_and_combining_marks_and_drops_symbols(spark, tables):
    index = build_term_index(
        spark,
        tables(
            video_comments=[
                {"id": "m", "text": "Él él ЯЯ क्षि a_1 don't 3.14 👏 él"},
                {"id": "n"},
            ]
        ),
    )
    terms = {
        "él": 2,
        **dict.fromkeys(["él", "яя", "क्षि", "a_1", "don", "t", "3", "14"], 1),
    }
    assert dict(rows_of(index, "term", "total_freq")) == terms
    assert set(rows_of(index, "field_docs", "avg_length")) == {(1, 10.0)}


def test_title_search_scores_best_field_and_counts_repeated_terms(spark, tables):
    requests = [
        {"kind": "title", "title": "gravity!", "topic": "Gravity"},
        {"kind": "title"},
        {"kind": "title", "title": "unknown"},
    ]
    hits = keywords.search_videos_text(
        spark, tables(videos=VIDEOS, search_requests=requests)
    )
    topic_score = bm25(2, 4, 2.5, 1, 2)
    title_score = bm25(1, 2, 4 / 3, 2, 3)
    expected = [
        (1, 1, "c", 2 * 2 * bm25(1, 1, 4 / 3, 2, 3)),
        (1, 2, "a", 2 * max(topic_score, 2 * title_score)),
    ]
    assert_same_rows(rows_of(hits, "request_id", "rank", "id", "score"), expected)


def test_similar_videos_match_corresponding_fields_within_channel(spark, tables):
    data = tables(
        videos=VIDEOS,
        search_requests=[
            {"kind": "video", "anchor_id": anchor} for anchor in ("a", "nobody")
        ],
    )
    hits = keywords.similar_videos_in_channel(spark, data)
    assert rows_of(hits, "request_id", "id", "is_anchor") == [(1, "a", True)]
    assert_matches_sql(hits, "similar_videos_in_channel", data)


def test_incremental_refresh_matches_full_rebuild_without_double_counting(
    spark, tables, tmp_path, output_dir
):
    stored_comments = [{"id": "old", "text": "sun sun moon"}]

    def refresh(**texts):
        feed = [
            {"id": key, "text": text, "id_video": "v1", "sentiment_score": "3"}
            for key, text in texts.items()
        ]
        data = tables(
            videos=[{"id": "v1"}], video_comments=stored_comments, comment_feed=feed
        )
        return rows_of(
            refresh_term_statistics(spark, data, output_dir=output_dir),
            "term",
            "df_before",
            "df_after",
        )

    for _ in range(2):
        assert refresh(old="ignored", a="sun star", b=None) == [
            ("moon", 1, 1),
            ("star", 0, 1),
            ("sun", 1, 2),
        ]
    # Comments stored outside this job are also indexed, and their stored text takes precedence over the feed's.
    stored_comments += [
        {"id": "a", "text": "sun star"},
        {"id": "c", "text": "star star star"},
    ]
    assert refresh(b=None, c="edited") == [
        ("moon", 1, 1),
        ("star", 2, 2),
        ("sun", 2, 2),
    ]
    assert len(Warehouse(spark, output_dir).version("video_comments_postings")) == 2

    build_term_index(
        spark,
        write_tables(tmp_path / "all", video_comments=stored_comments),
        output_dir=str(tmp_path / "rebuilt"),
    )
    for suffix in ("postings", "term_stats", "field_stats"):
        refreshed, rebuilt = (
            Warehouse(spark, root).read(f"video_comments_{suffix}")
            for root in (output_dir, tmp_path / "rebuilt")
        )
        assert rows_of(refreshed) == rows_of(rebuilt)

    del stored_comments[0]
    assert refresh() == [("star", 2, 2), ("sun", 1, 1)]
