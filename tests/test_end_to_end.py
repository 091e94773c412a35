"""End-to-end tests for multi-step jobs, using hand-built input."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest
from chalkreel.plans.documents.publishing import sync_video_documents
from chalkreel.plans.enrich.new_comments import enrich_and_publish_comments
from chalkreel.plans.extract.responses import crawl_to_catalog
from chalkreel.plans.load.tables import load_comments
from chalkreel.plans.load.whole_import import rejected_records
from chalkreel.plans.search import typed
from chalkreel.sources.warehouse import Warehouse
from chalkreel.streaming.landing import stream_import_files
from tests.support import padded, page, rows_of, staged, vector_text
from tests.test_loading import channel, comment, video


def test_rejected_records_are_listed_once_with_first_reject_reason(
    spark, tables, output_dir
):
    # The truncated file is synthetic test data.
    files = [
        staged("categories", [{"title": "No id"}]),
        staged("channels", {"good": channel("c1"), "gone": None}),
        staged(
            "videos",
            [
                video("v1"),
                video("v2", id_channel=None),
                video("v3", title=None, id_channel="c9"),
            ],
        ),
        staged("videos", '[{"cut'),
    ]
    feed = [
        comment("ok"),
        *[comment("m", row_no=2, id_video=None)] * 2,
        comment("w", sentiment_score="Good"),
    ]
    data = tables(staged_files=files, comment_feed=feed)
    rejected_rows = rows_of(rejected_records(spark, data, output_dir=output_dir))
    assert [row[:5] for row in rejected_rows] == [
        ("categories", 1, 0, None, "null_id"),
        ("channels", 2, 1, None, "null_entry"),
        ("comments", 2, 0, "m", "unknown_video"),
        ("comments", 4, 0, "w", "bad_sentiment"),
        ("videos", 3, 1, "v2", "unknown_channel"),
        ("videos", 3, 2, "v3", "null_title"),
        ("videos", 4, None, None, "unreadable_file"),
    ]
    assert (
        json.loads(rejected_rows[3][5])["sentiment_score"] == "Good"
        and rejected_rows[6][5] == '[{"cut'
    )
    rejected_records(spark, data, output_dir=output_dir)
    assert rows_of(rejected_records(spark, output_dir, load=False)) == rejected_rows


def test_ragged_csv_records_are_quarantined_and_other_records_load(
    spark, tables, tmp_path, output_dir
):
    ragged_record = "b,one, two,,,4,v1,2025-10-01T12:00:00"
    header = "id,text,published_at,like_count,sentiment_score,id_video,received_at"
    (tmp_path / "feed.csv").write_text(
        f"{header}\na,fine,,,4,v1,2025-10-01T12:00:00\n{ragged_record}\nc,late,,,4,v1,soon\nd\n"
    )
    loaded_df = load_comments(
        spark,
        tables(videos=[{"id": "v1"}]),
        output_dir=output_dir,
        feed_files=[f"{tmp_path}/feed.csv"],
    )
    assert rows_of(loaded_df, "id") == [("a",), ("c",)]
    rejected_rows = rows_of(
        Warehouse(spark, output_dir).read("rejected_video_comments"),
        "reject_reason",
        "raw_record",
    )
    assert rejected_rows == [("ragged_record", ragged_record), ("ragged_record", "d")]


def test_video_vectors_load_from_csv_files_with_mixed_schemas(spark, tables, tmp_path):
    (folder := tmp_path / "parts").mkdir()
    embedding_columns = "title_embedding,description_embedding,topic_embedding"
    (folder / "1 [a].csv").write_text(
        f'﻿id,{embedding_columns}\na,"{vector_text(3, 4)}",,\n', encoding="utf-8"
    )
    (folder / "2.csv").write_text(
        f'extra,{embedding_columns},id\nx,"{vector_text(1)}",,,a\nx,,,"{vector_text(2)}",b\n'
    )
    (folder / "3.csv").write_text("")
    published_df = sync_video_documents(
        spark, tables(videos=[{"id": "a"}, {"id": "b"}]), vector_files=[str(folder)]
    )
    assert rows_of(published_df) == [
        ("a", "", 0, "", None, 0, 0, "", "", "c1", 5.0, None, None),
        ("b", "", 0, "", None, 0, 0, "", "", "c1", None, None, 2.0),
    ]


def test_child_records_are_deferred_until_parent_records_arrive(
    spark, tables, tmp_path, output_dir
):
    folders = {
        name: tmp_path / name for name in ("channel_dir", "video_dir", "comment_dir")
    }

    def write_and_import(**files):
        for name, folder in folders.items():
            folder.mkdir(exist_ok=True)
            for filename, content in files.get(name, {}).items():
                (folder / filename).write_text(
                    content if isinstance(content, str) else json.dumps(content)
                )
        source_dirs = {name: str(folder) for name, folder in folders.items()}
        return rows_of(
            stream_import_files(spark, tables(), output_dir=output_dir, **source_dirs)
        )

    # The ragged record and the truncated file are synthetic test data.
    feed = 'id_video,id,text,published_at,like_count,sentiment_score\nv1,m,"two\nlines",,7,4\nv1,ragged\n'
    video_files = {
        "9.json": [
            video("v0", id_channel="never"),
            video("v1", title="Later"),
            video("v2", duration=5),
        ],
        "5.json": "[{",
    }
    assert write_and_import(comment_dir={"a.csv": feed}, video_dir=video_files) == []
    channel_files = {"new one.json": {"Only": channel("c1")}}
    assert write_and_import(
        channel_dir=channel_files, video_dir={"3.json": video("v1", title="First")}
    ) == [
        ("channels", "c1", "Name", None),
        ("video_comments", "m", "two\nlines", "v1"),
        ("videos", "v1", "First", "c1"),
        ("videos", "v2", "Title", "c1"),
    ]
    read_table = Warehouse(spark, output_dir).read
    assert rows_of(read_table("videos"), "id", "duration", "source_id", "pos") == [
        ("v1", 0, 3, 0),
        ("v2", 5, 9, 2),
    ]
    rejected_rows = rows_of(
        read_table("rejected_videos"), "source_id", "reject_reason", "waits_for"
    )
    assert rejected_rows == [
        (5, "unreadable_file", None),
        (9, "unknown_channel", "never"),
    ]
    assert rows_of(read_table("rejected_video_comments"), "reject_reason") == [
        ("ragged_record",)
    ]


def test_crawled_video_is_assigned_to_lowest_existing_channel_id_that_lists_it(
    spark, tables
):
    def make_channel_page(channel_id, title):
        snippet = {"title": title, "thumbnails": {"high": {"url": "u"}}}
        return page(
            "channels",
            channel_id,
            [
                {
                    "snippet": snippet,
                    "contentDetails": {"relatedPlaylists": {"uploads": "p"}},
                }
            ],
        )

    category_by_video = {
        "new": "27",
        "stored": "27",
        "no such category": "28",
        "music": "10",
    }
    pages = [
        page("categories", "ES", [{"id": "27", "snippet": {"title": "Education"}}]),
        *(
            make_channel_page(channel_id, title)
            for channel_id, title in {"a": "", "c": "C", "b": "B"}.items()
        ),
        page(
            "playlist_items",
            "p",
            [
                {"contentDetails": {"videoId": video_id}}
                for video_id in category_by_video
            ],
        ),
        page(
            "videos",
            "all",
            [
                {"id": video_id, "snippet": {"categoryId": category_id}}
                for video_id, category_id in category_by_video.items()
            ],
        ),
    ]
    data = tables(
        api_pages=pages,
        channels=[{"id": "c"}],
        videos=[{"id": "stored", "id_channel": "c"}],
    )
    assert rows_of(crawl_to_catalog(spark, data)) == [
        ("categories", "27", "inserted", "Education", None, None),
        ("channels", "b", "inserted", "B", 0, None),
        ("channels", "c", "updated", "C", 0, None),
        ("videos", "new", "inserted", "", 0, "b"),
        ("videos", "stored", "kept", "", None, "c"),
    ]


def test_raw_comments_are_published_and_model_failures_are_isolated_per_row(
    spark, tables, output_dir
):
    feed = [
        comment("a", text="good", sentiment_score="junk"),
        comment("a", text="edited"),
        comment("b", text="?"),
    ]
    feed += [comment("c"), comment("old", text="good"), comment("lost", id_video="v9")]
    data = tables(
        videos=[{"id": "v1"}], video_comments=[{"id": "old"}], comment_feed=feed
    )
    vector = padded(3, 4)
    models = {
        "sentiment_model": lambda: lambda texts: [
            {"good": "Very Positive"}[text] for text in texts
        ],
        "sentence_model": lambda: lambda texts: [
            {"good": vector}[text] for text in texts
        ],
    }
    for _ in range(2):
        rows = rows_of(
            enrich_and_publish_comments(spark, data, output_dir=output_dir, **models)
        )
        assert rows[0][:4] == ("a", "v1", "good", 5) and json.loads(
            rows[0][4]
        ) == padded(0.6, 0.8)
        assert rows[1:] == [("b", "v1", "?", 3, None), ("c", "v1", "", 3, None)]
    stored_df = Warehouse(spark, output_dir).read("video_comments")
    assert rows_of(stored_df, "id", "sentiment_score") == [
        ("a", 5),
        ("b", 3),
        ("c", 3),
        ("old", 3),
    ]


def test_query_text_is_embedded_in_stored_vector_space_and_model_is_reused(
    spark, tables, output_dir, monkeypatch
):
    corpus = {
        "a": ("tides sea", (1, 0)),
        "b": ("ocean", (1, 0.1)),
        "c": ("stars sky", (0, 1)),
        "d": ("comet", (0.1, 1)),
    }
    embeddings = {
        record_id: vector_text(*vector) for record_id, (_, vector) in corpus.items()
    }
    data = tables(
        videos=[
            {"id": record_id, "title_raw": text, "topic": text, "id_channel": record_id}
            for record_id, (text, _) in corpus.items()
        ],
        video_vectors=[
            {"id": video_id, "title_embedding": embedding, "topic_embedding": embedding}
            for video_id, embedding in embeddings.items()
        ],
        video_comments=[
            {
                "id": comment_id,
                "text": corpus.get(comment_id, " ")[0],
                "like_count": 9 * (comment_id != "c"),
            }
            for comment_id in "abcde"
        ],
        comment_vectors=[
            {"id": comment_id, "comment_embedding": embedding}
            for comment_id, embedding in embeddings.items()
        ],
        search_requests=[
            {"kind": "title", "title": "Tides", "topic": "unheard of"},
            {"kind": "topic", "topic": "unheard of", "channel_id": "d"},
            {"kind": "title", "title": "?!"},
            {"kind": "theme", "topic": "stars"},
        ],
    )
    hits = rows_of(
        typed.search_videos_by_typed_text(spark, data, output_dir=output_dir, k=2)
    )
    assert {(request_id, video_id) for request_id, _, video_id, _, _ in hits} == {
        (1, "a"),
        (1, "b"),
        (2, "d"),
    }
    for _, _, video_id, score, query_vector_json in hits:
        query_vector = np.array(json.loads(query_vector_json))
        video_vector = np.array(padded(*corpus[video_id][1]))
        assert score == pytest.approx(
            (
                1
                + query_vector
                @ video_vector
                / np.linalg.norm(query_vector)
                / np.linalg.norm(video_vector)
            )
            / 2
        )
    theme_hits_df = typed.search_comments_by_typed_theme(spark, data)
    assert rows_of(theme_hits_df, "rank", "id", "total") == [
        (1, "d", 4),
        (2, "b", 4),
        (3, "a", 4),
        (4, "e", 4),
    ]

    monkeypatch.delattr(typed, "learn_word_vectors")
    assert (
        rows_of(
            typed.search_videos_by_typed_text(spark, data, output_dir=output_dir, k=2)
        )
        == hits
    )
    stub_embedding = padded(0, 1)
    custom_model_hits_df = typed.search_videos_by_typed_text(
        spark, data, k=1, model=lambda: lambda texts: [stub_embedding] * len(texts)
    )
    assert rows_of(custom_model_hits_df, "request_id", "id") == [(1, "c"), (2, "d")]
