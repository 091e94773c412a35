"""Tests with hand-computed expected results, to catch logic errors shared by a job and its plain SQL equivalent."""

from __future__ import annotations

import datetime as dt

import pytest

from chalkreel import vocabulary as v
from chalkreel.plans.analytics import duplicates, engagement
from chalkreel.plans.documents.fetching import vector_coverage_report
from chalkreel.plans.graph import questions
from chalkreel.plans.graph.exchange import export_catalog_graph
from chalkreel.plans.search.keywords import comments_like_comment
from chalkreel.streaming.comment_watch import stream_duplicate_groups
from chalkreel.streaming.loads import stream_upsert_channels
from chalkreel.streaming.video_watch import stream_video_statistics
from tests.support import NOON, page, rows_of, staged, vector_text, write_tables
from tests.test_analytics import with_sequential_ids
from tests.test_graph import iri, make_iri_triple, literal
from tests.test_loading import channel

DAY = dt.date(2024, 1, 5)
LATER = NOON + dt.timedelta(days=1)


def collect_in_order(df, *columns):
    return [
        tuple(row[column] for column in columns or df.columns) for row in df.collect()
    ]


def test_duplicate_comment_reports(spark, tables):
    long_text = "é" * 31
    rows = [
        {"text": "b", "like_count": 3, "published_at": DAY},
        {"text": "b", "id_video": "v0"},
        {"text": "b"},
    ]
    data = tables(
        video_comments=with_sequential_ids(
            [
                *rows,
                *[{"text": long_text}] * 2,
                *[{"text": ""}] * 2,
                {"text": "B"},
                {"text": "b "},
            ]
        )
    )
    assert rows_of(
        duplicates.duplicate_comments(spark, data), "id", "like_count", "copies"
    ) == [
        ("000", 3, 3),
        ("001", 0, 3),
        ("002", 0, 3),
        ("003", 0, 2),
        ("004", 0, 2),
        ("005", 0, 2),
        ("006", 0, 2),
    ]
    assert collect_in_order(duplicates.duplicate_groups(spark, data))[0] == (
        "b",
        3,
        DAY,
        DAY,
        "v0,v1",
        2,
        1.0,
    )
    assert rows_of(duplicates.duplicate_group_videos(spark, data)) == [
        ("", "v1", 2, 2, 1),
        ("b", "v0", 1, 3, 2),
        ("b", "v1", 2, 3, 2),
        (long_text, "v1", 2, 2, 1),
    ]
    assert rows_of(duplicates.top_duplicates(spark, data)) == [
        (1, "b", "b", 3),
        (2, "", "", 2),
        (3, long_text, "é" * 30 + "...", 2),
    ]
    examples_df = duplicates.duplicate_examples(spark, data, k=2).filter("text = 'b'")
    assert rows_of(examples_df, "id", "example_no", "n") == [
        ("000", 1, 3),
        ("001", 2, 3),
    ]
    assert rows_of(duplicates.duplicate_summary(spark, data)) == [(7, 3, 3, 7 / 3)]


def test_only_texts_over_thirty_code_points_link_videos(spark, tables):
    video_ids_by_text = {
        "x" * 31: "bcc",
        "y" * 31: "cd",
        "z" * 30: "ad",
        "w" * 40: "ee",
    }
    rows = with_sequential_ids(
        [
            {"text": text, "id_video": video_id}
            for text, video_ids in video_ids_by_text.items()
            for video_id in video_ids
        ]
    )
    networks_df = duplicates.copied_comment_networks(spark, tables(video_comments=rows))
    assert rows_of(networks_df) == [
        ("b", "b", 3, 1),
        ("c", "b", 3, 2),
        ("d", "b", 3, 1),
    ]


def test_seasonal_pivot_requires_twenty_videos_per_season_and_ranks_by_correlation_strength(
    spark, tables
):
    increasing = list(range(20))
    decreasing = list(range(20, 0, -1))
    uncorrelated = [0, 1, 1, 0] * 5
    counts_by_channel = {
        "b": (increasing, uncorrelated),
        "a": (uncorrelated, decreasing),
        "weak": (uncorrelated, uncorrelated),
        "few": (increasing, increasing[:19]),
    }
    videos = [
        {
            "id_channel": channel_id,
            "published_at": dt.datetime(2024, month, 1),
            "like_count": like_count,
            "comment_count": comment_count,
        }
        for channel_id, seasonal_counts in counts_by_channel.items()
        for month, counts in zip((9, 8), seasonal_counts)
        for like_count, comment_count in enumerate(counts)
    ]
    data = tables(
        channels=[
            {"id": channel_id, "name": channel_id} for channel_id in counts_by_channel
        ],
        videos=with_sequential_ids(videos),
    )
    assert rows_of(engagement.seasonal_correlation_pivot(spark, data)) == [
        ("a", 1, 0, -1),
        ("b", 2, 1, 0),
        ("weak", 3, 0, 0),
    ]


def test_sentiment_trend_compares_only_with_previous_calendar_month(spark, tables):
    scores_by_date = {
        dt.date(2023, 12, 31): [2, 3, 4, 5],
        DAY: [1],
        dt.date(2024, 3, 1): [3],
        None: [5],
    }
    rows = with_sequential_ids(
        [
            {"published_at": day, "sentiment_score": score}
            for day, scores in scores_by_date.items()
            for score in scores
        ]
    )
    assert rows_of(
        engagement.channel_sentiment_trend(
            spark, tables(videos=[{"id": "v1"}], video_comments=rows)
        )
    ) == [
        ("c1", dt.date(2023, 12, 1), 4, 3.5, 0.5, 0.25, None),
        ("c1", dt.date(2024, 1, 1), 1, 1.0, 0.0, 1.0, 3.5),
        ("c1", dt.date(2024, 3, 1), 1, 3.0, 0.0, 0.0, None),
    ]


def test_vector_coverage_classifies_each_stored_row_by_its_first_vector(spark, tables):
    vectors = [
        ("a", None),
        ("a", vector_text(1)),
        ("b", "[]"),
        ("c", "[1]"),
        ("d", vector_text()),
        ("e", vector_text(1)),
    ]
    data = tables(
        video_comments=[{"id": comment_id} for comment_id in "abcdefgh"],
        comment_vectors=[
            {"id": comment_id, "comment_embedding": vector}
            for comment_id, vector in [*vectors, ("unknown", "[1]")]
        ],
    )
    assert rows_of(vector_coverage_report(spark, data), "status", "n", "share") == [
        ("no_row", 3, 0.375),
        *(
            (status, 1, 0.125)
            for status in ("null_text", "unparsable", "usable", "wrong_length", "zero")
        ),
    ]


@pytest.fixture(scope="module")
def graph(tmp_path_factory):
    """Write a graph with three channels: Zoe (her own creator), Abe (creator Bo) and a second Abe with no entity data."""
    triples = [literal("pedia", "wd:zoe", v.LABEL, text) for text in "ab"]
    for name, title in {"zoe": "Zoe", "abe": "Abe", "twin": "Abe"}.items():
        triples += [
            make_iri_triple("local", f"vg:{name}", *predicate_object)
            for predicate_object in [(v.TYPE, v.CHANNEL), (v.SAME_AS, f"wd:{name}")]
        ]
        triples.append(literal("local", f"vg:{name}", v.NAME, title))
    videos = {
        "1": ("zoe", "10", "1", "9"),
        "2": ("zoe", "9", "5", "10"),
        "3": ("abe", "0", "2", "10"),
        "4": ("twin", "nan", "x", ""),
    }
    for name, (publisher, *counts) in videos.items():
        triples += [
            make_iri_triple("local", f"vg:video_{name}", *predicate_object)
            for predicate_object in [
                (v.TYPE, v.VIDEO),
                (v.PUBLISHER, f"vg:{publisher}"),
            ]
        ]
        triples += [
            literal("local", f"vg:video_{name}", *predicate_object)
            for predicate_object in zip(
                (v.TITLE, v.VIEWS, v.LIKES, v.COMMENT_COUNT), (name, *counts)
            )
        ]
    triples += [
        literal("local", "vg:video_2", v.VIEWS, "8"),
        make_iri_triple("kb", "wd:abe", v.CREATOR[0], "wd:bo"),
    ]
    triples += [
        literal("kb", f"wd:{name.lower()}", v.LABEL, name, "en")
        for name in ("Zoe", "Bo", "Peru", "Chile", "Uni")
    ]
    triples += [
        make_iri_triple("kb", "wd:zoe", v.CITIZENSHIP, "wd:peru"),
        make_iri_triple("kb", "wd:abe", v.CITIZENSHIP, "wd:chile"),
    ]
    triples += [
        make_iri_triple("kb", f"wd:{name}", v.UNIVERSITY, "wd:uni")
        for name in ("zoe", "bo")
    ]
    triples += [
        literal("kb", f"wd:{name}", v.SOCIAL_HANDLE, f"@{name}")
        for name in ("zoe", "abe")
    ]
    triples += [
        literal("kb", f"wd:{name}", v.BIRTH_DATE, year)
        for name, year in {"zoe": "1970", "abe": "1980", "bo": "1960"}.items()
    ]
    stored_videos = [{"id": video_id, "view_count": 10} for video_id in "1235"]
    return write_tables(
        tmp_path_factory.mktemp("graph"), triples=triples * 2, videos=stored_videos
    )


def test_local_graph_queries(spark, graph):
    videos_df = questions.graph_videos_to_table(spark, graph)
    assert rows_of(videos_df, "title", "category", "views", "likes", "n_comments") == [
        ("1", None, 10, 1, 9),
        ("2", None, 8, 5, 10),
        ("2", None, 9, 5, 10),
        ("3", None, 0, 2, 10),
        ("4", *[None] * 4),
    ]
    assert rows_of(questions.graph_table_drift(spark, graph)) == [
        ("1", "same", 10, 10, 1),
        ("2", "conflicting", 10, 9, 2),
        ("3", "different", 10, 0, 1),
        ("4", "graph_only", None, None, 0),
        ("5", "table_only", 10, None, 0),
    ]
    top_commented_df = questions.top_commented_videos(spark, graph).drop("video")
    assert rows_of(top_commented_df) == [
        (1, "2", 10, "Zoe"),
        (2, "3", 10, "Abe"),
        (3, "1", 9, "Zoe"),
    ]
    assert rows_of(questions.videos_per_channel(spark, graph)) == [
        (1, "Abe", 2),
        (2, "Zoe", 2),
    ]


def test_linked_entity_queries_return_ordered_results(spark, graph):
    assert rows_of(questions.linked_predicates(spark, graph)) == [
        (iri("vg:zoe"), iri("wd:zoe"), iri(v.LABEL))
    ]
    creators = collect_in_order(
        questions.creator_nationality(spark, graph),
        "channel_name",
        "person",
        "nationality",
    )
    creators.remove(("Abe", None, None))
    assert creators == [("Abe", "Bo", "Chile"), ("Zoe", "Zoe", "Peru")]
    assert collect_in_order(questions.creator_universities(spark, graph)) == [
        ("Abe", "Bo", "Uni"),
        ("Zoe", "Zoe", "Uni"),
    ]
    assert collect_in_order(questions.creator_social_handles(spark, graph)) == [
        ("Abe", None, "@abe"),
        ("Zoe", "Zoe", "@zoe"),
    ]
    assert collect_in_order(questions.like_view_ratio_by_birth_date(spark, graph)) == [
        (iri("vg:zoe"), "Zoe", "1970", 10, 5, 0.5),
        (iri("vg:abe"), "Abe", "1980", 0, 2, None),
    ]


def test_catalog_export_emits_triples_for_empty_strings_but_not_nulls(spark, tables):
    data = tables(
        categories=[{"id": "1"}],
        channels=[{"id": "c1", "name": "", "subscriber_count": 0}],
        triples=[
            make_iri_triple(graph_name, "vg:channel_c1", v.SAME_AS, f"wd:{graph_name}")
            for graph_name in ("local", "kb")
        ],
    )
    channel_iri = iri("vg:channel_c1")
    assert set(rows_of(export_catalog_graph(spark, data))) == {
        (iri("vg:category_1"), iri("rdf:type"), iri("wd:Q6421128"), True, None),
        (channel_iri, iri("rdf:type"), iri("wd:Q17558136"), True, None),
        (channel_iri, iri("schema:name"), "", False, None),
        (channel_iri, iri("wdt:P2397"), "c1", False, None),
        (channel_iri, iri("wdt:P3744"), "0", False, iri("xsd:integer")),
        (channel_iri, iri("owl:sameAs"), iri("wd:local"), True, None),
    }


def test_streaming_jobs(spark, tables):
    def make_statistics_page(fetched_at, **counts):
        return page(
            "videos", "v1", [{"id": "v1", "statistics": counts}], fetched_at=fetched_at
        )

    feed = [
        ("a", "hi", NOON),
        ("a", "hi", LATER),
        ("a", None, NOON),
        ("b", "", NOON),
        ("c", "once", NOON),
        ("old", "once", NOON),
    ]
    data = tables(
        video_comments=[{"id": "old", "text": "hi"}],
        comment_feed=[dict(zip(("id", "text", "received_at"), row)) for row in feed],
        channels=[{"id": "c1"}, {"id": "c2"}],
        staged_files=[
            staged(
                "channels",
                {"x": channel("c1", name="Wins"), "y": channel("c1", banner="")},
                file_id=9,
            ),
            staged(
                "channels",
                {"x": channel("c1", name="Older file")},
                file_id=2,
                landed_at=LATER,
            ),
        ],
        api_pages=[
            *[make_statistics_page(LATER, viewCount="4")] * 2,
            make_statistics_page(NOON, viewCount="10", likeCount="3"),
        ],
    )
    assert rows_of(stream_duplicate_groups(spark, data)) == [
        ("", 2, 0, NOON, NOON),
        ("hi", 1, 1, NOON, LATER),
    ]
    assert rows_of(stream_upsert_channels(spark, data), "name", "source_file") == [
        ("Channel", None),
        ("Wins", 9),
    ]
    assert rows_of(stream_video_statistics(spark, data)) == [
        ("v1", LATER, 4, None, None, -6, 2)
    ]
