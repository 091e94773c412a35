from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from chalkreel.plans.extract import responses
from tests.support import NOON, assert_matches_sql, page, rows_of

LATER = NOON + dt.timedelta(hours=1)


def profile(channel, title="Name", **columns):
    item = {
        "id": channel,
        "snippet": {"title": title},
        "contentDetails": {"relatedPlaylists": {"uploads": f"up-{channel}"}},
    }
    return page("channels", channel, [item], **columns)


def make_playlist_page(channel, *video_ids, **columns):
    return page(
        "playlist_items",
        f"up-{channel}",
        [{"contentDetails": {"videoId": video}} for video in video_ids],
        **columns,
    )


def video(video_id, category="27", **parts):
    return {
        "id": video_id,
        **parts,
        "snippet": {"categoryId": category, **parts.get("snippet", {})},
    }


def test_extract_categories_uses_latest_valid_page_for_region(spark, tables):
    data = tables(
        api_pages=[
            page(
                "categories", "ES", [{"id": "tied but saved first"}], fetched_at=LATER
            ),
            page(
                "categories",
                "ES",
                [{"id": "1", "snippet": {"title": None}}],
                fetched_at=LATER,
            ),
            page("categories", "ES", [{"id": "older"}]),
            page("categories", "ES", [{"id": "error"}], fetched_at=LATER, status=500),
            # Synthetic response body, deliberately truncated.
            page("categories", "ES", '{"items": [{"id": "cut off"}]', fetched_at=LATER),
            page(
                "categories",
                "ES",
                [{"id": "second page"}],
                fetched_at=LATER,
                page_token="next",
            ),
            page(
                "categories",
                "US",
                [
                    {
                        "id": "2",
                        "snippet": {"title": "T", "assignable": True, "channelId": "c"},
                    }
                ],
            ),
        ]
    )
    assert rows_of(responses.extract_categories(spark, data)) == [("1", "", False, "")]
    assert rows_of(responses.extract_categories(spark, data, region="US")) == [
        ("2", "T", True, "c")
    ]


def test_channel_keys_resolve_by_lookup_then_search_then_fallback(spark, tables):
    data = tables(
        channel_keys=[
            {"display_name": "handle", "prefer": "@a", "fallback": "a"},
            {"display_name": "user name", "prefer": "a"},
            {"display_name": "search", "prefer": "@gone", "fallback": "@a"},
            {"display_name": "no profile", "prefer": "@bare", "fallback": "a"},
            {"display_name": "nothing", "prefer": "@A"},
        ],
        api_pages=[
            page("channel_by_handle", "a", [{"id": "c1"}, {"id": "c3"}]),
            page("channel_by_username", "a", [{"id": "c2"}]),
            page("channel_by_handle", "gone", [{"id": "c1"}]),
            page("channel_by_handle", "gone", "{}", fetched_at=LATER),
            page("channel_by_handle", "bare", [{"id": "c9"}]),
            *(
                page("channel_search", key, [{"id": {"channelId": "c3"}}])
                for key in ("@a", "@gone", "@bare")
            ),
            *map(profile, ("c1", "c2", "c3")),
        ],
    )
    channels = responses.extract_channels(spark, data)
    expected = {
        "handle": "c1",
        "user name": "c2",
        "search": "c3",
        "no profile": "c2",
        "nothing": None,
    }
    assert dict(rows_of(channels, "display_name", "id")) == expected
    assert_matches_sql(channels, "extract_channels", data)


def test_uploads_are_filtered_on_latest_item_and_staged_with_all_fields(
    spark, tables, output_dir
):
    thumbnails = {
        "default": {"url": "small", "width": 1, "height": 2},
        "high": {"url": "big", "width": 3, "height": 4},
    }
    snippet = {"tags": ["a", "b"], "defaultLanguage": "es", "thumbnails": thumbnails}
    data = tables(
        api_pages=[
            profile("c1"),
            make_playlist_page("c1", "full", "moved", "never returned"),
            make_playlist_page("c1", "full", "bare", page_token="next"),
            page(
                "videos",
                "first",
                [video("moved"), video("full"), video("bare", "35"), video("unlisted")],
            ),
            page(
                "videos",
                "second",
                [
                    video("moved", "10"),
                    video("full", snippet=snippet, contentDetails={"duration": "PT2M"}),
                ],
            ),
            page("categories", "ES", [{"id": "27", "snippet": {"title": "Educación"}}]),
        ]
    )
    assert rows_of(
        responses.extract_channel_videos(spark, data, output_dir=output_dir)
    ) == [
        (
            "c1",
            "bare",
            "",
            "",
            "",
            "",
            0,
            None,
            None,
            None,
            None,
            "",
            "35",
            "Desconocido",
        ),
        (
            "c1",
            "full",
            "",
            "",
            "es",
            "",
            0,
            None,
            None,
            120,
            "small",
            "a|b",
            "27",
            "Educación",
        ),
    ]
    lines = [
        line
        for path in Path(output_dir).glob("staged/videos/*/*.json")
        for line in path.read_text().splitlines()
    ]
    record = next(
        record for record in map(json.loads, lines) if record["video_id"] == "full"
    )
    assert (record["tags"], record["thumbnails"], record["like_count"]) == (
        ["a", "b"],
        thumbnails,
        None,
    )
    assert rows_of(
        responses.extract_channel_videos(spark, data, categories=["10"]), "video_id"
    ) == [("moved",)]
    assert rows_of(responses.crawl_to_engagement(spark, data)) == [
        ("Name", 1, 2.0, 0.0, 0.0, None, None)
    ]
