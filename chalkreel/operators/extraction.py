"""Flatten saved API pages into category, channel and video records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.cleaning import normalize_iso_durations
from chalkreel.operators.ranking import first_per_key, last_per_key
from chalkreel.operators.skew import splittable_join
from chalkreel.sources.api_pages import (
    CHANNEL_LOOKUPS,
    FETCH_ORDER,
    get_lookup_results,
    get_current_pages,
)

# The region used for category names, the ids of the educational categories (education, science and
# technology, documentary), and the fallback name for a category that the region does not list.
DEFAULT_REGION = "ES"
EDUCATIONAL_CATEGORIES = ("27", "28", "35")
UNKNOWN_CATEGORY = "Desconocido"


def flatten_categories(api_pages: DataFrame, region: str = DEFAULT_REGION) -> DataFrame:
    """Return ``id``, ``title``, ``assignable`` and ``channelId`` for each category on the region's current page."""
    return _extract_category_items(api_pages, region).selectExpr(
        "id",
        "coalesce(snippet.title, '') AS title",
        "coalesce(snippet.assignable, false) AS assignable",
        "coalesce(snippet.channelId, '') AS channelId",
    )


def flatten_channels(api_pages: DataFrame) -> DataFrame:
    """Return the profile and ``uploads`` playlist for each channel ``id`` that has a lookup result."""
    return get_lookup_results(api_pages, "channels").selectExpr(
        "request_key AS id",
        "coalesce(item.snippet.title, '') AS name",
        "coalesce(item.snippet.defaultLanguage, '') AS language",
        "coalesce(item.snippet.description, '') AS description",
        "coalesce(try_cast(item.statistics.subscriberCount AS BIGINT), 0) AS subscriber_count",
        "coalesce(item.snippet.thumbnails.high.url, '') AS banner",
        "coalesce(item.snippet.customUrl, '') AS custom_url",
        "coalesce(item.snippet.customUrl, '') AS handle",
        "item.contentDetails.relatedPlaylists.uploads AS uploads",
    )


def resolve_channel_keys(
    channel_keys: DataFrame,
    api_pages: DataFrame,
    profiles: DataFrame | None = None,
    handles_only: bool = False,
) -> DataFrame:
    """Resolve each ``display_name`` to a channel ``id`` by its preferred key, then its fallback; drop unmatched names.

    Keys starting with ``@`` are handles and all others are usernames. If the direct lookup finds nothing, the top
    search hit is used. With ``handles_only``, every key is treated as a handle and search is skipped. With
    ``profiles``, a key resolves only if its channel has a profile, and the profile columns are added.
    """
    channel_lookup = _build_channel_lookup(
        api_pages, ["channel_by_handle"] if handles_only else CHANNEL_LOOKUPS
    )
    if profiles is not None:
        channel_lookup = channel_lookup.join(profiles, "id")
    candidate_keys = channel_keys.selectExpr(
        "display_name", "posexplode(array(prefer, fallback)) AS (attempt, key)"
    )
    if handles_only:
        candidate_keys = candidate_keys.withColumn(
            "key", F.expr("if(startswith(key, '@'), key, '@' || key)")
        )
    resolved = first_per_key(
        splittable_join(candidate_keys, channel_lookup, "key"),
        ["display_name"],
        ["attempt"],
    )
    return resolved.drop("key", "attempt")


def list_channel_videos(channels: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Join each row of ``channels`` to every distinct ``video_id`` across the pages of its ``uploads`` playlist."""
    playlist_videos = get_current_pages(api_pages, "playlist_items").selectExpr(
        "request_key AS uploads", "explode(items.contentDetails.videoId) AS video_id"
    )
    return playlist_videos.distinct().join(channels, "uploads").drop("uploads")


def search_channel_videos(channels: DataFrame, api_pages: DataFrame) -> DataFrame:
    """Return the distinct (``id_channel``, ``video_id``) pairs from the search pages of the given channels."""
    search_results = get_current_pages(api_pages, "video_search").selectExpr(
        "request_key AS id_channel", "explode(items.id.videoId) AS video_id"
    )
    return search_results.distinct().join(channels, "id_channel", "left_semi")


def video_count_columns() -> list[Column]:
    """Return count columns from an item's ``statistics``. Hidden likes and comments stay null; missing views are 0."""
    return [
        F.expr("coalesce(try_cast(statistics.viewCount AS BIGINT), 0) AS view_count"),
        F.expr("try_cast(statistics.likeCount AS BIGINT) AS like_count"),
        F.expr("try_cast(statistics.commentCount AS BIGINT) AS comment_count"),
    ]


def flatten_videos(
    api_pages: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the latest record per ``video_id`` across the current pages, optionally limited to ``columns``."""
    items = get_current_pages(api_pages, "videos").selectExpr(
        *FETCH_ORDER, "inline(items)"
    )
    videos = items.select("*", *video_count_columns()).selectExpr(
        *FETCH_ORDER,
        "id AS video_id",
        "coalesce(snippet.title, '') AS title",
        "coalesce(snippet.description, '') AS description",
        "coalesce(snippet.defaultAudioLanguage, snippet.defaultLanguage, '') AS language",
        "coalesce(snippet.publishedAt, '') AS published_at",
        "view_count",
        "like_count",
        "comment_count",
        "contentDetails.duration",
        "snippet.thumbnails",
        "coalesce(snippet.tags, array()) AS tags",
        "snippet.categoryId AS video_category_id",
    )
    videos = normalize_iso_durations(videos, "duration")
    if columns is not None:
        videos = videos.select(*FETCH_ORDER, "video_id", *columns)
    return last_per_key(videos, ["video_id"], FETCH_ORDER).drop(*FETCH_ORDER)


def filter_by_category(
    videos: DataFrame, categories: Sequence[str] = EDUCATIONAL_CATEGORIES
) -> DataFrame:
    """Return the videos whose ``video_category_id`` is in ``categories``."""
    return videos.filter(
        F.col("video_category_id").isin([str(category) for category in categories])
    )


def attach_category_name(
    videos: DataFrame,
    api_pages: DataFrame,
    region: str = DEFAULT_REGION,
    default: str = UNKNOWN_CATEGORY,
) -> DataFrame:
    """Add ``video_category``: the category title from the region's current page, or ``default`` if there is none."""
    category_names = _extract_category_items(api_pages, region).selectExpr(
        "id AS video_category_id", "snippet.title AS video_category"
    )
    joined = videos.join(category_names, "video_category_id", "left")
    return joined.select(
        *videos.columns,
        F.coalesce("video_category", F.lit(default)).alias("video_category"),
    )


def _build_channel_lookup(api_pages: DataFrame, endpoints: Sequence[str]) -> DataFrame:
    """Map each ``key`` to a channel ``id``, preferring a direct lookup result over a search result."""
    results = get_lookup_results(api_pages, *endpoints).filter(
        "NOT (endpoint = 'channel_by_username' AND request_key LIKE '@%')"
    )
    candidates = results.selectExpr(
        "if(endpoint = 'channel_by_handle', '@' || request_key, request_key) AS key",
        "if(endpoint = 'channel_search', try_variant_get(item.id, '$.channelId', 'string'), string(item.id)) AS id",
        "endpoint = 'channel_search' AS by_search",
    )
    return first_per_key(candidates, ["key"], ["by_search"]).drop("by_search")


def _extract_category_items(api_pages: DataFrame, region: str) -> DataFrame:
    region_pages = api_pages.filter(
        (F.col("request_key") == region) & F.isnull("page_token")
    )
    return get_current_pages(region_pages, "categories").selectExpr("inline(items)")
