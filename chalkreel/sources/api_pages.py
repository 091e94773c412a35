"""Parse saved responses from the video platform's API.

A page is *valid* if its status is 200 and its body is valid JSON. A request (endpoint, key and page token) may
have many saved responses; its *current* page is the latest valid one by ``fetched_at``, then ``page_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.json_values import with_parsed_json
from chalkreel.operators.ranking import last_per_key

FETCH_ORDER = ["fetched_at", "page_id"]

# Endpoints that return a channel id. The search endpoint wraps it as ``{"channelId": ...}``.
CHANNEL_LOOKUPS = ("channel_by_handle", "channel_by_username", "channel_search")

# Schema of an ``items`` element for each endpoint. The API returns counts as strings.
ITEM_SCHEMAS = {
    "categories": "id string, snippet struct<title string, assignable boolean, channelId string>",
    **dict.fromkeys(CHANNEL_LOOKUPS, "id variant"),
    "channels": """
        id string,
        snippet struct<
            title string, description string, customUrl string, defaultLanguage string,
            thumbnails struct<high struct<url string>>>,
        statistics struct<subscriberCount string>,
        contentDetails struct<relatedPlaylists struct<uploads string>>
    """,
    "playlist_items": "contentDetails struct<videoId string>",
    "video_search": "id struct<videoId string>",
    "videos": """
        id string,
        snippet struct<
            publishedAt string, title string, description string, tags array<string>, categoryId string,
            thumbnails map<string, struct<url string, width bigint, height bigint>>,
            defaultLanguage string, defaultAudioLanguage string>,
        contentDetails struct<duration string>,
        statistics struct<viewCount string, likeCount string, commentCount string>
    """,
}


def parse_pages(api_pages: DataFrame, *endpoints: str) -> DataFrame:
    """Parse pages from endpoints that share a schema, adding typed ``items`` and ``problem`` (null if valid)."""
    (schema,) = {ITEM_SCHEMAS[endpoint] for endpoint in endpoints}
    pages = with_parsed_json(
        api_pages.filter(F.col("endpoint").isin(*endpoints)), "body"
    )
    return pages.selectExpr(
        *api_pages.columns,
        f"try_variant_get(json_object, '$.items', 'array<struct<{schema}>>') AS items",
        "CASE WHEN status != 200 THEN 'error_status' WHEN NOT is_json THEN 'invalid_json' END AS problem",
    )


def get_current_pages(api_pages: DataFrame, *endpoints: str) -> DataFrame:
    """Return the key columns, ``fetched_at``, ``page_id`` and ``items`` of each request's latest valid page."""
    valid_pages = parse_pages(api_pages.filter("status = 200"), *endpoints).filter(
        "problem IS NULL"
    )
    key_columns = ["endpoint", "request_key", "page_token"]
    return last_per_key(
        valid_pages.select(*key_columns, *FETCH_ORDER, "items"),
        key_columns,
        FETCH_ORDER,
    )


def get_lookup_results(api_pages: DataFrame, *endpoints: str) -> DataFrame:
    """Return the ``endpoint``, ``request_key`` and first ``item`` of each lookup whose current first page has one."""
    pages = get_current_pages(api_pages.filter("page_token IS NULL"), *endpoints)
    return pages.selectExpr("endpoint", "request_key", "get(items, 0) AS item").filter(
        "item IS NOT NULL"
    )
