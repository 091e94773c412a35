"""Keyword search jobs. Each handles all requests of its kind; ``rank`` orders hits by score, then by lowest id."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from chalkreel.operators import keyword_search
from chalkreel.operators.documents import video_field_exprs
from chalkreel.operators.keyword_search import TITLE_BOOSTS
from chalkreel.operators.lookups import lookup_documents
from chalkreel.parallel import run_concurrently
from chalkreel.plans.documents.searchable import SearchInputs
from chalkreel.scratch import materialize_scratch_table
from chalkreel.sources.inputs import DataDir

HIT_COLUMNS = ["request_id", "rank", "id", "score"]
# Document columns returned with each hit. Video searches can select any other document fields via ``fields``.
VIDEO_COLUMNS = ("title_raw", "id_channel")
COMMENT_COLUMNS = ("id_video", "text")


def search_videos_text(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    k: int = 10,
    fields: Sequence[str] = VIDEO_COLUMNS,
) -> DataFrame:
    """Find the videos that best match the keywords of each proposed title and topic, with a 2x title boost."""
    inputs = SearchInputs(spark, data_dir)
    return join_video_details(search_title_keywords(inputs, k), inputs, fields)


def similar_videos_in_channel(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    k: int = 10,
    fields: Sequence[str] = VIDEO_COLUMNS,
) -> DataFrame:
    """Find the most similar videos by title and topic in each anchor video's channel, including the anchor."""
    inputs = SearchInputs(spark, data_dir)
    requests = inputs.requests("video", "anchor_id")
    anchors = _lookup_requested_videos(inputs, requests)
    hits = keyword_search.similar_videos_in_channel(
        inputs.corpus("videos", TITLE_BOOSTS), anchors, k=k
    )
    enriched_hits = join_video_details(hits, inputs, fields).join(
        requests, "request_id"
    )
    return enriched_hits.selectExpr(
        "* EXCEPT (anchor_id)", "id = anchor_id AS is_anchor"
    )


def comments_like_video(
    spark: SparkSession, data_dir: DataDir, *, k: int = 50, seed_comments: int = 80
) -> DataFrame:
    """Find comments similar to each requested video's comments, searching similar videos in the same channel."""
    inputs = SearchInputs(spark, data_dir)
    videos = _lookup_requested_videos(inputs, inputs.requests("video", "anchor_id"))
    seeds = keyword_search.build_seed_texts(
        videos, inputs.table("video_comments"), seed_comments
    )
    return _search_similar_comments(inputs, seeds, videos, k)


def comments_like_comment(
    spark: SparkSession, data_dir: DataDir, *, k: int = 50
) -> DataFrame:
    """Find keyword matches for each requested comment among comments on similar videos in the same channel."""
    inputs = SearchInputs(spark, data_dir)
    anchors = lookup_documents(
        inputs.table("video_comments"), inputs.requests("comment", "anchor_id")
    )
    videos = _lookup_requested_videos(
        inputs, anchors.selectExpr("request_id", "id_video AS anchor_id")
    )
    return _search_similar_comments(inputs, anchors, videos, k)


def search_title_keywords(inputs: SearchInputs, k: int) -> DataFrame:
    """Return the top ``k`` keyword hits for each title request."""
    queries = inputs.requests("title", r"concat_ws('\n', title, topic) AS text")
    return keyword_search.search_videos_text(
        inputs.corpus("videos", TITLE_BOOSTS), queries, TITLE_BOOSTS, k
    )


def join_video_details(
    hits: DataFrame, inputs: SearchInputs, fields: Sequence[str]
) -> DataFrame:
    return _join_hit_details(hits, inputs, "videos", video_field_exprs(fields))


def _join_hit_details(
    hits: DataFrame, inputs: SearchInputs, table: str, select_exprs: Sequence[str]
) -> DataFrame:
    """Join hits to their source rows and select ``select_exprs``.

    Materializing the hits tells Spark how small they are, so it can broadcast them instead of shuffling the table.
    """
    hits = materialize_scratch_table(hits)
    return hits.join(inputs.part(table, hits), "id").selectExpr(
        *HIT_COLUMNS, *select_exprs
    )


def _lookup_requested_videos(inputs: SearchInputs, requests: DataFrame) -> DataFrame:
    return materialize_scratch_table(
        lookup_documents(
            inputs.table("videos").select("id", "id_channel", *TITLE_BOOSTS), requests
        )
    )


def _search_similar_comments(
    inputs: SearchInputs, seeds: DataFrame, videos: DataFrame, k: int
) -> DataFrame:
    comments = inputs.corpus("video_comments", ["text"])
    terms, neighbours = run_concurrently(
        inputs.spark,
        [
            lambda: keyword_search.select_significant_terms(comments, seeds),
            lambda: keyword_search.find_neighbour_videos(
                inputs.corpus("videos", TITLE_BOOSTS), videos
            ),
        ],
    )
    hits = keyword_search.search_comments_by_terms(comments, terms, neighbours, k)
    return _join_hit_details(hits, inputs, "video_comments", COMMENT_COLUMNS)
