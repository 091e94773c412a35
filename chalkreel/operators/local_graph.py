"""Queries over the catalogue's local graph that need no external data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel import vocabulary as v
from chalkreel.operators.patterns import (
    INTEGER,
    IRI,
    LITERAL,
    Graph,
    TriplePattern,
    type_pattern,
    triples_to_table,
)
from chalkreel.operators.ranking import top_k_rows
from chalkreel.operators.triples import VIDEO_MAPPING

CHANNELS = type_pattern(v.CHANNEL)
VIDEOS = type_pattern(v.VIDEO)
NAMES = TriplePattern(v.LOCAL_GRAPH, v.NAME)
TITLES = TriplePattern(v.LOCAL_GRAPH, v.TITLE)
PUBLISHERS = TriplePattern(v.LOCAL_GRAPH, v.PUBLISHER, IRI)
CATEGORIES = TriplePattern(v.LOCAL_GRAPH, v.MAIN_CATEGORY, IRI)
SUBSCRIBERS = TriplePattern(v.LOCAL_GRAPH, v.SUBSCRIBERS, INTEGER)
VIEWS = TriplePattern(v.LOCAL_GRAPH, v.VIEWS, INTEGER)
LIKES = TriplePattern(v.LOCAL_GRAPH, v.LIKES, INTEGER)
COMMENT_COUNTS = TriplePattern(v.LOCAL_GRAPH, v.COMMENT_COUNT, INTEGER)


def graph_videos(graph: Graph) -> DataFrame:
    """Return videos that have a title and a channel, with their category and counts where available."""
    required = {"title": TITLES._replace(objects=LITERAL), "channel": PUBLISHERS}
    optional = {
        "category": CATEGORIES,
        "views": VIEWS,
        "likes": LIKES,
        "n_comments": COMMENT_COUNTS,
    }
    return triples_to_table(graph, VIDEOS, "video", required, optional)


def top_commented_videos(graph: Graph, k: int = 20) -> DataFrame:
    """Return the top ``k`` distinct (video, title, comment count, channel name) rows by comment count."""
    required = {"title": TITLES, "n_comments": COMMENT_COUNTS, "channel": PUBLISHERS}
    graph = graph.gather(VIDEOS, NAMES, *required.values())
    videos = triples_to_table(graph, VIDEOS, "video", required)
    enriched = with_channel_name(videos, graph).select(
        "video", "title", "n_comments", "channel_name"
    )
    return top_k_rows(
        enriched.distinct(), [F.desc("n_comments"), "video", "title", "channel_name"], k
    )


def videos_per_channel(graph: Graph, k: int = 10) -> DataFrame:
    """Return the top ``k`` channel names by video count. Channels with the same name are counted together."""
    graph = graph.gather(VIDEOS, PUBLISHERS, NAMES)
    per_channel = (
        triples_to_table(graph, VIDEOS, "video", {"channel": PUBLISHERS})
        .groupBy("channel")
        .count()
    )
    per_name = (
        with_channel_name(per_channel, graph)
        .groupBy("channel_name")
        .agg(F.sum("count").alias("num_videos"))
    )
    return top_k_rows(per_name, [F.desc("num_videos"), "channel_name"], k)


def view_count_drift(graph: Graph, videos: DataFrame) -> DataFrame:
    """Reconcile view counts between the graph and the ``videos`` table for every video id found in either."""
    prefix = f"{graph.namespaces.vg}{VIDEO_MAPPING.kind}_"
    graph_counts = (
        triples_to_table(graph, VIDEOS, "video", {}, {"views": VIEWS})
        .filter(F.col("video").startswith(prefix))
        .groupBy(F.substr("video", F.lit(len(prefix) + 1)).alias("id"))
        .agg(
            F.max("views").alias("graph_views"), F.count("views").alias("graph_values")
        )
    )
    joined = videos.selectExpr(
        "id", "view_count AS table_views", "true AS stored"
    ).join(graph_counts, "id", "full")
    status = """
        CASE WHEN graph_values IS NULL THEN 'table_only'
             WHEN stored IS NULL THEN 'graph_only'
             WHEN graph_values > 1 THEN 'conflicting'
             WHEN table_views <=> graph_views THEN 'same'
             ELSE 'different' END AS status
    """
    return joined.selectExpr(
        "id",
        status,
        "table_views",
        "graph_views",
        "coalesce(graph_values, 0) AS graph_values",
    )


def with_channel_name(df: DataFrame, graph: Graph) -> DataFrame:
    """Add ``channel_name`` by joining on ``channel``, with one row per name. Rows of unnamed channels are dropped."""
    return df.join(graph.pairs(NAMES, "channel", "channel_name"), "channel")
