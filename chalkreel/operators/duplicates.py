"""Detect comments with identical text, a sign of spam and bots.

A *duplicate group* is two or more comments with the same text. Matching is sensitive to case, whitespace and Unicode
form. Empty strings and duplicates on the same video are included. Null like counts are treated as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.text import truncate
from chalkreel.operators.components import connected_components
from chalkreel.operators.prefilter import prefilter_by_keys
from chalkreel.operators.ranking import top_k_per_group, top_k_rows
from chalkreel.operators.skew import with_group_totals
from chalkreel.scratch import checkpoint, materialize_scratch_table

# Texts up to this many code points are treated as stock phrases that unrelated users write independently.
STOCK_PHRASE_LENGTH = 30


def count_duplicates_by_text(comments: DataFrame) -> DataFrame:
    """Return the ``text`` and size ``n`` of each duplicate group."""
    return comments.groupBy("text").agg(F.count("*").alias("n")).filter("n > 1")


def find_duplicate_comments(comments: DataFrame) -> DataFrame:
    """Return every comment in a duplicate group, with the group size as ``copies``."""
    duplicates = with_group_totals(
        _postings(comments), ["text"], {"copies": F.count("*")}, ["id"], "copies > 1"
    )
    return duplicates.select(
        "id", "text", "published_at", "id_video", "like_count", "copies"
    )


def count_duplicates_by_video(comments: DataFrame) -> DataFrame:
    """Count comments per duplicate group and video, along with each group's total size and video count."""
    per_video = (
        _filter_duplicate_candidates(comments)
        .groupBy("text", "id_video")
        .agg(F.count("*").alias("n_on_video"))
    )
    aggregates = {"n": F.sum("n_on_video"), "n_videos": F.count("*")}
    return with_group_totals(per_video, ["text"], aggregates, ["id_video"], "n > 1")


def duplicate_groups(comments: DataFrame, list_videos: bool = True) -> DataFrame:
    """Return each duplicate group's size, date range, videos and average likes, largest group first.

    Only the ``videos`` column grows with group size, as it lists every distinct video. If that list may be too
    large for a single value, disable ``list_videos`` and use ``count_duplicates_by_video``.
    """
    per_video = (
        _filter_duplicate_candidates(comments)
        .groupBy("text", "id_video")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(published_at) AS first_date"),
            F.expr("max(published_at) AS last_date"),
            F.expr("sum(double(coalesce(like_count, 0))) AS likes"),
        )
    )
    partial_aggregates = (
        concat_video_ids_per_partition(per_video)
        if list_videos
        else per_video.withColumn("listed", F.lit(1))
    )
    videos = F.expr("array_join(sort_array(collect_list(piece)).ids, ',') AS videos")
    groups = partial_aggregates.groupBy("text").agg(
        F.expr("sum(copies) AS n"),
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        *([videos] if list_videos else []),
        F.expr("sum(listed) AS n_videos"),
        F.expr("sum(likes) / sum(copies) AS avg_likes"),
    )
    return groups.filter("n > 1").orderBy(F.desc("n"), "text")


def concat_video_ids_per_partition(per_video: DataFrame) -> DataFrame:
    """Range-partition by text and video, then concatenate each text's video ids into one ``piece`` per partition."""
    partitioned = per_video.repartitionByRange("text", "id_video").withColumn(
        "_range", F.spark_partition_id()
    )
    return partitioned.groupBy("text", "_range").agg(
        F.expr("sum(copies) AS copies"),
        F.expr("min(first_date) AS first_date"),
        F.expr("max(last_date) AS last_date"),
        F.expr("sum(likes) AS likes"),
        F.expr("count(*) AS listed"),
        F.expr(
            "struct(min(id_video) AS least, array_join(sort_array(collect_list(id_video)), ',') AS ids) AS piece"
        ),
    )


def top_duplicates(
    comments: DataFrame, k: int = 15, label_width: int = 30
) -> DataFrame:
    """Return the ``k`` largest duplicate groups, breaking ties by text, each with a truncated chart ``label``."""
    largest = top_k_rows(count_duplicates_by_text(comments), [F.desc("n"), "text"], k)
    return largest.select(
        "rank", "text", truncate("text", label_width).alias("label"), "n"
    )


def get_duplicate_examples(comments: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` comments with the lowest ids in each duplicate group, with the group size ``n``."""
    examples = top_k_per_group(_postings(comments), ["text"], ["id"], k, "example_no")
    with_counts = examples.join(count_duplicates_by_text(comments), "text")
    return with_counts.select(
        "id", "text", "example_no", "id_video", "published_at", "like_count", "n"
    )


def summarize_duplicates(comments: DataFrame) -> DataFrame:
    """Return one row with the duplicate comment count, group count, and maximum and mean group size."""
    return count_duplicates_by_text(comments).selectExpr(
        "coalesce(sum(n), 0) AS duplicated_comments",
        "count(*) AS n_groups",
        "max(n) AS max_size",
        "avg(n) AS mean_size",
    )


def find_copied_comment_networks(
    comments: DataFrame, stock_phrase_length: int = STOCK_PHRASE_LENGTH
) -> DataFrame:
    """Find connected components of videos that share long comment texts, each identified by its minimum video id.

    Each video is linked only to the minimum video id with the same text. This yields the same components as
    linking all pairs, with only one edge per text and video.
    """
    text_video_pairs = (
        comments.filter(F.length("text") > stock_phrase_length)
        .select("text", "id_video")
        .distinct()
    )
    text_aggregates = {"hub": F.min("id_video"), "holders": F.count("*")}
    shared = with_group_totals(
        text_video_pairs, ["text"], text_aggregates, ["id_video"], "holders > 1"
    )
    edges = checkpoint(
        shared.groupBy("id_video", "hub").agg(F.count("*").alias("texts"))
    )
    components = connected_components(edges.selectExpr("id_video AS src", "hub AS dst"))
    shared_text_counts = edges.groupBy("id_video").agg(
        F.sum("texts").alias("shared_texts")
    )
    component_aggregates = {"network_id": F.min("node"), "n_videos": F.count("*")}
    networks = with_group_totals(
        components, ["component"], component_aggregates, ["node"]
    )
    return networks.selectExpr("node AS id_video", *component_aggregates).join(
        shared_text_counts, "id_video"
    )


def _filter_duplicate_candidates(comments: DataFrame) -> DataFrame:
    """Keep comments whose text hash occurs more than once. Nearly all others are dropped before the shuffle."""
    hashed = comments.withColumn("_hash", F.xxhash64("text"))
    duplicate_hashes = materialize_scratch_table(
        hashed.groupBy("_hash").count().filter("count > 1").select("_hash")
    )
    return (
        prefilter_by_keys(hashed, duplicate_hashes, "_hash")
        .join(duplicate_hashes, "_hash")
        .drop("_hash")
    )


def _postings(comments: DataFrame) -> DataFrame:
    return comments.selectExpr(
        "id",
        "text",
        "published_at",
        "id_video",
        "coalesce(like_count, 0) AS like_count",
    )
