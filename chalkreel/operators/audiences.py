"""Compare the audiences of similar videos using comment embeddings.

In this module, ``videos`` has an ``id`` and a title ``vector``; ``comments`` has an ``id``, an ``id_video`` and a
text ``vector``. A video's *cohort* is the set of its comments with a valid vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.ranking import with_running_offset
from chalkreel.operators.unit_vectors import (
    dot_product,
    mean_vectors,
    with_unit_vectors,
)
from chalkreel.operators.vector_index import nearest_peers
from chalkreel.operators.vector_search import Filter, SearchSpec, knn_search
from chalkreel.schemas import VECTOR_DIMENSIONS
from chalkreel.scratch import checkpoint

# Minimum number of comments needed for a meaningful sample of an audience.
MIN_COHORT_SIZE = 10


def get_first_positions(entries: DataFrame, limit: int | None = None) -> DataFrame:
    """Return each ``id`` with the ``pos`` of its first occurrence across all lists, concatenated by ``file_id``.

    Duplicates and nulls also occupy positions. If ``limit`` is set, only the first ``limit`` entries are considered.
    """
    numbered = with_running_offset(entries, ["file_id", "pos"], F.lit(1), "overall")
    if limit is not None:
        numbered = numbered.filter(F.col("overall") < limit)
    return numbered.groupBy("id").agg(F.min("overall").alias("pos"))


def find_nearest_video(
    anchors: DataFrame, candidates: DataFrame, dims: int = VECTOR_DIMENSIONS
) -> DataFrame:
    """Find the nearest candidate by title for each anchor (``request_id``, ``id``, ``vector``), excluding itself.

    The result has ``request_id``, ``id_video``, ``id_similar``, ``score`` and the candidate's remaining columns.
    """
    queries = anchors.selectExpr("request_id", "id AS id_video", "vector")
    hits = knn_search(
        queries, candidates, SearchSpec(1, [Filter("id", "!=", "id_video")], dims=dims)
    )
    return queries.drop("vector").join(
        hits.withColumnRenamed("id", "id_similar").drop("rank"), "request_id"
    )


def explode_pair_members(pairs: DataFrame) -> DataFrame:
    """Explode each pair from ``find_nearest_video`` into two rows of ``request_id``, ``role`` and ``id_video``.

    Requests that pair the same two videos, in either order, share a ``pair_id``.
    """
    return pairs.selectExpr(
        "request_id",
        "xxhash64(least(id_video, id_similar), greatest(id_video, id_similar)) AS pair_id",
        "stack(2, 'original', id_video, 'similar', id_similar) AS (role, id_video)",
    )


def filter_pairs_by_cohort_size(
    members: DataFrame, cohorts: DataFrame, min_comments: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Filter ``explode_pair_members`` output to pairs whose videos both have at least ``min_comments`` cohort rows."""
    eligible_videos = (
        cohorts.groupBy("id_video").count().filter(F.col("count") >= min_comments)
    )
    eligible_members = members.join(eligible_videos, "id_video", "left_semi")
    return (
        eligible_members.withColumn(
            "_both", F.expr("count(*) OVER (PARTITION BY request_id) = 2")
        )
        .filter("_both")
        .drop("_both")
    )


def compute_audience_overlap(
    videos: DataFrame,
    comments: DataFrame,
    min_comments: int = MIN_COHORT_SIZE,
    dims: int = VECTOR_DIMENSIONS,
) -> DataFrame:
    """Compare the cohort of each eligible video with that of its approximate nearest eligible neighbour.

    A video is eligible if its cohort has at least ``min_comments`` comments. ``audience_score`` is the mean of
    ``(1 + cosine) / 2`` over all pairs of one comment from each video. The mean cosine similarity equals the dot
    product of the two mean unit vectors, which avoids a cross join of the comments.
    """
    cohorts = with_unit_vectors(comments.select("id_video", "vector"), dims)
    centroids = (
        mean_vectors(cohorts, "id_video")
        .filter(F.col("size") >= min_comments)
        .toDF("id", "size", "mean")
    )
    eligible = checkpoint(
        with_unit_vectors(videos.select("id", "vector").join(centroids, "id"), dims)
    )
    neighbours = nearest_peers(eligible, 1)
    pairs = (
        neighbours.selectExpr(
            "request_id AS id_video", "id AS id_similar", "score AS title_score"
        )
        .join(
            eligible.selectExpr(
                "id AS id_similar", "size AS n_similar", "mean AS theirs"
            ),
            "id_similar",
        )
        .join(
            eligible.selectExpr("id AS id_video", "size AS n_comments", "mean AS ours"),
            "id_video",
        )
    )
    score = ((1 + dot_product("ours", "theirs")) / 2).alias("audience_score")
    return pairs.select(
        "id_video", "id_similar", "title_score", "n_comments", "n_similar", score
    )
