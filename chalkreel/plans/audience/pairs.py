"""Audience analysis of allow-listed videos: do videos on the same topic receive similar comments?"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chalkreel.functions.vectors import vector_norm
from chalkreel.operators import audiences
from chalkreel.operators.audiences import MIN_COHORT_SIZE
from chalkreel.operators.documents import validate_vectors
from chalkreel.operators.layout import neighbour_layout
from chalkreel.operators.projection import project_separately, project_with_global_pca
from chalkreel.operators.unit_vectors import with_unit_vectors
from chalkreel.plans.documents.searchable import SearchInputs
from chalkreel.scratch import checkpoint, materialize_scratch_table
from chalkreel.sources.inputs import DataDir, Inputs
from chalkreel.sources.staged import parse_allow_list_entries

_COHORT_COLUMNS = ["request_id", "id AS comment_id", "role", "id_video"]


def allow_listed_videos(
    spark: SparkSession, data_dir: DataDir, *, first: int | None = None
) -> DataFrame:
    """Return the stored allow-listed videos with comment counts, optionally limited to the ``first`` list entries."""
    inputs = Inputs(spark, data_dir)
    allow_list = audiences.get_first_positions(
        parse_allow_list_entries(inputs.table("staged_files")), first
    )
    comment_counts = (
        inputs.table("video_comments").groupBy(F.col("id_video").alias("id")).count()
    )
    videos = allow_list.join(inputs.table("videos"), "id").join(
        comment_counts, "id", "left"
    )
    return videos.selectExpr(
        "id AS id_video", "pos", "title_raw", "coalesce(count, 0) AS n_comments"
    )


def nearest_listed_video(
    spark: SparkSession, data_dir: DataDir, *, positions: Sequence[int] | None = None
) -> DataFrame:
    """Find each requested video's nearest allow-listed neighbour by title embedding, excluding the video itself.

    If ``positions`` is given, the videos at those allow-list positions are used instead of the search requests.
    """
    data = SearchInputs(spark, data_dir)
    if positions is None:
        requests = data.requests("video", "anchor_id")
    else:
        allow_list = audiences.get_first_positions(
            parse_allow_list_entries(data.table("staged_files"))
        )
        requests = allow_list.filter(F.col("pos").isin(*positions)).selectExpr(
            "pos AS request_id", "id AS anchor_id"
        )
    anchors = data.anchors(requests, "videos", "title_embedding")
    pairs = audiences.find_nearest_video(
        anchors,
        _read_allow_listed_videos(data, _read_allow_list_ids(data)).select(
            "id", "vector", "title_raw"
        ),
    )
    return pairs.select("request_id", "id_video", "id_similar", "score", "title_raw")


def paired_comment_cohorts(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    positions: Sequence[int] | None = None,
    min_comments: int = MIN_COHORT_SIZE,
    with_vectors: bool = False,
) -> DataFrame:
    """Return the comments with valid vectors for each requested video and its ``nearest_listed_video``.

    Pairs with a cohort below ``min_comments`` are skipped. Rows have the norm, plus the vector if ``with_vectors``.
    """
    members, cohorts = _build_paired_cohorts(
        spark, data_dir, positions, min_comments, _parse_cohort_vectors
    )
    pair_comments = members.join(
        cohorts.withColumn("vector_norm", vector_norm("vector")), "id_video"
    )
    return pair_comments.selectExpr(
        *_COHORT_COLUMNS, "vector_norm", *(["vector"] if with_vectors else [])
    )


def project_each_pair(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    positions: Sequence[int] | None = None,
    min_comments: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Project the ``paired_comment_cohorts`` to 2D separately for each pair, to show whether they overlap."""
    return _project_per_pair(
        *_build_paired_cohorts(
            spark, data_dir, positions, min_comments, _normalize_cohort_vectors
        ),
        project_separately,
    )


def map_pair_neighbourhoods(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    positions: Sequence[int] | None = None,
    min_comments: int = MIN_COHORT_SIZE,
    seed: int = 0,
) -> DataFrame:
    """Project like ``project_each_pair``, using a slower layout that preserves each comment's nearest neighbours."""
    members, cohorts = _build_paired_cohorts(
        spark, data_dir, positions, min_comments, _normalize_cohort_vectors
    )
    return _project_per_pair(members, cohorts, partial(neighbour_layout, seed=seed))


def project_all_pairs(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    positions: Sequence[int] | None = None,
    min_comments: int = MIN_COHORT_SIZE,
) -> DataFrame:
    """Project the ``paired_comment_cohorts`` of all pairs into a shared 2D space using PCA."""
    members, cohorts = _build_paired_cohorts(
        spark, data_dir, positions, min_comments, _normalize_cohort_vectors
    )
    projected = project_with_global_pca(cohorts.join(members, "id_video", "left_semi"))
    return members.join(projected, "id_video").selectExpr(*_COHORT_COLUMNS, "x", "y")


def audience_overlap(
    spark: SparkSession, data_dir: DataDir, *, min_comments: int = MIN_COHORT_SIZE
) -> DataFrame:
    """Measure comment similarity between each allow-listed video and its approximate nearest neighbour."""
    data = SearchInputs(spark, data_dir)
    allowed_ids = _read_allow_list_ids(data)
    video_ids = allowed_ids.withColumnRenamed("id", "id_video")
    comments = data.documents(
        "video_comments", "comment_embedding", lambda df: df.join(video_ids, "id_video")
    )
    return audiences.compute_audience_overlap(
        _read_allow_listed_videos(data, allowed_ids), comments, min_comments
    )


def _project_per_pair(
    members: DataFrame,
    cohorts: DataFrame,
    project: Callable[[DataFrame, str], DataFrame],
) -> DataFrame:
    join_keys = ["pair_id", "id_video"]
    projected = project(
        members.select(*join_keys).distinct().join(cohorts, "id_video"), "pair_id"
    )
    return members.join(projected, join_keys).selectExpr(*_COHORT_COLUMNS, "x", "y")


def _read_allow_list_ids(data: SearchInputs) -> DataFrame:
    return materialize_scratch_table(
        parse_allow_list_entries(data.table("staged_files")).select("id").distinct()
    )


def _read_allow_listed_videos(data: SearchInputs, allowed_ids: DataFrame) -> DataFrame:
    return data.documents(
        "videos", "title_embedding", lambda videos: videos.join(allowed_ids, "id")
    )


def _parse_cohort_vectors(comments: DataFrame) -> DataFrame:
    return checkpoint(validate_vectors(comments, ["vector"])).filter(
        "vector IS NOT NULL"
    )


def _normalize_cohort_vectors(comments: DataFrame) -> DataFrame:
    return checkpoint(with_unit_vectors(comments))


def _build_paired_cohorts(
    spark: SparkSession,
    data_dir: DataDir,
    positions: Sequence[int] | None,
    min_comments: int,
    prepare_vectors: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, DataFrame]:
    """Return the members of pairs meeting ``min_comments``, and all paired videos' cohorts, one row per comment."""
    data = SearchInputs(spark, data_dir)
    members = materialize_scratch_table(
        audiences.explode_pair_members(
            nearest_listed_video(spark, data_dir, positions=positions)
        )
    )
    comments = data.documents(
        "video_comments",
        "comment_embedding",
        lambda df: df.join(members, "id_video", "semi"),
    )
    cohorts = prepare_vectors(comments.select("id", "id_video", "vector"))
    return (
        materialize_scratch_table(
            audiences.filter_pairs_by_cohort_size(members, cohorts, min_comments)
        ),
        cohorts,
    )
