from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest
from chalkreel.operators.projection import project_separately, project_with_global_pca
from chalkreel.operators.unit_vectors import with_unit_vectors
from chalkreel.plain_sql import load_plain_sql
from chalkreel.plans.audience import pairs
from chalkreel.scratch import checkpoint
from tests.support import (
    make_blobs,
    connect_duckdb,
    padded,
    rows_of,
    staged,
    units,
    vector_text,
)

ALTERNATE_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "20",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def comments_with_vectors(data):
    """Return (video ID, text, unit vector) by comment ID for each comment that has a vector."""
    sql = f"SELECT id, id_video, text, vector FROM ({load_plain_sql('comments_with_vectors')}) WHERE vector IS NOT NULL"
    return {
        comment_id: (video_id, text, units([vector])[0])
        for comment_id, video_id, text, vector in connect_duckdb(data)
        .execute(sql)
        .fetchall()
    }


def compute_neighbour_distance_ratio(vectors, coordinates):
    """Return the mean projected distance to the five nearest cosine neighbours divided by the mean over all pairs."""
    vectors = np.array(vectors)
    coordinates = np.array(coordinates)
    distances = np.linalg.norm(coordinates[:, None] - coordinates, axis=2)
    neighbour_indices = np.argsort(
        3 * np.eye(len(vectors)) - vectors @ vectors.T, axis=1
    )[:, :5]
    return np.take_along_axis(distances, neighbour_indices, axis=1).mean() / (
        distances.sum() / (len(coordinates) ** 2 - len(coordinates))
    )


def create_points_df(spark, vectors):
    rows = [
        (7, f"p{index:04d}", vector.tolist()) for index, vector in enumerate(vectors)
    ]
    return checkpoint(
        with_unit_vectors(
            spark.createDataFrame(rows, "map bigint, id string, vector array<double>"),
            len(vectors[0]),
        )
    )


def test_allow_list_positions_count_all_entries_in_readable_files(spark, tables):
    # The truncated second file is synthetic test data.
    files = [
        staged("allow_list", ["b", "c"], file_id=90),
        staged("allow_list", '["c"', file_id=2),
        staged("allow_list", ["x", None, "b"], file_id=5),
    ]
    data = tables(
        staged_files=files,
        videos=[{"id": video_id} for video_id in "abc"],
        video_comments=[{"id": "m", "id_video": "c"}],
    )
    allow_listed_df = pairs.allow_listed_videos(spark, data)
    assert rows_of(allow_listed_df, "id_video", "pos", "n_comments") == [
        ("b", 2, 0),
        ("c", 4, 1),
    ]
    assert rows_of(pairs.allow_listed_videos(spark, data, first=4), "id_video") == [
        ("b",)
    ]


def test_pair_requires_ten_usable_comment_vectors_per_video(spark, tables):
    title_vectors = {"full": (1, 0), "twin": (2, 0), "lonely": (0, 1), "thin": (0.1, 1)}
    data = tables(
        videos=[{"id": video_id} for video_id in title_vectors],
        video_vectors=[
            {"id": video_id, "title_embedding": vector_text(*vector)}
            for video_id, vector in title_vectors.items()
        ],
        staged_files=[staged("allow_list", ["full", "twin", "thin"])],
        video_comments=[
            {"id": f"{video_id}{n}", "id_video": video_id}
            for video_id in title_vectors
            for n in range(10)
        ],
        comment_vectors=[{"id": "thin0"}]
        + [
            {"id": f"{video_id}{n}", "comment_embedding": vector_text(3, 4)}
            for video_id in title_vectors
            for n in range(10)
        ],
        search_requests=[
            {"kind": "video", "anchor_id": video_id} for video_id in ("full", "lonely")
        ],
    )
    cohorts = rows_of(pairs.paired_comment_cohorts(spark, data, with_vectors=True))
    roles = {"full": "original", "twin": "similar"}
    assert cohorts == [
        (1, f"{video_id}{n}", role, video_id, 5.0, padded(3, 4))
        for video_id, role in roles.items()
        for n in range(10)
    ]
    projected_df = pairs.project_each_pair(spark, data, positions=[1]).drop(
        "comment_id"
    )
    assert set(rows_of(projected_df)) == {
        (1, "original", "twin", 0.0, 0.0),
        (1, "similar", "full", 0.0, 0.0),
    }


@pytest.mark.parametrize(
    "job, shared, limit",
    [(pairs.project_each_pair, False, 0.8), (pairs.project_all_pairs, True, 0.7)],
)
def test_projections_cover_cohorts_and_preserve_nearest_neighbours(
    spark, catalog, settings, job, shared, limit
):
    comments = comments_with_vectors(catalog)
    projected_rows = rows_of(job(spark, catalog))
    assert [row[:4] for row in projected_rows] == sorted(
        row[:4]
        for row in connect_duckdb(catalog)
        .execute(load_plain_sql("paired_comment_cohorts"))
        .fetchall()
    )
    projections = defaultdict(dict)
    for request_id, comment_id, _, _, *point in projected_rows:
        assert projections[shared or request_id].setdefault(comment_id, point) == point
    for points in projections.values():
        assert (
            compute_neighbour_distance_ratio(
                [comments[comment_id][2] for comment_id in points],
                list(points.values()),
            )
            <= limit
        )
    with settings(ALTERNATE_PARTITION_SETTINGS):
        assert rows_of(job(spark, catalog)) == projected_rows


def test_projection_merged_from_slices_matches_global_pca(spark):
    points_df = create_points_df(spark, make_blobs(600, 50, 384, spread=2)[0])
    sliced_rows = rows_of(
        project_separately(points_df, "map", slice_rows=60, summaries_per_merge=4),
        "id",
        "x",
        "y",
    )
    global_rows = rows_of(project_with_global_pca(points_df), "id", "x", "y")
    assert np.allclose(
        [row[1:] for row in sliced_rows], [row[1:] for row in global_rows], atol=1e-6
    )


def test_audience_overlap_equals_mean_similarity_of_all_comment_pairs(spark, catalog):
    comments = comments_with_vectors(catalog)
    cohorts = defaultdict(list)
    for video_id, _, vector in comments.values():
        cohorts[video_id].append(vector)
    allow_listed_sql = f"""
        SELECT id, title_vector FROM ({load_plain_sql('videos_with_vectors')})
        WHERE title_vector IS NOT NULL AND id IN (SELECT id_video FROM ({load_plain_sql('allow_listed_videos')}))
    """
    title_vectors = {
        listed_id: units([vector])[0]
        for listed_id, vector in connect_duckdb(catalog)
        .execute(allow_listed_sql)
        .fetchall()
        if len(cohorts[listed_id]) >= 10
    }
    overlaps = rows_of(pairs.audience_overlap(spark, catalog))
    is_near_optimal = []
    assert [row[0] for row in overlaps] == sorted(title_vectors)
    for (
        video_id,
        similar_id,
        title_score,
        n_comments,
        n_similar,
        audience_score,
    ) in overlaps:
        scores = {
            other_id: (1 + title_vectors[video_id] @ other_vector) / 2
            for other_id, other_vector in title_vectors.items()
            if other_id != video_id
        }
        assert title_score == pytest.approx(scores[similar_id], abs=1e-5)
        assert (n_comments, n_similar) == (
            len(cohorts[video_id]),
            len(cohorts[similar_id]),
        )
        assert audience_score == pytest.approx(
            (1 + np.inner(cohorts[video_id], cohorts[similar_id]).mean()) / 2, abs=1e-5
        )
        is_near_optimal.append(title_score >= max(scores.values()) - 0.01)
    assert np.mean(is_near_optimal) >= 0.9
