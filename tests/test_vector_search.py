from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from chalkreel.operators.unit_vectors import with_unit_vectors
from chalkreel.operators.vector_search import (
    Filter,
    SearchSpec,
    knn_search,
    tiled_knn_search,
)
from chalkreel.plain_sql import load_plain_sql
from chalkreel.plans.documents.publishing import resync_documents
from chalkreel.plans.search.approximate import (
    approx_related_videos,
    approx_search_videos,
    approx_similar_comments,
)
from chalkreel.plans.search.keywords import search_videos_text
from chalkreel.scratch import checkpoint
from tests.support import assert_same_rows, make_blobs, connect_duckdb, rows_of, units

DIMS = 8
SEARCHES = {
    "plain": SearchSpec(5, dims=DIMS),
    "filtered": SearchSpec(
        5,
        [
            Filter("shelf", "=", "shelf"),
            Filter("likes", ">=", "likes"),
            Filter("id", "!=", "id"),
        ],
        dims=DIMS,
    ),
    "within": SearchSpec(40, within="shelf", scale=1.0, keep_missing=True, dims=DIMS),
}


def make_edge_case_rows(count, seed):
    """Generate rows with duplicate, rescaled and invalid vectors, and some null attributes."""
    rng = np.random.default_rng(seed)
    vectors = [
        (vector * rng.choice([1e-3, 1, 50])).tolist()
        for vector in make_blobs(count // 3, 3, DIMS, seed=seed)[0].repeat(3, axis=0)
    ]
    vectors[:4] = [None, [0.0] * DIMS, [1.0], [float("nan")] * DIMS]
    shelves = ["x", "y", "é", None]
    likes = [0, 5, 2**62, None]
    return [
        (
            f"{'aZé😀'[n % 4]}{n}",
            vector,
            shelves[rng.integers(4)],
            likes[rng.integers(4)],
        )
        for n, vector in enumerate(vectors)
    ]


def brute_force_search(queries, documents, spec):
    def is_valid(vector):
        return (
            vector is not None
            and len(vector) == DIMS
            and np.isfinite(vector).all()
            and any(vector)
        )

    for request_id, (query_id, query_vector, shelf, likes) in enumerate(queries):
        scores = [
            (
                (
                    spec.scale * (1 + float(np.dot(*units([query_vector, vector]))))
                    if is_valid(vector)
                    else 0.0
                ),
                doc_id,
            )
            for doc_id, vector, doc_shelf, doc_likes in documents
            if is_valid(query_vector)
            and (is_valid(vector) or spec.keep_missing)
            and (not spec.within or (shelf is not None and shelf == doc_shelf))
            and (
                not spec.filters or (doc_id != query_id and shelf in (None, doc_shelf))
            )
            and (
                not spec.filters
                or likes is None
                or (doc_likes is not None and doc_likes >= likes)
            )
        ]
        top_k = sorted(scores, key=lambda hit: (-round(hit[0], 6), hit[1]))[: spec.k]
        yield from (
            (request_id, rank, doc_id, score, len(scores))
            for rank, (score, doc_id) in enumerate(top_k, 1)
        )


def assert_neighbour_recall(hits, true_scores, k, min_recall=0.8):
    """Assert that each query has a full, correctly scored ranking and overall recall@k is at least ``min_recall``."""
    hits_by_query, in_top_k = defaultdict(list), []
    for query_id, rank, doc_id, score in hits:
        hits_by_query[query_id].append((rank, doc_id, score))
    assert hits_by_query.keys() == true_scores.keys()
    for query_id, query_hits in hits_by_query.items():
        expected_scores = true_scores[query_id]
        assert [rank for rank, _, _ in query_hits] == list(
            range(1, min(k, len(expected_scores)) + 1)
        )
        assert len({doc_id for _, doc_id, _ in query_hits}) == len(query_hits)
        assert query_hits == sorted(
            query_hits, key=lambda hit: (-round(hit[2], 6), hit[1])
        )
        assert all(
            abs(score - expected_scores[doc_id]) < 1e-5
            for _, doc_id, score in query_hits
        )
        score_threshold = sorted(expected_scores.values())[-len(query_hits)] - 1e-5
        in_top_k += [score >= score_threshold for _, _, score in query_hits]
    assert np.mean(in_top_k) >= min_recall


def compute_pairwise_scores(ids, vectors):
    scores = (1 + units(vectors) @ units(vectors).T) / 2
    return {
        query_id: {
            doc_id: score for doc_id, score in zip(ids, row) if doc_id != query_id
        }
        for query_id, row in zip(ids, scores)
    }


def create_unit_vector_points(spark, vectors):
    df = spark.createDataFrame(
        [(f"p{n:04d}", vector.tolist()) for n, vector in enumerate(vectors)],
        "id string, vector array<double>",
    )
    return [f"p{n:04d}" for n in range(len(vectors))], checkpoint(
        with_unit_vectors(df, len(vectors[0]))
    )


@pytest.mark.parametrize("name", SEARCHES)
def test_all_knn_strategies_match_brute_force(spark, settings, name):
    queries = make_edge_case_rows(30, 1)
    documents = make_edge_case_rows(150, 2)
    schema = "id string, vector array<double>, shelf string, likes bigint"
    queries_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(queries)], f"request_id bigint, {schema}"
    )
    documents_df = spark.createDataFrame(documents, schema)
    spec = SEARCHES[name]
    expected = list(brute_force_search(queries, documents, spec))
    columns = ["request_id", "rank", "id", "score"]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        for broadcast_limit in (100, 3):
            hits_df = knn_search(
                queries_df,
                documents_df,
                spec,
                with_total=True,
                max_broadcast_queries=broadcast_limit,
            )
            assert_same_rows(rows_of(hits_df, *columns, "total"), expected)
    assert_same_rows(
        rows_of(
            tiled_knn_search(queries_df, documents_df, spec, tile_rows=4), *columns
        ),
        [row[:4] for row in expected],
    )


def test_related_videos_meet_recall_target_regardless_of_partitioning(
    spark, catalog, settings
):
    vectors_sql = f"SELECT id, title_vector FROM ({load_plain_sql('videos_with_vectors')}) WHERE title_vector IS NOT NULL"
    hits = rows_of(approx_related_videos(spark, catalog))
    assert_neighbour_recall(
        hits,
        compute_pairwise_scores(
            *zip(*connect_duckdb(catalog).execute(vectors_sql).fetchall())
        ),
        10,
        0.9,
    )
    with settings(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    ):
        assert rows_of(approx_related_videos(spark, catalog)) == hits
