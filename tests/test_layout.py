from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from chalkreel.plans.audience import pairs
from chalkreel.scratch import checkpoint
from tests.support import rows_of
from tests.test_audiences import comments_with_vectors, compute_neighbour_distance_ratio


def compute_neighbour_preservation(vectors, coords):
    """Return the fraction of the five nearest 2D neighbours that are also close in embedding space, and vice versa."""
    vectors, unique_indices = np.unique(np.round(vectors, 9), axis=0, return_index=True)
    x, y = np.array(coords)[unique_indices].T
    embedding_dists = -vectors @ vectors.T
    layout_dists = np.hypot(x[:, None] - x, y[:, None] - y)
    for distances in (embedding_dists, layout_dists):
        np.fill_diagonal(distances, np.inf)

    def compute_overlap(knn_dists, ref_dists, quantile):
        threshold = np.partition(
            ref_dists, kth := int(quantile * len(vectors)), axis=1
        )[:, kth, None]
        return (
            np.take_along_axis(
                ref_dists, knn_dists.argpartition(5, axis=1)[:, :5], axis=1
            )
            < threshold
        ).mean()

    return compute_overlap(layout_dists, embedding_dists, 0.05), compute_overlap(
        embedding_dists, layout_dists, 0.02
    )


def test_pair_layouts_preserve_neighbours_better_than_pca(spark, catalog):
    comments = comments_with_vectors(catalog)
    worst_ratios = []
    results = []
    for job in (pairs.map_pair_neighbourhoods, pairs.project_each_pair):
        layouts = defaultdict(list)
        results.append(rows_of(job(spark, catalog)))
        for request_id, comment_id, _, _, *coords in results[-1]:
            layouts[request_id].append((comments[comment_id][2], coords))
        worst_ratios.append(
            max(
                compute_neighbour_distance_ratio(*zip(*points))
                for points in layouts.values()
            )
        )
    assert [row[:4] for row in results[0]] == [row[:4] for row in results[1]]
    assert worst_ratios[0] < min(worst_ratios[1], 0.6)
