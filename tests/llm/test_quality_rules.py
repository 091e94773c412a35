from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from chalkreel.llm import jobs
from chalkreel.llm.quality_rules import BASE_COUNTS, apply_quality_rules
from chalkreel.llm.robust_covariance import (
    REWEIGHTED_SHARE,
    RobustCovariance,
    chi_squared_quantile,
    chi_squared_cdf,
)
from tests.llm.support import create_documents_with_metadata, generate_text
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir
from tests.test_hot_keys import FORCE_SHUFFLE_SETTINGS

BASE_COLUMNS = ("doc_id", *BASE_COUNTS, "base_failed")


def _compute_reference_counts(doc_id, text):
    text, word_pattern = text or "", r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    num_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        num_repeated,
        len(words) < 20 or 100 * num_repeated > 30 * len(words),
    )


def _estimate_mean_and_covariance(points, support_fraction):
    dims = points.shape[1]
    consistency_factor = support_fraction / chi_squared_cdf(
        chi_squared_quantile(support_fraction, dims), dims + 2
    )
    return points.mean(axis=0), consistency_factor * np.cov(
        points.T, bias=True
    ) + np.eye(dims)


def _squared_mahalanobis_distances(points, mean, covariance):
    return np.einsum(
        "ij,jk,ik->i", points - mean, np.linalg.inv(covariance), points - mean
    )


def _reweight_best_estimate(points, estimates):
    best = min(estimates, key=lambda estimate: np.linalg.det(estimate[1]))
    threshold = chi_squared_quantile(REWEIGHTED_SHARE, points.shape[1])
    return _estimate_mean_and_covariance(
        points[_squared_mahalanobis_distances(points, *best) <= threshold],
        REWEIGHTED_SHARE,
    )


def _iter_half_sample_estimates(points):
    return (
        _estimate_mean_and_covariance(np.array(subset), 0.5)
        for subset in combinations(points, len(points) // 2)
    )


def _iter_c_step_estimates(points):
    for estimate in (
        _estimate_mean_and_covariance(points, 1),
        (np.median(points, axis=0), np.eye(points.shape[1])),
    ):
        for _ in range(20):
            yield (
                estimate := _estimate_mean_and_covariance(
                    points[
                        _squared_mahalanobis_distances(points, *estimate).argsort()[
                            : len(points) // 2
                        ]
                    ],
                    0.5,
                )
            )


def test_chi_squared_quantiles_match_published_values():
    quantiles = [
        chi_squared_quantile(*case) for case in ((0.95, 1), (0.5, 2), (0.999, 9))
    ]
    assert quantiles == pytest.approx([3.841, 1.386, 27.877], abs=0.001)


def test_robust_covariance_matches_reference_c_steps_and_tolerates_40_percent_outliers(
    spark,
):
    rng = np.random.default_rng(0)
    covariance = np.array([[100.0, 90.0], [90.0, 100.0]])

    def sample_with_outliers(n_inliers, n_outliers):
        parts = rng.multivariate_normal([5, -5], covariance, n_inliers), rng.normal(
            [35, -45], 2, (n_outliers, 2)
        )
        return np.vstack(parts).round()

    pools = {
        "large": sample_with_outliers(6_000, 4_000),
        **{f"small {n}": sample_with_outliers(11, 3) for n in range(3)},
    }
    (x, y), names = np.vstack(list(pools.values())).T, [
        name for name, samples in pools.items() for _ in samples
    ]
    fitted_df = RobustCovariance(["x", "y"]).fit(
        spark.createDataFrame(pa.table({"pool": names, "x": x, "y": y}))
    )
    estimates = {
        name: (mean, np.linalg.inv(precision))
        for name, mean, precision in fitted_df.collect()
    }

    mean, fitted_covariance = estimates.pop("large")
    assert mean == pytest.approx(
        [5, -5], abs=0.5
    ) and fitted_covariance == pytest.approx(covariance, rel=0.15)
    for name, estimate in estimates.items():
        points = pools[name]
        for actual, expected in zip(
            estimate, _reweight_best_estimate(points, _iter_c_step_estimates(points))
        ):
            assert np.array(actual) == pytest.approx(expected)
        # C-steps may reach a local minimum rather than the optimal half-sample, but both detect the injected outliers.
        for candidate in (
            estimate,
            _reweight_best_estimate(points, _iter_half_sample_estimates(points)),
        ):
            assert (
                _squared_mahalanobis_distances(points, *candidate) > 100
            ).tolist() == [False] * 11 + [True] * 3


def test_skewed_group_is_scored_once_per_estimate_across_multiple_partitions(
    spark, settings, monkeypatch
):
    with_distances = RobustCovariance.with_distances
    partition_sizes = []

    def record_partition_sizes(*args):
        distances_df = with_distances(*args)
        partition_sizes.append(
            Counter(distances_df.selectExpr("spark_partition_id()").collect()).values()
        )
        return distances_df

    monkeypatch.setattr(RobustCovariance, "with_distances", record_partition_sizes)
    with settings(FORCE_SHUFFLE_SETTINGS):
        RobustCovariance(["x"]).fit(
            spark.range(4_000).selectExpr("'hot' AS pool", "id % 2 / 8 AS x")
        )
    assert sum(partition_sizes[0]) == 2 * 4_000 and all(
        len(sizes) >= 4 for sizes in partition_sizes
    )


def test_shared_documents_match_reference_counts_and_labels_without_python_udfs(
    spark, monkeypatch
):
    data_dir = get_shared_tables_dir("sf0.01")
    dataframe_cls = type(spark.range(0))
    written_dfs = []
    get_writer = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls,
        "write",
        property(lambda df: written_dfs.append(df) or get_writer(df)),
    )
    verdicts = jobs.quality_verdicts(spark, data_dir)
    physical_plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*written_dfs, verdicts]
    )
    assert not re.search("Python|Arrow|Pandas|RDD|Cartesian|NestedLoop", physical_plans)

    table = pq.read_table(f"{data_dir}/documents.parquet").to_pydict()
    assert_same_rows(
        rows_of(verdicts, *BASE_COLUMNS),
        list(map(_compute_reference_counts, table["doc_id"], table["text"])),
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    predictions = rows_of(verdicts.where("NOT base_failed"), "doc_id", "kept")
    assert (
        np.mean([kept for doc_id, kept in predictions if labels.get(doc_id) == 1])
        >= 0.98
    )
    assert (
        np.mean([kept for doc_id, kept in predictions if labels.get(doc_id) == 0])
        <= 0.1
    )


def test_documents_are_scored_per_source_and_small_sources_fall_back_to_language(spark):
    def generate_table_text(seed):
        return generate_text(100, seed).replace(" ", " | ")

    news = [
        (
            n,
            generate_table_text(n) if n < 20 else generate_text(60 + 5 * n, n),
            "en",
            "news",
        )
        for n in range(60)
    ]
    tables = [
        (n, generate_text(100, n) if n < 102 else generate_table_text(n), "en", None)
        for n in range(100, 135)
    ]
    others = [
        (200, generate_table_text(200), "en", "blog"),
        (201, generate_text(20_000, 201), "en", "blog"),
        (202, generate_table_text(202), None, "blog"),
    ]
    others += [(n, generate_text(100, n), "en", f"site {n}") for n in range(300, 340)]
    verdicts = apply_quality_rules(
        create_documents_with_metadata(spark, [*news, *tables, *others])
    ).collect()
    assert sorted(row.doc_id for row in verdicts if not row.kept) == [
        *range(20),
        100,
        101,
        200,
        202,
    ]
    pools = {row.doc_id: row.pool for row in verdicts}
    assert [pools[n] for n in (0, 100, 200, 202)] == [
        '["en","news"]',
        '["en",null]',
        '["en"]',
        "[]",
    ]


def test_handles_edge_case_rows(spark):
    line = generate_text(8, 1)
    long_text = generate_text(200_000, 2)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "a " * 9,
        "x" * 10**6,
        f"{long_text} {line}\n{line}",
        f"{long_text[:300_000]} " * 3,
    ]
    texts += [
        f"{line}\r\n{line}\n\n \n \n{line}\n{line.upper()}",
        "é😀 <b>\x0b\x1c#\x85'\\ " * 7,
    ]
    texts += [f"{line} {generate_text(num_words, 3)} {line}" for num_words in (37, 38)]
    duplicate_rows = [(None, generate_text(50, 4), None, None)] * 40
    rows = [(n, text, None, None) for n, text in enumerate(texts)] + duplicate_rows
    verdicts = apply_quality_rules(create_documents_with_metadata(spark, rows)).cache()
    assert_same_rows(
        rows_of(verdicts, *BASE_COLUMNS),
        [_compute_reference_counts(*row[:2]) for row in rows],
    )
    assert set(rows_of(verdicts.where("doc_id IS NULL"), "kept")) == {(True,)}
    assert set(rows_of(verdicts.where("base_failed"), "kept", "distance", "pool")) == {
        (False, None, None)
    }


def test_handles_insufficient_samples_and_empty_input(spark):
    small_df = create_documents_with_metadata(
        spark, [(1, generate_text(50, 1), "en", "web"), (2, "short", "en", "web")]
    )
    assert rows_of(apply_quality_rules(small_df), "doc_id", "kept", "distance") == [
        (1, True, None),
        (2, False, None),
    ]
    assert not apply_quality_rules(create_documents_with_metadata(spark, [])).collect()
