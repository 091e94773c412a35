from __future__ import annotations

import json
import tracemalloc
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import PandasCogroupedOps

from chalkreel.operators import factorization
from chalkreel.plain_sql import load_plain_sql
from chalkreel.plans.enrich.embeddings import (
    embed_comments,
    embed_videos,
    learn_word_vectors,
)
from tests.support import connect_duckdb, rows_of, get_shared_tables_dir, units


def tokens(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}_]+", (text or "").lower())


def compute_disjoint_neighbour_gain(word_vectors, texts, reference_vectors):
    """Return the reference similarity gain of each text's ten nearest token-disjoint neighbours, relative to the ideal ten."""
    texts, reference_vectors = zip(
        *(
            (tokens(text), vector)
            for text, vector in zip(texts, reference_vectors)
            if tokens(text)
        )
    )
    learned_vectors, reference_vectors = units(
        [sum(word_vectors[token] for token in text) + 1e-30 for text in texts]
    ), units(reference_vectors)
    actual_gain = ideal_gain = 0
    for token_set, learned_scores, reference_scores in zip(
        map(set, texts),
        learned_vectors @ learned_vectors.T,
        reference_vectors @ reference_vectors.T,
    ):
        disjoint_mask = np.array([token_set.isdisjoint(other) for other in texts])
        reference_scores = (
            reference_scores[disjoint_mask] - reference_scores[disjoint_mask].mean()
        )
        actual_gain += reference_scores[
            learned_scores[disjoint_mask].argsort()[-10:]
        ].mean()
        ideal_gain += np.sort(reference_scores)[-10:].mean()
    return actual_gain / ideal_gain


def compute_disjoint_neighbour_gains(rows, data_dir):
    word_vectors = {term: np.array(json.loads(vector)) for term, _, vector in rows}
    evaluation_queries = [
        f"SELECT title_raw, title_vector FROM ({load_plain_sql('videos_with_vectors')}) WHERE title_vector IS NOT NULL",
        f"SELECT text, vector FROM ({load_plain_sql('comments_with_vectors')}) WHERE vector IS NOT NULL",
    ]
    return [
        compute_disjoint_neighbour_gain(
            word_vectors, *zip(*connect_duckdb(data_dir).execute(sql).fetchall())
        )
        for sql in evaluation_queries
    ]


def test_factorization_matches_dense_svd_regardless_of_partitioning(spark, monkeypatch):
    rng = np.random.default_rng(0)
    nonzero_mask = rng.random((400, 60)) < np.where(
        np.arange(400)[:, None] % 7 // 2 == np.arange(60) % 4, 0.7, 0.03
    )
    weights = rng.uniform(1, 3, 60)
    matrix = (
        nonzero_mask
        * weights
        / np.linalg.norm(nonzero_mask * weights, axis=1, keepdims=True) ** 0.5
    )
    _, singular_values, right_singular_vectors = np.linalg.svd(matrix)
    expected = right_singular_vectors[:4].T * singular_values[:4]

    rows_df = spark.createDataFrame(
        pa.table({"keys": [np.flatnonzero(row) for row in nonzero_mask]})
    )
    weights_df = spark.createDataFrame(pa.table({"key": range(60), "weight": weights}))
    actual_rows = rows_of(
        factorization.compute_right_singular_vectors(rows_df, weights_df, 4)
    )
    vectors = np.array([row[2] for row in actual_rows])
    assert (
        np.abs(vectors @ vectors.T - expected @ expected.T).max()
        < 0.01 * np.abs(expected @ expected.T).max()
    )
    monkeypatch.setattr(factorization, "BLOCK_ENTRIES", 200)
    assert (
        rows_of(
            factorization.compute_right_singular_vectors(
                rows_df.repartition(3), weights_df, 4
            )
        )
        == actual_rows
    )


def test_block_of_short_texts_uses_less_memory_than_one_vector_per_text(
    spark, monkeypatch
):
    captured_udfs = []
    original_apply = PandasCogroupedOps.applyInArrow

    def spy_apply_in_arrow(groups, udf, schema):
        captured_udfs.append(udf)
        return original_apply(groups, udf, schema)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", spy_apply_in_arrow)
    rows_df = spark.sql("SELECT array(1L) AS keys")
    weights_df = spark.sql("SELECT 1L AS key, 1D AS weight")
    factorization.compute_right_singular_vectors(rows_df, weights_df, 64, passes=1)

    num_texts = 100_000
    vector_dim = 64 + factorization.OVERSAMPLING
    block = pa.table({"keys": [[n % 50, 50 + n % 47] for n in range(num_texts)]})
    key_vectors = pa.table(
        {
            "key": range(97),
            "weight": np.ones(97),
            "vector": list(np.ones((97, vector_dim))),
        }
    )
    tracemalloc.start()
    try:
        product = captured_udfs[0](block, key_vectors)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert product["_0"][0].as_py() == pytest.approx(num_texts / 50 * 2**0.5)
    assert peak_bytes < 0.25 * num_texts * vector_dim * 8


def test_related_texts_without_shared_tokens_have_similar_embeddings(spark, tmp_path):
    data_dir = get_shared_tables_dir("sf0.01")
    for table in ("videos", "video_comments"):
        (tmp_path / f"{table}.parquet").symlink_to(Path(data_dir, f"{table}.parquet"))
    rows = rows_of(learn_word_vectors(spark, str(tmp_path)))
    corpus_sql = "SELECT unnest([title_raw, topic, description]) FROM videos UNION ALL SELECT text FROM video_comments"
    token_counts = Counter(
        token
        for (text,) in connect_duckdb(data_dir).execute(corpus_sql).fetchall()
        for token in tokens(text)
    )
    assert [row[:2] for row in rows] == sorted(token_counts.items())
    assert min(compute_disjoint_neighbour_gains(rows, data_dir)) >= 0.5


def test_embedding_jobs_use_learned_model_and_hash_out_of_vocabulary_texts(
    spark, tables, output_dir
):
    training_texts = ["Tides sea", "tides ocean", "stars sky", "stars comet", "", "🔥"]
    data_dir = tables(
        video_comments=[{"id": text, "text": text} for text in training_texts]
    )
    word_vectors_df = learn_word_vectors(spark, data_dir, output_dir=output_dir, rank=2)
    word_vectors = {
        term: np.array(json.loads(vector))
        for term, _, vector in word_vectors_df.collect()
    }
    assert units([word_vectors["sea"]]) @ units(
        [word_vectors["ocean"], word_vectors["comet"]]
    ).T == pytest.approx(np.eye(1, 2), abs=1e-3)

    texts = ["sea SEA sky unseen", "unseen", "🔥", ""]
    data_dir = tables(
        video_comments=[{"id": str(n), "text": text} for n, text in enumerate(texts)],
        videos=[{"id": "v1", "title_processed": texts[0], "topic": texts[1]}],
    )
    json_vectors = [
        json_vector
        for _, _, json_vector in rows_of(embed_comments(spark, [output_dir, data_dir]))
    ]
    vectors = np.array(list(map(json.loads, json_vectors)))
    assert vectors[0] == pytest.approx(
        units([2 * word_vectors["sea"] + word_vectors["sky"]])[0], abs=1e-6
    )
    assert np.linalg.norm(vectors, axis=1) == pytest.approx([1, 1, 1, 0])
    assert rows_of(embed_videos(spark, [output_dir, data_dir])) == [
        ("v1", json_vectors[0], json_vectors[3], json_vectors[1])
    ]
