from __future__ import annotations

import csv
import json
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
import regex
from pyspark.errors import PythonException

from chalkreel.operators import enrichment
from chalkreel.plans.enrich.embeddings import embed_comments, embed_videos
from chalkreel.plans.enrich.sentiment import (
    label_comment_stars,
    score_comment_sentiment,
)
from chalkreel.plans.enrich.summaries import clean_summaries, merge_video_summaries
from chalkreel.plans.extract.responses import summarize_channel_videos
from chalkreel.sources.inputs import Inputs
from chalkreel.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, connect_duckdb, padded, rows_of, staged


def words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}_]+", text.lower())


def make_stub_model(predict_fn):
    """Return a stub model that applies ``predict_fn`` to each text and raises on any batch containing ``boom``."""

    def predict_batch(texts):
        if any("boom" in text for text in texts):
            raise RuntimeError("made-up model failure")
        return [predict_fn(text) for text in texts]

    return lambda: predict_batch


def get_held_out_scores(data):
    """Return the feed's sentiment scores by ``row_no`` for comments outside the default model's training set."""
    sql = """
        SELECT DISTINCT row_no, sentiment_score::INT FROM comment_feed ANTI JOIN video_comments USING (id)
        WHERE sentiment_score IN ('1', '2', '3', '4', '5')
    """
    return dict(connect_duckdb(data).execute(sql).fetchall())


def test_clean_summaries_removes_echoed_prompts_in_sequential_passes(spark, tables):
    cases = {
        "This are the title and description: x. Kept. This are the title and description.": " Kept. ",
        "This are the title and description\nacross lines.": "This are the title and description\nacross lines.",
        "Here you\rgo: kept: too": " kept: too",
        "Here This are the title and description.you go:": "",
        "here you go: (do not take in count urls and social media) ": "here you go:  ",
        None: None,
    }
    data = tables(
        staged_files=[
            staged("summaries", [{"id": "v", "summary": text} for text in cases])
        ]
    )
    cleaned = rows_of(clean_summaries(spark, data), "pos", "summary", "changed")
    assert cleaned == [
        (pos, after, before != after)
        for pos, (before, after) in enumerate(cases.items())
    ]


def test_merge_summaries_preserves_other_fields(spark, tables, output_dir):
    counts = {
        "view_count": "1.2K",
        "like_count": 3.5,
        "comment_count": 0,
        "duration": "1:30",
    }
    videos = [
        {
            "video_id": "a",
            "summary": "own",
            "tags": ["x"],
            "language": None,
            "unheard_of": {"k": 1},
            **counts,
        },
        {"video_id": "b", "summary": "own", **counts, "like_count": None},
        {"video_id": None},
    ]
    summaries = [
        {"id": "a", "summary": "early"},
        {"id": "a", "summary": ""},
        {"id": "a"},
        {"id": None, "summary": "x"},
    ]
    # The last file is synthetic and deliberately truncated.
    data = tables(
        staged_files=[
            staged("videos", videos),
            staged("summaries", summaries),
            staged("summaries", "[{"),
        ]
    )
    merged = merge_video_summaries(spark, data, output_dir=output_dir)
    assert rows_of(merged, "pos", "summary", "source", "zero_filled") == [
        (0, "", "merged", 0),
        (1, "own", "own", 1),
        (2, "No summary avaliable", "placeholder", 4),
    ]
    lines = [
        line
        for path in Path(output_dir).glob("staged/videos/*/part*")
        for line in path.read_text().splitlines()
    ]
    assert {record["video_id"]: record for record in map(json.loads, lines)} == {
        "a": {**videos[0], "summary": ""},
        "b": {**videos[1], "like_count": 0},
        None: {
            "video_id": None,
            "summary": "No summary avaliable",
            **dict.fromkeys(counts, 0),
        },
    }
    assert rows_of(
        Warehouse(spark, output_dir).read("rejected_merge_files"), "source_id"
    ) == [(3,)]


def test_default_summaries_respect_word_limit_and_overlap_source_text(spark, catalog):
    summarized = summarize_channel_videos(spark, catalog)
    assert_matches_sql(summarized.drop("summary"), "videos_to_summarize", catalog)
    edge_cases = [
        ("", ""),
        ("🔥 " * 300 + "late", ""),
        ("a-b " * 400, "unseen"),
        ("Title: x", "y " * 2000),
    ]
    edge_case_df = enrichment.summarize_videos(
        spark.createDataFrame(edge_cases, "title string, description string")
    )
    for title, description, summary in rows_of(
        summarized, *edge_case_df.columns
    ) + rows_of(edge_case_df):
        assert max(len(summary.split()), len(words(summary))) <= 150
        assert set(words(summary)) & set(words(f"{title} {description}")) or not words(
            title
        )


def test_summary_model_receives_truncated_prompt(spark):
    videos = spark.createDataFrame(
        [("A", "👏" * 2000), ("boom", "then the lead")],
        "title string, description string",
    )
    summarized = enrichment.summarize_videos(
        videos, make_stub_model(lambda text: text), "100% {title} / {description}"
    )
    assert rows_of(summarized, "summary") == [
        ("100% A / " + "👏" * 1015,),
        ("boom then the lead",),
    ]


def test_default_sentiment_model_beats_majority_class_baseline(spark, catalog):
    held_out = get_held_out_scores(catalog)
    scored = {
        row.row_no: row for row in score_comment_sentiment(spark, catalog).collect()
    }
    num_correct = sum(
        scored[row_no].sentiment_score == score for row_no, score in held_out.items()
    )
    assert num_correct >= max(Counter(held_out.values()).values()) + 0.15 * len(
        held_out
    )
    assert all(
        enrichment.SENTIMENT_LABELS[row.sentiment_score - 1] == row.label
        for row in scored.values()
    )


def test_default_star_model_beats_constant_three_star_baseline(spark, catalog):
    held_out = get_held_out_scores(catalog)
    labels = dict(
        rows_of(label_comment_stars(spark, catalog), "row_no", "sentiment_label")
    )
    y_true, y_pred = np.array(
        [(score, int(labels[n][0])) for n, score in held_out.items() if labels[n]]
    ).T
    assert np.abs(y_pred - y_true).mean() <= 0.8 * np.abs(3 - y_true).mean()


def test_untrained_sentiment_model_predicts_neutral(spark, tables):
    data = tables(comment_feed=[{"text": "anything", "sentiment_score": "5"}])
    assert rows_of(score_comment_sentiment(spark, data), "label") == [("Neutral",)]


def test_sentiment_scoring_isolates_row_failures_and_preserves_other_fields(
    spark, tables, output_dir
):
    texts = ["Very Positive", "boom", "Sarcastic", "", None, "Negative"]
    data = tables(
        comment_feed=[{"text": text, "like_count": " 4.0 ", "id": ""} for text in texts]
    )
    scored = score_comment_sentiment(
        spark, data, output_dir=output_dir, model=make_stub_model(lambda text: text)
    )
    assert [row[2:] for row in rows_of(scored)] == [
        ("Very Positive", 5),
        ("Neutral", 3),
        ("Sarcastic", None),
        ("Neutral", 3),
        ("Neutral", 3),
        ("Negative", 2),
    ]
    rewritten, original = (
        Inputs(spark, folder).table("comment_feed").drop("sentiment_score")
        for folder in (output_dir, data)
    )
    assert rewritten.columns[-1] == "ragged_record"
    assert rows_of(rewritten) == [(*row, None) for row in rows_of(original)]


def test_model_load_error_fails_the_job(spark, tables):
    with pytest.raises(PythonException, match="ZeroDivisionError"):
        label_comment_stars(
            spark, tables(comment_feed=[{"text": "x"}]), model=lambda: 1 / 0
        ).collect()


def test_star_model_input_is_truncated_to_512_code_points(spark, tables):
    data = tables(comment_feed=[{"text": text} for text in ("👏" * 600, "", None)])
    labelled = label_comment_stars(
        spark, data, model=make_stub_model(lambda text: str(len(text)))
    )
    assert [row[2:] for row in rows_of(labelled)] == [
        (512, "512"),
        (0, "0"),
        (None, None),
    ]


def test_title_embeddings_are_more_similar_to_own_topic_than_to_others(spark, catalog):
    texts = {
        row[0]: row[1:]
        for row in connect_duckdb(catalog)
        .execute("SELECT id, title_processed, description, topic FROM videos")
        .fetchall()
    }
    vectors = {}
    for video_id, *embeddings in embed_videos(spark, catalog).collect():
        for text, embedding in zip(texts[video_id], embeddings):
            assert vectors.setdefault(text, json.loads(embedding)) == json.loads(
                embedding
            )
            assert len(vectors[text]) == 384 and np.linalg.norm(
                vectors[text]
            ) == pytest.approx(float(bool(text)), abs=1e-3)
    vector_pairs = [
        (vectors[title], vectors[topic])
        for title, _, topic in texts.values()
        if title and title != topic
    ]
    titles, topics = np.array(vector_pairs).swapaxes(0, 1)
    cosines = titles @ topics.T
    assert cosines.diagonal().mean() >= cosines.mean() + 0.05


def test_comment_embeddings_reflect_word_overlap_and_respect_rows_per_file(
    spark, catalog, output_dir
):
    embedded = embed_comments(
        spark, catalog, output_dir=output_dir, rows_per_file=1_000
    )
    files = [
        list(csv.DictReader(path.open(newline="")))
        for path in Path(output_dir).glob("comment_vectors.csv/*/*.csv")
    ]
    records = [record for file in files for record in file]
    assert max(map(len, files)) <= 1_000 and sorted(
        (record["id"],) for record in records
    ) == rows_of(embedded, "id")

    by_text = {
        record["text"]: json.loads(record["comment_embedding"])
        for record in records
        if words(record["text"])
    }
    word_sets = [set(words(text)) for text in by_text]
    matrix = np.array(list(by_text.values()))
    shared = np.array([[len(a & b) for b in word_sets] for a in word_sets])
    jaccard = shared / (
        shared.diagonal()[:, None] + shared.diagonal() - shared
    ) - 2 * np.eye(len(word_sets))
    cosines = matrix @ matrix.T
    assert cosines[jaccard >= 0.5].mean() >= cosines[jaccard == 0].mean() + 0.2


def test_embedding_has_unit_norm_when_word_vectors_cancel(spark):
    texts = spark.range(200).selectExpr("'first' || id || ' second' AS text")
    vectors = [
        row.vector
        for row in enrichment.embed_text(texts, {"vector": "text"}, dims=2).collect()
    ]
    assert np.allclose(np.linalg.norm(vectors, axis=1), 1)


def test_custom_embeddings_are_normalized_and_failures_return_zero_vectors(
    spark, tables
):
    model_outputs = {
        "good": np.array(padded(3, 4), np.float32),
        "short": [1.0],
        "nan": padded(float("nan")),
    }
    data = tables(
        video_comments=[
            {"id": text, "text": text} for text in [*model_outputs, "boom", ""]
        ]
    )
    embedded = embed_comments(spark, data, model=make_stub_model(model_outputs.get))
    vectors = {row.id: json.loads(row.comment_embedding) for row in embedded.collect()}
    assert vectors == {
        "good": padded(0.6, 0.8),
        **dict.fromkeys(["short", "nan", "boom", ""], padded()),
    }
