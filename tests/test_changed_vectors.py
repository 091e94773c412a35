"""Tests for incremental vector updates: searches match a full rebuild, and only changed rows are parsed or written."""

from __future__ import annotations

import re

import pytest

from chalkreel.operators import documents
from chalkreel.plans.documents.drift import document_drift
from chalkreel.plans.documents.fetching import lookup_documents
from chalkreel.plans.documents.publishing import resync_documents, sync_video_documents
from chalkreel.plans.enrich.new_comments import enrich_and_publish_comments
from chalkreel.plans.search.approximate import (
    approx_search_videos,
    approx_similar_comments,
    refresh_vector_index,
)
from chalkreel.sources.storage import Folder
from chalkreel.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, padded, rows_of, vector_text
from tests.test_loading import comment

BEFORE = {
    **{record_id: vector_text(1, n) for n, record_id in enumerate("abcdefgh")},
    "i": "[1, 2]",
}
# Changes: a and b swapped, c deleted, d invalidated, i fixed, e scaled by two, j added, f only reformatted.
AFTER = BEFORE | {
    "a": BEFORE["b"],
    "b": BEFORE["a"],
    "c": None,
    "d": "[]",
    "i": vector_text(1, 9),
}
AFTER |= {
    "e": vector_text(2, 8),
    "j": vector_text(1, 0.5),
    "f": BEFORE["f"].replace("0.0", "-0e1").strip("[]"),
}


@pytest.fixture
def store(tables):
    def write_input_tables(vectors, language="en"):
        columns = ("title_embedding", "topic_embedding", "comment_embedding")
        rows = [
            {"id": record_id, **dict.fromkeys(columns, text)}
            for record_id, text in vectors.items()
            if text
        ]
        requests = [
            {"kind": kind, "language": "en", "query_vector": padded(1)}
            for kind in ("title", "topic", "theme")
        ]
        return tables(
            videos=[
                {"id": video_id, "language": language if video_id == "g" else "en"}
                for video_id in AFTER
            ],
            video_comments=[
                {"id": comment_id, "id_video": "a", "like_count": 9}
                for comment_id in AFTER
            ],
            video_vectors=rows,
            comment_vectors=rows,
            search_requests=[
                *requests,
                *({"kind": kind, "anchor_id": "a"} for kind in ("comment", "video")),
            ],
        )

    return write_input_tables


def _capture_passed_ids(monkeypatch, module, function_name):
    captured_ids = set()
    original_function = getattr(module, function_name)

    def spy(df, *args, **kwargs):
        captured_ids.update(row.id for row in df.select("id").collect())
        return original_function(df, *args, **kwargs)

    monkeypatch.setattr(module, function_name, spy)
    return captured_ids


def test_republishing_parses_and_writes_only_changed_rows(
    spark, store, output_dir, monkeypatch
):
    sync_video_documents(spark, store(BEFORE), output_dir=output_dir)
    data = store(AFTER, language="es")
    parsed_ids = _capture_passed_ids(monkeypatch, documents, "validate_vectors")
    assert_matches_sql(
        sync_video_documents(spark, data, output_dir=output_dir),
        "sync_video_documents",
        data,
    )
    assert parsed_ids == set(AFTER) - {"h"}

    version = Warehouse(spark, output_dir).version("video_documents")
    sync_video_documents(spark, data, output_dir=output_dir)
    assert Warehouse(spark, output_dir).version("video_documents") == version
    reports_df = Warehouse(spark, output_dir).read("publish_reports")
    assert rows_of(reports_df, "written", "changed") == [(10, 0), (10, 9), (10, 10)]


def test_drift_report_lists_changes_pending_republish(spark, store, output_dir, capsys):
    resync_documents(spark, store(BEFORE), output_dir=output_dir)
    data = store(AFTER, language="es")
    report_df = document_drift(spark, data, output_dir=output_dir)
    changed_columns = {
        "comments": "comment_embedding",
        "videos": "title_embedding,topic_embedding",
    }
    expected = [
        (table, document_id, "outdated", columns)
        for table, columns in changed_columns.items()
        for document_id in "abcdefij"
    ]
    assert rows_of(report_df) == sorted(
        [*expected, ("videos", "g", "outdated", "fields")]
    )
    report_df.explain()
    assert not re.search("Python|Arrow|array<double>", capsys.readouterr().out)

    resync_documents(spark, data, output_dir=output_dir)
    report_df = document_drift(spark, data, output_dir=output_dir)
    report_df.explain()
    assert "FileScan" not in capsys.readouterr().out and not report_df.collect()


def test_drift_report_flags_unpublished_stale_and_missing_digest_documents(
    spark, tables, output_dir
):
    with Warehouse(spark, output_dir).transaction() as transaction:
        transaction.replace(
            "channel_documents",
            spark.sql("SELECT explode(array('gone', 'kept')) AS id"),
        )
    data = tables(
        channels=[{"id": channel_id} for channel_id in ("kept", "new", None)],
        videos=[{"id": "v1"}],
    )
    assert rows_of(document_drift(spark, data, output_dir=output_dir)) == [
        ("channels", "gone", "stale", None),
        ("channels", "kept", "outdated", "fields"),
        ("channels", "new", "unpublished", None),
        ("videos", "v1", "unpublished", None),
    ]


def test_model_embedding_is_used_until_vector_table_overrides_it(
    spark, tables, output_dir
):
    def search_similar_comments(**vectors):
        data = tables(
            videos=[{"id": "v1"}],
            video_comments=[{"id": "old"}],
            comment_feed=[comment("new", text="hi")],
            comment_vectors=[
                {"id": comment_id, "comment_embedding": text}
                for comment_id, text in vectors.items()
            ],
            search_requests=[{"kind": "comment", "anchor_id": "old"}],
        )
        if "new" not in vectors:
            enrich_and_publish_comments(
                spark,
                data,
                output_dir=output_dir,
                sentence_model=lambda: lambda _: [orthogonal_vector],
            )
        return rows_of(
            approx_similar_comments(spark, [output_dir, data], output_dir=output_dir),
            "id",
            "score",
        )

    orthogonal_vector = padded(0, 1)
    assert search_similar_comments(old=vector_text(1)) == [("new", 0.5)]
    assert search_similar_comments(old=vector_text(1), new=vector_text(1)) == [
        ("new", 1.0)
    ]


def test_overwriting_file_changes_folder_fingerprint(spark, tmp_path):
    (tmp_path / "part.csv").write_text("a,b")
    original_fingerprint = Folder(spark, tmp_path).fingerprint()
    assert Folder(spark, tmp_path).fingerprint() == original_fingerprint
    (tmp_path / "part.csv").write_text("b,a")
    assert Folder(spark, tmp_path).fingerprint() != original_fingerprint
