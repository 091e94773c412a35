from __future__ import annotations

import json
import logging

import pytest

from chalkreel.cli import main
from chalkreel.jobs import discover_jobs
from tests.support import page, rows_of


def load_grumpy_model():
    return lambda texts: ["Very Negative"] * len(texts)


@pytest.fixture(autouse=True)
def restore_log_level(spark):
    yield
    logging.getLogger("chalkreel").setLevel(logging.NOTSET)


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_missing_input_exits_with_one_line_error(tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        main(["top_duplicates", "--data", str(tmp_path)])
    assert (
        exc_info.value.code == 1
        and capsys.readouterr().err == f"There is no video_comments in {tmp_path}.\n"
    )


def test_pipeline_runs_from_saved_api_responses_to_report(
    spark, tables, tmp_path, caplog
):
    snippet = {"title": "Física", "thumbnails": {"high": {"url": "banner"}}}
    upload = {
        "id": "v1",
        "snippet": {"title": "Tides", "categoryId": "27"},
        "contentDetails": {"duration": "PT3M"},
    }
    raw_dir = tables(
        channel_keys=[
            {"display_name": "Physics", "prefer": "@physics"},
            {"display_name": "Lost", "prefer": "@lost"},
        ],
        api_pages=[
            page("categories", "ES", [{"id": "27", "snippet": {"title": "Education"}}]),
            page("channel_by_handle", "physics", [{"id": "c1"}]),
            page(
                "channels",
                "c1",
                [
                    {
                        "id": "c1",
                        "snippet": snippet,
                        "contentDetails": {"relatedPlaylists": {"uploads": "u"}},
                    }
                ],
            ),
            page("playlist_items", "u", [{"contentDetails": {"videoId": "v1"}}]),
            page("video_search", "c1", [{"id": {"videoId": "v1"}}]),
            page(
                "videos",
                "v1",
                [
                    {
                        **upload,
                        "snippet": {
                            **upload["snippet"],
                            "description": "Why seas rise.",
                        },
                    }
                ],
            ),
        ],
        comment_feed=[{"id": "m1", "id_video": "v1", "text": "Too\nshort"}],
    )
    work_dir = str(tmp_path / "work")
    steps = [
        "extract_categories",
        "extract_channels",
        "extract_channel_videos",
        "summarize_channel_videos",
        "merge_video_summaries",
        f"score_comment_sentiment --model {__name__}:load_grumpy_model",
        "full_import",
        "embed_comments",
        "sync_comment_documents",
    ]
    for step in steps:
        main([*step.split(), "--data", work_dir, raw_dir, "--output-dir", work_dir])
    assert "table_name=channels, n_read=2, rejected=1, inserted=1" in caplog.text

    sql = """
        SELECT c.name, k.name AS category, topic, duration, text, sentiment_score
        FROM channels c JOIN videos v ON id_channel = c.id JOIN categories k ON k.id = id_category
        JOIN video_comments ON id_video = v.id WHERE c.id = :channel
    """
    main(
        [
            "query_catalog_sql",
            "--data",
            work_dir,
            "--sql",
            sql,
            "--parameters",
            json.dumps({"channel": "c1"}),
            "--save",
            f"{work_dir}/answer",
        ]
    )
    assert rows_of(spark.read.parquet(f"{work_dir}/answer")) == [
        ("Física", "Education", "Tides Why seas rise.", 180, "Too\nshort", 1)
    ]
    main(["head_comment_vectors", "--data", work_dir, "--save", f"{work_dir}/head"])
    assert spark.read.parquet(f"{work_dir}/head").first().vector_norm == pytest.approx(
        1
    )
