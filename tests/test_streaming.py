from __future__ import annotations

import datetime as dt
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chalkreel.plans.load.tables import load_comments, load_videos
from chalkreel.scratch import new_folder
from chalkreel.sources.storage import Folder
from chalkreel.sources.warehouse import Warehouse
from chalkreel.streaming.comment_watch import (
    stream_daily_sentiment,
    stream_duplicate_groups,
)
from chalkreel.streaming.loads import stream_load_comments, stream_upsert_channels
from chalkreel.streaming.video_watch import stream_video_statistics
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    rows_of,
    get_shared_tables_dir,
    staged,
)

SOURCES = {
    stream_load_comments: "comment_feed",
    stream_daily_sentiment: "comment_feed",
    stream_duplicate_groups: "comment_feed",
    stream_upsert_channels: "staged_files",
    stream_video_statistics: "api_pages",
}


def land(landing_dir: Path, table: str, arrow_table) -> None:
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir(exist_ok=True)
    # Write to a temporary path and rename atomically so a running stream never reads a partial file.
    pq.write_table(arrow_table, landing_dir / "arriving")
    (landing_dir / "arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.mark.parametrize("job", SOURCES)
def test_result_is_unaffected_by_reordering_redelivery_and_crash(
    spark, tmp_path, output_dir, monkeypatch, job
):
    data = get_shared_tables_dir("sf0.01")
    table = SOURCES[job]
    rows = pq.read_table(f"{data}/{table}.parquet")
    descending_rows = rows.sort_by([(rows.column_names[0], "descending")])
    chunk_size = len(rows) // 3
    commit = Folder.create_text

    def commit_then_crash(*args):
        commit(*args)
        raise OSError("crash before the stream records its progress")

    land(tmp_path, table, descending_rows[:chunk_size])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash before"
    ):
        patch.setattr(Folder, "create_text", commit_then_crash)
        job(spark, [str(tmp_path), data], output_dir=output_dir)
    land(tmp_path, table, descending_rows[chunk_size // 2 : 2 * chunk_size])
    land(tmp_path, table, descending_rows[2 * chunk_size :])
    assert_matches_sql(
        job(spark, [str(tmp_path), data], output_dir=output_dir, files_per_batch=1),
        job.__name__,
        data,
    )


def test_late_record_with_lower_row_number_moves_comment_to_another_day(
    spark, tables, tmp_path, output_dir
):
    data = [str(tmp_path), tables(videos=[{"id": "v1"}])]
    comment = {"id": "m", "id_video": "v1"}
    land(
        tmp_path,
        "comment_feed",
        create_arrow_table(
            "comment_feed", [{**comment, "row_no": 9, "sentiment_score": "5"}]
        ),
    )
    assert rows_of(stream_daily_sentiment(spark, data, output_dir=output_dir)) == [
        ("c1", None, 1, 0, 0, 5.0)
    ]
    late_record = {
        **comment,
        "row_no": 2,
        "sentiment_score": "1",
        "published_at": "2020-1-2",
    }
    land(tmp_path, "comment_feed", create_arrow_table("comment_feed", [late_record]))
    assert rows_of(stream_daily_sentiment(spark, data, output_dir=output_dir)) == [
        ("c1", dt.date(2020, 1, 2), 1, 1, 1, 1.0)
    ]


def test_running_stream_picks_up_new_files_and_newly_loaded_videos(
    spark, tables, tmp_path, output_dir
):
    new_video = {"video_id": "v1", "title": "New", "id_channel": "c1"}
    base_dir = tables(
        channels=[{"id": "c1"}], staged_files=[staged("videos", new_video)]
    )
    catalog_dir = str(tmp_path / "catalog")
    (tmp_path / "comment_feed.parquet").mkdir()
    with ThreadPoolExecutor(1) as pool:
        data = [str(tmp_path), catalog_dir, base_dir]
        future = pool.submit(
            stream_load_comments,
            spark,
            data,
            output_dir=output_dir,
            every="100 milliseconds",
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            load_videos(spark, base_dir, output_dir=catalog_dir)
            comment = {"id": "m", "id_video": "v1", "sentiment_score": "4"}
            land(
                tmp_path, "comment_feed", create_arrow_table("comment_feed", [comment])
            )
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows_of(future.result(), "id") == [("m",)]


def test_later_batches_reuse_stored_text_counts_and_clean_up_scratch_tables(
    spark, tables, tmp_path, output_dir
):
    data = [str(tmp_path), tables(video_comments=[{"id": "old", "text": "hi"}])]
    for comment_id in "ab":
        land(
            tmp_path,
            "comment_feed",
            create_arrow_table("comment_feed", [{"id": comment_id, "text": "hi"}]),
        )
    scratch_dir = Folder(spark, new_folder(spark).rpartition("/")[0])
    initial_entries = scratch_dir.names()
    groups_df = stream_duplicate_groups(
        spark, data, output_dir=output_dir, files_per_batch=1
    )
    assert rows_of(groups_df, "n_new", "n_stored") == [(2, 1)]
    assert (
        len(Folder(spark, f"{output_dir}/stored_text_counts").names()) == 1
        and scratch_dir.names() == initial_entries
    )


def test_streaming_and_batch_loads_produce_same_tables(spark, tmp_path):
    data = get_shared_tables_dir("sf0.001")
    stream_load_comments(spark, data, output_dir=str(tmp_path / "stream"))
    load_comments(spark, data, output_dir=str(tmp_path / "batch"))
    for table in ("video_comments", "rejected_video_comments"):
        streamed_df, batch_df = (
            Warehouse(spark, tmp_path / mode).read(table)
            for mode in ("stream", "batch")
        )
        assert rows_of(streamed_df, *batch_df.columns) == rows_of(batch_df)
