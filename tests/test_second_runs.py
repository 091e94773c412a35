"""Tests that jobs rerun over existing output reflect the current state of the tables."""

from __future__ import annotations

from pathlib import Path
from chalkreel.plans.documents.publishing import (
    resync_documents,
    sync_channel_documents,
)
from chalkreel.plans.documents.searchable import SearchInputs
from chalkreel.plans.load.key_changes import propagate_key_changes
from chalkreel.plans.load.whole_import import full_import
from chalkreel.plans.search.approximate import approx_similar_comments
from chalkreel.plans.search.indexing import build_term_index
from chalkreel.plans.search.keywords import search_videos_text
from chalkreel.sources.key_partitions import MIN_PARTITIONS_SETTING
from chalkreel.sources.warehouse import Warehouse
from tests.support import rows_of, staged


def test_import_after_delete_counts_only_published_documents(spark, tables, output_dir):
    deletion = staged("key_changes", [{"entity": "video", "old_id": "gone"}])
    data = tables(
        channels=[{"id": "c1"}],
        videos=[{"id": "v1"}, {"id": "gone"}],
        staged_files=[deletion],
    )
    resync_documents(spark, data, output_dir=output_dir)
    propagate_key_changes(spark, data, output_dir=output_dir)
    report_df = full_import(spark, data, output_dir=output_dir).filter(
        "table_name = 'videos'"
    )
    assert rows_of(report_df, "total", "documents") == [(1, 1)]


def test_publishing_one_row_rewrites_one_partition(spark, tables, output_dir, settings):
    with settings({MIN_PARTITIONS_SETTING: "8"}):
        sync_channel_documents(
            spark,
            tables(channels=[{"id": str(n)} for n in range(100)]),
            output_dir=output_dir,
        )
    sync_channel_documents(
        spark, tables(channels=[{"id": "7", "name": "New"}]), output_dir=output_dir
    )
    assert len(list(Path(output_dir).glob("channel_documents/*/*/*.parquet"))) == 8 + 1
    assert rows_of(
        Warehouse(spark, output_dir).read("publish_reports"), "written", "total"
    ) == [(1, 100), (100, 100)]
