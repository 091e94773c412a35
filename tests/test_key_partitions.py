"""Test partition pruning by key for lookups and small batches."""

from __future__ import annotations

import json
import re
from pathlib import Path

import pytest

from chalkreel.plans.documents.fetching import lookup_documents
from chalkreel.plans.documents.publishing import resync_documents
from chalkreel.plans.load.whole_import import full_import
from chalkreel.sources.key_partitions import (
    MIN_PARTITIONS_SETTING,
    key_partition,
    compute_partition_count,
)
from chalkreel.sources.warehouse import Warehouse
from chalkreel.streaming.landing import stream_import_files
from tests.support import assert_matches_sql, rows_of, vector_text
from tests.test_loading import channel, video

PARTITIONS = 8


@pytest.fixture(autouse=True)
def several_partitions(settings):
    with settings({MIN_PARTITIONS_SETTING: str(PARTITIONS)}):
        yield


def corrupt_other_partitions(spark, root, table, *keys):
    """Corrupt the files of every partition that none of ``keys`` maps to, so that an unpruned read fails."""
    partition_ids = spark.createDataFrame(
        [(key,) for key in keys], "key string"
    ).select(key_partition(["key"], PARTITIONS))
    key_suffixes = tuple(
        f"={partition_id}" for (partition_id,) in partition_ids.collect()
    )
    other_partitions = [
        folder
        for folder in Warehouse(spark, root).version(table)
        if not folder.endswith(key_suffixes)
    ]
    assert len(other_partitions) >= PARTITIONS // 2
    for file in (
        file
        for folder in other_partitions
        for file in Path(root, folder).glob("*.parquet")
    ):
        file.write_bytes(bytes(file.stat().st_size))


def _catalog(tables, moved_to="v1", videos=60):
    return tables(
        videos=[
            {"id": f"v{n}", "title_raw": f"T{n}", "id_channel": f"c{n % 30}"}
            for n in range(videos)
        ],
        video_comments=[
            {"id": f"m{n}", "text": "hi", "id_video": f"v{n % 50}" if n else moved_to}
            for n in range(200)
        ],
        comment_vectors=[
            {"id": f"m{n}", "comment_embedding": vector_text(n % 3)} for n in range(150)
        ],
        search_requests=[
            {"kind": kind, "anchor_id": anchor}
            for kind, anchor in [
                ("video", "v1"),
                ("video", "v1"),
                ("comment", "m7"),
                ("channel", "c29"),
            ]
        ],
    )


def test_partition_count_scales_with_square_root_of_table_size(spark):
    assert [
        compute_partition_count(spark, size) for size in (0, 10**9, 10**12, 10**14)
    ] == [PARTITIONS, 64, 2_048, 32_768]


@pytest.mark.parametrize("publish", [resync_documents, full_import])
def test_lookup_prunes_partitions_by_anchor_id(
    spark, tables, output_dir, settings, capsys, publish
):
    publish(spark, data := _catalog(tables), output_dir=output_dir)
    anchors = {"video": "v1", "comment": "m7"}, {"video": "c29", "comment": "v1"}
    for suffix, anchor_by_kind in zip(("documents", "documents_by_parent"), anchors):
        for kind, anchor in anchor_by_kind.items():
            corrupt_other_partitions(spark, output_dir, f"{kind}_{suffix}", anchor)

    result = lookup_documents(spark, [output_dir, data])
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        result.explain()
    plan = capsys.readouterr().out
    assert (
        len(
            re.findall(
                r"PartitionFilters: \[.*dynamicpruningexpression\(key_partition", plan
            )
        )
        == 4
    )
    assert "embedding" not in plan
    assert_matches_sql(result, "lookup_documents", data)


def test_lookups_reflect_moved_and_deleted_rows_before_and_after_resync(
    spark, tables, output_dir
):
    def verify_lookup(data):
        assert_matches_sql(
            result := lookup_documents(spark, [output_dir, data]),
            "lookup_documents",
            data,
        )
        return {
            kind
            for kind in ("video", "comment")
            if f"/{kind}_documents_by_parent/" in str(result.inputFiles())
        }

    resync_documents(spark, _catalog(tables), output_dir=output_dir)
    assert verify_lookup(data := _catalog(tables, moved_to="v2", videos=59)) == set()
    resync_documents(spark, data, output_dir=output_dir)
    assert verify_lookup(data) == {"comment"}
    resync_documents(spark, data, output_dir=output_dir, drop_stale=True)
    assert verify_lookup(data) == {"comment", "video"}


def test_single_parent_batch_reads_only_parent_and_child_partitions(
    spark, tables, tmp_path, output_dir
):
    folders = {name: tmp_path / name for name in ("channel_dir", "video_dir")}
    for folder in folders.values():
        folder.mkdir()
    data = tables()
    settings = {name: str(folder) for name, folder in folders.items()}
    uploads = [video(f"v{n}", id_channel=f"c{n}") for n in range(120)]
    (folders["video_dir"] / "1.json").write_text(json.dumps(uploads))
    (folders["channel_dir"] / "2.json").write_text(
        json.dumps({n: channel(f"c{n}") for n in range(60)})
    )
    stream_import_files(spark, data, output_dir=output_dir, **settings)

    for table, key in {
        "channels": "c99",
        "videos": "v99",
        "rejected_videos": "c99",
    }.items():
        corrupt_other_partitions(spark, output_dir, table, key)
    before = Warehouse(spark, output_dir)
    (folders["channel_dir"] / "3.json").write_text(json.dumps({"late": channel("c99")}))
    stream_import_files(spark, data, output_dir=output_dir, **settings)

    after = Warehouse(spark, output_dir)
    for table in ("channels", "videos", "rejected_videos"):
        assert len(set(before.version(table)) - set(after.version(table))) == 1
    assert ("v99",) in rows_of(
        after.read("videos", keys=spark.sql("SELECT 'v99' AS id")), "id"
    )
