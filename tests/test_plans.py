"""Regression tests for physical plan properties that are critical to performance at scale and easy to break."""

from __future__ import annotations

import re

import pytest

from chalkreel.operators import keyword_search
from chalkreel.operators.duplicates import concat_video_ids_per_partition
from chalkreel.operators.term_index import TableScanCorpus, build_postings
from chalkreel.plans.analytics.duplicates import duplicate_examples
from chalkreel.plans.analytics.engagement import channel_engagement
from chalkreel.plans.audience.pairs import audience_overlap
from chalkreel.plans.documents import searchable
from chalkreel.plans.graph.questions import top_video_per_channel_category
from chalkreel.plans.search.indexing import build_term_index
from chalkreel.sources.inputs import Inputs
from chalkreel.sources.staged import staged_entries
from tests.support import get_shared_tables_dir


@pytest.fixture
def data():
    return get_shared_tables_dir("sf0.01")


@pytest.fixture
def final_plan(capsys, settings):
    """Provide a function that executes a DataFrame and returns its final adaptive (AQE) physical plan."""

    def get_final_plan(df):
        with settings({"spark.sql.maxMetadataStringLength": "1000"}):
            df.collect()
            df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


def test_engagement_uses_column_pruning_and_predicate_pushdown(spark, data, final_plan):
    plan = final_plan(channel_engagement(spark, data))
    assert (
        "struct<duration:bigint,like_count:bigint,comment_count:bigint,id_channel:string>"
        in plan
    )
    assert "IsNotNull(duration)" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, data, final_plan):
    assert re.search(
        r"Exchange hashpartitioning\(text.*\n.*WindowGroupLimit .* Partial",
        final_plan(duplicate_examples(spark, data)),
    )


def test_exploded_records_exclude_full_file_content(spark, data, final_plan):
    plan = final_plan(
        entries_df := staged_entries(
            Inputs(spark, data).table("staged_files"), "videos"
        )
    )
    passthrough_columns = re.search(r"Generate posexplode\(.*\), \[(.*)\], true", plan)[
        1
    ]
    assert re.findall(r"(\w+)#", passthrough_columns) == [
        "file_id",
        "file_name",
        "readable",
        "broken_content",
    ]
    assert entries_df.filter("readable AND broken_content IS NOT NULL").isEmpty()


def test_statistics_tokenize_once_and_postings_avoid_shuffle(spark, data, final_plan):
    videos_df = Inputs(spark, data).table("videos")
    statistics_df = TableScanCorpus(videos_df, "videos", ["topic"]).statistics(
        videos_df.selectExpr("lower(substring_index(topic, ' ', 1)) AS term")
    )
    assert final_plan(statistics_df).count("regexp_extract_all") == 1
    assert "Exchange" not in final_plan(build_postings(videos_df, "videos"))


def test_keyword_search_aggregates_scores_without_extra_shuffle(
    spark, data, final_plan, monkeypatch
):
    inputs, checkpointed_dfs = Inputs(spark, data), []
    monkeypatch.setattr(
        keyword_search, "checkpoint", lambda df: checkpointed_dfs.append(df) or df
    )
    queries_df = inputs.table("search_requests").selectExpr(
        "request_id", "title AS text"
    )
    keyword_search.search_videos_text(
        TableScanCorpus(inputs.table("videos"), "videos", ["title_raw", "topic"]),
        queries_df,
    )
    (scores_df,) = checkpointed_dfs
    assert re.findall(
        r"Exchange hashpartitioning\((.*), \d",
        re.sub(r"#\d+", "", final_plan(scores_df)),
    ) == ["id"]


def test_indexed_search_prunes_partitions_by_field_and_term_bucket(
    spark, tables, output_dir, final_plan
):
    data = tables(
        videos=[
            {
                "id": "v1",
                "title_raw": "a b c d e f g h",
                "topic": "a",
                "description": "a",
            }
        ]
    )
    build_term_index(spark, data, output_dir=output_dir)
    corpus = searchable.SearchInputs(spark, [output_dir, data]).corpus(
        "videos", ["title_raw"]
    )
    plan = final_plan(corpus.postings(spark.sql("SELECT 'a' AS term")))
    assert re.search(
        r"PartitionFilters: \[.*= videos.title_raw.*term_bucket#\d+ = \d", plan
    )


def test_video_id_aggregation_spreads_skewed_text_across_partitions(spark, settings):
    per_video_df = spark.range(4_000).selectExpr(
        "'hot' AS text",
        "string(id) AS id_video",
        "1L AS copies",
        "0 AS first_date",
        "0 AS last_date",
        "0D AS likes",
    )
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            max(
                row.listed
                for row in concat_video_ids_per_partition(per_video_df).collect()
            )
            < 1_000
        )


def test_graph_query_does_not_rescan_triples_after_materializing_patterns(spark, data):
    assert not [
        path
        for path in top_video_per_channel_category(spark, data).inputFiles()
        if "triples.parquet" in path
    ]
