"""Tests that searches prune most of their input without changing the results."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from chalkreel.operators import keyword_search, prefilter
from chalkreel.plans.search.indexing import build_term_index
from chalkreel.plans.search.keywords import search_videos_text
from tests.support import assert_matches_sql, rows_of


def test_prefilter_false_positive_rate_stays_low_above_30_million_keys(spark):
    keys_df = spark.range(32_000_000)
    df = spark.range(31_900_000, 32_100_000)
    counts_by_match = dict(
        prefilter.prefilter_by_keys(df, keys_df, "id")
        .groupBy(df.id < 32_000_000)
        .count()
        .collect()
    )
    assert counts_by_match[True] == 100_000 and counts_by_match[False] < 200


@pytest.mark.parametrize(
    "max_bytes, least, most",
    [(10**6, 1_000, 1_030), (640, 1_500, 4_000), (64, 10_000, 10_000)],
)
def test_size_limited_prefilter_loses_precision_but_has_no_false_negatives(
    spark, settings, max_bytes, least, most
):
    df = spark.range(10_000).selectExpr("nullif(string(id), '0') AS id")
    with settings({prefilter.MAX_BYTES_SETTING: str(max_bytes)}):
        candidates, pruned = map(
            rows_of,
            prefilter.split_by_bloom_filter(df, keys_df := df.limit(1_000), "id"),
        )
        matches = rows_of(prefilter.approx_semi_join(df, keys_df, "id"))
    assert set(rows_of(keys_df)) <= set(matches) and len(matches) <= 1_030
    assert (
        set(rows_of(keys_df)) <= set(candidates)
        and least <= len(candidates) <= most
        and len({*candidates, *pruned}) == 10_000
    )


def test_term_in_every_video_is_scored_only_for_candidates(
    spark, tables, output_dir, monkeypatch
):
    rng = random.Random(0)
    words = [f"w{n}" for n in range(60)]

    def generate_text(length):
        return " ".join(
            ["the", *rng.choices(words, [1 / n for n in range(1, 61)], k=length)]
        )

    titles = (
        [f"the the w0 w{n} w{n + 1}" for n in range(20, 50)]
        + [generate_text(4) for _ in range(8)]
        + ["the", "the only"]
    )
    videos = [
        {
            "id": f"v{n}",
            "title_raw": generate_text(n % 5),
            "topic": generate_text(n % 11),
        }
        for n in range(1_000)
    ]
    data = tables(
        videos=[*videos, {"id": "single", "title_raw": "the only", "topic": "the"}],
        search_requests=[{"kind": "title", "title": title} for title in titles],
    )
    match_counts = []
    original_matches = keyword_search._matches

    def record_match_count(*args):
        match_counts.append(
            original_matches(*args).filter("term = 'the' AND request_id <= 30").count()
        )
        return original_matches(*args)

    monkeypatch.setattr(keyword_search, "_matches", record_match_count)
    build_term_index(spark, data, output_dir=output_dir, term_buckets=4)
    for input_dirs in (data, [output_dir, data]):
        assert_matches_sql(
            search_videos_text(spark, input_dirs), "search_videos_text", data
        )
    assert match_counts[0] == match_counts[2] == 0 and 0 < match_counts[
        1
    ] == match_counts[3] < 0.05 * 30 * 2 * len(videos)
