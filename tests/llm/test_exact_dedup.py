from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from chalkreel.llm import jobs
from chalkreel.llm.exact_dedup import (
    build_directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.support import assert_matches_sql, documents, generate_text, sha256
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir

LONG_TEXT = generate_text(200_000, 0)
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (3, "a"),
    (None, "a"),
    (None, "b"),
    (4, "A"),
    (5, "a "),
    (-6, LONG_TEXT),
    (-7, LONG_TEXT),
    (8, LONG_TEXT + "."),
]


def test_duplicate_groups_match_reference_sql(spark):
    assert_matches_sql(
        jobs.exact_duplicates(spark, get_shared_tables_dir("sf0.01")),
        "exact_duplicates",
        get_shared_tables_dir("sf0.01"),
    )


def test_edge_case_rows(spark):
    expected = [
        (2, 2, False),
        (2, 2, True),
        (3, 3, True),
        (3, 3, False),
        (3, 3, False),
        (None, 1, True),
    ]
    expected += [
        (4, 1, True),
        (5, 1, True),
        (-6, 2, True),
        (-6, 2, False),
        (8, 1, True),
    ]
    assert_same_rows(
        rows_of(find_exact_duplicates(documents(spark, EDGE_CASE_ROWS))),
        [
            (doc_id, *group, sha256(text))
            for (doc_id, text), group in zip(EDGE_CASE_ROWS, expected)
        ],
    )


@pytest.mark.parametrize("hasher", [F.xxhash64, lambda text: F.length(text) % 2])
def test_handles_hot_key_and_hash_collisions_across_overflow_pages(spark, hasher):
    rows = [(n, "hot" if n % 3 == 0 else f"text {n % 50}") for n in range(300)]
    groups = {
        text: [n for n, other_text in rows if other_text == text] for _, text in rows
    }
    result = find_exact_duplicates(
        documents(spark, rows), bucket_bytes=8_000, hasher=hasher
    )
    assert rows_of(result) == [
        (n, max(groups[t]), len(groups[t]), n == max(groups[t]), sha256(t))
        for n, t in rows
    ]


def test_directory_doubles_only_when_buckets_exceed_capacity():
    directory = build_directory(
        np.array([1, 1, 1, 1, 3, 4, 25, 2]), capacity=10
    ).to_pydict()
    assert directory["local_depth"] == [1, 1, 1, 1, 2, 2, 3, 3]
    assert directory["bucket"] == [0, 0, 0, 0, 1, 1, 2, 3]
    assert directory["pages"] == [1, 1, 1, 1, 1, 1, 3, 1]
    assert directory["first_page"] == [0, 0, 0, 0, 1, 1, 2, 5]
    assert len(build_directory(np.ones(8), capacity=10)) == 1


def test_deduplication_keeps_one_complete_row_per_text(spark):
    docs = documents(spark, [*EDGE_CASE_ROWS, (9, None)])
    deduped_df = drop_exact_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        rows_of(deduped_df, "doc_id", "text"),
        [(9, None), (3, "a"), *EDGE_CASE_ROWS[5:9], EDGE_CASE_ROWS[10]],
    )
    assert rows_of(deduped_df.drop("doc_id", "text").distinct()) == rows_of(
        docs.drop("doc_id", "text").distinct()
    )


def test_empty_input(spark):
    assert not find_exact_duplicates(documents(spark, [])).collect()
