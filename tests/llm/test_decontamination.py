from __future__ import annotations

import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkreel.llm import jobs
from chalkreel.llm.decontamination import find_benchmark_overlap, decontaminate
from chalkreel.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import ascii_lower, assert_matches_sql, documents, generate_text
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir

# Synthetic benchmark item.
QUESTION = (
    "Which river, née Rhenus, flows through six countries before it reaches the sea?"
)
WORD_LIST_STRATEGY = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=12)


def _brute_force_contamination(text, items, window):
    def tokenize(raw_text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    doc_words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in ((item_id, tokenize(item)) for item_id, item in items):
        size = min(window, len(item_words))
        windows = [
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
            if size
        ]
        for start in (
            start
            for start in range(len(doc_words))
            if doc_words[start : start + size] in windows
        ):
            matched_positions.update(range(start, start + size))
            matched_ids.add(str(item_id))
    return len(doc_words), len(matched_positions), sorted(matched_ids)


def test_contamination_matches_reference_sql(spark):
    result = jobs.benchmark_contamination(spark, get_shared_tables_dir("sf0.01"))
    assert_matches_sql(
        result, "benchmark_contamination", get_shared_tables_dir("sf0.01")
    )


@given(st.lists(WORD_LIST_STRATEGY, max_size=5), WORD_LIST_STRATEGY, st.integers(1, 5))
def test_automaton_finds_longest_matches_and_items_containing_each_window(
    items, text, window
):
    automaton = SuffixAutomaton(items, window)
    joined = [b"".join(item) for item in items]
    for end, (state, length) in enumerate(automaton.matches(text), 1):
        prefix = b"".join(text[:end])
        assert length == max(
            [
                size
                for size in range(1, end + 1)
                if any(prefix[-size:] in item for item in joined)
            ],
            default=0,
        )
        matches = {
            (size, item)
            for window_state, size in automaton.windows(state, length)
            for item in automaton.holders(window_state)
        }
        sizes = [(min(window, len(item)), n) for n, item in enumerate(joined)]
        assert matches == {
            (size, n)
            for size, n in sizes
            if 0 < size <= end and prefix[-size:] in joined[n]
        }


@pytest.mark.parametrize("shard_bytes", [1 << 20, 150])
def test_short_and_overlapping_items_match_brute_force_across_shard_sizes(
    spark, shard_bytes
):
    rng = random.Random(0)

    def generate_random_text(length):
        return "".join(
            rng.choice(["a", "B", "é", "7"]) + rng.choice([" ", "-", ",\n"])
            for _ in range(length)
        )

    items = [
        (n, generate_random_text(length))
        for n, length in enumerate([0, 2, 3, 5, 6, 7, 9, 20, 30, 30, 40])
    ]
    rows = [(n, generate_random_text(n)) for n in range(120)]
    result = find_benchmark_overlap(
        documents(spark, rows), documents(spark, items * 2, "item_id"), 6, shard_bytes
    )
    assert rows_of(result, "doc_id", "n_words", "n_hit", "item_ids") == [
        (doc_id, *_brute_force_contamination(text, items, 6)) for doc_id, text in rows
    ]


def test_removes_contaminated_spans_and_drops_documents_above_max_coverage(spark):
    long_text = generate_text(200_000, 1)
    items = documents(spark, [(None, QUESTION), (2, None), (3, "?!")], "item_id")
    rows = [
        (1, f"{long_text} «{QUESTION}"),
        (2, f"So: {QUESTION}"),
        (3, None),
        (4, ""),
        (None, "clean"),
        (None, "clean"),
    ]
    docs = documents(spark, rows)
    overlap = {row.doc_id: row for row in find_benchmark_overlap(docs, items).collect()}
    assert overlap[1][1:] == (
        200_013,
        12,
        12,
        [""],
        [(len(long_text) + 8, len(rows[0][1]) - 1)],
    )
    assert overlap[3][1:] == (0, 0, 0, [], [])

    cleaned_df = decontaminate(docs, items)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        rows_of(cleaned_df, "doc_id", "text"),
        [(1, f"{long_text} «Which […]?"), *rows[2:]],
    )
    assert_same_rows(
        rows_of(decontaminate(docs, items, max_coverage=0), "doc_id", "text"), rows[2:]
    )


def test_empty_tables(spark):
    assert not find_benchmark_overlap(
        documents(spark, []), documents(spark, [(1, QUESTION)], "item_id")
    ).collect()
    result = find_benchmark_overlap(
        documents(spark, [(1, QUESTION)]), documents(spark, [], "item_id")
    )
    assert rows_of(result) == [(1, 13, 0, 0, [], [])]
