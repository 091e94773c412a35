from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from chalkreel.llm import hyperminhash, jobs
from chalkreel.llm.banding import UNIT_WEIGHT, BandingScheme, CandidateBuckets
from chalkreel.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from chalkreel.llm.prefix_filter import find_candidate_groups
from chalkreel.llm.words import Words, distinct, shingle_set
from tests.llm.support import (
    assert_matches_sql,
    classes,
    documents,
    edited,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir


def _brute_force_near_dedup(rows, threshold):
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in rows}
    return sorted(
        (n, len(shingles_by_id[n]), min(members), n == min(members))
        for n, members in classes(shingles_by_id, threshold).items()
    )


def test_components_match_reference_sql(spark):
    assert_matches_sql(
        jobs.near_duplicates(spark, get_shared_tables_dir("sf0.01")),
        "near_duplicates",
        get_shared_tables_dir("sf0.01"),
    )


def test_finds_all_matches_when_buckets_exceed_block_size(spark):
    """Variants of one text share LSH buckets, but each meets the similarity threshold only with its own copies."""
    variants = [edited(generate_text(200, 1), 3, seed) for seed in range(25)]
    texts = [
        edited(variant, edits, 100 + n)
        for n, variant in enumerate(variants)
        for edits in (0, 1, 3)
    ]
    rows = list(
        enumerate(
            [*texts, *(edited(generate_text(200, 1), 1, 500 + n) for n in range(40))]
        )
    )
    result = find_near_duplicates(
        documents(spark, rows), 0.85, block_weight=12 * UNIT_WEIGHT
    )
    assert rows_of(result) == _brute_force_near_dedup(rows, "0.85")


def test_shared_boilerplate_does_not_inflate_tile_row_count(spark, monkeypatch):
    """Any two pages have a Jaccard similarity of 0.77 and share buckets; only every tenth has a near duplicate."""
    pages = [f"{generate_text(200, 0)} {generate_text(30, n)}" for n in range(1, 401)]
    rows = list(enumerate(pages + [f"{page} more" for page in pages[::10]]))
    tile_row_counts = []
    cross_tiles = CandidateBuckets._cross_tiles

    def spy_cross_tiles(*args):
        tile_row_counts.append((tiles := cross_tiles(*args)).count())
        return tiles

    monkeypatch.setattr(CandidateBuckets, "_cross_tiles", spy_cross_tiles)
    result = find_near_duplicates(
        documents(spark, rows), 0.85, block_weight=8 * UNIT_WEIGHT
    )
    assert rows_of(result) == _brute_force_near_dedup(rows, "0.85")
    assert sum(tile_row_counts) < 5 * len(rows)


def test_prefix_filter_keeps_similar_texts_in_same_candidate_group(spark):
    words = generate_text(400, 5).split()
    texts = [
        " ".join(words[start : start + size])
        for start, size in [(0, 104), (0, 84), (150, 94), (160, 94)]
    ]
    texts += [
        f"{generate_text(100, 6)} {generate_text(n % 40, n)}" for n in range(10, 70)
    ] + ["one", "ONE", "one two"]
    units = documents(spark, enumerate(texts)).selectExpr(
        "doc_id AS unit", "binary(text) AS text"
    )
    group_by_unit = dict(rows_of(find_candidate_groups(units, 0.8, 5)))
    clusters = [
        members
        for members in classes(dict(enumerate(map(shingles, texts))), "0.8").values()
        if len(members) > 1
    ]
    assert (
        {0, 1} in clusters
        and {2, 3} in clusters
        and all(len({group_by_unit[n] for n in members}) == 1 for members in clusters)
    )
    assert (
        len(set(group_by_unit.values())) == 4 and len(group_by_unit) < len(texts) - 10
    )


def test_threshold_is_exact_and_clustering_is_transitive(spark):
    words = generate_text(204, 2).split()
    other_words = generate_text(104, 3).split()
    rows = [
        (1, " ".join(words[:104])),
        (2, " ".join(words[:89])),
        (3, " ".join(other_words)),
        (4, " ".join(other_words[:88])),
    ]
    rows += [
        (20 - step, " ".join(words[8 * step : 8 * step + 104])) for step in range(1, 12)
    ]
    result = rows_of(find_near_duplicates(documents(spark, rows), 0.85))
    assert result == _brute_force_near_dedup(rows, "0.85")
    assert [doc_id for doc_id, _, _, is_kept in result if is_kept] == [1, 3, 4]


def test_edge_case_rows(spark):
    long_text = generate_text(150_000, 4)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One two"),
        (5, "one\tTWO"),
        (5, "one\tTWO"),
        (None, "one two"),
    ]
    rows += [
        (6, "É"),
        (7, "é"),
        (None, "alone"),
        (8, long_text),
        (9, edited(long_text, 100, 0)),
        (9, "same id, other text"),
    ]
    docs = documents(spark, rows)
    components = [1, 2, 3, 4, 4, 4, 4, 6, 7, None, 8, 8, 9]
    expected = [
        (n, len(shingles(text)), component, n == component)
        for (n, text), component in zip(rows, components)
    ]
    assert_same_rows(rows_of(find_near_duplicates(docs)), expected)
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(
        rows_of(deduped_df, "doc_id", "text"),
        [row for row, component in zip(rows, components) if row[0] == component],
    )


def test_empty_input(spark):
    assert not find_near_duplicates(documents(spark, [])).collect()


@given(
    st.lists(
        st.sampled_from(["a", "B", "b", "\0", "é", " ", "\n", "abcdefgh", "\x1c"]),
        max_size=60,
    ).map("".join)
)
def test_hashed_shingle_count_matches_exact_count(text):
    words = Words(text.encode())
    hashes = distinct(words.shingles(min(5, len(words)))) if words else []
    assert len(hashes) == len(shingle_set(text.encode(), 5)) == len(shingles(text))


@pytest.mark.parametrize("size", [20, 400, 50_000])
@pytest.mark.parametrize("similarity", [0.0, 0.5, 0.9])
def test_corrected_jaccard_estimate_is_unbiased(size, similarity):
    rng, estimates = np.random.default_rng(size), []
    set_size = round(size * (1 + similarity) / 2)
    for _ in range(200):
        union = rng.integers(1 << 64, size=size, dtype=np.uint64)
        left_sketch, right_sketch = (
            hyperminhash.compute_registers(np.sort(subset))
            for subset in (union[:set_size], union[-set_size:])
        )
        estimates.append(
            hyperminhash.estimate_jaccard(
                left_sketch, set_size, right_sketch[None], np.array([set_size])
            )[0]
        )
    assert np.mean(estimates) == pytest.approx(
        similarity, abs=0.008 if similarity else 0.00015
    )


def test_bands_are_tuned_to_target_recall():
    bands = BandingScheme(0.85, 256, 1e-6)
    assert (bands.count, bands.rows) == (36, 7)
    with pytest.raises(ValueError):
        BandingScheme(0.01, 16, 1e-6)
