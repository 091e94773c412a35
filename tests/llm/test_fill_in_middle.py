from __future__ import annotations

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkreel.llm import jobs
from chalkreel.llm.fill_in_middle import SentinelTokens, fill_in_middle, restore_text
from chalkreel.llm.skip_list import PROMOTION_ODDS, SkipList
from tests.llm.support import documents, generate_text, sha256
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir

PATTERNS = {
    "token": "[A-Za-z]+|[^A-Za-z]",
    "character": "(?s).",
    "line": "[^\n]*\n|[^\n]+",
}
EDGE_CASE_TEXTS = [
    None,
    "",
    "a",
    " ",
    "abc",
    "<P",
    "S>x<M",
    "<<>>",
    "has <M> inside",
    "é😀é\0Zz@[`{",
    "\n\nlast",
    "ab\r\n",
]


def _build_reference_example(doc_id, text, seed=1, unit="token"):
    text = text or ""
    units = re.findall(PATTERNS[unit], text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}")
    draws = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map("".join, (units[:low], units[low:high], units[high:]))
    if draws[3] % 100 < 20:
        return (
            doc_id,
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        doc_id,
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


@given(st.lists(st.integers(1, 9), max_size=300), st.integers(0, 99))
def test_skip_list_returns_correct_offset_for_every_rank(widths, seed):
    offsets = SkipList(np.array(widths, np.int64), seed).offsets(
        np.arange(len(widths) + 1)
    )
    assert offsets.tolist() == [sum(widths[:rank]) for rank in range(len(widths) + 1)]


def test_skip_list_levels_span_full_text_and_height_is_logarithmic():
    widths = np.random.default_rng(0).integers(1, 9, PROMOTION_ODDS**6)
    levels = SkipList(widths).lanes
    assert {(level.units.sum(), level.code_points.sum()) for level in levels} == {
        (len(widths) + 1, widths.sum())
    }
    assert 5 <= len(levels) <= 8


def test_report_on_shared_documents_matches_python_reference(spark):
    table = pq.read_table(
        f"{get_shared_tables_dir('sf0.01')}/documents.parquet"
    ).to_pydict()
    expected = [
        (*example[:5], sha256(example[5]), sha256(text))
        for text, example in zip(
            table["text"], map(_build_reference_example, table["doc_id"], table["text"])
        )
    ]
    assert_same_rows(
        rows_of(jobs.infilling_examples(spark, get_shared_tables_dir("sf0.01"))),
        expected,
    )
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("unit", PATTERNS)
def test_edge_case_rows_match_python_reference_and_round_trip(spark, unit):
    rows = [(n - 50, text) for n, text in enumerate(EDGE_CASE_TEXTS * 30)]
    rows += [
        (None, "no id at all"),
        (7, "twice"),
        (7, "twice"),
        (2**63 - 1, generate_text(300_000, 1)),
        (1, "x" * 10**6),
    ]
    examples = fill_in_middle(documents(spark, rows), seed=5, unit=unit)
    result = rows_of(
        examples.withColumn("again", restore_text(F.col("output"), F.col("form")))
    )
    assert_same_rows(
        result,
        [(*_build_reference_example(n, text, 5, unit), text or "") for n, text in rows],
    )


def test_custom_sentinel_tokens_and_rates(spark):
    sentinels = SentinelTokens("<|before|>", "<|after|>", "<|gap|>")
    rows = [(n, f"<P> is text {n}") for n in range(40)]
    examples = fill_in_middle(
        documents(spark, rows), percent=100, suffix_first_percent=100, markers=sentinels
    )
    restored_col = restore_text(F.col("output"), F.col("form"), sentinels)
    assert (
        rows_of(
            examples.filter(F.col("output").startswith("<|after|>")).select(
                "doc_id", restored_col
            )
        )
        == rows
    )


@pytest.mark.parametrize(
    "markers",
    [("<A>", "<A>", "<B>"), ("##", "<S>", "<M>"), ("ab", "bc", "x"), ("", "a", "b")],
)
def test_rejects_ambiguous_sentinel_tokens(markers):
    with pytest.raises(ValueError, match="overlap"):
        SentinelTokens(*markers).check()


def test_all_null_text_and_empty_input(spark):
    assert rows_of(fill_in_middle(documents(spark, [(1, None)]))) == [
        (1, 0, "plain", None, None, "")
    ]
    assert not fill_in_middle(documents(spark, [])).collect()
