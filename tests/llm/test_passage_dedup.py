from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import accumulate, groupby, pairwise

import pyarrow.parquet as pq

from chalkreel.llm import jobs
from chalkreel.llm.banding import UNIT_WEIGHT
from chalkreel.llm.passage_dedup import remove_repeated_passages
from chalkreel.llm.repeats import find_duplicate_keys
from tests.llm.support import (
    ascii_lower,
    classes,
    documents,
    edited,
    generate_text,
    shingles,
)
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir

COLUMNS = ("doc_id", "text", "changed", "n_removed_words", "spans")


def _extract_passages(text, tokens, min_words):
    """Yield ``(blocking_key, start, stop)`` word ranges. Only passages with the same key can match."""
    bounds = sorted(
        {0, *accumulate(len(line.encode().split()) for line in text.split("\n"))}
    )
    yield from ((None, *line) for line in pairwise(bounds))
    for is_short, lines in groupby(
        pairwise(bounds), lambda line: line[1] - line[0] < min_words
    ):
        run_bounds = sorted({bound for line in lines for bound in line})
        if is_short and run_bounds[-1] - run_bounds[0] >= min_words:
            yield None, run_bounds[0], run_bounds[-1]
            for offset in run_bounds:
                if stops := [stop for stop in run_bounds if stop - offset >= min_words]:
                    yield ("from", *tokens[offset : offset + 5]), offset, min(stops)
                if starts := [
                    start for start in run_bounds if offset - start >= min_words
                ]:
                    yield ("to", *tokens[offset - 5 : offset]), max(starts), offset


def _brute_force_passage_dedup(rows, min_words=50):
    words = {
        doc_id: list(re.finditer(r"[^\x20\x09-\x0D]+", ascii_lower(text)))
        for doc_id, text in rows
    }
    removed = defaultdict(set)
    matched = defaultdict(set)
    first_doc_by_window = {}
    passages = defaultdict(dict)
    for doc_id, text in sorted(rows):
        tokens = [word[0] for word in words[doc_id]]
        for start in range(len(tokens) - min_words + 1):
            if (
                first_doc_by_window.setdefault(
                    " ".join(tokens[start : start + min_words]), doc_id
                )
                < doc_id
            ):
                removed[doc_id].update(range(start, start + min_words))
        for blocking_key, first, stop in _extract_passages(text, tokens, min_words):
            passages[blocking_key][doc_id, first, stop] = shingles(
                " ".join(tokens[first:stop])
            )
    for candidates in passages.values():
        for (doc_id, first, stop), members in classes(candidates, "0.8").items():
            if min(members)[0] < doc_id:
                matched[doc_id].update(range(first, stop))
    for doc_id, positions in matched.items():
        for start in positions:
            if positions.issuperset(window := range(start, start + min_words)):
                removed[doc_id].update(window)

    for doc_id, text in sorted(rows):
        removed_runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(words[doc_id])), removed[doc_id].__contains__
            )
            if is_removed
        ]
        spans = [
            (words[doc_id][run[0]].start(), words[doc_id][run[-1]].end())
            for run in removed_runs
        ]
        for start, end in reversed(spans):
            text = text[:start] + text[end:]
        yield doc_id, text, bool(spans), len(removed[doc_id]), spans


def test_shared_documents_match_brute_force(spark):
    table = pq.read_table(
        f"{get_shared_tables_dir('sf0.001')}/documents.parquet"
    ).to_pydict()
    result = rows_of(
        jobs.repeated_passages(spark, get_shared_tables_dir("sf0.001")), *COLUMNS
    )
    assert result == list(
        _brute_force_passage_dedup(list(zip(table["doc_id"], table["text"])))
    )
    assert 0 < sum(changed for _, _, changed, _, _ in result) < len(result) / 2


def test_removes_near_and_exact_duplicate_passages_but_keeps_short_repeats(spark):
    paragraph = generate_text(90, 1).split()
    passage = generate_text(50, 2)
    short_text = generate_text(49, 3)
    variants = [
        " ".join([*paragraph[:45], f"word{n}", *paragraph[46:]]) for n in range(30)
    ]
    rows = [
        (n, f"{generate_text(20, 10 + n)}\n{text}\n{short_text} end{n}")
        for n, text in enumerate(variants)
    ]
    # Document 40 has all but one word of the passage, so it shares the anchor but no complete window.
    rows += [
        (
            40,
            f"{generate_text(30, 50)} {' '.join(passage.split()[:49])} {generate_text(30, 51)}",
        )
    ]
    rows += [
        (n, f"{generate_text(300, 100 + n)} {passage} {generate_text(300, 200 + n)}")
        for n in range(41, 45)
    ]
    rows += [
        (45, passage.replace(" ", "\n").replace("k", "K")),
        (46, f"{generate_text(60, 4)}\n{generate_text(60, 4)}"),
    ]
    result = remove_repeated_passages(
        documents(spark, rows), block_weight=8 * UNIT_WEIGHT
    ).collect()
    assert sorted(row[:5] for row in result) == list(_brute_force_passage_dedup(rows))
    assert {row.doc_id for row in result if not row.changed} == {0, 40, 41, 46}
    assert {row.doc_id: row.source_ids for row in result}[45] == [41]


def test_removes_near_duplicate_runs_of_short_lines_and_preserves_surrounding_text(
    spark,
):
    def generate_lines(word_count, seed, per_line, edits=()):
        words = [
            f"edit{n}" if n in edits else word
            for n, word in enumerate(generate_text(word_count, seed).split())
        ]
        return "\n".join(
            " ".join(words[start : start + per_line])
            for start in range(0, word_count, per_line)
        )

    before = generate_text(30, 1)
    after = generate_text(30, 2)
    cases = [
        # These match only as a whole passage, only in runs of lines, and only line by line, respectively.
        (generate_lines(96, 3, 32), generate_lines(96, 3, 32, {40, 55}), ""),
        (
            generate_lines(120, 4, 10),
            f"{before}\n{generate_lines(120, 4, 10, {35, 85})}\n{after}",
            f"{before}\n\n{after}",
        ),
        (generate_lines(62, 5, 20), generate_lines(62, 5, 20, {19, 39, 59}), ""),
        # One word below the minimum passage length.
        (
            generate_lines(49, 6, 7),
            f"{generate_lines(49, 6, 7)}\n{generate_text(30, 7)}",
            f"{generate_lines(49, 6, 7)}\n{generate_text(30, 7)}",
        ),
    ]
    rows = list(
        enumerate(
            text for original, duplicate, _ in cases for text in (original, duplicate)
        )
    )
    rows += [(20, generate_lines(60, 8, 2)), (21, generate_lines(200, 8, 2))]
    result = rows_of(remove_repeated_passages(documents(spark, rows)), *COLUMNS)
    cleaned_texts = {doc_id: text for doc_id, text, *_ in result}
    for n, (original, _, expected) in enumerate(cases):
        assert (cleaned_texts[2 * n], cleaned_texts[2 * n + 1]) == (original, expected)
    assert cleaned_texts[21].split()[-135:] == generate_text(200, 8).split()[65:]
    assert sorted(result) == list(_brute_force_passage_dedup(rows))


def test_recall_on_injected_near_duplicate_passages(spark):
    """Measure recall by whole-passage similarity, regardless of segmentation, with random edits and line lengths."""
    rng = random.Random(0)
    rows = []
    injected_counts = {}
    while len(injected_counts) < 150:
        seed = 10 * len(rows)
        original = generate_text(rng.randint(60, 300), 10 * len(rows) + 1)
        duplicate = edited(
            original,
            rng.randint(1, 1 + len(original.split()) // 45),
            rng.randrange(10**6),
        )
        if len(shingles(original) & shingles(duplicate)) >= 0.8 * len(
            shingles(original) | shingles(duplicate)
        ):
            separators = rng.choices(" \n", [rng.choice([8, 25, 80]), 1], k=300)
            for n, text in enumerate((original, duplicate)):
                lines = "".join(map("".join, zip(text.split(), separators)))
                rows.append(
                    (
                        len(rows),
                        f"{generate_text(40, seed + 2 + n)}\n{lines}\n{generate_text(70, seed + 4 + n)}",
                    )
                )
            injected_counts[len(rows) - 1] = len(duplicate.split())
    removed_counts = dict(
        rows_of(
            remove_repeated_passages(documents(spark, rows)),
            "doc_id",
            "n_removed_words",
        )
    )
    assert all(
        count <= injected_counts.get(doc_id, 0)
        for doc_id, count in removed_counts.items()
    )
    assert sum(map(bool, removed_counts.values())) >= 0.98 * len(injected_counts)
    assert sum(removed_counts.values()) >= 0.9 * sum(injected_counts.values())


def test_finds_duplicate_keys_within_and_across_batches_and_ranges(spark):
    keys_df = spark.range(0, 3_000, 1, 5).selectExpr(
        "transform(array(id % 2900, -1), n -> xxhash64(n)) AS keys"
    )
    expected = spark.range(-1, 100).selectExpr("xxhash64(id)")
    assert rows_of(
        find_duplicate_keys(keys_df.union(spark.sql("VALUES (array()), (NULL)")), 100)
    ) == rows_of(expected)


def test_edge_case_rows(spark):
    long_text = generate_text(120_000, 5)
    passage = generate_text(60, 6)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"start\n{long_text}"),
        (5, passage),
        (5, passage),
        (None, passage),
    ]
    rows += [(6, passage), (6, passage), (6, "same id, other text")]
    expected_texts = [
        None,
        "",
        long_text,
        "start\n",
        passage,
        passage,
        passage,
        "",
        "",
        "same id, other text",
    ]
    result = remove_repeated_passages(documents(spark, rows))
    assert_same_rows(
        rows_of(result, "doc_id", "text"),
        [(n, text) for (n, _), text in zip(rows, expected_texts)],
    )


def test_blank_or_short_text_and_empty_input(spark):
    rows = [(1, None), (2, " \n"), (3, "two words")]
    assert (
        rows_of(remove_repeated_passages(documents(spark, rows)), "doc_id", "text")
        == rows
    )
    assert not remove_repeated_passages(documents(spark, [])).collect()
