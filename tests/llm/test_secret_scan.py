"""All credentials in these tests are synthetic; most come from a seeded random generator."""

from __future__ import annotations

import math
import random
import re
import string

import pytest

from chalkreel.llm import jobs
from chalkreel.llm.randomness import (
    ENCODINGS,
    run_randomness_tests,
    infer_encoding,
    randomness,
)
from chalkreel.llm.secret_scan import MAX_LEVEL, find_secrets
from tests.llm.support import documents, generate_text, sha256
from tests.support import assert_same_rows, rows_of

NOUNS = "get set user name index file path node list item count view form data text page link tag key map".split()


def _generate_random_key(length, seed, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def _find_reference_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(spans, key=lambda span: span[1])


def test_report_includes_all_regex_match_spans(spark, tmp_path):
    fragments = [
        "Token",
        "API_key",
        "ſecret",
        "passwd",
        " = ",
        ":",
        '"',
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "😀",
        " ",
        "-",
        ".",
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, [1] * 8 + [5, 5] + [1] * 4, k=30))
        for _ in range(1_000)
    ]
    documents(spark, enumerate(texts)).write.parquet(f"{tmp_path}/documents.parquet")
    report = jobs.leaked_secrets(spark, str(tmp_path)).collect()
    for row in report:
        spans = _find_reference_spans(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == sha256(",".join(serialized_spans))
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("random")
        ] == serialized_spans
    assert len(report) == len(texts) and all(
        any(row[column] for row in report) for column in (1, 2, 3)
    )


def test_detects_keys_among_identifiers_at_target_false_discovery_rate(spark):
    rng = random.Random(1)
    lengths = (20, 24, 32, 40, 64)
    keys = [_generate_random_key(lengths[n % 5], n) for n in range(200)]
    identifiers = [
        "".join(word.capitalize() for word in rng.sample(NOUNS, 18))[: lengths[n % 5]]
        for n in range(4_000)
    ]
    rows = [
        (n, f"{token} {' '.join(rng.sample(NOUNS, 18))}")
        for n, token in enumerate([*keys, *identifiers])
    ]
    detections = dict(
        rows_of(
            find_secrets(documents(spark, rows)).filter("size(spans) > 0"),
            "doc_id",
            "spans",
        )
    )
    assert all(
        spans == [("random", 0, lengths[doc_id % 5])]
        for doc_id, spans in detections.items()
    )
    true_positives = sum(doc_id < len(keys) for doc_id in detections)
    assert true_positives >= 0.85 * len(keys) and true_positives >= 0.92 * len(
        detections
    )
    # A single fixed threshold would produce far more false positives.
    assert sum(randomness(identifier) >= 0.001 for identifier in identifiers) > 5 * (
        len(detections) - true_positives
    )


def test_thresholds_match_brute_force_search(spark):
    def compute_level(token):
        return int(-10 * math.log10(max(1e-9, randomness(token))))

    def build_identifier(words, length):
        return "".join(map(str.capitalize, words * 3))[:length]

    rng, texts, expected = random.Random(2), [], []
    for length in (20, 30, 45, 120):
        levels, decoys = {}, []
        for n in range(len(texts), len(texts) + 300):
            token = (
                build_identifier(rng.sample(NOUNS, 18), length)
                if n % 6
                else _generate_random_key(length, n)
            )
            texts.append(" ".join([token, *(words := rng.sample(NOUNS, 18))]))
            levels[n] = compute_level(token)
            decoys.append(compute_level(build_identifier(words, length)))
        valid_cutoffs = [
            cutoff
            for cutoff in {*levels.values(), *decoys}
            if cutoff <= MAX_LEVEL
            and sum(d <= cutoff for d in decoys)
            <= 0.1 * sum(t <= cutoff for t in levels.values())
        ]
        expected += [
            (n,)
            for n, level in levels.items()
            if level <= max(valid_cutoffs, default=-1)
        ]
    flagged_df = find_secrets(documents(spark, enumerate(texts)), 0.1).filter(
        "size(spans) > 0"
    )
    assert expected and rows_of(flagged_df, "doc_id") == expected


@pytest.mark.parametrize("encoding", ENCODINGS)
def test_random_keys_pass_randomness_tests_in_every_encoding(encoding):
    alphabet = "".join(ENCODINGS[encoding])
    assert infer_encoding(alphabet) == encoding
    assert (
        sum(
            randomness(_generate_random_key(32, seed, alphabet)) >= 0.001
            for seed in range(300)
        )
        >= 290
    )


@pytest.mark.parametrize(
    ("token", "test"),
    [
        ("A1zA1zA1zA1zA1zA1zA1zA1z", "symbol uniformity"),
        ("Thequickbrownfoxjumpsvlazydg1", "class uniformity"),
        ("0z1y2x3w4v5u6t7s8r9qApBoCnDm", "runs"),
        (
            string.digits + string.ascii_uppercase + string.ascii_lowercase,
            "serial correlation",
        ),
    ],
)
def test_each_randomness_test_rejects_its_target_pattern(token, test):
    assert run_randomness_tests(token, "base62")[test] < 0.001


def test_handles_edge_case_rows(spark):
    prefix = f"{'z' * 500_000} {generate_text(100_000, 1)} "
    key = f"live_{_generate_random_key(40, 2)}"
    rows = [
        (1, None),
        (2, ""),
        (3, prefix + key),
        (None, f"é {key}"),
        (None, f"é {key}"),
    ]
    expected = [
        [],
        [],
        [("random", len(prefix), len(prefix) + 45)],
        [("random", 2, 47)],
        [("random", 2, 47)],
    ]
    assert_same_rows(
        rows_of(find_secrets(documents(spark, rows))),
        [(n, [], spans) for (n, _), spans in zip(rows, expected)],
    )
    assert not find_secrets(documents(spark, [])).collect()
