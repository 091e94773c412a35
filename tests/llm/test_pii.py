"""All names, addresses and numbers in these tests are synthetic."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chalkreel.llm import jobs
from chalkreel.llm.pii import find_personal_data, train_tagger, sample_training_snippets
from chalkreel.llm.pii_examples import generate_synthetic_examples
from chalkreel.llm.pii_patterns import find_pattern_spans
from chalkreel.llm.skip_chain import Graph, SkipChain
from chalkreel.llm.spans import redact_spans
from chalkreel.llm.tables import read_table
from tests.llm.support import documents, generate_text, sha256
from tests.support import assert_same_rows, rows_of, get_shared_tables_dir


def _find_reference_spans(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value):
        return (
            sum(
                d if n % 2 == 0 else 2 * d - 9 * (d > 4)
                for n, d in enumerate(reversed(extract_digits(value)))
            )
            % 10
            == 0
        )

    patterns = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *m.span())
        for kind, (pattern, is_valid) in patterns.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(read_table(spark, get_shared_tables_dir("sf0.01"), "documents"))


def _extract_tagged_values(tagger, *texts):
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, (_, spans) in zip(texts, tagger.tag(texts))
    ]


@settings(max_examples=1_000)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a_@.+- (é0",
                "b.c",
                "@x.y",
                "1.",
                "255.",
                "256",
                "4111111111111111",
                "555 0100",
            ]
        )
    ).map("".join)
)
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == _find_reference_spans(text)


def test_report_includes_all_pattern_spans_and_rarely_adds_others(spark):
    texts = dict(
        rows_of(
            read_table(spark, get_shared_tables_dir("sf0.01"), "documents"),
            "doc_id",
            "text",
        )
    )
    report = jobs.personal_data(spark, get_shared_tables_dir("sf0.01")).collect()
    docs_with_extra_spans = 0
    for row in report:
        spans = _find_reference_spans(texts[row.doc_id])
        span_strings = [":".join(map(str, span)) for span in spans]
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert row.base_sha256 == sha256(",".join(span_strings)) and set(
            span_strings
        ) <= set(row.spans.split(","))
        docs_with_extra_spans += row.spans != ",".join(span_strings)
    assert len(report) == len(texts) and docs_with_extra_spans <= 0.005 * len(texts)


def test_precision_and_recall_on_held_out_examples(tagger):
    examples = list(
        generate_synthetic_examples(
            [generate_text(30, n) for n in range(500)], 500, seed=99
        )
    )
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    tagged = enumerate(tagger.tag([text for text, _ in examples]))
    predicted = {
        (n, span)
        for n, (pattern_spans, spans) in tagged
        for span in spans
        if span not in pattern_spans
    }
    assert len(expected & predicted) >= 0.85 * max(len(expected), len(predicted))


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "my name is john smith and i live at 12 elm street",
            ["john smith", "12 elm street"],
        ),
        (
            "hi there, my name is priya raman, i ordered a lamp last week",
            ["priya raman"],
        ),
        ("we spoke to dr. okafor who said that it would heal", ["okafor"]),
        ("hola, me llamo lucía ferrer y soy nueva aquí", ["lucía ferrer"]),
        (
            "Maria Lopez <maria.lopez@example.org>",
            ["Maria Lopez", "maria.lopez@example.org"],
        ),
        (
            "Ask Tomas Berg about Oslo. Replies go to tomas.berg@example.org",
            ["Tomas Berg", "tomas.berg@example.org"],
        ),
        (
            "Questions about Open Office go to help.desk@example.org",
            ["help.desk@example.org"],
        ),
        ("my name is not on the list, so please contact the office", []),
        ("the letter was written by hand and i live at home", []),
        ("The river runs from Lake Geneva to the sea.", []),
    ],
)
def test_tags_hand_written_sentences(tagger, text, expected):
    assert [value for _, value in _extract_tagged_values(tagger, text)[0]] == expected


def test_labels_propagate_to_distant_mentions_only_within_same_document(tagger):
    continuation = f"{generate_text(500, 1)} in Lisbon, and Quiroga left. Then QUIROGA wrote to Quíroga from Lisbon."
    with_context, without_context = _extract_tagged_values(
        tagger, f"Yesterday Dr. Marta Quiroga came. {continuation}", continuation
    )
    assert with_context == [
        ("name", name) for name in ("Marta Quiroga", "Quiroga", "QUIROGA", "Quíroga")
    ]
    assert without_context == []
    assert _extract_tagged_values(
        tagger, f"ring +1 (509) 555-0173 {generate_text(200, 2)} or 555-0173 today"
    ) == [[("phone", "+1 (509) 555-0173"), ("local_phone", "555-0173")]]


def test_tagger_trains_on_corpus_with_only_long_lines(spark):
    lines = [
        ". ".join(generate_text(12, 100 * n + k).capitalize() for k in range(60))
        for n in range(20)
    ] + ["x" * 2_000]
    docs = documents(spark, enumerate(lines))
    snippets = sample_training_snippets(docs, 1_000)
    assert (
        sorted("".join(snippets)) == sorted("".join(lines))
        and max(map(len, snippets)) == 600
    )
    assert _extract_tagged_values(
        train_tagger(docs), f"{lines[0]} with Dr. Marta Quiroga today"
    ) == [[("name", "Marta Quiroga")]]


def test_repetition_alone_does_not_trigger_tagging(tagger):
    repeated_text = " and then Anabel went home." * 40
    assert [
        len(spans)
        for spans in _extract_tagged_values(
            tagger, f"Dear Anabel, hello{repeated_text}", repeated_text
        )
    ] == [41, 0]


def test_message_passing_is_exact_on_a_tree():
    rng = np.random.default_rng(0)
    pair_weights = rng.normal(size=(2, 3, 3))
    pair_weights[1] += pair_weights[1].T.copy()
    model = SkipChain(rng.normal(size=(3, 4)), pair_weights)
    exact_marginals = np.zeros((3, 4))
    for labels in product(range(3), repeat=4):
        a, b, c, d = labels
        exact_marginals[labels, range(4)] += np.exp(
            model.weights[labels, range(4)].sum()
            + pair_weights[0, a, b]
            + pair_weights[0, c, d]
            + pair_weights[1, b, d]
        )
    graph = Graph(
        np.arange(4)[None],
        chained=np.array([0, 2]),
        mentions=np.array([1, 3]),
        words=np.array([0, 0]),
    )
    assert model.beliefs(graph) == pytest.approx(
        exact_marginals / exact_marginals.sum(axis=0)
    )


def test_edge_case_rows_are_tagged_and_redacted(spark, tagger):
    long_text = f"{'a' * 500_000} {'1' * 100_000} {generate_text(100_000, 3)} "
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text}😀 x@y.org"),
        (4, "at 10.0.0.1@y.org now"),
        (5, "..."),
    ]
    docs = documents(spark, [*rows, (None, "1.1.1.1"), (None, "1.1.1.1")])
    pii_df = find_personal_data(docs, tagger).cache()
    assert rows_of(pii_df.filter("doc_id IS NULL"), "spans") == [([("ip", 0, 7)],)] * 2
    redacted_df = pii_df.join(docs.select("doc_id", "text"), "doc_id").select(
        "doc_id", redact_spans(F.col("text"), F.col("spans"))
    )
    assert_same_rows(
        rows_of(redacted_df),
        [
            (1, None),
            (2, ""),
            (3, f"{long_text}😀 [EMAIL]"),
            (4, "at [EMAIL] now"),
            (5, "..."),
        ],
    )


def test_empty_input(spark):
    assert not find_personal_data(documents(spark, [])).collect()
