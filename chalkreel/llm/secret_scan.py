"""Detect credentials by matching known patterns and testing other long tokens for randomness.

Short identifiers pass randomness tests far more easily than long ones, so no single threshold suits all lengths.
Each candidate is therefore paired with a *decoy*, a synthetic identifier of the same length built from words in the
same document (Elias and Gygi, "Target-decoy search strategy", 2007). Each length class uses the most lenient
threshold at which the corpus-wide ratio of passing decoys to passing candidates is within the false discovery rate.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import cycle

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chalkreel.llm.randomness import infer_encoding, randomness
from chalkreel.llm.rows import doc_id, make_row_udf, stored, text_bytes
from chalkreel.llm.spans import SPANS_SCHEMA, Span, sort_spans

KINDS = ("assign", "access", "hex", "random")
MIN_LENGTH = 20
# A token's level is -10 log10 of its p-value. Tokens above this level are non-random regardless of the decoys.
MAX_LEVEL = 30

_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.I | re.A,
)
_MIN_ASSIGNED_LENGTH = 12
_LONG_TOKEN_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_KNOWN_SECRET_PATTERNS = {
    "access": re.compile(r"AKIA[A-Z0-9]{14,}"),
    "hex": re.compile(r"[0-9a-f]{16,}"),
}
_LONG_PART_PATTERN = re.compile(rf"[A-Za-z0-9]{{{MIN_LENGTH},}}")
_ORDINARY_WORD_PATTERN = re.compile(r"\b(?:[A-Za-z]{3,12}|[0-9]{1,4})\b")

_SCAN_SCHEMA = f"""struct<
    base_spans: {SPANS_SCHEMA},
    candidates: array<struct<start: int, end: int, length_class: int, level: int, decoy_level: int>>
>"""


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Return each row's ``doc_id``, known-pattern ``base_spans`` and all ``spans``, both sorted by start offset.

    The known patterns are ``assign`` (12 or more characters assigned to a name such as ``password``), ``access`` (an
    access key id) and ``hex`` (16 or more hex digits). Spans from different patterns may overlap. The randomness tests
    add ``random`` tokens of 20 or more characters that overlap none of them; at most about ``false_discovery_rate``
    of these are ordinary identifiers. Duplicate rows each count towards that rate. Use ``spans.redact_spans`` to mask
    the result.

    A null or empty text has no spans, and long texts are scanned in full. Other columns are ignored, and empty input
    returns no rows.
    """
    scans = stored(
        docs.select(
            doc_id(), make_row_udf(_scan, _SCAN_SCHEMA)(text_bytes()).alias("scan")
        ).select("doc_id", "scan.*")
    )
    thresholds = F.lit(
        _compute_thresholds(scans.select(F.inline("candidates")), false_discovery_rate)
    )
    accepted = F.filter(
        "candidates",
        lambda candidate: candidate.level <= thresholds[candidate.length_class],
    )
    random_spans = F.transform(
        accepted,
        lambda span: F.struct(
            F.lit("random").alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    spans = F.array_sort(
        F.concat("base_spans", random_spans),
        lambda left, right: left.start - right.start,
    )
    return scans.select("doc_id", "base_spans", spans.alias("spans"))


def _compute_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> list[int]:
    """Return the highest level classified as a secret for each length class, or -1 if no level qualifies."""
    levels = candidates.selectExpr(
        "length_class", "stack(2, level, false, decoy_level, true) AS (level, is_decoy)"
    )
    grouped = levels.filter(F.col("level") <= MAX_LEVEL).groupBy(
        "length_class", "level"
    )
    running_window = Window.partitionBy("length_class").orderBy("level")
    n_targets, n_decoys = (
        F.sum(F.count_if(F.col("is_decoy") == flag)).over(running_window)
        for flag in (False, True)
    )
    within_fdr = grouped.agg(
        (n_decoys <= false_discovery_rate * n_targets).alias("controlled")
    ).filter("controlled")
    max_levels = dict(within_fdr.groupBy("length_class").agg(F.max("level")).collect())
    return [
        max_levels.get(length_class, -1)
        for length_class in range(_length_class(math.inf) + 1)
    ]


def _length_class(length: float) -> int:
    """Bucket a token length into classes starting at 20, 29, 40, 57, 80 and 114 characters."""
    return int(min(2 * math.log2(length / MIN_LENGTH), 5))


def _scan(data: bytes) -> tuple[list[Span], list[tuple]]:
    text = data.decode(errors="replace")
    base_spans = [
        ("assign", *match.span())
        for match in _ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= _MIN_ASSIGNED_LENGTH
    ]
    long_runs = list(_LONG_TOKEN_PATTERN.finditer(text))
    for kind, pattern in _KNOWN_SECRET_PATTERNS.items():
        base_spans += [
            (kind, *match.span())
            for run in long_runs
            for match in pattern.finditer(text, *run.span())
        ]

    matched_mask = bytearray(len(text))
    for _, start, end in base_spans:
        matched_mask[start:end] = b"\1" * (end - start)
    tokens = [
        (run.span(), run[0].rstrip("="))
        for run in long_runs
        if matched_mask.find(1, *run.span()) < 0
    ]
    tokens = [
        (span, token)
        for span, token in tokens
        if any(map(infer_encoding, _token_variants(token)))
    ]
    words = (
        cycle(_ORDINARY_WORD_PATTERN.findall(text) or ["no", "words"])
        if tokens
        else None
    )
    candidates = [
        (
            *span,
            _length_class(len(token)),
            _non_randomness_level(token),
            _non_randomness_level(_build_decoy(words, len(token))),
        )
        for span, token in tokens
    ]
    return sort_spans(base_spans, KINDS), candidates


def _token_variants(token: str) -> set[str]:
    """Return the token and its long alphanumeric parts, since many keys have a readable prefix such as ``live_``."""
    return (
        {token, *_LONG_PART_PATTERN.findall(token)}
        if len(token) >= MIN_LENGTH
        else set()
    )


def _non_randomness_level(token: str) -> int:
    return int(-10 * math.log10(max(1e-9, *map(randomness, _token_variants(token)))))


def _build_decoy(words: Iterator[str], length: int) -> str:
    decoy = ""
    while len(decoy) < length:
        decoy += next(words).capitalize()
    return decoy[:length]
