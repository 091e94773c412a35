"""Utilities for labelled text spans. Offsets are zero-based code point indices, and ends are exclusive."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkreel.llm.rows import make_row_udf

Span = tuple[str, int, int]
SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"


def sort_spans(spans: Iterable[Span], kinds: Sequence[str]) -> list[Span]:
    """Sort spans by start offset, then by the position of their kind in ``kinds``."""
    return sorted(spans, key=lambda span: (span[1], kinds.index(span[0])))


def code_points(text: bytes, byte_offsets: np.ndarray) -> list[int]:
    """Convert byte offsets in UTF-8 text to code point offsets."""
    continuation_offsets = (np.frombuffer(text, np.uint8) >> 6 == 2).nonzero()[0]
    return (byte_offsets - continuation_offsets.searchsorted(byte_offsets)).tolist()


def replace_byte_ranges(
    text: bytes, starts: np.ndarray, ends: np.ndarray, replacement: bytes = b""
) -> bytes:
    """Replace each byte range in ``text`` with ``replacement``. Ranges must be sorted and disjoint."""
    return replacement.join(
        text[start:end] for start, end in zip([0, *ends], [*starts, len(text)])
    )


def listed(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlapping spans share one placeholder."""
    has_spans = F.size(spans) > 0
    return F.when(
        has_spans,
        make_row_udf(_redact, "string")(F.when(has_spans, text.cast("binary")), spans),
    ).otherwise(text)


def _redact(data: bytes | None, spans: list[dict]) -> str | None:
    if data is None:
        return None
    text = data.decode(errors="replace")
    parts = []
    cursor = 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
