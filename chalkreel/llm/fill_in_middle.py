"""Fill-in-the-middle (FIM) transformation for training autoregressive models to infill (Bavarian et al., 2022).

Each text is split at two unit boundaries and its middle is moved to the end. All random choices derive from a hash
of the document id, so task retries are deterministic. A skip list converts the split points from unit indices to
code point offsets, and Spark string functions do the splitting. There is no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.llm.rows import doc_id, iter_concatenated_chunks, text_or_empty
from chalkreel.llm.skip_list import SkipList

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"

_DRAW_DIGITS = 8
_SPLIT_FIELDS = ("n", "prefix_chars", "middle_chars")


class SentinelTokens(NamedTuple):
    """The markers that precede the prefix, suffix and middle."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Reject ambiguous markers, where one contains another or a marker's end overlaps any marker's start."""
        nested = any(marker in other for marker, other in permutations(self, 2))
        overlapping = any(
            other.startswith(marker[start:])
            for marker, other in product(self, repeat=2)
            for start in range(1, len(marker))
        )
        if nested or overlapping:
            raise ValueError(
                f"The markers {tuple(self)} can overlap, so an output could not be taken apart again."
            )


def _letter_continuation_mask(data: np.ndarray) -> np.ndarray:
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    return is_letter[1:] & is_letter[:-1]


# Per unit type, a function from each code point's leading UTF-8 byte to a mask of those continuing the previous unit.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {
    "token": _letter_continuation_mask,
    "character": lambda data: np.zeros_like(data[1:], bool),
    "line": lambda data: data[:-1] != ord("\n"),
}


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    percent: int = 90,
    suffix_first_percent: int = 20,
    unit: str = "token",
    markers: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Apply FIM, returning ``doc_id``, unit count ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``unit`` is ``token`` (a run of ASCII letters, or any other code point), ``character`` or ``line``. The SHA-256
    of ``SEED:ID`` provides four 32-bit random draws. The first two, modulo ``n + 1``, are the split points; any part
    may be empty. The third selects ``percent`` of the documents to transform, and the fourth assigns form ``spm``
    (suffix, prefix, middle) instead of ``psm`` to ``suffix_first_percent`` of those. Use a new ``seed`` per epoch.

    Unselected documents stay ``plain``, with null lengths. So do texts that contain a marker, and null or empty
    texts, which produce an empty output. A null id is hashed as an empty string, and rows with the same id get the
    same draws. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    markers.check()
    continuation_fn = UNITS[unit]

    @F.arrow_udf(", ".join(f"{name} long" for name in _SPLIT_FIELDS))
    def find_splits(
        texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array
    ) -> pa.Array:
        return _find_split_points(
            continuation_fn, texts, np.array([first_draw, second_draw])
        )

    digest = F.sha2(F.concat_ws("", F.lit(f"{seed}:"), doc_id()), 256)
    draw_exprs = (
        F.conv(F.substring(digest, 1 + n * _DRAW_DIGITS, _DRAW_DIGITS), 16, 10).cast(
            "long"
        )
        for n in range(4)
    )
    with_draws = docs.select(
        doc_id(), text_or_empty().alias("text"), F.array(*draw_exprs).alias("draws")
    )

    text, draws = F.col("text"), F.col("draws")
    ineligible = (text == "") | F.greatest(
        *(text.contains(marker) for marker in markers)
    )
    fim_form = F.when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(
        PREFIX_FIRST
    )
    form = F.when(ineligible | (draws[2] % 100 >= percent), PLAIN).otherwise(fim_form)
    with_splits = with_draws.select(
        "doc_id",
        "text",
        form.alias("form"),
        find_splits(text.cast("binary"), draws[0], draws[1]).alias("cuts"),
    )

    lengths = (
        F.when(F.col("form") != PLAIN, F.col("cuts")[name]).alias(name)
        for name in _SPLIT_FIELDS[1:]
    )
    return with_splits.select(
        "doc_id", "cuts.n", "form", *lengths, _format_output(markers).alias("output")
    )


def restore_text(
    output: Column, form: Column, markers: SentinelTokens = SentinelTokens()
) -> Column:
    """Reconstruct the original text from a FIM output and its form."""
    context, middle = (
        F.substring_index(output, markers.middle, side) for side in (1, -1)
    )

    def reinsert_middle(leading_marker: str, separator: str) -> list[Column]:
        first, second = (
            F.substring_index(context, separator, side) for side in (1, -1)
        )
        return [F.substr(first, F.lit(len(leading_marker) + 1)), middle, second]

    return (
        F.when(
            form == PREFIX_FIRST,
            F.concat(*reinsert_middle(markers.prefix, markers.suffix)),
        )
        .when(
            form == SUFFIX_FIRST,
            F.concat(*reversed(reinsert_middle(markers.suffix, markers.prefix))),
        )
        .otherwise(output)
    )


def _format_output(markers: SentinelTokens) -> Column:
    prefix_chars = F.col("cuts.prefix_chars").cast("int")
    middle_chars = F.col("cuts.middle_chars").cast("int")
    form = F.col("form")
    prefix = F.lit(markers.prefix), F.left("text", prefix_chars)
    middle = F.lit(markers.middle), F.substr("text", prefix_chars + 1, middle_chars)
    suffix = F.lit(markers.suffix), F.substr("text", prefix_chars + middle_chars + 1)
    return (
        F.when(form == PREFIX_FIRST, F.concat(*prefix, *suffix, *middle))
        .when(form == SUFFIX_FIRST, F.concat(*suffix, *prefix, *middle))
        .otherwise(F.col("text"))
    )


def _find_split_points(
    continuation_fn: Callable, texts: pa.Array, draws: np.ndarray
) -> pa.Array:
    """Compute ``_SPLIT_FIELDS`` for each text. One skip list per chunk keeps NumPy calls low for short texts."""
    results = []
    for rows, concatenated, text_offsets in iter_concatenated_chunks(texts):
        data = np.frombuffer(concatenated, np.uint8)
        is_continuation_byte = data >> 6 == 2
        text_offsets = text_offsets - is_continuation_byte.nonzero()[0].searchsorted(
            text_offsets
        )
        is_unit_start = np.ones(text_offsets[-1] + 1, bool)
        is_unit_start[1:-1] = ~continuation_fn(data[~is_continuation_byte])
        is_unit_start[text_offsets] = True
        unit_offsets = is_unit_start.nonzero()[0]

        units_before = unit_offsets.searchsorted(text_offsets)
        unit_counts = np.diff(units_before)
        split_indices = units_before[:-1] + np.sort(
            draws[:, rows] % (unit_counts + 1), axis=0
        )
        middle_start, middle_end = (
            SkipList(np.diff(unit_offsets))
            .offsets(split_indices.ravel())
            .reshape(2, -1)
        )
        results.append(
            (unit_counts, middle_start - text_offsets[:-1], middle_end - middle_start)
        )
    return pa.StructArray.from_arrays(
        list(map(np.concatenate, zip(*results))), _SPLIT_FIELDS
    )
