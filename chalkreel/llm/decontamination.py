"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton and each document's words are matched against it map-side, so
matching does not shuffle documents. The automaton is broadcast, which limits its size: larger benchmarks are
sharded, with one pass over the documents per shard. Only the matches are materialized between passes, and only
documents with matches are joined to them in the final pass.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.llm.rows import doc_id, make_row_udf, stored, text_bytes
from chalkreel.llm.spans import code_points, replace_byte_ranges
from chalkreel.llm.suffix_automaton import SuffixAutomaton
from chalkreel.llm.words import ALPHANUMERIC_OR_NON_ASCII, Words, coverage_mask, runs
from chalkreel.operators.prefilter import split_by_bloom_filter

WINDOW = 10
# About 700,000 words, which compile to a 60 MB automaton.
SHARD_BYTES = 4 << 20
# Placeholder for a removed span. It counts as a word, so the words on either side cannot form a new match.
GAP_MARKER = "[…]"

_WORD_PATTERN = re.compile(rb"[0-9a-z\x80-\xff]+")
_PREFILTER_WORDS = 5
_OVERLAP_SCHEMA = """struct<
    n_words: bigint, n_hit: bigint, longest_match: bigint, item_ids: array<string>,
    spans: array<struct<start: int, end: int>>, firsts: array<int>, stops: array<int>
>"""


def find_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``longest_match``, ``item_ids`` and ``spans`` for each document.

    ``benchmark`` has columns ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. An item's n-grams are its sequences of ``window`` consecutive words, or the whole
    item if it is shorter. ``n_hit`` counts the document words covered by a matching n-gram, and ``spans`` holds their
    code point ranges. ``longest_match`` is the longest run of matched words shared with a single item. ``item_ids``
    holds the distinct ids of the matching items as sorted strings, with a null ``item_id`` as the empty string.

    Null text has no words, long texts are not truncated, and duplicate rows and null ids are preserved. Other
    columns are ignored. An empty benchmark yields no matches, and empty ``docs`` returns no rows.
    """
    overlap_df = _with_overlap(
        docs.select(doc_id(), text_bytes().alias("text")),
        benchmark,
        window,
        shard_bytes,
    )
    return overlap_df.select("doc_id", "overlap.*").drop("firsts", "stops")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Replace each span found by ``find_benchmark_overlap`` with ``GAP_MARKER``.

    Documents whose fraction of matched words exceeds ``max_coverage`` are dropped; at 0, any match drops the
    document. Columns other than ``text`` and documents without matches are unchanged.
    """
    overlap_df = _with_overlap(
        docs.select(F.struct("*").alias("doc"), text_bytes().alias("text")),
        benchmark,
        window,
        shard_bytes,
    )
    retained_df = overlap_df.filter(
        F.col("overlap.n_hit") <= max_coverage * F.col("overlap.n_words")
    )
    if max_coverage > 0:
        cleaned_text = make_row_udf(_remove_word_spans, "binary")(
            F.when(F.col("overlap.n_hit") > 0, F.col("text")),
            "overlap.firsts",
            "overlap.stops",
        )
        retained_df = retained_df.withColumn(
            "doc",
            F.col("doc").withField(
                "text", F.coalesce(cleaned_text.cast("string"), "doc.text")
            ),
        )
    return retained_df.select("doc.*")


def _with_overlap(
    df: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(
        item_id.alias("item_id"), text_bytes().alias("text")
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(F.length("text") + F.length("item_id"))).first()[0] or 1)
        / shard_bytes
    )

    def make_matcher_udf(shard: int) -> Callable[..., Column]:
        shard_items = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_shards)) == shard
            )
            .toArrow()
            .to_pydict()
        )
        return make_row_udf(
            _Matcher(shard_items["item_id"], shard_items["text"], window),
            _OVERLAP_SCHEMA,
            run_once=True,
        )

    null_overlap = F.lit(None).cast(_OVERLAP_SCHEMA)
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    if num_shards == 1:
        return df.withColumn("overlap", make_matcher_udf(0)("text", null_overlap))
    shard_results = (
        df.select(digest, make_matcher_udf(shard)("text", null_overlap).alias("own"))
        for shard in range(1, num_shards)
    )
    matches = reduce(
        DataFrame.union,
        (stored(result.filter("own.n_hit > 0").distinct()) for result in shard_results),
    )
    array_aggs = (
        F.flatten(F.collect_list(f"own.{name}")).alias(name)
        for name in ("firsts", "stops", "item_ids")
    )
    merged_overlap = F.struct(
        F.max("own.longest_match").alias("longest_match"), *array_aggs
    ).alias("overlap")
    prior_overlap = stored(matches.groupBy("digest").agg(merged_overlap))

    candidate_df, unmatched_df = split_by_bloom_filter(
        df.select("*", digest), prior_overlap, "digest"
    )
    df = candidate_df.join(prior_overlap, "digest", "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
    return df.withColumn("overlap", make_matcher_udf(0)("text", "overlap")).drop(
        "digest"
    )


class _Matcher:
    """Matches a text against one benchmark shard and merges the result with the overlap from earlier shards."""

    def __init__(self, item_ids: list[str], texts: list[bytes], window: int):
        self._item_ids = item_ids
        self._automaton = SuffixAutomaton(
            (_WORD_PATTERN.findall(text.lower()) for text in texts), window
        )

        # Most of a corpus shares no shingle with any item. A single-hash Bloom filter lets NumPy skip that text.
        # It has no false negatives, and the automaton rejects false positives by comparing the actual words.
        self._bits = np.zeros(1 << sum(map(len, texts)).bit_length() + 1, np.uint8)
        self._widths, self._shortest = set(), window
        for words in filter(
            None, (Words(text, ALPHANUMERIC_OR_NON_ASCII) for text in texts)
        ):
            self._shortest = min(self._shortest, len(words))
            self._widths.add(width := min(len(words), window, _PREFILTER_WORDS))
            np.bitwise_or.at(self._bits, *self._address(words.shingles(width)))

    def __call__(self, text: bytes, earlier: dict | None) -> tuple:
        words, earlier = Words(text, ALPHANUMERIC_OR_NON_ASCII), earlier or {}
        firsts, stops, item_ids = (
            earlier.get(name, []) for name in ("firsts", "stops", "item_ids")
        )
        longest_match = earlier.get("longest_match", 0)
        matched_states = set()
        for first, stop in self._suspects(words):
            candidate_words = _WORD_PATTERN.findall(
                text[words.starts[first] : words.ends[stop - 1]].lower()
            )
            for end, (state, length) in enumerate(
                self._automaton.matches(candidate_words), first + 1
            ):
                for window_state, size in self._automaton.windows(state, length):
                    matched_states.add(window_state)
                    firsts.append(end - size)
                    stops.append(end)
                    longest_match = max(longest_match, length)
        if not firsts:
            return len(words), 0, 0, [], [], [], []

        item_ids += [
            self._item_ids[item]
            for state in matched_states
            for item in self._automaton.holders(state)
        ]
        firsts, stops = runs(
            coverage_mask(len(words), np.array(firsts), np.array(stops))
        )
        spans = list(
            zip(
                code_points(text, words.starts[firsts]),
                code_points(text, words.ends[stops - 1]),
            )
        )
        n_hit = (stops - firsts).sum()
        return (
            len(words),
            n_hit,
            longest_match,
            sorted(set(item_ids)),
            spans,
            firsts.tolist(),
            stops.tolist(),
        )

    def _address(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (shingles & len(self._bits) - 1).view(np.int64), (
            1 << (shingles >> 61)
        ).astype(np.uint8)

    def _suspects(self, words: Words) -> list[tuple[int, int]]:
        """Return the candidate word ranges that may contain a matching n-gram."""
        candidate_mask = np.zeros(len(words), bool)
        for width in self._widths:
            byte_index, bit_mask = self._address(words.shingles(width))
            if len(starts := (self._bits[byte_index] & bit_mask).nonzero()[0]):
                candidate_mask |= coverage_mask(len(words), starts, starts + width)
        firsts, stops = runs(candidate_mask)
        return [
            (first, stop)
            for first, stop in zip(firsts.tolist(), stops.tolist())
            if stop - first >= self._shortest
        ]


def _remove_word_spans(
    text: bytes | None, firsts: list[int], stops: list[int]
) -> bytes | None:
    if text is None:
        return None
    words = Words(text, ALPHANUMERIC_OR_NON_ASCII)
    return replace_byte_ranges(
        text, words.starts[firsts], words.ends[np.array(stops) - 1], GAP_MARKER.encode()
    )
