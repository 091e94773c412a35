"""MinHash signatures for text passages, and anchor hashes (minimizers) for sliding word windows.

The texts in a chunk are concatenated and sketched together to avoid per-line NumPy call overhead on short lines.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chalkreel.functions.matrices import to_lists
from chalkreel.llm.banding import SKETCH_FIELDS, BandingScheme
from chalkreel.llm.rows import ROW_KEY_FIELD, map_chunks
from chalkreel.llm.words import Words, distinct, splitmix64, concat_ranges

# Maximum hash functions per signature, and the allowed LSH false negative rate for a pair exactly at the threshold.
PERMUTATIONS = 96
FALSE_NEGATIVE_RATE = 1e-3

_HASH_MULTIPLIERS = (
    splitmix64(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | 1
).astype(np.uint32)
_PASSAGE_SCHEMA = f"struct<word: int, words: int, byte: int, bytes: int, edge: bigint, {SKETCH_FIELDS}>"


def sketch_passages(
    df: DataFrame, threshold: float, width: int, min_words: int
) -> DataFrame:
    """Compute ``passages`` (offsets and sketches) and ``anchors`` from the binary ``text`` of each ``row``."""
    sketch_chunk = partial(
        _sketch,
        BandingScheme(threshold, PERMUTATIONS, FALSE_NEGATIVE_RATE),
        width,
        min_words,
    )
    return map_chunks(
        df.select("row", "text"),
        sketch_chunk,
        f"{ROW_KEY_FIELD}, passages array<{_PASSAGE_SCHEMA}>, anchors array<bigint>",
    )


def find_anchor_runs(
    words: Words, text_bounds: np.ndarray, window_size: int
) -> tuple[np.ndarray, ...]:
    """Return the start word, window count and anchor of each run of consecutive same-anchor windows in a text.

    A window's anchor is the minimum hash of its half-length shingles, computed as a sliding minimum by range doubling.
    """
    shingle_width = (window_size + 1) // 2
    min_hashes = words.shingles(shingle_width).view(np.int64)
    range_size = 1
    shingles_per_window = window_size - shingle_width + 1
    while range_size < shingles_per_window:
        step = min(range_size, shingles_per_window - range_size)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        range_size = range_size + step

    window_counts = np.maximum(np.diff(text_bounds) - window_size + 1, 0)
    window_starts = concat_ranges(text_bounds[:-1], window_counts)
    anchors = min_hashes[window_starts]
    is_run_start = np.ones(len(window_starts) + 1, bool)
    is_run_start[1:-1] = anchors[1:] != anchors[:-1]
    is_run_start[window_counts.cumsum()] = True
    run_bounds = is_run_start.nonzero()[0]
    return window_starts[run_bounds[:-1]], np.diff(run_bounds), anchors[run_bounds[:-1]]


def _sketch(
    bands: BandingScheme,
    width: int,
    min_words: int,
    chunk: pa.RecordBatch,
    joined: bytes,
    text_edges: np.ndarray,
) -> dict:
    words = Words(joined)
    shingles = words.shingles(width)
    text_bounds = words.starts.searchsorted(text_edges)
    word_to_text = np.arange(len(text_edges) - 1).repeat(np.diff(text_bounds))
    newline_offsets = (np.frombuffer(joined, np.uint8) == ord("\n")).nonzero()[0]
    line_bounds = distinct(np.append(0, words.starts.searchsorted(newline_offsets)))
    starts, ends, boundary_hashes = _split_passages(
        line_bounds, word_to_text, shingles, width, min_words
    )

    set_hashes, set_sizes = _build_shingle_sets(words, shingles, starts, ends, width)
    set_offsets = set_sizes.cumsum() - set_sizes
    odd_hashes = set_hashes.astype(np.uint32) | 1
    # MinHash: take each set's minimum under each permutation of the odd 32-bit integers.
    signatures = np.column_stack(
        [
            np.minimum.reduceat(odd_hashes * multiplier, set_offsets)
            for multiplier in _HASH_MULTIPLIERS[: bands.values]
        ]
    )
    # Sums are order-independent, so equal sets get equal digests.
    digests = np.column_stack(
        [
            np.add.reduceat(terms, set_offsets) + splitmix64(boundary_hashes)
            for terms in (set_hashes, splitmix64(set_hashes))
        ]
    )
    position_fields = {
        "word": starts - text_bounds[word_to_text[starts]],
        "words": ends - starts,
        "byte": words.starts[starts] - text_edges[word_to_text[starts]],
        "bytes": words.ends[ends - 1] - words.starts[starts],
    }
    sketch_fields = {
        "edge": boundary_hashes.view(np.int64),
        "digest": pa.Array.from_buffers(
            pa.binary(16), len(starts), [None, pa.py_buffer(digests)]
        ).cast(pa.binary()),
        "size": set_sizes,
        "bands": to_lists(bands.keys(signatures ^ boundary_hashes[:, None])),
    }
    passages = pa.record_batch(
        {name: values.astype(np.int32) for name, values in position_fields.items()}
        | sketch_fields
    )

    run_starts, _, anchors = find_anchor_runs(words, text_bounds, min_words)
    return {
        "row": chunk["row"],
        "passages": pa.ListArray.from_arrays(
            starts.searchsorted(text_bounds), passages.to_struct_array()
        ),
        "anchors": pa.ListArray.from_arrays(
            run_starts.searchsorted(text_bounds), anchors
        ),
    }


def _split_passages(
    line_bounds: np.ndarray,
    word_to_text: np.ndarray,
    shingles: np.ndarray,
    width: int,
    min_words: int,
) -> list[np.ndarray]:
    """Return each passage's start word, exclusive end and the boundary hash a match must share, sorted by start.

    The boundary hash is 0 except for runs of short lines. Runs overlap, so without it each would link to the next
    and a single match would propagate transitively.
    """
    starts, ends = line_bounds[:-1], line_bounds[1:]
    is_short = ends - starts < min_words
    is_group_start = np.diff(2 * word_to_text[starts] + is_short, prepend=-1) != 0
    group_bounds = np.append(starts[is_group_start], line_bounds[-1])
    group_ids = is_group_start.cumsum()
    group_starts = group_bounds[group_ids - 1]
    group_ends = group_bounds[group_ids]

    is_run_start = is_short & (group_ends - starts >= min_words)
    is_run_end = is_short & (ends - group_starts >= min_words)
    run_starts = starts[is_run_start]
    run_ends = ends[is_run_end]
    is_long_group_start = is_run_start & is_group_start
    passages_by_kind = [
        (starts, ends, np.zeros(len(starts), np.uint64)),
        (
            starts[is_long_group_start],
            group_ends[is_long_group_start],
            np.zeros(is_long_group_start.sum(), np.uint64),
        ),
        (
            run_starts,
            ends[ends.searchsorted(run_starts + min_words)],
            shingles[run_starts],
        ),
        (
            starts[starts.searchsorted(run_ends - min_words, "right") - 1],
            run_ends,
            ~shingles[run_ends - width],
        ),
    ]
    columns = list(map(np.concatenate, zip(*passages_by_kind)))
    order = columns[0].argsort()
    return [column[order] for column in columns]


def _build_shingle_sets(
    words: Words, shingles: np.ndarray, starts: np.ndarray, ends: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened per-passage shingle sets and their sizes. A passage under ``width`` words has one shingle."""
    is_short = ends - starts < width
    hashes = np.append(shingles, words.phrases(starts[is_short], ends[is_short]))
    offsets = np.where(is_short, len(shingles) + is_short.cumsum() - 1, starts)
    counts = np.maximum(ends - starts - width + 1, 1)

    order = shingles.argsort(kind="stable")
    prev_occurrence = np.full(len(hashes), -1)
    is_duplicate = shingles[order[1:]] == shingles[order[:-1]]
    prev_occurrence[order[1:][is_duplicate]] = order[:-1][is_duplicate]
    indices = concat_ranges(offsets, counts)
    is_first = prev_occurrence[indices] < offsets.repeat(counts)
    return hashes[indices[is_first]], np.add.reduceat(
        is_first, counts.cumsum() - counts, dtype=np.int64
    )
