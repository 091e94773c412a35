"""Batch pre-tokenization: split texts into the words that GPT-2-style BPE tokenizers encode independently."""

from __future__ import annotations

import re
import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import regex

from chalkreel.llm.words import concat_ranges

# Reference pattern that defines the words. Comparing adjacent characters finds the same matches ten times faster.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_WHITE_SPACE = 1
_CLASSES = {r"\s+": _WHITE_SPACE, r"\p{L}+": 2, r"\p{N}+": 3}
# Words longer than this many bytes are worth splitting further.
_LONG_WORD_THRESHOLD = 32


class Pretokenizer:
    """GPT-2 pre-tokenizer that can optionally split long words further.

    ``joinable[a, b]`` is true if some token contains byte ``a`` followed by byte ``b``. If provided, long words are
    also split between non-joinable bytes. No BPE merge crosses such a boundary, so the pieces encode to the same
    token ids as the whole word at a fraction of the cost.
    """

    def __init__(self, joinable: np.ndarray | None = None):
        self._joinable = joinable
        all_chars = (
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "surrogatepass")
        )
        self._classes = np.zeros(len(all_chars), np.uint8)
        for pattern, class_id in _CLASSES.items():
            for match in regex.finditer(pattern, all_chars):
                self._classes[match.start() : match.end()] = class_id

    def split(self, texts: Sequence[str]) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of the UTF-8 encoded words of all texts, and the word count of each text."""
        joined = "".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        classes = self._classes.take(code_points)
        is_text_boundary = np.zeros(len(code_points) + 1, bool)
        is_text_boundary[text_offsets] = True

        # Words start at each class change, except after a space, and at the last whitespace character before a word.
        is_word_start = is_text_boundary.copy()
        is_class_change = (classes[1:] != classes[:-1]) & ~is_text_boundary[1:-1]
        is_word_start[1:-1] |= is_class_change & (code_points[:-1] != ord(" "))
        is_word_start[:-2] |= is_class_change & (classes[:-1] == _WHITE_SPACE)
        for start, end in (match.span() for match in _CONTRACTION.finditer(joined)):
            if is_word_start[start] and not is_text_boundary[start + 1 : end].any():
                is_word_start[start + 1], is_word_start[end] = False, True

        data = np.frombuffer(joined.encode() + b"\0", np.uint8)
        char_to_byte = (data >> 6 != 2).nonzero()[0]
        word_offsets = self._with_seams(
            data, char_to_byte[is_word_start.nonzero()[0]]
        ).astype(np.int32)
        words = pa.Array.from_buffers(
            pa.binary(),
            len(word_offsets) - 1,
            [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
        )
        return words, np.diff(word_offsets.searchsorted(char_to_byte[text_offsets]))

    def _with_seams(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        lengths = np.diff(word_offsets)
        long_word_indices = (lengths > _LONG_WORD_THRESHOLD).nonzero()[0]
        if self._joinable is None or not len(long_word_indices):
            return word_offsets
        interior_offsets = concat_ranges(
            word_offsets[long_word_indices] + 1, lengths[long_word_indices] - 1
        )
        split_offsets = interior_offsets[
            ~self._joinable[data[interior_offsets - 1], data[interior_offsets]]
        ]
        return np.insert(
            word_offsets, word_offsets.searchsorted(split_offsets), split_offsets
        )
