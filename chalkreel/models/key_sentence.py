"""Key sentence extraction with TextRank (Mihalcea and Tarau, 2004).

A text's sentences and title form the nodes of a graph, with edges weighted by the Jaccard similarity of their word
sets. A node scores highly if it is similar to other high-scoring nodes. Boilerplate such as greetings, sponsor lines
and legal notices shares few words with the rest of the text, so it ranks low regardless of position.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkreel.functions.text import WORD_CHARACTERS, coalesce_to_empty, token_hashes

DAMPING = 0.85

_URL_PATTERN = r"https?://[^ \t\r\n]*"
_SENTENCE_BOUNDARY_PATTERN = r"[\r\n]|(?<=[.!?])[ \t]+"
# Graphs with more node pairs than this are processed in blocks to bound memory use.
_MAX_PAIRS_PER_BATCH = 1 << 22
_DECIMALS = 9


def sentences(text: Column | str) -> Column:
    """Return the distinct sentences containing a word, in order, with URLs removed. Line breaks also end sentences."""
    parts = F.split(
        F.regexp_replace(coalesce_to_empty(text), _URL_PATTERN, ""),
        _SENTENCE_BOUNDARY_PATTERN,
    )
    parts_with_words = F.filter(parts, lambda part: part.rlike(f"[{WORD_CHARACTERS}]"))
    return F.array_distinct(
        F.transform(parts_with_words, lambda part: F.btrim(part, F.lit(" \t")))
    )


def select_key_sentence(title: Column, candidates: Column) -> Column:
    """Return the zero-based index (``place``) and ``centrality`` of the top-ranked sentence.

    Ties go to the earliest sentence. Both fields are null if there are no candidates.
    """

    @F.arrow_udf("place int, centrality double")
    def select_top(texts: pa.Array) -> pa.Array:
        indices = np.zeros(len(texts), np.int32)
        top_scores = np.zeros(len(texts))
        for row, nodes in enumerate(texts):
            if len(nodes) > 1:
                scores = compute_centrality_scores(
                    nodes.values.flatten().to_numpy(),
                    nodes.values.value_lengths().to_numpy(),
                )[1:]
                indices[row], top_scores[row] = (
                    scores.round(_DECIMALS).argmax(),
                    scores.max(),
                )
        return pa.StructArray.from_arrays(
            [pa.array(col, mask=top_scores == 0) for col in (indices, top_scores)],
            names,
        )

    names = ["place", "centrality"]
    return select_top(
        F.transform(
            F.concat(F.array(title), candidates),
            lambda node: F.array_distinct(token_hashes(node)),
        )
    )


def compute_centrality_scores(
    words: np.ndarray, sizes: np.ndarray, max_pairs: int = _MAX_PAIRS_PER_BATCH
) -> np.ndarray:
    """Compute TextRank scores from each node's distinct ``words``, concatenated, and its word count in ``sizes``."""
    n_nodes = len(sizes)
    teleport = np.full(n_nodes, 1 - DAMPING)
    block_size = max(1, max_pairs // n_nodes)
    if n_nodes <= block_size:
        ((_, probs),) = _iter_transition_blocks(words, sizes, n_nodes)
        return np.linalg.solve(np.eye(n_nodes) - DAMPING * probs.T, teleport)
    scores, prev_scores = np.ones(n_nodes), teleport
    while np.abs(scores - prev_scores).max() > 10.0**-_DECIMALS:
        incoming = sum(
            scores[block] @ probs
            for block, probs in _iter_transition_blocks(words, sizes, block_size)
        )
        scores, prev_scores = teleport + DAMPING * incoming, scores
    return scores


def _iter_transition_blocks(
    words: np.ndarray, sizes: np.ndarray, block_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each block of node indices with its rows of the transition probability matrix."""
    nodes = np.arange(len(sizes))
    order = words.argsort()
    postings = nodes.repeat(sizes)[order]
    bounds = np.append(0, sizes.cumsum()).tolist()
    spans = list(
        map(
            slice,
            *(
                words[order].searchsorted(words, side).tolist()
                for side in ("left", "right")
            ),
        )
    )
    for block in np.split(nodes, nodes[block_size::block_size]):
        overlap = np.zeros((len(block), len(nodes)))
        for row, node in zip(overlap, block.tolist()):
            neighbours = np.concatenate(
                [
                    [node],
                    *(
                        postings[span]
                        for span in spans[bounds[node] : bounds[node + 1]]
                    ),
                ]
            )
            row[:], row[node] = np.bincount(neighbours, minlength=len(nodes)), 0
        weights = overlap / np.maximum(sizes[block, None] + sizes - overlap, 1)
        yield block, weights / weights.sum(axis=1, keepdims=True).clip(
            np.finfo(float).tiny
        )
