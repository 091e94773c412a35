"""PII detection using fixed patterns, plus a skip-chain tagger for entities that depend on context.

A capitalised word after "Dr." is a name, but later mentions may have no such cue. Skip edges link all mentions of a
word within a document, ignoring case and accents, so that evidence at one mention labels them all.

Tokens with a capital or a digit are always entity candidates. Lower-case words are candidates shortly after an
*opener* (a trigger unigram or bigram that introduces entities in the training examples) and wherever they recur in
that document. All other tokens serve only as context, which keeps the graph small.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chalkreel.llm.pii_examples import generate_synthetic_examples
from chalkreel.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from chalkreel.llm.rows import doc_id, iter_decoded_chunks, text_bytes, text_or_empty
from chalkreel.llm.skip_chain import Graph, fit_skip_chain
from chalkreel.llm.spans import SPANS_SCHEMA, Span, sort_spans
from chalkreel.llm.words import splitmix64, runs, hash_slices

LABELS = ("none", "name", "address", "local_phone", "account")
KINDS = (*PATTERN_KINDS, *LABELS[1:])
# Number of labelled training examples, their approximate length in code points, and the context vocabulary size.
MAX_EXAMPLES = 3000
EXAMPLE_LENGTH = 300
VOCABULARY_SIZE = 384
# PII is far more common in the examples than in a real corpus, so an entity needs one token with this confidence.
MIN_CONFIDENCE = 0.8

_MIN_LINKED_LENGTH = 3
# Opener window size in tokens, minimum support (lower-case entities introduced) and minimum precision (any entity).
_REACH = 4
_OPENER_SUPPORT = 2
_OPENER_PRECISION = 0.3
_FINDINGS_SCHEMA = f"struct<base_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}>"

_OTHER, _LOWER, _UPPER, _DIGIT = range(4)
# Known token separators. Each is its own gap kind; any other separator and the document boundary add one kind each.
_SEPARATORS = (" ", "-", ". ", ", ", ": ", ") ", " (", ".", "'", "\n", ".\n", " <")
_ODD_GAP, _EDGE, _GAP_KINDS = range(len(_SEPARATORS), len(_SEPARATORS) + 3)
_JOINING_SEPARATORS = [_SEPARATORS.index(separator) for separator in (" ", "-", ") ")]
_NUM_SHAPES = 4 * 4 * 8


def _classify_character(character: str) -> int:
    if character.isdigit():
        return _DIGIT
    if character.isupper():
        return _UPPER
    return _LOWER if character.isalpha() or unicodedata.combining(character) else _OTHER


def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables from each 16-bit code point to its character class and its case- and accent-folded byte."""
    characters = [chr(code_point) for code_point in range(1 << 16)]
    classes = [_classify_character(c) for c in characters]
    normalised = np.array(
        [ord(unicodedata.normalize("NFD", c.lower())[0]) for c in characters]
    )
    return np.array(classes, np.uint8), np.where(
        normalised < 128, normalised, normalised | 128
    ).astype(np.uint8)


def _find_mailbox_spans(text: str, base: Sequence[Span]) -> list[Span]:
    return [
        ("mailbox", start, text.index("@", start))
        for kind, start, _ in base
        if kind == "email"
    ]


class _Tokens:
    """The alphanumeric tokens of a batch of concatenated texts.

    ``nodes`` holds the indices of the candidates for labelling. If ``openers`` is None, every token is a candidate.
    """

    def __init__(
        self,
        texts: Sequence[str],
        classes: np.ndarray,
        folded: np.ndarray,
        openers: np.ndarray | None,
    ):
        self.offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
        code_points = np.frombuffer(
            "\n".join([*texts, " "]).encode("utf-32-le"), np.uint32
        )
        char_classes = classes.take(code_points, mode="clip")
        folded_chars = folded.take(code_points, mode="clip")
        self.starts, self.ends = runs(char_classes != _OTHER)
        self.words = hash_slices(folded_chars.tobytes(), self.starts, self.ends)
        self.text_of = np.arange(len(texts)).repeat(
            np.diff(self.starts.searchsorted(self.offsets))
        )
        first_class = char_classes[self.starts]
        last_class = char_classes[self.ends - 1]
        self.shapes = (
            (4 * first_class + last_class) * 8
            + np.minimum(self.ends - self.starts, 8)
            - 1
        )
        self.base = [find_pattern_spans(text) for text in texts]
        self._plain, self._salts = (
            folded_chars,
            splitmix64(np.arange(len(texts), dtype=np.uint64))[self.text_of],
        )

        self.nodes = np.arange(len(self.starts))
        prev_words = self.beside(self.words, -1)
        self.lead_ins = np.array(
            [prev_words, splitmix64(prev_words) + self.beside(self.words, -2)]
        )
        self.in_mailbox = self.marked(
            list(map(_find_mailbox_spans, texts, self.base)), ("none", "mailbox")
        )
        self.spells_mailbox = self._spelling_mailboxes(
            splitmix64(prev_words) + self.words + self._salts
        )
        if openers is not None:
            self.since_opener = self._since(np.isin(self.lead_ins, openers).any(axis=0))
            self.stands_out = (
                (first_class != _LOWER)
                | (last_class == _DIGIT)
                | (self.since_opener > 0) & (self.in_mailbox == 0)
            )
            self.nodes = (
                self.stands_out
                | self.echoes(self.since_opener > 0) & (self.in_mailbox == 0)
            ).nonzero()[0]
        self.in_pattern = self.marked(self.base, ("none", *PATTERN_KINDS))

    def echoes(self, mask: np.ndarray) -> np.ndarray:
        """Flag the nodes whose word matches a node selected by ``mask`` in the same text."""
        word_keys = (self.words + self._salts)[self.nodes]
        return np.isin(word_keys, word_keys[mask])

    def _since(self, follows_opener: np.ndarray) -> np.ndarray:
        """Return each token's distance from the nearest preceding opener, or 0 if none is within ``_REACH``."""
        return np.select(
            [self.beside(follows_opener, -lag) for lag in range(_REACH)],
            range(1, _REACH + 1),
        )

    def _spelling_mailboxes(self, bigram_hashes: np.ndarray) -> np.ndarray:
        """Flag tokens in a bigram that also appears in an email local part in the same text, such as first.last@."""
        is_bigram_end = np.isin(
            bigram_hashes,
            bigram_hashes[(self.in_mailbox & self.beside(self.in_mailbox, -1)) > 0],
        )
        return is_bigram_end | self.beside(is_bigram_end, 1)

    def marked(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Label each node with the index in ``kinds`` of the last span that overlaps it, or 0 if there is none."""
        labels = np.zeros(len(self.nodes), np.int64)
        starts = self.starts[self.nodes]
        ends = self.ends[self.nodes]
        for offset, text_spans in zip(self.offsets, spans):
            for kind, start, end in text_spans:
                start_node = ends.searchsorted(offset + start, "right")
                end_node = starts.searchsorted(offset + end)
                labels[start_node:end_node] = kinds.index(kind)
        return labels

    def beside(self, values: np.ndarray, shift: int) -> np.ndarray:
        """Return the value of the token ``shift`` positions from each node, or 0 outside the node's text."""
        indices = self.nodes + shift
        in_same_text = (
            (indices >= 0)
            & (indices < len(values))
            & (self.text_of.take(indices, mode="clip") == self.text_of[self.nodes])
        )
        return values.take(indices, mode="clip") * in_same_text

    def gaps(self, shift: int) -> np.ndarray:
        """Classify the separator between each node and the previous (-1) or next (1) token."""
        left = self.nodes + min(shift, 0)
        start = self.ends.take(left, mode="clip")
        end = self.starts.take(left + 1, mode="clip")
        encoded_gaps = (
            self._plain[start]
            + 256 * (end - start > 1) * self._plain[start + 1]
            + 65536 * (end - start > 2)
        )
        gap_kinds = np.select(
            [
                encoded_gaps == int.from_bytes(separator.encode(), "little")
                for separator in _SEPARATORS
            ],
            range(len(_SEPARATORS)),
            _ODD_GAP,
        )
        return np.where(self.beside(self.shapes, shift) > 0, gap_kinds, _EDGE)

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the nodes that share a word with another node in the same text, and their word group ids."""
        eligible_nodes = (
            (self.ends - self.starts)[self.nodes] >= _MIN_LINKED_LENGTH
        ).nonzero()[0]
        word_keys = (self.words + self._salts)[self.nodes[eligible_nodes]]
        _, word_ids, counts = np.unique(
            word_keys, return_inverse=True, return_counts=True
        )
        is_repeated = counts[word_ids] > 1
        return (
            eligible_nodes[is_repeated],
            (counts > 1).cumsum()[word_ids[is_repeated]] - 1,
        )


def _find_entity_triggers(
    tokens: _Tokens, spans: Sequence[Sequence[Span]]
) -> np.ndarray:
    """Return the ``lead_ins`` with enough precision for entities and enough support from those with a lower-case word."""
    in_entity = tokens.marked(spans, LABELS) > 0
    entity_starts = (in_entity & ~tokens.beside(in_entity, -1)).nonzero()[0]
    has_lower_case = (
        np.add.reduceat(in_entity & (tokens.shapes // 32 == _LOWER), entity_starts) > 0
    )
    ngrams, ngram_ids, counts = np.unique(
        tokens.lead_ins, return_inverse=True, return_counts=True
    )
    entity_counts, lower_case_counts = (
        np.bincount(ngram_ids[:, starts].ravel(), minlength=len(ngrams))
        for starts in (entity_starts, entity_starts[has_lower_case])
    )
    return ngrams[
        (lower_case_counts >= _OPENER_SUPPORT)
        & (entity_counts >= _OPENER_PRECISION * counts)
        & (ngrams != 0)
    ]


class PersonalDataTagger:
    """A PII tagger trained on ``examples``, which are (text, spans) pairs with span kinds from ``LABELS``.

    Phone and card numbers matched by the patterns are also treated as labelled, so that partial mentions of them
    elsewhere in the text are recognised.
    """

    def __init__(self, examples: Sequence[tuple[str, Sequence[Span]]]):
        texts, (classes, folded) = [
            text for text, _ in examples
        ], _build_character_tables()
        openers = _find_entity_triggers(
            _Tokens(texts, classes, folded, None),
            [text_spans for _, text_spans in examples],
        )
        self._tokenise = partial(
            _Tokens, classes=classes, folded=folded, openers=openers
        )
        tokens = self._tokenise(texts)
        pattern_to_label = {"phone": "local_phone", "card": "account"}
        spans = [
            [
                *text_spans,
                *(
                    (pattern_to_label[kind], start, end)
                    for kind, start, end in base_spans
                    if kind in pattern_to_label
                ),
            ]
            for (_, text_spans), base_spans in zip(examples, tokens.base)
        ]
        labels = tokens.marked(spans, LABELS)

        context_words = [
            tokens.beside(tokens.words, shift)[labels > 0] for shift in range(-3, 2)
        ]
        words_after_openers = tokens.words[tokens.since_opener == 1]
        words, counts = np.unique(
            np.concatenate([*context_words, words_after_openers]), return_counts=True
        )
        self._vocabulary = np.union1d(
            words[np.argsort(-counts, kind="stable")[:VOCABULARY_SIZE]],
            np.zeros(1, np.uint64),
        )
        graph, n_features = self._graph(tokens)
        self.model = fit_skip_chain(graph, labels, len(LABELS), n_features)

    def findings(self, text: Column) -> Column:
        """Tag a binary text column, returning a struct of ``base_spans`` (pattern matches) and ``spans`` (all PII)."""
        spark_type = DataType.fromDDL(_FINDINGS_SCHEMA)
        arrow_type = to_arrow_type(spark_type)

        def tag(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    pa.array(self.tag(chunk), arrow_type)
                    for chunk in iter_decoded_chunks(texts)
                ]
            )

        return F.arrow_udf(tag, spark_type)(text)

    def tag(self, texts: Sequence[str]) -> list[tuple[list[Span], list[Span]]]:
        """Return a (pattern spans, all spans) pair for each text."""
        tokens = self._tokenise(texts)
        spans = [list(base_spans) for base_spans in tokens.base]
        for label, first, last in self._entities(tokens) if len(tokens.nodes) else ():
            offset = tokens.offsets[text_index := tokens.text_of[first]]
            spans[text_index].append(
                (
                    LABELS[label],
                    int(tokens.starts[first] - offset),
                    int(tokens.ends[last] - offset),
                )
            )
        return [
            (base_spans, sort_spans(text_spans, KINDS))
            for base_spans, text_spans in zip(tokens.base, spans)
        ]

    def _entities(self, tokens: _Tokens) -> Iterator[tuple[int, int, int]]:
        """Return (label, first token, last token) for each run of chained nodes with the same predicted label."""
        graph, _ = self._graph(tokens)
        beliefs = self.model.beliefs(graph)
        labels = (
            (beliefs[1:].argmax(axis=0) + 1)
            * (beliefs[0] < 0.5)
            * (tokens.in_pattern == 0)
        )
        # A token that is a node only through repetition is labelled only if a direct mention is confidently labelled.
        is_direct_candidate = tokens.stands_out[tokens.nodes]
        labels *= is_direct_candidate | tokens.echoes(
            is_direct_candidate & (beliefs[0] <= 1 - MIN_CONFIDENCE)
        )
        is_continuation = np.zeros(len(labels) + 1, bool)
        is_continuation[graph.chained + 1] = (
            labels[graph.chained] == labels[graph.chained + 1]
        )
        first_nodes = (~is_continuation[:-1]).nonzero()[0]
        last_nodes = (~is_continuation[1:]).nonzero()[0]
        is_confident = (labels[first_nodes] > 0) & (
            np.minimum.reduceat(beliefs[0], first_nodes) <= 1 - MIN_CONFIDENCE
        )
        return zip(
            labels[first_nodes[is_confident]],
            tokens.nodes[first_nodes[is_confident]],
            tokens.nodes[last_nodes[is_confident]],
        )

    def _graph(self, tokens: _Tokens) -> tuple[Graph, int]:
        """Build the skip-chain graph over the candidate tokens and return it with the size of the feature space."""
        vocab_size = len(self._vocabulary) + 1

        def lookup_word_ids(shift: int) -> np.ndarray:
            indices = self._vocabulary.searchsorted(
                words := tokens.beside(tokens.words, shift)
            )
            return (indices + 1) * (
                self._vocabulary.take(indices, mode="clip") == words
            )

        gap_before = tokens.gaps(-1)
        gap_after = tokens.gaps(1)
        shape = tokens.shapes[tokens.nodes]
        prev_word_ids = lookup_word_ids(-1)
        first_class = shape // 32
        opener_distance = tokens.since_opener[tokens.nodes]
        feature_groups = [
            (shape, _NUM_SHAPES),
            (shape // 8 * _GAP_KINDS + gap_before, _NUM_SHAPES * _GAP_KINDS),
            (shape // 8 * _GAP_KINDS + gap_after, _NUM_SHAPES * _GAP_KINDS),
            (tokens.in_pattern, len(PATTERN_KINDS) + 1),
            (prev_word_ids * _GAP_KINDS + gap_before, vocab_size * _GAP_KINDS),
            (
                (prev_word_ids * _GAP_KINDS + gap_before) * 4 + first_class,
                vocab_size * _GAP_KINDS * 4,
            ),
            (
                ((opener_distance * 4 + first_class) * 2 + (lookup_word_ids(0) > 0)) * 2
                + (prev_word_ids > 0),
                (_REACH + 1) * 16,
            ),
            (tokens.spells_mailbox[tokens.nodes] * 4 + first_class, 8),
            (
                (tokens.beside(tokens.in_mailbox, 1) * _GAP_KINDS + gap_after) * 4
                + first_class,
                8 * _GAP_KINDS,
            ),
            *(
                (lookup_word_ids(shift) * 2 + (first_class == _LOWER), vocab_size * 2)
                for shift in (0, -2, -3, 1)
            ),
        ]
        feature_offsets = np.cumsum(
            [0, *(cardinality for _, cardinality in feature_groups)]
        )
        # Casing is consistent within an entity, so a lower-case word is no evidence for an adjacent capitalised one.
        has_compatible_case = (first_class[1:] == first_class[:-1]) | (
            np.maximum(first_class[1:], first_class[:-1]) == _DIGIT
        )
        chain_edges = (
            (np.diff(tokens.nodes) == 1)
            & np.isin(gap_before[1:], _JOINING_SEPARATORS)
            & has_compatible_case
        ).nonzero()[0]
        features = np.array(
            [
                values + offset
                for (values, _), offset in zip(feature_groups, feature_offsets)
            ]
        )
        return Graph(features, chain_edges, *tokens.repeats()), feature_offsets[-1]


def train_tagger(
    docs: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    seed: int = 0,
    example_length: int = EXAMPLE_LENGTH,
) -> PersonalDataTagger:
    """Train a tagger without annotations by injecting synthetic PII into ``max_examples`` sampled snippets."""
    snippets = sample_training_snippets(docs, max_examples, seed, example_length)
    return PersonalDataTagger(
        list(generate_synthetic_examples(snippets, max_examples, seed))
    )


def sample_training_snippets(
    docs: DataFrame, count: int, seed: int = 0, length: int = EXAMPLE_LENGTH
) -> list[str]:
    """Sample up to ``count`` snippets by hash, so reruns are deterministic. Any part of any text is eligible.

    Lines are split at the first space after every ``length`` code points, with a hard limit of twice that. Only about
    ``2 * count`` candidates are produced in total, so the data fetched does not grow with the number of tasks.
    """
    n_docs = docs.count() or 1
    sampled_docs = docs.where(
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n_docs)) < 2 * count
    )
    snippets = F.regexp_extract_all(
        text_or_empty(), F.lit(rf"[^\n]{{1,{length}}}\S{{0,{length}}}"), 0
    )
    hashed_snippets = F.transform(
        snippets,
        lambda snippet: F.struct(F.xxhash64(F.lit(seed), "doc_id", snippet), snippet),
    )
    candidates = sampled_docs.select(
        F.inline(
            F.slice(F.sort_array(hashed_snippets), 1, math.ceil(2 * count / n_docs))
        )
    )
    return [
        snippet
        for _, snippet in candidates.orderBy(*candidates.columns).limit(count).collect()
    ]


def find_personal_data(
    docs: DataFrame, tagger: PersonalDataTagger | None = None
) -> DataFrame:
    """Return ``doc_id``, pattern-matched ``base_spans`` and all ``spans`` per row, with spans sorted by start and kind.

    Spans from different patterns may overlap. The tagger, ``train_tagger(docs)`` by default, adds names, addresses,
    local phone numbers and account numbers that do not overlap a pattern span. Use ``spans.redact_spans`` to mask them.
    Null or empty texts have no spans, long texts are not truncated, and duplicate rows and null ids are preserved.
    Other columns are ignored, and an empty input returns no rows.
    """
    findings = (tagger or train_tagger(docs)).findings(text_bytes())
    return docs.select(doc_id(), findings.alias("findings")).select(
        "doc_id", "findings.*"
    )
