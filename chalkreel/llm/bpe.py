"""Byte-level BPE encoding and decoding with Spark higher-order functions, matching tiktoken's output.

Texts are split into words and packed into dictionary-encoded blocks: each distinct word is stored once and documents
reference it by index. A fold applies the ranked merges to each distinct word, and documents then look up their
words' token ids. There is no shuffle: joining on every word would cost far more than encoding the common words once
per block.

During merging, each token is represented as a *symbol*, a four-byte code point that increases with the token's
rank. A token pair is then a fixed-width slice of a byte array, and applying a merge is a plain ``replace``.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.llm.pretokenizer import Pretokenizer
from chalkreel.llm.rows import doc_id, iter_decoded_chunks, text_bytes

# Larger blocks re-encode fewer words. Encoding a block of this size takes about 150 MB.
BLOCK_WORDS = 3_000_000

# Blocks that average fewer occurrences per distinct word than this are made smaller to fit that memory budget.
_REPEATS = 10
# Batches larger than this many bytes times the block's word limit are halved before pretokenization.
_BYTES_PER_WORD = 6
# A block's documents are assembled in this many groups, so only one group's token ids are in memory at a time.
_GROUPS = 16
_BLOCK_SCHEMA = "words array<binary>, groups array<array<struct<doc_id: bigint, words: array<int>>>>"

_MERGE_RULES_SCHEMA = "struct<ranks: array<map<{pair}, int>>, pairs: array<string>, merged: array<string>, byte_symbols: string>"
_RANK_BUCKETS = 1 << 16
_FIRST_SYMBOL, _SYMBOL_BYTES = 0x10000, 4
_UNFINISHED = "."
# Precomputed pair start positions in an unfinished word, indexed by byte length. Covers all but the longest words.
_PAIR_POSITIONS = [
    list(range(1, length - 2 * _SYMBOL_BYTES + 1, _SYMBOL_BYTES))
    for length in range(32 * _SYMBOL_BYTES)
]


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: the bytes of each token, ordered by rank."""

    pieces: Sequence[bytes]

    @classmethod
    def from_rank_file(cls, path: str | Path) -> Vocabulary:
        """Load a ``.tiktoken`` file. Only the application needs access to it, not the executors."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        by_rank = {int(rank): base64.b64decode(piece) for piece, rank in lines}
        return cls([by_rank.get(rank, b"") for rank in range(max(by_rank) + 1)])

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {piece: rank for rank, piece in enumerate(self.pieces) if piece}

    @cached_property
    def joinable(self) -> np.ndarray:
        """A 256x256 mask of the ordered byte pairs that are adjacent in at least one token."""
        adjacent = np.zeros((256, 256), bool)
        left_bytes, right_bytes = (
            b"".join(piece[part] for piece in self.pieces)
            for part in (slice(-1), slice(1, None))
        )
        adjacent[
            np.frombuffer(left_bytes, np.uint8), np.frombuffer(right_bytes, np.uint8)
        ] = True
        return adjacent

    @cached_property
    def merges(self) -> dict[tuple[int, int], int]:
        """A map from token pair to merged token, derived by applying lower-ranked merges to each token's bytes."""
        merges, ranks = {}, self.ranks
        for piece, rank in ranks.items():
            parts = [piece[start : start + 1] for start in range(len(piece))]
            while len(parts) > 2:
                pair_ranks = [
                    ranks.get(left + right, rank)
                    for left, right in zip(parts, parts[1:])
                ]
                if (min_rank := min(pair_ranks)) >= rank:
                    raise ValueError(
                        f"Token {rank} is no merge of two earlier ones; these are not BPE ranks."
                    )
                index = pair_ranks.index(min_rank)
                parts[index : index + 2] = [self.pieces[min_rank]]
            if len(parts) == 2:
                merges[ranks[parts[0]], ranks[parts[1]]] = rank
        return merges


def encode(
    docs: DataFrame, vocabulary: Vocabulary, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Tokenize each document, returning ``doc_id`` and token ``ids``. Special tokens are treated as ordinary text.

    Null or empty text yields no tokens, and long texts are not truncated. Duplicate rows and null ids are preserved,
    other columns are ignored, and empty input returns no rows.
    """
    blocks = docs.select(doc_id(), text_bytes().alias("text")).mapInArrow(
        partial(_pack_blocks, Pretokenizer(vocabulary.joinable), block_words),
        _BLOCK_SCHEMA,
    )

    def encode_words(rules: Column) -> Column:
        return F.transform(
            "words", lambda word: _encode_word(word, rules, len(vocabulary.pieces))
        )

    def assemble_document(doc: Column) -> Column:
        ids = F.flatten(
            F.transform(doc.words, lambda word_index: F.col("word_ids")[word_index])
        )
        return F.struct(doc.doc_id.alias("doc_id"), ids.alias("ids"))

    encoded = blocks.select(
        "groups", _with_merge_rules(vocabulary, encode_words).alias("word_ids")
    )
    return encoded.select("word_ids", F.explode("groups").alias("docs")).select(
        F.inline(F.transform("docs", assemble_document))
    )


def decode_tokens(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes. Return null if the array is null or contains an out-of-vocabulary id."""
    return _concat_token_bytes(ids, vocabulary.pieces)


def packed(ids: Column, vocabulary: Vocabulary) -> Column:
    """Serialize token ids as little-endian unsigned 32-bit integers, the format training data loaders read."""
    return _concat_token_bytes(
        ids, [rank.to_bytes(4, "little") for rank in range(len(vocabulary.pieces))]
    )


def _concat_token_bytes(ids: Column, pieces: Sequence[bytes]) -> Column:
    lookup = _large_literal(
        [base64.b64encode(piece).decode() for piece in pieces], "array<binary>"
    )
    ids_in_range = (F.size(ids) == 0) | (F.array_min(ids) >= 0) & (
        F.array_max(ids) < len(pieces)
    )
    token_bytes = F.transform(ids, lambda token: lookup[token])
    # array_join supports strings but not binary. Casting between the two neither validates nor changes the bytes.
    return F.when(
        ids_in_range, F.array_join(token_bytes.cast("array<string>"), "").cast("binary")
    )


def _large_literal(value: list, data_type: str) -> Column:
    """Build a large literal by sending it to the JVM as one JSON string, which the optimizer constant-folds."""
    return F.from_json(F.lit(_as_json(value)), data_type)


def _as_json(value: list | dict) -> str:
    return json.dumps(value, ensure_ascii=False, separators=(",", ":"))


def _ranks_to_symbols(*ranks: int) -> str:
    return "".join(chr(_FIRST_SYMBOL + rank) for rank in ranks)


def _encode_word(word: Column, rules: Column, sentinel_rank: int) -> Column:
    """Encode a word by folding over its bytes. Each step merges all occurrences of the lowest-ranked pair.

    Spark copies string and struct accumulators after every step, but not binary or numeric ones. The accumulator is
    therefore just the symbols, plus a sentinel byte while the word is unfinished. A rule ranked last removes it.
    """

    def lookup_rank(pair: Column) -> Column:
        return F.try_element_at(
            rules.ranks[F.crc32(pair).bitwiseAND(_RANK_BUCKETS - 1)], pair
        )

    def merge_step(symbols: Column, _: Column) -> Column:
        def update_min_rank(min_rank: Column, position: Column) -> Column:
            return F.least(
                min_rank, lookup_rank(F.substring(symbols, position, 2 * _SYMBOL_BYTES))
            )

        def apply_merge(rank: Column) -> Column:
            return F.replace(
                symbols.cast("string"), rules.pairs[rank], rules.merged[rank]
            ).cast("binary")

        length = F.length(symbols)
        fallback_positions = F.sequence(
            F.lit(1), length - 2 * _SYMBOL_BYTES, F.lit(_SYMBOL_BYTES)
        )
        positions = F.coalesce(
            F.get(_large_literal(_PAIR_POSITIONS, "array<array<int>>"), length),
            fallback_positions,
        )
        unfinished = F.bit_get(length, F.lit(0)).cast("boolean")
        return F.when(
            unfinished,
            F.aggregate(positions, F.lit(sentinel_rank), update_min_rank, apply_merge),
        ).otherwise(symbols)

    def symbols_to_ids(symbols: Column) -> Column:
        return F.transform(
            F.split(symbols.cast("string"), ""),
            lambda symbol: F.ascii(symbol) - _FIRST_SYMBOL,
        )

    all_bytes = F.lit(bytes(range(256)).decode("latin-1"))
    unmerged = F.call_function(
        "translate", F.decode(word, "ISO-8859-1"), all_bytes, rules.byte_symbols
    )
    initial_state = F.concat(unmerged, F.lit(_UNFINISHED)).cast("binary")
    return F.aggregate(
        F.array_repeat(F.lit(0), F.length(word)),
        initial_state,
        merge_step,
        symbols_to_ids,
    )


def _with_merge_rules(
    vocabulary: Vocabulary, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to the vocabulary's merge rules (``_MERGE_RULES_SCHEMA``), parsed from a literal once per row.

    Otherwise the optimizer would inline the rules, adding megabytes of text to every plan description Spark retains.
    Spark map lookups are also linear scans, so ``ranks`` is stored as an array of small maps, bucketed by hash.
    """
    ranks = range(len(vocabulary.pieces))
    pairs = {rank: _ranks_to_symbols(*pair) for pair, rank in vocabulary.merges.items()}
    buckets: dict[int, dict[str, int]] = {}
    for rank, pair in pairs.items():
        buckets.setdefault(zlib.crc32(pair.encode()) % _RANK_BUCKETS, {})[pair] = rank
    rules = {
        "ranks": [*map(buckets.get, range(_RANK_BUCKETS))],
        "pairs": [*map(pairs.get, ranks), _UNFINISHED],
        "merged": [*map(_ranks_to_symbols, ranks), ""],
        "byte_symbols": _ranks_to_symbols(
            *(vocabulary.ranks[bytes([byte])] for byte in range(256))
        ),
    }

    def parse_rules(rules_json: Column) -> Column:
        return F.from_json(
            rules_json.cast("string"), _MERGE_RULES_SCHEMA.format(pair="string")
        ).cast(_MERGE_RULES_SCHEMA.format(pair="binary"))

    return F.transform(
        F.transform(F.array(F.lit(_as_json(rules).encode())), parse_rules), func
    )[0]


def _pack_blocks(
    pretokenizer: Pretokenizer, block_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each batch of documents into a block, recursively halving batches that are too large."""
    for batch in batches:
        if block := _block(pretokenizer, block_words, batch):
            yield block
        else:
            yield from _pack_blocks(
                pretokenizer,
                block_words,
                [batch[: len(batch) // 2], batch[len(batch) // 2 :]],
            )


def _block(
    pretokenizer: Pretokenizer, block_words: int, batch: pa.RecordBatch
) -> pa.RecordBatch | None:
    """Build a block from a batch, or return None if the batch must be split.

    Words are dictionary-encoded per chunk and the dictionaries then unified, so they are never all in memory at once.
    """
    if len(batch) > 1 and batch.nbytes > _BYTES_PER_WORD * block_words:
        return None
    chunks = map(pretokenizer.split, iter_decoded_chunks(batch["text"]))
    encoded_chunks, word_counts = zip(
        *((words.dictionary_encode(), chunk_counts) for words, chunk_counts in chunks)
    )
    # Arrow's default allocator would retain the memory of resized hash tables for the lifetime of the worker.
    encoded_words = pa.concat_arrays(encoded_chunks, pa.system_memory_pool())
    if (
        len(batch) > 1
        and max(len(encoded_words), _REPEATS * len(encoded_words.dictionary))
        > block_words
    ):
        return None
    word_indices = pa.ListArray.from_arrays(
        np.concatenate([[0], *word_counts]).cumsum(), encoded_words.indices
    )
    docs = pa.StructArray.from_arrays(
        [batch["doc_id"], word_indices], ["doc_id", "words"]
    )
    groups = pa.ListArray.from_arrays(
        np.linspace(0, len(docs), _GROUPS + 1, dtype=np.int32), docs
    )
    columns = {"words": encoded_words.dictionary, "groups": groups}
    return pa.record_batch(
        {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in columns.items()
        }
    )
