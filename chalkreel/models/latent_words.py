"""An offline sentence embedding model that learns word vectors from co-occurrence.

It uses latent semantic analysis (Deerwester et al., 1990): word vectors come from the top singular vectors of the
corpus TF-IDF matrix, so words used in similar contexts get similar vectors. A text's embedding is the sum of its
word vectors, so related texts are close even if they have no words in common.

The model is a table with one row per word. Training and inference use joins, so vocabulary size is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.matrices import (
    sum_rows_by_group,
    to_lists,
    to_matrix,
    to_text,
    normalize_rows,
)
from chalkreel.functions.text import token_hashes
from chalkreel.models.embedding import hashed_vectors, hash_words
from chalkreel.operators.factorization import compute_right_singular_vectors
from chalkreel.schemas import VECTOR_DIMENSIONS
from chalkreel.scratch import materialize_with_count, materialize_scratch_table

# Number of latent dimensions. If this is too high, the model generalises poorly for rare words.
RANK = 64
BLOCK_ROWS = 4_096

# Rare words have noisy vectors, so their IDF weights are shrunk. At this document frequency the weight is halved.
_SHRINKAGE_PRIOR = 2


@dataclass(frozen=True)
class LatentSemanticModel:
    """An LSA model: a ``table`` of each ``term``, its corpus frequency ``total_freq`` and its latent ``vector``."""

    table: DataFrame

    @classmethod
    def fit(
        cls, texts: DataFrame, rank: int = RANK, seed: int = 0
    ) -> LatentSemanticModel:
        """Fit the model on the ``tokens`` column of ``texts``, which is scanned twice.

        Words are deduplicated within each text, and texts by their word set, so copied texts add no extra weight.
        """
        keys = F.sort_array(
            F.array_distinct(F.transform("tokens", lambda token: F.xxhash64(token)))
        )
        docs, n_docs = materialize_with_count(
            texts.select(keys.alias("keys")).distinct()
        )
        docs = docs.filter("size(keys) > 0")
        doc_freqs = docs.select(F.explode("keys").alias("key")).groupBy("key").count()
        idf = materialize_scratch_table(
            doc_freqs.withColumn("weight", F.log((n_docs + 1) / F.col("count")))
        )

        @F.arrow_udf("array<float>")
        def rescale_vectors(vectors: pa.Array, norms: pa.Array) -> pa.Array:
            return to_lists(
                (normalize_rows(to_matrix(vectors)) * norms.to_numpy()[:, None]).astype(
                    np.float32
                )
            )

        vector = rescale_vectors(
            "vector", F.expr(f"weight * count / (count + {_SHRINKAGE_PRIOR})")
        )
        word_vectors = compute_right_singular_vectors(
            docs, idf, rank, seed=seed
        ).select("key", vector.alias("vector"))
        terms = (
            texts.select(F.explode("tokens").alias("term"))
            .groupBy("term")
            .agg(F.count("*").alias("total_freq"))
        )
        return cls(
            terms.withColumn("key", F.xxhash64("term"))
            .join(word_vectors, "key")
            .drop("key")
        )

    def embed(
        self,
        df: DataFrame,
        columns: Mapping[str, str],
        dims: int = VECTOR_DIMENSIONS,
        as_text: bool = False,
    ) -> DataFrame:
        """Add embedding columns like ``enrichment.embed_text``, using feature hashing for texts with no known words.

        ``df`` is scanned several times and hash-partitioned into blocks by its first column, which should be unique.
        Each word vector is sent to a block only once, however often the word occurs in it.
        """
        n_blocks = max(
            math.ceil(df.count() / BLOCK_ROWS),
            df.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = F.pmod(F.xxhash64(df.columns[0]), F.lit(n_blocks))
        passthrough_cols = df.drop(*columns).columns
        hash_cols = (hash_words(text).alias(name) for name, text in columns.items())
        hashed_df = df.select(*passthrough_cols, *hash_cols, block_id.alias("_block"))
        word_hash = F.explode(F.concat(*map(token_hashes, columns.values())))
        block_words = materialize_scratch_table(
            df.select(block_id.alias("block"), word_hash.alias("key")).distinct()
        )
        block_vectors = block_words.join(
            self.table.select(F.xxhash64("term").alias("key"), "vector"), "key"
        )

        def embed_block(block: pa.Table, vectors: pa.Table) -> pa.Table:
            embedded = block.select(passthrough_cols)
            for name in columns:
                matrix = _compute_embeddings(
                    block[name].combine_chunks(), vectors, dims
                )
                embedded = embedded.append_column(
                    name, to_text(matrix) if as_text else to_lists(matrix)
                )
            return embedded

        typed_null = F.lit(None).cast("string" if as_text else "array<float>")
        schema = df.select(
            *passthrough_cols, *(typed_null.alias(name) for name in columns)
        ).schema
        return (
            hashed_df.groupBy("_block")
            .cogroup(block_vectors.groupBy("block"))
            .applyInArrow(embed_block, schema)
        )


def format_padded_vector(vector_col: str, dims: int = VECTOR_DIMENSIONS) -> Column:
    """Zero-pad a column of word vectors to ``dims`` and format each as ``[a, b, ...]``."""

    @F.arrow_udf("string")
    def pad_and_format(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors).astype(np.float32)
        return to_text(np.pad(matrix, [(0, 0), (0, dims - matrix.shape[1])]))

    return pad_and_format(vector_col)


def _compute_embeddings(
    hashes: pa.StructArray, vectors: pa.Table, dims: int
) -> np.ndarray:
    words = hashes.field("words")
    matrix = np.zeros((len(hashes), dims))
    if len(vectors):
        # Map out-of-vocabulary words to an extra row of zeros.
        lookup = np.pad(to_matrix(vectors["vector"]), [(0, 1), (0, 0)])
        indices = (
            pc.index_in(words.flatten(), vectors["key"])
            .fill_null(len(vectors))
            .to_numpy()
        )
        matrix[:, : lookup.shape[1]] = sum_rows_by_group(
            lookup, indices, words.value_lengths().to_numpy()
        )
    needs_fallback = ~matrix.any(axis=1)
    matrix[needs_fallback] = hashed_vectors(hashes.filter(needs_fallback), dims)
    return normalize_rows(matrix).astype(np.float32)
