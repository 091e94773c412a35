"""L2-normalised text embeddings, from a user-supplied sentence model or from offline feature hashing.

Feature hashing (Weinberger et al., 2009) captures word overlap only, not semantic similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkreel.functions.matrices import (
    to_lists,
    to_text,
    normalize_rows,
    usable_vectors,
)
from chalkreel.functions.text import null_if_empty, token_hashes
from chalkreel.models.inference import TextModel, predict
from chalkreel.schemas import VECTOR_DIMENSIONS

_ROWS_PER_STEP = 1_024


def embedding(
    text: Column | str,
    model: TextModel | None = None,
    dims: int = VECTOR_DIMENSIONS,
    as_text: bool = False,
) -> Column:
    """The text's unit vector, as ``array<float>`` or, with ``as_text``, as ``[a, b, ...]``.

    Null or empty text gives all zeros, as does a text on which the model fails or returns no usable vector.
    """
    format_vectors = to_text if as_text else to_lists

    @F.arrow_udf("string" if as_text else "array<float>")
    def embed(column: pa.Array) -> pa.Array:
        vectorize = hashed_vectors if model is None else _predicted_vectors
        batches = (
            column.slice(start, _ROWS_PER_STEP)
            for start in range(0, len(column), _ROWS_PER_STEP)
        )
        return pa.concat_arrays(
            [
                format_vectors(
                    normalize_rows(vectorize(batch, dims)).astype(np.float32)
                )
                for batch in batches
            ]
        )

    if model is not None:
        return embed(predict(null_if_empty(text), model, pa.list_(pa.float64())))
    hashes = hash_words(text)
    return embed(hashes.withField("words", F.array_distinct(hashes.words)))


def hash_words(text: Column | str) -> Column:
    """Return a struct of token hashes (``words``) and the full-text hash (``whole``, null for null or empty text)."""
    text_hash = F.when(null_if_empty(text).isNotNull(), F.xxhash64(text))
    return F.struct(token_hashes(text).alias("words"), text_hash.alias("whole"))


def hashed_vectors(hashes: pa.StructArray, dims: int) -> np.ndarray:
    """Apply signed feature hashing to the output of ``hash_words``: each word adds 1 or -1 to one dimension."""
    words, text_hashes = hashes.flatten()
    word_hashes = words.flatten().to_numpy()
    row_indices = np.repeat(np.arange(len(words)), words.value_lengths().to_numpy())
    matrix = np.zeros((len(words), dims), np.float32)
    np.add.at(
        matrix,
        (row_indices, word_hashes % dims),
        np.where(word_hashes < 0, np.float32(-1), np.float32(1)),
    )
    # Fall back to the full-text hash when a text has no words or their contributions cancel out.
    zero_rows = np.flatnonzero(
        ~matrix.any(axis=1) & text_hashes.is_valid().to_numpy(zero_copy_only=False)
    )
    matrix[zero_rows, pc.fill_null(text_hashes, 0).to_numpy()[zero_rows] % dims] = 1
    return matrix


def _predicted_vectors(vectors: pa.Array, dims: int) -> np.ndarray:
    valid_rows, values = usable_vectors(vectors, dims)
    matrix = np.zeros((len(vectors), dims))
    matrix[valid_rows] = values
    return matrix
