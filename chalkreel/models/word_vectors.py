"""An offline approximation of the sentence embedding model, trained on stored embeddings and their texts.

A word vector is the weighted mean embedding of the texts containing that word, with shorter texts weighted higher.
A new text is embedded as the global mean plus the weighted offsets of its words from that mean. The model is a
table with one row per word, built by a single aggregation over all stored texts, so vocabulary size is unbounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.matrices import (
    iter_blocks,
    to_lists,
    to_matrix,
    pack_vectors,
    normalize_rows,
    usable_unit_vectors,
)
from chalkreel.functions.text import tokens
from chalkreel.operators.unit_vectors import mean_vectors
from chalkreel.schemas import VECTOR_DIMENSIONS

# The empty term is added to every text, so its vector is the global mean.
_BIAS_TERM = ""
_POSTINGS_PER_BATCH = 16_384
_DECIMALS = 5


def learn_word_vectors(examples: DataFrame, dims: int = VECTOR_DIMENSIONS) -> DataFrame:
    """Train on ``text`` and ``vector`` rows; return each ``term``, its total weight ``size`` and packed ``vector``."""

    def compute_partial_means(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            valid_mask, unit_vectors = usable_unit_vectors(block["vector"], dims)
            term_lists = block["terms"].filter(valid_mask)
            terms = term_lists.flatten().dictionary_encode()
            weights = _compute_length_weights(term_lists.value_lengths().to_numpy())
            text_ids, term_ids = (
                term_lists.value_parent_indices().to_numpy(),
                terms.indices.to_numpy(),
            )
            weighted, order = unit_vectors * weights[:, None], term_ids.argsort(
                kind="stable"
            )
            for chunk in (
                order[i : i + _POSTINGS_PER_BATCH]
                for i in range(0, len(order), _POSTINGS_PER_BATCH)
            ):
                unique_term_ids, starts = np.unique(term_ids[chunk], return_index=True)
                weight_sums = np.add.reduceat(weights[text_ids[chunk]], starts)
                vector_sums = np.array(
                    [
                        weighted[ids].sum(axis=0)
                        for ids in np.split(text_ids[chunk], starts[1:])
                    ]
                )
                means = pack_vectors(vector_sums / weight_sums[:, None])
                yield pa.record_batch(
                    {
                        "term": terms.dictionary.take(unique_term_ids),
                        "weight": weight_sums,
                        "vector": means,
                    }
                )

    tokenized = examples.select(_extract_terms().alias("terms"), "vector")
    return mean_vectors(
        tokenized.mapInArrow(
            compute_partial_means, "term string, weight double, vector binary"
        ),
        "term",
        "weight",
    )


def embed_with_word_vectors(requests: DataFrame, word_vectors: DataFrame) -> DataFrame:
    """Embed each request's ``text`` as a unit ``vector`` keyed by ``request_id``. An empty model yields no rows."""

    @F.arrow_udf("array<float>")
    def pool_word_vectors(term_lists: pa.Array) -> pa.Array:
        vectors = []
        for terms in term_lists:
            weights = terms.values.field("size").to_numpy()[1:]
            means = to_matrix(terms.values.field("vector"))
            # Shrink rare words towards the global mean.
            vectors.append(
                means[0]
                + _compute_length_weights(len(means))
                * (weights / (weights + 1))
                @ (means[1:] - means[0])
            )
        return to_lists(
            normalize_rows(np.array(vectors)).round(_DECIMALS).astype(np.float32)
        )

    matched = requests.select(
        "request_id", F.explode(_extract_terms()).alias("term")
    ).join(word_vectors, "term")
    per_request = matched.groupBy("request_id").agg(
        F.expr("sort_array(collect_list(struct(term, size, vector))) AS known")
    )
    return per_request.select("request_id", pool_word_vectors("known").alias("vector"))


def _extract_terms() -> Column:
    return F.array_union(F.array(F.lit(_BIAS_TERM)), tokens("text"))


def _compute_length_weights(term_counts: np.ndarray | int) -> np.ndarray:
    return np.maximum(term_counts - 1, 1) ** -0.5
