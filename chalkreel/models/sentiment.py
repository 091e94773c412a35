"""An offline sentiment model: naive Bayes over hashed words, trained on comments that already have a score.

Training is a single aggregation. Feature hashing caps the model at ``NUM_BUCKETS`` rows regardless of vocabulary
size, so it can be shipped in the task closure and scoring needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.text import tokens

NUM_BUCKETS = 1 << 18

# Listed in tie-breaking order, so that an untrained model predicts 3.
SCORES = (3, 4, 2, 5, 1)

# Pseudo-count per word, split across scores in proportion to their word totals, so rare words have little influence.
_PRIOR_COUNT = 30

# Every text is counted in this extra bucket, so it captures the class prior.
_BIAS_BUCKET = NUM_BUCKETS

# Log-likelihoods are stored as fixed-point integers so that sums are exact.
_FIXED_POINT_SCALE = 1e6


@dataclass(frozen=True)
class SentimentModel:
    """Naive Bayes log-likelihood weights (``evidence``) for each observed bucket and each of ``SCORES``."""

    buckets: np.ndarray
    evidence: np.ndarray

    @classmethod
    def fit(cls, comments: DataFrame) -> SentimentModel:
        """Fit the model on the ``text`` and ``sentiment_score`` columns of ``comments``."""
        features = comments.select(
            "sentiment_score", F.explode(_hash_features("text")).alias("bucket")
        )
        count_exprs = [
            F.expr(f"count_if(sentiment_score = {score})") for score in SCORES
        ]
        table = features.groupBy("bucket").agg(*count_exprs).toArrow()
        buckets, *columns = (column.to_numpy() for column in table.columns)
        counts = np.column_stack(columns)
        is_word = buckets != _BIAS_BUCKET

        class_totals = counts[is_word].sum(axis=0) + 1
        pseudo_counts = _PRIOR_COUNT * class_totals / class_totals.sum()
        weights = np.log(
            np.where(
                is_word[:, None], (counts + pseudo_counts) / pseudo_counts, counts + 1
            )
        )
        return cls(buckets, np.rint(weights * _FIXED_POINT_SCALE).astype(np.int32))

    def score(self, text: Column | str) -> Column:
        """Predict the most likely score from 1 to 5 for each text, or null for null text."""

        @F.arrow_udf("int")
        def predict_score(texts: pa.Array) -> pa.Array:
            weights = np.zeros((NUM_BUCKETS + 1, len(SCORES)), np.int32)
            weights[self.buckets] = self.evidence
            lengths = texts.value_lengths().to_numpy()
            totals = np.add.reduceat(
                weights[texts.flatten().to_numpy()],
                np.cumsum(lengths) - lengths,
                dtype=np.int64,
            )
            return pa.array(SCORES, pa.int32()).take(totals.argmax(axis=1))

        return F.when(F.isnotnull(text), predict_score(_hash_features(text)))


def _hash_features(text: Column | str) -> Column:
    word_buckets = F.transform(
        tokens(text), lambda token: F.pmod(F.hash(token), F.lit(NUM_BUCKETS))
    )
    return F.array_union(word_buckets, F.array(F.lit(_BIAS_BUCKET)))
