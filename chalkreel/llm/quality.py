"""A quality classifier: kernel ridge regression on document statistics, calibrated into probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size linear model, so
training is a single pass in which each partition computes partial sums of the normal equations. Keeping those sums
per fold gives each labelled row an out-of-fold score, and isotonic regression on these scores
(Zadrozny and Elkan, 2002) provides the calibration. Every labelled row is used.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.matrices import to_matrix
from chalkreel.llm.rows import (
    doc_id,
    make_row_udf,
    row_key,
    stored,
    text_bytes,
    exclude_rows,
)
from chalkreel.llm.words import Words, distinct
from chalkreel.operators.unit_vectors import sum_over_batches

THRESHOLD = 0.3
FOLDS = 4
# Number of equal-width histogram bins for raw scores from -0.5 to 1.5. Out-of-range scores go to the edge bins.
SCORE_STEPS = 400

_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "sentence_marks": b".,;:?",
    "exclamations": b"!",
    "symbols": b"#$%&*+=@\\^_`~",
    "layout_marks": b"|<>[]{}/",
}
_MEMBERSHIP = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)
STATISTICS = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "words_per_line",
    "short_words",
    "commonest_word",
    "repeated_words",
    "repeated_word_pairs",
    "repeated_phrases",
)


def text_statistics(text: Column) -> Column:
    """Compute ``STATISTICS`` for a binary text column: byte class frequencies, log sizes and repetition ratios."""
    return make_row_udf(_compute_statistics, "array<float>")(text)


def _compute_statistics(text: bytes) -> list[float]:
    if not (words := Words(text)):
        return [0.0] * len(STATISTICS)
    class_ratios = (
        _MEMBERSHIP
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / len(text)
    )
    lengths = words.ends - words.starts
    counts = np.unique(words.hashes, return_counts=True)[1]
    log_sizes = np.log1p(
        [len(words), lengths.mean(), len(words) / (text.count(b"\n") + 1)]
    )
    bigrams, five_grams = (words.shingles(width) for width in (2, 5))
    dup_counts = [
        len(words) - len(counts),
        *(len(ngrams) - len(distinct(ngrams)) for ngrams in (bigrams, five_grams)),
    ]
    return np.concatenate(
        [
            np.sqrt(class_ratios),
            log_sizes,
            np.array([(lengths <= 3).sum(), counts.max() - 1, *dup_counts])
            / len(words),
        ]
    ).tolist()


class FourierFeatures:
    """Random Fourier features that approximate a Gaussian kernel on standardised statistics, plus a bias term."""

    def __init__(
        self,
        centre: np.ndarray,
        scale: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ):
        rng = np.random.default_rng(seed)
        self.width = n_features + 1
        self._centre = centre
        self._frequencies = rng.normal(size=(len(centre), n_features)) / (
            scale[:, None] * bandwidth
        )
        self._phases = rng.uniform(0, 2 * np.pi, n_features)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self._centre) @ self._frequencies + self._phases)
        return np.column_stack(
            [cosines * np.sqrt(2 / len(self._phases)), np.ones(len(cosines))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over ``features``, with a calibration curve mapping raw ``scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability of good quality, or 0 for a text with no words."""

        def predict_proba(column: pa.Array) -> pa.Array:
            matrix = to_matrix(column)
            calibrated = np.interp(
                self.features(matrix) @ self.weights, self.scores, self.probabilities
            )
            return pa.array(calibrated.round(9) * matrix.any(axis=1))

        return F.arrow_udf(predict_proba, "double")(statistics)


def fit_quality_model(
    examples: DataFrame,
    n_features: int = 256,
    bandwidth: float = 6.0,
    ridge: float = 0.01,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on ``statistics`` and a ``quality`` label between 0 and 1. With no examples, it predicts 0.5."""
    # Assign folds by hashing the statistics, so duplicate texts cannot leak labels across folds.
    examples = stored(
        examples.selectExpr(
            "statistics",
            "double(quality)",
            f"pmod(xxhash64(statistics), {FOLDS}) AS fold",
        )
    )
    count, sums, sum_squares = sum_over_batches(
        examples, _moments, (3, len(STATISTICS))
    )
    centre = sums / count.clip(1)
    # Floor the standard deviation so a near-constant training statistic does not make every other text an outlier.
    scale = np.sqrt((sum_squares / count.clip(1) - centre**2).clip(0.05**2))
    features = FourierFeatures(centre, scale, n_features, bandwidth, seed)

    def solve_ridge(system: np.ndarray) -> np.ndarray:
        return np.linalg.solve(
            system[:, :-1] + ridge * np.eye(features.width), system[:, -1]
        )

    fold_systems = sum_over_batches(
        examples,
        partial(_normal_equations, features),
        (FOLDS, features.width, features.width + 1),
    )
    full_system = fold_systems.sum(axis=0)
    oof_weights = np.array(
        [solve_ridge(full_system - fold_system) for fold_system in fold_systems]
    )
    totals, positives = sum_over_batches(
        examples, partial(_score_histogram, features, oof_weights), (2, SCORE_STEPS)
    )
    bin_centres = (np.arange(SCORE_STEPS) + 0.5) * 2 / SCORE_STEPS - 0.5
    return QualityModel(
        features,
        solve_ridge(full_system),
        *fit_isotonic_curve(
            bin_centres[totals > 0], totals[totals > 0], positives[totals > 0]
        ),
    )


def fit_isotonic_curve(
    scores: np.ndarray, totals: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit ``positives / totals`` over ascending scores by pool adjacent violators and return the curve's knots."""
    blocks: list[tuple[float, float, float, float]] = []
    for score, size, n_positive in zip(scores, totals, positives):
        low = score
        while blocks and blocks[-1][3] * size >= n_positive * blocks[-1][2]:
            low, _, block_size, block_positives = blocks.pop()
            size, n_positive = size + block_size, n_positive + block_positives
        blocks.append((low, score, size, n_positive))
    knots = {
        score: n_positive / size
        for low, high, size, n_positive in blocks
        for score in (low, high)
    } or {0.0: 0.5}
    return np.array(list(knots)), np.array(list(knots.values()))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, text-only quality ``score`` and ``predicted`` (1 if ``score >= threshold``).

    The model is trained on ``labels``, with columns ``doc_id`` and ``quality`` (1 for good, 0 for bad). Other label
    values and labels with no matching document are ignored; multiple labels for a document are averaged. Null texts
    and texts with no words score 0. Long texts are not truncated, duplicate rows are each scored, other columns are
    ignored, and empty input returns no rows.
    """
    features_df = _extract_features(docs)
    scored = features_df.select(
        "doc_id",
        _fit_from_labels(features_df, labels).score(F.col("statistics")).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that ``score_quality`` predicts to be good, unchanged. Statistics are computed once per text."""
    features_df = _extract_features(docs, row_key().alias("origin"))
    return exclude_rows(
        docs,
        features_df.filter(
            _fit_from_labels(features_df, labels).score(F.col("statistics")) < threshold
        ),
    )


def _extract_features(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return stored(
        docs.select(
            doc_id(), *extra_cols, text_statistics(text_bytes()).alias("statistics")
        )
    )


def _fit_from_labels(features_df: DataFrame, labels: DataFrame) -> QualityModel:
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy(doc_id())
        .agg(F.avg("quality").alias("quality"))
    )
    return fit_quality_model(
        features_df.filter(F.array_max("statistics") > 0).join(mean_labels, "doc_id")
    )


def _moments(batch: pa.RecordBatch) -> np.ndarray:
    statistics = to_matrix(batch["statistics"])
    return np.array([(statistics**power).sum(axis=0) for power in range(3)])


def _normal_equations(features: FourierFeatures, batch: pa.RecordBatch) -> np.ndarray:
    """Return the augmented matrix ``[X^T X | X^T y]`` of the normal equations for each fold."""
    augmented = np.column_stack(
        [features(to_matrix(batch["statistics"])), batch["quality"]]
    )
    folds = (augmented[batch["fold"].to_numpy() == fold] for fold in range(FOLDS))
    return np.array([fold_rows[:, :-1].T @ fold_rows for fold_rows in folds])


def _score_histogram(
    features: FourierFeatures, without_fold: np.ndarray, batch: pa.RecordBatch
) -> np.ndarray:
    raw_scores = (
        features(to_matrix(batch["statistics"]))
        * without_fold[batch["fold"].to_numpy()]
    ).sum(axis=1)
    bins = ((raw_scores + 0.5) * SCORE_STEPS / 2).astype(int).clip(0, SCORE_STEPS - 1)
    return np.array(
        [
            np.bincount(bins, weights, SCORE_STEPS)
            for weights in (None, batch["quality"].to_numpy())
        ]
    )
