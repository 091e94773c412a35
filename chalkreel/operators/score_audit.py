"""Audit stored sentiment scores against cross-validated predictions from the comment vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.matrices import iter_blocks, round_to_grid, to_matrix
from chalkreel.operators.unit_vectors import sum_over_batches
from chalkreel.schemas import VECTOR_DIMENSIONS

NUM_FOLDS = 5
LOWEST_SCORE = 1
NEUTRAL_SCORE = 3
HIGHEST_SCORE = 5

# Minimum absolute prediction error at which a stored score is flagged as disputed.
DISPUTE_THRESHOLD = 2


def assign_fold(text_col: str) -> Column:
    """Assign a fold by hashing the comment text. Duplicate texts share a fold, which prevents data leakage."""
    return F.pmod(F.xxhash64(text_col), F.lit(NUM_FOLDS)).cast("int")


def cross_validate_scores(
    points: DataFrame, penalty: float = 0.1, dims: int = VECTOR_DIMENSIONS
) -> DataFrame:
    """Replace the unit ``vector`` with an out-of-fold ``predicted`` score and a ``disputed`` flag.

    ``points`` must also have ``fold`` and ``sentiment_score`` columns, and is read twice. One scan computes each
    fold's Gram matrix, then each fold's ridge regression is solved from the sum of the other folds' matrices.
    """

    def compute_fold_grams(batch: pa.RecordBatch) -> np.ndarray:
        targets = (
            batch["sentiment_score"].to_numpy().clip(LOWEST_SCORE, HIGHEST_SCORE)
            - NEUTRAL_SCORE
        )
        matrix = np.column_stack([_build_feature_matrix(batch["vector"]), targets])
        folds = batch["fold"].to_numpy()
        return np.array(
            [
                subset.T @ subset
                for subset in (matrix[folds == fold] for fold in range(NUM_FOLDS))
            ]
        )

    examples = points.select("fold", "sentiment_score", "vector")
    fold_grams = sum_over_batches(
        examples, compute_fold_grams, (NUM_FOLDS, dims + 2, dims + 2)
    )
    train = np.array(
        [np.delete(fold_grams, fold, axis=0).sum(axis=0) for fold in range(NUM_FOLDS)]
    )
    weights = round_to_grid(
        np.linalg.solve(
            train[:, :-1, :-1] + penalty * np.eye(dims + 1), train[:, :-1, -1:]
        )[:, :, 0]
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches):
            scores_by_model = (
                NEUTRAL_SCORE + weights @ _build_feature_matrix(batch["vector"]).T
            )
            scores = np.rint(batch["fold"].to_numpy().choose(scores_by_model)).clip(
                LOWEST_SCORE, HIGHEST_SCORE
            )
            yield batch.drop_columns("vector").append_column(
                "predicted", pa.array(scores, pa.int32())
            )

    predictions = points.mapInArrow(
        predict, points.drop("vector").schema.add("predicted", "integer")
    )
    return predictions.withColumn("disputed", _absolute_error() >= DISPUTE_THRESHOLD)


def compute_fold_errors(predictions: DataFrame) -> DataFrame:
    """Summarize ``cross_validate_scores`` output per fold: row count, mean absolute error and disputed count."""
    return predictions.groupBy("fold").agg(
        F.count("*").alias("n"),
        F.avg(_absolute_error()).alias("mean_absolute_error"),
        F.count_if("disputed").alias("n_disputed"),
    )


def _absolute_error() -> Column:
    return F.expr("abs(bigint(predicted) - sentiment_score)")


def _build_feature_matrix(vectors: pa.Array) -> np.ndarray:
    return np.column_stack([to_matrix(vectors), np.ones(len(vectors))])
