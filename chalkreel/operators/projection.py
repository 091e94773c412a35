"""Project unit vectors onto two-dimensional maps using principal component analysis (PCA).

A map is defined by a mean vector and two principal components. Both are computed exactly from partial sums over
slices of the rows, so a map can cover any number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chalkreel.functions.matrices import iter_blocks, round_to_grid, to_matrix
from chalkreel.operators.unit_vectors import sum_over_batches
from chalkreel.schemas import VECTOR_DIMENSIONS
from chalkreel.scratch import materialize_scratch_table

SLICE_ROWS = 4_096
SUMMARIES_PER_MERGE = 64

_SUMMARY_SCHEMA = "_map bigint, _slice bigint, _slices bigint, summary binary"


def project_with_global_pca(
    points: DataFrame, dims: int = VECTOR_DIMENSIONS
) -> DataFrame:
    """Replace each unit ``vector`` with ``x`` and ``y`` from a PCA fitted on all rows. ``points`` is read twice."""
    model = _fit_pca(
        sum_over_batches(
            points.select("vector"), _compute_gram_matrix, (dims + 1, dims + 1)
        )
    )

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _with_coordinates(batch, model[0], model[1:])
            for batch in iter_blocks(batches)
        )

    return points.mapInArrow(project_batches, _projected_schema(points))


def project_separately(
    points: DataFrame,
    map_id: str,
    slice_rows: int = SLICE_ROWS,
    summaries_per_merge: int = SUMMARIES_PER_MERGE,
) -> DataFrame:
    """Replace each unit ``vector`` with ``x`` and ``y`` from a PCA fitted per ``map_id``, a bigint column.

    Each map's points are hash-partitioned into slices by ``id``. The slices' Gram matrices are summed by tree
    aggregation, and the task holding a map's final sum fits the PCA. Only the mean and components are sent back
    to the slices.
    """
    num_slices = F.ceil(F.count("*") / slice_rows).alias("_slices")
    sizes = materialize_scratch_table(
        points.groupBy(F.col(map_id).alias("_map")).agg(num_slices)
    )
    joined = points.withColumn("_map", F.col(map_id)).join(sizes, "_map")
    # The aggregation and the projection both reuse this shuffle.
    partitioned = joined.withColumn(
        "_slice", F.expr("pmod(xxhash64(id), _slices)")
    ).repartition("_map", "_slice")

    def sum_gram_matrices(rows: pa.Table) -> pa.Table:
        totals = sum(
            np.frombuffer(cell.as_buffer())
            for cell in rows.sort_by("_slice")["summary"]
        )
        return _build_summary_row(
            rows, totals.reshape(math.isqrt(len(totals)), -1), summaries_per_merge
        )

    def merge_summaries(rows: pa.Table) -> pa.Table:
        return (
            sum_gram_matrices(rows)
            if rows["_slices"][0].as_py() > 1
            else rows.drop_columns("_merged")
        )

    summaries = partitioned.groupBy("_map", "_slice").applyInArrow(
        _summarize_slice, _SUMMARY_SCHEMA
    )
    remaining = sizes.select(F.max("_slices")).first()[0] or 0
    while remaining > 1:
        regrouped = summaries.withColumn(
            "_merged", F.expr(f"_slice div {summaries_per_merge}")
        )
        summaries = regrouped.groupBy("_map", "_merged").applyInArrow(
            merge_summaries, _SUMMARY_SCHEMA
        )
        remaining = math.ceil(remaining / summaries_per_merge)

    slice_expr = "explode(sequence(0, _slices - 1)) AS _slice"
    slice_models = (
        summaries.select("_map", "summary")
        .join(sizes, "_map")
        .selectExpr("_map", slice_expr, "summary")
    )
    cogrouped = partitioned.groupBy("_map", "_slice").cogroup(
        slice_models.groupBy("_map", "_slice")
    )
    return cogrouped.applyInArrow(_project_slice, _projected_schema(points))


def _projected_schema(points: DataFrame) -> StructType:
    return points.drop("vector").schema.add("x", "double").add("y", "double")


def _compute_gram_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    """Compute the Gram matrix of the vectors augmented with a 1, so that the last row holds their sum and count."""
    augmented = np.column_stack([to_matrix(rows["vector"]), np.ones(len(rows))])
    return augmented.T @ augmented


def _fit_pca(gram: np.ndarray) -> np.ndarray:
    sums = gram[-1, :-1]
    mean = sums / max(gram[-1, -1], 1)
    return np.vstack(
        [
            mean,
            np.linalg.eigh(gram[:-1, :-1] - np.outer(sums, mean)).eigenvectors.T[::-1][
                :2
            ],
        ]
    )


def _summarize_slice(rows: pa.Table) -> pa.Table:
    return _build_summary_row(rows, _compute_gram_matrix(rows.sort_by("id")), 1)


def _build_summary_row(rows: pa.Table, gram: np.ndarray, fan_in: int) -> pa.Table:
    """Build the row for up to ``fan_in`` slices: their Gram matrix, or the fitted PCA if they cover the whole map."""
    map_id, index, num_slices = (
        rows[name][0].as_py() for name in ("_map", "_slice", "_slices")
    )
    remaining = math.ceil(num_slices / fan_in)
    summary = gram if remaining > 1 else _fit_pca(gram)
    return pa.table(
        {
            "_map": [map_id],
            "_slice": [index // fan_in],
            "_slices": [remaining],
            "summary": [summary.tobytes()],
        }
    )


def _project_slice(rows: pa.Table, summaries: pa.Table) -> pa.Table:
    model = np.frombuffer(summaries["summary"][0].as_py()).reshape(3, -1)
    return _with_coordinates(
        rows.drop_columns(["_map", "_slice", "_slices"]), model[0], model[1:]
    )


def _with_coordinates(
    rows: pa.Table | pa.RecordBatch, mean: np.ndarray, components: np.ndarray
):
    # Eigenvector signs are arbitrary, so make each component's largest-magnitude entry positive for determinism.
    components = round_to_grid(
        components
        * np.sign(components[[0, 1], np.abs(components).argmax(axis=1)])[:, None]
    )
    x, y = components @ (to_matrix(rows["vector"]) - round_to_grid(mean)).T
    return (
        rows.drop_columns("vector")
        .append_column("x", pa.array(x))
        .append_column("y", pa.array(y))
    )
