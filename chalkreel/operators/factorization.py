"""Distributed truncated SVD of a sparse matrix that is too large for one machine in both dimensions.

Uses randomised subspace iteration (Halko et al., "Finding structure with randomness", 2011). The basis is a table with
one row per matrix column. In each pass, a block of matrix rows receives only the basis rows for the columns it uses,
multiplies them by the block and its transpose, and emits one partial result per column to be summed. A column that
appears in every row therefore does not become a hot key, and only a small square matrix is collected to the driver.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from chalkreel.functions.matrices import iter_blocks, round_to_grid, to_lists, to_matrix
from chalkreel.operators.unit_vectors import sum_over_batches
from chalkreel.scratch import materialize_scratch_table

PASSES = 3
# Extra basis vectors beyond the requested rank, which speed up convergence of the leading vectors.
OVERSAMPLING = 16
BLOCK_ENTRIES = 1 << 21

_ROWS_PER_BATCH = 16_384
_COLUMNS_PER_BATCH = 2_048
# Values are quantised to integers at this scale so that cross-product sums do not depend on summation order.
_QUANTIZATION_SCALE = 1 << 20
# Components below this fraction of the largest are rounding noise: the matrix has a lower rank than requested.
_NOISE_THRESHOLD = 1e-5


def compute_right_singular_vectors(
    rows: DataFrame, weights: DataFrame, rank: int, passes: int = PASSES, seed: int = 0
) -> DataFrame:
    """Add a ``vector`` to ``weights`` with each key's components of the top ``rank`` right singular vectors.

    Components are scaled by their singular values. Each row in ``rows`` lists the distinct bigint ``keys`` of its
    non-zero entries. An entry is the positive ``weight`` of its ``key`` in ``weights``, divided by the square root of
    the row's L2 norm, so a row's influence grows sublinearly with its length. Both inputs are read several times.
    Sums are exact, so the result does not depend on partitioning.
    """
    width = rank + OVERSAMPLING
    num_entries = rows.agg(F.sum(F.size("keys"))).first()[0] or 0
    num_blocks = max(
        math.ceil(num_entries / BLOCK_ENTRIES),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    blocked_rows = rows.selectExpr(
        f"pmod(xxhash64(keys), {num_blocks}) AS block", "keys"
    )
    block_keys = materialize_scratch_table(
        blocked_rows.selectExpr("block", "explode(keys) AS key").distinct()
    )

    random_signs = F.expr(
        f"transform(sequence(1, {width}), n -> sign(xxhash64({seed}, key, n)))"
    )
    basis = weights.select("key", "weight", random_signs.alias("vector"))
    rotation = np.eye(width)
    for _ in range(passes):
        basis, rotation, squared_singular_values = _orthonormalize(
            _multiply_by_gram_matrix(
                blocked_rows, block_keys.join(basis, "key"), rotation
            ),
            width,
        )
    projection = (rotation * np.sqrt(squared_singular_values))[:, :rank]

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return to_lists(_deterministic_matmul(to_matrix(vectors), projection))

    return weights.join(basis.select("key", project("vector").alias("vector")), "key")


def _multiply_by_gram_matrix(
    rows: DataFrame, basis: DataFrame, rotation: np.ndarray
) -> DataFrame:
    """Rotate ``basis``, whose rows are replicated per block, then multiply it by the matrix and its transpose."""
    component_names = [f"_{i}" for i in range(len(rotation))]

    def multiply_block(block: pa.Table, block_basis: pa.Table) -> pa.Table:
        order = block_basis["key"].to_numpy().argsort()
        keys, weights = (
            block_basis[name].to_numpy()[order] for name in ("key", "weight")
        )
        vectors = np.empty((len(component_names), len(block_basis)))
        inverse_order = order.argsort()
        for batch_slice in (
            slice(start, start + _COLUMNS_PER_BATCH)
            for start in range(0, len(block_basis), _COLUMNS_PER_BATCH)
        ):
            vectors[:, inverse_order[batch_slice]] = _deterministic_matmul(
                to_matrix(block_basis["vector"][batch_slice]), rotation
            ).T
        vectors *= weights
        _multiply_block_gram_in_place(vectors, block, keys, weights)
        return pa.table([keys, weights, *vectors], ["key", "weight", *component_names])

    schema = ", ".join(
        ["key long", *(f"{name} double" for name in ["weight", *component_names])]
    )
    partial_products = (
        rows.groupBy("block")
        .cogroup(basis.groupBy("block"))
        .applyInArrow(multiply_block, schema)
    )
    sum_exprs = ", ".join(f"weight * sum({name})" for name in component_names)
    return partial_products.groupBy("key", "weight").agg(
        F.expr(f"array({sum_exprs}) AS vector")
    )


def _multiply_block_gram_in_place(
    vectors: np.ndarray, block: pa.Table, keys: np.ndarray, weights: np.ndarray
) -> None:
    """Multiply ``vectors``, whose elements align with the sorted ``keys``, in place by a block and its transpose.

    Vectors are processed one at a time over row batches, so no dense vector is materialised for a row of the block.
    """
    sparse_batches = []
    for batch in iter_blocks(block.to_batches(), _ROWS_PER_BATCH):
        row_indices = np.arange(len(batch), dtype=np.uint16).repeat(
            batch["keys"].value_lengths()
        )
        col_indices = keys.searchsorted(batch["keys"].flatten()).astype(np.int32)
        sparse_batches.append(
            (
                row_indices,
                col_indices,
                np.sqrt(
                    np.bincount(row_indices, weights[col_indices] ** 2, len(batch))
                ),
            )
        )
    for vector in vectors:
        total = np.zeros(len(vector))
        for row_indices, col_indices, row_norms in sparse_batches:
            row_products = round_to_grid(
                np.bincount(row_indices, vector.take(col_indices), len(row_norms))
                / row_norms
            )
            total += np.bincount(
                col_indices, row_products.take(row_indices), len(vector)
            )
        vector[:] = total


def _orthonormalize(
    basis: DataFrame, width: int
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the materialised basis, the transform that orthonormalises it, and its singular values, largest first."""
    observation = Observation()
    basis = materialize_scratch_table(
        basis.observe(
            observation,
            F.expr("max(greatest(array_max(vector), -array_min(vector))) AS peak"),
        )
    )
    step_size = (observation.get["peak"] or 1) / _QUANTIZATION_SCALE

    def compute_gram_matrix(batch: pa.RecordBatch) -> np.ndarray:
        quantized = np.rint(to_matrix(batch["vector"]) / step_size)
        return (quantized.T @ quantized).astype(np.int64)

    gram_matrix = sum_over_batches(
        basis.select("vector"), compute_gram_matrix, (width, width), np.int64
    )
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(gram_matrix.astype(float))
    )
    singular_values = np.sqrt(eigenvalues.clip(0)) * step_size
    return (
        basis,
        eigenvectors
        / np.where(
            singular_values > _NOISE_THRESHOLD * singular_values[0],
            singular_values,
            np.inf,
        ),
        singular_values,
    )


def _deterministic_matmul(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply matrices without optimised BLAS, where a row's rounding can depend on the other rows in the batch."""
    return np.einsum("ij,jk->ik", rows, matrix)
