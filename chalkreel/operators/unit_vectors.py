"""Vector primitives for machine learning: L2 normalization, averaging and tree aggregation of statistics."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chalkreel.functions.matrices import (
    iter_blocks,
    round_to_grid,
    to_matrix,
    pack_vectors,
    normalize_rows,
    usable_vectors,
)
from chalkreel.schemas import VECTOR_DIMENSIONS

# Number of partial results merged per task, and the maximum number collected to the driver.
_TREE_FAN_IN = 16


def with_unit_vectors(
    df: DataFrame, dims: int = VECTOR_DIMENSIONS, digest: str | None = None
) -> DataFrame:
    """Normalize ``vector`` to unit length and pack it, dropping rows whose vector is invalid.

    If ``digest`` is set, add a column of that name with a hash of the raw values, independent of their encoding.
    """

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_blocks(batches):
            is_valid, vectors = usable_vectors(batch["vector"], dims)
            valid_rows = batch.drop_columns("vector").filter(is_valid)
            if digest:
                # Adding zero converts -0.0 to 0.0, so both hash the same.
                hashes = [
                    hashlib.sha256(vector).digest()[:16] for vector in vectors + 0.0
                ]
                valid_rows = valid_rows.append_column(
                    digest, pa.array(hashes, pa.binary())
                )
            yield valid_rows.append_column(
                "vector", pack_vectors(round_to_grid(normalize_rows(vectors)))
            )

    added_columns = (f"binary(NULL) AS {name}" for name in (digest, "vector") if name)
    return df.mapInArrow(
        normalize_batches, df.drop("vector").selectExpr("*", *added_columns).schema
    )


def mean_vectors(points: DataFrame, key: str, weight_expr: str = "1L") -> DataFrame:
    """Compute the weighted mean per ``key`` as a packed ``vector``, with the sum of SQL ``weight_expr`` as ``size``.

    Like a built-in aggregate, this pre-aggregates on the map side, shuffling at most one row per key and task.
    """

    def merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carryover = []
        for batch in iter_blocks(batches):
            block = pa.concat_batches([*carryover, batch])
            ends = pc.run_end_encode(block[key]).run_ends.to_numpy()
            starts = np.concatenate([[0], ends[:-1]])
            weights = block["size"].to_numpy()
            sizes = np.add.reduceat(weights, starts)
            means = (
                np.add.reduceat(to_matrix(block["vector"]) * weights[:, None], starts)
                / sizes[:, None]
            )
            merged = pa.record_batch(
                [block[key].take(starts), sizes, pack_vectors(means)],
                schema=batch.schema,
            )
            yield merged[:-1]
            carryover = [merged[-1:]]
        yield from carryover

    def aggregate_partitions(df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(key).mapInArrow(merge_runs, df.schema)

    return aggregate_partitions(
        aggregate_partitions(
            points.selectExpr(key, f"{weight_expr} AS size", "vector")
        ).repartition(key)
    )


def dot_product(left: str, right: str) -> Column:
    """Compute the row-wise dot product of two packed vector columns."""

    @F.arrow_udf("double")
    def dot(left_vectors: pa.Array, right_vectors: pa.Array) -> pa.Array:
        return pa.array(
            np.einsum("ij,ij->i", to_matrix(left_vectors), to_matrix(right_vectors))
        )

    return dot(left, right)


def absolute_sum(vector_column: str) -> Column:
    """Compute the L1 norm (sum of absolute values) of each vector in a packed vector column."""

    @F.arrow_udf("double")
    def l1_norm(vectors: pa.Array) -> pa.Array:
        return pa.array(np.abs(to_matrix(vectors)).sum(axis=1))

    return l1_norm(vector_column)


def sum_over_batches(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    dtype=np.float64,
) -> np.ndarray:
    """Map each Arrow batch of ``df`` to an array of fixed ``shape`` and sum the arrays with a tree reduction."""
    return tree_reduce_batches(df, map_fn, np.add, lambda: np.zeros(shape, dtype))


def tree_reduce_batches(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], np.ndarray],
    combine_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    zero_factory: Callable[[], np.ndarray],
) -> np.ndarray:
    """Map each Arrow batch and tree-reduce the results. ``combine_fn`` must keep the shape of ``zero_factory()``."""
    shape = zero_factory().shape
    dtype = zero_factory().dtype

    def unpack(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(value.as_buffer(), dtype).reshape(shape)
            for batch in batches
            for value in batch["total"]
        )

    def reduce_and_pack(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {"total": [reduce(combine_fn, arrays, zero_factory()).tobytes()]}
        )

    partials = df.mapInArrow(
        lambda batches: reduce_and_pack(map(map_fn, iter_blocks(batches))),
        "total binary",
    )
    num_partitions = df.rdd.getNumPartitions()
    while num_partitions > _TREE_FAN_IN:
        num_partitions = math.ceil(num_partitions / _TREE_FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            lambda batches: reduce_and_pack(unpack(batches)), "total binary"
        )
    return reduce(combine_fn, unpack(partials.toArrow().to_batches()), zero_factory())
