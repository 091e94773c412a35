"""Column expressions for embedding vectors.

Parsing runs in Arrow kernels, which parse decimal strings several times faster than ``split`` and ``cast``.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from chalkreel.functions.matrices import (
    STATUSES,
    validate_vectors,
    to_lists,
    to_text,
    usable_vectors,
)
from chalkreel.schemas import VECTOR_DIMENSIONS


def parsed_vector(vector: Column | str, dims: int = VECTOR_DIMENSIONS) -> Column:
    """Parse a vector string or numeric array into an unnormalised ``array<double>``. Unusable vectors become null."""

    @F.arrow_udf("array<double>")
    def parse_vector(column: pa.Array) -> pa.Array:
        is_usable, matrix = usable_vectors(column, dims)
        return to_lists(matrix, is_usable)

    return parse_vector(vector)


def vector_status(vector: Column | str, dims: int = VECTOR_DIMENSIONS) -> Column:
    """Return the first matching status: ``null_text``, ``unparsable``, ``wrong_length``, ``zero`` or ``usable``."""

    @F.arrow_udf("string")
    def get_vector_status(column: pa.Array) -> pa.Array:
        return pa.array(STATUSES).take(validate_vectors(column, dims)[0])

    return get_vector_status(vector)


def vector_norm(vector: str) -> Column:
    """Compute the L2 norm of each vector in a numeric array column."""
    return F.expr(
        f"sqrt(aggregate({vector}, 0D, (total, value) -> total + value * value))"
    )


def format_vector(vector: str, dims: int = VECTOR_DIMENSIONS) -> Column:
    """Format a numeric array column as ``[a, b, ...]`` in single precision. Unusable vectors become null."""

    @F.arrow_udf("string")
    def serialize_vector(column: pa.Array) -> pa.Array:
        is_usable, matrix = usable_vectors(column, dims)
        return to_text(matrix.astype("f4")).take(
            pa.array(is_usable.cumsum() - 1, mask=~is_usable)
        )

    return serialize_vector(vector)
