"""Conversions between Arrow vector columns and NumPy matrices, for executor-side code.

A vector column holds numeric lists, strings such as ``[0.05, -0.12, ...]``, or *packed* 32-bit floats. Spark copies
lists element by element but binary values in bulk, so vectors that are passed to Python repeatedly are packed.
A vector is *usable* if it has the expected dimension and its values are finite and not all zero.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

STATUSES = ("null_text", "unparsable", "wrong_length", "zero", "usable")
_NULL, _UNPARSABLE, _WRONG_LENGTH, _ZERO, _USABLE = range(len(STATUSES))

# Unit vectors quantised to multiples of 1 / GRID_SCALE are exact in float32, and their dot products are exact in
# float64. Models trained on them are therefore independent of partitioning and summation order.
GRID_SCALE = 2.0**24

_NUMBER_PATTERN = r"\s*[-+]?(?:\d+\.?\d*|\.\d+)(?:[eE][-+]?\d+)?\s*"
_NUMBER_LIST_PATTERN = rf"\A{_NUMBER_PATTERN}(?:,{_NUMBER_PATTERN})*\z"
_ROWS_PER_CHUNK = 256
_ROWS_PER_BLOCK = 2_048


def iter_blocks(
    batches: Iterable[pa.RecordBatch], max_rows: int = _ROWS_PER_BLOCK
) -> Iterator[pa.RecordBatch]:
    """Slice batches to limit each matrix to a few MB, regardless of the session's Arrow batch size."""
    for batch in batches:
        for start in range(0, len(batch), max_rows):
            yield batch.slice(start, max_rows)


def validate_vectors(
    column: pa.Array | pa.ChunkedArray, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's index into ``STATUSES`` and the matrix of usable vectors."""
    statuses = [np.empty(0, np.int8)]
    matrix = np.empty((len(column), dims))
    num_usable = 0
    for chunk in _iter_chunks(column):
        status, vectors = _validate_chunk(chunk, dims)
        statuses.append(status)
        matrix[num_usable : num_usable + len(vectors)] = vectors
        num_usable += len(vectors)
    return np.concatenate(statuses), matrix[:num_usable]


def usable_vectors(
    column: pa.Array | pa.ChunkedArray, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the rows with a usable vector and the matrix of those vectors."""
    status, matrix = validate_vectors(column, dims)
    return status == _USABLE, matrix


def usable_unit_vectors(
    column: pa.Array | pa.ChunkedArray, dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Like ``usable_vectors``, but L2-normalised. Packed vectors are assumed to be usable and normalised already."""
    if _is_packed(column):
        return np.ones(len(column), bool), (
            to_matrix(column) if len(column) else np.empty((0, dims))
        )
    is_usable, matrix = usable_vectors(column, dims)
    return is_usable, normalize_rows(matrix)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of lists or packed vectors to a matrix. All vectors must be usable."""
    if _is_packed(column):
        packed = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        values = np.frombuffer(_concat_bytes(packed), np.float32)
    else:
        values = pc.list_flatten(column).to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float64)


def pack_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert ``matrix`` to a column of packed vectors. All rows must be usable."""
    values = pa.py_buffer(np.ascontiguousarray(matrix, np.float32))
    return pa.Array.from_buffers(
        pa.binary(4 * matrix.shape[1]), len(matrix), [None, values]
    ).cast(pa.binary())


def to_lists(matrix: np.ndarray, present: np.ndarray | None = None) -> pa.ListArray:
    """Convert ``matrix`` to a list column, inserting nulls where the ``present`` mask is false."""
    present = np.ones(len(matrix), bool) if present is None else present
    offsets = np.concatenate([[0], np.cumsum(present) * matrix.shape[1]])
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), matrix.ravel(), mask=pa.array(~present)
    )


def to_text(matrix: np.ndarray) -> pa.Array:
    """Format each row of ``matrix`` as ``[a, b, ...]``. Runs of zeros are written in bulk, so sparse rows are cheap."""
    should_format = matrix != 0
    should_format[:, -1] = True
    positions = np.flatnonzero(should_format)
    zeros_before = pc.binary_repeat("0, ", np.diff(positions, prepend=-1) - 1)
    segments = pc.binary_join_element_wise(
        zeros_before, pa.array(matrix.ravel()[positions]).cast(pa.string()), ""
    )
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(should_format.sum(axis=1))]), pa.int32()
    )
    body = pc.binary_join(pa.ListArray.from_arrays(offsets, segments), ", ")
    return pc.binary_join_element_wise("[", body, "]", "")


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise each row, avoiding overflow and underflow on extreme values. Zero rows stay zero."""
    max_abs = np.maximum(
        matrix.max(axis=1, keepdims=True), -matrix.min(axis=1, keepdims=True)
    )
    scaled = matrix / np.where(max_abs > 0, max_abs, 1)
    scaled /= np.maximum(np.sqrt(np.einsum("ij,ij->i", scaled, scaled)), 1)[:, None]
    return scaled


def sum_rows_by_group(
    matrix: np.ndarray, row_indices: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``matrix`` per group, given the groups' concatenated ``row_indices`` and their sizes."""
    sums = np.zeros((len(group_sizes), matrix.shape[1]))
    group_ids = np.arange(len(group_sizes)).repeat(group_sizes)
    for total, column in zip(sums.T, np.ascontiguousarray(matrix.T)):
        total[:] = np.bincount(group_ids, column[row_indices], len(group_sizes))
    return sums


def round_to_grid(matrix: np.ndarray) -> np.ndarray:
    """Round each value to the nearest multiple of ``1 / GRID_SCALE``."""
    return np.rint(matrix * GRID_SCALE) / GRID_SCALE


def _is_packed(column: pa.Array | pa.ChunkedArray) -> bool:
    return pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type)


def _iter_chunks(column: pa.Array | pa.ChunkedArray) -> Iterator[pa.Array]:
    for array in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        for start in range(0, len(array), _ROWS_PER_CHUNK):
            yield array.slice(start, _ROWS_PER_CHUNK)


def _validate_chunk(chunk: pa.Array, dims: int) -> tuple[np.ndarray, np.ndarray]:
    is_text = pa.types.is_string(chunk.type) or pa.types.is_large_string(chunk.type)
    is_parsable, lengths, numbers = (
        _parse_number_strings(chunk) if is_text else _flatten_number_lists(chunk)
    )
    values = numbers.cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths

    # The maximum absolute value detects both all-zero vectors and non-finite values.
    max_abs = np.zeros(len(lengths))
    max_abs[lengths > 0] = np.maximum.reduceat(np.abs(values), starts[lengths > 0])
    error_masks = {
        _UNPARSABLE: ~np.isfinite(max_abs),
        _WRONG_LENGTH: lengths != dims,
        _ZERO: max_abs == 0,
    }
    parsed_status = np.select(list(error_masks.values()), list(error_masks), _USABLE)

    status = np.where(
        chunk.is_valid().to_numpy(zero_copy_only=False), _UNPARSABLE, _NULL
    ).astype(np.int8)
    status[is_parsable.to_numpy(zero_copy_only=False)] = parsed_status
    usable_starts = starts[parsed_status == _USABLE]
    return status, (
        sliding_window_view(values, dims)[usable_starts]
        if len(usable_starts)
        else np.empty((0, dims))
    )


def _flatten_number_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Return a mask of the parsable rows, the length of each of those rows, and their flattened values."""
    non_null = lists.drop_null()
    return lists.is_valid(), non_null.value_lengths().to_numpy(), non_null.flatten()


def _parse_number_strings(texts: pa.Array) -> tuple[pa.Array, np.ndarray, pa.Array]:
    """Like ``_flatten_number_lists``, for strings. Slicing bytes at commas is five times faster than Arrow's split."""
    bodies = pc.ascii_trim(pc.ascii_trim_whitespace(texts.cast(pa.string())), "[]")
    is_parsable = pc.match_substring_regex(bodies, _NUMBER_LIST_PATTERN).fill_null(
        False
    )
    terminated = pc.binary_join_element_wise(bodies.filter(is_parsable), "", ",")
    data = _concat_bytes(terminated)
    offsets = np.insert(
        np.flatnonzero(np.frombuffer(data, np.uint8) == ord(",")) + 1, 0, 0
    )
    tokens = pa.Array.from_buffers(
        pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), data]
    )
    lengths = np.diff(
        np.searchsorted(offsets, np.cumsum(pc.binary_length(terminated).to_numpy())),
        prepend=0,
    )
    return is_parsable, lengths, pc.ascii_trim(tokens, "," + string.whitespace)


def _concat_bytes(column: pa.Array) -> pa.Buffer:
    """Concatenate a string or binary column into one buffer. The column must not contain nulls."""
    single_list = pa.LargeListArray.from_arrays([0, len(column)], column)
    return pc.binary_join(single_list, pa.scalar("", column.type))[0].as_buffer()
