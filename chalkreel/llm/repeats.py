"""Find duplicate hashes in large datasets where most hashes are unique."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.llm.rows import stored
from chalkreel.llm.words import distinct
from chalkreel.operators.prefilter import approx_semi_join

KEYS_PER_RANGE = 1 << 20


def find_duplicate_keys(
    df: DataFrame, keys_per_range: int = KEYS_PER_RANGE
) -> DataFrame:
    """Return each ``key`` that occurs more than once across all ``keys`` arrays of 64-bit hashes.

    Shuffling one row per key would cost several times the key's size. Instead, each batch sorts its keys, keeps at
    most two copies of each, and packs them into one binary value per key range. Ranges are sized so that a single
    task can sort one, even with skewed keys.
    """
    key_arrays = df.select("keys")
    total_keys = key_arrays.agg(F.sum(F.array_size("keys"))).first()[0] or 0
    n_ranges = max(
        math.ceil(total_keys / keys_per_range),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    range_width = (1 << 63) // n_ranges + 1

    def pack_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.sort(batch["keys"].flatten().to_numpy())
            keys = np.append(keys[:2], keys[2:][keys[2:] != keys[:-2]])
            range_ids = (keys >> 1) // range_width
            starts = np.diff(range_ids, prepend=range_ids[:1] - 1).nonzero()[0]
            offsets = (np.append(starts, len(keys)) * keys.itemsize).astype(np.int32)
            packed = pa.Array.from_buffers(
                pa.binary(),
                len(starts),
                [None, pa.py_buffer(offsets), pa.py_buffer(keys)],
            )
            yield pa.record_batch({"range": range_ids[starts], "packed": packed})

    def find_duplicates(group: pa.Table) -> pa.Table:
        keys = np.sort(np.frombuffer(b"".join(group["packed"].to_pylist()), np.int64))
        return pa.table({"key": distinct(keys[1:][keys[1:] == keys[:-1]])})

    return (
        key_arrays.mapInArrow(pack_by_range, "range long, packed binary")
        .groupBy("range")
        .applyInArrow(find_duplicates, "key long")
    )


def explode_duplicate_keys(df: DataFrame) -> DataFrame:
    """Explode ``keys`` into one row per occurrence of a duplicate ``key``, with a false positive rate of about 0.1%."""
    exploded = df.select(*df.drop("keys").columns, F.explode("keys").alias("key"))
    return approx_semi_join(exploded, stored(find_duplicate_keys(df)), "key")
