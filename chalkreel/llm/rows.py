"""Shared helpers for corpus operators: text columns, row keys, per-row UDFs and materializing intermediate results."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import islice, pairwise, starmap
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from chalkreel.operators.prefilter import split_by_bloom_filter
from chalkreel.scratch import materialize_in_scope, materialize_scratch_table

# DDL for a column that holds a ``row_key``.
ROW_KEY_FIELD = "row struct<doc_id: bigint, text_hash: bigint>"

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Convert UDF results to Arrow this many rows at a time, since they take far more memory as Python objects.
_ROWS_PER_BATCH = 256
_CHUNK_BYTES = 1 << 18

_writers: WeakKeyDictionary[SparkSession, list[str]] = WeakKeyDictionary()
_writers_lock = threading.Lock()


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return ``text_or_empty`` as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """Return a join key that distinguishes documents even with null or duplicate ids. Identical rows share a key."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash"))


def exclude_rows(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop ``docs`` whose ``row_key`` is in ``excluded.origin``. A Bloom filter avoids shuffling most other rows."""
    excluded = stored(excluded.select("origin"))
    keyed_docs = docs.select(
        doc_id(), row_key().alias("origin"), F.struct("*").alias("doc")
    )
    candidates, unmatched = split_by_bloom_filter(
        keyed_docs, excluded.select("origin.doc_id"), "doc_id"
    )
    return (
        candidates.join(excluded, "origin", "left_anti")
        .select("doc.*")
        .union(unmatched.select("doc.*"))
    )


def make_row_udf(
    func: Callable, result_type: str, run_once: bool = False
) -> Callable[..., Column]:
    """Build an Arrow UDF that calls ``func`` on the values of each row.

    ``run_once`` marks the UDF nondeterministic, so the optimizer cannot duplicate it into a later filter on its result.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (func(*(value.as_py() for value in row)) for row in zip(*columns))
        arrays = [pa.array([], arrow_type)]
        while batch := list(islice(results, _ROWS_PER_BATCH)):
            arrays.append(pa.array(batch, arrow_type))
        return pa.concat_arrays(arrays)

    udf = F.arrow_udf(apply, spark_type)
    return udf.asNondeterministic() if run_once else udf


def iter_decoded_chunks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield chunks of whole decoded texts, large enough to vectorise with NumPy and small enough for the CPU cache."""
    for row_slice in _chunk_slices(texts):
        yield [text.decode(errors="replace") for text in texts[row_slice].to_pylist()]


def iter_concatenated_chunks(
    texts: pa.Array, terminator: bytes = b""
) -> Iterator[tuple[slice, bytes, np.ndarray]]:
    """Yield each chunk's row slice, concatenated texts (each followed by ``terminator``) and boundary offsets."""
    for row_slice in _chunk_slices(texts):
        chunk = texts[row_slice].to_pylist()
        yield row_slice, terminator.join([*chunk, b""]), np.cumsum(
            [0, *(len(text) + len(terminator) for text in chunk)]
        )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch, bytes, np.ndarray], dict],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each chunk of newline-terminated ``text`` values from ``iter_concatenated_chunks``.

    ``func`` returns the output columns. Results are streamed per chunk rather than buffered for a whole Arrow batch.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice, data, offsets in iter_concatenated_chunks(
                batch["text"].fill_null(b""), b"\n"
            ):
                yield pa.record_batch(func(batch[row_slice], data, offsets))

    return df.mapInArrow(process_batches, schema)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and read it back, so executor loss does not trigger recomputation.

    Its shuffle files are then no longer needed, so Spark is asked to clean them up immediately. Otherwise the shuffle
    files of every step, each a sizeable fraction of the corpus, would accumulate on executor disks.
    """
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize_scratch_table(df)


def materialize_results(
    spark: SparkSession, build: Callable[[], Iterable[DataFrame]]
) -> list[DataFrame]:
    """Materialize each result of ``build`` as ``stored`` does, then delete the intermediate tables it created."""
    with _shuffle_cleanup_enabled(spark):
        return materialize_in_scope(spark, build)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup. The setting is session-wide, so the last writer to exit restores the original value."""
    with _writers_lock:
        _writers.setdefault(spark, []).append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _writers_lock:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _writers[spark].pop())


def _chunk_slices(texts: pa.Array) -> Iterator[slice]:
    chunk_ids = pc.binary_length(texts).to_numpy().cumsum() // _CHUNK_BYTES
    return starmap(
        slice, pairwise([0, *(np.diff(chunk_ids).nonzero()[0] + 1), len(texts)])
    )
