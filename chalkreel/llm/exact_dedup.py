"""Exact deduplication using an extendible hash index (Fagin et al., "Extendible hashing", 1979).

Texts are keyed by hash. A directory maps the leading bits of a key to a bucket, and doubles while any bucket exceeds
the per-task size limit. Each bucket covers a key range and is processed by one task, which resolves hash collisions
by chaining and byte comparison, then writes the bucket's index file to shared storage.

Splitting a bucket cannot separate duplicates of the same text, so a bucket that remains oversized gets overflow
pages, each with its own task. Only one entry per text and page is then aggregated across pages. Texts are shuffled
once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from chalkreel.llm.rows import doc_id, stored, text_bytes
from chalkreel.operators.skew import with_group_totals

BUCKET_BYTES = 64 << 20
# Caps the broadcast directory at four million slots, or 256 TB at the default bucket size.
MAX_DEPTH = 22
_MIN_BUCKET_BYTES = 256 << 10
_ROW_OVERHEAD = 200


def find_exact_duplicates(
    docs: DataFrame,
    bucket_bytes: int = BUCKET_BYTES,
    hasher: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each document.

    Texts are compared byte for byte, so collisions in the 64-bit ``hasher`` are harmless; null equals empty. Exactly
    one row per group is kept: the one with the largest id. Identical rows each count toward the group size, and at
    most one of them is kept. Null ids rank lowest.
    """
    entries = _build_index(
        docs.select(doc_id(), text_bytes().alias("text")),
        bucket_bytes,
        hasher,
        with_texts=False,
    )
    members = entries.select(
        "keep_id",
        "group_size",
        "text_sha256",
        F.posexplode("members").alias("place", "doc_id"),
    )
    return members.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "place = 0 AND doc_id <=> keep_id AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, unchanged. Reading them from the index avoids a join."""
    payload = F.struct(
        F.col("text").isNull().alias("no_text"),
        F.struct("*").dropFields("text").alias("columns"),
    )
    rows = docs.select(doc_id(), text_bytes().alias("text"), payload.alias("others"))
    deduplicated = _build_index(rows, bucket_bytes, F.xxhash64, with_texts=True).filter(
        "doc_id <=> keep_id"
    )
    text = F.when(~F.col("others.no_text"), F.col("text").cast("string"))
    return deduplicated.select(
        *(
            (text if name == "text" else F.col("others.columns")[name]).alias(name)
            for name in docs.columns
        )
    )


def build_directory(prefix_sizes: np.ndarray, capacity: int) -> pa.Table:
    """Build the hash directory from ``prefix_sizes``, the bytes per maximum-depth key prefix, in prefix order.

    Each ``slot`` maps to a ``bucket``, along with that bucket's ``local_depth``, ``first_page`` and ``pages`` count.
    """
    local_depth = np.zeros(1, np.int64)
    for depth in range(len(prefix_sizes).bit_length()):
        slot_sizes = prefix_sizes.reshape(1 << depth, -1).sum(axis=1)
        needs_split = (local_depth == depth) & (slot_sizes > capacity)
        if len(slot_sizes) == len(prefix_sizes) or not needs_split.any():
            break
        local_depth = np.repeat(local_depth + needs_split, 2)

    slots = np.arange(1 << depth)
    bucket = np.cumsum(slots % (1 << depth - local_depth) == 0) - 1
    pages = np.ceil(np.bincount(bucket, slot_sizes) / capacity).clip(1).astype(np.int32)
    first_page = (np.cumsum(pages) - pages)[bucket]
    return pa.table(
        dict(
            slot=slots,
            bucket=bucket,
            local_depth=local_depth,
            first_page=first_page,
            pages=pages[bucket],
        )
    )


def _build_index(
    df: DataFrame,
    bucket_bytes: int,
    hasher: Callable[[Column], Column],
    with_texts: bool,
) -> DataFrame:
    """Build one entry per text and page: the row with the largest id, its ``members``, and totals across pages."""
    keyed = df.withColumn("key", hasher(F.col("text")).cast("long"))
    directory = _fit_directory(keyed, bucket_bytes)
    slots = F.broadcast(
        df.sparkSession.createDataFrame(directory.drop_columns("local_depth"))
    )
    bucketed = keyed.withColumn(
        "slot", _key_prefix(len(directory).bit_length() - 1)
    ).join(slots, "slot")
    num_partitions = (
        directory["first_page"][-1].as_py() + directory["pages"][-1].as_py()
    )
    page_id = F.expr("int(first_page + pmod(xxhash64(doc_id), pages))")
    partitioned = bucketed.repartitionById(num_partitions, page_id).drop(
        "slot", "first_page"
    )

    entries = partitioned.mapInArrow(
        _deduplicate_page,
        StructType(
            [*partitioned.schema, StructField("members", ArrayType(LongType()))]
        ),
    )
    text = F.when((F.col("pages") > 1) | F.lit(with_texts), F.col("text"))
    index = stored(
        entries.withColumns({"text_sha256": F.sha2("text", 256), "text": text})
    )

    member_count = F.size("members").cast("long")
    single_page_entries = index.filter("pages = 1").withColumns(
        {"keep_id": F.col("doc_id"), "group_size": member_count}
    )
    totals = {"keep_id": F.max("doc_id"), "group_size": F.sum(member_count)}
    return single_page_entries.unionByName(
        with_group_totals(
            index.filter("pages > 1"), ["key", "text"], totals, ["doc_id"]
        )
    )


def _key_prefix(bits: int) -> Column:
    return (
        F.shiftrightunsigned("key", 64 - bits) if bits else F.col("key").bitwiseAND(0)
    )


def _fit_directory(keyed: DataFrame, bucket_bytes: int) -> pa.Table:
    """Build a directory from the size of each key range. Small corpora get smaller buckets to keep all cores busy."""
    size_bytes = F.sum(F.length("text") + _ROW_OVERHEAD).alias("load")
    range_sizes = stored(
        keyed.groupBy(_key_prefix(MAX_DEPTH).alias("prefix")).agg(size_bytes)
    )
    total_bytes = range_sizes.agg(F.sum("load")).first()[0] or 0
    shuffle_partitions = int(
        keyed.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    capacity = min(
        bucket_bytes, max(_MIN_BUCKET_BYTES, 2 * total_bytes // shuffle_partitions)
    )

    # Distinct texts hash uniformly, so a range still oversized three splits past the average depth holds duplicates.
    depth = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + 3)
    rolled_up = (
        range_sizes.groupBy(F.shiftright("prefix", MAX_DEPTH - depth))
        .sum("load")
        .toArrow()
    )
    prefix_sizes = np.zeros(1 << depth, np.int64)
    prefix_sizes[rolled_up[0].to_numpy()] = rolled_up[1].to_numpy()
    return build_directory(prefix_sizes, capacity)


def _deduplicate_page(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate one page using hash chaining, yielding one entry per distinct text in key order."""
    if not (batches := list(batches)):
        return
    page = pa.Table.from_batches(batches)
    ids = page["doc_id"].to_pylist()
    keys = page["key"].to_pylist()
    texts = page["text"]
    chains: dict[int, list[list[int]]] = {}
    for row in sorted(
        range(len(page)),
        key=lambda row: (ids[row] is not None, ids[row] or 0),
        reverse=True,
    ):
        chain = chains.setdefault(keys[row], [])
        if entry := next(
            (entry for entry in chain if texts[entry[0]] == texts[row]), None
        ):
            entry.append(row)
        else:
            chain.append([row])
    entries = [entry for key in sorted(chains) for entry in chains[key]]
    members = pa.array(
        [[ids[row] for row in entry] for entry in entries], pa.list_(pa.int64())
    )
    yield from page.take([entry[0] for entry in entries]).append_column(
        "members", members
    ).to_batches(1024)
