"""Prefilter wide rows before a selective join to reduce shuffle volume.

The other side's join keys go into a split-block Bloom filter (Putze et al., "Cache-, hash- and space-efficient Bloom
filters", 2007): a table with one row per eight-word block, where a key sets one bit in each word of its block. The
filter is sized from the key count, built in one aggregation, and broadcast. It only affects which rows enter the
join, never the result.

Filter size is capped by ``spark.chalkreel.prefilter.maxBytes``, by default enough for 134 million keys. Up to four
times as many fit with a higher false positive rate. Beyond that no filter is built and the join shuffles every row.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chalkreel.operators.merging import semi_join

MAX_BYTES_SETTING = "spark.chalkreel.prefilter.maxBytes"
MAX_BYTES = 256 << 20
# These give false positive rates of about 1 in 1,000 and 1 in 3, respectively.
BITS_PER_KEY, LEAST_BITS_PER_KEY = 16, 4

_WORDS_PER_BLOCK = 8
_BLOCK_BITS = 64 * _WORDS_PER_BLOCK


def compute_bloom_block_count(num_keys: int, max_bytes: int = MAX_BYTES) -> int | None:
    """Return the block count for ``num_keys`` keys, or ``None`` if no useful filter fits in ``max_bytes``."""
    if num_keys * LEAST_BITS_PER_KEY > 8 * max_bytes:
        return None
    return max(1, math.ceil(min(num_keys * BITS_PER_KEY, 8 * max_bytes) / _BLOCK_BITS))


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys`` on column ``key`` and rows that definitely do not.

    ``keys`` is counted eagerly and read again when the result is evaluated.
    """
    if (
        num_blocks := compute_bloom_block_count(keys.count(), _get_max_bytes(df))
    ) is None:
        return df, df.limit(0)
    bloom_filter, might_contain = _build_bloom_filter(keys, key, num_blocks)
    return df.join(bloom_filter, might_contain, "left_semi"), df.join(
        bloom_filter, might_contain, "left_anti"
    )


def prefilter_by_keys(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return all rows that match ``keys`` on column ``key``, plus false positives that a later join must drop."""
    return split_by_bloom_filter(df, keys, key)[0]


def approx_semi_join(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Filter like ``prefilter_by_keys``, for use when no join follows.

    Falls back to an exact semi join if there are too many keys to keep the false positive rate low.
    """
    if (num_keys := keys.count()) * BITS_PER_KEY > 8 * _get_max_bytes(df):
        return semi_join(df, keys, [key])
    return df.join(
        *_build_bloom_filter(
            keys, key, compute_bloom_block_count(num_keys, _get_max_bytes(df))
        ),
        "left_semi",
    )


def _get_max_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(MAX_BYTES_SETTING, str(MAX_BYTES)))


def _build_bloom_filter(
    keys: DataFrame, key: str, num_blocks: int
) -> tuple[DataFrame, Column]:
    """Return the broadcast Bloom filter table and the join condition that tests a row for possible membership."""
    block = f"pmod(xxhash64(`{key}`), {num_blocks})"
    masks = [
        f"shiftleft(1L, int(shiftright(xxhash64(1, `{key}`), {6 * i}) & 63))"
        for i in range(_WORDS_PER_BLOCK)
    ]
    bloom_filter = keys.groupBy(F.expr(block).alias("_block")).agg(
        *(F.expr(f"bit_or({mask}) AS _word_{i}") for i, mask in enumerate(masks))
    )
    might_contain = " AND ".join(
        [
            f"{block} = _block",
            *(f"(_word_{i} & {mask}) != 0" for i, mask in enumerate(masks)),
        ]
    )
    return F.broadcast(bloom_filter), F.expr(might_contain)
