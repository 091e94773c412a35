"""HyperMinHash sketches (Yu and Weber, "HyperMinHash: MinHash in LogLog space", 2017).

The leading bits of an element's hash select one of 256 buckets. Each bucket stores the minimum of the remaining bits
in floating-point form: six bits for the leading-zero count and ten for the mantissa. A register therefore takes two
bytes instead of eight, at the cost of occasional collisions between different minima. An empty bucket's register is 0.
"""

from __future__ import annotations

import numpy as np

from chalkreel.llm.words import splitmix64

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
# A pair is pruned without verification only if its estimate is this many standard errors below the threshold,
# for a false negative rate of two in a million.
SAFETY_MARGIN = 5

_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << 64 - BUCKET_BITS
# For each bucket, a fixed random ranking of all buckets.
_DENSIFICATION_ORDER = (
    splitmix64(np.arange(1, BUCKETS**2 + 1, dtype=np.uint64))
    .reshape(BUCKETS, -1)
    .argsort()
    .astype(np.uint8)
)


def compute_registers(hashes: np.ndarray) -> np.ndarray:
    """Compute the sketch of a non-empty set from its sorted 64-bit hashes."""
    min_hashes = hashes.take(hashes.searchsorted(_BUCKET_STARTS), mode="clip")
    fraction, exponent = np.frexp((min_hashes << BUCKET_BITS >> 11 | 1) * 2.0**-53)
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    is_occupied = (min_hashes ^ _BUCKET_STARTS) >> 64 - BUCKET_BITS == 0
    return ((1 - exponent << MANTISSA_BITS | mantissa) * is_occupied).astype("<u2")


def densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket with the register of the first occupied bucket in its ranking (Shrivastava, 2017).

    Otherwise all small sets would collide on LSH bands of empty buckets.
    """
    empty = (registers == 0).nonzero()[0]
    occupied = registers.nonzero()[0]
    dense = registers.copy()
    dense[empty] = registers[
        occupied[_DENSIFICATION_ORDER[empty].take(occupied, axis=1).argmin(axis=1)]
    ]
    return dense


def expected_collisions(size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
    """Return the expected number of matching non-empty registers for two disjoint sets of the given sizes.

    A bucket's minimum is exponentially distributed, and a register represents an interval whose width is
    proportional to its value. The result is the integral of the product of the two densities and that width.
    """
    rate = (size + other_size) / BUCKETS
    balance = size / (size + other_size) * other_size / (size + other_size)
    return (
        BUCKETS
        * balance
        * (1 - np.exp(-rate) * (1 + rate))
        / (2 * np.log(2) * (1 << MANTISSA_BITS))
    )


def estimate_jaccard(
    registers: np.ndarray, size: int, others: np.ndarray, other_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the collision-corrected Jaccard estimate against each of ``others``, and each pair's occupied bucket count."""
    num_matches = ((others == registers) & (registers != 0)).sum(axis=1)
    num_occupied = ((others | registers) != 0).sum(axis=1)
    return (
        num_matches - expected_collisions(size, other_sizes)
    ) / num_occupied, num_occupied


def may_reach(
    threshold: float,
    registers: np.ndarray,
    size: int,
    others: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Return a mask of the ``others`` whose similarity may reach ``threshold`` and needs exact verification."""
    estimate, num_occupied = estimate_jaccard(registers, size, others, other_sizes)
    return (
        estimate
        >= threshold
        - SAFETY_MARGIN * np.sqrt(threshold * (1 - threshold) / num_occupied)
        - 1 / num_occupied
    )
