"""Tokenise a text and hash its words with NumPy, without allocating a Python object per word."""

from __future__ import annotations

import numpy as np

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Lookup tables for ``bytes.translate`` that map word bytes to 1 and separators to 0.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_OR_NON_ASCII = bytes(
    byte > 127 or bytes([byte]).isalnum() for byte in range(256)
)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    padded = np.zeros(len(mask) + 2, bool)
    padded[1:-1] = mask
    boundaries = (padded[1:] != padded[:-1]).nonzero()[0]
    return boundaries[::2], boundaries[1::2]


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range."""
    return (
        np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    ).cumsum()[:size] > 0


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    return np.arange(counts.sum()) + (starts - counts.cumsum() + counts).repeat(counts)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted, deduplicated values."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def hash_slices(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty slice of ``data``, reading eight bytes at a time."""
    u64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_ids = (lengths > 8).nonzero()[0]
    if len(long_ids):
        counts = (lengths[long_ids] - 1) >> 3
        bounds = counts.cumsum() - counts
        slice_ids = long_ids.repeat(counts)
        offsets = 8 * (np.arange(1, len(slice_ids) + 1) - bounds.repeat(counts))
        chunks = (
            u64_view[starts[slice_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[slice_ids] - offsets, 8)]
        )
        hashes[long_ids] += np.add.reduceat(
            splitmix64(chunks + offsets.astype(np.uint64) * _HASH_MULTIPLIER), bounds
        )
    return hashes


class Words:
    """The words of a UTF-8 text, lowercased (ASCII only). ``starts`` and ``ends`` are their byte offsets."""

    def __init__(self, text: bytes, word_bytes: bytes = NOT_SPACE):
        self.starts, self.ends = runs(np.frombuffer(text.translate(word_bytes), bool))
        self.hashes = hash_slices(text.lower(), self.starts, self.ends)
        # Prefix sums and inverse powers give the polynomial hash of any word range in one subtraction and one multiply.
        self._sums = np.zeros(len(self) + 1, np.uint64)
        (
            self.hashes * np.full(len(self), _HASH_MULTIPLIER, np.uint64).cumprod()
        ).cumsum(out=self._sums[1:])
        self._scales = np.full(len(self), _HASH_MULTIPLIER_INVERSE, np.uint64).cumprod()

    def __len__(self) -> int:
        return len(self.starts)

    def shingles(self, width: int) -> np.ndarray:
        """Return the 64-bit hash of each ``width``-word shingle, in order; empty if the text has fewer words."""
        sums = self._sums[width:] - self._sums[:-width]
        return splitmix64(sums * self._scales[: len(sums)])

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash each word range ``[start, end)`` as a single shingle."""
        return splitmix64(
            (self._sums[ends] - self._sums[starts]) * self._scales[starts]
        )


def shingle_set(text: bytes, width: int) -> set[bytes]:
    """Return the distinct unhashed shingles for exact comparison. Fewer than ``width`` words form one shingle."""
    words = text.lower().split()
    return set(
        map(b" ".join, zip(*(words[shift:] for shift in range(min(width, len(words))))))
    )
