"""Node positions in a Merkle tree stored as a post-order log, where each node is appended once it is complete.

Starting from ``size`` leaves, each group of ``fan_out`` consecutive nodes gets a parent, as does a partial last group,
until only the root remains. A node is identified by its ``level`` (0 for leaves) and its ``index`` within that level.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count

import numpy as np

NO_SIBLING = -1


@dataclass(frozen=True)
class TreeShape:
    size: int
    fan_out: int

    @property
    def height(self) -> int:
        """The level of the root."""
        return next(level for level in count() if self.fan_out**level >= self.size)

    def positions(self, level: np.ndarray | int, index: np.ndarray) -> np.ndarray:
        """Return the positions of the given nodes in the post-order log.

        A leaf is preceded by complete subtrees, whose count at each height is the corresponding base-``fan_out`` digit
        of its index. The ancestors that the leaf completes follow it immediately, one per level.
        """
        base = self.fan_out
        last_leaf = np.minimum((index + 1) * base**level, self.size) - 1
        subtree_sizes = (
            (base ** (height + 1) - 1) // (base - 1)
            for height in range(self.height + 1)
        )
        return level + sum(
            last_leaf // base**height % base * size
            for height, size in enumerate(subtree_sizes)
        )

    def siblings(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return, per leaf and non-root level, the log positions of the ancestor's sibling group and its offset in it.

        The ancestor's own slot and any missing slots in a partial group are set to ``NO_SIBLING``.
        """
        levels = np.arange(self.height)[:, None]
        leaves_per_node = self.fan_out**levels
        ancestors = leaves[:, None, None] // leaves_per_node
        child_offsets = ancestors % self.fan_out
        sibling_indices = ancestors - child_offsets + np.arange(self.fan_out)
        is_sibling = (sibling_indices != ancestors) & (
            sibling_indices * leaves_per_node < self.size
        )
        return (
            np.where(is_sibling, self.positions(levels, sibling_indices), NO_SIBLING),
            child_offsets[:, :, 0],
        )

    def append(
        self, digests: Sequence[str], level: int, start_index: int, n_levels: int
    ) -> Iterator[tuple[int, int, str]]:
        """Yield (level, index, digest) in post-order for consecutive nodes and ``n_levels`` levels of ancestors.

        The nodes begin at ``start_index`` and must exactly cover one ancestor at the highest of those levels.
        """
        pending_children = [[] for _ in range(min(n_levels, self.height - level))]
        for offset, digest in enumerate(digests):
            yield level, start_index + offset, digest
            for level_offset, children in enumerate(pending_children, start=1):
                children.append(digest)
                if len(children) < self.fan_out and offset + 1 < len(digests):
                    break
                digest = hashlib.sha256("".join(children).encode()).hexdigest()
                children.clear()
                yield level + level_offset, (
                    start_index + offset
                ) // self.fan_out**level_offset, digest
