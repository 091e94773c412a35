"""An indexable skip list (Pugh, "A skip list cookbook", 1990) over the units of a text, backed by NumPy arrays.

The bottom level has one node per unit. Nodes are randomly promoted to the next level, where each link stores the
number of units and code points it spans. A search for a rank advances along a level while the cumulative unit count
does not exceed the rank, then descends. It follows a logarithmic number of links, whose code point widths sum to
the offset of the rank.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Each node is promoted to the next level with probability 1 / PROMOTION_ODDS.
PROMOTION_ODDS = 8


class SkipListLevel(NamedTuple):
    """The widths of each node's outgoing link, and the node's index in the level below."""

    units: np.ndarray
    code_points: np.ndarray
    down: np.ndarray


class SkipList:
    """An index over units with the given ``widths`` in code points. ``seed`` affects the levels but not the offsets."""

    def __init__(self, widths: np.ndarray, seed: int = 0):
        # Append a zero-width sentinel that is never passed, so searches stay within the bounds of each level.
        size = len(widths) + 1
        rng = np.random.default_rng(seed)
        self.lanes = [
            level := SkipListLevel(
                np.ones(size, np.int64), np.append(widths, 0), np.arange(size)
            )
        ]
        while len(level.units) > PROMOTION_ODDS:
            is_promoted = (
                rng.integers(PROMOTION_ODDS, size=len(level.units), dtype=np.uint8) == 0
            )
            is_promoted[0] = True
            down = is_promoted.nonzero()[0]
            level = SkipListLevel(
                np.add.reduceat(level.units, down),
                np.add.reduceat(level.code_points, down),
                down,
            )
            self.lanes.append(level)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """Return the number of code points in the first ``rank`` units, vectorised over ``ranks``."""
        node, units, code_points = np.zeros((3, len(ranks)), np.int64)
        for level in reversed(self.lanes):
            active = np.arange(len(ranks))
            while len(
                active := active[
                    units[active] + level.units[node[active]] <= ranks[active]
                ]
            ):
                units[active] += level.units[node[active]]
                code_points[active] += level.code_points[node[active]]
                node[active] += 1
            node = level.down[node]
        return code_points
