"""Links found inside one task, thinned to as few as keep the same groups together."""

from __future__ import annotations

import numpy as np


class Forest:
    """Groups of numbered items, merged as links between them arrive.

    ``links`` holds those links that joined two groups: never more than there
    are items, however many links were found.
    """

    def __init__(self, items: int) -> None:
        self.group = np.arange(items)
        self.links: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the groups of ``left[i]`` and ``right[i]`` for every i."""
        while True:
            a, b = self.group[left], self.group[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            high, low = np.maximum(a, b), np.minimum(a, b)
            # One link for each group that joins a lower one; the rest are looked at again afterwards.
            joined, first = np.unique(high, return_index=True)
            self.links.append((left[first], right[first]))
            parent = np.arange(len(self.group))
            parent[joined] = low[first]
            while (parent[parent] != parent).any():
                parent = parent[parent]
            self.group = parent[self.group]

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.links:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        return np.concatenate([a for a, _ in self.links]), np.concatenate([b for _, b in self.links])
