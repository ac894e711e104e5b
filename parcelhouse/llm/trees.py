"""Decision trees flattened into arrays, walked for many rows and trees at once."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class Trees:
    """Nodes of all trees. A row goes to `child` or, if its feature exceeds `split`, to the node after it."""

    feature: list = field(default_factory=list)
    split: list = field(default_factory=list)
    child: list = field(default_factory=list)
    value: list = field(default_factory=list)
    roots: list = field(default_factory=list)
    depth: int = 0

    def add(self, value: float = 0.0) -> int:
        """A new leaf; a leaf leads to itself."""
        at = len(self.value)
        for column, x in ((self.feature, 0), (self.split, np.inf), (self.child, at), (self.value, value)):
            column.append(x)
        return at

    def divide(self, node: int, feature: int, split: float) -> tuple[int, int]:
        self.feature[node], self.split[node] = feature, split
        self.child[node] = self.add()
        return self.child[node], self.add()

    def leaves(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches in each tree."""
        feature, split, child = map(np.asarray, (self.feature, self.split, self.child))
        node = np.tile(np.asarray(self.roots), (len(rows), 1))
        index = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            node = child[node] + (rows[index, feature[node]] > split[node])
        return node

    def total(self, rows: np.ndarray) -> np.ndarray:
        """The sum over all trees of the values of the leaves that each row reaches."""
        return np.asarray(self.value)[self.leaves(rows)].sum(axis=1)

    def packed(self) -> Trees:
        """The same trees as numpy arrays, small to send and quick to walk."""
        return Trees(*map(np.asarray, (self.feature, self.split, self.child, self.value, self.roots)), self.depth)
