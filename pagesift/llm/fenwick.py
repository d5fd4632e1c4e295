"""A Fenwick tree (binary indexed tree) with vectorized queries."""

import numpy as np


class FenwickTree:
    """Prefix sums over a sequence of blocks, each with several non-negative counts.

    Node i (1-based) stores the summed counts of the `i & -i` blocks ending at block i.
    """

    def __init__(self, counts: np.ndarray):
        """Build the tree in linear time from one row of counts per block."""
        self._nodes = np.concatenate([np.zeros((1, counts.shape[1]), np.int64), counts])
        self._steps = [1 << level for level in range(len(counts).bit_length())]
        for step in self._steps:
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def sums_before(self, block_indices: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums for each 0-based block index."""
        node_indices = block_indices.copy()
        sums = np.zeros((len(block_indices), self._nodes.shape[1]), np.int64)
        while node_indices.any():
            sums += self._nodes[node_indices]
            node_indices &= node_indices - 1
        return sums

    def descend(
        self, targets: np.ndarray, column: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and exclusive prefix sums of the block containing each target.

        Targets are 0-based positions in the cumulative counts of `column`. The search uses binary lifting: it
        skips successively smaller ranges of blocks as long as they end before the target.
        """
        block_indices = np.zeros(len(targets), np.int64)
        sums = np.zeros((len(targets), self._nodes.shape[1]), np.int64)
        for step in reversed(self._steps):
            range_sums = self._nodes.take(block_indices + step, axis=0, mode="clip")
            can_advance = (block_indices + step < len(self._nodes)) & (
                sums[:, column] + range_sums[:, column] <= targets
            )
            block_indices[can_advance] += step
            sums[can_advance] += range_sums[can_advance]
        return block_indices, sums
