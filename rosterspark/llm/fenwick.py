"""Count and locate text units using a Fenwick tree (Fenwick, 1994) over blocks of UTF-8 bytes.

The tree stores two counts per block: the number of units and of code points that start in it. Every method is
vectorized over an array of queries, so all texts in a batch share one tree.
"""

import numpy as np

BLOCK_BYTES = 128
UNITS, CODE_POINTS = range(2)


class FenwickTree:
    """Prefix sums over ``counts[block, kind]``. Node i stores the sum of the ``i & -i`` blocks ending at the i-th."""

    def __init__(self, counts: np.ndarray) -> None:
        self._blocks = len(counts)
        self._steps = [1 << power for power in range(self._blocks.bit_length())]
        self._nodes = np.pad(counts.astype(np.int64), ((1, 0), (0, 0)))
        for step in self._steps:
            parents = self._nodes[2 * step :: 2 * step]
            parents += self._nodes[step :: 2 * step][: len(parents)]

    def before(self, blocks: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sums for each block index."""
        totals = np.zeros((len(blocks), self._nodes.shape[1]), np.int64)
        while blocks.any():
            totals += self._nodes[blocks]
            blocks = blocks & (blocks - 1)
        return totals

    def descend(self, kind: int, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Find the block containing each zero-based rank of ``kind`` and its exclusive prefix sums by binary lifting."""
        blocks = np.zeros(len(ranks), np.int64)
        totals = np.zeros((len(ranks), self._nodes.shape[1]), np.int64)
        for step in reversed(self._steps):
            node_sums = self._nodes[np.minimum(blocks + step, self._blocks)]
            can_advance = (blocks + step <= self._blocks) & (
                totals[:, kind] + node_sums[:, kind] <= ranks
            )
            blocks[can_advance] += step
            totals[can_advance] += node_sums[can_advance]
        return blocks, totals


class UnitIndex:
    """An index of text unit offsets, built from per-byte masks that mark where units and code points start."""

    def __init__(
        self,
        unit_starts: np.ndarray,
        code_point_starts: np.ndarray,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        num_bytes = len(unit_starts)
        starts = np.zeros((2, (num_bytes // block_bytes + 1) * block_bytes), bool)
        starts[UNITS, :num_bytes], starts[CODE_POINTS, :num_bytes] = (
            unit_starts,
            code_point_starts,
        )
        # Append a sentinel unit so that locating the end of the last unit needs no special case.
        starts[UNITS, num_bytes] = True
        self._block_bytes = block_bytes
        self._starts = starts.reshape(2, -1, block_bytes)
        self._tree = FenwickTree(
            np.bitwise_count(np.packbits(self._starts, axis=2)).sum(axis=2).T
        )

    def counts_before(self, offsets: np.ndarray) -> np.ndarray:
        """Count the units and code points that start before each byte offset."""
        blocks, local_offsets = np.divmod(offsets, self._block_bytes)
        return self._tree.before(blocks) + self._counts_within(blocks, local_offsets)

    def locate(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and code point offset at which each unit starts."""
        blocks, totals = self._tree.descend(UNITS, units)
        offsets = (
            self._starts[UNITS, blocks].cumsum(axis=1)
            > (units - totals[:, UNITS])[:, None]
        ).argmax(axis=1)
        return (
            blocks * self._block_bytes + offsets,
            (totals + self._counts_within(blocks, offsets))[:, CODE_POINTS],
        )

    def _counts_within(self, blocks: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (
            (self._starts[:, blocks] & (np.arange(self._block_bytes) < ends[:, None]))
            .sum(axis=2)
            .T
        )
