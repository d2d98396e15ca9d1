"""Wavelet matrix based on "The wavelet matrix: an efficient wavelet tree for large alphabets" (2015).

A sequence of codes is stored as one bit plane per code bit, most significant first. Between planes, the sequence is
stably partitioned with zeros before ones. Traversing the planes top-down with ``rank`` decodes a position or counts
a code's occurrences; traversing them bottom-up with ``select`` locates those occurrences.
"""

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from rosterspark.llm.batches import lengths_to_offsets

_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Positions per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 16
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)
_LOW_BIT_MASKS = np.array([(1 << num_bits) - 1 for num_bits in range(65)], np.uint64)


class BitPlane:
    """Packed bit vector with a prefix count of ones per block. Queries take arrays of positions or ranks."""

    def __init__(self, packed: bytes, length: int) -> None:
        self.packed, self.length = packed, length
        padded = packed.ljust((length // _BLOCK_BITS + 1) * _BLOCK_BITS // 8, b"\0")
        self._bytes = np.frombuffer(padded, np.uint8)
        self._blocks = self._bytes.view("<u8").reshape(-1, _BLOCK_WORDS)
        self._ones_before = lengths_to_offsets(
            np.bitwise_count(self._blocks).sum(axis=1)
        )
        self.zeros = length - int(self._ones_before[-1])

    def moves(self) -> Iterator[tuple[slice, np.ndarray, slice]]:
        """Yield the stable partition as (source chunk, positions of its zeros or ones, slice of the next plane)."""
        bits = np.unpackbits(self._bytes, count=self.length, bitorder="little")
        write_offsets = [0, self.zeros]
        for start, bit in product(range(0, self.length, _CHUNK_SIZE), (0, 1)):
            chunk = slice(start, start + _CHUNK_SIZE)
            positions = np.flatnonzero(bits[chunk] == bit)
            yield chunk, positions, slice(
                write_offsets[bit], write_offsets[bit] + len(positions)
            )
            write_offsets[bit] += len(positions)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return self._bytes[positions >> 3] >> (positions & 7) & 1

    def rank(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``bit`` before each position."""
        block, bit_offset = np.divmod(positions, _BLOCK_BITS)
        masked_words = (
            self._blocks[block]
            & _LOW_BIT_MASKS[np.clip(bit_offset[:, None] - _WORD_STARTS, 0, 64)]
        )
        ones = self._ones_before[block] + np.bitwise_count(masked_words).sum(
            axis=1, dtype=np.int64
        )
        return np.where(bit, ones, positions - ones)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_starts = np.arange(len(self._blocks)) * _BLOCK_BITS
        block_ranks = (
            self._ones_before[:-1] if bit else block_starts - self._ones_before[:-1]
        )
        positions = block_starts[np.searchsorted(block_ranks, ranks, side="right") - 1]
        step = _BLOCK_BITS
        while step := step // 2:
            positions += step * (self.rank(bit, positions + step) <= ranks)
        return positions

    def below(self, bit: int | np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Map positions holding ``bit`` to their positions in the next plane."""
        return bit * self.zeros + self.rank(bit, positions)


class WaveletMatrix:
    """A sequence of unsigned codes that supports access, count and search queries without unpacking."""

    def __init__(self, planes: Sequence[BitPlane]) -> None:
        self.planes = planes
        self.length = planes[0].length

    @classmethod
    def of(cls, codes: np.ndarray) -> "WaveletMatrix":
        """Build a matrix with one plane per bit of the largest code."""
        planes = []
        for shift in reversed(range(int(codes.max(initial=1)).bit_length())):
            planes.append(
                BitPlane(
                    np.packbits(
                        (codes & (1 << shift)) != 0, bitorder="little"
                    ).tobytes(),
                    len(codes),
                )
            )
            partitioned = np.empty_like(codes)
            for chunk, positions, target in planes[-1].moves():
                codes[chunk].take(positions, out=partitioned[target], mode="clip")
            codes = partitioned
        return cls(planes)

    def codes(self) -> np.ndarray:
        """Decode the full sequence by inverting each stable partition, from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type((1 << len(self.planes)) - 1))
        for shift, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << shift
            restored = np.empty_like(codes)
            for chunk, positions, target in plane.moves():
                restored[chunk][positions] = codes[target]
            codes = restored
        return codes

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the code at each position."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.access(positions)
            codes = 2 * codes + bits
            positions = plane.below(bits, positions)
        return codes

    def count(self, code: int, start: int, end: int) -> int:
        """Count the occurrences of ``code`` in the range ``[start, end)``."""
        low, high = self._descend(code, start, end)
        return int(high - low)

    def occurrences(self, code: int) -> np.ndarray:
        """Return the positions of ``code`` in ascending order."""
        positions = np.arange(*self._descend(code, 0, self.length))
        for shift, plane in enumerate(reversed(self.planes)):
            bit = code >> shift & 1
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _descend(self, code: int, start: int, end: int) -> np.ndarray:
        bounds = np.array([start, end])
        for level, plane in enumerate(self.planes, start=1):
            bounds = plane.below(code >> (len(self.planes) - level) & 1, bounds)
        return bounds
