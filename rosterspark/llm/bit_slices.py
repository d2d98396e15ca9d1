"""Bit-sliced index arithmetic (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap holding one bit of one attribute for every row. Bitwise operations on slices add the values of
64 rows per machine word, and the top-k sums are selected directly from the result slices without decoding any row.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

_INT64_INFO = np.iinfo(np.int64)


def pack_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    return np.ascontiguousarray(
        np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    ).view("<u8")


def members(bitmap: np.ndarray) -> np.ndarray:
    """Return the row indices set in a bitmap, in ascending order."""
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


@dataclass(frozen=True)
class SlicedVectors:
    """Bit-sliced integer vectors.

    ``slices[dimension, bit]`` encodes each component as an offset from ``lowest``, the per-dimension minimum.
    """

    lowest: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> "SlicedVectors":
        """Build bit slices from a matrix with one row per vector."""
        minimums = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors - minimums).T)
        num_bits = int(deltas.max(initial=1)).bit_length()
        return cls(
            minimums,
            np.stack(
                [pack_bitmap((deltas & (1 << bit)) != 0) for bit in range(num_bits)],
                axis=1,
            ),
        )

    def top(
        self, weights: np.ndarray, candidates: np.ndarray, k: int
    ) -> tuple[np.ndarray, list[int]]:
        """Return the top ``k`` rows of the ``candidates`` bitmap by inner product with ``weights``, and their products.

        Slices are scanned from the most significant bit, tracking rows already selected and rows tied at the cutoff.
        Rows still tied at the end have equal products; ties are broken by lowest row index.
        """
        sum_slices, bias = self._weighted_sum(weights)
        selected = np.zeros_like(candidates)
        tied = candidates
        for bit_slice in sum_slices[::-1]:
            tentative = selected | (tied & bit_slice)
            if np.bitwise_count(tentative).sum() > k:
                tied = tied & bit_slice
            else:
                selected, tied = tentative, tied & ~bit_slice
        row_indices = np.concatenate([members(selected), members(tied)])[:k]
        bits = sum_slices.view(np.uint8)[:, row_indices >> 3] >> (row_indices & 7) & 1
        values = np.packbits(bits.T, axis=1, bitorder="little")
        products = (
            int.from_bytes(value.tobytes(), "little") + bias for value in values
        )
        return row_indices, [
            min(max(product, _INT64_INFO.min), _INT64_INFO.max) for product in products
        ]

    @cached_property
    def _signed_slices(self) -> np.ndarray:
        """All slices followed by their complements, which encode ``max - value`` for use with negative weights."""
        return np.concatenate([self.slices, ~self.slices]).reshape(
            -1, self.slices.shape[-1]
        )

    def _weighted_sum(self, weights: np.ndarray) -> tuple[np.ndarray, int]:
        """Return the slices of each row's inner product, least significant first, and the constant bias to add back."""
        num_dims, num_bits, num_words = self.slices.shape
        weights = weights[:num_dims]
        dims, shifts, is_negative = _to_non_adjacent_form(weights)
        bias = sum(
            weight * minimum
            for weight, minimum in zip(
                weights.tolist(), self.lowest.tolist(), strict=False
            )
        )
        bias -= ((1 << num_bits) - 1) * sum(
            1 << power for power in shifts[is_negative].tolist()
        )

        indices = (
            ((is_negative * num_dims + dims) * num_bits)[:, None] + np.arange(num_bits)
        ).ravel()
        bit_pos = (shifts[:, None] + np.arange(num_bits)).ravel()
        sums = []
        carries = np.zeros((0, num_words), np.uint64)
        while len(carries) or len(sums) <= bit_pos.max(initial=0):
            total, carries = _carry_save_add(
                np.concatenate(
                    [self._signed_slices[indices[bit_pos == len(sums)]], carries]
                )
            )
            sums.append(total)
        return np.stack(sums), bias


def _to_non_adjacent_form(
    weights: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decompose each weight into the fewest signed powers of two (non-adjacent form).

    Return each term's dimension, exponent and whether it is negative, as three arrays.
    """
    magnitudes = np.abs(weights)
    tripled = 3 * magnitudes
    shifts = np.arange(1, int(tripled.max(initial=0)).bit_length())
    dims, exponents = np.nonzero((tripled ^ magnitudes)[:, None] >> shifts & 1)
    is_subtracted = (magnitudes[dims] >> (exponents + 1) & 1) == 1
    return dims, exponents, is_subtracted != (weights[dims] < 0)


def _carry_save_add(bitmaps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Add the bitmaps for one bit position using layers of full adders. Return the sum slice and carry bitmaps."""
    zero = np.zeros((1, bitmaps.shape[1]), np.uint64)
    carries = [bitmaps[:0]]
    while len(bitmaps) > 1:
        if len(bitmaps) == 2:
            bitmaps = np.concatenate([bitmaps, zero])
        size = len(bitmaps) // 3
        first = bitmaps[:size]
        second = bitmaps[size : 2 * size]
        total = bitmaps[2 * size : 3 * size]
        carry = first & second
        first ^= second
        carry |= np.bitwise_and(first, total, out=second)
        total ^= first
        carries.append(carry)
        bitmaps = bitmaps[2 * size :]
    return (bitmaps if len(bitmaps) else zero)[0].copy(), np.concatenate(carries)
