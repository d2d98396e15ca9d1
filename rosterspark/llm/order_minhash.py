"""Order MinHash (Marçais, DeBlasio, Pandey and Kingsford, 2019), with sequence alignment to verify candidates.

A text is a sequence of k-mers, here shingles of k words. Each is labelled with its number of earlier occurrences, so
repeats count. A sketch takes the few labelled k-mers with the lowest hashes and lists them in text order. Two texts
share a sketch only if they contain those k-mers in the same order, whereas ordinary MinHash ignores order.
"""

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from rosterspark.llm.batches import lengths_to_offsets, concat_ranges
from rosterspark.llm.words import mix64, split_words

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HASH_BATCH_SIZE = 1 << 22
_ROWS_PER_WINDOW = 1024
# Prevents floating-point error from rounding up a product that is an integer in exact arithmetic.
ROUNDING_TOLERANCE = 1e-9
# Number of points sampled to compare the order of two texts, and how far the in-order fraction may be underestimated.
_NUM_POINTS = 64
_SAMPLING_SLACK = 0.1
_NO_POSITION = 0xFFFFFFFF

WORD_HASH_DTYPE = np.dtype(np.uint32)


class Sketches(NamedTuple):
    """Sketch ``hashes`` and their ``minima``, with one row per text.

    Each minimum packs a position into the high 32 bits and a key into the low 32 bits.
    """

    hashes: np.ndarray
    minima: np.ndarray


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the normalised words of all texts, and the offsets that delimit the texts."""
    words = split_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, words.distinct)), WORD_HASH_DTYPE
    )
    return hashes[words.places], words.offsets


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash with ``sketches`` sketches per text, each made of ``minima`` k-mers of ``k`` words.

    The edit similarity of two texts is the fraction of the longer text's words matched by the best alignment. Only
    words covered by a k-mer present in both texts can match, so common words alone do not contribute.

    Two texts are candidates if they share ``min_shared`` sketches and most of their shared minima are in the same
    order. The hardest pairs to find are those at the threshold with randomly scattered edits, one word in nine. With
    the defaults, the false negative rate is about one in a hundred for those pairs, and one in a million when one word
    in twenty is changed.
    """

    k: int = 5
    minima: int = 2
    sketches: int = 48
    min_shared: int = 2
    threshold: float = 0.8

    def kmers(
        self, words: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the k-mer hashes of all texts, and the offsets that delimit the texts.

        A text with fewer than k words yields a single k-mer.
        """
        window_hashes = self._windows(
            np.insert(words, np.repeat(offsets[1:], self.k - 1), 0)
        )
        counts = np.maximum(np.diff(offsets) - self.k + 1, 1)
        starts = offsets[:-1] + (self.k - 1) * np.arange(len(counts))
        return window_hashes[concat_ranges(starts, counts)], lengths_to_offsets(counts)

    def sketch(self, words: np.ndarray, offsets: np.ndarray) -> Sketches:
        """Compute the sketches of all texts."""
        kmers, offsets = self.kmers(words, offsets)
        keys = (hash_kmer_occurrences(kmers, offsets) >> 32).astype(np.uint32)
        positions = np.stack(
            [self._lowest(keys[start:end]) for start, end in pairwise(offsets)]
        )
        kmer_indices = offsets[:-1, None, None] + positions
        ordered_kmers = kmers[np.sort(kmer_indices, axis=1)]
        hashes = np.arange(self.sketches, dtype=np.uint64)
        for i in range(self.minima):
            hashes = mix64(hashes * _HASH_MULTIPLIER + ordered_kmers[:, i])
        minima = positions.astype(np.uint64) << 32 | keys[kmer_indices]
        return Sketches(hashes, minima.reshape(len(hashes), -1))

    def in_same_order(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check, for each pair of rows, whether the shared minima keep their order over enough of the left text.

        This approximates a full alignment. Evenly spaced points in the left text are mapped to the right text through
        the nearest preceding shared minimum. Patience sorting, vectorized over all pairs, then finds the longest
        non-decreasing subsequence of the mapped points.
        """
        sort_order = np.argsort(left, axis=1)
        pair_indices = np.arange(len(left))
        left, right = (
            np.take_along_axis(side, sort_order, axis=1) for side in (left, right)
        )
        is_shared = left.astype(np.uint32) == right.astype(np.uint32)
        left_positions, right_positions = (
            (side >> 32).astype(np.uint32) for side in (left, right)
        )
        shared_indices = np.where(
            is_shared,
            np.arange(is_shared.shape[1]),
            is_shared.argmax(axis=1, keepdims=True),
        )
        mapped_positions = np.take_along_axis(
            right_positions, np.maximum.accumulate(shared_indices, axis=1), axis=1
        )

        pile_tops = np.full((len(left), _NUM_POINTS), _NO_POSITION, np.uint32)
        for points in np.linspace(
            left_positions[:, :1], left_positions[:, -1:], _NUM_POINTS, dtype=np.uint32
        ):
            mapped_points = mapped_positions[
                pair_indices, np.count_nonzero(left_positions <= points, axis=1) - 1
            ]
            pile_tops[
                pair_indices,
                np.count_nonzero(pile_tops <= mapped_points[:, None], axis=1),
            ] = mapped_points
        return (pile_tops < _NO_POSITION).mean(
            axis=1
        ) >= self.threshold - _SAMPLING_SLACK

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two word sequences meet the similarity threshold.

        The band is widened as needed until it contains every alignment that could meet the threshold.
        """
        min_matches = math.ceil(
            self.threshold * max(len(left), len(right)) - ROUNDING_TOLERANCE
        )
        if min(len(left), len(right)) < max(min_matches, self.k):
            return np.array_equal(left, right)
        left_kmers = self._windows(left)
        right_kmers = self._windows(right)
        left = left[self._covered(left_kmers, right_kmers)]
        right = right[self._covered(right_kmers, left_kmers)]
        if min(len(left), len(right)) < min_matches:
            return False
        max_band = max(len(left), len(right)) - min_matches
        band = _ROWS_PER_WINDOW
        while (
            not np.array_equal(left, right)
            and count_banded_matches(left, right, min(band, max_band)) < min_matches
        ):
            if band >= max_band:
                return False
            band *= 8
        return True

    def reaches(
        self, words: np.ndarray, offsets: np.ndarray, other_kmers: np.ndarray
    ) -> np.ndarray:
        """Count the words in each text that are covered by a k-mer in ``other_kmers``."""
        kmers, kmer_offsets = self.kmers(words, offsets)
        match_masks = np.split(np.isin(kmers, other_kmers), kmer_offsets[1:-1])
        return np.array(
            [np.convolve(mask, np.ones(self.k, bool)).sum() for mask in match_masks]
        )

    def _windows(self, words: np.ndarray) -> np.ndarray:
        hashes = words[: len(words) - self.k + 1].astype(np.uint64)
        for offset in range(1, self.k):
            hashes *= _HASH_MULTIPLIER
            hashes += words[offset : offset + len(hashes)]
        return hashes

    def _covered(self, kmers: np.ndarray, other_kmers: np.ndarray) -> np.ndarray:
        """Return a mask of the words covered by any of ``kmers`` that also occurs in ``other_kmers``."""
        other_kmers = np.sort(other_kmers)
        is_shared = other_kmers[np.searchsorted(other_kmers[:-1], kmers)] == kmers
        return np.convolve(is_shared, np.ones(self.k, bool))

    @cached_property
    def _factors(self) -> np.ndarray:
        """One odd multiplier per sketch. Multiplying by an odd number permutes the 32-bit keys."""
        return (
            mix64(
                np.arange(1, self.sketches + 1, dtype=np.uint64) * _HASH_MULTIPLIER
            ).astype(np.uint32)[:, None]
            | 1
        )

    def _lowest(self, keys: np.ndarray) -> np.ndarray:
        """Return the positions of the lowest keys under each permutation, indexed as ``[minimum, sketch]``."""
        positions = np.empty((self.minima, self.sketches), np.int64)
        batch_size = max(1, _HASH_BATCH_SIZE // len(keys))
        for start in range(0, self.sketches, batch_size):
            permuted_keys = self._factors[start : start + batch_size] * keys
            rows = np.arange(len(permuted_keys))
            for i in range(self.minima):
                positions[i, start : start + batch_size] = min_positions = (
                    permuted_keys.argmin(axis=1)
                )
                permuted_keys[rows, min_positions] = 0xFFFFFFFF
        return positions


def hash_kmer_occurrences(kmers: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with the number of its earlier occurrences in the same text."""
    occurrences = np.zeros(len(kmers), np.uint64)
    for start, end in pairwise(offsets):
        sorted_kmers = np.sort(kmers[start:end])
        if (sorted_kmers[1:] == sorted_kmers[:-1]).any():
            indices = start + np.argsort(kmers[start:end], kind="stable")
            occurrences[indices] = np.arange(end - start) - np.searchsorted(
                sorted_kmers, sorted_kmers
            )
    return mix64(kmers + occurrences * _HASH_MULTIPLIER)


def count_banded_matches(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Count the matches in an alignment at least as good as any that stays within ``band`` of the diagonal.

    Uses the bit-parallel longest common subsequence algorithm (Hyyrö, 2004). Each row of the alignment table is
    one integer, with a zero bit wherever the match count increases by one. The row covers only a window of columns
    that slides along the diagonal; columns that leave the window are final.
    """
    matches = row_bits = col_start = col_end = 0
    for row_start in range(0, len(left), _ROWS_PER_WINDOW):
        symbols = left[row_start : row_start + _ROWS_PER_WINDOW].tolist()
        new_start = min(max(row_start - band, 0), col_end)
        new_end = min(row_start + len(symbols) + band, len(right))
        row_bits |= _low_bit_mask(new_end - col_end) << (col_end - col_start)
        matches += (~row_bits & _low_bit_mask(new_start - col_start)).bit_count()
        row_bits = row_bits >> (new_start - col_start)
        col_start = new_start
        col_end = new_end

        symbol_masks = dict.fromkeys(symbols, 0)
        for column, symbol in enumerate(right[col_start:col_end].tolist()):
            if symbol in symbol_masks:
                symbol_masks[symbol] |= 1 << column
        for symbol in symbols:
            match_bits = row_bits & symbol_masks[symbol]
            row_bits = (row_bits + match_bits) | (row_bits - match_bits)
        row_bits &= _low_bit_mask(col_end - col_start)
    return matches + (~row_bits & _low_bit_mask(col_end - col_start)).bit_count()


def _low_bit_mask(count: int) -> int:
    return (1 << count) - 1
