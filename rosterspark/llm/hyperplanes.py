"""Random-hyperplane locality-sensitive hashing (LSH) (Charikar, 2002).

A random hyperplane separates two vectors with probability angle / pi. A vector's signature records which side of
each hyperplane it lies on, and each hash table uses a subset of those bits as its bucket key.
"""

import math
from dataclasses import dataclass

import numpy as np

VECTORS_PER_BUCKET = 256
_MIN_BITS = 8
_MIN_SIGNATURE_BITS = 256
_NUM_STD_DEVS = 5


@dataclass(frozen=True)
class Hyperplanes:
    """LSH with ``tables`` hash tables of ``bits`` bits each, to find pairs with cosine similarity >= ``threshold``."""

    threshold: float
    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, num_vectors: int, threshold: float, recall: float
    ) -> "Hyperplanes":
        """Choose enough bits to keep buckets small and enough tables to reach ``recall`` for pairs at the threshold."""
        if not (0 < threshold < 1 and 0 < recall < 1):
            raise ValueError("The threshold and the recall must lie between 0 and 1")
        bits = max(_MIN_BITS, (num_vectors // VECTORS_PER_BUCKET).bit_length())
        collision_prob = (1 - math.acos(threshold) / math.pi) ** bits
        return cls(
            threshold,
            bits,
            math.ceil(math.log1p(-recall) / math.log1p(-collision_prob)),
        )

    @property
    def words(self) -> int:
        """The number of 64-bit words per signature. Bits not used by any hash table still help estimate angles."""
        return -(-max(_MIN_SIGNATURE_BITS, self.bits * self.tables) // 64)

    def signs(self, vectors: np.ndarray) -> np.ndarray:
        """Compute a bit-packed signature for each row of ``vectors``. Trailing zeros do not affect the signature."""
        normals = np.random.default_rng(self.seed).standard_normal(
            (vectors.shape[1], 64 * self.words)
        )
        return np.packbits(vectors @ normals > 0, axis=1).view(np.uint64)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in every hash table. The table index is stored above the low ``bits`` bits."""
        key_bits = np.unpackbits(
            signatures.view(np.uint8), axis=1, count=self.tables * self.bits
        )
        keys = key_bits.reshape(len(signatures), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )
        return keys | (np.arange(self.tables) << self.bits)

    def candidates(
        self, bucket: int, signatures: np.ndarray, pair_mask: np.ndarray
    ) -> np.ndarray:
        """Filter a bucket's ``pair_mask`` to pairs within the Hamming distance limit that collide in no earlier table.

        The rows of ``pair_mask`` correspond to the leading signatures, and its columns to the trailing ones.
        """
        rows = slice(pair_mask.shape[0])
        columns = slice(len(signatures) - pair_mask.shape[1], None)
        hamming_distances = np.zeros(pair_mask.shape, np.int32)
        for word in signatures.T:
            hamming_distances += np.bitwise_count(word[rows, None] ^ word[columns])
        is_candidate = pair_mask & (hamming_distances <= self._most_differing)
        for earlier_buckets in self.buckets(signatures).T[: bucket >> self.bits]:
            if not is_candidate.any():
                break
            is_candidate &= earlier_buckets[rows, None] != earlier_buckets[columns]
        return is_candidate

    @property
    def _most_differing(self) -> float:
        num_bits = 64 * self.words
        mismatch_prob = math.acos(self.threshold) / math.pi
        return (
            num_bits * mismatch_prob
            + _NUM_STD_DEVS * math.sqrt(num_bits * mismatch_prob * (1 - mismatch_prob))
            + 1
        )
