"""Tokenize batches of texts into normalized words."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rosterspark.llm.batches import lengths_to_offsets


class Words(NamedTuple):
    """Flattened, dictionary-encoded words: ``places`` indexes into ``distinct``, and ``offsets`` delimits texts."""

    distinct: list[str]
    places: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on whitespace, lowercase each word and strip its leading and trailing ASCII punctuation.

    Punctuation-only words are left unchanged. A blank text yields one empty word, so every text has at least one.
    """
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    encoded = tokens.flatten().dictionary_encode()
    trimmed = pc.utf8_lower(pc.ascii_trim(encoded.dictionary, string.punctuation))
    normalized = pc.if_else(
        pc.equal(trimmed, ""), encoded.dictionary, trimmed
    ).dictionary_encode()
    return Words(
        normalized.dictionary.to_numpy(zero_copy_only=False).tolist(),
        normalized.indices.to_numpy()[encoded.indices.to_numpy()],
        lengths_to_offsets(tokens.value_lengths().to_numpy()),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so every output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
