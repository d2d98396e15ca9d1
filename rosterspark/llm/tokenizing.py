"""Tokenization with a word-level cache, calling the ``tokenizers`` library only on cache misses."""

import json
import os
import string
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from rosterspark.llm.batches import (
    SLICE_BYTES,
    to_binary_array,
    flatten_bytes,
    slices,
    flatten_token_ids,
)
from rosterspark.llm.workers import PerWorker

MAX_CACHED_WORDS = 680_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256

# Tokenizer pipeline steps that are known to process each word independently. The first pre-tokenizer must be
# one of the splitters.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_WORD_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False},
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON definition. The file only needs to exist on the driver."""
    return Path(path).read_text(encoding="utf-8")


def cache_word_ids(
    cache: dict[str, bytes], word: str, ids: bytes, limit: int = MAX_CACHED_WORDS
) -> None:
    """Cache a short word's token IDs. When full, evict the newest entries, as frequent words tend to be cached first."""
    if len(cache) >= limit:
        for _ in range(limit // 8):
            cache.popitem()
    if len(word) <= _MAX_CACHED_WORD_LENGTH:
        cache[word] = ids


def packed(ids: list[int]) -> bytes:
    """Pack token IDs as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class WordTokenizer:
    """Caching tokenizer that exactly matches the library's output without special tokens, padding or truncation.

    Most tokenizers never merge a word with trailing whitespace or punctuation, so texts can be split there and token
    IDs cached per word. If the tokenizer's definition does not guarantee this, whole texts are encoded instead.
    """

    def __init__(self, tokenizer_json: str, cache_size: int = MAX_CACHED_WORDS) -> None:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._library = Tokenizer.from_str(tokenizer_json)
        self._library.no_padding()
        self._library.no_truncation()
        self._known: dict[str, bytes] = {}
        self._cached_words = cache_size
        added_tokens = self._library.get_added_tokens_decoder().values()
        delimiters = set(string.punctuation).difference(
            *(token.content for token in added_tokens)
        )
        self._is_mark = np.array([chr(byte) in delimiters for byte in range(256)])
        spans_whitespace = any(
            len(token.content.split()) > 1 or token.lstrip or token.rstrip
            for token in added_tokens
        )
        self._by_words = not spans_whitespace and supports_word_caching(self._library)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and the offsets delimiting the texts."""
        data, text_offsets = flatten_bytes(texts)
        boundaries = (
            self._word_offsets(data, text_offsets)
            if self._by_words
            else np.unique(text_offsets)
        )
        words = to_binary_array(data, boundaries).view(pa.string()).dictionary_encode()
        encoded = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        ids, word_offsets = flatten_token_ids(encoded.take(words.indices))
        offsets = word_offsets[np.searchsorted(boundaries, text_offsets)]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the UTF-8 byte offsets of word boundaries.

        Split at text boundaries, at a space or newline after non-whitespace, and at punctuation after a letter.
        """
        is_boundary = np.append((data == ord(" ")) | (data == ord("\n")), False)
        is_boundary[1:] &= data > ord(" ")
        # Non-ASCII whitespace has lead byte C2 (two-byte sequences) or E1 to E3 (three-byte sequences).
        is_boundary[2:] &= data[:-1] != 0xC2
        is_boundary[3:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
        after_letter = (
            np.flatnonzero(is_letter[:-1] & ~is_letter[1:] & ~is_boundary[1:-1]) + 1
        )
        is_boundary[after_letter] = self._is_mark[data[after_letter]]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            encodings = self._library.encode_batch_fast(
                [words[i] for i in indices], add_special_tokens=False
            )
            for i, encoding in zip(indices, encodings, strict=True):
                encoded[i] = ids = packed(encoding.ids)
                cache_word_ids(self._known, words[i], ids, self._cached_words)
        return encoded


def supports_word_caching(tokenizer: Tokenizer) -> bool:
    """Return whether every tokenizer step is known to process words deterministically and independently of context."""

    def get_steps(component: object, key: str) -> list[dict]:
        config = (
            json.loads(component.__getstate__()) if component is not None else {key: []}
        )
        return config.get(key, [config])

    def matches_any(step: dict, patterns: Iterable[dict]) -> bool:
        return any(pattern.items() <= step.items() for pattern in patterns)

    splitter, *pre_tokenizers = get_steps(tokenizer.pre_tokenizer, "pretokenizers") or [
        {}
    ]
    other_steps = [*get_steps(tokenizer.normalizer, "normalizers"), *pre_tokenizers]
    dropout = getattr(tokenizer.model, "dropout", None)
    return (
        not dropout
        and matches_any(splitter, _WORD_SPLITTERS)
        and all(matches_any(step, _WORD_STEPS) for step in other_steps)
    )


def broadcast_tokenizer(
    spark: SparkSession, path: str, cache_size: int = MAX_CACHED_WORDS
) -> PerWorker[WordTokenizer]:
    """Create a per-worker tokenizer whose cache persists across tasks and uses about 170 bytes per word."""
    return PerWorker(spark, WordTokenizer, read_tokenizer_json(path), cache_size)


def iter_token_batches(
    batches: Iterable[pa.RecordBatch],
    tokenizer: WordTokenizer,
    end_id: int,
    target_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Yield ``doc_id`` and binary ``ids`` in order, ending each batch with the row that reaches ``target_tokens``."""
    buffer, remaining_tokens = [], target_tokens
    for batch in slices(batches, "text", max(SLICE_BYTES, target_tokens * 3 // 2)):
        ids, offsets = tokenizer.encode(batch["text"], end_id)
        rows = pa.record_batch(
            {"doc_id": batch["doc_id"], "ids": to_binary_array(ids, offsets)}
        )
        while offsets[-1] - offsets[0] >= remaining_tokens:
            split_idx = int(np.searchsorted(offsets, offsets[0] + remaining_tokens))
            yield pa.concat_batches([*buffer, rows[:split_idx]])
            rows = rows[split_idx:]
            offsets = offsets[split_idx:]
            buffer = []
            remaining_tokens = target_tokens
        buffer.append(rows)
        remaining_tokens -= offsets[-1] - offsets[0]
    if remaining_tokens < target_tokens:
        yield pa.concat_batches(buffer)
