"""Streaming byte-level byte-pair encoding (BPE): consume text in chunks and emit tokens once they are final.

Future input can only change the tokens of the last few bytes, and the merge list bounds this lookahead
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder buffers only those bytes, so its
memory usage is independent of both text length and word length.
"""

import codecs
import heapq
import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit
from tokenizers.pre_tokenizers import ByteLevel

from rosterspark.llm.batches import TOKEN_ID_DTYPE, slices
from rosterspark.llm.tables import select_texts
from rosterspark.llm.tokenizing import packed, read_tokenizer_json, cache_word_ids
from rosterspark.llm.workers import PerWorker

CHUNK_LENGTH = 1 << 14
# Byte-level pre-tokenization pattern (L: letters, N: numbers, S: whitespace). Merges never cross word boundaries.
_WORD_PATTERN_TEMPLATE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
# Maximum lookahead, in characters, that the pattern needs to find a word boundary, as in "'" followed by "ll".
_PATTERN_LOOKAHEAD = 2
# Bytes that map to their own code point in a vocabulary file. The rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


class Vocabulary:
    """The tokens and merges of a byte-level BPE tokenizer file, with the required ``lookahead`` in bytes."""

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        _require_plain_byte_level(config)
        vocab = config["model"]["vocab"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        byte_map = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
            enumerate(non_printable, start=0x100)
        )
        self.special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.spellings = {
            token_id: token.translate(byte_map).encode("latin-1")
            for token, token_id in vocab.items()
        }
        self.spellings |= {
            token_id: token.encode() for token, token_id in self.special_ids.items()
        }
        self.byte_ids = [
            vocab[chr(code)] for code in sorted(byte_map, key=byte_map.get)
        ]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self.merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(self.merges)
        }
        self.lookahead = self._sufficient_lookahead()

    def merge(self, word: bytes) -> list[int]:
        """Return a word's token IDs, applying merges in rank order and breaking ties left to right."""
        get_rank, merges = self.ranks.get, self.merges
        tokens = [*map(self.byte_ids.__getitem__, word), None]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, zip(tokens, tokens[1:])))
            if rank is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            left, right, merged = merges[rank]
            if tokens[pos] != left or tokens[right_pos := next_pos[pos]] != right:
                continue
            tokens[pos], tokens[right_pos] = merged, None
            next_pos[pos] = successor_pos = next_pos[right_pos]
            prev_pos[successor_pos] = pos
            if (rank := get_rank((merged, tokens[successor_pos]))) is not None:
                heapq.heappush(heap, (rank, pos))
            if (rank := get_rank((tokens[prev_pos[pos]], merged))) is not None:
                heapq.heappush(heap, (rank, prev_pos[pos]))
        return [token for token in tokens if token is not None]

    def _sufficient_lookahead(self) -> int:
        """Return an upper bound on the number of trailing bytes whose tokens may change with more input.

        A change propagates left by at most one token per merge: if a merge's right token is not final, neither
        are its left token and its result. Merges are processed in rank order, so the bound holds only if each
        merge uses base tokens or tokens produced by earlier merges.
        """
        bounds = defaultdict(int)
        defined_ids = set(self.byte_ids)
        for left, right, merged in self.merges:
            if (
                left not in defined_ids
                or right not in defined_ids
                or merged in defined_ids
            ):
                raise ValueError(
                    "the merge list has no bounded lookahead: a merge is out of order"
                )
            defined_ids.add(merged)
            bounds[left] = bounds[merged] = max(
                bounds[left], bounds[right] + len(self.spellings[left])
            )
        return max(bounds.values(), default=0)


class StreamEncoder:
    """Incrementally encodes text chunks as packed token IDs. Reusable for another text after :meth:`finish`.

    ``patterns`` is the result of :func:`word_patterns`, which is slow to compute and so is built once per job.
    """

    def __init__(self, vocabulary: Vocabulary, patterns: tuple[str, str]) -> None:
        self._vocabulary = vocabulary
        special_tokens = sorted(vocabulary.special_ids, key=len, reverse=True)
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._narrow_words, self._all_words = map(re.compile, patterns)
        # Buffer trailing characters that could start a special token or shift a word boundary.
        self._doubtful = max(map(len, special_tokens), default=0) + _PATTERN_LOOKAHEAD
        self._known = _WordCache(vocabulary)
        self._unsplit = ""
        self._unmerged = b""

    @property
    def held(self) -> int:
        """The number of buffered characters and bytes awaiting more input."""
        return len(self._unsplit) + len(self._unmerged)

    def feed(self, chunk: str) -> bytes:
        """Consume a chunk and return the token IDs that further input cannot change."""
        ids, text = self._through_last_special(self._unsplit + chunk, self._doubtful)
        words = self._words(text)
        pending_word = ""
        buffered_length = 0
        while words and buffered_length < self._doubtful:
            pending_word = words.pop()
            buffered_length += len(pending_word)
        ids += self._whole_words(words)
        self._unsplit = text[len(text) - buffered_length :]
        # A long word is a run of one character class, so the pattern only needs its suffix to find the boundary.
        if (
            stable_length := len(pending_word) - self._doubtful - _PATTERN_LOOKAHEAD
        ) > 0:
            ids += self._part_of_word(pending_word[:stable_length].encode())
            self._unsplit = self._unsplit[stable_length:]
        return ids

    def finish(self, chunk: str = "") -> bytes:
        """Consume the final chunk, flush the buffers and return the remaining token IDs."""
        ids, text = self._through_last_special(self._unsplit + chunk, 0)
        self._unsplit = ""
        return ids + self._whole_words(self._words(text))

    def _words(self, text: str) -> list[str]:
        is_bmp_only = len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._narrow_words if is_bmp_only else self._all_words).findall(text)

    def _through_last_special(self, text: str, lookahead: int) -> tuple[bytes, str]:
        ids, consumed = [], 0
        for special_match in self._specials.finditer(text):
            if special_match.start() > len(text) - lookahead + _PATTERN_LOOKAHEAD:
                break
            ids.append(
                self._whole_words(self._words(text[consumed : special_match.start()]))
            )
            ids.append(packed([self._vocabulary.special_ids[special_match[0]]]))
            consumed = special_match.end()
        return b"".join(ids), text[consumed:]

    def _whole_words(self, words: list[str]) -> bytes:
        if self._unmerged and words:
            first_word, self._unmerged = self._unmerged + words[0].encode(), b""
            return packed(self._vocabulary.merge(first_word)) + self._whole_words(
                words[1:]
            )
        return b"".join(map(self._known.__getitem__, words))

    def _part_of_word(self, fragment: bytes) -> bytes:
        word = self._unmerged + fragment
        stable_ids = []
        consumed = 0
        for token_id in self._vocabulary.merge(word):
            end = consumed + len(self._vocabulary.spellings[token_id])
            if end > len(word) - self._vocabulary.lookahead:
                break
            stable_ids.append(token_id)
            consumed = end
        self._unmerged = word[consumed:]
        return packed(stable_ids)


class StreamDecoder:
    """Incrementally decodes chunks of packed token IDs to text.

    A token may end mid-character, so up to three bytes of an incomplete UTF-8 sequence are buffered. Invalid
    sequences are replaced with U+FFFD, and unknown IDs are skipped.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._spellings = np.full(max(vocabulary.spellings) + 2, b"", object)
        for token_id, token_bytes in vocabulary.spellings.items():
            self._spellings[token_id] = token_bytes
        self._unfinished = b""

    def feed(self, ids: bytes) -> str:
        """Consume a chunk of token IDs and return the fully decoded characters."""
        return self._advance(ids, final=False)

    def finish(self, ids: bytes = b"") -> str:
        """Consume the final token IDs, flush the buffer and return the remaining text."""
        return self._advance(ids, final=True)

    def _advance(self, ids: bytes, final: bool) -> str:
        data = self._unfinished + b"".join(
            self._spellings.take(
                np.frombuffer(ids, TOKEN_ID_DTYPE), mode="clip"
            ).tolist()
        )
        text, consumed = codecs.utf_8_decode(data, "replace", final)
        self._unfinished = data[consumed:]
        return text


@cache
def word_patterns() -> tuple[str, str]:
    """Build the pre-tokenization patterns for BMP-only text (up to U+FFFF) and for full Unicode.

    The BMP pattern is faster because its character classes compile to bitmaps.
    """
    classes = {
        "L": _get_category_code_points(r"\p{L}", "a"),
        "N": _get_category_code_points(r"\p{N}", "1"),
        "S": _get_category_code_points(r"\s", "\t"),
    }
    return tuple(
        _WORD_PATTERN_TEMPLATE.format(
            **{
                name: _format_regex_ranges(codes[codes <= max_code])
                for name, codes in classes.items()
            }
        )
        for max_code in (0xFFFF, sys.maxunicode)
    )


def encode_documents(
    documents_df: DataFrame, tokenizer_path: str, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Tokenize documents and return ``doc_id`` and packed token ``ids``.

    The IDs match those of the ``tokenizers`` library with ``add_special_tokens=False``. Each input row produces one
    output row, including duplicates and null IDs; other columns are ignored. Null or empty text produces no tokens,
    and literal special tokens in the text map to their IDs. Text of any length is streamed in chunks. Empty input
    returns an empty DataFrame.
    """
    worker_encoder = _shared(
        documents_df.sparkSession, StreamEncoder, tokenizer_path, word_patterns()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder.get()
        for batch in slices(batches, "text"):
            ids = [
                b"".join(_process_in_chunks(encoder, text, chunk_length))
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": pa.array(ids, pa.binary())}
            )

    return select_texts(documents_df).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )


def decode_documents(
    encoded_df: DataFrame, tokenizer_path: str, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Return ``doc_id, ids`` and the decoded ``text``, including special tokens. Null ``ids`` are treated as empty."""
    worker_decoder = _shared(encoded_df.sparkSession, StreamDecoder, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = worker_decoder.get()
        chunk_bytes = chunk_length * TOKEN_ID_DTYPE.itemsize
        for batch in slices(batches, "ids"):
            texts = [
                "".join(_process_in_chunks(decoder, ids, chunk_bytes))
                for ids in batch["ids"].to_pylist()
            ]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    ids_df = encoded_df.select(
        col("doc_id").cast("long"), coalesce("ids", lit(b"")).alias("ids")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, ids binary, text string")


class _WordCache(dict):
    """Cache of packed token IDs for recently seen short words."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._merge = vocabulary.merge

    def __missing__(self, word: str) -> bytes:
        ids = packed(self._merge(word.encode()))
        cache_word_ids(self, word, ids)
        return ids


def _process_in_chunks(
    codec: StreamEncoder | StreamDecoder, data: str | bytes, chunk_size: int
) -> Iterator[str | bytes]:
    tail_start = len(data) - len(data) % chunk_size
    for start in range(0, tail_start, chunk_size):
        yield codec.feed(data[start : start + chunk_size])
    yield codec.finish(data[tail_start:])


def _shared(
    spark: SparkSession, codec_cls: type, tokenizer_path: str, *codec_args: object
) -> PerWorker:
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    _require_plain_byte_level(json.loads(tokenizer_json))
    return PerWorker(
        spark,
        lambda text, *args: codec_cls(Vocabulary(text), *args),
        tokenizer_json,
        *codec_args,
    )


def _require_plain_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        model["type"] != "BPE",
        config["normalizer"],
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[flag]
            for token in config["added_tokens"]
            for flag in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if any(unsupported_options):
        raise ValueError("only plain byte-level BPE tokenizers can be streamed")


def _get_category_code_points(category: str, sample_char: str) -> np.ndarray:
    """Return a Unicode category's code points, excluding those too new for the ``tokenizers`` library's tables."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    probe = sample_char + "".join(regex.findall(f"{category}+", all_chars))
    # The library splits wherever it classifies characters differently, so alternating words belong to the category.
    words = ByteLevel(add_prefix_space=False).pre_tokenize_str(probe)[::2]
    return np.frombuffer(
        "".join(probe[start:end] for _, (start, end) in words)[1:].encode("utf-32-le"),
        "<u4",
    )


def _format_regex_ranges(codes: np.ndarray) -> str:
    code_ranges = np.split(codes, np.flatnonzero(np.diff(codes) > 1) + 1)
    return "".join(
        f"{chr(code_range[0])}-{chr(code_range[-1])}" for code_range in code_ranges
    )
