"""Store a tokenized corpus as compressed shard files that can be read, counted and searched in place.

A store folder contains ``shards/*.wvm`` and a Parquet ``manifest``. Shard files have this little-endian layout:

- the magic bytes ``WVM1``, then the token count and section count as unsigned 64-bit integers;
- the compressed size of each section, also as unsigned 64-bit integers;
- the sections, one Zstandard frame each: the alphabet (32-bit token IDs, most frequent first), document IDs
  (64-bit), their null mask (one byte each), document lengths (64-bit), and the bit planes of a wavelet matrix.

The matrix stores alphabet indices rather than token IDs, which keeps its upper planes sparse and compressible.
"""

import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from rosterspark.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    lengths_to_offsets,
    iter_rows,
    slices,
    flatten_token_ids,
)
from rosterspark.llm.ordering import compute_partition_offsets
from rosterspark.llm.storage import (
    resolve_empty_folder,
    open_input_file,
    repartition_files,
    publishing,
    read_manifest,
    write_manifest,
)
from rosterspark.llm.tables import select_texts
from rosterspark.llm.tokenizing import broadcast_tokenizer, iter_token_batches
from rosterspark.llm.wavelet import BitPlane, WaveletMatrix
from rosterspark.scratch import Scratch
from rosterspark.sources.folders import qualify_path

SHARD_TOKENS = 1 << 22
_MAGIC = b"WVM1"
_HEADER = "<4sQQ"
_FILES_SCHEMA = "file string, part long, documents long, tokens long, bytes long"


@dataclass(frozen=True)
class TokenShard:
    """The tokenized documents in one shard file. ``offsets`` are the document boundaries in the matrix."""

    doc_ids: pa.Array
    offsets: np.ndarray
    alphabet: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, documents: pa.RecordBatch) -> "TokenShard":
        """Build a shard from a batch with ``doc_id`` and binary ``ids`` columns."""
        ids, offsets = flatten_token_ids(documents["ids"])
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[
            : np.count_nonzero(counts)
        ].astype(TOKEN_ID_DTYPE)
        codes = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        codes[alphabet] = np.arange(len(alphabet))
        return cls(documents["doc_id"], offsets, alphabet, WaveletMatrix.of(codes[ids]))

    @classmethod
    def from_bytes(cls, content: bytes) -> "TokenShard":
        """Deserialize a shard file. Corruption is detected by the frame checksums."""
        magic, num_tokens, num_sections = struct.unpack_from(_HEADER, content)
        if magic != _MAGIC:
            raise ValueError("not a token shard")
        sizes = np.frombuffer(content, "<u8", num_sections, struct.calcsize(_HEADER))
        bounds = struct.calcsize(_HEADER) + sizes.nbytes + lengths_to_offsets(sizes)
        alphabet, doc_ids, null_mask, lengths, *planes = (
            zstandard.decompress(content[start:end]) for start, end in pairwise(bounds)
        )
        return cls(
            pa.array(
                np.frombuffer(doc_ids, "<i8"), mask=np.frombuffer(null_mask, bool)
            ),
            lengths_to_offsets(np.frombuffer(lengths, "<i8")),
            np.frombuffer(alphabet, TOKEN_ID_DTYPE),
            WaveletMatrix([BitPlane(plane, num_tokens) for plane in planes]),
        )

    def to_bytes(self) -> bytes:
        """Serialize the shard to its file format."""
        arrays = [
            self.alphabet,
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_null().to_numpy(zero_copy_only=False),
            np.diff(self.offsets).astype("<i8"),
        ]
        sections = [
            *(array.tobytes() for array in arrays),
            *(plane.packed for plane in self.matrix.planes),
        ]
        frames = list(
            map(zstandard.ZstdCompressor(write_checksum=True).compress, sections)
        )
        sizes = np.array([len(frame) for frame in frames], "<u8")
        return b"".join(
            [
                struct.pack(_HEADER, _MAGIC, self.matrix.length, len(frames)),
                sizes.tobytes(),
                *frames,
            ]
        )

    def count(self, token_id: int) -> int:
        """Count the occurrences of a token."""
        return sum(
            self.matrix.count(code, 0, self.matrix.length)
            for code in self._codes(token_id)
        )

    def find(self, phrase: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the document index and in-document offset of every occurrence of a token sequence.

        Only the rarest token is searched for; the others are verified at their expected positions.
        """
        rarest_idx = min(range(len(phrase)), key=lambda i: self.count(phrase[i]))
        matches = [
            self.matrix.occurrences(code) for code in self._codes(phrase[rarest_idx])
        ]
        starts = (matches[0] if matches else np.zeros(0, np.int64)) - rarest_idx
        starts = starts[
            self._document_at(starts) == self._document_at(starts + len(phrase) - 1)
        ]
        for i, token_id in enumerate(phrase):
            starts = starts[self.alphabet[self.matrix.access(starts + i)] == token_id]
        doc_indices = self._document_at(starts)
        return doc_indices, starts - self.offsets[doc_indices]

    def _codes(self, token_id: int) -> list[int]:
        return np.flatnonzero(self.alphabet == token_id).tolist()

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, side="right") - 1


def write_token_shards(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = SHARD_TOKENS,
) -> "TokenStore":
    """Tokenize each text, append ``end_id`` and write the shards to a new folder in ascending ``doc_id`` order.

    A shard is closed at the first document boundary at or after ``tokens_per_shard``, so documents are never split.
    Null or empty text produces only the end ID. Null IDs sort first. Rows with duplicate IDs are all kept, ordered
    by text hash, and may span partitions. Other columns are ignored, and empty input produces a store with no shards.
    """
    spark = documents.sparkSession
    folder = resolve_empty_folder(spark, folder)
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for shard_idx, batch in enumerate(
            iter_token_batches(batches, tokenizer.get(), end_id, tokens_per_shard)
        ):
            shard = TokenShard.of(batch)
            name = f"shards/{partition_id:06d}-{shard_idx:06d}.wvm"
            with publishing(f"{folder}/{name}") as stream:
                size = stream.write(shard.to_bytes())
            entry = {
                "file": name,
                "part": partition_id,
                "documents": len(batch),
                "tokens": shard.matrix.length,
                "bytes": size,
            }
            yield pa.RecordBatch.from_pylist([entry])

    texts_df = select_texts(documents).withColumns(
        {"digest": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = texts_df.repartitionByRange(
        "doc_id", "digest", "origin"
    ).sortWithinPartitions("doc_id", "digest")
    with Scratch(spark) as scratch:
        files_df = scratch.table(
            "files",
            sorted_df.select("doc_id", "text").mapInArrow(
                write_partition, _FILES_SCHEMA
            ),
        )
        local_offset = F.sum("tokens").over(
            Window.partitionBy("part").orderBy("file")
        ) - col("tokens")
        global_offset = (
            compute_partition_offsets(files_df, "part", "tokens") + local_offset
        )
        write_manifest(files_df.withColumn("start", global_offset).drop("part"), folder)
    return TokenStore(spark, folder)


class TokenStore:
    """Spark queries over a folder of token shards. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.folder = qualify_path(spark, folder)
        self.manifest = read_manifest(spark, folder)

    def documents(self) -> DataFrame:
        """Return ``doc_id, start, n_tokens`` and the binary ``ids`` for every document."""

        def read_documents(
            shard: TokenShard, shard_start: int
        ) -> Iterator[pa.RecordBatch]:
            columns = {
                "doc_id": shard.doc_ids,
                "start": shard_start + shard.offsets[:-1],
                "n_tokens": np.diff(shard.offsets),
                "ids": to_binary_array(
                    shard.alphabet[shard.matrix.codes()], shard.offsets
                ),
            }
            yield from slices([pa.record_batch(columns)], "ids")

        return self._each_shard(
            self.manifest,
            read_documents,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``position, token_id`` for the range ``[start, end)``, reading only the shards that overlap it."""

        def read_tokens(
            shard: TokenShard, shard_start: int
        ) -> Iterator[pa.RecordBatch]:
            positions = np.arange(
                max(start, shard_start), min(end, shard_start + shard.matrix.length)
            )
            token_ids = shard.alphabet[
                shard.matrix.access(positions - shard_start)
            ].astype(np.int64)
            yield pa.record_batch({"position": positions, "token_id": token_ids})

        files_df = self.manifest.filter(
            (col("start") < end) & (col("start") + col("tokens") > start)
        )
        return self._each_shard(files_df, read_tokens, "position long, token_id long")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return ``token_id, occurrences`` for each of the given tokens."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: TokenShard, _: int) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                {
                    "token_id": unique_ids,
                    "found": np.fromiter(map(shard.count, unique_ids), np.int64),
                }
            )

        shard_counts_df = self._each_shard(
            self.manifest, count_tokens, "token_id long, found long"
        )
        return shard_counts_df.groupBy("token_id").agg(
            F.sum("found").alias("occurrences")
        )

    def occurrences(self, phrase: Sequence[int]) -> DataFrame:
        """Return the ``doc_id`` and in-document ``offset`` of every occurrence of a non-empty token sequence."""
        if not phrase:
            raise ValueError("a phrase needs at least one token")

        def find_phrase(shard: TokenShard, _: int) -> Iterator[pa.RecordBatch]:
            doc_indices, offsets = shard.find(phrase)
            yield pa.record_batch(
                {"doc_id": shard.doc_ids.take(doc_indices), "offset": offsets}
            )

        return self._each_shard(self.manifest, find_phrase, "doc_id long, offset long")

    def _each_shard(
        self,
        files: DataFrame,
        process_shard: Callable[[TokenShard, int], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        folder = self.folder

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in iter_rows(batches):
                with open_input_file(f"{folder}/{entry['file']}") as stream:
                    shard = TokenShard.from_bytes(stream.read())
                yield from process_shard(shard, entry["start"])

        return repartition_files(files.select("file", "start")).mapInArrow(
            process_partition, schema
        )
