"""Pack documents into fixed-length training sequences with balanced compute cost.

With attention confined to each document, a piece of n tokens costs ``n + attention_weight * n²``. A training step
waits for its most expensive sequence, so pieces are placed longest first, each in the lowest-cost sequence with enough
remaining capacity.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, col, concat, expr, lit, rpad

from rosterspark.llm.batches import (
    TOKEN_ID_DTYPE,
    to_binary_array,
    slices,
    flatten_token_ids,
)
from rosterspark.llm.tables import select_texts
from rosterspark.llm.tokenizing import broadcast_tokenizer, iter_token_batches

_PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, cost double, ids binary"
_SEQUENCES_PER_TASK = 1 << 33
# Packing usually runs at the end of a long job, when the JVM has grown and leaves little memory for Python.
_WORD_CACHE_SIZE = 300_000


@dataclass(frozen=True)
class PackingConfig:
    """Sequence format and cost model settings.

    ``attention_weight`` is 1 / (6 × model width): per token, a layer spends about 24 × width² operations on
    its weight matrices and 4 × n × width on attention. ``pool_tokens`` is the number of tokens balanced at a
    time, which bounds memory use.
    """

    capacity: int = 1024
    end_id: int = 0
    attention_weight: float = 1 / (6 * 1024)
    pool_tokens: int = 1 << 20

    def cost(self, length: int | np.ndarray) -> float | np.ndarray:
        """Return the compute cost of a piece of this length, in units of one token's linear cost."""
        return length + self.attention_weight * length * length


def pack_documents(
    documents: DataFrame, tokenizer_path: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    The output columns are ``doc_id, start, length, doc_tokens, sequence_id, offset, cost`` and the binary ``ids``.

    Every token of every row, including the trailing end ID, belongs to exactly one piece. Each task packs its own
    partition, so there is no shuffle and no hot key; each pool uses the fewest sequences that can hold its tokens.
    Sequence IDs are unique but not consecutive, and are deterministic across task retries.

    A null or empty text yields only the end ID. Duplicate rows are packed once per occurrence, and a null ``doc_id``
    stays null. Among pieces of equal length, the lower ``doc_id`` is placed first. Texts of any length are split into
    as many pieces as needed. Other columns are ignored, and empty input gives empty output.
    """
    tokenizer = broadcast_tokenizer(
        documents.sparkSession, tokenizer_path, _WORD_CACHE_SIZE
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_sequence_id = TaskContext.get().partitionId() * _SEQUENCES_PER_TASK
        for pool in iter_token_batches(
            batches, tokenizer.get(), config.end_id, config.pool_tokens
        ):
            pieces = _pack_pool(pool, config, next_sequence_id)
            next_sequence_id = int(pieces["sequence_id"].to_numpy().max()) + 1
            yield from slices([pieces], "ids")

    return (
        select_texts(documents)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(
    pieces: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into sequences and return ``sequence_id, lengths, cost, ids``.

    ``lengths`` lists the piece lengths in order, and ``ids`` is padded to capacity with the end ID.
    """
    pad_bytes = np.array([config.end_id], TOKEN_ID_DTYPE).tobytes()
    sequences = pieces.groupBy("sequence_id").agg(
        expr("sort_array(collect_list(struct(offset, length, ids))) AS pieces"),
        expr("sum(cost) AS cost"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(ids, config.capacity * TOKEN_ID_DTYPE.itemsize, lit(pad_bytes))
    return sequences.select(
        "sequence_id",
        col("pieces.length").alias("lengths"),
        "cost",
        padded.alias("ids"),
    )


def plan_balanced_packing(
    lengths: Sequence[int], config: PackingConfig
) -> list[tuple[int, int, int, int, int]]:
    """Assign documents of the given lengths to sequences.

    Returns ``(document, start, length, sequence, offset)`` tuples in document order. A document that fits in no
    sequence fills the one with the most remaining capacity, and its remainder is requeued by length.
    """
    num_sequences = -(-sum(lengths) // config.capacity)
    costs = [0.0] * num_sequences
    free_capacity = [config.capacity] * num_sequences
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    heapq.heapify(pending)
    # Piece lengths never increase, so a sequence that fits one piece remains a candidate until it is chosen.
    capacity_heap = [
        (-config.capacity, seq_index) for seq_index in range(num_sequences)
    ]
    cost_heap: list[tuple[float, int]] = []
    placements = []
    while pending:
        neg_length, doc_index, start = heapq.heappop(pending)
        while capacity_heap and capacity_heap[0][0] <= neg_length:
            _, seq_index = heapq.heappop(capacity_heap)
            heapq.heappush(cost_heap, (costs[seq_index], seq_index))
        _, seq_index = heapq.heappop(cost_heap or capacity_heap)
        length = min(-neg_length, free_capacity[seq_index])
        placements.append(
            (
                doc_index,
                start,
                length,
                seq_index,
                config.capacity - free_capacity[seq_index],
            )
        )
        costs[seq_index] += config.cost(length)
        free_capacity[seq_index] -= length
        if free_capacity[seq_index]:
            heapq.heappush(capacity_heap, (-free_capacity[seq_index], seq_index))
        if length < -neg_length:
            heapq.heappush(pending, (neg_length + length, doc_index, start + length))
    return sorted(placements)


def _pack_pool(
    pool: pa.RecordBatch, config: PackingConfig, first_sequence_id: int
) -> pa.RecordBatch:
    ids, offsets = flatten_token_ids(pool["ids"])
    doc_tokens = np.diff(offsets)
    doc_index, start, length, seq_index, offset = np.array(
        plan_balanced_packing(doc_tokens.tolist(), config), np.int64
    ).T
    return pa.record_batch(
        {
            "doc_id": pool["doc_id"].take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": doc_tokens[doc_index],
            "sequence_id": first_sequence_id + seq_index,
            "offset": offset,
            "cost": config.cost(length.astype(np.float64)),
            "ids": to_binary_array(
                ids, np.append(offsets[doc_index] + start, len(ids))
            ),
        }
    )
