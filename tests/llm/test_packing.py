import random
from collections import Counter, defaultdict

import numpy as np
from pyspark import TaskContext

from rosterspark.llm.packing import (
    PackingConfig,
    assemble_sequences,
    plan_balanced_packing,
    pack_documents,
)
from rosterspark.llm.queries import BYTE_TOKENIZER
from rosterspark.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_documents,
    unpack_ids,
)
from tests.support import assert_same_rows, get_physical_plan


def brute_force_packing(lengths, config):
    num_sequences = -(-sum(lengths) // config.capacity)
    costs = [0.0] * num_sequences
    free_space = [config.capacity] * num_sequences
    placements = []
    pending = [(-length, doc_index, 0) for doc_index, length in enumerate(lengths)]
    while pending:
        pending.sort()
        neg_length, doc_index, start = pending.pop(0)
        candidates = [i for i in range(num_sequences) if free_space[i] >= -neg_length]
        target = (
            min(candidates, key=costs.__getitem__)
            if candidates
            else free_space.index(max(free_space))
        )
        length = min(-neg_length, free_space[target])
        placements.append(
            (doc_index, start, length, target, config.capacity - free_space[target])
        )
        costs[target] += config.cost(length)
        free_space[target] -= length
        pending += (
            [(neg_length + length, doc_index, start + length)]
            if length < -neg_length
            else []
        )
    return sorted(placements)


def test_assigns_each_piece_to_lowest_cost_sequence_with_capacity():
    rng = random.Random(1)
    config = PackingConfig(capacity=64, attention_weight=0.1)
    for _ in range(100):
        lengths = [
            rng.choice([1, 32, 64, rng.randint(1, 200)])
            for _ in range(rng.randint(0, 40))
        ]
        assert plan_balanced_packing(lengths, config) == brute_force_packing(
            lengths, config
        )


def test_balances_costs_better_than_concatenation():
    config = PackingConfig()
    lengths = (
        np.random.default_rng(1).lognormal(4.5, 0.7, 3000).astype(int).clip(1, 500)
    )
    _, _, piece_lengths, sequence_ids, _ = np.array(
        plan_balanced_packing(lengths.tolist(), config)
    ).T
    boundaries = np.union1d(
        np.cumsum(lengths), np.arange(0, lengths.sum(), config.capacity)
    )
    baseline_costs = np.bincount(
        boundaries[:-1] // config.capacity, config.cost(np.diff(boundaries))
    )[:-1]
    assert (
        np.bincount(sequence_ids, config.cost(piece_lengths)).std()
        < 0.85 * baseline_costs.std()
    )


def test_packs_every_token_exactly_once_without_gaps(spark):
    records = edge_case_documents()
    config = PackingConfig(pool_tokens=9000)
    pieces_df = pack_documents(
        documents(spark, records), resolve_tokenizer_path(BYTE_TOKENIZER), config
    )
    token_counts = Counter()
    sequences = defaultdict(list)
    for piece in pieces_df.orderBy("sequence_id", "offset").collect():
        assert piece.offset == len(
            sequences[piece.sequence_id]
        ) and piece.length == len(unpack_ids(piece.ids))
        sequences[piece.sequence_id] += unpack_ids(piece.ids)
        token_counts.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(unpack_ids(piece.ids), piece.start)
        )

    encoded = [
        (doc_id, [*reference_token_ids(BYTE_TOKENIZER, text), 0])
        for doc_id, text in records
    ]
    assert token_counts == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    )
    assert max(
        map(len, sequences.values())
    ) == 1024 and token_counts.total() > 0.95 * 1024 * len(sequences)
    assembled = {
        row.sequence_id: unpack_ids(row.ids)
        for row in assemble_sequences(pieces_df, config).collect()
    }
    assert assembled == {
        sequence_id: ids + [0] * (1024 - len(ids))
        for sequence_id, ids in sequences.items()
    }


def test_packing_is_deterministic_on_task_retry_with_reordered_rows(spark):
    def reverse_and_fail_once(batches):
        for batch in batches:
            yield batch.take(list(reversed(range(len(batch)))))
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    df = documents(spark, edge_case_documents(), 2).select("doc_id", "text")
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    retried_df = pack_documents(
        df.mapInArrow(reverse_and_fail_once, df.schema), tokenizer_path
    )
    assert_same_rows(retried_df, pack_documents(df, tokenizer_path))


def test_packing_handles_empty_input_and_avoids_shuffle(spark, small_tables):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert pack_documents(documents(spark, []), tokenizer_path).collect() == []
    assert "Exchange" not in get_physical_plan(
        pack_documents(
            spark.read.parquet(f"{small_tables}/documents.parquet"), tokenizer_path
        )
    )
