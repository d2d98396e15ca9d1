import math

import numpy as np
import pytest

from rosterspark.llm import embedding_duplicates as module
from rosterspark.llm.embedding_duplicates import find_embedding_duplicates
from rosterspark.llm.hyperplanes import Hyperplanes
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, make_df


def make_embeddings_df(spark, records):
    return with_clashing_columns(
        make_df(spark, "vec_id long, embedding array<double>", records).repartition(3)
    )


def brute_force_duplicates(ids, vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency, labels = normalized @ normalized.T >= 0.95, np.array(ids)
    while (
        labels != (next_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = next_labels
    return [
        (vec_id, int(degree) - 1, int(label), vec_id == label)
        for vec_id, degree, label in zip(ids, adjacency.sum(axis=1), labels)
    ]


@pytest.mark.parametrize("vectors", [100, 10**6, 10**9])
def test_threshold_pairs_are_unique_with_stable_recall_across_corpus_sizes(vectors):
    rng = np.random.default_rng(1)
    planes = Hyperplanes.for_corpus(vectors, 0.95, 0.9)
    match_counts = []
    bases = np.linalg.qr(rng.standard_normal((400, 64, 2)))[0]
    pairs = (bases @ np.array([[1, 0.95], [0, math.sqrt(1 - 0.95**2)]])).transpose(
        0, 2, 1
    )
    for signs in planes.signs(pairs.reshape(-1, 64)).reshape(400, 2, -1):
        shared = np.intersect1d(*planes.buckets(signs))
        match_counts.append(
            sum(
                planes.candidates(bucket, signs, np.ones((1, 1), bool)).item()
                for bucket in shared
            )
        )
    assert max(match_counts) == 1 and np.mean(match_counts) == pytest.approx(
        0.92, abs=0.05
    )


@pytest.mark.parametrize("block_nodes", [16, module.BLOCK_NODES])
def test_degrees_and_connected_components_match_brute_force(
    spark, scratch, block_nodes
):
    rng = np.random.default_rng(2)
    clusters = [
        (60, 0.0),
        (80, 0.02),
        (70, 0.15),
        (60, 0.25),
        (5, 0.2),
        (2, 0.1),
        (60, 9.0),
    ]
    vectors = [
        rng.standard_normal(16) + stddev * rng.standard_normal((size, 16))
        for size, stddev in clusters
    ]
    chain = np.pad(
        [[math.cos(0.25 * step), math.sin(0.25 * step)] for step in range(20)],
        ((0, 0), (0, 14)),
    )
    vectors = np.vstack([*vectors, chain, 3 * vectors[1][:9], vectors[2][:9]])
    ids = rng.permutation(len(vectors)).tolist()
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, list(zip(ids, vectors.tolist()))),
        scratch,
        block_nodes=block_nodes,
    )
    assert_same_rows(actual, brute_force_duplicates(ids, vectors))


def test_large_dense_cluster_is_counted_without_pairwise_comparison(
    spark, scratch, monkeypatch
):
    rng = np.random.default_rng(3)
    row_counts = []
    original_tiles = module._tiles
    dense_cluster = rng.standard_normal(64) + 0.05 * rng.standard_normal((3000, 64))
    vectors = np.vstack([dense_cluster, rng.standard_normal((100, 64))])

    def spy_on_tiles(*args):
        tiles_df = original_tiles(*args)
        row_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(module, "_tiles", spy_on_tiles)
    actual = find_embedding_duplicates(
        make_embeddings_df(spark, list(enumerate(vectors.tolist()))),
        scratch,
        block_nodes=64,
    )
    assert_same_rows(actual, brute_force_duplicates(range(len(vectors)), vectors))
    assert (
        sum(row_counts)
        < 1.1
        * len(vectors)
        * Hyperplanes.for_corpus(len(vectors), 0.95, module.RECALL).tables
    )


def test_handles_edge_case_vectors_duplicate_rows_and_empty_input(spark, scratch):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 0.0],
    ] * 2
    records = [
        *enumerate(invalid_vectors),
        (20, [1.0]),
        (20, [1.0]),
        (21, [1e300, 1e298]),
        (None, [1e-320, 0.0, 0.0]),
    ]
    records += [(None, [0.0, 1.0]), (22, [-1.0])]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in [*range(len(invalid_vectors)), None, 22]
    ]
    expected += [(vec_id, 3, 20, vec_id == 20) for vec_id in (20, 20, 21, None)]
    assert_same_rows(
        find_embedding_duplicates(make_embeddings_df(spark, records), scratch), expected
    )
    assert (
        find_embedding_duplicates(make_embeddings_df(spark, []), scratch).collect()
        == []
    )
