import math
import random
import re

import numpy as np
import pytest

from rosterspark.llm.bit_slices import SlicedVectors, pack_bitmap
from rosterspark.llm.vector_search import build_index, quantize, search
from tests.llm.corpus import with_clashing_columns
from tests.support import assert_same_rows, make_df


def search_top_k(spark, scratch, records, k=10, **blocks):
    vectors_df = quantize(
        with_clashing_columns(
            make_df(spark, "vec_id long, embedding array<double>", records)
        )
    )
    return search(
        build_index(vectors_df, scratch, **blocks),
        vectors_df.filter("vec_id % 5 = 0"),
        k,
        scratch,
        **blocks
    )


def brute_force_top_k(records, k=10):
    valid_vectors = [
        (vec_id, [math.floor(1024 * x) for x in vector])
        for vec_id, vector in records
        if vec_id is not None
        and vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in (record for record in valid_vectors if record[0] % 5 == 0):
        scores = sorted(
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in valid_vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], start=1)
        )


@pytest.mark.parametrize(
    ("count", "dimensions", "greatest"),
    [(1, 1, 1), (64, 3, 1), (200, 64, 600), (65, 5, 2**29)],
)
def test_bit_sliced_scores_match_dot_products(count, dimensions, greatest):
    rng = np.random.default_rng(count)
    vectors = rng.integers(-greatest, greatest + 1, (count, dimensions))
    sliced = SlicedVectors.of(vectors)
    for weights in [
        *rng.integers(-greatest, greatest + 1, (20, dimensions)),
        np.zeros(dimensions, np.int64),
    ]:
        eligible_mask, dot_products = rng.random(count) < 0.9, vectors @ weights
        top_indices, scores = sliced.top(weights, pack_bitmap(eligible_mask), 7)
        assert set(top_indices) == set(
            sorted(np.flatnonzero(eligible_mask), key=lambda i: -dot_products[i])[:7]
        )
        assert scores == dot_products[top_indices].tolist()


@pytest.mark.parametrize("blocks", [{}, {"block_rows": 17}])
def test_search_matches_brute_force_with_ties_and_edge_case_vectors(
    spark, scratch, blocks
):
    rng = random.Random(1)
    records = [
        (i - 50, [rng.choice([-0.5, 0.0, 0.25, rng.gauss(0, 1)]) for _ in range(3)])
        for i in range(150)
    ]
    records += [
        (200, None),
        (205, [1.0, None]),
        (210, [math.nan]),
        (211, [-math.inf]),
        (None, [9.0]),
        records[1],
    ]
    records += [
        (215, []),
        (220, [-1e-9]),
        (225, [1.0] * 6),
        (226, [3e6, 1.0, 1.0, 1.0]),
        records[5],
    ]
    rng.shuffle(records)
    assert_same_rows(
        search_top_k(spark, scratch, records, **blocks),
        list(brute_force_top_k(records)),
    )


@pytest.mark.parametrize(
    ("records", "expected"),
    [
        ([], []),
        ([(1, [1.0])], []),
        ([(0, [1.0])], []),
        (
            [(0, [1.0]), (1, [-1.0]), (2, [1e30])],
            [(0, 1, 2, 2**63 - 1), (0, 2, 1, -(1024**2))],
        ),
    ],
)
def test_handles_small_inputs_and_int64_score_overflow(
    spark, scratch, records, expected
):
    assert_same_rows(search_top_k(spark, scratch, records), expected)


def test_shuffle_size_scales_linearly_with_vectors_and_queries(spark, scratch):
    def measure_shuffle_bytes(num_vectors):
        records = list(
            enumerate(
                np.random.default_rng(1).standard_normal((num_vectors, 4)).tolist()
            )
        )
        result_df = search_top_k(spark, scratch, records, block_rows=20)
        assert len(result_df.collect()) == 2 * num_vectors
        plan = spark._jvm.PythonSQLUtils.explainString(
            result_df._jdf.queryExecution(), "formatted"
        )
        sizes = re.findall(r"ShuffleQueryStage.*sizeInBytes=([\d.]+) (\w+)", plan)
        return sum(
            float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit)
            for size, unit in sizes
        )

    assert 0 < measure_shuffle_bytes(1000) < 4.5 * measure_shuffle_bytes(250)
