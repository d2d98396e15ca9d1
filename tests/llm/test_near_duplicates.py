import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest

from rosterspark.llm import near_duplicates, order_minhash
from rosterspark.llm.near_duplicates import keep_one_per_class, cluster_near_duplicates
from rosterspark.llm.order_minhash import (
    WORD_HASH_DTYPE,
    OrderMinHash,
    count_banded_matches,
    hash_words,
)
from tests.llm.corpus import documents, edge_case_documents, prose
from tests.support import assert_same_rows, make_df, rows

METHOD = OrderMinHash()


def longest_common_subsequence(first, second):
    row = np.zeros(len(second) + 1, int)
    for symbol in first:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (second == symbol))
        )
    return row[-1]


def is_similar(first, second):
    def get_matchable_words(words, other_words):
        other_kmers = {
            tuple(other_words[i : i + 5]) for i in range(max(len(other_words) - 4, 1))
        }
        starts = [
            i
            for i in range(max(len(words) - 4, 1))
            if tuple(words[i : i + 5]) in other_kmers
        ]
        covered = {start + offset for start in starts for offset in range(5)}
        return np.array([word for i, word in enumerate(words) if i in covered])

    matchable = get_matchable_words(first, second)
    max_len = max(len(first), len(second))
    return (
        5 * len(matchable) >= 4 * max_len
        and 5
        * longest_common_subsequence(matchable, get_matchable_words(second, first))
        >= 4 * max_len
    )


def brute_force_clusters(texts):
    def hash_normalized_words(text):
        return [
            hash(word.strip(string.punctuation).lower() or word)
            for word in (text or "").split() or [""]
        ]

    word_hashes, cluster_ids = list(map(hash_normalized_words, texts)), list(
        range(len(texts))
    )
    for i, j in itertools.combinations(range(len(texts)), 2):
        if cluster_ids[i] != cluster_ids[j] and is_similar(
            word_hashes[i], word_hashes[j]
        ):
            low, high = sorted((cluster_ids[i], cluster_ids[j]))
            cluster_ids = [
                low if cluster_id == high else cluster_id for cluster_id in cluster_ids
            ]
    return cluster_ids


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        i = rng.randrange(len(words))
        words[i : i + rng.randint(0, 1)] = [f"new{rng.random()}"] * rng.randint(0, 1)
    return " ".join(words)


def sketch_match_rate(first, second, method):
    first_hashes, second_hashes = method.sketch(
        *hash_words(pa.array([first, second]))
    ).hashes
    return (first_hashes == second_hashes).mean()


@pytest.fixture
def aligned(monkeypatch):
    """Record every aligned candidate pair and assert on teardown that none was aligned twice."""
    pairs = []
    original_align = near_duplicates._aligned

    def align_spy(candidates, *args):
        pairs.extend(frozenset(pair) for pair in rows(candidates.select("low", "high")))
        return original_align(candidates, *args)

    monkeypatch.setattr(near_duplicates, "_aligned", align_spy)
    yield pairs
    assert len(set(pairs)) == len(pairs)


def test_sketches_are_sensitive_to_kmer_order_and_repetition():
    rng = random.Random(1)
    method = OrderMinHash(minima=4, sketches=2000)
    words = prose(rng, 1004).split()
    assert sketch_match_rate(
        " ".join(words), " ".join(words[:804]), method
    ) == pytest.approx(0.8**4, abs=0.04)
    blocks = [" ".join(words[i : i + 100]) for i in range(0, 1000, 100)]
    assert sketch_match_rate(" ".join(blocks), " ".join(blocks[::-1]), method) < 0.01
    assert (
        sketch_match_rate(" ".join(blocks[:1] * 2), " ".join(blocks[:1] * 8), method)
        < 0.01
    )


def test_banded_alignment_matches_full_lcs_when_band_is_wide_enough(monkeypatch):
    monkeypatch.setattr(order_minhash, "_ROWS_PER_WINDOW", 3)
    rng = np.random.default_rng(1)
    for _ in range(600):
        first = rng.integers(0, rng.choice([2, 50]), rng.integers(10, 70))
        second = np.insert(
            first[rng.integers(0, 8) :],
            rng.integers(0, 3),
            np.arange(rng.integers(0, 12)),
        )
        lcs_length = longest_common_subsequence(first, second)
        assert count_banded_matches(first, second, 0) <= lcs_length
        assert (
            count_banded_matches(
                first, second, int(max(len(first), len(second)) - lcs_length)
            )
            == lcs_length
        )
        assert METHOD.similar(
            first.astype(WORD_HASH_DTYPE), second.astype(WORD_HASH_DTYPE)
        ) == is_similar(first, second)


@pytest.mark.parametrize(("one_in", "least_found"), [(20, 1.0), (9, 0.97)])
def test_texts_with_scattered_edits_are_candidates(one_in, least_found):
    rng = random.Random(5)
    originals = [prose(rng, 400).split() for _ in range(300)]
    copies = [
        [word if rng.randrange(one_in) else "changed" for word in words]
        for words in originals
    ]
    left, right = (
        METHOD.sketch(*hash_words(pa.array(map(" ".join, docs))))
        for docs in (originals, copies)
    )
    meets_min_shared = (left.hashes == right.hashes).sum(axis=1) >= METHOD.min_shared
    assert (
        meets_min_shared & METHOD.in_same_order(left.minima, right.minima)
    ).mean() >= least_found


@pytest.mark.parametrize("pivots", [2, near_duplicates.PIVOTS])
def test_clusters_match_brute_force(spark, scratch, monkeypatch, aligned, pivots):
    monkeypatch.setattr(near_duplicates, "PIVOTS", pivots)
    rng = random.Random(2)
    passage = prose(rng, 90)
    excluded_original = prose(rng, 150)
    edit_chain = [prose(rng, 150)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 3))
    prefixed = [f"{passage} {prose(rng, rng.randint(1, 60))}" for _ in range(60)]
    texts = [
        *edit_chain,
        *prefixed,
        *(apply_random_edits(rng, text, 2) for text in prefixed[:25]),
        edit_chain[0].upper(),
        None,
        "",
    ]
    texts += [
        apply_random_edits(rng, excluded_original, rng.randint(3, 8)) for _ in range(80)
    ]
    texts += [
        f"{edit_chain[0]} {passage}",
        f"{passage} {edit_chain[0]}",
        "la " * 100,
        "la " * 90,
        "la " * 30,
    ]
    rng.shuffle(texts)

    cluster_ids = brute_force_clusters(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), scratch
    )
    assert_same_rows(
        clusters_df,
        [
            (i, cluster_id, cluster_ids.count(cluster_id), i == cluster_id)
            for i, cluster_id in enumerate(cluster_ids)
        ],
    )


def test_large_cluster_needs_about_one_alignment_per_document(spark, scratch, aligned):
    rng = random.Random(3)
    original = prose(rng, 200)
    passage = prose(rng, 100)
    texts = [original] * 500 + [
        apply_random_edits(rng, original, 3) for _ in range(1500)
    ]
    texts += [f"{passage} {prose(rng, 40)}" for _ in range(1000)]
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), scratch
    )
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"),
        [(i, 0 if i < 2000 else i) for i in range(3000)],
    )
    assert len(aligned) < 3000


def test_finds_near_duplicates_among_shuffled_paragraphs_with_few_alignments(
    spark, scratch, aligned
):
    rng = random.Random(6)
    paragraphs = [prose(rng, 40) for _ in range(12)]
    texts = ["\n".join(rng.sample(paragraphs, 12)) for _ in range(400)]
    texts += [apply_random_edits(rng, text, 15) for text in texts[:40]]
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), scratch
    )
    cluster_ids = dict(rows(clusters_df.select("doc_id", "class_id")))
    assert (
        all(cluster_ids[400 + i] == cluster_ids[i] for i in range(40))
        and len(set(cluster_ids.values())) > 390
    )
    assert len(aligned) < 2 * len(texts)


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark, scratch):
    records = edge_case_documents()
    longest = max((text or "" for _, text in records), key=len)
    df = documents(
        spark,
        [
            *records,
            (9000, apply_random_edits(random.Random(4), longest, 300)),
            (None, longest),
        ],
    )
    deduplicated_df = keep_one_per_class(df, scratch)
    blank_records = sorted(
        record for record in records if not (record[1] or "").strip()
    )
    assert deduplicated_df.columns == df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        list(set(records) - set(blank_records[1:])),
    )


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, scratch):
    df = make_df(
        spark,
        "doc_id int, text string",
        [(2, "a"), (2, "a"), (None, "A!"), (None, "b")],
    )
    expected = [
        (2, 2, 3, True),
        (2, 2, 3, True),
        (None, 2, 3, False),
        (None, None, 1, True),
    ]
    assert_same_rows(cluster_near_duplicates(df, scratch), expected)
    assert cluster_near_duplicates(documents(spark, []), scratch).collect() == []


def test_cluster_with_outliers_is_not_tiled_once_per_sketch(
    spark, scratch, monkeypatch
):
    rng = random.Random(7)
    tile_row_counts = []
    original_candidates = near_duplicates._candidates
    original = prose(rng, 150)
    texts = [apply_random_edits(rng, original, 1) for _ in range(120)] + [
        apply_random_edits(rng, original, 22) for _ in range(20)
    ]
    texts += [
        f"{original} {original[: len(original) * tenths // 10]}"
        for tenths in range(3, 10)
    ]

    def candidates_spy(tiles, method):
        tile_row_counts.append(tiles.count())
        return original_candidates(tiles, method)

    monkeypatch.setattr(near_duplicates, "_candidates", candidates_spy)
    clusters_df = cluster_near_duplicates(
        documents(spark, list(enumerate(texts))), scratch
    )
    assert_same_rows(
        clusters_df.select("doc_id", "class_id"),
        list(enumerate(brute_force_clusters(texts))),
    )
    assert 0 < max(tile_row_counts) < 8 * len(texts)
