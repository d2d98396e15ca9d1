"""All misspellings in these tests are synthetic."""

import itertools
import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from rosterspark.llm.spelling_variants import group_variants, extract_word_occurrences
from rosterspark.llm.tries import build_trie_paths
from tests.llm.corpus import documents, edge_case_documents, with_clashing_columns
from tests.support import assert_same_rows, make_df


def one_edit_apart(left, right):
    prefix_len = len(commonprefix([left, right]))
    return left != right and any(
        left[prefix_len + a :] == right[prefix_len + b :]
        for a, b in ((1, 1), (0, 1), (1, 0))
    )


def brute_force_variants(counts):
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    neighbors = {
        word: sorted(other for other in counts if one_edit_apart(word, other))
        for word in counts
    }
    top_neighbor = {
        word: max(candidates, key=counts.get)
        for word, candidates in neighbors.items()
        if candidates
    }
    parents = {
        word: parent
        for word, parent in top_neighbor.items()
        if counts[parent] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def occurrences(spark, counts):
    counts_df = make_df(spark, "word string, n int", list(counts.items()))
    return with_clashing_columns(
        counts_df.selectExpr("explode(array_repeat(word, n)) AS word", "'mine' AS n")
    )


@pytest.mark.parametrize("block_keys", [4, 1000])
def test_prefixes_map_one_to_one_to_trie_nodes(spark, scratch, block_keys):
    rng = random.Random(1)
    suffixes = ("".join(rng.choices("aé👩", k=rng.randint(0, 6))) for _ in range(300))
    keys = {rng.choice(["", "shared-stem"]) + suffix for suffix in suffixes}
    trie_rows = build_trie_paths(
        make_df(spark, "text string", [(key,) for key in keys]), scratch, block_keys
    ).collect()
    assert sorted((row.rank, row.key) for row in trie_rows) == list(
        enumerate(sorted(keys))
    )
    nodes = {
        (row.key[:depth], row.path[depth])
        for row in trie_rows
        for depth in range(len(row.key) + 1)
    }
    assert (
        len(nodes)
        == len({prefix for prefix, _ in nodes})
        == len({node_id for _, node_id in nodes})
    )


def test_matches_brute_force_on_dense_vocabulary_with_ties_and_repeated_letters(
    spark, scratch
):
    rng = random.Random(2)
    words = [
        "".join(letters)
        for length in range(5, 9)
        for letters in itertools.product("a𝄞", repeat=length)
    ]
    counts = {word: rng.choice([4, 5, 5, 24, 25, 25, 125, 700]) for word in words}
    assert_same_rows(
        group_variants(occurrences(spark, counts | {None: 9}), scratch),
        brute_force_variants(counts),
    )


def test_variant_chain_resolves_to_root(spark, scratch):
    counts = {"spelling" + "s" * step: 5 * 2**step for step in range(10)}
    variants = group_variants(
        occurrences(spark, counts), scratch, dominance=2
    ).collect()
    assert {row.root for row in variants} == {max(counts)} and len(variants) == len(
        counts
    )
    with pytest.raises(ValueError):
        group_variants(occurrences(spark, counts), scratch, dominance=1)


def test_handles_edge_case_documents_with_accents_and_long_words(spark, scratch):
    long_word = "ab" * 20_000
    texts = [
        "RÉSUMÉ résumé Résumé,resumé2resume a×b÷cde",
        "résumé_" * 5,
        f"{long_word} {long_word[1:]}",
    ] * 5
    records = [*edge_case_documents(), *((7, text) for text in texts)]
    words = (
        word
        for _, text in records
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    )
    expected = brute_force_variants(
        Counter(word.encode().lower().decode() for word in words)
    )
    assert ("resumé", "résumé", "résumé", 5, 2, 35) in expected
    assert_same_rows(
        group_variants(extract_word_occurrences(documents(spark, records)), scratch),
        expected,
    )


def test_empty_input_returns_no_rows(spark, scratch):
    assert (
        group_variants(
            extract_word_occurrences(documents(spark, [])), scratch
        ).collect()
        == []
    )
