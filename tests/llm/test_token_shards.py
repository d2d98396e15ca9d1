from collections import Counter

import numpy as np
import pytest
import zstandard

from rosterspark.llm.queries import WORD_TOKENIZER
from rosterspark.llm.token_shards import TokenShard, TokenStore, write_token_shards
from rosterspark.llm.tokenizing import resolve_tokenizer_path
from rosterspark.llm.wavelet import WaveletMatrix
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_documents,
    unpack_ids,
)
from tests.support import assert_same_rows, rows, settings


@pytest.mark.parametrize(
    ("length", "alphabet"), [(1, 1), (511, 2), (512, 5), (1025, 300), (70_000, 70_000)]
)
def test_wavelet_matrix_queries_match_linear_scan(length, alphabet):
    codes = (
        np.random.default_rng(length)
        .integers(0, alphabet, length)
        .astype(np.min_scalar_type(alphabet))
    )
    matrix = WaveletMatrix.of(codes)
    assert (
        matrix.codes().tolist()
        == matrix.access(np.arange(length)).tolist()
        == codes.tolist()
    )
    for code in {0, *codes[:20].tolist()}:
        assert (
            matrix.occurrences(code).tolist() == np.flatnonzero(codes == code).tolist()
        )
        assert (
            matrix.count(code, length // 3, length)
            == (codes[length // 3 :] == code).sum()
        )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("tokens") / "a store #1"
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_token_shards(
            documents(spark, edge_case_documents()),
            str(path),
            resolve_tokenizer_path(WORD_TOKENIZER),
            1,
            1500,
        )
    return path


@pytest.fixture(scope="module")
def stored(spark, folder):
    return TokenStore(spark, str(folder)).documents().orderBy("start").collect()


def test_documents_round_trip_in_id_order(stored):
    expected = [
        (doc_id, (*reference_token_ids(WORD_TOKENIZER, text), 1))
        for doc_id, text in edge_case_documents()
    ]
    assert_same_rows(
        [(row.doc_id, tuple(unpack_ids(row.ids))) for row in stored], expected
    )
    assert [row.doc_id for row in stored] == [
        None,
        *sorted(row.doc_id for row in stored[1:]),
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]


def test_store_supports_range_reads_counts_and_phrase_search(spark, folder, stored):
    store = TokenStore(spark, str(folder))
    tokenized_docs = [(row.doc_id, unpack_ids(row.ids)) for row in stored]
    corpus = [token for _, ids in tokenized_docs for token in ids]
    assert_same_rows(store.tokens_between(900, 4000), list(enumerate(corpus))[900:4000])
    top_token = Counter(corpus).most_common(1)[0][0]
    assert_same_rows(
        store.counts([1, top_token, 49_000]),
        [(token, corpus.count(token)) for token in (1, top_token, 49_000)],
    )
    cross_document_phrase = [1, tokenized_docs[-1][1][0]]
    for phrase in ([top_token], corpus[5000:5002], cross_document_phrase, [49_000, 1]):
        expected = [
            (doc_id, i)
            for doc_id, ids in tokenized_docs
            for i in range(len(ids))
            if ids[i : i + len(phrase)] == phrase
        ]
        assert_same_rows(store.occurrences(phrase), expected)


def test_shard_is_smaller_than_raw_ids_and_detects_corruption(folder):
    shard_bytes = max(
        (file.read_bytes() for file in folder.glob("shards/*.wvm")), key=len
    )
    assert len(shard_bytes) < 1.3 * TokenShard.from_bytes(shard_bytes).matrix.length
    # Deliberately corrupt one byte.
    with pytest.raises(zstandard.ZstdError):
        TokenShard.from_bytes(
            shard_bytes[:-50] + bytes([shard_bytes[-50] ^ 1]) + shard_bytes[-49:]
        )


def test_skewed_doc_id_is_distributed_across_tasks(spark, tmp_path):
    skewed_df = spark.range(0, 4000, 1, 8).selectExpr(
        "if(id % 2 = 0, 5, id) AS doc_id", "'same' AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        store = write_token_shards(
            skewed_df, str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1
        )
    shard_sizes = [size for (size,) in rows(store.manifest.select("documents"))]
    assert sum(shard_sizes) == 4000 and max(shard_sizes) < 1200


def test_writes_empty_corpus_and_rejects_existing_store(spark, tmp_path):
    args = (
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
    )
    assert write_token_shards(*args).documents().collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(*args)
