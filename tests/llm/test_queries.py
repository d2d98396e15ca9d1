"""Check the query entry points on a directory of tables against DuckDB or the tokenizers library."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from rosterspark import cli
from rosterspark.definitions import render_definition
from rosterspark.llm import queries
from rosterspark.llm.__main__ import main
from rosterspark.llm.tokenizing import packed
from tests.llm.corpus import reference_token_ids
from tests.llm.test_embedding_duplicates import brute_force_duplicates
from tests.llm.test_sharding import assert_balanced_and_gapless
from tests.support import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def texts(small_tables):
    table = pq.read_table(f"{small_tables}/documents.parquet").sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def test_nearest_vectors(spark, medium_tables):
    expected = run_sql(medium_tables, render_definition("exact_nearest_vectors"))
    assert_same_rows(queries.nearest_vectors(spark, medium_tables), expected)


def test_duplicate_embeddings(spark, medium_tables):
    table = pq.read_table(f"{medium_tables}/embeddings.parquet").to_pydict()
    expected = brute_force_duplicates(table["vec_id"], np.array(table["embedding"]))
    assert_same_rows(queries.duplicate_embeddings(spark, medium_tables), expected)


def test_fill_in_middle_round_trip(spark, medium_tables):
    expected = run_sql(medium_tables, render_definition("fill_in_middle_round_trip"))
    assert_same_rows(queries.fill_in_middle_round_trip(spark, medium_tables), expected)


def test_capture_histories(spark, medium_tables):
    expected = run_sql(medium_tables, render_definition("archived_payloads"))
    assert_same_rows(
        queries.capture_histories(spark, medium_tables).select(expected.column_names),
        expected,
    )


def test_packed_pieces(spark, small_tables, texts):
    ids = {
        doc_id: [*reference_token_ids(queries.BYTE_TOKENIZER, text), 0]
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_tables).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    assert all(
        row.ids_crc32 == zlib.crc32(packed(ids[row.doc_id][row.start :][: row.length]))
        for row in pieces
    )


def test_token_shard_documents(spark, small_tables, texts):
    expected, start = [], 0
    for doc_id, text in texts.items():
        ids = [*reference_token_ids(queries.WORD_TOKENIZER, text), 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_same_rows(queries.token_shard_documents(spark, small_tables), expected)


def test_document_shards(spark, small_tables, texts):
    shards_df = queries.document_shards(spark, small_tables)
    assert_balanced_and_gapless(shards_df, 8)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(shards_df.drop("shard", "slot"), expected)


def test_bpe_round_trip(spark, small_tables, texts):
    def build_expected_row(doc_id, text):
        ids = reference_token_ids(queries.BYTE_TOKENIZER, text)
        return (
            doc_id,
            len(ids),
            hashlib.sha256(packed(ids)).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    assert_same_rows(
        queries.bpe_round_trip(spark, small_tables),
        [build_expected_row(*record) for record in texts.items()],
    )


def test_cli_writes_job_result_and_output_files(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    main(["capture_histories", "--tables", small_tables, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "result")).count() > 0
    assert list(tmp_path.glob("files/archives/*.warc.gz"))
