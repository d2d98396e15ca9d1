"""Queries that run each operator on its full table in a Parquet folder, replacing large outputs with digests."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, sha2

from rosterspark.llm.bpe import decode_documents, encode_documents
from rosterspark.llm.capture_index import index_archives
from rosterspark.llm.embedding_duplicates import find_embedding_duplicates
from rosterspark.llm.fill_in_middle import fill_in_middle, restore_original_text
from rosterspark.llm.labels import held_out
from rosterspark.llm.near_duplicates import cluster_near_duplicates
from rosterspark.llm.packing import pack_documents
from rosterspark.llm.pseudonyms import build_pseudonym_report, session_key
from rosterspark.llm.quality import evaluate_quality, learn_quality_rules
from rosterspark.llm.sharding import HashRing, assign_shards
from rosterspark.llm.spelling_variants import group_variants, extract_word_occurrences
from rosterspark.llm.tables import read_corpus_table, select_texts
from rosterspark.llm.token_shards import write_token_shards
from rosterspark.llm.tokenizing import resolve_tokenizer_path
from rosterspark.llm.toxicity import score_toxicity, train_toxicity_model
from rosterspark.llm.vector_search import build_index, quantize, search
from rosterspark.llm.warc import write_archives
from rosterspark.scratch import Scratch, resolve_output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
# The pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime.datetime.fromtimestamp(0, datetime.UTC)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into cost-balanced sequences of 1,024 tokens and return the location of each chunk."""
    chunks = pack_documents(
        read_corpus_table(spark, folder, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def token_shard_documents(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the corpus as wavelet-matrix shards, then read them back and list their documents."""
    documents = read_corpus_table(spark, folder, "documents")
    store = write_token_shards(
        documents,
        resolve_output_folder(spark, output),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=1,
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one."""
    metadata = select_texts(read_corpus_table(spark, folder, "documents")).selectExpr(
        "doc_id", "bigint(octet_length(text)) + 1 AS size", "crc32(text) AS text_crc32"
    )
    assigned = assign_shards(metadata, HashRing(shards=8), Scratch(spark))
    return assigned.selectExpr(
        *metadata.columns, "'rows' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's streamed token IDs and of the decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded = decode_documents(
        encode_documents(read_corpus_table(spark, folder, "documents"), tokenizer_path),
        tokenizer_path,
    )
    return decoded.selectExpr(
        "doc_id",
        "length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents using five-word k-mers and an edit similarity of at least 0.8."""
    return cluster_near_duplicates(
        read_corpus_table(spark, folder, "documents"), Scratch(spark)
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    documents, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    scores = score_toxicity(documents, train_toxicity_model(documents, labels))
    return scores.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the fixed and learned quality rules."""
    documents, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    return evaluate_quality(documents, learn_quality_rules(documents, labels))


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudonymize the PII in each document using the session's key."""
    return build_pseudonym_report(
        read_corpus_table(spark, folder, "documents"), session_key(spark)
    )


def capture_histories(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and index the records by URL and time."""
    output = resolve_output_folder(spark, output)
    write_archives(
        read_corpus_table(spark, folder, "pages"), output, UNKNOWN_CAPTURE_TIME
    )
    return index_archives(spark, output).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_number",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours by inner product for every hundredth embedding."""
    vectors = quantize(read_corpus_table(spark, folder, "embeddings"))
    scratch = Scratch(spark)
    return search(
        build_index(vectors, scratch),
        vectors.filter(col("vec_id") % 100 == 0),
        10,
        scratch,
    )


def duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's edges with a cosine similarity of at least 0.95, and its connected component."""
    return find_embedding_duplicates(
        read_corpus_table(spark, folder, "embeddings"), Scratch(spark)
    )


def fill_in_middle_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's split points, with digests of its fill-in-the-middle text and the restored text."""
    transformed = fill_in_middle(read_corpus_table(spark, folder, "documents"))
    restored = restore_original_text(col("text"), col("form"))
    digests = {
        "output_sha256": sha2("text", 256),
        "restored_sha256": sha2(restored, 256),
    }
    return transformed.withColumns(digests).drop("text")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Map each frequent word to a much more frequent word at edit distance 1, if there is one."""
    return group_variants(
        extract_word_occurrences(read_corpus_table(spark, folder, "documents")),
        Scratch(spark),
    )
