"""Exact top-k search by integer inner product over a bit-sliced index.

The index is a folder on shared storage with one file per block of vectors, and is never shuffled. Each task holds a
block of queries and their running top-k results while scanning the index one block at a time. Only when there are too
few query blocks to saturate the cluster is a block replicated across tasks, each scanning one stripe of the index.
"""

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    row_number,
    transform,
)

from rosterspark.llm.batches import to_dense_matrix, rebatch, iter_rows
from rosterspark.llm.bit_slices import SlicedVectors, pack_bitmap
from rosterspark.llm.ordering import add_row_index
from rosterspark.llm.storage import listed, open_input_file
from rosterspark.scratch import Scratch
from rosterspark.sources.folders import qualify_path, list_entry_names

SCALE = 1024
INDEX_BLOCK_ROWS = 1 << 14
QUERY_BLOCK_ROWS = 1 << 10
_MAX_COMPONENT = float(1 << 60)
_INDEX_SCHEMA = "ids binary, lowest binary, slices binary"
_BLOCK_FILE_SUFFIX = ".parquet"
_HITS_SCHEMA = "query_id long, query_row long, vec_id long, score long"


def quantize(embeddings_df: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id, vector``, quantizing each component x of ``embedding`` to ``floor(scale * x)``.

    Rows with a null ID, a null vector or a null or non-finite component are dropped. Values are clamped to +/-2^60.
    """
    is_finite = forall(
        "embedding",
        lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False)),
    )
    limit = lit(_MAX_COMPONENT)
    vector = transform(
        "embedding",
        lambda x: floor(greatest(-limit, least(limit, x.cast("double") * scale))),
    )
    valid_df = embeddings_df.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def build_index(
    vectors_df: DataFrame, scratch: Scratch, block_rows: int = INDEX_BLOCK_ROWS
) -> str:
    """Write the quantized vectors as one ``ids, lowest, slices`` row per block and return the index path."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_rows):
            ids, matrix = _block_to_numpy(block.sort_by("vec_id"))
            sliced = SlicedVectors.of(matrix)
            yield _to_binary_row(ids=ids, lowest=sliced.lowest, slices=sliced.slices)

    # Coalesce small partitions, since a block costs about the same however few rows it has.
    blocks_df = vectors_df.coalesce(vectors_df.count() // block_rows + 1).mapInArrow(
        build_blocks, _INDEX_SCHEMA
    )
    index_path = qualify_path(scratch.spark, scratch.path("index"))
    blocks_df.write.option("maxRecordsPerFile", 1).parquet(index_path)
    return index_path


def search(
    index_path: str,
    queries_df: DataFrame,
    k: int,
    scratch: Scratch,
    block_rows: int = QUERY_BLOCK_ROWS,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for up to ``k`` top-scoring matches per quantized query.

    Ties are broken by ascending ``vec_id``, and vectors with the query's own ID are excluded. Duplicate candidates
    are ranked separately, and duplicate queries each get their own results. Shorter vectors, including empty ones,
    are zero-padded. Scores are clamped to the range of a long. Other columns are ignored, and an empty index or
    query set produces an empty result.
    """

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, block_rows):
            ids, matrix = _block_to_numpy(block)
            yield _to_binary_row(query_ids=ids, weights=matrix)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_block in iter_rows(batches):
            yield _search_top_k(
                query_block,
                listed(index_path, _BLOCK_FILE_SUFFIX)[
                    query_block["stripe"] :: num_stripes
                ],
                k,
                block_rows,
            )

    partitioned_df = queries_df.select("vec_id", "vector").repartition(
        queries_df.count() // block_rows + 1
    )
    query_blocks_df = add_row_index(
        partitioned_df.mapInArrow(pack_queries, "query_ids binary, weights binary"),
        "query_block",
        scratch,
    )
    spark = scratch.spark
    num_query_blocks = max(query_blocks_df.count(), 1)
    num_index_blocks = sum(
        name.endswith(_BLOCK_FILE_SUFFIX)
        for name in list_entry_names(spark, index_path)
    )
    num_stripes = max(
        1,
        min(
            num_index_blocks,
            2 * spark.sparkContext.defaultParallelism // num_query_blocks,
        ),
    )
    striped_df = query_blocks_df.withColumn(
        "stripe", explode(lit(list(range(num_stripes))))
    ).repartition(num_query_blocks * num_stripes)
    rank_window = Window.partitionBy("query_row").orderBy(desc("score"), "vec_id")
    ranked_df = striped_df.mapInArrow(search_partition, _HITS_SCHEMA).withColumn(
        "rank", row_number().over(rank_window)
    )
    return ranked_df.filter(col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _search_top_k(
    query_block: dict, index_files: Iterable[str], k: int, block_rows: int
) -> pa.RecordBatch:
    query_ids = np.frombuffer(query_block["query_ids"], np.int64)
    queries = np.frombuffer(query_block["weights"], np.int64).reshape(
        len(query_ids), -1
    )
    top_hits: list[list[tuple[int, int]]] = [[] for _ in query_ids]
    for ids, sliced in _blocks(index_files):
        for i, query_id in enumerate(query_ids):
            rows, scores = sliced.top(queries[i], pack_bitmap(ids != query_id), k)
            block_hits = zip(ids[rows].tolist(), scores, strict=True)
            top_hits[i] = heapq.nsmallest(
                k, [*top_hits[i], *block_hits], key=lambda hit: (-hit[1], hit[0])
            )
    row_offset = query_block["query_block"] * block_rows
    hits = [
        (query_ids[i], row_offset + i, *hit)
        for i, query_hits in enumerate(top_hits)
        for hit in query_hits
    ]
    columns = np.array(hits, np.int64).reshape(-1, 4).T
    return pa.record_batch(
        list(columns), names=["query_id", "query_row", "vec_id", "score"]
    )


def _blocks(index_files: Iterable[str]) -> Iterator[tuple[np.ndarray, SlicedVectors]]:
    for path in index_files:
        with open_input_file(path) as stream:
            blocks = pq.ParquetFile(stream).read(use_threads=False).to_pylist()
        for block in blocks:
            ids, min_values = (
                np.frombuffer(block[name], np.int64) for name in ("ids", "lowest")
            )
            slices = np.frombuffer(block["slices"], np.uint64).reshape(
                len(min_values), -1, -(-len(ids) // 64)
            )
            yield ids, SlicedVectors(min_values, slices)


def _block_to_numpy(block: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return block["vec_id"].to_numpy(), to_dense_matrix(block["vector"], np.int64)


def _to_binary_row(**arrays: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [values.tobytes()] for name, values in arrays.items()}
    )
